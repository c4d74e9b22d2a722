"""Test the CLI as used by a study with custom file and cohort names."""

from __future__ import annotations
from tests.support import to_sorted_tuples
from viromart.cli import main
from viromart.jobs import all_jobs


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)
