"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import read_rows
from viromart.llm.tokenizer import Tokenizer
from viromart.session import materialize

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
TO_GREEK = str.maketrans("adeghinortADEGHINORT", "αδεγηινορτΑΔΕΓΗΙΝΟΡΤ")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean = [
        (i, generate_prose(rng, rng.randint(80, 160)), "aa", f"s{i % 3}")
        for i in range(90)
    ]
    # Synthetic low-quality, toxic, foreign-language and duplicate documents.
    low_quality = [
        (i, generate_prose(rng, 99).replace(" ", "$$$ "), "aa", "s0")
        for i in range(100, 130)
    ]
    toxic = [
        (i, generate_prose(rng, 99).replace(" ", " nitwit ", 1), "aa", "s1")
        for i in range(200, 230)
    ]
    foreign = [(300, generate_prose(rng, 120).translate(TO_GREEK), None, "s2")]
    duplicates = [
        (301, *clean[0][1:]),
        (302, clean[1][1][:-1] + " thering.", None, None),
        clean[2],
    ]
    blank = [(310 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS[:4])]
    labelled_ids = [i for i, *_ in clean + low_quality + toxic if i % 5]
    labels = [(i, int(i // 100 != 1), int(i // 100 == 2)) for i in labelled_ids] + [
        (0, None, None)
    ]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    input_df = documents(
        spark, clean + low_quality + toxic + foreign + duplicates + blank
    )
    docs_df, ids_by_stage = input_df, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        first_chunks = [
            row for row in docs_df.collect() if row.asDict().get("start", 0) == 0
        ]
        ids_by_stage[name] = Counter(row.doc_id for row in first_chunks)

    clean_ids = Counter(range(90))
    assert ids_by_stage["quality"] == clean_ids + Counter([2, 300, 301, 302])
    assert ids_by_stage["language"] == clean_ids + Counter([2, 301, 302])
    assert ids_by_stage["near_duplicates"] == clean_ids
    source_counts = Counter(doc_id % 3 for doc_id in ids_by_stage["mixing"].elements())
    assert all(
        abs(source_counts[source] - 15 * (source + 1)) <= 3 for source in range(3)
    )
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_output_documents_are_complete_deduplicated_and_filtered(spark, small):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small, "documents")}
    labels = read_rows(small, "labels")
    flagged_ids = {
        row["doc_id"] for row in labels if row["toxic"] or not row["quality"]
    }
    encode = Tokenizer.from_file("word_bpe_49k.json").encoder()
    token_counts = Counter()
    for chunk in corpus_pipeline.run(spark, small).collect():
        token_counts[chunk.doc_id, chunk.copy] += chunk.length
    for (doc_id, copy_index), count in token_counts.items():
        assert count == len(encode(texts[doc_id])) + 1 and copy_index < 3
    output_ids = {doc_id for doc_id, _ in token_counts}
    assert (
        len({texts[doc_id] for doc_id in output_ids})
        == len(output_ids)
        > len(texts) / 3
    )
    assert not output_ids & flagged_ids
