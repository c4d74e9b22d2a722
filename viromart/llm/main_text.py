"""Select the text blocks that make up a page's main article."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import accumulate

from viromart.llm.html_outline import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADLINE,
    LIKELY_FURNITURE,
    MAIN,
    Outline,
    Subtree,
)


def select_article_blocks(
    page: Outline, templates: Iterable[Subtree] = ()
) -> list[int]:
    """Return the article's block indices, excluding ``templates`` and markup-detected boilerplate.

    Markup heuristics are needed for boilerplate that varies between pages, such as ads and user
    comments, and for sites with only a few known pages.
    """
    keep_mask = [True] * len(page.blocks)
    _remove_subtrees(keep_mask, templates)
    _remove_subtrees(keep_mask, _filter_subtrees_by_role(page, FURNITURE))
    _remove_subtrees(keep_mask, _find_likely_boilerplate(page, keep_mask))
    headline = _find_headline(page, keep_mask)
    article = _find_article(page, keep_mask, headline)
    # Remove page and article headers, but keep the headline.
    headline_range = range(headline.first, headline.end) if headline else ()
    headline_blocks = {block for block in headline_range if keep_mask[block]}
    _remove_subtrees(
        keep_mask,
        (
            s
            for s in _filter_subtrees_by_role(page, HEADER)
            if not (article and s.contains(article))
        ),
    )

    has_article_role = article is not None and article.part == ARTICLE
    return [
        block
        for block in (
            range(article.first, article.end) if article else range(len(keep_mask))
        )
        if block in headline_blocks
        or keep_mask[block]
        and (has_article_role or 2 * page.linked[block] <= len(page.blocks[block]))
    ]


def guess_article_blocks(page: Outline) -> list[int]:
    """Estimate the article's block indices from a single page by finding its main body of prose."""
    blocks = select_article_blocks(page)
    if any(subtree.part in (ARTICLE, HEADLINE) for subtree in page.subtrees):
        return blocks
    selected_blocks = set(blocks)
    prose_length = _make_prose_counter(
        page, [block in selected_blocks for block in range(len(page.blocks))]
    )
    for subtree in page.subtrees:
        if subtree.end - subtree.first > 1 and 2 * prose_length(subtree) > prose_length(
            page.subtrees[-1]
        ):
            return [block for block in blocks if subtree.first <= block < subtree.end]
    return blocks


def _filter_subtrees_by_role(page: Outline, role: int) -> list[Subtree]:
    return [subtree for subtree in page.subtrees if subtree.part == role]


def _remove_subtrees(keep_mask: list[bool], subtrees: Iterable[Subtree]) -> None:
    for _, first, end, _ in subtrees:
        keep_mask[first:end] = [False] * (end - first)


def _make_subtree_sum(block_values: Iterable[int]) -> Callable[[Subtree], int]:
    prefix_sums = [0, *accumulate(block_values)]
    return lambda subtree: prefix_sums[subtree.end] - prefix_sums[subtree.first]


def _make_prose_counter(
    page: Outline, keep_mask: list[bool]
) -> Callable[[Subtree], int]:
    """Return a function that counts the non-link characters in a subtree's retained blocks."""
    blocks = zip(page.blocks, page.linked, keep_mask)
    return _make_subtree_sum(
        (len(text) - link_length) * is_kept for text, link_length, is_kept in blocks
    )


def _find_headline(page: Outline, keep_mask: list[bool]) -> Subtree | None:
    """Return the first ``h1`` in an article or main element, or else the first outside a header."""
    headings = [
        heading
        for heading in _filter_subtrees_by_role(page, HEADLINE)
        if keep_mask[heading.first]
    ]
    outside_content = [True] * len(keep_mask)
    outside_header = [True] * len(keep_mask)
    _remove_subtrees(
        outside_content,
        _filter_subtrees_by_role(page, ARTICLE) + _filter_subtrees_by_role(page, MAIN),
    )
    _remove_subtrees(outside_header, _filter_subtrees_by_role(page, HEADER))
    content_headings = [
        heading for heading in headings if not outside_content[heading.first]
    ]
    return next(
        iter(content_headings or [h for h in headings if outside_header[h.first]]), None
    )


def _find_likely_boilerplate(page: Outline, keep_mask: list[bool]) -> list[Subtree]:
    """Return forms, link lists and elements with boilerplate keywords, unless they wrap the content."""
    prose_length = _make_prose_counter(page, keep_mask)
    link_length = _make_subtree_sum(page.linked)
    text_length = _make_subtree_sum(map(len, page.blocks))
    content_subtrees = _filter_subtrees_by_role(page, MAIN) + _filter_subtrees_by_role(
        page, ARTICLE
    )
    anchor = _find_headline(page, keep_mask) or next(iter(content_subtrees), None)

    def is_boilerplate_candidate(subtree: Subtree) -> bool:
        is_link_list = subtree.end - subtree.first > 1 and link_length(
            subtree
        ) > 0.8 * text_length(subtree)
        return subtree.part == LIKELY_FURNITURE or is_link_list

    def wraps_content(subtree: Subtree) -> bool:
        prose_ratio = prose_length(subtree) / max(prose_length(page.subtrees[-1]), 1)
        if anchor is None:
            return prose_ratio > 0.9 and subtree.end - subtree.first > 1
        return subtree.contains(anchor) and (
            prose_ratio > 0.25 or any(map(subtree.contains, content_subtrees))
        )

    return [
        s for s in page.subtrees if is_boilerplate_candidate(s) and not wraps_content(s)
    ]


def _find_article(
    page: Outline, keep_mask: list[bool], headline: Subtree | None
) -> Subtree | None:
    """Return the article or main element, or else the smallest subtree with the headline and body."""
    prose_length = _make_prose_counter(page, keep_mask)

    def has_body(subtree: Subtree) -> bool:
        headline_length = (
            prose_length(headline) if headline and subtree.contains(headline) else 0
        )
        return (
            4 * (prose_length(subtree) - headline_length)
            > prose_length(page.subtrees[-1]) - headline_length
        )

    if headline is None:
        for role in (ARTICLE, MAIN):
            if content_subtrees := [
                subtree
                for subtree in _filter_subtrees_by_role(page, role)
                if has_body(subtree)
            ]:
                return max(content_subtrees, key=prose_length)
        return None
    enclosing_subtrees = [
        subtree for subtree in page.subtrees if subtree.contains(headline)
    ]
    content_subtrees = [
        s for role in (ARTICLE, MAIN) for s in enclosing_subtrees if s.part == role
    ]
    return next(iter(content_subtrees or filter(has_body, enclosing_subtrees)), None)
