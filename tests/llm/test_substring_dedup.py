"""Tests for suffix sorting and byte-level substring deduplication against earlier documents."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortstats.llm.queries import repeated_substrings
from cohortstats.llm.substring_dedup import remove_repeated_substrings
from cohortstats.llm.suffix_sorting import sort_suffixes
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    documents,
    generate_text,
)
from tests.support import assert_same_rows

PARTS = [
    b"a",
    b"b",
    b"\x00",
    b"\xff",
    b"a" * 30,
    b"ab" * 20,
    b"abcdefghijklmnopqrstuvwxyz",
]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=30).map(b"".join), st.integers(8, 70))
def test_sorts_suffixes_and_groups_duplicates_into_runs(text, depth):
    suffixes = brute_force.windows(text, depth)
    order, run_starts = sort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(suffixes)), depth
    )
    assert sorted(order) == list(range(len(suffixes)))
    assert [suffixes[i] for i in order] == sorted(suffixes)
    assert [suffixes[i] for i in order[run_starts]] == sorted(set(suffixes))


def test_removes_only_matches_of_at_least_fifty_bytes(spark):
    shared_text = "".join(map(chr, range(48, 98)))
    rows = [(2, f"!{shared_text}!"), (1, shared_text), (3, f"#{shared_text[:49]}#")]
    rows += [(4, shared_text[:25]), (5, shared_text[25:])]
    result = remove_repeated_substrings(documents(spark, rows)).filter(
        "size(spans) > 0"
    )
    assert_same_rows(result, [(2, 52, [(1, 51)], b"!!")])


@pytest.mark.parametrize(
    ("length", "block_bytes", "hot_count"),
    [(50, 10**7, 4096), (50, 9000, 3), (9, 50_000, 20), (130, 50_000, 4)],
)
def test_edge_cases_match_brute_force_regardless_of_partitioning(
    spark, length, block_bytes, hot_count
):
    rng = random.Random(length)
    base_text = generate_text(77, 300)
    offsets_per_doc = [
        [rng.randrange(len(base_text)) for _ in range(4)] for _ in range(80)
    ]
    texts = [
        "".join(base_text[start : start + rng.randint(30, 170)] for start in offsets)
        for offsets in offsets_per_doc
    ]
    rows = [*EDGE_CASE_TEXTS, *EDGE_CASE_IDS, *enumerate(texts, start=500)]
    result = remove_repeated_substrings(
        documents(spark, rows), length, block_bytes, hot_count
    )
    assert_same_rows(result, brute_force.substring_dedup(rows, length))


def test_removes_long_duplicate_as_single_span(spark):
    text = generate_text(5, 400_000)
    result = remove_repeated_substrings(documents(spark, [(1, text), (2, text)]))
    n_bytes = len(text.encode())
    spans = result.selectExpr("doc_id", "spans", "length(kept)")
    assert_same_rows(spans, [(1, [], n_bytes), (2, [(0, n_bytes)], 0)])


def test_sample_corpus_matches_reference_sql(spark, sample_tables):
    assert_query_matches_sql(repeated_substrings, spark, sample_tables)
