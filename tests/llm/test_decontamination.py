"""Tests for detecting and removing benchmark contamination in documents."""

import random

import pytest

from cohortstats.llm.decontamination import drop_contaminated, find_contamination
from cohortstats.llm.queries import benchmark_overlap
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    PASSAGE,
    assert_query_matches_sql,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, create_dataframe

ITEMS_SCHEMA = "item_id long, text string"
ELEVEN_WORDS = "a b c d e f g h i j k"


def test_match_requires_ten_words_and_ignores_case_and_punctuation(spark):
    rows = [(1, "x B, c-d_e F\ng h (i) j k! y"), (2, "a b c d e f g h i"), (1, "clean")]
    docs = documents(spark, rows)
    benchmark = create_dataframe(spark, [(5, ELEVEN_WORDS)], ITEMS_SCHEMA)
    result = find_contamination(docs, benchmark).drop("text_hash")
    assert_same_rows(
        result, [(1, 12, 10, [(1, 11)], [5]), (2, 9, 0, [], []), (1, 1, 0, [], [])]
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark), documents(spark, rows[1:]).collect()
    )


@pytest.mark.parametrize(("session", "length"), [("spark", 10), ("spark_at_scale", 13)])
def test_edge_cases_and_varied_item_lengths_match_brute_force(request, session, length):
    spark = request.getfixturevalue(session)
    rng = random.Random(length)
    words = rng.choices("abc", k=3000)
    texts = [
        " ".join(words[start : start + rng.randint(0, 60)])
        for start in range(0, 3000, 25)
    ]
    item_texts = [" ".join(words[100 * size : 101 * size]) for size in range(4, 25)]
    edge_case_items = [
        (90, None),
        (91, "?!"),
        (92, "ONE"),
        (93, "😀😀 漢字"),
        (94, PASSAGE),
        (94, PASSAGE),
    ]
    items = [
        *enumerate(item_texts),
        *edge_case_items,
        (None, "echo echo echo"),
        (100, PASSAGE[:150]),
    ]
    rows = [*EDGE_CASE_TEXTS, *EDGE_CASE_IDS, *enumerate(texts, start=500)]
    result = find_contamination(
        documents(spark, rows), create_dataframe(spark, items, ITEMS_SCHEMA), length
    )
    assert_same_rows(
        result.drop("text_hash"), brute_force.contamination(rows, items, length)
    )


def test_finds_contamination_at_end_of_long_text(spark):
    docs = documents(spark, [(1, f"{generate_text(1, 400_000)} {ELEVEN_WORDS}")])
    result = find_contamination(
        docs, create_dataframe(spark, [(5, ELEVEN_WORDS)], ITEMS_SCHEMA)
    )
    assert_same_rows(result.select("spans"), [([(400_000, 400_011)],)])


def test_sample_corpus_matches_reference_sql(spark, sample_tables):
    assert_query_matches_sql(benchmark_overlap, spark, sample_tables)
