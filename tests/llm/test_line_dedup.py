"""Tests for winnowing and line-level deduplication."""

import random

import pytest

from cohortstats.llm.line_dedup import remove_repeated_lines
from cohortstats.llm.queries import repeated_lines
from cohortstats.llm.winnowing import Winnowing, fingerprint_position
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    documents,
    generate_text,
)
from tests.support import assert_same_rows


def test_winnowing_covers_every_window_at_expected_density(spark):
    winnowing = Winnowing(10)
    items_df = spark.range(1).selectExpr("sequence(1, 5000) AS items")
    positions_expr = (
        f"transform({winnowing.marks('items')}, mark -> {fingerprint_position('mark')})"
    )
    (positions,) = items_df.selectExpr(positions_expr).first()
    assert max(b - a for a, b in zip([-1, *positions], positions)) <= winnowing.window
    assert len(positions) / 5000 == pytest.approx(2 / (winnowing.window + 1), abs=0.02)


def test_extends_matches_in_both_directions_and_keeps_short_matches(spark):
    rows = [(1, "a\nb\nc\nd\ne"), (2, "x\na\nb\n\n c \nd\ne\n\ny"), (3, "b\nc\nz")]
    result = remove_repeated_lines(documents(spark, rows)).filter("n_removed > 0")
    assert_same_rows(result, [(2, 9, 6, [(1, 7)], "x\n\ny")])


def test_removes_one_or_two_line_text_contained_in_earlier_document(any_spark):
    originals = [
        (1, "one"),
        (2, "a\nb"),
        (3, "x\ny\nz"),
        (4, "one\nmore"),
        (5, "b\na"),
        (6, " "),
    ]
    duplicates = [(7, "one"), (8, " a\n\nb "), (9, "y\nz"), (None, "x")]
    result = remove_repeated_lines(documents(any_spark, originals + duplicates)).select(
        "doc_id", "text"
    )
    assert_same_rows(result, [*originals, *((doc_id, "") for doc_id, _ in duplicates)])


def test_removes_one_or_two_line_matches_of_at_least_fifty_words(spark):
    line = generate_text(1, 50, line_words=50)
    pair = generate_text(2, 50, line_words=25)
    short_line = generate_text(3, 49, line_words=49)
    short_pair = generate_text(4, 49, line_words=25)
    repeated_line = generate_text(5, 60, line_words=60)
    rows = [
        (1, f"{line}\na\n{pair}\nb\n{short_line}\nc\n{short_pair}"),
        (2, f"d\n{line}\ne\n{pair}\nf"),
        (3, f"g\n{short_line}\nh\n{short_pair}\ni"),
        (4, f"{repeated_line}\n{repeated_line}"),
    ]
    result = remove_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(result, [rows[0], (2, "d\ne\nf"), rows[2], (4, repeated_line)])


def test_null_ids_sort_last_and_duplicate_rows_get_same_result(spark):
    rows = [
        (None, "a\nb\nc"),
        (9, "a\nb\nc"),
        (9, "a\nb\nc"),
        (9, "other"),
        (None, None),
    ]
    result = remove_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(result, [(None, ""), *rows[1:4], (None, "")])


@pytest.mark.parametrize(
    ("session", "length"), [("spark", 1), ("spark_at_scale", 3), ("spark", 6)]
)
def test_edge_cases_match_brute_force(request, session, length):
    rng = random.Random(length)
    repetitive_texts = [
        "\n".join(rng.choices(["a", "b", "c", " a", ""], k=14)) for _ in range(150)
    ]
    rows = [*EDGE_CASE_TEXTS, *enumerate(repetitive_texts, start=500)]
    result = remove_repeated_lines(
        documents(request.getfixturevalue(session), rows), length
    )
    assert_same_rows(result, brute_force.line_dedup(rows, length))


def test_deduplicates_long_text_without_truncation(spark):
    text = "\n".join(map(str, range(150_000)))
    result = remove_repeated_lines(documents(spark, [(1, text), (2, f"{text}\nend")]))
    assert_same_rows(result.select("doc_id", "text"), [(1, text), (2, "end")])


def test_sample_corpus_matches_reference_sql(spark, sample_tables):
    assert_query_matches_sql(repeated_lines, spark, sample_tables)
