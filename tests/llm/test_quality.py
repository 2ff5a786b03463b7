"""Tests for text quality metrics, the label model and quality filtering."""

import numpy as np
import pytest

from cohortstats.llm.quality import assess_quality, drop_poor_documents
from cohortstats.llm.queries import quality_verdicts
from cohortstats.llm.weak_supervision import LabelingRule, fit_label_model
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows, create_dataframe

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def expected_base_metrics(rows):
    metrics = [(doc_id, *brute_force.quality_measures(text)) for doc_id, text in rows]
    return [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in metrics]


def test_edge_case_metrics_match_brute_force(spark):
    rng = np.random.default_rng(3)
    repetitive_texts = [" ".join(rng.choice(["a", "b"], size)) for size in range(60)]
    rows = [*EDGE_CASE_TEXTS, *EDGE_CASE_IDS, *enumerate(repetitive_texts, start=500)]
    result = assess_quality(documents(spark, rows))
    assert_same_rows(
        result.select(*BASE_COLUMNS, "base_failed"), expected_base_metrics(rows)
    )


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(5)
    accuracies = [0.95, 0.85, 0.75, 0.65]
    true_labels = np.where(rng.random((30_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((30_000, 4)) < accuracies
    has_vote = rng.random((30_000, 4)) < 0.6
    label_matrix = np.where(is_correct, true_labels, -true_labels) * has_vote
    votes_df = create_dataframe(
        spark, label_matrix.tolist(), "a int, b int, c int, d int"
    )
    model = fit_label_model(
        votes_df, [LabelingRule(name, f"{name} < 0", f"{name} > 0") for name in "abcd"]
    )
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_rejects_text_failing_multiple_rules_but_keeps_text_failing_one(spark):
    repetitive_text = generate_text(1, 72).replace("\n", "\nOnce more.\n")
    # Deliberately corrupted synthetic text.
    spam_text = generate_text(2, 72).replace(" ", "$$$ ")
    first, second = sorted(
        assess_quality(
            documents(spark, [(1, repetitive_text), (2, spam_text)])
        ).collect()
    )
    assert (first.objections, first.kept) == (["repeated_lines"], True)
    assert len(second.objections) > 1 and not second.base_failed and not second.kept


def test_filter_preserves_valid_rows_and_distinguishes_texts_with_same_id(any_spark):
    valid_rows = [
        (1, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (None, generate_text(2, 50)),
    ]
    filtered_df = drop_poor_documents(
        documents(any_spark, [*valid_rows, (1, "short"), (None, None)])
    )
    assert filtered_df.columns == documents(any_spark, valid_rows).columns
    assert_same_rows(filtered_df, documents(any_spark, valid_rows).collect())


def test_sample_corpus_matches_brute_force_and_unseen_labels(spark, sample_tables):
    predictions = quality_verdicts(spark, sample_tables).collect()
    rows = read_rows(sample_tables, "documents", "doc_id", "text")
    assert_same_rows([row[:7] for row in predictions], expected_base_metrics(rows))
    labels = dict(read_rows(sample_tables, "labels", "doc_id", "quality"))
    eval_rows = [
        row for row in predictions if row.doc_id in labels and not row.base_failed
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [row.kept == label for row in eval_rows if labels[row.doc_id] == label]
            )
            > 0.97
        )
