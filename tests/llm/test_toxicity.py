"""Tests for toxic span detection and scoring. The "toxic" terms are synthetic nonsense words."""

import zlib
from pathlib import Path

import pytest

from cohortstats.llm.queries import toxicity_scores
from cohortstats.llm.toxicity import TrainingConfig, label_spans, fit_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows, create_dataframe


def generate_labelled_text(doc_id: int) -> str:
    toxic_phrases = (f" Quox{doc_id}y, wyxxel ", f" quox{doc_id} ", " wyxxel ")
    phrase = toxic_phrases[doc_id % 3] if doc_id % 5 == 0 else " "
    return generate_text(doc_id, 25) + phrase + generate_text(-doc_id - 5000, 15)


LABELLED_TEXTS = [(doc_id, generate_labelled_text(doc_id)) for doc_id in range(800)]
LABELS = [(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(800)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, None, 1), (1, None, None), (5, None, 1), (999, None, 1)]
    labels = create_dataframe(
        spark, LABELS + edge_case_labels, "doc_id long, quality int, toxic int"
    )
    return fit_toxicity_model(
        documents(spark, LABELLED_TEXTS), labels, TrainingConfig(max_documents=700)
    )


def test_detects_unseen_stem_variants_with_code_point_offsets(spark, model):
    text = f"Äé 😀 {generate_text(900, 20)} QUOXISH wyxxel! {generate_text(901, 20)} quoxed"
    (row,) = model.score(documents(spark, [(1, text)])).collect()
    assert [text[start:end] for start, end in row.spans] == ["QUOXISH wyxxel", "quoxed"]
    assert row.score > 0.9


def test_detects_toxic_span_at_end_of_long_text(spark, model):
    text = generate_text(902, 30_000) + " wyxxel"
    (row,) = model.score(documents(spark, [(1, text)])).collect()
    assert tuple(row.spans[-1]) == (len(text) - 6, len(text))


def test_edge_cases_are_scored_as_non_toxic(spark, model):
    rows = model.score(documents(spark, EDGE_CASE_TEXTS + EDGE_CASE_IDS)).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS + EDGE_CASE_IDS)
    assert all(0 < row.score < 0.3 for row in rows)


def test_toxic_terms_require_minimum_frequency_and_precision(spark):
    toxic_texts = ["aa quox cc", "quox aa cc", "cc quox", "cc dd", None]
    rows = [*((text, True) for text in toxic_texts), ("cc", False), ("cc ee", False)]
    labelled_df = label_spans(
        create_dataframe(spark, rows, "text string, toxic boolean")
    )
    expected = zip(toxic_texts, [[(3, 7)], [(0, 4)], [(3, 7)]])
    assert_same_rows(labelled_df.filter("size(spans) > 0"), expected)


def test_labels_stem_variants_even_when_bare_stem_is_non_toxic(spark):
    toxic_texts = ["quoxa quoxe quox", "quoxi wyxxa wyxxe wyxxi"]
    rows = [
        *((text, True) for text in toxic_texts),
        *((f"quox {n}", False) for n in range(9)),
    ]
    labelled_df = label_spans(
        create_dataframe(spark, rows, "text string, toxic boolean")
    )
    assert_same_rows(
        labelled_df.filter("size(spans) > 0"), zip(toxic_texts, [[(0, 11)], [(0, 5)]])
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [row for row in LABELS if zlib.crc32(str(row[0]).encode()) % 4 == 2]
    scores = toxicity_scores(
        spark, write_corpus(tmp_path, documents=LABELLED_TEXTS, labels=held_out)
    )
    rows = scores.collect()
    assert {row.doc_id for row in rows if row.held_out} == {row[0] for row in held_out}
    assert len({row.score for row in rows}) == 1 and not any(
        row.predicted for row in rows
    )


@pytest.mark.parametrize(("scale", "least_recall"), [("sf0.01", 0.7), ("sf0.1", 0.95)])
def test_held_out_precision_and_recall_across_scale_factors(
    spark, sample_tables, scale, least_recall
):
    data_dir = str(Path(sample_tables).with_name(scale))
    labels = dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, data_dir).filter("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= least_recall
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.9
