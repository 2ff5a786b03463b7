"""Tests for corpus-wide word counts, Baum-Welch training and text scoring."""

import random
import zlib

import numpy as np
import pytest

from cohortstats.llm.language_model import HmmConfig, score_texts
from cohortstats.llm.queries import language_model_scores
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_IDS, EDGE_CASE_TEXTS, documents, read_rows
from tests.support import assert_same_rows


def test_single_state_hmm_matches_unigram_model_on_edge_cases(spark):
    rows = EDGE_CASE_TEXTS + EDGE_CASE_IDS
    config = HmmConfig(states=1, passes=1, block_bytes=20_000)
    scores = score_texts(documents(spark, rows), "doc_id % 2 != 0", config).scores
    expected = brute_force.unigram_scores(
        rows, lambda doc_id: bool(doc_id and doc_id % 2)
    )
    actual = scores.collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    assert [row.score for row in actual] == pytest.approx(
        [row.base_score for row in actual]
    )


def test_training_never_decreases_likelihood_and_learns_word_cooccurrence(spark):
    rng = random.Random(2)
    vocabularies = [[f"{letter}{i}" for i in range(20)] for letter in "ab"]
    rows = [(i, " ".join(rng.choices(vocabularies[i % 2], k=80))) for i in range(60)]
    grouped_words = vocabularies[0] + vocabularies[1]
    interleaved_words = [word for pair in zip(*vocabularies) for word in pair]
    rows += [(-1, " ".join(grouped_words)), (-2, " ".join(interleaved_words))]
    result = score_texts(
        documents(spark, rows), "doc_id >= 0", HmmConfig(states=3, passes=4)
    )

    assert result.gains == sorted(result.gains)
    model = result.model
    probability_sums = [
        model.start.sum(),
        *model.transition.sum(axis=1),
        *model.emission.sum(axis=0),
    ]
    assert probability_sums == pytest.approx(np.ones(7))
    interleaved, grouped = sorted(result.scores.filter("NOT training").collect())
    assert interleaved.base_score == pytest.approx(grouped.base_score)
    assert grouped.score > grouped.base_score and grouped.score > interleaved.score + 5


def test_scores_are_zero_without_training_rows(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    scores = score_texts(docs, "false", HmmConfig(passes=1)).scores
    assert_same_rows(
        scores, [(1, False, 3, 0, 0, 0.0, 0.0), (2, False, 1, 0, 0, 0.0, 0.0)]
    )


def test_sample_corpus_counts_are_exact_and_hmm_beats_unigram_on_held_out_texts(
    spark, sample_tables
):
    rows = read_rows(sample_tables, "documents", "doc_id", "text")
    expected = brute_force.unigram_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 != 0
    )
    actual = language_model_scores(spark, sample_tables).collect()
    assert_same_rows(
        [(row[0], not row.held_out, *row[2:-1]) for row in actual], expected
    )
    held_out = [row for row in actual if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.2
