"""Tests for source mixing: target sizes, block allocation and document sampling."""

from collections import Counter

import pytest

from cohortstats.llm.mixing import Recipe, assign_cyclic_weights, mix_sources
from cohortstats.llm.queries import source_mix
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_IDS, EDGE_CASE_TEXTS, documents, read_rows
from tests.support import assert_same_rows, create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
RECIPE = Recipe(total=0.5, max_repeats=2, block_words=15, shard_blocks=10)


@pytest.fixture(scope="module")
def even_sources(spark):
    """Four sources of 750 words each."""
    return create_dataframe(
        spark, [(i, "w " * 25, "abcd"[i % 4]) for i in range(120)], DOCUMENTS_SCHEMA
    )


@pytest.fixture(scope="module")
def weights(spark):
    rows = [
        ("a", 50.0),
        ("a", 3.0),
        ("b", 24.0),
        ("c", 23.0),
        ("d", None),
        ("absent", 9.0),
    ]
    return create_dataframe(spark, rows, "source string, weight double")


@pytest.fixture(scope="module")
def mix(even_sources, weights):
    return mix_sources(even_sources, weights, RECIPE)


def test_blocks_follow_sainte_lague_allocation_and_fill_shards_in_order(mix):
    expected_sources = brute_force.allocate_sainte_lague(
        {"a": 53, "b": 24, "c": 23}, 100
    )
    assert [
        row.source for row in mix.blocks.orderBy("place").collect()
    ] == expected_sources
    quotas = Counter(
        (position // 10, source) for position, source in enumerate(expected_sources)
    )
    assert_same_rows(
        mix.quotas(), [(*key, n_blocks) for key, n_blocks in quotas.items()]
    )


def test_excerpts_fill_every_block_and_sum_to_sampled_word_counts(mix):
    words_per_block = Counter()
    words_per_doc = Counter()
    for excerpt in mix.excerpts().orderBy("offset").collect():
        assert excerpt.offset == words_per_block[excerpt.place]
        assert excerpt.first_word + excerpt.n_words <= 25
        words_per_block[excerpt.place] += excerpt.n_words
        words_per_doc[excerpt.doc_id] += excerpt.n_words
    assert words_per_block == dict.fromkeys(range(100), 15)
    assert words_per_doc == Counter(
        {row.doc_id: row.taken for row in mix.documents.collect()}
    )


def test_sampling_depends_on_seed_but_not_partitioning(even_sources, weights, mix):
    repartitioned_mix = mix_sources(even_sources.repartition(5), weights, RECIPE)
    assert_same_rows(repartitioned_mix.documents, mix.documents.collect())
    reseeded_mix = mix_sources(
        even_sources, weights, Recipe(**vars(RECIPE) | {"seed": 1})
    )
    assert sorted(reseeded_mix.documents.collect()) != sorted(mix.documents.collect())


def test_oversampling_edge_cases_is_capped_at_max_repeats(spark_at_scale):
    rows = EDGE_CASE_TEXTS + EDGE_CASE_IDS
    docs = documents(spark_at_scale, rows)
    capped_mix = mix_sources(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), Recipe(total=5, max_repeats=2)
    )
    expected = [(doc_id, 2 * len(brute_force.words(text))) for doc_id, text in rows]
    assert_same_rows(capped_mix.documents.select("doc_id", "taken"), expected)
    docs_with_words = documents(
        spark_at_scale, [row for row in rows if brute_force.words(row[1])]
    )
    assert_same_rows(capped_mix.whole_documents(docs), docs_with_words.collect() * 2)


def test_capped_source_ends_with_partial_block(spark):
    rows = [(1, "w " * 1000, "a"), (2, "w " * 10, "b"), (3, "w " * 1100, "c")]
    docs = create_dataframe(spark, [*rows, (4, "w " * 20_000, "d")], DOCUMENTS_SCHEMA)
    mix = mix_sources(
        docs, assign_cyclic_weights(docs, (1,)), Recipe(1.5, 2, block_words=2048)
    )
    expected = [(1, 2000), (2, 20), (3, 2200), (4, 14 * 2048)]
    assert_same_rows(mix.documents.select("doc_id", "taken"), expected)
    words_per_block = dict(mix.excerpts().groupBy("place").sum("n_words").collect())
    assert sorted(words_per_block) == list(range(18))
    assert sorted(words_per_block.values()) == [20, 152, 2000, *[2048] * 15]
    assert_same_rows(mix.whole_documents(docs).filter("doc_id < 4"), rows * 2)


def test_sources_smaller_than_a_block_meet_targets_below_their_cap(spark):
    docs = create_dataframe(
        spark, [(i, "w " * 100, str(i)) for i in range(30)], DOCUMENTS_SCHEMA
    )
    mix = mix_sources(
        docs, assign_cyclic_weights(docs, (1,)), Recipe(1.5, 2, block_words=2048)
    )
    assert_same_rows(
        mix.documents.select("doc_id", "taken"), [(i, 150) for i in range(30)]
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "\uffff", "😀", None]
    docs = create_dataframe(
        spark, [(1, "", source) for source in sources * 2], DOCUMENTS_SCHEMA
    )
    assert_same_rows(
        assign_cyclic_weights(docs, (3, 1, 2, 4)),
        zip(sources, [3.0, 1.0, 2.0, 4.0, 3.0, 1.0]),
    )


def test_sample_corpus_meets_capped_targets_within_tolerance(spark, sample_tables):
    rows = read_rows(sample_tables, "documents", "doc_id", "text", "source")
    doc_sizes = {doc_id: len(brute_force.words(text)) for doc_id, text, _ in rows}
    source_sizes = Counter()
    for doc_id, _, source in rows:
        source_sizes[source] += doc_sizes[doc_id]
    source_weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    targets = brute_force.compute_capped_targets(source_sizes, source_weights, 1.5, 2)

    actual = source_mix(spark, sample_tables).collect()
    expected = [
        (i, doc_sizes[i], source_sizes[source], targets[source])
        for i, _, source in rows
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(0 <= row.taken <= 2 * row.size for row in actual)
    sampled_sizes = {
        source: sum(row.taken for row in actual if row.source == source)
        for source in source_sizes
    }
    assert sampled_sizes == pytest.approx(targets, rel=0.002)
