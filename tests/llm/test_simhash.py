"""Tests for SimHash fingerprints, near-duplicate edges and connected components."""

import random
from itertools import combinations

import pytest

from cohortstats.llm.components import connected_components
from cohortstats.llm.queries import near_duplicate_groups
from cohortstats.llm.simhash import (
    drop_near_duplicates,
    fingerprint_texts,
    link_fingerprints,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows, create_dataframe


def generate_clustered_fingerprints(
    rng: random.Random, n_clusters: int, samples_per_cluster: int, max_flips: int
) -> set[int]:
    """Generate signed 64-bit fingerprints clustered around random centres."""
    fingerprints = set()
    for centre in (rng.getrandbits(64) for _ in range(n_clusters)):
        for _ in range(samples_per_cluster):
            flipped_bits = rng.sample(range(64), rng.randint(0, max_flips))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    return fingerprints


def test_edge_case_fingerprints_match_brute_force(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_IDS,
        (50, "two words"),
        (51, "a b c d e"),
        (52, "ab " * 70_000),
    ]
    actual = fingerprint_texts(documents(spark, rows)).collect()
    expected = [(doc_id, brute_force.simhash(text)) for doc_id, text in rows]
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64) for row in actual], expected
    )


@pytest.mark.parametrize(
    ("distance", "chunk_members"), [(4, 1024), (4, 2), (1, 3), (7, 5)]
)
def test_edges_form_same_components_as_all_pairs_comparison(
    spark, distance, chunk_members
):
    rng = random.Random(distance)
    fingerprints = generate_clustered_fingerprints(
        rng, 250, 3, distance + 1
    ) | generate_clustered_fingerprints(rng, 2, 100, distance + 2)
    df = create_dataframe(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    edges = link_fingerprints(df, distance, chunk_members).collect()
    assert brute_force.groups(fingerprints, edges) == brute_force.hamming_groups(
        fingerprints, distance
    )


@pytest.mark.parametrize("distance", [2, 3, 4])
def test_links_pairs_regardless_of_which_bits_differ(spark, distance):
    rng = random.Random(distance)
    bits = [0, 1, 22, 23, 24, 31, 32, 34, 35, 45, 46, 47, 63]
    pairs = []
    for flipped_bits in combinations(bits, distance):
        fp = rng.getrandbits(64)
        pairs.append(
            sorted([fp - 2**63, (fp ^ sum(1 << bit for bit in flipped_bits)) - 2**63])
        )
    df = create_dataframe(
        spark, [(fp,) for pair in pairs for fp in pair], "fingerprint long"
    )
    edges = link_fingerprints(df, distance).selectExpr("least(a, b)", "greatest(a, b)")
    assert_same_rows(edges.distinct(), pairs)


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    fingerprints = generate_clustered_fingerprints(random.Random(1), 1, 9000, 2)
    edges = link_fingerprints(
        create_dataframe(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    ).collect()
    assert len(brute_force.groups(fingerprints, edges)) == 1
    assert len(fingerprints) > 1500 and len(edges) < 10 * len(fingerprints)


def test_connected_components_handles_chains_stars_and_cycles(spark_at_scale):
    edges = [
        *((i, i + 1) for i in range(60)),
        *((-1, -i) for i in range(2, 300)),
        (700, 701),
    ]
    edges_df = create_dataframe(
        spark_at_scale, [*edges, (701, 700), (5, 5)], "a long, b long"
    )
    actual = connected_components(edges_df).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(row.node for row in actual) == sorted(nodes)
    assert brute_force.groups(nodes, actual) == brute_force.groups(nodes, edges)
    assert len({row.component for row in actual}) == 3


def test_keeps_exactly_one_row_per_near_duplicate_group(spark_at_scale):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    expected = [(2, f"{text} appended"), (None, other_text), (8, None)]
    duplicates = [
        expected[0],
        (None, text),
        (None, other_text),
        (9, " "),
        *((i, text) for i in range(10, 60)),
    ]
    result = drop_near_duplicates(documents(spark_at_scale, duplicates + expected))
    assert_same_rows(result, documents(spark_at_scale, expected).collect())


def test_sample_corpus_matches_brute_force(spark, sample_tables):
    rows = read_rows(sample_tables, "documents", "doc_id", "text")
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in rows}
    expected = []
    for group in brute_force.hamming_groups(fingerprints.values(), 4):
        members = [doc_id for doc_id, fp in fingerprints.items() if fp in group]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(members)) for doc_id in members
        ]
    assert_same_rows(near_duplicate_groups(spark, sample_tables), expected)
