"""Near-duplicate clustering with SimHash fingerprints and deletion-variant signatures.

Fingerprints within Hamming distance d differ by at most one bit in one of d // 2 + 1 segments.
Fingerprints that share a segment value form a *bucket*. Each bucket is indexed under every variant
of that value with one wildcard bit, and an equi-join on the variants pairs up buckets that differ
by one bit. These candidate pairs are then verified on all 64 bits.

For even d, the last segment needs no wildcard: if all the others differ by two bits, it must match
exactly. It is then made shorter, so that all segments yield about as many false positives.

Identical fingerprints are deduplicated before the join, large buckets are split into bounded
chunks, and tasks emit only a spanning forest of the verified pairs. This avoids materializing all
pairs in a cluster.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortstats.functions.sql import array_of, literals, named_struct
from cohortstats.llm.buffers import positions_within_runs
from cohortstats.llm.components import connected_components
from cohortstats.llm.documents import (
    ID_NULLS_LAST,
    DOCUMENT_KEY,
    select_texts_with_hash,
    repeat_documents,
)
from cohortstats.llm.tasks import Batches, replace_column, map_partitions, map_texts
from cohortstats.operators.frames import aggregate, with_columns, project
from cohortstats.operators.skew import join_group_lookup
from cohortstats.sources.workspace import materialize

HASH_SEED = 42
MAX_CHUNK_SIZE = 1024

_PAIR_BATCH_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint_texts(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the SimHash ``fingerprint`` (a long) for each row.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on
    ASCII whitespace, and only A-Z are lowercased. A text with too few words is a single shingle.
    Null texts and texts with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        bits = np.array(
            [_majority_bits(text.lower().split(), shingle_words) for text in texts]
        )
        fingerprints = np.packbits(bits.ravel(), bitorder="little").view("<i8")
        return replace_column(batch, "text", fingerprint=fingerprints)

    schema = "doc_id long, text_hash long, fingerprint long"
    return map_texts(select_texts_with_hash(docs), fingerprint_batch, schema)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, chunk_size: int = MAX_CHUNK_SIZE
) -> DataFrame:
    """Return edges ``a, b`` that transitively connect fingerprints within ``max_distance`` bits."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    bounds, wildcard_counts = _plan_segments(max_distance)
    chunks = materialize(_build_bucket_chunks(fingerprints, bounds, chunk_size))

    # A variant's join key is the value with the wildcard bit cleared. Bit -1 means no wildcard.
    last_bit = f"array({literals(wildcard_counts)})[segment] - 1"
    variants = with_columns(chunks, bit=f"explode(sequence(-1, {last_bit}))")
    keyed = with_columns(
        variants, variant="if(bit < 0, value, value & ~shiftleft(1L, bit))"
    )
    left = keyed.filter("variant = value").alias("x")
    right = keyed.filter("variant != value OR bit < 0").alias("y")
    is_unique_pair = (
        "bit >= 0 OR x.chunk < y.chunk OR x.chunk = y.chunk AND size(x.members) > 1"
    )
    distance_lower_bound = "bit_count(x.ones & y.zeros | x.zeros & y.ones)"
    candidates = left.join(right, ["segment", "bit", "variant"]).filter(
        f"({is_unique_pair}) AND {distance_lower_bound} <= {max_distance}"
    )
    members = project(candidates, [], a="x.members", b="y.members")
    return map_partitions(
        members,
        partial(_verify_candidates, max_distance=max_distance),
        "a long, b long",
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the output of ``fingerprint_texts`` with each row's near-duplicate cluster.

    Clusters are connected components of fingerprints at most ``max_distance`` bits apart.
    ``component_id`` is the cluster's smallest ``doc_id``, and is null only if all its IDs are.
    ``is_first`` flags that document, including any duplicate rows of it. Texts with no words are
    clustered like any others.
    """
    hashed = materialize(fingerprint_texts(docs, shingle_words))
    sort_key = named_struct(place=ID_NULLS_LAST, doc_id="doc_id", text_hash="text_hash")
    distinct = materialize(
        aggregate(hashed, ["fingerprint"], earliest=f"min({sort_key})")
    )
    components = connected_components(link_fingerprints(distinct, max_distance))
    joined = distinct.join(components, F.expr("fingerprint = node"), "left")
    members = materialize(
        with_columns(joined, component="coalesce(component, fingerprint)")
    )
    leaders = aggregate(members, ["component"], leader="min(earliest)")
    lookup = project(
        join_group_lookup(members, leaders, ["component"]), ["fingerprint", "leader"]
    )
    return project(
        join_group_lookup(hashed, lookup, ["fingerprint"]),
        [*DOCUMENT_KEY, "fingerprint"],
        component_id="leader.doc_id",
        is_first="doc_id <=> leader.doc_id AND text_hash = leader.text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
):
    """Keep one unmodified row of ``docs`` per cluster: the one with the smallest ``doc_id``."""
    clusters = group_near_duplicates(docs, shingle_words, max_distance)
    return repeat_documents(
        docs, project(clusters.filter("is_first"), DOCUMENT_KEY).distinct()
    )


def _plan_segments(max_distance: int) -> tuple[list[int], list[int]]:
    """Return the segments' bit boundaries and the number of wildcard variants per segment."""
    # Use at least two segments, so that a value and its variants fit in a positive long.
    num_segments = max(max_distance // 2 + 1, 2)
    last_is_exact = max_distance <= 2 * (num_segments - 1)
    width_reduction = (64 // num_segments).bit_length() if last_is_exact else 0
    bounds = [
        *((64 + width_reduction) * i // num_segments for i in range(num_segments)),
        64,
    ]
    *widths, last_width = (high - low for low, high in pairwise(bounds))
    return bounds, [*widths, 0 if last_is_exact else last_width]


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shifted = (
            words[i : i + _SHINGLE_BATCH_SIZE] for i in range(start, start + width)
        )
        hashes = [
            xxh64_intdigest(shingle, HASH_SEED)
            for shingle in map(b" ".join, zip(*shifted))
        ]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > num_shingles


def _build_bucket_chunks(
    fingerprints: DataFrame, bounds: list[int], chunk_size: int
) -> DataFrame:
    """Return each bucket chunk's ``members`` and masks of their shared ``ones`` and ``zeros``."""
    values = array_of(
        f"shiftrightunsigned(fingerprint, {low}) & {2 ** (high - low) - 1}L"
        for low, high in pairwise(bounds)
    )
    bucket_key = ["segment", "value"]
    bucketed = fingerprints.selectExpr(
        "fingerprint", f"posexplode({values}) AS (segment, value)"
    )
    chunk_counts = aggregate(
        bucketed, bucket_key, chunks=f"ceil(count(*) / {chunk_size})"
    )
    joined = join_group_lookup(
        bucketed, materialize(chunk_counts.filter("chunks > 1")), bucket_key
    )
    return aggregate(
        with_columns(joined, chunk="pmod(xxhash64(fingerprint), coalesce(chunks, 1))"),
        [*bucket_key, "chunk"],
        members="collect_list(fingerprint)",
        ones="bit_and(fingerprint)",
        zeros="bit_and(~fingerprint)",
    )


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    """Compare all ``a`` x ``b`` pairs in bounded chunks and yield a spanning forest of matches."""
    for batch in batches:
        left, right = (batch[side].flatten().to_numpy() for side in "ab")
        left_counts, right_counts = (
            batch[side].value_lengths().to_numpy() for side in "ab"
        )
        fanout = right_counts.repeat(left_counts)
        right_offsets = (np.cumsum(right_counts) - right_counts).repeat(left_counts)
        chunk_starts = np.flatnonzero(
            np.diff(np.cumsum(fanout) // _PAIR_BATCH_SIZE, prepend=-1)
        )
        forest = np.empty((2, 0), np.int64)
        for chunk in map(slice, chunk_starts, [*chunk_starts[1:], None]):
            a = left[chunk].repeat(fanout[chunk])
            b = right[
                right_offsets[chunk].repeat(fanout[chunk])
                + positions_within_runs(fanout[chunk])
            ]
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            forest = _spanning_forest(np.hstack([forest, [a[is_match], b[is_match]]]))
        yield pa.record_batch(list(forest), names=["a", "b"])


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]
