"""Exact substring deduplication across documents, using suffix arrays.

A *window* is the first ``min_length`` bytes of a suffix. Its *anchor* (minimizer) is the
fixed-length substring with the smallest hash, so equal windows have equal anchors. Adjacent windows
usually share an anchor and are shuffled together as one *context*, partitioned by that anchor.

1. Blocks send their anchor counts, and reducers reply with the anchors that occur more than once.
   Windows with any other anchor are unique, so their text is never sent.
2. Blocks send the distinct contexts of those anchors. Each reducer builds a suffix array of its
   contexts, in which equal windows are adjacent, and replies with those found in an earlier
   document.
3. Blocks remove those windows.

Hashes are only used for routing; equality is checked on the bytes. To avoid reducer skew, the
contexts of a hot anchor are split into single windows and partitioned by a hash of the full window.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from cohortstats.llm.blocks import (
    BLOCK_BYTES,
    PACKET_SCHEMA,
    TextBlocks,
    answer,
    hash_to_reducer,
    pack,
    unpack_block_state,
    unpack,
    pack_block_state,
)
from cohortstats.llm.buffers import (
    TextBuffer,
    to_binary_array,
    lengths_to_offsets,
    sliding_uint64_view,
    positions_within_runs,
    splitmix64,
    to_struct_lists,
)
from cohortstats.llm.documents import MAX_DOC_ID, select_texts
from cohortstats.llm.suffix_sorting import sort_suffixes

HOT_ANCHOR_THRESHOLD = 4096

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
_ANCHOR_COUNT_DTYPE = np.dtype([("tag", "u4"), ("count", "u2")])
_SHARED_ANCHOR_DTYPE = np.dtype([("tag", "u4"), ("hot", "?")])
_OCCURRENCE_DTYPE = np.dtype([("gap", "u4"), ("windows", "u1"), ("back", "u4")])
_MATCH_MASK_DTYPE = np.dtype([("occurrence", "u4"), ("mask", "u4")])

# A match mask has one bit for each window in a context.
_MAX_WINDOWS = 32

# Number of windows or contexts processed per chunk.
_STRIDE = 1 << 17

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor_count: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every ``min_length``-byte substring found in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte
    offsets, end exclusive) and the ``kept`` bytes, which may contain partial multi-byte characters.
    Substrings are matched against the original input and never cross document boundaries.
    ``block_bytes`` and ``hot_anchor_count`` only affect performance.

    Repeats within a text or between rows with the same ``doc_id`` are ignored. Null IDs sort last.
    Nothing is removed from null, empty or short texts, and long texts are processed whole.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    blocks = TextBlocks(select_texts(docs), block_bytes)
    search = _DuplicateSubstringSearch(min_length, blocks.count, hot_anchor_count)
    shared_anchors = answer(
        blocks.send(search.announce_anchors), search.find_shared_anchors
    )
    contexts = blocks.receive(shared_anchors, search.send_contexts, PACKET_SCHEMA)
    return blocks.receive(
        answer(contexts, search.find_repeats), search.cut_repeats, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _DuplicateSubstringSearch:
    """The block-side and reducer-side stages of the search, in execution order."""

    length: int
    home_count: int
    hot_count: int

    @property
    def anchor_length(self) -> int:
        return max(8, (self.length - _MAX_WINDOWS + 8) // 8 * 8)

    @property
    def max_windows(self) -> int:
        return self.length - self.anchor_length + 1

    @property
    def context_length(self) -> int:
        return self.length + self.max_windows - 1

    @property
    def context_layout(self) -> np.dtype:
        """Context record dtype. ``content`` is a one-byte window count, then zero-padded text."""
        content = ("content", "u1", 1 + self.context_length)
        return np.dtype([("occurrence", "u4"), ("doc_id", "i8"), content])

    def announce_anchors(self, block: int, rows: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            self._contexts(TextBuffer(rows["text"]))[2], return_counts=True
        )
        counts = np.minimum(counts, np.iinfo(np.uint16).max)
        return pack(
            block,
            keys >> 32,
            _ANCHOR_COUNT_DTYPE,
            tag=keys & _LOW_32_BITS_MASK,
            count=counts,
        )

    def find_shared_anchors(self, reducer: int, packets: pa.Table) -> pa.Table:
        blocks, anchors = unpack(packets, _ANCHOR_COUNT_DTYPE)
        inverse = np.unique(anchors["tag"], return_inverse=True)[1]
        totals = np.bincount(inverse, anchors["count"])[inverse]
        shared = totals > 1
        hot = totals[shared] >= self.hot_count
        return pack(
            reducer,
            blocks[shared],
            _SHARED_ANCHOR_DTYPE,
            tag=anchors["tag"][shared],
            hot=hot,
        )

    def send_contexts(self, block: int, rows: pa.Table, packets: pa.Table) -> pa.Table:
        texts = TextBuffer(rows["text"])
        doc_ids = _doc_ids(rows)
        offsets, window_counts, reducers = self._shared_contexts(texts, packets)
        padded = np.pad(texts.data, (0, self.context_length))
        outgoing = []
        backrefs = np.zeros(len(offsets), np.int64)
        for start in range(0, len(offsets), _STRIDE):
            chunk = slice(start, start + _STRIDE)
            content = self._content(padded, offsets[chunk], window_counts[chunk])
            # Rows are sorted by doc_id, so only the first occurrence of a context needs to be sent.
            distinct, inverse = _distinct_rows(content)
            backrefs[chunk] = np.arange(len(inverse)) - distinct[inverse]
            indices = start + distinct
            fields = {
                "occurrence": indices,
                "doc_id": doc_ids[texts.row_at(offsets[indices])],
            }
            outgoing.append(
                pack(
                    block,
                    reducers[indices],
                    self.context_layout,
                    content=content[distinct],
                    **fields
                )
            )
        gaps = np.diff(offsets, prepend=0)
        state = pack_block_state(
            block, _OCCURRENCE_DTYPE, gap=gaps, windows=window_counts, back=backrefs
        )
        return pa.concat_tables([*outgoing, state])

    def find_repeats(self, reducer: int, packets: pa.Table) -> pa.Table:
        blocks, contexts = unpack(packets, self.context_layout)
        distinct, inverse = _distinct_rows(contexts["content"])
        content = contexts["content"][distinct]
        min_doc_ids = np.full(len(distinct), MAX_DOC_ID)
        np.minimum.at(min_doc_ids, inverse, contexts["doc_id"])

        context, shift = np.nonzero(np.arange(self.max_windows) < content[:, :1])
        starts = context * content.shape[1] + 1 + shift
        order, runs = sort_suffixes(content.ravel(), starts, self.length)
        run_min_id = np.minimum.reduceat(min_doc_ids[context[order]], runs)
        earliest = np.full((len(distinct), _MAX_WINDOWS), MAX_DOC_ID)
        earliest[context[order], shift[order]] = run_min_id.repeat(
            np.diff(runs, append=len(order))
        )

        is_duplicate = earliest[inverse] < contexts["doc_id"][:, None]
        masks = np.packbits(is_duplicate.ravel(), bitorder="little").view("<u4")
        matched = masks != 0
        occurrences = contexts["occurrence"][matched]
        return pack(
            reducer,
            blocks[matched],
            _MATCH_MASK_DTYPE,
            occurrence=occurrences,
            mask=masks[matched],
        )

    def cut_repeats(self, block: int, rows: pa.Table, packets: pa.Table) -> pa.Table:
        texts = TextBuffer(rows["text"])
        offsets = self._repeated_windows(texts, _doc_ids(rows), packets)
        row = texts.row_at(offsets)
        new_span = (np.diff(offsets, prepend=0) > self.length) | (
            np.diff(row, prepend=-1) > 0
        )
        starts = offsets[new_span]
        ends = offsets[np.roll(new_span, -1)] + self.length
        row = row[new_span]

        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=texts.size
        )
        kept = texts.data[: texts.size][
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, texts.bounds)
        ]
        doc_starts = texts.bounds[row]
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_bytes": np.diff(texts.bounds),
                "spans": to_struct_lists(
                    row, len(texts), start=starts - doc_starts, end=ends - doc_starts
                ),
                "kept": to_binary_array(kept, texts.bounds - removed_before),
            }
        )

    def _contexts(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each context's start offset, window count and key (reducer ID and 32-bit tag)."""
        words = sliding_uint64_view(texts.data)
        total_windows = max(texts.size - self.length + 1, 0)
        offset_chunks = [np.empty(0, np.int64)]
        anchor_chunks = [np.empty(0, np.int64)]
        for start in range(0, total_windows, _STRIDE):
            end = min(start + _STRIDE, total_windows) + self.max_windows - 1
            word_arrays = (
                words[start + i : end + i] for i in range(0, self.anchor_length, 8)
            )
            sort_keys = (_folded(word_arrays) & ~_LOW_32_BITS_MASK) | np.arange(
                start, end, dtype=np.uint64
            )
            minimizers = _sliding_minimum(sort_keys, self.max_windows)
            run_starts = np.flatnonzero(
                np.append(True, minimizers[1:] != minimizers[:-1])
            )
            offset_chunks.append(start + run_starts)
            anchor_chunks.append(
                (minimizers[run_starts] & _LOW_32_BITS_MASK).astype(np.int64)
            )
        offsets = np.concatenate(offset_chunks)
        anchor_offsets = np.concatenate(anchor_chunks)

        row = texts.row_at(anchor_offsets)
        end = offsets + np.diff(offsets, append=total_windows)
        offsets = np.maximum(offsets, texts.bounds[row])
        window_counts = (
            np.minimum(end, texts.bounds[row + 1] - self.length + 1) - offsets
        )
        valid = window_counts > 0
        hashes = _hash_substrings(texts, anchor_offsets[valid], self.anchor_length)
        keys = (hash_to_reducer(hashes, self.home_count) << 32) | (
            hashes & _LOW_32_BITS_MASK
        )
        return offsets[valid], window_counts[valid], keys

    def _shared_contexts(
        self, texts: TextBuffer, packets: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return the start offset, window count and reducer of each candidate duplicate context."""
        reducers, anchors = unpack(packets, _SHARED_ANCHOR_DTYPE)
        shared_keys = (reducers.astype(np.uint64) << 32) | anchors["tag"]
        offsets, window_counts, keys = self._contexts(texts)
        shared = np.isin(keys, shared_keys)
        offsets = offsets[shared]
        window_counts = window_counts[shared]
        keys = keys[shared]

        hot = np.isin(keys, shared_keys[anchors["hot"]])
        num_splits = np.where(hot, window_counts, 1)
        offsets = offsets.repeat(num_splits) + positions_within_runs(num_splits)
        reducers = (keys >> 32).repeat(num_splits)
        is_split = hot.repeat(num_splits)
        reducers[is_split] = hash_to_reducer(
            _hash_substrings(texts, offsets[is_split], self.length), self.home_count
        )
        return offsets, (window_counts // num_splits).repeat(num_splits), reducers

    def _content(
        self, data: np.ndarray, offsets: np.ndarray, window_counts: np.ndarray
    ) -> np.ndarray:
        text = sliding_window_view(data, self.context_length)[offsets]
        text *= (
            np.arange(self.context_length) < (window_counts + self.length - 1)[:, None]
        )
        return np.column_stack([window_counts.astype(np.uint8), text])

    def _repeated_windows(
        self, texts: TextBuffer, doc_ids: np.ndarray, packets: pa.Table
    ) -> np.ndarray:
        """Return the start offsets of windows found in an earlier document in any block."""
        occurrences = unpack_block_state(packets, _OCCURRENCE_DTYPE)
        matches = unpack(packets, _MATCH_MASK_DTYPE)[1]
        offsets = np.cumsum(occurrences["gap"], dtype=np.int64)
        first_idx = np.arange(len(offsets)) - occurrences["back"]
        masks = np.zeros(len(offsets), np.int64)
        masks[matches["occurrence"]] = matches["mask"]
        context_doc_ids = doc_ids[texts.row_at(offsets)]
        full_masks = (1 << occurrences["windows"].astype(np.int64)) - 1
        masks = np.where(
            context_doc_ids > context_doc_ids[first_idx], full_masks, masks[first_idx]
        )
        is_duplicate = np.zeros(texts.size, bool)
        for shift in range(self.max_windows):
            is_duplicate[offsets[(masks >> shift) & 1 == 1] + shift] = True
        return np.flatnonzero(is_duplicate)


def _doc_ids(rows: pa.Table) -> np.ndarray:
    return rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy()


def _folded(word_arrays) -> np.ndarray:
    """Compute a fast element-wise hash of uint64 arrays. Only the upper 32 bits are well mixed."""
    hashes = np.uint64(1)
    for words in word_arrays:
        hashes = (hashes ^ (hashes >> 29) ^ words) * _MULTIPLIER
    return hashes


def _hash_substrings(texts: TextBuffer, starts: np.ndarray, length: int) -> np.ndarray:
    words = sliding_uint64_view(texts.data)
    return splitmix64(
        _folded(words[starts + min(i, length - 8)] for i in range(0, length, 8))
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row and the inverse indices, as in ``np.unique``."""
    rows = to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
    inverse = rows.dictionary_encode().indices.to_numpy()
    return np.unique(inverse, return_index=True)[1], inverse
