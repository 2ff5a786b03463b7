"""Contiguous UTF-8 text buffers for vectorized numpy processing without per-word loops."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cohortstats.llm.documents import WHITE_SPACE

# Keeps an 8-byte read in bounds at any text offset. Spaces are never part of a word.
_PADDING = b" " * 8

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: Iterable[int]) -> bytes:
    """Build a translation table that maps member bytes to 1 and all others to 0."""
    members = set(members)
    return bytes(byte in members for byte in range(256))


NOT_WHITE_SPACE = byte_class(set(range(256)) - set(WHITE_SPACE.encode()))
_UTF8_START_BYTES = byte_class([*range(0x80), *range(0xC0, 0x100)])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each 64-bit value with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def count_per_run(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view whose element ``i`` is ``data[i:i + 8]`` interpreted as a uint64."""
    return np.ndarray((len(data) - 7,), f"{byte_order}u8", data, strides=(1,))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_struct_lists(
    row_indices: np.ndarray, row_count: int, /, **fields: np.ndarray
) -> pa.Array:
    """Build one list of structs per row. Items must be sorted by ``row_indices``."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    items = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, items)


class TextBuffer:
    """A text column stored contiguously. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower: bool = False):
        """Load a column, treating nulls as empty. ``lower`` lowercases ASCII letters only."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, content = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        raw = content[offsets[0] : offsets[-1]].to_pybytes() + _PADDING
        self.raw = raw.lower() if lower else raw
        self.data = np.frombuffer(self.raw, np.uint8)
        self.bounds = offsets - offsets[0]
        self.size = int(self.bounds[-1])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def flags(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.raw.translate(class_table), bool)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a ``byte_class``."""
        mask = self.flags(class_table)
        offsets = self.bounds.tolist()
        counts = (
            np.count_nonzero(mask[start:end])
            for start, end in zip(offsets, offsets[1:])
        )
        return np.fromiter(counts, np.int64, len(self))

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract byte ranges as an Arrow array. Ranges must be sorted and must not overlap."""
        offsets = np.append(np.column_stack([starts, ends]), self.size)
        return to_binary_array(self.data, offsets).take(
            np.arange(0, 2 * len(starts), 2)
        )

    def row_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte offset."""
        return np.searchsorted(self.bounds, offsets, "right") - 1

    def characters_before(self, offsets: np.ndarray) -> np.ndarray:
        """Count the code points from the start of the buffer up to each byte offset."""
        return offsets - np.searchsorted(
            np.flatnonzero(~self.flags(_UTF8_START_BYTES)), offsets
        )

    def words(self, class_table: bytes = NOT_WHITE_SPACE) -> "Words":
        """Tokenize into maximal runs of ``byte_class`` bytes, never crossing a text boundary."""
        in_word = self.flags(class_table)[: self.size]
        prev_in_word = np.append(False, in_word)
        next_in_word = np.append(in_word, False)
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in ``texts``. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.ends - self.starts

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def heads(self) -> np.ndarray:
        """Return each word's prefix of up to 8 bytes as a little-endian uint64."""
        return (
            sliding_uint64_view(self.texts.data)[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )

    def tails(self, max_bytes: int) -> np.ndarray:
        """Return each word's suffix of up to ``max_bytes`` (at most 8) as a little-endian uint64."""
        suffix_lengths = np.minimum(self.lengths, max_bytes)
        return (
            sliding_uint64_view(self.texts.data)[self.ends - suffix_lengths]
            & _LOW_BYTE_MASKS[suffix_lengths]
        )

    def hashes(self) -> np.ndarray:
        """Return a platform-independent 64-bit hash of each whole word."""
        chunk_counts = (self.lengths + 7) // 8
        chunk_indices = positions_within_runs(chunk_counts)
        starts = np.repeat(self.starts, chunk_counts) + 8 * chunk_indices
        remaining_bytes = np.repeat(self.ends, chunk_counts) - starts
        chunks = (
            sliding_uint64_view(self.texts.data)[starts]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        chunk_hashes = splitmix64(
            chunks + splitmix64(remaining_bytes.astype(np.uint64))
        )
        return np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1])

    def codes(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return (indices, dictionary)."""
        encoded = self.texts.excerpts(self.starts, self.ends).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
