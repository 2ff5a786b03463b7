"""Count the words of a corpus and encode each text as language model symbols.

The vocabulary grows with the corpus, so it is never collected or broadcast. Each block shuffles
its word counts to reducers and receives the global totals. Words are keyed by a 64-bit hash.

A *symbol* is one of a fixed number of word classes. It is hashed from a word's first two bytes,
last three bytes and length, so frequent short words usually get a unique symbol, while long words
of the same shape share one. End-of-text and unknown words have reserved symbols.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortstats.llm.blocks import (
    BLOCK_BYTES,
    TextBlocks,
    answer,
    hash_to_reducer,
    pack,
    unpack,
)
from cohortstats.llm.buffers import (
    TextBuffer,
    to_binary_array,
    count_per_run,
    splitmix64,
)

SYMBOL_COUNT = 2**15
END, UNKNOWN = 0, 1
SYMBOL_DTYPE = np.dtype("<u2")

_ENCODED_SCHEMA = (
    "doc_id long, training boolean, n_tokens long, n_known long, log_counts double, "
    "symbols binary, new_symbols binary"
)
_WORD_COUNT_DTYPE = np.dtype([("word", "u8"), ("count", "u4")])
_TOTAL_COUNT_DTYPE = np.dtype([("count", "i8"), ("introduce", "?")])


def encode_texts(
    rows: DataFrame, smoothing: float, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Encode ``doc_id, text, training`` rows using the token counts of all training rows.

    Texts are ASCII-lowercased, split on ASCII whitespace, and terminated with an end token.
    Each output row has ``doc_id``; ``training``; ``n_tokens``; ``n_known``, the number of
    in-vocabulary tokens; ``log_counts``, the sum of log10(count + ``smoothing``); the tokens'
    ``symbols``; and ``new_symbols``, which across all rows holds exactly one symbol per
    vocabulary word.
    """
    blocks = TextBlocks(rows, block_bytes)
    lookup = _VocabularyLookup(blocks.count, smoothing)
    totals = answer(blocks.send(lookup.send_counts), lookup.sum_counts)
    return blocks.receive(totals, lookup.encode, _ENCODED_SCHEMA)


def unpack_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's concatenated symbols and the number of symbols in each row."""
    packed = TextBuffer(column)
    return (
        packed.data[: packed.size].view(SYMBOL_DTYPE),
        np.diff(packed.bounds) // SYMBOL_DTYPE.itemsize,
    )


class _BlockTokens:
    """A block's dictionary-encoded tokens: ``code`` indexes into the sorted ``distinct`` hashes."""

    def __init__(self, rows: pa.Table):
        self._words = TextBuffer(rows["text"], lower=True).words()
        self.bounds = self._words.bounds + np.arange(len(rows) + 1)
        encoded = pa.array(self._with_ends(self._words.hashes())).dictionary_encode()
        self.distinct, rank = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        self.code = rank[encoded.indices.to_numpy()]

    def symbols(self) -> np.ndarray:
        words = self._words
        capped_lengths = np.minimum(words.lengths, 6).astype(np.uint64)
        word_shapes = (words.heads() << 48) | (capped_lengths << 24) | words.tails(3)
        return self._with_ends(splitmix64(word_shapes) % (SYMBOL_COUNT - 2) + 2).astype(
            SYMBOL_DTYPE
        )

    def _with_ends(self, values: np.ndarray) -> np.ndarray:
        return np.insert(values, self._words.bounds[1:], END)


@dataclass(frozen=True)
class _VocabularyLookup:
    """The map, reduce and encode steps of the vocabulary lookup, in execution order."""

    home_count: int
    smoothing: float

    def send_counts(self, block_id: int, rows: pa.Table) -> pa.Table:
        tokens = _BlockTokens(rows)
        is_training = rows["training"].to_numpy().repeat(np.diff(tokens.bounds))
        counts = np.bincount(tokens.code[is_training], minlength=len(tokens.distinct))
        reducer_ids = hash_to_reducer(tokens.distinct, self.home_count)
        return pack(
            block_id, reducer_ids, _WORD_COUNT_DTYPE, word=tokens.distinct, count=counts
        )

    def sum_counts(self, reducer_id: int, messages: pa.Table) -> pa.Table:
        """Sum counts per word and reply in request order, so word hashes need not be sent back."""
        block_ids, requests = unpack(messages, _WORD_COUNT_DTYPE)
        codes = pa.array(requests["word"].copy()).dictionary_encode().indices.to_numpy()
        totals = np.bincount(codes, requests["count"])[codes]
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        return pack(
            reducer_id,
            block_ids,
            _TOTAL_COUNT_DTYPE,
            count=totals,
            introduce=is_first & (totals > 0),
        )

    def encode(self, block_id: int, rows: pa.Table, messages: pa.Table) -> pa.Table:
        tokens = _BlockTokens(rows)
        totals = unpack(messages, _TOTAL_COUNT_DTYPE)[1]
        is_known = (totals["count"] > 0)[tokens.code]
        log_counts = np.log10(totals["count"] + self.smoothing)[tokens.code]
        symbols = np.where(is_known, tokens.symbols(), UNKNOWN)
        position_by_word = np.empty(len(totals), np.int64)
        position_by_word[tokens.code] = np.arange(len(tokens.code))
        new_word_positions = np.sort(position_by_word[totals["introduce"]])
        new_symbols = to_binary_array(
            symbols[new_word_positions],
            np.searchsorted(new_word_positions, tokens.bounds),
        )
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "training": rows["training"],
                "n_tokens": np.diff(tokens.bounds),
                "n_known": count_per_run(is_known, tokens.bounds),
                "log_counts": np.add.reduceat(log_counts, tokens.bounds[:-1]),
                "symbols": to_binary_array(symbols, tokens.bounds),
                "new_symbols": new_symbols,
            }
        )
