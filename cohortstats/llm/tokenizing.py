"""Batch text encoding with a Hugging Face ``tokenizers`` file."""

import json
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cohortstats.llm.buffers import TextBuffer, to_binary_array, byte_class

# The leading bytes of all UTF-8 whitespace characters, plus ASCII control characters.
_WHITE_SPACE_LEAD_BYTES = {*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3}
_GAPS, _MARKS = " \n", ".,;:!?#$%&*"

_MAX_CACHE_BYTES = 24 * 1024 * 1024
_PIECE_BATCH_SIZE = 1024
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


class TextEncoder:
    """A faster encoder with ids identical to ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer never merges a word with the text before its leading whitespace,
    or a letter with punctuation. Texts can therefore be split at those boundaries, and each piece
    is encoded only on a cache miss. For other tokenizers, texts are not split.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        config = json.loads(definition)
        added_token_lead_bytes = {
            token["content"].encode()[0] for token in config["added_tokens"]
        }
        self._can_cut = _is_plain_byte_level(config)
        self._opens_word = byte_class(
            set(range(256)) - _WHITE_SPACE_LEAD_BYTES - added_token_lead_bytes
        )
        self._seen = pa.array([], pa.binary())
        self._seen_ids = pa.array([], _TOKEN_IDS_TYPE)

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        texts = TextBuffer(column)
        split_offsets = self._cuts(texts)
        pieces = to_binary_array(texts.data, split_offsets).dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_offsets, texts.bounds)],
        )

    def _cuts(self, texts: TextBuffer) -> np.ndarray:
        is_boundary = np.zeros(len(texts.data), bool)
        if self._can_cut:
            char_classes = (_GAPS, string.ascii_letters, _MARKS)
            is_space, is_letter, is_punct = (
                texts.flags(byte_class(chars.encode())) for chars in char_classes
            )
            is_boundary[:-1] = is_space[:-1] & texts.flags(self._opens_word)[1:]
            is_boundary[1:] |= is_letter[:-1] & is_punct[1:]
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return token ids for distinct pieces. A full cache evicts the newest (likely rarest) entries."""
        piece_indices = pc.index_in(self._seen, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices.drop_null().to_numpy()] = np.flatnonzero(
            piece_indices.is_valid()
        )
        cache_misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._seen) + np.arange(
            len(cache_misses)
        )
        self._seen = pa.concat_arrays([self._seen, cache_misses])
        self._seen_ids = pa.concat_arrays(
            [self._seen_ids, *self._encode_each(cache_misses)]
        )
        ids = self._seen_ids.take(cache_indices)
        while self._seen.nbytes + self._seen_ids.nbytes > _MAX_CACHE_BYTES:
            n_retained = len(self._seen) * 3 // 4
            self._seen, self._seen_ids = (
                self._seen[:n_retained],
                self._seen_ids[:n_retained],
            )
        return ids

    def _encode_each(self, pieces: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(pieces), _PIECE_BATCH_SIZE):
            batch = pieces.slice(start, _PIECE_BATCH_SIZE).to_pylist()
            texts = [piece.decode(errors="replace") for piece in batch]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            yield pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per process."""
    return TextEncoder(definition)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(
            token["rstrip"] or {*token["content"]} & {*_GAPS, *_MARKS}
            for token in added_tokens
        )
    )
