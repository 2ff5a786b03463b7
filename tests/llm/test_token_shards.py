"""Tests for tokenization and round trips through Arrow token shards."""

import os
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortstats.llm.queries import token_checksums, get_tokenizer_path
from cohortstats.llm.token_shards import (
    Layout,
    TokenShard,
    read_token_documents,
    write_token_shards,
)
from cohortstats.llm.tokenizing import TextEncoder
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_rows
from tests.support import assert_same_rows

TINY_SHARDS = Layout(
    70_000, sequence_length=7, batch_sequences=9, shard_tokens=99, piece_bytes=900
)
FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u3000as'1.!<é漢😀",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


@cache
def encoders(name: str) -> tuple[Tokenizer, TextEncoder]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    return Tokenizer.from_str(tokenizer_json), TextEncoder(tokenizer_json)


def expected_documents(rows, end_id: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    offset = 0
    expected = []
    for doc_id, text in sorted(rows, key=lambda row: brute_force.rank(row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append((doc_id, offset, np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6)
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    tokenizer, encoder = encoders(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize("layout", [Layout(0), TINY_SHARDS])
def test_edge_cases_round_trip_in_order(spark, tmp_path, layout):
    rows = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:6], (None, "last!!"), (30, "!")]
    write_token_shards(
        documents(spark, [(1, "stale")]), str(tmp_path), get_tokenizer_path(), layout
    )
    write_token_shards(
        documents(spark, rows), str(tmp_path), get_tokenizer_path(), layout
    )
    result = read_token_documents(spark, str(tmp_path))
    assert_same_rows(result, expected_documents(rows, layout.end_id))


def test_sequence_and_mask_reads_are_zero_copy(spark, tmp_path):
    rows = [(1, "word " * 100)]
    layout = Layout(50_256, sequence_length=16, batch_sequences=2)
    manifest = write_token_shards(
        documents(spark, rows), str(tmp_path), get_tokenizer_path(), layout
    )
    ((filename, _, _, n_tokens),) = manifest.collect()
    allocated_before = pa.total_allocated_bytes()
    shard = TokenShard(str(tmp_path / filename))
    sequences = [shard[index] for index in range(len(shard))]
    assert pa.total_allocated_bytes() <= allocated_before

    assert (n_tokens, len(shard)) == (102, 7)
    assert all(
        len(ids) == len(mask) == 16 and ids.dtype == np.uint16
        for ids, mask in sequences
    )
    assert shard[-1][1].to_pylist() == [True] * 6 + [False] * 10
    ids = np.concatenate([ids for ids, _ in sequences])[:n_tokens]
    assert ids.astype("<u4").tobytes() == expected_documents(rows, layout.end_id)[0][2]


def test_duplicate_rows_are_encoded_across_multiple_tasks(spark, tmp_path):
    duplicates_df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "7L AS doc_id", "'same' AS text"
    )
    manifest = write_token_shards(
        duplicates_df, str(tmp_path), get_tokenizer_path(), Layout(0)
    )
    assert max(shard.n_documents for shard in manifest.collect()) <= 1000
    result = read_token_documents(spark, str(tmp_path))
    assert_same_rows(result, expected_documents([(7, "same")] * 4000, end_id=0))


def test_sample_corpus_round_trips(spark, sample_tables):
    rows = read_rows(sample_tables, "documents", "doc_id", "text")
    encoded = expected_documents(rows, end_id=0)
    expected = [
        (doc_id, offset, len(ids) // 4, zlib.crc32(ids))
        for doc_id, offset, ids in encoded
    ]
    assert_same_rows(token_checksums(spark, sample_tables), expected)
