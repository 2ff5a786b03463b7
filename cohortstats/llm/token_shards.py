"""Write and read token ids as Arrow IPC stream files of fixed-size lists.

Documents are concatenated in ``doc_id`` order and packed into fixed-length sequences. Each file
(a *shard*) holds complete documents, and only its last sequence is padded. Its columns are:

- ``input_ids``: fixed-size lists of uint16, or of uint32 for a larger vocabulary.
- ``attention_mask``: fixed-size lists of booleans, false on padding.
- ``doc_ids`` and ``doc_starts``: the ids and offsets of the documents that start in the sequence.

Shards are uncompressed and all batches except the last have the same length, so a trainer can
memory-map a shard for zero-copy random access to its sequences.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstats.llm.buffers import to_binary_array
from cohortstats.llm.documents import select_texts_with_hash
from cohortstats.llm.task_files import (
    create_file,
    open_file,
    publish_manifest,
    read_manifest,
    resolve_folder,
    repartition_files,
)
from cohortstats.llm.tasks import Batches, map_partitions, split_batches
from cohortstats.llm.tokenizing import text_encoder
from cohortstats.operators.frames import project
from cohortstats.operators.ranking import (
    range_partition_and_sort,
    with_cumulative_offsets,
)
from cohortstats.sources.filesystem import join_path
from cohortstats.sources.workspace import materialize

_SHARD_SCHEMA = (
    "part long, part_shard long, file string, n_documents long, n_tokens long"
)


@dataclass(frozen=True)
class Layout:
    """Layout settings for token shards. ``end_id`` is the end-of-document and padding token.

    Text is encoded in chunks of ``piece_bytes``. A shard is closed after the chunk that brings it
    to at least ``shard_tokens`` tokens.
    """

    end_id: int
    sequence_length: int = 2048
    batch_sequences: int = 512
    shard_tokens: int = 1 << 28
    piece_bytes: int = 4 * 1024 * 1024

    def __post_init__(self):
        sizes = (
            self.sequence_length,
            self.batch_sequences,
            self.shard_tokens,
            self.piece_bytes,
        )
        if self.end_id < 0 or min(sizes) < 1:
            raise ValueError(
                "the end id must not be negative, and all sizes must be positive"
            )


class TokenShard:
    """Random access to the sequences of one shard. Reads are zero-copy on a mounted disk."""

    def __init__(self, uri: str):
        with open_file(uri) as file:
            self._batches = list(pa.ipc.open_stream(file))

    def __len__(self) -> int:
        return (len(self._batches) - 1) * len(self._batches[0]) + len(self._batches[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return views of one sequence's token ids and attention mask."""
        batch_index, row_index = divmod(range(len(self))[index], len(self._batches[0]))
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )


def write_token_shards(
    docs: DataFrame, folder: str, tokenizer_file: str, layout: Layout
):
    """Tokenize all documents into shards, overwriting the folder, and return its manifest.

    The manifest lists each ``file`` with its ``n_documents``, ``n_tokens`` and ``start``, the total
    token count of earlier shards. ``tokenizer_file`` is read on the driver and broadcast.

    A null or empty text produces only the end token, and a long text spans multiple sequences.
    Rows are not deduplicated. Null ids sort last, and ties on id are broken by text hash.
    """
    spark = docs.sparkSession
    folder = resolve_folder(spark, folder)
    definition_bc = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    max_token_id = max(text_encoder(definition_bc.value).largest_id, layout.end_id)
    id_dtype = np.dtype("u2" if max_token_id < 2**16 else "u4")

    def write_partition(batches: Batches) -> Batches:
        encoder = text_encoder(definition_bc.value)
        chunks = split_batches(batches, "text", layout.piece_bytes)
        for shard_index, first_chunk in enumerate(chunks):
            file_name, stream = create_file(folder, ".arrows")
            with stream:
                writer = _ShardWriter(stream, layout, id_dtype)
                for chunk in chain([first_chunk], chunks):
                    writer.add(chunk["doc_id"], *encoder.encode(chunk["text"]))
                    if writer.tokens >= layout.shard_tokens:
                        break
                writer.finish()
            row = (
                TaskContext.get().partitionId(),
                shard_index,
                file_name,
                writer.documents,
                writer.tokens,
            )
            column_names = [column.split()[0] for column in _SHARD_SCHEMA.split(",")]
            yield pa.record_batch([[value] for value in row], names=column_names)

    sort_keys = [F.asc_nulls_last("doc_id"), F.col("text_hash")]
    sorted_docs = range_partition_and_sort(
        select_texts_with_hash(docs), sort_keys
    ).drop("text_hash")
    shards = materialize(map_partitions(sorted_docs, write_partition, _SHARD_SCHEMA))
    shard_offsets = with_cumulative_offsets(
        shards, [F.col("part"), F.col("part_shard")], "n_tokens", "start"
    )
    return publish_manifest(
        project(shard_offsets, ["file", "start", "n_documents", "n_tokens"]), folder
    )


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's shards into one row per document.

    Columns: ``doc_id``; ``start``, the document's global token offset excluding padding; and
    ``ids``, its token ids followed by the end token, as little-endian uint32 values.
    """
    folder = resolve_folder(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(join_path(folder, shard["file"])) as file:
                yield from _unpack_documents(pa.ipc.open_stream(file), shard["start"])

    shards = repartition_files(read_manifest(spark, folder), "file")
    return map_partitions(shards, read_partition, "doc_id long, start long, ids binary")


class _ShardWriter:
    """Buffers tokenized documents and flushes a record batch whenever one is full."""

    def __init__(self, stream: pa.NativeFile, layout: Layout, id_dtype: np.dtype):
        self.tokens = self.documents = 0
        self._layout = layout
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(id_dtype), layout.sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), layout.sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_starts": pa.list_(pa.int32()),
            }
        )
        self._writer = pa.ipc.new_stream(stream, self._schema)
        self._ids = np.empty(0, id_dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = np.empty(0, np.int64)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        terminated_ids = np.insert(
            ids.astype(self._ids.dtype), offsets[1:], self._layout.end_id
        )
        starts = len(self._ids) + offsets[:-1] + np.arange(len(doc_ids))
        self._ids, self._starts = np.append(self._ids, terminated_ids), np.append(
            self._starts, starts
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self.tokens, self.documents = self.tokens + len(
            terminated_ids
        ), self.documents + len(doc_ids)
        tokens_per_batch = self._layout.batch_sequences * self._layout.sequence_length
        while len(self._ids) >= tokens_per_batch:
            self._write_batch(tokens_per_batch)

    def finish(self) -> None:
        if len(self._ids):
            self._write_batch(len(self._ids))
        self._writer.close()

    def _write_batch(self, n_tokens: int) -> None:
        seq_len = self._layout.sequence_length
        ids = np.pad(
            self._ids[:n_tokens],
            (0, -n_tokens % seq_len),
            constant_values=self._layout.end_id,
        )
        list_offsets = np.searchsorted(
            self._starts, np.arange(0, len(ids) + 1, seq_len)
        ).astype(np.int32)
        n_docs = list_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), seq_len),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(ids)) < n_tokens), seq_len
            ),
            pa.ListArray.from_arrays(list_offsets, self._doc_ids[:n_docs]),
            pa.ListArray.from_arrays(
                list_offsets, (self._starts[:n_docs] % seq_len).astype(np.int32)
            ),
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._starts = self._ids[n_tokens:], self._starts[n_docs:] - n_tokens
        self._doc_ids = self._doc_ids[n_docs:]


def _unpack_documents(batches: Iterator[pa.RecordBatch], base_offset: int) -> Batches:
    """Yield a shard's documents. Each batch's last one is buffered, as it may continue in the next."""
    ids = np.empty(0, "<u4")
    starts = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for batch, next_batch in pairwise(chain(batches, [None])):
        seq_indices = pc.list_parent_indices(batch["doc_starts"]).to_numpy()
        batch_starts = (
            seq_indices * batch["input_ids"].type.list_size
            + batch["doc_starts"].flatten()
        )
        starts = np.append(starts, len(ids) + batch_starts)
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        ids = np.append(
            ids, batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )

        offsets = np.append(starts, len(ids)) if next_batch is None else starts
        n_complete = len(offsets) - 1
        n_consumed = offsets[-1]
        columns = [
            doc_ids[:n_complete],
            base_offset + starts[:n_complete],
            to_binary_array(ids, offsets),
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "ids"])
        ids = ids[n_consumed:]
        starts = starts[n_complete:] - n_consumed
        doc_ids = doc_ids[n_complete:]
        base_offset += n_consumed
