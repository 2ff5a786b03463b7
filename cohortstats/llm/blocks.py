"""Corpus-wide lookups by exchanging packets between document blocks and reducers.

One Spark row per word or byte offset would be many times larger than the corpus. Instead, each
block reduces its text to distinct keys and sends one packet of fixed-size records to each
*reducer* that owns any of them. Reducers reply with packets, and both directions use Spark's
shuffle. Even a hot key reaches its reducer only once per block.

Every step depends only on its input, so Spark can safely retry any task after losing an executor.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from cohortstats.llm.buffers import TextBuffer, to_binary_array
from cohortstats.llm.tasks import ship_package
from cohortstats.operators.frames import aggregate, with_columns
from cohortstats.operators.skew import get_shuffle_parallelism

BLOCK_BYTES = 4 * 1024 * 1024
PACKET_SCHEMA = "receiver int, sender int, compressed boolean, payload binary"

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 32

# More reducers mean smaller packets. Compressing the smallest costs time and saves no space.
_MIN_COMPRESSED_BYTES = 128

# Sentinel sender id for state packets, which a block passes to its own next step.
_STATE_SENDER = -1


class TextBlocks:
    """The output of ``select_texts``, hash-partitioned into blocks, with as many reducers as blocks.

    All steps of a query share a single shuffle of the texts. Each sees a block's rows in the
    same order: by ``doc_id``, nulls last, and then by the other columns.
    """

    def __init__(self, rows: DataFrame, block_bytes: int = BLOCK_BYTES):
        ship_package(rows.sparkSession)
        (total_bytes,) = aggregate(
            rows, [], size=f"sum(octet_length(text) + {_ROW_BYTES}L)"
        ).first()
        self.count = max(
            get_shuffle_parallelism(rows), math.ceil((total_bytes or 0) / block_bytes)
        )
        bucketed = with_columns(
            rows, block=f"int(pmod(xxhash64(doc_id, text), {self.count}))"
        )
        self._groups = bucketed.repartition("block").groupBy("block")

    def send(self, func: Callable[[int, pa.Table], pa.Table]) -> DataFrame:
        """Apply ``func(block_id, rows)`` to each block and return the resulting packets."""
        return self._groups.applyInArrow(
            lambda key, rows: func(key[0].as_py(), _sort_by_all_columns(rows)),
            PACKET_SCHEMA,
        )

    def receive(
        self,
        packets: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func(block_id, rows, packets)`` to each block and return the resulting rows."""
        return self._groups.cogroup(packets.groupBy("receiver")).applyInArrow(
            lambda key, rows, received: func(
                key[0].as_py(), _sort_by_all_columns(rows), received
            ),
            schema,
        )


def answer(packets: DataFrame, func: Callable[[int, pa.Table], pa.Table]) -> DataFrame:
    """Return each reducer's replies from ``func(reducer_id, packets)``, forwarding state packets."""

    def run_reducer(key, received):
        return pa.concat_tables(
            [func(key[0].as_py(), received), _forward_state_packets(received)]
        )

    return packets.groupBy("receiver").applyInArrow(run_reducer, PACKET_SCHEMA)


def hash_to_reducer(hashes: np.ndarray, reducer_count: int) -> np.ndarray:
    """Map each 64-bit hash to a reducer by its upper 32 bits. The mapping is non-decreasing."""
    return ((hashes >> 32) * np.uint64(reducer_count)) >> 32


def pack(sender: int, receivers: np.ndarray, dtype: np.dtype, /, **fields) -> pa.Table:
    """Serialize records into one packet per receiver, preserving their order within each packet."""
    records = np.empty(len(receivers), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    order = np.argsort(receivers, kind="stable")
    receivers = receivers[order].astype(np.int32)
    packet_starts = np.flatnonzero(np.diff(receivers, prepend=-1))
    offsets = np.append(packet_starts, len(records)) * dtype.itemsize
    payloads = to_binary_array(records.take(order).view(np.uint8), offsets)
    should_compress = pa.array(np.diff(offsets) >= _MIN_COMPRESSED_BYTES)
    payloads = _convert_payloads(
        payloads, should_compress, zstandard.ZstdCompressor(level=1).compress
    )
    return _build_packets(receivers[packet_starts], sender, should_compress, payloads)


def unpack(packets: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize non-state packets into parallel (senders, records) arrays, sorted by sender."""
    return _decode_packets(
        packets.filter(pc.not_equal(packets["sender"], _STATE_SENDER)).sort_by(
            "sender"
        ),
        dtype,
    )


def pack_block_state(block_id: int, dtype: np.dtype, /, **fields) -> pa.Table:
    """Build a state packet that is routed back to the block along with the reducers' replies."""
    return pack(
        _STATE_SENDER, np.full(len(fields[dtype.names[0]]), block_id), dtype, **fields
    )


def unpack_block_state(packets: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Return the state records that the block saved in its previous step."""
    return _decode_packets(_forward_state_packets(packets), dtype)[1]


def _build_packets(receivers, sender: int, compressed, payloads) -> pa.Table:
    columns = [
        receivers,
        np.full(len(receivers), sender, np.int32),
        compressed,
        payloads,
    ]
    return pa.table(columns, names=["receiver", "sender", "compressed", "payload"])


def _forward_state_packets(packets: pa.Table) -> pa.Table:
    state_packets = packets.filter(pc.equal(packets["sender"], _STATE_SENDER))
    payloads = state_packets["payload"].cast(pa.binary())
    return _build_packets(
        state_packets["receiver"], _STATE_SENDER, state_packets["compressed"], payloads
    )


def _decode_packets(
    packets: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    payloads, compressed = (
        packets[name].combine_chunks() for name in ("payload", "compressed")
    )
    buffer = TextBuffer(
        _convert_payloads(payloads, compressed, zstandard.ZstdDecompressor().decompress)
    )
    senders = (
        packets["sender"].to_numpy().repeat(np.diff(buffer.bounds) // dtype.itemsize)
    )
    return senders, buffer.data[: buffer.size].view(dtype)


def _convert_payloads(
    payloads: pa.Array, mask: pa.Array, convert: Callable[[bytes], bytes]
) -> pa.Array:
    converted = pa.array(map(convert, payloads.filter(mask).to_pylist()), payloads.type)
    return pc.replace_with_mask(payloads, mask, converted)


def _sort_by_all_columns(rows: pa.Table) -> pa.Table:
    rows = rows.drop_columns("block")
    return rows.sort_by([(name, "ascending") for name in rows.column_names])
