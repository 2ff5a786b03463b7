"""A Bloom filter stored as a broadcast table, used to prune non-matching rows before a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstats.operators.frames import aggregate, with_columns

# Maximum number of 64-bit rows in the filter; enough for about ten million keys.
FILTER_SLOTS = 2**21


def with_bloom_filter_match(
    probe_df: DataFrame, build_df: DataFrame, key: str
) -> DataFrame:
    """Add ``_likely``: true if the row's ``key`` is in ``build_df``, with rare false positives.

    Too many keys in ``build_df`` only raise the false positive rate. Both key columns must have
    the same type.
    """
    key_hash = f"xxhash64({key})"
    slot = f"pmod({key_hash}, {FILTER_SLOTS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    filter_df = aggregate(
        with_columns(build_df, _slot=slot), ["_slot"], _bits=f"bit_or({bitmask})"
    )
    joined_df = with_columns(probe_df, _slot=slot).join(
        F.broadcast(filter_df), "_slot", "left"
    )
    return with_columns(joined_df, _likely=f"(~_bits & ({bitmask})) <=> 0").drop(
        "_slot", "_bits"
    )
