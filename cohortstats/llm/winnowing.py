"""Winnowing (Schleimer, Wilkerson and Aiken, 2003) and span merging as Spark SQL expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortstats.functions.sql import over, named_struct
from cohortstats.operators.frames import aggregate, with_columns

EMPTY_SPANS = "CAST(array() AS array<struct<start: int, end: int>>)"

_POSITION_BITS = 32


@dataclass(frozen=True)
class Winnowing:
    """Selects fingerprints so that any two identical runs of ``span`` items share a selected hash.

    Each n-gram of ``gram`` items is hashed, and the minimum of every ``window`` consecutive hashes
    is selected, the leftmost on a tie. A fingerprint is a long with the hash in its upper 32 bits
    and the n-gram's zero-based start position in its lower 32 bits.
    """

    span: int

    def __post_init__(self):
        if self.span < 1:
            raise ValueError("a shared run must be at least one item long")

    @property
    def gram(self) -> int:
        return (self.span + 1) // 2

    @property
    def window(self) -> int:
        return self.span - self.gram + 1

    def minima(self, array_col: str) -> str:
        """Return SQL for the fingerprint of each run of ``span`` items in an array column, in order."""
        ngram_args = ", ".join(
            f"{array_col}[i + {offset}]" for offset in range(self.gram)
        )
        fingerprint = f"shiftleft(xxhash64({ngram_args}), {_POSITION_BITS}) | i"
        ngram_hashes = f"transform({index_range(f'size({array_col}) - {self.gram - 1}')}, i -> {fingerprint})"
        window_args = ", ".join(f"grams[j + {offset}]" for offset in range(self.window))
        window_min = f"least({window_args})" if self.window > 1 else window_args
        minima = f"transform({index_range(f'size(grams) - {self.window - 1}')}, j -> {window_min})"
        # Bind the hashes to a lambda argument so they are evaluated once, even if projections collapse.
        return f"transform(array({ngram_hashes}), grams -> {minima})[0]"

    def marks(self, array_col: str) -> str:
        """Return SQL for the distinct fingerprints of an array column."""
        return f"array_distinct({self.minima(array_col)})"


def fingerprint_position(fingerprint: str) -> str:
    """Return SQL for the start position of a fingerprint's n-gram."""
    return f"int({fingerprint} & {2**_POSITION_BITS - 1})"


def fingerprint_hash(fingerprint: str) -> str:
    """Return SQL for the 32-bit hash of a fingerprint's n-gram."""
    return f"int(shiftright({fingerprint}, {_POSITION_BITS}))"


def index_range(count: str) -> str:
    """Return SQL for the array 0 to ``count`` - 1, or an empty array if the count is not positive."""
    return f"if({count} > 0, sequence(0, {count} - 1), array())"


def merge_spans(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ranges (``start``, exclusive ``end``) into sorted ``spans`` per key."""
    preceding_window = over(
        keys, "start, end", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    with_start_flags = with_columns(
        ranges, _opens=f"start > coalesce(max(end) {preceding_window}, -1)"
    )
    with_span_ids = with_columns(
        with_start_flags, _span=f"count_if(_opens) {over(keys, 'start, end')}"
    )
    spans = aggregate(
        with_span_ids,
        [*keys, "_span"],
        span=named_struct(start="min(start)", end="max(end)"),
    )
    return aggregate(spans, keys, spans="sort_array(collect_list(span))")
