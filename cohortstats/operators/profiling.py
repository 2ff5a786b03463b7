"""Data quality profiling for any table. A value is missing if it is null or NaN."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cohortstats.functions.numbers import missing_count, percentage, present
from cohortstats.functions.sql import (
    BITS_PER_WORD,
    array_of,
    quote_columns,
    literal,
    literals,
    quote_identifier,
    quote_identifiers,
    named_struct,
)
from cohortstats.operators.frames import aggregate, find_field, project, union_all
from cohortstats.operators.skew import apply_grouped_aggregations
from cohortstats.sources.workspace import materialize

_SLOT_TYPES = {
    "number": "double",
    "whole": "bigint",
    "moment": "timestamp_ntz",
    "text": "string",
}
_DOUBLE_COMPATIBLE_TYPES = (
    ByteType,
    ShortType,
    IntegerType,
    FloatType,
    DoubleType,
    BooleanType,
)

# Matches the ``cell_frequencies`` row that counts a column's missing values.
IS_MISSING = " AND ".join(f"{slot} IS NULL" for slot in _SLOT_TYPES)

_PROFILE_AGGREGATES = {
    "row_count": "coalesce(sum(row_count), 0)",
    "null_count": f"coalesce(sum(if({IS_MISSING}, row_count, 0)), 0)",
    "distinct_count": "count(row_count)",
    "min_value": "min(number)",
    "max_value": "max(number)",
    "min_time": "min(moment)",
    "max_time": "max(moment)",
}


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    return aggregate(
        df, [], row_count="count(*)", column_count=literal(len(df.columns))
    )


def table_summary(df: DataFrame, dedup_keys: Sequence[str] | None = None) -> DataFrame:
    """Return one row with the shape, ``missing_cells``, ``incomplete_rows`` and ``duplicate_count``.

    k identical rows count as k-1 duplicates. If rows with the same ``dedup_keys`` are known to be
    identical, pass those columns to shuffle only the keys instead of entire rows.
    """
    key_fields = (
        [find_field(df, name) for name in dedup_keys] if dedup_keys else df.schema
    )
    key_exprs = {f"_{i}": present(field) for i, field in enumerate(key_fields)}
    keyed_df = project(df, [], _gaps=missing_count(df.schema), **key_exprs)
    return aggregate(
        aggregate(keyed_df, [*key_exprs, "_gaps"], _copies="count(*)"),
        [],
        row_count="coalesce(sum(_copies), 0)",
        column_count=literal(len(df.columns)),
        missing_cells="coalesce(sum(_copies * _gaps), 0)",
        incomplete_rows="coalesce(sum(if(_gaps > 0, _copies, 0)), 0)",
        duplicate_count="coalesce(sum(_copies - 1), 0)",
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Count missing values per column and in total, in a single aggregation."""
    counts_expr = array_of(f"count_if({present(field)} IS NULL)" for field in df.schema)
    return project(
        aggregate(df, [], _counts=counts_expr).selectExpr(
            "*", "posexplode(_counts) AS (_i, _count)"
        ),
        [],
        column_no="_i + 1",
        column_name=f"array({literals(df.columns)})[_i]",
        data_type=f"array({literals(data_type for _, data_type in df.dtypes)})[_i]",
        null_count="_count",
        missing_cells="aggregate(_counts, 0L, (total, n) -> total + n)",
    )


def column_ranges(df: DataFrame) -> DataFrame:
    """Compute min and max of numeric, boolean, date and timestamp columns in one aggregation."""
    range_exprs = []
    for field in df.schema:
        slots = _typed_slot_exprs(field)
        range_exprs.append(
            named_struct(
                _ranged=literal(bool({"number", "moment"} & _slot_exprs(field).keys())),
                column_name=literal(field.name),
                min_value=f"min({slots['number']})",
                max_value=f"max({slots['number']})",
                min_time=f"min({slots['moment']})",
                max_time=f"max({slots['moment']})",
            )
        )
    ranges = aggregate(df, [], _ranges=array_of(range_exprs)).selectExpr(
        "inline(_ranges)"
    )
    return ranges.filter("_ranged").drop("_ranged")


def cell_frequencies(
    df: DataFrame, fields: Sequence[StructField], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` per group for each value of the given columns in one scan and shuffle.

    ``column_no`` is the one-based index into ``fields``. Values are stored losslessly in the typed
    slot columns ``number``, ``whole``, ``moment`` and ``text``. All four are null for a missing value.
    """
    used_slots = [
        slot
        for slot in _SLOT_TYPES
        if any(slot in _slot_exprs(field) for field in fields)
    ]
    stack_args = ", ".join(
        ", ".join(
            [
                literal(column_no),
                *(_typed_slot_exprs(field)[slot] for slot in used_slots),
            ]
        )
        for column_no, field in enumerate(fields, start=1)
    )
    stack_cols = ["column_no", *used_slots]
    unpivoted_df = df.selectExpr(
        *quote_identifiers(keys),
        f"stack({len(fields)}, {stack_args}) AS ({', '.join(stack_cols)})",
    )
    counts = aggregate(unpivoted_df, [*keys, *stack_cols], row_count="count(*)")
    null_slots = {
        slot: f"CAST(NULL AS {data_type})"
        for slot, data_type in _SLOT_TYPES.items()
        if slot not in used_slots
    }
    return project(counts, [*keys, *stack_cols, "row_count"], **null_slots)


def column_profile(
    df: DataFrame, columns: Sequence[str] | None = None, keys: Sequence[str] = ()
) -> DataFrame:
    """Profile each column, returning one row per column, and per group if ``keys`` are given.

    Returns ``column_no``, ``column_name``, ``data_type``, ``row_count``, ``null_count``, the exact
    ``distinct_count`` (missing counts as one value), ``min_value`` and ``max_value`` for numbers
    and booleans, and ``min_time`` and ``max_time`` for dates and timestamps.
    """
    column_names = columns or [column for column in df.columns if column not in keys]
    fields = [find_field(df, name) for name in column_names]
    if not keys:
        return _overall_profile(cell_frequencies(df, fields), fields)

    def profile_groups(subset_df: DataFrame) -> DataFrame:
        return aggregate(
            cell_frequencies(subset_df, fields, keys),
            [*keys, "column_no"],
            **_PROFILE_AGGREGATES,
        )

    return _add_column_metadata(
        apply_grouped_aggregations(df, keys, profile_groups), fields, keys
    )


def profile_with_domains(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute ``column_profile`` and ``text_domains`` from a shared frequency table."""
    frequencies = materialize(cell_frequencies(df, df.schema))
    is_string_flags = literals(
        isinstance(field.dataType, StringType) for field in df.schema
    )
    domains = project(
        frequencies.filter(f"element_at(array({is_string_flags}), column_no)"),
        [],
        column_name=f"element_at(array({literals(df.columns)}), column_no)",
        column_value="text",
        row_count="row_count",
    )
    return _overall_profile(frequencies, df.schema), domains


def type_summary(profile: DataFrame) -> DataFrame:
    """Roll up ``null_counts`` or ``column_profile`` by type: column count, names, missing values."""
    sorted_names_expr = "sort_array(collect_list((column_no, column_name))).column_name"
    return aggregate(
        profile,
        ["data_type"],
        column_count="count(*)",
        column_names=f"array_join({sorted_names_expr}, ',')",
        missing_cells="sum(null_count)",
    )


def text_domains(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` per distinct ``column_value`` of each string column, including null."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    if string_cols:
        unpivoted_df = df.unpivot(
            [], quote_columns(string_cols), "column_name", "column_value"
        )
    else:
        unpivoted_df = project(df, [], column_name="''", column_value="''").filter(
            "false"
        )
    return aggregate(
        unpivoted_df, ["column_name", "column_value"], row_count="count(*)"
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Return the row count and percentage for each combination of columns with missing values.

    Rows are grouped by a bitmask, which is decoded to column names only once per pattern.
    """
    mask_words: dict[str, list[str]] = {}
    name_exprs = []
    for index, field in enumerate(df.schema):
        word, bit = f"_word_{index // BITS_PER_WORD}", 1 << (index % BITS_PER_WORD)
        mask_words.setdefault(word, []).append(
            f"if({present(field)} IS NULL, {bit}L, 0L)"
        )
        name_exprs.append(f"if({word} & {bit}L != 0, {literal(field.name)}, NULL)")
    masks = project(
        df, [], **{word: " | ".join(bits) for word, bits in mask_words.items()}
    )
    patterns = aggregate(masks, list(mask_words), _rows="count(*)")
    return project(
        patterns.withColumn("_total", aggregate(df, [], total="count(*)").scalar()),
        [],
        missing_columns=f"concat_ws(',', {', '.join(name_exprs)})",
        missing_count=" + ".join(f"bit_count({word})" for word in mask_words),
        row_count="_rows",
        row_percentage=percentage("_rows", "_total"),
    )


def _overall_profile(
    frequencies: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    column_numbers = frequencies.sparkSession.range(1, len(fields) + 1, numPartitions=1)
    counts = union_all([frequencies, column_numbers.selectExpr("int(id) AS column_no")])
    return _add_column_metadata(
        aggregate(counts, ["column_no"], **_PROFILE_AGGREGATES), fields, []
    )


def _add_column_metadata(
    profile: DataFrame, fields: Sequence[StructField], keys: Sequence[str]
) -> DataFrame:
    type_literals = literals(field.dataType.simpleString() for field in fields)
    return profile.selectExpr(
        *quote_identifiers(keys),
        "column_no",
        f"element_at(array({literals(field.name for field in fields)}), column_no) AS column_name",
        f"element_at(array({type_literals}), column_no) AS data_type",
        *_PROFILE_AGGREGATES,
    )


def _slot_exprs(field: StructField) -> dict[str, str]:
    """Map a column to slot expressions that preserve distinct values and, if applicable, min/max."""
    name = quote_identifier(field.name)
    data_type = field.dataType
    if isinstance(data_type, _DOUBLE_COMPATIBLE_TYPES):
        return {"number": f"double({present(field)})"}
    if isinstance(data_type, LongType):
        return {"number": f"double({name})", "whole": name}
    if isinstance(data_type, DecimalType):
        return {"number": f"double({name})", "text": f"string({name})"}
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return {"moment": f"CAST({name} AS timestamp_ntz)"}
    if isinstance(data_type, TimestampType):
        return {
            "moment": f"CAST({name} AS timestamp_ntz)",
            "whole": f"unix_micros({name})",
        }
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return {"text": f"to_json({name})"}
    if isinstance(data_type, BinaryType):
        return {"text": f"hex({name})"}
    return {"text": f"string({name})"}


def _typed_slot_exprs(field: StructField) -> dict[str, str]:
    null_slots = {
        slot: f"CAST(NULL AS {data_type})" for slot, data_type in _SLOT_TYPES.items()
    }
    return null_slots | _slot_exprs(field)
