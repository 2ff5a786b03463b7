"""Parsing of manually created CSV files, stored as lines (file_id, line_no, line_text).

Line 1 of each file is its header. Lines are parsed independently with built-in expressions, so
files of any size are distributed across tasks and a malformed line never affects other lines.
"""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortstats.functions.csv_fields import (
    normalize_field,
    is_valid_for_type,
    split_fields,
    strip_byte_order_mark,
)
from cohortstats.functions.sql import all_of, array_of, literal
from cohortstats.operators.frames import aggregate, with_columns, project
from cohortstats.operators.skew import join_group_lookup, find_hot_groups

# Candidate column types from narrowest to widest, each mapped to the types it can be widened to.
INFERRED_TYPES = {
    "int": ("bigint", "double"),
    "bigint": ("double",),
    "double": (),
    "boolean": (),
    "date": (),
}


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Return the name, ``data_type``, and non-null and null counts of each column in each file.

    Infers the narrowest type that fits all non-null values. Lines with malformed quoting or a
    field count that differs from the header's are ignored. Fields are pre-aggregated by their
    line's field count before the join with the headers, so only the aggregates are shuffled.
    """
    type_bits = {name: 1 << index for index, name in enumerate(INFERRED_TYPES)}
    type_mask_cases = " ".join(
        f"WHEN {is_valid_for_type('_value', name)} THEN {sum(type_bits[t] for t in (name, *wider_types))}"
        for name, wider_types in INFERRED_TYPES.items()
    )
    join_keys = ["file_id", "_width", "_index"]
    values = with_columns(
        _explode_fields(_parse_records(lines)), _value=normalize_field("_field")
    )
    column_stats = aggregate(
        values,
        join_keys,
        _present="count(_value)",
        _lines="count(*)",
        _fits=f"bit_and(CASE WHEN _value IS NULL THEN NULL {type_mask_cases} ELSE 0 END)",
    )
    narrowest_type_cases = " ".join(
        f"WHEN _fits & {bit} != 0 THEN '{name}'" for name, bit in type_bits.items()
    )
    return project(
        _explode_fields(_parse_headers(lines)).join(column_stats, join_keys, "left"),
        ["file_id"],
        column_no="_index + 1",
        column_name="trim(_field)",
        data_type=f"CASE WHEN _fits IS NULL THEN 'empty' {narrowest_type_cases} ELSE 'string' END",
        value_count="coalesce(_present, 0)",
        missing_count="coalesce(_lines - _present, 0)",
    )


def parse_with_schema(
    lines: DataFrame, schema: str, required: Sequence[str] = ()
) -> DataFrame:
    """Assign each data line a ``status`` and cast the values of ``ok`` lines to ``schema``.

    Header names are matched to the schema case-insensitively, on ASCII letters only. The leftmost
    match is used, and unmatched columns are null. The error statuses are ``header`` (header absent,
    misquoted or missing a required column), ``shape`` (line misquoted, or its field count differs
    from the header's) and ``number`` (a value is invalid for its type).
    """
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    lowercase_name = (
        f"translate(name, {literal(ascii_uppercase)}, {literal(ascii_lowercase)})"
    )
    normalized_names = (
        f"transform(_fields, name -> regexp_replace({lowercase_name}, '[^a-z]', ''))"
    )
    header_layouts = project(
        with_columns(_parse_headers(lines), _names=normalized_names),
        ["file_id"],
        _width="array_size(_names)",
        _places=array_of(
            f"int(array_position(_names, {_normalized_name_literal(name)})) - 1"
            for name in types
        ),
    )
    records = join_group_lookup(
        _parse_records(lines),
        header_layouts,
        ["file_id"],
        hot=find_hot_groups(lines, ["file_id"]),
    )

    raw_columns = {
        f"_text_{i}": normalize_field(f"get(_fields, _places[{i}])")
        for i in range(len(types))
    }
    has_required = all_of(
        f"_places[{list(types).index(name)}] >= 0" for name in required
    )
    has_valid_types = all_of(
        f"{column} IS NULL OR {is_valid_for_type(column, data_type)}"
        for column, data_type in zip(raw_columns, types.values())
    )
    status = f"""
        CASE WHEN _width IS NULL OR NOT ({has_required}) THEN 'header'
             WHEN NOT array_size(_fields) <=> _width THEN 'shape'
             WHEN NOT ({has_valid_types}) THEN 'number'
             ELSE 'ok' END
    """
    casts = {
        name: f"if(status = 'ok', try_cast({column} AS {data_type}), NULL)"
        for column, (name, data_type) in zip(raw_columns, types.items())
    }
    status_df = with_columns(with_columns(records, **raw_columns), status=status)
    return project(status_df, ["file_id", "line_no", "line_text", "status"], **casts)


def _normalized_name_literal(name: str) -> str:
    return literal(re.sub("[^A-Za-z]", "", name).lower())


def _parse_headers(lines: DataFrame) -> DataFrame:
    header_lines = with_columns(
        lines.filter("line_no = 1"), _line=strip_byte_order_mark("line_text")
    )
    return project(
        header_lines.filter("trim(_line) != ''"),
        ["file_id"],
        _fields=split_fields("_line"),
    )


def _parse_records(lines: DataFrame) -> DataFrame:
    data_lines = lines.filter("line_no > 1 AND trim(line_text) != ''")
    return with_columns(data_lines, _fields=split_fields("line_text"))


def _explode_fields(parsed_lines: DataFrame) -> DataFrame:
    """Explode ``_fields``. The outer variant stops Spark from re-parsing each line in a filter."""
    return parsed_lines.selectExpr(
        "file_id",
        "array_size(_fields) AS _width",
        "posexplode_outer(_fields) AS (_index, _field)",
    ).filter("_index IS NOT NULL")
