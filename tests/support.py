"""Test helpers for creating Spark sessions, running queries and comparing rows."""

import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_session(folder: Path | str) -> SparkSession:
    """Create a local SparkSession that checkpoints to ``folder`` and retries failed tasks once."""
    spark = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(folder))
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Create an Arrow table from rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from rows and a Spark DDL schema."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def run_sql(data_dir: Path | str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{table_path.stem}\b", sql):
                conn.execute(f"CREATE TABLE {table_path.stem} AS FROM '{table_path}'")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def run_queries_concurrently(
    spark: SparkSession, data_dir: str, queries: Mapping[str, Callable]
) -> dict:
    """Run queries concurrently and return a dict of futures holding each query's column names and rows."""

    def run_query(query: Callable) -> tuple[list[str], list[tuple]]:
        result = query(spark, data_dir)
        return result.columns, result.collect()

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_query, query) for name, query in queries.items()}


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order. Floats are compared with a tolerance, and NaN equals NaN."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    assert_same_order(
        *(
            sorted(map(tuple, rows), key=_row_sort_key)
            for rows in (actual_rows, expected)
        )
    )


def assert_same_order(ours: Sequence[tuple], theirs: Sequence[tuple]) -> None:
    """Assert that the actual rows (``ours``) match the expected rows (``theirs``) in order."""
    for actual_row, expected_row in zip(ours, theirs):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(ours) == len(theirs), f"{len(ours)} rows, but {len(theirs)} expected"


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key that rounds floats, using higher precision only to break ties."""
    return _value_sort_key(row, digits=7), _value_sort_key(row, digits=20)


def _value_sort_key(value, digits: int) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, (tuple, list)):
        return (1, tuple(_value_sort_key(item, digits) for item in value))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, digits))
    return (1, value)


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, (tuple, list)) and isinstance(theirs, (tuple, list)):
        return len(ours) == len(theirs) and all(map(_is_close, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-11)
    return ours == theirs
