"""Profile a CSV dataset before analysis. The input is never modified."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from operator import call

from pyspark.sql import DataFrame, Row, SparkSession

from cohortstats.jobs.outputs import begin_run, write_outputs
from cohortstats.operators.duplicates import find_duplicate_rows
from cohortstats.operators.frames import aggregate, with_columns
from cohortstats.operators.profiling import profile_with_domains
from cohortstats.operators.text_types import with_inferred_types
from cohortstats.session import run_concurrently
from cohortstats.sources.csv_files import read_csv
from cohortstats.sources.workspace import materialize


def profile_dataset(
    spark: SparkSession, dataset_file: str, output: str
) -> dict[str, DataFrame]:
    """Print the dataset's shape, types, null count and duplicate count, and write the details.

    The ``columns`` folder has one row per column, ``text_values`` has the distinct values of each
    string column, and ``duplicates`` has the duplicate rows, excluding first occurrences. The last
    two can be as large as the input, so they are written rather than printed.
    """
    begin_run(spark, output)
    dataset = materialize(
        with_inferred_types(read_csv(spark, dataset_file, inferSchema="false"))
    )
    tasks = (
        lambda: materialize(find_duplicate_rows(dataset)),
        lambda: profile_with_domains(dataset),
    )
    duplicates, (profile, domains) = run_concurrently(spark, call, tasks)
    column_stats = with_columns(
        profile.drop("min_time", "max_time"),
        data_type="if(data_type IN ('double', 'string'), data_type, 'integer')",
    ).withColumn(
        "duplicate_count", aggregate(duplicates, [], copies="count(*)").scalar()
    )
    tables = {"columns": column_stats, "text_values": domains, "duplicates": duplicates}
    written = write_outputs(spark, output, tables)
    _print_summary(
        sorted(written["columns"].collect(), key=lambda column: column.column_no)
    )
    return written


def print_column_types(columns: Iterable[tuple[str, str]]) -> None:
    """Print the column count and column names for each data type, given (name, type) pairs."""
    names_by_type = defaultdict(list)
    for name, data_type in columns:
        names_by_type[data_type].append(name)
    for data_type, names in names_by_type.items():
        print(f"{len(names)} of type {data_type}: {', '.join(names)}")


def _print_summary(column_stats: Sequence[Row]) -> None:
    print(f"{column_stats[0].row_count} rows, {len(column_stats)} columns")
    print_column_types(
        (column.column_name, column.data_type) for column in column_stats
    )
    for column in column_stats:
        value_range = (
            ""
            if column.min_value is None
            else f" from {column.min_value} to {column.max_value}"
        )
        print(
            f"{column.column_name}: {column.distinct_count} distinct values{value_range}"
        )
    print(f"{sum(column.null_count for column in column_stats)} missing cells")
    print(f"{column_stats[0].duplicate_count} duplicate rows")
