"""Full and dynamic partition overwrites for Parquet tables."""

from pyspark.sql import DataFrame

from cohortstats.functions.sql import quote_identifiers


def overwrite_parquet(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the entire table, optionally partitioned by one column, and read it back."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(folder, mode="overwrite", partitionBy=partition_by)
    return _read_with_matching_schema(df, folder)


def overwrite_partitions(df: DataFrame, folder: str, partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the entire table.

    New files are staged before the old ones are deleted, and other partitions are left untouched.
    Rows are not shuffled by the partition column, so a large partition is written by many tasks.
    """
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(folder, mode="overwrite", partitionBy=partition_by)
    return _read_with_matching_schema(df, folder)


def _read_with_matching_schema(df: DataFrame, folder: str) -> DataFrame:
    table = df.sparkSession.read.schema(df.schema).parquet(folder)
    return table.selectExpr(*quote_identifiers(df.columns))
