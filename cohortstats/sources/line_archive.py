"""Restore CSV exports archived as a table of lines (file_id, line_no, line_text)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstats.sources.tables import load_table
from cohortstats.sources.workspace import create_scratch_folder

# monotonically_increasing_id() counts each partition's rows from 0 in its lower 33 bits.
_IS_FIRST_ROW_IN_PARTITION = (
    "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
)


def unpack_csv_files(lines: DataFrame, folder: str) -> str:
    """Append the archived records to ``folder`` as CSV files and return the folder path.

    All archived files must have the same header. Each task writes that header followed by its
    partition, which avoids a shuffle and splits a very large archived file into multiple files.
    """
    header_row = lines.filter("line_no = 1").select("line_text").first()
    if header_row is None:
        if not lines.isEmpty():
            raise ValueError("the archived files have no header line")
        return folder
    # Keep header rows as blank lines so that an export with no records still produces a file.
    body = (
        F.when(F.expr("line_no != 1"), F.col("line_text"))
        .when(F.col("line_text") == header_row.line_text, "")
        .otherwise(F.raise_error("the archived files have different headers"))
    )
    header_prefix = F.when(
        F.expr(_IS_FIRST_ROW_IN_PARTITION), header_row.line_text + "\n"
    ).otherwise("")
    writer = lines.select(F.concat(header_prefix, body)).write
    writer.option("maxRecordsPerFile", 0).mode("append").text(folder)
    return folder


def restore_export(spark: SparkSession, data_dir: str) -> str:
    """Unpack the ``export_lines`` table into a new shared scratch folder and return its path."""
    return unpack_csv_files(
        load_table(spark, data_dir, "export_lines"), create_scratch_folder(spark, "csv")
    )
