"""Jobs that export records for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstats.operators.frames import project
from cohortstats.operators.ranking import with_global_row_number
from cohortstats.sources.csv_files import append_csv, read_csv, read_student_csv
from cohortstats.sources.json_files import replace_json

PREVIEW_ROWS = 10


def preview_and_append(
    spark: SparkSession, input_folder: str, output: str
) -> DataFrame:
    """Print ten rows and the schema of a CSV directory, then append all its records to ``output``.

    The appended files have no header. Returns the full contents of ``output`` after the append.
    """
    df = read_student_csv(spark, input_folder)
    df.show(PREVIEW_ROWS, truncate=False)
    df.printSchema()
    append_csv(df, output)
    return read_csv(spark, output, df.schema, header=False)


def export_ranked(
    records: DataFrame, output: str, compressed: bool = False
) -> DataFrame:
    """Export records sorted by ``goout``, then by descending GPA, with a global ``row_no``.

    Reading the JSON Lines files in filename order preserves the sort order.
    """
    order_by = [
        F.asc_nulls_first("goout"),
        F.desc_nulls_last("gpa"),
        F.asc("record_id"),
    ]
    ranked_df = with_global_row_number(records, order_by, "row_no")
    return replace_json(
        project(ranked_df, ["row_no", *records.columns]), output, compressed
    )
