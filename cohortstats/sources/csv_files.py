"""Lossless CSV reading and writing with RFC 4180 quoting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

# Escape quotes by doubling them, treat backslashes literally and preserve surrounding whitespace.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's default timestamp formats only have millisecond precision.
MICROSECOND_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

STUDENT_CSV_SCHEMA = (
    "student_id bigint, school_id bigint, Age int, Race string, Romantic int, GoOut int, "
    "AttendanceRate double, GPA double, study_hours double, remarks string"
)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
    **options: str,
) -> DataFrame:
    """Read a CSV file or folder, inferring the schema in an extra pass if none is given.

    Blank lines are skipped. Empty, missing and malformed fields are read as null.
    """
    read_options = {
        **CSV_DIALECT,
        "header": header,
        "inferSchema": schema is None,
        **options,
    }
    return spark.read.options(**read_options).csv(path, schema=schema)


def read_student_csv(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read student CSV files, using header names and inferred types if no schema is given.

    Any columns are accepted, but those in ``STUDENT_CSV_SCHEMA`` keep their declared types, as in
    streaming reads. A non-numeric GPA or fractional age therefore becomes null instead of changing
    the column type. Schema inference runs only if the header contains an undeclared column.
    """
    if schema:
        return read_csv(spark, path, schema)
    declared = {
        field.name.lower(): field for field in StructType.fromDDL(STUDENT_CSV_SCHEMA)
    }
    file_schema = read_csv(spark, path, inferSchema="false").schema
    if not all(name.lower() in declared for name in file_schema.names):
        file_schema = read_csv(spark, path).schema
    fields = [
        StructField(f.name, declared.get(f.name.lower(), f).dataType)
        for f in file_schema
    ]
    return read_csv(spark, path, StructType(fields))


def append_csv(df: DataFrame, folder: str, header: bool = False) -> None:
    """Append the rows of ``df`` to a CSV folder."""
    df.write.options(**CSV_DIALECT, **MICROSECOND_FORMATS).csv(
        folder, mode="append", header=header
    )
