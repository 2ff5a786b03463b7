"""Lossless JSON Lines reading and writing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortstats.sources.csv_files import MICROSECOND_FORMATS

JSON_DIALECT = {"ignoreNullFields": "true", **MICROSECOND_FORMATS}

# Lines consist mostly of repeated field names, which compress well even at the fastest level.
# Gzip files are not splittable (one task reads each), so write large partitions as multiple files.
GZIP_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "500000",
}


def read_json(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a JSON Lines folder, using ``schema`` to restore types and omitted null fields."""
    return spark.read.options(**JSON_DIALECT).json(folder, schema=schema)


def replace_json(df: DataFrame, folder: str, compressed: bool = False) -> DataFrame:
    """Overwrite ``folder`` with ``df`` as JSON Lines and read the result back.

    Set ``compressed`` to write ``.json.gz`` files. Use it for full-table exports, where
    uncompressed JSON is many times larger than the equivalent Parquet.
    """
    options = JSON_DIALECT | GZIP_WRITE_OPTIONS if compressed else JSON_DIALECT
    df.write.options(**options).json(folder, mode="overwrite")
    return read_json(df.sparkSession, folder, df.schema)
