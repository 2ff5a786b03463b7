"""Schemas and loaders for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortstats.sources.filesystem import join_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) using its stored schema."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``documents`` table."""
    return load_corpus_table(spark, data_dir, "documents")
