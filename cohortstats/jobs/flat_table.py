"""Build the denormalized table used by the reports."""

from pyspark.sql import DataFrame, SparkSession

from cohortstats.operators.as_of import as_of_join, find_hot_keys
from cohortstats.operators.ranking import top_row_per_group
from cohortstats.operators.skew import join_group_lookup, find_hot_groups
from cohortstats.sources.parquet_files import overwrite_parquet
from cohortstats.sources.tables import load_records, load_table


def build_flat_table(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write deduplicated records joined to their school and point-in-time survey response.

    The as-of join picks the student's latest response submitted at or before ``recorded_at``, so
    future responses never leak into a record. Ties are broken by highest ``response_id``. Records
    with no matching school or response are kept, with nulls in those columns.
    """
    records_df = load_records(spark, data_dir)
    schools_df = load_table(spark, data_dir, "schools")
    surveys_df = load_table(spark, data_dir, "student_surveys")
    responses_df = top_row_per_group(
        surveys_df, ["student_id", "submitted_at"], ["response_id"]
    )
    hot_keys = find_hot_keys(records_df, surveys_df, ["student_id"])
    joined_df = as_of_join(
        records_df.distinct(), responses_df, hot_keys, "recorded_at", "submitted_at"
    )
    flat_df = join_group_lookup(
        joined_df,
        schools_df,
        ["school_id"],
        hot=find_hot_groups(records_df, ["school_id"]),
    )
    return overwrite_parquet(flat_df, output)
