"""Deduplication, key conflict detection and normalization of spelling variants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortstats.functions.sql import (
    all_not_null,
    quote_columns,
    over,
    quote_identifier,
    quote_identifiers,
)
from cohortstats.operators.bloom import with_bloom_filter_match
from cohortstats.operators.frames import aggregate, with_columns, project
from cohortstats.operators.profiling import text_domains
from cohortstats.operators.ranking import top_row_per_group
from cohortstats.operators.skew import (
    join_group_lookup,
    get_shuffle_parallelism,
    apply_grouped_aggregations,
)
from cohortstats.sources.workspace import materialize

DUPLICATES_PER_CHUNK = 100_000


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return k-1 rows for each set of k identical rows; null equals null and NaN equals NaN.

    Row hashes are counted first, so only likely duplicates are shuffled and compared in full.
    Duplicates are then regenerated in chunks distributed across tasks, so a heavily duplicated
    row causes neither task skew nor an oversized array.
    """
    hashed_df = with_columns(
        df, _hash=f"xxhash64({', '.join(quote_identifiers(df.columns))})"
    )
    duplicate_hashes = aggregate(hashed_df, ["_hash"], _rows="count(*)").filter(
        "_rows > 1"
    )
    candidates = with_bloom_filter_match(hashed_df, duplicate_hashes, "_hash").filter(
        "_likely"
    )
    duplicate_counts = aggregate(
        candidates, df.columns, _surplus="count(*) - 1"
    ).filter("_surplus > 0")
    chunks = with_columns(
        duplicate_counts,
        _first=f"explode(sequence(1, _surplus, {DUPLICATES_PER_CHUNK}))",
    )
    # Chunks are small until they are exploded, so their partitions must not be coalesced.
    chunks = chunks.repartition(
        get_shuffle_parallelism(df), "_first", *quote_columns(df.columns)
    )
    chunk_end = f"least(_first + {DUPLICATES_PER_CHUNK - 1}, _surplus)"
    return project(
        with_columns(chunks, _copy=f"explode(sequence(_first, {chunk_end}))"),
        df.columns,
    )


def find_conflicting_keys(
    df: DataFrame, keys: Sequence[str], id_column: str, measure: str
) -> DataFrame:
    """Find keys with more than one ``id_column`` value, ignoring keys that contain a null.

    Rows with the same ID must be exact duplicates. Returns ``record_count``, ``row_count``,
    ``<measure>_variants`` (distinct values, including null) and the measure's min and max.
    """
    quoted_measure = quote_identifier(measure)
    agg_exprs = {
        "record_count": "sum(_records)",
        "row_count": "sum(_rows)",
        f"{measure}_variants": "count(*)",
        f"min_{measure}": f"min({quoted_measure})",
        f"max_{measure}": f"max({quoted_measure})",
    }

    def count_records(input_df: DataFrame) -> DataFrame:
        records = aggregate(input_df, [*keys, measure, id_column], _rows="count(*)")
        variants = aggregate(
            records, [*keys, measure], _records="count(*)", _rows="sum(_rows)"
        )
        return aggregate(variants, keys, **agg_exprs)

    return apply_grouped_aggregations(
        df.filter(all_not_null(keys)), keys, count_records
    ).filter("record_count > 1")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], id_column: str, time_column: str
) -> DataFrame:
    """Return the latest record per key by ``time_column``, breaking ties by ``id_column``.

    Null times are treated as earliest. Rows with a null in their key do not supersede each other
    and are kept once per ID. ``dropped_count`` is the number of rows dropped for each retained row.
    """
    keyed_df = with_columns(
        df, _alone=f"if({all_not_null(keys)}, NULL, {quote_identifier(id_column)})"
    )
    latest_df = top_row_per_group(
        keyed_df,
        [*keys, "_alone"],
        quote_identifiers([time_column, id_column]),
        dropped_count="count(*) - 1",
    )
    return latest_df.drop("_alone")


def find_spelling_variants(domains: DataFrame) -> DataFrame:
    """Find labels in ``text_domains`` output that match another after trimming and lowercasing.

    ``usual_spelling`` is the most frequent variant, or the first by code point on a tie. Each
    window partition holds only the distinct spellings of one label, regardless of its row count.
    """
    spellings = project(
        domains.filter("column_value IS NOT NULL"),
        ["column_name"],
        spelling="column_value",
        folded="lower(trim(column_value))",
        row_count="row_count",
    )
    label_window = over(["column_name", "folded"])
    spelling_stats = with_columns(
        spellings,
        usual_spelling=f"(min((-row_count, spelling)) {label_window}).spelling",
        _spellings=f"count(*) {label_window}",
    )
    return spelling_stats.filter("_spellings > 1").drop("_spellings")


def normalize_spelling(df: DataFrame, column: str) -> DataFrame:
    """Replace each label in a string column with its most frequent spelling variant."""
    variants = find_spelling_variants(text_domains(project(df, [column])))
    non_canonical_df = variants.filter("spelling != usual_spelling")
    corrections = materialize(
        project(non_canonical_df, [], **{column: "spelling"}, _usual="usual_spelling")
    )
    normalized_df = with_columns(
        join_group_lookup(df, corrections, [column]),
        **{column: f"coalesce(_usual, {quote_identifier(column)})"},
    )
    return normalized_df.drop("_usual")
