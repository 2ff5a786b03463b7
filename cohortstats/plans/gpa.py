"""GPA distribution queries: summary statistics, percentiles, modes and rankings."""

from pyspark.sql import DataFrame, SparkSession

from cohortstats.conventions import PERFECT_GPA, STANDARD_GROUPS
from cohortstats.functions.arrays import array_median, array_mode, array_value_count
from cohortstats.functions.numbers import is_finite, percentage
from cohortstats.operators import frequencies, outliers, statistics
from cohortstats.operators.distribution import SummarySpec
from cohortstats.operators.duplicates import normalize_spelling
from cohortstats.operators.frames import project
from cohortstats.operators.ranking import top_row_per_group, with_running_totals
from cohortstats.operators.skew import join_group_lookup
from cohortstats.sources.tables import load_records, load_table, load_unique_records
from cohortstats.sources.workspace import materialize

REPORTED_PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)

# Bins of width 0.25 from 0 to 4, with separate bins for GPAs below 0, equal to 4 and above 4.
GPA_BINS = range(-1, 18)
GPA_BIN_EXPR = "CASE WHEN gpa < 0 THEN -1 WHEN gpa > 4 THEN 17 ELSE floor(gpa * 4) END"


def school_gpa_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven GPA summary statistics for each school."""
    return statistics.group_stats(load_records(spark, data_dir), ["school_id"], "gpa")


def respelled_group_gpa_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GPA statistics per standard group after normalizing case and whitespace in race."""
    records = load_records(spark, data_dir).select(*STANDARD_GROUPS, "gpa")
    return statistics.group_stats(
        normalize_spelling(records, "race"), STANDARD_GROUPS, "gpa"
    )


def gpa_stats_all_groupings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GPA summary statistics for every grouping set of romantic, race and goout."""
    records = load_records(spark, data_dir)
    return statistics.all_groupings_stats(records, [*STANDARD_GROUPS, "goout"], "gpa")


def multi_measure_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of five measures for each standard group."""
    measures = ["age", "attendancerate", "gpa", "study_hours", "test_score"]
    return statistics.multi_measure_stats(
        load_records(spark, data_dir), STANDARD_GROUPS, measures
    )


def gpa_percentiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine exact GPA percentiles for each standard group."""
    records = load_records(spark, data_dir)
    return statistics.group_percentiles(
        records, STANDARD_GROUPS, "gpa", REPORTED_PERCENTILES
    )


def gpa_histogram_by_goout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a GPA histogram with quarter-point bins for each going-out level."""
    return frequencies.histogram(
        load_records(spark, data_dir), ["goout"], GPA_BIN_EXPR, GPA_BINS
    )


def gpa_frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each GPA value per standard group and rank the values by descending frequency."""
    records = load_records(spark, data_dir)
    return frequencies.frequency_rank(records, STANDARD_GROUPS, "gpa", "gpa_count")


def school_gpa_all_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's GPA modes, including ties and counting null as a value."""
    records = load_records(spark, data_dir)
    return frequencies.group_all_modes(records, ["school_id"], "gpa", count_nulls=True)


def student_gpa_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each student's GPAs into a list sorted in ascending order."""
    records = load_records(spark, data_dir).filter("student_id IS NOT NULL")
    return frequencies.group_lists(records, ["student_id"], "gpa")


def class_list_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each class's GPA list."""
    return project(
        load_table(spark, data_dir, "class_gpa_lists"),
        ["class_id"],
        value_count=array_value_count("gpa_list"),
        median_gpa=array_median("gpa_list"),
    )


def class_list_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each class's GPA list and its frequency."""
    classes = load_table(spark, data_dir, "class_gpa_lists")
    modes = project(classes, ["class_id"], mode=array_mode("gpa_list"))
    return project(modes, ["class_id"], mode_gpa="mode.value", mode_count="mode.count")


def class_list_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare GPA distributions between class lists and records for each school with lists."""
    classes = load_table(spark, data_dir, "class_gpa_lists")
    list_gpas = project(
        classes, ["school_id"], gpa="explode(gpa_list)", _listed="1L", _recorded="0L"
    )
    records = load_records(spark, data_dir)
    record_gpas = project(records, ["school_id", "gpa"], _listed="0L", _recorded="1L")
    all_gpas = list_gpas.unionByName(record_gpas).filter(
        f"school_id IS NOT NULL AND {is_finite('gpa')}"
    )
    return (
        statistics.compare_samples(
            all_gpas, ["school_id"], "gpa", "_listed", "_recorded"
        )
        .toDF(
            "school_id",
            "list_count",
            "record_count",
            "list_avg",
            "record_avg",
            "max_share_gap",
        )
        .filter("list_count > 0")
    )


def top_record_per_school_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top record per school and term, ranked by GPA, then attendance, then lowest ID."""
    records = load_records(spark, data_dir).select(
        "school_id", "term", "record_id", "student_id", "gpa", "attendancerate"
    )
    # The bitwise complement reverses the ID sort order and, unlike negation, cannot overflow.
    return top_row_per_group(
        records, ["school_id", "term"], ["gpa", "attendancerate", "~record_id"]
    )


def record_gpa_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's GPA rank by school and term, and its exact percentile by term."""
    unique_records = load_unique_records(spark, data_dir, "school_id", "term", "gpa")
    records = materialize(unique_records.filter("gpa IS NOT NULL"))
    ranked = project(
        with_running_totals(records, ["school_id", "term"], "gpa", peers="1L"),
        records.columns,
        school_rank="peers_total - peers_upto + 1",
        school_size="peers_total",
    )
    return project(
        with_running_totals(ranked, ["term"], "gpa", source=records, peers="1L"),
        ranked.columns,
        term_percentile=percentage("peers_upto", "peers_total"),
    )


def school_gpa_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with a GPA more than three MAD-based deviations from their school's median."""
    records = load_records(spark, data_dir).select("record_id", "school_id", "gpa")
    return outliers.find_mad_outliers(
        records.filter("school_id IS NOT NULL"), ["school_id"], "gpa"
    )


def sigma_clipped_gpa_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GPA statistics for each standard group after iterative three-sigma clipping."""
    return outliers.sigma_clipped_stats(
        load_records(spark, data_dir), STANDARD_GROUPS, "gpa"
    )


def region_district_gpa_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up GPA statistics and perfect-GPA rates by district, by region and overall."""
    levels = {
        "district": ["region_name", "district_id"],
        "region": ["region_name"],
        "all": [],
    }
    records = load_records(spark, data_dir).select("school_id", "student_id", "gpa")
    schools = load_table(spark, data_dir, "schools").select(
        "school_id", *levels["district"]
    )
    enriched = materialize(
        join_group_lookup(records, schools, ["school_id"]).drop("school_id")
    )
    summary_spec = SummarySpec("gpa", target=PERFECT_GPA.value)
    return project(
        statistics.rollup_stats(enriched, levels, summary_spec, distinct="student_id"),
        ["level_name", "region_name", "district_id"],
        total_count="row_count",
        student_count="distinct_count",
        perfect_gpa_percentage=percentage("target_count", "row_count"),
        **statistics.statistic_columns("gpa", ["avg", "std", "median"]),
    )
