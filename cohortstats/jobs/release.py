"""Publish GPA statistics with small-cell suppression to protect student privacy."""

from pyspark.sql import DataFrame

from cohortstats.conventions import STANDARD_GROUPS, VALID_GPA
from cohortstats.functions.sql import all_of, all_not_null
from cohortstats.operators.distribution import SummarySpec, summarize
from cohortstats.operators.frames import aggregate, null_safe_join, project
from cohortstats.operators.skew import join_group_lookup
from cohortstats.operators.statistics import statistic_columns
from cohortstats.sources.json_files import replace_json
from cohortstats.sources.workspace import materialize

MIN_STUDENTS = 10

_GROUP_COLUMNS = ["school_id", *STANDARD_GROUPS]
_OUTPUT_KEY_COLUMNS = ["school_id", "pooled", *STANDARD_GROUPS]
_STUDENT_COUNT_EXPR = "count(DISTINCT student_id)"


def release_school_figures(
    records: DataFrame, output: str, min_students: int = MIN_STUDENTS
):
    """Publish GPA by school and group, pooling or suppressing groups below ``min_students``.

    Each school's small groups are combined into one pool. If the pool is still too small, the
    smallest remaining group is added, with ties broken by group key. If there is no such group,
    the school is suppressed. No valid record of a published school is omitted, and no small
    group's statistics can be derived from the others.
    """
    valid = records.filter(
        all_of([all_not_null(["student_id", "school_id"]), VALID_GPA])
    )
    deduped = materialize(
        project(valid, ["record_id", "student_id", *_GROUP_COLUMNS, "gpa"]).distinct()
    )
    publishable = join_group_lookup(
        deduped,
        materialize(_get_published_groups(deduped, min_students)),
        _GROUP_COLUMNS,
        "inner",
    )
    masked_keys = {key: f"if(pooled, NULL, {key})" for key in STANDARD_GROUPS}
    masked = materialize(
        project(
            publishable, ["school_id", "pooled", "student_id", "gpa"], **masked_keys
        )
    )
    student_counts = aggregate(
        masked, _OUTPUT_KEY_COLUMNS, student_count=_STUDENT_COUNT_EXPR
    )
    stats = project(
        null_safe_join(
            student_counts,
            summarize(masked, _OUTPUT_KEY_COLUMNS, SummarySpec("gpa")),
            _OUTPUT_KEY_COLUMNS,
        ),
        [*_OUTPUT_KEY_COLUMNS, "student_count"],
        record_count="row_count",
        **statistic_columns("gpa", ["avg", "median"]),
    )
    return replace_json(stats, output)


def _get_published_groups(records: DataFrame, min_students: int) -> DataFrame:
    """Return the groups of all publishable schools, each with a ``pooled`` flag."""
    groups = materialize(
        aggregate(records, _GROUP_COLUMNS, students=_STUDENT_COUNT_EXPR)
    )
    is_small = f"students < {min_students}"
    sort_key = f"struct(students, {', '.join(STANDARD_GROUPS)})"
    pooled_records = join_group_lookup(
        records, groups.filter(is_small), _GROUP_COLUMNS, "left_semi"
    )
    small_pools = aggregate(
        pooled_records, ["school_id"], students=_STUDENT_COUNT_EXPR
    ).filter(is_small)
    donors = aggregate(
        groups.filter(f"NOT {is_small}"), ["school_id"], donor=f"min({sort_key})"
    )
    pool_donors = materialize(
        project(small_pools, ["school_id"], short="true").join(
            donors, "school_id", "left"
        )
    )
    publishable = join_group_lookup(groups, pool_donors, ["school_id"]).filter(
        "short IS NULL OR donor IS NOT NULL"
    )
    return project(
        publishable, _GROUP_COLUMNS, pooled=f"{is_small} OR donor <=> {sort_key}"
    )
