"""Referential integrity checks for keys that would silently drop or duplicate rows in a join."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortstats.functions.sql import literal
from cohortstats.jobs.outputs import begin_run, write_outputs
from cohortstats.operators.frames import aggregate, project, union_all
from cohortstats.sources.tables import load_table
from cohortstats.sources.workspace import materialize


class ForeignKey(NamedTuple):
    """A child table column that should reference rows in a parent table."""

    child_table: str
    column_name: str
    parent_table: str


STUDENT_FOREIGN_KEYS = (
    ForeignKey("student_records", "school_id", "schools"),
    ForeignKey("record_corrections", "school_id", "schools"),
    ForeignKey("class_gpa_lists", "school_id", "schools"),
    ForeignKey("record_corrections", "record_id", "student_records"),
    ForeignKey("student_surveys", "student_id", "student_records"),
)

_IS_ORPHAN = "id IS NOT NULL AND parents = 0"
_AUDIT_METRICS = {
    "row_count": "children",
    "null_count": "if(id IS NULL, children, 0)",
    "orphan_count": f"if({_IS_ORPHAN}, children, 0)",
    "orphan_id_count": f"int({_IS_ORPHAN})",
    "unused_id_count": "int(id IS NOT NULL AND children = 0)",
    "pair_count": "if(id IS NULL, 0, children * parents)",
}


def audit_links(
    spark: SparkSession,
    data_dir: str,
    output: str,
    links: Sequence[ForeignKey] = STUDENT_FOREIGN_KEYS,
) -> dict[str, DataFrame]:
    """Write metrics for each foreign key to ``links`` and all orphaned IDs to ``orphans``.

    Rows on both sides are counted per ID, which gives the join cardinality without running
    the join. Null IDs never match.
    """
    begin_run(spark, output)
    summary_dfs, orphan_dfs = [], []
    for foreign_key in links:
        id_counts_df = materialize(_count_rows_per_id(spark, data_dir, foreign_key))
        label_exprs = {
            field: literal(value) for field, value in foreign_key._asdict().items()
        }
        metric_exprs = {
            name: f"coalesce(sum({expr}), 0)" for name, expr in _AUDIT_METRICS.items()
        }
        summary_dfs.append(aggregate(id_counts_df, [], **label_exprs, **metric_exprs))
        orphan_dfs.append(
            project(
                id_counts_df.filter(_IS_ORPHAN),
                [],
                **label_exprs,
                id="id",
                row_count="children",
            )
        )
    tables = {"links": union_all(summary_dfs), "orphans": union_all(orphan_dfs)}
    return write_outputs(spark, output, tables)


def _count_rows_per_id(
    spark: SparkSession, data_dir: str, foreign_key: ForeignKey
) -> DataFrame:
    id_dfs = [
        project(
            load_table(spark, data_dir, table),
            [],
            id=foreign_key.column_name,
            is_child=is_child,
        )
        for table, is_child in (
            (foreign_key.child_table, "true"),
            (foreign_key.parent_table, "false"),
        )
    ]
    count_exprs = {
        "children": "count_if(is_child)",
        "parents": "count_if(NOT is_child)",
    }
    return aggregate(union_all(id_dfs), ["id"], **count_exprs)
