"""Tests for lossless file round trips and recovery from interrupted writes."""

import json
import math
from itertools import product
from types import SimpleNamespace

import pytest

from cohortstats.operators.frames import conform_to_schema
from cohortstats.sources.csv_files import append_csv, read_csv, read_student_csv
from cohortstats.sources.json_files import replace_json
from cohortstats.sources.line_archive import unpack_csv_files
from cohortstats.sources.parquet_files import overwrite_partitions, overwrite_parquet
from cohortstats.sources.tables import SCHEMAS
from cohortstats.sources.versions import VersionedTable
from cohortstats.sources.workspace import (
    CHECKPOINT_DIR_KEY,
    get_shared_folder,
    materialize,
)
from tests.awkward_tables import TIMESTAMPS, REMARKS, line_rows
from tests.support import assert_same_rows, create_dataframe

NUMBERS = [
    0.1 + 0.2,
    5e-324,
    1.7976931348623157e308,
    -0.0,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
EDGE_CASE_SCHEMA = "text string, number double, moment timestamp_ntz"


def build_edge_case_rows(*extra_texts):
    texts = [*set(REMARKS), *extra_texts]
    return list(product(texts, NUMBERS, TIMESTAMPS[:2]))


def to_sorted_reprs(rows):
    return sorted(repr(tuple(row)) for row in rows)


def test_json_overwrite_round_trips_losslessly(spark, tmp_path):
    rows = [*build_edge_case_rows("", "two\r\nlines", "\0"), (None, None, None)]
    replace_json(spark.range(5), str(tmp_path))
    exported_df = replace_json(
        create_dataframe(spark, rows, EDGE_CASE_SCHEMA), str(tmp_path)
    )
    assert to_sorted_reprs(exported_df.collect()) == to_sorted_reprs(rows)
    lines = [
        line
        for file in tmp_path.glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert len(lines) == len(rows)
    assert all(None not in json.loads(line).values() for line in lines)


def test_csv_append_round_trips_losslessly(spark, tmp_path):
    rows = [*build_edge_case_rows(), (None, None, None)]
    for _ in range(2):
        append_csv(create_dataframe(spark, rows, EDGE_CASE_SCHEMA), str(tmp_path))
    archive_df = read_csv(spark, str(tmp_path), EDGE_CASE_SCHEMA, header=False)
    assert to_sorted_reprs(archive_df.collect()) == to_sorted_reprs(rows * 2)


def test_malformed_values_in_declared_columns_are_read_as_null(spark, tmp_path):
    (tmp_path / "students.csv").write_text(
        "Age,GPA,Race,extra\n16.5,high,007,1\n\n17,3.5\n"
    )
    students_df = read_student_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in students_df.dtypes] == [
        "int",
        "double",
        "string",
        "int",
    ]
    assert_same_rows(students_df, [(None, None, "007", 1), (17, 3.5, None, None)])
    with pytest.raises(ValueError, match="holds double"):
        conform_to_schema(students_df, "gpa int")


def test_archived_file_is_unpacked_in_parallel(spark, tmp_path):
    rows = line_rows([["a,b", *(f"{n},x" for n in range(100))], ["a,b"]])
    unpack_csv_files(
        create_dataframe(spark, rows, SCHEMAS["export_lines"]).repartition(4),
        str(tmp_path),
    )
    assert [file.read_text().split("\n")[0] for file in tmp_path.glob("part-*")] == [
        "a,b"
    ] * 4
    assert_same_rows(read_csv(spark, str(tmp_path)), [(n, "x") for n in range(100)])


def test_rejects_archived_files_with_mismatched_headers(spark, tmp_path):
    lines_df = create_dataframe(
        spark, line_rows([["a,b", "1,2"], ["b,a", "2,1"]]), SCHEMAS["export_lines"]
    )
    with pytest.raises(Exception, match="different headers"):
        unpack_csv_files(lines_df, str(tmp_path))


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    def get_other_partition_mtimes():
        files = tmp_path.glob("term=*/*.parquet")
        return {
            file: file.stat().st_mtime_ns
            for file in files
            if file.parent.name != "term=2"
        }

    schema = "term bigint, v string"
    overwrite_parquet(
        create_dataframe(spark, [(1, "a"), (2, "b"), (None, "c")], schema),
        str(tmp_path),
        "term",
    )
    mtimes_before = get_other_partition_mtimes()
    for _ in range(2):
        result_df = overwrite_partitions(
            create_dataframe(spark, [(2, "new")], schema), str(tmp_path), "term"
        )
    assert_same_rows(result_df, [(1, "a"), (2, "new"), (None, "c")])
    assert result_df.dtypes == [("term", "bigint"), ("v", "string")]
    assert len(mtimes_before) == 2 and get_other_partition_mtimes() == mtimes_before


def test_failed_publish_is_not_visible_to_readers(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.publish(spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        table.publish(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id")
        )
    assert table.read().count() == 1
    table.publish(spark.range(2))
    assert (table.latest_version(), table.read().count()) == (1, 2)


def test_retention_only_deletes_versions_from_current_run(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).publish(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), keep=2)
    for row_count in range(3):
        table.publish(spark.range(row_count))
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        "v000000",
        "v000002",
        "v000003",
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(file.startswith(f"{tmp_path.as_uri()}/") for file in files)


def test_local_session_defaults_to_temporary_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    checkpoint_dirs = [None]
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.unset(CHECKPOINT_DIR_KEY)
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        get_shared_folder(session)
        == get_shared_folder(session)
        == f"file:{next(tmp_path.iterdir())}"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(("other", "jobs"), [("Age", 1), ("siblings", 3)])
def test_schema_inference_runs_only_for_undeclared_columns(
    spark, tmp_path, other, jobs
):
    """Reading the header takes one job; schema inference adds a header read and a full scan."""
    (tmp_path / "students.csv").write_text(f"gpa,{other}\n4,17\n")
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    students_df = read_student_csv(spark, str(tmp_path))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert students_df.dtypes == [("gpa", "double"), (other, "int")]
    assert_same_rows(students_df, [(4.0, 17)])
    assert len(context.statusTracker().getJobIdsForGroup(str(tmp_path))) == jobs
