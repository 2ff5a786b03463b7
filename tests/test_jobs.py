"""Test the batch jobs through the CLI using small synthetic input files."""

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from cohortstats.cli import build_parser, main, run_command
from cohortstats.jobs.incremental import IncrementalStats
from cohortstats.jobs.outputs import is_complete
from cohortstats.jobs.record_table import RecordTable
from cohortstats.jobs.reports import student_report
from cohortstats.operators.thresholds import at_least
from cohortstats.sources.json_files import replace_json
from cohortstats.sources.tables import SCHEMAS, load_records
from tests.awkward_tables import correction_row, record_row
from tests.support import create_arrow_table, assert_same_rows, create_dataframe

STUDENTS_CSV = """\
Age,Race,Romantic,GoOut,AttendanceRate,GPA
14,Avrelo,0,3,0.8,4.0
14,Avrelo,0,3,0.8,4.0
16,Avrelo,0,2,0.5,1.0
18,Bontik,1,4,0.81,2.0

18,Bontik,1,4,0.7,2.2
16,Dulmeth,0,5
15,,1,,0.9,4.0
17,Eskori,1,1,0.6,
17,Eskori,1,1,0.6,
15,Eskori,1,1,0.6,3.5
"""
DEFAULT_THRESHOLD_ARGS = [
    "--threshold",
    "GoOut,3,false",
    "--threshold",
    "AttendanceRate,0.8,TRUE",
]
DEFAULT_THRESHOLD_ARGS += ["--group", "Romantic", "--group", "Race"]


@pytest.fixture
def dataset(tmp_path):
    (tmp_path / "students.csv").write_text(STUDENTS_CSV)
    return str(tmp_path / "students.csv")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def run(spark, output):
    return lambda *argv: run_command(spark, [*map(str, argv), "--output", str(output)])


@pytest.fixture
def parquet_file(spark, tmp_path_factory):
    def write_parquet(rows, table_name):
        path = tmp_path_factory.mktemp("input") / "rows.parquet"
        pq.write_table(create_arrow_table(rows, SCHEMAS[table_name]), path)
        return path

    return write_parquet


def read_json_rows(folder):
    files = sorted(folder.glob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def test_report_writes_three_output_directories(run, dataset, output, capsys):
    run("report", "--dataset_file", dataset, *DEFAULT_THRESHOLD_ARGS)
    assert [row["GPA"] for row in read_json_rows(output / "threshold")] == [
        4.0,
        4.0,
        2.2,
    ]
    groups = {row.get("Race"): row for row in read_json_rows(output / "group")}
    stat_names = ["avg", "std", "var", "max", "min", "median", "mode"]
    assert list(groups["Bontik"]) == [
        "Romantic",
        "Race",
        *(f"{s}_GPA" for s in stat_names),
    ]
    stat_values = list(groups["Bontik"].values())[2:]
    assert stat_values == pytest.approx([2.1, 0.1, 0.01, 2.2, 2.0, 2.1, 2.0])
    assert groups["Dulmeth"] == {"Romantic": 0, "Race": "Dulmeth"}
    assert "mode_GPA" not in groups["Eskori"] and groups[None]["median_GPA"] == 4.0
    rates = read_json_rows(output / "GPA_by_GoOut")
    assert [row.get("GoOut") for row in rates] == [None, 1, 2, 3, 4, 5]
    assert [row["perfect_gpa_percentage"] for row in rates] == [100, 0, 0, 100, 0, 0]
    stdout = capsys.readouterr().out
    assert "AttendanceRate: double" in stdout and stdout.endswith(" s\n")


def test_report_without_thresholds_or_groups_includes_all_rows(run, dataset, output):
    run("report", "--dataset_file", dataset)
    assert len(read_json_rows(output / "threshold")) == 10
    assert [row["median_GPA"] for row in read_json_rows(output / "group")] == [3.5]


def test_report_accepts_headers_with_dots_and_spaces(any_spark, tmp_path, output):
    (tmp_path / "odd.csv").write_text("goout,gpa,Class no.,a`b\n1,2.0,7,x\n1,3.0,8,y\n")
    student_report(
        any_spark,
        str(tmp_path / "odd.csv"),
        str(output),
        [at_least("class NO.", 8)],
        ["a`b"],
    )
    assert read_json_rows(output / "threshold") == [
        {"goout": 1, "gpa": 3.0, "Class no.": 8, "a`b": "y"}
    ]
    assert {
        row["a`b"]: row["mode_GPA"] for row in read_json_rows(output / "group")
    } == {"x": 2, "y": 3}


def test_headers_are_safe_from_variable_substitution_and_sql_injection(
    run, tmp_path, output
):
    names = ["a${x}b", "ab", "${system:java.version}", "it's \\ `x`"]
    (tmp_path / "odd.csv").write_text(
        f"GoOut,GPA,{','.join(names)}\n" + "1,2.0,p,q,r,s\n" * 40
    )
    run(
        "report",
        "--dataset_file",
        tmp_path / "odd.csv",
        *(f"--group={name}" for name in names),
    )
    (group,) = read_json_rows(output / "group")
    assert [group[name] for name in names] == list("pqrs")
    run("profile", "--dataset_file", tmp_path / "odd.csv")
    values = {
        row["column_name"]: row["column_value"]
        for row in read_json_rows(output / "text_values")
    }
    assert values == dict(zip(names, "pqrs"))


def test_fractional_value_in_integer_column_is_grouped_as_null(run, tmp_path, output):
    (tmp_path / "odd.csv").write_text(
        "Romantic,GoOut,GPA\n0,3,4\n0.5,3.5,2\n0,3000000000,1\n"
    )
    run(
        "report",
        "--dataset_file",
        tmp_path / "odd.csv",
        "--group=Romantic",
        *DEFAULT_THRESHOLD_ARGS[:2],
    )
    assert read_json_rows(output / "threshold") == [
        {"Romantic": 0, "GoOut": 3, "GPA": 4.0}
    ]
    assert [row.get("GoOut") for row in read_json_rows(output / "GPA_by_GoOut")] == [
        None,
        3,
    ]
    means = {
        row.get("Romantic"): row["avg_GPA"] for row in read_json_rows(output / "group")
    }
    assert means == {0: 2.5, None: 2.0}


@pytest.mark.parametrize(
    "argv",
    [
        ["report"],
        ["report", "--dataset_file", "x", "--threshold", "GoOut,3"],
        ["report", "--dataset_file", "x", "--threshold", "GoOut,three,true"],
        ["append"],
        ["append", "one", "two"],
    ],
)
def test_invalid_arguments_print_usage_and_exit(argv, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(argv)
    assert exc_info.value.code == 2 and "usage:" in capsys.readouterr().err


def test_default_app_name():
    assert (
        build_parser().parse_args(["report", "--dataset_file", "x"]).app_name
        == "spark_app"
    )


def test_interrupted_report_is_incomplete_and_rerun_replaces_stale_output(
    spark, run, dataset, output, monkeypatch
):
    def fail_on_group_write(df, path):
        if path.endswith("group"):
            raise InterruptedError
        return replace_json(df, path)

    run("report", "--dataset_file", dataset, "--group", "GoOut")
    assert is_complete(spark, str(output))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("cohortstats.jobs.outputs.replace_json", fail_on_group_write)
        student_report(spark, dataset, str(output), groups=["Race"])
    assert not is_complete(spark, str(output))
    (output / "group" / "_temporary").mkdir()

    run("report", "--dataset_file", dataset, *DEFAULT_THRESHOLD_ARGS)
    groups = read_json_rows(output / "group")
    assert (
        is_complete(spark, str(output))
        and len(read_json_rows(output / "threshold")) == 3
    )
    assert len(groups) == 5 and not any("GoOut" in row for row in groups)


def test_read_failure_leaves_output_marked_incomplete(spark, run, dataset, output):
    run("age-report", "--dataset_file", dataset)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run("age-report", "--dataset_file", f"{dataset}.absent")
    assert not is_complete(spark, str(output)) and read_json_rows(
        output / "average_age"
    )


def test_unknown_column_fails_before_writing_output(spark, run, dataset, output):
    with pytest.raises(ValueError, match="ShoeSize"):
        run("report", "--dataset_file", dataset, "--group", "ShoeSize")
    assert not output.exists()


def test_job_refuses_to_overwrite_its_input(spark, parquet_file):
    path = parquet_file([record_row(1)], "student_records")
    with pytest.raises(SystemExit, match="must not lie within the output"):
        run_command(
            spark,
            ["deduplicate", f"--input={path}", f"--output={path.parent.as_uri()}/"],
        )
    assert path.exists()


def test_split_median_report_writes_median_separately(run, dataset, output):
    run("split-median-report", "--dataset_file", dataset)
    groups = read_json_rows(output / "group")
    medians = read_json_rows(output / "median")
    assert len(groups) == len(medians) == 5 and not any(
        "median_GPA" in row for row in groups
    )
    assert {"Romantic": 1, "Race": "Bontik", "median_GPA": 2.1} in medians
    assert (
        len(read_json_rows(output / "threshold")),
        len(read_json_rows(output / "GPA_by_GoOut")),
    ) == (3, 6)


def test_age_report_preserves_output_and_column_names(run, dataset, output):
    run("age-report", "--dataset_file", dataset)
    assert read_json_rows(output / "average_age") == [{"avg(Age)": 16.0}]
    summary = {"avg_age": 16.0, "avg_gpa_young": 2.1, "avg_gpa_old": 3.875}
    assert read_json_rows(output / "average_gpa") == [summary]
    assert {"GoOut": 3, "avg(GPA)": 4.0} in read_json_rows(output / "gpa_goout")


def test_profile_prints_summary_and_writes_duplicates_and_text_values(
    run, dataset, output, capsys
):
    run("profile", "--dataset_file", dataset)
    stdout_lines = capsys.readouterr().out.splitlines()
    assert {"10 rows, 6 columns", "3 of type integer: Age, Romantic, GoOut"} < set(
        stdout_lines
    )
    assert stdout_lines[-2:] == ["6 missing cells", "2 duplicate rows"]
    assert sorted(row["Age"] for row in read_json_rows(output / "duplicates")) == [
        14,
        17,
    ]
    assert len(read_json_rows(output / "text_values")) == 5


def test_append_prints_rows_and_preserves_existing_output(run, dataset, capsys):
    assert [run("append", dataset).count() for _ in range(2)] == [10, 20]
    stdout = capsys.readouterr().out
    assert "|Eskori " in stdout and "GPA: double" in stdout


def test_every_record_is_either_accepted_unchanged_or_quarantined(
    spark, run, awkward_tables
):
    records_path = f"{awkward_tables}/student_records.parquet"
    for _ in range(2):
        accepted_df, quarantine_df = run("validate", "--input", records_path)
    combined_df = accepted_df.unionByName(quarantine_df.drop("failed_columns"))
    assert_same_rows(combined_df, load_records(spark, awkward_tables).collect())


def test_upload_ingestion_is_idempotent(run, parquet_file):
    lines_path = parquet_file(
        [(1, 1, "gpa"), (1, 2, "3"), (1, 3, "high")], "upload_lines"
    )
    for _ in range(2):
        accepted_df, quarantine_df = run("ingest-uploads", "--input", lines_path)
    assert_same_rows(accepted_df.select("line_no", "gpa"), [(2, 3.0)])
    assert_same_rows(quarantine_df, [(1, 3, "high", "number")])


def test_deduplication_preserves_all_columns(run, parquet_file):
    rows = [
        record_row(n, student_id=1, term=1, remarks=f"entry {n}") for n in (1, 2, 2)
    ]
    deduplicated_df = run(
        "deduplicate", "--input", parquet_file(rows, "student_records")
    )
    assert_same_rows(deduplicated_df, [(*rows[1], 2)])


def test_ranked_export_is_sorted_across_part_files(spark, awkward_tables, output):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records_path = f"{awkward_tables}/student_records.parquet"
    run_command(
        session, ["export-ranked", "--input", records_path, "--output", str(output)]
    )
    assert len(list(output.glob("part-*"))) > 1
    row_numbers = [row["row_no"] for row in read_json_rows(output)]
    assert row_numbers == list(range(1, pq.read_metadata(records_path).num_rows + 1))


def test_merge_is_idempotent_atomic_and_order_independent(
    spark, run, parquet_file, output
):
    older_ts = datetime(2024, 1, 1)
    newer_ts = datetime(2024, 2, 1)
    records = [record_row(n, gpa=1.0, remarks="kept") for n in (1, 2, 3, 3)]
    newer = [
        correction_row(1, 1, newer_ts, gpa=2.0),
        correction_row(2, 2, newer_ts, withdrawn=True),
    ]
    older = [correction_row(n + 2, n, older_ts, gpa=3.0) for n in (1, 2, 9)]
    table = RecordTable(spark, str(output))

    run("load-records", "--input", parquet_file(records, "student_records"))
    batch_df = spark.read.parquet(str(parquet_file(newer, "record_corrections")))
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            batch_df.filter("correction_id != 2 OR raise_error('stopped') IS NULL")
        )
    assert table.current().count() == 3

    for corrections in (newer, older, newer):
        run(
            "merge-corrections",
            "--input",
            parquet_file(corrections, "record_corrections"),
        )
    assert_same_rows(
        table.current().select("record_id", "gpa", "remarks", "correction_id"),
        [(1, 2.0, "kept", 1), (3, 1.0, "kept", None), (9, 3.0, None, 11)],
    )


def test_batch_is_applied_exactly_once_after_interrupted_refresh(
    any_spark, output, monkeypatch
):
    def create_batch(*values):
        return create_dataframe(
            any_spark, [(None, value) for value in values], "k int, v double"
        )

    def raise_interrupted(*_):
        raise InterruptedError

    stats = IncrementalStats(any_spark, str(output), ["k"], "v")
    assert stats.refresh(1, create_batch(1.0, 1.0, 5.0, None))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("cohortstats.jobs.incremental.summarize", raise_interrupted)
        stats.refresh(2, create_batch(5.0, 5.0, 2.0))
    assert [stats.refresh(2, create_batch(5.0, 5.0, 2.0)) for _ in range(2)] == [
        True,
        False,
    ]
    stat_columns = ["row_count", "median_v", "mode_v"]
    assert_same_rows(stats.report(1).select(stat_columns), [(4, 1.0, 1.0)])
    assert_same_rows(stats.report(2).select(stat_columns), [(7, 3.5, 5.0)])


def test_refresh_stats_and_reload_terms_are_idempotent(
    run, parquet_file, spark, tmp_path
):
    batch_path = str(
        parquet_file([record_row(1, term=20221, gpa=3.0)], "student_records")
    )
    assert run("refresh-stats", "--input", batch_path, "--batch_no", 1)
    assert not run("refresh-stats", "--input", batch_path, "--batch_no", 1)
    for _ in range(2):
        df = run_command(
            spark, ["reload-terms", "--input", batch_path, f"--output={tmp_path}/terms"]
        )
    assert df.count() == 1


def test_enforce_rules_fails_when_batch_violates_learned_rules(
    spark, run, parquet_file, tmp_path
):
    baseline_path, invalid_path = (
        parquet_file(
            [record_row(n, age=min_age + n % 4) for n in range(200)], "student_records"
        )
        for min_age in (14, 140)
    )
    rules_path = str(tmp_path / "rules")
    run_command(
        spark, ["suggest-rules", "--input", str(baseline_path), "--output", rules_path]
    )
    run("enforce-rules", "--input", baseline_path, "--rules", rules_path)
    with pytest.raises(SystemExit, match="1 rules did not pass"):
        run("enforce-rules", "--input", invalid_path, "--rules", rules_path)


def test_saved_model_and_sketches_work_without_source_data(
    spark, run, parquet_file, tmp_path
):
    features = {"attendancerate": 0.5, "study_hours": 1.0, "test_score": 50.0}
    rows = [
        record_row(
            n, student_id=n % 4, term=n // 4, goout=1, gpa=4.0 - (n % 4 > 0), **features
        )
        for n in range(8)
    ]
    source_path = parquet_file(rows, "student_records")
    for command in ("train-model", "sketch-terms"):
        run_command(
            spark, [command, f"--input={source_path}", f"--output={tmp_path / command}"]
        )
    source_path.unlink()

    batch_path = parquet_file(
        [record_row(1, goout=1, **features), record_row(2)], "student_records"
    )
    scored_df = run("score", "--input", batch_path, "--model", tmp_path / "train-model")
    assert [row.probability for row in sorted(scored_df.collect())] == [
        pytest.approx(0.25),
        None,
    ]
    ranges_df = run("term-ranges", "--input", tmp_path / "sketch-terms")
    assert_same_rows(ranges_df, [(0, 0, 1, 4, 4), (0, 1, 1, 8, 4), (1, 1, 1, 4, 4)])


def test_release_pools_or_suppresses_small_groups(run, parquet_file):
    students = {
        (1, "kept"): range(10),
        (1, "a"): range(5),
        (1, "b"): range(5, 10),
        (2, "kept"): range(10),
        (2, None): range(10),
        (2, "small"): range(8, 11),
        (3, "a"): range(9),
        (3, "the same students"): range(9),
    }
    members = [(*group, student) for group, ids in students.items() for student in ids]
    rows = [
        record_row(n, school_id=school, race=race, student_id=student, gpa=2.0)
        for n, (school, race, student) in enumerate(members)
    ]
    released_df = run("release", "--input", parquet_file(rows * 2, "student_records"))
    assert_same_rows(
        released_df.select("school_id", "race", "student_count", "record_count"),
        [
            (1, "kept", 10, 10),
            (1, None, 10, 10),
            (2, "kept", 10, 10),
            (2, None, 11, 13),
        ],
    )


def test_audit_orphan_list_matches_orphan_counts(run, awkward_tables, output):
    run("audit-links", "--data_dir", awkward_tables)
    links = read_json_rows(output / "links")
    orphans = read_json_rows(output / "orphans")
    assert len(orphans) == sum(link["orphan_id_count"] for link in links) > 0
    assert sum(row["row_count"] for row in orphans) == sum(
        link["orphan_count"] for link in links
    )


def test_runs_analysis_by_name(run, awkward_tables, output):
    run("analysis", "table_shape", "--data_dir", awkward_tables)
    assert read_json_rows(output) == [{"row_count": 1963, "column_count": 18}]
