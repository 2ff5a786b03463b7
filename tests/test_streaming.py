"""Tests for streaming jobs run through the CLI, including recovery from uncommitted micro-batches."""

import math
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from cohortstats.cli import run_command
from cohortstats.conventions import STANDARD_GROUPS
from cohortstats.jobs.incremental import IncrementalStats
from cohortstats.sources.csv_files import STUDENT_CSV_SCHEMA, read_csv, read_student_csv
from cohortstats.sources.deltas import KeyedTable
from cohortstats.sources.json_files import read_json
from cohortstats.sources.tables import SCHEMAS
from cohortstats.sources.versions import VersionedTable
from cohortstats.streaming.corrected_rate import CorrectedRate
from cohortstats.streaming.runtime import STATE_STORE_PROVIDER_KEY
from tests.awkward_tables import EXPORT_HEADER, correction_row, record_row
from tests.support import create_arrow_table, assert_same_rows

SUNDAY = datetime(2024, 3, 10, 23, 59, 59, 999_999)


class StreamingJobRunner:
    """Run a streaming command with its own landing, output and checkpoint directories."""

    def __init__(self, spark, folder, *argv):
        self.spark, self.argv = spark, argv
        self.landing = folder / "landing"
        self.checkpoint = folder / "checkpoint"
        self.output = str(folder / "output")
        self.landing.mkdir()

    def next_file(self):
        return self.landing / f"delivery-{len(list(self.landing.iterdir()))}"

    def deliver(self, rows, table_name="student_records"):
        pq.write_table(create_arrow_table(rows, SCHEMAS[table_name]), self.next_file())
        self.run()

    def run(self):
        paths = {
            "input": self.landing,
            "output": self.output,
            "checkpoint": self.checkpoint,
        }
        options = [f"--{name}={path}" for name, path in paths.items()]
        run_command(self.spark, [*self.argv, *options])

    def lose_last_commit(self):
        """Delete the latest commit log entry to simulate a crash between a batch's write and commit."""
        commits_dir = self.checkpoint / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def report(self):
        return VersionedTable(self.spark, self.output).read()


def test_csv_archive_ingests_each_file_exactly_once(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, "stream-csv")
    line = '1,,16, A ,,oops,,NaN,,"a ""b"", \\"'
    for simulate_crash in (True, False):
        runner.next_file().write_text(f"{EXPORT_HEADER}\n{line}\n\n{line}\n")
        runner.run()
        if simulate_crash:
            runner.lose_last_commit()
    row = (1, None, 16, " A ", None, None, None, math.nan, None, 'a "b", \\')
    assert_same_rows(
        read_csv(spark, runner.output, STUDENT_CSV_SCHEMA, header=False), [row] * 4
    )


def test_batch_and_stream_parse_invalid_integers_identically(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, "stream-csv")
    lines = [f"1,,16,A,0,{goout},,2.5" for goout in ("3", "3.5", "3000000000", "abc")]
    runner.next_file().write_text("\n".join([EXPORT_HEADER, *lines]))
    runner.run()
    batch_rows = read_student_csv(spark, str(runner.landing)).collect()
    assert [row.GoOut for row in batch_rows] == [3, None, None, None]
    assert_same_rows(
        read_csv(spark, runner.output, STUDENT_CSV_SCHEMA, header=False), batch_rows
    )


def test_threshold_stream_deduplicates_and_keeps_late_records(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, "stream-thresholds")
    matching_row = record_row(
        1, goout=3, attendancerate=0.8, study_hours=math.nan, remarks=""
    )
    late_row = record_row(
        2, goout=5, attendancerate=0.1, received_at=datetime(1999, 1, 1)
    )
    runner.deliver([matching_row, matching_row, record_row(3, goout=3)])
    runner.lose_last_commit()
    runner.deliver([matching_row, late_row])
    assert_same_rows(
        read_json(spark, runner.output, SCHEMAS["student_records"]),
        [matching_row, late_row],
    )
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_school_stats_recover_after_crash(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, "stream-school-stats")
    runner.deliver([record_row(1, gpa=1.0), record_row(2, school_id=5)])
    runner.lose_last_commit()
    runner.deliver([record_row(3, gpa=3.0)])
    school_stats_df = KeyedTable(spark, runner.output, ["school_id"]).read()
    assert_same_rows(
        school_stats_df, [(None, 2, 2.0, 1.0, 1.0, 3.0, 1.0), (5, 1, *[None] * 5)]
    )
    assert spark.read.parquet(f"{runner.output}/*").filter("school_id = 5").count() == 1


def test_exact_median_and_mode_recover_after_crash(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, "stream-group-stats")
    runner.deliver([record_row(1, gpa=1.0), record_row(2, gpa=2.0)])
    runner.lose_last_commit()
    runner.deliver([record_row(3, gpa=4.0), record_row(4, gpa=4.0)])
    report_df = IncrementalStats(spark, runner.output, STANDARD_GROUPS, "gpa").report()
    assert_same_rows(
        report_df.select("row_count", "median_gpa", "mode_gpa"), [(4, 3.0, 4.0)]
    )


def test_late_record_updates_its_event_time_week(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, "stream-weekly-rate")
    on_time_cutoff = SUNDAY + timedelta(hours=168)
    runner.deliver(
        [record_row(1, recorded_at=SUNDAY, received_at=on_time_cutoff), record_row(2)]
    )
    assert_same_rows(runner.report(), [(date(2024, 3, 4), None, 1, 0, 0.0, 0)])
    runner.deliver(
        [record_row(3, gpa=4.0, recorded_at=SUNDAY, received_at=datetime(2025, 1, 1))]
    )
    assert_same_rows(runner.report(), [(date(2024, 3, 4), None, 2, 1, 50.0, 1)])

    runner.checkpoint = tmp_path / "another checkpoint"
    with pytest.raises(Exception, match="written by a query with another checkpoint"):
        runner.run()


def test_earlier_records_are_reclassified_when_mean_age_changes(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, "stream-age-split")
    runner.deliver([record_row(1, age=14, gpa=1.0), record_row(2, age=16, gpa=2.0)])
    assert_same_rows(runner.report(), [(None, 15.0, 1, 1, 2.0, 1.0)])
    runner.lose_last_commit()
    runner.deliver([record_row(3, age=30), record_row(4, gpa=4.0)])
    assert_same_rows(runner.report(), [(None, 20.0, 1, 2, None, 1.5)])


def test_quality_monitor_counts_duplicates_across_batches(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, "stream-quality")
    duplicate_row = record_row(1, gpa=2.0, received_at=SUNDAY)
    runner.deliver([duplicate_row, duplicate_row])
    runner.lose_last_commit()
    runner.deliver([duplicate_row, record_row(2, gpa=math.nan, received_at=SUNDAY)])
    assert_same_rows(runner.report(), [(SUNDAY.date(), 4, 2, 3 * 15 + 16, 2.0, 2.0)])


def test_corrections_retract_previous_values_from_aggregates(spark, tmp_path):
    gpas = {1: 4.0, 2: math.nan, 3: 1e300, 4: 2.5}
    records = [record_row(n, goout=1, gpa=gpas[n]) for n in (1, 1, 2, 3, 4)]
    records.append(record_row(5, goout=2))
    records_file = tmp_path / "records.parquet"
    pq.write_table(
        create_arrow_table(records, SCHEMAS["student_records"]), records_file
    )
    runner = StreamingJobRunner(
        spark, tmp_path, "stream-corrected-rate", f"--records={records_file}"
    )
    rate = CorrectedRate(spark, runner.output)
    earlier_ts = SUNDAY - timedelta(days=1)

    withdrawals = [correction_row(n, n, SUNDAY, withdrawn=True) for n in (2, 3, 5)]
    runner.deliver(withdrawals, "record_corrections")
    assert_same_rows(rate.report(), [(1, 2, 1, 50.0, 3.25)])
    runner.lose_last_commit()

    stale_update = correction_row(6, 2, earlier_ts, goout=1)
    group_change = correction_row(7, 1, earlier_ts, gpa=4.0)
    reinstatement = correction_row(8, 5, SUNDAY, goout=3)
    runner.deliver(
        [*withdrawals, stale_update, group_change, group_change, reinstatement],
        "record_corrections",
    )
    expected = [(1, 1, 0, 0.0, 2.5), (None, 1, 1, 100.0, 4.0), (3, 1, 0, 0.0, None)]
    assert_same_rows(rate.report(), expected)
