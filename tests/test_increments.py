"""Check that incremental updates have low write amplification and clean up temporary data."""

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortstats.jobs.history import RecordHistory
from cohortstats.jobs.incremental import IncrementalStats
from cohortstats.jobs.record_table import RecordTable
from cohortstats.operators.statistics import group_stats
from cohortstats.sources.deltas import DeltaLog, KeyedTable
from cohortstats.sources.tables import SCHEMAS, load_records
from cohortstats.sources.workspace import CHECKPOINT_DIR_KEY
from cohortstats.streaming.corrected_rate import CorrectedRate
from tests.awkward_tables import correction_row, record_row
from tests.support import assert_same_rows, create_dataframe

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))


def count_rows_written(folder: Path, action) -> int:
    """Count rows in the Parquet files added by `action`, asserting that it deletes none."""
    before = set(folder.rglob("*.parquet"))
    action()
    after = set(folder.rglob("*.parquet"))
    assert before <= after
    return sum(pq.read_metadata(file).num_rows for file in after - before)


@pytest.fixture
def early_merges(monkeypatch):
    monkeypatch.setattr("cohortstats.sources.deltas.FAN_IN", 3)


@pytest.fixture
def corrections(spark):
    return lambda *rows: create_dataframe(spark, rows, SCHEMAS["record_corrections"])


def test_delta_log_compacts_appended_deltas(spark, tmp_path, early_merges):
    log = DeltaLog(spark, str(tmp_path), lambda df: df)
    for number in range(1, 11):
        log.add(spark.range(number, number + 1, numPartitions=1))
    log.add(spark.range(99, 100), number=10)
    assert_same_rows(log.read(), [(number,) for number in [*range(1, 10), 99]])
    assert log.read(9).count() == 9 and len(list(tmp_path.iterdir())) == 5


def test_keyed_table_writes_only_upserted_rows(spark, tmp_path, early_merges):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.publish(
        create_dataframe(spark, [(k, "old") for k in (None, 1, 2)], "k int, v string")
    )
    update_df = create_dataframe(spark, [(None, "new")], "k int, v string")
    assert count_rows_written(tmp_path, lambda: table.publish(update_df)) == 1
    table.publish(create_dataframe(spark, [(2, None)], "k int, v string"))
    assert_same_rows(table.read(), [(None, "new"), (1, "old"), (2, None)])


def test_incremental_stats_are_exact_and_clean_up_checkpoints(
    spark, tmp_path, early_merges
):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path / "scratch"))
    stats = IncrementalStats(
        session, str(tmp_path / "stats"), ["k"], "v", keep_reports=2
    )
    choices = {
        "one slice": [1 + step * 1e-4 for step in range(9)],
        "spread": [step / 1000 for step in range(-3000, 3000)],
        "odd": [None, 0.0, -0.0, 5e-324, -1.0, math.inf, math.nan],
        None: [None],
    }
    rows = []
    for batch_no in range(4):
        batch = [
            (key, rng.choice(values))
            for key, values in choices.items()
            for _ in range(99)
        ]
        stats.refresh(batch_no, create_dataframe(session, batch, "k string, v double"))
        rows += batch
        expected = group_stats(
            create_dataframe(spark, rows, "k string, v double"), ["k"], "v"
        ).collect()
        assert_same_rows(stats.report().drop("row_count"), expected)
        assert not list((tmp_path / "scratch").iterdir())
    assert len(list((tmp_path / "stats" / "report").iterdir())) == 2


def test_refresh_rewrites_slice_totals_but_not_existing_counts(spark, tmp_path):
    stats = IncrementalStats(spark, str(tmp_path), ["k"], "v")
    stats.refresh(1, spark.range(100_000).selectExpr("0 AS k", "2 + id / 50000 AS v"))
    batch_df = create_dataframe(spark, [(0, 3.0)], "k int, v double")
    assert count_rows_written(tmp_path, lambda: stats.refresh(2, batch_df)) < 600
    assert_same_rows(stats.report().select("median_v", "mode_v"), [(3.0, 3.0)])


def test_merge_writes_only_corrections_until_compaction(
    spark, sample_tables, corrections, tmp_path
):
    table = RecordTable(spark, str(tmp_path))
    table.load(load_records(spark, sample_tables))
    batch_df = corrections(correction_row(1, -7, JANUARY, gpa=1.5))
    assert count_rows_written(tmp_path, lambda: table.merge(batch_df)) == 1
    table.compact()
    assert_same_rows(table.current().filter("record_id = -7").select("gpa"), [(1.5,)])


def test_correction_batch_logs_only_affected_records(
    spark, sample_tables, corrections, tmp_path
):
    rate = CorrectedRate(spark, str(tmp_path))
    rate.seed(load_records(spark, sample_tables))
    batch_df = corrections(correction_row(1, -7, JANUARY, goout=1))
    assert (
        count_rows_written(tmp_path, lambda: rate.apply(batch_df, 0))
        == 1 + rate.report().count()
    )


def test_history_orders_late_arriving_corrections_by_event_time(
    spark, corrections, tmp_path
):
    history = RecordHistory(spark, str(tmp_path))
    records = [record_row(record_id, gpa=1.0) for record_id in (1, 1, 2)]
    history.start(create_dataframe(spark, records, SCHEMAS["student_records"]))
    withdrawal = correction_row(1, 1, FEBRUARY, withdrawn=True)
    history.update(corrections(withdrawal, correction_row(5, 1, MARCH, gpa=3.0)))
    late_df = corrections(
        correction_row(9, 1, JANUARY, gpa=2.0), correction_row(4, 1, MARCH)
    )
    assert count_rows_written(tmp_path, lambda: history.update(late_df)) == 4

    assert_same_rows(
        history.versions().select(
            "record_id", "version_no", "valid_from", "valid_to", "gpa"
        ),
        [
            (1, 1, None, JANUARY, 1.0),
            (1, 2, JANUARY, FEBRUARY, 2.0),
            (1, 3, MARCH, None, 3.0),
            (2, 1, None, None, 1.0),
        ],
    )
    assert_same_rows(history.as_of(FEBRUARY).select("record_id"), [(2,)])
