"""Check that full-table exports are compressed and match uncompressed exports line for line."""

import gzip
import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

from cohortstats.cli import run_command
from cohortstats.plans import discover_analyses
from cohortstats.sources.json_files import replace_json


def list_input_files(df):
    return sorted(Path(urlparse(file).path) for file in df.inputFiles())


def read_gzip_lines(files):
    return [
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]


@pytest.mark.parametrize(
    "name", ["records_json_export", "records_sorted_export", "json_sink"]
)
def test_full_export_is_complete_and_compressed(spark, sample_tables, name):
    files = list_input_files(discover_analyses()[name](spark, sample_tables))
    lines = read_gzip_lines(files)
    assert (
        len(lines)
        == spark.read.parquet(f"{sample_tables}/student_records.parquet").count()
    )
    assert all(None not in json.loads(line).values() for line in lines)
    assert sum(file.stat().st_size for file in files) < sum(map(len, lines)) / 3


@pytest.mark.parametrize("command", ["export", "export-ranked"])
def test_gzip_overwrites_plain_export_with_same_lines(
    spark, awkward_tables, tmp_path, command
):
    records_path = f"{awkward_tables}/student_records.parquet"
    argv = [command, "--input", records_path, "--output", str(tmp_path)]
    plain_df = run_command(spark, argv)
    lines = [
        line
        for file in list_input_files(plain_df)
        for line in file.read_bytes().splitlines()
    ]
    rows = sorted(map(repr, plain_df.collect()))
    compressed_df = run_command(spark, [*argv, "--gzip"])
    assert read_gzip_lines(sorted(tmp_path.glob("part-*"))) == lines
    assert sorted(map(repr, compressed_df.collect())) == rows


def test_large_compressed_partition_is_read_back_as_multiple_partitions(
    spark, tmp_path
):
    exported_df = replace_json(
        spark.range(1_200_000, numPartitions=1), str(tmp_path), compressed=True
    )
    assert exported_df.rdd.getNumPartitions() > 1
    assert exported_df.distinct().count() == exported_df.count() == 1_200_000
