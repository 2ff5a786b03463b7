"""End-to-end pipeline tests, plus empty-corpus checks for every query."""

from collections import Counter

import pytest

import corpus_pipeline
from cohortstats.llm import queries
from cohortstats.llm.__main__ import main
from cohortstats.llm.token_shards import read_token_documents
from cohortstats.sources.workspace import materialize
from tests.llm.corpus import PASSAGE, documents, generate_text, write_corpus
from tests.support import run_queries_concurrently

QUERIES = [
    queries.repeated_substrings,
    queries.repeated_lines,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.archived_pages,
    queries.source_mix,
    queries.benchmark_overlap,
    queries.token_checksums,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_results(spark, tmp_path_factory):
    data_dir = write_corpus(tmp_path_factory.mktemp("empty"))
    return run_queries_concurrently(
        spark, data_dir, {query: query for query in QUERIES}
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_corpus_returns_empty_result(query, empty_results):
    columns, rows = empty_results[query].result()
    assert columns and not rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(i, generate_text(i, 200)) for i in range(40)]
    clean += [(None, generate_text(41, 200)), (42, generate_text(42, 4000))]
    # The first text is deliberately corrupted. Like all the others, it is synthetic.
    low_quality = [
        (50, generate_text(50, 200).replace(" ", "### ")),
        (51, None),
        (52, ""),
        (None, None),
    ]
    duplicates = [(60, clean[0][1]), clean[1], (62, f"{clean[-1][1]} Postscript.")]
    contaminated = [(70, f"{generate_text(70, 200)} {PASSAGE}")]
    data_dir = write_corpus(tmp_path, benchmark=[(1, PASSAGE)])

    docs = input_df = documents(spark, clean + low_quality + duplicates + contaminated)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns
        docs = materialize(stage(spark, docs, data_dir))
        results.append(Counter(row.doc_id for row in docs.collect()))

    expected = [clean + duplicates + contaminated, clean + contaminated, clean]
    assert results[:3] == [Counter(doc_id for doc_id, _ in rows) for rows in expected]
    mixed_counts, written_counts = results[3:]
    assert set(mixed_counts) <= set(results[2]) and set(mixed_counts.values()) == {1, 2}
    assert written_counts == mixed_counts


def test_cli_writes_full_outputs(spark, tmp_path):
    rows = [(i, "a\nb\nc", None, None, None) for i in (1, 2)]
    write_corpus(tmp_path, documents=rows, pages=[(1, None, "<p>")])
    command_inputs = {
        "dedup-lines": "documents.parquet",
        "archive": "pages.parquet",
        "captures": "archive",
    }
    for command, source in command_inputs.items():
        main(
            [command, f"--input={tmp_path / source}", f"--output={tmp_path / command}"]
        )
    deduplicated_df = spark.read.parquet(str(tmp_path / "dedup-lines")).select(
        "doc_id", "text"
    )
    assert dict(deduplicated_df.collect()) == {1: "a\nb\nc", 2: ""}
    assert (
        spark.read.parquet(str(tmp_path / "captures")).first().response.payload
        == b"<p>"
    )


def test_pipeline_writes_shards_to_output_directory(spark, tmp_path):
    rows = [(i, generate_text(i, 100), "en", "web", 0) for i in range(10)]
    output_dir = str(tmp_path / "shards")
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=rows), output_dir
    )
    assert result.count() == read_token_documents(spark, output_dir).count() == 15
