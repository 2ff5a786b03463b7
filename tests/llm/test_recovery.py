"""Tests that results are unchanged when tasks fail after producing output and are retried."""

import pytest
from pyspark import TaskContext

from cohortstats.llm import queries
from tests.llm.corpus import EDGE_CASE_IDS, EDGE_CASE_TEXTS, write_corpus
from tests.support import assert_same_rows, run_queries_concurrently

SHORT_TEXTS = [
    row for row in EDGE_CASE_TEXTS + EDGE_CASE_IDS if len(row[1] or "") < 10_000
]

QUERIES = {
    query.__name__: query
    for query in (
        queries.repeated_substrings,
        queries.quality_verdicts,
        queries.language_model_scores,
        queries.near_duplicate_groups,
        queries.archived_pages,
        queries.token_checksums,
    )
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    pages = [
        (doc_id, f"http://site.example/{doc_id}", text) for doc_id, text in SHORT_TEXTS
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=SHORT_TEXTS, pages=pages
    )


@pytest.fixture(scope="module")
def undisturbed(spark, corpus):
    return run_queries_concurrently(spark, corpus, QUERIES)


@pytest.fixture(scope="module")
def disturbed(spark, corpus, tmp_path_factory):
    """Run the queries, failing each Python task's first attempt after it writes its rows and files."""
    marker_dir = tmp_path_factory.mktemp("losses")
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                (marker_dir / str(TaskContext.get().taskAttemptId())).touch()
                raise OSError("a loss that is made up for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
        results = run_queries_concurrently(spark, corpus, QUERIES)
    assert len(list(marker_dir.iterdir())) >= len(QUERIES)
    return results


@pytest.mark.parametrize("name", QUERIES)
def test_task_retries_do_not_drop_or_duplicate_rows(undisturbed, disturbed, name):
    (_, expected), (_, actual) = undisturbed[name].result(), disturbed[name].result()
    assert expected
    assert_same_rows(actual, expected)
