"""Document keys and helpers for joining per-document results back to the full rows.

Operators work on narrow projections keyed by ``doc_id`` and ``text_hash``. This composite key
identifies a document, so different texts stay distinct even when ids are null or duplicated.
"""

from pyspark.sql import DataFrame

from cohortstats.functions.sql import literal
from cohortstats.operators.frames import aggregate, with_columns, project
from cohortstats.operators.skew import HotGroups, join_group_lookup, find_hot_groups

DOCUMENT_KEY = ("doc_id", "text_hash")

MAX_DOC_ID = 2**63 - 1
ID_NULLS_LAST = f"coalesce(doc_id, {MAX_DOC_ID})"

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")


def select_texts(docs: DataFrame, /, **exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` (null becomes an empty string) and the named SQL expressions."""
    return project(
        docs, [], doc_id="bigint(doc_id)", text="coalesce(text, '')", **exprs
    )


def select_texts_with_hash(docs: DataFrame, /, **exprs: str) -> DataFrame:
    """Select the ``select_texts`` columns plus ``text_hash``, which completes the document key."""
    return select_texts(docs, text_hash="xxhash64(text)", **exprs)


def join_on_document_key(
    df: DataFrame, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` on ``DOCUMENT_KEY`` to a lookup table with one row per document."""
    return join_group_lookup(df, lookup, DOCUMENT_KEY, how, hot=HotGroups(DOCUMENT_KEY))


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose document key is not in ``rejected``."""
    keyed_docs = select_texts_with_hash(docs, _row="struct(*)").drop("text")
    return join_on_document_key(
        keyed_docs, project(rejected, DOCUMENT_KEY), "left_anti"
    ).select("_row.*")


def repeat_documents(
    docs: DataFrame, selected: DataFrame, copies_expr: str = "1"
) -> DataFrame:
    """Return each selected document ``copies_expr`` times, unchanged, ignoring duplicates in ``docs``.

    Copy counts are summed for a document selected more than once. Rows with a hot id are
    deduplicated map-side first, so their duplicates do not skew the join.
    """
    join_keys = ["_id", "text_hash"]
    copy_counts = aggregate(
        with_columns(selected, _id=ID_NULLS_LAST),
        join_keys,
        _copies=f"sum({copies_expr})",
    )
    keyed_docs = project(
        select_texts_with_hash(docs, _row="struct(*)"),
        ["text_hash", "_row"],
        _id=ID_NULLS_LAST,
    )
    if hot_groups := find_hot_groups(keyed_docs, ["_id"]):
        hot_docs, other_docs = hot_groups.split(keyed_docs)
        keyed_docs = other_docs.unionByName(_deduplicate_documents(hot_docs))
    deduplicated = _deduplicate_documents(
        keyed_docs.join(copy_counts.filter("_copies > 0"), join_keys)
    )
    return with_columns(deduplicated, _copy="explode(sequence(1L, _copies))").select(
        "_row.*"
    )


def _deduplicate_documents(df: DataFrame) -> DataFrame:
    """Keep one row per document. Spark applies the row_number limit before and after the shuffle."""
    numbered = with_columns(
        df, _place="row_number() OVER (PARTITION BY _id, text_hash ORDER BY _id)"
    )
    return numbered.filter("_place = 1").drop("_place")
