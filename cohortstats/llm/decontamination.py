"""Detect benchmark contamination in training documents by winnowing, using Spark built-ins.

Documents and benchmark items use the same winnowing schemes, so every shared window is guaranteed
to produce a common fingerprint. Each fingerprint hit is extended to the windows that selected it
and verified by comparing their words. There are no false negatives, and hash collisions cannot
cause false positives.

The corpus is scanned once and never shuffled: a fixed-size Bloom filter passes only the few words
around candidate hits to the joins, regardless of benchmark size.
"""

import string

from pyspark.sql import DataFrame

from cohortstats.functions.sql import literal, named_struct
from cohortstats.llm.documents import (
    DOCUMENT_KEY,
    select_texts_with_hash,
    join_on_document_key,
    drop_documents,
)
from cohortstats.llm.winnowing import (
    EMPTY_SPANS,
    Winnowing,
    fingerprint_hash,
    merge_spans,
    fingerprint_position,
)
from cohortstats.operators.bloom import with_bloom_filter_match
from cohortstats.operators.frames import aggregate, with_columns, project, union_all
from cohortstats.operators.skew import join_group_lookup
from cohortstats.sources.workspace import materialize

# A word is a sequence of digits, letters a-z and non-ASCII characters.
_WORD_PATTERN = literal(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER_TEXT = f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS = f"regexp_extract_all({_LOWER_TEXT}, {_WORD_PATTERN}, 0)"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Find every match of ``window_words`` consecutive words from ``benchmark`` (``item_id, text``).

    A shorter item is treated as a single window, and an item with no words matches nothing.
    Matching ignores ASCII case and ASCII punctuation.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words covered
    by any match), the merged ``spans`` (zero-based word offsets, end exclusive) and the sorted,
    distinct ``item_ids``. Null text has no words, and duplicate rows get the same result.
    Duplicate items count once; an item with a null id can match but is omitted from ``item_ids``.
    """
    windows, schemes = _build_benchmark_windows(benchmark, window_words)
    scanned = materialize(
        _find_candidate_hits(
            select_texts_with_hash(docs), windows, schemes, window_words
        )
    )
    candidates = materialize(
        _extend_hits(scanned.filter("fingerprint IS NOT NULL"), windows)
    )
    item_passages = project(windows, ["passage", "item_id"]).distinct()
    matches = materialize(
        join_group_lookup(candidates, item_passages, ["passage"], "inner").drop(
            "passage"
        )
    )

    matches_by_doc = join_on_document_key(
        merge_spans(matches.drop("item_id"), DOCUMENT_KEY),
        aggregate(matches, DOCUMENT_KEY, item_ids="sort_array(collect_set(item_id))"),
    )
    word_counts = project(
        scanned.filter("fingerprint IS NULL"), [*DOCUMENT_KEY, "n_words"]
    )
    return project(
        join_on_document_key(word_counts, matches_by_doc),
        [*DOCUMENT_KEY, "n_words"],
        n_hit="coalesce(aggregate(spans, 0L, (total, span) -> total + span.end - span.start), 0)",
        spans=f"coalesce(spans, {EMPTY_SPANS})",
        item_ids="coalesce(item_ids, array())",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` finds no match."""
    contaminated = find_contamination(docs, benchmark, window_words).filter("n_hit > 0")
    return drop_documents(docs, materialize(project(contaminated, DOCUMENT_KEY)))


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, list[Winnowing]]:
    """Return the fingerprinted benchmark windows and the winnowing schemes used.

    ``shape.lead`` is the fingerprint's word offset within its window. Short items need a smaller
    winnowing span, so their length is rounded down to a power of two to limit the number of schemes.
    """
    span = f"if(size(words) >= {window_words}, {window_words}, shiftleft(1, int(log2(size(words)) + 1e-9)))"
    items = materialize(
        with_columns(project(benchmark, ["item_id"], words=_WORDS), span=span)
    )
    (spans,) = aggregate(items, [], spans="collect_set(span)").first()
    schemes = [Winnowing(span) for span in sorted({*spans, window_words})]
    minima = [
        with_columns(items.filter(f"span = {s.span}"), minima=s.minima("words"))
        for s in schemes
    ]
    window_starts = union_all(minima).selectExpr(
        "*", "posexplode_outer(minima) AS (start, mark)"
    )
    windows = project(
        window_starts.filter(f"start = 0 OR span = {window_words}"),
        ["item_id"],
        passage=f"array_join(slice(words, start + 1, {window_words}), ' ')",
        fingerprint=fingerprint_hash("mark"),
        shape=named_struct(
            lead=f"{fingerprint_position('mark')} - start",
            length=f"least(size(words), {window_words})",
        ),
    )
    return materialize(windows), schemes


def _find_candidate_hits(
    texts: DataFrame, windows: DataFrame, schemes: list[Winnowing], window_words: int
) -> DataFrame:
    """Return the fingerprints that pass the Bloom filter, with their context words in ``around``.

    Also emits a sentinel row with a null fingerprint for each text, so texts without hits are kept.
    """
    fingerprint_exprs = ", ".join(scheme.marks("words") for scheme in schemes)
    winnowed = with_columns(
        project(texts, DOCUMENT_KEY, words=_WORDS),
        marks=f"concat(array(NULL), {fingerprint_exprs})",
    )
    fingerprints = with_columns(
        project(winnowed, [*DOCUMENT_KEY, "words"], mark="explode_outer(marks)"),
        fingerprint=fingerprint_hash("mark"),
        place=fingerprint_position("mark"),
    )
    probed = with_bloom_filter_match(fingerprints, windows, "fingerprint")
    context_start = f"greatest(place - {Winnowing(window_words).window - 1}, 0)"
    return project(
        probed.filter("mark IS NULL OR _likely"),
        [*DOCUMENT_KEY, "fingerprint", "place"],
        n_words="bigint(size(words))",
        around_start=context_start,
        around=f"slice(words, {context_start} + 1, place + {window_words} - {context_start})",
    )


def _extend_hits(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Join hits to the benchmark on fingerprint and extend each to its candidate passages.

    Fan-out is bounded: a fingerprint has few distinct window shapes (offset and length), however
    many items share it.
    """
    shapes = aggregate(windows, ["fingerprint"], shapes="collect_set(shape)")
    joined = with_columns(
        join_group_lookup(hits, shapes, ["fingerprint"], "inner"),
        shape="explode(shapes)",
    )
    candidates = with_columns(
        joined, start="place - shape.lead", end="place - shape.lead + shape.length"
    )
    return project(
        candidates.filter("start >= around_start AND end <= n_words"),
        [*DOCUMENT_KEY, "start", "end"],
        passage="array_join(slice(around, start - around_start + 1, shape.length), ' ')",
    )
