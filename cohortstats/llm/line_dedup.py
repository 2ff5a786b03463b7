"""Deduplicate runs of consecutive lines across a corpus by winnowing over line hashes.

Only the selected fingerprints are counted across the corpus, each carrying a few line hashes of
context on either side. A fingerprint that occurs more than once is extended in both directions
into minimum-length runs. Each run is compared only with its earliest occurrence, which avoids a
pairwise join even when boilerplate appears in a third of all documents. Overlapping duplicates
are then merged to cover the full match.

Runs too short to fingerprint are joined directly on their line hashes, provided they meet the
word threshold or make up an entire text.
"""

from pyspark.sql import DataFrame

from cohortstats.functions.sql import array_of, literal, named_struct
from cohortstats.llm.documents import (
    ID_NULLS_LAST,
    DOCUMENT_KEY,
    WHITE_SPACE,
    WORD_PATTERN,
    select_texts_with_hash,
    join_on_document_key,
)
from cohortstats.llm.winnowing import (
    EMPTY_SPANS,
    Winnowing,
    merge_spans,
    fingerprint_position,
    index_range,
)
from cohortstats.operators.frames import aggregate, with_columns, project, union_all
from cohortstats.operators.skew import join_group_lookup
from cohortstats.sources.workspace import materialize

_LINES = r"split(text, '\n')"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Deduplicate substantial runs of lines, keeping the earliest occurrence of each.

    A run is substantial if it has at least ``min_lines`` lines, has at least ``min_words`` words,
    or covers its entire text. Other duplicates, such as a common heading in a longer text, are kept.

    Occurrences are ordered by ``doc_id``, then by line number within a text. Lines are trimmed
    before comparison. Blank lines are ignored when matching and removed only inside a removed run.

    Returns one row per input row: ``doc_id``, ``n_lines``, ``n_removed``, the removed ``spans``
    (zero-based line numbers, end exclusive) and the remaining ``text``. Null text is treated as
    empty (one blank line), and null ids sort last. Duplicate rows get the same result; different
    texts with the same id are ordered by hash.
    """
    texts = select_texts_with_hash(docs)
    winnowing = Winnowing(min_lines)
    lines = materialize(_extract_non_blank_lines(texts))
    positions = materialize(_fingerprint_positions(lines, winnowing))
    long_runs = with_columns(
        _extend_to_runs(_filter_repeated_fingerprints(positions), winnowing),
        substantial="true",
    )
    short_runs = [
        _find_short_runs(lines, run_length, min_words)
        for run_length in range(1, min_lines)
    ]
    candidates = materialize(union_all([long_runs, *short_runs]))
    runs = materialize(
        _filter_repeated_fingerprints(
            with_columns(candidates, fingerprint="xxhash64(run)")
        )
    )

    sort_key = named_struct(doc=ID_NULLS_LAST, text="text_hash", line="start")
    first_occurrences = aggregate(runs, ["run"], earliest=f"min({sort_key})")
    duplicates = join_group_lookup(runs, first_occurrences, ["run"], "inner").filter(
        f"substantial AND {sort_key} > earliest"
    )
    spans = materialize(
        merge_spans(project(duplicates, [*DOCUMENT_KEY, "start", "end"]), DOCUMENT_KEY)
    )
    return _remove_spans(join_on_document_key(texts, spans))


def _extract_non_blank_lines(texts: DataFrame) -> DataFrame:
    """Return the ``numbers``, ``hashes`` and word counts (``words``) of each text's non-blank lines."""
    trimmed = f"transform({_LINES}, line -> btrim(line, {literal(WHITE_SPACE)}))"
    line_struct = named_struct(
        number="i", hash="xxhash64(line)", words=f"regexp_count(line, {WORD_PATTERN})"
    )
    non_blank = f"array_compact(transform({trimmed}, (line, i) -> if(line = '', NULL, {line_struct})))"
    lines = project(texts, DOCUMENT_KEY, lines=non_blank)
    columns = {
        "numbers": "lines.number",
        "hashes": "lines.hash",
        "words": "lines.words",
    }
    return project(lines, DOCUMENT_KEY, **columns)


def _fingerprint_positions(lines: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return each selected n-gram with the surrounding line hashes and numbers needed to extend it."""
    fingerprints = with_columns(
        with_columns(lines, marks=winnowing.marks("hashes")),
        mark="explode_outer(marks)",
    )
    position = fingerprint_position("mark")
    context_start = f"greatest({position} - {winnowing.window - 1}, 0)"
    slice_args = f"{context_start} + 1, {position} + {winnowing.span} - {context_start}"
    return project(
        fingerprints.filter("mark IS NOT NULL"),
        DOCUMENT_KEY,
        fingerprint=f"xxhash64(slice(hashes, {position} + 1, {winnowing.gram}))",
        hashes=f"slice(hashes, {slice_args})",
        numbers=f"slice(numbers, {slice_args})",
    )


def _filter_repeated_fingerprints(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``fingerprint`` occurs more than once, then drop that column."""
    repeated = materialize(
        aggregate(df, ["fingerprint"], seen="count(*)").filter("seen > 1")
    )
    return join_group_lookup(df, repeated, ["fingerprint"], "left_semi").drop(
        "fingerprint"
    )


def _extend_to_runs(positions: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Explode each fingerprint position into every minimum-length run that contains it."""
    return project(
        with_columns(
            positions, shift=f"explode(sequence(0, size(hashes) - {winnowing.span}))"
        ),
        DOCUMENT_KEY,
        run=f"slice(hashes, shift + 1, {winnowing.span})",
        start="numbers[shift]",
        end=f"numbers[shift + {winnowing.span - 1}] + 1",
    )


def _find_short_runs(lines: DataFrame, run_length: int, min_words: int) -> DataFrame:
    """Find runs of ``run_length`` lines that have at least ``min_words`` words or match an entire text.

    A run below the word threshold within a longer text is not ``substantial``. It is never removed,
    but it can be the earliest occurrence that makes another entire text a duplicate.
    """
    is_full_text = f"size(hashes) = {run_length}"
    indices = [f"i + {offset}" for offset in range(run_length)]
    word_count = " + ".join(f"words[{index}]" for index in indices)
    run_struct = named_struct(
        run=array_of(f"hashes[{index}]" for index in indices),
        start="numbers[i]",
        end=f"numbers[{indices[-1]}] + 1",
        substantial=f"({is_full_text} OR {word_count} >= {min_words})",
    )
    starts = index_range(f"size(hashes) - {run_length - 1}")
    runs = lines.selectExpr(
        *DOCUMENT_KEY, f"inline(transform({starts}, i -> {run_struct}))"
    )
    full_text_runs = materialize(
        project(lines.filter(is_full_text), [], run="hashes", is_text="true").distinct()
    )
    return (
        join_group_lookup(runs, full_text_runs, ["run"])
        .filter("substantial OR is_text")
        .drop("is_text")
    )


def _remove_spans(df: DataFrame) -> DataFrame:
    with_lines = project(
        df, ["doc_id", "text"], lines=_LINES, spans=f"coalesce(spans, {EMPTY_SPANS})"
    )
    gap_start = "if(gap = 0, 0, spans[gap - 1].end)"
    gap_end = "if(gap = size(spans), size(lines), spans[gap].start)"
    gap_lines = f"transform({index_range(f'{gap_end} - {gap_start}')}, i -> lines[{gap_start} + i])"
    remaining_lines = (
        f"flatten(transform(sequence(0, size(spans)), gap -> {gap_lines}))"
    )
    return project(
        with_lines,
        ["doc_id"],
        n_lines="bigint(size(lines))",
        n_removed="aggregate(spans, 0L, (total, span) -> total + span.end - span.start)",
        spans="spans",
        text=rf"if(size(spans) = 0, text, array_join({remaining_lines}, '\n'))",
    )
