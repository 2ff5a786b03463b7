"""Score text quality with weak supervision, where rules vote instead of acting as hard filters.

Text metrics are computed in a single pass. Labeling rules are SQL predicates on those metrics, so
callers can supply their own. Rule accuracies are estimated from the corpus, and texts are
classified by their posterior probability.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortstats.functions.sql import literal
from cohortstats.llm.buffers import TextBuffer, Words, byte_class, count_per_run
from cohortstats.llm.documents import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    select_texts_with_hash,
    drop_documents,
)
from cohortstats.llm.tasks import replace_column, map_texts
from cohortstats.llm.weak_supervision import LabelingRule, fit_label_model
from cohortstats.operators.frames import with_columns, project
from cohortstats.sources.workspace import materialize

# Hard filter: reject texts that are too short or too repetitive, regardless of the rule votes.
BASE_FAILURE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

PROSE_RULES = (
    LabelingRule("symbols", bad="n_symbols > 0.2 * n_words"),
    LabelingRule("few_letters", bad="n_letters < 0.7 * word_chars"),
    LabelingRule("letterless_words", bad="n_letterless_words > 0.3 * n_words"),
    LabelingRule("capitals", bad="n_capitals > 0.5 * n_letters"),
    LabelingRule("exclamations", bad="n_exclamations > 0.3 * n_words"),
    LabelingRule(
        "word_length", bad="word_chars < 2.5 * n_words OR word_chars > 15 * n_words"
    ),
    LabelingRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    LabelingRule("repeated_passages", bad="n_repeat_words > 0.2 * n_words"),
    LabelingRule("echoes", bad="n_echo_words > 0.2 * n_words"),
    LabelingRule("variety", bad="n_distinct_words < 0.75 * pow(n_words, 0.8)"),
    LabelingRule(
        "plain_words",
        bad="n_plain_words < 0.6 * n_words",
        good="n_plain_words > 0.75 * n_words",
    ),
)

_CONTINUATION_BYTES = range(0x80, 0xC0)
_COUNTED_BYTES = {
    "word_chars": byte_class(
        {*range(256)} - {*WHITE_SPACE.encode(), *_CONTINUATION_BYTES}
    ),
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_letters": byte_class([*string.ascii_letters.encode(), *range(0xC0, 0x100)]),
    "n_capitals": byte_class(string.ascii_uppercase.encode()),
    "n_exclamations": byte_class(b"!"),
}
_WORD_MEASURES = (
    "n_words",
    "n_distinct_words",
    "n_echo_words",
    "n_plain_words",
    "n_letterless_words",
    "n_repeat_words",
)
_LINE_MEASURES = ("n_lines", "n_dup_lines")
_NOT_LINE_END = byte_class({*range(256)} - {ord("\n")})

_PLAIN_WORD = (
    r"^[\p{Ps}\p{Pi}\"'¿¡]?\pL[\p{Ll}\p{Lo}\pM'’-]*[\p{Pe}\p{Pf}\"']?[.,;:!?]?$"
)

# A repeated passage is 2 ** _PASSAGE_DOUBLINGS = 8 words long.
_PASSAGE_DOUBLINGS = 3


def measure_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the counts below for each input row.

    Words are split on ASCII whitespace, and blank lines are ignored. All counts are 0 for null text.

    - Code points: ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``), ``n_letters`` (ASCII letters
      and all non-ASCII characters), ``n_capitals`` (A-Z) and ``n_exclamations``.
    - Words: ``n_words``, ``n_distinct_words``, ``n_echo_words`` (equal to the previous word),
      ``n_plain_words`` (ordinary prose words, excluding consecutive duplicates),
      ``n_letterless_words`` and ``n_repeat_words`` (covered by an 8-gram repeated within the text).
    - Lines: ``n_lines`` and ``n_dup_lines`` (equal to an earlier line).
    """
    output_cols = (*DOCUMENT_KEY, *_COUNTED_BYTES, *_WORD_MEASURES, *_LINE_MEASURES)
    return map_texts(
        select_texts_with_hash(docs),
        _measure,
        ", ".join(f"{name} long" for name in output_cols),
    )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = PROSE_RULES,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return the ``measure_texts`` metrics with a quality score and filter decision for each row.

    ``quality`` is the posterior probability that the text is good, and ``objections`` lists the
    rules that voted against it. ``kept`` is true when ``quality >= min_quality`` and the text
    passes the hard filter (``base_failed`` is false), which null and empty texts never do.
    Duplicate rows each contribute votes and get the same result.
    """
    metrics = materialize(measure_texts(docs))
    model = fit_label_model(metrics, rules)
    scored = with_columns(
        metrics,
        base_failed=BASE_FAILURE,
        quality=model.probability,
        objections=model.objections,
    )
    return with_columns(
        scored, kept=f"NOT base_failed AND quality >= {literal(min_quality)}"
    )


def drop_poor_documents(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = PROSE_RULES,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that pass ``assess_quality``."""
    rejected = assess_quality(docs, rules, min_quality).filter("NOT kept")
    return drop_documents(docs, materialize(project(rejected, DOCUMENT_KEY)))


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = TextBuffer(batch["text"])
    words = texts.words()
    counts = {
        name: texts.count(byte_mask) for name, byte_mask in _COUNTED_BYTES.items()
    }
    counts |= zip(_WORD_MEASURES, _compute_word_measures(words))
    counts |= zip(_LINE_MEASURES, _compute_line_measures(words))
    return replace_column(batch, "text", **counts)


def _compute_word_measures(words: Words) -> list[np.ndarray]:
    vocab_indices, vocab = words.codes()
    vocab, row_indices = vocab.view(pa.string()), words.rows
    codes = _factorize(row_indices * len(vocab) + vocab_indices)
    repeats_previous = np.diff(codes, prepend=-1) == 0

    def matches_pattern(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(vocab, pattern).to_numpy(False)[vocab_indices]

    is_plain = matches_pattern(_PLAIN_WORD) & ~repeats_previous
    is_letterless = ~matches_pattern(r"\pL")
    masks = (
        _is_first_occurrence(codes),
        repeats_previous,
        is_plain,
        is_letterless,
        _in_repeated_passage(codes),
    )
    return [words.counts, *(count_per_run(mask, words.bounds) for mask in masks)]


def _in_repeated_passage(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated 8-gram. Texts must not share word codes.

    Uses prefix doubling: 2-, 4- and 8-grams are encoded from the codes of their two halves. An
    n-gram is unique if it crosses a text boundary or if either half is unique.
    """
    codes, starts = codes.copy(), np.flatnonzero(np.bincount(codes)[codes] > 1)
    for half_length in (2**level for level in range(_PASSAGE_DOUBLINGS)):
        starts = starts[np.isin(starts + half_length, starts, kind="table")]
        ngram_codes = _factorize(
            codes[starts] * len(codes) + codes[starts + half_length]
        )
        codes[starts] = ngram_codes
        starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    is_covered = np.zeros(len(codes), bool)
    for offset in range(2**_PASSAGE_DOUBLINGS):
        is_covered[starts + offset] = True
    return is_covered


def _compute_line_measures(words: Words) -> list[np.ndarray]:
    lines = words.texts.words(_NOT_LINE_END)
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    codes = _factorize(lines.rows * len(lines) + lines.codes()[0])
    return [
        count_per_run(mask, lines.bounds)
        for mask in (has_words, has_words & ~_is_first_occurrence(codes))
    ]


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
