"""Toxic span tagging and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on token-level labels. When only document-level labels exist, ``label_spans``
derives token labels from *cues*: words and prefixes that occur mostly in toxic documents. There is
no built-in word list. Forward-backward marginals give the offsets of toxic spans, and logistic
calibration converts the marginals into the probability that the document is toxic.

Training uses a bounded sample of the labelled rows. Scoring reads each text once, with no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstats.functions.sql import literal
from cohortstats.llm.buffers import (
    TextBuffer,
    Words,
    byte_class,
    positions_within_runs,
    splitmix64,
    to_struct_lists,
)
from cohortstats.llm.crf import LinearChainCRF, fit_crf, minimise
from cohortstats.llm.documents import select_texts
from cohortstats.llm.tasks import replace_column, map_texts
from cohortstats.operators.frames import aggregate, project, union_all
from cohortstats.sources.workspace import materialize

# Inflected forms share a stem, so prefixes are used as features alongside the full word. A prefix
# feature also encodes whether the word continues, since a harmless word may prefix offensive ones.
PREFIX_BYTES = (4, 5, 6, 7, 8)

# Maximum number of tokens in a CRF training segment.
SEGMENT_TOKENS = 12

_TOKEN_BYTES = byte_class(
    [*(string.ascii_lowercase + string.digits).encode(), *range(0x80, 0x100)]
)
_SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"

# A cue labels tokens only if the document's strongest cue is at most this many times as strong.
_CUE_LEAD = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and cue thresholds. Sampling is hash-based, so it is deterministic.

    ``max_documents``: limit on labelled documents used to count cues and calibrate scores.
    ``max_segments``: limit on CRF training segments per class (with and without a toxic token).
    ``max_cues``: limit on cues. A text counts one *use* per distinct word that matches a cue. A cue
    needs at least ``min_cue_uses`` uses across at least ``min_cue_documents`` toxic texts, and these
    must make up at least ``min_cue_precision`` of all its uses. A stem with many inflected forms
    can therefore be learned from few texts.
    """

    max_documents: int = 20_000
    max_segments: int = 10_000
    max_cues: int = 200_000
    min_cue_documents: int = 2
    min_cue_uses: int = 3
    min_cue_precision: float = 0.75


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF token tagger and the logistic regression weights for ``_compute_document_features``."""

    field: LinearChainCRF
    calibration: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, and the toxic ``spans`` for each input row.

        A span is a run of tokens whose marginals exceed 0.5, given as zero-based code point offsets
        with an exclusive end. The score depends only on the text. Null and empty texts score as
        having no toxic tokens, and a long text is tagged as a single sequence.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = _tokenize(batch)
            marginals = model_bc.value.field.marginals(
                _extract_token_features(words), words.counts
            )
            scores = _sigmoid(
                _compute_document_features(words, marginals)
                @ model_bc.value.calibration
            )
            return replace_column(
                batch, "text", score=scores, spans=_build_spans(words, marginals > 0.5)
            )

        return map_texts(
            select_texts(docs),
            score_batch,
            f"doc_id long, score double, {_SPANS_SCHEMA}",
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents listed in ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Null labels are skipped. Texts are deduplicated, and a text is toxic if any of its duplicates
    is. With no labels, every text scores just above 0.
    """
    valid_labels = project(labels, ["doc_id"], toxic="int(toxic)").filter(
        "toxic IS NOT NULL"
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(
        config.max_documents
    )
    labelled_docs = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    examples = materialize(aggregate(labelled_docs, ["text"], toxic="max(toxic) > 0"))
    crf = fit_tagger(label_spans(examples, config), config.max_segments)
    return ToxicityModel(crf, _calibrate(crf, examples))


def label_spans(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Derive cues from document-level ``toxic`` labels and return each ``text`` with its cue ``spans``."""
    schema = "feature long, uses long, toxic_uses long, toxic_texts long"
    counts = map_texts(examples, _count_features, schema)
    totals = aggregate(
        counts, ["feature"], **{name: f"sum({name})" for name in counts.columns[1:]}
    )
    candidate_cues = totals.filter(
        f"toxic_texts >= {config.min_cue_documents} AND toxic_uses >= {config.min_cue_uses} "
        f"AND toxic_uses >= {literal(config.min_cue_precision)} * uses"
    )
    ranked_cues = candidate_cues.select("feature", "toxic_uses").orderBy(
        F.desc("toxic_uses"), "feature"
    )
    cue_table = ranked_cues.limit(config.max_cues).toArrow()
    cues_bc = examples.sparkSession.sparkContext.broadcast(cue_table)

    def label_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _tokenize(batch)
        rows = words.rows
        candidate_tokens = np.flatnonzero(_to_bool_array(batch["toxic"])[rows])
        features = _extract_token_features(words)[:, candidate_tokens].view(np.int64)
        cue_indices = pc.index_in(features.ravel(), cues_bc.value["feature"])
        cue_strengths = (
            cues_bc.value["toxic_uses"].take(cue_indices).fill_null(0).to_numpy()
        )
        token_strengths = np.zeros(len(words), np.int64)
        max_strengths = np.ones(len(batch), np.int64)
        token_strengths[candidate_tokens] = cue_strengths.reshape(features.shape).max(
            axis=0
        )
        np.maximum.at(max_strengths, rows, token_strengths)
        is_toxic = _CUE_LEAD * token_strengths >= max_strengths[rows]
        return pa.record_batch(
            {"text": batch["text"], "spans": _build_spans(words, is_toxic)}
        )

    return map_texts(examples, label_batch, f"text string, {_SPANS_SCHEMA}")


def fit_tagger(
    annotated: DataFrame, max_segments: int = TrainingConfig.max_segments
) -> LinearChainCRF:
    """Fit the CRF on each ``text`` and its toxic ``spans``, in the format ``score`` returns.

    At most ``max_segments`` segments per class (with and without a toxic token) are collected.
    """
    spans_expr = "CAST(spans AS array<struct<start: long, end: long>>)"
    examples = project(annotated, ["text"], spans=spans_expr)
    segments = materialize(
        map_texts(examples, _split_into_segments, "text binary, marks long")
    )
    strata = [segments.filter(condition) for condition in ("marks > 0", "marks = 0")]
    sampled_strata = [
        stratum.orderBy(F.xxhash64("text", "marks")).limit(max_segments)
        for stratum in strata
    ]
    sample = union_all(sampled_strata).toArrow()
    words = _tokenize(sample)
    labels = (
        sample["marks"].to_numpy()[words.rows] >> positions_within_runs(words.counts)
    ) & 1 == 1
    return fit_crf(_extract_token_features(words), labels, words.counts)


def _calibrate(crf: LinearChainCRF, examples: DataFrame) -> np.ndarray:
    crf_bc = examples.sparkSession.sparkContext.broadcast(crf)

    def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _tokenize(batch)
        features = _compute_document_features(
            words, crf_bc.value.marginals(_extract_token_features(words), words.counts)
        )
        return replace_column(batch, "text", evidence=pa.array(list(features)))

    sample = map_texts(
        examples, featurize_batch, "toxic boolean, evidence array<double>"
    ).toArrow()
    # Add one synthetic negative with no toxic tokens to stabilize scores when labels are few or absent.
    rows = sorted(zip(sample["toxic"].to_pylist(), sample["evidence"].to_pylist()))
    labels, features = map(np.array, zip((False, [1.0, 0.0, 0.0]), *rows))

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        return (np.logaddexp(0, logits) - labels * logits).sum(), (
            _sigmoid(logits) - labels
        ) @ features

    return minimise(objective, features.shape[1], penalty=0.05)


def _tokenize(batch: pa.RecordBatch | pa.Table) -> Words:
    return TextBuffer(batch["text"], lower=True).words(_TOKEN_BYTES)


def _extract_token_features(words: Words) -> np.ndarray:
    leading_bytes = words.heads()
    lengths = words.lengths
    prefix_hashes = [
        splitmix64((leading_bytes << (64 - 8 * n_bytes)) + n_bytes)
        for n_bytes in PREFIX_BYTES
    ]
    for n_bytes, prefix_hash in zip(PREFIX_BYTES, prefix_hashes):
        np.invert(prefix_hash, out=prefix_hash, where=lengths > n_bytes)
    return np.stack([words.hashes(), *prefix_hashes])


def _compute_document_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: an intercept, and the log-scaled count and density of toxic tokens.

    Marginals are squared so that low probabilities do not accumulate over a long text.
    """
    toxic_count = np.bincount(words.rows, marginals**2, len(words.texts))
    toxic_percent = 100 * toxic_count / np.maximum(words.counts, 1)
    return np.column_stack(
        [np.ones(len(toxic_count)), np.log1p(toxic_count), np.log1p(toxic_percent)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _to_bool_array(column: pa.Array) -> np.ndarray:
    return column.fill_null(False).to_numpy(zero_copy_only=False)


def _count_features(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count each feature's total uses, its uses in toxic texts, and the toxic texts containing it."""
    words = _tokenize(batch)
    _, first_indices = np.unique(
        words.codes()[0] * len(batch) + words.rows, return_index=True
    )
    features = _extract_token_features(words)[:, first_indices]
    rows = words.rows[first_indices]
    encoded = pa.array(features.ravel().view(np.int64)).dictionary_encode()
    codes = encoded.indices.to_numpy().reshape(features.shape).astype(np.int64)
    is_toxic = _to_bool_array(batch["toxic"])[rows]
    codes_by_metric = {
        "uses": codes,
        "toxic_uses": codes[:, is_toxic],
        "toxic_texts": np.unique(codes[:, is_toxic] * len(batch) + rows[is_toxic])
        // len(batch),
    }
    n_features = len(encoded.dictionary)
    counts = {
        name: np.bincount(values.ravel(), minlength=n_features)
        for name, values in codes_by_metric.items()
    }
    return pa.record_batch({"feature": encoded.dictionary, **counts})


def _build_spans(words: Words, is_toxic: np.ndarray) -> pa.Array:
    token_indices = np.flatnonzero(is_toxic)
    rows = words.rows[token_indices]
    is_start = (np.diff(token_indices, prepend=0) > 1) | (np.diff(rows, prepend=-1) > 0)
    first = token_indices[is_start]
    last = token_indices[np.roll(is_start, -1)]
    rows = rows[is_start]
    byte_offsets = np.stack(
        [words.starts[first], words.ends[last], words.texts.bounds[rows]]
    )
    start, end, text_start = words.texts.characters_before(byte_offsets)
    return to_struct_lists(
        rows, len(words.texts), start=start - text_start, end=end - text_start
    )


def _split_into_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Split texts into segments, each with a bitmask of the tokens that start inside a span."""
    words = _tokenize(batch)
    texts, spans = words.texts, batch["spans"]
    text_start = texts.characters_before(texts.bounds)[
        pc.list_parent_indices(spans).to_numpy()
    ]
    starts, ends = (
        np.sort(text_start + offsets.to_numpy())
        for offsets in spans.flatten().flatten()
    )
    token_starts = texts.characters_before(words.starts)
    in_span = np.searchsorted(starts, token_starts, "right") > np.searchsorted(
        ends, token_starts, "right"
    )

    bit_index = positions_within_runs(words.counts) % SEGMENT_TOKENS
    first = np.flatnonzero(bit_index == 0)
    last = np.flatnonzero(np.roll(bit_index, -1) == 0)
    segments = texts.excerpts(words.starts[first], words.ends[last])
    return pa.record_batch(
        {"text": segments, "marks": np.add.reduceat(in_span << bit_index, first)}
    )
