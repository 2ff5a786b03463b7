"""Score texts with a hidden Markov model (HMM) trained on the corpus itself.

A hidden state emits a symbol (a word class, see ``vocabulary``), and the symbol emits a word in
proportion to its smoothed count in the training texts. The model therefore covers the full
vocabulary as it grows, while its broadcast tables stay a fixed size. With one state it reduces to
the unigram model.

Each Baum-Welch pass reads the materialized symbols of all training texts. Expected counts are
summed within each partition and then aggregated across partitions by Spark.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortstats.functions.sql import literal
from cohortstats.llm.blocks import BLOCK_BYTES
from cohortstats.llm.chains import SequenceBatch
from cohortstats.llm.documents import select_texts
from cohortstats.llm.tasks import replace_column, map_partitions, sort_and_split_batches
from cohortstats.llm.vocabulary import (
    SYMBOL_COUNT,
    UNKNOWN,
    encode_texts,
    unpack_symbols,
)
from cohortstats.operators.frames import aggregate, project
from cohortstats.sources.workspace import materialize

# Start with sticky states so that they first learn long-range properties, such as the language.
_INITIAL_SELF_TRANSITION_PROB = 0.99


@dataclass(frozen=True)
class HmmConfig:
    """Model size and training hyperparameters. ``smoothing`` is added to every count."""

    states: int = 8
    passes: int = 5
    smoothing: float = 0.1
    seed: int = 0
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if self.states < 1 or self.passes < 1 or self.smoothing <= 0:
            raise ValueError("states, passes and smoothing must be positive")


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities: ``start[state]``, ``transition[state, next]``, ``emission[symbol, state]``.

    ``symbol_mass`` is the sum of the smoothed counts of each symbol's words.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray
    symbol_mass: np.ndarray

    def lift(self) -> np.ndarray:
        """Return the ratio of emission probability to unigram probability per symbol and state."""
        unigram_probs = self.symbol_mass / self.symbol_mass.sum()
        return self.emission / np.where(unigram_probs > 0, unigram_probs, 1)[:, None]


class ScoringResult(NamedTuple):
    """The scored rows, the trained model and its training history.

    ``gains`` holds the training log10 likelihood gain over the unigram model before each pass.
    """

    scores: DataFrame
    model: HiddenMarkovModel
    gains: list[float]


def score_texts(
    docs: DataFrame, training: str = "true", config: HmmConfig = HmmConfig()
):
    """Train on the rows matching the SQL predicate ``training``, then score all rows.

    Returns a ``ScoringResult`` with one row per input row: ``doc_id``, ``training``, ``n_tokens``,
    ``n_known``, ``train_tokens`` (corpus-wide total), and the log10 probability of the text under
    the smoothed unigram model (``base_score``) and the HMM (``score``).

    Null or empty text is encoded as just the end token, a long text stays a single sequence, and
    duplicate rows are counted separately. All out-of-vocabulary words map to one unknown token,
    so every score is 0 when there are no training rows.
    """
    texts = select_texts(docs, training=f"coalesce({training}, false)")
    encoded = materialize(encode_texts(texts, config.smoothing, config.block_bytes))
    token_counts, vocab_sizes = _sum_matrices(
        encoded, _count_symbols, (SYMBOL_COUNT, 2)
    ).T
    vocab_sizes[UNKNOWN] = 1
    model, gains = _train(
        encoded.filter("training"), token_counts, config.smoothing * vocab_sizes, config
    )

    base_score = (
        f"log_counts - n_tokens * {literal(math.log10(model.symbol_mass.sum()))}"
    )
    scores = project(
        _add_log_gain(encoded, model),
        ["doc_id", "training", "n_tokens", "n_known"],
        train_tokens=f"{int(token_counts.sum())}L",
        base_score=base_score,
        score=f"{base_score} + gain",
    )
    return ScoringResult(scores, model, gains)


def _count_symbols(batch: pa.RecordBatch) -> np.ndarray:
    """Count the training tokens and distinct words for each symbol."""
    columns = (batch["symbols"].filter(batch["training"]), batch["new_symbols"])
    counts = [
        np.bincount(unpack_symbols(c)[0], minlength=SYMBOL_COUNT) for c in columns
    ]
    return np.column_stack(counts)


def _train(
    encoded: DataFrame,
    token_counts: np.ndarray,
    pseudocounts: np.ndarray,
    config: HmmConfig,
) -> tuple[HiddenMarkovModel, list[float]]:
    n_states = config.states
    symbol_mass = token_counts + pseudocounts
    noise = np.random.default_rng(config.seed).exponential(
        size=(SYMBOL_COUNT, n_states)
    )
    model = HiddenMarkovModel(
        np.full(n_states, 1 / n_states),
        _INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states,
        _normalise(symbol_mass[:, None] * _normalise(noise, axis=1), axis=0),
        symbol_mass,
    )
    gains = []
    for _ in range(config.passes):
        counts = _expected_counts(project(encoded, ["symbols"]), model)
        emissions, transitions, (starts, gain) = np.split(counts, [SYMBOL_COUNT, -2])
        model = HiddenMarkovModel(
            _normalise(starts + config.smoothing, axis=0),
            _normalise(transitions + config.smoothing, axis=1),
            _normalise(
                emissions + pseudocounts[:, None] * _smoothing_shares(emissions), axis=0
            ),
            symbol_mass,
        )
        gains.append(float(gain[0]) / math.log(10))
    return model, gains


def _smoothing_shares(emissions: np.ndarray) -> np.ndarray:
    """Return each state's fraction of the pseudocounts, based on its expected token count."""
    return _normalise(emissions.sum(axis=0) + 1, axis=0)


def _expected_counts(encoded: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    """Run the E-step and return a matrix with one column per state.

    The rows stack the expected emission, transition and start counts, followed by the
    log-likelihood gain over the unigram model.
    """
    n_states = len(model.start)
    tables = [
        table.astype(np.float32)
        for table in (model.start, model.transition, model.lift())
    ]
    broadcast_tables = encoded.sparkSession.sparkContext.broadcast(tables)

    def compute_batch_counts(batch: pa.RecordBatch) -> np.ndarray:
        start, transition, lift = broadcast_tables.value
        symbols, lengths = unpack_symbols(batch["symbols"])
        sequences = SequenceBatch(lengths)
        symbols = sequences.arrange(symbols).astype(np.int64)
        posterior = sequences.posterior(start, transition, lift.take(symbols, axis=0))
        emissions = np.column_stack(
            [np.bincount(symbols, p, SYMBOL_COUNT) for p in posterior.states.T]
        )
        return np.vstack(
            [
                emissions,
                posterior.transitions,
                posterior.starts,
                [posterior.log_weight] * n_states,
            ]
        )

    counts = _sum_matrices(
        encoded, compute_batch_counts, (SYMBOL_COUNT + n_states + 2, n_states)
    )
    broadcast_tables.destroy()
    return counts


def _add_log_gain(encoded: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """Add each text's log10 likelihood ``gain`` over the unigram model, via the forward algorithm."""
    tables = (model.start, model.transition, model.lift())
    broadcast_tables = encoded.sparkSession.sparkContext.broadcast(tables)

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        start, transition, lift = broadcast_tables.value
        symbols, lengths = unpack_symbols(batch["symbols"])
        sequences = SequenceBatch(lengths)
        gain = sequences.log_weights(
            start, transition, lift.take(sequences.arrange(symbols), axis=0)
        )
        return replace_column(batch, "symbols", gain=gain / math.log(10))

    df = encoded.drop("new_symbols")
    schema = f"{df.drop('symbols').schema.toDDL()}, gain double"
    return map_partitions(
        df,
        lambda batches: map(score_batch, sort_and_split_batches(batches, "symbols")),
        schema,
    )


def _sum_matrices(
    encoded: DataFrame,
    count_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the fixed-shape matrices that ``count_fn`` returns for each batch.

    Each partition emits a partial sum, which Spark then aggregates by matrix row.
    """
    value_cols = [f"column_{i}" for i in range(shape[1])]

    def sum_partition(batches):
        total = sum(
            map(count_fn, sort_and_split_batches(batches, "symbols")), np.zeros(shape)
        )
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *total[nonzero_rows].T], names=["row", *value_cols]
        )

    schema = ", ".join(["row long", *(f"{name} double" for name in value_cols)])
    partial_sums = map_partitions(encoded, sum_partition, schema)
    sums = aggregate(
        partial_sums, ["row"], **{name: f"sum({name})" for name in value_cols}
    ).toArrow()
    matrix = np.zeros(shape)
    matrix[sums["row"].to_numpy()] = np.column_stack(
        [sums[name].to_numpy() for name in value_cols]
    )
    return matrix


def _normalise(counts: np.ndarray, axis: int) -> np.ndarray:
    return counts / counts.sum(axis=axis, keepdims=True)
