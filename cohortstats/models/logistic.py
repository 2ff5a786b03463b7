"""Logistic regression for binary outcomes."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstats.functions.numbers import weighted_mean
from cohortstats.functions.sql import array_of, literal, quote_identifier
from cohortstats.operators.frames import aggregate, with_columns
from cohortstats.operators.ranking import with_running_totals
from cohortstats.sources.filesystem import Location
from cohortstats.sources.workspace import materialize

MAX_ITERATIONS = 200
TOLERANCE = 1e-9


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model whose log-odds are a linear function of the features."""

    intercept: float
    weights: dict[str, float]

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the predicted probability. Uses a plain SQL expression, so it also works on streams."""
        terms = [
            f"{literal(weight)} * {quote_identifier(f)}"
            for f, weight in self.weights.items()
        ]
        log_odds = " + ".join([literal(self.intercept), *terms])
        return with_columns(df, **{output_col: f"1 / (1 + exp(-({log_odds})))"})

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a JSON file."""
        Location(spark, path).write_text(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load a model written by ``save``."""
        return cls(**json.loads(Location(spark, path).read_text()))


def fit_logistic(df: DataFrame, features: Sequence[str], label: str) -> LogisticModel:
    """Fit an unregularized logistic regression on finite features and a boolean label.

    Empty input yields a model that always predicts 0.5.
    """
    if df.isEmpty():
        return LogisticModel(0.0, dict.fromkeys(features, 0.0))
    vector = array_to_vector(
        F.expr(array_of(f"double({quote_identifier(name)})" for name in features))
    )
    training_df = df.select(
        vector.alias("features"), F.expr(f"double({quote_identifier(label)}) AS label")
    )
    estimator = LogisticRegression(
        family="binomial", maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    model = estimator.fit(training_df)
    weights = model.coefficients.toArray().tolist()
    return LogisticModel(model.intercept, dict(zip(features, weights)))


def evaluate_predictions(
    df: DataFrame, keys: Sequence[str], probability_col: str, label: str
) -> DataFrame:
    """Evaluate predicted probabilities against a boolean label, per group.

    Returns ``record_count``, ``observed_rate``, ``predicted_rate``, ``brier_score`` (the mean
    squared error) and the exact ``auc``: the probability that a positive row scores higher than a
    negative one, with ties counted as 0.5.
    """
    probability = quote_identifier(probability_col)
    is_positive = quote_identifier(label)
    count_exprs = {
        "_yes": f"count_if({is_positive})",
        "_no": f"count_if(NOT {is_positive})",
    }
    scores_df = materialize(aggregate(df, [*keys, probability_col], **count_exprs))
    squared_error = f"_yes * pow(1 - {probability}, 2) + _no * pow({probability}, 2)"
    return aggregate(
        with_running_totals(scores_df, keys, probability_col, _no="_no"),
        keys,
        record_count="sum(_yes + _no)",
        observed_rate="try_divide(sum(_yes), sum(_yes + _no))",
        predicted_rate=weighted_mean(probability, "(_yes + _no)"),
        brier_score=f"try_divide(sum({squared_error}), sum(_yes + _no))",
        auc="try_divide(sum(_yes * (_no_upto - _no / 2)), double(sum(_yes)) * sum(_no))",
    )
