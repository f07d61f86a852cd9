"""Predict whether an origin has changed since its previous visit, for crawl scheduling."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    lit,
    log1p,
    struct,
    when,
)

from graphlake.functions.dates import SECONDS_PER_DAY, seconds_between
from graphlake.storage.scratch import store
from graphlake.studies.visits import build_visit_sequences

TRAINING_END = datetime(2023, 1, 1, tzinfo=UTC)
VISIT_TYPES = ("git", "hg", "svn", "tar")
# The loss is strictly convex, so the optimizer converges to its tolerance without an iteration cap.
UNLIMITED_ITERATIONS = 2**31 - 1


def forecast_visit_changes(
    visit_statuses: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on the full visits before ``training_end`` and score the later ones.

    The ``changed`` label is true if a visit's snapshot differs from the previous one.
    ``probability`` comes from a logistic regression on features available when the visit started.
    """
    changed = expr("snapshot <> previous.snapshot")
    visits = build_visit_sequences(visit_statuses).with_earlier(
        changes=(F.sum, changed.cast("int")),
        repeats=(F.sum, (~changed).cast("int")),
        last=(F.max, struct("date", "visit", changed.alias("changed"))),
        last_change=(F.max, when(coalesce(changed, lit(True)), col("date"))),
    )
    is_training = col("date") < lit(training_end)
    examples = store(
        visits.rows.where("previous IS NOT NULL").select(
            "origin",
            "visit",
            "date",
            changed.alias("changed"),
            _build_features().alias("features"),
        ),
        trained=count_if(is_training),
        changed=count_if(is_training & col("changed")),
    )
    if 0 < examples.metrics["changed"] < examples.metrics["trained"]:
        log_odds = _fit_log_odds(examples.frame.where(is_training))
    else:
        # The training set is empty or single-class, so use the origin's historical log-odds.
        log_odds = col("features")[0]
    probability = (1 / (1 + exp(-log_odds))).alias("probability")
    holdout = examples.frame.where(~is_training)
    return holdout.select("origin", "visit", "date", "changed", probability)


def _build_features() -> Column:
    def log_days_since(start_col: str) -> Column:
        return log1p(seconds_between(start_col, "date") / SECONDS_PER_DAY)

    features = [
        expr("ln((coalesce(changes, 0) + 1) / (coalesce(repeats, 0) + 1))"),
        expr("coalesce(double(last.changed), 0.5)"),
        log_days_since("previous.date"),
        log_days_since("last_change"),
        *(
            col("type").eqNullSafe(visit_type).cast("double")
            for visit_type in VISIT_TYPES
        ),
    ]
    return array(*features)


def _fit_log_odds(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its log-odds as an expression over ``features``."""
    features = col("features")
    label = col("changed").cast("double").alias("label")
    regression = LogisticRegression(
        regParam=0.01, maxIter=UNLIMITED_ITERATIONS, tol=1e-4
    )
    model = regression.fit(
        train_df.select(array_to_vector(features).alias("features"), label)
    )
    weights = model.coefficients.toArray().tolist()
    return model.intercept + sum(
        features[index] * weight for index, weight in enumerate(weights)
    )
