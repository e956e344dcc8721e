"""Shared helpers for supervised models: a temporal train/test split, fitting and persistence."""

import logging

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from gigsheet.functions.text import fold_name
from gigsheet.operators.joins import lookup
from gigsheet.sources.commits import publish

# Shows before this date form the training set; the rest form the test set, simulating future shows.
TEST_FROM = "2023-09-01"

# Models are fitted to convergence. Reaching this iteration limit is an error.
MAX_ITERATIONS = 1000

_log = logging.getLogger(__name__)


def is_in_training_period(date_col: str, test_from: str) -> Column:
    """Return whether ``date_col`` falls in the training period."""
    return col(date_col) < lit(test_from).cast("date")


def with_headliner(events: DataFrame, artists: DataFrame) -> DataFrame:
    """Add the headliner's ``genres`` and ``popularity``, joining on the normalized event name."""
    keyed_events = events.withColumn("act", fold_name("name"))
    return lookup(keyed_events, artists.select("act", "genres", "popularity"), "act")


def ticket_venue() -> Column:
    """Build a non-null composite key for a ticketed event's venue, which has no ID."""
    return concat_ws("|", "state_code", "city", "venue")


def require_convergence(n_iterations: int) -> None:
    """Raise ``RuntimeError`` if a fit reached the iteration limit."""
    if n_iterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the model has not converged after {n_iterations} iterations"
        )


def train(estimator: Estimator, train_df: DataFrame, path: str) -> Model | None:
    """Fit and publish a model, then return the reloaded copy, or None if ``train_df`` is empty."""
    if train_df.isEmpty():
        _log.warning(
            "no training rows for %s; predictions fall back to a constant", path
        )
        return None
    model = estimator.fit(train_df)
    require_convergence(model.summary.totalIterations)
    return type(model).load(publish(train_df.sparkSession, path, model.save))
