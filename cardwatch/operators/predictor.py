"""Scoring with a user-supplied predictor, the stand-in for a model-serving endpoint.

A predictor is a Python callable taking a 2-D NumPy array of feature rows
(amount, count, sum, travel flag) and returning one fraud probability per row.
It runs in an iterator-style Pandas UDF on Arrow batches and is built once per
task.  When a call fails for a batch, the batch is halved until only
the rows that fail by themselves are left; those, and unusable values, fall back
to the rules.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.operators.scoring import feature_array, with_model_fallback

Predictor = Callable[[np.ndarray], "np.ndarray | list"]


def predictor_udf(make_predictor: Callable[[], Predictor]):
    """A Pandas UDF from feature arrays to probabilities (NaN where the predictor failed)."""
    width = len(config.FEATURE_COLUMNS)

    @F.pandas_udf("double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = make_predictor()
        for features in batches:
            x = np.array(features.tolist(), dtype=float).reshape(len(features), width)
            out = np.full(len(features), np.nan)
            parts = [(0, len(features))] if len(features) else []
            while parts:
                start, end = parts.pop()
                try:
                    out[start:end] = np.asarray(model(x[start:end]), dtype=float).reshape(end - start)
                except Exception:
                    if end - start > 1:
                        middle = (start + end) // 2
                        parts += [(start, middle), (middle, end)]
            yield pd.Series(out)

    return predict


def score_with_predictor(
    featured: DataFrame,
    make_predictor: Callable[[], Predictor],
    model_label: str,
) -> DataFrame:
    """Add fraud_probability, is_fraud and model_version using a user-supplied predictor.

    ``make_predictor`` is called once per task (load the model there).
    """
    udf = predictor_udf(make_predictor)
    step = featured.select("*", udf(feature_array()).alias("_p"))
    return with_model_fallback(step, F.col("_p"), model_label).drop("_p")


def predictor_scorer(make_predictor: Callable[[], Predictor], model_label: str):
    """A scorer for the live job and the backfill that asks a user-supplied predictor."""
    return lambda featured: score_with_predictor(featured, make_predictor, model_label)
