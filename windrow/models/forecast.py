"""Predict each publisher's message count in the next window using linear least squares."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, unix_seconds, when

from windrow.functions.times import RECORD_WINDOW, Tumbling, add_seconds
from windrow.operators.reuse import materialize
from windrow.operators.windows import count_by_window

# Feature and target columns, mapped to their lag in windows. A negative lag looks ahead.
_WINDOW_LAGS = {"count": 0, "previous_count": 1, "earlier_count": 2, "next_count": -1}
*_INPUTS, _TARGET = _WINDOW_LAGS


def forecast_volume(messages: DataFrame, window: Tumbling = RECORD_WINDOW) -> DataFrame:
    """Fit on the first half of the time range; return `next_count` and `predicted` for the second.

    All publishers share one model. Its features are a publisher's counts in the current window and
    the two preceding windows.
    """
    examples = materialize(build_volume_features(messages, window))
    epoch_seconds = unix_seconds("window_start")
    twice_midpoint = examples.agg(F.min(epoch_seconds) + F.max(epoch_seconds)).first()[
        0
    ]
    is_training = 2 * epoch_seconds < lit(twice_midpoint)
    predicted = _fit_least_squares(examples.filter(is_training))
    return examples.filter(~is_training).select(
        "publisher_id", "window_start", _TARGET, predicted.alias("predicted")
    )


def build_volume_features(messages: DataFrame, window: Tumbling) -> DataFrame:
    """Build lag and lead counts for each publisher's non-empty windows, filling gaps with 0."""
    counts = count_by_window(
        messages.dropna(subset="publisher_id"), window, "publisher_id"
    )
    lagged = counts.withColumn("back", explode(lit(list(_WINDOW_LAGS.values()))))
    start = add_seconds("window_start", col("back") * window.seconds).alias(
        "window_start"
    )
    columns = [
        F.sum(when(col("back") == lag, col("count")).otherwise(0)).alias(name)
        for name, lag in _WINDOW_LAGS.items()
    ]
    return lagged.groupBy("publisher_id", start).agg(*columns).filter(col("count") > 0)


def _fit_least_squares(examples: DataFrame) -> Column:
    """Fit a linear model with an intercept and return its prediction column (null if no examples).

    Spark computes exact sums of cross products, leaving three normal equations for the driver. If
    features are constant or collinear, the minimum-norm solution is used.
    """
    columns = [col(name).cast("decimal(15)") for name in (*_INPUTS, _TARGET)]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    num_rows, sums, products = examples.agg(
        count("*"),
        array(*[F.sum(column) for column in columns]),
        array(*[F.sum(columns[i] * columns[j]) for i, j in pairs]),
    ).first()
    if num_rows == 0:
        return lit(None).cast("double")
    scatter = np.zeros((len(columns), len(columns)))
    for (i, j), product in zip(pairs, products):
        scatter[i, j] = scatter[j, i] = num_rows * int(product) - int(sums[i]) * int(
            sums[j]
        )
    slopes = np.linalg.lstsq(scatter[:-1, :-1], scatter[:-1, -1], rcond=None)[0]
    means = np.array(sums, dtype=float) / num_rows
    intercept = lit(float(means[-1] - slopes @ means[:-1]))
    return sum(
        (float(slope) * col(name) for slope, name in zip(slopes, _INPUTS)), intercept
    )
