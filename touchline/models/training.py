"""Helpers for training on earlier seasons and scoring the latest one."""

from __future__ import annotations

import sys
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    least,
    lit,
    log1p,
    nanvl,
    signum,
    transform,
)

from touchline.session import checkpoint_and_measure

SEED = 17
# Scraped data can contain extreme outliers. Above roughly this magnitude, features grow only logarithmically.
FEATURE_SCALE = 1e6


class SeasonSplit(NamedTuple):
    """Training examples from earlier seasons (None if there are none) and holdout examples from the latest season."""

    training: DataFrame | None
    newest: DataFrame


def split_by_season(examples: DataFrame) -> SeasonSplit:
    """Materialize ``examples`` and hold out the latest season."""
    checkpointed, seasons = checkpoint_and_measure(
        examples, first=F.min("season"), last=F.max("season")
    )
    is_latest = col("season") == lit(seasons["last"])
    return SeasonSplit(
        (
            None
            if seasons["first"] == seasons["last"]
            else checkpointed.filter(~is_latest)
        ),
        checkpointed.filter(is_latest),
    )


def feature_vector(*values: Column) -> Column:
    """Assemble an MLlib ``features`` vector column. Null and NaN inputs become 0, so no rows are dropped.

    Extreme values are log-scaled, preserving their order, so that sums of squares stay finite.
    """

    def apply_log_scale(value: Column) -> Column:
        magnitude = least(F.abs(value), lit(sys.float_info.max))
        sign = coalesce(nanvl(signum(value), lit(0.0)), lit(0.0))
        return sign * FEATURE_SCALE * log1p(magnitude / FEATURE_SCALE)

    scaled = transform(array(*values).cast("array<double>"), apply_log_scale)
    return array_to_vector(scaled).alias(
        "features", metadata={"ml_attr": {"num_attrs": len(values)}}
    )


def predict_newest_season(
    examples: DataFrame, label_column: str, prediction_column: str
) -> DataFrame:
    """Return the latest season's examples with a ridge regression prediction, null if there are no earlier seasons.

    The normal equation solver needs only one pass over the training data, regardless of its size.
    """
    training, holdout = split_by_season(examples)
    if training is None:
        return holdout.withColumn(prediction_column, lit(None).cast("double"))
    regression = LinearRegression(
        labelCol=label_column,
        predictionCol=prediction_column,
        solver="normal",
        regParam=0.01,
    )
    return regression.fit(training).transform(holdout)
