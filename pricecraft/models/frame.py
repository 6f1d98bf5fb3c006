"""The model frame: one row per product day with the demand model's inputs.

Inputs: the index price on days 1-4 (``index_d1..index_d4``), age, the change
from the first price, month and two promotion flags.  Targets are the 3- and
4-day forward credit units.  Everything is built by one chain of windows over
the daily series, partitioned by product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.config import DECISION_DATE, MODEL_INPUTS, SCORE_FROM, SCORE_TO, TRAIN_BEFORE
from pricecraft.operators.calendars import with_calendar
from pricecraft.operators.features import change_from_first, forward_targets, price_leads, recency_weights
from pricecraft.operators.series import pilot_credit_series


def model_frame(lines: DataFrame, promotions: DataFrame, end: dt.date = DECISION_DATE) -> DataFrame:
    """``sku, ds, units, price, credit_index``, the inputs, targets and weight."""
    return series_frame(pilot_credit_series(lines, end), promotions)


def series_frame(series: DataFrame, promotions: DataFrame) -> DataFrame:
    """The model frame of gap-free daily series."""
    frame = recency_weights(change_from_first(price_leads(forward_targets(series))))
    frame = with_calendar(frame, promotions)
    return frame.select(
        "sku",
        "ds",
        "units",
        "price",
        "credit_index",
        *[F.col(c).cast("double").alias(c) for c in MODEL_INPUTS],
        "target_3",
        "target_4",
        "position",
        "weight",
    )


def inputs_complete(inputs=MODEL_INPUTS) -> F.Column:
    cond = F.lit(True)
    for c in inputs:
        cond = cond & F.col(c).isNotNull()
    return cond


def training_rows(frame: DataFrame, before: dt.date = TRAIN_BEFORE, target: str = "target_4", inputs=MODEL_INPUTS) -> DataFrame:
    """Rows before ``before`` with every input and the target set."""
    return frame.where((F.col("ds") < F.lit(before)) & inputs_complete(inputs) & F.col(target).isNotNull())


def scoring_rows(frame: DataFrame, start: dt.date = SCORE_FROM, stop: dt.date = SCORE_TO, inputs=MODEL_INPUTS) -> DataFrame:
    """Rows dated ``start``..``stop`` with every input set (the target may be missing)."""
    return frame.where(F.col("ds").between(F.lit(start), F.lit(stop)) & inputs_complete(inputs))


def split_frame(frame: DataFrame, decision: dt.date = DECISION_DATE, target: str = "target_4", embargo_days: int = 1) -> DataFrame:
    """Training rows (``ds < decision - embargo_days``) and decision-day rows, all with complete inputs.

    The prices of the days after the decision are not set yet, so a decision-day row takes
    the last known price for them; its target may be missing.
    """
    cutoff = F.date_sub(F.lit(decision), embargo_days)
    score = F.col("ds") == F.lit(decision)
    leads = [c for c in MODEL_INPUTS if c.startswith("index_d")]
    frame = frame.withColumns({c: F.when(score, F.coalesce(c, "credit_index")).otherwise(F.col(c)) for c in leads})
    split = F.when((F.col("ds") < cutoff) & F.col(target).isNotNull(), F.lit("train")).when(score, F.lit("score"))
    return frame.withColumn("split", split).where(F.col("split").isNotNull() & inputs_complete())
