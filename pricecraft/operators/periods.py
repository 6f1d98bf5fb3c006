"""Pilot actuals per pricing period, and issued prices next to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.functions.aggregates import mode_max
from pricecraft.operators.calendars import with_pricing_date


def period_actuals(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Per (pricing_date, sku): unit sums and modal costs and prices of pilot lines."""
    pilot = with_pricing_date(lines.where(F.col("cohort") == "pilot"), periods)
    modes = ("credit_cost", "cash_cost", "credit_price", "cash_price", "credit_list", "cash_list")
    return pilot.groupBy("pricing_date", "sku").agg(
        F.sum("credit_units").alias("credit_units"),
        F.sum("cash_units").alias("cash_units"),
        *[mode_max(F.col(c)).alias(c) for c in modes],
    )


def predicted_vs_actual(sheets: DataFrame, actuals: DataFrame) -> DataFrame:
    """Each issued price with the pilot units of its period (0 when none)."""
    act = actuals.select(
        F.col("pricing_date").alias("decision_date"),
        "sku",
        F.col("credit_units").alias("_cu"),
        F.col("cash_units").alias("_ku"),
        F.col("credit_price").alias("actual_credit_price"),
        F.col("cash_price").alias("actual_cash_price"),
        F.lit(True).alias("_hit"),
    )
    rows = sheets.join(act, ["decision_date", "sku"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return rows.select(
        "decision_date",
        "sku",
        "credit_price",
        "cash_price",
        "price_source",
        F.when(hit, F.coalesce("_cu", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("credit_units"),
        F.when(hit, F.coalesce("_ku", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("cash_units"),
        "actual_credit_price",
        "actual_cash_price",
    )
