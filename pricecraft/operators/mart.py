"""Daily marts: one row per product (and cohort) and sale day.

Each mart is one grouping over all lines, not a loop over products with files
in between.  Aggregates combine map-side
(``mode`` included), so a product holding a large share of the lines is summed
in pieces before the shuffle.  Fills and the price index run as windows over
the *daily* rows, whose count per series is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.config import INDEX_BASE
from pricecraft.functions.aggregates import first_by_order, mode_max
from pricecraft.functions.frames import fill_forward_back, first_value, series_window
from pricecraft.functions.prices import safe_ratio
from pricecraft.operators.lines import cash_line, credit_line


def _when(cond, col):
    return F.when(cond, F.col(col))


def tender_day_aggregates(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Both tenders of a day side by side: units, modal prices, mean credit cost."""
    credit, cash = credit_line(), cash_line()
    return lines.groupBy(*keys).agg(
        F.coalesce(F.sum(_when(credit, "credit_units")), F.lit(0)).alias("credit_units"),
        F.coalesce(F.sum(_when(cash, "cash_units")), F.lit(0)).alias("cash_units"),
        mode_max(_when(credit, "credit_price")).alias("credit_price"),
        mode_max(_when(cash, "cash_price")).alias("cash_price"),
        mode_max(_when(credit, "credit_list")).alias("credit_list"),
        mode_max(_when(cash, "cash_list")).alias("cash_list"),
        F.avg(_when(credit, "credit_cost")).alias("cost"),
        F.max(credit.cast("int")).alias("_has_credit"),
    )


def daily_mart_physical(lines: DataFrame) -> DataFrame:
    """Indexed daily mart of pilot and control stores.

    ``lines``: usable distinct lines.  Lines whose unit total is 0 are dropped
    (a null total is kept).  Within each (sku, cohort) series, prices and cost
    are filled forward then back, the credit price is indexed to the series'
    first price, and the age counts the first day as 1.
    """
    total = F.col("credit_units") + F.col("cash_units")
    kept = lines.where(F.col("cohort").isin("pilot", "control") & (total.isNull() | (total != 0)))
    daily = tender_day_aggregates(kept, ["sku", "cohort", "ds"])
    w = series_window(["sku", "cohort"])
    filled = daily.withColumns(
        {c: fill_forward_back(F.col(c), w) for c in ("credit_price", "cash_price", "credit_list", "cash_list", "cost")}
    )
    first_price = first_value(F.col("credit_price"), w)
    return filled.select(
        "sku",
        "cohort",
        "ds",
        "credit_units",
        "cash_units",
        "credit_price",
        "cash_price",
        "credit_list",
        "cash_list",
        "cost",
        (F.col("credit_price") * safe_ratio(F.lit(INDEX_BASE), first_price)).alias("credit_index"),
        (F.datediff("ds", first_value(F.col("ds"), w)) + 1).alias("age_days"),
    )


def daily_mart_digital(lines: DataFrame) -> DataFrame:
    """Indexed daily mart of the online store: days with a credit sale only.

    Unit totals of 0 and of -1 are dropped.  The index is taken against the
    first day's raw credit price before any filling, then prices and index are
    filled forward then back within each product.
    """
    total = F.col("credit_units") + F.col("cash_units")
    kept = lines.where((F.col("cohort") == "digital") & (total.isNull() | ~total.isin(0, -1)))
    daily = tender_day_aggregates(kept, ["sku", "ds"]).where(F.col("_has_credit") == 1)
    w = series_window("sku")
    indexed = daily.withColumn(
        "credit_index", F.col("credit_price") * safe_ratio(F.lit(INDEX_BASE), first_value(F.col("credit_price"), w))
    )
    cols = ("credit_price", "cash_price", "credit_list", "cash_list", "credit_index")
    return indexed.withColumns({c: fill_forward_back(F.col(c), w) for c in cols}).select(
        "sku", "ds", "credit_units", "cash_units", "credit_price", "cash_price", "credit_list", "cash_list", "credit_index"
    )


def daily_mode_prices(lines: DataFrame) -> DataFrame:
    """Typical prices per (sku, cohort, ds): modes, largest on ties."""
    cols = ("credit_price", "cash_price", "credit_list", "cash_list", "margin_pct", "financed_total")
    return lines.groupBy("sku", "cohort", "ds").agg(*[mode_max(F.col(c)).alias(c) for c in cols])


def dedupe_first(lines: DataFrame, columns: list[str]) -> DataFrame:
    """One line per (sku, ds): the one with the smallest (file_name, line_no).

    ``min_by`` merges partial results, so no group is ever sorted whole.
    """
    order = F.struct("file_name", "line_no")
    payload = F.struct(*[F.col(c) for c in columns])
    picked = lines.groupBy("sku", "ds").agg(F.min_by(payload, order).alias("_line"))
    return picked.select("sku", "ds", *[F.col(f"_line.{c}").alias(c) for c in columns])


def hierarchy_rollup(lines: DataFrame, products: DataFrame, level: str = "model") -> DataFrame:
    """Physical sales rolled up to ``level`` (model or brand) per cohort and day.

    The coarser attribute (brand, when rolling up to model) is taken from the
    first line in file order that has one.
    """
    if level not in ("model", "brand"):
        raise ValueError(f"unknown level {level!r}; use 'model' or 'brand'")
    attrs = products.select("sku", "model", "brand")
    joined = lines.where(F.col("cohort").isin("pilot", "control")).join(attrs, "sku", "inner")
    joined = joined.where(F.col(level).isNotNull())
    modes = ("credit_price", "cash_price", "credit_list", "cash_list", "margin_pct", "rival_online_price", "own_online_price")
    aggs = [
        F.sum("credit_units").alias("credit_units"),
        F.sum("cash_units").alias("cash_units"),
        *[mode_max(F.col(c)).alias(c) for c in modes],
        F.avg("credit_cost").alias("cost"),
    ]
    if level == "model":
        aggs.append(first_by_order(F.col("brand"), F.struct("file_name", "line_no")).alias("brand"))
    return joined.groupBy(level, "cohort", "ds").agg(*aggs)
