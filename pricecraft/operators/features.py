"""Demand features over the dense daily series.

All features of one layer share one partitioning (by product) and one order
(by day), so Spark plans a single exchange and sort for them.  Frames count
rows; a value whose frame leaves the series is null (see ``functions.frames``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecraft.config import INDEX_BASE
from pricecraft.functions.aggregates import mode_max
from pricecraft.functions.frames import full_frame, partial_frame, series_window
from pricecraft.functions.prices import safe_ratio

def _w():
    """Rows of one product in day order."""
    return series_window("sku")


def forward_targets(series: DataFrame) -> DataFrame:
    """target_3, target_4: units over today and the next 2 or 3 days."""
    u = F.col("units")
    return series.withColumns(
        {
            "target_3": full_frame(F.sum(u), u, _w(), 0, 2),
            "target_4": full_frame(F.sum(u), u, _w(), 0, 3),
        }
    )


def lagged_rolling_means(targets: DataFrame) -> DataFrame:
    """Seven-row means known at decision time: units at lag 2, targets at lag 5."""
    u, t3, t4 = F.col("units"), F.col("target_3"), F.col("target_4")
    return targets.withColumns(
        {
            "units_mean_lag2": full_frame(F.avg(u), u, _w(), -8, -2),
            "target_3_mean_lag5": full_frame(F.avg(t3), t3, _w(), -11, -5),
            "target_4_mean_lag5": full_frame(F.avg(t4), t4, _w(), -11, -5),
        }
    )


def rolling_peak(targets: DataFrame) -> DataFrame:
    """Fourteen-row maximum of each target over rows t-10 .. t+3."""
    t3, t4 = F.col("target_3"), F.col("target_4")
    return targets.withColumns(
        {"peak_3": full_frame(F.max(t3), t3, _w(), -10, 3), "peak_4": full_frame(F.max(t4), t4, _w(), -10, 3)}
    )


def lagged_tender_sums(tenders: DataFrame) -> DataFrame:
    """Credit and cash sums over rows t-7..t-5 and t-9..t-6, and their ratio.

    Partial frames are allowed at the start of a series.
    """
    c, k = F.col("credit"), F.col("cash")
    out = tenders.withColumns(
        {
            "credit_3": partial_frame(F.sum(c), _w(), -7, -5),
            "credit_4": partial_frame(F.sum(c), _w(), -9, -6),
            "cash_3": partial_frame(F.sum(k), _w(), -7, -5),
            "cash_4": partial_frame(F.sum(k), _w(), -9, -6),
        }
    )
    return out.withColumns(
        {
            "mix_3": safe_ratio(F.col("credit_3").cast("double"), F.col("cash_3")),
            "mix_4": safe_ratio(F.col("credit_4").cast("double"), F.col("cash_4")),
        }
    )


def price_leads(series: DataFrame, source: str = "credit_index") -> DataFrame:
    """The index price on rows t .. t+3 and the means of the first 3 and 4."""
    x = F.col(source)
    leads = {f"index_d{i + 1}": F.lead(x, i).over(_w()) for i in range(4)}
    out = series.withColumns(leads)
    d = [F.col(f"index_d{i + 1}") for i in range(4)]
    return out.withColumns({"mean_3": (d[0] + d[1] + d[2]) / 3.0, "mean_4": (d[0] + d[1] + d[2] + d[3]) / 4.0})


def weekly_lags(targets: DataFrame) -> DataFrame:
    """Each target seven rows earlier."""
    return targets.withColumns(
        {"target_3_lag7": F.lag("target_3", 7).over(_w()), "target_4_lag7": F.lag("target_4", 7).over(_w())}
    )


def rolling_sales_std(series: DataFrame) -> DataFrame:
    """Sample deviation of units over rows t-9 .. t-3 (seven rows, lag 2)."""
    u = F.col("units")
    return series.withColumn("units_std", full_frame(F.stddev_samp(u), u, _w(), -9, -3))


def lifecycle_stage(series: DataFrame) -> DataFrame:
    """Stage of each product day from its age and the change in units.

    change = (units - previous) / previous, where 0 -> 0 is no change and a
    rise from 0 is growth.  Stages, first match wins: age <= 30 Introduction;
    change > 0.5 Growth; |change| <= 0.1 Maturity; otherwise Decline.
    """
    prev = F.lag("units", 1).over(_w())
    u = F.col("units")
    change = (
        F.when(prev.isNull(), F.lit(None).cast("double"))
        .when(prev == 0, F.when(u > 0, F.lit(float("inf"))).when(u == 0, F.lit(0.0)).otherwise(F.lit(float("-inf"))))
        .otherwise((u - prev) / prev)
    )
    out = series.withColumn("change", change)
    c = F.col("change")
    stage = (
        F.when(F.col("age") <= 30, F.lit("Introduction"))
        .when(c > 0.5, F.lit("Growth"))
        .when((c >= -0.1) & (c <= 0.1), F.lit("Maturity"))
        .otherwise(F.lit("Decline"))
    )
    return out.withColumn("stage", stage)


def seasonal_decompose(targets: DataFrame, column: str = "target_3", period: int = 7, min_rows: int = 14) -> DataFrame:
    """Additive decomposition of ``column`` with a centred moving average.

    Over the rows where the column is set: trend is the centred ``period``-row
    mean (null at the edges); the seasonal part of a phase (row position mod
    period) is the mean detrended value of that phase less the mean of all
    phase means; residual = y - trend - seasonal.  Series with fewer than
    ``min_rows`` rows are left out.
    """
    if period % 2 == 0:
        raise ValueError("period must be odd for a centred moving average")
    half = period // 2
    y = F.col(column)
    rows = targets.where(y.isNotNull()).select("sku", "ds", y.alias("y"))
    whole = _w().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumns(
        {
            "_pos": F.row_number().over(_w()) - 1,
            "_n": F.count("*").over(whole),
            "trend": full_frame(F.avg("y"), F.col("y"), _w(), -half, half),
        }
    )
    rows = rows.where(F.col("_n") >= min_rows).withColumn("_phase", F.col("_pos") % period)
    detrended = F.col("y") - F.col("trend")
    phase_means = [F.avg(F.when(F.col("_phase") == k, detrended)).over(whole) for k in range(period)]
    rows = rows.withColumns({f"_pm{k}": m for k, m in enumerate(phase_means)})
    centre = sum((F.col(f"_pm{k}") for k in range(period)), F.lit(0.0)) / period
    own = F.lit(None).cast("double")
    for k in range(period):
        own = F.when(F.col("_phase") == k, F.col(f"_pm{k}")).otherwise(own)
    rows = rows.withColumn("seasonal", own - centre)
    rows = rows.withColumn("residual", F.col("y") - F.col("trend") - F.col("seasonal"))
    return rows.withColumns(
        {"trend_lag5": F.lag("trend", 5).over(_w()), "seasonal_lag5": F.lag("seasonal", 5).over(_w())}
    ).select("sku", "ds", "y", "trend", "seasonal", "residual", "trend_lag5", "seasonal_lag5")


def competitor_prices(credit_lines: DataFrame) -> DataFrame:
    """Per (sku, ds): modal rival, own online and credit offer price, and the
    first of them that is set as the reference competitor price."""
    out = credit_lines.groupBy("sku", "ds").agg(
        mode_max(F.col("rival_online_price")).alias("rival"),
        mode_max(F.col("own_online_price")).alias("own"),
        mode_max(F.col("credit_price")).alias("offer"),
    )
    return out.withColumn("competitor_price", F.coalesce("rival", "own", "offer"))


def level_intro_prices(products: DataFrame, level: str) -> DataFrame:
    """Per value of ``level``, the intro price of its lowest SKU that has one."""
    return (
        products.where(F.col("intro_price").isNotNull())
        .groupBy(level)
        .agg(F.min_by("intro_price", "sku").alias(f"intro_{level}"))
    )


def unscale_prices(series: DataFrame, products: DataFrame) -> DataFrame:
    """Index prices back in currency at product, model and brand level."""
    attrs = products.select("sku", "model", "brand", "intro_price")
    out = (
        series.join(attrs, "sku", "left")
        .join(level_intro_prices(products, "model"), "model", "left")
        .join(level_intro_prices(products, "brand"), "brand", "left")
    )
    scale = F.col("credit_index") / INDEX_BASE
    return out.select(
        "sku",
        "ds",
        "credit_index",
        (scale * F.col("intro_price")).alias("price_sku"),
        (scale * F.col("intro_model")).alias("price_model"),
        (scale * F.col("intro_brand")).alias("price_brand"),
    )


def price_bounds(series: DataFrame) -> DataFrame:
    """Lowest and highest index price and the number of rows per series."""
    return series.groupBy("sku").agg(
        F.min("credit_index").alias("min_index"), F.max("credit_index").alias("max_index"), F.count("*").alias("days")
    )


def recency_weights(series: DataFrame, power: float = 0.95) -> DataFrame:
    """Training weight of each row: its 1-based position in time to ``power``."""
    out = series.withColumn("position", F.row_number().over(_w()))
    return out.withColumn("weight", F.pow(F.col("position").cast("double"), F.lit(power)))


def change_from_first(series: DataFrame) -> DataFrame:
    """change = credit_index - 1000: the move from the first price, in index points."""
    return series.withColumn("change", F.col("credit_index") - F.lit(INDEX_BASE))


def price_relations(daily: DataFrame) -> DataFrame:
    """Relations between tenders and list price, as index points.

    Needs ``credit_index``, ``cash_index`` and ``list_index`` (each price over
    the series' first credit price, times 1000) and the raw ``credit_price``
    and ``cash_price``.  Adds the discount ratio (credit - cash) / cash, the
    gap list - offer, and for days 1-4 the credit minus cash index and the
    credit over cash ratio.  A zero divisor gives null.
    """
    out = daily.withColumns(
        {
            "discount_ratio": safe_ratio(F.col("credit_price") - F.col("cash_price"), F.col("cash_price")),
            "list_gap": F.col("list_index") - F.col("credit_index"),
        }
    )
    rel = {}
    for i in range(4):
        credit = F.lead("credit_index", i).over(_w())
        cash = F.lead("cash_index", i).over(_w())
        rel[f"tender_diff_d{i + 1}"] = credit - cash
        rel[f"tender_ratio_d{i + 1}"] = safe_ratio(credit, cash)
    return out.withColumns(rel)


def with_seasonal_parts(targets: DataFrame, column: str = "target_3", period: int = 7, min_rows: int = 14) -> DataFrame:
    """:func:`seasonal_decompose` computed in place over a whole series.

    Valid when the rows where ``column`` is missing form the end of each
    series (true of forward targets), so positions and frames over all rows
    equal those over the rows that have the value.  Adds trend, seasonal,
    residual, trend_lag5 and seasonal_lag5 without a join.
    """
    half = period // 2
    y = F.col(column).cast("double")
    whole = _w().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = targets.withColumns(
        {
            "_phase": (F.row_number().over(_w()) - 1) % period,
            "_n": F.count(y).over(whole),
            "trend": full_frame(F.avg(y), y, _w(), -half, half),
        }
    )
    ok = F.col("_n") >= min_rows
    out = out.withColumn("trend", F.when(ok, F.col("trend")))
    detrended = y - F.col("trend")
    out = out.withColumns({f"_pm{k}": F.avg(F.when(F.col("_phase") == k, detrended)).over(whole) for k in range(period)})
    centre = sum((F.col(f"_pm{k}") for k in range(period)), F.lit(0.0)) / period
    own = F.lit(None).cast("double")
    for k in range(period):
        own = F.when(F.col("_phase") == k, F.col(f"_pm{k}")).otherwise(own)
    out = out.withColumn("seasonal", F.when(ok & y.isNotNull(), own - centre))
    out = out.withColumn("residual", y - F.col("trend") - F.col("seasonal"))
    out = out.withColumns({"trend_lag5": F.lag("trend", 5).over(_w()), "seasonal_lag5": F.lag("seasonal", 5).over(_w())})
    return out.drop("_phase", "_n", *[f"_pm{k}" for k in range(period)])
