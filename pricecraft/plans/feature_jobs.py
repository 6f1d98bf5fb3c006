"""Jobs that build the daily pilot series and its demand features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.config import DECISION_DATE
from pricecraft.operators import calendars, features, periods
from pricecraft.operators.decisions import decision_contexts
from pricecraft.operators.experiment import brand_effects, price_experiment
from pricecraft.operators.series import pilot_tender_series
from pricecraft.plans import common
from pricecraft.sources.tables import read_table


def pilot_credit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.series(spark, data_dir)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    out = calendars.with_calendar(common.series(spark, data_dir), read_table(spark, data_dir, "promotions"))
    return out.select(
        "sku", "ds", "month", "year", "iso_week", "week_of_month", "weekday", "is_weekend", "promotion", "store_day", "credit_day"
    )


def _targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.forward_targets(common.series(spark, data_dir))


def forward_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _targets(spark, data_dir).select("sku", "ds", "target_3", "target_4")


def lagged_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    out = features.lagged_rolling_means(_targets(spark, data_dir))
    return out.select("sku", "ds", "units_mean_lag2", "target_3_mean_lag5", "target_4_mean_lag5")


def rolling_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rolling_peak(_targets(spark, data_dir)).select("sku", "ds", "peak_3", "peak_4")


def lagged_tender_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["ds", "sku", "cohort", "credit_units", "cash_units"]
    tenders = pilot_tender_series(common.lines(spark, data_dir, ["pilot"], cols))
    out = features.lagged_tender_sums(tenders)
    return out.select("sku", "ds", "credit_3", "credit_4", "cash_3", "cash_4", "mix_3", "mix_4")


def price_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    out = features.price_leads(common.series(spark, data_dir))
    return out.select("sku", "ds", "index_d1", "index_d2", "index_d3", "index_d4", "mean_3", "mean_4")


def weekly_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.weekly_lags(_targets(spark, data_dir)).select("sku", "ds", "target_3_lag7", "target_4_lag7")


def rolling_sales_std(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rolling_sales_std(common.series(spark, data_dir)).select("sku", "ds", "units_std")


def holiday_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    out = calendars.with_holiday_flags(common.series(spark, data_dir), read_table(spark, data_dir, "holidays"))
    return out.select("sku", "ds", *calendars.HOLIDAY_WINDOWS)


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    out = features.seasonal_decompose(_targets(spark, data_dir))
    return out.select("sku", "ds", "trend", "seasonal", "residual", "trend_lag5", "seasonal_lag5")


def lifecycle_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.lifecycle_stage(common.series(spark, data_dir)).select("sku", "ds", "age", "stage")


def competitor_price(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["ds", "sku", "cohort", "credit_units", "credit_price", "rival_online_price", "own_online_price"]
    credit = common.credit_lines(spark, data_dir, cols)
    return features.competitor_prices(credit).select("sku", "ds", "rival", "own", "offer", "competitor_price")


def unscale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.unscale_prices(common.series(spark, data_dir), read_table(spark, data_dir, "products"))


def decision_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = common.lines(spark, data_dir, columns=["ds"])
    bounds = lines.agg(F.min("ds").alias("lo"), F.max("ds").alias("hi"))
    return calendars.decision_days(bounds, DECISION_DATE)


def decision_day_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices, demand, cost, revenue and competitor price of every product on every decision day."""
    cols = [
        "ds", "sku", "cohort", "credit_units", "credit_price", "cash_price", "credit_cost", "rival_online_price", "own_online_price",
    ]
    return decision_contexts(common.lines(spark, data_dir, ["pilot"], cols))


def decision_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same for the current decision day alone."""
    return common.on_decision_day(decision_day_contexts(spark, data_dir))


def price_experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, pilot against control stores: totals, price gap and price elasticity."""
    cols = [
        "ds", "sku", "cohort", "credit_units", "cash_units", "credit_amount", "cash_amount", "contribution", "credit_price",
    ]
    return price_experiment(common.lines(spark, data_dir, ["pilot", "control"], cols))


def brand_cannibalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: the effect of its own price and of its brand's other prices on its sales."""
    cols = [
        "ds", "sku", "cohort", "credit_units", "cash_units", "credit_amount", "cash_amount", "contribution", "credit_price",
    ]
    return brand_effects(common.lines(spark, data_dir, ["pilot", "control"], cols), read_table(spark, data_dir, "products"))


def price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.price_bounds(common.series(spark, data_dir))


def recency_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.recency_weights(common.series(spark, data_dir)).select("sku", "ds", "position", "weight")


def period_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [
        "ds", "sku", "cohort", "credit_units", "cash_units", "credit_cost", "cash_cost",
        "credit_price", "cash_price", "credit_list", "cash_list",
    ]
    lines = common.lines(spark, data_dir, ["pilot"], cols)
    return periods.period_actuals(lines, read_table(spark, data_dir, "pricing_periods"))


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.predicted_vs_actual(read_table(spark, data_dir, "price_sheets"), period_actuals(spark, data_dir))


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics per product of a stand-in forecast: the target a week earlier.

    It measures what a naive weekly forecaster scores, a floor any demand
    model should beat, over the four weeks before the last complete target.
    """
    from pricecraft.operators.metrics import forecast_metrics

    lagged = features.weekly_lags(_targets(spark, data_dir))
    rows = lagged.where(
        (F.col("ds") >= F.lit("2024-06-24").cast("date"))
        & (F.col("ds") <= F.lit("2024-07-21").cast("date"))
        & F.col("target_3").isNotNull()
        & F.col("target_3_lag7").isNotNull()
    ).select("sku", "ds", F.col("target_3").alias("actual"), F.col("target_3_lag7").alias("forecast"))
    return forecast_metrics(rows).select("sku", "n", "smape", "mda", "mae")


def daily_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full dense daily feature table of the pilot credit series.

    One daily aggregate of the pilot lines gives both tenders; one window
    chain over the series (partitioned by product) adds targets, lagged
    means, peaks, leads, weekly lags, deviation, lifecycle stage, tender
    sums, price relations and the weekly decomposition; calendar, promotion
    and holiday columns come from broadcast calendars.
    """
    from pricecraft.operators.series import pilot_wide_series

    cols = ["ds", "sku", "cohort", "credit_units", "cash_units", "credit_price", "cash_price", "credit_list"]
    lines = common.lines(spark, data_dir, ["pilot"], cols)
    table = features.forward_targets(pilot_wide_series(lines))
    table = features.price_relations(table.withColumn("credit_price", F.col("price"))).drop("credit_price")
    table = features.lagged_rolling_means(table)
    table = features.rolling_peak(table)
    table = features.price_leads(table)
    table = features.weekly_lags(table)
    table = features.rolling_sales_std(table)
    table = features.lifecycle_stage(features.change_from_first(table).withColumnRenamed("change", "index_change"))
    table = table.withColumnRenamed("change", "units_change")
    table = features.lagged_tender_sums(table.withColumn("credit", F.col("units"))).drop("credit")
    table = features.with_seasonal_parts(table)
    table = calendars.with_calendar(table, read_table(spark, data_dir, "promotions"))
    return calendars.with_holiday_flags(table, read_table(spark, data_dir, "holidays"))
