"""Jobs that turn demand curves into price sheets, and report on sheets."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.config import DEFAULT_RULES
from pricecraft.operators import pricing, sheets
from pricecraft.operators.price_list import REQUIRED_COLUMNS, fallback_prices as fallback_rows
from pricecraft.operators.price_list import normalize_price_list, price_grid as grid_rows, with_segments
from pricecraft.plans import common
from pricecraft.sources.curves import scan_curves
from pricecraft.sources.tables import read_table

log = logging.getLogger(__name__)

PRODUCTION_MODEL = "gbt_weighted"
DEMAND_MODELS = ("gbt_weighted", "poisson_glm")
OLD_SHEET = dt.date(2024, 7, 16)
NEW_SHEET = dt.date(2024, 7, 19)


def _curves(spark: SparkSession, data_dir: str, models=None) -> DataFrame:
    return scan_curves(read_table(spark, data_dir, "curve_points"), models=models)


def curve_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _curves(spark, data_dir)


def curve_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.curve_summary(_curves(spark, data_dir))


def price_list_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.national(spark, data_dir)


def approx_price_segments(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Segments from approximate decile edges (rank error at most 1/accuracy)."""
    prices = normalize_price_list(read_table(spark, data_dir, "price_list", REQUIRED_COLUMNS))
    return with_segments(prices, approx_accuracy=accuracy).select("sku", "national_credit", "segment")


def margin_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.margin_tiers(curve_summary(spark, data_dir), common.national(spark, data_dir))


def _feasible(spark: SparkSession, data_dir: str, models=None):
    curves = _curves(spark, data_dir, models)
    national = common.national(spark, data_dir, checkpoint=True)
    # one row per curve, bounded by the catalogue: stored once, it serves the
    # tiers, the choices, the decision dates and the has-a-curve test without
    # reading the curve points again
    summary = pricing.curve_summary(curves).checkpoint(eager=True)
    tiers = pricing.margin_tiers(summary, national)
    return curves, national, summary, pricing.feasible_options(curves, tiers, national)


def feasible_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feasible(spark, data_dir)[3]


def max_revenue_price(spark: SparkSession, data_dir: str, models=None) -> DataFrame:
    _, national, summary, feasible = _feasible(spark, data_dir, models)
    return pricing.max_revenue_choice(feasible, summary, national)


def log_revenue_totals(choices: DataFrame) -> list[tuple]:
    """Log and return the total chosen revenue per model and date (a few rows)."""
    totals = [tuple(r) for r in pricing.chosen_revenue_totals(choices).collect()]
    for model, day, revenue, n in totals:
        log.info("chosen revenue %s %s: %s over %s products", model, day, revenue, n)
    return totals


def max_demand_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.max_demand_choice(_curves(spark, data_dir), common.national(spark, data_dir))


def fallback_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return fallback_rows(normalize_price_list(read_table(spark, data_dir, "price_list", REQUIRED_COLUMNS)))


def price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_rows(normalize_price_list(read_table(spark, data_dir, "price_list", REQUIRED_COLUMNS)))


def recommend_prices(spark: SparkSession, data_dir: str, model: str = PRODUCTION_MODEL) -> DataFrame:
    curves, national, summary, feasible = _feasible(spark, data_dir, [model])
    choices = pricing.max_revenue_choice(feasible, summary, national)
    return pricing.recommend_prices(summary, choices, national, DEFAULT_RULES)


def unpriced_products(spark: SparkSession, data_dir: str, model: str = PRODUCTION_MODEL) -> DataFrame:
    curves, national, summary, feasible = _feasible(spark, data_dir, [model])
    choices = pricing.max_revenue_choice(feasible, summary, national)
    return pricing.unpriced_products(summary, choices, national)


def recommend_prices_by_demand(spark: SparkSession, data_dir: str, models=DEMAND_MODELS) -> DataFrame:
    curves = _curves(spark, data_dir, list(models))
    national = common.national(spark, data_dir, checkpoint=True)
    choices = pricing.max_demand_choice(curves, national)
    return pricing.recommend_prices_by_demand(curves, choices, national, list(models))


def audit_price_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.audit_price_sheet(read_table(spark, data_dir, "price_sheets"), common.national(spark, data_dir))


def comparison(spark: SparkSession, data_dir: str, old_day=OLD_SHEET, new_day=NEW_SHEET) -> DataFrame:
    issued = read_table(spark, data_dir, "price_sheets")
    old = issued.where(F.col("decision_date") == F.lit(old_day))
    new = issued.where(F.col("decision_date") == F.lit(new_day))
    return sheets.compare_price_sheets(old, new, read_table(spark, data_dir, "products"), common.national(spark, data_dir))


def compare_price_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison(spark, data_dir)


def price_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.price_change_summary(comparison(spark, data_dir))


def brand_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.brand_price_summary(comparison(spark, data_dir))


def price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.price_position(comparison(spark, data_dir))


def price_change_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.price_change_histogram(comparison(spark, data_dir))


def margin_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.margin_box_stats(comparison(spark, data_dir))


def price_change_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed density of price changes and of gaps to control (50 points each)."""
    return sheets.price_change_density(comparison(spark, data_dir))
