"""National price list: normalization, price segments, fallback prices, grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecraft.config import DEFAULT_RULES, PricingRules
from pricecraft.functions.prices import round_places, trunc_long

REQUIRED_COLUMNS = ("sku_number", "credit_offer_price")
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def normalize_price_list(raw: DataFrame) -> DataFrame:
    """One row per SKU from its first sheet line, with national price names.

    Fails when the SKU or credit offer column is missing.
    """
    missing = [c for c in REQUIRED_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"price list lacks required columns: {missing}")
    first = raw.groupBy("sku_number").agg(
        F.min_by(
            F.struct("status", "list_price", "cash_offer_price", "credit_offer_price", "unit_cost", "target_margin"),
            "sheet_row",
        ).alias("r")
    )
    return first.select(
        F.col("sku_number").alias("sku"),
        F.col("r.status").alias("status"),
        F.col("r.list_price").alias("national_list"),
        F.col("r.cash_offer_price").alias("national_cash"),
        F.col("r.credit_offer_price").alias("national_credit"),
        F.col("r.unit_cost").alias("unit_cost"),
        F.col("r.target_margin").alias("target_margin"),
    )


def segment_of(value: F.Column, edges: F.Column, count: int = len(DECILES)) -> F.Column:
    """1 + number of edges strictly below the value (bins closed on the right)."""
    below = sum((F.when(F.element_at(edges, k) < value, 1).otherwise(0) for k in range(1, count + 1)), F.lit(0))
    return F.when(value.isNotNull(), (below + 1).cast("int"))


def decile_edges(prices: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """One row holding the nine decile edges of national_credit.

    Exact edges interpolate linearly between order statistics; with
    ``approx_accuracy`` the edges come from ``percentile_approx`` instead,
    whose rank error is at most 1/accuracy of the count.  Equal edges fail.
    """
    x = F.col("national_credit")
    if approx_accuracy is None:
        edges = F.percentile(x, F.array(*[F.lit(q) for q in DECILES]))
    else:
        edges = F.percentile_approx(x, F.array(*[F.lit(q) for q in DECILES]), approx_accuracy)
    agg = prices.where(x.isNotNull()).agg(edges.alias("edges"))
    checked = F.when(
        F.size(F.array_distinct("edges")) < len(DECILES), F.raise_error(F.lit("price segments: two decile edges are equal"))
    ).otherwise(F.col("edges"))
    return agg.select(checked.cast("array<double>").alias("edges"))


def with_segments(prices: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Add ``segment`` (1..10) from the decile edges of national_credit.

    The edges are one row, attached as a scalar subquery: computed once, no
    join and no broadcast of data that grows.
    """
    edges = decile_edges(prices, approx_accuracy).scalar()
    out = prices.withColumn("_edges", edges)
    return out.withColumn("segment", segment_of(F.col("national_credit"), F.col("_edges"))).drop("_edges")


def fallback_prices(prices: DataFrame, rules: PricingRules = DEFAULT_RULES) -> DataFrame:
    """Truncated ``fallback_share`` of the national offers and the national list."""
    share = F.lit(rules.fallback_share)
    return prices.select(
        "sku",
        trunc_long(share * F.col("national_credit")).alias("credit_price"),
        trunc_long(share * F.col("national_cash")).alias("cash_price"),
        trunc_long(F.col("national_list")).alias("credit_list"),
        trunc_long(F.col("national_list")).alias("cash_list"),
        F.col("unit_cost").alias("cost"),
    )


def price_grid(prices: DataFrame, rules: PricingRules = DEFAULT_RULES) -> DataFrame:
    """``options`` candidate prices per SKU, from ``grid_low`` of national up.

    Prices are rounded to 3 decimals and the cash candidate equals the credit
    one.  The option index is an integer, so the grid never gains a point.
    """
    base = F.col("national_credit")
    grid = prices.where(base.isNotNull() & (base > 0)).select(
        "sku", base.alias("_n"), F.explode(F.sequence(F.lit(0), F.lit(rules.options - 1))).alias("option")
    )
    price = round_places(F.col("_n") * (F.lit(rules.grid_low) + F.lit(rules.grid_step) * F.col("option")), 3)
    return grid.select("sku", F.col("option").cast("int"), price.alias("credit_price"), price.alias("cash_price"))
