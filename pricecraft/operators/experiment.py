"""What the price experiment brought: pilot stores against control stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COHORTS = ("pilot", "control")


def _of(cohort: str, value: Column) -> Column:
    return F.when(F.col("cohort") == cohort, value)


TOTALS = ("units", "revenue", "contribution")


def weekly_comparison(lines: DataFrame) -> DataFrame:
    """Per product and week: totals by cohort, and pilot against control where the week counts.

    A week counts if both cohorts sold units at a price.  Then ``ratio`` is the price ratio,
    ``gap`` the same in percent, ``x`` its logarithm and ``y`` that of the ratio of units;
    otherwise they are null.
    """
    zero = F.lit(0)
    units = F.coalesce("credit_units", zero) + F.coalesce("cash_units", zero)
    revenue = F.coalesce("credit_amount", F.lit(0.0)) + F.coalesce("cash_amount", F.lit(0.0))
    totals = {"units": units, "revenue": revenue, "contribution": F.coalesce("contribution", F.lit(0.0))}
    weekly = lines.groupBy("sku", F.date_trunc("week", "ds").alias("week")).agg(
        *[F.sum(_of(c, value)).alias(f"{c}_{name}") for name, value in totals.items() for c in COHORTS],
        *[F.avg(_of(c, F.col("credit_price"))).alias(f"{c}_price") for c in COHORTS],
    )
    used = (F.col("pilot_units") > 0) & (F.col("control_units") > 0) & (F.col("pilot_price") > 0) & (F.col("control_price") > 0)
    ratio = F.when(used, F.col("pilot_price") / F.col("control_price"))
    return weekly.withColumns(
        {
            "ratio": ratio,
            "gap": F.when(used, 100 * (F.col("pilot_price") - F.col("control_price")) / F.col("control_price")),
            "x": F.log(ratio),
            "y": F.when(used, F.log(F.col("pilot_units") / F.col("control_units"))),
        }
    )


def price_experiment(lines: DataFrame) -> DataFrame:
    """Per product sold in both cohorts: totals, mean price gap in percent and price elasticity.

    The gap and the elasticity compare weeks in which both cohorts sold units at a price.
    Elasticity is the least-squares slope of the log ratio of units on the log ratio of
    prices; it needs two weeks that differ in that price ratio.  Lines are aggregated to
    weeks first, so a product with many sales is no larger later than any other.
    """
    sums = [f"{c}_{name}" for name in TOTALS for c in COHORTS]
    return (
        weekly_comparison(lines)
        .groupBy("sku")
        .agg(
            *[F.sum(c).alias(c) for c in sums],
            F.count("ratio").alias("weeks"),
            F.avg("gap").alias("gap_pct"),
            F.when(F.min("ratio") < F.max("ratio"), F.regr_slope("y", "x")).alias("elasticity"),
        )
        .where(F.col("pilot_units").isNotNull() & F.col("control_units").isNotNull())
        .select("sku", *sums, "weeks", "gap_pct", "elasticity")
    )


def brand_effects(
    lines: DataFrame, products: DataFrame, min_weeks: int = 8, min_span: float = 0.001, max_correlation: float = 0.95
) -> DataFrame:
    """How a product's sales follow its own price and the prices of the rest of its brand.

    Over the weeks that count, the log ratio of units (pilot to control) is fitted by least
    squares on the product's own log price ratio and on the mean of that ratio over the other
    products of the brand.  A positive ``cross_effect`` means that the product gains when the
    others get dearer.  The effects are null with too few weeks, with ratios that hardly move,
    and where the two price ratios move together so closely that they cannot be told apart.
    Products missing from ``products`` are left out.
    """
    weeks = weekly_comparison(lines).where(F.col("x").isNotNull()).join(products.select("sku", "brand"), "sku")
    brand_week = Window.partitionBy("brand", "week")  # one row per product
    others = F.count("x").over(brand_week) - 1
    z = F.when(others > 0, (F.sum("x").over(brand_week) - F.col("x")) / others)
    weeks = weeks.select("sku", "brand", "x", "y", z.alias("z"))
    used = weeks.select("sku", "brand", *[F.when(F.col("z").isNotNull(), F.col(c)).alias(c) for c in "xyz"])
    n = F.col("weeks")
    moments = used.groupBy("sku", "brand").agg(
        F.count("z").alias("weeks"),
        *[F.covar_pop(a, b).alias(a + b) for a, b in ("xx", "yy", "zz", "xy", "xz", "yz")],
        F.least(*[F.max(c) - F.min(c) for c in "xyz"]).alias("span"),
    )
    xx, yy, zz, xy, xz, yz = (F.col(c) for c in ("xx", "yy", "zz", "xy", "xz", "yz"))
    fits = (n >= min_weeks) & (F.col("span") >= min_span) & (xz * xz <= max_correlation**2 * xx * zz)
    det = xx * zz - xz * xz
    own, cross = (xy * zz - yz * xz) / det, (yz * xx - xy * xz) / det
    left = F.greatest(yy - own * xy - cross * yz, F.lit(0.0))
    return moments.select(
        "sku",
        "brand",
        "weeks",
        F.when(fits, own).alias("own_effect"),
        F.when(fits, cross).alias("cross_effect"),
        F.when(fits, F.sqrt(left / (n - 3) * xx / det)).alias("cross_error"),
    )
