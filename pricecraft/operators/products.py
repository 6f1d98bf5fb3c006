"""Requested products: resolve ids to SKUs and list those that cannot be modelled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecraft.config import DECISION_DATE

LEVEL_ORDER = ("sku", "model", "brand")


def resolve_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """``request_id, level, sku``: each distinct trimmed id as a SKU, else a
    model, else a brand; unknown ids give one row with level 'unknown'.

    An id matches a SKU when it is all digits and its number is a listed SKU.
    Ids and products meet in one equi-join on a lookup key: a numeric id is
    keyed by its number (``#123``) and every id by its text (``=name``); each
    product gives its SKU number, model and brand keys with the level's
    priority.  The best level of each id is then kept by a window over that
    id's matches (at most one brand's products).
    """
    ids = requests.select(F.trim("request_id").alias("request_id")).distinct()
    number = F.when(F.col("request_id").rlike("^[0-9]+$"), F.col("request_id").try_cast("long"))
    id_keys = ids.select(
        "request_id",
        F.explode(
            F.array_compact(F.array(F.concat(F.lit("#"), number.cast("string")), F.concat(F.lit("="), F.col("request_id"))))
        ).alias("key"),
    )
    product_keys = products.select(
        "sku",
        F.explode(
            F.array(
                F.struct(F.concat(F.lit("#"), F.col("sku").cast("string")).alias("key"), F.lit(1).alias("priority")),
                F.struct(F.concat(F.lit("="), F.col("model")).alias("key"), F.lit(2).alias("priority")),
                F.struct(F.concat(F.lit("="), F.col("brand")).alias("key"), F.lit(3).alias("priority")),
            )
        ).alias("k"),
    ).select("sku", "k.key", "k.priority")
    matched = id_keys.join(product_keys, "key", "left")
    best = F.min("priority").over(Window.partitionBy("request_id"))
    kept = matched.withColumn("_best", best).where(F.col("priority").eqNullSafe(F.col("_best")))
    level = F.lit("unknown")
    for rank, name in reversed(list(enumerate(LEVEL_ORDER, start=1))):
        level = F.when(F.col("priority") == rank, F.lit(name)).otherwise(level)
    return kept.select("request_id", level.alias("level"), "sku").distinct()


def rejected_requests(
    resolved: DataFrame, credit_lines: DataFrame, end: dt.date = DECISION_DATE, min_days: int = 14
) -> DataFrame:
    """``request_id, reason`` for ids that cannot be modelled.

    unknown_id: the id resolves to nothing; no_sales: none of its SKUs has a
    pilot credit day; too_short: from the first such day to ``end`` spans
    fewer than ``min_days`` days.
    """
    firsts = credit_lines.groupBy("sku").agg(F.min("ds").alias("first_ds"))
    per_id = resolved.join(firsts, "sku", "left").groupBy("request_id").agg(
        F.max(F.col("level") == "unknown").alias("unknown"), F.min("first_ds").alias("first_ds")
    )
    reason = (
        F.when(F.col("unknown"), F.lit("unknown_id"))
        .when(F.col("first_ds").isNull(), F.lit("no_sales"))
        .when(F.datediff(F.lit(end), F.col("first_ds")) + 1 < min_days, F.lit("too_short"))
    )
    return per_id.select("request_id", reason.alias("reason")).where(F.col("reason").isNotNull())
