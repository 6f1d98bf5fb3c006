"""Sale lines: parse raw drop rows, keep usable ones, count each line once.

A drop row is usable when it names a product and a real calendar day.  Files
are re-delivered, so a ``(file_name, line_no)`` pair may arrive several times
with identical values; it counts once.  Row filters are applied *before* the
de-duplication so that they reach the Parquet scan, and the de-duplication is a
hash aggregate on the line key, which spreads evenly whatever the products.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecraft.config import COHORT_CODES
from pricecraft.functions.dates import parse_day
from pricecraft.functions.prices import parse_price_text

LINE_KEY = ("file_name", "line_no")

# Columns of the sales master, in order.
MASTER_COLUMNS = (
    "file_name",
    "line_no",
    "ds",
    "sku",
    "cohort",
    "credit_units",
    "cash_units",
    "credit_amount",
    "cash_amount",
    "credit_cost",
    "cash_cost",
    "credit_price",
    "cash_price",
    "credit_list",
    "cash_list",
    "contribution",
    "margin_pct",
    "financed_total",
    "rival_online_price",
    "own_online_price",
)


def cohort_of(store_type: Column) -> Column:
    """Map the exported store type to a cohort; anything else is null."""
    expr = F.lit(None).cast("string")
    for code, cohort in reversed(list(COHORT_CODES.items())):
        expr = F.when(store_type == F.lit(code), F.lit(cohort)).otherwise(expr)
    return expr


def store_types_for(cohorts: Iterable[str]) -> list[str]:
    inverse = {v: k for k, v in COHORT_CODES.items()}
    return [inverse[c] for c in cohorts]


def parse_lines(raw: DataFrame) -> DataFrame:
    """Typed view of raw drop rows: ``ds``, ``cohort`` and numeric online prices.

    ``ds`` is null for unusable day text; other columns are copied.
    """
    parsed = {"ds": parse_day(F.col("day_text")), "cohort": cohort_of(F.col("store_type"))}
    for name in ("rival_online_price", "own_online_price"):
        if name in raw.columns:
            parsed[name] = parse_price_text(F.col(name))
    return raw.withColumns(parsed)


def usable_condition() -> Column:
    return F.col("sku").isNotNull() & F.col("ds").isNotNull()


def usable_lines(
    raw: DataFrame,
    cohorts: Iterable[str] | None = None,
    where: Column | None = None,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Usable lines, each ``(file_name, line_no)`` once.

    ``cohorts`` limits the lines by store type on the raw column so the filter
    is pushed to the scan; ``where`` is any further row predicate over parsed
    columns; ``columns`` are the parsed columns to keep (the line key is always
    kept; default: the master layout).  Copies of a line are identical, so
    filtering first is exact, and a hash ``distinct`` over the kept columns is
    the same as keeping one row per line key, without sorting the lines.
    """
    if cohorts is not None:
        raw = raw.where(F.col("store_type").isin(store_types_for(cohorts)))
    lines = parse_lines(raw).where(usable_condition())
    if where is not None:
        lines = lines.where(where)
    keep = list(MASTER_COLUMNS) if columns is None else [*LINE_KEY, *[c for c in columns if c not in LINE_KEY]]
    return lines.select(*keep).distinct()


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """Unusable lines with their file, line and reason, each line once."""
    parsed = parse_lines(raw)
    reason = (
        F.when(F.col("sku").isNull(), F.lit("missing_sku"))
        .when(F.col("day_text").isNull(), F.lit("missing_day"))
        .when(F.col("ds").isNull(), F.lit("bad_day"))
    )
    return (
        parsed.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "day_text", "sku", "reason")
        .distinct()
    )


def master_rows(raw: DataFrame) -> DataFrame:
    """The sales master: usable distinct lines in the master layout."""
    return usable_lines(raw)


def credit_line() -> Column:
    """A line counted as a credit sale: credit units missing or non-zero."""
    return F.col("credit_units").isNull() | (F.col("credit_units") != 0)


def cash_line() -> Column:
    """A line counted as a cash sale: no credit units on it."""
    return F.col("credit_units") == 0
