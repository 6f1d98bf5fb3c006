"""What each delivered drop file holds and what is wrong with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecraft.operators.lines import parse_lines

#: Columns the report looks at; copies of a line are equal in them.
COLUMNS = (
    "file_name", "line_no", "day_text", "store_type", "sku", "credit_units", "cash_units",
    "credit_price", "cash_price", "credit_list", "cash_list",
)


def drop_quality(raw: DataFrame, products: DataFrame) -> DataFrame:
    """One row per file: rows delivered, distinct lines, and how many lines have which fault.

    Copies are counted and merged by one aggregate over the line; a line without a usable
    day or product is not looked at further.
    """
    lines = raw.groupBy(*COLUMNS).agg(F.count("*").alias("copies"))
    known = products.select("sku", F.lit(True).alias("known")).distinct()
    parsed = parse_lines(lines).join(known, "sku", "left")
    missing = F.col("sku").isNull()
    usable = ~missing & F.col("ds").isNotNull()

    def lines_where(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    not_above = (F.col("credit_list") <= F.col("credit_price")) | (F.col("cash_list") <= F.col("cash_price"))
    stamp = F.regexp_extract("file_name", r"([0-9]{8})\.xlsx\z", 1)
    report = parsed.groupBy("file_name").agg(
        F.sum("copies").alias("rows_delivered"),
        F.count("*").alias("lines"),
        lines_where(missing).alias("missing_sku"),
        lines_where(~missing & F.col("ds").isNull()).alias("bad_day"),
        lines_where(usable).alias("usable"),
        lines_where(usable & F.col("known").isNull()).alias("unknown_sku"),
        lines_where(usable & F.col("cohort").isNull()).alias("unknown_store"),
        lines_where(usable & (F.col("credit_units") + F.col("cash_units") == 0)).alias("no_units"),
        lines_where(usable & not_above).alias("list_not_above_offer"),
        F.min(F.when(usable, F.col("ds"))).alias("first_ds"),
        F.max(F.when(usable, F.col("ds"))).alias("last_ds"),
    )
    names = report.columns[1:]
    return report.select("file_name", F.try_to_date(stamp, "yyyyMMdd").alias("drop_date"), *names)
