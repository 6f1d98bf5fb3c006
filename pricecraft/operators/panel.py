"""Gap-free BI panels: every product, cohort and day of the sales range.

The panel keeps sale lines as they are (many per cell) and adds one row per
cell without a line.  Prices are then filled in (ds, file, line) order within a
series.  A plain window over a series would put all lines of a product into
one task, and one product can hold a large share of the lines, so the fill is
a two-level scan: a window inside each (series, day, file) block, then a
window over the per-block summaries (a few per day), joined back on the block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecraft.session import partitions_for

LINE_MEASURES = ("credit_units", "cash_units", "credit_amount", "cash_amount")
FILLED_PRICES = ("credit_price", "cash_price")


def day_bounds(cells: DataFrame) -> tuple[F.Column, F.Column]:
    """First and last sale day of the rows, as scalar subqueries."""
    bounds = cells.agg(F.min("ds").alias("lo"), F.max("ds").alias("hi"))
    return bounds.select("lo").scalar(), bounds.select("hi").scalar()


def fill_in_order(rows: DataFrame, series: Sequence[str], columns: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Fill nulls of ``columns`` with the last earlier value, else the first later
    one, in (ds, file_name, line_no) order within each ``series`` key.

    Rows without a file (generated cells) sort first within their day.  ``partitions``, if
    given, is the number of parts in which the rows are sorted; with more rows it should be
    larger, as each part is sorted in the memory of one task.
    """
    series = list(series)
    rows = rows.withColumn("_file", F.coalesce(F.col("file_name"), F.lit("")))
    block = [*series, "ds", "_file"]
    if partitions:
        rows = rows.repartition(partitions, *block)
    inner = Window.partitionBy(*block).orderBy(F.col("line_no").asc_nulls_first())
    running = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({f"_run_{c}": F.last(c, True).over(running) for c in columns})
    ordered = F.struct(F.col("line_no"))
    summaries = rows.groupBy(*block).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordered)).alias(f"_last_{c}") for c in columns],
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), ordered)).alias(f"_first_{c}") for c in columns],
    )
    across = Window.partitionBy(*series).orderBy("ds", "_file")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    whole = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = summaries.select(
        *block,
        *[F.last(f"_last_{c}", True).over(before).alias(f"_carry_{c}") for c in columns],
        *[F.first(f"_first_{c}", True).over(whole).alias(f"_any_{c}") for c in columns],
    )
    out = rows.join(carried, block, "left")
    out = out.withColumns({c: F.coalesce(f"_run_{c}", f"_carry_{c}", f"_any_{c}") for c in columns})
    helpers = [c for c in out.columns if c.startswith("_")]
    return out.drop(*helpers)


def dense_panel(lines: DataFrame, products: DataFrame, cohorts: Sequence[str] | None, keep_unsold: bool) -> DataFrame:
    """Lines plus one zero-sales row per empty (sku[, cohort], day) cell.

    ``cohorts`` lists the cohorts of the grid (None for a single-cohort panel
    keyed by sku alone).  ``keep_unsold`` adds one row per catalogue product
    that has no line, with null day, cohort and measures.
    """
    series = ["sku", "cohort"] if cohorts else ["sku"]
    # Cells holding a line, one row each (bounded by products x cohorts x days),
    # stored once: the day range, the product list and the empty cells all come
    # from it, so the lines themselves are read only here and for the panel rows.
    occupied = lines.groupBy(*series, "ds").agg(F.count("*").alias("lines")).checkpoint(eager=True)
    lo, hi = day_bounds(occupied)
    skus = occupied.select("sku").distinct()
    grid = skus.select("sku", F.explode(F.sequence(lo, hi)).alias("ds"))
    if cohorts:
        grid = grid.select("sku", F.explode(F.array(*[F.lit(c) for c in cohorts])).alias("cohort"), "ds")
    empty = grid.join(occupied, [*series, "ds"], "left_anti")
    size = (occupied.agg(F.sum("lines")).first()[0] or 0) + grid.count()  # at least the panel's rows
    keep = [*series, "ds", "file_name", "line_no", *LINE_MEASURES, *FILLED_PRICES]
    empty_rows = empty.select(
        *series,
        "ds",
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        *[F.lit(0).cast(lines.schema[c].dataType).alias(c) for c in LINE_MEASURES],
        *[F.lit(None).cast("double").alias(c) for c in FILLED_PRICES],
    )
    rows = lines.select(*keep).unionByName(empty_rows)
    filled = fill_in_order(rows, series, FILLED_PRICES, partitions_for(lines.sparkSession, size))
    attrs = products.select("sku", "model", "brand")
    panel = filled.join(attrs, "sku", "left")
    if keep_unsold:
        unsold = attrs.join(skus, "sku", "left_anti")
        panel = panel.unionByName(unsold, allowMissingColumns=True)
    order = ["sku", *(["cohort"] if cohorts else []), "ds", "file_name", "line_no"]
    return panel.select(*order[:-2], "file_name", "line_no", *LINE_MEASURES, *FILLED_PRICES, "model", "brand")
