"""Shared inputs of the jobs: usable lines, the pilot series, the price list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.config import DECISION_DATE
from pricecraft.operators.lines import usable_lines
from pricecraft.operators.price_list import REQUIRED_COLUMNS, normalize_price_list, with_segments
from pricecraft.operators.series import pilot_credit_lines, pilot_credit_series
from pricecraft.sources.tables import read_table

# Line columns a series job needs; everything else is pruned at the scan.
SERIES_COLUMNS = ("ds", "sku", "cohort", "credit_units", "credit_price")
# Line columns of the daily marts.
MART_COLUMNS = (
    "ds", "sku", "cohort", "credit_units", "cash_units", "credit_cost", "credit_price", "cash_price", "credit_list", "cash_list",
)


def lines(spark: SparkSession, data_dir: str, cohorts=None, columns=None) -> DataFrame:
    """Usable distinct lines with the given parsed columns (default: all master columns)."""
    return usable_lines(read_table(spark, data_dir, "pos_records"), cohorts, columns=columns)


def pilot_lines(spark: SparkSession, data_dir: str, columns=SERIES_COLUMNS) -> DataFrame:
    return lines(spark, data_dir, ["pilot"], columns)


def series(spark: SparkSession, data_dir: str, end=DECISION_DATE) -> DataFrame:
    return pilot_credit_series(pilot_lines(spark, data_dir), end)


def credit_lines(spark: SparkSession, data_dir: str, columns=SERIES_COLUMNS) -> DataFrame:
    return pilot_credit_lines(pilot_lines(spark, data_dir, columns))


def national(spark: SparkSession, data_dir: str, checkpoint: bool = False) -> DataFrame:
    """Normalized price list with segments, one row per SKU.

    With ``checkpoint`` it is computed once and stored in the shared
    checkpoint folder, for jobs that use it in several places.
    """
    out = with_segments(normalize_price_list(read_table(spark, data_dir, "price_list", REQUIRED_COLUMNS)))
    if checkpoint:
        from pricecraft.session import ensure_checkpoint_dir

        ensure_checkpoint_dir(spark)
        out = out.checkpoint(eager=True)
    return out


def on_decision_day(df: DataFrame, day=DECISION_DATE) -> DataFrame:
    return df.where(F.col("decision_date") == F.lit(day))
