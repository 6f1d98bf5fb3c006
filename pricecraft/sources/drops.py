"""Sales drops: read with a declared schema, quarantine, write the sales master.

A drop folder holds files of raw sale lines, one per feed and week: Parquet,
or the feeds' own workbooks (``read_drop_workbooks``).
The master is partitioned by sale day and written with dynamic partition
overwrite, so rerunning over the same drops rewrites the same partitions with
the same rows and later drops add to the days they share.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.operators.lines import LINE_KEY, master_rows, quarantined_lines, usable_lines
from pricecraft.session import new_work_dir
from pricecraft.sources import schemas
from pricecraft.sources.sinks import path_exists, write_partitioned
from pricecraft.sources.workbooks import read_workbooks


def read_drops(spark: SparkSession, path: str) -> DataFrame:
    """Raw drop lines under ``path`` (a file or folder of Parquet files)."""
    return spark.read.schema(schemas.POS_RECORDS).parquet(path)


def read_drop_workbooks(spark: SparkSession, folder: str, header_row: int = 3, headers: dict[str, str] | None = None) -> DataFrame:
    """Raw drop lines from a folder of weekly workbooks, as exported by the feeds.

    The first sheet of each file is read; its headers sit on sheet row
    ``header_row + 1`` (the fourth row by default, under three title rows) and
    ``line_no`` is the sheet row of each line.  Day cells typed as dates
    become ``YYYY-MM-DD HH:MM:SS`` text, which the line parser reads.
    """
    return read_workbooks(spark, folder, schemas.POS_RECORDS, header_row=header_row, headers=headers, date_columns=("day_text",))


def ingest_drops(raw: DataFrame, master_path: str, quarantine_path: str) -> None:
    """Add usable lines to the master (by ds) and put unusable ones into quarantine.

    Days that the master already holds keep their lines: late lines of a new drop are
    merged into them.  Quarantine is kept by file, so a delivery replaces only its own.
    """
    spark = raw.sparkSession
    if path_exists(spark, master_path):
        append_increment(spark, master_path, master_rows(raw), new_work_dir(spark, "ingest"))
    else:
        write_partitioned(master_rows(raw), master_path, ["ds"], sort_by=list(LINE_KEY))
    write_partitioned(quarantined_lines(raw), quarantine_path, ["file_name"], sort_by=["line_no"])


def read_master(spark: SparkSession, master_path: str) -> DataFrame:
    return spark.read.parquet(master_path)


def file_week(file_name: F.Column) -> F.Column:
    """The drop date written in a file name: the eight digits before ``.xlsx``, else null."""
    return F.try_to_date(F.regexp_extract(file_name, r"([0-9]{8})\.xlsx$", 1), "yyyyMMdd")


def increment_lines(raw: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    """Usable lines dated on or after ``cutoff`` and the late ones left out."""
    usable = usable_lines(raw)
    new = usable.where(F.col("ds") >= F.lit(cutoff))
    late = usable.where(F.col("ds") < F.lit(cutoff))
    return new, late


def append_increment(spark: SparkSession, master_path: str, new_lines: DataFrame, staging_path: str) -> int:
    """Merge ``new_lines`` into the master, rewriting only the days they touch.

    The touched partitions are read, unioned with the new lines and
    de-duplicated on the line key, staged under ``staging_path`` and then
    written back with dynamic overwrite.  A second run with the same lines
    finds them stored and rewrites identical partitions.  Returns the number
    of lines written that were not stored before.
    """
    master = read_master(spark, master_path)
    columns = master.columns
    incoming = new_lines.select(*columns)
    touched = incoming.select("ds").distinct()
    stored = master.join(F.broadcast(touched), "ds", "left_semi")
    merged = stored.unionByName(incoming).distinct()
    added = incoming.join(stored.select(*LINE_KEY), list(LINE_KEY), "left_anti").select(*LINE_KEY).distinct().count()
    merged.write.mode("overwrite").parquet(staging_path)
    write_partitioned(spark.read.parquet(staging_path).select(*columns), master_path, ["ds"], sort_by=list(LINE_KEY))
    return added


def append_drops(
    spark: SparkSession, master_path: str, drops: DataFrame, cutoff: dt.date, staging_root: str
) -> tuple[int, int]:
    """Append the usable drop lines dated on or after ``cutoff`` to the master.

    Returns (lines added, late lines left out because they are dated before
    the cutoff).  Running it again with the same drops adds nothing.
    """
    new, late = increment_lines(drops, cutoff)
    late_count = late.select(*LINE_KEY).count()
    added = append_increment(spark, master_path, new, staging_root)
    return added, late_count
