"""Daily unit totals kept current as drop files arrive.

A Structured Streaming query reads new drop files; each micro-batch is merged
by ``foreachBatch``:

1. usable lines of the batch, each line once;
2. lines already stored (same file and line) are dropped, the rest appended
   to a line store partitioned by day;
3. the days the batch touched are recomputed from the line store and written
   to the daily table with dynamic partition overwrite.

Step 3 recomputes rather than increments, so replaying a batch after a
failure, or a restart from the checkpoint, never counts a line twice; late
lines simply touch their own (older) day.  Only the touched days are read,
so the state kept per batch is bounded by the days in it, not by history.
"""

from __future__ import annotations



from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.operators.lines import LINE_KEY, usable_lines
from pricecraft.sources import schemas

LINE_COLUMNS = ("ds", "sku", "cohort", "credit_units", "cash_units")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def daily_totals(lines: DataFrame) -> DataFrame:
    """Per (sku, cohort, ds): unit sums (0 if none) and the number of lines."""
    return lines.groupBy("sku", "cohort", "ds").agg(
        F.coalesce(F.sum("credit_units"), F.lit(0)).alias("credit_units"),
        F.coalesce(F.sum("cash_units"), F.lit(0)).alias("cash_units"),
        F.count("*").alias("lines"),
    )


def merge_batch(batch: DataFrame, line_store: str, daily_table: str) -> None:
    """Merge one micro-batch of raw drop rows into the line store and daily table."""
    spark = batch.sparkSession
    lines = usable_lines(batch, columns=LINE_COLUMNS)
    lines = lines.checkpoint(eager=True)
    days = [r["ds"] for r in lines.select("ds").distinct().collect()]
    if not days:
        return
    if _exists(spark, line_store):
        stored = spark.read.parquet(line_store).where(F.col("ds").isin(days)).select(*LINE_KEY)
        new = lines.join(stored, list(LINE_KEY), "left_anti")
    else:
        new = lines
    # a day's lines are gathered first, or every task would write a small file for every day
    new.hint("rebalance", "ds").write.mode("append").partitionBy("ds").parquet(line_store)
    touched = spark.read.parquet(line_store).where(F.col("ds").isin(days))
    (
        daily_totals(touched)
        .repartition("ds")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ds")
        .parquet(daily_table)
    )


def run_daily_units(
    spark: SparkSession,
    landing: str,
    line_store: str,
    daily_table: str,
    checkpoint: str,
    files_per_batch: int = 20,
    available_now: bool = True,
):
    """Start (or resume from ``checkpoint``) the stream over drop files in ``landing``.

    With ``available_now`` the query processes what has arrived and stops,
    as a scheduled job would; otherwise it keeps running.
    """
    stream = spark.readStream.schema(schemas.POS_RECORDS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    writer = stream.writeStream.foreachBatch(lambda df, _: merge_batch(df, line_store, daily_table)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_daily_table(spark: SparkSession, daily_table: str) -> DataFrame:
    return spark.read.parquet(daily_table).select("sku", "cohort", "ds", "credit_units", "cash_units", "lines")


__all__ = ["run_daily_units", "merge_batch", "daily_totals", "read_daily_table"]
