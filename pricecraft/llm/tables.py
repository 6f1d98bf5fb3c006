"""Reading the corpus tables and sizing the shuffles of the text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricecraft.session import ensure_checkpoint_dir, ship_package


#: Rows handed to Python at a time; texts are long, so fewer than Spark's default.
BATCH_ROWS = 1000


def prepare(spark: SparkSession) -> None:
    """Set up what Python on the executors needs: checkpoints, this package, small batches."""
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder."""
    prepare(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
