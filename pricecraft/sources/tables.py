"""Read the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pricecraft.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, required: Iterable[str] = ()) -> DataFrame:
    """One input table, read as Parquet with its declared schema.

    A declared column that the files lack is read as null.  Columns named by ``required``
    must be there; the files' own schema is looked at for that.
    """
    path = table_path(data_dir, name)
    required = list(required)
    if required:
        held = spark.read.parquet(path).columns
        if missing := [c for c in required if c not in held]:
            raise ValueError(f"{name} lacks required columns: {missing}")
    return spark.read.schema(schemas.BY_NAME[name]).parquet(path)
