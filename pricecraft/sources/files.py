"""File sources: headed CSV files and folders of drops in differing layouts."""

from __future__ import annotations

from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _csv_layouts(spark: SparkSession, path: str, glob: str) -> list[list[str]]:
    """The CSV files under ``path``, grouped by their first line."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    files, layouts = fs.listFiles(root, True), {}
    while files.hasNext():
        file = files.next()
        name = file.getPath().getName()
        if file.isFile() and file.getLen() and name[0] not in "._" and fnmatch(name, glob):
            stream = fs.open(file.getPath())
            first = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
            stream.close()
            layouts.setdefault(first, []).append(file.getPath().toString())
    return list(layouts.values())


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False, glob: str = "*") -> DataFrame:
    """A headed CSV file or folder with a declared schema.

    Columns are matched by the names in each file's header, so files may differ in
    column order; a missing column is null and an unknown one is an error.
    ``multiline`` is for files whose quoted cells (or headers) hold newlines;
    it stops Spark from splitting a file across tasks, so use it only then.
    """
    reader = spark.read.option("header", True).option("multiLine", multiline).option("mode", "PERMISSIVE")
    frames = [spark.createDataFrame([], schema)]
    for files in _csv_layouts(spark, path, glob):
        header = spark.read.option("header", True).option("multiLine", multiline).csv(files[0]).columns
        unknown = sorted(set(header) - set(schema.names))
        if unknown:
            raise ValueError(f"{files[0]} has columns that the schema lacks: {unknown}")
        frames.append(reader.schema(T.StructType([schema[c] for c in header])).csv(files))
    return union_layouts(frames)


def read_folder(spark: SparkSession, folder: str, glob: str = "*.parquet", fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Every file under ``folder`` matching ``glob`` as one DataFrame (one scan).

    Files whose layouts differ are merged by column name, missing columns
    as nulls (Parquet schema merging); CSV needs a declared ``schema``.
    """
    if fmt == "csv" and schema is not None:
        return read_csv(spark, folder, schema, glob=glob)
    reader = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        return reader.option("mergeSchema", True).parquet(folder)
    return reader.format(fmt).load(folder)


def union_layouts(frames: list[DataFrame]) -> DataFrame:
    """Union frames by column name; a column missing from one is null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
