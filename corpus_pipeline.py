"""Clean a document table for language-model training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the stage
before it kept.  Every stage but the last returns the columns of ``documents``; the last
one returns the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.llm.byte_bpe import encode_and_decode
from pricecraft.llm.decontamination import is_contaminated, mark_passages
from pricecraft.llm.language import UNDETERMINED, fit_languages, predict_language, training_rows, vocabulary
from pricecraft.llm.near_dedup import near_duplicate_classes
from pricecraft.llm.secrets import labelled_findings, redact_secrets, train_forest
from pricecraft.llm.tables import corpus_table, prepare
from pricecraft.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; ``lang`` becomes the predicted one."""
    prepare(spark)
    model = fit_languages(training_rows(docs), vocabulary())
    if not model.languages:
        return docs
    predicted = docs.withColumn("_found", predict_language(spark, model, F.col("text")))
    known = predicted.where(F.col("_found.lang") != UNDETERMINED)
    return known.withColumn("lang", F.col("_found.lang")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id, rows without id last.

    Rows are compared by their texts, also where they share an id or have none.  Rows that
    repeat both id and text are one row, even if the text is null or has no words.
    """
    prepare(spark)
    stored = new_work_dir(spark, "numbered-documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(stored)
    rows = spark.read.parquet(stored)
    classes = near_duplicate_classes(rows.select(F.col("_row").alias("doc_id"), "text"))
    kept = (
        rows.select("_row", "doc_id", F.xxhash64("text").alias("_text"), F.col("text").isNull().alias("_null"))
        .join(classes.select(F.col("doc_id").alias("_row"), "class_id"), "_row")
        .groupBy("class_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("_nameless"), "doc_id", "_row", "_text", "_null")).alias("first"))
        .select("first.*")
        .groupBy("doc_id", "_text", "_null", F.when(F.col("_nameless"), F.col("_row")))
        .agg(F.min("_row").alias("_row"))
    )
    return rows.join(kept.select("_row"), "_row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    prepare(spark)
    marked = mark_passages(docs, corpus_table(spark, sf_dir, "benchmark"), "_marks")
    return marked.where(~is_contaminated(F.col("_marks"))).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials inside the texts; every document stays."""
    prepare(spark)
    return redact_secrets(docs, train_forest(labelled_findings(spark)))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit numbers, checked by decoding them."""
    prepare(spark)
    coded = docs.select("doc_id", "lang", "text", encode_and_decode(F.col("text")).alias("_coded"))
    whole = F.decode("decoded", "UTF-8") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "lang", "text", "_coded.*").select(
        "doc_id", "lang", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids", whole.alias("round_trip")
    )


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_contaminated),
    ("secrets", hide_secrets),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    prepare(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
