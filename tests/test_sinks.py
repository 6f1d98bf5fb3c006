"""Written outputs: write, read back, compare; reruns leave outputs unchanged."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pricecraft.sources.drops import ingest_drops, read_drops, read_master


def _fresh(spark) -> str:
    return f"{spark.conf.get('spark.checkpoint.dir')}/test-{uuid.uuid4().hex[:8]}"


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_is_idempotent(spark, sf0001):
    out = _fresh(spark)
    raw = read_drops(spark, os.path.join(sf0001, "pos_records.parquet"))
    ingest_drops(raw, f"{out}/master", f"{out}/quarantine")
    first = read_master(spark, f"{out}/master").cache()
    ingest_drops(raw, f"{out}/master", f"{out}/quarantine")
    again = read_master(spark, f"{out}/master")
    assert _same(first, again)
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.count() > 0 and set(q.columns) >= {"file_name", "line_no", "reason"}
    assert first.count() + q.select("file_name", "line_no").distinct().count() == raw.select("file_name", "line_no").distinct().count()


def test_drops_sharing_a_day_keep_all_lines(spark, sf0001):
    raw = read_drops(spark, os.path.join(sf0001, "pos_records.parquet"))
    halves = [raw.where(F.crc32("file_name") % 2 == k) for k in (0, 1)]
    whole = _fresh(spark)
    ingest_drops(raw, f"{whole}/master", f"{whole}/quarantine")
    for order in (halves, halves[::-1], [*halves, halves[0]]):
        out = _fresh(spark)
        for drop in order:
            ingest_drops(drop, f"{out}/master", f"{out}/quarantine")
        for table in ("master", "quarantine"):
            stored, wanted = (spark.read.parquet(f"{at}/{table}") for at in (out, whole))
            assert _same(stored.select(*wanted.columns), wanted)
