"""The daily totals kept current by the stream."""

from __future__ import annotations

from pricecraft.sources import schemas
from pricecraft.streaming.daily_units import merge_batch, read_daily_table


def test_a_batch_adds_one_file_for_each_day(spark, tmp_path):
    # Made-up lines of six days, spread over eight tasks
    lines = spark.range(480, numPartitions=8).selectExpr(
        "'drop.xlsx' AS file_name", "id AS line_no", "concat('2024-07-0', 1 + id % 6) AS day_text", "id % 4 AS sku", "'PILOTO' AS store_type", "1L AS credit_units"
    )
    held = set(lines.columns)
    batch = lines.selectExpr(*[f.name if f.name in held else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.POS_RECORDS])
    store, daily = f"{tmp_path}/lines", f"{tmp_path}/daily"
    for _ in range(2):  # the second delivery adds nothing
        merge_batch(batch, store, daily)
        assert len(list((tmp_path / "lines").glob("ds=*/*.parquet"))) == 6
    assert read_daily_table(spark, daily).selectExpr("sum(credit_units)", "sum(lines)").first() == (480, 480)
