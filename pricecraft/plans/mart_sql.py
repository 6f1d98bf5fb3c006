"""Reference SQL (DuckDB) of the mart jobs, used by the tests."""

from __future__ import annotations

from pricecraft.plans.sqlkit import LINES_CTE, NATIONAL_CTE, SERIES_CTE, grouped_modes

INGEST_SALES_DROPS_SQL = f"""
WITH {LINES_CTE}
SELECT file_name, line_no, ds, sku, cohort, credit_units, cash_units, credit_amount, cash_amount, credit_cost,
  cash_cost, credit_price, cash_price, credit_list, cash_list, contribution, margin_pct, financed_total,
  rival_online_price, own_online_price
FROM lines
"""

DAILY_MODE_PRICES_SQL = f"""
WITH {LINES_CTE}
{grouped_modes("lines", ["sku", "cohort", "ds"], {c: c for c in ("credit_price", "cash_price", "credit_list", "cash_list", "margin_pct", "financed_total")})}
"""

DEDUPE_FIRST_SQL = f"""
WITH {LINES_CTE}
SELECT sku, ds, file_name, line_no, credit_units, cash_units, credit_price, cash_price
FROM lines WHERE cohort = 'pilot'
QUALIFY row_number() OVER (PARTITION BY sku, ds ORDER BY file_name, line_no) = 1
"""

_TENDERS = """
  CASE WHEN credit_units IS NULL OR credit_units <> 0 THEN 1 ELSE 0 END AS is_credit,
  CASE WHEN credit_units = 0 THEN 1 ELSE 0 END AS is_cash"""


def _mart_daily(source: str, keys: list[str]) -> str:
    return grouped_modes(
        source,
        keys,
        {
            "credit_price": "CASE WHEN is_credit = 1 THEN credit_price END",
            "cash_price": "CASE WHEN is_cash = 1 THEN cash_price END",
            "credit_list": "CASE WHEN is_credit = 1 THEN credit_list END",
            "cash_list": "CASE WHEN is_cash = 1 THEN cash_list END",
        },
        {
            "credit_units": "coalesce(sum(CASE WHEN is_credit = 1 THEN credit_units END), 0)",
            "cash_units": "coalesce(sum(CASE WHEN is_cash = 1 THEN cash_units END), 0)",
            "cost": "avg(CASE WHEN is_credit = 1 THEN credit_cost END)",
            "has_credit": "max(is_credit)",
        },
    )


def _fill(col: str, part: str) -> str:
    return (
        f"coalesce(last_value({col} IGNORE NULLS) OVER (PARTITION BY {part} ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),"
        f" first_value({col} IGNORE NULLS) OVER (PARTITION BY {part} ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {col}"
    )


DAILY_MART_PHYSICAL_SQL = f"""
WITH {LINES_CTE},
kept AS (
  SELECT *, {_TENDERS} FROM lines
  WHERE cohort IN ('pilot', 'control') AND (credit_units + cash_units IS NULL OR credit_units + cash_units <> 0)
),
daily AS ({_mart_daily("kept", ["sku", "cohort", "ds"])}),
filled AS (
  SELECT sku, cohort, ds, credit_units, cash_units,
    {", ".join(_fill(c, "sku, cohort") for c in ("credit_price", "cash_price", "credit_list", "cash_list", "cost"))}
  FROM daily
)
SELECT sku, cohort, ds, credit_units, cash_units, credit_price, cash_price, credit_list, cash_list, cost,
  credit_price * 1000.0 / nullif(first_value(credit_price) OVER (PARTITION BY sku, cohort ORDER BY ds), 0) AS credit_index,
  CAST(datediff('day', min(ds) OVER (PARTITION BY sku, cohort), ds) + 1 AS INTEGER) AS age_days
FROM filled
"""

DAILY_MART_DIGITAL_SQL = f"""
WITH {LINES_CTE},
kept AS (
  SELECT *, {_TENDERS} FROM lines
  WHERE cohort = 'digital' AND (credit_units + cash_units IS NULL OR credit_units + cash_units NOT IN (0, -1))
),
daily AS (SELECT * FROM ({_mart_daily("kept", ["sku", "ds"])}) WHERE has_credit = 1),
indexed AS (
  SELECT *, credit_price * 1000.0 / nullif(first_value(credit_price) OVER (PARTITION BY sku ORDER BY ds), 0) AS credit_index
  FROM daily
)
SELECT sku, ds, credit_units, cash_units,
  {", ".join(_fill(c, "sku") for c in ("credit_price", "cash_price", "credit_list", "cash_list", "credit_index"))}
FROM indexed
"""

HIERARCHY_ROLLUP_SQL = f"""
WITH {LINES_CTE},
joined AS (
  SELECT l.*, p.model, p.brand FROM lines l JOIN products p USING (sku)
  WHERE l.cohort IN ('pilot', 'control') AND p.model IS NOT NULL
)
{grouped_modes("joined", ["model", "cohort", "ds"],
               {c: c for c in ("credit_price", "cash_price", "credit_list", "cash_list", "margin_pct", "rival_online_price", "own_online_price")},
               {"credit_units": "sum(credit_units)", "cash_units": "sum(cash_units)", "cost": "avg(credit_cost)",
                "brand": "arg_min(brand, (file_name, line_no)) FILTER (WHERE brand IS NOT NULL)"})}
"""

_PANEL_MEASURES = "credit_units, cash_units, credit_amount, cash_amount"


def _panel(cohort_filter: str, series: list[str], cohorts: list[str] | None, full_outer: bool) -> str:
    part = ", ".join(series)
    grid_cohort = ""
    if cohorts:
        values = ", ".join(f"('{c}')" for c in cohorts)
        grid_cohort = f", (VALUES {values}) AS c(cohort)"
    rows_cohort = "cohort," if cohorts else ""
    fill = ", ".join(
        f"coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY {part} ORDER BY ds, file_name NULLS FIRST, line_no NULLS FIRST"
        f" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value({c} IGNORE NULLS) OVER (PARTITION BY {part}"
        f" ORDER BY ds, file_name NULLS FIRST, line_no NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {c}"
        for c in ("credit_price", "cash_price")
    )
    join = "FULL OUTER JOIN" if full_outer else "LEFT JOIN"
    return f"""
WITH {LINES_CTE},
sel AS (SELECT * FROM lines WHERE {cohort_filter}),
bounds AS (SELECT min(ds) AS lo, max(ds) AS hi FROM sel),
skus AS (SELECT DISTINCT sku FROM sel),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds FROM bounds),
grid AS (SELECT sku, {rows_cohort} ds FROM skus, days{grid_cohort}),
cells AS (
  SELECT g.sku, {"g.cohort," if cohorts else ""} g.ds, NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no,
    0::BIGINT AS credit_units, 0::BIGINT AS cash_units, 0.0::DOUBLE AS credit_amount, 0.0::DOUBLE AS cash_amount,
    NULL::DOUBLE AS credit_price, NULL::DOUBLE AS cash_price
  FROM grid g WHERE NOT EXISTS (
    SELECT 1 FROM sel s WHERE s.sku = g.sku {"AND s.cohort = g.cohort" if cohorts else ""} AND s.ds = g.ds)
),
rows_ AS (
  SELECT sku, {rows_cohort} ds, file_name, line_no, {_PANEL_MEASURES}, credit_price, cash_price FROM sel
  UNION ALL SELECT * FROM cells
),
filled AS (SELECT sku, {rows_cohort} ds, file_name, line_no, {_PANEL_MEASURES}, {fill} FROM rows_)
SELECT coalesce(f.sku, p.sku) AS sku, {"f.cohort," if cohorts else ""} f.ds, f.file_name, f.line_no,
  f.credit_units, f.cash_units, f.credit_amount, f.cash_amount, f.credit_price, f.cash_price, p.model, p.brand
FROM filled f {join} (SELECT sku, model, brand FROM products) p ON f.sku = p.sku
"""


DENSE_PANEL_PHYSICAL_SQL = _panel("cohort IN ('pilot', 'control')", ["sku", "cohort"], ["pilot", "control"], True)
DENSE_PANEL_DIGITAL_SQL = _panel("cohort = 'digital'", ["sku"], None, False)

_RESOLVED = """
ids AS (SELECT DISTINCT trim(request_id) AS request_id FROM product_requests),
matches AS (
  SELECT i.request_id, 1 AS priority, p.sku FROM ids i JOIN products p
    ON regexp_full_match(i.request_id, '[0-9]+') AND try_cast(i.request_id AS BIGINT) = p.sku
  UNION ALL SELECT i.request_id, 2, p.sku FROM ids i JOIN products p ON i.request_id = p.model
  UNION ALL SELECT i.request_id, 3, p.sku FROM ids i JOIN products p ON i.request_id = p.brand
),
best AS (SELECT request_id, min(priority) AS priority FROM matches GROUP BY request_id),
resolved AS (
  SELECT DISTINCT m.request_id, CASE m.priority WHEN 1 THEN 'sku' WHEN 2 THEN 'model' ELSE 'brand' END AS level, m.sku
  FROM matches m JOIN best b USING (request_id, priority)
  UNION ALL
  SELECT request_id, 'unknown', NULL::BIGINT FROM ids WHERE request_id NOT IN (SELECT request_id FROM best)
)"""

RESOLVE_REQUESTED_PRODUCTS_SQL = f"""
WITH {_RESOLVED}
SELECT request_id, level, sku FROM resolved
"""

REJECTED_SERIES_SQL = f"""
WITH {LINES_CTE}, {_RESOLVED},
firsts AS (
  SELECT sku, min(ds) AS first_ds FROM lines WHERE cohort = 'pilot' AND credit_units <> 0 GROUP BY sku
),
per_id AS (
  SELECT r.request_id, bool_or(r.level = 'unknown') AS unknown, min(f.first_ds) AS first_ds
  FROM resolved r LEFT JOIN firsts f USING (sku) GROUP BY r.request_id
)
SELECT request_id, CASE WHEN unknown THEN 'unknown_id' WHEN first_ds IS NULL THEN 'no_sales' ELSE 'too_short' END AS reason
FROM per_id
WHERE unknown OR first_ds IS NULL OR datediff('day', first_ds, DATE '2024-07-26') + 1 < 14
"""

CATALOGUE_COUNTS_SQL = f"""
WITH {LINES_CTE}, {NATIONAL_CTE}
SELECT (SELECT count(DISTINCT sku) FROM lines) AS skus_sold,
  (SELECT count(DISTINCT ds) FROM lines) AS sale_days,
  (SELECT count(DISTINCT model) FROM products) AS models,
  (SELECT count(DISTINCT brand) FROM products) AS brands,
  (SELECT count(DISTINCT segment) FROM national) AS segments,
  (SELECT count(DISTINCT sku_number) FROM price_list) AS listed_skus
"""

PILOT_CREDIT_SERIES_SQL = f"""
WITH {SERIES_CTE}
SELECT sku, ds, units, price, credit_index, age FROM series
"""

DROP_QUALITY_REPORT_SQL = f"""
WITH {LINES_CTE},
delivered AS (SELECT file_name, count(*) AS rows_delivered FROM pos_records GROUP BY file_name),
once AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, sku FROM pos_records),
marked AS (
  SELECT o.file_name, o.sku AS raw_sku, l.*, l.sku IS NOT NULL AS is_usable
  FROM once o LEFT JOIN lines l ON l.file_name = o.file_name AND l.line_no = o.line_no
)
SELECT file_name, CAST(try_strptime(nullif(regexp_extract(file_name, '([0-9]{{8}})\\.xlsx$', 1), ''), '%Y%m%d') AS DATE) AS drop_date,
  any_value(rows_delivered) AS rows_delivered, count(*) AS lines,
  count(*) FILTER (raw_sku IS NULL) AS missing_sku, count(*) FILTER (raw_sku IS NOT NULL AND NOT is_usable) AS bad_day,
  count(*) FILTER (is_usable) AS usable,
  count(*) FILTER (is_usable AND raw_sku NOT IN (SELECT sku FROM products)) AS unknown_sku,
  count(*) FILTER (is_usable AND cohort IS NULL) AS unknown_store,
  count(*) FILTER (is_usable AND credit_units + cash_units = 0) AS no_units,
  count(*) FILTER (is_usable AND (credit_list <= credit_price OR cash_list <= cash_price)) AS list_not_above_offer,
  min(ds) AS first_ds, max(ds) AS last_ds
FROM marked JOIN delivered USING (file_name) GROUP BY file_name
"""
