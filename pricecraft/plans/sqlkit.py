"""Building blocks of the reference SQL that tests run in DuckDB.

Each job that can state its result in plain SQL has a reference statement
over the input tables (registered as views under their names).  The tests run
it in DuckDB and compare it with the Spark job.  These helpers hold the pieces
several statements share: usable lines and the pilot credit series.
"""

from __future__ import annotations

from pricecraft.config import DECISION_DATE
from pricecraft.functions.dates import DAY_TEXT_PATTERN

_PATTERN = DAY_TEXT_PATTERN.strip("^$")


def _online(col: str) -> str:
    v = f"try_cast(trim({col}) AS DOUBLE)"
    return f"CASE WHEN {v} <> 0 AND NOT isnan({v}) THEN {v} END AS {col}"


# Usable lines, one row per (file_name, line_no).
LINES_CTE = f"""
lines AS (
  SELECT DISTINCT ON (file_name, line_no) * FROM (
    SELECT file_name, line_no, sku,
      CASE WHEN regexp_full_match(trim(day_text), '{_PATTERN}')
        THEN CAST(CASE WHEN length(trim(day_text)) = 10 THEN try_strptime(trim(day_text), '%Y-%m-%d')
          ELSE try_strptime(trim(day_text), '%Y-%m-%d %H:%M:%S') END AS DATE) END AS ds,
      CASE store_type WHEN 'PILOTO' THEN 'pilot' WHEN 'CONTROL' THEN 'control' WHEN 'DIGITAL' THEN 'digital' END AS cohort,
      credit_units, cash_units, credit_amount, cash_amount, credit_cost, cash_cost, credit_price, cash_price,
      credit_list, cash_list, contribution, margin_pct, financed_total,
      {_online('rival_online_price')}, {_online('own_online_price')}
    FROM pos_records
  ) WHERE sku IS NOT NULL AND ds IS NOT NULL
)"""


def grouped_modes(source: str, keys: list[str], modes: dict[str, str], aggs: dict[str, str] | None = None) -> str:
    """SELECT keys, aggs, modes FROM source GROUP BY keys.

    A mode is the most frequent non-null value, the largest on ties: count
    each value within its group, keep the values with the top count, take
    the largest.
    """
    k = ", ".join(keys)
    xs = list(modes.items())
    level1 = ", ".join(f"{expr} AS _x{i}" for i, (_, expr) in enumerate(xs))
    counts = ", ".join(f"count(_x{i}) OVER (PARTITION BY {k}, _x{i}) AS _n{i}" for i in range(len(xs)))
    tops = ", ".join(f"max(_n{i}) OVER (PARTITION BY {k}) AS _m{i}" for i in range(len(xs)))
    finals = [f"{expr} AS {name}" for name, expr in (aggs or {}).items()]
    finals += [f"max(_x{i}) FILTER (WHERE _n{i} = _m{i}) AS {name}" for i, (name, _) in enumerate(xs)]
    return (
        f"SELECT {k}, {', '.join(finals)} FROM ("
        f"SELECT *, {tops} FROM (SELECT *, {counts} FROM (SELECT *, {level1} FROM {source})))"
        f" GROUP BY {k}"
    )


_END = f"DATE '{DECISION_DATE.isoformat()}'"

# The dense daily pilot credit series: sku, ds, units, price, credit_index, age.
SERIES_CTE = (
    LINES_CTE
    + f""",
credit AS (SELECT * FROM lines WHERE cohort = 'pilot' AND credit_units IS NOT NULL AND credit_units <> 0),
daily AS ({grouped_modes("credit", ["sku", "ds"], {"price": "credit_price"}, {"units": "sum(credit_units)"})}),
firsts AS (SELECT sku, min(ds) AS first_ds FROM daily GROUP BY sku),
days AS (
  SELECT sku, CAST(unnest(generate_series(first_ds, {_END}, INTERVAL 1 DAY)) AS DATE) AS ds FROM firsts
),
s0 AS (SELECT d.sku, d.ds, coalesce(y.units, 0) AS units, y.price AS p0 FROM days d LEFT JOIN daily y USING (sku, ds)),
s1 AS (
  SELECT sku, ds, units, coalesce(
    last_value(p0 IGNORE NULLS) OVER (PARTITION BY sku ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(p0 IGNORE NULLS) OVER (PARTITION BY sku ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
  ) AS price FROM s0
),
series AS (
  SELECT sku, ds, units, price,
    price * 1000.0 / nullif(first_value(price) OVER (PARTITION BY sku ORDER BY ds), 0) AS credit_index,
    CAST(datediff('day', min(ds) OVER (PARTITION BY sku), ds) AS INTEGER) AS age,
    row_number() OVER (PARTITION BY sku ORDER BY ds) AS rn,
    count(*) OVER (PARTITION BY sku) AS cnt
  FROM s1
),
targets AS (
  SELECT *,
    CASE WHEN rn + 2 <= cnt THEN sum(units) OVER (PARTITION BY sku ORDER BY ds ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) END AS target_3,
    CASE WHEN rn + 3 <= cnt THEN sum(units) OVER (PARTITION BY sku ORDER BY ds ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) END AS target_4
  FROM series
)"""
)

# Usable distinct pricing list: the first sheet line per SKU, with decile segments.
NATIONAL_CTE = """
first_lines AS (
  SELECT sku_number AS sku, status, list_price AS national_list, cash_offer_price AS national_cash,
    credit_offer_price AS national_credit, unit_cost, target_margin
  FROM price_list QUALIFY row_number() OVER (PARTITION BY sku_number ORDER BY sheet_row) = 1
),
edges AS (
  SELECT quantile_cont(national_credit, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS e
  FROM first_lines WHERE national_credit IS NOT NULL
),
national AS (
  SELECT f.*, CASE WHEN national_credit IS NOT NULL THEN
    CAST(1 + len(list_filter(e, lambda x: x < national_credit)) AS INTEGER) END AS segment
  FROM first_lines f, edges
)"""

# Usable curves: numeric product ids and options 0..99.
CURVES_CTE = """
curves AS (
  SELECT model_name, decision_date, CAST(sku_text AS BIGINT) AS sku, option, credit_price, cash_price, demand, revenue, cost
  FROM curve_points WHERE regexp_full_match(sku_text, '[0-9]+') AND option BETWEEN 0 AND 99
)"""
