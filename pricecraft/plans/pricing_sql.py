"""Reference SQL (DuckDB) of the pricing and sheet-report jobs, used by the tests."""

from __future__ import annotations

from pricecraft.plans.sqlkit import CURVES_CTE, NATIONAL_CTE

CURVE_SCAN_SQL = f"""
WITH {CURVES_CTE}
SELECT * FROM curves
"""

_SUMMARY = f"""
{CURVES_CTE}, {NATIONAL_CTE},
summary AS (
  SELECT model_name, decision_date, sku, min(credit_price) AS min_candidate, max(credit_price) AS max_candidate,
    abs(avg(cost)) AS cost, (avg(credit_price) - avg(cost)) / nullif(avg(credit_price), 0) AS margin
  FROM curves GROUP BY model_name, decision_date, sku
)"""

CURVE_SUMMARY_SQL = f"""
WITH {_SUMMARY}
SELECT * FROM summary
"""

PRICE_LIST_SEGMENTS_SQL = f"""
WITH {NATIONAL_CTE}
SELECT sku, status, national_list, national_cash, national_credit, unit_cost, target_margin, segment FROM national
"""

_TIERS = f"""
{_SUMMARY},
ranked AS (
  SELECT s.*, n.segment,
    row_number() OVER (PARTITION BY model_name, decision_date, segment ORDER BY margin DESC NULLS LAST, s.sku) AS margin_rank,
    count(*) OVER (PARTITION BY model_name, decision_date, segment) AS n
  FROM summary s JOIN national n ON s.sku = n.sku WHERE n.segment IS NOT NULL
),
tiers AS (
  SELECT model_name, decision_date, sku, segment, margin, CAST(margin_rank AS INTEGER) AS margin_rank,
    CASE WHEN segment = 10 OR margin_rank <= floor(0.3 * n) THEN 90 ELSE 97 END AS band_lo,
    CASE WHEN segment = 10 OR margin_rank <= floor(0.3 * n) THEN 100 ELSE 102 END AS band_hi
  FROM ranked
),
feasible AS (
  SELECT c.model_name, c.decision_date, c.sku, c.option, CAST(trunc(c.credit_price) AS BIGINT) AS credit_price,
    CAST(trunc(c.cash_price) AS BIGINT) AS cash_price, c.demand, c.revenue
  FROM curves c JOIN tiers t USING (model_name, decision_date, sku) JOIN national n ON c.sku = n.sku
  WHERE trunc(c.credit_price) < trunc(n.national_list)
    AND t.band_lo * trunc(n.national_credit) <= 100 * trunc(c.credit_price)
    AND 100 * trunc(c.credit_price) <= t.band_hi * trunc(n.national_credit)
),
best AS (
  SELECT model_name, decision_date, sku, arg_max(option, (revenue, -option)) AS option
  FROM feasible GROUP BY model_name, decision_date, sku
),
choice AS (
  SELECT f.model_name, f.decision_date, f.sku, f.option, f.credit_price, f.cash_price,
    CAST(trunc(n.national_credit) AS BIGINT) AS national_credit, CAST(trunc(n.national_cash) AS BIGINT) AS national_cash,
    CAST(trunc(n.national_list) AS BIGINT) AS national_list, CAST(trunc(s.min_candidate) AS BIGINT) AS min_candidate,
    CAST(trunc(s.max_candidate) AS BIGINT) AS max_candidate, CAST(trunc(f.demand) AS BIGINT) AS demand,
    CAST(trunc(f.revenue) AS BIGINT) AS revenue
  FROM feasible f JOIN best b USING (model_name, decision_date, sku, option)
  JOIN summary s USING (model_name, decision_date, sku) JOIN national n ON f.sku = n.sku
)"""

MARGIN_TIERS_SQL = f"""
WITH {_TIERS}
SELECT * FROM tiers
"""

FEASIBLE_PRICES_SQL = f"""
WITH {_TIERS}
SELECT * FROM feasible
"""

MAX_REVENUE_PRICE_SQL = f"""
WITH {_TIERS}
SELECT * FROM choice
"""

_FALLBACK = """
fallback AS (
  SELECT sku, CAST(trunc(0.97 * national_credit) AS BIGINT) AS credit_price, CAST(trunc(0.97 * national_cash) AS BIGINT) AS cash_price,
    CAST(trunc(national_list) AS BIGINT) AS credit_list, CAST(trunc(national_list) AS BIGINT) AS cash_list, unit_cost AS cost
  FROM national
)"""

FALLBACK_PRICES_SQL = f"""
WITH {NATIONAL_CTE}, {_FALLBACK}
SELECT * FROM fallback
"""

RECOMMEND_PRICES_SQL = f"""
WITH {_TIERS}, {_FALLBACK},
dates AS (SELECT DISTINCT decision_date FROM curves WHERE model_name = 'gbt_weighted'),
grid AS (SELECT d.decision_date, n.sku FROM dates d, national n),
opt AS (SELECT * FROM choice WHERE model_name = 'gbt_weighted')
SELECT g.decision_date, g.sku,
  CASE WHEN o.sku IS NOT NULL THEN o.credit_price ELSE f.credit_price END AS credit_price,
  CASE WHEN o.sku IS NOT NULL THEN o.cash_price ELSE f.cash_price END AS cash_price,
  f.credit_list, f.cash_list,
  CASE WHEN o.sku IS NOT NULL THEN 'optimized' ELSE 'fallback' END AS price_source
FROM grid g LEFT JOIN opt o ON g.decision_date = o.decision_date AND g.sku = o.sku LEFT JOIN fallback f ON g.sku = f.sku
"""

UNPRICED_PRODUCTS_SQL = f"""
WITH {_TIERS},
dates AS (SELECT DISTINCT decision_date FROM curves WHERE model_name = 'gbt_weighted'),
grid AS (SELECT d.decision_date, n.sku FROM dates d, national n)
SELECT g.decision_date, g.sku,
  CASE WHEN EXISTS (SELECT 1 FROM curves c WHERE c.model_name = 'gbt_weighted' AND c.decision_date = g.decision_date AND c.sku = g.sku)
    THEN 'infeasible' ELSE 'no_curve' END AS reason
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM choice o WHERE o.model_name = 'gbt_weighted' AND o.decision_date = g.decision_date AND o.sku = g.sku)
"""

_DEMAND = f"""
{CURVES_CTE}, {NATIONAL_CTE}, {_FALLBACK},
qual AS (
  SELECT c.* FROM curves c JOIN national n ON c.sku = n.sku
  WHERE c.credit_price BETWEEN 0.95 * n.national_credit AND 1.05 * n.national_credit
    AND c.cash_price BETWEEN 0.90 * n.national_cash AND 1.10 * n.national_cash
),
dbest AS (
  SELECT model_name, decision_date, sku, arg_max(option, (demand, -credit_price, -option)) AS option
  FROM qual GROUP BY model_name, decision_date, sku
),
dchoice AS (
  SELECT q.model_name, q.decision_date, q.sku, q.option, q.credit_price, q.cash_price, q.demand,
    CAST(round_even(q.credit_price * q.demand, 0) AS BIGINT) AS revenue
  FROM qual q JOIN dbest b USING (model_name, decision_date, sku, option)
)"""

MAX_DEMAND_PRICE_SQL = f"""
WITH {_DEMAND}
SELECT * FROM dchoice
"""

RECOMMEND_PRICES_BY_DEMAND_SQL = f"""
WITH {_DEMAND},
ranked AS (
  SELECT *, CASE model_name WHEN 'gbt_weighted' THEN 0 WHEN 'poisson_glm' THEN 1 END AS r FROM dchoice
  WHERE model_name IN ('gbt_weighted', 'poisson_glm')
),
firstm AS (SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY decision_date, sku ORDER BY r) = 1),
dates AS (SELECT DISTINCT decision_date FROM curves WHERE model_name IN ('gbt_weighted', 'poisson_glm')),
grid AS (SELECT d.decision_date, n.sku FROM dates d, national n)
SELECT g.decision_date, g.sku, m.model_name,
  CASE WHEN m.sku IS NOT NULL THEN CAST(round_even(m.credit_price, 0) AS BIGINT) ELSE f.credit_price END AS credit_price,
  CASE WHEN m.sku IS NOT NULL THEN CAST(round_even(m.cash_price, 0) AS BIGINT) ELSE f.cash_price END AS cash_price,
  f.credit_list, f.cash_list,
  CASE WHEN m.sku IS NOT NULL THEN m.demand ELSE 0.0 END AS demand,
  CASE WHEN m.sku IS NOT NULL THEN m.revenue ELSE 0 END AS revenue,
  f.cost,
  CASE WHEN m.sku IS NOT NULL THEN 'demand' ELSE 'fallback' END AS price_source
FROM grid g LEFT JOIN firstm m ON g.decision_date = m.decision_date AND g.sku = m.sku LEFT JOIN fallback f ON g.sku = f.sku
"""

PRICE_GRID_SQL = f"""
WITH {NATIONAL_CTE}
SELECT sku, CAST(o AS INTEGER) AS option, round(national_credit * (0.85 + 0.003 * o), 3) AS credit_price,
  round(national_credit * (0.85 + 0.003 * o), 3) AS cash_price
FROM national, range(100) t(o) WHERE national_credit > 0
"""

AUDIT_PRICE_SHEET_SQL = f"""
WITH {NATIONAL_CTE},
j AS (SELECT s.*, n.national_list FROM price_sheets s JOIN national n ON s.sku = n.sku)
SELECT count(*) FILTER (WHERE coalesce(credit_price <> cash_price, true)) AS credit_ne_cash_offer,
  count(*) FILTER (WHERE coalesce(credit_list <> cash_list, true)) AS credit_ne_cash_list,
  count(*) FILTER (WHERE coalesce(credit_list <> national_list, true)) AS list_ne_national,
  count(*) FILTER (WHERE credit_list <= credit_price OR cash_list <= cash_price) AS list_not_above_offer,
  count(DISTINCT decision_date) AS dates,
  CAST(coalesce(sum((credit_price IS NULL)::INT + (cash_price IS NULL)::INT + (credit_list IS NULL)::INT + (cash_list IS NULL)::INT), 0) AS BIGINT) AS null_cells
FROM j
"""

_COMPARISON = f"""
{NATIONAL_CTE},
o AS (SELECT sku, credit_price AS old_credit FROM price_sheets WHERE decision_date = DATE '2024-07-16'),
nw AS (SELECT sku, credit_price AS new_credit FROM price_sheets WHERE decision_date = DATE '2024-07-19'),
cmp AS (
  SELECT o.sku, p.brand, p.model, n.status, n.segment, o.old_credit, nw.new_credit, n.national_credit, n.national_cash,
    n.unit_cost,
    (nw.new_credit - o.old_credit) / nullif(o.old_credit, 0) * 100 AS change_pct,
    (nw.new_credit - n.national_cash) / nullif(n.national_cash, 0) * 100 AS gap_pct,
    nw.new_credit - n.unit_cost AS margin,
    (nw.new_credit - n.unit_cost) / nullif(nw.new_credit, 0) * 100 AS margin_pct
  FROM o JOIN nw USING (sku) JOIN products p ON o.sku = p.sku JOIN national n ON o.sku = n.sku
)"""

COMPARE_PRICE_SHEETS_SQL = f"""
WITH {_COMPARISON}
SELECT * FROM cmp
"""

PRICE_CHANGE_SUMMARY_SQL = f"""
WITH {_COMPARISON}
SELECT 'segment' AS dimension, CAST(segment AS VARCHAR) AS value, 'change_pct' AS metric, avg(change_pct) AS mean FROM cmp GROUP BY segment
UNION ALL SELECT 'brand', brand, 'change_pct', avg(change_pct) FROM cmp GROUP BY brand
UNION ALL SELECT 'status', status, 'change_pct', avg(change_pct) FROM cmp GROUP BY status
UNION ALL SELECT 'brand', brand, 'margin_pct', avg(margin_pct) FROM cmp GROUP BY brand
UNION ALL SELECT 'brand', brand, 'gap_pct', avg(gap_pct) FROM cmp GROUP BY brand
UNION ALL SELECT 'all', 'all', 'gap_pct', avg(gap_pct) FROM cmp
"""

BRAND_PRICE_SUMMARY_SQL = f"""
WITH {_COMPARISON}
SELECT brand, round_even(avg(change_pct), 2) AS mean_change_pct, round_even(avg(margin_pct), 2) AS mean_margin_pct,
  round_even(avg(gap_pct), 2) AS mean_gap_pct
FROM cmp GROUP BY brand ORDER BY mean_margin_pct DESC NULLS LAST, brand
"""

PRICE_POSITION_SQL = f"""
WITH {_COMPARISON}
SELECT 100.0 * count(*) FILTER (WHERE gap_pct > 0) / count(*) AS pct_dearer,
  avg(gap_pct) FILTER (WHERE gap_pct > 0) AS mean_gap_dearer, avg(gap_pct) FILTER (WHERE gap_pct < 0) AS mean_gap_cheaper
FROM cmp
"""

PRICE_CHANGE_HISTOGRAM_SQL = f"""
WITH {_COMPARISON},
v AS (
  SELECT 'change_pct' AS measure, change_pct AS x FROM cmp WHERE change_pct IS NOT NULL
  UNION ALL SELECT 'gap_pct', gap_pct FROM cmp WHERE gap_pct IS NOT NULL
),
st AS (SELECT measure, min(x) AS mn, max(x) AS mx, count(*) AS total, (max(x) - min(x)) / 20 AS w FROM v GROUP BY measure),
b AS (
  SELECT v.measure, CASE WHEN st.w = 0 THEN 1 ELSE least(CAST(floor((v.x - st.mn) / st.w) AS INTEGER) + 1, 20) END AS bin
  FROM v JOIN st USING (measure)
),
c AS (SELECT measure, bin, count(*) AS cnt FROM b GROUP BY measure, bin),
g AS (SELECT st.*, CAST(i AS INTEGER) AS bin FROM st, range(1, 21) t(i))
SELECT g.measure, g.bin, g.mn + (g.bin - 1) * g.w AS lo,
  CASE WHEN g.w = 0 THEN g.mn ELSE g.mn + g.bin * g.w END AS hi,
  CAST(coalesce(c.cnt, 0) AS BIGINT) AS count,
  CASE WHEN g.w > 0 THEN coalesce(c.cnt, 0) / (g.total * g.w) END AS density
FROM g LEFT JOIN c USING (measure, bin)
"""

MARGIN_BOX_STATS_SQL = f"""
WITH {_COMPARISON},
v AS (
  SELECT 'margin_pct' AS measure, brand, margin_pct AS x FROM cmp WHERE margin_pct IS NOT NULL
  UNION ALL SELECT 'gap_pct', brand, gap_pct FROM cmp WHERE gap_pct IS NOT NULL
),
q AS (
  SELECT measure, brand, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY measure, brand
)
SELECT q.measure, q.brand, q.n, q.q1, q.median, q.q3,
  min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
  max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi,
  count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v ON q.measure = v.measure AND q.brand IS NOT DISTINCT FROM v.brand
GROUP BY q.measure, q.brand, q.n, q.q1, q.median, q.q3
"""
