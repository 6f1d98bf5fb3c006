"""Reference SQL (DuckDB) of the series and feature jobs, used by the tests."""

from __future__ import annotations

from pricecraft.plans.sqlkit import LINES_CTE, SERIES_CTE, grouped_modes

_W = "OVER (PARTITION BY sku ORDER BY ds ROWS BETWEEN {lo} AND {hi})"


def _frame(lo: int, hi: int) -> str:
    def bound(x: int) -> str:
        if x == 0:
            return "CURRENT ROW"
        return f"{abs(x)} {'PRECEDING' if x < 0 else 'FOLLOWING'}"

    return _W.format(lo=bound(lo), hi=bound(hi))


def _full(agg: str, col: str, lo: int, hi: int) -> str:
    """agg over rows lo..hi, null unless all rows exist with non-null col."""
    return f"CASE WHEN count({col}) {_frame(lo, hi)} = {hi - lo + 1} THEN {agg}({col}) {_frame(lo, hi)} END"


CALENDAR_FEATURES_SQL = f"""
WITH {SERIES_CTE},
promo AS (SELECT ds, max(promotion) AS promotion FROM promotions GROUP BY ds)
SELECT s.sku, s.ds, CAST(month(s.ds) AS INTEGER) AS month, CAST(year(s.ds) AS INTEGER) AS year,
  CAST(weekofyear(s.ds) AS INTEGER) AS iso_week, CAST((day(s.ds) - 1) // 7 + 1 AS INTEGER) AS week_of_month,
  CAST(isodow(s.ds) - 1 AS INTEGER) AS weekday, isodow(s.ds) >= 6 AS is_weekend,
  coalesce(p.promotion, 'Regular Day') AS promotion,
  coalesce(p.promotion, 'Regular Day') = 'Store Day' AS store_day,
  coalesce(p.promotion, 'Regular Day') = 'Credit Day' AS credit_day
FROM series s LEFT JOIN promo p USING (ds)
"""

FORWARD_TARGETS_SQL = f"""
WITH {SERIES_CTE}
SELECT sku, ds, target_3, target_4 FROM targets
"""

LAGGED_ROLLING_MEANS_SQL = f"""
WITH {SERIES_CTE}
SELECT sku, ds, {_full("avg", "units", -8, -2)} AS units_mean_lag2,
  {_full("avg", "target_3", -11, -5)} AS target_3_mean_lag5,
  {_full("avg", "target_4", -11, -5)} AS target_4_mean_lag5
FROM targets
"""

ROLLING_PEAK_SQL = f"""
WITH {SERIES_CTE}
SELECT sku, ds, {_full("max", "target_3", -10, 3)} AS peak_3, {_full("max", "target_4", -10, 3)} AS peak_4
FROM targets
"""

LAGGED_TENDER_SUMS_SQL = f"""
WITH {LINES_CTE},
pilot AS (SELECT * FROM lines WHERE cohort = 'pilot'),
daily AS (
  SELECT sku, ds,
    sum(CASE WHEN credit_units IS NOT NULL AND credit_units <> 0 THEN credit_units END) AS credit,
    sum(CASE WHEN credit_units = 0 THEN cash_units END) AS cash,
    bool_or(credit_units IS NOT NULL AND credit_units <> 0) AS credit_day
  FROM pilot GROUP BY sku, ds
),
firsts AS (SELECT sku, min(ds) AS first_ds FROM daily WHERE credit_day GROUP BY sku),
days AS (SELECT sku, CAST(unnest(generate_series(first_ds, DATE '2024-07-26', INTERVAL 1 DAY)) AS DATE) AS ds FROM firsts),
t AS (SELECT d.sku, d.ds, coalesce(y.credit, 0) AS credit, coalesce(y.cash, 0) AS cash FROM days d LEFT JOIN daily y USING (sku, ds)),
sums AS (
  SELECT sku, ds, sum(credit) {_frame(-7, -5)} AS credit_3, sum(credit) {_frame(-9, -6)} AS credit_4,
    sum(cash) {_frame(-7, -5)} AS cash_3, sum(cash) {_frame(-9, -6)} AS cash_4
  FROM t
)
SELECT sku, ds, CAST(credit_3 AS BIGINT) AS credit_3, CAST(credit_4 AS BIGINT) AS credit_4,
  CAST(cash_3 AS BIGINT) AS cash_3, CAST(cash_4 AS BIGINT) AS cash_4,
  credit_3 / nullif(cash_3, 0) AS mix_3, credit_4 / nullif(cash_4, 0) AS mix_4
FROM sums
"""

PRICE_LEADS_SQL = f"""
WITH {SERIES_CTE},
l AS (
  SELECT sku, ds, credit_index AS index_d1,
    lead(credit_index, 1) OVER (PARTITION BY sku ORDER BY ds) AS index_d2,
    lead(credit_index, 2) OVER (PARTITION BY sku ORDER BY ds) AS index_d3,
    lead(credit_index, 3) OVER (PARTITION BY sku ORDER BY ds) AS index_d4
  FROM series
)
SELECT *, (index_d1 + index_d2 + index_d3) / 3.0 AS mean_3, (index_d1 + index_d2 + index_d3 + index_d4) / 4.0 AS mean_4 FROM l
"""

WEEKLY_LAGS_SQL = f"""
WITH {SERIES_CTE}
SELECT sku, ds, lag(target_3, 7) OVER (PARTITION BY sku ORDER BY ds) AS target_3_lag7,
  lag(target_4, 7) OVER (PARTITION BY sku ORDER BY ds) AS target_4_lag7
FROM targets
"""

ROLLING_SALES_STD_SQL = f"""
WITH {SERIES_CTE}
SELECT sku, ds, {_full("stddev_samp", "units", -9, -3)} AS units_std FROM series
"""

HOLIDAY_PROXIMITY_SQL = f"""
WITH {SERIES_CTE},
h AS (SELECT DISTINCT ds FROM holidays WHERE is_holiday)
SELECT s.sku, s.ds,
  EXISTS (SELECT 1 FROM h WHERE h.ds = s.ds) AS is_holiday,
  EXISTS (SELECT 1 FROM h WHERE h.ds = s.ds + 1) AS before_1,
  EXISTS (SELECT 1 FROM h WHERE h.ds = s.ds + 2) AS before_2,
  EXISTS (SELECT 1 FROM h WHERE h.ds = s.ds - 1) AS after_1,
  EXISTS (SELECT 1 FROM h WHERE h.ds = s.ds - 2) AS after_2,
  EXISTS (SELECT 1 FROM h WHERE h.ds BETWEEN s.ds AND s.ds + 7) AS next_week,
  EXISTS (SELECT 1 FROM h WHERE h.ds BETWEEN s.ds - 14 AND s.ds - 7) AS last_week,
  EXISTS (SELECT 1 FROM h WHERE h.ds BETWEEN s.ds AND s.ds + 4) AS next_4,
  EXISTS (SELECT 1 FROM h WHERE h.ds BETWEEN s.ds - 8 AND s.ds - 4) AS last_4
FROM series s
"""

SEASONAL_DECOMPOSE_SQL = f"""
WITH {SERIES_CTE},
y AS (
  SELECT sku, ds, CAST(target_3 AS DOUBLE) AS y,
    row_number() OVER (PARTITION BY sku ORDER BY ds) - 1 AS pos, count(*) OVER (PARTITION BY sku) AS n
  FROM targets WHERE target_3 IS NOT NULL
),
tr AS (
  SELECT *, {_full("avg", "y", -3, 3)} AS trend, pos % 7 AS phase FROM y WHERE n >= 14
),
pm AS (SELECT sku, phase, avg(y - trend) AS m FROM tr GROUP BY sku, phase),
centre AS (SELECT sku, avg(m) AS c FROM pm GROUP BY sku),
sea AS (
  SELECT tr.*, pm.m - centre.c AS seasonal FROM tr JOIN pm USING (sku, phase) JOIN centre USING (sku)
)
SELECT sku, ds, trend, seasonal, y - trend - seasonal AS residual,
  lag(trend, 5) OVER (PARTITION BY sku ORDER BY ds) AS trend_lag5,
  lag(seasonal, 5) OVER (PARTITION BY sku ORDER BY ds) AS seasonal_lag5
FROM sea
"""

LIFECYCLE_STAGE_SQL = f"""
WITH {SERIES_CTE},
c AS (
  SELECT sku, ds, age, units, lag(units) OVER (PARTITION BY sku ORDER BY ds) AS prev FROM series
),
ch AS (
  SELECT *, CASE WHEN prev IS NULL THEN NULL
    WHEN prev = 0 THEN CASE WHEN units > 0 THEN 'infinity'::DOUBLE WHEN units = 0 THEN 0.0 ELSE '-infinity'::DOUBLE END
    ELSE (units - prev) / prev END AS change FROM c
)
SELECT sku, ds, age, CASE WHEN age <= 30 THEN 'Introduction' WHEN change > 0.5 THEN 'Growth'
  WHEN change BETWEEN -0.1 AND 0.1 THEN 'Maturity' ELSE 'Decline' END AS stage
FROM ch
"""

COMPETITOR_PRICE_SQL = f"""
WITH {LINES_CTE},
credit AS (SELECT * FROM lines WHERE cohort = 'pilot' AND credit_units IS NOT NULL AND credit_units <> 0),
m AS ({grouped_modes("credit", ["sku", "ds"], {"rival": "rival_online_price", "own": "own_online_price", "offer": "credit_price"})})
SELECT sku, ds, rival, own, offer, coalesce(rival, own, offer) AS competitor_price FROM m
"""

UNSCALE_PRICE_SQL = f"""
WITH {SERIES_CTE},
bym AS (SELECT model, arg_min(intro_price, sku) AS ip FROM products WHERE intro_price IS NOT NULL GROUP BY model),
byb AS (SELECT brand, arg_min(intro_price, sku) AS ip FROM products WHERE intro_price IS NOT NULL GROUP BY brand)
SELECT s.sku, s.ds, s.credit_index, s.credit_index / 1000.0 * p.intro_price AS price_sku,
  s.credit_index / 1000.0 * bym.ip AS price_model, s.credit_index / 1000.0 * byb.ip AS price_brand
FROM series s LEFT JOIN products p USING (sku) LEFT JOIN bym ON p.model = bym.model LEFT JOIN byb ON p.brand = byb.brand
"""

DECISION_CALENDAR_SQL = f"""
WITH {LINES_CTE},
b AS (SELECT min(ds) AS lo, greatest(max(ds), DATE '2024-07-26') AS hi FROM lines),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS decision_date FROM b)
SELECT decision_date, CASE WHEN isodow(decision_date) = 2 THEN 3 ELSE 4 END AS horizon,
  decision_date + CASE WHEN isodow(decision_date) = 2 THEN 2 ELSE 3 END AS period_end
FROM d WHERE isodow(decision_date) IN (2, 5)
"""

PRICE_BOUNDS_SQL = f"""
WITH {SERIES_CTE}
SELECT sku, min(credit_index) AS min_index, max(credit_index) AS max_index, count(*) AS days FROM series GROUP BY sku
"""

RECENCY_WEIGHTS_SQL = f"""
WITH {SERIES_CTE}
SELECT sku, ds, CAST(rn AS INTEGER) AS position, pow(rn, 0.95) AS weight FROM series
"""

_ACTUALS = f"""
{LINES_CTE},
pilot AS (SELECT * FROM lines WHERE cohort = 'pilot'),
pdays AS (
  SELECT CAST(unnest(generate_series(period_start, period_end, INTERVAL 1 DAY)) AS DATE) AS ds, label_day
  FROM pricing_periods
),
labelled AS (SELECT p.*, coalesce(d.label_day, p.ds) AS pricing_date FROM pilot p LEFT JOIN pdays d USING (ds)),
actuals AS ({grouped_modes("labelled", ["pricing_date", "sku"],
                           {c: c for c in ("credit_cost", "cash_cost", "credit_price", "cash_price", "credit_list", "cash_list")},
                           {"credit_units": "sum(credit_units)", "cash_units": "sum(cash_units)"})})"""

PERIOD_ACTUALS_SQL = f"""
WITH {_ACTUALS}
SELECT * FROM actuals
"""

PREDICTED_VS_ACTUAL_SQL = f"""
WITH {_ACTUALS}
SELECT s.decision_date, s.sku, s.credit_price, s.cash_price, s.price_source,
  CAST(coalesce(a.credit_units, 0) AS BIGINT) AS credit_units, CAST(coalesce(a.cash_units, 0) AS BIGINT) AS cash_units,
  a.credit_price AS actual_credit_price, a.cash_price AS actual_cash_price
FROM price_sheets s LEFT JOIN actuals a ON s.decision_date = a.pricing_date AND s.sku = a.sku
"""

BACKTEST_METRICS_SQL = f"""
WITH {SERIES_CTE},
f AS (
  SELECT sku, ds, CAST(target_3 AS DOUBLE) AS a, CAST(lag(target_3, 7) OVER (PARTITION BY sku ORDER BY ds) AS DOUBLE) AS f
  FROM targets
),
r AS (
  SELECT *, lag(a) OVER (PARTITION BY sku ORDER BY ds) AS pa FROM f
  WHERE ds BETWEEN DATE '2024-06-24' AND DATE '2024-07-21' AND a IS NOT NULL AND f IS NOT NULL
)
SELECT sku, count(*) AS n, 100.0 * avg(2 * abs(f - a) / (abs(a) + abs(f) + 1e-8)) AS smape,
  avg(CASE WHEN pa IS NOT NULL THEN CASE WHEN sign(a - pa) = sign(f - pa) THEN 1.0 ELSE 0.0 END END) AS mda,
  avg(abs(f - a)) AS mae
FROM r GROUP BY sku
"""

_PILOT = "pilot AS (SELECT *, credit_units IS NOT NULL AND credit_units <> 0 AS is_credit FROM lines WHERE cohort = 'pilot')"


def _filled(x: str) -> str:
    return (
        f"coalesce(last_value({x} IGNORE NULLS) OVER (PARTITION BY sku ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),"
        f" first_value({x} IGNORE NULLS) OVER (PARTITION BY sku ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))"
    )


_MORE_MODES = {
    "rival": "CASE WHEN is_credit THEN rival_online_price END",
    "own": "CASE WHEN is_credit THEN own_online_price END",
    "cash_price": "CASE WHEN credit_units = 0 THEN cash_price END",
}

DECISION_DAY_CONTEXTS_SQL = f"""
WITH {SERIES_CTE},
{_PILOT},
more AS ({grouped_modes("pilot", ["sku", "ds"], _MORE_MODES, {"cost": "avg(credit_cost) FILTER (WHERE is_credit)"})}),
filled AS (
  SELECT sku, ds, price, target_3, target_4, {_filled("cost")} AS cost, {_filled("rival")} AS rival, {_filled("own")} AS own,
    {_filled("cash_price")} AS cash_price, CASE isodow(ds) WHEN 2 THEN 3 WHEN 5 THEN 4 END AS horizon,
    last_value(target_3 IGNORE NULLS) OVER (PARTITION BY sku ORDER BY ds) AS known_3,
    last_value(target_4 IGNORE NULLS) OVER (PARTITION BY sku ORDER BY ds) AS known_4
  FROM targets LEFT JOIN more USING (sku, ds)
)
SELECT t.ds AS decision_date, t.sku, t.horizon, y.price AS price_yesterday, t.price AS price_today, t.cash_price AS cash_price_today,
  if(t.horizon = 3, y.known_3, y.known_4) AS demand_yesterday, if(t.horizon = 3, t.known_3, t.known_4) AS demand_today,
  if(t.horizon = 3, t.target_3, t.target_4) IS NOT NULL AS target_complete, y.cost AS cost_yesterday, t.cost AS cost_today,
  y.price * if(t.horizon = 3, y.known_3, y.known_4) AS revenue_yesterday,
  t.price * if(t.horizon = 3, t.known_3, t.known_4) AS revenue_today, coalesce(t.rival, t.own, t.price) AS competitor_price
FROM filled t LEFT JOIN filled y ON y.sku = t.sku AND y.ds = t.ds - 1
WHERE t.horizon IS NOT NULL
"""

PRICE_EXPERIMENT_REPORT_SQL = f"""
WITH {LINES_CTE},
sold AS (
  SELECT sku, cohort, date_trunc('week', ds) AS week, credit_price, coalesce(credit_units, 0) + coalesce(cash_units, 0) AS units,
    coalesce(credit_amount, 0) + coalesce(cash_amount, 0) AS revenue, coalesce(contribution, 0) AS contribution
  FROM lines WHERE cohort IN ('pilot', 'control')
),
totals AS (SELECT sku, cohort, sum(units) AS units, sum(revenue) AS revenue, sum(contribution) AS contribution FROM sold GROUP BY ALL),
weekly AS (SELECT sku, cohort, week, sum(units) AS u, avg(credit_price) AS p FROM sold GROUP BY ALL HAVING sum(units) > 0 AND avg(credit_price) > 0),
pairs AS (
  SELECT sku, a.p / b.p AS ratio, 100 * (a.p - b.p) / b.p AS gap, ln(a.u / b.u) AS y, ln(a.p / b.p) AS x
  FROM (FROM weekly WHERE cohort = 'pilot') a JOIN (FROM weekly WHERE cohort = 'control') b USING (sku, week)
),
weeks AS (
  SELECT sku, count(*) AS weeks, avg(gap) AS gap_pct, CASE WHEN min(ratio) < max(ratio) THEN regr_slope(y, x) END AS elasticity
  FROM pairs GROUP BY sku
)
SELECT sku, a.units AS pilot_units, b.units AS control_units, a.revenue AS pilot_revenue, b.revenue AS control_revenue,
  a.contribution AS pilot_contribution, b.contribution AS control_contribution, coalesce(weeks, 0) AS weeks, gap_pct, elasticity
FROM (FROM totals WHERE cohort = 'pilot') a JOIN (FROM totals WHERE cohort = 'control') b USING (sku) LEFT JOIN weeks USING (sku)
"""

BRAND_CANNIBALIZATION_SQL = f"""
WITH {LINES_CTE},
weekly AS (
  SELECT sku, brand, cohort, date_trunc('week', ds) AS week, avg(credit_price) AS p,
    sum(coalesce(credit_units, 0) + coalesce(cash_units, 0)) AS u
  FROM lines JOIN (SELECT sku, brand FROM products) USING (sku) WHERE cohort IN ('pilot', 'control') GROUP BY ALL
  HAVING u > 0 AND p > 0
),
pairs AS (
  SELECT sku, brand, week, ln(a.u / b.u) AS y, ln(a.p / b.p) AS x
  FROM (FROM weekly WHERE cohort = 'pilot') a JOIN (FROM weekly WHERE cohort = 'control') b USING (sku, brand, week)
),
others AS (
  SELECT a.sku, a.week, avg(b.x) AS z FROM pairs a JOIN pairs b ON a.brand = b.brand AND a.week = b.week AND a.sku <> b.sku GROUP BY ALL
),
used AS (FROM pairs JOIN others USING (sku, week)),
checked AS (
  SELECT sku, count(*) AS weeks,
    weeks >= 8 AND least(max(x) - min(x), max(y) - min(y), max(z) - min(z)) >= 0.001 AND abs(corr(x, z)) <= 0.95 AS fits,
    regr_slope(z, x) AS zx, regr_intercept(z, x) AS zx0, regr_slope(x, z) AS xz, regr_intercept(x, z) AS xz0
  FROM used GROUP BY sku
),
own AS (SELECT sku, regr_slope(y, x - xz * z - xz0) AS own_effect FROM used JOIN checked USING (sku) WHERE fits GROUP BY sku),
crossed AS (
  SELECT sku, regr_slope(y, z - zx * x - zx0) AS cross_effect, sum((z - zx * x - zx0) ** 2) AS free
  FROM used JOIN checked USING (sku) WHERE fits GROUP BY sku
),
errors AS (
  SELECT sku, own_effect, cross_effect, sqrt(var_pop(y - own_effect * x - cross_effect * z) * count(*) / (count(*) - 3) / any_value(free)) AS cross_error
  FROM used JOIN own USING (sku) JOIN crossed USING (sku) GROUP BY ALL
)
SELECT sku, brand, coalesce(weeks, 0) AS weeks, own_effect, cross_effect, cross_error
FROM (SELECT DISTINCT sku, brand FROM pairs) LEFT JOIN checked USING (sku) LEFT JOIN errors USING (sku)
"""
