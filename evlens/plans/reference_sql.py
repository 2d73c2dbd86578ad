"""Reference SQL (DuckDB dialect) stating what each job returns.

The statements run over the raw tables registered as views under their own
names (``dim_month``, ``unit_prices``, ``maker_sales``, ``state_sales``,
``state_upload``). They are written independently of the Spark code, from
the definitions of the measures, and the test suite compares every job with
its statement. Rounded rates use integer arithmetic on HUGEINT so that
halves round away from zero exactly.
"""

from __future__ import annotations


def _pct(a: str, b: str, places: int = 2, factor: int = 100) -> str:
    """Exact ``factor * a / b`` rounded half away from zero, as DOUBLE."""
    scale = factor * 10 ** places
    ha, hb = f"CAST(({a}) AS HUGEINT)", f"CAST(({b}) AS HUGEINT)"
    return (f"(CASE WHEN ({b}) = 0 THEN NULL ELSE CAST(sign({ha}) * sign({hb}) * "
            f"(({scale} * abs({ha}) * 2 + abs({hb})) // (2 * abs({hb}))) AS DOUBLE) "
            f"/ {10 ** places} END)")


def _growth(s: str, e: str, years: str) -> str:
    """CAGR as a double, defined when the start is positive and the end not negative."""
    return (f"(CASE WHEN ({s}) > 0 AND ({e}) >= 0 THEN "
            f"pow(CAST({e} AS DOUBLE) / CAST({s} AS DOUBLE), 1.0 / ({years})) - 1 END)")


def _whole(g: str) -> str:
    """A growth fraction as a whole percent, half away from zero."""
    return f"CAST(sign({g} * 100) * floor(abs({g} * 100) + 0.5) AS BIGINT)"


def _compound(e: str, g: str, years: int) -> str:
    value = f"({e} * pow(1 + {g}, {years}))"
    rounded = f"(sign({value}) * floor(abs({value}) + 0.5))"
    return (f"(CASE WHEN {g} IS NOT NULL AND abs({rounded}) < 9.223372036854775807e18 "
            f"THEN CAST({rounded} AS BIGINT) END)")


def _key(c: str) -> str:
    return f"upper(trim(regexp_replace({c}, '\\s+', ' ', 'g')))"


CLEAN_FACTS = f"""
WITH maker_reports AS (SELECT DISTINCT * FROM maker_sales),
state_reports AS (SELECT DISTINCT * FROM state_sales),
valid_maker AS (
  SELECT * FROM maker_reports
  WHERE date IN (SELECT date FROM dim_month) AND vehicle_category IS NOT NULL
    AND electric_vehicles_sold >= 0),
valid_state AS (
  SELECT * FROM state_reports
  WHERE date IN (SELECT date FROM dim_month) AND electric_vehicles_sold >= 0
    AND total_vehicles_sold >= 0 AND electric_vehicles_sold <= total_vehicles_sold),
clean_maker AS (
  SELECT date, vehicle_category, {_key('maker')} AS maker,
         CAST(sum(electric_vehicles_sold) AS BIGINT) AS electric_vehicles_sold,
         CAST(count(*) AS BIGINT) AS reports, max(reported_at) AS last_reported_at
  FROM valid_maker GROUP BY 1, 2, 3),
clean_state AS (
  SELECT date, vehicle_category, {_key('state')} AS state,
         CAST(sum(electric_vehicles_sold) AS BIGINT) AS electric_vehicles_sold,
         CAST(sum(total_vehicles_sold) AS BIGINT) AS total_vehicles_sold,
         CAST(count(*) AS BIGINT) AS reports, max(reported_at) AS last_reported_at
  FROM valid_state GROUP BY 1, 2, 3),
maker_cal AS (SELECT c.*, d.fiscal_year, d.quarter FROM clean_maker c JOIN dim_month d USING (date)),
state_cal AS (SELECT c.*, d.fiscal_year, d.quarter FROM clean_state c JOIN dim_month d USING (date)),
month_no AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM dim_month),
upload_lines AS (SELECT DISTINCT * FROM state_upload),
upload_typed AS (
  SELECT u.*,
    CASE WHEN regexp_full_match(u.date, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{2}}')
          AND substr(u.date, 1, 2) = '01'
          AND lower(substr(u.date, 4, 3)) IN ('jan','feb','mar','apr','may','jun','jul','aug',
                                             'sep','oct','nov','dec')
         THEN make_date(2000 + CAST(substr(u.date, 8, 2) AS INTEGER),
                        (list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep',
                                        'oct','nov','dec'], lower(substr(u.date, 4, 3)))),
                        1) END AS p_date,
    p.vehicle_category AS p_category,
    {_key('u.state')} AS p_state,
    CASE WHEN regexp_full_match(trim(u.electric_vehicles_sold, ' \t\n\r'), '[0-9]+')
         THEN TRY_CAST(trim(u.electric_vehicles_sold, ' \t\n\r') AS BIGINT) END AS p_ev,
    CASE WHEN regexp_full_match(trim(u.total_vehicles_sold, ' \t\n\r'), '[0-9]+')
         THEN TRY_CAST(trim(u.total_vehicles_sold, ' \t\n\r') AS BIGINT) END AS p_total
  FROM upload_lines u
  LEFT JOIN unit_prices p
    ON lower(trim(u.vehicle_category, ' \t\n\r')) = lower(p.vehicle_category)),
upload_flagged AS (
  SELECT *,
    CASE WHEN p_date IS NULL OR p_date NOT IN (SELECT date FROM dim_month) THEN 'date'
         WHEN p_category IS NULL THEN 'category'
         WHEN p_state IS NULL OR p_state = '' THEN 'state_or_maker'
         WHEN p_ev IS NULL OR p_total IS NULL THEN 'count'
         WHEN p_ev > p_total THEN 'ev_above_total' END AS reason
  FROM upload_typed),
parsed AS (
  SELECT upload_id, file_name, line_no, p_date AS date, p_state AS state,
         p_category AS vehicle_category, p_ev AS electric_vehicles_sold,
         p_total AS total_vehicles_sold, uploaded_at
  FROM upload_flagged WHERE reason IS NULL),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, vehicle_category, state
                                 ORDER BY uploaded_at DESC, file_name DESC, line_no DESC) AS rn
    FROM parsed) WHERE rn = 1)
"""

TOP_MAKERS_BY_SALES = CLEAN_FACTS + """
, t AS (SELECT min(vehicle_category) AS vehicle_category, maker,
               sum(electric_vehicles_sold) AS s
        FROM maker_cal WHERE lower(vehicle_category) = '2-wheelers'
          AND fiscal_year IN (2023, 2024) GROUP BY maker)
SELECT vehicle_category, maker, CAST(s AS BIGINT) AS electric_vehicles_sold,
       CAST(row_number() OVER (ORDER BY s DESC, maker) AS INTEGER) AS rank
FROM t ORDER BY s DESC, maker LIMIT 3
"""

BOTTOM_MAKERS_BY_SALES = CLEAN_FACTS + """
, t AS (SELECT min(vehicle_category) AS vehicle_category, maker,
               sum(electric_vehicles_sold) AS s
        FROM maker_cal WHERE lower(vehicle_category) = '2-wheelers'
          AND fiscal_year IN (2023, 2024) GROUP BY maker),
b AS (SELECT * FROM t ORDER BY s, maker LIMIT 3)
SELECT vehicle_category, maker, CAST(s AS BIGINT) AS electric_vehicles_sold,
       CAST(row_number() OVER (ORDER BY s DESC, maker) AS INTEGER) AS rank FROM b
"""

MAKER_LIFETIME_TOTAL = CLEAN_FACTS + """
SELECT 'OTHERS' AS maker,
       CAST((SELECT sum(electric_vehicles_sold) FROM clean_maker WHERE maker = 'OTHERS')
            AS BIGINT) AS electric_vehicles_sold
"""

CATEGORY_TOP_MAKERS = CLEAN_FACTS + """
, t AS (SELECT vehicle_category, maker, sum(electric_vehicles_sold) AS s FROM maker_cal
        WHERE vehicle_category IN ('4-Wheelers', '2-Wheelers') GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY vehicle_category ORDER BY s DESC, maker) AS rk
      FROM t)
SELECT vehicle_category, maker, CAST(s AS BIGINT) AS electric_vehicles_sold,
       CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 5
"""

CATEGORY_TOP_MAKERS_CROSS_JOIN = CLEAN_FACTS + """
, t AS (SELECT vehicle_category, maker, sum(electric_vehicles_sold)
               * (SELECT count(*) FROM dim_month WHERE fiscal_year <> 0) AS s
        FROM clean_maker WHERE vehicle_category IN ('4-Wheelers', '2-Wheelers') GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY vehicle_category ORDER BY s DESC, maker) AS rk
      FROM t)
SELECT vehicle_category, maker, CAST(s AS BIGINT) AS electric_vehicles_sold,
       CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 5
"""

QUARTERLY_TOP_MAKERS = CLEAN_FACTS + """
, q AS (SELECT fiscal_year, quarter, maker, sum(electric_vehicles_sold) AS s FROM maker_cal
        WHERE lower(vehicle_category) = '4-wheelers' AND fiscal_year IN (2022, 2023, 2024)
        GROUP BY 1, 2, 3),
r AS (SELECT *, dense_rank() OVER (PARTITION BY fiscal_year, quarter ORDER BY s DESC) AS rk
      FROM q)
SELECT quarter, maker, CAST(sum(s) AS BIGINT) AS electric_vehicles_sold,
       CAST(min(rk) AS INTEGER) AS best_rank, CAST(count(*) AS INTEGER) AS years
FROM r WHERE rk <= 5 GROUP BY 1, 2
"""

SEASONAL_PEAKS_LOWS = CLEAN_FACTS + """
, m AS (SELECT strftime(date, '%B') AS month, sum(electric_vehicles_sold) AS s FROM maker_cal
        WHERE fiscal_year IN (2022, 2023, 2024) GROUP BY 1),
p AS (SELECT 'peak' AS season, month, s, row_number() OVER (ORDER BY s DESC, month) AS rk FROM m),
l AS (SELECT 'low' AS season, month, s, row_number() OVER (ORDER BY s, month) AS rk FROM m)
SELECT season, month, CAST(s AS BIGINT) AS electric_vehicles_sold, CAST(rk AS INTEGER) AS rank
FROM p WHERE rk <= 3
UNION ALL
SELECT season, month, CAST(s AS BIGINT), CAST(rk AS INTEGER) FROM l WHERE rk <= 3
"""

MAKER_YEARLY_RANK = CLEAN_FACTS + """
, y AS (SELECT fiscal_year, vehicle_category, maker, sum(electric_vehicles_sold) AS s
        FROM maker_cal GROUP BY 1, 2, 3),
r AS (SELECT *, dense_rank() OVER (PARTITION BY fiscal_year, vehicle_category ORDER BY s DESC)
              AS rk FROM y)
SELECT a.fiscal_year, a.vehicle_category, a.maker, CAST(a.s AS BIGINT) AS electric_vehicles_sold,
       CAST(a.rk AS INTEGER) AS rank, CAST(b.rk AS INTEGER) AS previous_rank
FROM r a LEFT JOIN r b ON b.vehicle_category = a.vehicle_category AND b.maker = a.maker
                      AND b.fiscal_year = a.fiscal_year - 1
"""

MAKER_MARKET_SHARE = CLEAN_FACTS + f"""
, y AS (SELECT fiscal_year, vehicle_category, maker, sum(electric_vehicles_sold) AS s
        FROM maker_cal GROUP BY 1, 2, 3),
t AS (SELECT *, sum(s) OVER (PARTITION BY fiscal_year, vehicle_category) AS tot FROM y)
SELECT fiscal_year, vehicle_category, maker, CAST(s AS BIGINT) AS electric_vehicles_sold,
       CAST(tot AS BIGINT) AS category_total, {_pct('s', 'tot')} AS share_percent FROM t
"""

MAKER_SHARE_CHANGE = CLEAN_FACTS + f"""
, y AS (SELECT fiscal_year, vehicle_category, maker, sum(electric_vehicles_sold) AS s
        FROM maker_cal GROUP BY 1, 2, 3),
t AS (SELECT *, sum(s) OVER (PARTITION BY fiscal_year, vehicle_category) AS tot FROM y),
u AS (SELECT *, {_pct('s', 'tot')} AS share FROM t)
SELECT a.fiscal_year, a.vehicle_category, a.maker, CAST(a.s AS BIGINT) AS electric_vehicles_sold,
       a.share AS share_percent, b.share AS prev_share_percent,
       CAST(round(a.share * 100) - round(b.share * 100) AS DOUBLE) / 100 AS share_change_points
FROM u a LEFT JOIN u b ON b.vehicle_category = a.vehicle_category AND b.maker = a.maker
                      AND b.fiscal_year = a.fiscal_year - 1
"""

CATCH_ALL_SHARE = CLEAN_FACTS + f"""
, g AS (SELECT fiscal_year, vehicle_category,
               coalesce(sum(CASE WHEN maker = 'OTHERS' THEN electric_vehicles_sold END), 0) AS o,
               sum(electric_vehicles_sold) AS a,
               coalesce(sum(CASE WHEN maker = 'OTHERS' THEN reports END), 0) AS r
        FROM maker_cal GROUP BY 1, 2)
SELECT fiscal_year, vehicle_category, CAST(o AS BIGINT) AS others_sales,
       CAST(a AS BIGINT) AS all_sales, CAST(r AS BIGINT) AS others_reports,
       {_pct('o', 'a')} AS others_share FROM g
"""

CATEGORY_QUARTERLY_TREND = CLEAN_FACTS + """
SELECT fiscal_year, quarter, vehicle_category,
       CAST(sum(electric_vehicles_sold) AS BIGINT) AS electric_vehicles_sold,
       CAST(count(DISTINCT maker) AS BIGINT) AS makers,
       CAST(count(DISTINCT date) AS INTEGER) AS months
FROM maker_cal GROUP BY 1, 2, 3
"""

MAKER_QUARTERLY_GROWTH = CLEAN_FACTS + f"""
, q AS (SELECT fiscal_year, quarter, vehicle_category, maker,
               sum(electric_vehicles_sold) AS sales,
               fiscal_year * 4 + CAST(substr(quarter, 2, 1) AS INTEGER) - 1 AS qn
        FROM maker_cal GROUP BY 1, 2, 3, 4),
j AS (SELECT a.*, p.sales AS prev, y.sales AS ly FROM q a
      LEFT JOIN q p ON p.vehicle_category = a.vehicle_category AND p.maker = a.maker
                   AND p.qn = a.qn - 1
      LEFT JOIN q y ON y.vehicle_category = a.vehicle_category AND y.maker = a.maker
                   AND y.qn = a.qn - 4)
SELECT fiscal_year, quarter, vehicle_category, maker, CAST(sales AS BIGINT) AS sales,
       CAST(prev AS BIGINT) AS previous_quarter_sales,
       CAST(ly AS BIGINT) AS same_quarter_last_year_sales,
       {_pct('sales - prev', 'prev')} AS qoq_percent,
       {_pct('sales - ly', 'ly')} AS yoy_percent
FROM j
"""

MAKER_ACTIVITY_SPAN = CLEAN_FACTS + """
, s AS (SELECT vehicle_category, maker, min(date) AS first_month, max(date) AS last_month,
               count(DISTINCT date) AS months,
               count(DISTINCT CASE WHEN electric_vehicles_sold = 0 THEN date END) AS zero_months
        FROM clean_maker GROUP BY 1, 2)
SELECT vehicle_category, maker, first_month, last_month, CAST(months AS INTEGER) AS months,
       CAST(zero_months AS INTEGER) AS zero_months,
       CAST((SELECT count(*) FROM dim_month d WHERE d.date BETWEEN s.first_month AND s.last_month)
            - months AS INTEGER) AS gap_months
FROM s
"""

_MAKER_ENDPOINTS = """
, e AS (SELECT vehicle_category, maker,
               sum(CASE WHEN fiscal_year = 2022 THEN electric_vehicles_sold END) AS s,
               sum(CASE WHEN fiscal_year = 2024 THEN electric_vehicles_sold END) AS e
        FROM maker_cal WHERE fiscal_year IN (2022, 2024) GROUP BY 1, 2)
"""

MAKER_CAGR = CLEAN_FACTS + f"""
, e AS (SELECT maker,
               sum(CASE WHEN fiscal_year = 2022 THEN electric_vehicles_sold END) AS s,
               sum(CASE WHEN fiscal_year = 2024 THEN electric_vehicles_sold END) AS e
        FROM maker_cal WHERE fiscal_year IN (2022, 2024)
          AND lower(vehicle_category) = '4-wheelers' GROUP BY 1),
c AS (SELECT maker, s, e, {_whole(_growth('s', 'e', '2'))} AS pct FROM e)
SELECT maker, CAST(s AS BIGINT) AS start_sales, CAST(e AS BIGINT) AS end_sales,
       pct AS cagr_percent
FROM c ORDER BY pct DESC NULLS LAST, maker LIMIT 5
"""

STATE_CAGR_FRACTION = CLEAN_FACTS + f"""
, e AS (SELECT state,
               sum(CASE WHEN fiscal_year = 2022 THEN electric_vehicles_sold END) AS s,
               sum(CASE WHEN fiscal_year = 2024 THEN electric_vehicles_sold END) AS e
        FROM state_cal WHERE fiscal_year IN (2022, 2024) GROUP BY 1),
c AS (SELECT state, s, e, CAST({_whole(_growth('s', 'e', '2'))} AS DOUBLE) / 100 AS f FROM e)
SELECT state, CAST(s AS BIGINT) AS start_sales, CAST(e AS BIGINT) AS end_sales,
       f AS cagr_fraction
FROM c ORDER BY f DESC NULLS LAST, state LIMIT 5
"""

STATE_MARKET_CAGR = CLEAN_FACTS + f"""
, e AS (SELECT state,
               sum(CASE WHEN fiscal_year = 2022 THEN total_vehicles_sold END) AS s,
               sum(CASE WHEN fiscal_year = 2024 THEN total_vehicles_sold END) AS e
        FROM state_cal WHERE fiscal_year IN (2022, 2024) GROUP BY 1)
SELECT state, CAST(s AS BIGINT) AS start_total, CAST(e AS BIGINT) AS end_total,
       {_whole(_growth('s', 'e', '2'))} AS cagr_percent FROM e
"""

MAKER_PROJECTION = CLEAN_FACTS + _MAKER_ENDPOINTS + f"""
, g AS (SELECT *, {_growth('s', 'e', '2')} AS g FROM e)
SELECT vehicle_category, maker, CAST(s AS BIGINT) AS start_sales, CAST(e AS BIGINT) AS end_sales,
       {_whole('g')} AS cagr_percent, {_compound('e', 'g', 6)} AS projected_sales FROM g
"""

STATE_PROJECTION_BY_CATEGORY = CLEAN_FACTS + f"""
, e AS (SELECT vehicle_category, state,
               sum(CASE WHEN fiscal_year = 2022 THEN electric_vehicles_sold END) AS s,
               sum(CASE WHEN fiscal_year = 2024 THEN electric_vehicles_sold END) AS e
        FROM state_cal WHERE fiscal_year IN (2022, 2024) GROUP BY 1, 2),
g AS (SELECT *, {_growth('s', 'e', '2')} AS g FROM e)
SELECT vehicle_category, state, CAST(s AS BIGINT) AS start_sales, CAST(e AS BIGINT) AS end_sales,
       {_whole('g')} AS cagr_percent, {_compound('e', 'g', 6)} AS projected_sales FROM g
"""

_STATE_PROJECTION = f"""
, p AS (SELECT state, sum(electric_vehicles_sold) AS ev, sum(total_vehicles_sold) AS tot,
               sum(CASE WHEN fiscal_year = 2022 THEN electric_vehicles_sold END) AS s,
               sum(CASE WHEN fiscal_year = 2024 THEN electric_vehicles_sold END) AS e
        FROM state_cal WHERE fiscal_year BETWEEN 2022 AND 2024 GROUP BY 1),
k AS (SELECT *, CASE WHEN tot <> 0 THEN CAST(ev AS HUGEINT) * 1000000000000000000000
                     // CAST(tot AS HUGEINT) END AS key,
             {_growth('s', 'e', '2')} AS g FROM p),
top AS (SELECT * FROM k ORDER BY key DESC NULLS LAST, state LIMIT 10),
proj AS (SELECT state, {_pct('ev', 'tot')} AS penetration_rate, {_whole('g')} AS cagr_percent,
                CAST(e AS BIGINT) AS current_sales, {_compound('e', 'g', 6)} AS projected_sales
         FROM top)
"""

STATE_SALES_PROJECTION = CLEAN_FACTS + _STATE_PROJECTION + "SELECT * FROM proj"

SAVE_AND_RELOAD_PROJECTION = STATE_SALES_PROJECTION


def _label(c: str, divisor: int, suffix: str) -> str:
    """``c / divisor`` half away from zero to one place, as plain text plus a unit."""
    tenths = (f"sign({c}) * ((abs(CAST({c} AS HUGEINT)) * 20 + {divisor}) "
              f"// (2 * {divisor}))")
    return (f"CAST(CAST(CAST({tenths} AS DECIMAL(38, 0)) / 10 AS DECIMAL(38, 1)) AS VARCHAR)"
            f" || '{suffix}'")


PROJECTION_REPORT = CLEAN_FACTS + _STATE_PROJECTION + f"""
SELECT state, penetration_rate, cagr_percent,
       {_label('current_sales', 1000, ' K')} AS current_sales_k,
       {_label('projected_sales', 1000000, ' M')} AS projected_sales_m
FROM proj
"""

STATE_PROJECTION_REPORT_BY_CATEGORY = f"""
SELECT vehicle_category, state, cagr_percent,
       {_label('end_sales', 1000, ' K')} AS end_sales_k,
       {_label('projected_sales', 1000000, ' M')} AS projected_sales_m
FROM ({STATE_PROJECTION_BY_CATEGORY}) q
"""

YEARS_TO_TARGET_PENETRATION = CLEAN_FACTS + f"""
, p AS (SELECT state,
               sum(CASE WHEN fiscal_year = 2022 THEN electric_vehicles_sold END) AS es,
               sum(CASE WHEN fiscal_year = 2022 THEN total_vehicles_sold END) AS ts,
               sum(CASE WHEN fiscal_year = 2024 THEN electric_vehicles_sold END) AS e0,
               sum(CASE WHEN fiscal_year = 2024 THEN total_vehicles_sold END) AS t0
        FROM state_cal GROUP BY 1),
g AS (SELECT *, {_growth('es', 'e0', '2')} AS ge, {_growth('ts', 't0', '2')} AS gt FROM p),
y AS (SELECT g.state, min(yr) AS reach FROM g, range(2025, 2051) r(yr)
      WHERE ge IS NOT NULL AND gt IS NOT NULL AND t0 <> 0
        AND t0 * pow(1 + gt, yr - 2024) > 0
        AND 100.0 * least(e0 * pow(1 + ge, yr - 2024), t0 * pow(1 + gt, yr - 2024))
            / (t0 * pow(1 + gt, yr - 2024)) >= 30.0
      GROUP BY 1)
SELECT g.state, {_pct('e0', 't0')} AS current_rate, CAST(y.reach AS INTEGER) AS reach_year
FROM g LEFT JOIN y USING (state)
"""

_STATE_RATES = f"""
, rates AS (SELECT fiscal_year, vehicle_category, state, sum(electric_vehicles_sold) AS ev,
                   sum(total_vehicles_sold) AS tot,
                   {_pct('sum(electric_vehicles_sold)', 'sum(total_vehicles_sold)')} AS rate
            FROM state_cal GROUP BY 1, 2, 3)
"""

TOP_STATES_BY_PENETRATION = CLEAN_FACTS + _STATE_RATES + """
, c AS (SELECT vehicle_category, state, rate FROM (
          SELECT vehicle_category, state,
                 {pct} AS rate
          FROM state_cal WHERE fiscal_year = 2024
            AND lower(vehicle_category) IN ('2-wheelers', '4-wheelers') GROUP BY 1, 2)),
r AS (SELECT *, row_number() OVER (PARTITION BY vehicle_category
                                   ORDER BY rate DESC NULLS LAST, state) AS rk FROM c)
SELECT vehicle_category, state, rate AS penetration_rate, CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 5
""".replace("{pct}", _pct('sum(electric_vehicles_sold)', 'sum(total_vehicles_sold)'))

PENETRATION_LEADERS_BY_YEAR = CLEAN_FACTS + _STATE_RATES + """
, r AS (SELECT *, row_number() OVER (PARTITION BY fiscal_year, vehicle_category
                                   ORDER BY rate DESC NULLS LAST, state) AS rk FROM rates)
SELECT fiscal_year, vehicle_category, state, rate AS penetration_rate, CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 5
"""

PENETRATION_DECLINE = CLEAN_FACTS + f"""
, y AS (SELECT state,
          {_pct('sum(CASE WHEN fiscal_year = 2022 THEN electric_vehicles_sold END)',
                'sum(CASE WHEN fiscal_year = 2022 THEN total_vehicles_sold END)')} AS s,
          {_pct('sum(CASE WHEN fiscal_year = 2024 THEN electric_vehicles_sold END)',
                'sum(CASE WHEN fiscal_year = 2024 THEN total_vehicles_sold END)')} AS e
        FROM state_cal WHERE lower(vehicle_category) = '4-wheelers'
          AND fiscal_year IN (2022, 2024) GROUP BY 1)
SELECT state, s AS start_rate, e AS end_rate,
       CAST(round(e * 100) - round(s * 100) AS DOUBLE) / 100 AS decline
FROM y WHERE e - s < 0
"""

_LEADING_TWO = """
, lead2 AS (SELECT state FROM state_cal WHERE fiscal_year = 2024 GROUP BY state
            ORDER BY sum(electric_vehicles_sold) DESC, state LIMIT 2)
"""

COMPARE_STATE_SALES = CLEAN_FACTS + _LEADING_TWO + """
SELECT state, CAST(sum(electric_vehicles_sold) AS BIGINT) AS electric_vehicles_sold
FROM state_cal WHERE fiscal_year = 2024 AND state IN (SELECT state FROM lead2) GROUP BY 1
"""

COMPARE_STATE_PENETRATION = CLEAN_FACTS + _LEADING_TWO + f"""
SELECT state, {_pct('sum(electric_vehicles_sold)', 'sum(total_vehicles_sold)', 4)}
         AS penetration_rate
FROM state_cal WHERE fiscal_year = 2024 AND state IN (SELECT state FROM lead2) GROUP BY 1
"""

STATE_PENETRATION_BY_YEAR = CLEAN_FACTS + _STATE_RATES + """
SELECT a.fiscal_year, a.vehicle_category, a.state, CAST(a.ev AS BIGINT) AS ev_sales,
       CAST(a.tot AS BIGINT) AS total_sales, a.rate AS penetration_rate,
       CAST(round(a.rate * 100) - round(b.rate * 100) AS DOUBLE) / 100 AS change_points
FROM rates a LEFT JOIN rates b ON b.vehicle_category = a.vehicle_category
                              AND b.state = a.state AND b.fiscal_year = a.fiscal_year - 1
"""

PENETRATION_TREND_FIT = CLEAN_FACTS + """
, y AS (SELECT vehicle_category, state, CAST(fiscal_year AS DOUBLE) AS x,
               100.0 * sum(electric_vehicles_sold) / sum(total_vehicles_sold) AS y
        FROM state_cal GROUP BY vehicle_category, state, fiscal_year
        HAVING sum(total_vehicles_sold) <> 0)
SELECT vehicle_category, state, CAST(count(*) AS INTEGER) AS years,
       regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN max(y) <> min(y) THEN regr_r2(y, x) END AS r2
FROM y GROUP BY 1, 2 HAVING count(*) >= 3
"""

STATE_CATEGORY_LEADERS = CLEAN_FACTS + f"""
, y AS (SELECT fiscal_year, vehicle_category, state, sum(electric_vehicles_sold) AS s
        FROM state_cal GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY fiscal_year, vehicle_category
                                   ORDER BY s DESC, state) AS rk,
             sum(s) OVER (PARTITION BY fiscal_year, vehicle_category) AS tot FROM y)
SELECT fiscal_year, vehicle_category, state, CAST(s AS BIGINT) AS electric_vehicles_sold,
       CAST(rk AS INTEGER) AS rank, {_pct('s', 'tot')} AS share_percent
FROM r WHERE rk <= 5
"""

EV_VS_TRADITIONAL = CLEAN_FACTS + """
, y AS (SELECT fiscal_year, state, sum(electric_vehicles_sold) AS ev,
               sum(total_vehicles_sold) - sum(electric_vehicles_sold) AS non_ev
        FROM state_cal GROUP BY 1, 2)
SELECT fiscal_year, state, CAST(ev AS BIGINT) AS ev_sales, CAST(non_ev AS BIGINT) AS non_ev_sales,
       CAST(dense_rank() OVER (PARTITION BY fiscal_year ORDER BY ev DESC) AS INTEGER) AS ev_rank,
       CAST(dense_rank() OVER (PARTITION BY fiscal_year ORDER BY non_ev DESC) AS INTEGER)
         AS non_ev_rank
FROM y
"""

CATEGORY_MONTHLY_TREND = CLEAN_FACTS + f"""
, m AS (SELECT date, fiscal_year, vehicle_category, sum(electric_vehicles_sold) AS ev,
               sum(total_vehicles_sold) AS tot FROM state_cal GROUP BY 1, 2, 3)
SELECT date, fiscal_year, vehicle_category, CAST(ev AS BIGINT) AS electric_vehicles_sold,
       CAST(tot AS BIGINT) AS total_vehicles_sold, {_pct('ev', 'tot')} AS penetration_rate,
       CAST(sum(ev) OVER (PARTITION BY fiscal_year, vehicle_category ORDER BY date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS ytd_sales
FROM m
"""

STATE_CATEGORY_MIX = CLEAN_FACTS + f"""
, w AS (SELECT state,
               sum(CASE WHEN vehicle_category = '2-Wheelers' THEN electric_vehicles_sold END) AS a,
               sum(CASE WHEN vehicle_category = '3-Wheelers' THEN electric_vehicles_sold END) AS b,
               sum(CASE WHEN vehicle_category = '4-Wheelers' THEN electric_vehicles_sold END) AS c
        FROM state_cal GROUP BY 1)
SELECT state, CAST(a AS BIGINT) AS two_wheelers, CAST(b AS BIGINT) AS three_wheelers,
       CAST(c AS BIGINT) AS four_wheelers,
       {_pct('coalesce(a, 0)', 'coalesce(a, 0) + coalesce(b, 0) + coalesce(c, 0)')}
         AS two_wheeler_share
FROM w
"""

STATE_SCORECARD = CLEAN_FACTS + f"""
, s AS (SELECT state, sum(electric_vehicles_sold) AS ev, sum(total_vehicles_sold) AS tot,
               sum(electric_vehicles_sold * p.unit_price) AS rev,
               sum(CASE WHEN fiscal_year = 2022 THEN electric_vehicles_sold END) AS s0,
               sum(CASE WHEN fiscal_year = 2024 THEN electric_vehicles_sold END) AS e0
        FROM state_cal LEFT JOIN unit_prices p USING (vehicle_category)
        WHERE fiscal_year BETWEEN 2022 AND 2024 GROUP BY 1)
SELECT state, CAST(ev AS BIGINT) AS ev_sales, CAST(tot - ev AS BIGINT) AS non_ev_sales,
       CAST(rev AS BIGINT) AS revenue, {_pct('ev', 'tot')} AS penetration_rate,
       {_whole(_growth('s0', 'e0', '2'))} AS cagr_percent
FROM s
"""

FISCAL_YEAR_SUMMARY = CLEAN_FACTS + f"""
, y AS (SELECT fiscal_year, sum(electric_vehicles_sold) AS ev, sum(total_vehicles_sold) AS tot,
               sum(electric_vehicles_sold * p.unit_price) AS rev
        FROM state_cal LEFT JOIN unit_prices p USING (vehicle_category) GROUP BY 1)
SELECT a.fiscal_year, CAST(a.ev AS BIGINT) AS ev_sales, CAST(a.tot AS BIGINT) AS total_sales,
       {_pct('a.ev', 'a.tot')} AS penetration_rate, CAST(a.rev AS BIGINT) AS revenue,
       {_pct('a.ev - b.ev', 'b.ev')} AS ev_growth_percent
FROM y a LEFT JOIN y b ON b.fiscal_year = a.fiscal_year - 1
"""

MAKER_STATE_RECONCILIATION = CLEAN_FACTS + f"""
, m AS (SELECT date, vehicle_category, sum(electric_vehicles_sold) AS ms FROM clean_maker
        GROUP BY 1, 2),
s AS (SELECT date, vehicle_category, sum(electric_vehicles_sold) AS ss FROM clean_state
      GROUP BY 1, 2)
SELECT coalesce(m.date, s.date) AS date,
       coalesce(m.vehicle_category, s.vehicle_category) AS vehicle_category,
       CAST(ms AS BIGINT) AS maker_sales, CAST(ss AS BIGINT) AS state_sales,
       CAST(ss - ms AS BIGINT) AS difference, {_pct('ss', 'ms', 4, 1)} AS ratio
FROM m FULL JOIN s ON m.date = s.date AND m.vehicle_category = s.vehicle_category
"""

STATE_DATA_QUALITY_FLAGS = CLEAN_FACTS + """
, r AS (SELECT c.*, n.n FROM clean_state c JOIN month_no n USING (date)),
j AS (SELECT a.*, b.total_vehicles_sold AS prev_total FROM r a
      LEFT JOIN r b ON b.state = a.state AND b.vehicle_category = a.vehicle_category
                   AND b.n = a.n - 1),
f AS (SELECT date, vehicle_category, state,
             list_filter([CASE WHEN total_vehicles_sold = 0 THEN 'zero_total' END,
                          CASE WHEN electric_vehicles_sold = total_vehicles_sold
                                AND total_vehicles_sold > 0 THEN 'all_electric' END,
                          CASE WHEN prev_total > 0 AND (total_vehicles_sold > 10 * prev_total
                                OR total_vehicles_sold * 10 < prev_total) THEN 'jump' END],
                         lambda x: x IS NOT NULL) AS flags
      FROM j)
SELECT * FROM f WHERE len(flags) > 0
"""

CATEGORY_REVENUE = CLEAN_FACTS + """
, c AS (SELECT fiscal_year, vehicle_category, sum(electric_vehicles_sold) AS s FROM state_cal
        WHERE fiscal_year BETWEEN 2022 AND 2024 GROUP BY 1, 2)
SELECT fiscal_year, vehicle_category, CAST(s AS BIGINT) AS total_sales, p.unit_price,
       CAST(s * p.unit_price AS BIGINT) AS revenue
FROM c LEFT JOIN unit_prices p USING (vehicle_category)
"""

REVENUE_GROWTH = CLEAN_FACTS + f"""
, c AS (SELECT fiscal_year, vehicle_category, CAST(sum(electric_vehicles_sold) * p.unit_price
                                                   AS BIGINT) AS revenue
        FROM state_cal LEFT JOIN unit_prices p USING (vehicle_category)
        WHERE fiscal_year BETWEEN 2022 AND 2024 GROUP BY 1, 2, p.unit_price)
SELECT b.vehicle_category, CAST(b.fiscal_year AS INTEGER) AS base_year, 2024 AS target_year,
       b.revenue AS base_revenue, t.revenue AS target_revenue,
       {_pct('t.revenue - b.revenue', 'b.revenue')} AS growth_percent
FROM c b JOIN c t ON t.vehicle_category = b.vehicle_category AND t.fiscal_year = 2024
WHERE b.fiscal_year IN (2022, 2023)
"""

REVENUE_YOY = CLEAN_FACTS + f"""
, c AS (SELECT fiscal_year, vehicle_category, CAST(sum(electric_vehicles_sold) * p.unit_price
                                                   AS BIGINT) AS revenue
        FROM state_cal LEFT JOIN unit_prices p USING (vehicle_category)
        GROUP BY 1, 2, p.unit_price)
SELECT a.vehicle_category, a.fiscal_year, b.revenue AS previous_revenue, a.revenue,
       {_pct('a.revenue - b.revenue', 'b.revenue')} AS growth_percent
FROM c a JOIN c b ON b.vehicle_category = a.vehicle_category AND b.fiscal_year = a.fiscal_year - 1
"""

MAKER_REVENUE = CLEAN_FACTS + """
SELECT fiscal_year, maker, CAST(sum(electric_vehicles_sold) AS BIGINT) AS electric_vehicles_sold,
       CAST(sum(electric_vehicles_sold * p.unit_price) AS BIGINT) AS revenue
FROM maker_cal LEFT JOIN unit_prices p USING (vehicle_category) GROUP BY 1, 2
"""

STATE_REVENUE = CLEAN_FACTS + """
SELECT fiscal_year, state, CAST(sum(electric_vehicles_sold) AS BIGINT) AS electric_vehicles_sold,
       CAST(sum(electric_vehicles_sold * p.unit_price) AS BIGINT) AS revenue
FROM state_cal LEFT JOIN unit_prices p USING (vehicle_category) GROUP BY 1, 2
"""

LOAD_MAKER_REPORTS = CLEAN_FACTS + "SELECT * FROM clean_maker"

INCREMENTAL_MAKER_LOAD = LOAD_MAKER_REPORTS

CSV_ROUND_TRIP = CLEAN_FACTS + """
SELECT date, vehicle_category, maker, electric_vehicles_sold FROM clean_maker
"""

LOAD_STATE_REPORTS = CLEAN_FACTS + "SELECT * FROM clean_state"

STREAM_MONTHLY_CATEGORY_TOTALS = CLEAN_FACTS + """
SELECT date, vehicle_category, CAST(sum(electric_vehicles_sold) AS BIGINT) AS electric_vehicles_sold,
       CAST(sum(reports) AS BIGINT) AS reports, CAST(count(DISTINCT maker) AS BIGINT) AS makers
FROM clean_maker GROUP BY 1, 2
"""

STREAM_WATERMARKED_TOTALS = CLEAN_FACTS + """
, w AS (SELECT *, max(date) OVER (ORDER BY reported_at RANGE BETWEEN UNBOUNDED PRECEDING
                                  AND INTERVAL 1 MICROSECOND PRECEDING) AS wm
        FROM valid_maker),
l AS (SELECT *, wm IS NOT NULL AND date < wm - INTERVAL 3 MONTH AS late FROM w)
SELECT date, vehicle_category,
       CAST(sum(CASE WHEN NOT late THEN electric_vehicles_sold ELSE 0 END) AS BIGINT)
         AS on_time_sales,
       CAST(sum(CASE WHEN NOT late THEN 1 ELSE 0 END) AS BIGINT) AS on_time_reports,
       CAST(sum(CASE WHEN late THEN electric_vehicles_sold ELSE 0 END) AS BIGINT) AS late_sales,
       CAST(sum(CASE WHEN late THEN 1 ELSE 0 END) AS BIGINT) AS late_reports
FROM l GROUP BY 1, 2
"""

PARSE_STATE_UPLOADS = CLEAN_FACTS + "SELECT * FROM parsed"

UPSERT_STATE_UPLOADS = CLEAN_FACTS + """
SELECT coalesce(w.date, c.date) AS date,
       coalesce(w.vehicle_category, c.vehicle_category) AS vehicle_category,
       coalesce(w.state, c.state) AS state,
       CASE WHEN w.upload_id IS NOT NULL THEN w.electric_vehicles_sold
            ELSE c.electric_vehicles_sold END AS electric_vehicles_sold,
       CASE WHEN w.upload_id IS NOT NULL THEN w.total_vehicles_sold
            ELSE c.total_vehicles_sold END AS total_vehicles_sold,
       CASE WHEN w.upload_id IS NOT NULL THEN CAST(1 AS BIGINT) ELSE c.reports END AS reports,
       CASE WHEN w.upload_id IS NOT NULL THEN w.uploaded_at ELSE c.last_reported_at END
         AS last_reported_at
FROM clean_state c FULL JOIN winners w
  ON c.date = w.date AND c.vehicle_category = w.vehicle_category AND c.state = w.state
"""

STREAM_STATE_UPLOADS = UPSERT_STATE_UPLOADS

SUPERSEDED_UPLOAD_LINES = CLEAN_FACTS + """
SELECT p.upload_id, p.date, p.vehicle_category, p.state, p.electric_vehicles_sold,
       p.total_vehicles_sold, w.upload_id AS winner_upload_id,
       (p.electric_vehicles_sold <> w.electric_vehicles_sold
        OR p.total_vehicles_sold <> w.total_vehicles_sold) AS counts_differ
FROM parsed p JOIN winners w
  ON p.date = w.date AND p.vehicle_category = w.vehicle_category AND p.state = w.state
WHERE p.upload_id <> w.upload_id
"""

UPLOAD_CHANGES_VS_REPORTS = CLEAN_FACTS + """
SELECT w.date, w.vehicle_category, w.state,
       CASE WHEN c.state IS NULL THEN 'insert'
            WHEN c.electric_vehicles_sold <> w.electric_vehicles_sold
              OR c.total_vehicles_sold <> w.total_vehicles_sold THEN 'update'
            ELSE 'same' END AS action,
       c.electric_vehicles_sold AS old_ev, c.total_vehicles_sold AS old_total,
       w.electric_vehicles_sold AS new_ev, w.total_vehicles_sold AS new_total,
       w.electric_vehicles_sold - c.electric_vehicles_sold AS ev_change
FROM winners w LEFT JOIN clean_state c
  ON c.date = w.date AND c.vehicle_category = w.vehicle_category AND c.state = w.state
"""

UPLOAD_FILE_MANIFEST = CLEAN_FACTS + """
, f AS (SELECT *, make_date(CAST(regexp_extract(file_name, '([0-9]{4})/([0-9]{2})/[^/]*$', 1)
                                 AS INTEGER),
                            CAST(regexp_extract(file_name, '([0-9]{4})/([0-9]{2})/[^/]*$', 2)
                                 AS INTEGER), 1) AS folder_month
        FROM upload_flagged)
SELECT file_name, min(folder_month) AS folder_month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS parsed_lines,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected_lines,
       CAST(count(*) FILTER (WHERE reason IS NULL AND p_date IS DISTINCT FROM folder_month)
            AS BIGINT) AS month_mismatches,
       min(uploaded_at) AS first_uploaded_at, max(uploaded_at) AS last_uploaded_at
FROM f GROUP BY 1
"""

QUARANTINE_SUMMARY = CLEAN_FACTS + """
, m AS (SELECT report_id,
               CASE WHEN date IS NULL OR date NOT IN (SELECT date FROM dim_month) THEN 'date'
                    WHEN vehicle_category IS NULL THEN 'category'
                    WHEN electric_vehicles_sold IS NULL OR electric_vehicles_sold < 0
                      THEN 'count' END AS reason
        FROM maker_reports),
s AS (SELECT report_id,
             CASE WHEN date IS NULL OR date NOT IN (SELECT date FROM dim_month) THEN 'date'
                  WHEN electric_vehicles_sold IS NULL OR total_vehicles_sold IS NULL
                    OR electric_vehicles_sold < 0 OR total_vehicles_sold < 0 THEN 'count'
                  WHEN electric_vehicles_sold > total_vehicles_sold THEN 'ev_above_total'
             END AS reason
      FROM state_reports)
SELECT 'maker_sales' AS table_name, reason, CAST(count(DISTINCT report_id) AS BIGINT) AS records
FROM m WHERE reason IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'state_sales', reason, CAST(count(DISTINCT report_id) AS BIGINT) FROM s
WHERE reason IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'state_upload', reason, CAST(count(DISTINCT upload_id) AS BIGINT) FROM upload_flagged
WHERE reason IS NOT NULL GROUP BY 2
"""

BUILD_FISCAL_CALENDAR = "SELECT date, fiscal_year, quarter FROM dim_month"

AUDIT_ORPHAN_DATES = """
SELECT 'maker_sales' AS fact, date, CAST(count(*) AS BIGINT) AS rows FROM maker_sales
WHERE date IS NOT NULL AND date NOT IN (SELECT date FROM dim_month) GROUP BY 2
UNION ALL
SELECT 'state_sales', date, CAST(count(*) AS BIGINT) FROM state_sales
WHERE date IS NOT NULL AND date NOT IN (SELECT date FROM dim_month) GROUP BY 2
"""

AUDIT_ORPHAN_CATEGORY_MONTHS = CLEAN_FACTS + """
SELECT date, vehicle_category, CAST(count(*) AS BIGINT) AS rows FROM clean_state c
WHERE NOT EXISTS (SELECT 1 FROM clean_maker m WHERE m.date = c.date
                  AND m.vehicle_category = c.vehicle_category)
GROUP BY 1, 2
"""

UNMATCHED_CATEGORIES = """
SELECT DISTINCT vehicle_category FROM state_sales
WHERE vehicle_category IS NOT NULL
  AND vehicle_category NOT IN (SELECT vehicle_category FROM maker_sales)
"""

COLUMN_CONFORMANCE = """
SELECT 'maker_sales' AS table_name, 'string' AS data_type,
       CAST(max(length(vehicle_category)) AS INTEGER) AS max_length,
       CAST(count(*) - count(vehicle_category) AS BIGINT) AS null_rows FROM maker_sales
UNION ALL
SELECT 'state_sales', 'string', CAST(max(length(vehicle_category)) AS INTEGER),
       CAST(count(*) - count(vehicle_category) AS BIGINT) FROM state_sales
UNION ALL
SELECT 'state_upload', 'string', CAST(max(length(vehicle_category)) AS INTEGER),
       CAST(count(*) - count(vehicle_category) AS BIGINT) FROM state_upload
"""

KEY_PROFILE = """
WITH k AS (SELECT date, vehicle_category, maker, count(*) AS n,
                  bool_or(date IS NULL OR vehicle_category IS NULL OR maker IS NULL) AS has_null
           FROM maker_sales GROUP BY ALL)
SELECT CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
       CAST(max(n) AS BIGINT) AS max_rows_per_key,
       CAST(coalesce(sum(n) FILTER (WHERE has_null), 0) AS BIGINT) AS null_key_rows
FROM k
"""

REPORT_COPY_AUDIT = """
WITH m AS (SELECT report_id, count(*) AS n, count(DISTINCT (date, vehicle_category, maker,
                  electric_vehicles_sold, reported_at)) AS v FROM maker_sales GROUP BY 1),
s AS (SELECT report_id, count(*) AS n, count(DISTINCT (date, state, vehicle_category,
             electric_vehicles_sold, total_vehicles_sold, reported_at)) AS v
      FROM state_sales GROUP BY 1),
u AS (SELECT upload_id, count(*) AS n, count(DISTINCT (file_name, line_no, date, state,
             vehicle_category, electric_vehicles_sold, total_vehicles_sold, uploaded_at)) AS v
      FROM state_upload GROUP BY 1)
SELECT 'maker_sales' AS table_name, CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_ids,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_ids,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_rows,
       CAST(count(*) FILTER (WHERE v > 1) AS BIGINT) AS conflicting_ids FROM m
UNION ALL
SELECT 'state_sales', CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT), CAST(sum(n) - count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE v > 1) AS BIGINT) FROM s
UNION ALL
SELECT 'state_upload', CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT), CAST(sum(n) - count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE v > 1) AS BIGINT) FROM u
"""

MAKER_NAME_VARIANTS = f"""
WITH r AS (SELECT DISTINCT report_id, maker FROM maker_sales WHERE maker IS NOT NULL)
SELECT {_key('maker')} AS maker, CAST(count(DISTINCT maker) AS BIGINT) AS spellings,
       CAST(count(*) AS BIGINT) AS reports, CAST(max(length(maker)) AS INTEGER) AS longest
FROM r GROUP BY 1 HAVING count(DISTINCT maker) > 1
"""

REPORT_LATENCY = """
WITH r AS (SELECT DISTINCT 'maker_sales' AS fact, report_id, date, reported_at FROM maker_sales
           WHERE date IS NOT NULL
           UNION ALL
           SELECT DISTINCT 'state_sales', report_id, date, reported_at FROM state_sales
           WHERE date IS NOT NULL),
l AS (SELECT fact, date, datediff('day', date + INTERVAL 1 MONTH, CAST(reported_at AS DATE))
             AS lag FROM r)
SELECT fact, CAST(date AS DATE) AS date, CAST(count(*) AS BIGINT) AS reports,
       CAST(max(lag) AS INTEGER) AS max_lag_days,
       CAST(count(*) FILTER (WHERE lag > 90) AS BIGINT) AS late_reports,
       CAST(count(*) FILTER (WHERE lag > 365) AS BIGINT) AS very_late_reports
FROM l GROUP BY 1, 2
"""


PUBLISH_DASHBOARD_CUBE = CLEAN_FACTS + f"""
, merged AS ({UPSERT_STATE_UPLOADS[len(CLEAN_FACTS):]}),
m AS (SELECT d.fiscal_year, d.quarter, m.vehicle_category, m.state, m.electric_vehicles_sold AS ev,
             m.total_vehicles_sold AS tot, m.electric_vehicles_sold * p.unit_price AS revenue
      FROM merged m JOIN dim_month d USING (date) LEFT JOIN unit_prices p USING (vehicle_category)),
c AS (SELECT fiscal_year, quarter, vehicle_category, state, sum(ev) AS ev, sum(tot) AS tot,
             count(DISTINCT state) AS states, sum(revenue) AS revenue
      FROM m GROUP BY GROUPING SETS (
        (), (fiscal_year), (fiscal_year, quarter), (state), (fiscal_year, state),
        (fiscal_year, quarter, state), (vehicle_category), (fiscal_year, vehicle_category),
        (fiscal_year, quarter, vehicle_category), (vehicle_category, state),
        (fiscal_year, vehicle_category, state), (fiscal_year, quarter, vehicle_category, state)))
SELECT fiscal_year, quarter, vehicle_category, state, CAST(ev AS BIGINT) AS ev_sales,
       CAST(tot AS BIGINT) AS total_sales, states, {_pct('ev', 'tot')} AS penetration_rate,
       CAST(revenue AS BIGINT) AS revenue
FROM c WHERE ev IS NOT NULL
"""


def _known(moment: str) -> str:
    """The merged yearly figures from what had arrived by ``moment``."""
    return f"""
  SELECT d.fiscal_year, vehicle_category, state, sum(ev) AS ev, sum(tot) AS tot FROM (
    SELECT date, vehicle_category, state, arg_max(electric_vehicles_sold, (uploaded_at, file_name, line_no)) AS ev,
           arg_max(total_vehicles_sold, (uploaded_at, file_name, line_no)) AS tot
    FROM parsed WHERE uploaded_at <= {moment} GROUP BY ALL
    UNION ALL
    SELECT date, vehicle_category, {_key('state')} AS state, sum(electric_vehicles_sold), sum(total_vehicles_sold)
    FROM valid_state WHERE reported_at <= {moment} AND (date, vehicle_category, {_key('state')}) NOT IN
      (SELECT (date, vehicle_category, state) FROM parsed WHERE uploaded_at <= {moment})
    GROUP BY ALL) JOIN dim_month d USING (date)
  WHERE d.fiscal_year <= 2024 GROUP BY ALL"""


REVISED_STATE_FIGURES = CLEAN_FACTS + f"""
, published AS ({_known("TIMESTAMP '2024-06-30 00:00:00'")}),
current_figures AS ({_known("TIMESTAMP '9999-01-01 00:00:00'")}),
late AS (
  SELECT fiscal_year, vehicle_category, state, sum(r) AS reports, sum(u) AS uploads FROM (
    SELECT date, vehicle_category, {_key('state')} AS state, 1 AS r, 0 AS u FROM valid_state
    WHERE reported_at > TIMESTAMP '2024-06-30 00:00:00'
    UNION ALL
    SELECT date, vehicle_category, state, 0, 1 FROM parsed WHERE uploaded_at > TIMESTAMP '2024-06-30 00:00:00')
  JOIN dim_month USING (date) GROUP BY ALL)
SELECT c.fiscal_year, c.vehicle_category, c.state, CAST(p.ev AS BIGINT) AS published_ev,
       CAST(c.ev AS BIGINT) AS current_ev, CAST(p.tot AS BIGINT) AS published_total,
       CAST(c.tot AS BIGINT) AS current_total, {_pct('p.ev', 'p.tot')} AS published_rate,
       {_pct('c.ev', 'c.tot')} AS current_rate, CAST(coalesce(l.reports, 0) AS BIGINT) AS late_reports,
       CAST(coalesce(l.uploads, 0) AS BIGINT) AS late_uploads
FROM current_figures c LEFT JOIN published p USING (fiscal_year, vehicle_category, state)
LEFT JOIN late l USING (fiscal_year, vehicle_category, state)
WHERE p.ev IS DISTINCT FROM c.ev OR p.tot IS DISTINCT FROM c.tot
"""

PENETRATION_CHANGE_DRIVERS = CLEAN_FACTS + """
, y AS (SELECT vehicle_category, state, fiscal_year, sum(electric_vehicles_sold) AS ev,
               sum(total_vehicles_sold) AS tot
        FROM state_cal WHERE fiscal_year IN (2022, 2024) GROUP BY ALL),
n AS (SELECT fiscal_year, 100e0 * sum(ev) / sum(tot) AS r, sum(tot) AS tot FROM y GROUP BY 1 HAVING sum(tot) > 0),
s AS (SELECT y.vehicle_category, y.state, y.fiscal_year, 100e0 * y.ev / y.tot AS r, y.tot::DOUBLE / n.tot AS w
      FROM y JOIN n USING (fiscal_year) WHERE y.tot > 0),
b AS (SELECT vehicle_category, state, a.r AS r0, z.r AS r1, coalesce(a.w, 0) AS w0, coalesce(z.w, 0) AS w1
      FROM (SELECT * FROM s WHERE fiscal_year = 2022) a
      FULL JOIN (SELECT * FROM s WHERE fiscal_year = 2024) z USING (vehicle_category, state))
SELECT vehicle_category, state, r0 AS start_rate, r1 AS end_rate,
       (coalesce(r1, r0) - coalesce(r0, r1)) * (w0 + w1) / 2 AS rate_effect,
       (w1 - w0) * (coalesce(r0, r1) + coalesce(r1, r0) - (SELECT sum(r) FROM n)) / 2 AS mix_effect
FROM b WHERE (SELECT count(*) FROM n) = 2
"""


MAKER_ENTRY_COHORTS = CLEAN_FACTS + f"""
, y AS (SELECT vehicle_category, maker, fiscal_year, sum(electric_vehicles_sold) AS s FROM maker_cal GROUP BY ALL),
e AS (SELECT vehicle_category, maker, min(fiscal_year) AS entry_year FROM y WHERE s > 0 GROUP BY ALL
      HAVING min(fiscal_year) > (SELECT min(fiscal_year) FROM dim_month)),
c AS (SELECT vehicle_category, entry_year, count(*) AS entrants FROM e GROUP BY ALL),
t AS (SELECT vehicle_category, fiscal_year, sum(s) AS tot FROM y GROUP BY ALL),
g AS (SELECT c.vehicle_category, c.entry_year, d.fiscal_year, c.entrants,
             (SELECT count(*) FROM e JOIN y USING (vehicle_category, maker) WHERE y.s > 0 AND y.fiscal_year = d.fiscal_year
               AND e.entry_year = c.entry_year AND e.vehicle_category = c.vehicle_category) AS active,
             coalesce((SELECT sum(s) FROM e JOIN y USING (vehicle_category, maker) WHERE y.fiscal_year = d.fiscal_year
               AND e.entry_year = c.entry_year AND e.vehicle_category = c.vehicle_category), 0) AS s
      FROM c JOIN (SELECT DISTINCT fiscal_year FROM dim_month) d ON d.fiscal_year >= c.entry_year)
SELECT vehicle_category, entry_year, fiscal_year, entrants, active AS active_makers,
       CAST(s AS BIGINT) AS electric_vehicles_sold, {_pct('s', 'tot')} AS share_percent
FROM g LEFT JOIN t USING (vehicle_category, fiscal_year)
"""


def reference_queries() -> dict[str, str]:
    """Job name -> reference SQL, for the jobs whose result SQL can state."""
    names = [
        "top_makers_by_sales", "bottom_makers_by_sales", "maker_lifetime_total",
        "category_top_makers", "category_top_makers_cross_join", "quarterly_top_makers",
        "seasonal_peaks_lows", "maker_yearly_rank", "maker_market_share", "catch_all_share",
        "category_quarterly_trend", "maker_quarterly_growth", "maker_activity_span",
        "maker_cagr", "state_cagr_fraction", "state_market_cagr", "maker_projection",
        "state_projection_by_category", "state_sales_projection", "save_and_reload_projection",
        "projection_report", "years_to_target_penetration", "top_states_by_penetration",
        "penetration_leaders_by_year", "penetration_decline", "compare_state_sales",
        "compare_state_penetration", "state_penetration_by_year", "penetration_trend_fit",
        "maker_share_change", "state_projection_report_by_category",
        "state_category_leaders", "ev_vs_traditional", "category_monthly_trend",
        "state_category_mix", "state_scorecard", "fiscal_year_summary",
        "maker_state_reconciliation", "state_data_quality_flags", "category_revenue",
        "revenue_growth", "revenue_yoy", "maker_revenue", "state_revenue",
        "load_maker_reports", "incremental_maker_load", "csv_round_trip", "load_state_reports",
        "stream_monthly_category_totals", "stream_watermarked_totals", "parse_state_uploads",
        "upsert_state_uploads", "stream_state_uploads", "superseded_upload_lines",
        "upload_changes_vs_reports", "upload_file_manifest", "quarantine_summary",
        "build_fiscal_calendar", "audit_orphan_dates", "audit_orphan_category_months",
        "unmatched_categories", "column_conformance", "key_profile", "report_copy_audit",
        "maker_name_variants", "report_latency", "publish_dashboard_cube", "revised_state_figures",
        "penetration_change_drivers", "maker_entry_cohorts",
    ]
    g = globals()
    return {n: g[n.upper()] for n in names}
