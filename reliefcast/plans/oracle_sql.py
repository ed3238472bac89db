"""DuckDB SQL stating what each query returns, for checking the Spark jobs.

Each statement reads the input tables as views named after them
(``circle_months``, ``district_centroids``, ``circle_forecasts``, ...). They
are written independently of the Spark code: plain SQL over the raw tables,
shared through the common table expressions below, with outputs cast to the
queries' column types. Queries whose result is learned (the model) or
approximate have no statement.
"""

from __future__ import annotations

from reliefcast.spec import CIRCLE_FEATURES, DAMAGE_OUTCOMES, SCENARIO_DRIVERS

# Columns of the raw panel in file order; the two text measures are listed apart.
RAW_TEXT_MEASURES = ("mean_rain", "Population_affected_Total")
RAW_COLUMNS = (
    "object_id", "district", "dtname", "timeperiod", *SCENARIO_DRIVERS, *CIRCLE_FEATURES,
    "Population_affected_Total", *DAMAGE_OUTCOMES, "warning_days", "relief_budget", "Camp_Capacity",
)
RAW_MEASURES = tuple(c for c in RAW_COLUMNS if c not in ("object_id", "district", "dtname", "timeperiod"))

WS = (r"[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
EDGE = f"^{WS}+|{WS}+$"
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
PERIOD = r"^([0-9]{4})[_-]([0-9]{1,2})$"


def _q(c: str) -> str:
    return f'"{c}"'


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '{EDGE}', '', 'g')"


def _coerce(c: str) -> str:
    if c in RAW_TEXT_MEASURES:
        t = _trim(_q(c))
        return f"CASE WHEN regexp_full_match({t}, '{NUMBER}') THEN CAST({t} AS DOUBLE) ELSE 0.0 END"
    return f"COALESCE(CASE WHEN isnan({_q(c)}) THEN 0.0 ELSE CAST({_q(c)} AS DOUBLE) END, 0.0)"


def _readable(c: str) -> str:
    if c in RAW_TEXT_MEASURES:
        t = _trim(_q(c))
        return f"CASE WHEN regexp_full_match({t}, '{NUMBER}') THEN CAST({t} AS DOUBLE) END"
    return f"CASE WHEN NOT isnan({_q(c)}) THEN CAST({_q(c)} AS DOUBLE) END"


def _period_date(c: str = "timeperiod") -> str:
    return (f"make_date(CAST(regexp_extract({c}, '{PERIOD}', 1) AS INTEGER), "
            f"CAST(regexp_extract({c}, '{PERIOD}', 2) AS INTEGER), 1)")


_CLEANED_SELECT = ",\n    ".join(
    ["CAST(object_id AS VARCHAR) AS object_id",
     f"COALESCE({_trim('upper(district)')}, 'NAN') AS district",
     "dtname",
     f"strftime({_period_date()}, '%Y_%m') AS timeperiod",
     f"{_period_date()} AS date"]
    + [f"{_coerce(c)} AS {_q(c)}" for c in RAW_MEASURES])

# Every raw row cleaned on its own.
CLEANED_ROWS_CTE = f"""cleaned AS (
  SELECT
    {_CLEANED_SELECT}
  FROM circle_months
)"""

_DERIVED = """CASE WHEN rc_area > 0 THEN sum_population / rc_area ELSE 0.0 END AS population_density,
    greatest("Population_affected_Total", 0.0) AS affected_population,
    CAST(ceil(greatest("Population_affected_Total", 0.0) / 5.0) AS BIGINT) AS kits_required"""

# Copies collapsed; circle-months with differing rows left out.
CLEAN_PANEL_CTE = f"""{CLEANED_ROWS_CTE},
distinct_rows AS (SELECT DISTINCT * FROM cleaned),
variants AS (
  SELECT object_id, date, count(*) AS n_rows FROM distinct_rows GROUP BY object_id, date
),
clean AS (
  SELECT d.*,
    {_DERIVED}
  FROM distinct_rows d JOIN variants v USING (object_id, date)
  WHERE v.n_rows = 1
)"""

_W = "PARTITION BY object_id ORDER BY date"
_SOURCES = (("mean_rain", "rain"), ("affected_population", "affected"), ("kits_required", "kits"))
_LAGS = ",\n    ".join(f"COALESCE(CAST(lag({s}, {k}) OVER ({_W}) AS DOUBLE), 0.0) AS {p}_lag_{k}"
                       for s, p in _SOURCES for k in (1, 2, 3))
_ROLLS = ",\n    ".join(
    f"CAST(avg({s}) OVER ({_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS DOUBLE) AS {p}_rolling_{n}"
    for s, p in _SOURCES for n in (3, 6))
_PRIORS = ",\n    ".join(
    f"COALESCE(CAST(avg({s}) OVER ({_W} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS DOUBLE), 0.0) "
    f"AS {p}_prior_{n}" for s, p in _SOURCES for n in (3, 6))
_CALENDAR = """CAST(year(date) AS INTEGER) AS year,
    CAST(month(date) AS INTEGER) AS month,
    CAST(12 * (year(date) - (SELECT min(year(date)) FROM clean)) + month(date) AS INTEGER) AS time_index,
    CAST(CASE WHEN month(date) IN (6, 7, 8, 9) THEN 1 ELSE 0 END AS INTEGER) AS is_monsoon"""

TRAINING_CTE = f"""{CLEAN_PANEL_CTE},
featured AS (
  SELECT c.*,
    {_CALENDAR},
    {_LAGS},
    {_ROLLS}
  FROM clean c
),
training AS (
  SELECT f.*, COALESCE(dc.latitude, 26.2) AS latitude, COALESCE(dc.longitude, 92.6) AS longitude
  FROM featured f LEFT JOIN district_centroids dc ON f.district = dc.district
)"""

_TRAINING_COLUMNS = ", ".join([
    "object_id", "district", "timeperiod", "date", "mean_rain", "sum_rain", "inundation_pct", "rc_area",
    "sum_population", "population_density", '"Population_affected_Total"', "affected_population",
    "kits_required", "year", "month", "time_index", "is_monsoon",
    *[f"{p}_lag_{k}" for _, p in _SOURCES for k in (1, 2, 3)],
    *[f"{p}_rolling_{n}" for _, p in _SOURCES for n in (3, 6)], "latitude", "longitude"])

PREDICTIONS_CTE = """preds AS (
  SELECT *, CAST(round_even(greatest(raw_prediction, 0.0), 0) AS BIGINT) AS predicted_kits
  FROM circle_forecasts
)"""

GROUPS_CTE = f"""{PREDICTIONS_CTE},
groups AS (
  SELECT model_run, date, district,
    min(timeperiod) AS timeperiod, min(forecast_scenario) AS forecast_scenario,
    min(latitude) AS latitude, min(longitude) AS longitude,
    CAST(count(DISTINCT object_id) AS BIGINT) AS revenue_circles,
    avg(mean_rain) AS mean_rain, sum(sum_rain) AS sum_rain, avg(inundation_pct) AS inundation_pct,
    COALESCE(sum(sum_population), 0.0) AS population,
    CAST(sum(predicted_kits) AS BIGINT) AS predicted_kits
  FROM preds GROUP BY model_run, date, district
)"""

THRESHOLDS_CTE = f"""{GROUPS_CTE},
thresholds AS (
  SELECT model_run, date,
    CAST(count(*) FILTER (WHERE predicted_kits > 0) AS BIGINT) AS positive_districts,
    COALESCE(quantile_cont(CAST(predicted_kits AS DOUBLE), 0.4) FILTER (WHERE predicted_kits > 0), 1.0) AS q40,
    COALESCE(quantile_cont(CAST(predicted_kits AS DOUBLE), 0.75) FILTER (WHERE predicted_kits > 0), 1.0) AS q75
  FROM groups GROUP BY model_run, date
)"""

ALLOCATION_CTE = f"""{THRESHOLDS_CTE},
sized AS (
  SELECT g.*, t.q40, t.q75, COALESCE(r."MAE_kits", 250.0) AS mae,
    greatest(CAST(250 AS BIGINT), CAST(round_even(CAST(0.35 AS DOUBLE) * g.predicted_kits, 0) AS BIGINT))
      AS current_stock_kits
  FROM groups g JOIN thresholds t USING (model_run, date)
  LEFT JOIN model_runs r USING (model_run)
),
alloc AS (
  SELECT model_run, date, timeperiod, district, forecast_scenario, latitude, longitude, revenue_circles,
    mean_rain, sum_rain, inundation_pct, population, predicted_kits,
    greatest(CAST(round_even(predicted_kits - mae, 0) AS BIGINT), CAST(0 AS BIGINT)) AS lower_bound_kits,
    CAST(round_even(predicted_kits + mae, 0) AS BIGINT) AS upper_bound_kits,
    CASE WHEN predicted_kits <= 0 THEN 'Low' WHEN predicted_kits >= q75 THEN 'High'
         WHEN predicted_kits >= q40 THEN 'Medium' ELSE 'Low' END AS risk_level,
    current_stock_kits,
    CAST(greatest(predicted_kits - current_stock_kits, 0) AS BIGINT) AS shortage_kits,
    CASE WHEN predicted_kits - current_stock_kits > 0
         THEN 'Pre-position additional kits before the forecast month'
         ELSE 'Monitor; current stock sufficient' END AS recommended_action,
    'Next-month forecast input uses a historical P90 same-month stress scenario; replace with live '
      || 'IMD/BHUVAN/CWC forecasts for deployment.' AS forecast_note
  FROM sized
)"""

MATCHED_CTE = f"""{CLEAN_PANEL_CTE},
matched AS (
  SELECT f.model_run, f.object_id, f.date, c.timeperiod, c.district, c.mean_rain, c.sum_rain,
    c.inundation_pct, c."Population_affected_Total", c.kits_required,
    CAST(c.kits_required AS DOUBLE) AS a, greatest(f.raw_prediction, 0.0) AS q
  FROM circle_forecasts f JOIN clean c ON f.object_id = c.object_id AND f.date = c.date
)"""

_METRICS = """round(avg(abs(a - q)), 3) AS "MAE_kits",
    round(sqrt(avg((a - q) * (a - q))), 3) AS "RMSE_kits",
    COALESCE(round(100.0 * avg(abs(a - q) / a) FILTER (WHERE a > 0), 3), CAST('NaN' AS DOUBLE))
      AS "MAPE_positive_months_percent",
    round(CASE WHEN var_pop(a) > 0 THEN 1 - sum((a - q) * (a - q)) / (var_pop(a) * count(*))
               WHEN max(abs(a - q)) = 0 THEN 1.0 ELSE 0.0 END, 4) AS "R2_all_rows",
    CAST(count(*) FILTER (WHERE a > 0) AS BIGINT) AS positive_target_rows_in_test,
    CAST(count(*) AS BIGINT) AS test_rows"""

NEXT_CTE = """nxt AS (
  SELECT CAST(max(date) + INTERVAL 1 MONTH AS DATE) AS next_date FROM clean
)"""

_DRIVERS = list(SCENARIO_DRIVERS)
_P90 = ", ".join(f"quantile_cont({c}, 0.9) AS {c}" for c in _DRIVERS)

QUANTILE_CTE = f"""{CLEAN_PANEL_CTE},
{NEXT_CTE},
same_month AS (SELECT c.* FROM clean c, nxt WHERE month(c.date) = month(nxt.next_date)),
q_entity AS (SELECT object_id, {_P90} FROM same_month GROUP BY object_id),
q_group AS (SELECT district, {_P90} FROM same_month GROUP BY district),
q_global AS (SELECT {_P90} FROM clean),
latest AS (
  SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY object_id ORDER BY date DESC) AS rn FROM clean c)
  WHERE rn = 1
),
fallback AS (
  SELECT l.object_id, l.district,
    CASE WHEN e.object_id IS NOT NULL THEN 'entity' WHEN g.district IS NOT NULL THEN 'group' ELSE 'global' END
      AS tier,
    {", ".join(f"CASE WHEN e.object_id IS NOT NULL THEN e.{c} WHEN g.district IS NOT NULL THEN g.{c} "
               f"ELSE a.{c} END AS {c}" for c in _DRIVERS)}
  FROM latest l LEFT JOIN q_entity e ON l.object_id = e.object_id
  LEFT JOIN q_group g ON l.district = g.district
  CROSS JOIN q_global a
)"""

CLEAN_PANEL_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT object_id, district, timeperiod, date, dtname, max_rain, mean_rain, sum_rain, inundation_pct, rc_area,
  sum_population, population_density, "Population_affected_Total", affected_population, kits_required,
  "Camp_Capacity"
FROM clean"""

NORMALIZE_KEYS_SQL = f"""SELECT CAST(object_id AS VARCHAR) AS object_id, district AS district_raw,
  COALESCE({_trim('upper(district)')}, 'NAN') AS district
FROM circle_months"""

COERCE_NUMERIC_SQL = f"""SELECT object_id, timeperiod,
  {_coerce('mean_rain')} AS mean_rain,
  {_coerce('Population_affected_Total')} AS "Population_affected_Total",
  {_coerce('max_rain')} AS max_rain,
  {_coerce('rc_area')} AS rc_area,
  {_coerce('Camp_Capacity')} AS "Camp_Capacity"
FROM circle_months"""

PARSE_PERIOD_SQL = f"""SELECT DISTINCT timeperiod, {_period_date()} AS date FROM circle_months"""

POPULATION_DENSITY_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT object_id, date, sum_population, rc_area, population_density FROM clean"""

DEMAND_TARGET_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT object_id, date, "Population_affected_Total", affected_population, kits_required FROM clean"""

VALIDATE_RAW_PANEL_SQL = f"""WITH {CLEANED_ROWS_CTE}
SELECT object_id, date, CAST(count(*) AS BIGINT) AS raw_rows,
  CAST(count(DISTINCT cleaned) AS BIGINT) AS distinct_rows,
  CASE WHEN count(DISTINCT cleaned) = 1 THEN 'collapsed' ELSE 'quarantined' END AS status
FROM cleaned GROUP BY object_id, date HAVING count(*) >= 2"""

ENTITY_MONTH_GAPS_SQL = f"""WITH months AS (
  SELECT DISTINCT CAST(object_id AS VARCHAR) AS object_id, {_period_date()} AS date FROM circle_months
),
spans AS (SELECT object_id, min(date) AS first_date, max(date) AS last_date FROM months GROUP BY object_id),
calendar AS (
  SELECT object_id, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 MONTH)) AS DATE) AS date
  FROM spans
),
missing AS (SELECT * FROM calendar EXCEPT SELECT * FROM months)
SELECT m.object_id, m.date,
  CAST(date_diff('month', (SELECT max(p.date) FROM months p WHERE p.object_id = m.object_id AND p.date < m.date),
                 m.date) AS INTEGER) AS months_since_previous
FROM missing m"""

CALENDAR_FEATURES_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT object_id, date, {_CALENDAR} FROM clean"""

LAG_FEATURES_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT object_id, date, {_LAGS} FROM clean"""

ROLLING_FEATURES_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT object_id, date, {_ROLLS} FROM clean"""

ROLLING_FEATURES_PRIOR_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT object_id, date, {_PRIORS} FROM clean"""

ATTACH_CENTROIDS_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT g.district, COALESCE(dc.latitude, 26.2) AS latitude, COALESCE(dc.longitude, 92.6) AS longitude
FROM (SELECT DISTINCT district FROM clean) g LEFT JOIN district_centroids dc ON g.district = dc.district"""

PREPARE_TRAINING_TABLE_SQL = f"""WITH {TRAINING_CTE}
SELECT {_TRAINING_COLUMNS} FROM training"""

STREAM_CLEAN_PANEL_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT object_id, district, timeperiod, date, mean_rain, sum_rain, inundation_pct, rc_area, sum_population,
  population_density, "Population_affected_Total", affected_population, kits_required
FROM clean"""

REFRESH_LATEST_MONTH_FEATURES_SQL = f"""WITH {TRAINING_CTE}
SELECT {_TRAINING_COLUMNS} FROM training WHERE date = (SELECT max(date) FROM training)"""

PANEL_PROFILE_SQL = f"""WITH {TRAINING_CTE}
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(83 AS BIGINT) AS columns,
  CAST(count(DISTINCT district) AS BIGINT) AS districts, min(date) AS first_date, max(date) AS last_date
FROM training"""

_DESCRIBE_PARTS = " UNION ALL ".join(
    f"""SELECT '{m}' AS measure, CAST(count(*) AS BIGINT) AS count, avg(CAST("{m}" AS DOUBLE)) AS mean,
  stddev_samp(CAST("{m}" AS DOUBLE)) AS std, CAST(min("{m}") AS DOUBLE) AS min,
  quantile_cont(CAST("{m}" AS DOUBLE), 0.25) AS p25, quantile_cont(CAST("{m}" AS DOUBLE), 0.5) AS p50,
  quantile_cont(CAST("{m}" AS DOUBLE), 0.75) AS p75, CAST(max("{m}") AS DOUBLE) AS max FROM training"""
    for m in ("mean_rain", "inundation_pct", "Population_affected_Total", "kits_required"))
DESCRIBE_MEASURES_SQL = f"""WITH {TRAINING_CTE}
{_DESCRIBE_PARTS}"""

GROUP_HISTORY_SQL = f"""WITH {TRAINING_CTE}
SELECT district, date, avg(mean_rain) AS mean_rain, avg(inundation_pct) AS inundation_pct,
  CAST(sum(kits_required) AS BIGINT) AS kits_required
FROM training GROUP BY district, date"""

TOP_HISTORICAL_DEMAND_SQL = f"""WITH {TRAINING_CTE},
totals AS (SELECT district, CAST(sum(kits_required) AS BIGINT) AS kits_required FROM training GROUP BY district)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY kits_required DESC, district) AS INTEGER) AS rank, district,
    kits_required FROM totals)
WHERE rank <= 15"""

_SPLIT_CTE = f"""{TRAINING_CTE},
sides AS (
  SELECT count(*) FILTER (WHERE date < DATE '2025-01-01') AS n_train,
         count(*) FILTER (WHERE date >= DATE '2025-01-01') AS n_test, count(*) AS n FROM training
),
split AS (
  SELECT t.*,
    CASE WHEN s.n_train > 0 AND s.n_test > 0
         THEN CASE WHEN t.date < DATE '2025-01-01' THEN 'train' ELSE 'test' END
         WHEN row_number() OVER (ORDER BY t.date, t.object_id) <= floor(0.8 * s.n) THEN 'train'
         ELSE 'test' END AS split
  FROM training t, sides s
)"""

TIME_SPLIT_SQL = f"""WITH {_SPLIT_CTE}
SELECT object_id, date, split FROM split"""

RATIO_SPLIT_SQL = f"""WITH {TRAINING_CTE}
SELECT object_id, date,
  CASE WHEN row_number() OVER (ORDER BY date, object_id) <= floor(0.8 * (SELECT count(*) FROM training))
       THEN 'train' ELSE 'test' END AS split
FROM training"""

SPLIT_SUMMARY_SQL = f"""WITH {_SPLIT_CTE}
SELECT CAST(count(*) FILTER (WHERE split = 'train') AS BIGINT) AS train_rows,
  strftime(min(date) FILTER (WHERE split = 'test'), '%Y-%m-%d') AS test_start_date,
  strftime(max(date) FILTER (WHERE split = 'test'), '%Y-%m-%d') AS test_end_date,
  'kits_required = ceil(Population_affected_Total / 5)' AS target_definition
FROM split"""

IMPUTE_MODE_SQL = f"""WITH {_SPLIT_CTE},
train AS (SELECT * FROM split WHERE split = 'train'),
counts AS (
  SELECT 'district' AS "column", district AS value, count(*) AS n FROM train GROUP BY district
  UNION ALL
  SELECT 'object_id', object_id, count(*) FROM train GROUP BY object_id
)
SELECT "column", value AS mode, CAST(n AS BIGINT) AS count FROM (
  SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS rn FROM counts)
WHERE rn = 1"""

ONE_HOT_VOCABULARY_SQL = f"""WITH {_SPLIT_CTE},
train AS (SELECT * FROM split WHERE split = 'train'),
cats AS (
  SELECT DISTINCT 'district' AS "column", district AS category FROM train
  UNION ALL
  SELECT DISTINCT 'object_id', object_id FROM train
)
SELECT "column", category,
  CAST(row_number() OVER (PARTITION BY "column" ORDER BY category) - 1 AS INTEGER) AS position
FROM cats"""

_MEDIAN_COLUMNS = (*SCENARIO_DRIVERS, *CIRCLE_FEATURES)
IMPUTE_MEDIAN_SQL = "WITH before AS (SELECT * FROM circle_months WHERE " + _period_date() + \
    " < DATE '2025-01-01')\n" + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", median({_readable(c)}) AS median FROM before" for c in _MEDIAN_COLUMNS)

NEXT_PERIOD_SQL = f"""WITH {CLEAN_PANEL_CTE},
{NEXT_CTE}
SELECT next_date, CAST(month(next_date) AS INTEGER) AS next_month, strftime(next_date, '%Y_%m') AS timeperiod,
  'Historical P90 same-month stress scenario for ' || strftime(next_date, '%B %Y') AS forecast_scenario
FROM nxt"""

LATEST_PER_ENTITY_SQL = f"""WITH {QUANTILE_CTE}
SELECT object_id, date, district, mean_rain, sum_population, kits_required,
  date < (SELECT max(date) FROM clean) AS stale
FROM latest"""

SEASONAL_QUANTILE_ENTITY_SQL = f"""WITH {QUANTILE_CTE}
SELECT * FROM q_entity"""

SEASONAL_QUANTILE_GROUP_SQL = f"""WITH {QUANTILE_CTE}
SELECT * FROM q_group"""

GLOBAL_QUANTILE_SQL = f"""WITH {QUANTILE_CTE}
SELECT * FROM q_global"""

HIERARCHICAL_FALLBACK_SQL = f"""WITH {QUANTILE_CTE}
SELECT * FROM fallback"""

_FI_DAMAGE = ", ".join(f'0.0 AS "{c}"' for c in DAMAGE_OUTCOMES)
_FI_KEEP = [c for c in RAW_MEASURES if c not in SCENARIO_DRIVERS and c not in DAMAGE_OUTCOMES
            and c != "Population_affected_Total"]
BUILD_FORECAST_INPUT_SQL = f"""WITH {QUANTILE_CTE},
history AS (SELECT *, NULL::VARCHAR AS forecast_scenario FROM clean),
future AS (
  SELECT l.object_id, l.district, l.dtname, strftime(nxt.next_date, '%Y_%m') AS timeperiod,
    nxt.next_date AS date,
    {", ".join(f"fb.{c} AS {c}" for c in _DRIVERS)},
    {", ".join(f"l.{_q(c)} AS {_q(c)}" for c in _FI_KEEP)},
    0.0 AS "Population_affected_Total", {_FI_DAMAGE},
    l.population_density, 0.0 AS affected_population, CAST(0 AS BIGINT) AS kits_required,
    'Historical P90 same-month stress scenario for ' || strftime(nxt.next_date, '%B %Y') AS forecast_scenario
  FROM latest l JOIN fallback fb USING (object_id) CROSS JOIN nxt
),
combined AS (SELECT * FROM history UNION ALL BY NAME SELECT * FROM future),
featured AS (
  SELECT c.*,
    CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    CAST(12 * (year(date) - (SELECT min(year(date)) FROM clean)) + month(date) AS INTEGER) AS time_index,
    CAST(CASE WHEN month(date) IN (6, 7, 8, 9) THEN 1 ELSE 0 END AS INTEGER) AS is_monsoon,
    {_LAGS},
    {_ROLLS}
  FROM combined c
)
SELECT object_id, f.district, date, timeperiod, year, month, time_index, is_monsoon,
  {", ".join(_DRIVERS)}, rc_area, sum_population, population_density, "Population_affected_Total",
  affected_population, kits_required,
  {", ".join(f"{p}_lag_{k}" for _, p in _SOURCES for k in (1, 2, 3))},
  {", ".join(f"{p}_rolling_{n}" for _, p in _SOURCES for n in (3, 6))},
  COALESCE(dc.latitude, 26.2) AS latitude, COALESCE(dc.longitude, 92.6) AS longitude, forecast_scenario
FROM featured f LEFT JOIN district_centroids dc ON f.district = dc.district
WHERE forecast_scenario IS NOT NULL"""

ENTITY_PREDICTIONS_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT forecast_id, model_run, date, timeperiod, district, object_id, latitude, longitude, mean_rain, sum_rain,
  inundation_pct, sum_population, forecast_scenario, predicted_kits
FROM preds"""

GROUP_ROLLUP_SQL = f"""WITH {GROUPS_CTE}
SELECT model_run, date, district, timeperiod, forecast_scenario, latitude, longitude, revenue_circles, mean_rain,
  sum_rain, inundation_pct, population, predicted_kits
FROM groups"""

RISK_THRESHOLDS_SQL = f"""WITH {THRESHOLDS_CTE}
SELECT * FROM thresholds"""

PREDICTION_BOUNDS_SQL = f"""WITH {ALLOCATION_CTE}
SELECT model_run, date, district, predicted_kits, lower_bound_kits, upper_bound_kits FROM alloc"""

RISK_LEVEL_SQL = f"""WITH {ALLOCATION_CTE}
SELECT model_run, date, district, predicted_kits, risk_level FROM alloc"""

STOCK_ESTIMATE_SQL = f"""WITH {ALLOCATION_CTE}
SELECT model_run, date, district, predicted_kits, current_stock_kits FROM alloc"""

SHORTAGE_ACTION_SQL = f"""WITH {ALLOCATION_CTE}
SELECT model_run, date, district, predicted_kits, current_stock_kits, shortage_kits, recommended_action,
  forecast_note FROM alloc"""

PLAYBOOK_ACTION_SQL = f"""WITH {ALLOCATION_CTE}
SELECT model_run, date, district, risk_level, shortage_kits,
  CASE WHEN risk_level = 'High' AND shortage_kits > 0 THEN 'Move kits before the forecast month'
       WHEN risk_level = 'High' THEN 'Keep monitoring and confirm local warehouse stock'
       WHEN risk_level = 'Medium' THEN 'Prepare suppliers and local volunteers'
       ELSE 'No action unless local field reports contradict the model' END AS playbook_action
FROM alloc"""

ALLOCATE_FROM_SCORES_SQL = f"""WITH {ALLOCATION_CTE}
SELECT * FROM alloc"""

FILTER_FORECAST_SQL = f"""WITH {ALLOCATION_CTE}
SELECT model_run, date, district, predicted_kits, lower_bound_kits, upper_bound_kits, risk_level,
  current_stock_kits, shortage_kits, recommended_action
FROM alloc
WHERE model_run = 'rf-2025-03-b' AND date = DATE '2025-06-01' AND risk_level IN ('Medium', 'High')"""

MAP_POINTS_SQL = f"""WITH {ALLOCATION_CTE}
SELECT district, latitude AS lat, longitude AS lon, predicted_kits,
  greatest(predicted_kits, CAST(1 AS BIGINT)) AS bubble_size
FROM alloc WHERE model_run = 'rf-2025-03-b' AND date = DATE '2025-06-01'"""

FORECAST_KPIS_SQL = f"""WITH {ALLOCATION_CTE},
view AS (SELECT * FROM alloc WHERE model_run = 'rf-2025-03-b' AND date = DATE '2025-06-01')
SELECT CAST(COALESCE(sum(predicted_kits), 0) AS BIGINT) AS predicted_kits,
  CAST(COALESCE(sum(shortage_kits), 0) AS BIGINT) AS shortage_kits,
  CAST(count(*) FILTER (WHERE risk_level = 'High') AS BIGINT) AS high_risk_districts,
  (SELECT max("MAE_kits") FROM model_runs WHERE model_run = 'rf-2025-03-b') AS "MAE_kits",
  (SELECT max("MAPE_positive_months_percent") FROM model_runs WHERE model_run = 'rf-2025-03-b')
    AS "MAPE_positive_months_percent"
FROM view"""

FORECAST_DOMAINS_SQL = f"""WITH {ALLOCATION_CTE},
vals AS (
  SELECT DISTINCT 'district' AS kind, district AS value FROM alloc
  UNION ALL SELECT DISTINCT 'date', strftime(date, '%Y-%m-%d') FROM alloc
  UNION ALL SELECT DISTINCT 'scenario', forecast_scenario FROM alloc WHERE forecast_scenario IS NOT NULL
  UNION ALL SELECT 'scenario', 'Forecast scenario not recorded'
    WHERE NOT EXISTS (SELECT 1 FROM alloc WHERE forecast_scenario IS NOT NULL)
)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value) - 1 AS INTEGER) AS position
FROM vals"""

TOP_NEED_SQL = f"""WITH {ALLOCATION_CTE}
SELECT * FROM (
  SELECT model_run, date,
    CAST(row_number() OVER (PARTITION BY model_run, date ORDER BY predicted_kits DESC, district) AS INTEGER)
      AS rank,
    district, predicted_kits, shortage_kits
  FROM alloc)
WHERE rank <= 10"""

FORECAST_TABLE_SQL = f"""WITH {ALLOCATION_CTE}
SELECT model_run,
  CAST(row_number() OVER (PARTITION BY model_run, date
                          ORDER BY predicted_kits DESC, shortage_kits DESC, district) AS INTEGER) AS rank,
  date, district, mean_rain, sum_rain, inundation_pct, predicted_kits, lower_bound_kits, upper_bound_kits,
  current_stock_kits, shortage_kits, risk_level, recommended_action
FROM alloc"""

PRIORITY_LIST_SQL = f"""WITH {ALLOCATION_CTE}
SELECT model_run, date,
  CAST(row_number() OVER (PARTITION BY model_run, date
                          ORDER BY shortage_kits DESC, predicted_kits DESC, district) AS INTEGER) AS rank,
  district, risk_level, shortage_kits, predicted_kits
FROM alloc WHERE risk_level IN ('High', 'Medium')"""

TOP_DRIVERS_SQL = """SELECT model_run, rank, replace(replace(feature, 'num__', ''), 'cat__', '') AS feature,
  importance
FROM (
  SELECT model_run, feature, importance,
    CAST(row_number() OVER (PARTITION BY model_run ORDER BY importance DESC, feature) AS INTEGER) AS rank
  FROM (SELECT DISTINCT model_run, feature, importance FROM run_importances))
WHERE rank <= 15"""

HOLDOUT_ERRORS_SQL = f"""WITH {MATCHED_CTE}
SELECT model_run, date, timeperiod, district, object_id, mean_rain, sum_rain, inundation_pct,
  "Population_affected_Total", kits_required, CAST(round_even(q, 0) AS BIGINT) AS predicted_kits,
  CAST(abs(kits_required - CAST(round_even(q, 0) AS BIGINT)) AS BIGINT) AS absolute_error
FROM matched"""

REGRESSION_METRICS_SQL = f"""WITH {MATCHED_CTE}
SELECT model_run, "MAE_kits", "RMSE_kits", "R2_all_rows", positive_target_rows_in_test, test_rows FROM (
  SELECT model_run, {_METRICS} FROM matched GROUP BY model_run)"""

POSITIVE_MAPE_SQL = f"""WITH {MATCHED_CTE}
SELECT model_run, "MAPE_positive_months_percent" FROM (
  SELECT model_run, {_METRICS} FROM matched GROUP BY model_run)"""

BACKTEST_MODEL_RUNS_SQL = f"""WITH {MATCHED_CTE}
SELECT model_run, {_METRICS}, min(date) AS test_start_date, max(date) AS test_end_date
FROM matched GROUP BY model_run"""

DISTRICT_BACKTEST_ERRORS_SQL = f"""WITH {MATCHED_CTE}
SELECT model_run, district, CAST(count(*) AS BIGINT) AS rows, sum(a) AS actual_kits, sum(q) AS predicted_kits,
  avg(abs(q - a)) AS mean_absolute_error, avg(q - a) AS mean_error
FROM matched GROUP BY model_run, district"""

_LATEST_REVISION_CTE = f"""revs AS (
  SELECT DISTINCT * EXCLUDE (timeperiod), {_period_date()} AS date FROM circle_revisions
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id, date ORDER BY revised_at DESC, revision_id DESC) AS rn
    FROM revs)
  WHERE rn = 1
)"""

STREAM_LATEST_REVISIONS_SQL = f"""WITH {_LATEST_REVISION_CTE}
SELECT object_id, date, revision_id, revised_at, source, max_rain, mean_rain, sum_rain, inundation_pct,
  "Population_affected_Total"
FROM winners"""

MERGE_PANEL_REVISIONS_SQL = f"""WITH {CLEAN_PANEL_CTE},
{_LATEST_REVISION_CTE},
merged AS (
  SELECT c.object_id, c.date, c.district,
    COALESCE(w.max_rain, c.max_rain) AS max_rain, COALESCE(w.mean_rain, c.mean_rain) AS mean_rain,
    COALESCE(w.sum_rain, c.sum_rain) AS sum_rain, COALESCE(w.inundation_pct, c.inundation_pct) AS inundation_pct,
    COALESCE(w."Population_affected_Total", c."Population_affected_Total") AS "Population_affected_Total",
    w.revision_id
  FROM clean c LEFT JOIN winners w ON c.object_id = w.object_id AND c.date = w.date
)
SELECT object_id, date, district, max_rain, mean_rain, sum_rain, inundation_pct, "Population_affected_Total",
  greatest("Population_affected_Total", 0.0) AS affected_population,
  CAST(ceil(greatest("Population_affected_Total", 0.0) / 5.0) AS BIGINT) AS kits_required,
  CAST(revision_id AS BIGINT) AS revision_id
FROM merged"""

PANEL_AS_KNOWN_SQL = f"""WITH {CLEAN_PANEL_CTE},
{_LATEST_REVISION_CTE},
received AS (
  SELECT r.model_run, v.*,
    row_number() OVER (PARTITION BY r.model_run, object_id, date ORDER BY revised_at DESC, revision_id DESC) AS place
  FROM revs v JOIN model_runs r ON v.revised_at <= r.trained_at
),
known AS (
  SELECT r.model_run, c.object_id, c.date, c.district,
    COALESCE(w.max_rain, c.max_rain) AS max_rain, COALESCE(w.mean_rain, c.mean_rain) AS mean_rain,
    COALESCE(w.sum_rain, c.sum_rain) AS sum_rain, COALESCE(w.inundation_pct, c.inundation_pct) AS inundation_pct,
    COALESCE(w."Population_affected_Total", c."Population_affected_Total") AS people, w.revision_id
  FROM clean c JOIN model_runs r ON c.date + INTERVAL 1 MONTH <= r.trained_at
  LEFT JOIN received w ON w.model_run = r.model_run AND w.object_id = c.object_id AND w.date = c.date AND w.place = 1
)
SELECT model_run, object_id, date, district, max_rain, mean_rain, sum_rain, inundation_pct,
  people AS "Population_affected_Total", greatest(people, 0.0) AS affected_population,
  CAST(ceil(greatest(people, 0.0) / 5.0) AS BIGINT) AS kits_required, CAST(revision_id AS BIGINT) AS revision_id
FROM known"""

FLOOD_EPISODES_SQL = f"""WITH {CLEAN_PANEL_CTE},
flooded AS (SELECT object_id, date, inundation_pct, kits_required FROM clean WHERE inundation_pct > 0),
marked AS (
  SELECT f.*, p.date IS NULL AS begins
  FROM flooded f LEFT JOIN flooded p ON p.object_id = f.object_id AND p.date + INTERVAL 1 MONTH = f.date
),
numbered AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY object_id ORDER BY date) AS episode FROM marked
),
peaks AS (
  SELECT *, row_number() OVER (PARTITION BY object_id, episode ORDER BY inundation_pct DESC, date) AS place FROM numbered
)
SELECT object_id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS months,
  max(inundation_pct) AS peak_inundation_pct, max(CASE WHEN place = 1 THEN date END) AS peak_date,
  CAST(sum(kits_required) AS BIGINT) AS kits_required
FROM peaks GROUP BY object_id, episode"""

KIT_STOCK_LEDGER_SQL = f"""WITH RECURSIVE {CLEAN_PANEL_CTE},
notes AS (SELECT DISTINCT * FROM kit_deliveries),
delivered AS (
  SELECT {_trim('upper(district)')} AS district, CAST(date_trunc('month', delivered_on) AS DATE) AS date,
    sum(COALESCE(kits, 0)) AS kits
  FROM notes GROUP BY ALL
),
needed AS (SELECT district, date, sum(kits_required) AS kits FROM clean GROUP BY ALL),
span AS (SELECT least((SELECT min(date) FROM needed), (SELECT min(date) FROM delivered)) AS first, max(date) AS last FROM needed),
moves AS MATERIALIZED (
  SELECT p.district, CAST(m.date AS DATE) AS date, CAST(COALESCE(d.kits, 0) AS BIGINT) AS delivered,
    CAST(COALESCE(n.kits, 0) AS BIGINT) AS needed
  FROM (SELECT district FROM delivered UNION SELECT district FROM needed) p
  CROSS JOIN (SELECT unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS date FROM span) m
  LEFT JOIN delivered d ON d.district = p.district AND d.date = m.date
  LEFT JOIN needed n ON n.district = p.district AND n.date = m.date
),
ledger AS (
  SELECT district, date, CAST(0 AS BIGINT) AS opening, delivered, needed,
    greatest(greatest(delivered, 0) - needed, 0) AS closing
  FROM moves WHERE date = (SELECT first FROM span)
  UNION ALL
  SELECT m.district, m.date, l.closing, m.delivered, m.needed,
    greatest(greatest(l.closing + m.delivered, 0) - m.needed, 0)
  FROM ledger l JOIN moves m ON m.district = l.district AND m.date = l.date + INTERVAL 1 MONTH
)
SELECT district, date, opening AS opening_kits, delivered AS delivered_kits, needed AS needed_kits,
  least(greatest(opening + delivered, 0), needed) AS handed_out_kits,
  needed - least(greatest(opening + delivered, 0), needed) AS unmet_kits, closing AS closing_kits
FROM ledger"""


# Query name to the statement of what it returns.
SQL: dict[str, str] = {
    "clean_panel": CLEAN_PANEL_SQL,
    "normalize_keys": NORMALIZE_KEYS_SQL,
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "parse_period": PARSE_PERIOD_SQL,
    "population_density": POPULATION_DENSITY_SQL,
    "demand_target": DEMAND_TARGET_SQL,
    "validate_raw_panel": VALIDATE_RAW_PANEL_SQL,
    "entity_month_gaps": ENTITY_MONTH_GAPS_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "rolling_features": ROLLING_FEATURES_SQL,
    "rolling_features_prior": ROLLING_FEATURES_PRIOR_SQL,
    "attach_centroids": ATTACH_CENTROIDS_SQL,
    "prepare_training_table": PREPARE_TRAINING_TABLE_SQL,
    "stream_clean_panel": STREAM_CLEAN_PANEL_SQL,
    "refresh_latest_month_features": REFRESH_LATEST_MONTH_FEATURES_SQL,
    "panel_profile": PANEL_PROFILE_SQL,
    "describe_measures": DESCRIBE_MEASURES_SQL,
    "group_history": GROUP_HISTORY_SQL,
    "top_historical_demand": TOP_HISTORICAL_DEMAND_SQL,
    "time_split": TIME_SPLIT_SQL,
    "ratio_split": RATIO_SPLIT_SQL,
    "split_summary": SPLIT_SUMMARY_SQL,
    "build_forecast_input": BUILD_FORECAST_INPUT_SQL,
    "entity_predictions": ENTITY_PREDICTIONS_SQL,
    "group_rollup": GROUP_ROLLUP_SQL,
    "risk_thresholds": RISK_THRESHOLDS_SQL,
    "prediction_bounds": PREDICTION_BOUNDS_SQL,
    "risk_level": RISK_LEVEL_SQL,
    "stock_estimate": STOCK_ESTIMATE_SQL,
    "shortage_action": SHORTAGE_ACTION_SQL,
    "playbook_action": PLAYBOOK_ACTION_SQL,
    "allocate_from_scores": ALLOCATE_FROM_SCORES_SQL,
    "filter_forecast": FILTER_FORECAST_SQL,
    "map_points": MAP_POINTS_SQL,
    "forecast_kpis": FORECAST_KPIS_SQL,
    "forecast_domains": FORECAST_DOMAINS_SQL,
    "top_need": TOP_NEED_SQL,
    "forecast_table": FORECAST_TABLE_SQL,
    "priority_list": PRIORITY_LIST_SQL,
    "top_drivers": TOP_DRIVERS_SQL,
    "holdout_errors": HOLDOUT_ERRORS_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "positive_mape": POSITIVE_MAPE_SQL,
    "backtest_model_runs": BACKTEST_MODEL_RUNS_SQL,
    "district_backtest_errors": DISTRICT_BACKTEST_ERRORS_SQL,
    "stream_latest_revisions": STREAM_LATEST_REVISIONS_SQL,
    "merge_panel_revisions": MERGE_PANEL_REVISIONS_SQL,
    "panel_as_known": PANEL_AS_KNOWN_SQL,
    "flood_episodes": FLOOD_EPISODES_SQL,
    "kit_stock_ledger": KIT_STOCK_LEDGER_SQL,
}


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL."""
    return dict(SQL)
