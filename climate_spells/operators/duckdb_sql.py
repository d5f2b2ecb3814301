"""Independent SQL statements of what the series, detection and summary jobs return.

They are written for DuckDB over the input tables registered as views under their
names (``daily_obs``, ``stations``, ``wave_rules``) and serve as executable
specifications: the tests run each one and compare its rows with the Spark job's.
They restate the semantics directly (row-ranking windows, running sums), not the
Spark plans.
"""

from __future__ import annotations

from climate_spells.operators.waves import COLD_WAVE, HEAT_WAVE, WaveRule

# Clean rows with their delivery columns: real dates from 2003-01-01, values in °C.
CLEAN_ROWS_CTE = """
clean_rows AS (
  SELECT * FROM (
    SELECT CAST(STN AS BIGINT) AS station,
           CAST(CASE WHEN YYYYMMDD BETWEEN 10000101 AND 99991231
                     THEN try_strptime(CAST(YYYYMMDD AS VARCHAR), '%Y%m%d') END AS DATE) AS date,
           CAST(TX AS DOUBLE) / 10 AS max_temp_c,
           CAST(TN AS DOUBLE) / 10 AS min_temp_c,
           TX, TN, source_file, line_no, loaded_at
    FROM daily_obs
  ) WHERE date >= DATE '2003-01-01'
)"""


def series_cte(source: str = "daily_obs") -> str:
    """The newest delivery per (station, date), over ``source`` rows."""
    return f"""
series AS (
  SELECT station, date, max_temp_c, min_temp_c, loaded_at FROM (
    SELECT CAST(STN AS BIGINT) AS station,
           CAST(CASE WHEN YYYYMMDD BETWEEN 10000101 AND 99991231
                     THEN try_strptime(CAST(YYYYMMDD AS VARCHAR), '%Y%m%d') END AS DATE) AS date,
           CAST(TX AS DOUBLE) / 10 AS max_temp_c,
           CAST(TN AS DOUBLE) / 10 AS min_temp_c,
           source_file, line_no, loaded_at
    FROM {source}
  ) WHERE date >= DATE '2003-01-01'
  QUALIFY row_number() OVER (PARTITION BY station, date
                             ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
)"""


SERIES_CTE = series_cte()


def _cond(column: str, op: str, threshold: float) -> str:
    return f"({column} {op} {float(threshold)!r})"


def waves_cte(name: str, rule: WaveRule, series: str = "series") -> str:
    """Row-adjacent runs of ``rule`` as CTE ``name`` with the common wave columns."""
    c = _cond(rule.day_column, rule.day_op, rule.day_threshold)
    s = _cond(rule.severe_column, rule.severe_op, rule.severe_threshold)
    return f"""
{name}_flags AS (
  SELECT station, date, max_temp_c, min_temp_c, {c} AS c, {s} AS s FROM {series}
),
{name}_prev AS (
  SELECT *, lag(c, 1, false) OVER (PARTITION BY station ORDER BY date) AS p FROM {name}_flags
),
{name}_labels AS (
  SELECT *, CAST(sum(CAST(c <> p AS INTEGER)) OVER (PARTITION BY station ORDER BY date) AS BIGINT) AS block
  FROM {name}_prev
),
{name} AS (
  SELECT station, block, min(date) AS from_date, max(date) AS to_date,
         CAST(count(*) AS BIGINT) AS duration_days, CAST(count_if(s) AS BIGINT) AS severe_days,
         max(max_temp_c) AS max_temp_c, min(min_temp_c) AS min_temp_c
  FROM {name}_labels WHERE c
  GROUP BY station, block
  HAVING count(*) >= {rule.min_days} AND count_if(s) >= {rule.min_severe_days}
)"""


def calendar_waves_cte(name: str, rule: WaveRule, series: str = "series") -> str:
    c = _cond(rule.day_column, rule.day_op, rule.day_threshold)
    s = _cond(rule.severe_column, rule.severe_op, rule.severe_threshold)
    return f"""
{name}_days AS (
  SELECT station, date, max_temp_c, min_temp_c, {s} AS s,
         date - CAST(row_number() OVER (PARTITION BY station ORDER BY date) AS INTEGER) AS island
  FROM {series} WHERE {c}
),
{name} AS (
  SELECT station, min(date) AS from_date, max(date) AS to_date,
         CAST(count(*) AS BIGINT) AS duration_days, CAST(count_if(s) AS BIGINT) AS severe_days,
         max(max_temp_c) AS max_temp_c, min(min_temp_c) AS min_temp_c
  FROM {name}_days GROUP BY station, island
  HAVING count(*) >= {rule.min_days} AND count_if(s) >= {rule.min_severe_days}
)"""


PUBLISHED_CTE = f"""
{waves_cte("heat", HEAT_WAVE)},
{waves_cte("cold", COLD_WAVE)},
published AS (
  SELECT 'heat' AS kind, station, block, from_date, to_date, duration_days, severe_days, max_temp_c,
         CAST(NULL AS DOUBLE) AS min_temp_c FROM heat
  UNION ALL
  SELECT 'cold' AS kind, station, block, from_date, to_date, duration_days, severe_days, max_temp_c, min_temp_c
  FROM cold
)"""

CLEAN_OBSERVATIONS_SQL = f"WITH {CLEAN_ROWS_CTE} SELECT station, date, max_temp_c, min_temp_c FROM clean_rows"

LATEST_DAILY_SERIES_SQL = f"""WITH {SERIES_CTE}
SELECT station, date, max_temp_c, min_temp_c, timezone('UTC', loaded_at) AS loaded_at FROM series"""

FIRST_OBSERVATION_SQL = f"""WITH {SERIES_CTE}
SELECT station, date, max_temp_c, min_temp_c FROM series ORDER BY station, date LIMIT 1"""

DAY_FLAGS_SQL = f"""WITH {SERIES_CTE}
SELECT station, date, max_temp_c >= 25 AS heat_candidate, max_temp_c < 0 AS cold_candidate,
       max_temp_c >= 30 AS tropical, min_temp_c < -10 AS high_frost
FROM series"""

RUN_LABELS_SQL = f"""WITH {SERIES_CTE}, {waves_cte("heat", HEAT_WAVE)}
SELECT station, date, c AS candidate, p AS prev_candidate, block FROM heat_labels"""

RUN_SUMMARY_SQL = f"""WITH {SERIES_CTE}, {waves_cte("heat", HEAT_WAVE)}
SELECT station, block, min(date) AS from_date, max(date) AS to_date,
       CAST(count(*) AS BIGINT) AS duration_days, CAST(count_if(s) AS BIGINT) AS tropical_days,
       max(max_temp_c) AS max_temp_c, min(min_temp_c) AS min_temp_c
FROM heat_labels WHERE c GROUP BY station, block"""

HEAT_WAVES_SQL = f"""WITH {SERIES_CTE}, {waves_cte("heat", HEAT_WAVE)}
SELECT station, block, from_date, to_date, duration_days, severe_days AS tropical_days, max_temp_c FROM heat"""

COLD_WAVES_SQL = f"""WITH {SERIES_CTE}, {waves_cte("cold", COLD_WAVE)}
SELECT station, block, from_date, to_date, duration_days, severe_days AS high_frost_days, max_temp_c, min_temp_c
FROM cold"""

HEAT_WAVES_CALENDAR_SQL = f"""WITH {SERIES_CTE}, {calendar_waves_cte("heat", HEAT_WAVE)}
SELECT station, from_date, to_date, duration_days, severe_days AS tropical_days, max_temp_c FROM heat"""

COLD_WAVES_CALENDAR_SQL = f"""WITH {SERIES_CTE}, {calendar_waves_cte("cold", COLD_WAVE)}
SELECT station, from_date, to_date, duration_days, severe_days AS high_frost_days, max_temp_c, min_temp_c
FROM cold"""

PUBLISH_WAVES_SQL = f"WITH {SERIES_CTE}, {PUBLISHED_CTE} SELECT * FROM published"

LIST_HEAT_WAVES_SQL = f"""WITH {SERIES_CTE}, {waves_cte("heat", HEAT_WAVE)}
SELECT station, block, from_date, to_date, duration_days, severe_days AS tropical_days, max_temp_c FROM heat
ORDER BY station, from_date LIMIT 1000"""

LIST_COLD_WAVES_SQL = f"""WITH {SERIES_CTE}, {waves_cte("cold", COLD_WAVE)}
SELECT station, block, from_date, to_date, duration_days, severe_days AS high_frost_days, max_temp_c, min_temp_c
FROM cold ORDER BY station, from_date LIMIT 1000"""

STATION_WAVE_LOOKUP_SQL = f"WITH {SERIES_CTE}, {PUBLISHED_CTE} SELECT * FROM published WHERE station = 100"

# Every rule of the rule table, as a join of the series with the (small) rule table.
WAVES_FOR_RULES_SQL = f"""WITH {SERIES_CTE},
flags AS (
  SELECT r.rule_id, r.min_days, r.min_severe_days, s.station, s.date, s.max_temp_c, s.min_temp_c,
         CASE r.day_op
           WHEN '>=' THEN v.day_value >= r.day_threshold WHEN '>' THEN v.day_value > r.day_threshold
           WHEN '<' THEN v.day_value < r.day_threshold WHEN '<=' THEN v.day_value <= r.day_threshold END AS c,
         CASE r.severe_op
           WHEN '>=' THEN v.severe_value >= r.severe_threshold WHEN '>' THEN v.severe_value > r.severe_threshold
           WHEN '<' THEN v.severe_value < r.severe_threshold WHEN '<=' THEN v.severe_value <= r.severe_threshold
         END AS s
  FROM series s CROSS JOIN wave_rules r,
       LATERAL (SELECT CASE r.day_column WHEN 'max_temp_c' THEN s.max_temp_c ELSE s.min_temp_c END AS day_value,
                       CASE r.severe_column WHEN 'max_temp_c' THEN s.max_temp_c ELSE s.min_temp_c END AS severe_value) v
),
prev AS (SELECT *, lag(c, 1, false) OVER (PARTITION BY rule_id, station ORDER BY date) AS p FROM flags),
labels AS (
  SELECT *, CAST(sum(CAST(c <> p AS INTEGER)) OVER (PARTITION BY rule_id, station ORDER BY date) AS BIGINT) AS block
  FROM prev
)
SELECT CAST(rule_id AS BIGINT) AS rule_id, station, block, min(date) AS from_date, max(date) AS to_date,
       CAST(count(*) AS BIGINT) AS duration_days, CAST(count_if(s) AS BIGINT) AS severe_days,
       max(max_temp_c) AS max_temp_c, min(min_temp_c) AS min_temp_c
FROM labels WHERE c
GROUP BY rule_id, station, block, min_days, min_severe_days
HAVING count(*) >= min_days AND count_if(s) >= min_severe_days"""

WAVES_PER_STATION_YEAR_SQL = f"""WITH {SERIES_CTE}, {PUBLISHED_CTE}
SELECT kind, station, CAST(year(from_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS waves,
       CAST(sum(duration_days) AS BIGINT) AS wave_days, CAST(max(duration_days) AS BIGINT) AS longest_days
FROM published GROUP BY kind, station, year(from_date)"""

ANNUAL_WAVE_SUMMARY_SQL = f"""WITH {SERIES_CTE}, {PUBLISHED_CTE}
SELECT kind, CAST(year(from_date) AS INTEGER) AS year, CAST(count(DISTINCT station) AS BIGINT) AS stations,
       CAST(count(*) AS BIGINT) AS waves, avg(duration_days) AS mean_duration_days,
       CASE WHEN kind = 'heat' THEN max(max_temp_c) ELSE min(min_temp_c) END AS peak_temp_c
FROM published GROUP BY kind, year(from_date)"""

LONGEST_HEAT_WAVES_TOP10_SQL = f"""WITH {SERIES_CTE}, {waves_cte("heat", HEAT_WAVE)}
SELECT CAST(row_number() OVER (ORDER BY duration_days DESC, max_temp_c DESC, station, from_date) AS INTEGER) AS rank,
       station, from_date, to_date, duration_days, severe_days AS tropical_days, max_temp_c
FROM heat ORDER BY rank LIMIT 10"""

STATION_WAVE_EXTREMES_SQL = f"""WITH {SERIES_CTE}, {PUBLISHED_CTE}
SELECT kind, station,
       arg_min(from_date, (-duration_days, from_date)) AS longest_from,
       CAST(max(duration_days) AS BIGINT) AS longest_days,
       CASE WHEN kind = 'heat' THEN max(max_temp_c) ELSE min(min_temp_c) END AS extreme_temp_c,
       CAST(count(*) AS BIGINT) AS waves
FROM published GROUP BY kind, station"""

CONCURRENT_WAVE_DAYS_SQL = f"""WITH {SERIES_CTE}, {PUBLISHED_CTE},
days AS (
  SELECT kind, station, CAST(unnest(generate_series(from_date, to_date, INTERVAL 1 DAY)) AS DATE) AS date
  FROM published
)
SELECT kind, date, CAST(count(DISTINCT station) AS BIGINT) AS stations FROM days GROUP BY kind, date"""

PROVINCE_HEAT_WAVE_DAYS_SQL = f"""WITH {SERIES_CTE}, {waves_cte("heat", HEAT_WAVE)}
SELECT s.province, CAST(year(h.from_date) AS INTEGER) AS year, CAST(count(DISTINCT h.station) AS BIGINT) AS stations,
       CAST(count(*) AS BIGINT) AS waves, CAST(sum(h.duration_days) AS BIGINT) AS wave_days
FROM heat h LEFT JOIN stations s ON h.station = s.stn
GROUP BY s.province, year(h.from_date)"""

WAVE_GAPS_SQL = f"""WITH {SERIES_CTE}, {PUBLISHED_CTE},
ordered AS (
  SELECT kind, station, from_date, lag(to_date) OVER (PARTITION BY kind, station ORDER BY from_date) AS prev_to_date
  FROM published
)
SELECT kind, station, from_date, prev_to_date, CAST(from_date - prev_to_date - 1 AS INTEGER) AS gap_days
FROM ordered WHERE prev_to_date IS NOT NULL"""

WAVE_DAY_SERIES_SQL = f"""WITH {SERIES_CTE}, {waves_cte("heat", HEAT_WAVE)}, {waves_cte("cold", COLD_WAVE)}
SELECT s.station, s.date, s.max_temp_c, s.min_temp_c, h.from_date AS heat_from, c.from_date AS cold_from
FROM series s
LEFT JOIN heat h ON h.station = s.station AND s.date BETWEEN h.from_date AND h.to_date
LEFT JOIN cold c ON c.station = s.station AND s.date BETWEEN c.from_date AND c.to_date"""

WAVE_DEFINITION_DIFF_SQL = f"""WITH {SERIES_CTE}, {waves_cte("heat", HEAT_WAVE)},
{calendar_waves_cte("cal", HEAT_WAVE)},
pairs AS (
  SELECT h.station, h.from_date AS row_from, h.to_date AS row_to, c.from_date AS cal_from, c.to_date AS cal_to
  FROM heat h JOIN cal c ON h.station = c.station AND h.from_date <= c.to_date AND c.from_date <= h.to_date
)
SELECT station, 'different' AS status, row_from, row_to, cal_from, cal_to FROM pairs
WHERE row_from <> cal_from OR row_to <> cal_to
UNION ALL
SELECT station, 'row_only', from_date, to_date, NULL, NULL FROM heat h
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.station = h.station AND p.row_from = h.from_date)
UNION ALL
SELECT station, 'calendar_only', NULL, NULL, from_date, to_date FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.station = c.station AND p.cal_from = c.from_date)"""

ENRICHED_HEAT_WAVES_SQL = f"""WITH {SERIES_CTE}, {waves_cte("heat", HEAT_WAVE)}
SELECT h.station, h.block, h.from_date, h.to_date, h.duration_days, h.severe_days AS tropical_days, h.max_temp_c,
       regexp_replace(s.name, '^\\s+|\\s+$', '', 'g') AS name, s.province, s.lat, s.lon
FROM heat h LEFT JOIN stations s ON h.station = s.stn"""

REGIONAL_HEAT_EVENTS_SQL = f"""WITH RECURSIVE {SERIES_CTE}, {waves_cte("heat", HEAT_WAVE)},
waves AS (
  SELECT row_number() OVER (ORDER BY h.station, h.from_date) AS wave, h.*, radians(s.lat) AS lat, radians(s.lon) AS lon
  FROM heat h LEFT JOIN stations s ON h.station = s.stn
),
links AS (
  SELECT a.wave AS a, b.wave AS b FROM waves a JOIN waves b ON a.from_date <= b.to_date AND b.from_date <= a.to_date
  WHERE 2 * 6371 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 200
),
reached AS (
  SELECT wave AS a, wave AS b FROM waves UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
),
events AS (SELECT a AS wave, min(b) AS event FROM reached GROUP BY a)
SELECT CAST(arg_min(station, (from_date, station)) AS BIGINT) AS first_station, min(from_date) AS from_date, max(to_date) AS to_date,
       list_sort(list(DISTINCT station)) AS stations, CAST(count(*) AS BIGINT) AS waves,
       CAST(sum(duration_days) AS BIGINT) AS wave_days, max(max_temp_c) AS max_temp_c
FROM waves JOIN events USING (wave) GROUP BY event"""

MONTHLY_STATION_SUMMARY_SQL = f"""WITH {SERIES_CTE}
SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS days, avg(max_temp_c) AS mean_max_c, avg(min_temp_c) AS mean_min_c,
       max(max_temp_c) AS highest_max_c, min(min_temp_c) AS lowest_min_c,
       CAST(count_if(max_temp_c >= 30) AS BIGINT) AS tropical_days, CAST(count_if(min_temp_c < 0) AS BIGINT) AS frost_days
FROM series GROUP BY station, year(date), month(date)"""

DAILY_CLIMATOLOGY_SQL = f"""WITH {SERIES_CTE}
SELECT station, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       CAST(count(*) AS BIGINT) AS years, avg(max_temp_c) AS mean_max_c, avg(min_temp_c) AS mean_min_c
FROM series GROUP BY station, month(date), day(date)"""

YEARLY_HOTTEST_DAY_SQL = f"""WITH {SERIES_CTE}
SELECT station, CAST(year(date) AS INTEGER) AS year,
       arg_min(date, (-max_temp_c, date)) FILTER (WHERE max_temp_c IS NOT NULL) AS hottest_date,
       max(max_temp_c) AS hottest_c,
       arg_min(date, (min_temp_c, date)) FILTER (WHERE min_temp_c IS NOT NULL) AS coldest_date,
       min(min_temp_c) AS coldest_c
FROM series GROUP BY station, year(date) HAVING count(max_temp_c) > 0"""

TEMPERATURE_THRESHOLD_DAYS_SQL = f"""WITH {SERIES_CTE}
SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS days,
       CAST(count_if(max_temp_c >= 25) AS BIGINT) AS summer_days, CAST(count_if(max_temp_c >= 30) AS BIGINT) AS tropical_days,
       CAST(count_if(max_temp_c < 0) AS BIGINT) AS ice_days, CAST(count_if(min_temp_c < -10) AS BIGINT) AS high_frost_days
FROM series GROUP BY station, year(date)"""

STATION_COVERAGE_SQL = f"""WITH {SERIES_CTE}
SELECT station, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS BIGINT) AS days_present,
       CAST((max(date) - min(date) + 1) - count(*) AS BIGINT) AS days_missing,
       CAST(count_if(max_temp_c IS NULL) AS BIGINT) AS null_max_days,
       CAST(count_if(min_temp_c IS NULL) AS BIGINT) AS null_min_days
FROM series GROUP BY station"""

REPEATED_OBSERVATIONS_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT station, date, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT source_file) AS BIGINT) AS n_sources,
       count(DISTINCT (COALESCE(CAST(TX AS VARCHAR), 'null'), COALESCE(CAST(TN AS VARCHAR), 'null'))) > 1 AS conflicting
FROM clean_rows GROUP BY station, date HAVING count(*) > 1"""

INVALID_DATE_ROWS_SQL = """
SELECT DISTINCT ON (source_file, line_no) STN, YYYYMMDD, source_file, line_no, timezone('UTC', loaded_at) AS loaded_at,
       CASE WHEN YYYYMMDD IS NULL THEN 'missing' ELSE 'invalid' END AS reason
FROM daily_obs
WHERE CASE WHEN YYYYMMDD BETWEEN 10000101 AND 99991231
           THEN try_strptime(CAST(YYYYMMDD AS VARCHAR), '%Y%m%d') END IS NULL"""

INCONSISTENT_EXTREMES_SQL = f"""WITH {SERIES_CTE}
SELECT station, date, max_temp_c, min_temp_c,
       CASE WHEN max_temp_c = -999.9 OR min_temp_c = -999.9 THEN 'sentinel' ELSE 'max_below_min' END AS issue
FROM series
WHERE max_temp_c = -999.9 OR min_temp_c = -999.9 OR max_temp_c < min_temp_c"""

CORRECTION_REPORT_SQL = f"""WITH {CLEAN_ROWS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station, date ORDER BY loaded_at, source_file, line_no) AS first_rank,
         row_number() OVER (PARTITION BY station, date ORDER BY loaded_at DESC, source_file DESC, line_no DESC) AS last_rank
  FROM clean_rows
),
days AS (
  SELECT station, date,
         max(CASE WHEN first_rank = 1 THEN TX END) AS first_tx, max(CASE WHEN first_rank = 1 THEN TN END) AS first_tn,
         max(CASE WHEN last_rank = 1 THEN TX END) AS last_tx, max(CASE WHEN last_rank = 1 THEN TN END) AS last_tn,
         count(DISTINCT source_file) AS n_sources
  FROM ranked GROUP BY station, date
)
SELECT station, date, CAST(first_tx AS DOUBLE) / 10 AS first_max_temp_c, CAST(last_tx AS DOUBLE) / 10 AS latest_max_temp_c,
       CAST(first_tn AS DOUBLE) / 10 AS first_min_temp_c, CAST(last_tn AS DOUBLE) / 10 AS latest_min_temp_c,
       CAST(n_sources - 1 AS BIGINT) AS revisions
FROM days WHERE first_tx IS DISTINCT FROM last_tx OR first_tn IS DISTINCT FROM last_tn"""

DATA_FRESHNESS_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT station, max(date) AS last_date, timezone('UTC', max(loaded_at)) AS last_loaded_at,
       CAST(CAST(timezone('UTC', max(loaded_at)) AS DATE) - max(date) AS INTEGER) AS lag_days
FROM clean_rows GROUP BY station"""

UNREGISTERED_STATIONS_SQL = """
SELECT 'unregistered' AS side, STN AS station, CAST(count(*) AS BIGINT) AS rows FROM daily_obs
WHERE STN NOT IN (SELECT stn FROM stations) GROUP BY STN
UNION ALL
SELECT 'silent', stn, CAST(0 AS BIGINT) FROM stations WHERE stn NOT IN (SELECT STN FROM daily_obs)"""

HEAT_WAVES_AS_OF_SQL = f"""WITH as_of_rows AS (SELECT * FROM daily_obs WHERE loaded_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
{series_cte("as_of_rows")}, {waves_cte("heat", HEAT_WAVE)}
SELECT station, block, from_date, to_date, duration_days, severe_days AS tropical_days, max_temp_c FROM heat"""

WAVE_CHANGES_BETWEEN_LOADS_SQL = f"""WITH
t1_rows AS (SELECT * FROM daily_obs WHERE loaded_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
t2_rows AS (SELECT * FROM daily_obs WHERE loaded_at <= TIMESTAMPTZ '2027-01-09 00:00:00+00'),
{series_cte("t1_rows").replace("series AS", "series1 AS", 1)},
{series_cte("t2_rows").replace("series AS", "series2 AS", 1)},
{waves_cte("old", HEAT_WAVE, "series1")},
{waves_cte("new", HEAT_WAVE, "series2")}
SELECT COALESCE(o.station, n.station) AS station, COALESCE(o.from_date, n.from_date) AS from_date,
       CASE WHEN o.station IS NULL THEN 'added' WHEN n.station IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.to_date AS old_to_date, n.to_date AS new_to_date,
       o.duration_days AS old_duration_days, n.duration_days AS new_duration_days,
       o.max_temp_c AS old_max_temp_c, n.max_temp_c AS new_max_temp_c
FROM old o FULL OUTER JOIN new n ON o.station = n.station AND o.from_date = n.from_date
WHERE o.station IS NULL OR n.station IS NULL
   OR o.to_date IS DISTINCT FROM n.to_date OR o.duration_days IS DISTINCT FROM n.duration_days
   OR o.severe_days IS DISTINCT FROM n.severe_days OR o.max_temp_c IS DISTINCT FROM n.max_temp_c"""

RULE_WAVE_DAYS_SQL = f"""WITH rule_waves AS ({WAVES_FOR_RULES_SQL}), {SERIES_CTE}
SELECT w.rule_id, s.station, s.date, w.from_date
FROM rule_waves w JOIN series s ON s.station = w.station AND s.date BETWEEN w.from_date AND w.to_date"""

LATE_DELIVERIES_SQL = f"""WITH {CLEAN_ROWS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station, date
                               ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1 AS current
  FROM clean_rows
),
per_file AS (
  SELECT source_file, CAST(count(DISTINCT station) AS BIGINT) AS stations, min(date) AS first_date,
         max(date) AS last_date, max(loaded_at) AS loaded_at, CAST(count(*) AS BIGINT) AS rows,
         CAST(count_if(current) AS BIGINT) AS current_rows
  FROM ranked GROUP BY source_file
)
SELECT source_file, stations, first_date, last_date, timezone('UTC', loaded_at) AS loaded_at,
       CAST(CAST(timezone('UTC', loaded_at) AS DATE) - last_date AS INTEGER) AS lag_days, rows, current_rows
FROM per_file WHERE CAST(timezone('UTC', loaded_at) AS DATE) - last_date >= 14"""

# Thresholds by counting the pool's values that don't exceed each; spells by date minus rank.
SPELL_DURATION_INDEX_SQL = f"""WITH {SERIES_CTE},
pools AS (
  SELECT station, strftime(date + CAST(away AS INTEGER), '%m%d') AS day, max_temp_c, min_temp_c
  FROM series, range(-2, 3) AS t(away)
),
warm_limits AS (
  SELECT station, day, min(max_temp_c) AS warm_above FROM (
    SELECT *, count(*) OVER (PARTITION BY station, day ORDER BY max_temp_c) AS below,
           count(*) OVER (PARTITION BY station, day) AS n
    FROM pools WHERE max_temp_c IS NOT NULL
  ) WHERE 10 * below >= 9 * n GROUP BY ALL
),
cold_limits AS (
  SELECT station, day, min(min_temp_c) AS cold_below FROM (
    SELECT *, count(*) OVER (PARTITION BY station, day ORDER BY min_temp_c) AS below,
           count(*) OVER (PARTITION BY station, day) AS n
    FROM pools WHERE min_temp_c IS NOT NULL
  ) WHERE 10 * below >= n GROUP BY ALL
),
outside AS (
  SELECT 'warm' AS kind, s.station, s.date FROM series s
  JOIN warm_limits l ON l.station = s.station AND l.day = strftime(s.date, '%m%d') WHERE max_temp_c > warm_above
  UNION ALL
  SELECT 'cold', s.station, s.date FROM series s
  JOIN cold_limits l ON l.station = s.station AND l.day = strftime(s.date, '%m%d') WHERE min_temp_c < cold_below
),
islands AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY kind, station ORDER BY date) AS INTEGER) AS island FROM outside
),
spell_days AS (
  SELECT kind, station, date FROM islands QUALIFY count(*) OVER (PARTITION BY kind, station, island) >= 6
)
SELECT s.station, CAST(year(s.date) AS INTEGER) AS year, count(*) AS days,
       count(w.date) AS warm_spell_days, count(c.date) AS cold_spell_days
FROM series s
LEFT JOIN spell_days w ON w.kind = 'warm' AND w.station = s.station AND w.date = s.date
LEFT JOIN spell_days c ON c.kind = 'cold' AND c.station = s.station AND c.date = s.date
GROUP BY 1, 2"""

# Every late delivery's stations are rebuilt whole, before and after it, under a station key
# that names the delivery and the state.
LATE_DELIVERY_WAVE_CHANGES_SQL = f"""WITH {CLEAN_ROWS_CTE},
deliveries AS (SELECT source_file, max(loaded_at) AS landed_at FROM daily_obs GROUP BY source_file),
dated AS (SELECT r.*, d.landed_at FROM clean_rows r JOIN deliveries d USING (source_file)),
late AS (
  SELECT source_file AS file, landed_at AS landed, unnest(list_distinct(list(station))) AS number
  FROM dated GROUP BY source_file, landed_at
  HAVING CAST(timezone('UTC', landed_at) AS DATE) - max(date) >= 14
),
series AS (
  SELECT {{'file': file, 'landed': landed, 'number': number, 'after': after}} AS station, date, max_temp_c, min_temp_c
  FROM late JOIN dated ON station = number AND (landed_at < landed OR (landed_at = landed AND source_file <= file)),
       (VALUES (true), (false)) AS states(after)
  WHERE after OR source_file <> file
  QUALIFY row_number() OVER (PARTITION BY file, number, after, date
                             ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
), {PUBLISHED_CTE},
states AS (SELECT kind, station.file AS file, station.landed AS landed, station.number AS number,
                  station.after AS after, from_date, to_date, duration_days AS days FROM published),
compared AS (
  SELECT a.*, (SELECT max(b.days) FROM states b
               WHERE b.file = a.file AND b.number = a.number AND b.kind = a.kind AND b.after <> a.after
                 AND b.from_date <= a.to_date AND a.from_date <= b.to_date) AS other_days
  FROM states a
)
SELECT file AS source_file, timezone('UTC', landed) AS landed_at, kind, number AS station, from_date, to_date,
       CASE WHEN NOT after THEN 'removed' WHEN other_days IS NULL THEN 'created' ELSE 'extended' END AS change,
       CASE WHEN after THEN other_days ELSE days END AS old_duration_days,
       CASE WHEN after THEN days END AS new_duration_days
FROM compared WHERE other_days IS NULL OR (after AND days > other_days)"""

# Without the p-value, as DuckDB has no normal distribution.
WAVE_DAY_TRENDS_SQL = f"""WITH {SERIES_CTE}, {PUBLISHED_CTE},
counted AS (
  SELECT kind, station, year(date) AS year FROM series, (VALUES ('heat'), ('cold')) AS kinds(kind)
  GROUP BY ALL HAVING count(*) >= 330
),
yearly AS (
  SELECT c.kind, c.station, c.year, coalesce(sum(duration_days), 0) AS days
  FROM counted c LEFT JOIN published p ON p.kind = c.kind AND p.station = c.station AND year(from_date) = c.year
  GROUP BY ALL
)
SELECT a.kind, a.station, CAST(count(DISTINCT a.year) AS BIGINT) AS years,
       CAST(coalesce(sum(sign(b.days - a.days)), 0) AS BIGINT) AS score,
       median((b.days - a.days) / (b.year - a.year)) AS slope
FROM yearly a LEFT JOIN yearly b ON a.kind = b.kind AND a.station = b.station AND b.year > a.year
GROUP BY a.kind, a.station"""

# All pairs of equal days, joined where they follow each other at the same distance.
COPIED_STRETCHES_SQL = f"""WITH {SERIES_CTE},
pairs AS (
  SELECT a.station, a.date, b.station AS other_station, b.date - a.date AS shift, a.max_temp_c AS high, a.min_temp_c AS low
  FROM series a JOIN series b ON a.max_temp_c IS NOT DISTINCT FROM b.max_temp_c AND a.min_temp_c IS NOT DISTINCT FROM b.min_temp_c
  WHERE a.station < b.station OR (a.station = b.station AND a.date < b.date)
),
islands AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY station, other_station, shift ORDER BY date) AS INTEGER) AS island FROM pairs
)
SELECT station, min(date) AS from_date, other_station, CAST(min(date) + CAST(shift AS INTEGER) AS DATE) AS other_from_date,
       CAST(count(*) AS BIGINT) AS days
FROM islands GROUP BY station, other_station, shift, island
HAVING count(*) >= 30 AND count(DISTINCT {{'high': high, 'low': low}}) >= 10"""
