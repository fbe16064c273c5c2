"""DuckDB SQL stating what several queries return, over the raw tables as views.

Each constant computes one query's result from the tables named like the
raw Parquet files.  The test suite runs them in DuckDB and compares their rows
with the Spark jobs; they are a second, independent statement of the rules,
not part of any job.
"""

MEASUREMENT_LIST = "ndvi_ne, ndvi_nw, ndvi_se, ndvi_sw, precipitation_amt_mm, reanalysis_air_temp_k, reanalysis_avg_temp_k, reanalysis_dew_point_temp_k, reanalysis_max_air_temp_k, reanalysis_min_air_temp_k, reanalysis_precip_amt_kg_per_m2, reanalysis_relative_humidity_percent, reanalysis_sat_precip_amt_mm, reanalysis_specific_humidity_g_per_kg, reanalysis_tdtr_k, station_avg_temp_c, station_diur_temp_rng_c, station_max_temp_c, station_min_temp_c, station_precip_mm"

# Calendar: week k (0..51) of year Y starts on 1 January Y + 7k days, keyed by Y and its ISO week.
CALENDAR_CTE = """
calendar AS (
  SELECT y AS year, CAST(weekofyear(d) AS INTEGER) AS weekofyear, d AS week_start_date,
         y * 52 + k AS week_ordinal
  FROM (SELECT y, k, CAST(make_date(CAST(y AS INTEGER), 1, 1) + CAST(7 * k AS INTEGER) AS DATE) AS d
        FROM range(1900, 2101) a(y), range(52) b(k))
)"""


def clean_feed_ctes(table: str, prefix: str) -> str:
    """CTEs <prefix>_tagged (raw rows with reason) and <prefix>_clean (latest valid per key)."""
    return f"""
{prefix}_parsed AS (
  SELECT *, CASE WHEN regexp_full_match(week_start_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                 THEN CAST(try_strptime(week_start_date, '%Y-%m-%d') AS DATE) END AS d
  FROM {table}
), {prefix}_tagged AS (
  SELECT p.*, CASE WHEN p.week_start_date IS NULL THEN 'null_date'
                   WHEN p.d IS NULL THEN 'bad_date'
                   WHEN c.week_start_date IS NULL THEN 'date_mismatch' END AS reason
  FROM {prefix}_parsed p
  LEFT JOIN calendar c ON c.week_start_date = p.d AND c.year = p.year AND c.weekofyear = p.weekofyear
), {prefix}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, year, weekofyear ORDER BY received_at DESC) AS rn
  FROM {prefix}_tagged WHERE reason IS NULL
), {prefix}_clean AS (
  SELECT city, region, year, weekofyear, d AS week_start_date,
    CASE WHEN isnan(ndvi_ne) THEN NULL ELSE ndvi_ne END AS ndvi_ne,
    CASE WHEN isnan(ndvi_nw) THEN NULL ELSE ndvi_nw END AS ndvi_nw,
    CASE WHEN isnan(ndvi_se) THEN NULL ELSE ndvi_se END AS ndvi_se,
    CASE WHEN isnan(ndvi_sw) THEN NULL ELSE ndvi_sw END AS ndvi_sw,
    CASE WHEN isnan(precipitation_amt_mm) THEN NULL ELSE precipitation_amt_mm END AS precipitation_amt_mm,
    CASE WHEN isnan(reanalysis_air_temp_k) THEN NULL ELSE reanalysis_air_temp_k END AS reanalysis_air_temp_k,
    CASE WHEN isnan(reanalysis_avg_temp_k) THEN NULL ELSE reanalysis_avg_temp_k END AS reanalysis_avg_temp_k,
    CASE WHEN isnan(reanalysis_dew_point_temp_k) THEN NULL ELSE reanalysis_dew_point_temp_k END AS reanalysis_dew_point_temp_k,
    CASE WHEN isnan(reanalysis_max_air_temp_k) THEN NULL ELSE reanalysis_max_air_temp_k END AS reanalysis_max_air_temp_k,
    CASE WHEN isnan(reanalysis_min_air_temp_k) THEN NULL ELSE reanalysis_min_air_temp_k END AS reanalysis_min_air_temp_k,
    CASE WHEN isnan(reanalysis_precip_amt_kg_per_m2) THEN NULL ELSE reanalysis_precip_amt_kg_per_m2 END AS reanalysis_precip_amt_kg_per_m2,
    CASE WHEN isnan(reanalysis_relative_humidity_percent) THEN NULL ELSE reanalysis_relative_humidity_percent END AS reanalysis_relative_humidity_percent,
    CASE WHEN isnan(reanalysis_sat_precip_amt_mm) THEN NULL ELSE reanalysis_sat_precip_amt_mm END AS reanalysis_sat_precip_amt_mm,
    CASE WHEN isnan(reanalysis_specific_humidity_g_per_kg) THEN NULL ELSE reanalysis_specific_humidity_g_per_kg END AS reanalysis_specific_humidity_g_per_kg,
    CASE WHEN isnan(reanalysis_tdtr_k) THEN NULL ELSE reanalysis_tdtr_k END AS reanalysis_tdtr_k,
    CASE WHEN isnan(station_avg_temp_c) THEN NULL ELSE station_avg_temp_c END AS station_avg_temp_c,
    CASE WHEN isnan(station_diur_temp_rng_c) THEN NULL ELSE station_diur_temp_rng_c END AS station_diur_temp_rng_c,
    CASE WHEN isnan(station_max_temp_c) THEN NULL ELSE station_max_temp_c END AS station_max_temp_c,
    CASE WHEN isnan(station_min_temp_c) THEN NULL ELSE station_min_temp_c END AS station_min_temp_c,
    CASE WHEN isnan(station_precip_mm) THEN NULL ELSE station_precip_mm END AS station_precip_mm,
    received_at
  FROM {prefix}_ranked WHERE rn = 1
)"""


CASES_CTES = """
cases_tagged AS (
  SELECT lower(regexp_replace(k.city, '^\\s+|\\s+$', '', 'g')) AS city, k.year, k.weekofyear, k.total_cases, k.reported_at,
         CASE WHEN k.total_cases IS NULL THEN 'null_cases'
              WHEN k.total_cases < 0 THEN 'negative_cases'
              WHEN c.week_start_date IS NULL THEN 'bad_week' END AS reason
  FROM case_counts k LEFT JOIN calendar c ON c.year = k.year AND c.weekofyear = k.weekofyear
), cases_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, year, weekofyear ORDER BY reported_at DESC, total_cases DESC) AS rn
  FROM cases_tagged WHERE reason IS NULL
), cases_clean AS (
  SELECT city, year, weekofyear, total_cases, reported_at FROM cases_ranked WHERE rn = 1
)"""

BASE = "WITH " + CALENDAR_CTE + "," + clean_feed_ctes("weather_weekly", "w") + "," + clean_feed_ctes("scoring_weekly", "s") + "," + CASES_CTES

JOINED_CTE = """, joined AS (
  SELECT COALESCE(w.city, l.city) AS city, COALESCE(w.year, l.year) AS year, COALESCE(w.weekofyear, l.weekofyear) AS weekofyear,
         w.week_start_date, """ + ", ".join(f"w.{m}" for m in MEASUREMENT_LIST.split(", ")) + """, l.total_cases
  FROM w_clean w FULL OUTER JOIN cases_clean l ON w.city = l.city AND w.year = l.year AND w.weekofyear = l.weekofyear
), sparse_dropped AS (
  SELECT * FROM joined WHERE (""" + " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in ["city", "year", "weekofyear", "week_start_date"] + MEASUREMENT_LIST.split(", ") + ["total_cases"]) + """) >= 20
)"""

CLEAN_WEATHER_SQL = BASE + " SELECT * FROM w_clean"
CLEAN_SCORING_SQL = BASE + " SELECT * FROM s_clean"
CLEAN_CASES_SQL = BASE + " SELECT * FROM cases_clean"

QUARANTINE_REPORT_SQL = BASE + """
SELECT 'weather_weekly' AS source, reason, count(*) AS rows, count(DISTINCT (city, year, weekofyear)) AS city_weeks
FROM w_tagged WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'scoring_weekly', reason, count(*), count(DISTINCT (city, year, weekofyear)) FROM s_tagged WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'case_counts', reason, count(*), count(DISTINCT (city, year, weekofyear)) FROM cases_tagged WHERE reason IS NOT NULL GROUP BY reason
"""

TEMPLATE_KEY_CHECK_SQL = BASE + """
, slots AS (SELECT city, year, weekofyear, count(*) AS n FROM forecast_slots GROUP BY ALL)
SELECT city, year, weekofyear, 'no_features' AS problem FROM slots t
  WHERE NOT EXISTS (SELECT 1 FROM s_clean s WHERE s.city = t.city AND s.year = t.year AND s.weekofyear = t.weekofyear)
UNION ALL
SELECT city, year, weekofyear, 'no_slot' FROM s_clean s
  WHERE NOT EXISTS (SELECT 1 FROM slots t WHERE s.city = t.city AND s.year = t.year AND s.weekofyear = t.weekofyear)
UNION ALL
SELECT city, year, weekofyear, 'repeated_slot' FROM slots WHERE n > 1
"""

FEATURE_LABEL_OUTER_JOIN_SQL = BASE + JOINED_CTE + " SELECT * FROM joined"
DROP_SPARSE_ROWS_SQL = BASE + JOINED_CTE + " SELECT * FROM sparse_dropped"

CITY_ROW_COUNTS_SQL = BASE + JOINED_CTE + """
SELECT city, count(*) AS rows, count(total_cases) AS labelled_rows FROM sparse_dropped GROUP BY city"""

FEATURES_MISSING_LABELS_SQL = BASE + """
SELECT city, year, weekofyear, week_start_date FROM w_clean w
WHERE NOT EXISTS (SELECT 1 FROM cases_clean l WHERE l.city = w.city AND l.year = w.year AND l.weekofyear = w.weekofyear)"""

LABEL_COVERAGE_SQL = BASE + """
, k AS (
  SELECT COALESCE(w.city, l.city) AS city, w.city IS NOT NULL AS f, l.city IS NOT NULL AS lab
  FROM (SELECT city, year, weekofyear FROM w_clean) w
  FULL OUTER JOIN (SELECT city, year, weekofyear FROM cases_clean) l USING (city, year, weekofyear)
)
SELECT city, count(*) FILTER (WHERE f) AS feature_weeks, count(*) FILTER (WHERE lab) AS label_weeks,
       count(*) FILTER (WHERE f AND lab) AS both_weeks, count(*) FILTER (WHERE f AND NOT lab) AS feature_only,
       count(*) FILTER (WHERE lab AND NOT f) AS label_only
FROM k GROUP BY city"""

WEEK_GAP_CHECK_SQL = BASE + """
, span AS (SELECT city, min(week_start_date) AS first_week, max(week_start_date) AS last_week, count(*) AS present_weeks FROM w_clean GROUP BY city)
SELECT city, first_week, last_week,
       (SELECT count(*) FROM calendar c WHERE c.week_start_date BETWEEN span.first_week AND span.last_week) AS expected_weeks,
       present_weeks,
       (SELECT count(*) FROM calendar c WHERE c.week_start_date BETWEEN span.first_week AND span.last_week) - present_weeks AS missing_weeks
FROM span"""

IMPUTE_MEAN_GLOBAL_SQL = BASE + """
SELECT city, year, weekofyear, week_start_date, """ + ", ".join(f"COALESCE({m}, avg({m}) OVER ()) AS {m}" for m in MEASUREMENT_LIST.split(", ")) + """
FROM w_clean"""

IMPUTE_MEAN_BY_CITY_SQL = BASE + """
SELECT city, year, weekofyear, week_start_date, """ + ", ".join(f"COALESCE({m}, avg({m}) OVER (PARTITION BY city)) AS {m}" for m in MEASUREMENT_LIST.split(", ")) + """
FROM w_clean"""

POOLED_TRAINING_TABLE_SQL = BASE + JOINED_CTE + """
SELECT city, year, weekofyear, week_start_date, """ + ", ".join(f"COALESCE({m}, avg({m}) OVER ()) AS {m}" for m in MEASUREMENT_LIST.split(", ")) + """,
       COALESCE(CAST(total_cases AS DOUBLE), avg(total_cases) OVER ()) AS total_cases
FROM sparse_dropped"""

MEAN_BASELINE_ERRORS_SQL = "WITH pooled AS (" + POOLED_TRAINING_TABLE_SQL + """)
SELECT count(*) AS rows, avg(total_cases) AS prediction,
       avg(abs(total_cases - (SELECT avg(total_cases) FROM pooled))) AS mae,
       sqrt(avg(pow(total_cases - (SELECT avg(total_cases) FROM pooled), 2))) AS rmse
FROM pooled"""

MEAN_BASELINE_BY_CITY_SQL = BASE + JOINED_CTE + """
, m AS (SELECT city, total_cases, avg(total_cases) OVER (PARTITION BY city) AS p FROM sparse_dropped WHERE total_cases IS NOT NULL)
SELECT city, count(*) AS rows, any_value(p) AS prediction, avg(abs(total_cases - p)) AS mae, sqrt(avg(pow(total_cases - p, 2))) AS rmse
FROM m GROUP BY city"""

FORWARD_FILL_BY_CITY_SQL = BASE + JOINED_CTE + """
SELECT city, year, weekofyear, week_start_date, """ + ", ".join(f"last_value({m} IGNORE NULLS) OVER w AS {m}" for m in MEASUREMENT_LIST.split(", ") + ["total_cases"]) + """
FROM sparse_dropped
WINDOW w AS (PARTITION BY city ORDER BY week_start_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

FORWARD_FILL_ACROSS_CITIES_SQL = BASE + JOINED_CTE + """
SELECT city, year, weekofyear, week_start_date, """ + ", ".join(f"last_value({m} IGNORE NULLS) OVER w AS {m}" for m in MEASUREMENT_LIST.split(", ") + ["total_cases"]) + """
FROM sparse_dropped
WINDOW w AS (ORDER BY CAST(city AS BLOB), week_start_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

MOVING_AVERAGE_5_SQL = BASE + """
SELECT city, year, weekofyear, week_start_date,
  CASE WHEN count(station_avg_temp_c) OVER w = 5 THEN avg(station_avg_temp_c) OVER w END AS station_avg_temp_c_mv_avg,
  CASE WHEN count(precipitation_amt_mm) OVER w = 5 THEN avg(precipitation_amt_mm) OVER w END AS precipitation_amt_mm_mv_avg
FROM w_clean
WINDOW w AS (PARTITION BY city ORDER BY week_start_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

ROLLING_MEAN_STD_3_SQL = BASE + """
SELECT city, year, weekofyear, week_start_date, """ + ", ".join(f"CASE WHEN count({m}) OVER w = 3 THEN avg({m}) OVER w END AS rolling_mean_{m}" for m in MEASUREMENT_LIST.split(", ")[1:]) + ", " + ", ".join(f"CASE WHEN count({m}) OVER w = 3 THEN stddev_samp({m}) OVER w END AS rolling_std_{m}" for m in MEASUREMENT_LIST.split(", ")[1:]) + """
FROM w_clean
WINDOW w AS (PARTITION BY city ORDER BY week_start_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

CUMULATIVE_MOVING_AVERAGE_SQL = BASE + """
SELECT city, year, weekofyear, week_start_date,
  CASE WHEN count(*) OVER r = count(precipitation_amt_mm) OVER r THEN
    CASE WHEN row_number() OVER o < 3 THEN sum(precipitation_amt_mm) OVER r ELSE avg(precipitation_amt_mm) OVER t END END AS value
FROM w_clean
WINDOW o AS (PARTITION BY city ORDER BY week_start_date),
       r AS (PARTITION BY city ORDER BY week_start_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       t AS (PARTITION BY city ORDER BY week_start_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

SMOOTH_CASE_SERIES_SQL = BASE + """
, dated AS (SELECT l.*, c.week_start_date FROM cases_clean l JOIN calendar c USING (year, weekofyear))
SELECT city, year, weekofyear, total_cases,
  CASE WHEN row_number() OVER o < 3 THEN total_cases ELSE CAST(trunc(avg(total_cases) OVER t) AS BIGINT) END AS smoothed
FROM dated
WINDOW o AS (PARTITION BY city ORDER BY week_start_date),
       t AS (PARTITION BY city ORDER BY week_start_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

QUARTER_FLAGS_SQL = BASE + """
SELECT city, year, weekofyear, week_start_date,
  CAST(month(week_start_date) BETWEEN 1 AND 3 AS INTEGER) AS quarter_1, CAST(month(week_start_date) BETWEEN 4 AND 6 AS INTEGER) AS quarter_2,
  CAST(month(week_start_date) BETWEEN 7 AND 9 AS INTEGER) AS quarter_3, CAST(month(week_start_date) BETWEEN 10 AND 12 AS INTEGER) AS quarter_4
FROM w_clean"""

RECOVER_WEEK_DATES_SQL = "WITH " + CALENDAR_CTE + """
SELECT f.city, f.year, f.weekofyear, c.week_start_date,
       CAST(row_number() OVER (PARTITION BY f.city ORDER BY c.week_start_date) AS INTEGER) AS week_rank
FROM forecast_slots f LEFT JOIN calendar c ON c.year = f.year AND c.weekofyear = f.weekofyear"""

REGION_WEEKLY_CASES_SQL = BASE + """
, regions_of AS (SELECT DISTINCT city, region FROM w_clean)
SELECT r.region, l.year, l.weekofyear, any_value(c.week_start_date) AS week_start_date, count(*) AS cities, sum(l.total_cases) AS total_cases
FROM cases_clean l JOIN regions_of r USING (city) JOIN calendar c USING (year, weekofyear)
GROUP BY r.region, l.year, l.weekofyear"""

REGION_CASE_SUMMARY_SQL = BASE + """
, regions_of AS (SELECT DISTINCT city, region FROM w_clean),
per AS (SELECT region, count(DISTINCT city) AS cities, count(*) AS city_weeks, sum(total_cases) AS cases
        FROM cases_clean JOIN regions_of USING (city) GROUP BY region)
SELECT g.region, g.region_name, g.country, COALESCE(per.cities, 0) AS cities, COALESCE(per.city_weeks, 0) AS city_weeks,
       COALESCE(per.cases, 0) AS total_cases, per.cases / per.city_weeks AS mean_weekly_cases
FROM regions g LEFT JOIN per USING (region)"""

CASE_REVISION_REPORT_SQL = BASE + """
, valid AS (SELECT DISTINCT city, year, weekofyear, total_cases, reported_at FROM cases_tagged WHERE reason IS NULL),
per_week AS (
  SELECT city, year, weekofyear, count(*) AS reports,
         arg_min(total_cases, (reported_at, total_cases)) AS first,
         arg_max(total_cases, (reported_at, total_cases)) AS final
  FROM valid GROUP BY ALL
)
SELECT city, count(*) AS weeks, count(*) FILTER (WHERE reports >= 2) AS revised_weeks,
       count(*) FILTER (WHERE final <> first) AS changed_weeks, sum(final - first) AS net_change
FROM per_week GROUP BY city"""

FEED_LATENESS_REPORT_SQL = BASE + """
, d AS (
  SELECT city, epoch(received_at) - epoch(CAST(d + 7 AS TIMESTAMP)) AS delay
  FROM w_parsed WHERE d IS NOT NULL
)
SELECT city, count(*) AS rows, count(*) FILTER (WHERE delay > 14 * 86400) AS late_rows,
       max(delay) / 86400.0 AS max_delay_days, count(*) FILTER (WHERE delay > 14 * 86400) / count(*) AS late_share
FROM d GROUP BY city"""

SCORING_CONTINUITY_CHECK_SQL = BASE + """
, t AS (SELECT city, max(week_start_date) AS last_training_week FROM w_clean GROUP BY city),
s AS (SELECT city, min(week_start_date) AS first_scoring_week, count(*) AS scoring_weeks FROM s_clean GROUP BY city)
SELECT COALESCE(t.city, s.city) AS city, last_training_week, first_scoring_week, scoring_weeks,
  CASE WHEN last_training_week IS NOT NULL AND first_scoring_week IS NOT NULL THEN
    (SELECT count(*) FROM calendar c WHERE c.week_start_date > t.last_training_week AND c.week_start_date < s.first_scoring_week) END AS gap_weeks,
  first_scoring_week <= last_training_week AS overlap
FROM t FULL OUTER JOIN s ON t.city = s.city"""

MEASUREMENT_PROFILE_BY_CITY_SQL = BASE + """
, long AS (""" + " UNION ALL ".join(f"SELECT city, '{m}' AS measurement, {m} AS value FROM w_clean" for m in MEASUREMENT_LIST.split(", ")) + """)
SELECT city, measurement, count(value) AS n, avg(value) AS mean, CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS stddev,
       min(value) AS min_value, max(value) AS max_value
FROM long
GROUP BY city, measurement"""

CONTIGUOUS_FOLDS_SQL = "WITH pooled AS (" + POOLED_TRAINING_TABLE_SQL + """),
numbered AS (
  SELECT city, year, weekofyear, row_number() OVER (ORDER BY CAST(city AS BLOB), week_start_date) - 1 AS pos,
         count(*) OVER () AS n
  FROM pooled
)
SELECT city, year, weekofyear,
  CAST(CASE WHEN pos < (n % 10) * (n // 10 + 1) THEN pos // (n // 10 + 1)
            ELSE (n % 10) + (pos - (n % 10) * (n // 10 + 1)) // (n // 10) END AS INTEGER) AS fold
FROM numbered"""

ORDERED_HOLDOUT_SPLIT_SQL = BASE + """
, labelled AS (
  SELECT w.city, w.year, w.weekofyear, w.week_start_date
  FROM w_clean w JOIN cases_clean l USING (city, year, weekofyear)
), numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY week_start_date) AS INTEGER) AS position,
         count(*) OVER (PARTITION BY city) AS n
  FROM labelled
)
SELECT city, year, weekofyear, week_start_date, position,
       CASE WHEN position > n - ceil(0.33 * n) THEN 'test' ELSE 'train' END AS split
FROM numbered"""

NULL_COUNTS_SQL = BASE + JOINED_CTE + """
, before AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls, count(*) AS rows FROM joined"
    for c in ["city", "year", "weekofyear", "week_start_date"] + MEASUREMENT_LIST.split(", ") + ["total_cases"]
) + """), after AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls, count(*) AS rows FROM sparse_dropped"
    for c in ["city", "year", "weekofyear", "week_start_date"] + MEASUREMENT_LIST.split(", ") + ["total_cases"]
) + """)
SELECT b.column_name, b.nulls AS nulls_before, a.nulls AS nulls_after, b.rows AS rows_before, a.rows AS rows_after
FROM before b JOIN after a USING (column_name)"""

LAST_WEEKS_PER_CITY_SQL = "WITH filled AS (" + FORWARD_FILL_BY_CITY_SQL + """)
SELECT city, year, weekofyear, week_start_date, """ + MEASUREMENT_LIST + """
FROM filled QUALIFY row_number() OVER (PARTITION BY city ORDER BY week_start_date DESC) <= 4"""

CITY_REGION_CONSISTENCY_SQL = """
WITH feeds AS (SELECT city, region FROM weather_weekly UNION SELECT city, region FROM scoring_weekly),
per AS (
  SELECT city, count(DISTINCT region) AS regions,
         count(*) FILTER (WHERE region NOT IN (SELECT region FROM regions)) AS unknown
  FROM feeds GROUP BY city
)
SELECT city, 'many_regions' AS problem, regions FROM per WHERE regions > 1
UNION ALL
SELECT city, 'unknown_region', regions FROM per WHERE unknown > 0"""

EXPORT_FORECAST_CSV_SQL = "SELECT city, year, weekofyear, total_cases FROM forecast_slots"

EXPORT_INDEXED_FORECAST_CSV_SQL = "WITH " + CALENDAR_CTE + """
SELECT row_number() OVER (ORDER BY CAST(f.city AS BLOB), c.week_start_date, f.year, f.weekofyear) - 1 AS row_index,
       f.city, f.year, f.weekofyear, f.total_cases
FROM forecast_slots f LEFT JOIN calendar c ON c.year = f.year AND c.weekofyear = f.weekofyear"""

LAG1_LINEAR_VS_MEAN_SQL = BASE + JOINED_CTE + """
, lagged AS (
  SELECT city, week_start_date, total_cases,
         lag(reanalysis_specific_humidity_g_per_kg) OVER (PARTITION BY city ORDER BY week_start_date) AS x,
         row_number() OVER (PARTITION BY city ORDER BY week_start_date) AS rn
  FROM sparse_dropped
), usable AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY week_start_date) AS pos, count(*) OVER (PARTITION BY city) AS n
  FROM lagged WHERE rn > 1 AND x IS NOT NULL AND total_cases IS NOT NULL
), tagged AS (
  SELECT *, pos > n - ceil(0.33 * n) AS is_test FROM usable
), fit AS (
  SELECT city, avg(x) AS mx, avg(total_cases) AS my,
         CASE WHEN var_pop(x) > 0 THEN covar_pop(x, total_cases) / var_pop(x) ELSE 0 END AS b
  FROM tagged WHERE NOT is_test GROUP BY city
)
SELECT t.city, count(*) AS test_rows,
       avg(abs(t.total_cases - round_even(f.my + f.b * (t.x - f.mx), 0))) AS model_mae,
       avg(abs(t.total_cases - f.my)) AS baseline_mae
FROM tagged t JOIN fit f USING (city) WHERE t.is_test GROUP BY t.city"""

SEASONAL_FEATURE_SET_SQL = BASE + """
, averaged AS (
  SELECT city, year, weekofyear, week_start_date,
    reanalysis_specific_humidity_g_per_kg, reanalysis_dew_point_temp_k, station_avg_temp_c, precipitation_amt_mm,
    CASE WHEN count(station_avg_temp_c) OVER f = 5 THEN avg(station_avg_temp_c) OVER f END AS station_avg_temp_c_mv_avg,
    CASE WHEN count(precipitation_amt_mm) OVER f = 5 THEN avg(precipitation_amt_mm) OVER f END AS precipitation_amt_mm_mv_avg
  FROM w_clean
  WINDOW f AS (PARTITION BY city ORDER BY week_start_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
), carried AS (
  SELECT city, year, weekofyear, week_start_date,
    last_value(reanalysis_specific_humidity_g_per_kg IGNORE NULLS) OVER r AS reanalysis_specific_humidity_g_per_kg,
    last_value(reanalysis_dew_point_temp_k IGNORE NULLS) OVER r AS reanalysis_dew_point_temp_k,
    last_value(station_avg_temp_c IGNORE NULLS) OVER r AS station_avg_temp_c,
    last_value(precipitation_amt_mm IGNORE NULLS) OVER r AS precipitation_amt_mm,
    last_value(station_avg_temp_c_mv_avg IGNORE NULLS) OVER r AS station_avg_temp_c_mv_avg,
    last_value(precipitation_amt_mm_mv_avg IGNORE NULLS) OVER r AS precipitation_amt_mm_mv_avg
  FROM averaged
  WINDOW r AS (PARTITION BY city ORDER BY week_start_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), seasonal AS (
  SELECT city, year, weekofyear, week_start_date,
    COALESCE(reanalysis_specific_humidity_g_per_kg, avg(reanalysis_specific_humidity_g_per_kg) OVER ()) AS reanalysis_specific_humidity_g_per_kg,
    COALESCE(reanalysis_dew_point_temp_k, avg(reanalysis_dew_point_temp_k) OVER ()) AS reanalysis_dew_point_temp_k,
    COALESCE(station_avg_temp_c, avg(station_avg_temp_c) OVER ()) AS station_avg_temp_c,
    COALESCE(precipitation_amt_mm, avg(precipitation_amt_mm) OVER ()) AS precipitation_amt_mm,
    COALESCE(station_avg_temp_c_mv_avg, avg(station_avg_temp_c_mv_avg) OVER ()) AS station_avg_temp_c_mv_avg,
    COALESCE(precipitation_amt_mm_mv_avg, avg(precipitation_amt_mm_mv_avg) OVER ()) AS precipitation_amt_mm_mv_avg,
    CAST(month(week_start_date) BETWEEN 1 AND 3 AS INTEGER) AS quarter_1, CAST(month(week_start_date) BETWEEN 4 AND 6 AS INTEGER) AS quarter_2,
    CAST(month(week_start_date) BETWEEN 7 AND 9 AS INTEGER) AS quarter_3, CAST(month(week_start_date) BETWEEN 10 AND 12 AS INTEGER) AS quarter_4
  FROM carried
)"""

SEASONAL_ONLY_SQL = SEASONAL_FEATURE_SET_SQL + " SELECT * FROM seasonal"

LOOKUP_LABELS_SQL = SEASONAL_FEATURE_SET_SQL + """
SELECT s.*, l.total_cases FROM seasonal s LEFT JOIN cases_clean l USING (city, year, weekofyear)"""

FEATURE_REVISION_DIFF_SQL = BASE + """
, valid AS (
  SELECT city, year, weekofyear, received_at, """ + ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASUREMENT_LIST.split(", ")) + """
  FROM w_tagged WHERE reason IS NULL
), ends AS (
  SELECT city, year, weekofyear, min(received_at) AS t0, max(received_at) AS t1
  FROM valid GROUP BY ALL HAVING count(DISTINCT received_at) >= 2
), firsts AS (
  SELECT DISTINCT v.* FROM valid v JOIN ends e ON v.city = e.city AND v.year = e.year AND v.weekofyear = e.weekofyear AND v.received_at = e.t0
), lasts AS (
  SELECT DISTINCT v.* FROM valid v JOIN ends e ON v.city = e.city AND v.year = e.year AND v.weekofyear = e.weekofyear AND v.received_at = e.t1
)
""" + " UNION ALL ".join(
    f"SELECT a.city, a.year, a.weekofyear, '{m}' AS measurement, a.{m} AS first_value, b.{m} AS last_value "
    f"FROM firsts a JOIN lasts b USING (city, year, weekofyear) WHERE a.{m} IS DISTINCT FROM b.{m}"
    for m in MEASUREMENT_LIST.split(", ")
)

PER_CITY_LINEAR_FIT_SQL = BASE + JOINED_CTE + """
, trimmed AS (
  SELECT city, reanalysis_specific_humidity_g_per_kg AS x, total_cases AS y
  FROM sparse_dropped QUALIFY row_number() OVER (PARTITION BY city ORDER BY week_start_date) > 4
), filled AS (
  SELECT city, COALESCE(x, avg(x) OVER (PARTITION BY city)) AS x, y FROM trimmed
), both_present AS (SELECT * FROM filled WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT city, count(*) AS n,
  CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
  CASE WHEN var_pop(x) > 0 THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) ELSE avg(y) END AS intercept,
  CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN covar_pop(x, y) * covar_pop(x, y) / (var_pop(x) * var_pop(y)) END AS r2
FROM both_present GROUP BY city"""

# Only what had arrived at the start of 2009 (UTC) exists for this query.
TRAINING_TABLE_AS_OF_SQL = DROP_SPARSE_ROWS_SQL.replace(
    "WITH ",
    """WITH weather_weekly AS (
  SELECT * FROM main.weather_weekly WHERE received_at <= TIMESTAMPTZ '2009-01-01 00:00:00+00'
), case_counts AS (
  SELECT * FROM main.case_counts WHERE reported_at <= TIMESTAMPTZ '2009-01-01 00:00:00+00'
), """,
    1,
)

# One sequence of all cities: the same windows without the partition by city.
SEASONAL_ACROSS_SQL = SEASONAL_ONLY_SQL.replace("PARTITION BY city ORDER BY week_start_date ROWS", "ORDER BY city, week_start_date ROWS")

SCORING_RANGE_REPORT_SQL = BASE + f"""
, seen AS (SELECT city, measurement, v FROM w_clean UNPIVOT (v FOR measurement IN ({MEASUREMENT_LIST}))),
ranges AS (SELECT city, measurement, count(*) AS n, min(v) AS low, max(v) AS high, avg(v) AS mean FROM seen GROUP BY ALL),
new AS (SELECT city, measurement, v FROM s_clean UNPIVOT INCLUDE NULLS (v FOR measurement IN ({MEASUREMENT_LIST})))
SELECT x.city, x.measurement, COALESCE(any_value(r.n), 0) AS training_values, count(x.v) AS scoring_values,
  any_value(r.low) AS training_min, any_value(r.high) AS training_max, any_value(r.mean) AS training_mean, avg(x.v) AS scoring_mean,
  CASE WHEN any_value(r.n) > 0 THEN count(*) FILTER (x.v < r.low) END AS below,
  CASE WHEN any_value(r.n) > 0 THEN count(*) FILTER (x.v > r.high) END AS above
FROM new x LEFT JOIN ranges r USING (city, measurement) GROUP BY x.city, x.measurement
"""
