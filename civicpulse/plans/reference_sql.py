"""DuckDB SQL stating what some queries return, over the raw tables registered as views by name.

These are independent statements of the same results, used by the tests to check the Spark
plans.  Dates are DATE on both sides; ratios are DOUBLE.
"""

CLEAN_EVENTS_BASE = """
WITH valid AS (
  SELECT * FROM conflict_events
  WHERE event_id_cnty IS NOT NULL AND disorder_type IS NOT NULL
    AND try_strptime(event_date, '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id_cnty
      ORDER BY timestamp DESC NULLS LAST, fatalities DESC NULLS LAST, notes DESC NULLS LAST,
               event_date DESC NULLS LAST, year DESC NULLS LAST, time_precision DESC NULLS LAST,
               disorder_type DESC NULLS LAST, event_type DESC NULLS LAST, sub_event_type DESC NULLS LAST,
               actor1 DESC NULLS LAST, assoc_actor_1 DESC NULLS LAST, inter1 DESC NULLS LAST, actor2 DESC NULLS LAST,
               assoc_actor_2 DESC NULLS LAST, inter2 DESC NULLS LAST, interaction DESC NULLS LAST,
               civilian_targeting DESC NULLS LAST, iso DESC NULLS LAST, region DESC NULLS LAST, country DESC NULLS LAST,
               admin1 DESC NULLS LAST, admin2 DESC NULLS LAST, admin3 DESC NULLS LAST, location DESC NULLS LAST,
               latitude DESC NULLS LAST, longitude DESC NULLS LAST, geo_precision DESC NULLS LAST,
               source DESC NULLS LAST, source_scale DESC NULLS LAST, tags DESC NULLS LAST) AS rn
  FROM valid
)
SELECT event_id_cnty, CAST(event_date AS DATE) AS event_date, year, disorder_type, event_type, sub_event_type,
       actor1, inter1, admin1 AS governorate_name, location, coalesce(fatalities, 0) AS fatalities, notes, tags,
       timestamp, interaction
FROM ranked WHERE rn = 1
"""

GOVERNORATE_SHARE = f"""
WITH ev AS ({CLEAN_EVENTS_BASE})
SELECT governorate_name, count(*) AS n_events, sum(fatalities) AS total_fatalities,
       count(DISTINCT location) AS n_locations,
       100.0 * count(*) / (SELECT count(*) FROM ev) AS pct_of_events
FROM ev GROUP BY governorate_name
"""

MONTHLY_EVENT_COUNTS = f"""
WITH ev AS ({CLEAN_EVENTS_BASE})
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, disorder_type, count(*) AS n_events,
       sum(fatalities) AS total_fatalities, count(DISTINCT governorate_name) AS n_governorates
FROM ev GROUP BY 1, 2
"""

EVENT_TYPE_DISTRIBUTION = f"""
WITH ev AS ({CLEAN_EVENTS_BASE})
SELECT event_type, sub_event_type, count(*) AS n_events, sum(fatalities) AS total_fatalities,
       100.0 * count(*) / (SELECT count(*) FROM ev) AS pct_of_events
FROM ev GROUP BY 1, 2
"""

INTERACTION_COUNTS = f"""
WITH ev AS ({CLEAN_EVENTS_BASE})
SELECT interaction, count(*) AS n_events, sum(fatalities) AS total_fatalities,
       100.0 * count(*) / (SELECT count(*) FROM ev) AS pct_of_events
FROM ev GROUP BY 1
"""

EVENT_CAUSE_LABELS = """
SELECT event_id_cnty, arg_max(primary_cause, (labeled_at, label_id)) AS primary_cause,
       arg_max(specific_cause, (labeled_at, label_id)) AS specific_cause, count(*) AS n_labels,
       count(DISTINCT primary_cause) > 1 AS disagreement
FROM event_labels GROUP BY event_id_cnty
"""

INDICATOR_DESCRIBE = """
WITH d AS (SELECT DISTINCT * FROM world_indicators)
SELECT indicator_code, count(value) AS n_values, count(DISTINCT CASE WHEN value IS NOT NULL THEN country_code END) AS n_countries,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN year END) AS n_years, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS avg_value, stddev_samp(value) AS stddev_value
FROM d WHERE value IS NOT NULL GROUP BY indicator_code
"""

NULL_PROFILE_EVENT_ID = """
SELECT 'event_id_cnty' AS column_name, count(*) AS total_rows, count(*) - count(event_id_cnty) AS null_count,
       100.0 * (count(*) - count(event_id_cnty)) / count(*) AS null_pct
FROM conflict_events
"""

GOVERNORATE_HOTSPOTS_MONTHLY = f"""
WITH ev AS ({CLEAN_EVENTS_BASE}),
g AS (
  SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, governorate_name, count(*) AS n_events,
         sum(fatalities) AS total_fatalities
  FROM ev WHERE governorate_name IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT g.*, 100.0 * n_events / sum(n_events) OVER (PARTITION BY month) AS pct_of_month_events,
         dense_rank() OVER (PARTITION BY month ORDER BY n_events DESC) AS rank_in_month,
         coalesce((SELECT p.n_events FROM g p WHERE p.governorate_name = g.governorate_name
                   AND p.month = g.month - INTERVAL 1 MONTH), 0) AS prev_month_events
  FROM g
)
SELECT month, governorate_name, n_events, total_fatalities, pct_of_month_events, CAST(rank_in_month AS INTEGER),
       prev_month_events, n_events - prev_month_events AS change_vs_prev_month, rank_in_month <= 3 AS is_hotspot
FROM r
"""

TOP_LOCATIONS = f"""
WITH ev AS ({CLEAN_EVENTS_BASE}),
g AS (
  SELECT location, count(*) AS n_events, sum(fatalities) AS total_fatalities,
         string_agg(DISTINCT governorate_name, ', ' ORDER BY governorate_name) AS governorates,
         string_agg(DISTINCT event_type, ', ' ORDER BY event_type) AS event_types
  FROM ev WHERE location IS NOT NULL GROUP BY location
)
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, location) AS INTEGER) AS rank, location, n_events,
       total_fatalities, coalesce(governorates, '') AS governorates, coalesce(event_types, '') AS event_types
FROM g ORDER BY n_events DESC, location LIMIT 20
"""

FATALITY_OUTLIERS = f"""
WITH ev AS ({CLEAN_EVENTS_BASE})
SELECT event_id_cnty, event_date, event_type, governorate_name, fatalities FROM ev WHERE fatalities > 1000
"""

DAILY_EVENT_SUMMARY = f"""
WITH ev AS ({CLEAN_EVENTS_BASE}),
days AS (
  SELECT CAST(d AS DATE) AS event_date
  FROM (SELECT min(event_date) AS lo, max(event_date) AS hi FROM ev) b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(d)
), daily AS (
  SELECT event_date, count(*) AS n_events, sum(fatalities) AS total_fatalities,
         list_sort(list_distinct(list(event_type) FILTER (WHERE event_type IS NOT NULL))) AS event_types,
         list_sort(list_distinct(list(governorate_name) FILTER (WHERE governorate_name IS NOT NULL))) AS governorates
  FROM ev GROUP BY event_date
)
SELECT days.event_date, coalesce(n_events, 0) AS n_events, coalesce(total_fatalities, 0) AS total_fatalities,
       coalesce(event_types, []) AS event_types, coalesce(governorates, []) AS governorates
FROM days LEFT JOIN daily USING (event_date)
"""

DATE_DIMENSION = f"""
WITH ev AS ({CLEAN_EVENTS_BASE}),
days AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT min(event_date) AS lo, max(event_date) AS hi FROM ev) b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(d)
)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
       CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start_date,
       CAST(date_trunc('month', date) AS DATE) AS month_start, CAST(weekofyear(date) AS INTEGER) AS iso_week,
       dayofweek(date) IN (5, 6) AS is_weekend
FROM days
"""

EVENT_FLAGS_SUMMARY = f"""
WITH ev AS ({CLEAN_EVENTS_BASE})
SELECT CAST(year(event_date) AS INTEGER) AS year, count(*) AS total_events,
       count(*) FILTER (WHERE event_type IN ('Riots', 'Violence against civilians', 'Battles', 'Explosions/Remote violence'))
         AS violent_events,
       count(*) FILTER (WHERE event_type = 'Protests' AND fatalities = 0) AS peaceful_protests,
       count(*) FILTER (WHERE fatalities > 0) AS fatal_events, sum(fatalities) AS total_fatalities
FROM ev GROUP BY 1
"""

GOVERNORATE_EVENT_CLUSTERS = f"""
WITH ev AS ({CLEAN_EVENTS_BASE}),
daily AS (
  SELECT governorate_name, event_date, count(*) AS day_events FROM ev
  WHERE governorate_name IS NOT NULL GROUP BY 1, 2
), w AS (
  SELECT governorate_name, event_date, day_events,
         sum(day_events) OVER (PARTITION BY governorate_name ORDER BY event_date
                               RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS window_events
  FROM daily
)
SELECT governorate_name, event_date, CAST(window_events AS BIGINT), day_events FROM w WHERE window_events >= 3
"""

FATALITY_BUCKETS = f"""
WITH ev AS ({CLEAN_EVENTS_BASE}),
b AS (
  SELECT CASE WHEN fatalities = 0 THEN '0' WHEN fatalities = 1 THEN '1' WHEN fatalities BETWEEN 2 AND 5 THEN '2-5'
              WHEN fatalities BETWEEN 6 AND 10 THEN '6-10' WHEN fatalities >= 11 THEN '11+' END AS bucket
  FROM ev
)
SELECT bucket, count(*) AS n_events,
       100.0 * count(*) / (SELECT count(*) FROM b WHERE bucket IS NOT NULL) AS pct_of_events
FROM b WHERE bucket IS NOT NULL GROUP BY bucket
"""

QUERIES = {
    "governorate_share": GOVERNORATE_SHARE,
    "monthly_event_counts": MONTHLY_EVENT_COUNTS,
    "event_type_distribution": EVENT_TYPE_DISTRIBUTION,
    "interaction_counts": INTERACTION_COUNTS,
    "event_cause_labels": EVENT_CAUSE_LABELS,
    "indicator_describe": INDICATOR_DESCRIBE,
    "governorate_hotspots_monthly": GOVERNORATE_HOTSPOTS_MONTHLY,
    "top_locations": TOP_LOCATIONS,
    "fatality_outliers": FATALITY_OUTLIERS,
    "daily_event_summary": DAILY_EVENT_SUMMARY,
    "date_dimension": DATE_DIMENSION,
    "event_flags_summary": EVENT_FLAGS_SUMMARY,
    "governorate_event_clusters": GOVERNORATE_EVENT_CLUSTERS,
    "fatality_buckets": FATALITY_BUCKETS,
}
