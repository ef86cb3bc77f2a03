-- Local days whose label or features change between the store as of 2026-10-01 and now.
WITH placed AS (
    SELECT * FROM load_readings WHERE observed_at IS NOT NULL
),
newest AS (
    SELECT p.*
    FROM placed p
    JOIN (SELECT series_id, observed_at, max(source_fetched_at) AS last_fetch
          FROM placed GROUP BY series_id, observed_at) m
      ON p.series_id = m.series_id AND p.observed_at = m.observed_at
     AND p.source_fetched_at = m.last_fetch
),
latest AS (
    SELECT series_id, observed_at,
           max(source_fetched_at) AS source_fetched_at,
           count(DISTINCT actual_load_mw)
             + max(CASE WHEN actual_load_mw IS NULL THEN 1 ELSE 0 END) AS n_texts,
           max(actual_load_mw) AS text,
           max(area_code) AS area_code,
           max(source) AS source
    FROM newest
    GROUP BY series_id, observed_at
),
store AS (
    SELECT series_id, observed_at,
           CASE WHEN regexp_full_match(trim(text), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(trim(text) AS DOUBLE))
                THEN TRY_CAST(trim(text) AS DOUBLE) END AS actual_load_mw,
           area_code, source, source_fetched_at
    FROM latest
    WHERE n_texts = 1
),
bad_series AS (
    SELECT DISTINCT series_id FROM latest WHERE n_texts > 1
),
clean AS (
    SELECT series_id, observed_at, actual_load_mw
    FROM store
    WHERE series_id NOT IN (SELECT series_id FROM bad_series)
),
hours AS (
    SELECT series_id, date_trunc('hour', observed_at) AS observed_at,
           CASE WHEN count(actual_load_mw) > 0
                THEN list_reduce(list_sort(list(actual_load_mw) FILTER (WHERE actual_load_mw IS NOT NULL)),
                                 lambda a, b: a + b) / count(actual_load_mw) END AS actual_load_mw,
           count(actual_load_mw) AS valid_readings
    FROM clean
    GROUP BY 1, 2
),
extent AS (
    SELECT series_id, min(observed_at) AS t0, max(observed_at) AS t1 FROM hours GROUP BY 1
),
hourly AS (
    SELECT s.series_id, s.observed_at, h.actual_load_mw,
           coalesce(h.valid_readings, 0)::INTEGER AS valid_readings
    FROM (SELECT series_id, unnest(generate_series(t0, t1, INTERVAL 1 HOUR)) AS observed_at
          FROM extent) s
    LEFT JOIN hours h USING (series_id, observed_at)
),
then_placed AS (
    SELECT * FROM load_readings WHERE observed_at IS NOT NULL AND source_fetched_at <= TIMESTAMPTZ '2026-10-01 00:00:00+00'
),
then_newest AS (
    SELECT p.*
    FROM then_placed p
    JOIN (SELECT series_id, observed_at, max(source_fetched_at) AS last_fetch
          FROM then_placed GROUP BY series_id, observed_at) m
      ON p.series_id = m.series_id AND p.observed_at = m.observed_at
     AND p.source_fetched_at = m.last_fetch
),
then_latest AS (
    SELECT series_id, observed_at,
           max(source_fetched_at) AS source_fetched_at,
           count(DISTINCT actual_load_mw)
             + max(CASE WHEN actual_load_mw IS NULL THEN 1 ELSE 0 END) AS n_texts,
           max(actual_load_mw) AS text,
           max(area_code) AS area_code,
           max(source) AS source
    FROM then_newest
    GROUP BY series_id, observed_at
),
then_store AS (
    SELECT series_id, observed_at,
           CASE WHEN regexp_full_match(trim(text), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(trim(text) AS DOUBLE))
                THEN TRY_CAST(trim(text) AS DOUBLE) END AS actual_load_mw,
           area_code, source, source_fetched_at
    FROM then_latest
    WHERE n_texts = 1
),
then_bad_series AS (
    SELECT DISTINCT series_id FROM then_latest WHERE n_texts > 1
),
then_clean AS (
    SELECT series_id, observed_at, actual_load_mw
    FROM then_store
    WHERE series_id NOT IN (SELECT series_id FROM then_bad_series)
),
then_hours AS (
    SELECT series_id, date_trunc('hour', observed_at) AS observed_at,
           CASE WHEN count(actual_load_mw) > 0
                THEN list_reduce(list_sort(list(actual_load_mw) FILTER (WHERE actual_load_mw IS NOT NULL)),
                                 lambda a, b: a + b) / count(actual_load_mw) END AS actual_load_mw,
           count(actual_load_mw) AS valid_readings
    FROM then_clean
    GROUP BY 1, 2
),
then_extent AS (
    SELECT series_id, min(observed_at) AS t0, max(observed_at) AS t1 FROM then_hours GROUP BY 1
),
then_hourly AS (
    SELECT s.series_id, s.observed_at, h.actual_load_mw,
           coalesce(h.valid_readings, 0)::INTEGER AS valid_readings
    FROM (SELECT series_id, unnest(generate_series(t0, t1, INTERVAL 1 HOUR)) AS observed_at
          FROM then_extent) s
    LEFT JOIN then_hours h USING (series_id, observed_at)
),
changed AS (
    SELECT DISTINCT coalesce(a.series_id, b.series_id) AS series_id,
           CAST(coalesce(a.observed_at, b.observed_at) AT TIME ZONE 'Europe/Amsterdam' AS DATE) AS d
    FROM then_hourly a
    FULL JOIN hourly b ON a.series_id = b.series_id AND a.observed_at = b.observed_at
    WHERE a.series_id IS NULL OR b.series_id IS NULL OR a.actual_load_mw IS DISTINCT FROM b.actual_load_mw
),
impacts AS (
    SELECT series_id, d AS local_date, true AS label, false AS feat FROM changed
    UNION ALL SELECT series_id, CAST(d + 1 AS DATE), false, true FROM changed
    UNION ALL SELECT series_id, CAST(d + 2 AS DATE), false, true FROM changed
    UNION ALL SELECT series_id, CAST(d + 7 AS DATE), false, true FROM changed
)
SELECT series_id, local_date, bool_or(label) AS label_changed, bool_or(feat) AS features_changed
FROM impacts GROUP BY 1, 2
