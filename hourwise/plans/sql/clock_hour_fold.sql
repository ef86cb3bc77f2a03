-- Hourly load on a dense local clock grid, autumn 02:00 folded to its mean.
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
folded AS (
    SELECT series_id, observed_at AT TIME ZONE 'Europe/Amsterdam' AS clock,
           avg(actual_load_mw) AS load, count(actual_load_mw) AS n_values
    FROM hourly
    GROUP BY 1, 2
),
clock_extent AS (
    SELECT series_id, min(clock) AS c0, max(clock) AS c1 FROM folded GROUP BY 1
),
grid AS (
    SELECT g.series_id, g.clock, f.load, coalesce(f.n_values, 0)::INTEGER AS n_values
    FROM (SELECT series_id, unnest(generate_series(c0, c1, INTERVAL 1 HOUR)) AS clock
          FROM clock_extent) g
    LEFT JOIN folded f USING (series_id, clock)
),
filled AS (
    SELECT g.series_id, g.clock,
           CASE WHEN ((g.clock AT TIME ZONE 'Europe/Amsterdam') AT TIME ZONE 'Europe/Amsterdam') <> g.clock
                THEN (p.load + n.load) / 2 ELSE g.load END AS load_filled,
           ((g.clock AT TIME ZONE 'Europe/Amsterdam') AT TIME ZONE 'Europe/Amsterdam') <> g.clock AS filled
    FROM grid g
    LEFT JOIN grid p ON p.series_id = g.series_id AND p.clock = g.clock - INTERVAL 1 HOUR
    LEFT JOIN grid n ON n.series_id = g.series_id AND n.clock = g.clock + INTERVAL 1 HOUR
),
mean24 AS (
    SELECT a.series_id, a.clock,
           CASE WHEN count(b.load_filled) = 24 THEN avg(b.load_filled) END AS m
    FROM filled a
    JOIN filled b
      ON b.series_id = a.series_id
     AND b.clock BETWEEN a.clock - INTERVAL 47 HOUR AND a.clock - INTERVAL 24 HOUR
    GROUP BY 1, 2
),
lags AS (
    SELECT f.series_id, f.clock,
           d1.load_filled AS load_lag_1d_same_clock_hour,
           d7.load_filled AS load_lag_7d_same_clock_hour,
           m.m AS load_mean_24_clock_hours_ending_1d_ago
    FROM filled f
    LEFT JOIN filled d1 ON d1.series_id = f.series_id AND d1.clock = f.clock - INTERVAL 1 DAY
    LEFT JOIN filled d7 ON d7.series_id = f.series_id AND d7.clock = f.clock - INTERVAL 7 DAY
    LEFT JOIN mean24 m ON m.series_id = f.series_id AND m.clock = f.clock
),
hourly_lags AS (
    SELECT h.series_id, h.observed_at, h.actual_load_mw,
           l.load_lag_1d_same_clock_hour, l.load_lag_7d_same_clock_hour,
           l.load_mean_24_clock_hours_ending_1d_ago
    FROM hourly h
    LEFT JOIN lags l ON l.series_id = h.series_id AND l.clock = h.observed_at AT TIME ZONE 'Europe/Amsterdam'
)
SELECT series_id, clock, load, n_values FROM grid
