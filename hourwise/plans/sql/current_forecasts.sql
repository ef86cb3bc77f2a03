-- Values of each date's newest run among each series' 365 most recent, with actuals.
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
recent AS (
    SELECT * FROM (
        SELECT r.*, row_number() OVER (PARTITION BY series_id ORDER BY issued_at DESC, run_id DESC) AS rank
        FROM forecast_runs r
    ) WHERE rank <= 365
),
current_runs AS (
    SELECT * FROM (
        SELECT r.*, row_number() OVER (PARTITION BY series_id, forecast_date ORDER BY issued_at DESC, run_id DESC) AS k
        FROM recent r
    ) WHERE k = 1
),
current_rows AS (
    SELECT v.run_id, v.valid_at, v.point_forecast_mw, v.q10_forecast_mw, v.q50_forecast_mw, v.q90_forecast_mw,
           c.series_id, c.forecast_date, h.actual_load_mw
    FROM forecast_values v
    JOIN current_runs c USING (run_id)
    LEFT JOIN hourly h ON h.series_id = c.series_id AND h.observed_at = v.valid_at
),
current_metrics AS (
    SELECT c.series_id, m.run_id, m.valid_date, m.evaluated_rows, m.point_mae_mw, m.point_mape_percent, m.interval_coverage
    FROM daily_metrics m JOIN current_runs c USING (run_id)
),
summary AS (
    SELECT series_id,
           avg(100 * abs(actual_load_mw - point_forecast_mw) / abs(actual_load_mw))
               FILTER (WHERE forecast_date BETWEEN DATE '2026-10-17' AND DATE '2026-11-15'
                       AND actual_load_mw IS NOT NULL AND actual_load_mw <> 0) AS mape_percent,
           count(*) FILTER (WHERE forecast_date BETWEEN DATE '2026-10-17' AND DATE '2026-11-15'
                       AND actual_load_mw IS NOT NULL AND actual_load_mw <> 0) AS evaluated_rows,
           count(DISTINCT forecast_date) FILTER (WHERE forecast_date BETWEEN DATE '2026-10-17' AND DATE '2026-11-15'
                       AND actual_load_mw IS NOT NULL AND actual_load_mw <> 0) AS evaluated_days,
           avg(CASE WHEN actual_load_mw >= q10_forecast_mw AND actual_load_mw <= q90_forecast_mw THEN 1.0 ELSE 0.0 END)
               FILTER (WHERE forecast_date BETWEEN DATE '2026-10-17' AND DATE '2026-11-15' AND actual_load_mw IS NOT NULL
                       AND q10_forecast_mw IS NOT NULL AND q90_forecast_mw IS NOT NULL) AS coverage,
           count(*) FILTER (WHERE forecast_date BETWEEN DATE '2026-10-17' AND DATE '2026-11-15' AND actual_load_mw IS NOT NULL
                       AND q10_forecast_mw IS NOT NULL AND q90_forecast_mw IS NOT NULL) AS coverage_rows,
           count(actual_load_mw) AS actual_rows,
           count(*) AS total_rows
    FROM current_rows GROUP BY 1
)
SELECT * FROM current_rows
