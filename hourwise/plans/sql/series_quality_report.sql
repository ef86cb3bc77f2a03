-- One quality line per landed series: faults, conflicts, revisions and gaps.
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
landing AS (
    SELECT series_id, count(*) AS landed_rows,
           count(*) FILTER (WHERE observed_at IS NULL) AS null_instant,
           count(*) FILTER (WHERE actual_load_mw IS NOT NULL AND NOT coalesce((regexp_full_match(trim(actual_load_mw), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(actual_load_mw) AS DOUBLE))), false)) AS junk_value
    FROM load_readings GROUP BY 1
),
inst AS (
    SELECT series_id, count(*) AS stored_instants,
           count(*) FILTER (WHERE fetches > 1) AS revised_instants
    FROM (SELECT series_id, observed_at, count(DISTINCT source_fetched_at) AS fetches
          FROM load_readings WHERE observed_at IS NOT NULL GROUP BY 1, 2)
    GROUP BY 1
),
conf AS (SELECT series_id, count(*) FILTER (WHERE n_texts > 1) AS conflicts FROM latest GROUP BY 1),
hstats AS (
    SELECT series_id, count(*) AS hours, count(*) FILTER (WHERE actual_load_mw IS NULL) AS missing_hours
    FROM hourly GROUP BY 1
),
present AS (
    SELECT series_id, CAST(observed_at AT TIME ZONE 'Europe/Amsterdam' AS DATE) AS local_date, count(actual_load_mw) AS present_hours
    FROM hourly GROUP BY 1, 2
),
span AS (
    SELECT series_id, CAST(min(observed_at) AT TIME ZONE 'Europe/Amsterdam' AS DATE) AS d0, CAST(max(observed_at) AT TIME ZONE 'Europe/Amsterdam' AS DATE) AS d1 FROM hourly GROUP BY 1
),
days AS (
    SELECT s.series_id, CAST(d AS DATE) AS local_date FROM span s, generate_series(s.d0, s.d1, INTERVAL 1 DAY) t(d)
),
incomplete AS (
    SELECT d.series_id,
           count(*) FILTER (WHERE CAST(epoch((CAST(d.local_date + 1 AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam')) - epoch((CAST(d.local_date AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam')) AS INTEGER) // 3600 > coalesce(p.present_hours, 0)) AS incomplete_days
    FROM days d LEFT JOIN present p USING (series_id, local_date)
    GROUP BY 1
)
SELECT l.series_id, l.landed_rows, l.null_instant, l.junk_value,
       coalesce(c.conflicts, 0)::BIGINT AS conflicts,
       coalesce(i.revised_instants, 0)::BIGINT AS revised_instants,
       coalesce(i.stored_instants, 0)::BIGINT AS stored_instants,
       coalesce(h.hours, 0)::BIGINT AS hours,
       coalesce(h.missing_hours, 0)::BIGINT AS missing_hours,
       coalesce(x.incomplete_days, 0)::BIGINT AS incomplete_days,
       CASE WHEN coalesce(c.conflicts, 0) > 0 THEN 'excluded' ELSE 'ok' END AS status
FROM landing l
LEFT JOIN conf c USING (series_id)
LEFT JOIN inst i USING (series_id)
LEFT JOIN hstats h USING (series_id)
LEFT JOIN incomplete x USING (series_id)
