-- Stored raw instants per series and 14-local-day chunk of [2025-08-25, 2026-09-16).
WITH placed AS (
    SELECT * FROM load_readings WHERE observed_at IS NOT NULL AND observed_at >= (CAST(DATE '2025-08-25' AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam') AND observed_at < (CAST(DATE '2026-09-16' AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam')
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
chunks AS (
    SELECT CAST(d AS DATE) AS chunk_start, CAST(least(d + INTERVAL 14 DAY, DATE '2026-09-16') AS DATE) AS chunk_end
    FROM generate_series(DATE '2025-08-25', DATE '2026-09-15', INTERVAL 14 DAY) t(d)
),
series AS (
    SELECT DISTINCT series_id FROM load_readings
    WHERE observed_at >= (CAST(DATE '2025-08-25' AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam') AND observed_at < (CAST(DATE '2026-09-16' AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam')
)
SELECT s.series_id, c.chunk_start, c.chunk_end,
       (SELECT count(*) FROM store x WHERE x.series_id = s.series_id
          AND x.observed_at >= (CAST(c.chunk_start AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam') AND x.observed_at < (CAST(c.chunk_end AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam'))::BIGINT AS stored_rows
FROM series s, chunks c
