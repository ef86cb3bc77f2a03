-- Raw store: newest revision per instant, conflicts and unplaced rows left out.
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
)
SELECT series_id, observed_at, actual_load_mw, area_code, source, source_fetched_at FROM store
