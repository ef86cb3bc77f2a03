-- Per series counts of unplaced, NULL, junk and negative landed readings.
SELECT series_id,
       count(*) AS rows,
       count(*) FILTER (WHERE observed_at IS NULL) AS null_instant,
       count(*) FILTER (WHERE actual_load_mw IS NULL) AS null_value,
       count(*) FILTER (WHERE actual_load_mw IS NOT NULL AND NOT coalesce(
           regexp_full_match(trim(actual_load_mw), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
           AND isfinite(TRY_CAST(trim(actual_load_mw) AS DOUBLE)), false)) AS junk_value,
       count(*) FILTER (WHERE regexp_full_match(trim(actual_load_mw), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
           AND isfinite(TRY_CAST(trim(actual_load_mw) AS DOUBLE))
           AND TRY_CAST(trim(actual_load_mw) AS DOUBLE) < 0) AS negative_value
FROM load_readings
GROUP BY series_id
