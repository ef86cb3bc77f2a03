-- Violations of each run's horizon: missing, extra, off-hour and repeated instants, and bad bounds.
WITH expected AS (
    SELECT run_id,
           unnest(generate_series(CAST(forecast_date AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam',
                                  CAST(forecast_date + 1 AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam' - INTERVAL 1 HOUR,
                                  INTERVAL 1 HOUR)) AS valid_at
    FROM forecast_runs
),
stored AS (
    SELECT v.run_id, v.valid_at, count(*) AS copies
    FROM forecast_values v
    WHERE v.run_id IN (SELECT run_id FROM forecast_runs)
    GROUP BY 1, 2
)
SELECT e.run_id, 'missing_hour' AS rule, e.valid_at
FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.run_id = e.run_id AND s.valid_at = e.valid_at)
UNION ALL
SELECT s.run_id, 'extra_hour', s.valid_at
FROM stored s
WHERE date_trunc('hour', s.valid_at) = s.valid_at
  AND NOT EXISTS (SELECT 1 FROM expected e WHERE e.run_id = s.run_id AND e.valid_at = s.valid_at)
UNION ALL
SELECT run_id, 'not_whole_hour', valid_at FROM stored WHERE date_trunc('hour', valid_at) <> valid_at
UNION ALL
SELECT run_id, 'duplicate', valid_at FROM stored WHERE copies > 1
UNION ALL
SELECT run_id, 'bad_bounds', NULL::TIMESTAMPTZ
FROM forecast_runs
WHERE horizon_start <> CAST(forecast_date AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam'
   OR horizon_end <> CAST(forecast_date + 1 AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam'
