-- Holiday flag and name for every date of [2019-01-01, 2041-01-01).
WITH holiday_days AS (
    SELECT holiday_date AS local_date,
           array_to_string(list_sort(list_distinct(list(holiday_name))), '; ') AS holiday_name
    FROM holiday_calendar GROUP BY 1
)
SELECT CAST(d AS DATE) AS local_date,
       CAST(CASE WHEN hd.holiday_name IS NOT NULL THEN 1 ELSE 0 END AS SMALLINT) AS is_holiday,
       coalesce(hd.holiday_name, 'none') AS holiday_name
FROM generate_series(DATE '2019-01-01', DATE '2040-12-31', INTERVAL 1 DAY) t(d)
LEFT JOIN holiday_days hd ON hd.local_date = CAST(d AS DATE)
