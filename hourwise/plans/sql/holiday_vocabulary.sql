-- Holiday-name categories from the calendar plus none, with 0-based codes.
WITH holiday_days AS (
    SELECT holiday_date AS local_date,
           array_to_string(list_sort(list_distinct(list(holiday_name))), '; ') AS holiday_name
    FROM holiday_calendar GROUP BY 1
),
names AS (SELECT holiday_name FROM holiday_days UNION SELECT 'none')
SELECT holiday_name, (row_number() OVER (ORDER BY holiday_name) - 1)::INTEGER AS code FROM names
