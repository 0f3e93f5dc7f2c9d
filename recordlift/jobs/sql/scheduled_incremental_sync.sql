-- What each export changes when the exports are applied in time order.
WITH employees AS (SELECT DISTINCT * FROM employee_rows),
held AS (
    SELECT job_id, email, arg_max([full_name, department, job_title, start_date], target_id) AS held_values
    FROM target_employees GROUP BY ALL
),
winners AS (
    SELECT job_id, email, exported_at, row_id,
           [full_name, coalesce(nullif(department, ''), 'General'), job_title, start_date] AS new_values
    FROM employees WHERE email <> ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY job_id, email, exported_at)
),
compared AS (
    SELECT row_id, new_values,
           coalesce(lag(new_values) OVER (PARTITION BY job_id, email ORDER BY exported_at), held_values) AS old_values
    FROM winners LEFT JOIN held USING (job_id, email)
)
SELECT job_id, exported_at,
       count(new_values) FILTER (old_values IS NULL) AS inserted,
       count(old_values) FILTER (old_values IS DISTINCT FROM new_values) AS updated,
       count(old_values) FILTER (old_values IS NOT DISTINCT FROM new_values) AS unchanged,
       count(*) FILTER (email <> '' AND new_values IS NULL) AS superseded,
       count(*) FILTER (coalesce(email, '') = '') AS no_key
FROM employees LEFT JOIN compared USING (row_id)
GROUP BY ALL
