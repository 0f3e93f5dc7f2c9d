-- The target after the last record of each new email was inserted.
WITH winners AS (
    SELECT * FROM employee_rows WHERE email <> ''
    QUALIFY row_number() OVER (PARTITION BY job_id, email ORDER BY row_id DESC) = 1
)
SELECT 'source' AS origin, row_id AS origin_id, job_id, email, full_name, department, job_title, start_date
FROM winners ANTI JOIN target_employees USING (job_id, email)
UNION ALL
SELECT 'target', target_id, job_id, email, full_name, department, job_title, start_date
FROM target_employees
