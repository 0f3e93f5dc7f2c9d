-- The target after the newest export of each email replaced all rows with that email.
WITH winners AS (
    SELECT * FROM employee_rows WHERE email <> ''
    QUALIFY row_number() OVER (PARTITION BY job_id, email ORDER BY exported_at DESC, row_id DESC) = 1
)
SELECT 'source' AS origin, row_id AS origin_id, job_id, email, full_name, department, job_title, start_date, exported_at
FROM winners
UNION ALL
SELECT 'target', target_id, job_id, email, full_name, department, job_title, start_date, NULL
FROM target_employees ANTI JOIN winners USING (job_id, email)
