-- The target after each job with source records was replaced by them.
SELECT DISTINCT 'source' AS origin, row_id AS origin_id, job_id, email, full_name, department, job_title, start_date
FROM employee_rows
UNION ALL
SELECT 'target', target_id, job_id, email, full_name, department, job_title, start_date
FROM target_employees ANTI JOIN employee_rows USING (job_id)
