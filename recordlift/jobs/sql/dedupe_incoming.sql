-- The last record per email, with the number of copies and versions it stands for.
WITH winners AS (
    SELECT * FROM employee_rows WHERE email <> ''
    QUALIFY row_number() OVER (PARTITION BY job_id, email ORDER BY row_id DESC) = 1
),
counts AS (
    SELECT job_id, email, count(DISTINCT row_id) AS copies,
           count(DISTINCT [full_name, department, job_title, start_date]) AS versions
    FROM employee_rows GROUP BY ALL
)
SELECT job_id, email, row_id, full_name, department, job_title, start_date, copies, versions
FROM winners JOIN counts USING (job_id, email)
