-- Each record's outcome when an email that the target holds is an error.
WITH employees AS (SELECT DISTINCT * FROM employee_rows),
held AS (SELECT job_id, email, min(target_id) AS target_id FROM target_employees GROUP BY ALL),
decided AS (
    SELECT row_id, job_id, email, target_id,
           CASE WHEN coalesce(email, '') = '' THEN 'no_key'
                WHEN row_id < max(row_id) OVER (PARTITION BY job_id, email) THEN 'superseded'
                WHEN target_id IS NOT NULL THEN 'conflict'
                ELSE 'inserted' END AS outcome
    FROM employees LEFT JOIN held USING (job_id, email)
)
SELECT row_id, job_id, email, outcome,
       CASE outcome WHEN 'conflict' THEN target_id END AS conflict_target_id,
       CASE outcome WHEN 'no_key' THEN 'Record has no sync key'
                    WHEN 'conflict' THEN 'Duplicate key: the target already holds this record' END AS error
FROM decided
