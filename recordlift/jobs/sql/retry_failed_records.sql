-- Each failed id with the newest source record that has it, and that record's retry batch.
WITH entries AS (
    SELECT * FROM batch_ledger
    QUALIFY row_number() OVER (PARTITION BY job_id, batch_number ORDER BY entry_id DESC) = 1
),
failed AS (
    SELECT job_id, email, count(*) AS times_failed
    FROM (SELECT job_id, unnest(failed_record_ids) AS email FROM entries) WHERE email IS NOT NULL GROUP BY ALL
),
newest AS (
    SELECT * FROM employee_rows QUALIFY row_number() OVER (PARTITION BY job_id, email ORDER BY row_id DESC) = 1
)
SELECT job_id, email AS record_key, times_failed, row_id, full_name,
       CASE WHEN row_id IS NOT NULL
            THEN (row_number() OVER (PARTITION BY job_id ORDER BY row_id NULLS LAST) - 1) // 100 + 1 END AS retry_batch
FROM failed LEFT JOIN newest USING (job_id, email)
