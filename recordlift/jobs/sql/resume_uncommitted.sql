-- The records that no committed batch covers.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY row_id) - 1 AS record_index
    FROM (SELECT DISTINCT * FROM employee_rows)
),
entries AS (
    SELECT * FROM batch_ledger
    QUALIFY row_number() OVER (PARTITION BY job_id, batch_number ORDER BY entry_id DESC) = 1
),
reach AS (SELECT job_id, max(last_offset) AS farthest FROM entries GROUP BY job_id)
SELECT row_id, job_id, record_index, email,
       CASE WHEN farthest IS NULL THEN 'not_started' WHEN record_index < farthest THEN 'hole' ELSE 'tail' END AS reason
FROM numbered LEFT JOIN reach USING (job_id)
WHERE NOT EXISTS (
    SELECT 1 FROM entries
    WHERE entries.job_id = numbered.job_id
      AND record_index >= last_offset - success_count - failed_count AND record_index < last_offset
)
