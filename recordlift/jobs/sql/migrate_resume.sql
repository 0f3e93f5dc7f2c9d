-- What each job sends when it goes on from its checkpoint.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY row_id) - 1 AS record_index
    FROM (SELECT DISTINCT * FROM employee_rows)
),
entries AS (
    SELECT * FROM batch_ledger
    QUALIFY row_number() OVER (PARTITION BY job_id, batch_number ORDER BY entry_id DESC) = 1
),
booked AS (
    SELECT job_id, max(last_offset) AS farthest, sum(success_count) AS success, sum(failed_count) AS failed
    FROM entries GROUP BY job_id
),
jobs AS (
    SELECT job_id, success, failed, coalesce(records, 0) AS source_records, coalesce(farthest, 0) AS resume_offset,
           CASE WHEN resume_offset NOT BETWEEN 0 AND source_records THEN 'refused'
                WHEN farthest IS NULL THEN 'fresh' ELSE 'resumed' END AS outcome,
           CASE outcome WHEN 'refused' THEN 0 ELSE source_records - resume_offset END AS sent_records
    FROM (SELECT job_id, count(*) AS records FROM numbered GROUP BY job_id) FULL JOIN booked USING (job_id)
)
SELECT jobs.job_id, outcome, source_records, resume_offset, sent_records, (sent_records + 99) // 100 AS sent_batches,
       row_id AS first_row_id, (coalesce(success, 0) + sent_records)::BIGINT AS total_success,
       coalesce(failed, 0)::BIGINT AS total_failed
FROM jobs LEFT JOIN numbered ON numbered.job_id = jobs.job_id AND record_index = resume_offset
