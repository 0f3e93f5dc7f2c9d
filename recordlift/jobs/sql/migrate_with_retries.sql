-- Each batch's tries and outcome against the recorded answers, up to its job's first refusal of credentials.
WITH specs AS (SELECT * FROM job_specs QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY spec_id DESC) = 1),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY row_id) - 1 AS record_index
    FROM (SELECT DISTINCT * FROM employee_rows)
),
batches AS (
    SELECT job_id, record_index // CASE WHEN batch_size >= 1 THEN batch_size ELSE 100 END + 1 AS batch_number,
           count(*) AS record_count
    FROM numbered LEFT JOIN specs USING (job_id) GROUP BY ALL
),
recorded AS (
    SELECT job_id, batch_number, attempt, attempt_id, http_status FROM load_attempts
    QUALIFY row_number() OVER (PARTITION BY job_id, batch_number, attempt ORDER BY attempt_id DESC) = 1
),
answered AS (
    SELECT job_id, batch_number, record_count, attempt AS tries,
           CASE WHEN attempt_id IS NULL THEN 200 ELSE http_status END AS last_status,
           CASE WHEN last_status BETWEEN 200 AND 299 THEN 'accepted' WHEN last_status IN (401, 403) THEN 'auth'
                ELSE 'failed' END AS outcome
    FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM batches) LEFT JOIN recorded USING (job_id, batch_number, attempt)
),
last_tries AS (
    SELECT * FROM answered WHERE outcome <> 'failed' OR tries = 3
    QUALIFY tries = min(tries) OVER (PARTITION BY job_id, batch_number)
)
SELECT * FROM last_tries
QUALIFY coalesce(batch_number <= min(batch_number) FILTER (outcome = 'auth') OVER (PARTITION BY job_id), true)
