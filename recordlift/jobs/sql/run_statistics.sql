-- Each job's progress, speed and time left.
WITH entries AS (
    SELECT * FROM batch_ledger
    QUALIFY row_number() OVER (PARTITION BY job_id, batch_number ORDER BY entry_id DESC) = 1
),
booked AS (
    SELECT job_id, sum(success_count)::BIGINT AS loaded, sum(failed_count)::BIGINT AS refused,
           epoch_us(max(saved_at)) - epoch_us(min(saved_at)) AS micros
    FROM entries GROUP BY job_id
),
sizes AS (SELECT job_id, count(DISTINCT row_id) AS records FROM employee_rows GROUP BY job_id)
SELECT job_id, coalesce(records, 0) AS total, coalesce(loaded + refused, 0) AS processed,
       coalesce(loaded, 0) AS success, coalesce(refused, 0) AS failed, greatest(total - processed, 0) AS remaining,
       CASE processed WHEN 0 THEN 0 ELSE 100e0 * success / processed END AS success_pct,
       coalesce(micros, 0) / 1e6 AS elapsed_secs,
       processed / nullif(elapsed_secs, 0) AS records_per_sec,
       CASE WHEN remaining = 0 THEN 0 WHEN records_per_sec > 0 THEN remaining / records_per_sec END AS eta_secs
FROM sizes FULL JOIN booked USING (job_id)
