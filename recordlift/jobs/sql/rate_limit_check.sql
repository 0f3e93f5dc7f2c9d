-- Each job's busiest window of one second against its rate limit.
WITH specs AS (SELECT * FROM job_specs QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY spec_id DESC) = 1),
windows AS (
    SELECT *, count(*) OVER (PARTITION BY job_id ORDER BY epoch_us(sent_at)
                             RANGE BETWEEN CURRENT ROW AND 999999 FOLLOWING) AS in_window
    FROM (SELECT DISTINCT attempt_id, job_id, sent_at, http_status FROM load_attempts)
),
peaks AS (
    SELECT job_id, count(*) AS requests, count(*) FILTER (http_status = 429) AS throttled,
           max(in_window) AS peak_requests, first(sent_at ORDER BY in_window DESC, sent_at) AS peak_start
    FROM windows GROUP BY job_id
),
limited AS (
    SELECT peaks.*, CASE WHEN rate_limit >= 1 THEN rate_limit ELSE 10 END AS allowed
    FROM peaks LEFT JOIN specs USING (job_id)
)
SELECT job_id, allowed AS rate_limit, requests, throttled, peak_requests, peak_start,
       peak_requests > allowed AS over_limit
FROM limited
