-- The class of each answer, and the seconds that a 429 answer asks to wait.
WITH classified AS (
    SELECT DISTINCT attempt_id,
           CASE WHEN http_status IS NULL THEN 'network' WHEN http_status BETWEEN 200 AND 299 THEN 'success'
                WHEN http_status = 429 THEN 'rate_limit' WHEN http_status IN (401, 403) THEN 'auth'
                ELSE 'api_error' END AS response_class,
           try_cast(regexp_extract(retry_after, '^\s*\+?([0-9]+)\s*$', 1) AS UBIGINT) AS asked
    FROM load_attempts
)
SELECT attempt_id, response_class, response_class NOT IN ('success', 'auth') AS retryable,
       CASE response_class WHEN 'rate_limit' THEN asked::DECIMAL(20, 0) END AS retry_after_secs
FROM classified
