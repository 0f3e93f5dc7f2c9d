-- What a sync does to each job under the strategy of the job's own spec.
WITH specs AS (SELECT * FROM job_specs QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY spec_id DESC) = 1),
jobs AS (
    SELECT job_id, key_field,
           CASE WHEN sync_mode IS DISTINCT FROM 'incremental' THEN 'full'
                WHEN coalesce(key_field, '') NOT IN ('full_name', 'email', 'department', 'job_title', 'start_date')
                THEN 'refused'
                WHEN on_conflict IN ('update', 'error') THEN on_conflict
                ELSE 'skip' END AS strategy
    FROM (SELECT DISTINCT job_id FROM employee_rows) LEFT JOIN specs USING (job_id)
),
both_sides AS (
    SELECT DISTINCT row_id, job_id, email, full_name, department, job_title, start_date FROM employee_rows
    UNION ALL
    SELECT NULL, job_id, email, full_name, department, job_title, start_date FROM target_employees
),
per_key AS (
    SELECT job_id, strategy, count(row_id) AS incoming, count(*) - count(row_id) AS held,
           nullif(CASE key_field WHEN 'email' THEN email WHEN 'full_name' THEN full_name
                                 WHEN 'department' THEN department WHEN 'job_title' THEN job_title
                                 WHEN 'start_date' THEN start_date END, '') AS sync_key
    FROM both_sides JOIN jobs USING (job_id)
    GROUP BY ALL
),
effects AS (
    SELECT *, CASE WHEN strategy IN ('full', 'refused') THEN strategy WHEN sync_key IS NULL THEN 'keyless'
                   WHEN incoming = 0 THEN 'untouched' WHEN held = 0 THEN 'new' ELSE strategy END AS effect
    FROM per_key
)
SELECT job_id, strategy,
       sum(CASE effect WHEN 'full' THEN incoming WHEN 'new' THEN 1 ELSE 0 END)::BIGINT AS inserted,
       count(*) FILTER (effect = 'update') AS updated,
       count(*) FILTER (effect = 'skip') AS skipped,
       sum(CASE effect WHEN 'keyless' THEN incoming WHEN 'error' THEN 1 ELSE 0 END)::BIGINT AS failed,
       sum(CASE effect WHEN 'full' THEN held ELSE 0 END)::BIGINT AS deleted,
       sum(CASE effect WHEN 'full' THEN incoming WHEN 'new' THEN 1 WHEN 'update' THEN 1 ELSE held END)::BIGINT
           AS target_rows
FROM effects
GROUP BY ALL
