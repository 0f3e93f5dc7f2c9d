-- Per job, the emails that are missing, extra, equal, different or doubled in the target.
WITH sent AS (
    SELECT job_id, email,
           arg_max([full_name, coalesce(nullif(department, ''), 'General'), job_title, start_date], row_id) AS ours
    FROM employee_rows WHERE email <> '' GROUP BY ALL
),
held AS (
    SELECT job_id, email, count(*) AS held_rows,
           arg_max([full_name, department, job_title, start_date], target_id) AS theirs
    FROM target_employees WHERE email <> '' GROUP BY ALL
)
SELECT job_id, count(ours) AS source_keys, count(theirs) AS target_keys,
       count(*) FILTER (theirs IS NULL) AS missing_in_target,
       count(*) FILTER (ours IS NULL) AS only_in_target,
       count(*) FILTER (ours IS NOT DISTINCT FROM theirs) AS matching,
       count(*) FILTER (ours IS NOT NULL AND theirs IS NOT NULL AND ours IS DISTINCT FROM theirs) AS differing,
       count(*) FILTER (held_rows > 1) AS doubled_in_target
FROM sent FULL JOIN held USING (job_id, email)
GROUP BY job_id
