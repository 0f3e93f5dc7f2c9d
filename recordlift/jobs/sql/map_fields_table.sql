-- Employees with their fields renamed, copied and defaulted.
SELECT DISTINCT row_id, full_name AS display_name, email AS contact_email, email AS login,
       coalesce(nullif(department, ''), 'General') AS unit, 'Unknown' AS country, NULL::VARCHAR AS job_role,
       source_file, source_line
FROM employee_rows
