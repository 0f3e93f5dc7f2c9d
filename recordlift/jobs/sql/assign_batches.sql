-- The batch of 100 and the place in it of each record with an email.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY row_id) - 1 AS record_index
    FROM (SELECT DISTINCT * FROM employee_rows)
),
passing AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY row_id) - 1 AS place FROM numbered WHERE email <> ''
)
SELECT row_id, job_id, record_index, place // 100 + 1 AS batch_number, (place % 100)::INTEGER AS batch_index
FROM passing
