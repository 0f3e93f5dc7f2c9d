-- Employees without their private columns.
SELECT DISTINCT * EXCLUDE (internal_id, password_hash, notes) FROM employee_rows
