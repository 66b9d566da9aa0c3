-- Accounts with trimmed lowercase unique email and a valid role.
WITH c AS (
  SELECT admin_id, user_name, ts_lower(trimmed_email) AS email,
         coalesce(role, 'user') AS role, created_at
  FROM (SELECT *, regexp_replace(email, '@TRIM@', '', 'g') AS trimmed_email FROM accounts)),
v AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY created_at, admin_id) AS r
      FROM c WHERE role IN ('user', 'admin'))
SELECT admin_id, user_name, email, role FROM v WHERE r = 1
