-- Log rows repaired as far as possible, with the first column that still breaks the model.
WITH s AS (
  SELECT * REPLACE (CASE lower(regexp_replace(status, '@TRIM@', '', 'g')) WHEN 'blocked' THEN 'Blocked' WHEN 'allowed' THEN 'Allowed' ELSE status END AS status,
                    coalesce(created_at, CASE WHEN "timestamp" BETWEEN -62135596800000 AND 253402300799999
                                              THEN make_timestamptz("timestamp" * 1000) END) AS created_at)
  FROM comment_log)
SELECT comment_id, user_id, username, text, status, created_at, coalesce(updated_at, created_at) AS updated_at,
       coalesce("timestamp", floor(epoch_us(created_at) / 1000)::BIGINT) AS "timestamp",
       CASE WHEN coalesce(user_id, '') = '' THEN 'user_id' WHEN coalesce(username, '') = '' THEN 'username'
            WHEN coalesce(text, '') = '' THEN 'text' WHEN coalesce(status, '') NOT IN ('Blocked', 'Allowed') THEN 'status'
            WHEN created_at IS NULL THEN 'created_at' END AS problem
FROM s
