-- Rows and pages (10 per page, at least one) of the search for 'free'.
WITH n AS (SELECT count(*) AS matching_rows FROM comment_log
           WHERE contains(coalesce(ts_lower(text), ''), 'free') OR contains(coalesce(ts_lower(username), ''), 'free'))
SELECT matching_rows, CAST(greatest(ceil(matching_rows / 10.0), 1) AS BIGINT) AS page_count FROM n
