-- Log rows created at or after as_of minus one hour (no upper bound).
SELECT * FROM comment_log WHERE created_at >= TIMESTAMPTZ '2025-03-30 19:00:00+00'
