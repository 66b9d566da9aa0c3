-- Entries present at 2025-03-15 00:00:00 UTC.
SELECT * FROM blocklist WHERE created_at IS NULL OR created_at <= TIMESTAMPTZ '2025-03-15 00:00:00+00'
