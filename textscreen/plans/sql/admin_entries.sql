-- Admin entries with the moderator's name and email.
SELECT b.entry_id, b.text, b.admin_id, a.user_name, a.email
FROM blocklist b LEFT JOIN accounts a ON a.admin_id = b.admin_id
WHERE b.source = 'admin'
