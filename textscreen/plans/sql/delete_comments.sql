-- The log without comments named by valid delete actions.
SELECT * FROM comment_log WHERE comment_id NOT IN (
  SELECT comment_id FROM mod_actions WHERE lower(trim(action)) = 'delete')
