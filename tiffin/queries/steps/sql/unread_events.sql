SELECT * FROM bonus_outbox
WHERE id > coalesce((SELECT last_id FROM ({{typed_cursors}}) WHERE workflow_key = 'outbox_last_id'), -1)
