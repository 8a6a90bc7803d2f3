SELECT id, event_ts, event_type FROM bonus_outbox ORDER BY id
