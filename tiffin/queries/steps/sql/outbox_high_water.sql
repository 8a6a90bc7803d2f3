SELECT max(id) AS last_id, max(event_ts) AS last_ts FROM bonus_outbox
