SELECT id, date_trunc('second', event_ts) AS event_second FROM bonus_outbox
