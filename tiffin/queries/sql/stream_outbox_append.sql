SELECT *, event_ts::DATE AS event_date FROM bonus_outbox
