SELECT * FROM bonus_outbox WHERE event_type = 'bonus_transaction'
