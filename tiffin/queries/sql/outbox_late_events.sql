SELECT id AS event_id, event_type, event_ts,
       max(event_ts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water_ts,
       epoch_us(high_water_ts) - epoch_us(event_ts) AS behind_micros
FROM bonus_outbox
QUALIFY behind_micros >= 0
