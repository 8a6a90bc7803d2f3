SELECT id, year(event_ts)::INT AS year, month(event_ts)::INT AS month, day(event_ts)::INT AS day,
       strftime(event_ts, '%H:%M:%S') AS time, event_ts::DATE AS date
FROM bonus_outbox
