SELECT _id, update_ts,
       json_object('_id', _id, 'date', strftime("date", '%Y-%m-%d %H:%M:%S'), 'final_status', final_status,
                   'restaurant', restaurant, 'update_ts', strftime(update_ts, '%Y-%m-%d %H:%M:%S'),
                   'user', "user")::VARCHAR AS json
FROM order_docs
