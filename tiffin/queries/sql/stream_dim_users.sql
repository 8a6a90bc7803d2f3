{{latest_users}}
