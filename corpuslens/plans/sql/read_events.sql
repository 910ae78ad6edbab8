SELECT id AS event_id, strptime(data, '%Y-%m-%d')::DATE AS event_date FROM event_list
