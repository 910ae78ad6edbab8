WITH calendar AS (
  SELECT id AS event_id, strptime(data, '%Y-%m-%d')::DATE AS event_date,
         CASE WHEN o < 0 THEN 'start' ELSE 'end' END AS phase,
         id || '_' || CASE WHEN o < 0 THEN 'start' ELSE 'end' END AS event,
         o::INTEGER AS day_offset,
         (strptime(data, '%Y-%m-%d')::DATE + o::INTEGER) AS day
    FROM event_list, range(-7, 8) r(o)
   WHERE o <> 0
)
SELECT event_id, event_date, phase, event, day FROM calendar
