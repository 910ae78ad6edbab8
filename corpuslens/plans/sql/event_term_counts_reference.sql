WITH calendar AS (
  SELECT id AS event_id, strptime(data, '%Y-%m-%d')::DATE AS event_date,
         CASE WHEN o < 0 THEN 'start' ELSE 'end' END AS phase,
         id || '_' || CASE WHEN o < 0 THEN 'start' ELSE 'end' END AS event,
         o::INTEGER AS day_offset,
         (strptime(data, '%Y-%m-%d')::DATE + o::INTEGER) AS day
    FROM event_list, range(-7, 8) r(o)
   WHERE o <> 0
),
clean AS (SELECT doc_id, CASE WHEN regexp_full_match(replace(pub_date, '"', ''), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN try_strptime(replace(pub_date, '"', ''), '%d.%m.%Y')::DATE END AS pub_date, title, text, replace(source, '"', '') AS source, timezone('UTC', ingested_at) AS ingested_at
  FROM articles),
matched AS (
  SELECT c.source, k.event_id, k.phase, k.event, c.text
    FROM clean c JOIN calendar k ON c.pub_date = k.day
   WHERE c.source IN ('Gazeta_Codzienna', 'Dziennik_Krajowy', 'Ekspres_Miejski')
),
ec AS (
  SELECT source, event_id, phase, event, word, count(*) AS n
    FROM (SELECT source, event_id, phase, event, unnest(string_split(replace(text, '"', ''), ' ')) AS word FROM matched)
   GROUP BY ALL
)
SELECT source, event, word, sum(n)::BIGINT AS count FROM ec GROUP BY source, event, word
