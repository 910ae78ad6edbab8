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
    FROM (SELECT source, event_id, phase, event, unnest(regexp_extract_all(replace(text, '"', ''), '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM matched)
   GROUP BY ALL
), piv AS (
  SELECT source, event_id, word,
         sum(CASE WHEN phase = 'start' THEN n ELSE 0 END) AS cs,
         sum(CASE WHEN phase = 'end' THEN n ELSE 0 END) AS ce
    FROM ec GROUP BY ALL
),
t AS (SELECT source, event_id, sum(ce)::DOUBLE AS ne, sum(cs)::DOUBLE AS ns FROM piv GROUP BY ALL HAVING sum(ce) > 0 AND sum(cs) > 0)
SELECT source, event_id,
       sum(CASE WHEN ce > 0 AND cs > 0 THEN (ce / ne) * ln((ce / ne) / (cs / ns)) END) AS dkl,
       sum(CASE WHEN ce > 0 AND cs > 0 THEN 1 ELSE 0 END)::BIGINT AS shared_words,
       coalesce(sum(CASE WHEN ce > 0 AND cs > 0 THEN ce / ne END), 0.0) AS shared_mass
  FROM piv JOIN t USING (source, event_id)
 GROUP BY source, event_id
