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
   WHERE c.source IS NOT NULL
),
ec AS (
  SELECT source, event_id, phase, event, word, count(*) AS n
    FROM (SELECT source, event_id, phase, event, unnest(regexp_extract_all(replace(text, '"', ''), '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM matched)
   GROUP BY ALL
), cc AS (
  SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(replace(text, '"', ''), '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM articles) GROUP BY word
),
q AS (SELECT word, n / (SELECT sum(n)::DOUBLE FROM cc) AS prob FROM cc),
p AS (SELECT source, event, word, sum(n)::DOUBLE AS n FROM ec GROUP BY ALL),
t AS (SELECT source, event, sum(n) AS total FROM p GROUP BY ALL)
SELECT source, event, sum(n / total * ln(n / total / prob)) AS dkl, any_value(total)::BIGINT AS tokens
  FROM p JOIN t USING (source, event) JOIN q USING (word)
 GROUP BY source, event
