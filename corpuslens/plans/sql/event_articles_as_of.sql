WITH windows AS (
  SELECT DISTINCT id || side.suffix AS event, strptime(data, '%Y-%m-%d')::DATE + side.first AS first_day,
         strptime(data, '%Y-%m-%d')::DATE + side.last AS last_day
    FROM event_list, (VALUES ('_start', -7, -1), ('_end', 1, 7)) side(suffix, first, last)
),
deliveries AS (
  SELECT DISTINCT doc_id, timezone('UTC', ingested_at) AS ingested_at, text, replace(source, '"', '') AS source,
         CASE WHEN regexp_full_match(replace(pub_date, '"', ''), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN try_strptime(replace(pub_date, '"', ''), '%d.%m.%Y')::DATE END AS pub_date
    FROM articles
),
states AS (
  SELECT w.event, (w.last_day + 1)::TIMESTAMP AS closed_at, w.first_day, w.last_day, d.*
    FROM windows w JOIN deliveries d ON d.ingested_at < (w.last_day + 1)::TIMESTAMP
 QUALIFY row_number() OVER (PARTITION BY w.event, w.last_day, d.doc_id ORDER BY d.ingested_at DESC) = 1
)
SELECT event, closed_at, doc_id, ingested_at, pub_date, source, text
  FROM states WHERE pub_date BETWEEN first_day AND last_day
