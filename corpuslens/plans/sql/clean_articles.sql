SELECT doc_id, CASE WHEN regexp_full_match(replace(pub_date, '"', ''), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN try_strptime(replace(pub_date, '"', ''), '%d.%m.%Y')::DATE END AS pub_date, title, text, replace(source, '"', '') AS source, timezone('UTC', ingested_at) AS ingested_at
  FROM articles
