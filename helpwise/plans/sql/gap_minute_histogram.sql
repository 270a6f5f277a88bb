WITH clean AS (
  SELECT try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS eventTime, uid, eid, type
  FROM faq_events
  WHERE type IN ('f', 'i') AND uid IS NOT NULL
    AND regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), paired_clean AS (
  SELECT *, lead(eventTime) OVER w AS nt, lead(eid) OVER w AS ne, lead(type) OVER w AS ny,
         lag(eventTime) OVER w AS pt, lag(eid) OVER w AS pe, lag(type) OVER w AS py
  FROM clean WINDOW w AS (PARTITION BY uid ORDER BY eventTime, type, eid NULLS FIRST)
)
SELECT CAST(CASE WHEN ((epoch_us(nt) - epoch_us(eventTime)) // 1000000) // 60 <= 60 THEN ((epoch_us(nt) - epoch_us(eventTime)) // 1000000) // 60 ELSE 61 END AS BIGINT) AS bucket, count(*) AS pairs
FROM paired_clean WHERE type = 'f' AND ny = 'i' GROUP BY ALL
