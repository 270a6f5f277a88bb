WITH clean AS (
  SELECT try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS eventTime, uid, eid, type
  FROM faq_events
  WHERE type IN ('f', 'i') AND uid IS NOT NULL
    AND regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), uniq AS (SELECT DISTINCT eventTime, uid, eid, type FROM clean), paired_uniq AS (
  SELECT *, lead(eventTime) OVER w AS nt, lead(eid) OVER w AS ne, lead(type) OVER w AS ny,
         lag(eventTime) OVER w AS pt, lag(eid) OVER w AS pe, lag(type) OVER w AS py
  FROM uniq WINDOW w AS (PARTITION BY uid ORDER BY eventTime, type, eid NULLS FIRST)
)
SELECT eid, count(*) AS dwell_reads, avg(CAST(((epoch_us(nt) - epoch_us(eventTime)) // 1000000) AS DOUBLE)) AS avg_dwell_seconds
FROM paired_uniq WHERE type = 'f' AND nt IS NOT NULL AND ((epoch_us(nt) - epoch_us(eventTime)) // 1000000) <= 600 GROUP BY eid
