WITH clean AS (
  SELECT try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS eventTime, uid, eid, type
  FROM faq_events
  WHERE type IN ('f', 'i') AND uid IS NOT NULL
    AND regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
paired_clean AS (
  SELECT *, lead(eventTime) OVER w AS nt, lead(eid) OVER w AS ne, lead(type) OVER w AS ny,
         lag(eventTime) OVER w AS pt, lag(eid) OVER w AS pe, lag(type) OVER w AS py
  FROM clean WINDOW w AS (PARTITION BY uid ORDER BY eventTime, type, eid NULLS FIRST)
),
scored AS (
  SELECT *, (nt IS NULL OR ((epoch_us(nt) - epoch_us(eventTime)) // 1000000) > 600) AS idle, (((epoch_us(nt) - epoch_us(eventTime)) // 1000000) // 60) <= 5 AS quick
  FROM paired_clean WHERE type = 'f'
),
verdicts AS (
  SELECT CAST(CASE WHEN NOT idle AND quick THEN 1 ELSE 0 END AS INTEGER) AS FDefCount,
         CAST(CASE WHEN NOT idle AND quick THEN 0 ELSE 1 END AS INTEGER) AS SDefCount,
         CASE WHEN idle THEN eid ELSE ne END AS currentEid,
         CASE WHEN idle THEN eventTime ELSE nt END AS currentEventTime,
         eid, eventTime, uid
  FROM scored WHERE idle OR ny = 'i'
)
SELECT a.category, count(DISTINCT v.eid) AS faqs, count(*) AS verdicts,
       CAST(sum(SDefCount) AS BIGINT) AS successful, CAST(sum(FDefCount) AS BIGINT) AS failed,
       CAST(sum(SDefCount) AS DOUBLE) / count(*) AS success_rate
FROM verdicts v LEFT JOIN faq_articles a ON a.eid = v.eid GROUP BY a.category
