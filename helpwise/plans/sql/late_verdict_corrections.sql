WITH clean AS (
  SELECT DISTINCT ON (src_file, line_no) src_file, try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS eventTime, uid, eid, type
  FROM faq_events
  WHERE type IN ('f', 'i') AND uid IS NOT NULL
    AND regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
latest AS (SELECT src_file, max(eventTime) AS latest FROM clean GROUP BY src_file),
marks AS (
  SELECT f.src_file, max(l.latest) OVER (ORDER BY f.arrived_at, f.delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 5 MINUTE AS mark
  FROM event_files f LEFT JOIN latest l ON l.src_file = f.src_file
),
delivered AS (
  SELECT c.eventTime, c.uid, c.eid, c.type, m.mark IS NULL OR c.eventTime > m.mark AS on_time
  FROM clean c JOIN marks m ON m.src_file = c.src_file
),
chosen AS (
  SELECT 'full' AS run, eventTime, uid, eid, type FROM delivered
  UNION ALL SELECT 'live', eventTime, uid, eid, type FROM delivered WHERE on_time
),
scored AS (
  SELECT *, epoch_us(lead(eventTime) OVER w) // 1000000 - epoch_us(eventTime) // 1000000 AS gap,
         lead(eventTime) OVER w AS nt, lead(eid) OVER w AS ne, lead(type) OVER w AS ny
  FROM chosen WINDOW w AS (PARTITION BY run, uid ORDER BY eventTime, type, eid NULLS FIRST)
),
verdicts AS (
  SELECT run, CAST(coalesce(gap <= 600 AND gap // 60 <= 5, false) AS INTEGER) AS FDefCount,
         1 - CAST(coalesce(gap <= 600 AND gap // 60 <= 5, false) AS INTEGER) AS SDefCount,
         CASE WHEN gap <= 600 THEN ne ELSE eid END AS currentEid, CASE WHEN gap <= 600 THEN nt ELSE eventTime END AS currentEventTime,
         eid, eventTime, uid
  FROM scored WHERE type = 'f' AND (gap IS NULL OR gap > 600 OR ny = 'i')
)
SELECT CASE WHEN max(run) = 'live' THEN 'remove' ELSE 'add' END AS change, FDefCount, SDefCount, currentEid, currentEventTime, eid, eventTime, uid
FROM verdicts GROUP BY ALL HAVING count(*) = 1
