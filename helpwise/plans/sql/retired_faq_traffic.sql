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
), lines AS (
  SELECT src_file, line_no, any_value(ts) AS ts, any_value(uid) AS uid, any_value(eid) AS eid,
         any_value(type) AS type
  FROM faq_events GROUP BY src_file, line_no
),
clean_lines AS (
  SELECT try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS eventTime, uid, eid, type, src_file, line_no
  FROM lines
  WHERE type IN ('f', 'i') AND uid IS NOT NULL
    AND regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
r AS (SELECT eid, retired_at FROM faq_articles WHERE retired_at IS NOT NULL),
ra AS (SELECT r.eid, count(*) AS reads_after FROM r JOIN clean_lines c ON c.eid = r.eid AND c.type = 'f'
       AND c.eventTime >= r.retired_at GROUP BY r.eid),
fa AS (SELECT r.eid, count(*) AS failed_after FROM r JOIN verdicts v ON v.eid = r.eid AND v.FDefCount = 1
       AND v.eventTime >= r.retired_at GROUP BY r.eid)
SELECT r.eid, r.retired_at, ra.reads_after, CAST(coalesce(fa.failed_after, 0) AS BIGINT) AS failed_after
FROM r JOIN ra ON ra.eid = r.eid LEFT JOIN fa ON fa.eid = r.eid
