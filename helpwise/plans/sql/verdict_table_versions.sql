WITH arrivals AS (SELECT src_file, CAST(arrived_at AS DATE) AS d FROM event_files),
versions AS (SELECT DISTINCT d AS version FROM arrivals),
clean AS (
  SELECT v.version, try_strptime(e.ts, '%Y-%m-%d %H:%M:%S') AS eventTime, e.uid, e.eid, e.type
  FROM versions v JOIN (SELECT src_file, min(d) AS first FROM arrivals GROUP BY src_file) f ON f.first <= v.version
  JOIN faq_events e ON e.src_file = f.src_file
  WHERE e.type IN ('f', 'i') AND e.uid IS NOT NULL
    AND regexp_full_match(e.ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(e.ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
paired AS (
  SELECT *, lead(type) OVER w AS next_type, (epoch_us(lead(eventTime) OVER w) - epoch_us(eventTime)) // 1000000 AS gap
  FROM clean WINDOW w AS (PARTITION BY version, uid ORDER BY eventTime, type, eid NULLS FIRST)
),
verdicts AS (
  SELECT version, CAST(eventTime AS DATE) AS day, coalesce(gap < 360, false) AS failed
  FROM paired WHERE type = 'f' AND (gap IS NULL OR gap > 600 OR next_type = 'i')
)
SELECT version, day, count(*) AS verdicts, count(*) FILTER (NOT failed) AS successful, count(*) FILTER (failed) AS failed
FROM verdicts GROUP BY ALL
