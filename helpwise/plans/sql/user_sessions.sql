WITH lines AS (
  SELECT src_file, line_no, any_value(ts) AS ts, any_value(uid) AS uid, any_value(eid) AS eid,
         any_value(type) AS type
  FROM faq_events GROUP BY src_file, line_no
),
ev AS (SELECT uid, type, try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS eventTime FROM lines
       WHERE uid IS NOT NULL AND type IS NOT NULL
         AND regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(eventTime) OVER w IS NULL
                       OR epoch_us(eventTime) - epoch_us(lag(eventTime) OVER w) > 1800000000 THEN 1 ELSE 0 END AS st
      FROM ev WINDOW w AS (PARTITION BY uid ORDER BY eventTime)),
s AS (SELECT *, sum(st) OVER (PARTITION BY uid ORDER BY eventTime ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT uid, min(eventTime) AS session_start, max(eventTime) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE type = 'f') AS reads, count(*) FILTER (WHERE type = 'i') AS tickets,
       count(*) FILTER (WHERE type = 's') AS searches
FROM s GROUP BY uid, sid
