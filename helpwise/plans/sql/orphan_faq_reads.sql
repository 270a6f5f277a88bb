WITH lines AS (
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
)
SELECT eid, count(*) AS reads, count(DISTINCT uid) AS readers, min(eventTime) AS first_seen, max(eventTime) AS last_seen
FROM clean_lines WHERE type = 'f' AND (eid IS NULL OR eid NOT IN (SELECT eid FROM faq_articles)) GROUP BY eid
