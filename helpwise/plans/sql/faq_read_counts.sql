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
),
per AS (SELECT eid, count(*) AS reads, count(DISTINCT uid) AS readers FROM clean_lines WHERE type = 'f' GROUP BY eid)
SELECT a.eid, a.title, a.category, a.retired_at IS NOT NULL AS retired,
       CAST(coalesce(per.reads, 0) AS BIGINT) AS reads, CAST(coalesce(per.readers, 0) AS BIGINT) AS readers
FROM faq_articles a LEFT JOIN per ON per.eid = a.eid
