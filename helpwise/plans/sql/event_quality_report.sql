WITH lines AS (
  SELECT src_file, line_no, any_value(ts) AS ts, any_value(uid) AS uid, any_value(eid) AS eid,
         any_value(type) AS type
  FROM faq_events GROUP BY src_file, line_no
),
st AS (SELECT src_file, eid, type, CASE
    WHEN ts IS NULL AND uid IS NULL AND eid IS NULL AND type IS NULL THEN 'blank'
    WHEN type NOT IN ('f', 'i') AND lower(trim(type)) IN ('f', 'i') THEN 'type_variant'
    WHEN type IS NULL OR type NOT IN ('f', 'i') THEN 'ignored'
    WHEN ts IS NULL OR NOT regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         OR try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_ts'
    WHEN uid IS NULL THEN 'null_uid'
    ELSE 'clean' END AS status FROM lines)
SELECT src_file, count(*) AS lines, count(*) FILTER (WHERE status = 'clean') AS clean,
       count(*) FILTER (WHERE status = 'ignored') AS ignored, count(*) FILTER (WHERE status = 'blank') AS blank,
       count(*) FILTER (WHERE status = 'type_variant') AS type_variant, count(*) FILTER (WHERE status = 'bad_ts') AS bad_ts,
       count(*) FILTER (WHERE status = 'null_uid') AS null_uid,
       count(*) FILTER (WHERE status = 'clean' AND type = 'f' AND (eid IS NULL OR eid NOT IN (SELECT eid FROM faq_articles))) AS unknown_faq
FROM st GROUP BY src_file
