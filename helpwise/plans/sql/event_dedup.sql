WITH lines AS (
  SELECT src_file, line_no, any_value(ts) AS ts, any_value(uid) AS uid, any_value(eid) AS eid,
         any_value(type) AS type
  FROM faq_events GROUP BY src_file, line_no
)
SELECT src_file, line_no, ts, uid, eid, type FROM lines
WHERE NOT (ts IS NULL AND uid IS NULL AND eid IS NULL AND type IS NULL)
