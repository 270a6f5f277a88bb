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
per AS (SELECT uid, count(*) AS events FROM clean_lines GROUP BY uid),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY events DESC, uid) AS INTEGER) AS rank, uid, events,
                  CAST(events AS DOUBLE) / (SELECT sum(events) FROM per) AS share FROM per)
SELECT * FROM ranked WHERE rank <= 20
