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
per AS (SELECT src_file, count(*) AS n, max(eventTime) AS mx FROM clean_lines GROUP BY src_file),
d AS (SELECT f.delivery_id, f.src_file, f.arrived_at, coalesce(per.n, 0) AS clean_rows,
             max(per.mx) OVER (ORDER BY f.arrived_at, f.delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 5 MINUTE AS watermark
      FROM event_files f LEFT JOIN per ON per.src_file = f.src_file)
SELECT d.delivery_id, d.src_file, d.arrived_at, CAST(d.clean_rows AS BIGINT) AS clean_rows, d.watermark,
       CAST((SELECT count(*) FROM clean_lines c WHERE c.src_file = d.src_file AND c.eventTime <= d.watermark) AS BIGINT) AS late_rows
FROM d
