WITH loaded AS (SELECT src_file, count(DISTINCT line_no) AS actual_rows FROM faq_events GROUP BY src_file)
SELECT f.delivery_id, f.src_file, f.arrived_at, f.declared_rows, CAST(coalesce(l.actual_rows, 0) AS BIGINT) AS actual_rows,
       CAST(row_number() OVER (PARTITION BY f.src_file ORDER BY f.arrived_at, f.delivery_id) AS INTEGER) AS delivery_no,
       CASE WHEN f.declared_rows IS NULL THEN 'missing_count'
            WHEN coalesce(l.actual_rows, 0) < f.declared_rows THEN 'short'
            WHEN coalesce(l.actual_rows, 0) > f.declared_rows THEN 'extra' ELSE 'ok' END AS status
FROM event_files f LEFT JOIN loaded l ON l.src_file = f.src_file
