WITH clean AS (
  SELECT try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS eventTime, uid, eid, type
  FROM faq_events
  WHERE type IN ('f', 'i') AND uid IS NOT NULL
    AND regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
last AS (SELECT uid, arg_max_null(eid, (eventTime, type, eid IS NOT NULL, eid)) AS eid, arg_max_null(type, (eventTime, type, eid IS NOT NULL, eid)) AS type,
                max(eventTime) AS eventTime FROM clean GROUP BY uid)
SELECT uid, eid, eventTime FROM last
WHERE type = 'f' AND epoch_us((SELECT max(eventTime) FROM clean)) - epoch_us(eventTime) <= 600000000
