SELECT * FROM (
  SELECT src_file, line_no, ts, uid, eid, type, CASE
    WHEN ts IS NULL AND uid IS NULL AND eid IS NULL AND type IS NULL THEN 'blank'
    WHEN type NOT IN ('f', 'i') AND lower(trim(type)) IN ('f', 'i') THEN 'type_variant'
    WHEN type IS NULL OR type NOT IN ('f', 'i') THEN 'ignored'
    WHEN ts IS NULL OR NOT regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         OR try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_ts'
    WHEN uid IS NULL THEN 'null_uid'
    ELSE 'clean' END AS reason FROM faq_events
) WHERE reason IN ('blank', 'type_variant', 'bad_ts', 'null_uid')
