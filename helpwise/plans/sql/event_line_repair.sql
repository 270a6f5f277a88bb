WITH lines AS (
  SELECT DISTINCT ON (src_file, line_no) *, lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS code,
         regexp_replace(ts, '^\s+|\s+$', '', 'g') AS t,
         CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END AS strict
  FROM faq_events
),
read AS (
  SELECT *, CASE
    WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{3})?') THEN try_strptime(left(t, 19), '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(t, '%Y-%m-%dT%H:%M:%SZ')
    WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%d/%m/%Y %H:%M:%S')
    WHEN regexp_full_match(t, '[0-9]{13}') THEN make_timestamp(CAST(t AS BIGINT) // 1000 * 1000000) END AS eventTime
  FROM lines
)
SELECT src_file, line_no, eventTime, uid, eid, code AS type FROM read
WHERE uid IS NOT NULL AND code IN ('f', 'i') AND eventTime IS NOT NULL AND (type NOT IN ('f', 'i') OR strict IS NULL)
