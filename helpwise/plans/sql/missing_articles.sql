WITH tickets AS (
  SELECT DISTINCT try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS t, uid, eid
  FROM faq_events
  WHERE type = 'i' AND uid IS NOT NULL
    AND regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
profiles AS (
  SELECT uid, lower(split_part(arg_max_null(locale, updated_at), '-', 1)) AS lang FROM site_users GROUP BY uid
),
judged AS (
  SELECT k.t, k.uid, k.eid, p.lang, count(a.eid) AS articles, count(a.eid) FILTER (a.lang = p.lang) AS own
  FROM tickets k JOIN profiles p ON p.uid = k.uid
  LEFT JOIN faq_articles a ON a.related_issue = k.eid AND a.published_at <= k.t AND (a.retired_at IS NULL OR a.retired_at > k.t)
  GROUP BY ALL
)
SELECT eid AS issue_eid, lang, count(*) AS tickets, count(DISTINCT uid) AS users, count(*) FILTER (articles > 0) AS translatable
FROM judged WHERE own = 0 GROUP BY ALL
