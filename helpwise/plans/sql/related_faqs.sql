WITH lines AS (
  SELECT DISTINCT ON (src_file, line_no) uid, eid, type, try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS t
  FROM faq_events
  WHERE uid IS NOT NULL AND type IS NOT NULL
    AND regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
marked AS (
  SELECT *, coalesce(epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY uid ORDER BY t)) > 1800000000, true) AS opens FROM lines
),
visits AS (
  SELECT uid, eid, type, sum(opens::INT) OVER (PARTITION BY uid ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM marked
),
seen AS (
  SELECT DISTINCT v.uid, v.visit, v.eid FROM visits v JOIN faq_articles a ON a.eid = v.eid WHERE v.type = 'f'
),
totals AS (SELECT eid, count(*) AS n FROM seen GROUP BY eid),
pairs AS (
  SELECT a.eid, b.eid AS related_eid, count(*) AS visits_both
  FROM seen a JOIN seen b ON a.uid = b.uid AND a.visit = b.visit AND a.eid <> b.eid GROUP BY ALL
),
scored AS (
  SELECT p.*, visits_both / (x.n + y.n - visits_both) AS score
  FROM pairs p JOIN totals x ON x.eid = p.eid JOIN totals y ON y.eid = p.related_eid
  JOIN faq_articles r ON r.eid = p.related_eid WHERE r.retired_at IS NULL
)
SELECT eid, CAST(row_number() OVER w AS INTEGER) AS rank, related_eid, visits_both, score FROM scored
WINDOW w AS (PARTITION BY eid ORDER BY score DESC, related_eid)
QUALIFY rank <= 10
