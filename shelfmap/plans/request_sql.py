"""SQL statements of what the request and item-history queries return, for DuckDB over the input tables."""

from __future__ import annotations

from shelfmap.plans.expected_sql import (
    _CATEGORY_SCORES, _CLICKS, _DICTIONARY, _FEATURES, _GRADED, _LOG_WINDOW, _ROLLUP, _SCORES, _SEGMENT, _TREE, _with,
)

_SEARCHES = f"""
searches AS (
  SELECT DISTINCT ON (request_id) request_id, ts, visitor_id, shown, {_SEGMENT.format("key_word")} AS term
  FROM search_request
),
hits AS (SELECT request_id, item_id, ts FROM search_action WHERE action = 'click')"""

SEARCH_QUALITY_SQL = _with(_SEARCHES) + """,
first_hits AS (SELECT request_id, min(ts) AS first_ts FROM hits GROUP BY request_id),
best AS (
  SELECT request_id, min(list_position(s.shown, h.item_id)) AS place
  FROM searches s JOIN hits h USING (request_id) WHERE list_contains(s.shown, h.item_id) GROUP BY request_id
)
SELECT CAST(strftime(make_timestamp(s.ts * 1000), '%Y%m%d') AS BIGINT) AS day, count(*) AS searches,
       count(*) FILTER (WHERE coalesce(len(shown), 0) = 0) AS empty,
       count(*) FILTER (WHERE len(shown) > 0 AND first_ts IS NULL) AS abandoned,
       avg(coalesce(1.0 / place, 0)) FILTER (WHERE len(shown) > 0) AS mrr,
       median(first_ts - s.ts) AS median_ms
FROM searches s LEFT JOIN first_hits USING (request_id) LEFT JOIN best USING (request_id) GROUP BY 1"""

REFORMULATIONS_SQL = _with(_SEARCHES) + """,
steps AS (
  SELECT visitor_id, ts, coalesce(term, '') AS term, request_id IN (SELECT request_id FROM hits) AS hit,
         lead(ts) OVER w AS next_ts, lead(coalesce(term, '')) OVER w AS next_term,
         lead(request_id IN (SELECT request_id FROM hits)) OVER w AS next_hit
  FROM searches WHERE visitor_id IS NOT NULL WINDOW w AS (PARTITION BY visitor_id ORDER BY ts, request_id)
),
misses AS (SELECT term, count(*) AS n FROM steps WHERE NOT hit GROUP BY term)
SELECT term AS from_query, next_term AS to_query, count(*) AS times, count(DISTINCT visitor_id) AS visitors,
       count(*) / any_value(n) AS share
FROM steps JOIN misses USING (term)
WHERE NOT hit AND next_hit AND next_ts - ts <= 1800000 AND term <> '' AND next_term <> '' AND term <> next_term
GROUP BY 1, 2"""

ITEM_APPEAL_SQL = _with(_SEARCHES) + """,
entries AS (
  SELECT request_id, term, unnest(shown) AS item_id, generate_subscripts(shown, 1) AS place FROM searches WHERE term <> ''
),
seen AS (
  SELECT request_id, term, item_id, min(place) AS place FROM entries WHERE item_id IS NOT NULL GROUP BY ALL
),
flagged AS (
  SELECT s.*, EXISTS (SELECT 1 FROM hits h WHERE h.request_id = s.request_id AND h.item_id = s.item_id) AS hit FROM seen s
),
rates AS (SELECT place, avg(CAST(hit AS INT)) AS rate FROM flagged GROUP BY place)
SELECT term AS term_query, item_id, count(*) AS impressions, count(*) FILTER (WHERE hit) AS clicks,
       sum(rate) AS expected, CASE WHEN sum(rate) > 0 THEN count(*) FILTER (WHERE hit) / sum(rate) END AS appeal
FROM flagged JOIN rates USING (place) GROUP BY 1, 2"""

RELATED_ITEMS_SQL = """
WITH clicks AS (
  SELECT visitor_id, item_id, ts, ts - lag(ts) OVER (PARTITION BY visitor_id ORDER BY ts) AS gap
  FROM search_action WHERE action = 'click' AND visitor_id IS NOT NULL AND item_id IS NOT NULL
),
visits AS (
  SELECT DISTINCT visitor_id, item_id, visit FROM (
    SELECT *, sum(CASE WHEN gap > 1800000 THEN 1 ELSE 0 END) OVER (PARTITION BY visitor_id ORDER BY ts) AS visit FROM clicks)
),
sizes AS (SELECT item_id, count(*) AS n FROM visits GROUP BY item_id),
pairs AS (
  SELECT a.item_id, b.item_id AS other_id, count(*) AS visits
  FROM visits a JOIN visits b USING (visitor_id, visit) WHERE a.item_id <> b.item_id GROUP BY 1, 2 HAVING count(*) >= 2
),
scored AS (
  SELECT p.*, round(visits / sqrt(s.n * o.n), 6) AS similarity
  FROM pairs p JOIN sizes s ON s.item_id = p.item_id JOIN sizes o ON o.item_id = p.other_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_id) AS rank, other_id, visits, similarity
FROM scored QUALIFY rank <= 10"""

ITEM_HISTORY_SQL = """
WITH old AS (
  SELECT *, valid_to IS NULL AND valid_from = max(valid_from) OVER (PARTITION BY id) AS current
  FROM (SELECT DISTINCT * FROM item_history WHERE valid_from < 20261130)
),
snapshot AS (SELECT DISTINCT id, cid FROM item WHERE pt = 20261130),
kept AS (SELECT o.id FROM old o JOIN snapshot s ON o.id = s.id AND o.cid IS NOT DISTINCT FROM s.cid WHERE current)
SELECT id, cid, valid_from, CASE WHEN current AND id NOT IN (FROM kept) THEN 20261130 ELSE valid_to END AS valid_to FROM old
UNION ALL
SELECT id, cid, 20261130, NULL FROM snapshot WHERE id NOT IN (FROM kept)"""

RECATEGORISED_CLICKS_SQL = _with(_LOG_WINDOW, _CLICKS, _FEATURES) + r""",
dated AS (
  SELECT CAST(item_id AS BIGINT) AS id, CAST(strftime(make_timestamp(ts * 1000), '%Y%m%d') AS BIGINT) AS day,
         (10.0 + CASE WHEN ts = max_ts THEN 50.0 ELSE 0.0 END) *
         CASE WHEN (1796083200000 - ts) / 86400000.0 <= 0 THEN 0.99
              WHEN (1796083200000 - ts) / 86400000.0 >= 180 THEN 0.01
              ELSE 1.0 / (1.0 + pow(99.0, (1796083200000 - ts) / 86400000.0 / 90.0 - 1.0)) END AS score
  FROM features WHERE regexp_full_match(item_id, '[+-]?[0-9]+') AND TRY_CAST(item_id AS BIGINT) IS NOT NULL
),
placed AS (
  SELECT d.id, d.score, CASE WHEN (h.valid_to IS NULL OR h.valid_to > d.day) AND h.cid > 0 THEN h.cid END AS then_cid,
         CASE WHEN i.cid > 0 THEN i.cid END AS now_cid
  FROM dated d ASOF LEFT JOIN (SELECT DISTINCT * FROM item_history) h ON d.id = h.id AND d.day >= h.valid_from
  LEFT JOIN (SELECT DISTINCT id, cid FROM item WHERE pt = 20261130) i ON i.id = d.id
)
SELECT then_cid, now_cid, count(*) AS clicks, count(DISTINCT id) AS items, sum(score) AS click_score
FROM placed WHERE then_cid IS DISTINCT FROM now_cid GROUP BY 1, 2"""

_INTENT = (_LOG_WINDOW, _CLICKS, _FEATURES, _SCORES, _DICTIONARY, _TREE, _CATEGORY_SCORES, _ROLLUP, _GRADED)

UNMAPPED_ITEM_CATEGORIES_SQL = _with(*_INTENT) + f""",
unmapped AS (
  SELECT DISTINCT id, CASE WHEN cid IS NULL OR cid <= 0 THEN 'no_cid'
              WHEN cid IN (SELECT cate1_id FROM tree UNION SELECT cate2_id FROM tree WHERE cate2_id > 0) THEN 'inner'
              WHEN cid IN (SELECT id FROM category WHERE pt = 20261130 AND id IS NOT NULL) THEN 'unreached'
              ELSE 'unknown' END AS reason
  FROM item WHERE pt = 20261130 AND id > 0 AND coalesce(cid NOT IN (SELECT leaf_cate_id FROM tree) OR cid <= 0, true)
),
shares AS (
  SELECT term_query, cate_id, wt_clk / sum(wt_clk) OVER (PARTITION BY term_query) AS share FROM graded WHERE level = 'leaf'
),
votes AS (
  SELECT u.id, u.reason, h.cate_id, sum(s.click_score * h.share) AS vote
  FROM scores s
  JOIN unmapped u ON regexp_full_match(s.item_id, '[+-]?[0-9]+') AND TRY_CAST(s.item_id AS BIGINT) = u.id
  JOIN shares h ON h.term_query = {_SEGMENT.format("s.key_word")}
  GROUP BY ALL
)
SELECT id AS item_id, reason, cate_id AS leaf_cate_id,
       (SELECT min(leaf_cate_name) FROM tree WHERE leaf_cate_id = cate_id) AS leaf_cate_name,
       vote / sum(vote) OVER (PARTITION BY id) AS confidence
FROM votes QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(vote, 4) DESC, cate_id) = 1"""

# The predictions are the leaf categories of the day before; the clicks are mapped by the run day's catalogue.
_DAY_BEFORE = [
    part.replace("20261130", "20261129").replace("20260604", "20260603").replace("1796083200000", "1795996800000")
    for part in _INTENT
]

NEXT_DAY_ACCURACY_SQL = f"""
WITH predictions AS ({_with(*_DAY_BEFORE)} SELECT term_query, rnk, cate_id, cat_lv FROM graded WHERE level = 'leaf'),
truth AS (
  {_with(_LOG_WINDOW, _CLICKS, _TREE)}
  SELECT {_SEGMENT.format("c.key_word")} AS term_query, i.cid
  FROM clicks c
  JOIN item i ON i.pt = 20261130 AND i.id > 0 AND regexp_full_match(c.item_id, '[+-]?[0-9]+') AND TRY_CAST(c.item_id AS BIGINT) = i.id
  WHERE c.pt = 20261130 AND i.cid > 0 AND i.cid IN (SELECT leaf_cate_id FROM tree)
)
SELECT t.term_query, count(*) AS clicks, count(*) FILTER (WHERE p.rnk = 1) AS top_hits,
       count(*) FILTER (WHERE p.cat_lv = 'A') AS a_hits,
       t.term_query IN (SELECT term_query FROM predictions) AS predicted
FROM truth t LEFT JOIN predictions p ON p.term_query = t.term_query AND p.cate_id = t.cid
WHERE t.term_query <> '' GROUP BY t.term_query"""

CLICK_ATTRIBUTION_SQL = """
SELECT a.request_id, a.action, a.item_id, a.ts, s.key_word, nullif(list_position(s.shown, a.item_id), 0) AS rank,
       a.ts - s.ts AS delay_ms, s.request_id IS NOT NULL AS matched
FROM search_action a LEFT JOIN (SELECT DISTINCT ON (request_id) * FROM search_request) s USING (request_id)"""

LATE_SESSIONS_SQL = """
WITH events AS (
  SELECT visitor_id, ts, is_search, date_diff('day', CAST(make_timestamp(ts * 1000) AS DATE), CAST(strptime(CAST(pt AS VARCHAR), '%Y%m%d') AS DATE)) AS days_late
  FROM (SELECT visitor_id, ts, pt, true AS is_search FROM search_request
        UNION ALL SELECT visitor_id, ts, pt, false FROM search_action)
  WHERE visitor_id IS NOT NULL
),
gaps AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY visitor_id ORDER BY ts) AS gap FROM events WHERE days_late <= 14
),
numbered AS (
  SELECT *, sum(CASE WHEN gap > 1800000 THEN 1 ELSE 0 END) OVER (PARTITION BY visitor_id ORDER BY ts) AS session FROM gaps
)
SELECT visitor_id, min(ts) AS session_start, max(ts) AS session_end, count(*) FILTER (WHERE is_search) AS searches,
       count(*) FILTER (WHERE NOT is_search) AS actions, count(*) FILTER (WHERE days_late > 4) AS late
FROM numbered GROUP BY visitor_id, session"""
