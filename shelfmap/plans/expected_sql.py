"""What the main queries return, stated as plain SQL over the input tables.

Each constant is one statement for DuckDB over views named like the input
tables (``search_log``, ``item``, ``category``, ...).  Tests run them next
to the Spark jobs and compare the results; they restate the definitions,
not the Spark plans.  Run day 2026-11-30, window from 2026-06-04, scoring
time 2026-12-01 00:00 UTC.
"""

# Search fields of every log row of the click window.
_LOG_WINDOW = r"""
log_window AS (
  SELECT *,
         coalesce(trim(kv['keyword'], ' '), trim(kv['key_word'], ' '), trim(kv['keyWord'], ' ')) AS key_word,
         imei || imsi || device_id || userid AS raw_uid
  FROM search_log
  WHERE pt BETWEEN 20260604 AND 20261130
)"""

# Kept search clicks of the window.
_CLICKS = r"""
clicks AS (
  SELECT pt, key_word, trim(kv['item_id'], ' ') AS item_id, raw_uid, ts
  FROM log_window
  WHERE event_type = 'event_click'
    AND ((os = 'android' AND version >= '4.1') OR (os = 'ios' AND version >= '4.0'))
    AND kv['item_id'] IS NOT NULL AND kv['item_id'] <> ''
    AND key_word IS NOT NULL AND key_word <> ''
    AND (kv['page'] = '搜索结果页'
         OR kv['name'] = '搜索结果页_商品list_点击'
         OR kv['e_name'] IN ('搜索结果页_商品list_点击', '分类搜索结果页_商品list_点击',
                             '搜索结果页_零结果_推荐商品list_点击', '搜索无结果页_推荐商品list_点击',
                             '搜索结果页_少结果_推荐商品list_点击'))
)"""

_FEATURES = r"""
features AS (
  SELECT pt, key_word, item_id, raw_uid, ts,
         count(*) OVER (PARTITION BY pt, key_word, raw_uid, item_id) AS raw_pv_cnt,
         min(ts) OVER (PARTITION BY pt, key_word, raw_uid, item_id) AS min_ts,
         max(ts) OVER (PARTITION BY pt, key_word, raw_uid) AS max_ts
  FROM clicks
)"""

_SCORES = r"""
scores AS (
  SELECT key_word, item_id,
         sum((10.0 + CASE WHEN ts = max_ts THEN 50.0 ELSE 0.0 END) *
             CASE WHEN (1796083200000 - ts) / 86400000.0 <= 0 THEN 0.99
                  WHEN (1796083200000 - ts) / 86400000.0 >= 180 THEN 0.01
                  ELSE 1.0 / (1.0 + pow(99.0, (1796083200000 - ts) / 86400000.0 / 90.0 - 1.0)) END) AS click_score
  FROM features
  GROUP BY key_word, item_id
)"""

# The query dictionary of the window: each day's impression keywords, segmented.
_DICTIONARY = r"""
impressions AS (
  SELECT pt, ts, key_word, raw_uid, kv
  FROM log_window
  WHERE event_type = 'list_show'
    AND key_word IS NOT NULL AND key_word <> ''
    AND (kv['page'] = '搜索结果页'
         OR kv['name'] = '搜索结果页_商品list_曝光'
         OR kv['e_name'] IN ('搜索结果页_商品list_曝光', '分类搜索结果页_商品list_曝光',
                             '搜索结果页_零结果_推荐商品list_曝光', '搜索无结果页_推荐商品list_曝光',
                             '搜索结果页_少结果_推荐商品list_曝光'))
),
dictionary AS (
  SELECT DISTINCT pt, key_word AS raw_query,
         array_to_string(regexp_extract_all(regexp_replace(lower(key_word), '(\p{Han})', ' \1 ', 'g'),
                                            '[\p{L}\p{N}]+'), ' ') AS term_query
  FROM impressions
  WHERE lower(key_word) <> 'null' AND NOT regexp_matches(key_word, '[\t\n\r]')
)"""

_TREE = r"""
nodes AS (
  SELECT id, name, parent_id FROM category WHERE pt = 20261130 AND id IS NOT NULL AND id > 0
),
tree AS (
  SELECT coalesce(c3.id, c2.id, c1.id) AS leaf_cate_id,
         coalesce(c3.name, c2.name, c1.name) AS leaf_cate_name,
         c1.id AS cate1_id, c1.name AS cate1_name,
         coalesce(c2.id, 0) AS cate2_id, coalesce(c2.name, '-1') AS cate2_name,
         coalesce(c3.id, 0) AS cate3_id, coalesce(c3.name, '-1') AS cate3_name
  FROM nodes c1
  LEFT JOIN nodes c2 ON c2.parent_id = c1.id
  LEFT JOIN nodes c3 ON c3.parent_id = c2.id
  WHERE c1.parent_id IS NULL OR c1.parent_id = 0
)"""

_CATEGORY_SCORES = r"""
items AS (
  SELECT id, cid FROM item WHERE pt = 20261130 AND id > 0 AND cid > 0
),
dict_days AS (
  SELECT raw_query, min(term_query) AS term_query, count(DISTINCT pt) AS n_days
  FROM dictionary WHERE term_query <> '' GROUP BY raw_query
),
category_scores AS (
  SELECT s.key_word, d.term_query, i.cid, sum(s.click_score * d.n_days) AS click_score
  FROM scores s
  JOIN items i ON regexp_full_match(s.item_id, '[+-]?[0-9]+') AND TRY_CAST(s.item_id AS BIGINT) = i.id
  JOIN dict_days d ON d.raw_query = s.key_word
  GROUP BY s.key_word, d.term_query, i.cid
)"""

_ROLLUP = r"""
rollup AS (
  SELECT term_query, 'leaf' AS level, leaf_cate_id AS cate_id, leaf_cate_name AS cate_name, sum(click_score) AS click_score
  FROM category_scores c JOIN tree t ON c.cid = t.leaf_cate_id
  GROUP BY term_query, leaf_cate_id, leaf_cate_name
  UNION ALL
  SELECT term_query, 'cate2', cate2_id, cate2_name, sum(click_score)
  FROM category_scores c JOIN tree t ON c.cid = t.leaf_cate_id
  WHERE cate2_id <> 0 AND cate2_name <> '-1'
  GROUP BY term_query, cate2_id, cate2_name
  UNION ALL
  SELECT term_query, 'cate1', cate1_id, cate1_name, sum(click_score)
  FROM category_scores c JOIN tree t ON c.cid = t.leaf_cate_id
  WHERE cate1_name IS NOT NULL
  GROUP BY term_query, cate1_id, cate1_name
)"""

_GRADED = r"""
ranked AS (
  SELECT term_query, level, cate_id, cate_name, round(click_score, 4) AS wt_clk,
         row_number() OVER (PARTITION BY term_query, level ORDER BY round(click_score, 4) DESC, cate_id) AS rnk
  FROM rollup WHERE round(click_score, 4) > 0
),
cand AS (SELECT * FROM ranked WHERE rnk <= 15),
stats AS (
  SELECT term_query, level, count(*) AS n, sum(wt_clk) AS total, min(wt_clk) AS lo, max(wt_clk) AS hi
  FROM cand GROUP BY term_query, level
),
ent AS (
  SELECT c.term_query, c.level,
         CASE WHEN s.n = 1 THEN 0.0 ELSE -sum((c.wt_clk / s.total) * log2(c.wt_clk / s.total)) END AS entropy
  FROM cand c JOIN stats s USING (term_query, level)
  GROUP BY c.term_query, c.level, s.n
),
graded AS (
  SELECT c.term_query, c.level, c.rnk, c.cate_id, c.cate_name, c.wt_clk,
         CASE WHEN s.hi = s.lo THEN 1.0 ELSE (c.wt_clk - s.lo) / (s.hi - s.lo) END AS nm_wt_clk,
         CASE WHEN c.rnk <= CASE WHEN s.n = 1 THEN 1
                                 ELSE greatest(2, least(s.n, CAST(ceil(pow(2.0, e.entropy) - 1e-9) AS BIGINT))) END
              THEN 'A' WHEN c.rnk = s.n THEN 'C' ELSE 'B' END AS cat_lv,
         CASE WHEN s.n = 1 THEN 'Y' ELSE 'N' END AS is_peak
  FROM cand c JOIN stats s USING (term_query, level) JOIN ent e USING (term_query, level)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


SEARCH_CLICK_FEATURES_SQL = _with(_LOG_WINDOW, _CLICKS, _FEATURES) + """
SELECT pt, key_word, item_id, raw_uid, ts, raw_pv_cnt, min_ts, max_ts FROM features"""

KEYWORD_ITEM_SCORES_SQL = _with(_LOG_WINDOW, _CLICKS, _FEATURES, _SCORES) + """
SELECT key_word, item_id, click_score FROM scores"""

CATEGORY_TREE_SQL = _with(_TREE) + """
SELECT * FROM tree"""

KEYWORD_CATEGORY_SCORES_SQL = _with(_LOG_WINDOW, _CLICKS, _FEATURES, _SCORES, _DICTIONARY, _CATEGORY_SCORES) + """
SELECT key_word, term_query, cid, click_score FROM category_scores"""

QUERY_CATEGORY_ROLLUP_SQL = _with(
    _LOG_WINDOW, _CLICKS, _FEATURES, _SCORES, _DICTIONARY, _TREE, _CATEGORY_SCORES, _ROLLUP
) + """
SELECT term_query, level, cate_id, cate_name, click_score FROM rollup"""

QUERY_LEAF_INTENT_SQL = _with(
    _LOG_WINDOW, _CLICKS, _FEATURES, _SCORES, _DICTIONARY, _TREE, _CATEGORY_SCORES, _ROLLUP, _GRADED
) + """
SELECT term_query, cate_id AS leaf_cate_id, cate_name AS leaf_cate_name, wt_clk, nm_wt_clk, cat_lv, is_peak
FROM graded WHERE level = 'leaf'"""

QUERY_CLICK_ENTROPY_SQL = _with(
    _LOG_WINDOW, _CLICKS, _FEATURES, _SCORES, _DICTIONARY, _TREE, _CATEGORY_SCORES, _ROLLUP, _GRADED
) + """
SELECT s.term_query, s.level, CAST(s.n AS INTEGER) AS n, s.total, e.entropy,
       CAST(CASE WHEN s.n = 1 THEN 1
            ELSE greatest(2, least(s.n, CAST(ceil(pow(2.0, e.entropy) - 1e-9) AS BIGINT))) END AS INTEGER) AS top_n
FROM stats s JOIN ent e USING (term_query, level)"""

TOP_LEAF_CATEGORY_SQL = _with(
    _LOG_WINDOW, _CLICKS, _FEATURES, _SCORES, _DICTIONARY, _TREE, _CATEGORY_SCORES, _ROLLUP, _GRADED
) + """
SELECT q.term_query,
       coalesce(string_agg(CAST(g.cate_id AS VARCHAR), ',' ORDER BY g.rnk)
                FILTER (WHERE g.cat_lv = 'A'), '') AS cate_ids
FROM (SELECT DISTINCT term_query FROM rollup WHERE level = 'leaf') q
LEFT JOIN graded g ON g.term_query = q.term_query AND g.level = 'leaf'
GROUP BY q.term_query"""


# Impressions of the window (without the dictionary step).
_IMPRESSIONS = _DICTIONARY.split(",\ndictionary AS")[0]

# Search fields of the run day's partition.
_LOG_DAY = r"""
log_day AS (
  SELECT *,
         coalesce(trim(kv['keyword'], ' '), trim(kv['key_word'], ' '), trim(kv['keyWord'], ' ')) AS key_word,
         imei || imsi || device_id || userid AS raw_uid
  FROM search_log
  WHERE pt = 20261130
)"""

_CLICK_SURFACE = r"""(kv['page'] = '搜索结果页'
         OR kv['name'] = '搜索结果页_商品list_点击'
         OR kv['e_name'] IN ('搜索结果页_商品list_点击', '分类搜索结果页_商品list_点击',
                             '搜索结果页_零结果_推荐商品list_点击', '搜索无结果页_推荐商品list_点击',
                             '搜索结果页_少结果_推荐商品list_点击'))"""

_SHOW_SURFACE = r"""(kv['page'] = '搜索结果页'
         OR kv['name'] = '搜索结果页_商品list_曝光'
         OR kv['e_name'] IN ('搜索结果页_商品list_曝光', '分类搜索结果页_商品list_曝光',
                             '搜索结果页_零结果_推荐商品list_曝光', '搜索无结果页_推荐商品list_曝光',
                             '搜索结果页_少结果_推荐商品list_曝光'))"""

_CLIENT = "((os = 'android' AND version >= '4.1') OR (os = 'ios' AND version >= '4.0'))"

KEYWORD_IMPRESSIONS_SQL = _with(_LOG_WINDOW, _IMPRESSIONS) + """
SELECT pt, key_word, count(*) AS show_pv, count(DISTINCT raw_uid) AS show_uv
FROM impressions GROUP BY pt, key_word"""

ITEM_IMPRESSIONS_SQL = _with(_LOG_DAY) + f"""
SELECT trim(piece, ' ') AS item_id, key_word, count(*) AS show_pv, count(DISTINCT raw_uid) AS show_uv
FROM (SELECT unnest(string_split(kv['ids'], ',')) AS piece, key_word, raw_uid
      FROM log_day
      WHERE event_type = 'list_show' AND {_SHOW_SURFACE} AND {_CLIENT}
        AND key_word IS NOT NULL AND key_word <> '' AND kv['ids'] IS NOT NULL)
GROUP BY 1, 2"""

VISITOR_CLICK_SUMMARY_SQL = _with(_LOG_DAY) + f"""
SELECT key_word, trim(kv['item_id'], ' ') AS item_id, raw_uid, count(*) AS raw_pv_cnt,
       CAST(floor((min(ts) + 500) / 1000) AS BIGINT) AS ts
FROM log_day
WHERE event_type = 'event_click' AND {_CLIENT} AND {_CLICK_SURFACE}
  AND kv['item_id'] IS NOT NULL AND kv['item_id'] <> '' AND key_word IS NOT NULL
GROUP BY 1, 2, 3"""

ITEM_CLICK_COUNTS_SQL = f"""
SELECT key_word, item_id, CAST(sum(raw_pv_cnt) AS BIGINT) AS click_pv, count(DISTINCT raw_uid) AS click_uv
FROM ({VISITOR_CLICK_SUMMARY_SQL}) GROUP BY 1, 2"""

BRAND_ALIASES_SQL = """
SELECT DISTINCT id AS brand_id, lower(piece) AS brand_name
FROM (SELECT id, unnest(string_split(name, '/')) AS piece FROM brand
      WHERE pt = 20261130 AND id > 0 AND name IS NOT NULL AND name <> '')
WHERE piece <> ''"""

BRAND_PRODUCT_COUNTS_SQL = f"""
SELECT a.brand_id, a.brand_name, c.cid AS leaf_cate_id, c.prod_num
FROM (SELECT brand, cid, count(DISTINCT product_id) AS prod_num FROM item
      WHERE pt = 20261130 AND status = 1 AND id > 0 AND product_id > 0 AND cid > 0 AND brand > 0
      GROUP BY 1, 2) c
JOIN ({BRAND_ALIASES_SQL}) a ON a.brand_id = c.brand"""

BRAND_ALIAS_COLLISIONS_SQL = f"""
SELECT brand_name, count(DISTINCT brand_id) AS brands, list_sort(list(DISTINCT brand_id)) AS brand_ids
FROM ({BRAND_ALIASES_SQL}) GROUP BY 1 HAVING count(DISTINCT brand_id) >= 2"""

ZERO_RESULT_KEYWORDS_SQL = _with(_LOG_WINDOW, _IMPRESSIONS) + """
SELECT key_word, impressions, zero_result, few_result, zero_result / impressions AS zero_share
FROM (SELECT key_word, count(*) AS impressions,
             count(*) FILTER (WHERE kv['e_name'] IN ('搜索结果页_零结果_推荐商品list_曝光', '搜索无结果页_推荐商品list_曝光')) AS zero_result,
             count(*) FILTER (WHERE kv['e_name'] = '搜索结果页_少结果_推荐商品list_曝光') AS few_result
      FROM impressions GROUP BY 1)
WHERE zero_result + few_result > 0"""

CLIENT_VERSION_MIX_SQL = _with(_LOG_WINDOW) + f"""
SELECT os, version, count(*) AS rows, count(*) FILTER (WHERE event_type = 'event_click') AS clicks,
       count(DISTINCT raw_uid) AS visitors, coalesce({_CLIENT}, false) AS supported
FROM log_window GROUP BY os, version"""

LATE_ARRIVAL_SQL = """
SELECT pt, CAST(datediff('day', CAST(make_timestamp(CAST(floor(ts / 1000.0) * 1000000 AS BIGINT)) AS DATE),
                         strptime(CAST(pt AS VARCHAR), '%Y%m%d')::DATE) AS INTEGER) AS lag_days,
       count(*) AS rows, count(*) FILTER (WHERE event_type = 'event_click') AS clicks
FROM search_log GROUP BY 1, 2"""

DUPLICATE_EVENT_SQL = """
SELECT pt, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeats,
       count(*) FILTER (WHERE n > 1) AS events_repeated
FROM (SELECT pt, ts, event_type, os, version, imei, imsi, device_id, userid,
             list_sort(map_entries(kv)) AS kv_entries, count(*) AS n
      FROM search_log GROUP BY ALL)
GROUP BY pt"""

SEARCH_LOG_QUALITY_SQL = f"""
SELECT pt, count(*) AS clicks,
       count(*) FILTER (WHERE NOT coalesce({_CLIENT}, false)) AS bad_client,
       count(*) FILTER (WHERE NOT coalesce({_CLICK_SURFACE}, false)) AS off_surface,
       count(*) FILTER (WHERE kv['item_id'] IS NULL OR kv['item_id'] = '') AS no_item,
       count(*) FILTER (WHERE kw IS NULL OR kw = '') AS no_keyword,
       count(*) FILTER (WHERE kept) AS kept,
       count(*) FILTER (WHERE kept AND NOT regexp_full_match(trim(kv['item_id'], ' '), '[+-]?[0-9]+')) AS bad_item_id
FROM (SELECT *, coalesce(trim(kv['keyword'], ' '), trim(kv['key_word'], ' '), trim(kv['keyWord'], ' ')) AS kw,
             coalesce({_CLIENT}, false) AND coalesce({_CLICK_SURFACE}, false)
             AND coalesce(kv['item_id'] <> '', false)
             AND coalesce(coalesce(trim(kv['keyword'], ' '), trim(kv['key_word'], ' '), trim(kv['keyWord'], ' ')) <> '', false) AS kept
      FROM search_log WHERE event_type = 'event_click')
GROUP BY pt"""

PARTITION_READY_SQL = """
SELECT table_name, row_count > 0 AS present, row_count FROM (
  SELECT 'search_log' AS table_name, count(*) FILTER (WHERE pt = 20261130) AS row_count FROM search_log
  UNION ALL SELECT 'item', count(*) FILTER (WHERE pt = 20261130) FROM item
  UNION ALL SELECT 'product', count(*) FILTER (WHERE pt = 20261130) FROM product
  UNION ALL SELECT 'category', count(*) FILTER (WHERE pt = 20261130) FROM category
  UNION ALL SELECT 'brand', count(*) FILTER (WHERE pt = 20261130) FROM brand)"""

CATEGORY_NAME_CONFLICTS_SQL = """
SELECT trim(name, ' ') AS name, count(DISTINCT id) AS nodes, list_sort(list(DISTINCT id)) AS ids,
       list_sort(list(DISTINCT cate_type)) AS levels
FROM category WHERE pt = 20261130 AND name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT id) >= 2"""

INACTIVE_ITEM_CLICKS_SQL = _with(_LOG_WINDOW, _CLICKS) + """
SELECT i.id AS item_id, i.status, count(*) AS clicks, count(DISTINCT c.key_word) AS keywords, max(c.ts) AS last_ts
FROM clicks c JOIN item i ON i.pt = 20261130 AND i.id > 0
  AND regexp_full_match(c.item_id, '[+-]?[0-9]+') AND TRY_CAST(c.item_id AS BIGINT) = i.id
WHERE i.status <> 1
GROUP BY 1, 2"""

SEARCH_FUNNEL_SQL = _with(_LOG_WINDOW) + f"""
SELECT key_word, count(*) FILTER (WHERE i) AS impressions, count(*) FILTER (WHERE c) AS clicks,
       count(*) FILTER (WHERE a) AS carts, count(DISTINCT raw_uid) AS visitors
FROM (SELECT key_word, raw_uid,
             event_type = 'list_show' AND coalesce({_SHOW_SURFACE}, false) AS i,
             event_type = 'event_click' AND coalesce({_CLIENT}, false) AND coalesce({_CLICK_SURFACE}, false)
               AND coalesce(kv['item_id'] <> '', false) AS c,
             event_type = 'add_cart' AS a
      FROM log_window WHERE key_word IS NOT NULL AND key_word <> '')
WHERE i OR c OR a
GROUP BY key_word"""

KEYWORD_CLICK_THROUGH_SQL = _with(_LOG_WINDOW, _CLICKS, _IMPRESSIONS) + """
SELECT coalesce(s.key_word, c.key_word) AS key_word, coalesce(s.n, 0) AS impressions, coalesce(c.n, 0) AS clicks,
       CASE WHEN coalesce(s.n, 0) > 0 THEN coalesce(c.n, 0) / s.n END AS ctr
FROM (SELECT key_word, count(*) AS n FROM impressions WHERE pt = 20261130 GROUP BY 1) s
FULL JOIN (SELECT key_word, count(*) AS n FROM clicks WHERE pt = 20261130 GROUP BY 1) c ON s.key_word = c.key_word"""

NEW_KEYWORDS_SQL = _with(_LOG_WINDOW, _IMPRESSIONS) + """
SELECT key_word, count(*) AS show_pv, count(DISTINCT raw_uid) AS show_uv
FROM impressions WHERE pt = 20261130
  AND key_word NOT IN (SELECT key_word FROM impressions WHERE pt < 20261130)
GROUP BY 1"""

HOT_KEYWORD_SQL = _with(_LOG_WINDOW) + """
SELECT CAST(rank AS INTEGER) AS rank, key_word, rows, rows / (SELECT count(*) FROM log_window) AS share
FROM (SELECT key_word, count(*) AS rows, row_number() OVER (ORDER BY count(*) DESC, key_word) AS rank
      FROM log_window WHERE key_word IS NOT NULL AND key_word <> '' GROUP BY 1)
WHERE rank <= 20"""

VISITOR_SESSIONS_SQL = _with(_LOG_WINDOW) + """
, ev AS (
  SELECT raw_uid, ts, key_word, event_type = 'event_click' AS is_click
  FROM log_window
  WHERE event_type IN ('list_show', 'event_click') AND key_word IS NOT NULL AND key_word <> '' AND raw_uid IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY raw_uid ORDER BY ts) IS NULL
                   OR ts - lag(ts) OVER (PARTITION BY raw_uid ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS brk
  FROM ev
), numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY raw_uid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM marked
)
SELECT raw_uid, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE is_click) AS clicks, count(DISTINCT key_word) AS keywords
FROM numbered GROUP BY raw_uid, sid"""

SERVING_LIVE_VERSIONS_SQL = """
SELECT rowkey, write_ts, CAST(version AS INTEGER) AS version, cate_info, pt FROM (
  SELECT *, row_number() OVER (PARTITION BY rowkey ORDER BY write_ts DESC) AS version
  FROM (SELECT DISTINCT ON (rowkey, write_ts) rowkey, write_ts, cate_info, pt FROM served_profiles
        WHERE cate_info IS NOT NULL AND write_ts > TIMESTAMPTZ '2026-11-21 00:00:00+00'))
WHERE version <= 3"""

SERVED_STALENESS_SQL = """
SELECT rowkey, count(DISTINCT write_ts) AS cells,
       max(write_ts) FILTER (WHERE cate_info IS NOT NULL) AS newest_write_ts,
       (epoch_us(TIMESTAMPTZ '2026-12-01 00:00:00+00') - epoch_us(max(write_ts) FILTER (WHERE cate_info IS NOT NULL))) / 86400000000.0 AS age_days,
       coalesce(max(write_ts) FILTER (WHERE cate_info IS NOT NULL) <= TIMESTAMPTZ '2026-11-21 00:00:00+00', true) AS expired
FROM served_profiles GROUP BY rowkey"""

SERVED_RESTORE_SQL = """
SELECT DISTINCT ON (rowkey) rowkey, cate_info, pt FROM served_profiles
WHERE cate_info IS NOT NULL AND pt BETWEEN 20261031 AND 20261124
ORDER BY rowkey, pt DESC, write_ts DESC"""

TERM_DOCUMENT_FREQUENCY_SQL = _with(_LOG_WINDOW, _DICTIONARY) + """
SELECT d.pt, d.term, d.df, n.n_docs FROM (
  SELECT pt, term, count(*) AS df FROM (
    SELECT DISTINCT pt, raw_query, unnest(string_split(term_query, ' ')) AS term FROM dictionary)
  WHERE term <> '' GROUP BY 1, 2) d
JOIN (SELECT pt, count(*) AS n_docs FROM dictionary GROUP BY 1) n USING (pt)"""

KEYWORD_VARIANTS_SQL = _with(_LOG_WINDOW, _DICTIONARY) + """
SELECT term_query, count(DISTINCT raw_query) AS variants, list_sort(list(DISTINCT raw_query)) AS raw_queries,
       count(DISTINCT pt) AS days
FROM dictionary WHERE term_query <> '' GROUP BY 1 HAVING count(DISTINCT raw_query) >= 2"""

CATEGORY_DAILY_CLICKS_SQL = _with(_LOG_WINDOW, _CLICKS, _TREE) + """
SELECT c.pt, t.cate1_id, first(t.cate1_name) AS cate1_name, count(*) AS clicks, count(DISTINCT c.raw_uid) AS visitors
FROM clicks c
JOIN item i ON i.pt = 20261130 AND i.id > 0 AND i.cid > 0
  AND regexp_full_match(c.item_id, '[+-]?[0-9]+') AND TRY_CAST(c.item_id AS BIGINT) = i.id
JOIN tree t ON t.leaf_cate_id = i.cid
GROUP BY 1, 2"""

UNMAPPED_ITEMS_SQL = _with(_TREE) + """
SELECT reason, count(*) AS items, count(*) FILTER (WHERE status = 1) AS active FROM (
  SELECT i.status,
         CASE WHEN i.cid IS NULL OR i.cid <= 0 THEN 'no_cid'
              WHEN i.cid IN (SELECT leaf_cate_id FROM tree) THEN 'leaf'
              WHEN i.cid IN (SELECT cate1_id FROM tree UNION SELECT cate2_id FROM tree WHERE cate2_id > 0) THEN 'inner'
              WHEN i.cid IN (SELECT id FROM category WHERE pt = 20261130 AND id IS NOT NULL) THEN 'unreached'
              ELSE 'unknown' END AS reason
  FROM item i WHERE i.pt = 20261130 AND i.id IS NOT NULL)
GROUP BY 1"""

CATALOGUE_CHANGES_SQL = """
WITH io AS (SELECT * FROM item WHERE pt = 20261129), inw AS (SELECT * FROM item WHERE pt = 20261130),
co AS (SELECT * FROM category WHERE pt = 20261129), cn AS (SELECT * FROM category WHERE pt = 20261130)
SELECT 'item' AS table_name, n.id, 'added' AS change, NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM inw n ANTI JOIN io o USING (id)
UNION ALL SELECT 'item', o.id, 'removed', NULL, NULL FROM io o ANTI JOIN inw n USING (id)
UNION ALL SELECT 'item', o.id, 'cid', CAST(o.cid AS VARCHAR), CAST(n.cid AS VARCHAR) FROM io o JOIN inw n USING (id) WHERE o.cid IS DISTINCT FROM n.cid
UNION ALL SELECT 'item', o.id, 'status', CAST(o.status AS VARCHAR), CAST(n.status AS VARCHAR) FROM io o JOIN inw n USING (id) WHERE o.status IS DISTINCT FROM n.status
UNION ALL SELECT 'category', n.id, 'added', NULL, NULL FROM cn n ANTI JOIN co o USING (id)
UNION ALL SELECT 'category', o.id, 'removed', NULL, NULL FROM co o ANTI JOIN cn n USING (id)
UNION ALL SELECT 'category', o.id, 'name', o.name, n.name FROM co o JOIN cn n USING (id) WHERE o.name IS DISTINCT FROM n.name
UNION ALL SELECT 'category', o.id, 'status', CAST(o.status AS VARCHAR), CAST(n.status AS VARCHAR) FROM co o JOIN cn n USING (id) WHERE o.status IS DISTINCT FROM n.status
UNION ALL SELECT 'category', o.id, 'parent', CAST(o.parent_id AS VARCHAR), CAST(n.parent_id AS VARCHAR) FROM co o JOIN cn n USING (id) WHERE o.parent_id IS DISTINCT FROM n.parent_id"""

QUERY_DEMO_SAMPLE_SQL = _with(
    _LOG_WINDOW, _CLICKS, _FEATURES, _SCORES, _DICTIONARY, _TREE, _CATEGORY_SCORES, _ROLLUP
) + """
, strength AS (
  SELECT term_query, sum(click_score) AS s FROM (
    SELECT term_query, click_score, row_number() OVER (PARTITION BY term_query ORDER BY click_score DESC) AS r
    FROM rollup WHERE level = 'leaf') WHERE r <= 5 GROUP BY 1
), ranked AS (
  SELECT term_query, row_number() OVER (ORDER BY s, term_query) AS rnk FROM strength
)
SELECT 'random_id' AS rowkey,
       coalesce((SELECT string_agg(term_query, ',' ORDER BY term_query) FROM ranked WHERE rnk <= 60000 AND rnk % 10 = 7), '') AS query_info"""

QUERY_BRAND_AFFINITY_SQL = _with(_LOG_WINDOW, _CLICKS, _FEATURES, _SCORES) + r"""
, per_brand AS (
  SELECT array_to_string(regexp_extract_all(regexp_replace(lower(s.key_word), '(\p{Han})', ' \1 ', 'g'), '[\p{L}\p{N}]+'), ' ') AS term_query,
         i.brand AS brand_id, sum(s.click_score) AS click_score
  FROM scores s JOIN item i ON i.pt = 20261130 AND i.id > 0 AND i.brand > 0
    AND regexp_full_match(s.item_id, '[+-]?[0-9]+') AND TRY_CAST(s.item_id AS BIGINT) = i.id
  GROUP BY 1, 2
)
SELECT term_query, brand_id, click_score, click_score / sum(click_score) OVER (PARTITION BY term_query) AS share
FROM per_brand WHERE term_query <> ''"""

DICTIONARY_COVERAGE_SQL = _with(_LOG_WINDOW, _CLICKS, _FEATURES, _DICTIONARY, _TREE) + """
, scored AS (
  SELECT f.*, (10.0 + CASE WHEN ts = max_ts THEN 50.0 ELSE 0.0 END) *
             CASE WHEN (1796083200000 - ts) / 86400000.0 <= 0 THEN 0.99
                  WHEN (1796083200000 - ts) / 86400000.0 >= 180 THEN 0.01
                  ELSE 1.0 / (1.0 + pow(99.0, (1796083200000 - ts) / 86400000.0 / 90.0 - 1.0)) END AS score,
         i.cid
  FROM features f LEFT JOIN (SELECT id, cid FROM item WHERE pt = 20261130 AND id > 0 AND cid > 0) i
    ON regexp_full_match(f.item_id, '[+-]?[0-9]+') AND TRY_CAST(f.item_id AS BIGINT) = i.id
), flagged AS (
  SELECT score, cid IS NOT NULL AS at_item,
         cid IS NOT NULL AND key_word IN (SELECT raw_query FROM dictionary WHERE term_query <> '') AS at_word,
         cid IS NOT NULL AND key_word IN (SELECT raw_query FROM dictionary WHERE term_query <> '')
           AND cid IN (SELECT leaf_cate_id FROM tree) AS at_leaf
  FROM scored
)
SELECT 'clicks' AS stage, count(*) AS rows, coalesce(sum(score), 0.0) AS score FROM flagged
UNION ALL SELECT 'item', count(*), coalesce(sum(score), 0.0) FROM flagged WHERE at_item
UNION ALL SELECT 'dictionary', count(*), coalesce(sum(score), 0.0) FROM flagged WHERE at_word
UNION ALL SELECT 'leaf', count(*), coalesce(sum(score), 0.0) FROM flagged WHERE at_leaf"""

STREAM_CLICK_COUNTS_SQL = _with(_LOG_WINDOW, _CLICKS) + """
SELECT pt, key_word, count(*) AS clicks, count(DISTINCT raw_uid) AS visitors FROM clicks GROUP BY 1, 2"""

FIRST_IMPRESSIONS_SQL = _with(_LOG_WINDOW, _IMPRESSIONS) + """
SELECT key_word, min(pt) AS first_pt, min(ts) AS first_ts, count(*) AS show_pv FROM impressions GROUP BY 1"""

QUERY_CATEGORY_PROFILE_SQL = _with(
    _LOG_WINDOW, _CLICKS, _FEATURES, _SCORES, _DICTIONARY, _TREE, _CATEGORY_SCORES, _ROLLUP
) + """
, packed AS (
  SELECT term_query, level,
         string_agg(concat_ws(':', CAST(cate_id AS VARCHAR), cate_name,
                              CAST(CAST(round(CAST(click_score AS DECIMAL(38, 10)), 4) AS DECIMAL(38, 4)) AS VARCHAR)),
                    ',' ORDER BY click_score DESC, cate_id) AS lst
  FROM rollup GROUP BY 1, 2
)
SELECT term_query, base64(encode(term_query)) AS rowkey,
       max(lst) FILTER (WHERE level = 'leaf') AS leaf_cate_score,
       max(lst) FILTER (WHERE level = 'cate2') AS cate2_score,
       max(lst) FILTER (WHERE level = 'cate1') AS cate1_score
FROM packed GROUP BY 1 HAVING max(lst) FILTER (WHERE level = 'leaf') IS NOT NULL"""

BRAND_CATEGORY_PROFILE_SQL = _with(_TREE) + f"""
, counts AS ({BRAND_PRODUCT_COUNTS_SQL}),
joined AS (SELECT c.*, t.* EXCLUDE (leaf_cate_id) FROM counts c JOIN tree t USING (leaf_cate_id)),
entries AS (
  SELECT DISTINCT brand_name, 'leaf' AS level, leaf_cate_id AS id, leaf_cate_name AS name, prod_num AS s FROM joined
  UNION ALL SELECT brand_name, 'cate2', cate2_id, cate2_name, sum(prod_num) FROM joined GROUP BY brand_name, cate2_id, cate2_name
  UNION ALL SELECT brand_name, 'cate1', cate1_id, cate1_name, sum(prod_num) FROM joined GROUP BY brand_name, cate1_id, cate1_name
),
packed AS (
  SELECT brand_name, level, string_agg(concat_ws(':', CAST(id AS VARCHAR), name, CAST(s AS VARCHAR)), ',' ORDER BY s DESC, id) AS lst
  FROM entries GROUP BY 1, 2
)
SELECT base64(encode(brand_name)) AS rowkey, brand_name,
       max(lst) FILTER (WHERE level = 'leaf') AS leaf_cate_score,
       max(lst) FILTER (WHERE level = 'cate2') AS cate2_score,
       max(lst) FILTER (WHERE level = 'cate1') AS cate1_score
FROM packed GROUP BY 1, 2 HAVING max(lst) FILTER (WHERE level = 'leaf') IS NOT NULL"""

_SEGMENT = r"array_to_string(regexp_extract_all(regexp_replace(lower({0}), '(\p{{Han}})', ' \1 ', 'g'), '[\p{{L}}\p{{N}}]+'), ' ')"

QUERY_DICTIONARY_TERMS_SQL = _with(_LOG_WINDOW, _DICTIONARY) + """
SELECT pt, '1' AS raw_type, '1' AS raw_info, raw_query, term_query FROM dictionary"""

TITLE_DICTIONARY_TERMS_SQL = f"""
SELECT DISTINCT pt, '3' AS raw_type, concat_ws('_', CAST(id AS VARCHAR), CAST(cid AS VARCHAR)) AS raw_info, title AS raw_doc,
       {_SEGMENT.format('title')} AS term_doc
FROM product
WHERE pt BETWEEN 20260604 AND 20261130 AND status = 1 AND title IS NOT NULL AND title <> '' AND lower(title) <> 'null'
  AND NOT regexp_matches(title, '[\\t\\n\\r]')"""

CATEGORY_DICTIONARY_TERMS_SQL = f"""
SELECT DISTINCT CAST(20261130 AS BIGINT) AS pt, '2' AS raw_type, CAST(id AS VARCHAR) || '_' || CAST(cate_type AS VARCHAR) AS raw_info,
       name AS raw_cate, {_SEGMENT.format('name')} AS term_cate
FROM category
WHERE pt = 20261130 AND status = 1 AND name IS NOT NULL AND name <> '' AND lower(name) <> 'null'
  AND NOT regexp_matches(name, '[\\t\\n\\r]')"""

BRAND_DICTIONARY_TERMS_SQL = f"""
SELECT DISTINCT CAST(20261130 AS BIGINT) AS pt, '4' AS raw_type, CAST(id AS VARCHAR) || '_' || CAST(type AS VARCHAR) AS raw_info,
       name AS raw_brand, {_SEGMENT.format('name')} AS term_brand
FROM brand
WHERE pt = 20261130 AND name IS NOT NULL AND name <> '' AND lower(name) <> 'null'
  AND NOT regexp_matches(name, '[\\t\\n\\r]')"""

SHOWN_CATEGORIES_SQL = f"""
WITH shown AS ({ITEM_IMPRESSIONS_SQL}),
day_words AS (SELECT * FROM ({QUERY_DICTIONARY_TERMS_SQL}) WHERE pt = 20261130)
SELECT w.term_query, i.cid, CAST(sum(s.show_pv) AS BIGINT) AS show_pv, CAST(sum(s.show_uv) AS BIGINT) AS show_uv
FROM shown s
JOIN item i ON i.pt = 20261130 AND i.id > 0 AND i.cid > 0
  AND regexp_full_match(s.item_id, '[+-]?[0-9]+') AND TRY_CAST(s.item_id AS BIGINT) = i.id
JOIN day_words w ON w.raw_query = s.key_word
GROUP BY 1, 2"""

CATEGORY_TREE_DEPTH_SQL = """
WITH RECURSIVE nodes AS (
  SELECT id, any_value(parent_id) AS parent_id, any_value(cate_type) AS cate_type
  FROM category WHERE pt = 20261130 AND id IS NOT NULL GROUP BY id
),
walk(start, cur, depth, path) AS (
  SELECT id, id, 1, [id] FROM nodes
  UNION ALL
  SELECT w.start, p.id, w.depth + 1, list_append(w.path, p.id)
  FROM walk w JOIN nodes c ON c.id = w.cur JOIN nodes p ON p.id = c.parent_id
  WHERE NOT list_contains(w.path, p.id)
),
deepest AS (
  SELECT start, cur, depth FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY depth DESC) = 1
),
classified AS (
  SELECT d.start AS id, d.cur, d.depth,
         CASE WHEN c.parent_id IS NULL OR c.parent_id = 0 THEN 'ok'
              WHEN c.parent_id NOT IN (SELECT id FROM nodes) THEN 'orphan'
              ELSE 'cycle' END AS status
  FROM deepest d JOIN nodes c ON c.id = d.cur
)
SELECT k.id, k.status,
       CASE WHEN k.status = 'ok' THEN k.cur END AS root_id,
       CAST(CASE WHEN k.status = 'ok' THEN k.depth END AS INTEGER) AS depth,
       CAST(n.cate_type AS INTEGER) AS stored_level
FROM classified k JOIN nodes n ON n.id = k.id"""

THRESHOLD_GRADES_SQL = "WITH profile AS (" + QUERY_CATEGORY_PROFILE_SQL + """),
lists AS (
  SELECT term_query, 'leaf' AS level, leaf_cate_score AS lst FROM profile
  UNION ALL SELECT term_query, 'cate2', cate2_score FROM profile
  UNION ALL SELECT term_query, 'cate1', cate1_score FROM profile
),
split_lists AS (SELECT term_query, level, string_split(coalesce(lst, ''), ',') AS parts FROM lists),
exploded AS (
  SELECT term_query, level, idx, string_split(trim(parts[idx]), ':') AS f
  FROM (SELECT term_query, level, parts, unnest(range(1, len(parts) + 1)) AS idx FROM split_lists)
),
valid AS (
  SELECT term_query, level, idx, f[1] AS cate_id, f[2] AS cate_name, round(TRY_CAST(f[3] AS DOUBLE), 4) AS wt_clk
  FROM exploded
  WHERE len(f) = 3 AND TRY_CAST(f[3] AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(f[3] AS DOUBLE))
),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY term_query, level ORDER BY idx) AS rnk FROM valid QUALIFY rnk <= 5
),
scored AS (
  SELECT f.*,
         CASE WHEN sum(wt_clk) OVER w <> 0 THEN wt_clk / sum(wt_clk) OVER w END AS share,
         CASE WHEN max(wt_clk) OVER w = min(wt_clk) OVER w THEN 1.0
              ELSE (wt_clk - min(wt_clk) OVER w) / (max(wt_clk) OVER w - min(wt_clk) OVER w) END AS nm_wt_clk
  FROM firsts f
  WINDOW w AS (PARTITION BY term_query, level)
)
SELECT term_query, level, CAST(rnk AS INTEGER) AS rank, cate_id, cate_name, wt_clk, share, nm_wt_clk,
       CASE WHEN nm_wt_clk >= 0.6 OR share >= 0.7 THEN 'A' WHEN share >= 0.4 THEN 'B' ELSE 'C' END AS cat_lv,
       CASE WHEN share >= 0.7 THEN 'Y' ELSE 'N' END AS is_peak
FROM scored"""
