"""Reference SQL (DuckDB dialect) for the message-log queries, over tables named as in the store.

Each constant states what its query returns; tests run it in DuckDB over the
same Parquet tables and compare with the Spark result.
"""

def parse_sql(source: str, keep: str) -> str:
    """Parse the ``payload`` column of ``source`` as the raw post schema, keeping ``keep`` columns."""
    return f"""
WITH j AS (
  SELECT *, coalesce(payload <> '', false) AS nonempty,
         CASE WHEN payload <> '' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN payload END AS obj
  FROM ({source})
), t AS (
  SELECT *,
    json_type(obj, '$.index') AS t_index, json_type(obj, '$.downloaded') AS t_downloaded,
    CASE WHEN json_type(obj, '$.index') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(obj, '$.index') AS INTEGER) END AS v_index,
    CASE WHEN json_type(obj, '$.downloaded') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(obj, '$.downloaded') AS INTEGER) END AS v_downloaded
  FROM j
)
SELECT {keep},
  json_extract_string(obj, '$.category') AS category,
  v_index AS "index",
  json_extract_string(obj, '$.unique_id') AS unique_id,
  json_extract_string(obj, '$.title') AS title,
  json_extract_string(obj, '$.description') AS description,
  json_extract_string(obj, '$.follower_count') AS follower_count,
  json_extract_string(obj, '$.tag_list') AS tag_list,
  json_extract_string(obj, '$.is_image_or_video') AS is_image_or_video,
  json_extract_string(obj, '$.image_src') AS image_src,
  v_downloaded AS downloaded,
  json_extract_string(obj, '$.save_location') AS save_location,
  nonempty AND (obj IS NULL
                OR (t_index IS NOT NULL AND t_index <> 'NULL' AND v_index IS NULL)
                OR (t_downloaded IS NOT NULL AND t_downloaded <> 'NULL' AND v_downloaded IS NULL)) AS is_corrupt
FROM t
"""


# Every message parsed against the raw post schema, with a corruption flag.
PARSE_MESSAGE_PAYLOADS_SQL = parse_sql(
    """SELECT "partition", "offset", "timestamp",
              CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS payload
       FROM topic_messages""",
    '"partition", "offset", "timestamp"')

# The follower-count rule: the suffix moves the decimal point, extra fraction digits are dropped.
_COUNT_RE = "'^\\s*([+-]?)([0-9]+)(\\.([0-9]+))?([kMB]?)\\s*$'"


def count_expr(c: str) -> str:
    """DuckDB expression for the follower-count rule applied to column ``c``."""
    shift = (f"CASE regexp_extract({c}, {_COUNT_RE}, 5) WHEN 'k' THEN 3 WHEN 'M' THEN 6 "
             f"WHEN 'B' THEN 9 ELSE 0 END")
    digits = (f"regexp_extract({c}, {_COUNT_RE}, 1) || regexp_extract({c}, {_COUNT_RE}, 2) || "
              f"rpad(regexp_extract({c}, {_COUNT_RE}, 4), {shift}, '0')")
    return f"CASE WHEN regexp_matches({c}, {_COUNT_RE}) THEN TRY_CAST({digits} AS BIGINT) END"


def clean_sql(parsed: str, keep: str) -> str:
    """The cleaning rules over a parsed query, keeping ``keep`` columns first."""
    return f"""
SELECT {keep}, category, "index" AS index_no, unique_id,
  nullif(title, 'No Title Data Available') AS title,
  nullif(description, 'No description available Story format') AS description,
  {count_expr("nullif(follower_count, 'User Info Error')")} AS follower_count,
  string_split(tag_list, ',') AS tag_list,
  is_image_or_video,
  nullif(image_src, 'Image src error.') AS image_src,
  downloaded,
  regexp_replace(save_location, '^(Local save in |File path is )', '') AS save_location
FROM ({parsed})
"""


CLEAN_POSTS_SQL = clean_sql(PARSE_MESSAGE_PAYLOADS_SQL, '"partition", "offset", "timestamp"')

FLAG_ERROR_POSTS_SQL = f"""
SELECT "partition", "offset", follower_count IS NULL AS is_error FROM ({CLEAN_POSTS_SQL})
"""

DECODE_MESSAGES_SQL = """
SELECT "partition", "offset", "timestamp", CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS payload
FROM topic_messages
"""

NULL_SENTINEL_VALUES_SQL = f"""
SELECT "partition", "offset",
  nullif(title, 'No Title Data Available') AS title,
  nullif(description, 'No description available Story format') AS description,
  nullif(image_src, 'Image src error.') AS image_src,
  nullif(follower_count, 'User Info Error') AS follower_count
FROM ({PARSE_MESSAGE_PAYLOADS_SQL})
"""

PARSE_FOLLOWER_COUNTS_SQL = f"""
SELECT follower_count AS raw, {count_expr("nullif(follower_count, 'User Info Error')")} AS follower_count,
       count(*) AS messages
FROM ({PARSE_MESSAGE_PAYLOADS_SQL}) GROUP BY follower_count
"""

SPLIT_TAG_LISTS_SQL = f"""
SELECT "partition", "offset", string_split(tag_list, ',') AS tags,
       CAST(len(string_split(tag_list, ',')) AS INTEGER) AS n_tags
FROM ({PARSE_MESSAGE_PAYLOADS_SQL})
"""

STRIP_SAVE_LOCATION_SQL = f"""
SELECT save_location AS raw,
       regexp_replace(save_location, '^(Local save in |File path is )', '') AS path,
       count(*) AS messages
FROM ({PARSE_MESSAGE_PAYLOADS_SQL}) GROUP BY save_location
"""

ERROR_WINDOW_COUNTS_SQL = f"""
SELECT date_trunc('minute', "timestamp") - k * INTERVAL 1 MINUTE AS window_start,
       date_trunc('minute', "timestamp") + (2 - k) * INTERVAL 1 MINUTE AS window_end,
       follower_count IS NULL AS is_error, count(*) AS n
FROM ({CLEAN_POSTS_SQL}), (VALUES (0), (1)) AS hops(k)
GROUP BY 1, 2, 3
"""

RUNNING_ERROR_TOTAL_SQL = f"""
SELECT period, errors, CAST(sum(errors) OVER (ORDER BY period) AS BIGINT) AS errors_so_far
FROM (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS period,
             count(*) FILTER (WHERE follower_count IS NULL) AS errors
      FROM ({CLEAN_POSTS_SQL}) GROUP BY 1)
"""

LATEST_PER_KEY_SQL = f"""
SELECT unique_id, "partition", "offset", "timestamp", category, index_no, title, description,
       follower_count, tag_list, is_image_or_video, image_src, downloaded, save_location
FROM ({CLEAN_POSTS_SQL})
WHERE unique_id IS NOT NULL AND unique_id <> ''
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

CATEGORY_DAILY_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, category, count(*) AS messages,
       count(DISTINCT unique_id) AS distinct_posts, count(*) FILTER (WHERE follower_count IS NULL) AS errors
FROM ({CLEAN_POSTS_SQL}) GROUP BY 1, 2
"""

ERROR_RATE_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS messages, count(*) FILTER (WHERE follower_count IS NULL) AS errors,
       (count(*) FILTER (WHERE follower_count IS NULL)) / count(*) AS error_rate
FROM ({CLEAN_POSTS_SQL}) GROUP BY 1
"""

MEDIA_TYPE_DAILY_MIX_SQL = f"""
SELECT day, media_type, messages, messages / sum(messages) OVER (PARTITION BY day) AS share
FROM (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, is_image_or_video AS media_type,
             count(*) AS messages
      FROM ({PARSE_MESSAGE_PAYLOADS_SQL}) GROUP BY 1, 2)
"""

HOURLY_THROUGHPUT_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', t."timestamp")) AS hour, count(*) AS messages,
       CAST(coalesce(sum(octet_length(m.value)), 0) AS BIGINT) AS payload_bytes,
       count(DISTINCT p.unique_id) AS distinct_posts, count(DISTINCT t."partition") AS partitions
FROM topic_messages t
JOIN ({PARSE_MESSAGE_PAYLOADS_SQL}) p USING ("partition", "offset")
JOIN topic_messages m USING ("partition", "offset")
GROUP BY 1
"""

DAILY_QUALITY_REPORT_SQL = f"""
SELECT CAST(timezone('UTC', c."timestamp") AS DATE) AS day, count(*) AS messages,
  count(*) FILTER (WHERE p.is_corrupt OR m.value IS NULL OR octet_length(m.value) = 0) AS corrupt,
  count(*) FILTER (WHERE c.title IS NULL) AS null_title,
  count(*) FILTER (WHERE c.description IS NULL) AS null_description,
  count(*) FILTER (WHERE c.image_src IS NULL) AS null_image_src,
  count(*) FILTER (WHERE c.follower_count IS NULL) AS null_follower_count,
  count(*) FILTER (WHERE c.title IS NULL OR c.description IS NULL OR c.image_src IS NULL
                   OR c.follower_count IS NULL) AS any_null
FROM ({CLEAN_POSTS_SQL}) c
JOIN ({PARSE_MESSAGE_PAYLOADS_SQL}) p USING ("partition", "offset")
JOIN topic_messages m USING ("partition", "offset")
GROUP BY 1
"""

HOT_KEY_REPORT_SQL = f"""
WITH p AS ({PARSE_MESSAGE_PAYLOADS_SQL}),
c AS (SELECT unique_id, count(*) AS messages FROM p WHERE unique_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, unique_id) AS INTEGER) AS rank, unique_id, messages,
       messages / (SELECT count(*) FROM p) AS share
FROM c ORDER BY messages DESC, unique_id LIMIT 20
"""

EXACT_DUPLICATE_MESSAGES_SQL = f"""
WITH p AS ({PARSE_MESSAGE_PAYLOADS_SQL})
SELECT lower(sha256(m.value)) AS payload_sha256, any_value(p.unique_id) AS unique_id, count(*) AS copies,
       min(m."timestamp") AS first_seen, max(m."timestamp") AS last_seen
FROM topic_messages m JOIN p USING ("partition", "offset")
WHERE m.value IS NOT NULL AND octet_length(m.value) > 0
GROUP BY m.value HAVING count(*) >= 2
"""

LATE_MESSAGES_SQL = """
SELECT "partition", "offset", "timestamp", seen_max,
       epoch_us(seen_max) - epoch_us("timestamp") AS lateness_us
FROM (SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
      FROM topic_messages)
WHERE epoch_us(seen_max) - epoch_us("timestamp") > 60000000
"""

PARTITION_OFFSET_GAPS_SQL = """
SELECT "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM (SELECT "partition", "offset", lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS nxt
      FROM topic_messages)
WHERE nxt > "offset" + 1
"""

SAMPLE_WITH_REPLACEMENT_SQL = """
WITH m AS (SELECT "partition", "offset", row_number() OVER (ORDER BY "partition", "offset") - 1 AS pos
           FROM topic_messages),
d AS (SELECT draw, CAST(('0x' || substr(md5('100:' || CAST(draw AS VARCHAR)), 1, 8)) AS UBIGINT)
                   % (SELECT count(*) FROM topic_messages) AS pos
      FROM range(1000) r(draw))
SELECT d.draw, m."partition", m."offset" FROM d JOIN m USING (pos)
"""

FOLLOWER_GROWTH_SQL = f"""
SELECT unique_id,
       arg_min(follower_count, ("timestamp", "partition", "offset")) AS first_count,
       arg_max(follower_count, ("timestamp", "partition", "offset")) AS last_count,
       arg_max(follower_count, ("timestamp", "partition", "offset"))
         - arg_min(follower_count, ("timestamp", "partition", "offset")) AS change,
       count(*) AS readings
FROM ({CLEAN_POSTS_SQL})
WHERE unique_id IS NOT NULL AND unique_id <> '' AND follower_count IS NOT NULL
GROUP BY 1
"""

CURRENT_TAGS_SQL = f"""
SELECT unique_id, category,
  CASE WHEN t IS NULL THEN NULL ELSE list_filter(t, lambda x, i: list_position(t, x) = i) END AS tags
FROM (SELECT unique_id, category,
        list_filter(list_transform(tag_list, lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))),
                    lambda x: x <> '') AS t
      FROM ({LATEST_PER_KEY_SQL}))
"""

IMAGE_HOST_COUNTS_SQL = f"""
SELECT CASE WHEN image_src LIKE '%://%' THEN lower(regexp_extract(image_src, '^.*?://([^/:?]*)', 1)) END AS host,
       count(*) AS posts
FROM ({LATEST_PER_KEY_SQL}) GROUP BY 1
"""

FOLLOWER_COUNT_HISTOGRAM_SQL = f"""
SELECT CAST(length(replace(CAST(follower_count AS VARCHAR), '-', '')) AS INTEGER) AS digits, count(*) AS posts
FROM ({LATEST_PER_KEY_SQL}) GROUP BY 1
"""

TOP_POSTS_BY_FOLLOWERS_SQL = f"""
SELECT category, CAST(rank AS INTEGER) AS rank, unique_id, follower_count, title FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY follower_count DESC, unique_id) AS rank
  FROM ({LATEST_PER_KEY_SQL}) WHERE follower_count IS NOT NULL)
WHERE rank <= 10
"""

TAG_LIST_NORMALIZATION_SQL = f"""
SELECT unique_id, tags, CAST(len(tags) AS INTEGER) AS n_tags FROM ({CURRENT_TAGS_SQL})
"""

TAG_FREQUENCY_SQL = f"""
SELECT tag, count(*) AS posts FROM (SELECT unnest(tags) AS tag FROM ({CURRENT_TAGS_SQL})) GROUP BY tag
"""

TOP_TAGS_PER_CATEGORY_SQL = f"""
SELECT category, CAST(rank AS INTEGER) AS rank, tag, posts FROM (
  SELECT category, tag, posts, row_number() OVER (PARTITION BY category ORDER BY posts DESC, tag) AS rank
  FROM (SELECT category, tag, count(*) AS posts
        FROM (SELECT category, unnest(tags) AS tag FROM ({CURRENT_TAGS_SQL})) GROUP BY 1, 2))
WHERE rank <= 10
"""

_POST_TAG = f"SELECT unique_id, unnest(tags) AS tag FROM ({CURRENT_TAGS_SQL})"

TAG_PAIR_COUNTS_SQL = f"""
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM ({_POST_TAG}) a JOIN ({_POST_TAG}) b ON a.unique_id = b.unique_id AND a.tag < b.tag
GROUP BY 1, 2
"""

TAG_ASSOCIATION_RULES_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM ({CURRENT_TAGS_SQL})),
f AS ({TAG_FREQUENCY_SQL}),
p AS (SELECT tag_a AS x, tag_b AS y, posts AS both FROM ({TAG_PAIR_COUNTS_SQL})
      UNION ALL SELECT tag_b, tag_a, posts FROM ({TAG_PAIR_COUNTS_SQL}))
SELECT p.x AS antecedent, p.y AS consequent, p.both / n.n AS support, p.both / fa.posts AS confidence,
       (p.both / fa.posts) / (fb.posts / n.n) AS lift
FROM p, n, f fa, f fb
WHERE fa.tag = p.x AND fb.tag = p.y AND p.both / n.n >= 0.01 AND p.both / fa.posts >= 0.2
"""

POST_VERSION_HISTORY_SQL = f"""
WITH m AS (
  SELECT unique_id, "timestamp", "partition", "offset", title, follower_count, tag_list,
         (category, description, downloaded, follower_count, image_src, index_no, is_image_or_video,
          save_location, tag_list, title) AS content
  FROM ({CLEAN_POSTS_SQL}) WHERE unique_id IS NOT NULL AND unique_id <> ''
), s AS (
  SELECT *, row_number() OVER w - 1 AS pos, count(*) OVER (PARTITION BY unique_id) AS total,
         lag(content) OVER w AS prev
  FROM m WINDOW w AS (PARTITION BY unique_id ORDER BY "timestamp", "partition", "offset")
), v AS (
  SELECT * FROM s WHERE prev IS NULL OR prev IS DISTINCT FROM content
)
SELECT unique_id,
  CAST(row_number() OVER w AS INTEGER) AS version,
  "timestamp" AS valid_from,
  lead("timestamp") OVER w AS valid_to,
  lead("timestamp") OVER w IS NULL AS is_current,
  coalesce(lead(pos) OVER w, total) - pos AS messages,
  title, follower_count, tag_list
FROM v WINDOW w AS (PARTITION BY unique_id ORDER BY "timestamp", "partition", "offset")
"""

ERROR_RATE_ANOMALIES_SQL = f"""
WITH h AS (
  SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS hour, count(*) AS messages,
         count(*) FILTER (WHERE follower_count IS NULL) AS errors
  FROM ({CLEAN_POSTS_SQL}) GROUP BY 1
), g AS (
  SELECT unnest(generate_series((SELECT min(hour) FROM h), (SELECT max(hour) FROM h), INTERVAL 1 HOUR)) AS hour
), f AS (
  SELECT g.hour, h.messages, coalesce(h.errors, 0) AS e FROM g LEFT JOIN h USING (hour)
), b AS (
  SELECT *, CASE WHEN count(*) OVER w = 24 THEN avg(e) OVER w END AS baseline_mean,
            CASE WHEN count(*) OVER w = 24 THEN stddev_pop(e) OVER w END AS baseline_sd
  FROM f WINDOW w AS (ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT timezone('UTC', hour) AS hour, messages, e AS errors, baseline_mean, baseline_sd,
  CASE WHEN baseline_sd <> 0 THEN (e - baseline_mean) / baseline_sd END AS z,
  coalesce(abs(CASE WHEN baseline_sd <> 0 THEN (e - baseline_mean) / baseline_sd END) > 3, false) AS is_anomaly
FROM b WHERE messages IS NOT NULL
"""

CORRUPT_PAYLOAD_QUARANTINE_SQL = f"""
SELECT m."partition", m."offset", m."timestamp",
  CASE WHEN m.value IS NULL THEN 'null_value' WHEN octet_length(m.value) = 0 THEN 'empty_value'
       WHEN NOT json_valid(decode(m.value)) OR json_type(decode(m.value)) <> 'OBJECT' THEN 'not_json_object'
       ELSE 'bad_field_type' END AS reason,
  CASE WHEN m.value IS NULL THEN NULL ELSE decode(m.value) END AS payload
FROM topic_messages m JOIN ({PARSE_MESSAGE_PAYLOADS_SQL}) p USING ("partition", "offset")
WHERE m.value IS NULL OR octet_length(m.value) = 0 OR p.is_corrupt
"""

FOLLOWER_COUNT_JUMPS_SQL = f"""
SELECT unique_id, "partition", "offset", "timestamp", previous_count, follower_count,
       follower_count / previous_count AS factor
FROM (SELECT *, lag(follower_count) OVER (PARTITION BY unique_id ORDER BY "timestamp", "partition", "offset")
                  AS previous_count
      FROM ({CLEAN_POSTS_SQL})
      WHERE unique_id IS NOT NULL AND unique_id <> '' AND follower_count IS NOT NULL)
WHERE previous_count > 0 AND follower_count > 0
  AND (follower_count / previous_count >= 100 OR follower_count / previous_count <= 0.01)
"""

TAG_TREND_DAILY_SQL = f"""
WITH m AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
    list_filter(list_transform(tag_list, lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))),
                lambda x: x <> '') AS t
  FROM ({CLEAN_POSTS_SQL})
), d AS (
  SELECT day, tag, count(*) AS messages
  FROM (SELECT day, unnest(list_filter(t, lambda x, i: list_position(t, x) = i)) AS tag FROM m)
  GROUP BY 1, 2
)
SELECT d.day, d.tag, d.messages, coalesce(w.messages, 0) AS week_before,
       d.messages - coalesce(w.messages, 0) AS change
FROM d LEFT JOIN d w ON w.tag = d.tag AND w.day + INTERVAL 7 DAY = d.day
"""
