"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

from poststream.plans.sql_topic import CLEAN_POSTS_SQL

ARCHIVE_RAW_MESSAGES_SQL = """
SELECT "partition", "offset", "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS ingest_date,
       CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS payload
FROM topic_messages
"""

STREAM_CLEAN_AND_MONITOR_SQL = f"""
SELECT *, follower_count IS NULL AS is_error FROM ({CLEAN_POSTS_SQL})
"""

STREAM_ERROR_TOTAL_SQL = f"""
SELECT count(*) FILTER (WHERE follower_count IS NULL) AS errors_so_far FROM ({CLEAN_POSTS_SQL})
"""

CLIENT_SESSIONS_SQL = """
WITH r AS (
  SELECT client_id, received_at,
         CASE WHEN lag(received_at) OVER w IS NULL
                OR received_at - lag(received_at) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS is_start
  FROM api_requests WINDOW w AS (PARTITION BY client_id ORDER BY received_at)
), s AS (
  SELECT *, sum(is_start) OVER (PARTITION BY client_id ORDER BY received_at
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM r
)
SELECT client_id, min(received_at) AS session_start, max(received_at) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS requests
FROM s GROUP BY client_id, sid
"""
