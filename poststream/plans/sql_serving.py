"""Reference SQL (DuckDB dialect) for the archive and serving-table queries."""

from poststream.plans.sql_topic import LATEST_PER_KEY_SQL, PARSE_MESSAGE_PAYLOADS_SQL, clean_sql, parse_sql

# Every archive version with its body parsed (nothing cleaned).
READ_ARCHIVE_JSON_SQL = parse_sql("SELECT version_id, object_key, last_modified, body AS payload FROM archive_objects",
                                  "version_id, object_key, last_modified")

ARCHIVE_LIVE_OBJECTS_SQL = """
SELECT object_key, version_id, last_modified, size_bytes, body FROM archive_objects
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY last_modified DESC, version_id DESC) = 1
"""

ARCHIVE_OVERWRITE_LOSSES_SQL = """
SELECT object_key, count(*) AS versions, count(*) - 1 AS overwritten,
       arg_max(version_id, (last_modified, version_id)) AS latest_version_id,
       count(DISTINCT body) AS distinct_bodies
FROM archive_objects GROUP BY object_key HAVING count(*) >= 2
"""

_SERVING_COLS = """unique_id, index_no, category, title, description, follower_count, tag_list,
  is_image_or_video, image_src, downloaded, save_location"""


def merge_sql(updates: str) -> str:
    """Served rows upserted with ``updates`` (one row per id, with written_at); later-or-equal wins."""
    cols = [c.strip() for c in _SERVING_COLS.replace("\n", " ").split(",")] + ["written_at"]
    picks = ",\n  ".join(
        f"CASE WHEN s.unique_id IS NULL OR (u.unique_id IS NOT NULL AND u.written_at >= s.written_at) "
        f"THEN u.{c} ELSE s.{c} END AS {c}" for c in cols)
    return f"""
SELECT {picks}
FROM served_posts s FULL OUTER JOIN ({updates}) u ON s.unique_id = u.unique_id
"""


_ARCHIVE_CLEAN = clean_sql(READ_ARCHIVE_JSON_SQL, "version_id, last_modified")

ARCHIVE_UPDATES_SQL = f"""
SELECT {_SERVING_COLS}, last_modified AS written_at FROM ({_ARCHIVE_CLEAN})
WHERE unique_id IS NOT NULL AND unique_id <> ''
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY last_modified DESC, version_id DESC) = 1
"""

BATCH_CLEAN_TO_SERVING_SQL = merge_sql(ARCHIVE_UPDATES_SQL)

MESSAGE_UPDATES_SQL = f"""SELECT {_SERVING_COLS}, "timestamp" AS written_at FROM ({LATEST_PER_KEY_SQL})"""

UPSERT_MESSAGES_INTO_SERVING_SQL = merge_sql(MESSAGE_UPDATES_SQL)

SERVING_SQL_SELECT_SQL = f"SELECT {_SERVING_COLS} FROM served_posts"

PREVIEW_ROWS_SQL = f"SELECT {_SERVING_COLS}, written_at FROM served_posts ORDER BY unique_id LIMIT 20"

SERVED_STALE_POSTS_SQL = f"""
SELECT unique_id, category, written_at FROM served_posts
WHERE unique_id NOT IN (SELECT unique_id FROM ({PARSE_MESSAGE_PAYLOADS_SQL}) WHERE unique_id IS NOT NULL)
"""

_COMPARED = ["category", "description", "downloaded", "follower_count", "image_src", "index_no",
             "is_image_or_video", "save_location", "tag_list", "title"]
_DIFF_LIST = "list_filter([" + ", ".join(
    f"CASE WHEN s.{c} IS DISTINCT FROM m.{c} THEN '{c}' END" for c in _COMPARED) + "], lambda x: x IS NOT NULL)"

SERVING_DRIFT_SQL = f"""
SELECT unique_id, changed_columns, CAST(len(changed_columns) AS INTEGER) AS n_changed FROM (
  SELECT s.unique_id, {_DIFF_LIST} AS changed_columns
  FROM served_posts s JOIN ({LATEST_PER_KEY_SQL}) m ON s.unique_id = m.unique_id)
WHERE len(changed_columns) > 0
"""

SERVING_CHANGE_SET_SQL = f"""
SELECT coalesce(s.unique_id, m.unique_id) AS unique_id,
  CASE WHEN s.unique_id IS NULL THEN 'insert' WHEN m.unique_id IS NULL THEN 'keep'
       WHEN len({_DIFF_LIST}) > 0 THEN 'update' ELSE 'unchanged' END AS change
FROM served_posts s FULL OUTER JOIN ({LATEST_PER_KEY_SQL}) m ON s.unique_id = m.unique_id
"""
