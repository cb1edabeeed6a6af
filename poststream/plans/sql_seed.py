"""Reference SQL (DuckDB dialect) for the source-table queries."""

_SEED_COLS = """"index", unique_id, category, title, description, follower_count, tag_list,
  is_image_or_video, image_src, downloaded, save_location"""

SEED_TABLE_SCAN_SQL = f"SELECT {_SEED_COLS} FROM seed_posts"

OFFSET_LIMIT_PAGE_SQL = f"""
SELECT position, {_SEED_COLS} FROM (
  SELECT row_number() OVER (ORDER BY "index") - 1 AS position, * FROM seed_posts)
WHERE position >= 10 AND position < 20
"""

SEED_DUPLICATE_IDS_SQL = """
SELECT unique_id, count(*) AS rows, list_sort(list("index")) AS indexes,
       count(DISTINCT (category, title, description, follower_count, tag_list, is_image_or_video,
                       image_src, downloaded, save_location)) > 1 AS differing
FROM seed_posts GROUP BY unique_id HAVING count(*) >= 2
"""

SEED_DRAWS_SQL = """
WITH m AS (SELECT "index", row_number() OVER (ORDER BY "index") - 1 AS pos FROM seed_posts),
d AS (SELECT draw, CAST(('0x' || substr(md5('100:' || CAST(draw AS VARCHAR)), 1, 8)) AS UBIGINT)
                   % (SELECT count(*) FROM seed_posts) AS pos
      FROM range(1000) r(draw))
SELECT d.draw, m."index" FROM d JOIN m USING (pos)
"""
