"""Flat JSON post files and keyed-table reads."""

import json
import os

from pyspark.sql import functions as F

from poststream.plans import serving
from poststream.sources.archive import read_post_json_files
from poststream.sources.posts import read_keyed_table, read_served_posts
from tests.compare import duck
from tests.conftest import data_root


def test_post_json_files_match_archive_parse(spark, tmp_path):
    root = data_root("sf0.01")
    con = duck(root)
    bodies = con.execute("SELECT version_id, body FROM archive_objects ORDER BY version_id LIMIT 300").fetchall()
    folder = tmp_path / "posts"
    folder.mkdir()
    keep = {}
    for vid, body in bodies:
        try:
            obj = json.loads(body)
        except ValueError:
            continue
        if isinstance(obj, dict):
            (folder / f"{vid}.json").write_text(json.dumps(obj))
            keep[vid] = obj
    files = read_post_json_files(spark, str(folder / "*.json"))
    got = {os.path.basename(r["file_path"])[:-5]: r for r in files.collect()}
    want = {r["version_id"]: r for r in serving.read_archive_json(spark, root).where(
        F.col("version_id").isin(list(keep))).collect()}
    assert set(got) == set(want)
    for vid, r in want.items():
        for f in ("category", "index", "unique_id", "title", "follower_count", "tag_list", "downloaded"):
            assert got[vid][f] == r[f], (vid, f)


def test_keyed_table_round_trip(spark, tmp_path):
    root = data_root("sf0.01")
    served = read_served_posts(spark, root)
    path = str(tmp_path / "snapshot")
    served.write.parquet(path)
    back = read_keyed_table(spark, "parquet", path=path)
    assert sorted(back.collect(), key=repr) == sorted(served.collect(), key=repr)


def test_preview_shows_values_in_full(spark):
    root = data_root("sf0.01")
    rows = serving.preview_rows(spark, root)
    text = serving.preview_text(rows)
    longest = max((r["description"] or "" for r in rows.collect()), key=len)
    assert longest and longest in text
    assert rows.count() == min(20, read_served_posts(spark, root).count())
