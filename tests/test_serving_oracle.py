"""Archive and serving queries against their reference SQL."""

import pytest

from poststream.plans import serving as Q, sql_serving as S
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    ("read_archive_json", Q.read_archive_json, S.READ_ARCHIVE_JSON_SQL),
    ("archive_live_objects", Q.archive_live_objects, S.ARCHIVE_LIVE_OBJECTS_SQL),
    ("archive_overwrite_losses", Q.archive_overwrite_losses, S.ARCHIVE_OVERWRITE_LOSSES_SQL),
    ("batch_clean_to_serving", Q.batch_clean_to_serving, S.BATCH_CLEAN_TO_SERVING_SQL),
    ("upsert_messages_into_serving", Q.upsert_messages_into_serving, S.UPSERT_MESSAGES_INTO_SERVING_SQL),
    ("serving_sql_select", Q.serving_sql_select, S.SERVING_SQL_SELECT_SQL),
    ("preview_rows", Q.preview_rows, S.PREVIEW_ROWS_SQL),
    ("served_stale_posts", Q.served_stale_posts, S.SERVED_STALE_POSTS_SQL),
    ("serving_drift", Q.serving_drift, S.SERVING_DRIFT_SQL),
    ("serving_change_set", Q.serving_change_set, S.SERVING_CHANGE_SET_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, query, sql):
    root = data_root(scale)
    assert_same(query(spark, root), duck(root), sql)
