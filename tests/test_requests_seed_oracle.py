"""Request-log and source-table queries against their reference SQL."""

import pytest

from poststream.plans import requests as QR, seed as QS, sql_requests as SR, sql_seed as SS
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    ("validate_post_requests", QR.validate_post_requests, SR.VALIDATE_POST_REQUESTS_SQL),
    ("request_reject_reasons", QR.request_reject_reasons, SR.REQUEST_REJECT_REASONS_SQL),
    ("invalid_unique_ids", QR.invalid_unique_ids, SR.INVALID_UNIQUE_IDS_SQL),
    ("client_request_summary", QR.client_request_summary, SR.CLIENT_REQUEST_SUMMARY_SQL),
    ("seed_table_scan", QS.seed_table_scan, SS.SEED_TABLE_SCAN_SQL),
    ("offset_limit_page", QS.offset_limit_page, SS.OFFSET_LIMIT_PAGE_SQL),
    ("seed_duplicate_ids", QS.seed_duplicate_ids, SS.SEED_DUPLICATE_IDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, query, sql):
    root = data_root(scale)
    assert_same(query(spark, root), duck(root), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_seed_replay_draws(spark, scale):
    root = data_root(scale)
    got = QS.seed_replay_to_topic(spark, root).select("draw", "index")
    assert_same(got, duck(root), SS.SEED_DRAWS_SQL)
