"""Streaming jobs run to completion, compared with the batch truth."""

import pytest

from poststream.plans import sql_serving as SV, sql_streams as S, sql_topic as ST, streams as Q
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    ("archive_raw_messages", Q.archive_raw_messages, S.ARCHIVE_RAW_MESSAGES_SQL),
    ("stream_clean_and_monitor", Q.stream_clean_and_monitor, S.STREAM_CLEAN_AND_MONITOR_SQL),
    ("stream_error_windows", Q.stream_error_windows, ST.ERROR_WINDOW_COUNTS_SQL),
    ("stream_error_total", Q.stream_error_total, S.STREAM_ERROR_TOTAL_SQL),
    ("stream_upsert_serving", Q.stream_upsert_serving, SV.UPSERT_MESSAGES_INTO_SERVING_SQL),
    ("incremental_serving_refresh", Q.incremental_serving_refresh, SV.BATCH_CLEAN_TO_SERVING_SQL),
    ("client_sessions", Q.client_sessions, S.CLIENT_SESSIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_final_result(spark, scale, name, query, sql):
    root = data_root(scale)
    assert_same(query(spark, root), duck(root), sql)
