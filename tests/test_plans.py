"""Physical plans: cleaning stays one shuffle-free JVM pipeline; Python runs only for user rules."""

import contextlib
import io

import pytest

from poststream.plans import models, requests, serving, topic
from tests.conftest import data_root

ROOT = data_root("sf0.01")


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_cleaning_has_no_shuffle_and_no_python(spark):
    text = plan_text(topic.clean_posts(spark, ROOT))
    assert "Exchange" not in text
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(topic.error_window_counts(spark, ROOT))
    read = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert read and all("key" not in line and "topic:" not in line and "partition" not in line for line in read)


def test_window_counts_shuffle_once_after_partial_aggregate(spark):
    text = plan_text(topic.error_window_counts(spark, ROOT))
    assert text.count("Exchange hashpartitioning") == 1 or text.count("Exchange (") == 1
    assert "Expand" in text and text.count("HashAggregate") >= 2


@pytest.mark.parametrize("query", [topic.latest_per_key, topic.follower_growth, topic.post_version_history,
                                   topic.tag_pair_counts, serving.serving_drift, requests.client_request_summary,
                                   topic.hot_key_report, topic.error_rate_anomalies])
def test_no_python_in_plans(spark, query):
    text = plan_text(query(spark, ROOT))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_user_rule_runs_arrow_batched(spark):
    text = plan_text(models.custom_clean_rule(spark, ROOT))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


def test_payload_is_not_parsed_in_scan_filters(spark):
    for q in (topic.latest_per_key, topic.follower_growth, topic.hot_key_report, topic.post_version_history,
              requests.request_reject_reasons):
        scans = [line for line in plan_text(q(spark, ROOT), "simple").splitlines() if "DataFilters" in line]
        assert scans and all("from_json" not in line and "parse_json" not in line.lower() for line in scans), q.__name__
