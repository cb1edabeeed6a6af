"""Topic queries against their reference SQL, on the small and the odd tables."""

import pytest

from poststream.plans import sql_topic as S, topic as Q
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    ("decode_messages", Q.decode_messages, S.DECODE_MESSAGES_SQL),
    ("parse_message_payloads", Q.parse_message_payloads, S.PARSE_MESSAGE_PAYLOADS_SQL),
    ("clean_posts", Q.clean_posts, S.CLEAN_POSTS_SQL),
    ("flag_error_posts", Q.flag_error_posts, S.FLAG_ERROR_POSTS_SQL),
    ("null_sentinel_values", Q.null_sentinel_values, S.NULL_SENTINEL_VALUES_SQL),
    ("parse_follower_counts", Q.parse_follower_counts, S.PARSE_FOLLOWER_COUNTS_SQL),
    ("split_tag_lists", Q.split_tag_lists, S.SPLIT_TAG_LISTS_SQL),
    ("strip_save_location", Q.strip_save_location, S.STRIP_SAVE_LOCATION_SQL),
    ("error_window_counts", Q.error_window_counts, S.ERROR_WINDOW_COUNTS_SQL),
    ("running_error_total", Q.running_error_total, S.RUNNING_ERROR_TOTAL_SQL),
    ("latest_per_key", Q.latest_per_key, S.LATEST_PER_KEY_SQL),
    ("category_daily_counts", Q.category_daily_counts, S.CATEGORY_DAILY_COUNTS_SQL),
    ("error_rate_by_category", Q.error_rate_by_category, S.ERROR_RATE_BY_CATEGORY_SQL),
    ("media_type_daily_mix", Q.media_type_daily_mix, S.MEDIA_TYPE_DAILY_MIX_SQL),
    ("hourly_throughput", Q.hourly_throughput, S.HOURLY_THROUGHPUT_SQL),
    ("daily_quality_report", Q.daily_quality_report, S.DAILY_QUALITY_REPORT_SQL),
    ("hot_key_report", Q.hot_key_report, S.HOT_KEY_REPORT_SQL),
    ("corrupt_payload_quarantine", Q.corrupt_payload_quarantine, S.CORRUPT_PAYLOAD_QUARANTINE_SQL),
    ("exact_duplicate_messages", Q.exact_duplicate_messages, S.EXACT_DUPLICATE_MESSAGES_SQL),
    ("late_messages", Q.late_messages, S.LATE_MESSAGES_SQL),
    ("partition_offset_gaps", Q.partition_offset_gaps, S.PARTITION_OFFSET_GAPS_SQL),
    ("sample_with_replacement", Q.sample_with_replacement, S.SAMPLE_WITH_REPLACEMENT_SQL),
    ("follower_growth", Q.follower_growth, S.FOLLOWER_GROWTH_SQL),
    ("image_host_counts", Q.image_host_counts, S.IMAGE_HOST_COUNTS_SQL),
    ("follower_count_histogram", Q.follower_count_histogram, S.FOLLOWER_COUNT_HISTOGRAM_SQL),
    ("top_posts_by_followers", Q.top_posts_by_followers, S.TOP_POSTS_BY_FOLLOWERS_SQL),
    ("tag_list_normalization", Q.tag_list_normalization, S.TAG_LIST_NORMALIZATION_SQL),
    ("tag_frequency", Q.tag_frequency, S.TAG_FREQUENCY_SQL),
    ("top_tags_per_category", Q.top_tags_per_category, S.TOP_TAGS_PER_CATEGORY_SQL),
    ("tag_pair_counts", Q.tag_pair_counts, S.TAG_PAIR_COUNTS_SQL),
    ("tag_association_rules", Q.tag_association_rules, S.TAG_ASSOCIATION_RULES_SQL),
    ("tag_trend_daily", Q.tag_trend_daily, S.TAG_TREND_DAILY_SQL),
    ("post_version_history", Q.post_version_history, S.POST_VERSION_HISTORY_SQL),
    ("follower_count_jumps", Q.follower_count_jumps, S.FOLLOWER_COUNT_JUMPS_SQL),
    ("error_rate_anomalies", Q.error_rate_anomalies, S.ERROR_RATE_ANOMALIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, query, sql):
    root = data_root(scale)
    assert_same(query(spark, root), duck(root), sql)
