"""Column expressions: each takes and returns a Column and stays JVM-side."""

from poststream.functions.counts import parse_abbreviated_count
from poststream.functions.text import (
    image_host, normalize_tags, null_sentinel, split_tags, strip_save_prefix, word_set,
)
from poststream.functions.timecols import utc_date, utc_hour

__all__ = [
    "parse_abbreviated_count", "image_host", "normalize_tags", "null_sentinel",
    "split_tags", "strip_save_prefix", "word_set", "utc_date", "utc_hour",
]
