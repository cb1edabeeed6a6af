"""Column names, schemas and the fixed values the cleaning rules use."""

from pyspark.sql import types as T

# The eleven fields of a raw post, in payload order.
RAW_FIELDS = [
    "category", "index", "unique_id", "title", "description", "follower_count",
    "tag_list", "is_image_or_video", "image_src", "downloaded", "save_location",
]
INT_FIELDS = ("index", "downloaded")
TEXT_FIELDS = tuple(f for f in RAW_FIELDS if f not in INT_FIELDS)

RAW_POST = T.StructType([
    T.StructField(f, T.IntegerType() if f in INT_FIELDS else T.StringType())
    for f in RAW_FIELDS
])

# The source table stores its row number as a 64-bit integer.
SEED_POST = T.StructType([
    T.StructField("index", T.LongType()),
    T.StructField("unique_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("follower_count", T.StringType()),
    T.StructField("tag_list", T.StringType()),
    T.StructField("is_image_or_video", T.StringType()),
    T.StructField("image_src", T.StringType()),
    T.StructField("downloaded", T.IntegerType()),
    T.StructField("save_location", T.StringType()),
])

# Columns of a cleaned post, in serving-table order (key first).
CLEAN_COLUMNS = [
    "unique_id", "index_no", "category", "title", "description", "follower_count",
    "tag_list", "is_image_or_video", "image_src", "downloaded", "save_location",
]
SERVING_COLUMNS = CLEAN_COLUMNS + ["written_at"]

# Columns compared when deciding whether a served row differs from a message.
CONTENT_COLUMNS = sorted(c for c in CLEAN_COLUMNS if c != "unique_id")

SERVING = T.StructType([
    T.StructField("unique_id", T.StringType()),
    T.StructField("index_no", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("follower_count", T.LongType()),
    T.StructField("tag_list", T.ArrayType(T.StringType())),
    T.StructField("is_image_or_video", T.StringType()),
    T.StructField("image_src", T.StringType()),
    T.StructField("downloaded", T.IntegerType()),
    T.StructField("save_location", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

# Message log records as a topic source delivers them.
TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

ARCHIVE_OBJECT = T.StructType([
    T.StructField("version_id", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("etag", T.StringType()),
    T.StructField("body", T.StringType()),
])

API_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Placeholder texts that stand for a missing value, per column (exact, case-sensitive).
SENTINELS = {
    "follower_count": "User Info Error",
    "title": "No Title Data Available",
    "description": "No description available Story format",
    "image_src": "Image src error.",
}

# Prefixes of storage notes that hide a plain path.
SAVE_PREFIXES = ("Local save in ", "File path is ")

# Multipliers for abbreviated follower counts (suffixes are case-sensitive).
COUNT_SUFFIXES = {"k": 1_000, "M": 1_000_000, "B": 1_000_000_000}
