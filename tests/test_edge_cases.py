"""Column rules on small literal rows, including odd inputs."""

from pyspark.sql import functions as F

from poststream.functions.counts import parse_abbreviated_count
from poststream.functions.payload import encode_post, is_corrupt, parse_post
from poststream.functions.text import image_host, normalize_tags, split_tags, strip_save_prefix
from poststream.functions.validation import validate_bodies
from poststream.operators.clean import clean_posts, parse_text
from poststream.operators.sketches import approx_distinct_posts_hourly
from poststream.schema import RAW_FIELDS

COUNTS = [
    ("0", 0), ("42", 42), ("893k", 893000), ("2M", 2000000), ("2B", 2000000000), ("-5k", -5000),
    (" 7k ", 7000), ("7k\n", 7000), ("3B", 3000000000), ("1.5k", 1500), ("1.2345k", 1234), ("-3k", -3000),
    ("+4", 4), ("5K", None), ("5m", None), ("12m", None), ("1,000", None), ("", None), ("k", None),
    ("1k2", None), ("1kk", None), ("1_000", None), ("9999999999B", None), ("User Info Error", None),
    (None, None), ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None),
    ("-0.5k", -500), ("1.9999999999", 1),
]


def test_abbreviated_counts(spark):
    df = spark.createDataFrame([(t,) for t, _ in COUNTS], "t string")
    got = [r[0] for r in df.select(parse_abbreviated_count(F.col("t"))).collect()]
    assert got == [v for _, v in COUNTS]


def test_split_tags(spark):
    df = spark.createDataFrame([("a, b,,c,",), ("",), (None,), ("x",)], "t string")
    got = [r[0] for r in df.select(split_tags(F.col("t"))).collect()]
    assert got == [["a", " b", "", "c", ""], [""], None, ["x"]]


def test_normalize_tags(spark):
    df = spark.createDataFrame([(["  Road Trips", "road trips ", "", " ", "Straße", "STRASSE", "b", "a"],), ([""],),
                                (None,)], "t array<string>")
    got = [r[0] for r in df.select(normalize_tags(F.col("t"))).collect()]
    assert got == [["road trips", "straße", "strasse", "b", "a"], [], None]


def test_strip_save_prefix(spark):
    rows = [("Local save in /data/travel", "/data/travel"), ("File path is /data/post", "/data/post"),
            ("/data/art", "/data/art"), ("Local save in Local save in x", "Local save in x"),
            ("local save in /x", "local save in /x"), (None, None), ("", "")]
    df = spark.createDataFrame([(a,) for a, _ in rows], "t string")
    assert [r[0] for r in df.select(strip_save_prefix(F.col("t"))).collect()] == [b for _, b in rows]


def test_image_host(spark):
    rows = [("https://IMG.example.com/a.jpg", "img.example.com"), ("http://h:8080/x", "h"), ("s3://bucket?x=1", "bucket"),
            ("https://host", "host"), ("no scheme/x", None), (None, None), ("a://b://c/d", "b")]
    df = spark.createDataFrame([(a,) for a, _ in rows], "t string")
    assert [r[0] for r in df.select(image_host(F.col("t"))).collect()] == [b for _, b in rows]


PAYLOADS = [
    # (payload, index, title, is_corrupt); all made up for the test
    ('{"index": 7, "title": "a"}', 7, "a", False),
    ('{"index": "7", "title": "a"}', None, "a", True),
    ('{"index": 1.5}', None, None, True),
    ('{"index": 3000000000}', None, None, True),
    ('{"title": 5}', None, "5", False),
    ('{"title": ["p"]}', None, '["p"]', False),
    ('{"title": "caf\\u00e9"}', None, "café", False),
    ('{"Title": "x", "extra": 1}', None, None, False),
    ('{"title": 1.50}', None, "1.50", False),
    ('{"index": 1, "title": 1e2, "extra": {"n": [2.0]}}', 1, "1e2", False),
    ('{"title": "no: 1.50, \\" : 2.0", "index": -3}', -3, 'no: 1.50, " : 2.0', False),
    ('{"title": "a", "title": "b"}', None, "b", False),
    ('{"title": "' + "\\u00e9 " * 20000 + '", "title": 0.10}', None, "0.10", False),
    ('{"title": "a"},0] junk', None, None, True),
    ('{bad', None, None, True),
    ('[1, 2]', None, None, True),
    ('', None, None, False),
    (None, None, None, False),
]


def test_parse_post(spark):
    df = spark.createDataFrame([(p,) for p, *_ in PAYLOADS], "p string")
    parsed = parse_text(df, F.col("p"), ["p"]).collect()
    assert [(r["index"], r["title"], r["is_corrupt"]) for r in parsed] == [tuple(x[1:]) for x in PAYLOADS]


def test_clean_keeps_rows_and_nulls_only_own_column(spark):
    rows = [{"category": "c", "index": 1, "unique_id": "u", "title": "User Info Error",
             "description": "No description available Story format", "follower_count": "No Title Data Available",
             "tag_list": "", "is_image_or_video": "image", "image_src": "Image src error",
             "downloaded": 1, "save_location": "Local save in /data/c"}]
    df = spark.createDataFrame(rows).select(*RAW_FIELDS)
    r = clean_posts(df).first()
    assert r["title"] == "User Info Error" and r["description"] is None and r["follower_count"] is None
    assert r["image_src"] == "Image src error" and r["tag_list"] == [""] and r["save_location"] == "/data/c"
    assert r["index_no"] == 1


BODIES = [
    # (body, bad_fields); bodies are made up for the test
    ('{"category": "a", "index": 1, "unique_id": "u", "title": "t", "description": "d", "follower_count": "1k",'
     ' "tag_list": "x", "is_image_or_video": "image", "image_src": "s", "downloaded": 1, "save_location": "l"}', []),
    ('{"category": "a", "index": "7", "unique_id": "u", "title": 5, "description": "d", "follower_count": true,'
     ' "tag_list": "x", "is_image_or_video": "image", "image_src": "s", "downloaded": 1.9, "save_location": "l",'
     ' "extra": [1]}', []),
    ('{"category": "a", "index": " 7.5 ", "unique_id": "u", "title": ["p"], "description": null,'
     ' "follower_count": "1", "tag_list": "x", "is_image_or_video": "image", "image_src": "s",'
     ' "downloaded": true, "save_location": "l"}', ["description", "title"]),
    ('{"category": "a", "index": 3000000000, "unique_id": "u", "title": "t", "description": "d",'
     ' "follower_count": "1", "tag_list": "x", "is_image_or_video": "image", "image_src": "s",'
     ' "downloaded": "x", "save_location": {"a": 1}}', ["downloaded", "index", "save_location"]),
    ('{"category": "a"}', sorted(set(RAW_FIELDS) - {"category"})),
    ('{"category": "a", "category": [1], "category": "b"}', sorted(set(RAW_FIELDS) - {"category"})),
    ('{"category": "a"},0] junk', ["body"]), ('{bad', ["body"]), ("", ["body"]), (None, ["body"]), ("[1]", ["body"]), ('"text"', ["body"]),
]


def test_validation(spark):
    df = spark.createDataFrame([(b,) for b, _ in BODIES], "b string")
    got = [r[0] for r in validate_bodies(df, "b").select("bad_fields").collect()]
    assert got == [b for _, b in BODIES]
    post = validate_bodies(df, "b").select(F.col("post").alias("p")).collect()[1]["p"]
    assert post["index"] == 7 and post["title"] == "5" and post["downloaded"] == 1
    assert post["follower_count"] == "true"


def test_encode_round_trip_is_ascii(spark):
    rows = [("travel", 42, "00000000-0000-4000-8000-000000000042", "Ten quiet harbours", "A sailor's list 😀",
             "893k", "Sailing,Malmö Trips,Captain's Log", "image", None, 1, "Local save in /data/travel")]
    df = spark.createDataFrame(rows, ", ".join(
        f"{f} {'int' if f in ('index', 'downloaded') else 'string'}" for f in RAW_FIELDS))
    msg = df.select(encode_post(*[F.col(f) for f in RAW_FIELDS]).alias("m"))
    text = msg.first()["m"]
    assert text.isascii() and "\\u00f6" in text.lower() and "\\ud83d\\ude00" in text.lower()
    assert '"image_src":null' in text
    back = msg.select(parse_post(F.col("m")).alias("p")).select("p.*", is_corrupt(F.col("p")).alias("c")).first()
    assert tuple(back[f] for f in RAW_FIELDS) == rows[0] and back["c"] is False


def test_only_one_json_object_is_a_payload(spark):
    # Deliberately damaged payloads, made up for this test.
    texts = ['{"title":"a"} junk', '{"title":"a"}{"title":"b"}', "   ", '{"title":NaN}', '{"a":1},"q":2', '{"a":1}],[', ' {"title":"a"} ']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, b string")
    parsed = parse_post(F.col("b"))
    rows = df.select("i", is_corrupt(parsed).alias("bad"), parsed.getField("title").alias("title")).orderBy("i").collect()
    assert [r["bad"] for r in rows] == [True] * 6 + [False]
    assert [r["title"] for r in rows] == [None] * 6 + ["a"]
    bodies = validate_bodies(df, "b").orderBy("i").collect()
    assert [r["bad_fields"] == ["body"] for r in bodies] == [True] * 6 + [False]


def test_numeric_strings_are_truncated_not_rounded(spark):
    df = spark.createDataFrame([('{"index":"2147483647.99999999999","downloaded":"-1.99999999999"}',)], "b string")
    post = validate_bodies(df, "b").first()["post"]
    assert (post["index"], post["downloaded"]) == (2147483647, -1)


def test_empty_ids_count_in_estimates(spark):
    df = spark.createDataFrame([("",), ("a",), (None,)], "unique_id string").withColumn("timestamp", F.lit("2024-01-01").cast("timestamp"))
    assert approx_distinct_posts_hourly(df).first()["approx_posts"] == 2
