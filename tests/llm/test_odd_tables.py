"""Corpus operators on made-up tables of many equal texts, clashing column names and unlike neighbours."""

from pyspark.sql import functions as F

from poststream.llm.line_dedup import dedup_lines
from poststream.llm.quality import score_quality
from poststream.llm.spotsigs import compare_edited
from poststream.llm.substring_dedup import remove_repeats


def test_many_equal_texts_are_scored_alike(spark):
    for text in ("The river runs by the old town and the people of the town walk there in the evening.", "x"):
        docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
        assert score_quality(docs, train_rows=100).agg(F.count("quality_score"), F.count_distinct("quality_score")).first() == (20_000, 1)


def test_columns_of_the_input_keep_their_names_and_values(spark):
    names = ["line_doc", "line_places", "__id", "__gone", "__spans", "span_doc", "SPAN_KEY", "span_list", "span_text"]
    line = "the same line stands in both of these documents and is longer than fifty bytes"
    docs = spark.createDataFrame([(i, line, *[f"{n} {i}" for n in names]) for i in (1, 2)], ["doc_id", "text", *names])
    for df, text in ((dedup_lines(docs), "text"), (remove_repeats(docs), "kept")):
        rows = {r["doc_id"]: r.asDict() for r in df.collect()}
        assert all(rows[i][n] == f"{n} {i}" for i in (1, 2) for n in names)
        assert len(rows[1][text]) == len(line) and len(rows[2][text]) == 0


def test_unlike_lengths_are_compared_exactly(spark):
    shared = "in the harbour town"
    long = " ".join(f"the w{i} v{i}" for i in range(300))
    rows = compare_edited(spark.createDataFrame([(1, shared), (2, f"{shared} {long}")], "doc_id long, text string")).collect()
    prints = {r["doc_id"]: set(r["prints"]) for r in rows}
    want = len(prints[1] & prints[2]) / len(prints[1] | prints[2])
    assert 0 < want < 0.02 and all(abs(r["near_next"] - want) < 1e-12 for r in rows)
