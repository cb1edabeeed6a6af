"""Topics of made-up posts on three subjects."""

import random

from pyspark.sql import functions as F

from poststream.operators.models import post_topic_clusters

SUBJECTS = {"cook": "soup pan oven salt onion garlic bread butter", "sail": "boat mast harbour wind rope anchor deck tide",
            "knit": "wool needle yarn scarf stitch pattern sock loom"}


def test_subjects_separate(spark):
    rng, rows = random.Random(1), []
    for subject, words in SUBJECTS.items():
        for i in range(40):
            rows.append((f"{subject} {i}", " ".join(rng.choices(words.split() + ["the", "and", "a"], k=15)), f"own{subject}{i}", [subject]))
    rows += [("rare", "quixotic zephyr", None, None), ("common", "the and a", "", []), ("empty", None, "...", None)]
    posts = spark.createDataFrame(rows, "unique_id string, title string, description string, tag_list array<string>")
    got = post_topic_clusters(posts, k=3).withColumn("subject", F.split("unique_id", " ")[0]).collect()
    topics = {s: {r["topic"] for r in got if r["subject"] == s} for s in [*SUBJECTS, "rare", "common", "empty"]}
    assert len(got) == len(rows) and all(len(t) == 1 for t in topics.values())
    assert set().union(*(topics[s] for s in SUBJECTS)) == {0, 1, 2}
    assert topics["empty"] == {None} and None not in topics["rare"] | topics["common"]
