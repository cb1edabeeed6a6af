"""Model-backed queries over current posts, and the user-rule cleaning hook."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from poststream.operators import models
from poststream.operators.clean import apply_rule
from poststream.plans.topic import _cleaned, current_posts


def category_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted category of held-out current posts from their text and tags."""
    return models.category_classifier(current_posts(spark, root))


def post_topic_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each current post's most likely text topic, with the topic's top terms."""
    return models.post_topic_clusters(current_posts(spark, root))


def collapse_white_space(s: pd.Series) -> pd.Series:
    """Example rule: trim and collapse runs of white space in free text."""
    return s.str.split().str.join(" ")


def custom_clean_rule(spark: SparkSession, root: str, column: str = "description", fn=collapse_white_space) -> DataFrame:
    """Every cleaned message with ``fn`` applied to ``column`` as an extra rule (Arrow-batched)."""
    return apply_rule(_cleaned(spark, root), column, fn)
