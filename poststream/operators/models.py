"""Text models over current posts with Spark ML: category prediction and topic grouping."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import IDF, HashingTF, IndexToString, Normalizer, RegexTokenizer, StringIndexer
from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from poststream.operators.topk import top_k_per_group

_WORDS = r"[^\p{L}\p{N}]+"
_TOKENS = r"[^\p{L}\p{N}_]+"


def post_text(current: DataFrame) -> F.Column:
    """Tags (one whole token each, repeats kept as counts), title and description as one text.

    A post repeats the tags that matter most to it, so tag counts carry more of
    the category than the de-duplicated tag set does.
    """
    items = F.filter(F.transform(F.coalesce(F.col("tag_list"), F.array().cast("array<string>")),
                                 lambda t: F.lower(F.regexp_replace(t, r"(?U)^\s+|\s+$", ""))),
                     lambda t: t != F.lit(""))
    tag_tokens = F.transform(items, lambda t: F.concat(F.lit("tag_"), F.regexp_replace(t, _WORDS, "_")))
    return F.concat_ws(" ", F.array_join(tag_tokens, " "), F.coalesce("title", F.lit("")),
                       F.coalesce("description", F.lit("")))


def is_training_id(uid: F.Column) -> F.Column:
    """Posts whose id ends in hexadecimal 0 to b train; the rest are held out."""
    return F.lower(F.substring(uid, -1, 1)).rlike("^[0-9ab]$") & ~F.substring(uid, -1, 1).rlike("^[AB]$")


def category_classifier(current: DataFrame, num_features: int = 1 << 16, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes on hashed word counts; predicts the held-out posts' category.

    Training is one distributed aggregation of per-class term counts; the
    model holds classes x ``num_features`` weights, independent of row count.
    """
    posts = current.where(F.col("category").isNotNull()).select("unique_id", "category",
                                                                post_text(current).alias("text"))
    train = posts.where(is_training_id(F.col("unique_id")))
    test = posts.where(~is_training_id(F.col("unique_id")))
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep")
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=_TOKENS, toLowercase=True, minTokenLength=1)
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=num_features)
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    model = Pipeline(stages=[indexer, tokens, tf, nb]).fit(train)
    labels = model.stages[0].labels
    scored = model.transform(test.withColumn("category", F.lit(labels[0])))
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return back.transform(scored).select("unique_id", "predicted")


def post_topic_clusters(current: DataFrame, k: int = 8, num_features: int = 1 << 16, max_iter: int = 10,
                        seed: int = 7, top_terms: int = 5, common: float = 0.01) -> DataFrame:
    """Topics of current posts: the posts are split in two by k-means, then the larger parts again, up to ``k`` topics.

    Each word is weighed by its rarity; words in less than the share ``common`` of posts join no posts into
    a topic and have no weight.

    Words and whole tags are hashed, so none is left out for being short or rare, and every iteration
    trains on all posts.  Posts are vectors of length 1, so long and short ones compare by what they are
    about.  ``top_terms`` are the terms most typical of the topic's posts.  A post without words has a
    NULL topic.
    """
    posts = current.select("unique_id", post_text(current).alias("text"))
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=_TOKENS, toLowercase=True, minTokenLength=1)
    tf = HashingTF(inputCol="words", outputCol="counts", numFeatures=num_features)
    counted = Pipeline(stages=[tokens, tf]).fit(posts).transform(posts).select("unique_id", "words", "counts")
    none = [F.lit(None).cast(t).alias(c) for c, t in (("topic", "int"), ("top_terms", "array<string>"))]
    counted = counted.persist(StorageLevel.MEMORY_AND_DISK)
    some, without = counted.where(F.size("words") > 0), counted.where(F.size("words") == 0).select("unique_id", *none)
    if some.isEmpty():
        return without
    shared = max(2, int(common * some.count()))
    weigh = Pipeline(stages=[IDF(inputCol="counts", outputCol="weighed", minDocFreq=shared), Normalizer(inputCol="weighed", outputCol="features")])
    weighed = weigh.fit(some).transform(some).select("unique_id", "words", "features").persist(StorageLevel.MEMORY_AND_DISK)
    model = BisectingKMeans(k=k, maxIter=max_iter, seed=seed, predictionCol="topic").fit(weighed)
    assigned = model.transform(weighed).select("unique_id", "words", "topic")
    uses = assigned.select("topic", F.explode("words").alias("term")).groupBy("topic", "term").agg(F.count("*").alias("n"))
    of_term = uses.groupBy("term").agg(F.sum("n").alias("total"))
    typical = uses.join(of_term, "term").select("topic", "term", (F.col("n") * F.col("n") / F.col("total")).alias("score"))
    best = top_k_per_group(typical, ["topic"], [F.col("score").desc(), F.col("term")], top_terms, F.col("term"))
    terms = best.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).getField("term").alias("top_terms"))
    return assigned.join(terms, "topic").select("unique_id", "topic", "top_terms").unionByName(without)
