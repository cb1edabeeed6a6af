"""SpotSigs document fingerprints: what follows the common words of a text.

Each common word is an anchor, and the anchor with the next two content words after it forms a
signature.  Common words are spread evenly over running text but are rare in menus and lists, so
the set of signatures follows the text itself.  Where a long stretch of words has no anchor, its runs
of three words are signatures too.  A fingerprint is that set, and two are as alike as the exact
Jaccard similarity of their sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from poststream.llm.batches import text_of, written

NO_ID = -(1 << 63)
# Anchors: frequent function words of English, French, German and Spanish.
ANCHORS = ("a an and are as at be by for from in is it of on or that the this to was were with "
           "au aux avec dans de des du elle en est et il la le les ne par pas pour que qui sur un une "
           "als auf aus das dem den der des die ein eine für ist mit nicht sich sie und von zu "
           "como con del el es las lo los más no para por se su una y").split()
ANCHOR = f"(?:{'|'.join(dict.fromkeys(ANCHORS))})"
# Up to 16 anchors in a row are skipped; an open repetition would overflow the stack on "of of of ...".
SKIPPED = f"(?:{ANCHOR} ){{0,16}}+"
CHAIN = f"(?<= )(?=({ANCHOR} {SKIPPED}[^ ]+ {SKIPPED}[^ ]+) )"
BETWEEN = f"(?<= )(?:{ANCHOR} ){{1,16}}"
RUNS = "(?<= )(?=([^ ]+ [^ ]+ [^ ]+) )"
STRETCH = 12  # so many words in a row without an anchor are a list, or another language


def fingerprint(text: Column) -> Column:
    """The sorted distinct 32-bit hashes of a text's signatures.

    Case and punctuation make no difference.  Each passage has its signatures whatever stands elsewhere
    in the text: those of its anchors, and the runs of three words of each stretch of ``STRETCH`` words or more
    without an anchor.  A short text with neither is fingerprinted by its runs of three words, and one
    with fewer words as a whole; a text without words has an empty set.
    """
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " ")), F.lit(" "))

    def hashed(spaced: Column) -> Column:
        found = F.transform(F.regexp_extract_all(spaced, F.lit(CHAIN), F.lit(1)), lambda x: F.regexp_replace(x, BETWEEN, ""))
        runs = F.regexp_extract_all(spaced, F.lit(RUNS), F.lit(1))
        stretches = F.filter(F.split(spaced, f"(?<= ){ANCHOR} "), lambda x: x.rlike(f"^ ?(?:[^ ]+ ){{{STRETCH}}}"))
        listed = F.flatten(F.transform(stretches, lambda x: F.regexp_extract_all(F.concat(F.lit(" "), x), F.lit(RUNS), F.lit(1))))
        whole = F.filter(F.array(F.trim(spaced)), lambda x: x != "")
        return F.transform(F.array(F.concat(found, listed)), lambda x: F.when(F.size(x) > 0, x).otherwise(
            F.when(spaced.rlike(" [^ ]+ [^ ]+ [^ ]+ "), runs).otherwise(whole)))

    return F.array_sort(F.array_distinct(F.transform(
        F.flatten(F.flatten(F.transform(F.array(words), hashed))), lambda x: F.hash(x))))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints; 1 for two empty ones."""
    shared = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def as_text(prints: Column) -> Column:
    """A fingerprint as a string: eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(prints, lambda x: F.lpad(F.lower(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def next_ids(ids: DataFrame) -> DataFrame:
    """``ids`` (distinct values in the column doc_id) with next_id: the next larger one, after the last the first.

    Ids are sorted in ranges; the ranges' first ids, one for each partition, lead from range to range.
    """
    parts = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = written(ids.repartitionByRange(parts, "doc_id").withColumn("part", F.spark_partition_id()), "id-ranges")
    firsts = ranged.groupBy("part").agg(F.min("doc_id").alias("first"))
    order = Window.orderBy("part")
    after = firsts.select("part", F.coalesce(F.lead("first").over(order), F.min("first").over(Window.partitionBy(F.lit(0)))).alias("after"))
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ranged.withColumn("inside", inside).join(F.broadcast(after), "part").select(
        *(c for c in ids.columns), F.coalesce("inside", "after").alias("next_id"))


def compare_edited(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text, of an edited version of it, and their likeness; one row for each of ``docs``.

    The edited text has the last quarter of its characters replaced by as many from the start of
    the next document by id (after the last: the first).  Columns: doc_id, text, edited, prints,
    edited_prints, near_edited and near_next, the likeness to the next document's fingerprint.
    Ids are integers.  Null texts are empty.  Of rows that share the next id, the smallest start counts; rows with a
    null id have no next document, and what would be taken from it is empty.
    """
    # Without nulls in the join's key, both joins below read one shuffle of the texts.
    texts = docs.select(F.coalesce(docs[f"`{doc_id}`"].cast("long"), F.lit(NO_ID)).alias("doc_id"), text_of(docs, text).alias("text"))
    quarter = F.floor(F.length("text") / 4).cast("int")
    ids = texts.where(F.col("doc_id") != NO_ID).groupBy("doc_id").agg(F.max(quarter).alias("most"))
    wanted = next_ids(ids).select(F.col("doc_id").alias("asking"), "most", "next_id")

    printed = texts.withColumn("prints", fingerprint(F.col("text")))
    heads = printed.join(wanted, printed["doc_id"] == wanted["next_id"]).select(
        "asking", F.struct(F.left("text", F.col("most")).alias("head"), F.col("prints").alias("next_prints")).alias("next"))
    heads = heads.groupBy("asking").agg(F.min("next").alias("next"))
    joined = printed.join(heads, printed["doc_id"] == heads["asking"], "left")
    head = F.coalesce(F.left("next.head", quarter), F.lit(""))
    edited = joined.withColumn("edited", F.concat(F.left("text", F.length("text") - quarter), head))
    compared = edited.withColumn("edited_prints", fingerprint(F.col("edited")))
    none = F.array().cast("array<int>")
    return compared.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "text", "edited", "prints", "edited_prints",
                           likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
                           likeness(F.col("prints"), F.coalesce("next.next_prints", none)).alias("near_next"))
