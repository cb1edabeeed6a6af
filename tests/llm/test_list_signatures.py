"""Signatures of texts that are partly lists."""

from poststream.llm.spotsigs import compare_edited


def test_an_edit_leaves_the_signatures_of_a_list(spark):
    listed = " ".join(f"item{i} blue{i} steel{i}" for i in range(40))
    prose = "the house of the old man is near the river and the road to the town " * 12
    got = {r["doc_id"]: r for r in compare_edited(spark.createDataFrame([(1, listed), (2, prose)], "doc_id long, text string")).collect()}
    assert got[1]["near_edited"] > 0.5
