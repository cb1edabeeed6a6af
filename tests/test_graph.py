"""Connected components on made-up graphs: a long chain, stars, isolated vertices."""

from poststream.operators.graph import connected_components


def test_chain_star_and_isolated(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(120)]
    star = [("s0", f"s{i}") for i in range(1, 30)]
    edges = spark.createDataFrame(chain[::-1] + star + [("x", "x")], "src string, dst string")
    vertices = spark.createDataFrame([(v,) for e in chain + star for v in e] + [("lonely",), ("x",)], "id string")
    got = {r[0]: r[1] for r in connected_components(vertices, edges).collect()}
    assert all(got[f"c{i:03d}"] == "c000" for i in range(121))
    assert all(got[f"s{i}"] == "s0" for i in range(30))
    assert got["lonely"] == "lonely" and got["x"] == "x"
    assert len(got) == 121 + 30 + 2
