"""Connected components of chains, stars, loops and separate parts."""

from visalytics.operators.components import connected_components


def test_components(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(7, k) for k in range(200, 300)]
    edges = [*chain, *star, (5, 3), (3, 5), (9, 9), (None, 4)]
    found = {row["node"]: row["component"] for row in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {**{k: 100 for k in range(100, 161)}, **{k: 7 for k in [7, *range(200, 300)]}, 3: 3, 5: 3}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
