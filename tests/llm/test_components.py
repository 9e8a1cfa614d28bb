"""Connected components of links that span one partition or many."""

import pytest

from tabular_insights.llm.components import connected_components

LINKS = "a bigint, b bigint"


@pytest.mark.parametrize("partition_links", [1_000_000, 20])
def test_components_of_chains_and_stars(spark, partition_links):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 230)]
    odd = [(5, 5), (None, 3), (3, None), (-4, 9), (9, -4)]
    links = spark.createDataFrame(chain[::-1] + star + odd, LINKS).repartition(6)
    found = {r["member"]: r["root"] for r in connected_components(links, partition_links).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 230)} | {9: -4}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], LINKS)).collect() == []
