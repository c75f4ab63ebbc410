"""Test connected components and running totals against pure-Python reference implementations."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col

from tallyfence.llm.components import connected_components
from tallyfence.llm.running_totals import with_total_before
from tests.llm.support import reference_connected_components
from tests.support import collect_rows


@pytest.mark.parametrize("max_final_links", [40, 10_000])
def test_labels_chains_stars_and_cycles_with_min_id(table, max_final_links):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1000, n) for n in range(900, 1000)),
        (7000, 7001),
        (7001, 7000),
    ]
    nodes = {node for edge in edges for node in edge}
    result_df = connected_components(
        table([(node, node + 5) for node in [*nodes, 8000]], "node long, id long"),
        table([*edges, (8000, 8000)], "a long, b long"),
        max_final_links,
    )
    expected = reference_connected_components(nodes, edges)
    assert sorted(collect_rows(result_df)) == sorted(
        (node, root + 5) for node, root in expected.items()
    )


def test_running_totals_are_exclusive_prefix_sums_per_group(spark):
    columns = {"hot": col("id") % 3 > 0, "size": col("id") % 7 + 1}
    totals_df = with_total_before(
        spark.range(40_000).withColumns(columns), "size", ["hot"], ["id"]
    )
    rows = totals_df.collect()
    for hot in (True, False):
        offsets, sizes = zip(
            *sorted((row.total_before, row.size) for row in rows if row.hot == hot)
        )
        assert list(offsets) == [0, *accumulate(sizes)][:-1]
