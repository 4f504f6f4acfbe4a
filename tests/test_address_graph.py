"""Tests that compare the graph jobs with in-memory breadth-first search (BFS) reference implementations."""

import random
from collections import defaultdict

import pytest

from ledgermart.analytics.queries import address_clusters, trace_mined_funds
from ledgermart.operators.shortest_paths import compute_shortest_paths
from ledgermart.schemas import RAW_LEGS
from ledgermart.session import scoped_settings
from ledgermart.sources.scratch import ScratchMaterializer
from tests.builders import payment_legs
from tests.support import assert_same_rows, create_df, read_table_rows, write_dataset


def index_transaction_addresses(legs):
    """Index input and output addresses by transaction, and spending transactions by address."""
    inputs = defaultdict(set)
    outputs = defaultdict(set)
    spends = defaultdict(set)
    for leg in legs:
        if leg["address"] is not None:
            transaction = (leg["coin_symbol"], leg["tx_hash"])
            address = (leg["coin_symbol"], leg["address"])
            (inputs if leg["is_input"] else outputs)[transaction].add(address)
            spends[address].update([transaction] if leg["is_input"] else [])
    return inputs, outputs, spends


def flooded_clusters(legs):
    inputs, _, spends = index_transaction_addresses(legs)
    unvisited, rows = set(spends), []
    while unvisited:
        cluster, frontier = set(), {unvisited.pop()}
        while frontier:
            cluster |= frontier
            frontier = {
                neighbor
                for address in frontier
                for tx in spends[address]
                for neighbor in inputs[tx]
            } - cluster
        unvisited -= cluster
        rows += [(*address, min(cluster)[1], len(cluster)) for address in cluster]
    return rows


def searched_hops(legs):
    _, outputs, spends = index_transaction_addresses(legs)
    txs_with_inputs = {
        (leg["coin_symbol"], leg["tx_hash"]) for leg in legs if leg["is_input"]
    }
    shortest_paths = {}
    for origin in {
        address
        for tx, addresses in outputs.items()
        if tx not in txs_with_inputs
        for address in addresses
    }:
        visited, frontier, hops = set(), {origin}, 0
        while frontier:
            shortest_paths |= {
                address: min(
                    shortest_paths.get(address, (hops, origin[1])), (hops, origin[1])
                )
                for address in frontier
            }
            visited |= frontier
            frontier = {
                recipient
                for address in frontier
                for tx in spends[address]
                for recipient in outputs.get(tx, ())
            } - visited
            hops += 1
    return [
        (*address, *hops_and_origin)
        for address, hops_and_origin in shortest_paths.items()
    ]


@pytest.mark.parametrize("dataset", ["sf0.01", "awkward"])
@pytest.mark.parametrize(
    ("query", "search"),
    [(address_clusters, flooded_clusters), (trace_mined_funds, searched_hops)],
)
def test_query_matches_reference_bfs(spark, datasets, dataset, query, search):
    data_dir = datasets(dataset)
    assert_same_rows(
        query(spark, data_dir).collect(), search(read_table_rows(data_dir, "raw_legs"))
    )


def test_long_chain_and_large_transaction_each_form_one_cluster(spark, tmp_path):
    chain = [f"link{number}" for number in random.Random(1).sample(range(500), 500)]
    legs = [
        leg
        for n in range(499)
        for leg in payment_legs(f"tx{n}", chain[n : n + 2], ["receiver"])
    ]
    legs += payment_legs("sweep", [f"deposit{n}" for n in range(3000)], ["link0"])
    data_dir = write_dataset(tmp_path, raw_legs=legs)
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        clusters = (
            address_clusters(spark, data_dir)
            .groupBy("cluster_id", "cluster_size")
            .count()
            .collect()
        )
    assert_same_rows(
        clusters, [("link0", 500, 500), ("deposit0", 3000, 3000), ("receiver", 1, 1)]
    )


def test_traces_funds_through_long_cycle_but_not_from_null_input_address(
    spark, tmp_path
):
    cycle_legs = [
        leg
        for n in range(700)
        for leg in payment_legs(
            f"tx{n}", [f"ring{n}"], [f"ring{(n + 1) % 700}", f"ring{n}"]
        )
    ]
    unreachable_legs = [
        *payment_legs("unnamed", [None], ["x"]),
        *payment_legs("xy", ["x"], ["y", "ring600"]),
        *payment_legs("yx", ["y"], ["x"]),
    ]
    legs = payment_legs("reward", [], ["ring0"]) + cycle_legs + unreachable_legs
    traced_df = trace_mined_funds(spark, write_dataset(tmp_path, raw_legs=legs))
    assert_same_rows(
        traced_df.collect(), [("BTC", f"ring{n}", n, "ring0") for n in range(700)]
    )


@pytest.mark.parametrize("stepwise_hops", [0, 2])
def test_chain_shortcutting_matches_reference_bfs(spark, stepwise_hops):
    randrange = random.Random(2).randrange
    legs = payment_legs(-1, [], [40, 7, 90])
    for tx_id in range(150):
        legs += payment_legs(
            tx_id,
            [tx_id] + [randrange(150)] * (tx_id % 17 == 0),
            [tx_id + 1] + [randrange(150)] * (tx_id % 11 == 0),
        )
    inputs_df, outputs_df = (
        create_df(
            spark,
            [(leg[4], leg[0]) for leg in legs if leg[2] == is_input],
            {"node": "bigint", "via": "bigint"},
        )
        for is_input in (True, False)
    )
    origins_df = outputs_df.where("via = -1").select("node")
    expected = searched_hops([dict(zip(RAW_LEGS, leg)) for leg in legs])
    assert_same_rows(
        compute_shortest_paths(
            origins_df, inputs_df, outputs_df, stepwise_hops
        ).collect(),
        [row[1:] for row in expected],
    )


def test_two_input_two_output_chain_converges_in_logarithmic_iterations(
    spark, monkeypatch
):
    original_call = ScratchMaterializer.__call__
    writes = []
    monkeypatch.setattr(
        ScratchMaterializer,
        "__call__",
        lambda *args, **kwargs: writes.append(1) or original_call(*args, **kwargs),
    )
    inputs_df = spark.range(2000).selectExpr("id AS node", "id div 2 AS via")
    paths_df = compute_shortest_paths(
        spark.range(2).toDF("node"),
        inputs_df,
        inputs_df.selectExpr("via", "node + 2 AS node"),
        0,
    )
    assert_same_rows(
        paths_df.collect(),
        [(node, node // 2, node if node < 2 else 0) for node in range(2002)],
    )
    assert len(writes) < 25
