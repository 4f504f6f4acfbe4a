"""Graph analysis of addresses connected by transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, lit

from ledgermart.analytics.addresses import ADDRESS_KEY
from ledgermart.operators.components import connected_components
from ledgermart.operators.joins import lookup
from ledgermart.operators.ranking import with_increasing_ids
from ledgermart.operators.shortest_paths import compute_shortest_paths
from ledgermart.schemas import TRANSACTION_KEY
from ledgermart.sources.scratch import materialize, scratch_space


def cluster_addresses_by_owner(legs: DataFrame) -> DataFrame:
    """Cluster addresses by likely owner, assuming one party signs all inputs of a transaction.

    The cluster ID is the cluster's minimum address. Each input is linked only to its transaction's
    minimum input node, so a transaction with n inputs produces n edges instead of n squared.
    """
    nodes = _assign_node_ids(legs)
    with scratch_space(legs.sparkSession) as checkpoint:
        inputs = checkpoint(
            legs.where("is_input")
            .join(nodes, ADDRESS_KEY)
            .select(*TRANSACTION_KEY, "node")
        )
        min_input_nodes = inputs.groupBy(*TRANSACTION_KEY).agg(F.min("node").alias("b"))
        components = connected_components(
            lookup(inputs, min_input_nodes, TRANSACTION_KEY).selectExpr(
                "node AS a", "b"
            )
        )
    clusters = (
        components.groupBy("root")
        .agg((count("*") + 1).alias("cluster_size"))
        .join(nodes.selectExpr("node AS root", "address AS cluster_id"), "root")
    )
    nodes_with_roots = nodes.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    return lookup(nodes_with_roots, clusters, ["root"]).select(
        *ADDRESS_KEY,
        coalesce("cluster_id", "address").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def compute_reward_distances(legs: DataFrame) -> DataFrame:
    """Return each address's minimum hop count from a mining reward, along with the reward's address.

    A reward is a transaction with no inputs. Addresses unreachable from any reward are omitted.
    """
    nodes = _assign_node_ids(legs)
    with scratch_space(legs.sparkSession) as checkpoint:
        transactions = checkpoint(
            with_increasing_ids(
                legs.groupBy(*TRANSACTION_KEY).agg(
                    bool_or("is_input").alias("has_input")
                ),
                TRANSACTION_KEY,
                "via",
            )
        )
        legs_with_ids = legs.join(nodes, ADDRESS_KEY).join(
            transactions, TRANSACTION_KEY
        )
        edges = checkpoint(legs_with_ids.select("node", "via", "is_input", "has_input"))
        distances = compute_shortest_paths(
            origins=edges.where("NOT has_input").select("node"),
            entries=edges.where("is_input").select("node", "via"),
            exits=edges.where("has_input AND NOT is_input").select("via", "node"),
        )
    origins = nodes.selectExpr("node AS origin", "address AS origin_address")
    return (
        distances.join(nodes, "node")
        .join(origins, "origin")
        .select(*ADDRESS_KEY, "hops", "origin_address")
    )


def _assign_node_ids(legs: DataFrame) -> DataFrame:
    """Assign integer ``node`` IDs in address order, so iterations shuffle 8-byte keys instead of strings."""
    addresses = legs.where("address IS NOT NULL").select(*ADDRESS_KEY).distinct()
    return materialize(with_increasing_ids(addresses, ADDRESS_KEY, "node"))
