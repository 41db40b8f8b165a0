"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.pairs import ordered_pair
from tastemill.plans.joins import lookup
from tastemill.plans.scratch import materialize, materialize_summary

# Contract the graph until at most this many edges remain, then run union-find in a single task.
MAX_REMAINDER = 50_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign ``nodes`` (``id``) to components using undirected ``edges`` (``id_a``, ``id_b``).

    Returns ``id``, ``component`` (the smallest id in the component) and ``component_size``.
    """
    return nodes.join(linked_components(edges), "id", "left").select(
        "id",
        F.coalesce("component", "id").alias("component"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def linked_components(edges: DataFrame) -> DataFrame:
    """Compute ``connected_components`` for only the ids that appear in ``edges``.

    Each iteration shrinks the graph by a constant factor on average, so long chains need only
    a logarithmic number of iterations.
    """
    edges = materialize(edges.select("id_a", "id_b"))
    label_history = []
    for seed in count():
        label_history.append(materialize_summary(_choose_labels(edges, seed)))
        edges = materialize_summary(_contract(edges, label_history[-1]))
        if edges.count() <= MAX_REMAINDER:
            break

    labels = materialize_summary(
        reduce(_propagate_labels, reversed(label_history), _label_remainder(edges))
    )
    components = labels.groupBy("label").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    components = materialize_summary(components)
    return lookup(labels, components, "label", demand="component_size").drop("label")


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the id that has the lowest hash among itself and its neighbours."""
    endpoint_cols = ("id_a", "id_b")
    min_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(F.lit(seed), id_col).alias("hash"), F.col(id_col).alias("id")
            )
            for id_col in endpoint_cols
        )
    )
    return (
        edges.select(
            F.explode(F.array(*endpoint_cols)).alias("id"), min_endpoint.alias("lowest")
        )
        .groupBy("id")
        .agg(F.min("lowest")["id"].alias("label"), F.count("*").alias("degree"))
    )


def _contract(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its label, then drop self-loops and duplicate edges."""
    for id_col in ("id_a", "id_b"):
        edges = lookup(
            edges, labels.withColumnRenamed("id", id_col), id_col, demand="degree"
        )
        edges = edges.drop(id_col, "degree").withColumnRenamed("label", id_col)
    return edges.filter("id_a <> id_b").select(*ordered_pair("id_a", "id_b")).distinct()


def _propagate_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map the labels from an earlier iteration to their final labels."""
    final_labels = later.select(
        F.col("id").alias("label"), F.col("label").alias("final")
    )
    final_labels = materialize_summary(
        earlier.groupBy("label").count().join(final_labels, "label")
    )
    return lookup(earlier, final_labels, "label", "left", demand="count").select(
        "id", F.coalesce("final", "label").alias("label")
    )


def _label_remainder(edges: DataFrame) -> DataFrame:
    def union_find(table: pa.Table) -> pa.Table:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = node = parent[parent[node]]
            return node

        for id_a, id_b in zip(table["id_a"].to_pylist(), table["id_b"].to_pylist()):
            parent[find_root(id_a)] = find_root(id_b)
        ids, dtype = list(parent), table["id_a"].type
        return pa.table(
            {"id": pa.array(ids, dtype), "label": pa.array(map(find_root, ids), dtype)}
        )

    schema = edges.toDF("id", "label").schema
    return edges.groupBy(F.lit(True)).applyInArrow(union_find, schema)
