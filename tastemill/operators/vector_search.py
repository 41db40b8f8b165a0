"""Maximum inner product search: find the targets with the largest dot product for each query.

Every query is first scored against a fixed number of largest-norm targets, which are broadcast.
This fully covers small target sets, and otherwise gives each query a score threshold (``floor``)
that a match must exceed. The remaining targets are searched in bands of decreasing norm, and the
thresholds are raised after each band.

Each band is clustered into cones by direction. A cone's angle and largest norm bound the scores
inside it (Ram and Gray, 2012), so a query is routed only to the cones that might exceed its
threshold, where it is scored tile by tile. Probing all of those is exact; probing only the closest
few is an approximation whose cost per query barely grows with the number of targets. In that mode
the closest cone is probed first to raise the threshold again, so the others return few matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.arrays import length
from tastemill.plans.joins import TILE, tile_sides
from tastemill.plans.scratch import materialize
from tastemill.plans.sizing import repartition_by_key, copartition
from tastemill.plans.tasks import register_module_by_value, to_matrix

BROADCAST_TARGETS = 8_192
BROADCAST_TARGETS_IF_PROBING = 256
BAND_GROWTH = 8
MAX_CONES = 4_096
# Gives about 95% recall@10 on vectors of ten factors.
DEFAULT_PROBES = 16
SAMPLE_PER_CONE = 32
CLUSTERING_STEPS = 5
VECTORS_PER_TILE = 20_000
SCORES_PER_CHUNK = 1_000_000
# Keeps matches that tie with the score threshold.
TIE_TOLERANCE = 1e-9

MATCHES_SCHEMA = "query_id long, target_id long, score double"


class ConeIndex(NamedTuple):
    """One entry per non-empty cone: its id, unit axis, half angle, and minimum and maximum norm."""

    number: np.ndarray
    axis: np.ndarray
    half_angle: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray


def find_candidate_matches(
    queries: DataFrame,
    targets: DataFrame,
    probes: int | None = None,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Return distinct scored pairs that include the top ``wanted`` targets of each query.

    ``queries`` has ``query_id``, ``features`` and ``wanted``; the materialized ``targets`` have
    ``target_id`` and ``features``. Pairs in ``exclude`` are filtered out: tasks over-fetch by each
    query's exclusion count, so exclusions are never collected into a list. With ``probes``, a query
    searches at most that many cones and may miss some of its top targets.
    """
    queries = queries.withColumns(
        {"needed": F.col("wanted"), "floor": F.lit(-math.inf)}
    )
    if exclude is not None:
        queries = queries.join(exclude.groupBy("query_id").count(), "query_id", "left")
        n_excluded = F.coalesce("count", F.lit(0))
        queries = queries.withColumn("wanted", F.col("wanted") + n_excluded).drop(
            "count"
        )
    queries = repartition_by_key(queries, "query_id")

    def drop_excluded(matches: DataFrame) -> DataFrame:
        return (
            matches
            if exclude is None
            else matches.join(exclude, exclude.columns, "left_anti")
        )

    n_broadcast = BROADCAST_TARGETS if probes is None else BROADCAST_TARGETS_IF_PROBING
    targets = targets.select(
        "target_id", "features", length(F.col("features")).alias("length")
    )
    top_by_norm = (
        targets.orderBy(F.desc("length"), "target_id").limit(n_broadcast).toArrow()
    )
    broadcast_targets = queries.sparkSession.sparkContext.broadcast(
        top_by_norm.combine_chunks()
    )

    def match_broadcast_targets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _best_matches(batch, broadcast_targets.value).to_batches()

    matches = drop_excluded(queries.mapInArrow(match_broadcast_targets, MATCHES_SCHEMA))
    if len(top_by_norm) < n_broadcast:
        return matches

    last_norm, last_id = (
        top_by_norm[name][-1].as_py() for name in ("length", "target_id")
    )
    is_tied = (F.col("length") == last_norm) & (F.col("target_id") > last_id)
    remaining_targets = targets.filter((F.col("length") < last_norm) | is_tied)
    first_band_size = BAND_GROWTH * n_broadcast if probes is None else math.inf
    for band, size in _iter_norm_bands(remaining_targets, first_band_size):
        matches = materialize(_current_top_matches(queries, matches))
        # An exact search probes many cones per query, so fewer, larger cones are more efficient.
        n_cones = math.sqrt(size) / (4 if probes is None else 1)
        members, cones = _build_cones(band, min(MAX_CONES, math.ceil(n_cones)))
        band_queries = _raise_score_thresholds(queries, matches).withColumn(
            "first_floor", F.col("floor")
        )
        n_initial_probes = int(probes is not None and probes > 1)
        if n_initial_probes:
            new_matches = drop_excluded(
                _search_cones(band_queries, members, cones, n_initial_probes)
            )
            matches = materialize(
                _current_top_matches(
                    queries, matches.drop("is_last").union(new_matches)
                )
            )
            floor = F.greatest("first_floor", F.col("floor") - TIE_TOLERANCE)
            band_queries = _raise_score_thresholds(band_queries, matches).withColumn(
                "floor", floor
            )
        new_matches = _search_cones(
            band_queries, members, cones, probes, n_initial_probes
        )
        matches = matches.drop("is_last").union(drop_excluded(new_matches))
    return matches


def _iter_norm_bands(
    targets: DataFrame, first_band_size: float
) -> Iterator[tuple[DataFrame, int]]:
    """Yield progressively larger bands of targets by descending norm, each with its row count."""
    n_targets = targets.count()
    quantiles = []
    cumulative_size = first_band_size
    while cumulative_size < n_targets:
        quantiles.append(1 - cumulative_size / n_targets)
        cumulative_size *= BAND_GROWTH
    boundaries = targets.approxQuantile("length", quantiles, 1e-4) if quantiles else []
    for high, low in pairwise([math.inf, *boundaries, 0.0]):
        band = targets.filter((F.col("length") >= low) & (F.col("length") < high))
        if size := band.count() if boundaries else n_targets:
            yield band, size


def _current_top_matches(queries: DataFrame, matches: DataFrame) -> DataFrame:
    """Keep the top ``needed`` matches per query; ``is_last`` flags the match at rank ``needed``."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "target_id")
    ranked = matches.withColumn("place", F.row_number().over(window)).join(
        queries, "query_id"
    )
    return ranked.filter("place <= needed").selectExpr(
        *matches.columns, "place = needed AS is_last"
    )


def _raise_score_thresholds(queries: DataFrame, matches: DataFrame) -> DataFrame:
    """Raise ``floor`` to the lowest retained score for each query that has enough matches."""
    min_scores = matches.filter("is_last").select("query_id", "score")
    joined = queries.join(min_scores, "query_id", "left")
    return joined.withColumn("floor", F.coalesce("score", "floor")).drop("score")


def _search_cones(
    queries: DataFrame,
    members: DataFrame,
    cones: ConeIndex,
    probes: int | None,
    n_probed: int = 0,
) -> DataFrame:
    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(1, SCORES_PER_CHUNK // len(cones.number))
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                yield _assign_queries_to_cones(
                    batch.slice(start, chunk_size), cones, probes, n_probed
                )

    routed = repartition_by_key(queries, "query_id").mapInArrow(
        route_queries, f"{queries.schema.toDDL()}, cone int"
    )
    tile_key = ["cone", *TILE]
    sides = tile_sides(
        routed, members, "cone", ("query_id", "target_id"), VECTORS_PER_TILE
    )
    left, right = (side.groupBy(*tile_key) for side in copartition(sides, *tile_key))
    return left.cogroup(right).applyInArrow(_best_matches, MATCHES_SCHEMA)


def _build_cones(targets: DataFrame, n_cones: int) -> tuple[DataFrame, ConeIndex]:
    """Cluster a bounded sample by direction, then assign every target to its closest axis."""
    sample = (
        targets.orderBy(F.xxhash64("target_id"))
        .limit(SAMPLE_PER_CONE * n_cones)
        .toArrow()
    )
    axes = _cluster_directions(_normalize(to_matrix(sample["features"])), n_cones)

    def assign_cones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            directions = _normalize(to_matrix(batch["features"]))
            cone = _nearest_axes(directions, axes)
            angle = _angle((directions * axes[cone]).sum(axis=1))
            assigned = batch.append_column("cone", pa.array(cone, pa.int32()))
            yield assigned.append_column("angle", pa.array(angle))

    schema = f"{targets.schema.toDDL()}, cone int, angle double"
    members = materialize(targets.mapInArrow(assign_cones, schema))
    cone_stats = members.groupBy("cone").agg(
        F.max("angle"), F.min("length"), F.max("length")
    )
    cone_ids, *bounds = (
        column.to_numpy() for column in cone_stats.toArrow().sort_by("cone").columns
    )
    return members.select("cone", "target_id", "features"), ConeIndex(
        cone_ids, axes[cone_ids], *bounds
    )


def _cluster_directions(directions: np.ndarray, n_clusters: int) -> np.ndarray:
    axes = directions[directions.any(axis=1)][:n_clusters]
    if not len(axes):
        return np.eye(1, directions.shape[1])
    for _ in range(CLUSTERING_STEPS):
        sums = axes.copy()
        np.add.at(sums, _nearest_axes(directions, axes), directions)
        axes = _normalize(sums)
    return axes


def _assign_queries_to_cones(
    queries: pa.RecordBatch, cones: ConeIndex, probes: int | None, n_probed: int
) -> pa.RecordBatch:
    """Replicate each query for every cone it must probe, skipping its first ``n_probed`` cones.

    Cones are ranked using ``first_floor``, so their order stays stable as the threshold rises.
    """
    vectors = to_matrix(queries["features"])
    axis_cosine = _normalize(vectors) @ cones.axis.T
    max_cosine = np.cos((_angle(axis_cosine) - cones.half_angle).clip(min=0))
    norm_bound = np.where(max_cosine > 0, cones.longest, cones.shortest)
    upper_bound = (
        np.linalg.norm(vectors, axis=1, keepdims=True) * norm_bound * max_cosine
    )
    is_candidate = upper_bound > queries["floor"].to_numpy()[:, None]
    if probes is not None:
        was_candidate = upper_bound > queries["first_floor"].to_numpy()[:, None]
        priority = np.where(was_candidate, axis_cosine * cones.longest, -np.inf)

        def is_in_top_n(n: int) -> np.ndarray:
            n = min(n, len(cones.number))
            return priority >= np.partition(priority, -n, axis=1)[:, [-n]]

        is_candidate &= is_in_top_n(probes)
        if n_probed:
            is_candidate &= ~is_in_top_n(n_probed)
    rows, columns = np.nonzero(is_candidate)
    return queries.take(rows).append_column(
        "cone", pa.array(cones.number[columns], pa.int32())
    )


def _best_matches(queries: pa.Table, targets: pa.Table) -> pa.Table:
    """Return the top ``wanted`` targets that score above each query's ``floor``."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(targets):
        queries, targets = queries.sort_by("wanted"), targets.sort_by("target_id")
        query_ids, wanted, floor = (
            queries[name].to_numpy() for name in ("query_id", "wanted", "floor")
        )
        target_ids = targets["target_id"].to_numpy()
        query_vectors = to_matrix(queries["features"])
        target_vectors = to_matrix(targets["features"])
        chunk_size = max(1, SCORES_PER_CHUNK // len(targets))
        for start in range(0, len(queries), chunk_size):
            chunk = slice(start, start + chunk_size)
            scores = query_vectors[chunk] @ target_vectors.T
            rows, columns = _best_per_row(scores, wanted[chunk], floor[chunk])
            results.append(
                (query_ids[chunk][rows], target_ids[columns], scores[rows, columns])
            )
    columns = [np.concatenate(parts) for parts in zip(*results)]
    return pa.table(columns, names=["query_id", "target_id", "score"])


def _best_per_row(
    scores: np.ndarray, wanted: np.ndarray, floor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``wanted`` scores above its ``floor``.

    Ties are broken by the lowest column index.
    """
    candidate_rows = np.flatnonzero(scores.max(axis=1) > floor)
    scores = scores[candidate_rows]
    wanted = wanted[candidate_rows]
    floor = floor[candidate_rows]
    max_k = min(wanted.max(initial=1), scores.shape[1])
    cutoff = np.maximum(
        np.partition(scores, -max_k, axis=1)[:, -max_k], np.nextafter(floor, np.inf)
    )
    rows, columns = np.nonzero(scores >= cutoff[:, None])
    columns = columns[np.lexsort((-scores[rows, columns], rows))]
    is_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < wanted[rows]
    return candidate_rows[rows[is_top_k]], columns[is_top_k]


def _nearest_axes(directions: np.ndarray, axes: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        directions, math.ceil(len(directions) * len(axes) / SCORES_PER_CHUNK)
    )
    return np.concatenate([(chunk @ axes.T).argmax(axis=1) for chunk in chunks])


def _normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1.0)


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(cosine.clip(-1.0, 1.0))


register_module_by_value(__name__)
