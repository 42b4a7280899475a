"""Connected components, from an edge table or from candidate groups whose members must be compared to find the edges."""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil, inf
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from cashtide.llm.arrays import enumerate_ragged, sizes_to_offsets, runs
from cashtide.llm.tables import stored
from cashtide.llm.tasks import Columns, map_batches, map_groups
from cashtide.operators.skew import skew_aware_join

EDGES_PER_TASK = 500_000
_EDGE_SCHEMA = "key long, component long"
_SMALL_CELL_SIZE = 8


class Matcher(Protocol):
    """Compares payloads to decide whether two members match."""

    def pairs(
        self,
        payloads: pa.ChunkedArray,
        left_indices: np.ndarray,
        right_indices: np.ndarray,
    ) -> np.ndarray:
        """Return which pairs match in a batch of independent member pairs."""

    def within(
        self, payloads: pa.ChunkedArray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that tests one member of a large cell against candidates from the same cell."""


class ComponentResult(NamedTuple):
    """The ``components`` found so far and, in ``unsettled``, the ``key`` of each member of any unresolved group."""

    components: DataFrame
    unsettled: DataFrame | None = None


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root key to its component's root (smallest key), given edges from ``key`` to a smaller ``component``.

    Alternates task-local edge contraction with pointer jumping until every component is a star.
    Edges are partitioned by their larger endpoint, so the many edges to a large component's root do not skew one task.
    """
    edges = stored(edges)
    while True:
        partition_id = pmod(
            xxhash64("key"), lit(max(1, ceil(edges.count() / links_per_task)))
        )
        edges = stored(
            map_groups(
                edges.withColumn("part", partition_id),
                "part",
                _contract_edges,
                _EDGE_SCHEMA,
            )
        )
        endpoints = edges.selectExpr(
            "stack(2, key, 1, 0, component, 0, 1) AS (key, leaf, centre)"
        )
        if (
            not endpoints.groupBy("key")
            .agg((F.sum("leaf") + F.max("centre")).alias("roles"))
            .filter("roles > 1")
            .count()
        ):
            return edges
        edges = stored(skip_ahead(edges))


def skip_ahead(edges: DataFrame) -> DataFrame:
    """Apply one round of pointer jumping: redirect each edge to the smallest key its target points to, if any."""
    parents = edges.groupBy("key").agg(F.min("component")).toDF("component", "onward")
    return skew_aware_join(edges, parents, ["component"]).select(
        "key", coalesce("onward", "component").alias("component")
    )


def connect_groups(
    members: DataFrame, matcher: Matcher, max_outlier_tiles: float = inf
) -> ComponentResult:
    """Compute the :func:`connected_components` of all matching pairs within groups, without materializing the pairs.

    ``members`` is a materialized table of ``group``, ``key``, binary ``payload`` and ``weight`` (the fraction of a tile
    that the member occupies). A task holds at most two tiles and skips pairs that it has already connected.

    A multi-tile group is randomly partitioned twice, which connects a large cluster of similar members in linear time.
    The outliers, members still outside the group's heaviest component, are then compared with all other members.
    If they fill more than ``max_outlier_tiles``, the group is instead left unresolved for the caller to split.
    """
    large_groups = stored(
        members.groupBy("group")
        .agg(F.ceil(F.sum("weight")).alias("tiles"))
        .filter("tiles > 1")
    )
    cell_ids = [
        xxhash64("group", lit(seed), _tile_id(col("tiles"), seed)) for seed in (1, 2)
    ]
    cell = explode(when(isnull("tiles"), array("group")).otherwise(array(*cell_ids)))
    tiled = members.join(large_groups, "group", "left").select(
        cell.alias("cell"), lit(0).alias("side"), "key", "payload"
    )
    components = connected_components(_links_in_cells(tiled, matcher))
    if large_groups.isEmpty():
        return ComponentResult(components)
    labelled = stored(
        with_components(members.join(large_groups, "group", "left_semi"), components)
    )
    unresolved = None
    oversized_groups = stored(
        _plan_group_tiles(labelled)
        .filter(col("stray_tiles") > max_outlier_tiles)
        .select("group")
    )
    if not oversized_groups.isEmpty():
        unresolved = (
            labelled.select("key", "group")
            .join(oversized_groups, "group", "left_semi")
            .select("key")
        )
        labelled = labelled.join(oversized_groups, "group", "left_anti")
    edges = components.unionByName(_links_in_cells(stray_cells(labelled), matcher))
    return ComponentResult(connected_components(edges), unresolved)


def deduplicate_groups(members: DataFrame) -> DataFrame:
    """Drop singleton groups from a table of ``key`` and ``group``, and keep one group per distinct member set."""
    fingerprint = {
        "size": count("*"),
        "first": F.min("key"),
        "digest": bit_xor(xxhash64("key")),
    }
    groups = (
        members.groupBy("group")
        .agg(*(expr.alias(name) for name, expr in fingerprint.items()))
        .filter("size > 1")
    )
    unique_groups = (
        groups.groupBy(*fingerprint).agg(F.min("group").alias("group")).select("group")
    )
    return skew_aware_join(members, unique_groups, ["group"], "left_semi")


def components_to_groups(components: DataFrame) -> DataFrame:
    """Convert components to a table of ``key`` and ``group`` that includes each component's root."""
    return components.union(
        components.select("component", "component").distinct()
    ).toDF("key", "group")


def merge_overlapping_groups(members: DataFrame) -> DataFrame:
    """Merge all groups that share a member in a table of ``key`` and ``group``."""
    edges = skew_aware_join(
        members,
        members.groupBy("group").agg(F.min("key").alias("component")),
        ["group"],
        "inner",
    )
    return components_to_groups(
        connected_components(
            edges.filter("component < key").select("key", "component").distinct()
        )
    )


def filter_unresolved_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Filter a table of ``key`` and ``group`` to the groups that still span multiple components."""
    status = (
        with_components(members, components)
        .groupBy("group")
        .agg(F.expr("min(component) < max(component) AS open"))
    )
    return skew_aware_join(members, status.filter("open"), ["group"], "left_semi")


def with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each key's ``component``, defaulting to the key itself if it is not in ``components``."""
    return rows.join(components, "key", "left").withColumn(
        "component", coalesce("component", "key")
    )


def _tile_id(n_tiles: Column, seed: int) -> Column:
    return pmod(xxhash64("key", lit(seed)), n_tiles)


def _plan_group_tiles(members: DataFrame) -> DataFrame:
    """Return each group's heaviest component, ``main``, with tile counts for it and for the outliers."""
    weights = members.groupBy("group", "component").agg(
        F.sum(col("weight").cast("decimal(28, 12)")).alias("weight")
    )
    return weights.groupBy("group").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        F.ceil(F.max("weight")).cast("long").alias("main_tiles"),
        F.ceil(F.sum("weight") - F.max("weight")).cast("long").alias("stray_tiles"),
    )


def stray_cells(members: DataFrame) -> DataFrame:
    """Pair each outlier tile with itself and every other tile in its group. Members are keyed by their component."""
    outlier_tiles = col("stray_tiles")
    main_tiles = col("main_tiles")
    is_main = col("component") == col("main")
    own_tile = when(is_main, outlier_tiles + _tile_id(main_tiles, 0)).otherwise(
        _tile_id(outlier_tiles, 0)
    )
    other_tiles = sequence(
        lit(0), when(is_main, outlier_tiles).otherwise(outlier_tiles + main_tiles) - 1
    )
    planned = skew_aware_join(
        members,
        _plan_group_tiles(members).filter(outlier_tiles > 0),
        ["group"],
        "inner",
    )
    return planned.withColumns({"own": own_tile, "other": explode(other_tiles)}).select(
        xxhash64("group", least("own", "other"), greatest("own", "other")).alias(
            "cell"
        ),
        signum(col("own") - col("other")).cast("int").alias("side"),
        col("component").alias("key"),
        "payload",
    )


def _links_in_cells(cells: DataFrame, matcher: Matcher) -> DataFrame:
    """Find the edges in each cell by comparing all pairs on side 0, and side -1 against side 1."""
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell", "side")
    return map_batches(
        sorted_cells, partial(_match_within_cells, matcher=matcher), _EDGE_SCHEMA
    ).distinct()


def _match_within_cells(
    batches: Iterator[pa.RecordBatch], matcher: Matcher
) -> Iterator[Columns]:
    """Yield the edges in each cell. Most cells are small, so their pairs are batched into one matcher call."""
    for rows in _rebatch_by_cell(batches):
        keys, sides, sizes = (
            rows["key"].to_numpy(),
            rows["side"].to_numpy(),
            runs(rows["cell"].to_numpy())[1],
        )
        is_small = sizes <= _SMALL_CELL_SIZE
        cells, positions = enumerate_ragged(sizes[is_small])
        left, steps = enumerate_ragged(sizes[is_small][cells] - positions - 1)
        if len(left):
            members = np.flatnonzero(np.repeat(is_small, sizes))
            right = left + steps + 1
            is_match = matcher.pairs(rows["payload"].take(members), left, right)
            yield _orient_edges(
                keys[members[left[is_match]]], keys[members[right[is_match]]]
            )
        offsets = sizes_to_offsets(sizes)
        for cell in map(slice, offsets[:-1][~is_small], offsets[1:][~is_small]):
            n_left, n_self_join = (
                np.count_nonzero(sides[cell] == side) for side in (-1, 0)
            )
            labels = _label_cell(
                keys[cell].copy(),
                n_left,
                n_self_join,
                matcher.within(rows["payload"][cell]),
            )
            yield _orient_edges(keys[cell], labels)


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows so that no cell is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        last_cell_start = int(
            np.searchsorted(rows["cell"].to_numpy(), rows["cell"][-1].as_py())
        )
        yield rows[:last_cell_start]
        pending = rows[last_cell_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _orient_edges(left: np.ndarray, right: np.ndarray) -> Columns:
    return (
        np.maximum(left, right)[left != right],
        np.minimum(left, right)[left != right],
    )


def _label_cell(
    labels: np.ndarray, n_left: int, n_self_join: int, match_fn: Callable
) -> np.ndarray:
    """Label each member of a cell with the smallest key it is connected to."""
    for member in range(n_left or n_self_join - 1):
        start = n_left or member + 1
        candidates = start + np.flatnonzero(labels[start:] != labels[member])
        if len(candidates) and len(matches := candidates[match_fn(member, candidates)]):
            labels_to_merge = np.append(labels[matches], labels[member])
            labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                labels_to_merge.min()
            )
    return labels


def _contract_edges(edges: pa.Table) -> Iterator[Columns]:
    """Contract the edges of each component into a star rooted at its smallest key."""
    keys, endpoints = np.unique(
        [edges["key"].to_numpy(), edges["component"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(keys))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(keys))
    yield keys[is_leaf], keys[roots[is_leaf]]
