"""Connected components and nearest-seed distances over a table of edges.

The input graphs are mostly small clusters and long chains. Running one Spark job per hop would be
slow on the chains, so each task first solves a bounded subgraph in memory, and shuffles handle the
connections between subgraphs.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tillwatch.functions.sql import with_columns, alias_columns
from tillwatch.sources.scratch import prepare_for_skew_join, materialize

# How many edges a task may hold in memory at a time.
EDGES_PER_TASK = 1_000_000

_ENDPOINT_COLUMNS = ("node", "other")
# A label packs distance and seed rank into one integer that sorts by distance, then rank.
_HOP_INCREMENT = 1 << 32
_UNREACHED = 1 << 62


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` is undirected and has two columns, both strings or both integers. Each iteration links
    nodes to smaller ones within each task, prunes the leaves, and contracts the rest with the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The graph shrinks with each iteration, and the iteration count grows only
    logarithmically with chain length.
    """
    edges = materialize(edges.toDF("node", "root"))
    # Larger partitions contract more edges locally, leaving less for the next iteration.
    tasks = edges.count() // edges_per_task + 1
    rebalanced = edges.hint("rebalance", "root").coalesce(tasks)
    contracted = rebalanced.mapInArrow(
        lambda batches: _contract_edges(batches, edges_per_task), edges.schema
    )
    links = materialize(contracted.distinct().coalesce(tasks))
    unconverged = prepare_for_skew_join(_find_unconverged_nodes(links).coalesce(tasks))
    if unconverged.isEmpty():
        return links

    core_links = materialize(links.join(unconverged, "node", "left_semi"))
    core_roots = connected_components(
        _small_star(_large_star(core_links)), edges_per_task
    )
    leaves = links.join(unconverged, "node", "left_anti").join(
        core_roots.toDF("root", "top"), "root", "left"
    )
    return materialize(
        core_roots.union(leaves.selectExpr("node", "coalesce(top, root)"))
    )


def find_nearest_seeds(
    edges: DataFrame, seeds: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the nearest ``seed`` and its ``distance`` for each reachable node in ``edges``.

    Ties resolve to the smallest seed. Components of up to ``edges_per_task`` edges are searched in
    memory, many per task. Larger ones are partitioned into connected subgraphs within that limit.
    Tasks search their subgraphs to convergence and then exchange labels, so a path costs one
    iteration per subgraph boundary it crosses rather than one per hop.
    """
    edges = materialize(edges.toDF(*_ENDPOINT_COLUMNS))
    roots = connected_components(edges, edges_per_task)
    seed_labels = seeds.toDF("node").selectExpr("node", "0 AS distance", "node AS seed")
    labeled_edges = _with_labels(edges, seed_labels).join(roots, "node", "left")
    component_edges = materialize(
        with_columns(labeled_edges, piece="coalesce(root, node)")
    )

    seeded_components = prepare_for_skew_join(
        component_edges.groupBy("piece")
        .agg(
            *alias_columns(
                size="count(*)", seeds="count(node_seed) + count(other_seed)"
            )
        )
        .filter("seeds > 0")
    )
    total_edges, max_component_size = seeded_components.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(max(size), 0)"
    ).first()
    reachable_edges = component_edges.join(seeded_components, "piece")
    tasks = max(
        total_edges // edges_per_task,
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    small_component_labels = _search_pieces(
        reachable_edges.filter(f"size <= {edges_per_task}"), tasks
    ).drop("is_news")
    if max_component_size <= edges_per_task:
        return small_component_labels

    large_component_edges = materialize(
        reachable_edges.filter(f"size > {edges_per_task}").select(*_ENDPOINT_COLUMNS)
    )
    subgraphs = materialize(
        _partition_graph(large_component_edges, edges_per_task, edges_per_task)
    )
    labels = seed_labels
    while True:
        candidate_labels = materialize(
            _search_pieces(_with_labels(subgraphs, labels), tasks)
        )
        best_labels = candidate_labels.groupBy("node").agg(
            *alias_columns(best="min(struct(distance, seed))")
        )
        labels = materialize(best_labels.select("node", "best.*"))
        if candidate_labels.filter("is_news").isEmpty():
            return small_component_labels.unionByName(labels)


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return nodes that have multiple roots, or that have a root and are also a root themselves."""
    endpoints = links.selectExpr("stack(2, node, 1, root, 0) AS (node, has_root)")
    link_counts = endpoints.groupBy("node").agg(
        *alias_columns(links="count(*)", roots="sum(has_root)")
    )
    return link_counts.filter("roots > 0 AND links > 1").select("node")


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    min_neighbours = prepare_for_skew_join(
        links.groupBy(*alias_columns(root="node")).agg(
            *alias_columns(least="min(root)")
        )
    )
    return links.join(min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = prepare_for_skew_join(
        links.groupBy("node").agg(*alias_columns(least="min(root)"))
    )
    relink_exprs = ("IF(root = least, node, root) AS node", "least AS root")
    return links.join(min_neighbours, "node").selectExpr(*relink_exprs)


def _with_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in _ENDPOINT_COLUMNS:
        edges = edges.join(
            labels.toDF(endpoint, f"{endpoint}_distance", f"{endpoint}_seed"),
            endpoint,
            "left",
        )
    return edges


def _search_pieces(edges: DataFrame, tasks: int) -> DataFrame:
    edges_by_task = with_columns(edges, task=f"pmod(xxhash64(piece), {tasks})").groupBy(
        "task"
    )
    return edges_by_task.applyInArrow(
        _propagate_labels, "node string, distance int, seed string, is_news boolean"
    )


def _partition_graph(edges: DataFrame, limit: int, cut_spacing: int) -> DataFrame:
    """Assign each edge a ``piece``: a subgraph that stays connected once cut nodes are removed.

    A node is cut with a probability of roughly ``degree / cut_spacing``, so hubs are always cut and
    chain nodes only occasionally. Subgraphs with more than ``limit`` edges are partitioned
    recursively with a smaller spacing.
    """
    degrees = (
        edges.selectExpr("explode(array(node, other)) AS node").groupBy("node").count()
    )
    cut_nodes = prepare_for_skew_join(
        degrees.filter(
            f"pmod(xxhash64(node, {cut_spacing}), {cut_spacing}) < count - 1"
        )
    )
    for endpoint in _ENDPOINT_COLUMNS:
        edges = edges.join(
            cut_nodes.selectExpr(f"node AS {endpoint}", f"true AS {endpoint}_is_cut"),
            endpoint,
            "left",
        )
    edges = materialize(with_columns(edges, inner="IF(node_is_cut, other, node)"))
    uncut_edges = edges.filter("node_is_cut IS NULL AND other_is_cut IS NULL").select(
        *_ENDPOINT_COLUMNS
    )
    roots = connected_components(uncut_edges, limit).toDF("inner", "root")
    subgraph_id = "IF(node_is_cut AND other_is_cut, xxhash64(node, other), xxhash64(nvl(root, inner)))"
    subgraphs = materialize(
        edges.join(roots, "inner", "left").select(
            *_ENDPOINT_COLUMNS, *alias_columns(piece=subgraph_id)
        )
    )

    oversized = prepare_for_skew_join(
        subgraphs.groupBy("piece").count().filter(f"count > {limit}")
    )
    if cut_spacing == 1 or oversized.isEmpty():
        return subgraphs
    remaining_edges = subgraphs.join(oversized, "piece", "left_semi").select(
        *_ENDPOINT_COLUMNS
    )
    split_subgraphs = _partition_graph(remaining_edges, limit, max(cut_spacing // 4, 1))
    return subgraphs.join(oversized, "piece", "left_anti").unionByName(split_subgraphs)


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of about ``limit`` edges into star graphs with the same connectivity."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for offset in range(0, len(batch), limit):
            buffer.append(batch.slice(offset, limit))
            buffered_rows += len(buffer[-1])
            if buffered_rows >= limit:
                yield _to_star_edges(pa.Table.from_batches(buffer))
                buffer, buffered_rows = [], 0
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
    ).sort()
    endpoints = np.stack(
        [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
    )
    node_indices = np.arange(len(nodes))
    root = node_indices.copy()
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "root": nodes.take(root)}).filter(
        root != node_indices
    )


def _propagate_labels(edges: pa.Table) -> pa.Table:
    """Propagate the existing endpoint labels along the edges until convergence."""

    def concat_endpoints(suffix: str) -> pa.ChunkedArray:
        return pa.chunked_array(
            [
                chunk
                for endpoint in _ENDPOINT_COLUMNS
                for chunk in edges[endpoint + suffix].chunks
            ]
        )

    nodes = pc.unique(concat_endpoints(""))
    seeds = pc.unique(concat_endpoints("_seed")).drop_null().sort()
    sources = pc.index_in(concat_endpoints(""), nodes).to_numpy()
    endpoint_labels = pc.add(
        pc.multiply(concat_endpoints("_distance"), _HOP_INCREMENT),
        pc.index_in(concat_endpoints("_seed"), seeds),
    )
    initial_labels = np.empty(len(nodes), np.int64)
    initial_labels[sources] = endpoint_labels.fill_null(_UNREACHED).to_numpy()

    targets = np.roll(sources, len(edges))[np.argsort(sources, kind="stable")]
    degrees = np.bincount(sources)
    labels = initial_labels.copy()
    end_offsets = degrees.cumsum()
    frontier = np.flatnonzero(labels < _UNREACHED)
    while len(frontier):
        counts = degrees[frontier]
        edge_indices = np.repeat(
            end_offsets[frontier] - counts.cumsum(), counts
        ) + np.arange(counts.sum())
        candidate_labels = np.repeat(labels[frontier] + _HOP_INCREMENT, counts)
        improved = candidate_labels < labels[targets[edge_indices]]
        np.minimum.at(
            labels, targets[edge_indices[improved]], candidate_labels[improved]
        )
        frontier = np.unique(targets[edge_indices[improved]])

    reached = np.flatnonzero(labels < _UNREACHED)
    distances, seed_ranks = np.divmod(labels[reached], _HOP_INCREMENT)
    return pa.table(
        {
            "node": nodes.take(reached),
            "distance": distances.astype(np.int32),
            "seed": seeds.take(seed_ranks),
            "is_news": (labels < initial_labels)[reached],
        }
    )


# Pickle the helpers above by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
