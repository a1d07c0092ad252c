"""Exact nearest vectors by inner product: cover trees of queries and data searched together."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketbook.llm.storage import column_type

#: Vectors of one data tree, and queries that meet it in one task.
TREE_VECTORS = 8_192
TREE_QUERIES = 4_096
LEAF = 128


@dataclass
class Node:
    """A centre, the distance to its farthest point, and either children or the points themselves."""

    center: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node]


def cover_tree(points: np.ndarray, rows: np.ndarray, center: int) -> Node:
    """Cover ``rows`` by balls of half the radius around points of their own, and so on down to leaves."""
    distances = np.linalg.norm(points[rows] - points[center], axis=1)
    node = Node(points[center], float(distances.max()), rows, [])
    if len(rows) <= LEAF or not node.radius:
        return node
    left, near = rows, distances
    while len(left):
        inside = near <= node.radius / 2
        if len(left) == len(rows) and inside.all():
            return node
        node.children.append((left[inside], center))
        left = left[~inside]
        if len(left):
            center = int(left[0])
            near = np.linalg.norm(points[left] - points[center], axis=1)
    small = [part for part, _ in node.children if len(part) <= LEAF // 4]
    node.children = [cover_tree(points, part, at) for part, at in node.children if len(part) > LEAF // 4]
    merged = np.concatenate(small) if small else np.zeros(0, int)
    for start in range(0, len(merged), LEAF):  # sparse regions: scattered points share leaves
        part = merged[start : start + LEAF]
        middle = points[part].mean(axis=0)
        node.children.append(Node(middle, float(np.linalg.norm(points[part] - middle, axis=1).max()), part, []))
    return node


class DualSearch:
    """The ``count`` best data rows of every query, over pairs of query and data nodes."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, count: int):
        self.queries, self.query_ids, self.data, self.data_ids, self.count = queries, query_ids, data, data_ids, count
        self.scores = np.full((len(queries), count), -np.inf)
        self.found = np.full((len(queries), count), np.iinfo(np.int64).max)

    def visit(self, query: Node, nodes: list[Node]) -> None:
        """Compare a query node with data nodes, best bound first.

        No inner product of two balls' points exceeds that of the centres plus the radii's
        share; a pair whose bound is below the worst kth score in the query node is left out.
        """
        centers, radii = np.stack([x.center for x in nodes]), np.array([x.radius for x in nodes])
        bounds = centers @ query.center + query.radius * np.linalg.norm(centers, axis=1) + radii * (np.linalg.norm(query.center) + query.radius)
        bounds += 1e-6 * (1 + np.abs(bounds))
        order = np.argsort(-bounds)
        if query.children:
            worst = self.scores[query.rows, -1].min()
            kept = [nodes[k] for k in order if bounds[k] >= worst]
            for child in query.children if kept else []:
                self.visit(child, kept)
            return
        for k in order:
            if bounds[k] < self.scores[query.rows, -1].min():
                break
            if nodes[k].children:
                self.visit(query, nodes[k].children)
            else:
                self.compare(query.rows, nodes[k].rows)

    def compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        scores = self.queries[queries] @ self.data[rows].T
        better = (scores >= self.scores[queries, -1:]).any(axis=1)
        queries, scores = queries[better], scores[better]
        ids = np.broadcast_to(self.data_ids[rows], scores.shape)
        scores = np.where(ids == self.query_ids[queries, None], -np.inf, scores)
        scores, ids = np.concatenate([self.scores[queries], scores], 1), np.concatenate([self.found[queries], ids], 1)
        best = np.lexsort((ids, -scores))[:, : self.count]
        self.scores[queries], self.found[queries] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def best_in_block(frame: pd.DataFrame, count: int) -> pd.DataFrame:
    """Each query's best rows of one data block."""
    asks = frame["is_query"].to_numpy()
    vectors, ids = np.stack(frame["vector"].to_numpy()).astype(float), frame["id"].to_numpy()
    columns = ["query_id", "vec_id", "score"]
    if asks.all() or not asks.any():
        return pd.DataFrame([], columns=columns)
    search = DualSearch(vectors[asks], ids[asks], vectors[~asks], ids[~asks], count)
    data = cover_tree(search.data, np.arange(len(search.data)), 0)
    search.visit(cover_tree(search.queries, np.arange(len(search.queries)), 0), [data])
    query, place = np.nonzero(np.isfinite(search.scores))
    return pd.DataFrame({"query_id": search.query_ids[query], "vec_id": search.found[query, place], "score": search.scores[query, place].astype(np.int64)}, columns=columns)


def nearest_vectors(vectors: DataFrame, is_query, count: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the rows of largest inner product with each query, itself excluded.

    Components x count as ``floor(scale * x)``.  Queries are the rows where the column expression
    ``is_query`` holds; all rows are candidates.  Ties go to the smaller id; fewer than ``count``
    candidates are all returned.  Null vectors, empty ones and those with null or non-finite
    components take no part; vectors of different lengths don't meet.

    Data and queries are dealt into blocks of bounded size; each pair of blocks is one search.
    """
    kind = column_type(vectors, id_column)
    whole = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(F.col(vector_column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vector_column).isNotNull() & (F.size(vector_column) > 0) & finite).select(
        F.col(id_column).alias("id"), whole.alias("vector"), F.size(vector_column).alias("length"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    rows, queries = usable.agg(F.count("*"), F.count_if("is_query")).first()
    data_blocks, query_blocks = rows // TREE_VECTORS + 1, queries // TREE_QUERIES + 1

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)).cast("array<bigint>")))

    columns = ["data_block", "query_block", "length", "id", "vector", "is_query"]
    data = dealt(usable.withColumn("is_query", F.lit(False)), "data_block", data_blocks, "query_block", query_blocks).select(columns)
    asked = dealt(usable.where("is_query"), "query_block", query_blocks, "data_block", data_blocks).select(columns)
    found = data.union(asked).groupBy("data_block", "query_block", "length").applyInPandas(lambda frame: best_in_block(frame, count), f"query_id {kind}, vec_id {kind}, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
