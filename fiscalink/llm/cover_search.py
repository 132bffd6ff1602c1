"""Exact search for the highest inner products with a pair of cover trees.

Rows and queries are dealt into blocks of bounded size. Each pair of blocks indexes both in
cover trees, and a pair of nodes is passed over when even their covering radii can't lift a
score above the worst one that every query of the group already has. The best of each block
are then ranked together. The work without pruning is that of all queries against all rows;
vectors spread evenly over many dimensions allow little of it."""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalink.llm.shared import stored

QUERY_BLOCK, ROW_BLOCK = 2048, 4096
SMALL = 16
AHEAD = 256  # points whose distances to the others are found together


@dataclass
class Node:
    """The points ``members``, all within ``radius`` of point ``centre``."""

    centre: int
    radius: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)

    @cached_property
    def parts(self) -> Parts:
        return Parts(self.children or [self])


class Parts:
    """A node's children, or itself if it has none, with their values as arrays."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.centres, self.radii = np.array([x.centre for x in nodes]), np.array([x.radius for x in nodes])
        self.leaf = np.array([not x.children for x in nodes])
        self.members = np.concatenate([x.members for x in nodes])
        sizes = np.array([len(x.members) for x in nodes])
        self.starts, self.owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(nodes)), sizes)


def cover_tree(points: np.ndarray) -> Node:
    """Each node's children cover its points with half its radius, and their centres lie
    farther apart than that."""
    norms = np.einsum("ij,ij->i", points, points)
    root = Node(0, float(np.sqrt(((points - points[0]) ** 2).sum(1).max())), np.arange(len(points)))
    work = [root]
    while work:
        node = work.pop()
        if len(node.members) <= SMALL or node.radius <= 0:
            continue
        rest, ahead = node.members, 1
        while len(rest):
            some = rest[:ahead]  # each becomes a centre unless one before it covers it
            d = np.sqrt(np.maximum(norms[some][:, None] + norms[rest] - 2 * (points[some] @ points[rest].T), 0))
            near = d <= node.radius / 2
            np.fill_diagonal(near, True)
            free = np.ones(len(rest), bool)
            for i in range(len(some)):
                if free[i]:
                    own = np.flatnonzero(near[i] & free)
                    free[own] = False
                    node.children.append(Node(int(some[i]), float(d[i, own].max()), rest[own]))
            rest, ahead = rest[free], min(2 * ahead, AHEAD)
        if len(node.children) == 1:  # rounding only: equal points
            node.children = []
        work += [x for x in node.children if len(x.members) > SMALL]
    return root


class Best:
    """Each query's k highest scores so far, ties to the smaller id. A place without a row is -1."""

    def __init__(self, query_ids: np.ndarray, row_ids: np.ndarray, k: int):
        self.query_ids, self.row_ids, self.k = query_ids, row_ids, k
        self.scores = np.full((len(query_ids), k), -np.inf)
        self.rows = np.full((len(query_ids), k), -1)

    def add(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        least = self.scores[queries, -1]
        if len(rows) > self.k + 1:  # one may be the query itself
            least = np.maximum(least, np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1])
        i, j = np.nonzero(scores >= least[:, None])
        other = self.row_ids[rows[j]] != self.query_ids[queries[i]]
        i, j = i[other], j[other]
        if not len(i):
            return
        held, at = np.nonzero(self.rows[queries] >= 0)
        whose = np.concatenate([held, i])
        s = np.concatenate([self.scores[queries[held], at], scores[i, j]])
        r = np.concatenate([self.rows[queries[held], at], rows[j]])
        order = np.lexsort((self.row_ids[r], -s, whose))
        whose = whose[order]
        place = np.arange(len(order)) - np.searchsorted(whose, whose)
        top = place < self.k
        to = queries[whose[top]], place[top]
        self.scores[to], self.rows[to] = s[order[top]], r[order[top]]


def search_block(queries: np.ndarray, rows: np.ndarray, best: Best) -> None:
    """Walk both trees together and put the highest inner products in ``best``."""
    size = np.sqrt(np.einsum("ij,ij->i", queries, queries)), np.sqrt(np.einsum("ij,ij->i", rows, rows))
    slack = 1e-9 * (1 + size[0].max() * size[1].max())  # for rounding
    work = [(cover_tree(queries), cover_tree(rows))]
    while work:
        q, r = work.pop()
        mine, theirs = q.parts, r.parts
        most = queries[mine.centres] @ rows[theirs.centres].T
        if theirs.radii.any():
            most += np.outer(size[0][mine.centres] + mine.radii, theirs.radii)
        if mine.radii.any():
            most += np.outer(mine.radii, size[1][theirs.centres])
        worst = np.minimum.reduceat(best.scores[mine.members, -1], mine.starts)
        open_ = most >= worst[:, None] - slack
        last = open_ & mine.leaf[:, None] & theirs.leaf
        if last.any():  # nodes without children are scored at once
            own = mine.members[last.any(1)[mine.owner]]
            other = theirs.members[last.any(0)[theirs.owner]]
            best.add(own, other, queries[own] @ rows[other].T)
        i, j = np.nonzero(open_ & ~last)
        for k in np.argsort(most[i, j], kind="stable"):  # the most promising pair comes off first
            work.append((mine.nodes[i[k]], theirs.nodes[j[k]]))


def top_inner_products(rows: DataFrame, queries: DataFrame, k: int = 20,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): each query's k rows of highest inner product, ties to the
    smaller id; rows with the query's own id don't count.

    Vectors that are null or empty or hold a null or a non-finite number take no part, nor do
    rows without an id; vectors of different lengths don't meet. Of rows that repeat an id
    and vector one counts. A query with fewer than k such rows gets them all. Vectors are
    read as doubles."""
    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        return (df.select(F.col(id_col).alias("id"), v.alias("v")).where("id is not null and size(v) > 0")
                .where(~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))).distinct())

    rows, queries = stored(usable(rows), "rows"), stored(usable(queries), "queries")
    n_rows, n_queries = (max(1, math.ceil(x.count() / size)) for x, size in ((rows, ROW_BLOCK), (queries, QUERY_BLOCK)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    pairs = (rows.withColumn("r", deal(n_rows)).withColumn("q", every(n_queries)).withColumn("asks", F.lit(False))
             .unionByName(queries.withColumn("q", deal(n_queries)).withColumn("r", every(n_rows)).withColumn("asks", F.lit(True))))
    id_type = rows.schema["id"].dataType
    schema = T.StructType([T.StructField("query_id", id_type), T.StructField("id", id_type), T.StructField("score", T.DoubleType())])

    def search(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy(bool)
        (a, x), (b, y) = ((part["id"].to_numpy(), np.stack(part["v"])) if len(part) else (None, None) for part in (block[asks], block[~asks]))
        if a is None or b is None:
            return pd.DataFrame({c: [] for c in schema.names})
        best = Best(a, b, k)
        search_block(x, y, best)
        i, place = np.nonzero(best.rows >= 0)
        return pd.DataFrame({"query_id": a[i], "id": b[best.rows[i, place]], "score": best.scores[i, place]})

    found = pairs.withColumn("size", F.size("v")).groupBy("size", "q", "r").applyInPandas(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
