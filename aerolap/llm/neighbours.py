"""Approximate nearest neighbours by cosine, from one small-world graph per shard.

Each shard of the vectors gets a hierarchical navigable small-world graph, kept as
flat arrays.  A query walks every shard's graph from the sparse upper layers down
to the full one, and the shards' best candidates are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolap.session import ensure_checkpoint_dir


class SmallWorldGraph:
    """Graph over unit vectors: ``links[layer][i]`` holds the neighbours of i, filled up with -1."""

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray], entry: int):
        self.vectors, self.links, self.entry = vectors, links, entry

    @classmethod
    def build(cls, vectors: np.ndarray, width: int = 16, effort: int = 64, seed: int = 5, block: int = 512) -> SmallWorldGraph:
        """Links each vector, in turn, to near ones before it that lie in different directions.

        The ``effort`` nearest of those before it come from comparing blocks of vectors,
        which is exact and, for a shard's few thousand, cheaper than walking the graph.
        """
        n = len(vectors)
        heights = np.minimum((-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(width)).astype(int), 12)
        links = [np.full((n, 2 * width if layer == 0 else width), -1, np.int32) for layer in range(heights.max(initial=0) + 1)]
        graph = cls(vectors, links, int(heights.argmax()) if n else 0)
        for layer, rows in enumerate(links):
            members = np.flatnonzero(heights >= layer)
            pairs = []
            for start in range(0, len(members), block):
                own = members[start:start + block]
                near = vectors[own] @ vectors[members[:start + len(own)]].T
                near[np.arange(near.shape[1]) >= start + np.arange(len(own))[:, None]] = -np.inf
                most = min(effort, near.shape[1])
                found = np.argpartition(-near, most - 1, axis=1)[:, :most]
                for r, i in enumerate(own.tolist()):
                    earlier = members[found[r][found[r] < start + r]]
                    chosen = graph._spread(i, earlier, width)
                    pairs += [np.stack([np.full(len(chosen), i), chosen])]
            ends = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), int)
            ends = np.concatenate([ends, ends[::-1]], axis=1)  # every link leads both ways
            ends = ends[:, np.argsort(ends[0], kind="stable")]
            for i, around in zip(members.tolist(), np.split(ends[1], np.searchsorted(ends[0], members[1:]))):
                chosen = graph._spread(i, around, rows.shape[1])
                rows[i, :len(chosen)] = chosen
        return graph

    def search(self, query: np.ndarray, effort: int) -> np.ndarray:
        """Positions of the ``effort`` nearest vectors that the walk finds."""
        start = [self.entry]
        for layer in range(len(self.links) - 1, 0, -1):
            start = [j for _, j in self._walk(query, start, layer, 1)]
        return np.array([j for _, j in self._walk(query, start, 0, effort)])

    def _walk(self, query: np.ndarray, start: list[int], layer: int, effort: int) -> list[tuple[float, int]]:
        """Best-first search on one layer; nearest first."""
        links, vectors = self.links[layer], self.vectors
        seen = np.zeros(len(vectors), bool)
        seen[start] = True
        near = (vectors[start] @ query).tolist()
        front = [(-s, i) for s, i in zip(near, start)]
        heapq.heapify(front)
        best = list(zip(near, start))
        heapq.heapify(best)
        while len(best) > effort:
            heapq.heappop(best)
        while front:
            distance, at = heapq.heappop(front)
            if len(best) >= effort and -distance < best[0][0]:
                break
            around = links[at]
            around = around[around >= 0]
            around = around[~seen[around]]
            if not len(around):
                continue
            seen[around] = True
            for s, j in zip((vectors[around] @ query).tolist(), around.tolist()):
                if len(best) < effort:
                    heapq.heappush(best, (s, j))
                elif s > best[0][0]:
                    heapq.heapreplace(best, (s, j))
                else:
                    continue
                heapq.heappush(front, (-s, j))
        return sorted(best, reverse=True)

    def _spread(self, at: int, around: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of ``around``: those nearer to ``at`` than to each other first, then the nearest of the rest."""
        if len(around) <= most:
            return around
        near = self.vectors[around] @ self.vectors[at]
        order = np.argsort(-near, kind="stable")
        around, near = around[order], near[order]
        theirs, covered = self.vectors[around], np.full(len(around), -np.inf, np.float32)
        free, chosen = np.ones(len(around), bool), []
        while len(chosen) < most:
            apart = free & (covered < near)
            k = int(apart.argmax())
            if not apart[k]:
                break
            chosen.append(k)
            free[k] = False
            covered = np.maximum(covered, theirs @ theirs[k])
        return around[chosen + np.flatnonzero(free)[:most - len(chosen)].tolist()]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL, all components finite numbers, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(rows: np.ndarray) -> np.ndarray:
    """Unit vectors in double precision; scaling first keeps squares from vanishing or overflowing."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


INDEX = "shard int, size int, owners array<array<bigint>>, vectors binary, links array<binary>, entry int"


def build_index(vectors: DataFrame, copies: int = 6, shard_size: int = 16_384) -> DataFrame:
    """Small-world graphs over all rows of ``vectors`` (vec_id, embedding), one row per shard.

    Equal vectors are one node, which lists the ``copies`` smallest of their ids:
    no more can be among the ``copies - 1`` nearest of any vector.  The larger the
    shards, the smaller the part of all vectors that a search looks at.
    """
    owner = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = (vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", "embedding").distinct()
             .withColumn("rank", F.row_number().over(owner)).where(F.col("rank") <= copies)
             .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("owners")).checkpoint())
    shards = max(1, -(-nodes.count() // shard_size))

    def index(table: pa.Table) -> pa.Table:
        table = table.take(np.argsort(np.array([o[0] for o in table["owners"].to_pylist()])))
        # In random order: links to far groups come from the first vectors, which must not all be of one group.
        table = table.take(np.random.default_rng(table.num_rows).permutation(table.num_rows))
        unit = _unit(_matrix(table["embedding"]))
        graph = SmallWorldGraph.build(unit.astype(np.float32))
        return pa.table({
            "shard": pa.array([table["shard"][0].as_py()], pa.int32()), "size": pa.array([unit.shape[1]], pa.int32()),
            "owners": pa.array([table["owners"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
            "vectors": pa.array([unit.tobytes()], pa.binary()),
            "links": pa.array([[x.tobytes() for x in graph.links]], pa.list_(pa.binary())),
            "entry": pa.array([graph.entry], pa.int32())})

    dealt = nodes.select("embedding", "owners", F.size("embedding").alias("size"),
                         F.pmod(F.xxhash64(F.col("owners")[0]), F.lit(shards)).cast("int").alias("shard"))
    return dealt.groupBy("shard", "size").applyInArrow(index, INDEX)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, effort: int = 200, block: int = 4096) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries`` (both vec_id, embedding).

    Nearness is the cosine in double precision, ties go to the smaller vec_id, and
    a row is never its own neighbour.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``.  Vectors that are NULL, zero or not finite take no
    part, rows that repeat count once, and vectors are only compared with those
    of their own length.  Queries go to the shards in blocks, so neither an index
    nor all queries are ever in one place.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    index = build_index(vectors, k + 1).checkpoint()
    shards = index.select("shard").distinct()
    asked = (queries.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", "embedding").distinct())
    blocks = max(1, -(-asked.count() // block))
    sent = (asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.size("embedding").alias("size"))
            .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries")))
    places = shards.agg(F.array_sort(F.collect_list("shard")).alias("shards")).first()["shards"] or []
    sent = sent.withColumn("shard", F.explode(F.array(*[F.lit(s) for s in places]).cast("array<int>")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                unit = np.frombuffer(row["vectors"]).reshape(-1, row["size"])
                links = [np.frombuffer(x, np.int32).reshape(len(unit), -1) for x in row["links"]]
                graph = SmallWorldGraph(unit.astype(np.float32), links, row["entry"])
                wanted = _unit(np.array([q["embedding"] for q in row["queries"]], np.float64))
                out = []
                for query, vector in zip(row["queries"], wanted):
                    found = graph.search(vector.astype(np.float32), max(effort, 2 * k))
                    scores = np.clip((unit[found] * vector).sum(1), -1, 1)
                    mine = [(-s, v) for s, j in zip(scores.tolist(), found.tolist())
                            for v in row["owners"][j] if v != query["vec_id"]]
                    out += [(query["vec_id"], v, -s) for s, v in heapq.nsmallest(k, mine)]
                if out:
                    query_id, vec_id, score = zip(*out)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query_id, pa.int64()), pa.array(vec_id, pa.int64()), pa.array(score, pa.float64())],
                        ["query_id", "vec_id", "score"])

    found = sent.join(index, ["shard", "size"]).mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
