"""Approximate nearest neighbours: a small-world graph per shard, results merged.

Vectors are dealt out to shards of bounded size and similar length (norm). A task builds the hierarchical
graph of its shard, as plain arrays of neighbour numbers, and sends the queries
through it as they arrive, many abreast. The best of all shards are the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard, on average. A task holds one shard and its graph, about 600 bytes a vector of length 64.
SHARD_ROWS = 16_384
#: Vectors of a shard differ in length by a factor of at most 2 to this power, so single precision tells them apart.
OCTAVES = 3
#: Neighbours of a node (twice as many on the ground layer), and how many nodes a search keeps in view.
NEIGHBOURS, VIEW_BUILDING, VIEW_SEARCHING = 16, 64, 192
ABREAST = 256


class SmallWorld:
    """Nodes are numbered from the top layer down, so each layer holds the first so many of them.

    ``vectors`` all have the same length (norm), which makes the largest
    inner product the nearest.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        levels = (-np.log(1 - rng.random(len(vectors))) / np.log(NEIGHBOURS)).astype(int)
        self.order = np.argsort(-levels, kind="stable")
        self.vectors = np.ascontiguousarray(vectors[self.order], np.float32)
        top = int(levels.max(initial=0))
        self.layers = [np.full((int((levels >= level).sum()), NEIGHBOURS * (2 if level == 0 else 1)), -1, np.int32)
                       for level in range(top + 1)]
        done = 0
        while done < len(vectors):
            batch = np.arange(done, min(len(vectors), done + max(1, min(done, ABREAST))))
            self._insert(batch)
            done = int(batch[-1]) + 1

    def _insert(self, batch: np.ndarray) -> None:
        first, near = int(batch[0]), np.zeros((len(batch), 1), np.int64)
        for layer in reversed(self.layers):
            if first:
                here = batch[:max(0, len(layer) - first)]
                near, _ = self._walk(layer, self.vectors[batch], near, VIEW_BUILDING if len(here) else 1)
            else:
                here = batch
            if len(here):
                mates = np.where(here[:, None] == here, -1, here)
                mates = mates if first else np.full_like(mates, -1)
                layer[here] = self._spread_out(here, np.hstack([near[:len(here)] if first else mates, mates]),
                                               layer.shape[1])
                self._link_back(layer, here)

    def _link_back(self, layer: np.ndarray, new: np.ndarray) -> None:
        """Give the neighbours of new nodes a link to them, and let each keep the best spread."""
        there, source = layer[new].ravel(), np.repeat(new, layer.shape[1])
        source, there = source[there >= 0], there[there >= 0]
        if not len(there):
            return
        likeness = np.einsum("ij,ij->i", self.vectors[source], self.vectors[there])
        order = np.lexsort((-likeness, there))
        source, there = source[order], there[order]
        nodes, begins, counts = np.unique(there, return_index=True, return_counts=True)
        place = np.arange(len(there)) - np.repeat(begins, counts)
        fits = place < layer.shape[1]
        offered = np.full((len(nodes), layer.shape[1]), -1, np.int64)
        offered[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = source[fits]
        for a in range(0, len(nodes), ABREAST):
            part = slice(a, a + ABREAST)
            layer[nodes[part]] = self._spread_out(nodes[part], np.hstack([layer[nodes[part]], offered[part]]),
                                                  layer.shape[1])

    def _spread_out(self, nodes: np.ndarray, candidates: np.ndarray, most: int) -> np.ndarray:
        """Neighbours in different directions: those nearer to the node than to a neighbour chosen before; then others."""
        likeness = np.einsum("nkd,nd->nk", self.vectors[candidates], self.vectors[nodes])
        likeness[candidates < 0] = -np.inf
        best = np.argsort(-likeness, axis=1, kind="stable")[:, :3 * most]
        candidates, likeness = np.take_along_axis(candidates, best, 1), np.take_along_axis(likeness, best, 1)
        repeated = np.zeros(candidates.shape, bool)
        ordered = np.argsort(candidates, axis=1, kind="stable")
        values = np.take_along_axis(candidates, ordered, 1)
        np.put_along_axis(repeated, ordered[:, 1:], values[:, 1:] == values[:, :-1], 1)
        valid = (candidates >= 0) & ~repeated & (candidates != nodes[:, None])
        between = self.vectors[candidates] @ self.vectors[candidates].transpose(0, 2, 1)
        chosen = np.zeros(candidates.shape, bool)
        for k in range(candidates.shape[1]):
            nearest = np.where(chosen, between[:, k], -np.inf).max(axis=1)
            chosen[:, k] = valid[:, k] & (likeness[:, k] > nearest)
        rank = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :most]
        kept = np.where(np.take_along_axis(valid, rank, 1), np.take_along_axis(candidates, rank, 1), -1)
        return np.pad(kept, ((0, 0), (0, most - kept.shape[1])), constant_values=-1)

    def _walk(self, layer: np.ndarray, queries: np.ndarray, start: np.ndarray, view: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``view`` nodes found for each query, best first; -1 where there are fewer."""
        everyone = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(layer) + 1), bool)
        seen[:, -1] = True  # where -1 points
        seen[everyone, start] = True
        nodes = start
        likeness = np.where(start >= 0, np.einsum("nkd,nd->nk", self.vectors[start], queries), -np.inf)
        fresh = start >= 0
        while fresh.any():
            # Follow the four best nodes that haven't been followed.
            pick = np.argsort(np.where(fresh, -likeness, np.inf), axis=1, kind="stable")[:, :4]
            from_nodes = np.where(np.take_along_axis(fresh, pick, 1), np.take_along_axis(nodes, pick, 1), -1)
            np.put_along_axis(fresh, pick, False, 1)
            reached = np.where(from_nodes[:, :, None] >= 0, layer[from_nodes], -1).reshape(len(queries), -1)
            ordered = np.sort(reached, axis=1)
            ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -1
            new = ~seen[everyone, ordered]
            seen[everyone, ordered] = True
            found = np.where(new, np.einsum("nkd,nd->nk", self.vectors[ordered], queries), -np.inf)
            likeness, nodes = np.hstack([likeness, found]), np.hstack([nodes, np.where(new, ordered, -1)])
            fresh = np.hstack([fresh, new])
            best = np.argsort(-likeness, axis=1, kind="stable")[:, :view]
            likeness, nodes, fresh = (np.take_along_axis(x, best, 1) for x in (likeness, nodes, fresh))
        return nodes, likeness

    def nearest(self, queries: np.ndarray) -> np.ndarray:
        """Numbers of the vectors found for each query, best first; -1 where there are fewer."""
        near = np.zeros((len(queries), 1), np.int64)
        for layer in reversed(self.layers):
            near, _ = self._walk(layer, queries, near, VIEW_SEARCHING if layer is self.layers[0] else 4)
        return np.where(near >= 0, self.order[near], -1)


class Shard:
    """Vectors by id; equal vectors are one node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        distinct, node = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, node))
        self.ids, self.distinct = ids[order], distinct
        self.begins = np.searchsorted(node.ravel()[order], np.arange(len(distinct) + 1))
        # One more coordinate makes all vectors equally long without changing products with queries.
        scaled = distinct / np.abs(distinct).max()
        squares = (scaled**2).sum(axis=1)
        missing = np.sqrt(squares.max() - squares)
        self.graph = SmallWorld(np.hstack([scaled, missing[:, None]]) / np.sqrt(squares.max()))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, count: int) -> list[tuple[int, int, float]]:
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        lengths = np.linalg.norm(scaled, axis=1, keepdims=True)
        found = self.graph.nearest(np.hstack([scaled / lengths, np.zeros_like(lengths)]).astype(np.float32))
        rows = []
        for query_id, query, nodes in zip(query_ids.tolist(), queries, found):
            nodes = nodes[nodes >= 0]
            scores = self.distinct[nodes] @ query
            best = [(-score, i) for node, score in zip(nodes.tolist(), scores.tolist())
                    for i in self.ids[self.begins[node]:self.begins[node + 1]][:count + 1].tolist() if i != query_id]
            rows += [(query_id, i, -score) for score, i in sorted(best)[:count]]
        return rows


def _search(count: int):
    def matrix(batch):
        return np.array(batch["vector"].to_pylist(), float)

    def search(batches):
        current, gathered, shard = None, [], None
        for whole in batches:
            for start in range(0, whole.num_rows, ABREAST):
                batch = whole.slice(start, ABREAST)
                for number in np.unique(batch["shard"].to_numpy()).tolist():
                    rows = batch.filter(pa.compute.equal(batch["shard"], number))
                    if number != current:
                        current, gathered, shard = number, [], None
                    asked = rows["asked"].to_numpy(zero_copy_only=False)
                    if not asked.all():
                        stored = rows.filter(pa.array(~asked))
                        gathered.append((stored["id"].to_numpy(), matrix(stored)))
                    if asked.any() and (gathered or shard):
                        if shard is None:
                            shard = Shard(*(np.concatenate(x) for x in zip(*gathered)))
                            gathered = []
                        asking = rows.filter(pa.array(asked))
                        found = shard.search(asking["id"].to_numpy(), matrix(asking), count)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 3,
                                                            (pa.int64(), pa.int64(), pa.float64()))],
                            ["query_id", "vec_id", "score"])
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each query the ``count`` vectors with the largest inner product: ``query_id, rank, vec_id, score``.

    Both tables have ``id_col`` (whole numbers, unique) and ``vector_col``. A
    row never finds the one with its own id. The search is approximate,
    scores are exact, and ties go to the smaller id. Vectors that are null,
    zero, of another length than most, or that hold nulls or non-finite
    numbers take no part.

    Every query visits every shard, as rows of a shuffle, so queries needn't
    fit anywhere. Larger shards cost memory and save visits.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
            "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) "
            "AND exists(vector, x -> x != 0)")

    rows = usable(vectors)
    usual = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "size").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # Logarithms, as the squares of large or small numbers may leave the range of doubles. Length 1 is amid its range.
    largest = F.array_max(F.transform("vector", F.abs))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + (x / largest) * (x / largest))
    length_range = F.floor((F.log2(largest) + F.log2(squares) / 2) / OCTAVES + 0.5).cast("int")
    stored = rows.where(F.size("vector") == usual.size).withColumn("range", length_range)
    shards, dealt = 0, []
    for part in stored.groupBy("range").agg(F.count(F.lit(1)).alias("rows")).collect():
        count_here = -(-part.rows // shard_rows)
        dealt += [F.lit(part.range), F.struct(F.lit(shards).alias("first"), F.lit(count_here).alias("count"))]
        shards += count_here
    place = F.create_map(*dealt)[F.col("range")]
    stored = stored.select((place["first"] + F.pmod(F.xxhash64("id"), place["count"])).cast("long").alias("shard"),
                           F.lit(False).alias("asked"), "id", "vector")
    asked = usable(queries).where(F.size("vector") == usual.size).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.lit(True).alias("asked"),
        "id", "vector")
    found = (stored.unionByName(asked).repartition("shard").sortWithinPartitions("shard", "asked")
             .mapInArrow(_search(count), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
