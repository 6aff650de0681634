"""Near copies among embeddings, found through spherical caps.

Filter directions are all sums of one codeword from each of three random
codebooks over a third of the (rotated) dimensions; several such codes are used.
A vector belongs to every direction that it exceeds a threshold on; those are
listed by extending partial sums only while the best of the remaining codewords
could still reach it. Close vectors exceed the same directions, so they meet
there and their cosine is checked in double precision. Each pair counts at the
first direction it shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stylestream.llm.components import connected_components
from stylestream.session import checkpoint_root

BOOKS = 3
#: One code lets MEET of the pairs at the threshold meet, all CODES together 99.98% of them, and more of closer pairs.
CODES, MEET = 24, 0.3
#: Vectors that meet in one task at most; larger groups are split in blocks, and blocks meet in pairs.
GROUP_VECTORS = 8192


@dataclass
class Code:
    """Directions as codebooks over rotated dimensions."""

    rotation: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def random(cls, pick: np.random.Generator, dimensions: int, words: int) -> Code:
        wide = max(dimensions, 4 * BOOKS)
        rotation = np.linalg.qr(pick.normal(size=(wide, wide)))[0][:dimensions]
        books = [pick.normal(size=(words, len(part))) for part in np.array_split(np.arange(wide), BOOKS)]
        return cls(rotation, [b / np.linalg.norm(b, axis=1, keepdims=True) for b in books])

    def scores(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Per codebook, each unit vector's product with each codeword."""
        parts = np.array_split(vectors @ self.rotation, BOOKS, axis=1)
        return [part @ book.T for part, book in zip(parts, self.books)]

    def decode(self, vectors: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """(vector, direction) for all directions on which a unit vector reaches the threshold."""
        scores = self.scores(vectors)
        rest = [*np.cumsum([s.max(1) for s in scores[:0:-1]], axis=0)[::-1], np.zeros(len(vectors))]
        of, direction, total = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
        for score, still in zip(scores, rest):
            reach = total[:, None] + score[of]
            at, word = np.nonzero(reach + still[of][:, None] >= threshold)
            of, direction, total = of[at], direction[at] * score.shape[1] + word, reach[at, word]
        return of, direction


@dataclass
class CapFilters:
    """Independent codes with one threshold; words: codewords in each codebook."""

    codes: list[Code]
    words: int
    threshold: float

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vector, direction) over all codes, by vector."""
        found = [code.decode(vectors, self.threshold) for code in self.codes]
        of = np.concatenate([x[0] for x in found])
        direction = np.concatenate([x[1] + k * self.words**BOOKS for k, x in enumerate(found)])
        order = np.lexsort((direction, of))
        return of[order], direction[order]


def pairs_at(cosine: float, dimensions: int, n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """n random pairs of unit vectors at exactly that cosine."""
    pick = np.random.default_rng(seed)
    x, y = pick.normal(size=(2, n, dimensions))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(1, keepdims=True) * x
    return x, cosine * x + np.sqrt(1 - cosine**2) * y / np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-12)


def fit_filters(n: int, dimensions: int, cosine: float, load: float = 200.0, trials: int = 400) -> CapFilters:
    """Filters for n vectors: as many codewords as keep unrelated vectors per direction below load.

    The threshold is measured on random pairs at the cosine itself, so what
    share of them meets doesn't depend on n.
    """
    x, y = pairs_at(cosine, dimensions, trials, 11)
    for words in (8, 16, 32, 64, 128):
        pick = np.random.default_rng(7)
        codes = [Code.random(pick, dimensions, words) for _ in range(CODES)]
        shared = []
        for k in range(trials):
            a, b = (codes[k % CODES].scores(v[k : k + 1]) for v in (x, y))
            shared.append(np.minimum(*(s[0][0][:, None, None] + s[1][0][:, None] + s[2][0] for s in (a, b))).max())
        filters = CapFilters(codes, words, float(np.quantile(shared, 1 - MEET)))
        if n * len(filters.decode(x)[0]) / trials / CODES / words**BOOKS <= load:
            break
    return filters


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _met(vectors: DataFrame, filters: CapFilters) -> DataFrame:
    """Each vector once per group of directions, which differ in the last codeword only; here: its directions in the group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), 512):
                batch = whole.slice(low, 512)
                of, direction = filters.decode(_matrix(batch["vector"]))
                offsets = pa.array(np.searchsorted(of, np.arange(len(batch) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, direction)], [*batch.schema.names, "directions"])

    kind = vectors.schema["vector"].dataType.simpleString()
    met = vectors.mapInArrow(run, f"id long, copies long, vector {kind}, directions array<long>")
    group = lambda d: F.floor(d / filters.words)
    met = met.withColumn("group", F.explode(F.array_distinct(F.transform("directions", group))))
    return met.withColumn("here", F.filter("directions", lambda d: group(d) == F.col("group"))).drop("directions")


def _near_pairs(vectors: np.ndarray, members: np.ndarray, cosine: float, side: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of members at the cosine or above, a tile of products at a time."""
    for a in range(0, len(members), side):
        for b in range(a, len(members), side):
            i, j = np.nonzero(vectors[members[a : a + side]] @ vectors[members[b : b + side]].T >= cosine)
            if a == b:
                i, j = i[i < j], j[i < j]
            if len(i):
                yield members[a + i], members[b + j]


def _met_before(filters: CapFilters, vectors: np.ndarray, i: np.ndarray, j: np.ndarray, here: int) -> np.ndarray:
    """Whether each pair also shares an earlier direction."""
    members, place = np.unique(np.concatenate([i, j]), return_inverse=True)
    of, direction = filters.decode(vectors[members])
    of, direction = of[direction < here], direction[direction < here]
    _, column, counts = np.unique(direction, return_inverse=True, return_counts=True)
    number = np.cumsum(counts > 1) - 1
    several = counts[column] > 1 if len(column) else np.zeros(0, bool)
    held = np.zeros((len(members), int((counts > 1).sum())), np.float32)
    held[of[several], number[column[several]]] = 1
    return (held @ held.T > 0)[place[: len(i)], place[len(i) :]]


def _compare(filters: CapFilters, cosine: float):
    """Compare the vectors of a group, direction by direction.

    Gives each vector the links counted here, and one of those it is connected
    with here, the same for all of them.
    """

    def run(key: tuple, table: pa.Table) -> pa.Table:
        _, low, high = (k.as_py() for k in key)
        ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
        vectors = _matrix(table["vector"])
        lists = table["here"].combine_chunks()
        direction, of = lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        found = [(np.zeros(0, np.int64),) * 2]
        for here in np.unique(direction):
            for i, j in _near_pairs(vectors, of[direction == here], cosine):
                own = (np.minimum(block[i], block[j]) == low) & (np.maximum(block[i], block[j]) == high)
                new = own & ~_met_before(filters, vectors, i, j, here)
                i, j = i[new], j[new]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                found.append((i, j))
        a, b = map(np.concatenate, zip(*found))
        while (root[a] != root[b]).any():
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, a, least)
            np.minimum.at(root, b, least)
        linked = links > 0
        return pa.table({"id": ids[linked], "links": links[linked], "root": ids[root[linked]]})

    return run


def similar_vectors(table: DataFrame, vector: str = "embedding", key: str = "vec_id", cosine: float = 0.95) -> DataFrame:
    """(key, n_links, component_id, kept) for every row.

    n_links: other vectors at the cosine or above; component_id: the smallest key
    that links reach, the row's own included; kept: whether that is the row's own.
    Vectors that are null, empty, zero or hold a null, infinite or NaN component
    link with nothing, nor do vectors of different lengths. Equal vectors are
    compared as one and count as many. A row without key can't be named by others,
    so it links with nothing either and is kept.
    """
    checkpoint_root(table.sparkSession)
    rows = table.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    can_link = F.coalesce(F.col("key").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    usable = rows.where(can_link)
    apart = usable.groupBy("vector").agg(F.min("key").alias("id"), F.count("*").alias("copies")).checkpoint()
    counted = []
    for r in apart.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy("length").collect():
        filters = fit_filters(r.n, r.length, cosine)
        met = _met(apart.where(F.size("vector") == r.length).select("id", "copies", "vector"), filters)
        blocks = met.groupBy("group").agg(F.ceil(F.count("*") / GROUP_VECTORS).cast("int").alias("blocks"))
        met = met.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        dealt = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
        counted.append(dealt.groupBy("group", "low", "high").applyInArrow(_compare(filters, cosine), "id long, links long, root long"))
    if not counted:
        return rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"), F.lit(True).alias("kept"))
    links = counted[0]
    for more in counted[1:]:
        links = links.unionByName(more)
    links = links.checkpoint()
    components = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    known = apart.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(components, "id", "left")
    known = known.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    found = usable.join(known, "vector").drop("vector").unionByName(
        rows.where(~can_link).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    )
    return found.select(F.col("key").alias(key), "n_links", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))
