"""Join documents whose sets of word n-grams are nearly equal, exactly and without comparing all pairs.

Candidates: the n-grams are dealt into one part more than two joined sets can
differ by, so at least one part is equal in both; documents that share a part
meet. Groups of them then become a prefix tree: each set is ordered by how
common its n-grams are in the group, so near copies share long paths. Walking
the tree with one set counts each shared path once and leaves a subtree as soon
as the n-grams that remain on either side can't reach the threshold. Members
that are already linked through others are not compared again.

Documents that only have a common passage in common share parts too, and chain
ever larger groups as the input grows. So before any text is sent, sketches of a
few bits an n-gram part the sets that surely differ too much; and before the
tree, a group falls apart into sets that share any of their rarest n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stylestream.llm.components import connected_components
from stylestream.llm.words import Words, hashed_words, mix, ngrams, pieces
from stylestream.session import checkpoint_root

#: Words of a candidate group's block; a group of several is compared two blocks at a time, which takes about 50 bytes a word.
GROUP_WORDS = 2_000_000
#: Bytes of a candidate group's block when sketches are compared, two blocks at a time.
GROUP_SKETCHES = 2_000_000
#: Documents with candidates that are sent to all executors to pick out their texts, at most; about 50 bytes each.
SENT_MEMBERS = 1_000_000


def shingle_sets(column: pa.Array, n: int = 3) -> Words:
    """Each text's distinct runs of n words as sorted hashes; with fewer words all of them are one run."""
    words = hashed_words(column)
    runs = ngrams(words, n)
    counts = np.diff(words.first)
    text = np.repeat(np.arange(len(column)), np.diff(runs.first))
    short = np.flatnonzero((counts > 0) & (counts < n))
    whole = np.array([mix(np.array([_ordered(words.hashes[words.first[i] : words.first[i + 1]])]))[0] for i in short], np.uint64)
    text, runs = np.concatenate([text, short]), np.concatenate([runs.hashes, whole])
    order = np.lexsort((runs, text))
    text, runs = text[order], runs[order]
    new = np.append(True, (np.diff(text) > 0) | (runs[1:] != runs[:-1]))[: len(text)]
    return Words(runs[new], np.searchsorted(text[new], np.arange(len(column) + 1)))


def _ordered(hashes: np.ndarray) -> np.uint64:
    """One hash for a sequence, depending on its order and length."""
    return np.bitwise_xor.reduce(mix(hashes * np.uint64(2) + np.arange(1, len(hashes) + 1, dtype=np.uint64))) ^ np.uint64(len(hashes))


def _sums(values: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Sums of 64-bit values by place, modulo 2 ** 64."""
    low, high = (np.bincount(at, x.astype(np.float64), n).astype(np.uint64) for x in (values & np.uint64(0xFFFFFFFF), values >> np.uint64(32)))
    return low + (high << np.uint64(32))


class Parts:
    """Keys that two sets share if percent * (size of the union) <= 100 * (size of the intersection).

    Sizes fall into levels. Within a level all sets have as many parts as two of
    them can have differences, and one more; a set that can also join one of the
    level below takes part there too. Where a part is empty in both sets, it says
    nothing; such sets are dealt out again within those that lack the same part.
    With many parts that is done once or not at all: differences fall on the same
    parts so often that about a third of the parts stay equal, and few are empty.
    """

    #: Sets with fewer parts are dealt out again: the first time, and after that.
    AGAIN = (24, 12)

    def __init__(self, percent: int):
        self.percent = percent
        widest = [-(-percent // (100 - percent))]  # below this size only equal sets join
        while widest[-1] < 1 << 40:
            widest.append(widest[-1] * 3 // 2 + 1)
        self.bounds = np.array(widest)
        largest = self.bounds[1:] - 1
        both = largest + largest * 100 // percent
        self.parts = both - 2 * -(-percent * both // (100 + percent)) + 1

    def levels(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(text, level) for the one or two levels in which each text takes part."""
        level = np.searchsorted(self.bounds, sizes, side="right") - 1
        text = np.flatnonzero(level >= 0)
        lower = text[(level[text] > 0) & (sizes[text] * self.percent <= (self.bounds[level[text]] - 1) * 100)]
        return np.concatenate([text, lower]), np.concatenate([level[text], level[lower] - 1])

    def sketches(self, sets: Words) -> pa.Array:
        """Per set one bit for each of many bins: whether an odd number of its n-grams falls there.

        Two sketches differ in no more bits than their sets differ in n-grams. A
        level has two to four bins for each n-gram of its smallest sets; sets
        that join only equal ones have no sketch.
        """
        sizes = np.diff(sets.first)
        level = np.searchsorted(self.bounds, sizes, side="right") - 1
        bins = np.where(level < 0, 0, 1 << np.ceil(np.log2(np.maximum(2 * self.bounds[level], 64))).astype(np.int64))
        ends = np.append(0, np.cumsum(bins))
        inside = np.repeat(level >= 0, sizes)
        at = np.repeat(ends[:-1], sizes)[inside] + (sets.hashes & (np.repeat(bins, sizes) - 1).astype(np.uint64))[inside].astype(np.int64)
        bits = np.packbits((np.bincount(at, minlength=ends[-1]) & 1).astype(bool), bitorder="little")
        return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((ends // 8).astype(np.int32)), pa.py_buffer(bits)])

    def keys(self, sets: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, level, key) of all parts of all texts."""
        sizes = np.diff(sets.first)
        text, level = self.levels(sizes)
        salt = mix(level.astype(np.uint64) + np.uint64(1))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        while len(text):
            parts = self.parts[level]
            base = np.cumsum(parts) - parts
            length = sizes[text]
            inside = sets.hashes[np.arange(length.sum()) + np.repeat(sets.first[text] - (np.cumsum(length) - length), length)]
            dealt = mix(inside ^ np.repeat(salt, length))
            at = np.repeat(base, length) + (dealt >> np.uint64(32)).astype(np.int64) % np.repeat(parts, length)
            total = int(parts.sum())
            of = np.repeat(np.arange(len(text)), parts)
            name = mix(np.repeat(salt, parts) + (np.arange(total) - base[of]).astype(np.uint64))
            full = np.bincount(at, minlength=total) > 0
            found.append((text[of[full]], level[of[full]], mix(_sums(dealt, at, total) ^ name)[full]))
            again = ~full & (parts[of] < self.AGAIN[len(found) > 2])
            text, level, salt = text[of[again]], level[of[again]], name[again]
        return tuple(map(np.concatenate, zip(*found)))


class Node:
    """A stretch of the path that all sets below it share; ends: sets that end here."""

    __slots__ = ("begin", "end", "of", "children", "ends", "shortest", "longest", "linked")


def _tree(sets: list[np.ndarray]) -> Node:
    """The prefix tree of sets in lexicographic order."""
    shared = [0]
    for a, b in zip(sets, sets[1:]):
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        shared.append(int(differ[0]) if len(differ) else n)
    shared = np.array(shared)
    top = Node()
    waiting, made = [(top, 0, len(sets), 0)], []
    while waiting:
        node, low, high, depth = waiting.pop()
        made.append(node)
        node.begin, node.of, node.linked = depth, low, low if high - low == 1 else None
        node.end = len(sets[low]) if high - low == 1 else int(min(shared[low + 1 : high].min(), len(sets[low])))
        node.ends = [low] if len(sets[low]) == node.end else []
        node.children = []
        low += len(node.ends)
        cuts = [low, *(np.flatnonzero(shared[low + 1 : high] == node.end) + low + 1), high] if low < high else []
        for a, b in zip(cuts, cuts[1:]):
            node.children.append(Node())
            waiting.append((node.children[-1], a, b, node.end))
    for node in reversed(made):
        lengths = [len(sets[i]) for i in node.ends]
        node.shortest = min([*lengths, *(x.shortest for x in node.children)])
        node.longest = max([*lengths, *(x.longest for x in node.children)])
    return top


def _sharing_rare(values: np.ndarray, sizes: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """A number for each set, equal for those that may be linked.

    values: numbers of all sets' n-grams in a row; counts: how many sets have
    each. Linked sets have so much in common that the rarest n-grams of both, one
    more than either may lack in the other, can't all differ.
    """
    most = sizes + (-percent * sizes) // 100 + 1
    of = np.repeat(np.arange(len(sizes)), np.minimum(most, sizes))
    rare = []
    for own, number in zip(np.split(values, np.cumsum(sizes)[:-1]), most):
        rare.append(own[np.lexsort((own, counts[own]))[:number]])
    values = np.concatenate(rare)
    number = np.arange(len(sizes))
    while True:
        least = np.full(len(counts), len(sizes))
        np.minimum.at(least, values, number[of])
        new = number.copy()
        np.minimum.at(new, of, least[values])
        new = new[new]
        if (new == number).all():
            return number
        number = new


def linked_sets(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each of the different sets, the first of those it is linked with, directly or through others."""
    _, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = _sharing_rare(which, np.array([len(x) for x in sets]), counts, percent)
    del which, counts
    order = np.argsort(number, kind="stable")
    first = list(range(len(sets)))
    for group in np.split(order, np.flatnonzero(np.diff(number[order])) + 1):
        if len(group) > 1:
            for i, j in zip(group, _walked([sets[i] for i in group], percent)):
                first[i] = int(group[j])
    return first


def _walked(sets: list[np.ndarray], percent: int) -> list[int]:
    """As linked_sets, by walking one tree of all sets with each."""
    values, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
    ends = np.cumsum([len(x) for x in sets])
    ordered = [np.sort(x) for x in np.split(rank[which], ends[:-1])]
    order = sorted(range(len(sets)), key=lambda i: ordered[i].astype(">u4").tobytes())
    ordered = [ordered[i] for i in order]
    top, root = _tree(ordered), list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    inside = np.zeros(len(values), bool)
    for i, own in enumerate(ordered):
        inside[own] = True
        waiting = [(top, 0)]
        while waiting:
            node, common = waiting.pop()
            if node.linked is None:
                below = [*node.ends, *(x.linked for x in node.children)]
                if None not in below and len({find(x) for x in below}) == 1:
                    node.linked = below[0]
            if node.linked is not None and find(node.linked) == find(i):
                continue
            path = ordered[node.of][node.begin : node.end]
            common += int(np.count_nonzero(inside[path]))
            left = len(own) - int(np.searchsorted(own, path[-1], side="right")) if len(path) else len(own)
            size = min(max(node.end + left, node.shortest), node.longest)
            if (100 + percent) * (common + min(size - node.end, left)) < percent * (len(own) + size):
                continue
            for other in node.ends:
                if (100 + percent) * common >= percent * (len(own) + node.end):
                    a, b = sorted((find(i), find(other)))
                    root[b] = a
            waiting += [(x, common) for x in node.children]
        inside[own] = False
    first = {}
    for place, i in sorted(enumerate(order), key=lambda x: x[1]):
        first.setdefault(find(place), i)
    back = {i: first[find(place)] for place, i in enumerate(order)}
    return [back[i] for i in range(len(sets))]


def _numbered(sets: Words) -> np.ndarray:
    """A number for each set, depending on all its n-grams."""
    sizes = np.diff(sets.first)
    of = np.repeat(np.arange(len(sizes)), sizes)
    return mix(_sums(mix(sets.hashes), of, len(sizes)) + sizes.astype(np.uint64)).view(np.int64)


def _at_level(numbers: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """A number for a set within a level: groups of candidates stay within one, or they would chain all sizes together.

    It has 48 bits, which take less space in a shuffle; two sets with the same number only become candidates.
    """
    return (mix(numbers.view(np.uint64) ^ mix(levels.astype(np.uint64) + np.uint64(1))) >> np.uint64(16)).view(np.int64)


def possibly_linked(sketches: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set of one level the place of another one, equal for all that may be linked, directly or through others."""
    shortest = min(map(len, sketches))
    rows = np.empty((len(sketches), shortest // 8), np.uint64)
    for i, sketch in enumerate(sketches):  # that of a set from the level above has more bins, which fold onto these
        rows[i] = np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, shortest // 8))
    order = np.argsort(sizes, kind="stable")
    rows, sizes = rows[order], sizes[order]
    ends = np.searchsorted(sizes * percent, sizes * 100, side="right")
    group = np.arange(len(rows))
    for i, end in enumerate(ends):
        differ = np.bitwise_count(rows[i + 1 : end] ^ rows[i]).sum(1, dtype=np.int64)
        near = group[i + 1 : end][(100 + percent) * differ <= (100 - percent) * (sizes[i + 1 : end] + sizes[i])]
        if (near != group[i]).any():
            joined = np.zeros(len(rows), bool)
            joined[near] = joined[group[i]] = True
            group[joined[group]] = np.flatnonzero(joined)[0]
    found = np.empty(len(rows), np.int64)
    found[order] = order[group]
    return found


def _sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document its number of n-grams, a number for its set, null if it is empty, and for the set at each of its levels, and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = Parts(percent)
        for batch in batches:
            for piece in pieces(batch, "text"):
                sets = shingle_sets(piece.column("text"), n)
                sizes, numbers = np.diff(sets.first), _numbered(sets)
                text, level = parts.levels(sizes)
                order = np.argsort(text, kind="stable")
                offsets = np.searchsorted(text[order], np.arange(len(piece) + 1)).astype(np.int32)
                entries = pa.ListArray.from_arrays(offsets, _at_level(numbers[text], level)[order])
                columns = [piece.column("key"), pa.array(sizes), pa.array(numbers, mask=sizes == 0), entries, parts.sketches(sets)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n_shingles", "set", "entries", "sketch"])

    return docs.mapInArrow(run, "key long, n_shingles long, set long, entries array<long>, sketch binary")


def _parts(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(part, entry): the parts of each document's set at each level.

    Read from the texts again rather than stored with the sets: they take as much space as the texts.
    The last 16 bits of a part are 0 and take no space in a shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = Parts(percent)
        for batch in batches:
            for piece in pieces(batch, "text"):
                sets = shingle_sets(piece.column("text"), n)
                text, level, keys = parts.keys(sets)
                yield pa.RecordBatch.from_arrays([pa.array((keys >> np.uint64(16) << np.uint64(16)).view(np.int64)), pa.array(_at_level(_numbered(sets)[text], level))], ["part", "entry"])

    return docs.select("text").mapInArrow(run, "part long, entry long")


def _in_pairs(members: DataFrame, size: str, most: int) -> DataFrame:
    """Add pair: each candidate group falls into blocks of about the given size, and a member goes to each pair with its block."""
    inside = Window.partitionBy("component").orderBy("set")
    members = members.withColumn("block", F.floor((F.sum(F.expr(size)).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - 1) / most).cast("int"))
    last = F.max("block").over(Window.partitionBy("component"))
    pairs = F.expr("if(last = 0, array(struct(0 as i, 0 as j)), transform(filter(sequence(0, last), x -> x != block), x -> struct(least(x, block) as i, greatest(x, block) as j)))")
    return members.withColumn("last", last).withColumn("pair", F.explode(pairs))


def _possible(members: DataFrame, percent: int) -> DataFrame:
    """(a, b): entries of the same candidate group that may be linked by their sketches, enough of them to connect all such."""

    def run(group: pa.Table) -> pa.Table:
        entry = group["entry"].to_numpy()
        return pa.table({"a": entry, "b": entry[possibly_linked(group["sketch"].to_pylist(), group["n_shingles"].to_numpy(), percent)]})

    dealt = _in_pairs(members, "length(sketch) + 64", GROUP_SKETCHES).select("entry", "n_shingles", "sketch", "component", "pair")
    return dealt.groupBy("component", "pair").applyInArrow(run, "a long, b long").where("a != b")


def _verified(docs: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """(a, b): links that hold, enough of them to connect what is linked within each candidate group."""
    dealt = _in_pairs(members, "n_shingles", GROUP_WORDS).select("key", "component", "pair")

    def run(group: pa.Table) -> pa.Table:
        number, sets = group["key"].to_numpy(), []
        for batch in group.select(["text"]).to_batches():
            for piece in pieces(batch, "text"):
                found = shingle_sets(piece.column("text"), n)
                sets += np.split(found.hashes, found.first[1:-1])
        return pa.table({"a": number, "b": number[linked_sets(sets, percent)]})

    if dealt.count() <= SENT_MEMBERS:  # else both sides are shuffled, with all texts
        dealt = F.broadcast(dealt)
    return docs.join(dealt, "key").groupBy("component", "pair").applyInArrow(run, "a long, b long").where("a != b")


def similar_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", n: int = 3, percent: int = 90) -> DataFrame:
    """(key, n_shingles, component_id): the documents that near copies connect, by the smallest key among them.

    Two documents are linked if their sets' intersection has at least percent of
    their union. Documents without words are linked with nothing. Keys are whole
    numbers; rows that repeat a key with the same text change nothing, and a row
    without key isn't sure to be linked: give it one, as drop_similar does.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    read = _sets(docs, n, percent).checkpoint()
    least = F.min("entry").over(Window.partitionBy("part"))
    met = _parts(docs, n, percent).select(F.col("entry").alias("a"), least.alias("b")).where("a != b")
    candidates = connected_components(met).withColumnRenamed("node", "entry")
    of_set = [F.first(c).alias(c) for c in ("n_shingles", "entries", "sketch")]
    one = read.where("set is not null").groupBy("set").agg(F.min("key").alias("key"), *of_set)
    members = one.select("key", "set", "n_shingles", "sketch", F.explode("entries").alias("entry")).join(candidates, "entry").checkpoint()
    possible = connected_components(_possible(members, percent)).withColumnRenamed("node", "entry")
    members = members.drop("sketch", "component").join(possible, "entry")
    links = _verified(docs, members.checkpoint(), n, percent)
    found = one.join(connected_components(links).withColumnRenamed("node", "key"), "key", "left")
    found = found.select("set", F.coalesce("component", "key").alias("component_id"))
    return read.drop("entries", "sketch").join(found, "set", "left").select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))


def _sent(rows: DataFrame) -> DataFrame:
    """Rows to join with all texts: sent to all executors, or if there are too many, both sides are shuffled."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= SENT_MEMBERS else rows


def drop_similar(docs: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest key, with all its columns.

    Keys may be null, which counts as largest, or repeat: rows are told apart by
    a hash of key and text, which is the same each time they are read. Of rows
    that have both in common any one stays. Rows without words all stay.
    """
    rows = docs.withColumn("__row", F.xxhash64(key, text))
    found = similar_documents(rows, text, "__row", **options).where("n_shingles > 0").select("__row", "component_id").distinct()
    keys = rows.groupBy("__row").agg(F.first(key).alias("__key"), F.count("*").alias("copies"))
    groups = found.join(keys, "__row").checkpoint()
    order = F.struct(F.col("__key").isNull().alias("none"), "__key", "__row", "copies")
    kept = groups.groupBy("component_id").agg(F.min(order).alias("first")).select("first.__row", "first.copies").checkpoint()
    repeated = kept.where("copies > 1").select("__row")
    others = groups.select("__row").join(kept, "__row", "left_anti").unionByName(repeated)
    once = rows.join(_sent(others), "__row", "left_anti").select(docs.columns)
    one_each = rows.join(_sent(repeated), "__row", "left_semi").groupBy("__row").agg(F.first(F.struct(*docs.columns)).alias("__first"))
    return once.unionByName(one_each.select("__first.*"))
