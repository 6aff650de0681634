"""Find stretches of a text that repeat the same words over and over, and shorten them.

A run is a stretch of words with smallest period q, at least 4 * q and 6 words
long, that can't be extended. Periods from size to 2 * size - 1 are searched
together, for size = 1, 2, 4 and so on: the words are cut into blocks of that
size, and one convolution per block, exact in integers modulo a prime, gives the
sum of squared differences between the block and every place in the window that
follows. Where it is zero the block occurs again; that distance is a seed.

A run of such a period holds two neighbouring blocks at least that both occur
again at its distance. Two such blocks prove a repetition, so only real ones are
extended, and those that belong to a run with a smaller period are left out. The
work is about n * log(n) ** 2 for n words, whatever they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stylestream.llm.words import pieces

#: A run is so many periods and so many words long at least. The search relies on these values.
TIMES, LEAST = 4, 6
#: A prime with roots of unity for all transforms up to 2 ** 30, more than a text can need.
PRIME, GENERATOR = np.uint64(3 * 2**30 + 1), 5
#: Numbers that are transformed or compared at once.
SLICE = 1 << 18
RUN = "struct<start:bigint,length:bigint,period:bigint>"


class Runs(NamedTuple):
    """First word, number of words and period of each run, by start, then period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a (2 * half)-th root of unity."""
    prime = int(PRIME)
    root = pow(GENERATOR, (prime - 1) // (2 * half), prime)
    if inverse:
        root = pow(root, prime - 2, prime)
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), prime)) % PRIME])
    return powers


def _forward(x: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    rows, half = len(x), x.shape[1] // 2
    while half:
        x = x.reshape(rows, -1, 2, half)
        low, high = x[:, :, 0], x[:, :, 1]
        total, rest = low + high, low - high  # unsigned: what falls below zero is far above the prime
        x = np.stack([np.minimum(total, total - PRIME), np.minimum(rest, rest + PRIME) * _roots(half, False) % PRIME], 2)
        half //= 2
    return x.reshape(rows, -1)


def _backward(x: np.ndarray) -> np.ndarray:
    """The rows that _forward transformed, times their length."""
    rows, length = x.shape
    half = 1
    while half < length:
        x = x.reshape(rows, -1, 2, half)
        low, high = x[:, :, 0], x[:, :, 1] * _roots(half, True) % PRIME
        total, rest = low + high, low - high
        x = np.stack([np.minimum(total, total - PRIME), np.minimum(rest, rest + PRIME)], 2)
        half *= 2
    return x.reshape(rows, -1)


def _zero_distances(numbers: np.ndarray, squares: np.ndarray, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(block, distance) where a block occurs again, size to 2 * size - 1 words further on.

    numbers: the words, with 3 * size more behind the last; squares: running sums
    of their squares modulo the prime. The modulus can make a sum zero that isn't.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    unit = np.uint64(pow(2 * size, int(PRIME) - 2, int(PRIME)))
    inside, window = np.arange(size), np.arange(2 * size)
    for part in np.array_split(blocks, -(-len(blocks) * 2 * size // SLICE)) if len(blocks) else []:
        begin = part[:, None] * size
        block = np.zeros((len(part), 2 * size), np.uint64)
        block[:, -inside] = numbers[begin + inside]
        product = _forward(block) * _forward(numbers[begin + size + window]) % PRIME
        both = _backward(product)[:, :size] * unit % PRIME
        after = begin + size + inside
        sums = squares[begin + size] - squares[begin] + squares[after + size] - squares[after]
        row, distance = np.nonzero(sums % PRIME == both * np.uint64(2) % PRIME)
        found.append((part[row], distance + size))
    return tuple(map(np.concatenate, zip(*found)))


def _equal(words: np.ndarray, at: np.ndarray, distance: np.ndarray, size: int, step: int) -> np.ndarray:
    """How many of size words from each place on, going by step, equal the words at that distance behind them."""
    counts = np.empty(len(at), np.int64)
    rows = max(1, SLICE // size)
    for low in range(0, len(at), rows):
        place = at[low : low + rows, None] + step * np.arange(size)
        other = place + distance[low : low + rows, None]
        same = (place >= 0) & (other < len(words))
        same &= words.take(place, mode="clip") == words.take(other, mode="clip")
        counts[low : low + rows] = np.where(same.all(1), size, np.argmin(same, 1))
    return counts


def _stretches(block: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch of neighbouring blocks with one distance; both inputs are sorted so."""
    cut = np.flatnonzero((np.diff(block) != 1) | (np.diff(distance) != 0)) + 1
    return np.append(0, cut)[: len(block)], np.append(cut, len(block))[: len(cut) + (len(block) > 0)] - 1


def _in_pairs(block: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted by distance, then block; without those that have no neighbour at the same distance."""
    order = np.lexsort((block, distance))
    block, distance = block[order], distance[order]
    first, last = _stretches(block, distance)
    kept = np.repeat(last > first, last - first + 1)
    return block[kept], distance[kept]


def find_runs(words: np.ndarray) -> Runs:
    """All runs in a row of words, given as whole numbers that are equal for equal words."""
    words = np.unique(words, return_inverse=True)[1].astype(np.int64)
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.flatnonzero(np.diff(words[order]) == 0)
    gap = np.full(n, n)
    gap[order[again]] = order[again + 1] - order[again]
    runs = np.zeros((3, 0), np.int64)
    size = 1
    while TIMES * size <= n:
        count = n // size
        # A block can only occur again within the window if each of its words does.
        near = gap[: count * size].reshape(count, size).max(1) < 2 * size
        beside = np.concatenate([[False], near, [False]])
        blocks = np.flatnonzero(near & (beside[:-2] | beside[2:]))
        if len(blocks):
            numbers = np.concatenate([words + 1, np.zeros(3 * size, np.int64)]).astype(np.uint64)
            squares = np.append(np.uint64(0), np.cumsum(numbers * numbers % PRIME))
            block, distance = _in_pairs(*_zero_distances(numbers, squares, blocks, size))
            by_start = np.argsort(runs[0], kind="stable")
            reach = np.maximum.accumulate(np.append(0, (runs[0] + runs[1])[by_start]))
            new = reach[np.searchsorted(runs[0][by_start], block * size, side="right")] < block * size + distance + size
            block, distance = block[new], distance[new]
            same = _equal(words, block * size, distance, size, 1) == size
            block, distance = _in_pairs(block[same], distance[same])
            first, last = _stretches(block, distance)
            distance = distance[first]
            start = block[first] * size - _equal(words, block[first] * size - 1, distance, size, -1)
            end = (block[last] + 1) * size
            end = end + _equal(words, end, distance, size, 1) + distance
            long = end - start >= np.maximum(LEAST, TIMES * distance)
            runs = np.concatenate([runs, np.stack([start, end - start, distance])[:, long]], 1)
        size *= 2
    return Runs(*runs[:, np.lexsort((runs[2], runs[0]))])


def _shortened(words: list[bytes], start: np.ndarray, length: np.ndarray, period: np.ndarray) -> bytes:
    """The words with one space between them, without those in a run after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return b" ".join(word for word, inside in zip(words, np.cumsum(change)) if not inside)


def _column_runs(texts: list[list[bytes]]) -> tuple[Runs, np.ndarray]:
    """Runs of all texts, numbered within their text, and where those of each text begin.

    The texts are searched as one, with a different word between any two, which no repetition can hold.
    """
    first = np.append(0, np.cumsum([len(x) + 1 for x in texts]))
    known = pa.array([word for text in texts for word in text], pa.large_binary()).dictionary_encode()
    words = np.full(first[-1], -1)
    ends = first[1:] - 1
    words[ends] = len(known.dictionary) + np.arange(len(texts))
    words[words < 0] = known.indices.to_numpy()
    runs = find_runs(words)
    of = np.searchsorted(first, runs.start, side="right") - 1
    return Runs(runs.start - first[of], runs.length, runs.period), np.searchsorted(of, np.arange(len(texts) + 1))


def periodic_runs(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Per row: row (its carry columns, by default all), runs by start and period, and collapsed, the shortened text.

    Words are what white space (space, tab to carriage return) separates. A text
    without runs comes back with one space between its words; null and empty
    texts have no runs and an empty result.
    """
    rows = docs.select(F.struct(*(carry or ["*"])).alias("row"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL(f"runs array<{RUN}>, collapsed string")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                texts = [(x or "").encode().split() for x in piece.column("text").to_pylist()]
                runs, first = _column_runs(texts)
                offsets = pa.array(first.astype(np.int32))
                listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(list(map(pa.array, runs)), list(Runs._fields)))
                collapsed = [_shortened(x, *(c[a:b] for c in runs)) if a < b else b" ".join(x) for x, a, b in zip(texts, first, first[1:])]
                yield pa.RecordBatch.from_arrays([piece.column("row"), listed, pa.array(collapsed).cast(pa.string())], ["row", "runs", "collapsed"])

    return rows.mapInArrow(run, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the shortened text of every document."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    found = periodic_runs(docs, carry=["doc_id"]).withColumn("longest", longest)
    return found.select(
        "row.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
