"""Near copies by an exact Jaccard join on word n-grams, with one-level PartEnum signatures.

Two texts are linked when the Jaccard similarity of their sets of word n-grams reaches a threshold.
Sets that similar are close in size and differ in few n-grams, at most ``k``. So in each band of
sizes the domain of n-grams is dealt into more than ``k`` parts; two linked sets agree on all of at
least one part, and the n-grams a set holds in a part are its signature there. Texts that share a
signature are candidates.

Candidates are compared exactly, but never pair by pair: texts with equal sets count once, chains of
candidates within a band form clusters, and each cluster is searched breadth-first, a set against all that are not
reached yet. Large clusters are cut into blocks, and every two blocks are searched together, so a
task's size is bounded and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplet.llm.batches import ranges, run_starts, sums_by_run, text_slices
from ripplet.llm.components import components
from ripplet.session import run_folder, ship_package

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BYTE = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
BLOCK_WORDS = 3_000_000
SEEN_SETS = 100_000  # hashes of sets that a task remembers at a time


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def word_ngrams(texts: list[bytes | None], size: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``size`` words, hashed and sorted. A shorter text is one run; a
    text without words has none. A-Z is lower-cased; words end at ASCII white space."""
    raw = np.frombuffer(b" ".join([b"", *(t or b"" for t in texts), b""]).translate(_LOWER), np.uint8)
    text_at = run_starts(np.array([len(t or b"") + 1 for t in texts])) + 1
    edge = np.flatnonzero(np.diff(_SPACE[raw]))
    start, length = edge[::2] + 1, edge[1::2] - edge[::2]
    place = np.arange(int(length.max(initial=0)), dtype=np.uint64)
    inside = ranges(start, length)
    word = mix(sums_by_run(_BYTE[raw[inside]] * mix(place + _FACTOR)[inside - np.repeat(start, length)],
                           length))
    cuts = np.append(np.searchsorted(start, text_at), len(start))
    runs = np.zeros(max(0, len(word) - size + 1), np.uint64)
    for offset in range(size):
        runs = runs * _FACTOR + word[offset:offset + len(runs)]
    runs, out = mix(runs), []
    for first, last in zip(cuts[:-1], cuts[1:]):
        if last - first >= size:
            out.append(np.unique(runs[first:last - size + 1]))
        else:
            short = np.uint64(last - first)
            for w in word[first:last]:
                short = mix(np.array([short]) * _FACTOR + w)[0]
            out.append(np.array([short] if last > first else [], np.uint64))
    return out


class SizeBands:
    """Overlapping bands of set sizes, so that two linked sets always share one.

    ``numerator / denominator`` is the least similarity of a link.
    """

    def __init__(self, numerator: int, denominator: int):
        self.numerator, self.denominator = numerator, denominator
        self.limits = [1]  # a set of one level links to none beyond the next level
        while self.limits[-1] < 1 << 40:
            self.limits.append((self.limits[-1] - 1) * denominator // numerator + 1
                               if self.limits[-1] > 1 else 2)
            self.limits[-1] = max(self.limits[-1], self.limits[-2] + 1)
        self.levels = np.array(self.limits)

    def of(self, size: int) -> list[tuple[int, int]]:
        """The bands of a set, each with the most elements in which two linked sets can differ."""
        level = int(np.searchsorted(self.levels, size, side="right")) - 1
        bands = [level // 2] + ([level // 2 - 1] if level % 2 == 0 and level else [])
        gap = self.denominator - self.numerator
        return [(b, 2 * (self.limits[2 * b + 3] - 1) * gap // (self.denominator + self.numerator))
                for b in bands]

    def signatures(self, elements: np.ndarray) -> list[np.ndarray]:
        """For each band, one number for each part of the domain, from what the set holds there.

        With ``spare`` parts beyond those needed, linked sets agree on more than ``spare`` parts. So
        each set can leave out the ``spare`` signatures with the fewest elements, which say least: at
        least one common signature stays, because equal parts rank equally in both sets.
        """
        found = []
        for band, differ in self.of(len(elements)):
            if not differ:  # only equal sets link, and those are found by their hash
                continue
            spare = differ * 3 // 10 + 1
            parts = differ + 1 + spare
            salt = mix(np.array([band + 1], np.uint64))[0]
            part = (mix(elements + salt) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            count = np.bincount(part, minlength=parts)
            held = sums_by_run(mix(elements[order] ^ salt), count)
            number = mix(held * _FACTOR + np.arange(parts, dtype=np.uint64) + salt)
            found.append(number[np.lexsort((number, -count))[:parts - spare]])
        return found


def linked_groups(sets: list[np.ndarray], numerator: int, denominator: int) -> np.ndarray:
    """For each set, the first set of its group; groups are joined by similarities of at least
    ``numerator / denominator``.

    Sets are held as differences from what most of them share. So comparing a set with all that are
    not reached yet touches only the differences.
    """
    size = np.fromiter(map(len, sets), np.int64, len(sets))
    n, owner = len(sets), np.repeat(np.arange(len(sets), dtype=np.int32), size)
    known = np.unique(np.concatenate(sets))
    element = np.concatenate([np.searchsorted(known, s).astype(np.int32) for s in sets])
    del known
    shared = np.flatnonzero(np.bincount(element) * 2 > n)
    column = np.full(element.max(initial=0) + 1, -1)
    column[shared] = np.arange(len(shared))
    has = np.zeros((n, len(shared)), bool)
    common = column[element] >= 0
    has[owner[common], column[element[common]]] = True
    lacks, which = np.nonzero(~has)
    owner = np.concatenate([owner[~common], lacks.astype(np.int32)])
    element = np.concatenate([element[~common], shared[which].astype(np.int32)])
    del has, common, lacks, which
    apart = np.bincount(owner, minlength=n)
    of_set, sets_with = element[np.argsort(owner, kind="stable")], owner[np.argsort(element, kind="stable")]
    set_at = run_starts(apart)
    holders = np.bincount(element, minlength=len(column))
    del owner, element
    element_at = run_starts(holders)
    group, rest = np.full(n, -1), np.arange(n)
    while len(rest):
        seed, rest = rest[0], rest[1:]
        group[seed], queue = seed, [seed]
        while queue and len(rest):
            one = queue.pop()
            own = of_set[set_at[one]:set_at[one] + apart[one]]
            if holders[own].sum() < apart[rest].sum():
                both = np.bincount(sets_with[ranges(element_at[own], holders[own])], minlength=n)[rest]
            else:
                marked = np.zeros(len(column), np.int32)
                marked[own] = 1
                both = sums_by_run(marked[of_set[ranges(set_at[rest], apart[rest])]], apart[rest])
            differ, total = apart[one] + apart[rest] - 2 * both, size[one] + size[rest]
            near = denominator * (total - differ) >= numerator * (total + differ)
            group[rest[near]] = seed
            queue.extend(rest[near].tolist())
            rest = rest[~near]
    return group


def near_copies(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", words: int = 5,
                numerator: int = 80, denominator: int = 100) -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row: the size of the text's set of n-grams, and
    the smallest key that links reach from it (its own, if none).

    Null texts and texts without words have empty sets and link with nothing. Rows without a key link
    their texts, but get and give no id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "near_copies")
    bands = SizeBands(numerator, denominator)
    rows = docs.select(F.col(key_col).alias("key"), F.encode(text_col, "UTF-8").alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets have equal signatures, so a task gives them about once
        for batch in text_slices(batches, "text"):
            sets = word_ngrams(batch.column("text").to_pylist(), words)
            hashes, signed = [set_hash(s) for s in sets], []
            for number, elements in zip(hashes, sets):
                signed.append([] if number in seen else bands.signatures(elements))
                if len(seen) >= SEEN_SETS:
                    seen.clear()
                seen.add(number)
            ends = np.cumsum([0, *map(len, signed)]).astype(np.int32)
            lists = [numbers for own in signed for numbers in own]
            inner = np.cumsum([0, *map(len, lists)]).astype(np.int32)
            numbers = pa.array(np.concatenate([np.zeros(0, np.uint64), *lists]).view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "n": np.array([len(s) for s in sets], np.int64),
                "node": np.array(hashes, np.int64),
                "signatures": pa.ListArray.from_arrays(ends, pa.ListArray.from_arrays(inner, numbers))})

    rows.mapInArrow(sign, f"key {key_type}, n long, node long, signatures array<array<long>>").write.parquet(
        f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    # Rows with equal sets are one node from here on, known by its smallest key.
    nodes = signed.where("n > 0").groupBy("node").agg(F.min("key").alias("first"))
    # A set stands once for each of its bands, so chains of candidates don't run across sizes.
    spots = signed.select("node", F.posexplode("signatures").alias("turn", "own")).withColumn(
        "spot", F.xxhash64("node", "turn"))
    # Dealt out once, for counting and for matching.
    shown = spots.select("spot", F.explode("own").alias("signature")).repartition("signature")
    repeated = shown.groupBy("signature").agg(F.min("spot").alias("b"), F.max("spot").alias("most")
                                              ).where("b < most").select("signature", "b")
    candidates = components(shown.join(repeated, "signature").select(F.col("spot").alias("a"), "b"),
                            f"{folder}/candidates")

    # Each cluster's texts, in as many blocks as its size asks for; every two blocks meet in a group.
    sizes = signed.where("n > 0").groupBy("node").agg(F.min("key").alias("first"), F.max("n").alias("n"))
    places = spots.select("node", "spot").distinct()
    member = candidates.select(F.col("node").alias("spot"), "root").join(places, "spot").join(sizes, "node")
    blocks = member.groupBy("root").agg((F.sum("n") / BLOCK_WORDS).cast("int").alias("extra"))
    member = member.join(blocks, "root").select(
        "root", "node", "first", F.expr("pmod(xxhash64(node), extra + 1)").alias("own"), "extra")
    texts = rows.join(member, rows.key == member["first"]).select(
        "root", "node", "text", "own", F.explode(F.expr(
            "if(extra = 0, array(0), filter(sequence(0, extra), x -> x <> own))")).alias("other"))
    texts = texts.select("root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         "node", "text")

    def link(group: pa.Table) -> pa.Table:
        node = group.column("node").to_numpy()
        sets = []
        for part in text_slices(iter(group.select(["text"]).combine_chunks().to_batches()), "text"):
            sets += word_ngrams(part.column("text").to_pylist(), words)
        same = [i for i, s in enumerate(sets) if set_hash(s) == node[i]]  # a repeated key's other texts go
        first = linked_groups([sets[i] for i in same], numerator, denominator)
        return pa.table({"a": node[same], "b": node[same][first]})

    links = texts.groupBy("root", "low", "high").applyInArrow(link, "a long, b long")
    roots = components(links, f"{folder}/links")
    smallest = roots.join(nodes, "node").groupBy("root").agg(F.min("first").alias("component_id"))
    found = nodes.join(roots, "node", "left").join(smallest, "root", "left").select(
        "node", F.coalesce("component_id", "first").alias("component_id"))
    return signed.join(found, (signed.node == found.node) & (signed.n > 0), "left").select(
        F.col("key").alias(key_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "key").alias("component_id"))


def set_hash(elements: np.ndarray) -> int:
    """A signed 64-bit hash of a set."""
    parts = np.array([elements.sum(dtype=np.uint64), np.bitwise_xor.reduce(elements, initial=np.uint64(0)),
                      len(elements)], np.uint64)
    return int(mix(parts * _FACTOR + mix(parts[::-1])).sum(dtype=np.uint64, keepdims=True).view(np.int64)[0])
