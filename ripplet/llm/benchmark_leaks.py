"""Benchmark decontamination with an FM-index over each shard of the training texts.

The benchmark's phrases (every run of ``window`` words of an item; a shorter item is one phrase)
are searched in an index of the texts, a few megabytes at a time: backward search narrows each
phrase to a range of suffixes by wavelet-tree ranks, sampled suffix positions locate the
occurrences, and overlapping occurrences merge into removal spans.

Words that no item uses can't lie in an occurrence, so they only separate runs of other words in
the index. Words are runs of ASCII letters and digits and of non-ASCII characters; A-Z is
lower-cased.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplet.llm.batches import ranges, run_starts, sums_by_run, text_slices
from ripplet.session import run_folder, ship_package

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_SAMPLE = 8  # every how many words of a run a suffix position is kept


def words(text: bytes | None) -> list[bytes]:
    return text.translate(_FOLD).split() if text else []


class Phrases:
    """The distinct phrases of some benchmark items, as numbers of their words (from 1)."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        texts: dict[tuple[bytes, ...], list[str]] = {}
        for name, text in items:
            texts.setdefault(tuple(words(text)), []).append(name)
        texts.pop((), None)
        self.names = [sorted({n for n in names if n is not None}) for names in texts.values()]
        self.number = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}), 1)}
        found: dict[tuple[int, ...], list[int]] = {}
        for item, text in enumerate(texts):
            numbers = [self.number[w] for w in text]
            for start in range(max(1, len(numbers) - window + 1)):
                found.setdefault(tuple(numbers[start:start + window]), []).append(item)
        self.length = np.fromiter(map(len, found), np.int64, len(found))
        self.flat = np.fromiter((n for phrase in found for n in phrase), np.int64, int(self.length.sum()))
        self.start = run_starts(self.length)
        self.items = [sorted(set(items)) for items in found.values()]


class WaveletRanks:
    """How often a symbol occurs before a position, in one step for each bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(symbols) - before[-1]))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        first, last = np.zeros_like(position), position
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            first = np.where(one, zeros + ones[first], first - ones[first])
            last = np.where(one, zeros + ones[last], last - ones[last])
        return last - first


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order. Every 0 counts as a symbol of its own, the earlier the smaller."""
    gaps = symbols == 0
    rank = np.where(gaps, np.cumsum(gaps) - 1, symbols + gaps.sum())
    reach, n = 1, len(symbols)
    while True:  # order by twice as many symbols each time
        key = rank * (n + symbols.max(initial=0) + 2)
        key[:n - reach] += rank[reach:] + 1
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if n == 0 or new[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = new
        reach *= 2


class ShardIndex:
    """FM-index of word numbers in which 0 separates runs; the last number must be 0."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        size = int(symbols.max(initial=0)) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=size))])
        self.ranks = WaveletRanks(self.last, max(1, size.bit_length()))
        run_start = np.concatenate([[True], symbols[:-1] == 0])
        self.kept = run_start[order] | (order % _SAMPLE == 0)  # a walk never leaves its run
        self.position = order[self.kept]
        self.slot = np.cumsum(self.kept) - 1

    def search(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every phrase: phrase numbers and positions."""
        alive = np.arange(len(phrases.length))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(self.last))
        found, done = [], 0
        while len(alive):
            symbol = phrases.flat[phrases.start[alive] + phrases.length[alive] - 1 - done]
            known = symbol < len(self.first) - 1
            alive, low, high, symbol = alive[known], low[known], high[known], symbol[known]
            low = self.first[symbol] + self.ranks.rank(symbol, low)
            high = self.first[symbol] + self.ranks.rank(symbol, high)
            done += 1
            over = phrases.length[alive] == done
            found.append((alive[over], low[over], high[over]))
            go = ~over & (low < high)
            alive, low, high = alive[go], low[go], high[go]
        phrase, low, high = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, int)] * 3
        return np.repeat(phrase, high - low), self.locate(ranges(low, high - low))

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by walking left to the nearest kept one."""
        out, at, steps = np.zeros(len(row), np.int64), np.arange(len(row)), 0
        while len(at):
            here = self.kept[row]
            out[at[here]] = self.position[self.slot[row[here]]] + steps
            at, row = at[~here], row[~here]
            symbol = self.last[row]
            row = self.first[symbol] + self.ranks.rank(symbol, row)
            steps += 1
        return out


def find_in_shard(texts: list[bytes | None], phrases: Phrases
                  ) -> tuple[np.ndarray, np.ndarray, list[set[int]]]:
    """For the texts of one shard: words in each, whether each word is hit (all texts end to end),
    and the items with a phrase in each text."""
    split = [words(t) for t in texts]
    count = np.fromiter(map(len, split), np.int64, len(split))
    # A 0 follows each text, so no run crosses from one into the next.
    numbers = np.fromiter((n for text in split for n in (*map(phrases.number.get, text, repeat(0)), 0)),
                          np.int64, int(count.sum()) + len(split))
    hit, items = np.zeros(len(numbers) + 1, np.int64), [set() for _ in texts]
    edge = np.flatnonzero(np.diff(np.concatenate([[0], numbers != 0, [0]]).astype(np.int8)))
    start, length = edge[::2], edge[1::2] - edge[::2]
    long = length >= phrases.length.min(initial=1 << 62)  # a shorter run can't hold a phrase
    if long.any():
        place = ranges(start[long], length[long] + 1)  # each run with the 0 behind it
        phrase, position = ShardIndex(numbers[place]).search(phrases)
        position = place[position]
        np.add.at(hit, position, 1)
        np.add.at(hit, position + phrases.length[phrase], -1)
        text = np.searchsorted(run_starts(count + 1), position, side="right") - 1
        for pair in np.unique(text * len(phrases.length) + phrase):
            items[pair // len(phrases.length)].update(phrases.items[pair % len(phrases.length)])
    covered = np.cumsum(hit[:-1]) > 0
    return count, np.delete(covered, np.cumsum(count + 1) - 1), items


def spans_of(hit: np.ndarray) -> list[int]:
    """Merged spans of hit words: start, end, start, end, ..."""
    return np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8))).tolist()


def cut_words(text: str, spans: list[int]) -> str:
    """``text`` without the words in ``spans`` and what stands between them."""
    raw = text.encode("utf-8")
    place = [m.span() for m in _WORD.finditer(raw)]
    out, at = [], 0
    for first, end in zip(spans[::2], spans[1::2]):
        out.append(raw[at:place[first][0]])
        at = place[end - 1][1]
    return b"".join([*out, raw[at:]]).decode("utf-8")


def _phrase_blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int,
                   block_bytes: int) -> Iterator[Phrases]:
    """The benchmark's phrases in blocks of about ``block_bytes`` of text."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             F.encode(text_col, "UTF-8").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        yield Phrases([(r["item"], bytes(r["text"] or b"")) for r in own.toLocalIterator()], window)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", window: int = 10, keep: dict[str, Column] | None = None,
               block_bytes: int = 2 << 20, blocks_a_pass: int = 8, cut: bool = False) -> DataFrame:
    """Every row's ``n_words``, ``spans`` (merged runs of hit words: start, end, start, end, ...) and
    ``items`` (benchmark items with a phrase in the text), beside the columns in ``keep``.

    Null and empty texts have no words. Items without an id are searched but not listed. A benchmark
    of any size passes in blocks, each over all texts. After ``blocks_a_pass`` of them the texts are written to the
    run's folder with what was found, so that no task and no plan holds more blocks than that.
    ``cut`` also returns the text without its hit words as ``_text``.
    """
    ship_package(docs.sparkSession)
    kept = {f"_keep_{i}": c for i, c in enumerate((keep or {}).values())}
    rows = docs.select(*[c.alias(n) for n, c in kept.items()], F.col(text_col).alias("_text"),
                       F.expr("cast(array() as array<int>) as spans"),
                       F.expr("cast(array() as array<string>) as items"))
    schema = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in rows.schema[:-3])
    names = list(kept)

    def search(phrases: Phrases, text_too: bool, cut_now: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, "_text"):
                texts = batch.column("_text").cast(pa.binary()).to_pylist()
                count, hit, found = find_in_shard(texts, phrases)
                spans, items = [], []
                for at, n, own, old, listed in zip(run_starts(count), count, found,
                                                  batch.column("spans").to_pylist(),
                                                  batch.column("items").to_pylist()):
                    here = hit[at:at + n]
                    for first, end in zip(old[::2], old[1::2]):
                        here[first:end] = True
                    spans.append(spans_of(here) if own or old else [])
                    items.append(sorted({*listed, *(x for i in own for x in phrases.names[i])}))
                text = batch.column("_text")
                if cut_now and any(spans):
                    text = pa.array([cut_words(t, s) if s else t for t, s in zip(text.to_pylist(), spans)],
                                    pa.string())
                yield pa.RecordBatch.from_pydict(
                    {n: batch.column(n) for n in names} | ({"_text": text} if text_too else {})
                    | {"n_words": count, "spans": pa.array(spans, pa.list_(pa.int32())),
                       "items": pa.array(items, pa.list_(pa.string()))})
        return run

    blocks = _phrase_blocks(benchmark, item_col, item_text_col, window, block_bytes)
    phrases, done, folder = next(blocks), 0, run_folder(docs.sparkSession, "benchmark_leaks")
    while phrases is not None:
        following = next(blocks, None)
        last = following is None
        text_too = cut or not last
        rows = rows.mapInArrow(search(phrases, text_too, cut and last), f"{schema}{'_text string, ' * text_too}"
                               "n_words long, spans array<int>, items array<string>")
        done += 1
        if not last and done % blocks_a_pass == 0:
            rows.write.parquet(f"{folder}/{done}")
            rows = docs.sparkSession.read.parquet(f"{folder}/{done}")
        phrases = following
    return rows.withColumnsRenamed(dict(zip(kept, keep or {})))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **how) -> DataFrame:
    """``docs`` with every benchmark phrase cut out of the text. Rows and other columns stay as they
    are."""
    ship_package(docs.sparkSession)
    found = find_leaks(docs, benchmark, text_col, keep={"_row": F.struct(*[
        F.col(f"`{c}`") for c in docs.columns if c != text_col])}, cut=True, **how)
    return found.select(*[F.col("_text").alias(c) if c == text_col else F.col(f"_row.`{c}`").alias(c)
                          for c in docs.columns])
