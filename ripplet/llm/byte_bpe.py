"""Byte-level BPE encoding and decoding with vectorized pre-tokenization.

The split rule (contractions, words, numbers, other marks, each with one leading space, and white
space) is a small automaton over classes of code points. Each character is a function from state
to state; composing functions is associative, so a blocked prefix scan finds every character's
state, and with it all token boundaries, without a regular expression. The slices between
boundaries are merged by rank, with a cache, since most slices recur.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplet.llm.batches import ranges, run_starts, text_slices
from ripplet.session import ship_package

# Symbols the automaton reads. BLANK_END: the last space of a run, which joins the next slice;
# SPACE_END: another last white-space character; SPACE: white space before white space or the end.
LETTER, NUMBER, OTHER, SPACE, SPACE_END, BLANK_END, SHORT, LONG, BREAK = range(9)
# States after a character. SHORT_1 and LONG_2: letters of a contraction still to come.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, JOINED, SHORT_1, LONG_2 = range(8)
_BLOCK = 64


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a slice begins at this character."""
    if symbol == BREAK:
        return FRESH, True
    if state in (SHORT_1, LONG_2):
        return (FRESH, False) if state == SHORT_1 else (SHORT_1, False)
    if symbol in (SHORT, LONG):  # an apostrophe begins a contraction only where a slice may begin
        if state in (IN_OTHERS, JOINED):
            return IN_OTHERS, False
        return (SHORT_1 if symbol == SHORT else LONG_2), True
    after = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SPACE: IN_SPACE,
             SPACE_END: FRESH, BLANK_END: JOINED}[symbol]
    if symbol in (SPACE_END, BLANK_END):
        return after, True
    return after, not (state == after or (state == JOINED and symbol != SPACE))


class SplitScan:
    """All functions that symbols and their sequences can be, numbered, with their compositions."""

    def __init__(self):
        single = [tuple(_step(s, x)[0] for s in range(8)) for x in range(9)]
        functions = [tuple(range(8)), *dict.fromkeys(single)]
        for f in functions:  # grows until closed under composition
            for g in single:
                both = tuple(g[s] for s in f)
                if both not in functions:
                    functions.append(both)
        number = {f: i for i, f in enumerate(functions)}
        self.size = len(functions)
        self.of_symbol = np.array([number[f] for f in single], np.int32)
        self.compose = np.array([[number[tuple(g[s] for s in f)] for g in functions]
                                 for f in functions], np.int32).ravel()
        self.from_fresh = np.array([f[FRESH] for f in functions], np.int32)
        self.begins = np.array([[_step(s, x)[1] for x in range(9)] for s in range(8)]).ravel()
        points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        self.kind = np.full(0x110000, OTHER, np.uint8)
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
            for run in regex.finditer(pattern, points):
                shift = 0 if run.start() < 0xD800 else 0x800
                self.kind[run.start() + shift:run.end() + shift] = kind

    def scan(self, functions: np.ndarray) -> np.ndarray:
        """Composition of all functions up to each place."""
        n = len(functions)
        rows = -(-n // _BLOCK)
        grid = np.zeros(rows * _BLOCK, np.int32)
        grid[:n] = functions
        grid = np.ascontiguousarray(grid.reshape(rows, _BLOCK).T)
        for column in range(1, _BLOCK):
            grid[column] = self.compose[grid[column - 1] * self.size + grid[column]]
        if rows > 1:
            before = np.concatenate([[0], self.scan(grid[-1])[:-1]])
            grid = self.compose[before * self.size + grid]
        return grid.T.ravel()[:n]

    def boundaries(self, points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
        """Where slices begin. ``breaks``: places between texts, which are slices of their own."""
        symbol = self.kind[points]
        symbol[breaks] = BREAK
        ahead = np.full(len(points) + 2, BREAK, np.uint8)
        ahead[:len(points)] = symbol
        space = symbol == SPACE
        ends = space & (ahead[1:-1] != SPACE) & (ahead[1:-1] != BREAK)
        mark = np.flatnonzero((points == ord("'")) & (symbol == OTHER))
        char = np.concatenate([points, [0, 0]])
        char[breaks] = 0
        one, two = char[mark + 1], char[mark + 2]
        symbol[ends] = np.where(points[ends] == 32, BLANK_END, SPACE_END)
        symbol[mark[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        symbol[mark[(np.isin(one, [ord("r"), ord("v")]) & (two == ord("e")))
                    | ((one == ord("l")) & (two == ord("l")))]] = LONG
        states = self.from_fresh[self.scan(self.of_symbol[symbol])]
        before = np.concatenate([[FRESH], states[:-1]])
        return np.flatnonzero(self.begins[before * 9 + symbol])


class ByteBpe(dict):
    """Slices of text to their ids as little-endian 32-bit numbers, merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int], cached: int = 150_000):
        super().__init__()
        self.cached = cached
        # The pattern takes a slice whole: what is merged here has been split already.
        self.merge = tiktoken.Encoding("slices", pat_str=r"[\s\S]+", mergeable_ranks=ranks,
                                       special_tokens={}).encode_ordinary
        self.splits = SplitScan()
        tokens = sorted(ranks, key=ranks.get)
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[[ranks[t] for t in tokens]] = [len(t) for t in tokens]
        self.bytes, self.length, self.start = (np.frombuffer(b"".join(tokens), np.uint8), lengths,
                                               run_starts(lengths))

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.merge(piece), "<u4").tobytes()
        if len(self) >= self.cached:  # what recurs is soon back
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, as little-endian 32-bit numbers."""
        joined = "\n".join(texts) + "\n"
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(lengths + 1) - 1
        starts = self.splits.boundaries(np.frombuffer(joined.encode("utf-32-le"), np.uint32), ends)
        cuts = np.searchsorted(starts, np.concatenate([[0], ends + 1]))
        places = [*starts.tolist(), len(joined)]
        out = []
        for first, last in zip(cuts[:-1].tolist(), (cuts[1:] - 1).tolist()):  # without the break
            own = places[first:last + 1]
            out.append(b"".join(map(self.__getitem__, [joined[a:b] for a, b in zip(own, own[1:])])))
        return out

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for, gathered by the tokens' offsets in the vocabulary."""
        out, numbers = [], np.frombuffer(ids, "<u4")
        for at in range(0, len(numbers), 1 << 18):
            part = numbers[at:at + (1 << 18)]
            out.append(self.bytes[ranges(self.start[part], self.length[part])].tobytes())
        return b"".join(out)


@lru_cache(maxsize=2)
def load_ranks(path: str) -> ByteBpe:
    """The encoder for a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_and_decode(docs: DataFrame, rank_file: str, text_col: str = "text",
                      keep: dict[str, Column] | None = None, digests: bool = False) -> DataFrame:
    """Every text's ``ids`` and ``decoded`` bytes (the text's own), beside the columns in ``keep``.

    Null texts count as empty, which have no ids. With ``digests`` the result holds ``n_tokens``,
    ``ids_sha256`` (of the ids as little-endian 32-bit numbers) and ``decoded_sha256`` instead, in
    lowercase hex. ``rank_file`` is a path on the driver; executors get a copy.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(rank_file)
    name = rank_file.rstrip("/").rsplit("/", 1)[-1]
    rows = docs.select(*[c.alias(n) for n, c in (keep or {}).items()],
                       F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    kept = rows.schema[:-1]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(SparkFiles.get(name))
        for batch in text_slices(batches, "_text"):
            ids = bpe.encode(batch.column("_text").to_pylist())
            columns = {f.name: batch.column(f.name) for f in kept}
            if digests:
                columns |= {"n_tokens": np.array([len(i) // 4 for i in ids], np.int64),
                            "ids_sha256": [hashlib.sha256(i).hexdigest() for i in ids],
                            "decoded_sha256": [hashlib.sha256(bpe.decode(i)).hexdigest() for i in ids]}
            else:
                lengths = np.array([len(i) // 4 for i in ids])
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                columns |= {"ids": pa.ListArray.from_arrays(offsets, pa.array(
                    np.frombuffer(b"".join(ids), "<u4").astype(np.int32))),
                    "decoded": pa.array([bpe.decode(i) for i in ids], pa.binary())}
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(run, schema + ("n_tokens long, ids_sha256 string, decoded_sha256 string"
                                          if digests else "ids array<int>, decoded binary"))
