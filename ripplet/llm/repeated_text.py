"""Removal of every long string that occurs again anywhere in the corpus, byte by byte.

Texts are parsed without separators: wherever a rolling hash of a few bytes hits a trigger value, one
phrase ends and the next begins. So equal strings are cut in the same places, whatever stands around them, and
highly repetitive text has few different phrases. A string that may repeat is named by the first phrase end
inside it and its distance from there. Strings with neighbouring distances form a tile, and whole tiles are
compared before single strings are:

- what all strings of a tile have in common occurs once: none of them repeats;
- all of the tile occurs again: every one of them repeats;
- otherwise the tile is cut into smaller ones, down to single strings.

Only counts of equal hashes are needed for that, which Spark adds up before they are shuffled. So a passage
that a third of all documents share is no burden on one task, as it would be if its
suffixes had to be sorted side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplet.llm.batches import ranges, run_starts, text_slices
from ripplet.session import run_folder, ship_package, shuffles_released

TRIGGER_BYTES = 8
_PIECE = 1 << 20  # bytes of a long text that are hashed at a time
_TILE = "core long, hull long, print long, size int, start int, n int"
_RANDOM = np.random.default_rng(1).integers(1 << 62, 1 << 63, 256 + 64, np.uint64)
_BYTE, _FACTOR = _RANDOM[:256], _RANDOM[256:] | np.uint64(1)


def _mix(*hashes: np.ndarray) -> np.ndarray:
    """Hash of a string from those of parts that cover it and always lie in the same places."""
    out = hashes[0]
    for more in hashes[1:]:
        out = (out ^ (out >> np.uint64(32))) * _FACTOR[0] + more
    return ((out ^ (out >> np.uint64(29))) * _FACTOR[1]).view(np.int64)


class Grain:
    """How strings of ``length`` bytes are compared when tiles hold up to ``tile`` of them."""

    def __init__(self, length: int, tile: int):
        self.length, self.tile = length, tile
        widest = 1 << max(0, (length // 3).bit_length() - 1)
        self.period = max(2, widest // 2)  # of triggers, on average
        self.unit = 1 << (length - widest + 1).bit_length() - 1  # bytes of the hashes that others are made of

    def tiles(self, data: np.ndarray, at: np.ndarray, to: np.ndarray) -> tuple[np.ndarray, ...]:
        """``(core, hull, start, n)`` of the tiles that strings form which start from ``at`` up to before ``to``,
        several runs in order."""
        names, size, ends = _BYTE[data], 1, None
        while size < self.unit:
            after = names[size:]
            names = names[:-size] * _FACTOR[size.bit_length() + 1]
            names += after
            size *= 2
            if size == TRIGGER_BYTES:
                ends = np.flatnonzero((names >> np.uint64(20)) % np.uint64(self.period) == 0)
        # From each trigger back to the one before it: tiles of strings that wholly hold it, then strings without one.
        before = np.concatenate([[-1], ends[:-1]]) if len(ends) else ends
        held = np.minimum(ends - before, self.length - TRIGGER_BYTES + 1)
        cuts = (held + self.tile - 1) // self.tile
        back = ranges(np.ones(len(cuts), np.int64), cuts) * self.tile
        marks = np.zeros(len(data) + 1, bool)
        marks[np.repeat(ends, cuts) + 1 - np.minimum(back, np.repeat(held, cuts))] = True
        last = ends[-1] + 1 if len(ends) else 0
        without = np.append(ends - before - held, len(data) - last)
        marks[ranges(np.append(before + 1, last), without)] = True
        marks[at] = True
        inside = np.zeros(len(data) + 1, np.int8)
        np.add.at(inside, at, 1)
        np.add.at(inside, to, -1)
        inside = np.cumsum(inside, dtype=np.int8).view(bool)
        start = np.flatnonzero(marks & inside)
        stop = np.minimum(np.append(start[1:], len(data)), to[np.searchsorted(at, start, "right") - 1])
        trigger = np.append(ends, 1 << 60)[np.searchsorted(ends, start)]
        alone = trigger + TRIGGER_BYTES > start + self.length
        common = np.where(alone, start, trigger - (trigger - start) // self.tile * self.tile)
        width = np.where(alone, self.length, self.length - self.tile + 1)
        core = _mix(names[common], names[common + width - self.unit], width.astype(np.uint64))
        final = stop - 1 + self.length - self.unit
        hull = _mix(names[start], names[(start + final) // 2], names[final], (stop - start).astype(np.uint64))
        return core, hull, start, stop - start


def _pieces(texts: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(row, offset, bytes)`` of texts that are long enough to hold a string, long ones in overlapping pieces."""
    for row, text in enumerate(texts):
        data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
        for offset in range(0, len(data) - length + 1, _PIECE):
            yield row, offset, data[offset:offset + _PIECE + length - 1]


def _parse(texts: DataFrame, grain: Grain) -> DataFrame:
    """The tiles of ``texts`` (print, size, text), or only of the strings in their ``open`` tiles."""
    narrow = "open" in texts.columns

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = list(_pieces(batch.column("text"), grain.length))
            if not found:
                continue
            rows, offsets = (np.array([piece[i] for piece in found]) for i in (0, 1))
            sizes = np.array([len(piece[2]) for piece in found])
            starts = run_starts(sizes)
            at, to = starts, starts + sizes - grain.length + 1  # no string crosses the end of a text
            if narrow:
                lists = batch.column("open")
                listed = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                start, n = (lists.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
                runs = []
                for piece, (row, offset, data) in enumerate(found):
                    mine = slice(*np.searchsorted(listed, [row, row + 1]))
                    low = np.maximum(start[mine] - offset, 0)
                    high = np.minimum(start[mine] + n[mine] - offset, len(data) - grain.length + 1)
                    runs.append(starts[piece] + np.stack([low, high])[:, low < high])
                at, to = np.concatenate(runs, 1)
            if not len(at):
                continue
            core, hull, start, n = grain.tiles(np.concatenate([piece[2] for piece in found]), at, to)
            piece = np.searchsorted(starts, start, "right") - 1
            row = pa.array(rows[piece])
            yield pa.RecordBatch.from_arrays(
                [pa.array(core), pa.array(hull), batch.column("print").take(row), batch.column("size").take(row),
                 pa.array((start - starts[piece] + offsets[piece]).astype(np.int32)), pa.array(n.astype(np.int32))],
                ["core", "hull", "print", "size", "start", "n"])

    return texts.mapInArrow(parse, _TILE)


def _with_tiles(texts: DataFrame, tiles: DataFrame, name: str, how: str) -> DataFrame:
    """``texts`` with the array ``name`` of their ``tiles``."""
    return texts.join(tiles.groupBy("print", "size").agg(F.sort_array(F.collect_set(F.struct("start", "n"))).alias(name)),
                      ["print", "size"], how)


def repeated_strings(texts: DataFrame, length: int, folder: str) -> DataFrame:
    """``(print, size, start, n)``: in texts with that print and size, the ``n`` strings of ``length`` bytes
    from ``start`` on occur elsewhere, too. Results between steps are kept in ``folder``."""
    spark, found, asked = texts.sparkSession, [], texts

    def stored(df: DataFrame, name: str) -> DataFrame:
        with shuffles_released(spark):
            df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    widest = 1 << max(0, (length // 3).bit_length() - 1)
    for tile in sorted({widest, max(1, widest // 8), 1}, reverse=True):
        tiles = _parse(asked, Grain(length, tile))
        # Counts are stored before they are joined, so that Spark can split the rows of a frequent core.
        again = stored(tiles.groupBy("core").count().where("count > 1").select("core"), f"again_{tile}")
        tiles = stored(tiles.join(again, "core", "left_semi"), f"tiles_{tile}")
        if tile == 1:
            found.append(tiles)
            break
        kinds = tiles.groupBy("core", "hull").agg(
            F.count("*").alias("copies"), F.min(F.struct("print", "size", "start", "n")).alias("one"))
        kinds = stored(kinds, f"kinds_{tile}")
        found.append(tiles.join(kinds.where("copies > 1"), ["core", "hull"], "left_semi"))
        # A tile that occurs once is cut up, and so is one copy of each that shares its core.
        unsettled = stored(kinds.where("copies = 1").select("core").distinct(), f"unsettled_{tile}")
        asked = _with_tiles(texts, kinds.join(unsettled, "core", "left_semi").select("one.*"), "open", "inner")
    every = found[0]
    for tiles in found[1:]:
        every = every.unionByName(tiles)
    return every.select("print", "size", "start", "n")


def remove_repeated_text(docs: DataFrame, length: int = 200, text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (the bytes left of each text), ``n_bytes`` (of the whole text) and ``removed`` (the
    places where removed runs start and end, in turn) instead of the text.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else in the corpus, in the
    same text or another; every occurrence goes. Texts count as UTF-8, and a cut can fall inside a character.
    Strings never cross from one text into the next, and are judged on the texts as given. Repeated rows
    are copies of each other. Null counts as empty, and texts shorter than ``length`` stay whole. Other columns are
    kept, unless they have the name of one that is added. ``length`` is 16 or more.
    """
    if length < 16:
        raise ValueError("strings must be at least 16 bytes long")
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary")
    added = ["kept", "n_bytes", "removed"]
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, *added)]
    marks = [F.xxhash64(text).alias("print"), F.length(text).alias("size"), text.alias("text")]
    texts = docs.select(*marks).where(F.col("size") >= length)
    repeated = repeated_strings(texts, length, run_folder(spark, "repeated_text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            kept, removed = [], []
            for text, tiles in zip(batch.column("text"), batch.column("tiles")):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                if not tiles.is_valid:
                    kept.append(text.as_py())
                    removed.append([])
                    continue
                start, n = (tiles.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + n + length - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                kept.append(data[~gone].tobytes())
                removed.append(np.flatnonzero(np.diff(gone, prepend=False, append=False)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.binary()), pa.array([len(t.as_buffer()) for t in batch.column("text")]),
                 pa.array(removed, pa.list_(pa.int64()))], ["row", *added])

    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), *marks)
    rows = _with_tiles(rows, repeated, "tiles", "left").select("row", "text", "tiles")
    return rows.mapInArrow(cut, f"row {rows.schema['row'].dataType.simpleString()}, kept binary, n_bytes long, "
                           "removed array<long>").select(*[F.col(f"row.`{c}`") for c in docs.columns
                                                           if c not in (text_col, *added)], *added)
