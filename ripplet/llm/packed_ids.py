"""Token ids in bit-packed files, in document order.

Each id takes the fewest bits that hold every id of the vocabulary. A file row is a segment: the
ids of some consecutive documents, packed in blocks of ``BLOCK`` ids whose byte offsets are stored
beside them, so any range of ids can be unpacked from its own blocks alone.

Segment rows: ``part`` and ``first`` (ids before it in its part), ``keys`` and ``lengths`` (of its
documents), ``width`` (bits an id), ``offsets`` (of the blocks, and the end) and ``packed``.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ripplet.llm.batches import run_starts, text_slices
from ripplet.session import ship_package

BLOCK = 1 << 16


def pack(ids: np.ndarray, width: int) -> tuple[bytes, np.ndarray]:
    """``ids`` at ``width`` bits each, the lowest bit first, and the byte offsets of the blocks."""
    blocks = []
    for at in range(0, len(ids), BLOCK):
        part = ids[at:at + BLOCK]
        if width in (8, 16, 32):  # whole bytes: the same layout without looking at bits
            blocks.append(part.astype(f"<u{width // 8}").tobytes())
        else:
            bits = (part[:, None].astype(np.uint64) >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
            blocks.append(np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes())
    return b"".join(blocks), np.cumsum([0, *map(len, blocks)])


def unpack(packed: bytes, offsets: np.ndarray, width: int, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` to ``stop``; only their own blocks are read."""
    out = [np.zeros(0, np.uint32)]
    for block in range(start // BLOCK, -(-stop // BLOCK) if stop > start else 0):
        raw = packed[offsets[block]:offsets[block + 1]]
        if width in (8, 16, 32):
            ids = np.frombuffer(raw, f"<u{width // 8}").astype(np.uint32)
        else:
            bits = np.unpackbits(np.frombuffer(raw, np.uint8), bitorder="little")
            bits = bits[:len(bits) // width * width].reshape(-1, width).astype(np.uint32)
            ids = (bits << np.arange(width, dtype=np.uint32)).sum(1, dtype=np.uint32)
        out.append(ids[max(0, start - block * BLOCK):stop - block * BLOCK])
    return np.concatenate(out)


def _byte_characters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable Latin-1 as itself, the rest from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {b: chr(b if b in plain else next(rest)) for b in range(256)}


# Characters whose classes and cases all current Unicode versions agree on.
_SETTLED = regex.compile("[^\x00-\u0557\u0590-\u088e\u0900-\u0c5b\u2000-\u2070\u20a0-\ua7ca\uac00-\ud7a3"
                         "\uff00-\uffef\U0001f300-\U0001f64f]")


class Kept(dict):
    """Results of ``make`` for what recurs; emptied when ``size`` are kept."""

    def __init__(self, make: Callable[[str], bytes], size: int):
        super().__init__()
        self.make, self.size = make, size

    def __missing__(self, item: str) -> bytes:
        if len(self) >= self.size:
            self.clear()
        self[item] = made = self.make(item)
        return made


class TextIds:
    """Ids of texts, as little-endian 32-bit numbers, for byte-level tokenizers that lower-case the
    text and keep only what their split pattern matches, never white space.

    So the parts between white space stand alone, and so do the words and marks in a part. Both recur
    and are kept; each new word goes through the tokenizer's merge model once. A text with rare
    characters goes through the tokenizer as a whole.
    """

    def __init__(self, tokenizer: Tokenizer, kept: int = 700_000):
        steps = json.loads(tokenizer.to_str())
        first = (steps["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        shape = [s["type"] for s in (steps["normalizer"] or {}).get("normalizers", [])]
        if shape != ["NFC", "Replace", "Lowercase"] or not first.get("invert"):
            raise ValueError("the tokenizer must lower-case texts and split them by a pattern")
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.tokenizer, self.model, self.characters = tokenizer, tokenizer.model, _byte_characters()
        split = regex.compile(first["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")).findall
        self.words = Kept(self._merge, kept)
        self.parts = Kept(lambda part: b"".join([self.words[w] for w in split(part)]), kept)

    def _merge(self, word: str) -> bytes:
        written = word if word.isascii() and word.isprintable() else \
            word.encode().decode("latin-1").translate(self.characters)
        return array("I", [t.id for t in self.model.tokenize(written)]).tobytes()

    def encode(self, text: str) -> bytes:
        if _SETTLED.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        # A capital sigma has one lower-case form here, wherever it stands.
        lower = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        return b"".join(map(self.parts.__getitem__, lower.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> TextIds:
    return TextIds(Tokenizer.from_file(path))


def write_packed(docs: DataFrame, tokenizer_file: str, path: str, key_col: str = "doc_id",
                 text_col: str = "text", end_id: int = 1) -> None:
    """Encode every text (null: empty), append ``end_id``, and write the ids to ``path`` in ascending
    order of ``key_col``; rows with equal keys are ordered by a hash of their text, null keys first.

    The order comes from a range partitioning of the texts, which also splits a key that many rows
    share. ``tokenizer_file`` is a path on the driver; executors get a copy.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rstrip("/").rsplit("/", 1)[-1]
    size = Tokenizer.from_file(tokenizer_file).get_vocab_size(with_added_tokens=True)
    width = max(1, max(size - 1, end_id).bit_length())
    rows = docs.select(F.col(key_col).cast("long").alias("key"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    ordered = (rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "key", "tie")
               .sortWithinPartitions("key", "tie").select("key", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, before, part = load_tokenizer(SparkFiles.get(name)), 0, TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        for batch in text_slices(batches, "text"):
            ids = [words.encode(t) for t in batch.column("text").to_pylist()]
            flat = np.frombuffer(end.join([*ids, b""]), "<u4")
            packed, offsets = pack(flat, width)
            yield pa.RecordBatch.from_pylist([{
                "part": part, "first": before, "keys": batch.column("key").to_pylist(),
                "lengths": [len(i) // 4 + 1 for i in ids], "width": width,
                "offsets": offsets.tolist(), "packed": packed}], schema=segment)
            before += len(flat)

    segment = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("keys", pa.list_(pa.int64())),
                         ("lengths", pa.list_(pa.int64())), ("width", pa.int32()),
                         ("offsets", pa.list_(pa.int64())), ("packed", pa.binary())])
    ordered.mapInArrow(run, "part int, first long, keys array<long>, lengths array<long>, width int, "
                       "offsets array<long>, packed binary").write.parquet(path)


def read_packed(spark: SparkSession, path: str, key_name: str = "doc_id",
                with_ids: bool = False) -> DataFrame:
    """One row for each document of files that ``write_packed`` wrote: its key, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), and the ``ids`` themselves if asked for."""
    ship_package(spark)
    segments = spark.read.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, keys, lengths, width, offsets, packed = (c[row] for c in batch.columns)
                sizes = np.array(lengths.as_py(), np.int64)
                starts = run_starts(sizes)
                ids = unpack(packed.as_py(), np.array(offsets.as_py()), width.as_py(), 0, int(sizes.sum()))
                own = np.split(ids.astype("<u4"), starts[1:])
                columns = {"part": pa.array([part.as_py()] * len(own), pa.int32()), "key": keys.values,
                           "start": starts + first.as_py(), "n_tokens": sizes,
                           "ids_crc32": np.array([zlib.crc32(i.tobytes()) for i in own], np.int64)}
                if with_ids:
                    columns["ids"] = pa.array([i.astype(np.int32) for i in own], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    docs = segments.select("part", "first", "keys", "lengths", "width", "offsets", "packed").mapInArrow(
        run, "part int, key long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)
    # One row for each file part: few, whatever the number of documents.
    sizes = segments.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, x) -> a + x)")).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return docs.join(F.broadcast(before), "part").select(
        F.col("key").alias(key_name), (F.col("start") + F.col("before")).alias("start"), "n_tokens",
        "ids_crc32", *["ids"] * with_ids)
