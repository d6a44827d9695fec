"""Language identification by prediction by partial matching (PPM).

One variable-order byte context tree per language is learned from labelled texts and then
frozen. A text's language is the one whose tree gives it the shortest code. The trees share
their shape (the set of contexts), so a text is walked once for all languages.

Texts are folded first: lower case, UTF-8 bytes, and every run of other ASCII bytes than
letters becomes one gap symbol. A symbol's probability in a context follows PPM method C: an
unseen symbol escapes to the next shorter context, whose seen symbols are excluded, down to a
uniform code over the alphabet. So the probabilities of a context add up to 1 and code lengths
are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplet.llm.batches import run_starts, sums_by_run, text_slices
from ripplet.session import ship_package

UNDETERMINED = "und"
ORDER = 3  # bytes of context at most
GAP = ord(" ")
# Other ASCII bytes than letters become a gap; letters and the bytes of longer characters stay.
_FOLD = bytes(b if 97 <= b <= 122 or b >= 128 else GAP for b in range(256))
_WINDOW = 1 << 20


def fold(text: str) -> bytes:
    """Lower-case UTF-8 bytes with one space for each run of ASCII non-letters."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_FOLD).split())


def _stream(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Folded bytes of all texts, each after ``ORDER`` gaps, and the folded lengths."""
    folded = [fold(t) for t in texts]
    joined = b"".join(b" " * ORDER + f for f in folded)
    return np.frombuffer(joined, np.uint8), np.fromiter(map(len, folded), np.int64, len(folded))


def gram_counts(labelled: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """``(label, gram, n)``: how often each run of ``ORDER + 1`` folded bytes occurs by label.

    Each task counts its own texts, so the shuffle carries counts, not texts. ``gram`` packs the
    bytes, the newest in the lowest 8 bits.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            labels = np.asarray(batch.column("label").to_pylist(), object)
            texts = np.asarray(batch.column("text").to_pylist(), object)
            for label in set(labels):
                data, lengths = _stream(list(texts[labels == label]))
                if len(data) <= ORDER:
                    continue
                grams = sum(data[ORDER - j:len(data) - j].astype(np.int64) << (8 * j)
                            for j in range(ORDER + 1))
                inside = np.ones(len(data), bool)  # the padding before each text isn't counted
                starts = run_starts(lengths + ORDER)
                for j in range(ORDER):
                    inside[starts + j] = False
                values, n = np.unique(grams[inside[ORDER:]], return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"label": pa.array([label] * len(values), pa.string()), "gram": values, "n": n})

    rows = labelled.select(F.col(label_col).cast("string").alias("label"),
                           F.col(text_col).alias("text"))
    return (rows.mapInArrow(count, "label string, gram long, n long")
            .groupBy("label", "gram").agg(F.sum("n").alias("n")))


class ContextTrees:
    """Frozen context trees of several languages over one set of contexts.

    ``child[node, symbol]`` is the context one byte longer, or the node's resting copy when the
    tree ends there; ``cost[node, symbol]`` holds the bits of a symbol by language.
    """

    def __init__(self, languages: list[str], counts: list[tuple[int, int, int]],
                 max_contexts: int = 4096):
        """``counts``: rows of (language index, gram, n).

        The trees hold the ``max_contexts`` contexts most frequent over all languages and, so that one
        with few texts has long contexts, too, an equal share of as many again from each language's own.
        """
        self.languages = languages
        table = np.asarray(counts, np.int64).reshape(-1, 3)
        lang, gram, n = table[:, 0], table[:, 1], table[:, 2]
        seen = np.unique(np.concatenate([(gram >> (8 * j)) & 255 for j in range(ORDER + 1)]
                                        + [np.array([GAP])]))
        self.symbol = np.zeros(256, np.uint8)  # 0: a byte never seen in training
        self.symbol[seen] = np.arange(1, len(seen) + 1)
        size = len(seen) + 1
        chosen = set(_frequent(gram, n, max_contexts))
        for i in range(len(languages)):
            chosen.update(_frequent(gram[lang == i], n[lang == i], -(-max_contexts // len(languages))))
        nodes = {(0, 0): 0} | {context: i + 1 for i, context in enumerate(sorted(chosen))}
        total = len(nodes)
        self.child = np.tile(np.arange(total, 2 * total, dtype=np.int32)[:, None], (2, size))
        cost = np.zeros((total, size, len(languages)), np.float32)
        for (depth, key), node in nodes.items():  # shorter contexts come first
            parent = nodes.get((depth - 1, key & ((1 << 8 * (depth - 1)) - 1)), 0) if depth else -1
            if depth:
                self.child[parent, self.symbol[key >> (8 * (depth - 1))]] = node
            cost[node] = cost[parent] if depth else 1.0 / size
        for depth in range(ORDER + 1):
            keys = (gram >> 8) & ((1 << 8 * depth) - 1)
            order = np.argsort(keys, kind="stable")
            bounds = np.searchsorted(keys[order], sorted(k for d, k in nodes if d == depth))
            ends = np.searchsorted(keys[order], sorted(k for d, k in nodes if d == depth), "right")
            for key, lo, hi in zip(sorted(k for d, k in nodes if d == depth), bounds, ends):
                rows, node = order[lo:hi], nodes[depth, key]
                parent = nodes[depth - 1, key & ((1 << 8 * (depth - 1)) - 1)] if depth else None
                counted = np.zeros((size, len(languages)))
                np.add.at(counted, (self.symbol[gram[rows] & 255], lang[rows]), n[rows])
                shorter = cost[parent].astype(float) if depth else np.full(counted.shape, 1 / size)
                cost[node] = _escape(counted, shorter)
        self.cost = -np.log2(cost)

    def code_lengths(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each text by language, and the number of folded bytes."""
        data, lengths = _stream(texts)
        symbols = self.symbol[data]
        starts, total = run_starts(lengths + ORDER) + ORDER, len(self.cost)
        bits = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(data), _WINDOW):  # long texts pass through in windows
            lo, hi = max(at, ORDER), min(at + _WINDOW, len(data))
            node = np.zeros(max(0, hi - lo), np.int32)
            for back in range(1, ORDER + 1):
                node = self.child[node, symbols[lo - back:hi - back]]
            costs = self.cost[node % total, symbols[lo:hi]]
            first, last = np.clip(starts, lo, hi), np.clip(starts + lengths, lo, hi)
            cuts = np.stack([first - np.concatenate([[lo], last[:-1]]), last - first], 1).ravel()
            cuts = np.append(cuts, hi - lo - cuts.sum())  # gaps and texts in turn
            bits += sums_by_run(costs, cuts)[1::2]
        return bits, lengths


def _frequent(gram: np.ndarray, n: np.ndarray, most: int) -> list[tuple[int, int]]:
    """The ``most`` contexts, as (length, bytes), that occur most often in the grams."""
    contexts: list[tuple[int, int, int]] = []
    for depth in range(1, ORDER + 1):  # newest byte first; a context's parent counts as often
        keys, back = np.unique((gram >> 8) & ((1 << 8 * depth) - 1), return_inverse=True)
        totals = np.bincount(back, weights=n, minlength=len(keys))
        contexts += [(-int(t), depth, int(k)) for k, t in zip(keys, totals)]
    return [(depth, key) for _, depth, key in sorted(contexts)[:most]]


def _escape(counted: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """PPM method C with exclusion, by column: symbol probabilities of one context."""
    total, kinds = counted.sum(0), (counted > 0).sum(0)
    left = np.where(counted > 0, 0, shorter)
    rest = left.sum(0)
    known = counted / np.maximum(total + np.where(rest > 0, kinds, 0), 1)
    new = left * np.where(rest > 0, kinds / np.maximum(total + kinds, 1) / np.maximum(rest, 1e-300), 0)
    return np.where(total > 0, known + new, shorter)


def learn_languages(labelled: DataFrame, text_col: str = "text", label_col: str = "lang",
                    key_col: str = "doc_id", rows_per_language: int = 3000) -> ContextTrees:
    """Context trees learned from about ``rows_per_language`` labelled texts of each language
    (all, if fewer), chosen by a hash of key and text. Rows without a label or text are ignored.

    What reaches the driver is at most one row for each language and sequence of four folded bytes,
    however large the table is.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(key_col).alias("key"), F.col(text_col).alias("text"),
        F.col(label_col).cast("string").alias("label"))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not sizes:
        return ContextTrees([], [])
    draw = F.pmod(F.xxhash64("key", "text"), F.lit(1_000_000))
    share = F.lit(0)
    for label, count in sorted(sizes.items()):
        share = F.when(F.col("label") == label,
                       int(min(1.0, rows_per_language / count) * 1_000_000)).otherwise(share)
    languages = sorted(sizes)
    grams = gram_counts(rows.where(draw < share), "text", "label").toPandas()
    index = grams["label"].map({x: i for i, x in enumerate(languages)})
    return ContextTrees(languages, np.column_stack([index, grams["gram"], grams["n"]]))


def _judge(texts: list[str | None], trees: ContextTrees) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, its share of the total likelihood, and bits a byte."""
    bits, lengths = trees.code_lengths([t or "" for t in texts])
    if not trees.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
    best = bits.argmin(1)
    least = bits[np.arange(len(texts)), best]
    score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
    known = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
    names = [trees.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
    return names, np.where(known, score, 0.0), least / np.maximum(lengths, 1)


def identify_language(docs: DataFrame, trees: ContextTrees, text_col: str = "text",
                      keep: dict[str, Column] | None = None) -> DataFrame:
    """Every row's ``lang_pred``, ``score`` (0 to 1) and ``bits_per_byte`` under the best tree,
    beside the columns in ``keep``. Null texts and texts without a letter get ``und`` and 0."""
    ship_package(docs.sparkSession)
    kept = [c.alias(name) for name, c in (keep or {}).items()]
    rows = docs.select(*kept, F.col(text_col).alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            names, score, rate = _judge(batch.column("_text").to_pylist(), trees)
            columns = {c: batch.column(c) for c in batch.schema.names if c != "_text"}
            yield pa.RecordBatch.from_pydict(
                columns | {"lang_pred": names, "score": score, "bits_per_byte": rate})

    return rows.mapInArrow(judge, f"{fields + ', ' if fields else ''}"
                           "lang_pred string, score double, bits_per_byte double")


def in_known_language(docs: DataFrame, trees: ContextTrees, text_col: str = "text") -> DataFrame:
    """The rows, all columns unchanged, whose text is in one of the learned languages: it has a
    letter, and the best tree codes it in fewer bits than a code without any statistics."""
    ship_package(docs.sparkSession)
    plain = float(np.log2(trees.cost.shape[1]))
    position = docs.columns.index(text_col)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, position):
            names, _, rate = _judge(batch.column(position).to_pylist(), trees)
            yield batch.filter(pa.array((np.array(names) != UNDETERMINED) & (rate < plain)))

    return docs.mapInArrow(choose, docs.schema)
