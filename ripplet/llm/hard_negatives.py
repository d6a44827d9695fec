"""Hard negatives for contrastive training, by threshold joins with norm bounds (L2AP).

For an anchor and one of its nearest rows of the same label, its positive, the hard negatives are the rows
of other labels that score next below the positive: inside a window of scores that the positive sets.

Every shard of rows has an inverted index with one posting list a dimension. Dimensions that together
can't lift any row to the threshold, by the norms of what they hold, are omitted from it. Partial scores
are accumulated over the indexed dimensions; a pair goes on only if they and the norms of the rest reach the
threshold. The threshold starts high and is lowered until every window is full, and windows that are
full keep it high for the shards that follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripplet.llm.topk import Best, quantized
from ripplet.session import run_folder, ship_package

BLOCK_BYTES = 16 << 20  # of anchors that are searched for at a time
_ROWS, _ANCHORS, _STEPS = 2048, 256, 4


class Windows:
    """For each of some anchors, ``low.shape[1]`` windows of scores and the best ``k`` rows found in each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
                 k: int, same_label: bool):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.low, self.high, self.same_label = low, high, same_label
        self.best = Best(low.size, k)

    def needed(self, block: slice) -> np.ndarray:
        """The least score by which a row can still enter one of an anchor's windows."""
        count = self.low.shape[1]
        last = self.best.score[:, -1].reshape(-1, count)[block]
        least = np.where(self.low[block] <= self.high[block], np.maximum(last, self.low[block]), np.inf)
        return least.min(1, initial=np.inf)

    def search(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Take the rows of a shard into the windows they fall into."""
        width = max(self.vectors.shape[1], vectors.shape[1])
        order = np.argsort((np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))) ** 2).sum(0), kind="stable")
        rows = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))[:, order]
        norms = np.sqrt(np.cumsum(rows ** 2, 1))  # of each row's first dimensions
        for at in range(0, len(self.ids), _ANCHORS):
            block = slice(at, at + _ANCHORS)
            anchors = np.pad(self.vectors[block], ((0, 0), (0, width - self.vectors.shape[1])))[:, order]
            anchor_norms = np.sqrt(np.cumsum(anchors ** 2, 1))
            needed = self.needed(block)
            reach = anchor_norms * norms.max(0, initial=0)  # the most that the first dimensions can add
            omitted = int(((reach < needed[:, None]) & (needed[:, None] > 0)).all(0).sum())
            score = anchors[:, omitted:] @ rows[:, omitted:].T
            bound = score + (np.outer(anchor_norms[:, omitted - 1], norms[:, omitted - 1]) * (1 + 1e-9)
                             if omitted else 0)
            fits = (self.labels[block, None] == labels) == self.same_label
            bound[~fits | (self.ids[block, None] == ids)] = -np.inf
            upper = np.full(len(anchors), np.inf)
            top = np.minimum(bound.max(1, initial=-np.inf), self.high[block].min(1, initial=np.inf))
            for left in range(_STEPS - 1, -1, -1):  # lower the threshold from the top to what is needed
                needed = self.needed(block)
                between = (needed > -np.inf) & (needed < top)
                lower = np.where(between, needed + (np.where(between, top, 0) - np.where(between, needed, 0)) * left / _STEPS,
                                 needed)
                anchor, row = np.nonzero((bound >= lower[:, None]) & (bound < upper[:, None]) & (bound > -np.inf))
                total = score[anchor, row]
                if omitted:
                    total = total + np.einsum("ij,ij->i", anchors[anchor, :omitted], rows[row, :omitted])
                self._add(at + anchor, ids[row], total)
                upper = np.minimum(upper, lower)

    def _add(self, anchor: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        count = self.low.shape[1]
        for window in range(count):
            last = self.best.score[anchor * count + window, -1]
            inside = (score >= np.maximum(self.low[anchor, window], last)) & (score <= self.high[anchor, window])
            self.best.add(anchor[inside] * count + window, ids[inside], score[inside])


def _best_in_windows(rows: DataFrame, windows: Windows, scale: int) -> DataFrame:
    """``(window, rank, id, score)`` over all of ``rows``; a window is its anchor's place times the number of
    windows each, plus its own."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, values = quantized(batch.column("vector"), scale)
            ids, labels = [batch.column(c).to_numpy()[kept] for c in ("id", "label")]
            for at in range(0, len(ids), _ROWS):
                part = slice(at, at + _ROWS)
                windows.search(ids[part], labels[part], values[part])
        window, rank = np.nonzero(windows.best.score > -np.inf)
        yield pa.RecordBatch.from_pydict({"window": window, "id": windows.best.id[window, rank],
                                          "score": windows.best.score[window, rank].astype(np.int64)})

    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(search, "window long, id long, score long").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= windows.best.k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95, scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    The positives of an anchor are the ``positives`` other rows of its label with the highest inner products.
    For each, the ``negatives`` best rows of other labels are returned that score from ``low_percent`` to
    ``high_percent`` of the positive (fewer, if there are fewer). Equal scores are ranked by id. A positive
    with a score below 0 has no such rows.

    ``anchors`` has the columns of ``vectors``. Components count as ``floor(scale * x)``, and those missing at the
    end of shorter vectors as 0. Rows without an id or label (a whole number), and vectors that are null
    or hold null or non-finite components, take no part. Rows with an anchor's own id are never its partners; of
    anchors with equal ids, the one with the largest label and vector counts. Anchors pass in blocks of at most about
    ``block_bytes``, each searched in all vectors where they lie, so the driver holds one block at a time.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "hard_negatives")

    def columns(df: DataFrame) -> DataFrame:
        return df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"),
                         F.col(f"`{vector_col}`").alias("vector")).where(
            "id is not null and label is not null and vector is not null")

    rows = columns(vectors)
    asked = columns(anchors).groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    blocks = (asked.agg(F.sum(F.size("vector") * 8 + 16)).first()[0] or 0) // block_bytes + 1
    for block in range(blocks):
        table = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        kept, values = quantized(pa.concat_arrays(table.column("vector").chunks)
                                 if len(table) else pa.array([], pa.list_(pa.float32())), scale)
        ids, labels = [table.column(c).to_numpy()[kept].astype(np.int64) for c in ("id", "label")]
        every = np.full((len(ids), 1), np.inf)
        near = _best_in_windows(rows, Windows(ids, labels, values, -every, every, positives, True), scale).toPandas()
        low, high = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        place = (near["window"].to_numpy(int), near["rank"].to_numpy(int) - 1)
        low[place] = -(-low_percent * near["score"].to_numpy(int) // 100)
        high[place] = high_percent * near["score"].to_numpy(int) // 100
        found = _best_in_windows(rows, Windows(ids, labels, values, low, high, negatives, False), scale)
        pairs = spark.createDataFrame(
            [(int(w) * positives + int(r) - 1, int(ids[w]), int(p), int(s)) for w, r, p, s in
             zip(near["window"], near["rank"], near["id"], near["score"])],
            "window long, anchor_id long, positive_id long, positive_score long")
        found.join(pairs, "window").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)
