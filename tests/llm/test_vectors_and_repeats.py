"""Hard negatives, whitening and repeated text against brute force. All vectors and texts are made up."""

from collections import Counter

import numpy as np
import pytest

from ripplet.llm.hard_negatives import hard_negatives
from ripplet.llm.repeated_text import remove_repeated_text
from ripplet.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>, label int, id string, n int"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 8))
    rows = [(i, [float(np.float32(c)) for c in centres[i % 4] * rng.random() + rng.normal(size=8) / 2], i % 3, "x", 1)
            for i in range(300)]
    rows += [(300 + i, rows[i][1], rows[i][2], "x", 1) for i in range(0, 40, 2)]  # copies, so equal scores
    return rows


def usable(rows):
    """Ids, labels and floor(256 * x) of the rows whose vectors can be used."""
    good = [r for r in rows if r[1] is not None and all(c is not None and np.isfinite(c) for c in r[1])]
    width = max(len(r[1]) for r in good)
    return good, np.floor(256 * np.array([r[1] + [0] * (width - len(r[1])) for r in good], float)).astype(int)


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_hard_negatives_equal_a_full_ranking(spark, vectors, block_bytes):
    odd = [(1000, None, 1, "x", 1), (1050, [1.0, None], 1, "x", 1), (1100, [NAN] * 8, 1, "x", 1),
           (1150, [1.0] * 8, None, "x", 1), (None, [9.0] * 8, 1, "x", 1), (1200, [0.0] * 8, 2, "x", 1), (1250, [2.0], 7, "x", 1)]
    table = spark.createDataFrame(vectors + odd, VECTORS).repartition(3)
    found = hard_negatives(table, table.where("vec_id % 50 = 0"), block_bytes=block_bytes)
    rows, x = usable([r for r in vectors + odd if r[0] is not None and r[2] is not None])
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    want = []
    for a in np.flatnonzero(ids % 50 == 0):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        order = order[order != a]
        for p in order[labels[order] == labels[a]][:5]:
            others = order[labels[order] != labels[a]]
            inside = (50 * score[p] <= 100 * score[others]) & (100 * score[others] <= 95 * score[p])
            want += [(ids[a], ids[p], rank + 1, ids[n], score[p], score[n]) for rank, n in enumerate(others[inside][:3])]
    assert sorted(map(tuple, found.collect())) == sorted(want) and len(want) > 50


def test_whitened_rows_equal_eigenvectors_of_the_covariance(spark, vectors):
    odd = [(None, [0.5] * 8, 1, "x", 1), (7, [1.0], 1, "x", 1), (8, None, 1, "x", 1), (9, [INF] * 8, 1, "x", 1), (9, [], 1, "x", 1)]
    table = spark.createDataFrame(vectors + odd, VECTORS).repartition(3)
    found = whiten(table, rows_per_block=50).toPandas()
    rows, x = usable(vectors + odd)
    once = np.unique(x, axis=0)
    n, total = len(once), once.sum(0)
    centred = (n * once - total) / n
    variance, direction = np.linalg.eigh(centred.T @ centred / n)
    y = (n * x - total) / n @ direction[:, :-5:-1] / np.sqrt(variance[:-5:-1])
    deviation = ((n * x - total) ** 2).sum(1)
    want = Counter((-1 if r[0] is None else r[0], c + 1, int(d), round(abs(v), 6)) for r, d, line in zip(rows, deviation, y)
                   for c, v in enumerate(line))
    got = Counter(zip(found.vec_id.fillna(-1).astype(int), found.component, found.deviation, found.whitened.abs().round(6)))
    assert got == want and set(found.n) == {n} and found.identity_error.max() < 1e-9
    assert np.allclose(found.groupby("component").explained.first(), variance[:-5:-1] / variance.sum())


def test_vectors_of_nothing(spark, vectors):
    none = spark.createDataFrame([], VECTORS)
    same = spark.createDataFrame([vectors[0]] * 3, VECTORS)
    assert hard_negatives(none, none).count() == 0 and whiten(none).count() == 0 and whiten(same).count() == 0


@pytest.mark.parametrize("length", [16, 60, 200])
def test_repeated_text_equals_a_count_of_all_strings(spark, length):
    rng = np.random.default_rng(5)
    base = ["".join(rng.choice(list("abcdefgh é"), rng.integers(20, 400))) for _ in range(30)]
    texts = [None, "", "x" * 500, "ab" * 300, "short"]
    for _ in range(150):
        text = ""
        for _ in range(rng.integers(1, 4)):
            source = base[rng.integers(30)]
            start, end = sorted(rng.integers(0, len(source) + 1, 2))
            text += source[start:end] + "".join(rng.choice(list("xyz "), rng.integers(0, 30)))
        texts.append(text)
    texts += texts[-3:]
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    want = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            gone[i:i + length] |= count[d[i:i + length]] > 1
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist() if len(d) else []
        want.append((bytes(np.frombuffer(d, np.uint8)[~gone]), len(d), edges))
    rows = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], "doc_id long, text string, size string, start int")
    found = remove_repeated_text(rows.repartition(4), length)
    assert found.columns == ["doc_id", "size", "start", "kept", "n_bytes", "removed"]
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["removed"]) for r in found.collect()} == dict(enumerate(want))


def test_long_texts_are_parsed_in_pieces(spark):
    from ripplet.llm import repeated_text
    rng = np.random.default_rng(1)
    text = "".join(rng.choice(list("abcdefgh"), 3 << 20))
    rows = spark.createDataFrame([(1, text), (2, "zz" + text[(1 << 20) - 150:(1 << 20) + 150])], "doc_id long, text string")
    got = {r["doc_id"]: r["removed"] for r in remove_repeated_text(rows).drop("kept").collect()}
    assert got == {1: [(1 << 20) - 150, (1 << 20) + 150], 2: [2, 302]}
    assert repeated_text._PIECE < len(text)


def test_repeated_text_of_nothing(spark):
    assert remove_repeated_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_text_keeps_no_shuffles_of_its_steps(spark):
    def shuffles():
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {name for name in disk.getAllBlocks().mkString(" ").split() if name.startswith("shuffle_")}

    rows = spark.range(40).selectExpr("id AS doc_id", "repeat(sha2(string(id % 30), 256), 8) AS text")
    before = shuffles()
    found = remove_repeated_text(rows)
    assert not shuffles() - before
    assert found.where("size(removed) > 0").count() == 40
