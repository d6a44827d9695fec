"""Corpus queries and models against brute force, on small made-up tables."""

import hashlib
import itertools
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ripplet.llm import queries
from ripplet.llm.benchmark_leaks import find_leaks
from ripplet.llm.html_text import marginals
from ripplet.llm.language import ORDER, ContextTrees, fold
from ripplet.session import run_folder

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def split(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def leaky():
    """Texts over few words, half of them with a piece of a benchmark item, and odd ones."""
    rng = np.random.default_rng(8)
    def text(n):
        return "".join(f"{w}{s}" for w, s in zip(rng.choice(["Ja", "no", "Ö", "7", "日本", "x1"], n), rng.choice([" ", ", ", "\n"], n)))
    items = [text(int(n)) for n in rng.integers(1, 30, 40)] + [None, "", "?!", "alone", "alone"]
    docs = []
    for i in range(80):
        piece = items[i % 40]
        docs.append(text(int(rng.integers(0, 40))) + (" " + piece[:int(rng.integers(1, len(piece) + 1))] + " end" if i % 2 else ""))
    return [*docs, None, "", "...", "ALONE alone", docs[0]], items


def brute_force(docs, items, window=10):
    wanted = [(str(i), {tuple(w[k:k + window]) for k in range(max(1, len(w) - window + 1))})
              for i, w in enumerate(map(split, items)) if w]
    for doc, text in enumerate(docs):
        words, hit, found = split(text), set(), []
        for item, windows in wanted:
            size = len(next(iter(windows)))
            at = [k for k in range(len(words) - size + 1) if tuple(words[k:k + size]) in windows]
            hit.update(p for k in at for p in range(k, k + size))
            found += [item] if at else []
        names = ",".join(sorted(found))
        yield doc, len(words), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit)


def test_benchmark_overlap_equals_a_search_of_all_windows(spark, leaky):
    folder = run_folder(spark, "test_corpus_queries")
    for name, key, texts in (("documents", "doc_id", leaky[0]), ("benchmark", "item_id", leaky[1])):
        spark.createDataFrame(list(enumerate(texts)), f"{key} long, text string").write.parquet(f"{folder}/{name}.parquet")
    got = [tuple(r)[:6] for r in queries.benchmark_overlap(spark, folder).orderBy("doc_id").collect()]
    assert got == list(brute_force(*leaky)) and 10 < sum(r[5] for r in got) < len(got)


@pytest.mark.parametrize("cut", [False, True])
def test_no_plan_holds_all_benchmark_blocks(spark, leaky, cut):
    docs, bench = (spark.createDataFrame(list(enumerate(t)), f"{k} long, text string") for t, k in zip(leaky, ("doc_id", "item_id")))
    keep = {"doc_id": F.col("doc_id")}
    whole = find_leaks(docs, bench, keep=keep, cut=cut)
    blocks = find_leaks(docs, bench, keep=keep, cut=cut, block_bytes=100, blocks_a_pass=3)
    assert blocks._jdf.queryExecution().analyzed().toString().count("MapInArrow") <= 3
    assert sorted(map(str, blocks.select(*whole.columns).collect())) == sorted(map(str, whole.collect()))


@pytest.mark.parametrize("query, folds, fold_", [(queries.document_language, 5, 0)])
def test_held_out_documents(spark, odd_tables, query, folds, fold_):
    rows = query(spark, odd_tables).collect()
    assert len(rows) == spark.read.parquet(f"{odd_tables}/documents.parquet").count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == fold_) for r in rows)
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["predicted"] == (r["score"] >= 0.5) for r in rows if "predicted" in r)


def test_messages_equal_a_sum_over_all_states():
    rng = np.random.default_rng(2)
    parent, levels = np.array([-1, 0, 0, 1, 1, 2, 4]), [np.array([1, 2]), np.array([3, 4, 5]), np.array([6])]
    local, tie = rng.normal(size=7), rng.normal(size=(2, 2))
    likely, pairs, total = np.zeros(7), np.zeros((2, 2)), 0.0
    for states in itertools.product((0, 1), repeat=7):
        weight = np.exp(local @ states + sum(tie[states[parent[i]], states[i]] for i in range(1, 7)))
        total, likely = total + weight, likely + weight * np.array(states)
        for i in range(1, 7):
            pairs[states[parent[i]], states[i]] += weight
    got = marginals(parent, levels, local, tie)
    assert np.allclose(got[0], likely / total) and np.allclose(got[1], pairs / total)


def test_code_length_equals_coding_symbol_by_symbol():
    learned = ["the cat sat on the mat", "le chat noir"]
    grams = Counter()
    for lang, text in enumerate(learned):
        data = b" " * ORDER + fold(text)
        grams.update((lang, data[i - ORDER:i + 1]) for i in range(ORDER, len(data)))
    trees = ContextTrees(["en", "fr"], [(lang, int.from_bytes(g, "big"), n) for (lang, g), n in grams.items()])
    symbols = {*b"".join(g for _, g in grams), ord(" ")}

    def chance(lang, context, symbol, alphabet):
        """Of ``symbol`` after ``context``: its own share, or that of the escape to the shorter context, where the
        symbols seen here are left out."""
        seen = Counter()
        for (of, gram), n in grams.items():
            if of == lang and gram[:-1].endswith(context):
                seen[gram[-1]] += n
        if not seen:
            return chance(lang, context[1:], symbol, alphabet) if context else 1 / len(alphabet)
        whole = sum(seen.values()) + len(seen)
        if symbol in seen:
            return seen[symbol] / whole
        def shorter(s):
            return chance(lang, context[1:], s, alphabet) if context else 1 / len(alphabet)
        return len(seen) / whole * shorter(symbol) / sum(shorter(s) for s in alphabet if s not in seen)

    for text in ("the chat", "zen"):
        data = b" " * ORDER + fold(text)
        want = [-sum(np.log2(chance(lang, data[i - ORDER:i], data[i] if data[i] in symbols else 0, {*symbols, 0}))
                     for i in range(ORDER, len(data))) for lang in (0, 1)]
        assert np.allclose(trees.code_lengths([text])[0][0], want, rtol=1e-4), text
