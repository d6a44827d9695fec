"""The corpus operators applied to whole tables: ``query(spark, folder) -> DataFrame``.

A folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
Tokenizer files are taken from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplet.llm.benchmark_leaks import find_leaks
from ripplet.llm.byte_bpe import encode_and_decode
from ripplet.llm.html_text import extract_main_text, learn_content
from ripplet.llm.labelled_pages import labelled_pages
from ripplet.llm.language import identify_language, learn_languages
from ripplet.llm.near_copies import near_copies
from ripplet.llm.packed_ids import read_packed, write_packed
from ripplet.llm.repeated_text import remove_repeated_text
from ripplet.llm.sharding import place_in_shards
from ripplet.llm.topk import top_k
from ripplet.llm.whitening import whiten
from ripplet.session import run_folder
from ripplet.sources.tables import read_table

SHARDS = [f"shard-{n:03d}" for n in range(64)]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row is kept from learning: one in ``folds``, by a checksum of its key. A row without
    a key is learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, learn_content(labelled_pages()), keep={
        "page_id": F.col("page_id"), "url": F.col("url")}).withColumn(
        "n_chars", F.length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words belong to passages of benchmark items, and which."""
    found = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
                       keep={"doc_id": F.col("doc_id")})
    words = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("hit"), F.lit(-1).alias("sign")),
                        lambda s, x: F.struct((s["hit"] + s["sign"] * x).alias("hit"), (-s["sign"]).alias("sign")))
    return found.select("doc_id", "n_words", words["hit"].alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"), "spans")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, of 64."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return place_in_shards(docs, SHARDS, ["doc_id", "text"]).select("doc_id", "slot", "shard")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 20 = 0"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the labels of four fifths of the documents."""
    docs, out = read_table(spark, folder, "documents"), held_out("doc_id", 5, 0)
    return identify_language(docs, learn_languages(docs.where(~out)), keep={
        "doc_id": F.col("doc_id"), "held_out": out})


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in bit-packed files of token ids."""
    path = f"{run_folder(spark, 'packed_ids')}/ids"
    write_packed(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return read_packed(spark, path)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of byte-level tokens, and checksums of its ids and decoded text."""
    return encode_and_decode(read_table(spark, folder, "documents"),
                             tokenizer_file("byte_bpe_multi_50k.tiktoken"),
                             keep={"doc_id": F.col("doc_id")}, digests=True)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to: 90 % of three-word runs shared."""
    return near_copies(read_table(spark, folder, "documents"), words=3, numerator=90, denominator=100)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector's place on the first four principal components, each with variance 1."""
    return whiten(read_table(spark, folder, "embeddings"))


def documents_without_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of strings of 200 bytes that occur again, and what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_text(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        (F.size("removed") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "removed")
