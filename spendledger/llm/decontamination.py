"""Finding benchmark passages in documents by spaced seeds.

A seed is a hash of some words of a short stretch; a mask says which of them.
Words that a mask leaves out may differ, so a reworded passage still shares
seeds with its original.  Two masks together find every stretch of 15 to 20
words in which a fifth of the words was replaced.  Shorter items have masks that
leave out each of five words in turn, and items of fewer than five words are
looked for as whole texts.  Wherever a document shares a seed with a benchmark
item, the words around both are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendledger.llm.repeats import BLOCK, MULTIPLIER, scramble
from spendledger.llm.substring_dedup import PLAIN, text_words
from spendledger.llm.tables import Steps, corpus_table, keyed_documents

MASKS = ("111011", "11111")

# For stretches of fewer than MASKED_WORDS words: if a fifth of them was replaced, five in a row have one other word at most.
SHORT_MASKS = ("01111", "10111", "11011", "11101", "11110")
MASKED_WORDS = 12

# For texts of one to four words, each mask for those of its own length.
WHOLE_MASKS = ("1", "11", "111", "1111")

# A leak is this many words of an item in a row (or the whole item, if it is shorter), this share of them unchanged.
LEAK_WORDS = 15
MIN_SIMILARITY = 0.8

# Size of the filter that tells which seeds may be a benchmark's; more seeds only let more others pass to the join.
FILTER_BITS = 26


def masks_for(words: int, leak_words: int = LEAK_WORDS) -> tuple[str, ...]:
    """The masks that find an item of so many words."""
    if words <= len(WHOLE_MASKS):
        return WHOLE_MASKS[max(words - 1, 0) : words]
    return MASKS if min(words, leak_words) >= MASKED_WORDS else SHORT_MASKS


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the words that ``mask`` looks at, for every position."""
    n = max(len(words) - len(mask) + 1, 0)
    names = np.full(n, np.uint64(int(mask, 2)))
    for i, looked in enumerate(mask):
        if looked == "1":
            names = scramble(names * MULTIPLIER + words[i : i + n])
    return names


def around(words: np.ndarray, offsets: np.ndarray, text: np.ndarray, at: np.ndarray, reach: int) -> np.ndarray:
    """The words from ``reach`` before to ``reach`` after each position; zero outside its text."""
    places = at[:, None] + np.arange(-reach, reach + 1)
    inside = (places >= offsets[text][:, None]) & (places < offsets[text + 1][:, None])
    return np.where(inside, words[np.where(inside, places, 0)], np.uint64(0))


def _seeded(batch: pa.RecordBatch, reach: int, lengths: dict[str, np.ndarray], wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Rows of (key columns, seed, at, words, around) for the seeds of a batch; with a filter, for those that pass it.

    ``lengths`` tells for each mask whether it is for texts of 0, 1, 2 and so on words; the last value holds for longer ones.
    """
    words, offsets = text_words(batch.column("text"), PLAIN)
    for begin in range(0, len(words), BLOCK):
        for mask, fits in lengths.items():
            names = seeds(words[begin : begin + BLOCK + len(mask) - 1], mask)
            found = np.arange(len(names)) if wanted is None else np.flatnonzero(_passes(names, wanted))
            text = np.searchsorted(offsets, found + begin, "right") - 1
            whole = found + begin + len(mask) <= offsets[text + 1]
            whole &= fits[np.minimum(offsets[text + 1] - offsets[text], len(fits) - 1)]
            found, text = found[whole], text[whole]
            if len(found):
                near = around(words, offsets, text, found + begin, reach)
                row = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), pa.array(names[found].view(np.int64)),
                     pa.array(found + begin - offsets[text]), pa.array(offsets[text + 1] - offsets[text]),
                     pa.array([x.tobytes() for x in near], pa.binary())],
                    [*batch.schema.names[:2], "seed", "at", "words", "around"])


def _filter_bits(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(64 - FILTER_BITS)
    return names >> shift, (names * MULTIPLIER) >> shift


def _passes(names: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    passed = np.ones(len(names), bool)
    for bit in _filter_bits(names):
        passed &= (wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)
    return passed


def _seed_filter(known: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with two bits for every seed in ``known``."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.concatenate(_filter_bits(batch.column(0).to_numpy().view(np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array((both >> np.uint64(3)).astype(np.int32)), pa.array(
                np.left_shift(1, (both & np.uint64(7)).astype(np.int32), dtype=np.int32))], ["place", "bits"])

    rows = known.select("seed").mapInArrow(bits, "place int, bits int").groupBy("place").agg(F.bit_or("bits").alias("bits"))
    found = rows.toPandas()  # at most one row for each byte of the bitmap
    wanted = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    wanted[found["place"]] = found["bits"]
    return wanted


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, leak_words: int = LEAK_WORDS,
               min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id``, ``text_key``, ``item_id``, ``first_word`` and ``similarity`` of every item found in a document.

    A document holds an item if some ``leak_words`` words in a row of the item
    (or all, if it has fewer) stand in it with at least ``min_similarity`` of
    them unchanged.  ``first_word`` is where the best such stretch begins.  Words
    are compared without ASCII case and punctuation.  Items with the same text
    count as one, under the least ``item_id``.  Null and empty texts hold
    nothing.  Items of fewer than five words are too common to be a leak within
    a text, so only a document that consists of one holds it.  Either table may
    be empty.
    """
    steps = Steps(spark, job="leaks")
    reach = leak_words - 1
    items = benchmark.filter("text IS NOT NULL").groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = items.select("item_id", F.xxhash64("text").alias("item_key"), "text")
    types = {c: docs_type for c, docs_type in [*items.dtypes, *keyed_documents(docs).dtypes]}
    columns = "seed long, at long, words long, around binary"

    sizes = range(MASKED_WORDS + 1)
    masks = {mask: np.array([mask in masks_for(n, leak_words) for n in sizes]) for mask in (*MASKS, *SHORT_MASKS, *WHOLE_MASKS)}

    def item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _seeded(batch, reach, masks, None)

    known = steps.step(items.mapInArrow(item_seeds, f"item_id {types['item_id']}, item_key long, {columns}"), "items")
    wanted = spark.sparkContext.broadcast(_seed_filter(known))
    # At most one row for each length that matters; masks that no item needs are not looked for.
    found = [r.n for r in known.select(F.least("words", F.lit(MASKED_WORDS)).alias("n")).distinct().collect()]
    looked = {mask: fits if mask in WHOLE_MASKS else np.ones(1, bool) for mask, fits in masks.items() if fits[found].any()}

    def text_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _seeded(batch, reach, looked, wanted.value)

    hits = steps.step(
        keyed_documents(docs).mapInArrow(text_seeds, f"doc_id {types['doc_id']}, text_key long, {columns}"), "hits")

    @F.arrow_udf("struct<similarity: double, first: int>")
    def compare(text: pa.Array, item: pa.Array, size: pa.Array) -> pa.Array:
        width = 2 * reach + 1
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint64).reshape(-1, width) for x in (text, item))
        size = np.minimum(size.to_numpy(), leak_words)
        best, first = np.zeros(len(a)), np.zeros(len(a), np.int32)
        for n in np.unique(size):
            rows = np.flatnonzero(size == n)
            sums = [np.cumsum(np.pad(x, ((0, 0), (1, 0))), axis=1, dtype=np.int32)
                    for x in ((a[rows] == b[rows]) & (b[rows] != 0), b[rows] != 0)]
            equal, inside = (s[:, n:] - s[:, :-n] for s in sums)
            equal = np.where(inside == n, equal, 0)  # stretches within the item
            first[rows] = equal.argmax(axis=1)
            best[rows] = equal.max(axis=1) / n
        return pa.StructArray.from_arrays([pa.array(best), pa.array(first - reach)], ["similarity", "first"])

    met = hits.select("doc_id", "text_key", "seed", "at", "around").join(
        known.select("item_id", "seed", "words", F.col("around").alias("item_around")), "seed")
    met = met.withColumn("best", compare("around", "item_around", "words")).filter(F.col("best.similarity") >= min_similarity)
    return met.groupBy("doc_id", "text_key", "item_id").agg(
        F.max(F.struct(F.col("best.similarity"), (-F.col("at") - F.col("best.first")).alias("first"))).alias("best")
    ).select("doc_id", "text_key", "item_id", (-F.col("best.first")).alias("first_word"), "best.similarity")


def remove_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item (see ``find_leaks``), with all their columns."""
    leaks = find_leaks(spark, docs, benchmark).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    key = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_id"]) & (key == leaks["_key"]), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document holds, where, and how closely."""
    docs, benchmark = (corpus_table(spark, folder, name) for name in ("documents", "benchmark"))
    return find_leaks(spark, docs, benchmark).drop("text_key")
