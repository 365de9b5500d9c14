"""Removing long byte strings that a corpus holds more than once, by refining buckets of suffixes.

Suffixes start in buckets by their first bytes.  A bucket is refined by the
bucket identifiers of the suffixes a few bytes later, which already stand for
as many bytes again: identifiers for 2, 4, 8 ... bytes are made from those for
half as many, and every refinement reuses the last.  A bucket that holds one
suffix needs no further refinement.

Two economies make this fit a cluster.  Identifiers are computed from content,
so tasks agree on them without an exchange.  And of the suffixes in a window
only the one with the least identifier is sorted first: equal windows choose
the same one, so a window whose chosen suffix is alone in its bucket has no copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendledger.llm.repeats import MULTIPLIER, anchors, covered, mark_repeats, scramble, text_bytes, with_marks
from spendledger.llm.tables import corpus_table

MIN_BYTES = 200

_BYTE_IDS = scramble(scramble(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER))


def refine(buckets: np.ndarray, width: int, target: int) -> np.ndarray:
    """Bucket identifiers of suffixes by ``target`` bytes, from those by ``width`` bytes."""
    while width < target:
        later = min(width, target - width)
        factor = scramble(np.array([width * 2 + 1], np.uint64) * MULTIPLIER)[0] | np.uint64(1)
        finer = buckets[:-later] * factor
        finer += buckets[later:]
        buckets, width = finer, width + later
    return buckets


def suffix_windows(length: int):
    """Names windows of ``length`` bytes by their refined bucket; the suffix with the least early bucket is the anchor."""
    def name(values: np.ndarray, fine: bool) -> tuple[np.ndarray, np.ndarray]:
        width = max(1, length * 3 // 4 if fine else length // 4)
        early = refine(_BYTE_IDS[values], 1, width)
        return anchors(early, length - width + 1), refine(early, width, length)

    return name


def remove_repeated_bytes(spark: SparkSession, docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Cut every byte covered by a string of ``min_bytes`` bytes that also starts anywhere else.

    Strings are judged on the input, within one document each; all copies go,
    the first included.  Adds ``spans`` (removed stretches as start and end
    byte) and ``kept`` (the remaining bytes, as binary, since a cut may fall
    inside a character), replacing columns of these names.  A null text counts
    as empty, and texts under ``min_bytes`` stay whole.  Repeated rows are
    copies of each other.  An empty table gives an empty result.
    """
    marks = mark_repeats(spark, docs, min_bytes, text_bytes, suffix_windows(min_bytes), False, "suffixes")

    @F.arrow_udf("struct<spans: array<struct<start: long, end: long>>, kept: binary>")
    def cut(text: pa.Array, marks: pa.Array) -> pa.Array:
        rows = []
        for words, found in zip(text, marks):
            data = words.as_py().encode()
            spans = covered(found.as_py(), min_bytes)
            edges = [0, *(edge for span in spans for edge in span), len(data)]
            rows.append({"spans": [{"start": a, "end": b} for a, b in spans],
                         "kept": b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))})
        return pa.array(rows, pa.struct([
            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]))

    found = with_marks(docs.drop("spans", "kept"), marks)
    return found.withColumn("_cut", cut(F.coalesce("text", F.lit("")), "_marks")).select(
        *[found[c] for c in found.columns if c != "_marks"], "_cut.spans", "_cut.kept")


def remove_repeated_text(spark: SparkSession, docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``docs`` with what ``remove_repeated_bytes`` keeps as their ``text``, less characters that a cut went through."""

    @F.arrow_udf("string")
    def whole_characters(kept: pa.Array) -> pa.Array:
        return pa.array([k.as_py().decode(errors="ignore") for k in kept], pa.string())

    kept = remove_repeated_bytes(spark, docs, min_bytes)
    text = F.when(F.size("spans") > 0, whole_characters("kept")).otherwise(F.col("text"))
    return kept.select(*[text.alias(c) if c == "text" else kept[c] for c in docs.columns])


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere in strings of 200 bytes, and what is left."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeated_bytes(spark, docs).select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
