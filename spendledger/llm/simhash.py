"""Near-duplicate documents by SimHash, linked through a grid of segment bit counts.

A fingerprint is cut into 32 segments of two bits, and each segment is mapped
to its number of set bits.  The Manhattan distance of two such vectors is never
more than the number of differing bits, so fingerprints within ``max_bits`` lie
within that distance of each other.  Their vectors then differ in at most
``max_bits`` groups of segments and agree in all others, which makes the range
join a grid join: fingerprints meet in the cells of the groups they agree in.
Pairs that meet are held against the Manhattan bound, then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendledger.llm.components import components
from spendledger.llm.tables import Steps, corpus_table

SHINGLE_WORDS = 4
MAX_BITS = 4

# Fingerprints of a cell compared in one piece of work; larger cells are dealt to several.
CELL_ROWS = 2_048

_EVEN = np.uint64(0x5555555555555555)
_ONE = np.uint64(1)
_UPPER = bytes(range(65, 91))
_TO_LOWER = bytes.maketrans(_UPPER, _UPPER.lower())


def fingerprint(text: str, words_each: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles."""
    words = text.encode().translate(_TO_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    if len(words) > words_each:
        starts, ends = starts[: 1 - words_each], ends[words_each - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    ones, step = np.zeros(64, np.int64), 65_536
    for i in range(0, len(starts), step):
        pieces = zip(starts[i : i + step].tolist(), ends[i : i + step].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in pieces], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts), bitorder="little").tobytes(), "little")


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """The set bits of every two-bit segment, as 00, 01 or 11, so that differing bits add up to the Manhattan distance."""
    upper = prints >> _ONE
    return ((prints | upper) & _EVEN) | ((prints & upper & _EVEN) << _ONE)


def cells(max_bits: int) -> list[int]:
    """Masks of the segments that make up a cell of the grid, one for each choice of two groups.

    With two groups more than ``max_bits``, two fingerprints within that distance agree in two groups at least.
    """
    groups = [sum(3 << (2 * s) for s in part.tolist()) for part in np.array_split(np.arange(32), max_bits + 2)]
    return [a | b for a, b in combinations(groups, 2)]


def linked(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join all of ``prints`` that chains of close pairs connect, one fewer than their number.

    Visits the fingerprints group by group, so that a dense group gives no link for each of its pairs.
    """
    counts = segment_counts(prints)
    if len(prints) <= 256 and np.count_nonzero(np.bitwise_count(counts[:, None] ^ counts) <= max_bits) == len(prints):
        return  # most cells bring strangers together
    while len(prints) > 1:
        waiting, prints, counts = [(prints[0], counts[0])], prints[1:], counts[1:]
        while waiting and len(prints):
            one, count = waiting.pop()
            near = np.bitwise_count(counts ^ count) <= max_bits
            near[near] = np.bitwise_count(prints[near] ^ one) <= max_bits
            if near.any():
                for other, its in zip(prints[near], counts[near]):
                    waiting.append((other, its))
                    yield int(one), int(other)
                prints, counts = prints[~near], counts[~near]


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def close_links(prints: DataFrame, steps: Steps, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that give the same components as all pairs within ``max_bits``."""
    masks = _signed(np.array(cells(max_bits), np.uint64))

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch.column(0).to_numpy()
            counts = segment_counts(fingerprints.view(np.uint64)).view(np.int64)
            for i, mask in enumerate(masks):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), i, np.int32)), pa.array(counts & mask), batch.column(0)],
                    ["axis", "cell", "fingerprint"])

    placed = prints.mapInArrow(to_cells, "axis int, cell long, fingerprint long")
    sizes = placed.groupBy("axis", "cell").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    crowded = steps.step(sizes.filter(F.col("size") > CELL_ROWS), "crowded-cells")
    parts = F.ceil(F.coalesce("size", F.lit(1)) / (CELL_ROWS // 2)).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    # A crowded cell is cut into parts, and every two parts meet in one piece of work.
    dealt = (
        placed.join(crowded, ["axis", "cell"], "left")
        .withColumn("parts", parts)
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("axis", "cell", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )

    def to_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            values = members.flatten().to_numpy().view(np.uint64)
            ends = np.cumsum(members.value_lengths().to_numpy())
            found = [link for a, b in zip(np.r_[0, ends[:-1]], ends) for link in linked(values[a:b], max_bits)]
            pairs = _signed(np.array(found, np.uint64).reshape(-1, 2))
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return dealt.mapInArrow(to_links, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, words_each: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``fingerprint`` (long), ``component`` and ``component_id`` to every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits, and a component is all that chains of links connect.  Its identifier
    is the least ``doc_id`` in it.  Words are separated by ASCII white space
    and compared without ASCII case.  A text with fewer words than a shingle
    is one shingle.  Texts that are null or have no word have fingerprint zero
    and are linked like any others.  ``component_id`` is null only where no
    document of the component has a ``doc_id``; ``component``, the least
    fingerprint in it, always tells components apart.  Columns of these names
    are replaced.  An empty table gives an empty result.
    """
    steps = Steps(spark, job="fingerprints")

    @F.arrow_udf("long")
    def of_text(texts: pa.Array) -> pa.Array:
        return pa.array(_signed(np.array([fingerprint(t.as_py(), words_each) for t in texts], np.uint64)))

    docs = docs.drop("fingerprint", "component", "component_id")
    printed = docs.withColumn("fingerprint", of_text(F.coalesce("text", F.lit(""))))
    # Without the texts: identifiers and text hashes find them again.
    key = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    prints = steps.step(printed.select("doc_id", key.alias("_key"), "fingerprint"), "fingerprints")
    distinct = steps.step(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct")
    links = steps.step(close_links(distinct.select("fingerprint"), steps, max_bits), "close")
    joined = components(links, steps).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    leaders = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = steps.step(grouped.join(leaders, "component").select("fingerprint", "component", "component_id"), "classes")
    found = steps.step(
        prints.join(classes, "fingerprint").select(F.col("doc_id").alias("_id"), "_key", "fingerprint", "component", "component_id")
        .dropDuplicates(["_id", "_key"]), "members")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]) & (key == found["_key"])).drop("_id", "_key")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, words_each: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """One document of every component of ``near_duplicates``, that with the least ``doc_id``, with its columns."""
    found = near_duplicates(spark, docs, words_each, max_bits)
    # Several rows are left only where identifiers are null or repeated.
    return found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).dropDuplicates(["component"]).select(docs.columns)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark, corpus_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
