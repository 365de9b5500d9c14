"""Finding every window of fixed length whose content also occurs elsewhere in a corpus.

A text is a sequence of symbols (bytes or words).  A ``name_windows`` function
gives each window of ``length`` symbols an anchor, a part of the text that lies
in the window, and a name.  Equal windows have the same name, and anchors of the
same content, which is their bucket.  Neighbouring windows usually share one
anchor.  They form a run, and only runs travel through shuffles:

1. Runs are counted by bucket.  Nearly all buckets of original text hold one
   run, which settles all its windows.
2. Runs of the other buckets are compared as a whole.  Equal runs settle each other.
3. What is left are the edges of repeats.  One run of each kind is cut finer, by
   anchors that fill most of a window.  Those that occur once settle their
   windows, and the others' windows are compared one by one.

Every comparison is a count per key that Spark combines before the shuffle,
so a passage in a third of all documents is no larger a task than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendledger.llm.tables import Steps, keyed_documents

# Windows named at a time; the arrays of such a block stay in a core's cache.
BLOCK = 32_768

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# An anchor holds its bucket in the upper bits and its place in the block in these lower ones.
PLACE_BITS = np.uint64(16)

# From symbols: the anchor and the name of every window; with True, finer anchors.
NameWindows = Callable[[np.ndarray, bool], tuple[np.ndarray, np.ndarray]]
# From a text column: its symbols in one array, and where each text begins (and the last ends).
ReadSymbols = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit values that spreads every bit."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def anchors(names: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring names, as an anchor: the first one, where several are equal."""
    least = (scramble(names) >> PLACE_BITS << PLACE_BITS) | np.arange(len(names), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return values, offsets - offsets[0]


def _windows(symbols: np.ndarray, offsets: np.ndarray, length: int, name_windows: NameWindows,
             fine: bool = False) -> Iterator[tuple]:
    """Blocks of (position, text, anchor, name) of all windows that lie within one text."""
    for begin in range(0, len(symbols) - length + 1, BLOCK):
        anchor, name = name_windows(symbols[begin : begin + BLOCK + length - 1], fine)
        at = np.arange(begin, begin + len(anchor))
        text = np.searchsorted(offsets, at, "right") - 1
        inside = at + length <= offsets[text + 1]
        if inside.any():
            yield at[inside], text[inside], anchor[inside], name[inside]


def _bucket(anchor: np.ndarray) -> np.ndarray:
    return (anchor >> PLACE_BITS).view(np.int64)


def _runs(text: np.ndarray, anchor: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the first window, number of windows and whole name of each run."""
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    n = np.diff(np.r_[first, len(anchor)])
    # All windows hold the anchor, so the first and the last one cover the run.
    return first, n, scramble((name[first] * MULTIPLIER + name[first + n - 1]) * MULTIPLIER + n.astype(np.uint64))


def mark_repeats(spark: SparkSession, docs: DataFrame, length: int, read_symbols: ReadSymbols,
                 name_windows: NameWindows, earlier_only: bool, job: str) -> DataFrame:
    """Which windows of each document occur elsewhere.

    Returns ``doc_id``, ``text_key`` (see ``keyed_documents``) and ``marks``,
    an array of (``first``, ``n``): ``n`` windows from position ``first`` on
    are repeats.  Documents without repeats have no row.  ``earlier_only``
    marks a window only if it occurs in a document with a smaller ``doc_id``
    (null counts as the largest); otherwise any other position counts.
    """
    steps = Steps(spark, job=job)
    keyed = keyed_documents(docs)
    id_type = keyed.schema["doc_id"].dataType.simpleString()
    key_schema = f"doc_id {id_type}, text_key long"

    def to_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, offsets = read_symbols(batch.column("text"))
            for at, text, anchor, name in _windows(symbols, offsets, length, name_windows):
                first, n, whole = _runs(text, anchor, name)
                row = pa.array(text[first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(row), batch.column("text_key").take(row),
                     pa.array(at[first] - offsets[text[first]]), pa.array(n.astype(np.int32)),
                     pa.array(_bucket(anchor[first])), pa.array(whole.view(np.int64))],
                    ["doc_id", "text_key", "first", "n", "bucket", "whole"])

    runs = steps.step(keyed.mapInArrow(to_runs, f"{key_schema}, first long, n int, bucket long, whole long"), "runs")
    # Documents in order, null last.
    order = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"))
    several = F.min(order) < F.max(order) if earlier_only else F.count(F.lit(1)) > 1

    shared = steps.step(runs.groupBy("bucket").agg(several.alias("several")).filter("several").select("bucket"), "shared")
    live = steps.step(runs.join(shared, "bucket", "left_semi"), "live")
    kinds = steps.step(
        live.groupBy("bucket", "whole").agg(
            F.count(F.lit(1)).alias("members"),
            F.min(F.struct(order.alias("order"), "text_key", "first", "n")).alias("head")), "kinds")

    # Runs settled by an equal run.
    if earlier_only:
        repeated = kinds.filter("members > 1").select("bucket", "whole", F.col("head.order").alias("least"))
        settled = live.join(repeated, ["bucket", "whole"]).filter(order > F.col("least"))
    else:
        settled = live.join(kinds.filter("members > 1"), ["bucket", "whole"], "left_semi")

    # One run of each kind, where a bucket has several kinds.
    mixed = kinds.groupBy("bucket").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1").select("bucket")
    mixed = kinds.join(mixed, "bucket", "left_semi")
    if earlier_only:
        # Runs of the first document don't settle each other, so all of them are compared.
        least = mixed.select("bucket", "whole", F.col("head.order").alias("least"))
        chosen = live.join(least, ["bucket", "whole"]).filter(order == F.col("least")).withColumn("open", F.lit(True))
    else:
        chosen = mixed.select(F.col("head.order.id").alias("doc_id"), "head.text_key", "head.first", "head.n",
                              (F.col("members") == 1).alias("open"))
    heads = chosen.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "n", "open")).alias("heads"))

    def to_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, offsets = read_symbols(batch.column("text"))
            heads = batch.column("heads")
            flat, counts = heads.flatten(), heads.value_lengths().to_numpy()
            first = flat.field("first").to_numpy() + np.repeat(offsets[:-1], counts)
            n, is_open = flat.field("n").to_numpy(), flat.field("open").to_numpy(zero_copy_only=False)
            # 0: settled, 1: compared, 2: also asked for
            state = np.zeros(len(symbols), np.int8)
            state[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())] = np.repeat(1 + is_open, n)
            for at, text, anchor, name in _windows(symbols, offsets, length, name_windows, True):
                pick = np.flatnonzero(state[at])
                if not len(pick):
                    continue
                at, text, anchor, name, asked = at[pick], text[pick], anchor[pick], name[pick], state[at[pick]]
                start = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
                                             | (asked[1:] != asked[:-1]) | (at[1:] != at[:-1] + 1)])
                row = pa.array(text[start])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(row), batch.column("text_key").take(row),
                     pa.array(at[start] - offsets[text[start]]), pa.array(asked[start] == 2),
                     pa.array(_bucket(anchor[start])),
                     pa.ListArray.from_arrays(np.r_[start, len(at)].astype(np.int32), pa.array(name.view(np.int64)))],
                    ["doc_id", "text_key", "first", "open", "bucket", "names"])

    same_document = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])
    heads = steps.step(heads, "heads")
    steps.drop("runs", "shared")
    once = keyed.join(heads, same_document(keyed, heads)).select(keyed["*"], "heads")
    pieces = steps.step(once.mapInArrow(
        to_pieces, f"{key_schema}, first long, open boolean, bucket long, names array<long>"), "pieces")
    steps.drop("heads")
    alike = steps.step(pieces.groupBy("bucket").agg(several.alias("several")).filter("several").select("bucket"), "alike")
    close = steps.step(pieces.join(alike, "bucket", "left_semi"), "close")
    steps.drop("pieces", "alike")
    windows = close.select("doc_id", "text_key", "open", "bucket", F.col("first").alias("run"), F.posexplode("names").alias("at", "name"))
    counted = [several.alias("several")] + ([F.min(order).alias("least")] if earlier_only else [])
    found = windows.groupBy("bucket", "name").agg(*counted).filter("several").drop("several")
    asked = windows.filter("open").join(steps.step(found, "found"), ["bucket", "name"])
    if earlier_only:
        asked = asked.filter(order > F.col("least"))
    asked = asked.withColumn("at", F.col("run") + F.col("at"))
    one_by_one = (
        asked.groupBy("doc_id", "text_key", "run")
        .agg(F.min("at").alias("low"), F.max("at").alias("high"), F.collect_set("at").alias("each"))
        .select("doc_id", "text_key", F.explode(
            F.when(F.size("each") == F.col("high") - F.col("low") + 1,
                   F.array(F.struct(F.col("low").alias("first"), (F.col("high") - F.col("low") + 1).alias("n"))))
            .otherwise(F.transform("each", lambda p: F.struct(p.alias("first"), F.lit(1).cast("long").alias("n"))))
        ).alias("mark"))
    )
    whole_runs = settled.select("doc_id", "text_key", F.struct("first", F.col("n").cast("long").alias("n")).alias("mark"))
    marks = steps.step(
        whole_runs.unionByName(one_by_one).groupBy("doc_id", "text_key").agg(F.collect_list("mark").alias("marks")), "marks")
    steps.drop("live", "kinds", "close", "found")
    return marks


def with_marks(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Every document with its marks as ``_marks`` (null if it has none)."""
    marks = marks.select(
        F.col("doc_id").alias("_marked_id"), F.col("text_key").alias("_marked_key"), F.col("marks").alias("_marks"))
    key = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    return docs.join(
        marks, docs["doc_id"].eqNullSafe(marks["_marked_id"]) & (key == marks["_marked_key"]), "left"
    ).drop("_marked_id", "_marked_key")


def covered(marks: list | None, length: int) -> list[tuple[int, int]]:
    """The maximal stretches (start, end) that marked windows cover, in order."""
    spans: list[tuple[int, int]] = []
    for first, n in sorted((m["first"], m["n"]) for m in marks or ()):
        end = first + n + length - 1
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((first, end))
    return spans
