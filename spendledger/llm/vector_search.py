"""Exact top-k search by inner product over a bit-sliced index.

The index holds vectors in blocks.  Each component is turned into an integer,
and slice ``s`` of a component is a bitmap with bit ``s`` of that integer for
every row of the block.  A query adds up slices with bitmap arithmetic, 64 rows
to a machine word: a product with a query's component is a sum of the slices
shifted by its set bits.  The result is again a list of slices, which the best
rows are read from, the most significant slice first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendledger.llm.tables import Steps, corpus_table

SCALE = 1024
TOP = 10

BLOCK_ROWS = 8_192
QUERIES_TOGETHER = 64

# The quantised components of a vector can add up to this much, signs apart.
_LARGEST = 1 << 62


def quantised(vectors: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each number of components: rows and their vectors as integers; incomplete vectors are left out."""
    vectors = vectors.cast(pa.list_(pa.float64()))
    sizes = vectors.value_lengths().fill_null(0).to_numpy()
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        whole = np.isfinite(values).all(axis=1)
        integers = np.floor(values[whole] * scale)
        if (np.abs(integers).sum(axis=1) >= _LARGEST).any():
            raise ValueError(f"vectors whose components add up to {_LARGEST // scale} can't be searched at scale {scale}")
        yield rows[whole], integers.astype(np.int64)


def to_slices(values: np.ndarray) -> np.ndarray:
    """Bit slices (slice, component, word) of integers (row, component), raised so that none is negative."""
    width = int(np.abs(values).max(initial=1)).bit_length() + 1
    raised = values + (1 << (width - 1))
    bits = np.zeros((width, values.shape[1], -(-len(values) // 64) * 64), np.uint8)
    for s in range(width):
        bits[s, :, : len(values)] = (raised >> s & 1).T
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8")


def add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sum of two numbers held as slices along the first axis."""
    if len(a) < len(b):
        a, b = b, a
    total = np.empty((len(a) + 1, *a.shape[1:]), a.dtype)
    carry = np.zeros(a.shape[1:], a.dtype)
    for s in range(len(a)):
        if s < len(b):
            either = a[s] ^ b[s]
            total[s] = either ^ carry
            carry = (a[s] & b[s]) | (either & carry)
        else:
            total[s] = a[s] ^ carry
            carry = a[s] & carry
    total[-1] = carry
    return total


def scores(slices: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, int]:
    """Slices of each row's inner product with ``query``, raised by the number returned with them."""
    width = len(slices)
    size = np.abs(query)
    # With a negative factor, the complement counts.
    signed = np.where((query < 0)[:, None], ~slices, slices)
    total = np.zeros((1, slices.shape[-1]), slices.dtype)
    for bit in reversed(range(int(size.max(initial=0)).bit_length())):
        terms = signed[:, (size >> bit & 1).astype(bool)]
        while terms.shape[1] > 1:
            half = terms.shape[1] // 2
            odd = terms[:, 2 * half :]
            terms = add(terms[:, :half], terms[:, half : 2 * half])
            if odd.shape[1]:
                terms = np.concatenate([terms, np.pad(odd, ((0, len(terms) - width), (0, 0), (0, 0)))], axis=1)
            width = len(terms)
        width = len(slices)
        total = np.concatenate([np.zeros_like(total[:1]), total])  # twice as much
        if terms.shape[1]:
            total = add(total, terms[:, 0])
    raised = int(size[query >= 0].sum()) * (1 << (width - 1)) + int(size[query < 0].sum()) * ((1 << (width - 1)) - 1)
    return total, raised


def best_rows(total: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows of ``among`` (a bitmap) with the highest totals, of equal ones the first."""
    sure, open_ = np.zeros_like(among), among
    for piece in total[::-1]:
        high = open_ & piece
        n = int(np.bitwise_count(sure | high).sum())
        if n > k:
            open_ = high
            continue
        sure, open_ = sure | high, open_ & ~piece
        if n == k:
            return _rows(sure)
    found = _rows(sure)
    return np.r_[found, _rows(open_)[: k - len(found)]]  # rows on the boundary are equal in every slice


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _read(total: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The numbers that slices hold for some rows."""
    bits = total[:, rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)
    if len(total) < 64:
        return (bits.astype(np.int64) << np.arange(len(total))[:, None]).sum(axis=0)
    return np.array([sum(bit << s for s, bit in enumerate(row)) for row in bits.T.tolist()], object)


def build_index(vectors: DataFrame, scale: int = SCALE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Index blocks of ``vectors`` (``vec_id`` long, ``embedding``): ``size``, ``n``, ``ids`` and ``slices``.

    Rows without identifier, and vectors that are null or have null or
    non-finite components, are left out.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, values = (np.concatenate(x) for x in zip(*waiting.pop(size)))
            order = np.argsort(ids, kind="stable")
            return pa.RecordBatch.from_arrays(
                [pa.array([int(size)], pa.int32()), pa.array([len(ids)], pa.int32()),
                 pa.array([ids[order].tobytes()], pa.binary()),
                 pa.array([to_slices(values[order]).tobytes()], pa.binary())], ["size", "n", "ids", "slices"])

        for batch in batches:
            for begin in range(0, len(batch), block_rows):
                part = batch.slice(begin, block_rows)
                ids = part.column(0).to_numpy(zero_copy_only=False)
                for rows, values in quantised(part.column(1), scale):
                    size = values.shape[1]
                    waiting.setdefault(size, []).append((ids[rows], values))
                    if sum(len(x) for x, _ in waiting[size]) >= block_rows:
                        yield block(size)
        for size in list(waiting):
            yield block(size)

    found = vectors.filter("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), "embedding")
    return found.mapInArrow(build, "size int, n int, ids binary, slices binary")


def search(spark: SparkSession, queries: DataFrame, index: DataFrame, k: int = TOP, scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best rows for every query.

    Scores are exact integer inner products; of equal ones the smaller
    ``vec_id`` comes first.  Rows with a query's own identifier are not among
    its results, and vectors are compared with those of as many components.
    Queries repeated as a whole count once.  A result whose score needs more than
    64 bits ends the search with an error.  Every group of queries meets every
    block of the index, so the work is queries times rows, spread over all tasks.
    Blocks are dealt out over lanes and each lane gets its own copy of the
    queries, in a shuffle: all copies together are far too many to broadcast.
    """
    steps = Steps(spark, job="search")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), QUERIES_TOGETHER):
                part = batch.slice(begin, QUERIES_TOGETHER)
                ids = part.column(0).to_numpy(zero_copy_only=False)
                for rows, values in quantised(part.column(1), scale):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([values.shape[1]], pa.int32()), pa.array([ids[rows].tobytes()], pa.binary()),
                         pa.array([values.tobytes()], pa.binary())], ["size", "query_ids", "queries"])

    asked = queries.filter("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), "embedding").distinct()
    groups = steps.step(asked.mapInArrow(gather, "size int, query_ids binary, queries binary"), "queries")
    lanes = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    blocks = steps.step(index, "index").withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
    # A pair of numbers for each lane and vector size.
    filled = F.broadcast(blocks.select("lane", "size").distinct())
    met = groups.join(filled, "size").hint("merge").join(blocks, ["lane", "size"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, n, own, vectors, ids, slices in zip(*(c.to_pylist() for c in batch.columns)):
                own, vectors = np.frombuffer(own, np.int64), np.frombuffer(vectors, np.int64).reshape(-1, size)
                ids = np.frombuffer(ids, np.int64)
                words = -(-n // 64)
                slices = np.frombuffer(slices, "<u8").reshape(-1, size, words)
                rows = []
                for i, (query_id, query) in enumerate(zip(own, vectors)):
                    total, raised = scores(slices, query)
                    others = np.zeros(words * 64, np.uint8)
                    others[:n] = ids != query_id
                    best = best_rows(total, np.packbits(others, bitorder="little").view("<u8"), k)
                    key = int(np.sum(query * np.arange(1, 2 * size, 2) ** 3))  # tells apart vectors that share an identifier
                    rows.append((np.full(len(best), query_id), np.full(len(best), key), ids[best],
                                 (_read(total, best) - raised).astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*rows)], ["query_id", "query", "vec_id", "score"])

    found = met.select("size", "n", "query_ids", "queries", "ids", "slices").mapInArrow(
        compare, "query_id long, query long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors closest to every hundredth one, by inner product."""
    vectors = corpus_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return search(spark, vectors.filter("vec_id % 100 = 0"), build_index(vectors))
