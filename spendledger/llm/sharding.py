"""Cutting a corpus into shards of bounded size by extendible hashing.

A directory is indexed by the first bits of a document's hash.  It starts with
one bucket for everything.  Only a bucket over the byte limit is split, on one
more bit, until every bucket fits: each is then a shard.  Growing data split
the shards that overflow and leave the others as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendledger.llm.tables import Steps, corpus_table

SHARD_BYTES = 16 << 20

# Bits that one pass over the sizes can split on.
PASS_BITS = 8

# The first bits of a place come from the identifier, the others tell rows with the same identifier apart.
ID_BITS = 40


def _prefix(value: F.Column, bits: int, depth: int) -> F.Column:
    """The first ``depth`` of ``bits`` bits."""
    return F.shiftrightunsigned(value, bits - depth) if depth else F.lit(0).cast("long")


def directory(rows: DataFrame, max_bytes: int, steps: Steps) -> list[tuple[int, DataFrame]]:
    """How many bits of its ``place`` (long) decide a row's shard, given each row's ``size``.

    One table for each pass: for each prefix of that many bits, ``depth``, or
    null if the bucket has to be split on later bits.
    """
    passes = []
    for done in range(0, 64, PASS_BITS):
        bits = done + PASS_BITS
        cells = rows.groupBy(_prefix(F.col("place"), 64, bits).alias("cell")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
        # At most 256 cells for each bucket, which one task adds up for every depth.
        cells = cells.withColumn("bucket", _prefix(F.col("cell"), bits, done)).repartition("bucket")
        fits = []
        for depth in range(done, bits + 1):
            own = Window.partitionBy("bucket", _prefix(F.col("cell"), bits, depth))
            fits.append(F.when((F.sum("size").over(own) <= max_bytes) | (F.sum("n").over(own) == 1) | F.lit(depth == 64), depth))
        found = steps.step(cells.select("cell", F.coalesce(*fits).alias("depth")), f"directory-{bits}")
        passes.append((bits, found))
        over = found.filter("depth IS NULL").select("cell")
        if over.isEmpty():
            break
        rows = rows.withColumn("cell", _prefix(F.col("place"), 64, bits)).join(over, "cell", "left_semi").select("place", "size")
    return passes


def write_shards(spark: SparkSession, docs: DataFrame, folder: str, max_bytes: int = SHARD_BYTES) -> None:
    """Write ``docs`` to ``folder``, one Parquet file in a folder of its own for each shard.

    ``shard`` names it: ``b`` and the hash bits that its documents share.  The
    texts of a shard have ``max_bytes`` bytes at most, unless it is a single
    longer document.  Null and repeated identifiers are split like others once
    they overflow a shard.  A column named ``shard`` is replaced.  An empty
    table gives an empty folder.
    """
    steps = Steps(spark, job="shards")
    kept = docs.columns if "shard" not in docs.columns else [c for c in docs.columns if c != "shard"]
    number = F.xxhash64(F.monotonically_increasing_id())
    place = F.shiftleft(F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ID_BITS), 64 - ID_BITS).bitwiseOR(
        F.shiftrightunsigned(number, ID_BITS))
    # Row numbers hold for one evaluation only, so the numbered rows are written before they are counted.
    docs.select(F.struct(*kept).alias("row"), place.alias("place"),
                F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size")
                ).write.option("compression", "zstd").parquet(steps.path("numbered"))
    numbered = steps.read("numbered")
    placed = numbered
    passes = directory(numbered.select("place", "size"), max_bytes, steps)
    for bits, found in passes:
        found = found.select(F.col("cell").alias(f"cell_{bits}"), F.col("depth").alias(f"depth_{bits}"))
        placed = placed.join(found, _prefix(F.col("place"), 64, bits) == F.col(f"cell_{bits}"), "left")
    depth = reduce(lambda a, b: F.coalesce(a, b), [F.col(f"depth_{bits}") for bits, _ in passes])
    shard = F.concat(F.lit("b"), F.substring(F.lpad(F.bin("place"), 64, "0"), F.lit(1), depth))
    placed.select("row.*", shard.alias("shard")).repartition("shard").write.option("compression", "zstd").partitionBy("shard").parquet(folder)
    steps.drop("numbered")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to shards; return the shard and the size of each, read from the files."""
    docs = corpus_table(spark, folder, "documents")
    files = f"{Steps(spark, job='document-shards').root}/shards"
    write_shards(spark, docs, files)
    return spark.read.schema(f"doc_id {dict(docs.dtypes)['doc_id']}, text string, shard string").parquet(files).select(
        "doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
