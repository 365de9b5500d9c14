"""Documents with equal text, by naming blocks.

Every text is cut into blocks of a fixed number of bytes.  The distinct blocks
are sorted and numbered, so a text becomes a sequence of integers.  Then
neighbouring integers are taken in pairs, the distinct pairs are sorted and
numbered, and so on: each round halves the sequences, until one integer stands
for each text.  Two texts have the same integer after the same number of rounds
exactly when they are equal.  No text goes to one place with all its copies, and
only distinct blocks are shuffled as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendledger.llm.tables import Steps, corpus_table

BLOCK_BYTES = 1024

# Runs of white space other than a single blank.
_WHITE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column | str) -> Column:
    """The text with every run of ASCII white space as one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), F.lit(_WHITE), F.lit(" "))


def find_copies(spark: SparkSession, docs: DataFrame, block_bytes: int = BLOCK_BYTES, hash_bits: int = 64) -> DataFrame:
    """Which documents have equal text up to white space, and which one of each group stays.

    Returns a row for every row of ``docs``: ``doc_id``, ``keep_id`` (the
    smallest ``doc_id`` of the group), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.  One row of each group is kept, also
    where identifiers repeat; rows without identifier stay only if no copy has one.
    Null texts count as empty, and all empty texts are equal.  Other columns of
    ``docs`` play no part.  An empty table gives an empty result.

    Blocks are looked up by a hash of ``hash_bits`` bits.  Where different
    blocks share a hash, their bytes decide.
    """
    steps = Steps(spark, job="copies")
    texts = docs.select("doc_id", normalised("text").cast("binary").alias("data"))
    last = F.floor((F.greatest(F.length("data"), F.lit(1)) - 1) / block_bytes).cast("int")
    bucket = F.shiftrightunsigned(F.xxhash64("block"), 64 - hash_bits)
    cut = lambda df, *kept: df.select(*kept, "data", F.explode(F.sequence(F.lit(0), last)).alias("pos")).select(
        *kept, "pos", F.substring("data", F.col("pos") * block_bytes + 1, F.lit(block_bytes)).alias("block"))

    # Map-side, each task sends one copy of a block; a set holds more than one only where hashes clash.
    distinct = cut(texts).select(bucket.alias("bucket"), "block").groupBy("bucket").agg(F.array_sort(F.collect_set("block")).alias("blocks"))
    told_apart = F.when(F.size("blocks") > 1, F.col("blocks")).otherwise(F.array(F.lit(None).cast("binary")))
    names = steps.step(_numbered(distinct.select("bucket", F.explode(told_apart).alias("block")), "bucket", "block"), "names-0")

    numbered = texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2("data", 256).alias("text_sha256"), (last + 1).alias("n"), "data")
    blocks = cut(numbered, "row", "doc_id", "text_sha256", "n").withColumn("bucket", bucket)
    clashing = names.filter("block IS NOT NULL").select("bucket").distinct()
    if clashing.isEmpty():
        blocks = blocks.withColumn("block", F.lit(None).cast("binary"))
    else:
        blocks = blocks.join(clashing.withColumn("clash", F.lit(True)), "bucket", "left").withColumn("block", F.expr("IF(clash, block, NULL)"))
    first = F.col("pos") == 0
    placed = steps.step(
        blocks.select("row", "n", "pos", "bucket", "block", F.when(first, F.col("doc_id")).alias("doc_id"),
                      F.when(first, F.col("text_sha256")).alias("text_sha256")), "blocks")

    same = (placed["bucket"] == names["bucket"]) & placed["block"].eqNullSafe(names["block"])
    symbols = steps.step(placed.join(names, same).select("row", "n", "pos", "name"), "symbols-0")
    longest = placed.agg(F.max("n")).first()[0] or 1
    whole = [symbols.filter("n = 1").select("row", F.lit(0).alias("rounds"), "name")]
    for turn in range(1, (longest - 1).bit_length() + 1):
        half = lambda rest: F.coalesce(F.min(F.when(F.col("pos") % 2 == rest, F.col("name"))), F.lit(-1))
        pairs = symbols.filter("n > 1").groupBy("row", "n", F.shiftright("pos", 1).alias("pair")).agg(half(0).alias("left"), half(1).alias("right"))
        names = steps.step(_numbered(pairs.select("left", "right").distinct(), "left", "right"), f"names-{turn}")
        symbols = steps.step(
            pairs.join(names, ["left", "right"]).select("row", F.shiftright(F.col("n") + 1, 1).alias("n"), F.col("pair").alias("pos"), "name"),
            f"symbols-{turn}")
        whole.append(symbols.filter("n = 1").select("row", F.lit(turn).alias("rounds"), "name"))
    identity = whole[0]
    for later in whole[1:]:
        identity = identity.unionByName(later)
    members = steps.step(
        placed.filter("pos = 0").select("row", "doc_id", "text_sha256").join(identity, "row"), "members")
    groups = members.groupBy("rounds", "name").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("stays"), F.count(F.lit(1)).alias("group_size"))
    return members.join(groups, ["rounds", "name"]).select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256")


def _numbered(distinct: DataFrame, *order: str) -> DataFrame:
    """Distinct rows with an integer of their own (``name``), rising in each partition's sorted rows."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with its text."""
    return find_copies(spark, corpus_table(spark, folder, "documents"))
