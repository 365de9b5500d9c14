"""Token files: documents as frequency-ranked token ids in byte-aligned, variable-length coding.

A file set is a folder with two Parquet tables.

``ranks``: ``rank``, ``token_id`` and ``count``; rank 0 is the most frequent token.

``documents``: one row for each document, in ascending order of ``doc_id``
across ``part`` and ``offset``, with ``n_tokens``, ``control`` and ``data``.
``data`` holds the ranks of a document's tokens, each in as few bytes as it
needs, lowest byte first.  ``control`` holds the number of those bytes less one,
in two bits for each token, four tokens to a byte, lowest bits first.  With the
lengths apart from the data, a table lookup decodes many tokens at a time.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendledger.llm.tables import Steps, corpus_table, release

END_ID = 0

# Words whose ids a Python worker remembers.
REMEMBERED = 1_000_000

# White space after a blank: there, blanks do not begin a word of their own.
_ODD_BLANK = re.compile(r" \s| $")

# For each control byte, which of the four bytes of each of its four tokens are stored.
_STORED = (np.arange(4) <= (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)[..., None]).reshape(256, 16)


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """The control and data bytes of a sequence of ranks below 2**32."""
    ranks = np.ascontiguousarray(ranks, "<u4")
    more = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    fours = np.zeros(-(-len(more) // 4) * 4, np.uint8)
    fours[: len(more)] = more
    control = (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    stored = _STORED[control].reshape(-1, 4)[: len(ranks)]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[stored].tobytes()


def unpack_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ranks that ``pack_ranks`` packed."""
    values = np.zeros((n, 4), np.uint8)
    values[_STORED[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:n]] = np.frombuffer(data, np.uint8)
    return values.view("<u4").ravel()


class TextEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    The tokenizer never joins a blank and the word after it with what stands
    before, so the ids of a text are those of its words, each with its blank.
    Texts that hold a NUL or a special token, or where blanks meet other white space, are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.starts_word = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        # Byte-level vocabularies write a blank as Ġ.
        self.starts_word[[i for token, i in self.tokenizer.get_vocab().items() if token[0] == "Ġ"]] = True
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        # The fast form gives the same ids and leaves out where each token stands in its text.
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: str) -> np.ndarray:
        if "\0" in text or _ODD_BLANK.search(text) or any(token in text for token in self.special):
            return np.frombuffer(self._encode([text])[0], "<u4")
        words = text.replace(" ", "\0 ").split("\0")
        fresh = set(words).difference(self.known)
        if fresh:
            if len(self.known) + len(fresh) > REMEMBERED:
                self.known = {}
                fresh = set(words)
            alone = [word for word in fresh if word[:1] != " "]
            self.known.update(zip(alone, self._encode(alone)))
            following = [word for word in fresh if word[:1] == " "]
            if following:
                # Encoded as one text: each word begins with the only token that starts with a blank.
                ids = np.frombuffer(self._encode(["".join(following)])[0], "<u4")
                starts = [*(np.flatnonzero(self.starts_word[ids]) * 4).tolist(), 4 * len(ids)]
                data = ids.tobytes()
                self.known.update((word, data[a:b]) for word, a, b in zip(following, starts, starts[1:]))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of a Python worker, which keeps what it remembers from task to task."""
    return TextEncoder(tokenizer_json)


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = END_ID) -> None:
    """Encode every text, add ``end_id``, and write the file set described above to ``folder``.

    ``tokenizer_json`` is the content of a byte-level tokenizer's file.  A null
    text counts as empty.  Documents without ``doc_id`` come first; those that
    share one follow each other.  An empty table gives a file set without documents.
    """
    steps = Steps(spark, job="tokens")
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        encoder = _encoder(vocabulary.value)
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                ids = [np.append(encoder.encode(t.as_py() or ""), np.uint32(end_id)) for t in part.column(1)]
                wide = max(int(i.max()) for i in ids) > 0xFFFF
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([wide] * len(ids)),
                     pa.array([i.astype("<u4" if wide else "<u2").tobytes() for i in ids], pa.binary())],
                    ["doc_id", "wide", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    encoded = docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, wide boolean, ids binary")
    encoded.write.option("compression", "zstd").parquet(steps.path("encoded"))
    encoded = steps.read("encoded")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1, np.int64)
        for batch in batches:
            for wide, ids in zip(batch.column(0), batch.column(1)):
                found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4" if wide.as_py() else "<u2"), minlength=len(totals))
                found[: len(totals)] += totals
                totals = found
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["token_id", "count"])

    counts = encoded.select("wide", "ids").mapInArrow(count, "token_id long, count long").groupBy("token_id").agg(
        F.sum("count").alias("count"))
    # Bounded by the vocabulary.
    ranked = counts.toPandas().sort_values(["count", "token_id"], ascending=[False, True], ignore_index=True)
    ranked.insert(0, "rank", ranked.index.astype("int64"))
    spark.createDataFrame(ranked, "rank long, token_id long, count long").coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(int(ranked["token_id"].max()) + 1 if len(ranked) else 1, np.uint32)
    rank_of[ranked["token_id"].to_numpy(np.int64)] = ranked["rank"].to_numpy(np.uint32)
    ranks = spark.sparkContext.broadcast(rank_of)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            tokens = [np.frombuffer(ids.as_buffer(), "<u4" if wide.as_py() else "<u2")
                      for wide, ids in zip(batch.column("wide"), batch.column("ids"))]
            packed = [pack_ranks(ranks.value[t]) for t in tokens]
            sizes = np.array([len(t) for t in tokens], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(sizes), part, np.int32)),
                 pa.array(offset + np.cumsum(sizes) - sizes), pa.array(sizes),
                 pa.array([c for c, _ in packed], pa.binary()), pa.array([d for _, d in packed], pa.binary())],
                ["doc_id", "part", "offset", "n_tokens", "control", "data"])
            offset += int(sizes.sum())

    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("ids"))
     .mapInArrow(pack, f"doc_id {id_type}, part int, offset long, n_tokens long, control binary, data binary")
     .write.option("compression", "zstd").parquet(f"{folder}/documents"))
    steps.drop("encoded")
    release(spark)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before), ``n_tokens`` and ``ids`` (32-bit, lowest byte first)."""
    documents = spark.read.parquet(f"{folder}/documents")
    ranked = spark.read.parquet(f"{folder}/ranks").orderBy("rank").toPandas()
    token_ids = spark.sparkContext.broadcast(ranked["token_id"].to_numpy(np.int64).astype("<u4"))
    # One row for each task that wrote a file.
    before = documents.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("before"))

    @F.arrow_udf("binary")
    def decode(control: pa.Array, data: pa.Array, n_tokens: pa.Array) -> pa.Array:
        return pa.array([token_ids.value[unpack_ranks(c.as_buffer(), d.as_buffer(), n.as_py())].tobytes()
                         for c, d, n in zip(control, data, n_tokens)], pa.binary())

    return documents.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens",
        decode("control", "data", "n_tokens").alias("ids"))


def token_file_index(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents to token files; return where each one stands in them and the checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    files = Steps(spark, job="token-files").root
    write_token_files(spark, corpus_table(spark, folder, "documents"), content, files)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
