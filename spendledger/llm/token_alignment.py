"""Aligning the tokens of two tokenizers over the same text.

Both tokenizers cut a text's bytes into tokens.  Where a token of each ends at
the same byte, a group ends: the tokens of a group spell the same bytes.  Most
tokens of two good tokenizers agree one to one, only shifted against each other
by the tokens gained or lost before.  From a common end on, further ends are
equal as long as the tokens' lengths are.  So the lengths are compared as whole
stretches at the current shift, each stretch twice as long as the last, and only
the tokens where they differ are walked one by one, which gives the next shift.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendledger.functions.frames import broadcast_bounded
from spendledger.llm.tables import Steps, corpus_table

# How byte-level tokenizers split texts before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Groups with more links are counted by distinct tokens.
_MANY = 4096

# Words that a Python worker remembers, and the characters of the longest of them.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 40

# Blanks begin a word only after a character that is not white space.
_WORD_START = re.compile(r"(?<=\S)(?= )")
_BLANK_AFTER_BLANK = [c + " " for c in map(chr, range(0x3001)) if c.isspace()]

_COLUMNS = "n_a int, n_b int, n_groups int, n_links long, groups string, links array<long>, times array<long>"


def byte_characters() -> dict[str, int]:
    """The characters with which byte-level vocabularies write the 256 bytes.

    Printable ones stand for themselves, the others for characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """Encodes with a byte-level byte-pair tokenizer, given as the content of its JSON file.

    Merges are applied by the rank of the token they make.  That equals the
    file's order of merges only if identifiers rise with it, which is checked.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken

        model, as_byte = json.loads(tokenizer_json), byte_characters()
        special = {t["content"] for t in model["added_tokens"] if t["special"]}
        vocabulary = model["model"]["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
        made = [vocabulary[left + right] for left, right in pairs]
        if any(a >= b for a, b in zip(made, made[1:])):
            raise ValueError("the tokenizer's identifiers don't follow the order of its merges")
        ranks = {bytes(as_byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.spelled = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.spelled[i] = token
        self._encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(text) for text in texts]


class PieceTokens:
    """Encodes with a SentencePiece model that adds a blank before each text, given as the content of its file."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.spelled = [
            bytes([int(piece[3:5], 16)]) if self._processor.is_byte(i) else piece.replace("▁", " ").encode()
            for i in range(self._processor.get_piece_size()) for piece in [self._processor.id_to_piece(i)]]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)


def align_lengths(a: str, b: str) -> list[tuple[bool, int, int, int, int]]:
    """Where two lists of tokens over the same bytes meet; the lists are given as one character for each token's length.

    Returns stretches ``(one_to_one, i, to_i, j, to_j)`` that cover both: a run
    of one-to-one groups, or one group.
    """
    found, i, j, n = [], 0, 0, len(a)
    while i < n:
        from_i, from_j = i, j
        if a[i] == b[j]:
            i, j, length = i + 1, j + 1, 2
            while i < n and a[i : i + length] == b[j : j + length]:
                i, j, length = i + length, j + length, 2 * length
            while length > 1:  # the first difference lies within this length
                length >>= 1
                if a[i : i + length] == b[j : j + length]:
                    i, j = i + length, j + length
            if i >= n:
                found.append((True, from_i, n, from_j, len(b)))
                break
            found.append((True, from_i, i, from_j, j))
            from_i, from_j = i, j
        ahead = ord(a[i]) - ord(b[j])
        while ahead:
            if ahead < 0:
                i += 1
                ahead += ord(a[i])
            else:
                j += 1
                ahead -= ord(b[j])
        i, j = i + 1, j + 1
        found.append((False, from_i, i, from_j, j))
    return found


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens.

    Neither tokenizer joins a blank to a word before it, so tokens of both end
    there, and what is found for a word holds wherever it stands.  For the
    byte-level one this follows from how it splits texts; for the other it is
    checked that no piece holds a blank behind other characters, and that white
    space is kept as it is.  New words are aligned together, as one long text.
    """

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self.a, self.b = ByteTokens(tokenizer_json), PieceTokens(piece_model)
        self._a_lengths, self._b_lengths = ([chr(len(x)) for x in tokens.spelled] for tokens in (self.a, self.b))
        self._a_open, self._b_names = [f"{i}|" for i in range(len(self.a.spelled))], [*map(str, range(len(self.b.spelled)))]
        self._by_words = all(b" " not in piece.lstrip(b" ") for piece in self.b.spelled) and self._spelled(" a  b \n c ") is not None
        self._known: dict[str, tuple | None] = {}

    def _spelled(self, text: str) -> bytes | None:
        data = text.encode()
        return data if b"".join(map(self.b.spelled.__getitem__, self.b.encode([text[1:]])[0])) == data else None

    def _words(self, text: str) -> list[str]:
        if not self._by_words:
            return [text]
        if "\0" in text or any(before in text for before in _BLANK_AFTER_BLANK):
            words = _WORD_START.split(text)
        else:
            words = text.replace(" ", "\0 ").split("\0")[1:]
        if len(words) > 1 and words[-1] == " ":
            words[-2:] = [words[-2] + " "]
        return words

    def _learn(self, words: list[str]) -> Iterator[tuple | None]:
        """For each word: its numbers of tokens, its groups and its links (in 8 bytes each); None if it isn't spelled byte for byte.

        Links of a group that has too many to list come counted, in a dictionary.
        """
        a, b = self.a.encode(words), self.b.encode([word[1:] for word in words])
        whole = [b"".join(map(self.a.spelled.__getitem__, x)) == word.encode() == b"".join(map(self.b.spelled.__getitem__, y))
                 for word, x, y in zip(words, a, b)]
        a, b = ([x if good else [] for x, good in zip(tokens, whole)] for tokens in (a, b))
        n_a, n_b = [*map(len, a)], [*map(len, b)]
        a, b = [*chain.from_iterable(a)], [*chain.from_iterable(b)]
        a_open, b_names = [*map(self._a_open.__getitem__, a)], [*map(self._b_names.__getitem__, b)]
        groups, ends, sizes, left, right, counted = [], [], [], [], [], {}
        for one_to_one, i, to_i, j, to_j in align_lengths("".join(map(self._a_lengths.__getitem__, a)), "".join(map(self._b_lengths.__getitem__, b))):
            ours, theirs = a[i:to_i], b[j:to_j]
            if one_to_one:
                groups += map(add, a_open[i:to_i], b_names[j:to_j])
                ends += range(i + 1, to_i + 1)
                sizes += [1] * (to_i - i)
                left += ours
                right += theirs
                continue
            groups.append("".join(a_open[i:to_i]).replace("|", ",", to_i - i - 1) + ",".join(b_names[j:to_j]))
            ends.append(to_i)
            if len(ours) * len(theirs) > _MANY:
                others = Counter(theirs).items()
                counted[to_i] = {x << 32 | y: n * m for x, n in Counter(ours).items() for y, m in others}
                sizes.append(0)
                continue
            for x in ours:
                left += [x] * len(theirs)
            right += theirs * len(ours)
            sizes.append(len(ours) * len(theirs))
        links = (np.array(left, np.int64) << 32 | np.array(right, np.int64)).tobytes()
        word_ends = np.cumsum(n_a)
        group_ends = np.searchsorted(np.array(ends, np.int64), word_ends, "right")
        link_ends = (8 * np.cumsum([0, *sizes]))[group_ends].tolist()
        many = {}
        for end, pairs in counted.items():
            many.setdefault(int(np.searchsorted(word_ends, end)), Counter()).update(pairs)
        g = link = 0
        for word, (good, to_g, to_link) in enumerate(zip(whole, group_ends.tolist(), link_ends)):
            yield (n_a[word], n_b[word], ";".join(groups[g:to_g]), links[link:to_link], many.get(word)) if good else None
            g, link = to_g, to_link

    def align(self, texts: list[str | None]) -> list[tuple]:
        """A row of ``_COLUMNS`` for each text; ``links`` holds ``a << 32 | b`` for each linked pair of identifiers, once."""
        split = [self._words(f" {text}") if text else [] for text in texts]
        words = {word for part in split for word in part}
        fresh = [word for word in words if word not in self._known]
        if len(self._known) + len(fresh) > REMEMBERED:
            self._known, fresh = {}, [*words]
        self._known.update(zip(fresh, self._learn(fresh)))
        rows = [self._join([*map(self._known.__getitem__, part)]) for part in split]
        for word in fresh:
            if len(word) > LONGEST_REMEMBERED:
                del self._known[word]
        return rows

    @staticmethod
    def _join(words: list[tuple | None]) -> tuple:
        if not words or None in words:
            return 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        n_a, n_b, groups, links, counted = zip(*words)
        links, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
        if any(counted):
            total = Counter(dict(zip(links.tolist(), times.tolist())))
            for pairs in filter(None, counted):
                total.update(pairs)
            links, times = np.array(sorted(total.items()), np.int64).T
        groups = ";".join(groups)
        return sum(n_a), sum(n_b), groups.count(";") + 1, int(times.sum()), groups, links, times


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    return Aligner(tokenizer_json, piece_model)


def align_tokens(spark: SparkSession, docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """The tokens of every text by a byte-level tokenizer (A) and a SentencePiece model (B), aligned.

    The arguments are the contents of the tokenizers' files.  Returns ``doc_id``
    and, for each row of ``docs``: the numbers of tokens ``n_a`` and ``n_b``, of
    groups and of links (pairs of tokens in one group); ``groups`` such as
    ``5,6|9;7|1`` (identifiers of A, then of B); and ``links``, each linked pair
    of identifiers once as ``a << 32 | b``, with its number of ``times``.

    A text that is null or empty, or that a tokenizer doesn't spell byte for
    byte with one blank before it, has no tokens: zeros and empty lists.  Repeated
    rows each get their result; other columns play no part.
    """
    shared = spark.sparkContext.broadcast((tokenizer_json, piece_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            for begin in range(0, len(batch), 128):
                part = batch.slice(begin, 128)
                rows = aligner.align(part.column(1).to_pylist())
                n_a, n_b, n_groups, n_links, groups, links, times = zip(*rows)
                starts = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
                lists = [pa.ListArray.from_arrays(starts, pa.array(np.concatenate(x))) for x in (links, times)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n_a, pa.int32()), pa.array(n_b, pa.int32()), pa.array(n_groups, pa.int32()),
                     pa.array(n_links, pa.int64()), pa.array(groups), *lists],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, {_COLUMNS}")


def score_links(aligned: DataFrame, steps: Steps) -> DataFrame:
    """Add to ``aligned`` how usual each document's links are in the whole corpus.

    A pair's count is the number of documents that link it.  ``count_sum`` adds
    it up over a document's links; ``n_best`` is how many of them have the
    highest count of all pairs with their identifier of A.  ``groups_sha256`` is
    the digest of ``groups``, empty without tokens, and replaces it.
    """
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
    rows = aligned.select("*", digest.alias("groups_sha256"), F.monotonically_increasing_id().alias("row")).drop("groups")
    # Sorted identifiers compress well with zstd, and not at all with the default.
    rows.write.option("compression", "zstd").parquet(steps.path("aligned"))
    rows = steps.read("aligned")
    counts = steps.step(
        rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("documents")), "counts")
    a = F.shiftright("link", 32).alias("a")
    highest = counts.groupBy(a).agg(F.max("documents").alias("highest"))
    judged = steps.step(
        counts.select("link", "documents", a).join(highest, "a").select("link", "documents", (F.col("documents") == F.col("highest")).alias("best")),
        "judged")
    each = rows.select("row", F.explode(F.arrays_zip("links", "times")).alias("pair")).select("row", "pair.links", "pair.times")
    sums = each.join(broadcast_bounded(judged, judged.count()), each["links"] == judged["link"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return rows.drop("links", "times").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def read_tokenizers(folder: str | None = None, byte_level: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model") -> tuple[str, bytes]:
    """The contents of both tokenizer files in ``folder`` (default: ``TOKENIZER_DIR``)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, byte_level), encoding="utf-8") as one, open(os.path.join(folder, pieces), "rb") as other:
        return one.read(), other.read()


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    aligned = align_tokens(spark, corpus_table(spark, folder, "documents"), *read_tokenizers())
    scored = score_links(aligned, Steps(spark, job="alignment"))
    whole = [F.col(c).cast("long").alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return scored.select("doc_id", *whole, "groups_sha256")
