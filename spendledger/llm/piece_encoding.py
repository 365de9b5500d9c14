"""SentencePiece encoding as a shortest path through a weighted transducer.

The transducer is compiled from a model: a normaliser that writes blanks as
``▁``, one arc for every piece, and arcs that spell characters without a piece
in bytes.  Composed with a text, it gives a lattice of all ways to cut the text
into pieces; the encoding is the path of least total weight.

In a unigram model, an arc weighs what its piece's score says.  A byte-pair
model has no weights of its own, it merges neighbours by rank.  But a sequence
of pieces is what merging gives exactly if every two neighbours, merged by
themselves, stay apart.  So there an arc is free after a piece that it stays
apart from, and infinitely heavy after any other.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from spendledger.llm.tables import corpus_table

BLANK = "▁"

# Stretches of text whose pieces a Python worker remembers, and their greatest length.
REMEMBERED = 250_000
LONGEST_REMEMBERED = 64

# Rows encoded or decoded at a time.
PART_ROWS = 256

# How much more than the heaviest piece a character without a piece weighs.
UNKNOWN_WEIGHT = 10.0

_MERGES = sentencepiece_model_pb2.TrainerSpec.BPE
_PIECE = sentencepiece_model_pb2.ModelProto.SentencePiece


class PieceTransducer:
    """A compiled model that turns texts into piece ids and back."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that replace characters or mark word ends aren't supported")
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.merges = proto.trainer_spec.model_type == _MERGES
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.unknown = 0
        self.bytes: dict[int, int] = {}
        self.spelled: list[bytes] = []
        for i, piece in enumerate(proto.pieces):
            spelled = b""
            if piece.type == _PIECE.NORMAL:
                self.ids[piece.piece], self.scores[piece.piece] = i, piece.score
                spelled = piece.piece.replace(BLANK, " ").encode()
            elif piece.type == _PIECE.BYTE:
                value = int(piece.piece[1:-1], 16)
                self.bytes[value], spelled = i, bytes([value])
            elif piece.type == _PIECE.UNKNOWN:
                self.unknown, spelled = i, " ⁇ ".encode()
            elif piece.type != _PIECE.CONTROL:
                raise ValueError(f"pieces like {piece.piece!r} aren't supported")
            self.spelled.append(spelled)
        # States of the transducer: the next one for each character, and under "" the piece that ends here.
        self.start: dict = {}
        for piece in self.ids:
            state = self.start
            for character in piece:
                state = state.setdefault(character, {})
            state[""] = piece
        self.longest = max(map(len, self.ids), default=1)
        self.heaviest = UNKNOWN_WEIGHT - min(self.scores.values(), default=0.0)
        # A text can be cut before each blank that no piece goes across.
        crossed = any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in self.ids)
        self.stretches = re.compile("(?s).+" if crossed else f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
        self.known: dict[str, bytes] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.joined: dict[str, tuple[str, str] | None] = {}

    def normalise(self, text: str) -> str:
        if self.squeeze:
            text = re.sub(" +", " ", text.strip(" "))
        if text and self.prefix:
            text = " " + text
        return text.replace(" ", BLANK)

    def merged(self, text: str, least: int = 1) -> list[str]:
        """Merge the neighbours with the best score, the first of equals, until none can be merged or ``least`` are left."""
        parts, scores = list(text), self.scores
        while len(parts) > least:
            best, at = max((scores.get(a + b, -inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == -inf:
                break
            parts[-at : 2 - at] = ["".join(parts[-at : 2 - at])]
        return parts

    def halves(self, piece: str) -> tuple[str, str] | None:
        """What the last merge of a piece joins, if better merges made both; none for pieces that merging never gives."""
        if piece not in self.joined:
            parts = self.merged(piece, 2)
            good = len(parts) == 2 and all(len(x) == 1 or self.scores[x] > self.scores[piece] for x in parts)
            self.joined[piece] = tuple(parts) if good and piece in self.ids else None
        return self.joined[piece]

    def stay_apart(self, before: str, piece: str) -> bool:
        key = (before, piece)
        found = self.apart.get(key)
        if found is None:
            if len(self.apart) > REMEMBERED:
                self.apart.clear()
            found = self.apart[key] = self._stay_apart(before, piece)
        return found

    def _stay_apart(self, before: str, piece: str) -> bool:
        """Whether merging ``before`` and ``piece`` as one text gives these two.

        Undoes the merges next to the border, the last one first.  A merge
        across the border must never have been the better choice.
        """
        left, right, done, wins_ties = before, piece, -inf, False
        while left:
            across = self.scores.get(left + right, -inf)
            if across > done or (across == done > -inf and wins_ties):
                return False
            if len(left) == len(right) == 1:
                return True
            of_left, of_right = (self.scores[x] if len(x) > 1 else inf for x in (left, right))
            halves = self.halves(right if of_right <= of_left else left)
            if halves is None:
                break
            if of_right <= of_left:
                right, done, wins_ties = halves[0], of_right, True
            else:
                left, done, wins_ties = halves[1], of_left, False
        return self.merged(before + piece) == ([before, piece] if before else [piece])

    def arcs(self, text: str, start: int) -> list[str]:
        """The pieces that begin at ``start``, the shortest first; a single character is always one."""
        state, found = self.start, []
        for character in text[start : start + self.longest]:
            state = state.get(character)
            if state is None:
                break
            if "" in state:
                found.append(state[""])
        if not found or len(found[0]) > 1:
            found.insert(0, text[start])
        return found

    def shortest_path(self, text: str) -> list[str]:
        """The pieces on the path of least weight."""
        return self._free_path(text) if self.merges else self._lightest_path(text)

    def _free_path(self, text: str) -> list[str]:
        """The only path without an infinitely heavy arc, found depth first with the longest pieces first.

        What merging makes of the text up to a place is unique, so a place from
        which no free arc leads on need not be tried again.
        """
        pieces: list[str] = []
        ahead: list[list[str]] = []
        start, before, dead, apart = 0, "", set(), self.apart
        while start < len(text):
            if len(ahead) == len(pieces):
                ahead.append(self.arcs(text, start))
            untried = ahead[-1]
            while untried:
                piece = untried.pop()
                free = apart.get((before, piece))
                if (free or free is None and self.stay_apart(before, piece)) and start + len(piece) not in dead:
                    pieces.append(piece)
                    start, before = start + len(piece), piece
                    break
            else:
                dead.add(start)
                ahead.pop()
                start -= len(pieces.pop())
                before = pieces[-1] if pieces else ""
        return pieces

    def _lightest_path(self, text: str) -> list[str]:
        weight: list[float] = [0.0] + [inf] * len(text)
        last = [""] * (len(text) + 1)
        for start in range(len(text)):
            for piece in self.arcs(text, start):
                end, total = start + len(piece), weight[start] - self.scores.get(piece, -self.heaviest)
                if total < weight[end]:
                    weight[end], last[end] = total, piece
        pieces, end = [], len(text)
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def _ids(self, stretch: str) -> bytes:
        ids: list[int] = []
        for piece in self.shortest_path(stretch):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.bytes:
                ids += [self.bytes[b] for b in piece.encode()]
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """The piece ids of a text as 32-bit integers."""
        known, ids = self.known, []
        for stretch in self.stretches.findall(self.normalise(text)):
            found = known.get(stretch)
            if found is None:
                found = self._ids(stretch)
                if len(stretch) <= LONGEST_REMEMBERED:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[stretch] = found
            ids.append(found)
        return b"".join(ids)

    def decode(self, ids: np.ndarray) -> str:
        """The text that piece ids spell; bytes that form no character become U+FFFD."""
        spelled = b"".join(map(self.spelled.__getitem__, ids.tolist()))
        if self.prefix and spelled.startswith(b" "):
            spelled = spelled[1:]
        return spelled.decode(errors="replace")


@lru_cache(maxsize=2)
def _compiled(model: bytes) -> PieceTransducer:
    """The transducer of a Python worker, which keeps what it remembers from task to task."""
    return PieceTransducer(model)


def _in_parts(column: pa.Array, work: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``work`` to some rows at a time, so that Python objects for a whole batch never exist together."""
    done = pa.concat_arrays([work(column.slice(begin, PART_ROWS)) for begin in range(0, max(len(column), 1), PART_ROWS)])
    pa.default_memory_pool().release_unused()
    return done


def _encoded(transducer: PieceTransducer, texts: list[str]) -> tuple[pa.Array, list[bytes]]:
    ids = [transducer.encode(text) for text in texts]
    ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32))), ids


def encode_pieces(spark: SparkSession, docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``piece_ids``, the encoding of ``text`` under a SentencePiece model (a file's content).

    Null and empty texts have no pieces.  A column of that name is replaced.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        transducer = _compiled(shared.value)
        return _in_parts(texts, lambda some: _encoded(transducer, some.to_pylist())[0])

    return docs.withColumn("piece_ids", encode(F.coalesce("text", F.lit(""))))


def encode_restorably(spark: SparkSession, docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``piece_ids`` like ``encode_pieces``, and ``restored``: whether decoding them gives the text again.

    Each text is decoded right after it is encoded, so that neither work nor
    texts are doubled.  A null text counts as empty.  Columns of these names are replaced.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<piece_ids: array<int>, restored: boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        transducer = _compiled(shared.value)

        def part(some: pa.Array) -> pa.Array:
            texts = some.to_pylist()
            lists, ids = _encoded(transducer, texts)
            restored = [transducer.decode(np.frombuffer(i, np.int32)) == text for i, text in zip(ids, texts)]
            return pa.StructArray.from_arrays([lists, pa.array(restored, pa.bool_())], ["piece_ids", "restored"])

        return _in_parts(texts, part)

    docs = docs.drop("piece_ids", "restored")
    return docs.withColumn("_pieces", encode(F.coalesce("text", F.lit("")))).select(*[docs[c] for c in docs.columns], "_pieces.*")


def decode_pieces(spark: SparkSession, encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text that ``piece_ids`` spell (null: none).  A column of that name is replaced."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        transducer = _compiled(shared.value)
        return _in_parts(ids, lambda some: pa.array(
            [transducer.decode(i.values.to_numpy()) if i.is_valid else None for i in some], pa.string()))

    return encoded.withColumn("decoded", decode("piece_ids"))


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default, the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def piece_encodings(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether they spell its text again."""
    encoded = encode_restorably(spark, corpus_table(spark, folder, "documents").select("doc_id", "text"), read_model(model))
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "restored")
