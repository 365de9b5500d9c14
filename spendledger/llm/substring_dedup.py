"""Removing long word sequences that an earlier document already holds, by recompression.

Recompression rewrites a word sequence in rounds.  A round first names every
run of one repeated symbol, then names pairs of neighbours: each symbol is
either a left or a right one, and a left symbol followed by a right one becomes
a new symbol.  Names are made from content, so they are global: all tasks give
equal sequences equal names without an exchange.

What becomes of a symbol depends on its neighbours only.  Each symbol therefore
carries the stretch of words that decided it, its context.  If the context lies
inside a repeated sequence, every copy of the sequence holds the same symbol.
Spark counts these shared symbols over all documents.  A sequence whose symbol
occurs once has no copy, and the others are verified word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendledger.llm.repeats import MULTIPLIER, PLACE_BITS, anchors, covered, mark_repeats, scramble, text_bytes, with_marks
from spendledger.llm.tables import corpus_table

MIN_WORDS = 13

# Rounds of recompression; after more, few symbols are decided within a window of 13 words.
ROUNDS = 2

# Bytes that separate words: space, tab, line feed, vertical tab, form feed and carriage return.
_SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_BYTE_VALUES = scramble(scramble(np.arange(1001, 1257, dtype=np.uint64) * MULTIPLIER))

# An alphabet without case and punctuation: ASCII letters in lower case, and other ASCII signs but digits as blanks.
PLAIN = np.array([ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)] + list(range(128, 256)), np.uint8)

# Bytes turned into words at a time.
_PIECE = 1 << 19


def _piece_end(values: np.ndarray, begin: int) -> int:
    """Where a piece of about ``_PIECE`` bytes can end without cutting a word."""
    end, reach = begin, _PIECE
    while end + reach < len(values):
        spaces = np.flatnonzero(_SPACES[values[end : end + reach]])
        if len(spaces):
            return end + int(spaces[-1]) + 1
        end += reach
    return len(values)


def text_words(texts: pa.Array, alphabet: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit value for every word of a text column, and the index of each text's first word.

    ``alphabet`` gives the byte to read instead of each byte.
    """
    values, offsets = text_bytes(texts)
    if alphabet is not None:
        values = alphabet[values]
    words, starts, begin = [], [], 0
    while begin < len(values):
        end = _piece_end(values, begin)
        piece = values[begin:end]
        inner = ~_SPACES[piece]
        opens = inner.copy()
        opens[1:] &= ~inner[:-1]
        here = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)] - begin
        opens[here] = inner[here]  # texts follow each other without a space between
        at = np.flatnonzero(inner)
        first = np.flatnonzero(opens[at])
        if len(first):
            place = np.arange(len(at)) - np.repeat(first, np.diff(np.r_[first, len(at)]))
            powers = np.full(int(place.max()) + 1, MULTIPLIER)
            powers[0] = 1
            words.append(scramble(np.add.reduceat(_BYTE_VALUES[piece[at]] * np.cumprod(powers)[place], first)))
            starts.append(at[first] + begin)
        begin = end
    if not words:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(words), np.searchsorted(np.concatenate(starts), offsets)


def recompress(words: np.ndarray, rounds: int = ROUNDS):
    """Yield (names, low, high) of all symbols after each round; words ``low`` to ``high`` decided a symbol.

    A symbol decided by what lies outside ``words`` has a context that no window can hold.
    """
    n = len(words)
    outside = np.int64(1 << 40)
    names, low = words, np.arange(n)
    high = low + 1
    yield names, low, high
    for level in range(1, rounds + 1):
        # Runs: whether a symbol stands alone depends on both neighbours.
        first = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
        last = np.r_[first[1:], len(names)] - 1
        count = (last - first + 1).astype(np.uint64)
        names = np.where(count > 1, scramble(names[first] * MULTIPLIER + count), names[first])
        low, high = (np.minimum(np.r_[-outside, low[last[:-1]]], low[first]),
                     np.maximum(np.r_[high[first[1:]], outside], high[last]))
        # Pairs: each round deals the symbols to left and right anew.
        right = (scramble(names + np.uint64(level)) & np.uint64(1)).astype(bool)
        joined = np.flatnonzero(~right[:-1] & right[1:])
        # A left symbol stays alone because of what follows it, a right one because of what precedes it.
        wide_low = np.where(right, np.minimum(np.r_[-outside, low[:-1]], low), low)
        wide_high = np.where(right, high, np.maximum(np.r_[high[1:], outside], high))
        wide_low[joined], wide_high[joined] = low[joined], np.maximum(high[joined], high[joined + 1])
        wide_low[joined] = np.minimum(low[joined], low[joined + 1])
        pairs = scramble(names[joined] * MULTIPLIER + names[joined + 1])
        names = names.copy()
        names[joined] = pairs
        keep = np.ones(len(names), bool)
        keep[joined + 1] = False
        names, low, high = names[keep], wide_low[keep], wide_high[keep]
        yield names, low, high


def sequence_names(words: np.ndarray, length: int) -> np.ndarray:
    """One name for every ``length`` words in a row."""
    names, width = words, 1
    while width < length:
        step = min(width, length - width)
        names = scramble(names[:-step] * MULTIPLIER + names[step:])
        width += step
    return names


def symbol_windows(length: int):
    """Names windows of ``length`` words; a symbol decided within the window is the anchor."""
    # Contexts long enough to be rare and short enough to serve many windows come first, single words last.
    usual = range(3, max(3, length // 2) + 1)

    def name(words: np.ndarray, fine: bool) -> tuple[np.ndarray, np.ndarray]:
        names = sequence_names(words, length)
        if fine:
            width = max(1, length * 3 // 4)
            return anchors(sequence_names(words, width), length - width + 1), names
        powers = np.full(len(words) + 1, MULTIPLIER)
        powers[0] = 1
        inverse = np.full(len(words) + 1, np.uint64(pow(int(MULTIPLIER), -1, 1 << 64)))
        inverse[0] = 1
        sums = np.r_[np.uint64(0), np.cumsum(words * np.cumprod(powers)[:-1])]
        inverse = np.cumprod(inverse)

        first, *later = recompress(words)
        symbols, low, high = (np.concatenate(part) for part in zip(*later))
        size = high - low
        common = (size >= usual[0]) & (size <= usual[-1])
        best = np.zeros(len(names), np.uint64)
        for group in ((symbols[pick], low[pick], high[pick]) for pick in (common, ~common & (size <= length))):
            _offer(best, *group, length, sums, inverse)
            if best.all():
                return best, names
        _offer(best, *first, length, sums, inverse)
        return best, names

    return name


def _offer(best: np.ndarray, symbols, low, high, length: int, sums: np.ndarray, inverse: np.ndarray) -> None:
    """Give windows without an anchor the symbol of the greatest rank whose context they hold."""
    content = scramble((sums[high] - sums[low]) * inverse[low] + symbols)
    rank = (content >> PLACE_BITS << PLACE_BITS) | low.astype(np.uint64)
    spare, found = length - (high - low), np.zeros_like(best)
    for back in range(length):
        holds = (spare >= back) & (low >= back) & (low - back < len(best))
        np.maximum.at(found, low[holds] - back, rank[holds])
    np.copyto(best, found, where=best == 0)


def remove_repeated_words(spark: SparkSession, docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Cut every word covered by ``min_words`` words in a row that a document with a smaller ``doc_id`` also holds.

    Sequences are judged on the input, within one document each, so the first
    document that holds a passage keeps it, as do repeats within one document.
    Words are separated by ASCII white space and compared as they are.  Adds
    ``spans`` (removed stretches as start and end word) and ``kept`` (the other
    words, joined by one space), replacing columns of these names.  A null text
    has no words.  Documents without ``doc_id`` count as the last ones, and
    documents that share one keep what only they share.  An empty table gives
    an empty result.
    """
    marks = mark_repeats(spark, docs, min_words, text_words, symbol_windows(min_words), True, "sequences")

    @F.arrow_udf("struct<spans: array<struct<start: long, end: long>>, kept: string, n_words: long>")
    def cut(text: pa.Array, marks: pa.Array) -> pa.Array:
        rows = []
        for content, found in zip(text, marks):
            words = content.as_py().encode().split()
            spans = covered(found.as_py(), min_words)
            edges = [0, *(edge for span in spans for edge in span), len(words)]
            kept = [word for a, b in zip(edges[::2], edges[1::2]) for word in words[a:b]]
            rows.append({"spans": [{"start": a, "end": b} for a, b in spans], "kept": b" ".join(kept).decode(),
                         "n_words": len(words)})
        return pa.array(rows, pa.struct([
            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ("kept", pa.string()), ("n_words", pa.int64())]))

    found = with_marks(docs.drop("spans", "kept", "n_words"), marks)
    return found.withColumn("_cut", cut(F.coalesce("text", F.lit("")), "_marks")).select(
        *[found[c] for c in found.columns if c != "_marks"], "_cut.*")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats sequences of 13 words of earlier ones, and what is left."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return remove_repeated_words(spark, docs).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
