"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendledger.llm.tables import corpus_table

# n-grams of one to three characters are hashed to this many features.
FEATURE_BITS = 16
LONGEST_GRAM = 3

# Added to every feature's count, so that an unseen n-gram is unlikely, not impossible.
SMOOTHING = 0.5

# What a text without letters is taken for.
UNDETERMINED = "und"

# Characters scored at a time.
_BLOCK = 1 << 17

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and the log probability of every feature (rows) in each of them (columns)."""

    languages: list[str]
    log_prior: np.ndarray
    log_features: np.ndarray


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _blocks(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Index of the text, first feature, and features of pieces of texts, many texts at a time.

    No n-gram joins two texts.  A text too long
    for one block is cut; the n-grams across the cut count with the first piece.
    """
    pieces, of, size = [], [], 0
    for i, text in enumerate(texts):
        text = text.lower()
        for begin in range(0, max(len(text), 1), _BLOCK):
            end = begin + _BLOCK
            pieces.append(text[begin:end])
            of.append(i)
            size += len(pieces[-1])
            if size >= _BLOCK:
                yield np.array(of), *_features(pieces, text[end : end + LONGEST_GRAM - 1])
                pieces, of, size = [], [], 0
    if pieces:
        yield np.array(of), *_features(pieces)


def _features(pieces: list[str], ahead: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Where each piece's features begin, and the features as a matrix with a row for each character and for the end of a text.

    ``ahead`` is what follows the last piece in its text.
    """
    blanks = " " * LONGEST_GRAM
    after = ahead.ljust(LONGEST_GRAM - 1) if ahead else blanks
    codes = np.frombuffer((blanks.join(pieces) + after).encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(codes) - LONGEST_GRAM + 1
    grams, rows = np.zeros(n, np.uint32), []
    for size in range(LONGEST_GRAM):
        grams = (grams ^ codes[size : size + n]) * _FACTORS[size]
        rows.append((grams ^ (grams >> np.uint32(15))) * _FACTORS[0] >> np.uint32(32 - FEATURE_BITS))
    starts = np.cumsum([0, *(len(p) + 1 for p in pieces[:-1])])
    # From the second blank after a text on, n-grams reach into the next one.
    reaching = np.cumsum([len(p) + len(blanks) for p in pieces[:-1]], dtype=int)[:, None] - np.arange(1, LONGEST_GRAM)
    return starts, np.delete(np.stack(rows, axis=1), reaching.ravel(), axis=0)


def learn_languages(docs: DataFrame, language: str = "lang") -> LanguageModel:
    """Count the n-grams of every text whose ``language`` is not null.

    Each task adds up its own texts, and Spark adds up the tasks.  What reaches
    the driver is one number for each feature and language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for of, starts, features in _blocks([t or "" for t in batch.column(0).to_pylist()]):
                ends = np.r_[starts[1:], len(features)]
                for name in set(names[of]):
                    own = np.concatenate([features[a:b] for i, a, b in zip(of, starts, ends) if names[i] == name])
                    found = np.bincount(own.ravel(), minlength=1 << FEATURE_BITS)
                    totals[name] = totals.get(name, 0) + found
            for name in names:
                totals.setdefault(f"\0{name}", np.zeros(1, np.int64))[0] += 1
        for name, found in totals.items():
            seen = np.flatnonzero(found)
            is_prior = name.startswith("\0")
            yield pa.RecordBatch.from_arrays(
                [pa.array([name.removeprefix("\0")] * len(seen)), pa.array(seen.astype(np.int32) - is_prior),
                 pa.array(found[seen])], ["language", "feature", "n"])

    labelled = docs.filter(F.col(language).isNotNull()).select("text", F.col(language).cast("string"))
    rows = labelled.mapInArrow(count, "language string, feature int, n long").groupBy("language", "feature").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["language"].unique())
    counts = np.zeros((len(languages), (1 << FEATURE_BITS) + 1))  # the last column counts texts
    counts[np.searchsorted(languages, rows["language"]), rows["feature"]] = rows["n"]
    features = counts[:, :-1] + SMOOTHING
    return LanguageModel(
        languages, np.log(counts[:, -1] / max(counts[:, -1].sum(), 1)),
        np.ascontiguousarray(np.log(features / features.sum(axis=1, keepdims=True)).T.astype(np.float32)))


def predict_languages(spark: SparkSession, docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language, judging by ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model has no language.  Of equally likely languages the first in
    the alphabet is taken.  Columns of these names are replaced, others are kept.
    """
    shared = spark.sparkContext.broadcast(model)  # bounded: one row for each feature, one column for each language

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(column: pa.Array) -> pa.Array:
        model = shared.value
        texts = [t or "" for t in column.to_pylist()]
        if not model.languages:
            return pa.array([{"lang_pred": UNDETERMINED, "score": 0.0}] * len(texts))
        likely = np.tile(model.log_prior, (len(texts), 1))
        for of, starts, features in _blocks(texts):
            by_character = model.log_features[features[:, 0]]
            for gram in range(1, LONGEST_GRAM):
                by_character += model.log_features[features[:, gram]]
            np.add.at(likely, of, np.add.reduceat(by_character, starts, axis=0, dtype=np.float64))
        best = likely.argmax(axis=1)
        score = 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)
        lettered = [has_letter(t) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)], pa.string()),
             pa.array(np.where(lettered, score, 0.0))], ["lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    return docs.withColumn("_language", predict("text")).select(*[docs[c] for c in docs.columns], "_language.*")


def lettered(text: str = "text") -> F.Column:
    """Whether a text has a letter; a null text has none."""

    @F.arrow_udf("boolean")
    def judge(column: pa.Array) -> pa.Array:
        return pa.array([has_letter(t) for t in column.to_pylist()], pa.bool_())

    return judge(text)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: a fifth of them, by the checksum of their identifier, and those without."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model of the labelled documents that are not held out."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.filter(~held_out()))
    return predict_languages(spark, docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
