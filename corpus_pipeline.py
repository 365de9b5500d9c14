"""Turning raw documents into a clean, encoded training corpus, stage by stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendledger.llm.decontamination import remove_leaks
from spendledger.llm.language_id import UNDETERMINED, held_out, learn_languages, lettered, predict_languages
from spendledger.llm.piece_encoding import encode_restorably, read_model
from spendledger.llm.simhash import keep_one_of_each
from spendledger.llm.suffix_dedup import remove_repeated_text
from spendledger.llm.tables import Steps, corpus_table


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, and all columns but the text as one, so that none clashes with what an operator adds."""
    return docs.select("doc_id", "text", F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("document"))


def _unpacked(packed: DataFrame, columns: list[str], *more: Column) -> DataFrame:
    return packed.select(*["text" if c == "text" else F.col("document")[c].alias(c) for c in columns], *more)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language can be told; those whose text is null or has no letter go.

    If no labelled document is there to learn from, every text with a letter
    stays.  Repeated rows stay or go together, and all columns stay as they are.
    """
    model = learn_languages(docs.filter(~held_out()))
    if not model.languages:
        return docs.filter(lettered())
    judged = predict_languages(spark, _packed(docs), model)
    return _unpacked(judged.filter(F.col("lang_pred") != UNDETERMINED), docs.columns)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the least ``doc_id``, with its columns as they are.

    Texts that are null or have no word are alike.  Of repeated rows, or where no
    document of a group has an identifier, any one stays.
    """
    return _unpacked(keep_one_of_each(spark, _packed(docs)), docs.columns)


def no_long_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long byte strings that the corpus holds more than once.

    ``n_chars``, if there, follows the text; other columns, null texts and
    repeated rows stay.
    """
    kept = _unpacked(remove_repeated_text(spark, _packed(docs)), docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def no_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark, with their columns as they are.

    Null and empty texts hold none.  Repeated rows stay or go together.
    """
    return _unpacked(remove_leaks(spark, _packed(docs), corpus_table(spark, sf_dir, "benchmark")), docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with ``piece_ids``, and whether these spell the text again (``restored``).

    Null and empty texts have no pieces.  Columns of these two names are
    replaced, others stay as they are.
    """
    pieces = encode_restorably(spark, _packed(docs), read_model())
    return _unpacked(pieces, [c for c in docs.columns if c not in ("piece_ids", "restored")], F.col("piece_ids"), F.col("restored"))


STAGES = [
    ("language_id", known_language),
    ("simhash_dedup", no_near_duplicates),
    ("suffix_dedup", no_long_repeats),
    ("decontamination", no_benchmark_leaks),
    ("piece_encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a corpus folder, each to what the one before it kept."""
    steps = Steps(spark, job="corpus")
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = steps.step(stage(spark, docs, sf_dir), name)
    return docs
