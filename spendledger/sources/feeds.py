"""Readers for the JSON feeds that collectors push: usage uploads and status uploads.

A usage upload is a JSON document with ``start_date``, ``end_date`` and
``usage_list`` (an array of line items); a status upload has
``status_list`` (an array of subscription reports with their role
assignments).  Both are read with explicit schemas; malformed documents are
kept in a corrupt-record column and returned as rejects instead of failing
the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendledger.functions.text import clean_roles, clean_text
from spendledger.operators.usage import classify_usage_lines
from spendledger.schemas import ROLES, USAGE_LINE

CORRUPT = "_corrupt_record"

_LINE_FIELDS = T.StructType([f for f in USAGE_LINE.fields if f.name != "upload_id"])

USAGE_UPLOAD_DOCUMENT = T.StructType([
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("usage_list", T.ArrayType(_LINE_FIELDS)),
    T.StructField(CORRUPT, T.StringType()),
])

STATUS_UPLOAD_DOCUMENT = T.StructType([
    T.StructField("status_list", T.ArrayType(T.StructType([
        T.StructField("subscription_id", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("role_assignments", ROLES),
    ]))),
    T.StructField(CORRUPT, T.StringType()),
])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(path)
        .withColumn("source_file", F.input_file_name())
    )


def read_usage_feed(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(lines, rejects) from usage upload documents.

    Lines carry the declared range of their document and ``source_file``;
    rejects are whole malformed documents (``reason`` = malformed) and lines
    missing a required field (``reason`` = that field).
    """
    docs = _read(spark, path, USAGE_UPLOAD_DOCUMENT).cache()
    malformed = docs.filter(F.col(CORRUPT).isNotNull()).select(
        "source_file", F.col(CORRUPT).alias("record"), F.lit("malformed").alias("reason")
    )
    lines = docs.filter(F.col(CORRUPT).isNull()).select(
        "source_file", "start_date", "end_date", F.inline(F.coalesce("usage_list", F.array().cast(T.ArrayType(_LINE_FIELDS))))
    )
    classified = classify_usage_lines(lines)
    missing = classified.filter(~F.col("valid")).select(
        "source_file", F.to_json(F.struct(*_LINE_FIELDS.fieldNames())).alias("record"), F.col("reject_reason").alias("reason")
    )
    return classified.filter("valid").drop("valid", "reject_reason"), malformed.unionByName(missing)


def read_status_feed(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(reports, rejects) from status upload documents, with every U+0000 replaced by NUL."""
    docs = _read(spark, path, STATUS_UPLOAD_DOCUMENT).cache()
    malformed = docs.filter(F.col(CORRUPT).isNotNull()).select(
        "source_file", F.col(CORRUPT).alias("record"), F.lit("malformed").alias("reason")
    )
    reports = docs.filter(F.col(CORRUPT).isNull()).select("source_file", F.inline(F.coalesce("status_list", F.array()))).select(
        "source_file",
        clean_text("subscription_id").alias("subscription_id"),
        clean_text("display_name").alias("display_name"),
        clean_text("state").alias("state"),
        clean_roles("role_assignments").alias("role_assignments"),
    )
    return reports, malformed
