"""Row numbering, stored tables and amounts at the limits of their precision."""

from pyspark.sql import functions as F

from spendledger.functions.frames import assign_ids
from spendledger.operators.spend import write_usage_statements
from spendledger.sources.tables import read_table


def test_numbering_keeps_every_row_of_a_large_table(spark):
    n = 200_000
    rows = spark.range(n).select(
        F.xxhash64("id").alias("key"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("wide"))
    numbered = assign_ids(rows, 7, ["key"])
    found = numbered.agg(F.count("*"), F.min("id"), F.max("id"), F.count_distinct("id")).first()
    assert tuple(found) == (n, 8, n + 7, n)
    first = [r["key"] for r in numbered.orderBy("id").limit(1000).collect()]
    assert first == sorted(first)


def test_a_file_added_to_a_partition_is_read(spark, tmp_path):
    path = f"{tmp_path}/usage.parquet"
    spark.range(3).withColumn("month", F.lit(1)).write.partitionBy("month").parquet(path)
    assert read_table(spark, str(tmp_path), "usage").count() == 3
    spark.range(2).write.mode("append").parquet(f"{path}/month=1")
    assert read_table(spark, str(tmp_path), "usage").count() == 5


def test_statements_keep_outer_spaces(spark, tmp_path):
    from spendledger.operators.spend import CSV_FIELDS

    row = spark.range(1).select(F.lit("s").alias("subscription_id"), *[F.lit("  x ").alias(c) for c in CSV_FIELDS])
    write_usage_statements(row, f"{tmp_path}/csv")
    text = spark.read.text(f"{tmp_path}/csv").select("value").collect()
    assert '"  x "' in text[1]["value"]
