"""Access to the ledger tables stored as Parquet under one folder.

A table ``name`` is read from ``<folder>/<name>.parquet`` when that path
exists, else from ``<folder>/<name>``.  Reads are lazy: column pruning and
filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER_TABLES = (
    "subscriptions",
    "usage_uploads",
    "usage_lines",
    "status_reports",
    "desired_states",
    "persistence_log",
    "approvals",
    "allocations",
    "funding_lines",
    "recoveries",
    "ledger_requests",
    "notices",
)


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath))


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    candidate = f"{folder.rstrip('/')}/{name}.parquet"
    if path_exists(spark, candidate):
        return candidate
    return f"{folder.rstrip('/')}/{name}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Full typed scan of one ledger table."""
    return spark.read.parquet(table_path(spark, folder, name))


class Tables:
    """Lazily loaded ledger tables of one folder, by attribute or by name."""

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder", "count"):
            raise AttributeError(name)
        return self[name]

    def count(self, name: str) -> int:
        """Rows of a table."""
        return self[name].count()

    def replaced(self, **frames: DataFrame) -> "Tables":
        """A view of the same folder with some tables replaced by given frames."""
        merged = dict(self._cache)
        merged.update(frames)
        return Tables(self.spark, self.folder, merged)
