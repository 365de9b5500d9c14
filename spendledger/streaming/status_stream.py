"""Continuous status-feed ingest.

Status rows arrive as files that may cut through a feed batch.  Each run
lands what is new, exactly once, and then derives the details log, notices
and policy changes from everything landed so far, as the batch ingest does.
Rows of a batch that arrive in a later run therefore take their place in it,
and a notice is due once however often the job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendledger.config import DEFAULT_SETTINGS, LedgerSettings
from spendledger.plans.ingest import apply_status_reports
from spendledger.plans.ledger import Ledger
from spendledger.schemas import STATUS_REPORT
from spendledger.sources.store import Store
from spendledger.sources.tables import Tables
from spendledger.streaming.landing import land, stream_source


def run_status_stream(spark: SparkSession, reports_path: str, store: Store, folder: str,
                      settings: LedgerSettings = DEFAULT_SETTINGS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the status feed (availableNow) and bring the details log and its side tables up to date.

    ``folder`` holds the other ledger tables.  Returns the details log.
    """
    reports = land(spark, reports_path, STATUS_REPORT, store, "status_reports", max_files_per_trigger)
    return apply_status_reports(Ledger(spark, folder, Tables(spark, folder, {"status_reports": reports})), store, settings)


def stream_status_ingest(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Run the status ingest as a stream over the folder's status feed; returns the details log."""
    out = store or Store(spark, job="status-stream")
    return run_status_stream(spark, stream_source(spark, folder, "status_reports"), out, folder)
