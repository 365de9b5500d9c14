"""The usage store replayed upload by upload in plain Python, to compare Spark's one-pass results with."""

from __future__ import annotations

from collections.abc import Callable

REQUIRED = ("id", "subscription_id", "date", "total_cost", "invoice_section")


def replay(uploads: list[dict], lines: list[dict], seen: Callable[[dict, list[dict], list[dict]], None] | None = None) -> list[dict]:
    """Stored lines after all uploads; ``seen`` gets each applied upload with the lines it deleted and added."""
    store = []
    for upload in sorted({u["upload_id"]: u for u in uploads}.values(), key=lambda u: u["upload_id"]):
        fresh = [r for r in lines if r["upload_id"] == upload["upload_id"] and all(r[c] is not None for c in REQUIRED)]
        first, last = upload["start_date"], upload["end_date"]
        if upload["kind"] == "monthly":
            if not fresh or any(r["monthly_upload"] is None for r in fresh):
                continue
            first, last = min(r["date"] for r in fresh), max(r["date"] for r in fresh)
        deleted = [r for r in store if first <= r["date"] <= last]
        store = [r for r in store if not first <= r["date"] <= last] + fresh
        if seen:
            seen(upload, deleted, fresh)
    return store


def rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]
