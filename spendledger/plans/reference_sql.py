"""Reference SQL for the jobs, in DuckDB's dialect, over views named after the tables.

Each ``<name>.sql`` beside this module states what the job of that name
returns in a form independent of the Spark plan.  A placeholder
such as ``{usage_store}`` or ``{latest_reports}`` expands to the SQL of the
file of that name, so every statement is self-contained.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FRAGMENTS = (
    "usage_store", "latest_names", "subscription_summary", "detect_detail_changes", "cleaned_reports",
    "latest_reports", "desired_state_transitions", "inactive_subscriptions", "expiry_reminders",
    "overbudget_alerts", "state_transition_notices", "notification_recipients",
)


def _raw(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The self-contained SQL of ``name``."""
    sql = _strip_comments(_raw(name))
    for _ in range(6):
        for fragment in _FRAGMENTS:
            token = "{" + fragment + "}"
            if token in sql:
                sql = sql.replace(token, _strip_comments(_raw(fragment)))
    return sql


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
