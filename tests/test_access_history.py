import datetime as dt

import pytest

from spendledger.operators.details import access_history, details_log
from spendledger.schemas import ROLE_FIELDS, STATUS_REPORT
from tests.plain_replay import rows


def at(day):
    return dt.datetime(2025, 1, day)


def role(principal, name="Reader", scope="/a", display=None, mail=None):
    """An invented role assignment."""
    return dict(zip(ROLE_FIELDS, ("def", name, principal, display, mail, scope)))


def test_a_role_lost_and_regained_has_two_periods(spark):
    reports = spark.createDataFrame([
        (1, 1, at(1), "a", "A", "Enabled", [role("p", display="Old"), role("q")]),
        (2, 2, at(2), "a", "A", "Enabled", [role("q"), role("p", display="New", mail="new@example.org"), role("p", display="Repeat")]),
        (3, 3, at(3), "a", "A", "Enabled", [role("q"), role("p", display="New", mail="new@example.org"), role("p", display="Repeat")]),
        (4, 4, at(4), "a", "A", "Disabled", None),
        (5, 5, at(5), "a", "A", "Disabled", [role("p", scope=None), role(None), None]),
        (6, 6, at(6), "a", "A", "Disabled", [role("p"), role("p", scope=None)]),
        (7, 7, at(7), "b", "B", "Enabled", [role("p")]),
    ], STATUS_REPORT)
    got = {(r["subscription_id"], r["principal_id"], r["scope"], r["from_report_id"]): (r["held_from"], r["held_until"], r["display_name"], r["mail"])
           for r in rows(access_history(details_log(reports)))}
    assert got == {
        ("a", "p", "/a", 1): (at(1), at(4), "New", "new@example.org"), ("a", "q", "/a", 1): (at(1), at(4), None, None),
        ("a", "p", None, 5): (at(5), None, None, None), ("a", None, "/a", 5): (at(5), at(6), None, None),
        ("a", "p", "/a", 6): (at(6), None, None, None), ("b", "p", "/a", 7): (at(7), None, None, None),
    }
