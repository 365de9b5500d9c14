"""Policy constants and the tunable settings of the ledger."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Spend may exceed the allocation by this much before a subscription counts as over budget,
# and a ledger is only adjusted when it differs from spend by at least this much.
TOLERANCE = "0.001"

# Tickets written on automatic ledger adjustments.
EXPIRY_ADJUSTMENT_TICKET = "Expiry adjustment"
ABOLISHMENT_ADJUSTMENT_TICKET = "Abolishment adjustment"

# The only ledger currency.
LEDGER_CURRENCY = "GBP"

# Desired-state reasons.
OVER_BUDGET = "OVER_BUDGET"
EXPIRED = "EXPIRED"
OVER_BUDGET_AND_EXPIRED = "OVER_BUDGET_AND_EXPIRED"
BILLING_REASONS = (EXPIRED, OVER_BUDGET, OVER_BUDGET_AND_EXPIRED)

# Observed subscription states reported by the status feed.
SUBSCRIPTION_STATES = ("Enabled", "Disabled", "PastDue", "Warned", "Expired", "Deleted")

# Usage-alert bands as fractions of the allocation; the last band is unbounded.
USAGE_THRESHOLDS = ("0.50", "0.75", "0.90", "0.95")

# Days before the end of the approved period at which a reminder is due.
EXPIRY_SCHEDULE = (1, 7, 30)

# A disabled subscription is retired after this many days.
INACTIVITY_DAYS = 90

# Approvals may start at most this many days in the past unless forced.
BACKDATING_DAYS = 30

# Role display order for the roster page.
ROSTER_ROLES = (
    "Owner",
    "User Access Administrator",
    "Management Group Contributor",
    "Contributor",
    "Billing Reader",
    "Reader",
)
# Roster entries whose display name contains this are service identities and are hidden.
ROSTER_HIDDEN_MARK = "-function"

# Pseudonymised copies record this admin for every row.
ZERO_ADMIN = "00000000-0000-0000-0000-000000000000"

# Notice types.
NOTICE_WELCOME = "subscription welcome"
NOTICE_USAGE_ALERT = "usage-alert"
NOTICE_TIME_BASED = "time-based"
NOTICE_OVERBUDGET = "overbudget"
NOTICE_DISABLED = "subscription disabled"
NOTICE_ENABLED = "subscription enabled"
NOTICE_APPROVAL = "subscription approval"
NOTICE_ALLOCATION = "subscription allocation"
NOTICE_PERSISTENCE = "subscription persistence"
NOTICE_STATUS = "subscription status"
NOTICE_ROLES = "subscription roles"
NOTICE_ABOLISHMENT = "abolishment"
NOTICE_SUMMARY = "summary"

# Subject prefixes of outgoing notices, by type.
SUBJECT_PREFIXES = {
    NOTICE_TIME_BASED: "Expiry reminder: ",
    NOTICE_OVERBUDGET: "Over budget: ",
    NOTICE_USAGE_ALERT: "Usage alert: ",
    NOTICE_DISABLED: "Subscription disabled: ",
    NOTICE_ENABLED: "Subscription enabled: ",
    NOTICE_WELCOME: "Welcome: ",
    NOTICE_STATUS: "Status change: ",
    NOTICE_ROLES: "Role change: ",
    NOTICE_APPROVAL: "New approval: ",
    NOTICE_ALLOCATION: "New allocation: ",
    NOTICE_PERSISTENCE: "Persistence change: ",
}

# Subjects of notices that are about no single subscription.
GENERAL_SUBJECTS = {NOTICE_SUMMARY: "Daily summary", NOTICE_ABOLISHMENT: "Abolishment of subscriptions"}

# What the extra information of a notice says, by type.
DETAILS = {
    NOTICE_TIME_BASED: "Days until the approved period ends: ",
    NOTICE_OVERBUDGET: "Spend in percent of the allocation: ",
    NOTICE_USAGE_ALERT: "Percentage of the allocation that has been spent: ",
    NOTICE_ABOLISHMENT: "Retired subscriptions: ",
}


@dataclass(frozen=True)
class LedgerSettings:
    """Settings that tune who is told what and which subscriptions are managed."""

    notifiable_roles: tuple[str, ...] = ("Contributor",)
    watched_roles: tuple[str, ...] = ("Contributor",)
    admin_recipients: tuple[str, ...] = ()
    expiry_schedule: tuple[int, ...] = EXPIRY_SCHEDULE
    # None manages every subscription; an empty tuple manages none.
    managed_subscriptions: tuple[str, ...] | None = None
    system_admin: str = "00000000-0000-0000-0000-000000000001"
    thresholds: tuple[str, ...] = field(default=USAGE_THRESHOLDS)


DEFAULT_SETTINGS = LedgerSettings()


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO date string."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def as_timestamp(value: dt.datetime | str) -> dt.datetime:
    """Accept a datetime or an ISO timestamp string; naive values are UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value
