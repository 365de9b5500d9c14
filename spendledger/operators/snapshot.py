"""Pseudonymised development copies of the ledger.

Every e-mail address found in notice recipients, usage owners and role mail
gets one alias, derived from a salted SHA-256 of the address, so the same
address maps to the same alias in every table and every run with that salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendledger.config import ZERO_ADMIN
from spendledger.schemas import ROLE_FIELDS


def addresses(notices: DataFrame, usage_lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Every distinct address, compared exactly."""
    from_notices = notices.select(F.explode(F.split("recipients", ";")).alias("address"))
    from_usage = usage_lines.select(F.col("account_owner_id").alias("address"))
    from_roles = reports.select(F.explode("role_assignments").alias("r")).select(F.col("r.mail").alias("address"))
    return from_notices.unionByName(from_usage).unionByName(from_roles).filter(F.col("address").isNotNull()).distinct()


def alias_table(addresses_df: DataFrame, salt: str) -> DataFrame:
    """address, alias (user_<token>@<domain>) and username (user_<token>)."""
    token = F.sha2(F.concat(F.lit(salt), F.lit("\u0001"), F.col("address")), 256)
    username = F.concat(F.lit("user_"), token)
    domain = F.when(F.col("address").contains("@"), F.substring_index("address", "@", -1)).otherwise(F.lit("invalid"))
    domain = F.when(domain == "", F.lit("invalid")).otherwise(domain)
    return addresses_df.select("address", F.concat(username, F.lit("@"), domain).alias("alias"), username.alias("username"))


def pseudonymise_notices(notices: DataFrame, aliases: DataFrame) -> DataFrame:
    """Notices with each ;-separated recipient replaced by its alias, order kept."""
    parts = notices.select("id", F.posexplode(F.split("recipients", ";")).alias("pos", "address"))
    mapped = parts.join(aliases.select("address", "alias"), "address", "left").groupBy("id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", F.coalesce("alias", "address").alias("a")))), lambda r: r["a"]), ";").alias("_recipients")
    )
    return notices.join(mapped, "id", "left").withColumn(
        "recipients", F.coalesce("_recipients", "recipients")
    ).drop("_recipients").select(*notices.columns)


def pseudonymise_usage(usage_lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Usage lines with account_owner_id replaced by its alias."""
    owners = aliases.select(F.col("address").alias("account_owner_id"), F.col("alias").alias("_alias"))
    return usage_lines.join(owners, "account_owner_id", "left").withColumn(
        "account_owner_id", F.coalesce("_alias", "account_owner_id")
    ).select(*usage_lines.columns)


def pseudonymise_reports(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Reports whose role mail becomes its alias and, when mail is set, display_name its username."""
    roles = reports.select("report_id", F.posexplode("role_assignments").alias("pos", "r"))
    joined = roles.join(aliases, roles["r.mail"] == aliases["address"], "left")
    rebuilt = joined.select(
        "report_id", "pos",
        F.when(F.col("r").isNull(), F.col("r")).otherwise(F.struct(*[
            (F.coalesce("alias", F.col("r.mail")) if f == "mail"
             else F.when(F.col("r.mail").isNotNull(), F.coalesce("username", F.col("r.display_name"))).otherwise(F.col("r.display_name"))
             if f == "display_name" else F.col(f"r.{f}")).alias(f)
            for f in ROLE_FIELDS
        ])).alias("role"),
    )
    regrouped = rebuilt.groupBy("report_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "role"))), lambda x: x["role"]).alias("_roles")
    )
    out = reports.join(regrouped, "report_id", "left").withColumn(
        "role_assignments",
        F.when(F.col("role_assignments").isNull() | (F.size("role_assignments") == 0), F.col("role_assignments")).otherwise(F.col("_roles")),
    )
    return out.select(*reports.columns)


def zero_admin(df: DataFrame) -> DataFrame:
    return df.withColumn("admin", F.lit(ZERO_ADMIN)) if "admin" in df.columns else df


def cut_to_subscriptions(df: DataFrame, sub_ids) -> DataFrame:
    """Rows of the chosen subscriptions; a table without subscription_id comes out empty.

    None chooses all, and with them the rows that belong to no subscription.
    """
    if "subscription_id" not in df.columns:
        return df.limit(0)
    return df if sub_ids is None else df.filter(F.col("subscription_id").isin(list(sub_ids)))
