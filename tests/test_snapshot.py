import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from spendledger.operators import snapshot
from tests.builders import notices


def _share_of_text(spark, path):
    """Bytes of a folder's files for each character of text in them."""
    text = spark.read.text(path).agg(F.sum(F.length("value"))).first()[0]
    return sum(file.stat().st_size for file in Path(path).glob("part-*")) / text


def test_role_display_names_are_aliased_only_with_mail(spark):
    # Made-up roles and addresses for the test.
    reports = spark.createDataFrame(
        [(1, [("d", "Reader", "p", "Ann", "ann@example.org", "/"), ("d", "Reader", "q", "Bot", None, "/")])],
        "report_id long, role_assignments array<struct<role_definition_id:string,role_name:string,principal_id:string,"
        "display_name:string,mail:string,scope:string>>",
    )
    aliases = snapshot.alias_table(spark.createDataFrame([("ann@example.org",)], "address string"), "salt")
    roles = snapshot.pseudonymise_reports(reports, aliases).collect()[0]["role_assignments"]
    assert roles[0]["display_name"].startswith("user_") and roles[0]["mail"].endswith("@example.org")
    assert (roles[1]["display_name"], roles[1]["mail"]) == ("Bot", None)
