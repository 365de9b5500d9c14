import pytest

from spendledger.plans import summary, usage as usage_jobs
from spendledger.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["subscription_summary", "billing_status"])
def test_summary_matches_reference(spark, sf001, name):
    assert_same_rows(getattr(summary, name)(spark, sf001), sf001, reference_sql(name))


def test_usage_store_matches_reference(spark, sf001):
    assert_same_rows(usage_jobs.usage_store_rows(spark, sf001), sf001, reference_sql("ingest_usage_uploads"))
