"""Column types shared by the ledger tables."""

from pyspark.sql import types as T

MONEY = T.DecimalType(28, 15)
TOTAL = T.DecimalType(38, 15)

ROLE_FIELDS = ("role_definition_id", "role_name", "principal_id", "display_name", "mail", "scope")
ROLE = T.StructType([T.StructField(name, T.StringType()) for name in ROLE_FIELDS])
ROLES = T.ArrayType(ROLE)

ROLE_KEY_FIELDS = ("role_name", "display_name", "mail")
ROLE_KEY = T.StructType([T.StructField(name, T.StringType()) for name in ROLE_KEY_FIELDS])

USAGE_FEED_FIELDS = (
    "id", "name", "type", "tags", "billing_account_id", "billing_account_name",
    "billing_period_start_date", "billing_period_end_date", "billing_profile_id",
    "billing_profile_name", "account_owner_id", "account_name", "subscription_id",
    "subscription_name", "date", "product", "part_number", "meter_id", "quantity",
    "effective_price", "cost", "amortised_cost", "total_cost", "unit_price",
    "billing_currency", "resource_location", "consumed_service", "resource_id",
    "resource_name", "service_info1", "service_info2", "additional_info",
    "invoice_section", "cost_center", "resource_group", "reservation_id",
    "reservation_name", "product_order_id", "offer_id", "is_azure_credit_eligible",
    "term", "publisher_name", "publisher_type", "plan_name", "charge_type",
    "frequency", "monthly_upload",
)

# Fields a usage line must carry to be stored, in the order they are checked.
USAGE_REQUIRED_FIELDS = ("id", "subscription_id", "date", "total_cost", "invoice_section")

_DATE_FIELDS = {"billing_period_start_date", "billing_period_end_date", "date", "monthly_upload"}
_DOUBLE_FIELDS = {"quantity", "effective_price", "unit_price"}
_MONEY_FIELDS = {"cost", "amortised_cost", "total_cost"}


def _usage_field_type(name: str) -> T.DataType:
    if name == "tags":
        return T.MapType(T.StringType(), T.StringType())
    if name in _DATE_FIELDS:
        return T.DateType()
    if name in _DOUBLE_FIELDS:
        return T.DoubleType()
    if name in _MONEY_FIELDS:
        return MONEY
    if name == "is_azure_credit_eligible":
        return T.BooleanType()
    return T.StringType()


USAGE_LINE = T.StructType(
    [T.StructField(name, _usage_field_type(name)) for name in USAGE_FEED_FIELDS]
    + [T.StructField("upload_id", T.LongType())]
)

USAGE_UPLOAD = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
])

STATUS_REPORT = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("subscription_id", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("role_assignments", ROLES),
])
