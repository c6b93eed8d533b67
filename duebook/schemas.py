"""Table schemas and domain constants for insurance premium data."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Use decimals for monetary amounts so totals do not depend on summation order across tasks.
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

PAID, PENDING, OVERDUE = PAYMENT_STATUSES = ("Paid", "Pending", "Overdue")
ACTIVE, LAPSED = "Active", "Lapsed"
HIGH, MEDIUM, LOW = PRIORITIES = ("HIGH", "MEDIUM", "LOW")
BILLING_PERIOD_MONTHS = {"Monthly": 1, "Quarterly": 3}
INSTALMENTS_PER_YEAR = {"Monthly": 12, "Quarterly": 4, "Semi-Annual": 2}

# Allowed values for categorical columns. Province is not restricted to a fixed list.
KNOWN_VALUES = {
    "product_type": ("Life", "Annuity"),
    "policy_status": (ACTIVE, LAPSED, "Pending"),
    "payment_frequency": ("Monthly", "Quarterly", "Semi-Annual"),
    "payment_status": PAYMENT_STATUSES,
}

CATEGORY_FIELDS = (
    "province",
    "product_type",
    "policy_status",
    "payment_frequency",
    "payment_status",
)
POLICY_ATTRIBUTES = (
    "customer_id",
    "product_type",
    "policy_status",
    "payment_frequency",
)

# The transaction ID breaks ties between transactions on the same date.
BILLING_ORDER = ("transaction_date", "transaction_id")


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTION = _schema(
    transaction_id=LongType(),
    customer_id=StringType(),
    policy_id=StringType(),
    transaction_date=DateType(),
    product_type=StringType(),
    policy_status=StringType(),
    premium_amount=MONEY,
    province=StringType(),
    payment_frequency=StringType(),
    payment_status=StringType(),
)
TRANSACTION_FIELDS = tuple(TRANSACTION.names)
DETAIL_FIELDS = tuple(name for name in TRANSACTION_FIELDS if name != "transaction_id")
TEXT_FIELDS = tuple(
    field.name for field in TRANSACTION if field.dataType == StringType()
)

_RAW_FIELD_TYPES = dict.fromkeys(TRANSACTION_FIELDS, StringType())

RAW_RECORD = _schema(**_RAW_FIELD_TYPES)

RAW_FEED = _schema(
    feed_seq=LongType(),
    source_file=StringType(),
    received_at=TimestampType(),
    **_RAW_FIELD_TYPES,
)

FEED_LINE = _schema(file_id=LongType(), line_no=LongType(), line_text=StringType())

FACT = _schema(
    transaction_id=LongType(),
    customer_id=StringType(),
    policy_id=StringType(),
    date_key=DateType(),
    premium_amount=MONEY,
    payment_status=StringType(),
)

CUSTOMER = _schema(customer_id=StringType(), province=StringType())

POLICY = _schema(
    policy_id=StringType(), **dict.fromkeys(POLICY_ATTRIBUTES, StringType())
)

DATE = _schema(
    date_key=DateType(),
    year=LongType(),
    month=LongType(),
    quarter=LongType(),
    day=LongType(),
)

MART = _schema(
    transaction_id=LongType(),
    customer_id=StringType(),
    province=StringType(),
    policy_id=StringType(),
    product_type=StringType(),
    policy_status=StringType(),
    payment_frequency=StringType(),
    transaction_date=DateType(),
    year=LongType(),
    month=LongType(),
    quarter=LongType(),
    premium_amount=MONEY,
    payment_status=StringType(),
    payment_priority=StringType(),
)

POLICY_VERSION = _schema(
    policy_id=StringType(),
    version=LongType(),
    **dict.fromkeys(POLICY_ATTRIBUTES, StringType()),
    valid_from=DateType(),
    valid_to=DateType(),
    transaction_count=LongType(),
)
