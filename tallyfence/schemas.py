"""Table schemas, CSV header mappings and standard values for categorical columns."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Domain values: statuses, payment methods, sales regions and outlier flags.
UNKNOWN = "Unknown"
COMPLETED, REFUNDED = VALID_STATUSES = ("Completed", "Refunded")
PAYMENT_METHODS = ("Card", "ACH", "Check", "Cash")
MAIN_REGIONS = ("North", "South", "East", "West")
HIGH, LOW, NORMAL = OUTLIER_FLAGS = ("High", "Low", "Normal")
REPORT_REGIONS = (*MAIN_REGIONS, UNKNOWN)

# Maps column names to CSV headers, for both reading and writing.
CSV_HEADERS = {
    "transaction_id": "TransactionID",
    "customer_id": "CustomerID",
    "tran_date": "TranDate",
    "amount": "Amount",
    "payment_method": "PaymentMethod",
    "status": "Status",
    "status_clean": "Status_clean",
    "negative_flag": "NegativeFlag",
    "year_month": "YearMonth",
    "customer_name": "Name",
    "region": "Region",
    "signup_date": "SignupDate",
    "q1": "Q1",
    "q3": "Q3",
    "iqr": "IQR",
    "outlier_flag": "OutlierFlag",
    "num_trans": "NumTrans",
    "total_amt": "TotalAmt",
    "avg_amt": "AvgAmt",
    "num_negatives": "NumNegatives",
}


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the given nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


TRANSACTIONS = build_schema(
    transaction_id=LongType(),
    customer_id=LongType(),
    tran_date=DateType(),
    amount=DoubleType(),
    payment_method=StringType(),
    status=StringType(),
)
CUSTOMER_DETAILS = build_schema(
    customer_name=StringType(), region=StringType(), signup_date=DateType()
)
CUSTOMERS = build_schema(build_schema(customer_id=LongType()), CUSTOMER_DETAILS)

ARRIVALS = build_schema(
    build_schema(arrival_id=LongType(), received_at=TimestampNTZType()), TRANSACTIONS
)
CUSTOMER_UPDATES = build_schema(
    build_schema(update_id=LongType(), received_at=TimestampNTZType()), CUSTOMERS
)
TEXT_LINES = build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)
LEGACY_EXTRACT = build_schema(
    tran_no=LongType(),
    cust_no=LongType(),
    tran_dt=StringType(),
    amt=StringType(),
    pay_method=StringType(),
    tran_status=StringType(),
)

CLEANED = build_schema(
    TRANSACTIONS,
    status_clean=StringType(),
    negative_flag=IntegerType(),
    year_month=StringType(),
)
ENRICHED = build_schema(CLEANED, CUSTOMER_DETAILS)
QUARTILES = build_schema(q1=DoubleType(), q3=DoubleType(), iqr=DoubleType())
FLAGGED = build_schema(ENRICHED, QUARTILES, outlier_flag=StringType())
REGION_STATS = build_schema(
    build_schema(region=StringType(), num_amounts=LongType()), QUARTILES
)
MONTHLY = build_schema(
    region=StringType(),
    year_month=StringType(),
    num_trans=LongType(),
    total_amt=DoubleType(),
    avg_amt=DoubleType(),
    num_negatives=LongType(),
)
