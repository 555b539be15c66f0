"""Names and declared schemas of the six warehouse tables and of the sales feed."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STAGING = "staging_sales"
CUSTOMERS = "dim_customers"
PRODUCTS = "dim_products"
CALENDAR = "dim_time"
FACTS = "fact_sales"
JOBS = "etl_jobs"
DELIVERIES = "incoming_sales"
CORRECTIONS = "staging_corrections"
# Warehouse tables backed by stored data; the calendar is generated.
STORED_TABLES = (STAGING, CUSTOMERS, PRODUCTS, FACTS, JOBS)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
MONEY = DecimalType(18, 2)
PROFIT = DecimalType(20, 3)
TEXT = StringType()
TIMESTAMP = TimestampType()

# Result type of summing MONEY. Two-stage sums are cast back to it so that all reports use the same type.
MONEY_TOTAL = DecimalType(28, 2)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SALES_COLUMNS = {
    "customer_name": TEXT,
    "customer_email": TEXT,
    "product_name": TEXT,
    "category": TEXT,
    "sale_date": TEXT,
    "quantity": BIGINT,
    "unit_price": MONEY,
    "total_amount": MONEY,
}

DELIVERY = schema_of(feed_seq=BIGINT, **SALES_COLUMNS)

TABLES = {
    STAGING: schema_of(
        id=BIGINT, **SALES_COLUMNS, processed=BOOLEAN, created_at=TIMESTAMP
    ),
    CUSTOMERS: schema_of(
        customer_id=BIGINT,
        customer_name=TEXT,
        email=TEXT,
        city=TEXT,
        state=TEXT,
        country=TEXT,
        created_date=DATE,
        updated_date=DATE,
    ),
    PRODUCTS: schema_of(
        product_id=BIGINT,
        product_name=TEXT,
        category=TEXT,
        subcategory=TEXT,
        price=MONEY,
        cost=MONEY,
        created_date=DATE,
        updated_date=DATE,
    ),
    CALENDAR: schema_of(
        date_key=INT,
        full_date=DATE,
        year=INT,
        quarter=INT,
        month=INT,
        week=INT,
        day_of_week=INT,
        day_name=TEXT,
        month_name=TEXT,
        is_weekend=BOOLEAN,
    ),
    FACTS: schema_of(
        sale_id=TEXT,
        customer_id=BIGINT,
        product_id=BIGINT,
        date_key=INT,
        quantity=BIGINT,
        unit_price=MONEY,
        total_amount=MONEY,
        discount=MONEY,
        profit=PROFIT,
        created_date=TIMESTAMP,
    ),
    JOBS: schema_of(
        job_id=TEXT,
        job_name=TEXT,
        status=TEXT,
        start_time=TIMESTAMP,
        end_time=TIMESTAMP,
        records_processed=BIGINT,
        errors_count=BIGINT,
        error_details=TEXT,
    ),
}

# Source of a staged row: either a feed sequence number or a file path and line number.
ORIGIN_COLUMNS = {"feed_seq": BIGINT, "file_path": TEXT, "line_no": BIGINT}

# Stored alongside the declared columns to track each row's source and processing outcome. Hidden by default.
LINEAGE = {
    STAGING: schema_of(**ORIGIN_COLUMNS, job_id=TEXT, date_key=INT, reject_reason=TEXT),
    FACTS: schema_of(staging_id=BIGINT, job_id=TEXT, load_no=BIGINT),
}


def check_table_name(table: str) -> None:
    """Raise ``ValueError`` if ``table`` is not one of the six warehouse tables."""
    if table not in TABLES:
        raise ValueError(
            f"{table!r} is not a warehouse table; choose one of {', '.join(TABLES)}"
        )


def table_schema(table: str, *, lineage: bool = False) -> StructType:
    """Return the schema of a warehouse table, optionally including its lineage columns."""
    check_table_name(table)
    lineage_fields = LINEAGE.get(table, []) if lineage else []
    return StructType([*TABLES[table], *lineage_fields])
