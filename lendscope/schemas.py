"""Schemas of the stored tables and of the raw inputs."""

from pyspark.sql import types as T

LOANS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("activity", T.StringType()),
        T.StructField("posted_date", T.TimestampNTZType()),
        T.StructField("funded_amount", T.IntegerType()),
        T.StructField("funded_date", T.TimestampNTZType()),
        T.StructField("lender_count", T.IntegerType()),
        T.StructField("loan_amount", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("partner_id", T.LongType()),
        T.StructField("api_response", T.StringType(), False),
    ]
)

PARTNERS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_date", T.TimestampNTZType()),
        T.StructField("api_response", T.StringType(), False),
    ]
)

LOAN_LENDERS = T.StructType(
    [
        T.StructField("loan_id", T.LongType(), False),
        T.StructField("lender_id", T.StringType(), False),
    ]
)

# Saved API responses: one row per HTTP response body.
PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType(), False),
        T.StructField("fetched_at", T.TimestampNTZType(), False),
        T.StructField("url", T.StringType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)

# A link snapshot file, one array element per row, in file order.
LENDER_SNAPSHOT = T.StructType(
    [
        T.StructField("pos", T.LongType(), False),
        T.StructField("record", T.StringType(), False),
    ]
)

# Typed loan columns read from a record, in table order (country and
# api_response are derived separately).
LOAN_RECORD_FIELDS = [
    ("id", "bigint"),
    ("activity", "string"),
    ("posted_date", "timestamp_ntz"),
    ("funded_amount", "int"),
    ("funded_date", "timestamp_ntz"),
    ("lender_count", "int"),
    ("loan_amount", "int"),
    ("status", "string"),
    ("partner_id", "bigint"),
]

PARTNER_RECORD_FIELDS = [
    ("id", "bigint"),
    ("name", "string"),
    ("status", "string"),
    ("start_date", "timestamp_ntz"),
]

LOAN_COLUMNS = [f.name for f in LOANS.fields]
PARTNER_COLUMNS = [f.name for f in PARTNERS.fields]
