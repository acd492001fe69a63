"""Payment schema: field names, data types and allowed values."""

KEY = "transaction_id"

FIELD_TYPES = {
    "transaction_id": "string",
    "timestamp": "timestamp_ntz",
    "user_id": "bigint",
    "merchant_id": "bigint",
    "amount": "double",
    "category": "string",
    "country_code": "string",
    "status": "string",
}
FIELDS = tuple(FIELD_TYPES)
NON_KEY_FIELDS = tuple(field for field in FIELDS if field != KEY)

# Allowed values and ranges for a valid payment.
CATEGORIES = (
    "Food",
    "Travel",
    "Electronics",
    "Health",
    "Entertainment",
    "Retail",
    "Transport",
    "Education",
    "Services",
    "Other",
)
COUNTRIES = (
    "MX",
    "CO",
    "BR",
    "AR",
    "CL",
    "PE",
    "EC",
    "VE",
    "BO",
    "PY",
    "UY",
    "CR",
    "GT",
    "PA",
    "DO",
)
STATUS_SHARES = {"completed": 0.85, "failed": 0.10, "pending": 0.05}
STATUSES = tuple(STATUS_SHARES)
MIN_AMOUNT = 0.01
MAX_AMOUNT = 5000.0
MAX_USER_ID = 50_000
MAX_MERCHANT_ID = 10_000


def to_ddl(column_types: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


PAYMENT_SCHEMA = to_ddl(FIELD_TYPES)
# Raw input schema: every field is an unparsed string.
RAW_PAYMENT_SCHEMA = to_ddl(dict.fromkeys(FIELDS, "string"))
# Mirror table schema: the second service stores the timestamp as a string.
MIRRORED_PAYMENT_SCHEMA = to_ddl(FIELD_TYPES | {"timestamp": "string"})
