"""Declared schemas and constraint metadata of the rental-fleet tables.

Every table is read with an explicit schema, never inferred. The constraint
metadata (keys, required columns, links) drives the audit, ingest and
admission jobs, so a rule is stated once and reused everywhere.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
TOTAL = T.DecimalType(38, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "locations": _struct(("zip", T.LongType()), ("lname", T.StringType()), ("laddr", T.StringType())),
    "renters": _struct(
        ("email", T.StringType()),
        ("dob", T.DateType()),
        ("address", T.StringType()),
        ("phone", T.IntegerType()),
        ("fsname", T.StringType()),
        ("lsname", T.StringType()),
    ),
    "employees": _struct(
        ("eid", T.LongType()), ("ename", T.StringType()), ("ephone", T.IntegerType()), ("zip", T.LongType())
    ),
    "drivers": _struct(("eid", T.LongType()), ("pdvl", T.StringType())),
    "car_models": _struct(
        ("brand", T.StringType()),
        ("model", T.StringType()),
        ("capacity", T.IntegerType()),
        ("deposit", MONEY),
        ("daily", MONEY),
    ),
    "car_details": _struct(
        ("plate", T.StringType()),
        ("color", T.StringType()),
        ("pyear", T.IntegerType()),
        ("brand", T.StringType()),
        ("model", T.StringType()),
        ("zip", T.LongType()),
    ),
    "bookings": _struct(
        ("bid", T.LongType()),
        ("sdate", T.DateType()),
        ("days", T.IntegerType()),
        ("email", T.StringType()),
        ("ccnum", T.StringType()),
        ("bdate", T.DateType()),
        ("brand", T.StringType()),
        ("model", T.StringType()),
        ("zip", T.LongType()),
        ("logged_at", T.TimestampType()),
    ),
    "assigns": _struct(("bid", T.LongType()), ("plate", T.StringType()), ("logged_at", T.TimestampType())),
    "handover": _struct(("bid", T.LongType()), ("eid", T.LongType()), ("logged_at", T.TimestampType())),
    "car_returns": _struct(
        ("bid", T.LongType()),
        ("eid", T.LongType()),
        ("ccnum", T.StringType()),
        ("cost", MONEY),
        ("logged_at", T.TimestampType()),
    ),
    "hires": _struct(
        ("bid", T.LongType()),
        ("eid", T.LongType()),
        ("fromdate", T.DateType()),
        ("todate", T.DateType()),
        ("ccnum", T.StringType()),
        ("logged_at", T.TimestampType()),
    ),
    "admin_calls": _struct(
        ("call_id", T.LongType()),
        ("called_at", T.TimestampType()),
        ("proc", T.StringType()),
        (
            "staff",
            _struct(
                ("eids", T.ArrayType(T.LongType())),
                ("enames", T.ArrayType(T.StringType())),
                ("ephones", T.ArrayType(T.IntegerType())),
                ("zips", T.ArrayType(T.LongType())),
                ("pdvls", T.ArrayType(T.StringType())),
            ),
        ),
        (
            "fleet",
            _struct(
                ("brand", T.StringType()),
                ("model", T.StringType()),
                ("capacity", T.IntegerType()),
                ("deposit", MONEY),
                ("daily", MONEY),
                ("plates", T.ArrayType(T.StringType())),
                ("colors", T.ArrayType(T.StringType())),
                ("pyears", T.ArrayType(T.IntegerType())),
                ("zips", T.ArrayType(T.LongType())),
            ),
        ),
        ("ret", _struct(("bid", T.LongType()), ("eid", T.LongType()))),
    ),
}

# The eleven rental tables that carry declared constraints, in audit order.
RENTAL_TABLES = [
    "locations",
    "renters",
    "employees",
    "drivers",
    "car_models",
    "car_details",
    "bookings",
    "assigns",
    "handover",
    "car_returns",
    "hires",
]

# Primary key of each table; also the columns that make up a violation's row_key.
KEYS: dict[str, list[str]] = {
    "locations": ["zip"],
    "renters": ["email"],
    "employees": ["eid"],
    "drivers": ["eid"],
    "car_models": ["brand", "model"],
    "car_details": ["plate"],
    "bookings": ["bid"],
    "assigns": ["bid"],
    "handover": ["bid"],
    "car_returns": ["bid"],
    "hires": ["bid"],
    "admin_calls": ["call_id"],
}

# Columns that may be null; every other column except logged_at is required.
NULLABLE: dict[str, set[str]] = {
    "renters": {"phone"},
    "employees": {"ephone"},
    "car_details": {"pyear"},
    "car_returns": {"ccnum"},
}


def required_columns(name: str) -> list[str]:
    """Columns of a rental table that must not be null."""
    skip = NULLABLE.get(name, set()) | {"logged_at"}
    return [f.name for f in SCHEMAS[name].fields if f.name not in skip]


# Links: (child table, child columns, parent table, parent columns).
FOREIGN_KEYS: list[tuple[str, list[str], str, list[str]]] = [
    ("employees", ["zip"], "locations", ["zip"]),
    ("car_details", ["zip"], "locations", ["zip"]),
    ("bookings", ["zip"], "locations", ["zip"]),
    ("drivers", ["eid"], "employees", ["eid"]),
    ("handover", ["eid"], "employees", ["eid"]),
    ("car_returns", ["eid"], "employees", ["eid"]),
    ("car_details", ["brand", "model"], "car_models", ["brand", "model"]),
    ("bookings", ["brand", "model"], "car_models", ["brand", "model"]),
    ("bookings", ["email"], "renters", ["email"]),
    ("assigns", ["plate"], "car_details", ["plate"]),
    ("assigns", ["bid"], "bookings", ["bid"]),
    ("handover", ["bid"], "assigns", ["bid"]),
    ("hires", ["bid"], "assigns", ["bid"]),
    ("car_returns", ["bid"], "handover", ["bid"]),
    ("hires", ["eid"], "drivers", ["eid"]),
]

# Columns that must hold distinct non-null values besides the key.
UNIQUE: list[tuple[str, str]] = [("locations", "lname"), ("drivers", "pdvl")]

# Valid phone numbers are eight digits starting with 8 or 9.
PHONE_MIN = 80000000
PHONE_MAX = 99999999
