"""Random small tables: ordered admission and first-fit allocation equal the sequential models.

The tables are made up for the test: a few cars, bookings and assignments
drawn so that clashes, repeats, unknown keys and wrong models are common.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetwise.operators import admission, allocation
from fleetwise.schema import SCHEMAS
from fleetwise.sources.tables import load_tables
from tests import models

DAY0 = dt.date(2025, 1, 1)
T0 = dt.datetime(2025, 1, 1)
PLATES = ["P1", "p2", "P10", "Zq"]
MODELS = [("B", "M"), ("B", "N")]

booking = st.tuples(st.integers(1, 12), st.integers(0, 20), st.integers(-1, 6), st.sampled_from(MODELS),
                    st.sampled_from([1, 2]), st.integers(0, 5))
assign = st.tuples(st.integers(1, 14), st.sampled_from(PLATES + ["P9"]), st.integers(0, 30))
car = st.tuples(st.sampled_from(PLATES), st.sampled_from(MODELS), st.sampled_from([1, 2]))


def _write(root, name, rows):
    schema = SCHEMAS[name]
    cols = {f.name: [r[i] for r in rows] for i, f in enumerate(schema.fields)}
    arrow = pa.schema([(f.name, {"LongType": pa.int64(), "IntegerType": pa.int32(), "StringType": pa.string(),
                                 "DateType": pa.date32(), "TimestampType": pa.timestamp("us", tz="UTC")}[type(f.dataType).__name__])
                       for f in schema.fields])
    pq.write_table(pa.table(cols, schema=arrow), os.path.join(root, f"{name}.parquet"))


def _tables(root, bookings, assigns, cars):
    # one version per (bid, logged_at), as stored tables promise
    bookings = list({(b[0], b[5]): b for b in bookings}.values())
    _write(root, "bookings", [
        (bid, DAY0 + dt.timedelta(days=s), days, "e", "c", DAY0 - dt.timedelta(days=1), m[0], m[1], z, T0 + dt.timedelta(hours=v))
        for bid, s, days, m, z, v in bookings
    ])
    _write(root, "assigns", [(bid, p, T0 + dt.timedelta(hours=h)) for bid, p, h in assigns])
    _write(root, "car_details", [(p, "red", 2020, m[0], m[1], z) for p, m, z in {c[0]: c for c in cars}.values()])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(booking, max_size=14), st.lists(assign, max_size=14), st.lists(car, min_size=1, max_size=4))
def test_random_tables_match_models(spark, tmp_path_factory, bookings, assigns, cars):
    root = str(tmp_path_factory.mktemp("case"))
    _tables(root, bookings, assigns, cars)
    t = load_tables(spark, root, ["bookings", "assigns", "car_details"])
    got = sorted(tuple(r) for r in admission.admit_assignments(t).select("seq", "bid", "plate", "accepted", "reason").collect())
    assert got == sorted(models.admit_assignments(root))
    got = sorted(tuple(r) for r in allocation.auto_assign(t).collect())
    assert got == sorted(models.auto_assign(root))
