"""CSV round trips keep nulls, empty strings, quotes, line breaks and Unicode."""

import datetime as dt

from fleetwise.plans.ingest import import_renters_csv
from fleetwise.schema import SCHEMAS
from fleetwise.sources import csv

# made-up renters for the test, with awkward text
ROWS = [
    ("a@x", dt.date(1990, 1, 1), 'line1\nline2, "q"', 81234567, " Zoë ", ""),
    ("b@x", None, None, None, "", None),
    ("d@x", None, "\ue000", None, "\ue000", "\ue000"),
    ("  c@x ", dt.date(2000, 2, 29), '""', 99999999, "名前", "x,y"),
]


def test_round_trip_typed(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMAS["renters"])
    csv.write_csv(df, str(tmp_path / "r"))
    got = import_renters_csv(spark, str(tmp_path / "r"), out=str(tmp_path / "o"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(ROWS, key=str)
    assert spark.read.parquet(str(tmp_path / "o" / "rejected_lines")).count() == 0


def test_round_trip_text(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMAS["renters"])
    csv.write_csv(df, str(tmp_path / "r"))
    got = csv.read_csv_text(spark, str(tmp_path / "r"), SCHEMAS["renters"].fieldNames())
    text = {r["email"]: tuple(r) for r in got.collect()}
    assert text["b@x"] == ("b@x", None, None, None, "", None)
    assert text["a@x"][1] == "1990-01-01" and text["a@x"][5] == ""


def test_unparsable_line_is_rejected(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    (folder / "part.csv").write_text("email,dob,address,phone,fsname,lsname\nz@x,not-a-date,a,1,f,l\ny@x,2001-01-01,a,80000001,f,l\n")
    good, bad = csv.read_csv_typed(spark, str(folder), SCHEMAS["renters"], str(tmp_path / "parsed"))
    assert good.count() == 1 and bad.count() == 1
    assert [r["email"] for r in good.collect()] == ["y@x"]
    assert [r["line"] for r in bad.collect()] == ["z@x,not-a-date,a,1,f,l"]
