"""Stream jobs equal their batch versions, also when stopped and restarted."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetwise.functions.keys import id_blocks, with_ids, within_ranges
from fleetwise.operators import admission
from fleetwise.schema import SCHEMAS
from fleetwise.sources.tables import load_tables
from fleetwise.streaming import admission as stream_admission


def test_assignments_stream_with_restart_equals_batch(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    t = load_tables(spark, root, ["assigns", "bookings", "car_details"])
    day = F.to_date("logged_at")
    cut = t["assigns"].agg(F.percentile_approx(day.cast("timestamp").cast("long"), 0.5)).first()[0]
    early = t["assigns"].where(day.cast("timestamp").cast("long") <= cut)
    late = t["assigns"].where(day.cast("timestamp").cast("long") > cut)
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    static = {k: t[k] for k in ("bookings", "car_details")}
    early.coalesce(1).write.parquet(source, mode="append")
    stream_admission.admit_stream(spark, "assigns", source, static, out, ckpt).awaitTermination()
    late.coalesce(1).write.parquet(source, mode="append")
    stream_admission.admit_stream(spark, "assigns", source, static, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in stream_admission.decisions(spark, out).select("seq", "bid", "plate", "accepted", "reason").collect())
    exp = sorted(tuple(r) for r in admission.admit_assignments(t).select("seq", "bid", "plate", "accepted", "reason").collect())
    assert got == exp
    # nothing new arrived: a third start changes nothing
    stream_admission.admit_stream(spark, "assigns", source, static, out, ckpt).awaitTermination()
    assert stream_admission.decisions(spark, out).count() == len(exp)


def test_booking_stream_keeps_latest_version_and_drops_invalidated(spark, tmp_path):
    from fleetwise.streaming import bookings as stream_bookings

    # made-up bookings, renter and office for the test
    d, t0 = dt.date, dt.datetime(2025, 1, 1)
    row = lambda bid, days, hours: (bid, d(2025, 3, 1), days, "r@x", "c", d(2025, 1, 1), "B", "M", 10, t0 + dt.timedelta(hours=hours))
    static = {
        "renters": spark.createDataFrame([("r@x", d(1990, 1, 1), "a", None, "f", "l")], SCHEMAS["renters"]),
        "locations": spark.createDataFrame([(10, "x", "y")], SCHEMAS["locations"]),
        "car_models": spark.createDataFrame([("B", "M", 4, None, None)], SCHEMAS["car_models"]),
    }
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    waves = [[row(1, 3, 0), row(2, 3, 0)], [row(1, 0, 5), row(2, 9, 1)], [row(2, 4, 0)]]
    for wave in waves:
        spark.createDataFrame(wave, SCHEMAS["bookings"]).coalesce(1).write.parquet(source, mode="append")
        stream_bookings.ingest_bookings_stream(spark, source, static, out, ckpt).awaitTermination()
    valid = {r["bid"]: r["days"] for r in stream_bookings.valid_bookings(spark, out).collect()}
    assert valid == {2: 9}
    assert [r["bid"] for r in stream_bookings.quarantined_bookings(spark, out).collect()] == [1]
    # bookings are stored once, with the rules they break
    assert sorted(os.listdir(out)) == ["judged", "staging"]


def test_a_batch_reads_only_the_history_near_its_ids(spark):
    # made-up ids for the test: a week's bookings, one mistyped id and a missing one
    week = spark.createDataFrame([(i,) for i in [*range(90_000, 91_000), 7, None]], "bid long")
    history = spark.range(100_000).select(F.col("id").alias("bid"))
    near = history.where(within_ranges(week, "bid"))
    assert near.join(week, "bid", "left_semi").count() == 1001
    assert near.count() < 10_000
    assert history.where(within_ranges(week.where("bid IS NULL"), "bid")).count() == 0


def test_later_batches_clash_with_admitted_rows(spark, tmp_path):
    # made-up bookings and cars for the test: the second file books a taken car, repeats a bid and names a far one
    d, t0 = dt.date, dt.datetime(2025, 1, 1)
    booking = lambda bid, month, day: (bid, d(2025, month, day), 5, "r@x", "c", d(2025, 1, 1), "B", "M", 10, t0)
    bookings = [booking(1, 2, 1), booking(2, 2, 20), booking(900, 2, 4), booking(901, 2, 9), booking(902, 9, 1)]
    static = {
        "bookings": spark.createDataFrame(bookings, SCHEMAS["bookings"]),
        "car_details": spark.createDataFrame([(p, "red", 2020, "B", "M", 10) for p in ("P", "Q")], SCHEMAS["car_details"]),
    }
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    waves = [[(1, "P"), (2, "P")], [(900, "P"), (901, "P"), (902, "P"), (2, "Q"), (555, "Q")]]
    for n, wave in enumerate(waves):
        rows = [(bid, plate, t0 + dt.timedelta(days=n, minutes=i)) for i, (bid, plate) in enumerate(wave)]
        spark.createDataFrame(rows, SCHEMAS["assigns"]).coalesce(1).write.parquet(source, mode="append")
        stream_admission.admit_stream(spark, "assigns", source, static, out, ckpt).awaitTermination()
    got = {(r["seq"], r["bid"]): r["reason"] for r in stream_admission.decisions(spark, out).collect()}
    assert got == {
        (1, 1): None, (2, 2): None, (3, 900): "car_double_booking", (4, 901): None, (5, 902): None, (6, 2): "primary_key", (7, 555): "assigned_model"
    }


def test_a_batch_takes_only_its_own_bids_from_the_static_tables(spark, tmp_path, monkeypatch):
    # made-up hires for the test: their bids are spread over all bookings, so ranges of ids would keep every row
    d, t0 = dt.date, dt.datetime(2025, 1, 1)
    bids = [3, 500, 999]
    bookings = [(i, d(2025, 2, 1), 5, "r@x", "c", d(2025, 1, 1), "B", "M", 10, t0) for i in range(1, 1000)]
    static = {
        "bookings": spark.createDataFrame(bookings, SCHEMAS["bookings"]),
        "assigns": spark.createDataFrame([(i, "P", t0) for i in range(1, 1000)], SCHEMAS["assigns"]),
        "drivers": spark.createDataFrame([(i, str(i)) for i in bids], SCHEMAS["drivers"]),
    }
    replay, columns = stream_admission.REPLAYS["hires"]
    taken = {}

    def watched(tables, **earlier):
        taken.update({name: sorted(r["bid"] for r in tables[name].collect()) for name in ("bookings", "assigns")})
        return replay(tables, **earlier)

    monkeypatch.setitem(stream_admission.REPLAYS, "hires", (watched, columns))
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    hires = [(i, i, d(2025, 2, 1), d(2025, 2, 2), "c", t0) for i in [*bids, 5000]]
    spark.createDataFrame(hires, SCHEMAS["hires"]).coalesce(1).write.parquet(source)
    stream_admission.admit_stream(spark, "hires", source, static, out, ckpt).awaitTermination()
    assert taken == {"bookings": bids, "assigns": bids}
    assert {r["bid"]: r["reason"] for r in stream_admission.decisions(spark, out).collect()} == {3: None, 500: None, 999: None, 5000: "foreign_key"}


def test_rows_are_found_by_sets_of_ids(spark):
    # made-up ids for the test: ends of blocks, negative and extreme ones, repeats and a missing one
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 127, 128, 128, 2**63 - 1, None]
    others = [-(2**63) + 1, -66, -2, 1, 62, 65, 129, 2**63 - 2]
    blocks = id_blocks(spark.createDataFrame([(i,) for i in ids], "bid long"), "bid")
    df = spark.createDataFrame([(i, "x") for i in [*ids, *others]], "bid long, note string")
    for max_sent in (1000, 0):
        found = with_ids(df, "bid", blocks, max_sent)
        assert found.columns == df.columns
        assert sorted(r["bid"] for r in found.collect()) == sorted(i for i in ids if i is not None)
