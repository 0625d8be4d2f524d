import datetime as dt

from fleetwise.schema import SCHEMAS
from fleetwise.sources.bookings import merge_bookings


def _booking(bid, days, minute):
    day = dt.date(2025, 5, 1)
    return (bid, day, days, "a@x.com", "1", day, "Kia", "Rio", 1, dt.datetime(2025, 4, 1, 0, minute))


def test_a_batch_rewrites_only_its_partitions_and_replays_change_nothing(spark, tmp_path):
    path = tmp_path / "bookings"

    def merge(name, rows):
        merge_bookings(spark.createDataFrame(rows, SCHEMAS["bookings"]), str(path), str(tmp_path / name), bids_per_partition=10)
        return sorted((r.bid, r.days) for r in spark.read.parquet(str(path)).collect())

    def files(part):
        return {f.name for f in (path / f"part={part}").glob("*.parquet")}

    assert merge("a", [_booking(1, 3, 0), _booking(2, 3, 5), _booking(11, 3, 0)]) == [(1, 3), (2, 3), (11, 3)]
    before = files(1)
    # the second row is older than the stored one
    batch = [_booking(1, 4, 1), _booking(2, 9, 1), _booking(3, 1, 1)]
    assert merge("b", batch) == [(1, 4), (2, 3), (3, 1), (11, 3)]
    assert merge("c", batch) == [(1, 4), (2, 3), (3, 1), (11, 3)]
    assert files(1) == before
