import datetime as dt

from fleetwise.operators import ledger


def test_only_broken_links_with_one_match_are_repaired(spark):
    day = dt.datetime(2025, 1, 1)
    bookings = spark.createDataFrame(
        [(1, "ÉVA@x.com ", "Kia", "Rio", day), (2, "Bo@x.com", "kia", " rio", day), (3, "al@x.com", "Kia", "Ceed", day), (4, None, "Kia", "Rio", day)],
        "bid long, email string, brand string, model string, logged_at timestamp",
    )
    tables = {
        "bookings": bookings,
        # the second booking's email is alike to two renters, the third is held as it stands
        "renters": spark.createDataFrame([("éva@x.com",), ("éva@x.com",), ("bo@x.com",), ("BO@x.com",), ("al@x.com",), ("AL@x.com",)], "email string"),
        "car_models": spark.createDataFrame([("Kia", "Rio")], "brand string, model string"),
        "assigns": spark.createDataFrame([(1, "sg1"), (1, "sg1"), (2, "SG1")], "bid long, plate string"),
        "car_details": spark.createDataFrame([("SG1",)], "plate string"),
    }
    links = ledger.broken_text_links(tables)
    assert {(r.bid, r.link): (r.n_matches, r.repaired) for r in links.collect()} == {
        (1, "email"): (1, ["éva@x.com"]),
        (2, "email"): (2, None),
        (2, "model"): (1, ["Kia", "Rio"]),
        (3, "model"): (0, None),
        (1, "plate"): (1, ["SG1"]),
    }
    repaired = ledger.repair_rows(bookings, links, "bookings").select("bid", "email", "brand", "model")
    assert sorted(tuple(r) for r in repaired.collect()) == [
        (1, "éva@x.com", "Kia", "Rio"), (2, "Bo@x.com", "Kia", "Rio"), (3, "al@x.com", "Kia", "Ceed"), (4, None, "Kia", "Rio"),
    ]
