"""All-or-nothing admission of each day's lifecycle rows.

A batch is the distinct assignment, handover and hire rows logged on one UTC
day. Days are taken in ascending order from empty tables; a day is stored
only if every row in it keeps every rule against the rows of earlier stored
days and against all other rows of the same day.

Whether a day is stored depends on earlier days only through a few
relations, all computed row-wise on the executors:

- the day's own failures: stateless rules, and clashes or repeated keys
  among its own rows; such a day is rejected whatever came before;
- clashes with rows of earlier days (a car or a driver double-booked, a key
  stored twice): the day is rejected if such an earlier day was stored;
- links from handovers and hires to an assignment logged on an earlier day:
  the day needs one of those days to be stored.

Those relations are reduced to a graph between days (its size is bounded by
the calendar and the number of clashing rows, not by the tables), which is
resolved in rounds: a day is decided as soon as every earlier day it depends
on is decided. The state is checkpointed every round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.links import flag_linked
from fleetwise.functions.periods import booking_end, utc_date
from fleetwise.functions.versions import current_bookings
from fleetwise.operators.admission import END_SLACK_DAYS, judge_cars
from fleetwise.operators.intervals import overlap_pairs
from fleetwise.session import work_dir



def _reasons(checks: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(name)) for name, bad in checks]))


def _batch_rows(tables: dict[str, DataFrame], name: str) -> DataFrame:
    return tables[name].where(F.col("logged_at").isNotNull()).distinct().withColumn("day", utc_date("logged_at"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def admit_batch(tables: dict[str, DataFrame], slack: int = END_SLACK_DAYS) -> DataFrame:
    """(day, n_rows, accepted, first_rule) for every day with lifecycle rows."""
    spark = tables["assigns"].sparkSession
    work_dir(spark)
    bookings = tables["bookings"]

    # assignments: stateless rules and their booking periods
    a = _batch_rows(tables, "assigns")
    booked = current_bookings(bookings, ["sdate", "days", "zip", "brand", "model"]).select(
        "bid", "sdate", "days", F.col("zip").alias("b_zip"), F.col("brand").alias("b_brand"), F.col("model").alias("b_model"), F.lit(True).alias("_bid_known")
    )
    a = judge_cars(a.join(booked, "bid", "left"), tables["car_details"]).select("bid", "plate", "day", "sdate", booking_end().alias("edate"), _reasons([
        ("assigned_location", F.col("bad_zip")),
        ("assigned_model", F.col("bad_model")),
        ("not_null", F.col("bid").isNull() | F.col("plate").isNull()),
        ("foreign_key", F.col("_bid_known").isNull() | ~F.col("plate_known")),
    ]).alias("reasons")).checkpoint()

    # handovers
    h = _batch_rows(tables, "handover")
    staff = tables["employees"].groupBy("eid").agg(F.collect_set("zip").alias("_zips"), F.lit(True).alias("_eid_known"))
    h = h.join(current_bookings(bookings, ["zip"]).select("bid", F.col("zip").alias("b_zip")), "bid", "left").join(staff, "eid", "left")
    h = h.select("bid", "eid", "day", _reasons([
        ("handover_location", F.exists("_zips", lambda z: z != F.col("b_zip"))),
        ("not_null", F.col("bid").isNull() | F.col("eid").isNull()),
        ("foreign_key", F.col("_eid_known").isNull()),
    ]).alias("reasons")).checkpoint()

    # hires
    r = _batch_rows(tables, "hires")
    r = r.join(current_bookings(bookings, ["sdate", "days"]).select("bid", "sdate", "days"), "bid", "left")
    r = flag_linked(r, ["eid"], tables["drivers"], ["eid"], "_eid_known")
    outside = (F.col("fromdate") < F.col("sdate")) | (F.col("todate") > F.date_add("sdate", F.col("days") - 1 + F.lit(slack)))
    nulls = (F.col("bid").isNull() | F.col("eid").isNull() | F.col("fromdate").isNull() | F.col("todate").isNull()
             | F.col("ccnum").isNull())
    r = r.withColumn("reasons", _reasons([
        ("hire_within_booking", outside),
        ("not_null", nulls),
        ("check", F.col("todate") < F.col("fromdate")),
        ("foreign_key", ~F.col("_eid_known")),
    ])).checkpoint()

    # clashes on a car or a driver, within a day or against an earlier day
    def day_edges(rows: DataFrame, resource: str, start: str, end: str, overlap: str, rule: str) -> DataFrame:
        """Pairs of a day and an earlier or equal one with clashing rows; rows alike in all of this are compared once."""
        spans = rows.groupBy(resource, start, end, "day").agg(F.count(F.lit(1)).alias("_n"))
        spans = spans.withColumn("_span", F.struct("day", start, end))
        pairs = overlap_pairs(spans.drop("_n"), resource, "_span", start, end, rule=overlap)
        between = pairs.select(F.greatest("l_day", "r_day").alias("day"), F.least("l_day", "r_day").alias("other"))
        known = F.col(resource).isNotNull() & (F.col(start) <= F.col(end))
        within = spans.where((F.col("_n") > 1) & known).select("day", F.col("day").alias("other"))
        return between.unionByName(within).distinct().withColumn("rule", F.lit(rule))

    car = day_edges(a, "plate", "sdate", "edate", "share_day", "car_double_booking")
    drv = day_edges(r, "eid", "fromdate", "todate", "touch", "driver_double_booking")

    # a key held twice: per table, the (bid, day) pairs of bids seen on several rows
    def key_days(rows: DataFrame, table: str) -> DataFrame:
        per = rows.where(F.col("bid").isNotNull()).groupBy("bid", "day").agg(F.count(F.lit(1)).alias("_n"))
        return per.select(F.to_json(F.struct(F.lit(table).alias("t"), "bid")).alias("key"), "day", "_n")

    kd = _union([key_days(a, "assigns"), key_days(h, "handover"), key_days(r, "hires")]).checkpoint()
    twice_in_day = kd.where(F.col("_n") > 1).select("day", F.lit("primary_key").alias("rule"))
    multi = kd.groupBy("key").agg(F.count(F.lit(1)).alias("_days")).where(F.col("_days") > 1).select("key")
    key_days_multi = kd.join(multi, "key", "left_semi").select("key", "day").checkpoint()

    # links from handovers and hires to assignments of the same or earlier days
    a_days = a.where(F.col("bid").isNotNull()).select("bid", F.col("day").alias("src")).distinct()
    linked = _union([h.select("bid", "day"), r.select("bid", "day")]).where(F.col("bid").isNotNull()).distinct()
    linked = linked.join(a_days, "bid", "left")
    per_link = linked.groupBy("bid", "day").agg(
        F.max((F.col("src") == F.col("day")).cast("int")).alias("_same"),
        F.count(F.when(F.col("src") < F.col("day"), 1)).alias("_earlier"),
    )
    no_source = per_link.where((F.coalesce(F.col("_same"), F.lit(0)) == 0) & (F.col("_earlier") == 0)).select("day")
    needs = per_link.where((F.coalesce(F.col("_same"), F.lit(0)) == 0) & (F.col("_earlier") > 0)).select("bid", "day")
    req = (
        needs.join(linked.where(F.col("src") < F.col("day")), ["bid", "day"])
        .select(F.to_json(F.struct("bid", "day")).alias("req"), "day", "src")
        .checkpoint()
    )

    own = _union([
        a.select("day", F.explode("reasons").alias("rule")),
        h.select("day", F.explode("reasons").alias("rule")),
        r.select("day", F.explode("reasons").alias("rule")),
        car.where(F.col("day") == F.col("other")).select("day", "rule"),
        drv.where(F.col("day") == F.col("other")).select("day", "rule"),
        twice_in_day,
        no_source.select("day", F.lit("foreign_key").alias("rule")),
    ]).distinct().checkpoint()
    conf = car.unionByName(drv).where(F.col("day") != F.col("other")).checkpoint()

    counts = _union([a.select("day"), h.select("day"), r.select("day")]).groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"))
    failed = own.select("day").distinct().withColumn("_failed", F.lit(True))
    state = counts.join(failed, "day", "left").select(
        "day", F.when(F.col("_failed"), F.lit("r")).otherwise(F.lit("u")).alias("status")
    ).checkpoint()

    # every round settles at least the earliest undecided row, so this ends
    while not state.where(F.col("status") == "u").isEmpty():
        st = state.select(F.col("day").alias("other"), F.col("status").alias("o"))
        c = conf.join(st, "other")
        c_bad = c.where(F.col("o") == "a").select("day")
        c_wait = c.where(F.col("o") == "u").select("day")
        ks = key_days_multi.join(state, "day")
        k_acc = ks.where(F.col("status") == "a").groupBy("key").agg(F.min("day").alias("_first"))
        k_bad = key_days_multi.join(k_acc, "key").where(F.col("day") > F.col("_first")).select("day")
        k_live = ks.where(F.col("status") != "r").groupBy("key").agg(F.min("day").alias("_first"))
        k_wait = key_days_multi.join(k_live, "key").where(F.col("day") > F.col("_first")).select("day")
        rs = req.join(state.select(F.col("day").alias("src"), F.col("status").alias("s")), "src")
        per_req = rs.groupBy("req", "day").agg(
            F.max((F.col("s") == "a").cast("int")).alias("_any_a"), F.max((F.col("s") == "u").cast("int")).alias("_any_u")
        )
        r_bad = per_req.where((F.col("_any_a") == 0) & (F.col("_any_u") == 0)).select("day")
        r_wait = per_req.where((F.col("_any_a") == 0) & (F.col("_any_u") == 1)).select("day")
        bad = _union([c_bad, k_bad, r_bad]).distinct().withColumn("_bad", F.lit(True))
        wait = _union([c_wait, k_wait, r_wait]).distinct().withColumn("_wait", F.lit(True))
        state = (
            state.join(bad, "day", "left").join(wait, "day", "left")
            .select(
                "day",
                F.when(F.col("status") != "u", F.col("status"))
                .when(F.col("_bad"), F.lit("r"))
                .when(F.col("_wait"), F.lit("u"))
                .otherwise(F.lit("a"))
                .alias("status"),
            )
            .checkpoint()
        )

    # every reason found for a rejected day: its own failures and clashes or missing links to stored days
    st = state.select(F.col("day").alias("other"), F.col("status").alias("o"))
    clash_found = conf.join(st, "other").where(F.col("o") == "a").select("day", "rule")
    k_acc = key_days_multi.join(state.where(F.col("status") == "a"), "day").groupBy("key").agg(F.min("day").alias("_first"))
    key_found = key_days_multi.join(k_acc, "key").where(F.col("day") > F.col("_first")).select(
        "day", F.lit("primary_key").alias("rule"))
    rs = req.join(state.select(F.col("day").alias("src"), F.col("status").alias("s")), "src")
    link_found = rs.groupBy("req", "day").agg(F.max((F.col("s") == "a").cast("int")).alias("_any_a")).where(
        F.col("_any_a") == 0).select("day", F.lit("foreign_key").alias("rule"))
    found = _union([own, clash_found, key_found, link_found]).groupBy("day").agg(F.min("rule").alias("first_rule"))
    out = counts.join(state, "day").join(found, "day", "left")
    accepted = F.col("status") == "a"
    return out.select(
        "day", F.col("n_rows").cast("long").alias("n_rows"), accepted.alias("accepted"),
        F.when(accepted, F.lit(None).cast("string")).otherwise(F.col("first_rule")).alias("first_rule"),
    )
