"""Ordered admission of lifecycle rows: replaying inserts in arrival order.

A row is admitted only if it keeps every rule given the rows admitted before
it; a rejected row is never stored and so blocks nothing. If A clashes with B
and B with C, admitting them in order keeps A and C. That is the greedy
maximal independent set of the conflict graph in arrival order, which is
computed here in rounds (Blelloch, Fineman and Shun, SPAA 2012) rather than
row by row:

- stateless rules (links, model, office, row checks) decide most rows at once;
- rows that share neither their key nor a day on their car or driver with another
  are decided by those rules alone; a pass over the periods in order of their start
  finds the others, and only they take part in what follows;
- every row that is left holds places: its key, and blocks of days on its car or
  driver (see :func:`fleetwise.operators.intervals.day_blocks`). Rows clash
  when they share a place, so the earliest row that a row clashes with is a
  minimum over its places, and clashing rows are never paired;
- these rows go through rounds: a row is admitted once no undecided or admitted row before it shares
  a place with it, and rejected once an admitted one does. The state is
  checkpointed every round.

Reasons are labelled last, first failing rule wins, in the order the rules
are tested on insert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.functions.keys import within_ranges
from fleetwise.functions.links import flag_linked
from fleetwise.functions.periods import booking_end
from fleetwise.functions.sequence import arrival_sequence
from fleetwise.functions.versions import current_of
from fleetwise.operators.intervals import day_blocks, overlap_pairs, top_level
from fleetwise.session import work_dir

# A hire may end this many days after the booking's last day.
END_SLACK_DAYS = 1
# Periods of one car or driver are compared within stretches of this many days.
STRETCH_DAYS = 28


def _period_places(rows: DataFrame, resource: str, start: str, end: str) -> DataFrame:
    """The places of rows that share a car or driver and a key: (seq, kind, name, at, whole)."""
    blocks = rows.where(F.col(start) <= F.col(end))
    blocks = blocks.select("seq", F.col(resource).cast("string").alias("name"), F.inline(day_blocks(start, end, top_level(blocks, start, end))))
    keys = rows.select("seq", F.lit(-1).alias("kind"), F.lit("").alias("name"), F.col("bid").alias("at"), F.lit(True).alias("whole"))
    return keys.unionByName(blocks.withColumnRenamed("level", "kind"))


def _flag_contested(rows: DataFrame, resource: str, start: str, end: str) -> DataFrame:
    """Adds ``contested``: whether a row shares its bid, or a day on its car or driver, with another row.

    A period that ends before it starts counts from the earlier to the later of its days.
    """
    known = F.col(resource).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull()
    lo, hi = (F.when(known, day(start, end)) for day in (F.least, F.greatest))
    in_order = Window.partitionBy(resource).orderBy(lo, "seq")
    reached = F.max(hi).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    meeting = (reached >= lo) | (F.lead(lo).over(in_order) <= hi)
    return rows.withColumn("contested", F.col("shared") | F.coalesce(meeting, F.lit(False)))


def admitted_on_resource(rows: DataFrame, resource: str, start: str, end: str, rule: str) -> tuple[DataFrame, DataFrame]:
    """(rows admitted, seqs that clash with a row admitted before them) when rows share a car or driver.

    Copies of a row share its bid and its clashes, so they never get in once the
    first was judged: only the first eligible one of each is compared with others.
    The rest are compared with admitted rows, which never overlap on a resource.
    """
    work_dir(rows.sparkSession)
    periods = rows.select("seq", resource, start, end)
    first = (
        rows.where("eligible").select("seq", "bid", resource, start, end).repartition("bid")
        .groupBy("bid", resource, start, end).agg(F.min("seq").alias("seq"))
        .withColumn("shared", F.count("*").over(Window.partitionBy("bid")) > 1)
        .checkpoint()
    )
    contested = _flag_contested(first, resource, start, end).where("contested").checkpoint()
    settled = admit_by_places(_period_places(contested, resource, start, end), ["kind", "name", "at"])
    refused = contested.select("seq").join(settled, "seq", "left_anti")
    admitted = first.drop("shared").join(refused, "seq", "left_anti").checkpoint()
    kept = admitted.select(*periods.columns)
    late = overlap_pairs(periods, resource, "seq", start, end, rule=rule, other=kept, width=STRETCH_DAYS).where("r_seq < l_seq")
    return admitted, late.select(F.col("l_seq").alias("seq")).distinct()


def admit_by_places(places: DataFrame, place: list[str]) -> DataFrame:
    """Seqs admitted by replaying rows in seq order when rows clash through places.

    places: seq, the columns named by ``place``, and whole; every row has a place that it
    holds whole. Two rows clash if they share a place that one of them holds whole. A row
    is admitted if it clashes with no admitted row of a smaller seq.
    """
    work_dir(places.sparkSession)

    def nearest(live: DataFrame, asking: DataFrame, picks: dict[str, tuple]) -> DataFrame:
        """For each asking row, the picked seqs of the rows that it clashes with, itself included."""
        seqs = {name: (pick, F.when(which, F.col("seq"))) for name, (pick, which) in picks.items()}
        held = live.groupBy(*place).agg(
            *[pick(seq).alias(f"any_{name}") for name, (pick, seq) in seqs.items()],
            *[pick(F.when(F.col("whole"), seq)).alias(f"whole_{name}") for name, (pick, seq) in seqs.items()],
        )
        best = [pick(F.when(F.col("whole"), F.col(f"any_{name}")).otherwise(F.col(f"whole_{name}"))).alias(name) for name, (pick, _) in picks.items()]
        return asking.select("seq", *place, "whole").join(held, place).groupBy("seq").agg(*best)

    places = places.checkpoint()
    every = F.lit(True)
    reach = nearest(places, places, {"first": (F.min, every), "last": (F.max, every)}).checkpoint()
    free = reach.where("first = seq AND last = seq").select("seq")
    live = places.join(reach.where("first < seq OR last > seq").select("seq"), "seq", "left_semi").withColumn("admitted", F.lit(False)).checkpoint()
    # every round settles at least the earliest undecided row, so this ends
    while not (undecided := live.where("NOT admitted")).isEmpty():
        met = nearest(live, undecided, {"first": (F.min, every), "barrier": (F.min, F.col("admitted"))})
        verdict = met.select("seq", F.when(F.col("barrier") < F.col("seq"), "out").when(F.col("first") == F.col("seq"), "in").alias("verdict"))
        live = live.join(verdict, "seq", "left").where("verdict IS NULL OR verdict = 'in'")
        live = live.select("seq", *place, "whole", (F.col("admitted") | F.col("verdict").isNotNull()).alias("admitted")).checkpoint()
    return free.unionByName(live.select("seq").distinct())


def _arrivals(new: DataFrame, order: list[str], prior: DataFrame | None, offset: int) -> tuple[DataFrame, DataFrame | None]:
    """(new rows numbered offset + 1.. in arrival order and earlier admitted rows with bids near theirs, the other earlier ones).

    ``prior`` holds rows admitted earlier, with their seq (all below offset).
    Admitted rows never clash with each other, so they stay admitted.
    ``_new`` marks the rows to report.
    """
    a = arrival_sequence(new, order)
    a = a.withColumn("seq", F.col("seq") + F.lit(offset)).withColumn("_new", F.lit(True))
    if prior is None:
        return a, None
    near = within_ranges(a, "bid")
    return a.unionByName(prior.where(near).withColumn("_new", F.lit(False)), allowMissingColumns=True), prior.where(~near)


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check that is true, else null."""
    out = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def _shared() -> Column:
    """Whether another row has the row's bid."""
    return F.count("*").over(Window.partitionBy("bid")) > 1


def _decide(rows: DataFrame, earlier: DataFrame | None, resource: str, start: str, end: str, rule: str,
            before: list[tuple[str, str]], clash: str, after: list[tuple[str, str]], last: list[tuple[str, str]]) -> DataFrame:
    """Adds accepted and reason to every new row.

    ``rows`` are stored rows with seq, bid, eligible, shared and _new; ``earlier`` are rows admitted
    earlier whose bids no new row has. Reason order: ``before`` stateless rules, then the clash on
    the car or driver, then ``after`` stateless rules, then primary_key (an admitted row with a
    smaller seq and the same bid), then ``last`` stateless rules. Rules are (name, column that is
    true if the row breaks it).
    """
    if earlier is not None:
        rows = rows.checkpoint()
        since, until = rows.where("_new").agg(F.min(F.least(start, end)), F.max(F.greatest(start, end))).first()
        reaching = earlier.where((F.col(end) >= F.lit(since)) & (F.col(start) <= F.lit(until))).select("seq", "bid", resource, start, end)
        flags = {"eligible": F.lit(True), "shared": F.lit(False), "_new": F.lit(False)}
        rows = rows.unionByName(reaching.withColumns(flags), allowMissingColumns=True)
    rows = _flag_contested(rows, resource, start, end).checkpoint()
    contested = rows.where("contested").select("seq", "bid", resource, start, end, "eligible")
    admitted, clashed = admitted_on_resource(contested, resource, start, end, rule)
    verdicts = (
        contested.select("seq", "bid")
        .join(admitted.select("bid", F.col("seq").alias("_key_first")), "bid", "left").drop("bid")
        .join(clashed.withColumn("_clash", F.lit(True)), "seq", "left")
        .checkpoint()
    )
    # only contested rows need a join; the many others are decided where they are
    alone = rows.where("_new AND NOT contested").withColumns({"_key_first": F.lit(None).cast("long"), "_clash": F.lit(None).cast("boolean")})
    judged = alone.unionByName(rows.where("_new AND contested").join(verdicts, "seq"))
    named = lambda rules: [(name, F.col(broken)) for name, broken in rules]
    checks = [*named(before), (clash, F.col("_clash")), *named(after), ("primary_key", F.col("seq") > F.col("_key_first")), *named(last)]
    accepted = F.when(F.col("contested"), F.coalesce(F.col("seq") == F.col("_key_first"), F.lit(False))).otherwise(F.col("eligible"))
    out = judged.withColumn("accepted", accepted)
    return out.withColumn("reason", F.when(~F.col("accepted"), _first_reason(checks)))


def judge_cars(rows: DataFrame, car_details: DataFrame) -> DataFrame:
    """Adds bad_zip, bad_model and plate_known to rows with a plate and the booking's b_zip, b_brand and b_model.

    bad_zip: the car is parked at another office; bad_model: no car with this plate is of the booked model.
    """
    cars = car_details.groupBy("plate").agg(
        F.collect_set(F.struct("brand", "model")).alias("_models"), F.collect_set("zip").alias("_zips"), F.lit(True).alias("plate_known")
    )
    model_ok = F.exists("_models", lambda m: (m["brand"] == F.col("b_brand")) & (m["model"] == F.col("b_model")))
    return rows.join(cars, "plate", "left").withColumns({
        "bad_zip": F.coalesce(F.exists("_zips", lambda z: z != F.col("b_zip")), F.lit(False)),
        "bad_model": ~F.coalesce(model_ok, F.lit(False)),
        "plate_known": F.coalesce("plate_known", F.lit(False)),
    }).drop("_models", "_zips")


def admit_assignments(tables: dict[str, DataFrame], prior: DataFrame | None = None, offset: int = 0) -> DataFrame:
    """Assignments replayed in arrival order (logged_at, bid, plate).

    Reason order: car_double_booking, assigned_location, assigned_model,
    not_null, primary_key, foreign_key. ``prior`` needs seq, bid, plate, sdate and edate.
    Columns: seq, bid, plate, logged_at, sdate, edate (the days the car is taken), accepted, reason.
    """
    if prior is not None:
        prior = prior.select("seq", "bid", "plate", "sdate", "edate")
    earlier_days = None if prior is None else prior.withColumnsRenamed({"sdate": "_sdate", "edate": "_edate"})
    a, earlier = _arrivals(tables["assigns"].select("bid", "plate", "logged_at"), ["logged_at", "bid", "plate"], earlier_days, offset)
    if prior is None:
        a = a.withColumns({"_sdate": F.lit(None).cast("date"), "_edate": F.lit(None).cast("date")})
    else:
        earlier = earlier.withColumnsRenamed({"_sdate": "sdate", "_edate": "edate"})
    cb = current_of(tables, ["bid", "sdate", "days", "zip", "brand", "model"]).select(
        "bid", "sdate", "days", F.col("zip").alias("b_zip"), F.col("brand").alias("b_brand"), F.col("model").alias("b_model"),
        F.lit(True).alias("bid_known"),
    )
    rows = judge_cars(a.join(cb, "bid", "left").withColumn("shared", _shared()), tables["car_details"]).select(
        "seq", "bid", "plate", "logged_at", "_new", "shared",
        F.when(F.col("_new"), F.col("sdate")).otherwise(F.col("_sdate")).alias("sdate"),
        F.when(F.col("_new"), booking_end()).otherwise(F.col("_edate")).alias("edate"),
        "bad_zip", "bad_model",
        (F.col("bid").isNull() | F.col("plate").isNull()).alias("nulls"),
        (F.col("bid_known").isNull() | ~F.col("plate_known")).alias("unknown"),
    )
    rows = rows.withColumn("eligible", F.expr("NOT _new OR NOT (bad_zip OR bad_model OR nulls OR unknown)"))
    stateless = [("assigned_location", "bad_zip"), ("assigned_model", "bad_model"), ("not_null", "nulls")]
    out = _decide(rows, earlier, "plate", "sdate", "edate", "share_day", [], "car_double_booking", stateless, [("foreign_key", "unknown")])
    return out.select("seq", "bid", "plate", "logged_at", "sdate", "edate", "accepted", "reason")


def admit_handovers(tables: dict[str, DataFrame], prior: DataFrame | None = None, offset: int = 0) -> DataFrame:
    """Handovers replayed in arrival order (logged_at, bid, eid).

    Reason order: handover_location, not_null, primary_key, foreign_key. The
    only clash with earlier rows is a bid handed over twice, so the admitted
    row of a bid is its first row passing the other rules.
    Columns: seq, bid, eid, logged_at, accepted, reason.
    """
    prior = None if prior is None else prior.select("seq", "bid")
    h, _ = _arrivals(tables["handover"].select("bid", "eid", "logged_at"), ["logged_at", "bid", "eid"], prior, offset)
    cb = current_of(tables, ["bid", "zip"]).select("bid", F.col("zip").alias("b_zip"))
    staff = tables["employees"].groupBy("eid").agg(F.collect_set("zip").alias("_zips"), F.lit(True).alias("eid_known"))
    rows = flag_linked(h.join(staff, "eid", "left").join(cb, "bid", "left"), ["bid"], tables["assigns"], ["bid"], "bid_known")
    bad_zip = F.coalesce(F.exists("_zips", lambda z: z != F.col("b_zip")), F.lit(False))
    nulls, unknown = F.col("bid").isNull() | F.col("eid").isNull(), ~F.col("bid_known") | F.col("eid_known").isNull()
    rows = rows.withColumn("eligible", ~F.col("_new") | ~(bad_zip | nulls | unknown))
    rows = rows.withColumn("_key_first", F.min(F.when(F.col("eligible"), F.col("seq"))).over(Window.partitionBy("bid")))
    checks = [("handover_location", bad_zip), ("not_null", nulls), ("primary_key", F.col("seq") > F.col("_key_first")), ("foreign_key", unknown)]
    rows = rows.where("_new").withColumn("accepted", F.coalesce(F.col("seq") == F.col("_key_first"), F.lit(False)))
    return rows.select("seq", "bid", "eid", "logged_at", "accepted", F.when(~F.col("accepted"), _first_reason(checks)).alias("reason"))


def admit_hires(
    tables: dict[str, DataFrame], prior: DataFrame | None = None, offset: int = 0, slack: int = END_SLACK_DAYS
) -> DataFrame:
    """Driver hires replayed in arrival order (logged_at, bid, eid, fromdate).

    Reason order: hire_within_booking, driver_double_booking, not_null,
    check, primary_key, foreign_key. ``prior`` needs seq, bid, eid, fromdate and todate.
    Columns: seq, bid, eid, fromdate, todate, ccnum, logged_at, accepted, reason.
    """
    prior = None if prior is None else prior.select("seq", "bid", "eid", "fromdate", "todate")
    h, earlier = _arrivals(
        tables["hires"].select("bid", "eid", "fromdate", "todate", "ccnum", "logged_at"),
        ["logged_at", "bid", "eid", "fromdate"], prior, offset,
    )
    cb = current_of(tables, ["bid", "sdate", "days"]).select("bid", "sdate", "days")
    rows = flag_linked(h.join(cb, "bid", "left"), ["bid"], tables["assigns"], ["bid"], "bid_known").withColumn("shared", _shared())
    rows = flag_linked(rows, ["eid"], tables["drivers"], ["eid"], "eid_known")
    outside = (F.col("fromdate") < F.col("sdate")) | (F.col("todate") > F.date_add("sdate", F.col("days") - 1 + F.lit(slack)))
    nulls = (
        F.col("bid").isNull() | F.col("eid").isNull() | F.col("fromdate").isNull() | F.col("todate").isNull()
        | F.col("ccnum").isNull()
    )
    rows = rows.select(
        *h.columns, "shared", F.coalesce(outside, F.lit(False)).alias("outside"), nulls.alias("nulls"),
        F.coalesce(F.col("todate") < F.col("fromdate"), F.lit(False)).alias("reversed"), (~F.col("bid_known") | ~F.col("eid_known")).alias("unknown"),
    )
    rows = rows.withColumn("eligible", F.expr("NOT _new OR NOT (outside OR nulls OR reversed OR unknown)"))
    after = [("not_null", "nulls"), ("check", "reversed")]
    before, last = [("hire_within_booking", "outside")], [("foreign_key", "unknown")]
    out = _decide(rows, earlier, "eid", "fromdate", "todate", "touch", before, "driver_double_booking", after, last)
    return out.select("seq", "bid", "eid", "fromdate", "todate", "ccnum", "logged_at", "accepted", "reason")
