"""Logged admin procedure calls: staff onboarding, fleet onboarding, returns.

Calls run in ascending (called_at, call_id), a call delivered twice counting
once. Each call is all-or-nothing. A call's rows are first judged on their
own and against the stored tables (stateless); the remaining calls clash
with each other only through keys they would both add (an employee id, a
licence, a model, a plate), which the keyed greedy replay of
:mod:`fleetwise.operators.admission` resolves in arrival order.

Parallel arrays are unnested with :func:`fleetwise.functions.arrays.unnest_parallel`:
a missing position reads as null and extra positions in the other arrays are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.arrays import unnest_parallel
from fleetwise.functions.sequence import arrival_sequence
from fleetwise.functions.versions import current_bookings, latest_version
from fleetwise.operators.admission import admit_by_places
from fleetwise.schema import PHONE_MAX, PHONE_MIN


def logged_calls(admin_calls: DataFrame, proc: str, payload: str) -> DataFrame:
    """Distinct calls of one procedure in run order, with seq."""
    calls = latest_version(admin_calls.where(F.col("proc") == proc).select("call_id", "called_at", payload), ["call_id"], "called_at")
    return arrival_sequence(calls, ["called_at", "call_id"])


def _first(checks: list[tuple[str, Column]]) -> Column:
    out = F.lit(None).cast("string")
    for name, bad in reversed(checks):
        out = F.when(F.coalesce(bad, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def _key(kind: str, *cols: Column) -> Column:
    return F.to_json(F.struct(F.lit(kind).alias("k"), *cols))


def _decide(calls: DataFrame, row_reasons: DataFrame, keys: DataFrame) -> DataFrame:
    """Per call: accepted, reason. row_reasons: seq, reason (null when the row is fine)."""
    bad = row_reasons.where(F.col("reason").isNotNull()).groupBy("seq").agg(F.min("reason").alias("reason"))
    judged = calls.select("seq", "call_id").join(bad, "seq", "left").withColumn("eligible", F.col("reason").isNull())
    judged = judged.checkpoint()
    eligible = judged.where("eligible").select("seq")
    own = eligible.select("seq", _key("call", F.col("seq")).alias("key"))  # a call that claims no key is free
    places = own.unionByName(keys.where(F.col("key").isNotNull()).join(eligible, "seq", "left_semi").select("seq", "key")).distinct()
    admitted = admit_by_places(places.withColumn("whole", F.lit(True)), ["key"]).select("seq", F.lit(True).alias("accepted"))
    out = judged.join(admitted, "seq", "left").withColumn("accepted", F.coalesce(F.col("accepted"), F.lit(False)))
    return out.withColumn(
        "reason",
        F.when(F.col("accepted"), F.lit(None)).otherwise(F.coalesce(F.col("reason"), F.lit("taken_by_earlier_call"))),
    ).select("seq", "call_id", "accepted", "reason")


def onboard_staff(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(added employees: call_id, eid, ename, ephone, zip, pdvl; decision per call)."""
    calls = logged_calls(tables["admin_calls"], "add_employees", "staff").checkpoint()
    rows = unnest_parallel(
        calls, ["seq", "call_id"], ("eid", F.col("staff.eids")),
        {"ename": F.col("staff.enames"), "ephone": F.col("staff.ephones"), "zip": F.col("staff.zips"),
         "pdvl": F.col("staff.pdvls")},
    )
    zips = tables["locations"].select("zip").dropna().distinct().withColumn("_zip_ok", F.lit(True))
    eids = tables["employees"].select("eid").dropna().distinct().withColumn("_eid_taken", F.lit(True))
    pdvls = tables["drivers"].select("pdvl").dropna().distinct().withColumn("_pdvl_taken", F.lit(True))
    dup_eid = rows.groupBy("seq", "eid").agg(F.count(F.lit(1)).alias("_n_eid"))
    dup_pdvl = rows.where(F.col("pdvl").isNotNull()).groupBy("seq", "pdvl").agg(F.count(F.lit(1)).alias("_n_pdvl"))
    r = (
        rows.join(zips, "zip", "left").join(eids, "eid", "left").join(pdvls, "pdvl", "left")
        .join(dup_eid, ["seq", "eid"], "left").join(dup_pdvl, ["seq", "pdvl"], "left")
    )
    reason = _first([
        ("not_null", F.col("eid").isNull() | F.col("ename").isNull() | F.col("zip").isNull()),
        ("check:ephone_range", ~F.col("ephone").between(PHONE_MIN, PHONE_MAX)),
        ("foreign_key:zip", F.col("_zip_ok").isNull()),
        ("eid_exists", F.col("_eid_taken").isNotNull()),
        ("pdvl_exists", F.col("_pdvl_taken").isNotNull()),
        ("eid_repeated_in_call", F.col("_n_eid") > 1),
        ("pdvl_repeated_in_call", F.col("_n_pdvl") > 1),
    ])
    r = r.withColumn("reason", reason).checkpoint()
    keys = r.select("seq", _key("eid", F.col("eid")).alias("key")).where(F.col("eid").isNotNull()).unionByName(
        r.where(F.col("pdvl").isNotNull()).select("seq", _key("pdvl", F.col("pdvl")).alias("key"))
    )
    decisions = _decide(calls, r.select("seq", "reason"), keys).checkpoint()
    added = r.join(decisions.where("accepted").select("seq"), "seq", "left_semi")
    return added.select("call_id", "eid", "ename", "ephone", "zip", "pdvl"), decisions


def onboard_fleet(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(added cars with their new model, one row with null car columns for a call without plates; decisions)."""
    calls = logged_calls(tables["admin_calls"], "add_car", "fleet").checkpoint()
    f = "fleet."
    model_cols = [F.col(f + c).alias(c) for c in ["brand", "model", "capacity", "deposit", "daily"]]
    head = calls.select("seq", "call_id", *model_cols)
    cars = unnest_parallel(
        calls, ["seq"], ("plate", F.col("fleet.plates")),
        {"color": F.col("fleet.colors"), "pyear": F.col("fleet.pyears"), "zip": F.col("fleet.zips")},
    )
    stored_models = tables["car_models"].select("brand", "model").dropna().distinct().withColumn("_model_taken", F.lit(True))
    h = head.join(stored_models, ["brand", "model"], "left")
    model_reason = _first([
        ("not_null", F.col("brand").isNull() | F.col("model").isNull() | F.col("capacity").isNull()
         | F.col("deposit").isNull() | F.col("daily").isNull()),
        ("check:capacity_positive", F.col("capacity") <= 0),
        ("check:deposit_positive", F.col("deposit") <= 0),
        ("check:daily_positive", F.col("daily") <= 0),
        ("model_exists", F.col("_model_taken").isNotNull()),
    ])
    zips = tables["locations"].select("zip").dropna().distinct().withColumn("_zip_ok", F.lit(True))
    plates = tables["car_details"].select("plate").dropna().distinct().withColumn("_plate_taken", F.lit(True))
    dup = cars.where(F.col("plate").isNotNull()).groupBy("seq", "plate").agg(F.count(F.lit(1)).alias("_n"))
    c = cars.join(zips, "zip", "left").join(plates, "plate", "left").join(dup, ["seq", "plate"], "left")
    car_reason = _first([
        ("not_null", F.col("plate").isNull() | F.col("color").isNull() | F.col("zip").isNull()),
        ("foreign_key:zip", F.col("_zip_ok").isNull()),
        ("check:pyear_after_1900", F.col("pyear") <= 1900),
        ("plate_exists", F.col("_plate_taken").isNotNull()),
        ("plate_repeated_in_call", F.col("_n") > 1),
    ])
    c = c.withColumn("reason", car_reason).checkpoint()
    h = h.withColumn("reason", model_reason).checkpoint()
    reasons = h.select("seq", "reason").unionByName(c.select("seq", "reason"))
    keys = h.where(F.col("brand").isNotNull() & F.col("model").isNotNull()).select(
        "seq", _key("model", F.col("brand"), F.col("model")).alias("key")
    ).unionByName(c.where(F.col("plate").isNotNull()).select("seq", _key("plate", F.col("plate")).alias("key")))
    decisions = _decide(calls, reasons, keys).checkpoint()
    ok = decisions.where("accepted").select("seq")
    models = h.join(ok, "seq", "left_semi").select("seq", "call_id", "brand", "model", "capacity", "deposit", "daily")
    added = models.join(c.select("seq", "plate", "color", "pyear", "zip"), "seq", "left")
    return (
        added.select("call_id", "brand", "model", "capacity", "deposit", "daily", "plate", "color", "pyear", "zip"),
        decisions,
    )


def settle_returns(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(accepted returns: call_id, bid, eid, ccnum, cost; decision per call).

    cost = daily x days - deposit of the booking's current version and model,
    rounded half away from zero. A bid is settled at most once: the first
    call for it that passes the other rules wins.
    """
    calls = logged_calls(tables["admin_calls"], "return_car", "ret")
    rows = calls.select("seq", "call_id", F.col("ret.bid").alias("bid"), F.col("ret.eid").alias("eid"))
    cb = current_bookings(tables["bookings"], ["bid", "days", "ccnum", "brand", "model"]).select("bid", "days", "ccnum", "brand", "model")
    prices = tables["car_models"].select("brand", "model", "deposit", "daily").distinct()
    priced = cb.join(prices, ["brand", "model"]).select(
        "bid", "ccnum", F.round(F.col("daily") * F.col("days") - F.col("deposit"), 0).cast("decimal(18,4)").alias("cost")
    )
    # a booking whose model has two different prices cannot be costed
    priced = priced.groupBy("bid").agg(
        F.first("ccnum").alias("ccnum"), F.min("cost").alias("cost"), F.countDistinct("cost").alias("_prices")
    ).where(F.col("_prices") == 1).drop("_prices")
    handed = tables["handover"].select("bid").dropna().distinct().withColumn("_handed", F.lit(True))
    staff = tables["employees"].select("eid").dropna().distinct().withColumn("_staff", F.lit(True))
    returned = tables["car_returns"].select("bid").dropna().distinct().withColumn("_returned", F.lit(True))
    r = (
        rows.join(priced, "bid", "left").join(handed, "bid", "left").join(staff, "eid", "left")
        .join(returned, "bid", "left")
    )
    reason = _first([
        ("not_null", F.col("bid").isNull() | F.col("eid").isNull()),
        ("not_handed_over", F.col("_handed").isNull()),
        ("unknown_employee", F.col("_staff").isNull()),
        ("already_returned", F.col("_returned").isNotNull()),
        ("no_cost", F.col("cost").isNull()),
        ("card_for_charge", (F.col("cost") > 0) & F.col("ccnum").isNull()),
    ])
    r = r.withColumn("reason", reason).checkpoint()
    first_ok = r.where(F.col("reason").isNull()).groupBy("bid").agg(F.min("seq").alias("_first"))
    judged = r.join(first_ok, "bid", "left")
    accepted = F.col("reason").isNull() & (F.col("seq") == F.col("_first"))
    decided = judged.withColumn("accepted", F.coalesce(accepted, F.lit(False))).withColumn(
        "reason", F.when(F.col("accepted"), F.lit(None)).otherwise(F.coalesce(F.col("reason"), F.lit("already_returned")))
    )
    returns = decided.where("accepted").select("call_id", "bid", "eid", "ccnum", "cost")
    return returns, decided.select("seq", "call_id", "bid", "eid", "accepted", "reason")
