"""Small sequential models of the ordered jobs, written for clarity, not speed.

They read the Parquet files with pandas and replay rows one at a time, the
way a row-by-row insert would, so the distributed jobs can be checked
against them on small tables.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd


def read(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _records(df: pd.DataFrame) -> list[dict]:
    return [{k: _none(v) for k, v in r.items()} for r in df.to_dict("records")]


def current_bookings(root: str) -> dict:
    b = read(root, "bookings")
    b = b[b["bid"].notna()]
    b = b.sort_values("logged_at").groupby("bid", as_index=False).tail(1)
    return {int(r["bid"]): r for r in _records(b)}


def _day(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def _period(bk):
    if bk is None or bk["sdate"] is None or bk["days"] is None:
        return None
    s = _day(bk["sdate"])
    return s, s + dt.timedelta(days=int(bk["days"]) - 1)


def _sorted(df: pd.DataFrame, order: list[str]) -> list[dict]:
    return _records(df.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True))


def admit_assignments(root: str) -> list[tuple]:
    cb = current_bookings(root)
    cars = _records(read(root, "car_details"))
    all_bids = set(int(x) for x in read(root, "bookings")["bid"].dropna())
    plates = {c["plate"] for c in cars if c["plate"] is not None}
    rows = _sorted(read(root, "assigns"), ["logged_at", "bid", "plate"])
    accepted = []  # (bid, plate, period)
    out = []
    for seq, r in enumerate(rows, 1):
        bid, plate = r["bid"], r["plate"]
        bk = cb.get(int(bid)) if bid is not None else None
        per = _period(bk)
        reason = None
        if per is not None and per[0] <= per[1]:
            for _, p2, q in accepted:
                if p2 == plate and q is not None and q[0] <= q[1] and per[0] <= q[1] and q[0] <= per[1]:
                    reason = "car_double_booking"
                    break
        if reason is None and bk is not None and bk["zip"] is not None:
            if any(c["plate"] == plate and c["zip"] is not None and c["zip"] != bk["zip"] for c in cars):
                reason = "assigned_location"
        if reason is None:
            ok = bk is not None and any(
                c["plate"] == plate and c["brand"] == bk["brand"] and c["model"] == bk["model"] for c in cars
            )
            if not ok:
                reason = "assigned_model"
        if reason is None and (bid is None or plate is None):
            reason = "not_null"
        if reason is None and any(b == bid for b, _, _ in accepted):
            reason = "primary_key"
        if reason is None and (int(bid) not in all_bids or plate not in plates):
            reason = "foreign_key"
        if reason is None:
            accepted.append((bid, plate, per))
        out.append((seq, bid, plate, reason is None, reason))
    return out


def admit_hires(root: str) -> list[tuple]:
    cb = current_bookings(root)
    assigned = set(int(x) for x in read(root, "assigns")["bid"].dropna())
    drivers = set(int(x) for x in read(root, "drivers")["eid"].dropna())
    rows = _sorted(read(root, "hires"), ["logged_at", "bid", "eid", "fromdate"])
    accepted = []
    out = []
    for seq, r in enumerate(rows, 1):
        bid, eid, f, t = r["bid"], r["eid"], _day(r["fromdate"]), _day(r["todate"])
        bk = cb.get(int(bid)) if bid is not None else None
        reason = None
        if bk is not None and bk["sdate"] is not None:
            s = _day(bk["sdate"])
            if (f is not None and f < s) or (
                t is not None and bk["days"] is not None and t > s + dt.timedelta(days=int(bk["days"]))
            ):
                reason = "hire_within_booking"
        if reason is None and f is not None and t is not None:
            for e2, f2, t2 in ((a[1], a[2], a[3]) for a in accepted):
                if e2 == eid and f2 <= t and f <= t2:
                    reason = "driver_double_booking"
                    break
        if reason is None and any(v is None for v in (bid, eid, f, t, r["ccnum"])):
            reason = "not_null"
        if reason is None and t < f:
            reason = "check"
        if reason is None and any(a[0] == bid for a in accepted):
            reason = "primary_key"
        if reason is None and (int(bid) not in assigned or int(eid) not in drivers):
            reason = "foreign_key"
        if reason is None:
            accepted.append((bid, eid, f, t))
        out.append((seq, bid, eid, reason is None, reason))
    return out


def admit_handovers(root: str) -> list[tuple]:
    cb = current_bookings(root)
    assigned = set(int(x) for x in read(root, "assigns")["bid"].dropna())
    emps = _records(read(root, "employees"))
    eids = {e["eid"] for e in emps if e["eid"] is not None}
    rows = _sorted(read(root, "handover"), ["logged_at", "bid", "eid"])
    accepted = set()
    out = []
    for seq, r in enumerate(rows, 1):
        bid, eid = r["bid"], r["eid"]
        bk = cb.get(int(bid)) if bid is not None else None
        reason = None
        if bk is not None and bk["zip"] is not None:
            if any(e["eid"] == eid and e["zip"] is not None and e["zip"] != bk["zip"] for e in emps):
                reason = "handover_location"
        if reason is None and (bid is None or eid is None):
            reason = "not_null"
        if reason is None and bid in accepted:
            reason = "primary_key"
        if reason is None and (int(bid) not in assigned or eid not in eids):
            reason = "foreign_key"
        if reason is None:
            accepted.add(bid)
        out.append((seq, bid, eid, reason is None, reason))
    return out


def pending(root: str) -> list[dict]:
    cb = current_bookings(root)
    assigned = set(int(x) for x in read(root, "assigns")["bid"].dropna())
    return [b for bid, b in sorted(cb.items()) if b["sdate"] is not None and bid not in assigned]


def auto_assign(root: str) -> list[tuple]:
    cb = current_bookings(root)
    cars = _records(read(root, "car_details"))
    occupied: dict[str, list] = {}
    for r in _records(read(root, "assigns")):
        if r["bid"] is None or r["plate"] is None:
            continue
        per = _period(cb.get(int(r["bid"])))
        if per is not None and per[0] <= per[1]:
            occupied.setdefault(r["plate"], []).append(per)
    out = []
    for b in pending(root):
        per = _period(b)
        plates = sorted({c["plate"] for c in cars if c["plate"] is not None and (c["brand"], c["model"], c["zip"]) == (b["brand"], b["model"], b["zip"])})
        for p in plates:
            if per is None or per[0] > per[1] or all(not (s <= per[1] and per[0] <= e) for s, e in occupied.get(p, [])):
                if per is not None and per[0] <= per[1]:
                    occupied.setdefault(p, []).append(per)
                out.append((int(b["bid"]), p))
                break
    return out


def reassign_rejected_cars(root: str) -> list[tuple]:
    """Rejected bookings whose keys are at the office give up their cars, then take the first free one by bid."""
    cb = current_bookings(root)
    handed = {int(x) for x in read(root, "handover")["bid"].dropna()}
    judged: dict[int, list] = {}
    for _, bid, plate, accepted, reason in admit_assignments(root):
        if bid is not None:
            judged.setdefault(int(bid), []).append((plate, accepted, reason))
    displaced = {
        b: rows[0] for b, rows in judged.items()
        if not any(r[1] for r in rows) and b not in handed and b in cb and cb[b]["sdate"] is not None
    }
    shares_day = lambda p, q: p is not None and q is not None and p[0] <= p[1] and q[0] <= q[1] and p[0] <= q[1] and q[0] <= p[1]
    held = [
        (r["plate"], _period(cb.get(int(r["bid"])))) for r in _records(read(root, "assigns"))
        if r["bid"] is not None and int(r["bid"]) not in displaced
    ]
    cars = sorted(
        (c for c in _records(read(root, "car_details")) if None not in (c["plate"], c["brand"], c["model"], c["zip"])),
        key=lambda c: c["plate"],
    )
    out = []
    for bid in sorted(displaced):
        booked, old = cb[bid], displaced[bid]
        pool = [c["plate"] for c in cars if all(c[k] == booked[k] for k in ("brand", "model", "zip"))]
        new = next((p for p in pool if not any(q == p and shares_day(days, _period(booked)) for q, days in held)), None)
        if new is not None:
            held.append((new, _period(booked)))
        out.append((bid, old[0], old[2], new))
    return out


def _calls(root: str, proc: str) -> list[dict]:
    c = read(root, "admin_calls")
    c = c[c["proc"] == proc].drop_duplicates(subset=["call_id"])
    return _sorted(c, ["called_at", "call_id"])


def _arr(v):
    return [] if v is None else [_none(x) for x in list(v)]


def _at(a, i):
    return a[i] if i < len(a) else None


def onboard_staff(root: str) -> list[tuple]:
    zips = set(read(root, "locations")["zip"].dropna().astype(int))
    eids = set(read(root, "employees")["eid"].dropna().astype(int))
    pdvls = set(read(root, "drivers")["pdvl"].dropna())
    out = []
    for call in _calls(root, "add_employees"):
        s = call["staff"] or {}
        e, n, p, z, d = (_arr(s.get(k)) for k in ("eids", "enames", "ephones", "zips", "pdvls"))
        rows = [(_at(e, i), _at(n, i), _at(p, i), _at(z, i), _at(d, i)) for i in range(len(e))]
        new_e, new_p, ok = set(), set(), True
        for eid, ename, ephone, zp, pdvl in rows:
            if eid is None or ename is None or zp is None or zp not in zips:
                ok = False
            elif ephone is not None and not (80000000 <= ephone <= 99999999):
                ok = False
            elif eid in eids or eid in new_e:
                ok = False
            elif pdvl is not None and (pdvl in pdvls or pdvl in new_p):
                ok = False
            if not ok:
                break
            new_e.add(eid)
            if pdvl is not None:
                new_p.add(pdvl)
        if ok:
            eids |= new_e
            pdvls |= new_p
            out += [(call["call_id"], int(r[0]), r[1], r[2], r[3], r[4]) for r in rows]
    return out


def onboard_fleet(root: str) -> list[tuple]:
    zips = set(read(root, "locations")["zip"].dropna().astype(int))
    cm = read(root, "car_models")
    models = {(b, m) for b, m in zip(cm["brand"], cm["model"]) if _none(b) is not None and _none(m) is not None}
    plates = set(read(root, "car_details")["plate"].dropna())
    out = []
    for call in _calls(root, "add_car"):
        f = call["fleet"] or {}
        b, m, cap, dep, day = (_none(f.get(k)) for k in ("brand", "model", "capacity", "deposit", "daily"))
        ok = None not in (b, m, cap, dep, day) and cap > 0 and dep > 0 and day > 0 and (b, m) not in models
        pl, co, py, zp = (_arr(f.get(k)) for k in ("plates", "colors", "pyears", "zips"))
        cars = [(_at(pl, i), _at(co, i), _at(py, i), _at(zp, i)) for i in range(len(pl))]
        seen = set()
        for p, c, y, z in cars:
            if not ok:
                break
            if p is None or c is None or z is None or z not in zips or (y is not None and y <= 1900):
                ok = False
            elif p in plates or p in seen:
                ok = False
            seen.add(p)
        if ok:
            models.add((b, m))
            plates |= seen
            if cars:
                out += [(call["call_id"], b, m, cap, dep, day, p, c, y, z) for p, c, y, z in cars]
            else:
                out.append((call["call_id"], b, m, cap, dep, day, None, None, None, None))
    return out


def settle_returns(root: str) -> list[tuple]:
    from decimal import ROUND_HALF_UP, Decimal

    cb = current_bookings(root)
    cm = read(root, "car_models")
    prices = {}
    for r in _records(cm):
        prices.setdefault((r["brand"], r["model"]), set()).add((r["deposit"], r["daily"]))
    handed = set(read(root, "handover")["bid"].dropna().astype(int))
    staff = set(read(root, "employees")["eid"].dropna().astype(int))
    returned = set(read(root, "car_returns")["bid"].dropna().astype(int))
    out = []
    for call in _calls(root, "return_car"):
        r = call["ret"] or {}
        bid, eid = _none(r.get("bid")), _none(r.get("eid"))
        if bid is None or eid is None or bid not in handed or eid not in staff or bid in returned:
            continue
        bk = cb.get(int(bid))
        if bk is None or bk["days"] is None:
            continue
        costs = set()
        for dep, day in prices.get((bk["brand"], bk["model"]), set()):
            if dep is not None and day is not None:
                costs.add((day * int(bk["days"]) - dep).quantize(Decimal("1"), rounding=ROUND_HALF_UP))
        if len(costs) != 1:
            continue
        cost = costs.pop()
        if cost > 0 and bk["ccnum"] is None:
            continue
        returned.add(bid)
        out.append((call["call_id"], int(bid), int(eid), bk["ccnum"], cost))
    return out


def admit_batch(root: str) -> list[tuple]:
    cb = current_bookings(root)
    cars = _records(read(root, "car_details"))
    car_zip, car_models_of = {}, {}
    for c in cars:
        car_zip.setdefault(c["plate"], set()).add(c["zip"])
        car_models_of.setdefault(c["plate"], set()).add((c["brand"], c["model"]))
    all_bids = set(int(x) for x in read(root, "bookings")["bid"].dropna())
    emps = {}
    for e in _records(read(root, "employees")):
        emps.setdefault(e["eid"], set()).add(e["zip"])
    drivers = set(int(x) for x in read(root, "drivers")["eid"].dropna())
    rows = {}
    for name in ("assigns", "handover", "hires"):
        df = read(root, name).drop_duplicates()
        for r in _records(df):
            rows.setdefault(_day(pd.Timestamp(r["logged_at"])), []).append((name, r))
    stored = {"assigns": [], "handover": [], "hires": []}
    out = []
    for day in sorted(rows):
        batch = rows[day]
        reasons = set()
        a_bids = {r["bid"] for n, r in batch if n == "assigns"} | {r["bid"] for r in stored["assigns"]}
        for i, (name, r) in enumerate(batch):
            others = [(n, q) for j, (n, q) in enumerate(batch) if j != i]
            same = [q for n, q in others if n == name] + stored[name]
            bid = r["bid"]
            bk = cb.get(int(bid)) if bid is not None else None
            if name == "assigns":
                per = _period(bk)
                if per is not None and per[0] <= per[1]:
                    for q in same:
                        qp = _period(cb.get(int(q["bid"]))) if q["bid"] is not None else None
                        if q["plate"] == r["plate"] and qp is not None and qp[0] <= qp[1] and per[0] <= qp[1] and qp[0] <= per[1]:
                            reasons.add("car_double_booking")
                if bk is not None and bk["zip"] is not None and any(z is not None and z != bk["zip"] for z in car_zip.get(r["plate"], ())):
                    reasons.add("assigned_location")
                if bk is None or (bk["brand"], bk["model"]) not in car_models_of.get(r["plate"], set()):
                    reasons.add("assigned_model")
                if bid is None or r["plate"] is None:
                    reasons.add("not_null")
                if bid is None or int(bid) not in all_bids or r["plate"] not in car_zip:
                    reasons.add("foreign_key")
            elif name == "handover":
                if bk is not None and bk["zip"] is not None and any(z is not None and z != bk["zip"] for z in emps.get(r["eid"], ())):
                    reasons.add("handover_location")
                if bid is None or r["eid"] is None:
                    reasons.add("not_null")
                if bid not in a_bids or r["eid"] not in emps:
                    reasons.add("foreign_key")
            else:
                f, t = _day(r["fromdate"]), _day(r["todate"])
                if bk is not None and bk["sdate"] is not None:
                    s = _day(bk["sdate"])
                    if (f is not None and f < s) or (t is not None and bk["days"] is not None and t > s + dt.timedelta(days=int(bk["days"]))):
                        reasons.add("hire_within_booking")
                if f is not None and t is not None:
                    for q in same:
                        qf, qt = _day(q["fromdate"]), _day(q["todate"])
                        if q["eid"] == r["eid"] and qf is not None and qt is not None and qf <= t and f <= qt:
                            reasons.add("driver_double_booking")
                if any(v is None for v in (bid, r["eid"], f, t, r["ccnum"])):
                    reasons.add("not_null")
                if f is not None and t is not None and t < f:
                    reasons.add("check")
                if bid not in a_bids or r["eid"] not in drivers:
                    reasons.add("foreign_key")
            if bid is not None and any(q["bid"] == bid for q in same):
                reasons.add("primary_key")
        ok = not reasons
        if ok:
            for name, r in batch:
                stored[name].append(r)
        out.append((day, len(batch), ok, None if ok else min(reasons)))
    return out
