"""Approximate reports stay within their error bounds; conflict groups equal a union-find."""

import os

import pytest

from fleetwise.plans import audits, reports
from tests.oracle import duck_rows

CB = """cb AS (
  SELECT * FROM (SELECT DISTINCT * FROM bookings)
  QUALIFY row_number() OVER (PARTITION BY bid ORDER BY logged_at DESC) = 1
)"""


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_fleet_cost_within_five_percent(spark, root):
    got = {r["zip"]: r["approx_fleet_cost"] for r in reports.approx_fleet_cost_by_location(spark, root).collect()}
    _, rows = duck_rows(root, f"""WITH {CB}
        SELECT l.zip, 100 * count(DISTINCT u.plate) FROM (SELECT DISTINCT zip FROM locations) l
        LEFT JOIN (SELECT a.plate, c.zip FROM assigns a JOIN cb b ON a.bid = b.bid
                   JOIN (SELECT DISTINCT plate, zip FROM car_details) c ON a.plate = c.plate
                   WHERE b.sdate <= DATE '2025-03-31' AND b.sdate + (b.days - 1) >= DATE '2025-01-01') u ON u.zip = l.zip
        GROUP BY l.zip""")
    assert set(got) == {z for z, _ in rows}
    for zip_, exact in rows:
        assert (got[zip_] == 0) if exact == 0 else abs(got[zip_] - exact) <= 0.05 * exact


def test_distinct_renters_within_five_percent(spark, root):
    got = {r["zip"]: r["approx_renters"] for r in reports.approx_distinct_renters(spark, root).collect()}
    _, rows = duck_rows(root, f"""WITH {CB} SELECT zip, count(DISTINCT email) FROM cb
        WHERE sdate BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY zip""")
    assert set(got) == {z for z, _ in rows}
    for zip_, exact in rows:
        assert abs(got[zip_] - exact) <= 0.05 * exact


def test_quantiles_within_rank_error(spark, root):
    got = {r["zip"]: (r["p50"], r["p90"], r["p99"]) for r in reports.approx_booking_value_quantiles(spark, root).collect()}
    _, rows = duck_rows(root, f"""WITH {CB}
        SELECT b.zip, CAST(m.daily * b.days AS DOUBLE) FROM cb b
        JOIN (SELECT DISTINCT brand, model, daily FROM car_models) m ON b.brand = m.brand AND b.model = m.model
        WHERE b.bid IN (SELECT bid FROM assigns)""")
    values = {}
    for zip_, v in rows:
        values.setdefault(zip_, []).append(v)
    assert set(got) == set(values)
    for zip_, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, g in zip((0.5, 0.9, 0.99), got[zip_]):
            lo = vs[max(0, int((q - 0.01) * n) - 1)]
            hi = vs[min(n - 1, int((q + 0.01) * n))]
            assert lo <= g <= hi


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


@pytest.mark.parametrize("name,sql", [
    ("hire_conflict_groups", audits.AUDIT_DRIVER_DOUBLE_BOOKING_SQL),
    ("car_conflict_groups", audits.AUDIT_CAR_DOUBLE_BOOKING_SQL),
])
def test_conflict_groups_match_union_find(spark, root, name, sql):
    cols, pairs = duck_rows(root, sql)
    i, j = cols.index("bid"), cols.index("other_bid")
    exp = _union_find((p[i], p[j]) for p in pairs)
    got = {r["bid"]: (r["group_id"], r["group_size"]) for r in getattr(audits, name)(spark, root).collect()}
    assert got == exp
