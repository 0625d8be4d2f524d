"""One small company at a time: what is accepted, planned, earned and settled.

Offices, people, cars, cards and dates are made up for these tests. The company has three
offices and two models; each test adds the few rows that its rule is about.
"""

import datetime as dt
from decimal import Decimal

import pytest

from fleetwise.operators import admission, allocation, onboarding, ranking, revenue
from fleetwise.schema import SCHEMAS

HARBOUR, STATION, MILL = 11, 22, 33
CITY, VAN = ("Arrow", "City"), ("Arrow", "Van")
NOON = dt.datetime(2026, 5, 20, 12)
COMPANY = {
    "locations": [(HARBOUR, "Harbour", "Quay 1"), (STATION, "Station", "Track 2"), (MILL, "Mill", "River 3")],
    "employees": [(7, "Ines", None, HARBOUR), (8, "Olu", 91234567, STATION)],
    "drivers": [(7, "L-7"), (8, "L-8")],
    "car_models": [(*CITY, 5, Decimal(150), Decimal(45)), (*VAN, 3, Decimal(260), Decimal(80))],
    "car_details": [
        ("H1", "blue", 2021, *CITY, HARBOUR),
        ("H2", "grey", None, *CITY, HARBOUR),
        ("S1", "red", 2019, *CITY, STATION),
        ("M1", "white", 2023, *VAN, MILL),
    ],
}


def june(day):
    return dt.date(2026, 6, day)


def booked(bid, first, days, model=CITY, office=HARBOUR, card="card"):
    return (bid, june(first), days, "guest@example.org", card, dt.date(2026, 5, 1), *model, office, NOON)


def later(rows):
    """Rows logged in the given order, an hour apart."""
    return [(*r, NOON + dt.timedelta(hours=h)) for h, r in enumerate(rows)]


@pytest.fixture
def company(spark):
    def build(**rows):
        return {name: spark.createDataFrame((COMPANY | rows).get(name, []), schema) for name, schema in SCHEMAS.items()}

    return build


def reasons(decisions):
    return [r["reason"] for r in decisions.orderBy("seq").collect()]


def test_assignments(company):
    steps = [
        (1, "H1", None),
        (2, "H1", "car_double_booking"),  # both need the car on 4 June
        (3, "H1", None),  # from the day after
        (1, "H2", "primary_key"),
        (4, "S1", "assigned_location"),
        (5, "H2", "assigned_model"),
        (5, "Z9", "assigned_model"),
        (2, "H2", None),
    ]
    bookings = [booked(1, 1, 4), booked(2, 4, 2), booked(3, 5, 3), booked(4, 20, 1), booked(5, 25, 1, VAN)]
    t = company(bookings=bookings, assigns=later([s[:2] for s in steps]))
    assert reasons(admission.admit_assignments(t)) == [s[2] for s in steps]


def test_handovers(company):
    steps = [(1, 8, "handover_location"), (1, 7, None), (1, 7, "primary_key"), (2, 7, "foreign_key")]
    t = company(bookings=[booked(1, 1, 4), booked(2, 9, 1)], assigns=later([(1, "H1")]), handover=later([s[:2] for s in steps]))
    assert reasons(admission.admit_handovers(t)) == [s[2] for s in steps]


def test_hires(company):
    steps = [
        (1, 7, 3, 5, None),
        (2, 7, 5, 6, "driver_double_booking"),
        (3, 7, 6, 6, None),
        (2, 8, 9, 12, "hire_within_booking"),  # booking 2 runs from 1 to 10 June, so a hire may end on the 11th
        (2, 8, 9, 11, None),
        (4, 8, 12, 13, "hire_within_booking"),  # a day before booking 4
        (4, 8, 14, 13, "check"),
    ]
    bookings = [booked(1, 1, 10), booked(2, 1, 10, office=STATION), booked(3, 1, 10), booked(4, 13, 2)]
    hires = later([(bid, eid, june(a), june(b), "card") for bid, eid, a, b, _ in steps])
    t = company(bookings=bookings, assigns=later([(1, "H1"), (2, "S1"), (3, "H2"), (4, "H1")]), hires=hires)
    assert reasons(admission.admit_hires(t)) == [s[4] for s in steps]


def test_pending_bookings_take_the_first_free_car(company):
    stored = booked(1, 1, 3)
    pending = [booked(10, 3, 2), booked(11, 4, 3), booked(12, 4, 1), booked(13, 7, 1), booked(14, 1, 1, VAN)]
    t = company(bookings=[*pending, stored], assigns=later([(1, "H1")]))
    # 12 finds H1 taken by 11 and H2 by 10; the office of 14 has no van
    assert sorted(map(tuple, allocation.auto_assign(t).collect())) == [(10, "H2"), (11, "H1"), (13, "H1")]


@pytest.mark.parametrize("window, total", [((4, 9), 80), ((3, 10), 160), ((5, 9), 0), ((11, 11), 60), ((1, 30), 160)])
def test_revenue_counts_whatever_touches_the_window_in_full(company, window, total):
    # a city car for 4 days at 45, a van for 2 at 80, a driver for 2 at 10, and 100 for each car used
    t = company(
        bookings=[booked(1, 1, 4), booked(2, 10, 2, VAN, MILL), booked(3, 1, 30)],
        assigns=later([(1, "H1"), (2, "M1")]),
        hires=later([(1, 7, june(2), june(3), "card")]),
    )
    assert revenue.compute_revenue(t, june(window[0]), june(window[1])).first().revenue == total


def test_a_tie_takes_its_last_place(company):
    t = company(
        bookings=[booked(1, 1, 4), booked(2, 1, 4, office=STATION), booked(3, 1, 2, VAN, MILL)],
        assigns=later([(1, "H1"), (2, "S1"), (3, "M1")]),
    )
    totals = revenue.revenue_by_location(t, june(1), june(30))
    tied, last = [("Harbour", 80, 2), ("Station", 80, 2)], [("Mill", 60, 3)]
    for n, expected in ((1, []), (2, tied), (3, tied + last)):
        assert sorted(map(tuple, ranking.top_n_location(totals, n).collect())) == sorted(expected)


def calls(proc, given):
    """Admin calls in order; each fills the one of the three structs that its procedure reads."""
    place = ["add_employees", "add_car", "return_car"].index(proc)
    return [(i, NOON + dt.timedelta(hours=i), proc, *[what if place == p else None for p in range(3)]) for i, what in enumerate(given)]


def test_new_staff_joins_together_or_not_at_all(company):
    given = [
        ([20, 21], ["Ana", "Bo"], [None, 80000000], [HARBOUR, MILL], ["L-20"]),
        ([22, 22], ["Cy", "Cy"], [None, None], [MILL, MILL], None),  # the same id twice
        ([23, 24], ["Di", "Ed"], [None, None], [MILL, 44], None),  # no such office
        ([25], ["Flo"], [None], [MILL], ["L-8"]),  # a licence that another driver holds
        ([26], ["Gus"], [79999999], [MILL], None),
        ([7], ["Ines"], [None], [HARBOUR], None),
        ([], [], [], [], []),
        ([23], ["Di"], [99999999], [MILL], [None]),  # free again, as the third call added nobody
        ([27], [None], [None], [MILL], None),
    ]
    added, decided = onboarding.onboard_staff(company(admin_calls=calls("add_employees", given)))
    assert sorted((r["eid"], r["pdvl"]) for r in added.collect()) == [(20, "L-20"), (21, None), (23, None)]
    assert [r["accepted"] for r in decided.orderBy("call_id").collect()] == [True, False, False, False, False, False, True, True, False]


def test_a_new_model_comes_with_all_its_cars_or_not_at_all(company):
    price = (Decimal(90), Decimal(30))
    given = [
        ("Arrow", "Mini", 4, *price, ["A1", "A2"], ["red", "tan"], [2024, None], [MILL, HARBOUR]),
        ("Arrow", "City", 4, *price, ["A3"], ["red"], [2024], [MILL]),  # known already
        ("Bolt", "One", 0, *price, ["B1"], ["red"], [2024], [MILL]),
        ("Bolt", "One", 2, *price, ["B1", "B1"], ["red", "red"], [2024, 2024], [MILL, MILL]),
        ("Bolt", "One", 2, *price, ["B1"], ["red"], [1900], [MILL]),
        ("Bolt", "One", 2, *price, ["H1"], ["red"], [2024], [MILL]),  # a plate in use
        ("Bolt", "One", 2, *price, [], [], [], []),
        ("Bolt", "Two", 2, Decimal(0), Decimal(30), [], [], [], []),
        ("Bolt", "Two", 2, *price, ["B2"], [None], [2024], [MILL]),
    ]
    added, decided = onboarding.onboard_fleet(company(admin_calls=calls("add_car", given)))
    assert sorted((r["model"], r["plate"] or "") for r in added.collect()) == [("Mini", "A1"), ("Mini", "A2"), ("One", "")]
    assert [r["call_id"] for r in decided.where("accepted").orderBy("call_id").collect()] == [0, 6]


def test_returned_cars_are_charged_or_refunded_once(company):
    bookings = [
        booked(1, 1, 4),  # 4 x 45 - 150
        booked(2, 1, 2, VAN, MILL, card=None),  # 2 x 80 - 260
        booked(3, 1, 5, card=None),  # 75 to pay and no card
        booked(4, 1, 1),  # never handed over
    ]
    given = [(None, None), (None, 7), (1, None), (1, 99), (4, 7), (5, 7), (3, 7), (1, 8), (1, 7), (2, 7)]
    t = company(bookings=bookings, handover=later([(1, 7), (2, 7), (3, 7)]), admin_calls=calls("return_car", given))
    settled = onboarding.settle_returns(t)[0].orderBy("bid").collect()
    assert [tuple(r) for r in settled] == [(7, 1, 8, "card", Decimal(30)), (9, 2, 7, None, Decimal(-100))]
