"""Last-place tie ranks and leaderboard positions against a brute-force count."""

from fleetwise.operators import ranking


def test_tie_rank_counts_rows_at_least_as_high(spark):
    # made-up office totals for the test, with ties, a null and many equal values
    values = [9, 9, 5, None, 0, 0, 0, 7, 5, -1, 0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "zip long, revenue long")
    got = {r["zip"]: r["rank"] for r in ranking.max_rank(df, "revenue").collect()}
    known = [v for v in values if v is not None]
    exp = {i: (len(values) if v is None else sum(1 for w in known if w >= v)) for i, v in enumerate(values)}
    assert got == exp


def test_leaderboard_positions_follow_revenue_then_name(spark):
    # made-up office totals for the test
    rows = [(1, "b", 5), (2, "a", 5), (3, "C", 9), (4, "c", 1), (5, "a", 5)]
    df = spark.createDataFrame(rows, "zip long, lname string, revenue long")
    got = [(r["position"], r["zip"], r["rank"]) for r in ranking.location_leaderboard(df).orderBy("position").collect()]
    assert got == [(1, 3, 1), (2, 2, 4), (3, 5, 4), (4, 1, 4), (5, 4, 5)]
