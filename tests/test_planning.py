import datetime as dt
import itertools

from syncframe.operators.planning import overlapping_pairs, weekdays_between
from pyspark.sql import functions as F


def test_overlaps_match_a_pairwise_check(spark):
    base = dt.datetime(2025, 3, 3, 8, 0)
    # Made-up entries of two users: touching, nested, spanning midnight and several days.
    spans = [
        ("u1", "a", 0, 3600), ("u1", "b", 3600, 7200), ("u1", "c", 1800, 5400),
        ("u1", "d", 20 * 3600, 30 * 3600), ("u1", "e", 23 * 3600, 26 * 3600),
        ("u1", "f", 0, 4 * 86400), ("u2", "g", 0, 3600), ("u2", "h", 10, 20), ("", "i", 0, 100),
        ("u2", "j", 50, 50),
    ]
    rows = [(u, e, base + dt.timedelta(seconds=s), base + dt.timedelta(seconds=t)) for u, e, s, t in spans]
    df = spark.createDataFrame(rows, "user_id string, entry_id string, start_time timestamp, end_time timestamp")
    got = sorted(tuple(r) for r in overlapping_pairs(df).collect())
    expect = []
    for (u1, a, s1, e1), (u2, b, s2, e2) in itertools.combinations(spans, 2):
        if u1 != u2 or not u1 or e1 <= s1 or e2 <= s2:
            continue
        shared = min(e1, e2) - max(s1, s2)
        if shared >= 1:
            x, y = sorted([a, b])
            expect.append((u1, x, y, shared))
    assert got == sorted(expect)


def test_weekday_count_matches_a_calendar_walk(spark):
    start = dt.date(2024, 12, 20)
    pairs = [(start + dt.timedelta(days=i), start + dt.timedelta(days=i + n)) for i in range(10) for n in range(-2, 40)]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r.n for r in df.select(weekdays_between(F.col("a"), F.col("b")).alias("n")).collect()]
    want = [sum(1 for k in range((b - a).days + 1) if (a + dt.timedelta(days=k)).weekday() < 5) if b >= a else 0
            for a, b in pairs]
    assert got == want
