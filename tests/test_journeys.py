"""Clicks, visits, paths, reach, spend and tag sets over made-up events."""

import itertools
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from adlens.functions.times import event_second
from adlens.operators import journeys, reach, spend, tag_sets
from adlens.plans import jobs
from tests.conftest import make_events

SHOWN, CLICKED = {"requestmode": 2, "iseffective": 1}, {"requestmode": 3, "iseffective": 1}


def at(second):
    """A request date so many seconds after the start of 3 November."""
    day, rest = divmod(second, 86400)
    return f"2026-11-{3 + day:02d} {rest // 3600:02d}:{rest % 3600 // 60:02d}:{rest % 60:02d}"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_only_real_times_have_a_second(spark):
    texts = {"1970-01-02 00:00:01": 86401, "2026-02-29 00:00:00": None, "2026-11-02 24:00:00": None, "2026-11-02 23:60:00": None,
             "2026-11-02 10:00:00\n": None, "2026-11-02": None, "": None, None: None, "2026-13-01 00:00:00": None}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", event_second(F.col("t"))).collect()
    assert dict(map(tuple, got)) == texts


def test_clicks_are_credited_across_time_slots(spark):
    r = random.Random(3)
    events = [(r.choice([SHOWN, CLICKED]) | {"imei": r.choice("aaaaab"), "sessionid": str(r.randint(0, 40)), "adorderid": r.randint(0, 5),
                                            "requestdate": at(r.randint(0, 20) * r.choice([1, 300, 7000]))}) for _ in range(400)]
    events += [CLICKED | {"imei": "a", "sessionid": "x", "requestdate": "never"}, CLICKED | {"sessionid": "y", "requestdate": at(5)}]
    persons = spark.createDataFrame([("IM: a", "p"), ("IM: b", "q")], "id string, component string")
    want = []
    for c in events:
        if c["requestmode"] == 3:
            before = [(e["requestdate"], e["sessionid"], e["adorderid"]) for e in events if e["requestmode"] == 2 and e["adorderid"]
                      and c.get("imei") and e["imei"] == c["imei"] and e["requestdate"] <= c["requestdate"] < "3"]
            date, session, order = max(before, default=(None, None, None))
            want.append((c["sessionid"], c["requestdate"], order, session, date))
    attributed = journeys.click_attribution(make_events(spark, events), persons)
    assert rows(attributed) == sorted(want, key=repr)
    assert dict(map(tuple, journeys.credited_clicks(attributed).collect())) == Counter(w[2] for w in want if w[2])


def test_visits_end_after_thirty_minutes(spark):
    seconds = [0, 0, 1799, 3598, 5398, 86399, 86400 + 1798]
    events = make_events(spark, [CLICKED | {"imei": "a", "requestdate": at(s)} for s in seconds] + [{"imei": "a", "requestdate": "x"}, {"requestdate": at(1)}])
    assert rows(journeys.device_visits(events)) == [
        ("a", at(0), at(3598), 3598, 4, 4), ("a", at(5398), at(5398), 0, 1, 1), ("a", at(86399), at(86400 + 1798), 1799, 2, 2)]


def test_paths_are_ordered_and_short(spark):
    def path(person, *steps):
        return [{"imei": person, "appid": "app", "requestmode": mode, "iseffective": 1, "requestdate": at(s)} for mode, s in steps]

    events = (path("a", (1, 0), (2, 1), (3, 3600)) + path("b", (1, 0), (2, 1), (3, 3601)) + path("c", (1, 5), (2, 5), (3, 9))
              + path("d", (1, 0), (1, 3000), (2, 3500), (3, 6600)) + path("e", (2, 1), (3, 2)) + path("f", (1, 7), (3, 8), (2, 9)))
    persons = spark.createDataFrame([(f"IM: {p}", p) for p in "abcdef"], "id string, component string")
    assert rows(journeys.ordered_paths(make_events(spark, events * 2), persons)) == [("app", 5, 4, 2)]


def test_returning_devices(spark):
    events = [{"imei": i, "requestdate": at(86400 * d)} for i, d in (("a", 0), ("a", 2), ("b", 0), ("b", 0), ("c", 1), ("c", 2))]
    assert rows(journeys.device_retention(make_events(spark, events))) == [
        ("2026-11-03", 0, 2, 1.0), ("2026-11-03", 2, 1, 0.5), ("2026-11-04", 0, 1, 1.0), ("2026-11-04", 1, 1, 1.0)]


def test_reach_is_close_for_any_period(spark, scratch):
    r = random.Random(4)
    events = [SHOWN | {"advertisersid": a, "imei": str(r.randint(0, size)), "requestdate": at(86400 * d)}
              for a, size in ((1, 20000), (2, 60)) for d in range(3) for _ in range(4000)]
    store = f"{scratch}/reach"
    for part in (events[::2], events[1::2], events[:50]):  # late and repeated events bring sketches of their own
        jobs.store_daily_reach(make_events(spark, part), store)
    got = {(x.advertisersid, x.first_day, x.last_day): x.devices for x in reach.reach(spark.read.parquet(store)).collect()}
    exact = defaultdict(set)
    days = [at(86400 * d)[:10] for d in range(3)]
    for e in events:
        for first, last in itertools.combinations_with_replacement(days, 2):
            if first <= e["requestdate"][:10] <= last:
                exact[e["advertisersid"], first, last].add(e["imei"])
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - len(v)) <= max(1, 0.05 * len(v)) for k, v in exact.items())
    part = reach.reach(spark.read.parquet(store), [(days[0], "2030-01-01"), ("2000-01-01", "2000-01-02")]).collect()
    assert {(x.advertisersid, x.devices) for x in part} == {(a, got[a, days[0], days[2]]) for a in (1, 2)}


def test_spend_spikes(spark):
    def paid(hour, amount, advertiser=1):
        return {"iseffective": 1, "isbilling": 1, "iswin": 1, "advertisersid": advertiser, "adpayment": 1000.0 * amount, "requestdate": at(3600 * hour)}

    events = [paid(h, s) for h, s in enumerate([1, 2, 3, 4])] + [paid(10, 100), paid(11, 4), paid(12, 12.1), paid(12, 0.4), paid(84, 1000), paid(90, 5, 2)]
    assert rows(spend.spend_spikes(make_events(spark, events))) == [(1, at(3600 * 12)[:13], 12.5, 3.5)]
    assert rows(spend.spend_spikes(make_events(spark, events), least=4, hours=5)) == []


def test_tag_sets_equal_a_count_of_all_sets(spark):
    r = random.Random(6)
    tags = {f"p{i}": {t for t in "abcdefg" if r.random() < 0.6} for i in range(80)}
    profiles = spark.createDataFrame([(p, t, 1 + i) for p, ts in tags.items() for i, t in enumerate(ts)] + [("none", "a", 0), ("p1", "zz", 0)],
                                     "component string, tag string, weight long")
    want = {}
    for size in range(2, 8):
        for chosen in itertools.combinations("abcdefg", size):
            n = sum(set(chosen) <= ts for ts in tags.values())
            if n >= 17:
                expected = 1.0
                for t in chosen:
                    expected *= sum(t in ts for ts in tags.values()) / 81
                want[chosen] = (n, round(n / 81 / expected, 9))
    got = tag_sets.frequent_tag_sets(profiles, 0.2, 5).collect()
    assert {tuple(x.tags): (x.persons, round(x.lift, 9)) for x in got} == want and len(want) > 20
    assert tag_sets.frequent_tag_sets(profiles.limit(0)).count() == 0
