"""Click rates over made-up impressions."""

import random
from collections import defaultdict
from math import log

import pytest

from adlens.operators.click_rates import APP_PRIOR, SPACE_PRIOR, latest_impression_day, scored_impressions
from adlens.plans import jobs
from tests.conftest import make_events

RATES = {1: 0.02, 2: 0.1, 3: 0.4}


def event(mode, session, day, space=1, app="a"):
    return {"requestmode": mode, "iseffective": 1, "sessionid": session, "requestdate": f"2026-11-{day:02d} 10:00:00",
            "adspacetype": space, "appname": app}


def score(spark, events, path):
    log_table = make_events(spark, events)
    latest = latest_impression_day(log_table)
    jobs.learn_click_rates(log_table, latest, path)
    return scored_impressions(log_table, latest, spark.read.parquet(path)).collect()


def test_rates_equal_counts_by_hand_and_beat_one_rate_for_all(spark, scratch):
    r = random.Random(4)
    events, past, today = [], [], {}
    for i in range(9000):
        day, space, app = r.choice([1, 2, 3, 4]), r.choice([1, 2, 3]), r.choice("aaab")
        clicked = r.random() < RATES[space]
        events += [event(2, str(i), day, space, app)] + [event(3, str(i), day)] * clicked
        if day < 4:
            past.append((space, app, clicked))
        else:
            today[str(i)] = space, app, clicked
    events += [event(2, "new", 4, 9, "z"), event(2, "new app", 4, 1, "z")]
    overall = sum(c for *_, c in past) / len(past)
    groups = defaultdict(list)
    for space, app, clicked in past:
        groups[space].append(clicked)
        groups[space, app].append(clicked)
    spaces = {s: (sum(groups[s]) + SPACE_PRIOR * overall) / (len(groups[s]) + SPACE_PRIOR) for s in RATES}
    got = {x["sessionid"]: x for x in score(spark, events, f"{scratch}/rates")}
    assert set(got) == set(today) | {"new", "new app"}
    assert got["new"]["probability"] == pytest.approx(overall) and got["new app"]["probability"] == pytest.approx(spaces[1])
    ours = plain = 0
    for session, (space, app, clicked) in today.items():
        seen = groups[space, app]
        p = got[session]["probability"]
        assert p == pytest.approx((sum(seen) + APP_PRIOR * spaces[space]) / (len(seen) + APP_PRIOR))
        assert got[session]["clicked"] == clicked
        ours, plain = ours - log(p if clicked else 1 - p), plain - log(overall if clicked else 1 - overall)
    assert ours < 0.95 * plain


def test_clicks_of_the_latest_day_teach_nothing(spark, scratch):
    old = [event(2, "a", 1), event(2, "b", 1), event(3, "b", 1), event(2, "c", 2)]
    plain = score(spark, old, f"{scratch}/1")
    late = score(spark, old + [event(3, "a", 2), event(3, "c", 2)], f"{scratch}/2")
    assert [x["probability"] for x in plain] == [x["probability"] for x in late] == [0.5]
    assert [x["clicked"] for x in plain + late] == [False, True]


def test_nothing_to_learn_gives_no_probability(spark, scratch):
    only_clicked = [event(2, "a", 1), event(3, "a", 1), event(2, "b", 2), event(2, "b", 2)]
    assert [tuple(x) for x in score(spark, only_clicked, f"{scratch}/1")] == [("b", False, None)] * 2
    assert [tuple(x) for x in score(spark, only_clicked[2:], f"{scratch}/2")] == [("b", False, None)] * 2
    assert score(spark, [], f"{scratch}/3") == []
