"""Nearest answered cells against a comparison of all cells, over made-up places."""

import random
from math import asin, cos, radians, sin, sqrt

from adlens.functions.geohash import with_cell_centre, with_geohash
from adlens.operators.nearest_areas import EARTH_RADIUS, nearest_answered_cell
from tests.conftest import make_events


def metres(a, b):
    (y1, x1), (y2, x2) = a, b
    h = sin(radians(y2 - y1) / 2) ** 2 + cos(radians(y1)) * cos(radians(y2)) * sin(radians(x2 - x1) / 2) ** 2
    return int(2 * EARTH_RADIUS * asin(sqrt(h)) + 0.5)


def test_centres_lie_in_their_cells(spark):
    r = random.Random(1)
    points = [(r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(500)] + [(0.0, 0.0), (-90.0, -180.0), (90.0, 180.0)]
    cells = with_cell_centre(with_geohash(spark.createDataFrame(points, "lat double, long double"), "lat", "long"))
    for row in with_geohash(cells, "cell_lat", "cell_long", "again").collect():
        assert row["again"] == row["geohash"]
        assert abs(row["cell_lat"] - row["lat"]) <= 90 / 2**20 and abs(row["cell_long"] - row["long"]) <= 180 / 2**20
    odd = spark.createDataFrame([("wx4g0bm",), ("wx4g0bmaa",), ("wx4g0bma",), ("WX4G0BM6",), ("wx4g0bm6\n",), ("",), (None,)], "geohash string")
    assert {r["cell_lat"] for r in with_cell_centre(odd).collect()} == {None}


def test_closest_answer_wins_at_every_distance(spark):
    r = random.Random(2)
    spots = [(3.0, 73.0), (54.0, 134.99), (45.0, 90.0), (22.5, 112.5)]
    near = [(min(max(y + r.gauss(0, s), 3.0), 54.0), min(max(x + r.gauss(0, s), 73.0), 135.0))
            for y, x in spots for s in (0.001, 0.01, 0.03) for _ in range(40)]
    placed = with_cell_centre(with_geohash(spark.createDataFrame(near, "lat double, long double"), "lat", "long"))
    centres = {row["geohash"]: (row["cell_lat"], row["cell_long"]) for row in placed.collect()}
    cache = {g: [f"area {g}"] if r.random() < 0.3 else [] for g in centres}
    events = make_events(spark, [{"lat": str(y), "long": str(x)} for y, x in near])
    unvisited = [("wx4g0bm6", []), ("no cell", ["x"]), (None, ["x"])]
    table = spark.createDataFrame(list(cache.items()) + unvisited, "geohash string, areas array<string>")
    want = set()
    for g in (g for g, names in cache.items() if not names):
        distance, best = min((metres(centres[g], centres[o]), o) for o, names in cache.items() if names)
        if distance <= 2000:
            want.add((g, best, distance, f"area {best}"))
    got = {(x["geohash"], x["nearest"], x["distance_m"], x["areas"][0]) for x in nearest_answered_cell(events, table).collect()}
    assert got == want
    assert min(w[2] for w in want) < 250 and max(w[2] for w in want) > 1000
