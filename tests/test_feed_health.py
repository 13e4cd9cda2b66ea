"""The daily feed report equals a plain replay of the topic. Messages here are made up for the test."""

import datetime as dt
import json
from collections import defaultdict

from cinelake.operators import feed_health as H
from cinelake.schemas import TOPIC_DDL

DAY = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def replay(messages, routes):
    """``messages``: (seq, published_at, value); ``routes``: seq -> (route, raw_id)."""
    days, seen = defaultdict(lambda: defaultdict(list)), set()
    for seq, at, value in sorted(messages):
        at = at.replace(tzinfo=dt.timezone.utc) if at.tzinfo is None else at
        day, (route, raw_id) = days[at.date()], routes[seq]
        day[route].append(seq)
        day["resent"] += [seq] if value in seen else []
        seen.add(value)
        if route in ("movies", "shows"):
            day["titles"].append((route, raw_id))
            text = json.loads(value).get("_extracted_at")
            if isinstance(text, str) and "T" in text:
                day["lags"].append((at - dt.datetime.fromisoformat(text)).total_seconds())
    return {
        d: (*(len(f[r]) for r in ("movies", "shows", "dropped", "rejected", "resent")), len(set(f["titles"])), round(sum(f["lags"]) / len(f["lags"]), 3) if f["lags"] else None)
        for d, f in days.items()}


def as_dict(report):
    rows = report.collect()
    assert all(r.messages == r.movies + r.shows + r.dropped + r.rejected for r in rows)
    return {r.day: (r.movies, r.shows, r.dropped, r.rejected, r.resent, r.titles, None if r.lag_seconds is None else round(r.lag_seconds, 3)) for r in rows}


def test_times_late_messages_and_empty_topic(spark):
    film = lambda i, at: json.dumps({"_source": "tmdb", "id": i, "_extracted_at": at})
    hour = lambda n: DAY + dt.timedelta(hours=n)
    good, offset = film(1, "2026-09-01T00:00:00Z"), film(1, "2026-09-01T02:00:00.5+02:00")
    rows = [
        (5, 0, hour(1), good), (2, 0, hour(30), good), (3, 0, hour(2), offset),         # the first copy arrives a day late
        (6, 0, hour(50), film(2, "2026-09-01")), (7, 0, hour(50), film(3, "2026-02-30T00:00:00Z")), (8, 0, hour(50), film(4, "2026-09-01T00:00:00")),
        (9, 0, hour(50), film(4, 7)), (10, 0, hour(51), "{"), (11, 0, hour(51), "{"), (12, 0, hour(51), '{"id": 1}'),
    ]
    first, second, third = (DAY.date() + dt.timedelta(days=n) for n in range(3))
    arrived = H.arrivals(spark.createDataFrame(rows, TOPIC_DDL))
    assert as_dict(H.feed_health(arrived)) == {
        first: (2, 0, 0, 0, 1, 1, 5399.75), second: (1, 0, 0, 0, 0, 1, 108000.0), third: (4, 0, 1, 2, 1, 3, None)}
    assert H.feed_health(H.arrivals(spark.createDataFrame([], TOPIC_DDL))).count() == 0
