"""Synthetic input tables for tests. All users, locations and payloads are fake; malformed ones are intentional."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from footfall.sources.tables import (
    FEED_ACTIONS,
    FEED_POSTS,
    LANDING_LINES,
    MESSAGE_ACTIONS,
    REPORT_RUNS,
)

DEFAULT_PROFILE = {
    "source": "ads",
    "gender": 0,
    "age": 30,
    "os": "iOS",
    "country": "A",
    "city": "X",
}
ONE_MICROSECOND = timedelta(microseconds=1)


def at(value):
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def log_row(user_id, time, received_at=None, **overrides):
    time = at(time)
    arrival_time = at(received_at) or time or datetime(2024, 1, 1)
    return {
        "user_id": user_id,
        "time": time,
        **DEFAULT_PROFILE,
        **overrides,
        "received_at": arrival_time,
    }


def view(user_id, time, post_id=1, **overrides):
    return log_row(user_id, time, **{"post_id": post_id, "action": "view", **overrides})


def like(user_id, time, post_id=1, **overrides):
    return view(user_id, time, post_id, action="like", **overrides)


def message(user_id, time, receiver_id=2, **overrides):
    return log_row(user_id, time, receiver_id=receiver_id, **overrides)


def landing_line(line_id, payload, service="feed"):
    return {
        "line_id": line_id,
        "service": service,
        "received_at": datetime(2024, 1, 31, 13),
        "payload": payload,
    }


def write_rows(path, table, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), path
    )


def write_tables(folder, feed=(), messages=(), posts=(), lines=(), runs=()):
    """Write all five input tables (empty by default) and return the directory as a string to pass to a job."""
    tables = (FEED_ACTIONS, MESSAGE_ACTIONS, FEED_POSTS, LANDING_LINES, REPORT_RUNS)
    for table, rows in zip(tables, (feed, messages, posts, lines, runs)):
        write_rows(folder / f"{table.name}.parquet", table, rows)
    return str(folder)


def generate_edge_case_tables(seed=0, bursts=420):
    """Generate small tables whose timestamps, event gaps and arrival delays fall on or near every job threshold."""
    rng = random.Random(seed)
    users = [None, 0, -7, 2**40, 2**63 - 1, *range(1, 60)]
    days = [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(2023, 3, 12),
        date(2023, 10, 31),
        date(2023, 11, 5),
    ]
    days += [date(2023, 12, day) for day in (11, 27)]
    days += [
        date(2024, 1, day)
        for day in (2, 3, 9, 10, 11, 16, 17, 21, 22, 23, 24, 28, 29, 30, 31)
    ]
    times_of_day = [timedelta(hours=hours) for hours in (0, 1.5, 2.5, 11, 23.5)]
    times_of_day += [
        timedelta(days=1) - timedelta(seconds=seconds) for seconds in (1, 30, 300)
    ]
    gaps = [
        timedelta(seconds=seconds)
        for seconds in (0, 0, 1, 7, 60, 300, 1800, 1800, 86400, 7 * 86400)
    ]
    delays = [
        timedelta(hours=hours)
        for hours in (0, 0, 0.1, 0.1, 1, 11, 24, 35, 14 * 24, 500, -72)
    ]
    choices = {
        "source": ["ads", "ads", "organic", "organic", "referral", "Ads", "", None],
        "gender": [0, 1, 2, None],
        "age": [-1, 0, 19, 20, 24, 25, 39, 40, 120, 121, None],
        "os": ["iOS", "Android", " ios", None],
        "country": ["A", "B", "a ", "É", "É", "", None],
        "city": [*"BCDEFGHIJKLMNOPQRS", "b", "～", "\U0001f600", "x,\t'y'\n", "", None],
    }
    profiles = {
        user: {name: rng.choice(values) for name, values in choices.items()}
        for user in users
    }
    first_days = {user: rng.choice([0, 5, 7, 9, 12, 16, 19]) for user in users}

    def add_jitter(duration):
        return duration + rng.choice([-1, 0, 0, 0, 1]) * ONE_MICROSECOND

    def random_time(first_day=0):
        return datetime.combine(
            rng.choice(days[first_day:]), datetime.min.time()
        ) + add_jitter(rng.choice(times_of_day))

    feed, messages = [], []
    for _ in range(bursts):
        user, partner = rng.choice(users[: rng.choice([8, len(users)])]), rng.choice(
            users
        )
        time = random_time(first_days[user])
        post = rng.randrange(20)
        for _ in range(rng.choice([1, 2, 5, 9])):
            time += add_jitter(rng.choice(gaps))
            profile_changes = {
                name: rng.choice(values)
                for name, values in choices.items()
                if rng.random() < 0.05
            }
            arrival_time = max(
                time + add_jitter(rng.choice(delays)), datetime(2023, 1, 1)
            )
            overrides = {
                **profiles[user],
                **profile_changes,
                "received_at": arrival_time,
            }
            event_time = None if rng.random() < 0.02 else time
            if rng.random() < 0.6:
                action = rng.choice(
                    ["view", "view", "view", "like", "like", "View", None]
                )
                post_id = rng.choice([post, post, post, post, rng.randrange(20), None])
                log = feed
                row = view(user, event_time, post_id, action=action, **overrides)
            elif rng.random() < 0.7 or first_days[partner] > first_days[user]:
                log = messages
                row = message(user, event_time, partner, **overrides)
            else:
                log = messages
                row = message(
                    partner,
                    event_time,
                    user,
                    received_at=arrival_time,
                    **profiles[partner],
                )
            log.append(row)
            if rng.random() < 0.15:
                log.append(
                    {**row, "received_at": arrival_time + rng.choice(delays[:-1])}
                )

    # Boundary cases: 30 events across an hour boundary in just under and exactly 60 seconds; 19 and 20 active hours.
    start = datetime(2024, 1, 16, 23, 59, 30)
    for user, duration in (
        (100, timedelta(seconds=60) - ONE_MICROSECOND),
        (101, timedelta(seconds=60)),
    ):
        feed += [view(user, start + duration * step / 29) for step in range(30)]
    for user, hours in ((102, 19), (103, 20)):
        messages += [
            message(user, datetime(2024, 1, 22, hour, 59, 59)) for hour in range(hours)
        ]

    posts = [
        {
            "post_id": post_id,
            "author_id": rng.choice(users[:9]),
            "published_at": None if post_id == 3 else random_time(),
            "topic": rng.choice(["pets", "food", None]),
        }
        for post_id in range(2, 24)
    ]

    lines = []
    for service, log in (("feed", feed), ("messages", messages)):
        for row in rng.sample(log, 30):
            fields = {
                **row,
                "time": row["time"] and f"{row['time']:%Y-%m-%d %H:%M:%S}",
                "received_at": "ignored",
            }
            fields.update(
                rng.choice(
                    [
                        {},
                        {},
                        {"age": "27"},
                        {"age": 27.0},
                        {"city": 404},
                        {"receiver_id": 9},
                    ]
                )
            )
            payload = json.dumps(fields)
            for _ in range(rng.choice([1, 1, 2])):
                raw_payload = rng.choice(
                    [payload] * 8 + [payload[:-1], payload + "}", None]
                )
                lines.append(
                    landing_line(
                        len(lines),
                        raw_payload,
                        rng.choice([service] * 9 + ["Feed", None]),
                    )
                )

    runs = [
        {
            "run_id": run_id,
            "report_date": (report_date := rng.choice(days[2:])),
            "attempt": 1,
            "started_at": datetime.combine(report_date, datetime.min.time())
            + rng.choice(delays),
            "outcome": rng.choice(["success", "success", "failed", "Success", None]),
        }
        for run_id in range(50)
    ]
    return {
        "feed": feed,
        "messages": messages,
        "posts": posts,
        "lines": lines,
        "runs": runs,
    }


def generate_population_tables(seed=0, num_users=900):
    """Generate the edge-case tables plus users with retention and like-rate patterns that a model can learn."""
    rng = random.Random(seed)
    tables = generate_edge_case_tables(seed, bursts=60)
    topic_weights = {"pets": 1.5, "food": 0.6, None: 1.0}
    topics = {post_id: rng.choice(list(topic_weights)) for post_id in range(1000, 1500)}
    tables["posts"] += [
        {"post_id": post, "author_id": post % 40, "topic": topic}
        for post, topic in topics.items()
    ]
    for user in range(1000, 1000 + num_users):
        first_day = rng.randrange(85)
        lifetime = int(rng.expovariate(1 / 40))
        visit_rate = rng.betavariate(1.2, 3)
        like_rate = rng.betavariate(2, 8)
        profile = {
            "source": rng.choice(["ads", "organic"]),
            "country": rng.choice("AAAABBCDEF"),
        }
        for day in range(first_day, min(first_day + lifetime + 1, 92)):
            if day == first_day or rng.random() < visit_rate:
                time = datetime(2023, 11, 1, rng.randrange(24)) + timedelta(days=day)
                for post in rng.sample(
                    range(1000 + 5 * day, 1030 + 5 * day), rng.randint(1, 6)
                ):
                    tables["feed"].append(view(user, time, post, **profile))
                    if rng.random() < like_rate * topic_weights[topics[post]]:
                        tables["feed"].append(like(user, time, post, **profile))
                if user % 3 == 0:
                    tables["messages"].append(message(user, time, **profile))
    return tables
