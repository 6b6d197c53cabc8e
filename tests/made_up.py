"""Synthetic input tables for the tests, including deliberately corrupted rows and lines."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

_RATING_COLUMNS = {
    "user_id": pa.int64(),
    "movie_id": pa.int64(),
    "label": pa.int32(),
    "rated_at": pa.int64(),
}
COLUMNS = {
    "ratings": _RATING_COLUMNS,
    "rating_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "raw_line": pa.string(),
    },
    "rating_feed": {
        "event_id": pa.int64(),
        "arrived_at": pa.timestamp("us"),
        **_RATING_COLUMNS,
    },
    "score_requests": {
        "request_id": pa.int64(),
        "requested_at": pa.timestamp("us"),
        "user_id": pa.int64(),
        "movie_id": pa.int64(),
    },
    "user_profiles": {
        "user_id": pa.int64(),
        "age_band": pa.string(),
        "area_code": pa.string(),
    },
    "movies": {
        "movie_id": pa.int64(),
        "title": pa.string(),
        "release_year": pa.int32(),
        "genres": pa.list_(pa.string()),
    },
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}

MAX_INT64 = 2**63 - 1
HIT_MOVIE, ZERO_MOVIE, NEW_MOVIE = 7, 999, 5000

# Daylight saving time starts on this date in the tests' session time zone.
FEED_START = datetime(2024, 3, 10)

BAD_LINES = [
    "",
    " ",
    "_",
    "___",
    "1_2_3",
    "1_2_3_4_",
    "1_2_3_4_5",
    "1__3_4",
    "1,2,3,4",
    "user_movie_label_time",
    '"1"_2_3_4',
    " 1_2_3_4",
    "1_2_3_4 ",
    "1_2_3_4\n",
    "1_2_3.5_4",
    "1_2_NULL_4",
    "+1_2_3_4",
    "1_2_٣_4",
    "\ufeff1_2_3_4",
    "1_2_3_" + "9" * 19,
    "1_2_6_4",
    "1_2_-1_-4",
    "0_2_" + "9" * 18 + "_4",
    "1_2_3_-4",
    "1_2_3_4" * 2000,
]


def add_file(folder: str | Path, table: str, rows: list[tuple]) -> None:
    """Add one Parquet file to a table."""
    directory = Path(folder) / f"{table}.parquet"
    directory.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(COLUMNS[table], row, strict=True)) for row in rows]
    path = directory / f"part-{len(list(directory.iterdir())):04d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[table])), path)


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write every input table, empty unless rows are given for it."""
    for table in COLUMNS:
        add_file(folder, table, rows.get(table, []))
    return str(folder)


def make_valid_ratings() -> list[tuple]:
    """Generate ratings from latent factors, with one popular movie, a few very active users and many casual ones."""
    rng = random.Random(1)
    movies = [*range(1, 230), ZERO_MOVIE, 2**40]
    movie_biases, movie_factors = (
        {movie: rng.gauss(0, 1) for movie in movies} for _ in range(2)
    )
    rating_counts = [
        215,
        205,
        152,
        151,
        150,
        *[rng.choice([1, 1, 1, 2, 3, 5, 12]) for _ in range(420)],
    ]
    rows = []
    for index, n_ratings in enumerate(rating_counts, 1):
        user = index * 3 + (2**33 if index % 50 == 0 else 0)
        user_factor = rng.gauss(0, 1)
        other_movies = rng.sample(
            [movie for movie in movies if movie != HIT_MOVIE], n_ratings
        )
        for movie in ([HIT_MOVIE] * (index % 10 > 0) + other_movies)[:n_ratings]:
            stars = (
                3
                + movie_biases[movie]
                + user_factor * movie_factors[movie]
                + rng.gauss(0, 0.4)
            )
            label = {HIT_MOVIE: rng.choice([4, 5, 5]), ZERO_MOVIE: 0}.get(
                movie, min(5, max(0, round(stars)))
            )
            rows.append(
                (user, movie, label, rng.randrange(1_600_000_000, 1_700_000_000))
            )
    return rows


def _ratings(valid_ratings: list[tuple]) -> list[tuple]:
    user, movie, label, rated_at = valid_ratings[0]
    return [
        *valid_ratings,
        *[valid_ratings[1]] * 300,
        *[
            (u, m, (stars + 1) % 6, t)
            for u, m, stars, t in valid_ratings[10:900:45]
            if m != ZERO_MOVIE
        ],
        *[
            (u, m, (stars + 2) % 6, t + 1)
            for u, m, stars, t in valid_ratings[11:900:45]
            if m != ZERO_MOVIE
        ],
        (user, movie, 99, rated_at + 5),
        (None, movie, label, rated_at),
        (user, None, label, rated_at),
        (user, movie, None, rated_at + 5),
        (user, movie, label, None),
        (None, None, None, None),
        (0, 1, 3, 0),
        (1, -1, -1, -1),
        (None, 1, 6, -5),
        (MAX_INT64, 1, 5, MAX_INT64),
        (MAX_INT64, 2, 0, 0),
        (MAX_INT64, MAX_INT64, 4, rated_at * 1000),
        (4, ZERO_MOVIE, 0, rated_at),
    ]


def _make_feed_events(valid_ratings: list[tuple]) -> list[tuple]:
    rng = random.Random(2)
    now = 1_710_028_800
    ratings = [
        *[
            (u, m, rng.randrange(6), t + rng.choice([-5, 0, 0, 5]))
            for u, m, _, t in valid_ratings[::25]
        ],
        *valid_ratings[3::200],
        *[
            (u, rng.randrange(1, 230), rng.randrange(6), now + rng.randrange(9000))
            for u, *_ in valid_ratings[::40]
        ],
        *[
            (9000 + i % 12, 1 + i % 17, rng.randrange(6), now + rng.randrange(3))
            for i in range(60)
        ],
        *[(9000, 1, stars, now + 10) for stars in (2, 5, 0)],
        (9100, NEW_MOVIE, 4, now),
        (3, NEW_MOVIE, 0, MAX_INT64),
        *[(None, 1, 3, now), (1, None, 3, now), (1, 1, None, now), (1, 1, 3, None)],
        *[(1, 1, 6, now), (1, 1, 3, -MAX_INT64), (0, 1, 3, 0)],
    ]
    events = [
        (event_id, FEED_START + timedelta(seconds=rng.uniform(0, 50 * 3600)), *rating)
        for event_id, rating in enumerate(ratings)
    ]
    events += events[::9] + [events[5]] * 40
    rng.shuffle(events)
    return events


def _make_requests(valid_ratings: list[tuple], feed: list[tuple]) -> list[tuple]:
    rng = random.Random(3)
    microsecond = timedelta(microseconds=1)
    day = timedelta(hours=24)
    lags = [
        timedelta(0),
        -microsecond,
        day,
        day + microsecond,
        timedelta(seconds=1) - microsecond,
        timedelta(hours=5),
    ]
    payloads = [
        *[
            (arrived_at - lags[i % len(lags)], u, m)
            for i, (_, arrived_at, u, m, *_) in enumerate(feed[::3])
        ],
        *[
            (FEED_START, u, rng.choice([m, HIT_MOVIE, 3, 123_456]))
            for u, m, *_ in valid_ratings[::20]
        ],
        *[
            (FEED_START, u, m)
            for u, m in [(None, 1), (0, 1), (3, None), (None, None), (4, ZERO_MOVIE)]
        ],
    ]
    requests = [(request_id, *payload) for request_id, payload in enumerate(payloads)]
    requests += requests[::7]
    rng.shuffle(requests)
    return requests


def _make_rating_lines(valid_ratings: list[tuple]) -> list[tuple]:
    lines = [
        *[
            (f"sound-{i % 3}", "_".join(map(str, row)))
            for i, row in enumerate(valid_ratings + valid_ratings[:30])
        ],
        *[
            ("tolerable", text)
            for text in ("", "0_1_3_4", "1_-2_3_4", "003_0012_05_000", "3_13_-0_1")
        ],
        *[(f"bad-{i}", text) for i, text in enumerate(BAD_LINES)],
        *[("mixed", text) for text in ("5_5_5_5", "5_5_4_5", "5_6_7_8")],
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _make_embeddings() -> list[tuple]:
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(30, 64))
    vectors = [
        (centroids[i % 30] + rng.normal(size=64) * 0.095).tolist() for i in range(240)
    ]
    vectors += [vectors[0]] * 120 + [[0.0] * 64, [-0.0] * 64, [3e30] * 64, [3e30] * 64]
    vectors += [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *[[bad] + [1.0] * 63 for bad in (None, np.nan, np.inf, -np.inf)],
    ]
    return [(index * 7 - 100, vector) for index, vector in enumerate(vectors)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for every input table, with nulls, duplicates, ties, extreme values and one hot movie key."""
    valid_ratings = make_valid_ratings()
    feed = _make_feed_events(valid_ratings)
    genres = [
        None,
        [],
        ["Drama"],
        [" drama ", "DRAMA", "Comedy"],
        [None, "", "  "],
        ["Sci-Fi", None],
        ["\tNoir"],
    ]
    return {
        "ratings": _ratings(valid_ratings),
        "rating_lines": _make_rating_lines(valid_ratings),
        "rating_feed": feed,
        "score_requests": _make_requests(valid_ratings, feed),
        "user_profiles": [
            (user, [None, "", "20-29", "30-39", " "][user % 5], None)
            for user in range(1, 1100, 2)
        ],
        "movies": [
            (m, f"Film {m % 9}" if m % 4 else None, None, genres[m % 7])
            for m in range(2, 260)
            if m % 31
        ],
        "embeddings": _make_embeddings(),
    }
