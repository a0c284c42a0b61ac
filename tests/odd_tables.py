"""Small synthetic input tables covering the edge cases that the jobs must handle."""

import math
import random
from datetime import datetime

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
USERS = [SMALLEST, -4, 0, *range(1, 58), 5_000_000_001, LARGEST]
MOVIES = [SMALLEST, -7, 0, *range(1, 66), 5_000_000_001, LARGEST]
RATING_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0] * 4 + [
    0.0,
    -1.0,
    3.7,
    2.25,
    10.0,
]
INVALID_RATING_VALUES = [None, math.nan, math.inf, -math.inf]

# Users with edge-case rating histories, cold-start users, and a movie with a neighbor list but no catalog row or ratings.
ONLY_ZEROS, ONLY_FIVES, SAW_EVERYTHING, SAW_NEARLY_ALL, NEWCOMER, NEWCOMER_WITH_LIST = (
    range(101, 107)
)
UNKNOWN_MOVIE = -100


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "ratings": _generate_ratings(rng),
        "holdout_ratings": _generate_holdout_ratings(rng),
        "movies": _generate_movies(rng),
        "rating_lines": _assign_lines_to_files(rng, _generate_rating_lines(rng)),
        "movie_lines": _assign_lines_to_files(rng, _MOVIE_LINES),
        "login_requests": _generate_login_requests(),
        "movie_neighbors": _generate_neighbors(rng, [*MOVIES, UNKNOWN_MOVIE]),
        "user_neighbors": _generate_neighbors(
            rng, [*USERS, ONLY_ZEROS, ONLY_FIVES, SAW_EVERYTHING, NEWCOMER_WITH_LIST]
        ),
        "movie_vectors": _vectors(rng, [*MOVIES[:-5], UNKNOWN_MOVIE]),
        "user_vectors": _vectors(rng, [*USERS, NEWCOMER_WITH_LIST]),
    }


def _generate_rating(rng: random.Random, user_ids: list, movie_ids: list) -> tuple:
    movie_id = 23 if rng.random() < 0.33 else rng.choice([*movie_ids, None])
    rated_at = rng.choice([None, 0, -5, *range(86_000, 500_000, 40_000)])
    return (
        rng.choice([*user_ids, None]),
        movie_id,
        rng.choice(RATING_VALUES + INVALID_RATING_VALUES),
        rated_at,
    )


def _generate_ratings(rng: random.Random) -> list[tuple]:
    rows = [_generate_rating(rng, USERS, MOVIES) for _ in range(900)]
    rows += [(ONLY_ZEROS, movie_id, 0.0, 1) for movie_id in (1, 2, 23)] + [
        (ONLY_FIVES, movie_id, 5.0, 1) for movie_id in (2, 23)
    ]
    rows += [
        (SAW_EVERYTHING, movie_id, rng.choice(RATING_VALUES), 1) for movie_id in MOVIES
    ]
    rows += [(SAW_NEARLY_ALL, movie_id, 3.7, 1) for movie_id in MOVIES[:-3]]
    return [
        (row_no, *row)
        for row_no, row in zip(rng.sample(range(-500, 9000), len(rows)), rows)
    ]


def _generate_holdout_ratings(rng: random.Random) -> list[tuple]:
    user_ids = [*USERS, *[ONLY_ZEROS, NEWCOMER, NEWCOMER_WITH_LIST] * 4]
    rows = [
        _generate_rating(rng, user_ids, [*MOVIES, *[UNKNOWN_MOVIE, 999] * 6])
        for _ in range(300)
    ]
    return rows + rows[:20] + [(1, 5, 4.0, 90_000)] * 60


def _generate_movies(rng: random.Random) -> list[tuple]:
    titles = [
        None,
        "",
        " Padded ",
        'A "Quoted", Title\\',
        "みみ (2001)",
        "Plain (1999)",
    ]
    genres = [
        None,
        "",
        "|",
        "Drama",
        "Drama|Drama",
        "drama| War",
        "Children's|Sci-Fi|",
        "(no genres listed)",
    ]
    return [
        (movie_id, rng.choice(titles), rng.choice(genres))
        for movie_id in MOVIES
        if movie_id not in (0, 3, 40)
    ]


def _generate_rating_lines(rng: random.Random) -> list[str]:
    ids = ["1", "2", " 3 ", "+4", '"5"', "007", "-4", "77", str(LARGEST)] * 4 + [
        "",
        "x",
        "1.0",
        "\t1",
        "٣",
        "9" * 19,
    ]
    ratings = ["4", "3.5", ".5", "5.", "-1.0", "4.5e0", " 2 ", '"1.5"'] * 3 + [
        "",
        "NaN",
        "inf",
        "1e999",
        "4d",
        ".",
    ]
    suffixes = [",100", ",0", ", 7 ", ',"8",extra'] * 4 + [
        "",
        ",",
        ", ",
        ',""',
        ",1.5",
        ",2026-02-11",
    ]
    lines = [
        f"{rng.choice(ids)},{rng.choice(ids)},{rng.choice(ratings)}{rng.choice(suffixes)}"
        for _ in range(200)
    ]
    return [
        *lines,
        "",
        "",
        " ",
        ",,,",
        "1;2;3;4",
        "userId,movieId,rating,timestamp",
        '1,2,"3,4',
        '"1"2,3,4,5',
    ]


_MOVIE_LINES = [
    "movieId,title,genres",
    '1,"Comma, The (1999)",Drama|War',
    ' 1 ,"Comma, The (1999)",Drama|War',
    "+1,Another,Drama",
    '2,"""Quoted"" title",',
    '"4",,||',
    '5,"closed"and more,"Crime, Drama",extra',
    '6,back\\slash and "inner" quotes,Comédie',
    '7,"never closed,Drama',
    '8,Cut,"Dra',
    "9,Too few",
    "",
    "x,No id,Drama",
    f"{LARGEST + 1},Too long,Drama",
    "500," + '"' + 'long "" ' * 3000 + '",Drama',
    *(f"{movie_id},Plain (1999),Drama" for movie_id in range(10, 80, 2)),
]


def _assign_lines_to_files(rng: random.Random, lines: list[str]) -> list[tuple]:
    """Randomly assign lines to files whose names do not sort in ingestion order. One file has no line 1."""
    last_line_no = {"z.csv": 0, "a.csv": 0, "m.csv": 4}
    rows = []
    for line_id, line in zip(sorted(rng.sample(range(5000), len(lines))), lines):
        file_name = rng.choice(list(last_line_no))
        last_line_no[file_name] += 1
        rows.append((line_id, file_name, last_line_no[file_name], line))
    return rng.sample(rows, len(rows))


def _generate_login_requests() -> list[tuple]:
    raw_user_ids = [
        None,
        "",
        " ",
        "7.0",
        "7e1",
        "-1",
        "-0",
        "+007",
        " 12 ",
        "\t3",
        "٣",
        "9" * 30,
        str(LARGEST),
        "1",
        "1",
        "1",
    ]
    raw_user_ids += [
        str(user_id)
        for user_id in (*range(20, 30), *range(ONLY_ZEROS, NEWCOMER_WITH_LIST + 1))
    ]
    rows = [
        (request_id, datetime(2026, 1, 1 + request_id % 28), raw_id)
        for request_id, raw_id in enumerate(raw_user_ids)
    ]
    return rows + rows[::3]


def _generate_neighbors(rng: random.Random, ids: list[int]) -> list[tuple]:
    edge_case_similarities = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        0.0,
        0.25,
        -0.25,
        1.5,
    ]
    return [
        (
            source_id,
            neighbor_id,
            (
                rng.choice(edge_case_similarities)
                if rng.random() < 0.3
                else rng.uniform(-0.7, 1)
            ),
        )
        for source_id in [*rng.sample(ids[:-4], 45), *ids[-4:]]
        for neighbor_id in rng.sample(
            ids, 12 if source_id == ids[-1] else rng.choice([1, 2, 5, 12, len(ids)])
        )
    ]


def _vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    random_vectors = [[rng.gauss(0.1, 0.3) for _ in range(40)] for _ in ids]
    base_vector = random_vectors[0]
    edge_case_vectors = [
        base_vector,
        base_vector,
        [2 * x for x in base_vector],
        [-x for x in base_vector],
        [1e-12 * x for x in base_vector],
        [0.0] * 40,
        [0.0] * 40,
        [],
        base_vector[:39],
        [math.nan, *base_vector[1:]],
        [math.inf, *base_vector[1:]],
        [None, *base_vector[1:]],
    ]
    return list(zip(ids, edge_case_vectors + random_vectors))
