"""An edge-case dataset that is dense enough to pass every threshold and covers all permitted data quality issues.

All names are fictional and all malformed lines are intentional.
"""

import random
from datetime import UTC, datetime, timedelta

LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)
DAY = 86_400
NEW_YEAR_2023 = 1_672_531_200

# Includes IDs that collide when truncated to 32 bits, and IDs shared by users and movies.
USERS = [0, -1, LARGEST_ID, SMALLEST_ID, 2**32 + 1, *range(1, 136)]
POPULAR_MOVIES = [7, 2**32 + 7, -3, LARGEST_ID, 1, 2]
OTHER_MOVIES = [SMALLEST_ID, 0, *range(10, 70)]

TITLES = [
    "Harbour Lights (1994)",
    "  harbour   LIGHTS (1994) ",
    "Éclair à Minuit (2001)",
    "éclair À minuit (2001)",
    "Eclair a Minuit (2001)",
    None,
    "",
    "   ",
    'The "Quoted", Comma (1950) (1987) director\'s cut',
    "Back\\slash \\n \\N \\\\n\\",
    "\\N",
    '""',
    "#1 Tab\tand\nbreaks\r\nand\rNUL\0 (12345)",
    "﻿Marked   \U0001f3ac (１９９９)",
    "Long " * 2_000 + "(2010)",
    "null",
]
DATES = [
    "09-Mar-1994",
    "9-MAR-1994",
    "29-feb-2000",
    "29-Feb-1900",
    "31-Apr-2001",
    "00-Jan-2001",
    "01-Foo-2001",
    " 9-Mar-1994",
    "9-March-1994",
    "9-Mar-94",
    "9-Mar-19945",
    "1994-03-09",
    "",
    None,
    "1-Dec-2011",
]
MALFORMED_RATING_LINES = [
    "",
    " \t ",
    "\t\t\t",
    "\t\t\tx",
    "user\tmovie\trating\ttime",
    "1\t7",
    "1\t7\t4",
    "1\t7\t4\t",
    "1\t7\t\t",
    "1\t7\t\t3",
    "1\t7\t4\t9\textra",
    "1 7 4 9",
    "  1  7 4.50   9 ",
    "1\x0b7\x0c4\r9",
    "1 7 4 9",
    "1,7,4,9",
    "1 8\t7\t4\t9",
    "1 7\t7\t7\t9",
    "1 7 4.00\t7\t4\t9",
    "1 7 4.01\t7\t4\t9",
    "\t7\t3\t2",
    "+1\t007\t+4\t-9",
    "1\t7\t 4\t9",
    "1\t7\t4\t9\r",
    "1\t7\t4.0\t9",
    "1\t7\t4.\t9",
    "1\t7\t.5\t9",
    "1\t7\t1e0\t9",
    "1\t7\tNaN\t9",
    "1\t7\t４\t9",
    '1\t7\t"4\\\t9',
    "1\t\U0001f3ac\t4\t9",
    "1\t～\t4\t9",
    "1\t7\t0\t9",
    "1\t7\t-1\t9",
    "1\t7\t4294967300\t9",
    f"1\t{LARGEST_ID + 1}\t4\t9",
    f"1\t7\t{LARGEST_ID + 1}.5\t9",
    f"1\t{'0' * 30}7\t4\t9",
    "1\t7\t4\t9\t" + "remark " * 3_000,
]


def generate_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every table."""
    rng = random.Random(7)
    ratings = _generate_ratings(rng)
    movies = _movies(rng)
    raters = _generate_raters(rng)
    rating_lines = [
        _format_line("\t", row) for row in ratings
    ] + MALFORMED_RATING_LINES * 2
    rng.shuffle(rating_lines)
    file_names = ["b.txt", "B.txt", "a 1+é.txt", "a.txt"]
    return {
        "ratings": ratings,
        "rating_feed": _generate_feed(rng, ratings),
        "movies": movies,
        "raters": raters,
        "genres": [
            (f"Kids' {chr(ord('s') - index)}", index)
            for index in rng.sample(range(19), 19)
        ],
        "occupations": [("baker",), ("café owner",), ("unused",)],
        "target_users": [
            (user,) for user in (*USERS[:40], 0, 0, 1_000, 1_001, 987_654)
        ],
        "rating_lines": [
            (3 * index - 50, rng.choice(file_names), line)
            for index, line in enumerate(rating_lines)
        ],
        "movie_lines": _enumerate_and_shuffle(rng, _generate_movie_lines(movies)),
        "rater_lines": _enumerate_and_shuffle(rng, _generate_rater_lines(raters)),
    }


def _random_timestamp(rng: random.Random) -> int | None:
    if rng.random() < 0.08:
        return rng.choice([None, 0, -1, -DAY, -DAY - 1, NEW_YEAR_2023 - 1])
    return (
        NEW_YEAR_2023
        - rng.choice([1, 2, 29, 30, 31, 95, 400]) * DAY
        + rng.choice([0, 1, 1_800, DAY - 1])
    )


def _random_rating(rng: random.Random) -> int | None:
    return (
        rng.choice([None, 0, 6, -1])
        if rng.random() < 0.03
        else rng.choice([1, 2, 3, 4, 4, 5, 5])
    )


def _generate_ratings(rng: random.Random) -> list[tuple]:
    pairs = [
        (user, movie)
        for user in USERS
        for movie in rng.sample(POPULAR_MOVIES, 5)
        + rng.sample(OTHER_MOVIES, rng.choice([0, 3, 15, 16, 19, 24]))
    ]
    pairs += rng.choices(pairs, k=200) + [(13, 7)] * 300
    rows = [(*pair, _random_rating(rng), _random_timestamp(rng)) for pair in pairs]
    chain_rows = [
        (1_000 + index, 2_000 - index - offset, 3, None)
        for index in range(25)
        for offset in (0, 1)
    ]
    boundary_rows = [
        (user, movie, 2, 5)
        for movie in (10_010, 10_011, 10_100)
        for user in USERS[: movie - 10_000]
    ]
    return (
        rows
        + rng.sample(rows, 50)
        + chain_rows
        + boundary_rows
        + [(5_000, 5_000, 5, 1), (5_001, 5_001, None, None)]
    )


def _generate_feed(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    users = [*USERS[:12], 9_000, 9_001]
    movies = [*POPULAR_MOVIES, *OTHER_MOVIES[:25], 10_010, 10_100, 9_000, 9_000]
    rows = [
        (
            rng.choice(users),
            rng.choice(movies),
            _random_rating(rng),
            NEW_YEAR_2023 + rng.randrange(200) * 900,
        )
        for _ in range(500)
    ]
    rows += [
        (9_002, 9_002, 1, NEW_YEAR_2023 + offset)
        for offset in (0, 1_800, 3_601, 7_201, 5_401)
    ]
    rows += [(user, 9_003, 4, None) for user in USERS[:105]]
    rows += rng.sample(rows, 40) + rng.sample(ratings, 60)
    delays = [
        timedelta(seconds=5),
        timedelta(days=-40),
        timedelta(days=7),
        timedelta(days=7, microseconds=1),
    ]
    return [
        (
            feed_id,
            *row,
            datetime.fromtimestamp(row[3] or 0, UTC) + rng.choice(delays),
            rng.choice([-1, 2, 10]),
        )
        for feed_id, row in zip(rng.sample(range(10_000), len(rows)), rows)
    ]


def _movies(rng: random.Random) -> list[tuple]:
    edge_case_flags = [None, [], [1], [0] * 19, [1] * 25, [None, 2, 1, -1]]
    movie_ids = [
        *POPULAR_MOVIES[:-1],
        *OTHER_MOVIES[:-3],
        10_010,
        10_011,
        5_001,
        8_000,
        8_001,
    ]
    return [
        (
            movie,
            TITLES[index % len(TITLES)],
            DATES[index % len(DATES)],
            rng.choice([None, *DATES[:4]]),
            rng.choice([None, "http://films.example/a?b=c"]),
            (
                edge_case_flags[index // 9]
                if index % 9 == 4 and index < 54
                else rng.choices([0, 1], [5, 1], k=19)
            ),
        )
        for index, movie in enumerate(movie_ids)
    ]


def _generate_raters(rng: random.Random) -> list[tuple]:
    return [
        (
            user,
            rng.choice([1, 9, 10, 35, 35, 35, 64, 120, 121, 0, None]),
            rng.choice(["F", "F", "M", "M", " m ", "all", "unknown", "", " ", None]),
            rng.choice(
                ["baker", " Baker ", "CAFÉ OWNER", "café owner", "cafe owner", "", None]
            ),
            rng.choice(["00501", "00501", "V5K 0A1", "12345", " ", None]),
        )
        for user in [*USERS[1:-5], 7_000, 9_000]
    ]


def _format_line(separator: str, values: tuple) -> str:
    text = separator.join("" if value is None else str(value) for value in values)
    return text.replace("\n", " ")


def _generate_movie_lines(movies: list[tuple]) -> list[str]:
    flags = "|0" * 18 + "|1"
    return [
        _format_line("|", (*movie[:5], *(movie[5] or []))) for movie in movies[:-10]
    ] + [
        "",
        "7",
        "1|",
        f"+012|Corrected (1999)|1-jan-1999||{flags}",
        f"13|Extra|Bar (1999)|||{flags}",
        f" 14|Padded id|||{flags}",
        f"15|Signed flag|||{flags[:-1]}+1",
        f"16|Empty flag|||{flags[:-1]}",
        f'6000|"New|||{flags}',
        f"{LARGEST_ID + 1}|Too large|||{flags}",
    ]


def _generate_rater_lines(raters: list[tuple]) -> list[str]:
    malformed_lines = [
        "",
        "1\t2",
        "1|30|F|baker|1",
        "x\t30\tF\tbaker\t1",
        "1\t30\tF\tbaker\t1\t",
    ]
    edge_case_lines = [
        " 2 \t +030 \t f\tCAFÉ OWNER \t 007 ",
        "3\tforty\t\t\t",
        "4\t4294967326\tM\tbaker\t1",
    ]
    return (
        [_format_line("\t", row) for row in raters] + malformed_lines + edge_case_lines
    )


def _enumerate_and_shuffle(rng: random.Random, lines: list[str]) -> list[tuple]:
    return rng.sample(list(enumerate(lines)), len(lines))
