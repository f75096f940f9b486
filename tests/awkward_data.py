"""Small synthetic test tables that cover edge cases.

The data is skewed: one user and one movie each account for about a third of the ratings. IDs reach
both ends of the 64-bit range, scores often tie, and raw input lines are deliberately corrupted.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.sources.tables import SCHEMAS

HOT_USER, HOT_MOVIE = 7, 3
USER_IDS = [-(2**63), -5, 0, 2**40, 2**63 - 1, *range(1, 116)]
MOVIE_IDS = [-(2**62), 0, 2**63 - 1, *range(1, 88)]

_FEED_START = datetime(2025, 1, 1, tzinfo=UTC)
_GENRES = [
    "Drama",
    "Comedy",
    "Action",
    "Noir",
    "Space",
    "Fable",
    "drama",
    " Noir",
    "",
    "Épique",
]
_TITLES = [
    None,
    "",
    "   ",
    "Plain",
    "Plain (1999)",
    "Plain (1999) ",
    "Plain 2 (1999-2001)",
    "(500) Plain Days (2009)",
    " Padded\t (Le Padded) (0042)",
    'The "Big", One (2001)',
    '"',
    "#Hash | Pipe \\ Slash (2010)",
    'Ends in a slash\\", too\\',
    "Two\nLines (2003)",
    "Two\r\nLines (2004)\n",
    "Lone\rReturn (2005)",
    "Café Olé, ゴジラ (٢٠٠٠)",
    "null",
]
_TAGS = [
    "fun",
    "Fun ",
    " FUN",
    "slow",
    "dark",
    "Ärger",
    "🍿",
    "a b",
    "zz",
    "y",
    "",
    "  ",
    None,
]
_LIMITS = [
    None,
    "",
    "3",
    " 7 ",
    "+4",
    "08",
    "0",
    "-3",
    "100",
    "9" * 400,
    "2.5",
    "abc",
    "٣",
]
_ID_TEXTS = [
    "",
    "x1",
    "1.5",
    " 12 ",
    "+13",
    "-14",
    "015",
    str(2**63),
    str(-(2**63)),
    "1e2",
    "٣",
]
_RATING_TEXTS = [
    "",
    "NaN",
    "Infinity",
    "1e999",
    "4f",
    "0x1p2",
    " 3.5 ",
    "-1",
    ".5",
    "4.",
    '"2.0"',
]


def write_table(
    folder: Path, name: str, rows: list[tuple], part: str | None = None
) -> None:
    """Write rows to NAME.parquet, or to a part file in a directory of that name if `part` is set."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path = folder / f"{name}.parquet"
    if part is not None:
        path.mkdir(parents=True, exist_ok=True)
        path /= f"{part}.parquet"
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    movies = _movies(rng)
    return {
        "ratings": _generate_ratings(rng),
        "movies": movies,
        "viewers": _generate_viewers(rng),
        "movie_tags": [
            (*_random_id_pair(rng), rng.choice(_TAGS), None) for _ in range(400)
        ],
        "rating_lines": _to_line_rows(_generate_rating_files(rng)),
        "movie_lines": _to_line_rows(_generate_movie_files(rng)),
        "user_factors": _generate_vectors(rng, USER_IDS[:-15]),
        "movie_factors": _generate_vectors(rng, MOVIE_IDS[:20] + MOVIE_IDS[30:]),
        "served_recs": _served(rng),
        "api_requests": _generate_requests(rng),
        "rating_events": _generate_events(rng),
        "title_searches": _generate_searches(rng, movies),
    }


def _maybe_edge_case(rng: random.Random, value, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.06 else value


def _random_id_pair(rng: random.Random) -> tuple:
    user = (
        HOT_USER
        if rng.random() < 0.33
        else USER_IDS[int(len(USER_IDS) * rng.random() ** 3)]
    )
    movie = HOT_MOVIE if rng.random() < 0.33 else rng.choice(MOVIE_IDS)
    return _maybe_edge_case(rng, user, None), _maybe_edge_case(rng, movie, None)


def _random_rating(rng: random.Random) -> float | None:
    return _maybe_edge_case(
        rng, rng.randint(1, 10) / 2, None, math.nan, math.inf, -math.inf, -1.0, 10.0
    )


def _random_timestamp(rng: random.Random) -> datetime:
    offset = timedelta(
        hours=rng.randrange(0, 120, 3), microseconds=rng.choice([0, 0, 1])
    )
    return _FEED_START + offset


def _generate_ratings(rng: random.Random) -> list[tuple]:
    cutoff = datetime(2024, 1, 1, tzinfo=UTC)
    edge_case_times = [
        None,
        cutoff,
        cutoff - timedelta(microseconds=1),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]

    def random_rated_at() -> datetime | None:
        return _maybe_edge_case(
            rng, cutoff + timedelta(rng.uniform(-500, 300)), *edge_case_times
        )

    rows = [
        (*_random_id_pair(rng), _random_rating(rng), random_rated_at())
        for _ in range(1500)
    ]
    duplicates = rows[:60] + [(HOT_USER, HOT_MOVIE, 3.5, cutoff)] * 100
    all_movies_rated_rows = [(9, movie, 4.0, None) for movie in MOVIE_IDS]
    no_profile_rows = [
        (200, MOVIE_IDS[4], 5.0, None),
        (201, MOVIE_IDS[-1], 5.0, cutoff),
    ]
    return rows + duplicates + all_movies_rated_rows + no_profile_rows


def _movies(rng: random.Random) -> list[tuple]:
    words = ["The", "Night", "Night's", "Return", "of", "Zoë", "II"]
    rows = []
    for i, movie in enumerate(MOVIE_IDS[:-8]):
        random_title = f"{' '.join(rng.sample(words, rng.randint(1, 3)))} ({rng.randint(1950, 2024)})"
        genres = "|".join(rng.choices(_GENRES, k=rng.randint(1, 4)))
        title = _TITLES[i] if i < len(_TITLES) else random_title
        rows.append((movie, title, {4: None, 6: ""}.get(i % 20, genres)))
    return rows


def _generate_viewers(rng: random.Random) -> list[tuple]:
    def random_genres() -> list | None:
        return rng.choice(
            [None, [], [None, ""], rng.choices([*_GENRES, "Unheard", None], k=3)]
        )

    return [
        (
            user,
            rng.choice(["F", "f", "", None]),
            rng.choice([20, None]),
            1,
            "00000",
            random_genres(),
        )
        for user in [*USER_IDS[:3], *USER_IDS[6:], *range(200, 240)]
    ]


def _generate_vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    shared_vector = [rng.randrange(64) / 64 for _ in range(10)]
    vectors = [[rng.randrange(64) / 64 for _ in range(10)] for _ in ids]
    vectors[2::9] = [shared_vector] * len(vectors[2::9])
    vectors[1::25] = [[0.0] * 10] * len(vectors[1::25])
    return list(zip(ids, vectors))


def _served(rng: random.Random) -> list[tuple]:
    return [
        (
            user,
            movie,
            rng.choice([0.5, 0.25, 1 / 3, -2.0, rng.random() * 1e-7, 4 + rng.random()]),
        )
        for user in [*USER_IDS[:70], 201, 202]
        for movie in rng.sample(
            MOVIE_IDS, 80 if user in (HOT_USER, 201) else rng.randint(1, 12)
        )
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    routes = ["recommend", "recommend", "recommend", "movie", "health", "home"]
    return [
        (
            request_id,
            _random_timestamp(rng),
            rng.choice(routes),
            *_random_id_pair(rng),
            rng.choice(_LIMITS),
            _maybe_edge_case(rng, rng.expovariate(0.1), None, math.nan, math.inf),
        )
        for request_id in rng.sample(range(10_000), 500)
    ]


def _generate_events(rng: random.Random) -> list[tuple]:
    rows = [
        (
            event_id,
            *_random_id_pair(rng),
            _random_rating(rng),
            _maybe_edge_case(rng, _random_timestamp(rng), None),
            _random_timestamp(rng),
        )
        for event_id in rng.sample(range(10_000), 450)
    ]
    uncatalogued_events = [
        (10_000 + i, 201, movie, 4.0, _FEED_START, _FEED_START)
        for i, movie in enumerate(MOVIE_IDS[-6:])
    ]
    rows += uncatalogued_events + rows[:40] + [rows[0]] * 30
    rng.shuffle(rows)
    return rows


def _generate_searches(rng: random.Random, movies: list[tuple]) -> list[tuple]:
    search_texts = [
        title.split("(")[0].strip() for _, title, _ in movies if title is not None
    ]

    def random_hit() -> dict:
        return {
            "external_id": _maybe_edge_case(rng, rng.randrange(1000), None),
            "poster_path": rng.choice(["/p.jpg", "", None]),
            "overview": rng.choice(['Line one\n"two"', "", None]),
            "release_date": rng.choice(["2001-02-03", None]),
            "vote_average": rng.choice([7.5, None]),
        }

    rows = []
    for search_id in rng.sample(range(1000), 150):
        outcome = rng.choice(["ok", "ok", "timeout", "error"])
        hits = (
            rng.choice([[], [random_hit()], [random_hit(), random_hit()], None])
            if outcome == "ok"
            else None
        )
        text = _maybe_edge_case(rng, rng.choice(search_texts), "plain", "")
        rows.append((search_id, _random_timestamp(rng), text, outcome, hits))
    return rows


def _to_line_rows(files: dict[tuple[str, str], list]) -> list[tuple]:
    """Return one row per line. None lines are skipped but still consume a line number."""
    lines = [
        (folder, name, line_no, line)
        for (folder, name), content in files.items()
        for line_no, line in enumerate(content, 1)
        if line is not None
    ]
    return [(line_id, *line) for line_id, line in enumerate(reversed(lines))]


def _generate_rating_files(rng: random.Random) -> dict[tuple[str, str], list]:
    def build_lines(
        separator: str, column_order: tuple[int, ...] = (0, 1, 2, 3)
    ) -> list[str]:
        records = [
            [str(rng.randrange(30)), str(rng.randrange(25)), "3.5", "99"]
            for _ in range(60)
        ]
        records += [[text, "1", "4", "99"] for text in _ID_TEXTS]
        records += [["2", "1", text, '"9,9"'] for text in _RATING_TEXTS]
        lines = [separator.join(record[i] for i in column_order) for record in records]
        return [
            *lines,
            lines[0],
            "",
            "  ",
            f"1{separator}2",
            f"{lines[1]}{separator}extra",
            "#1",
        ]

    header = "userId,movieId,rating,timestamp"
    return {
        ("both", "ratings.csv"): [header, *build_lines(","), header],
        ("both", "ratings.dat"): build_lines("::"),
        ("../a b+c%2F*é", "ratings.csv"): [
            'timestamp,"rating",movieId,userId',
            *build_lines(",", (3, 2, 1, 0)),
        ],
        ("", "ratings.dat"): [*build_lines("::"), "1:::2::3"],
        ("_no header", "ratings.csv"): [*build_lines(","), header, *build_lines(",")],
        ("no first line", "ratings.csv"): [None, header, *build_lines(",")],
        ("007", "ratings.csv"): [header],
    }


def _generate_movie_files(rng: random.Random) -> dict[tuple[str, str], list]:
    titles = [
        title
        for title in _TITLES
        if title is not None and not {"\n", "\r"} & set(title)
    ]

    def generate_records() -> list[tuple[str, str, str]]:
        ids = [*map(str, range(20)), "5", "5", "500", *_ID_TEXTS]
        return [
            (
                id_text,
                rng.choice(titles),
                "|".join(rng.sample(_GENRES, rng.randrange(3))),
            )
            for id_text in ids
        ]

    def quote_field(text: str) -> str:
        needs_quotes = "," in text or '"' in text or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def build_csv_lines(header: str, column_order: tuple[int, ...]) -> list[bytes]:
        lines = [
            ",".join(quote_field(record[i]) for i in column_order)
            for record in generate_records()
        ]
        return [
            line.encode()
            for line in [header, *lines, "", "21", "22,a", "23,a,24,c", header]
        ]

    def build_dat_lines() -> list[bytes]:
        lines = ["::".join(record) for record in generate_records()]
        lines += ["", "21::short", "22::A::B::C", "23::::", "24::Next\x85Line ÿ::Drama"]
        return [line.encode("latin-1", "replace") for line in lines]

    return {
        ("both", "movies.csv"): build_csv_lines("movieId,title,genres", (0, 1, 2)),
        ("both", "movies.dat"): build_dat_lines(),
        ("../a b+c%2F*é", "movies.dat"): build_dat_lines(),
        ("", "movies.csv"): build_csv_lines("title,genres,movieId", (1, 2, 0)),
        ("movies only", "movies.csv"): build_csv_lines(
            "movieId,title,kinds", (0, 1, 2)
        ),
    }
