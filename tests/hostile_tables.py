"""A small edge-case dataset with nulls, duplicates, ties, extreme ids and hot keys.

All data is synthetic, including the malformed lines and review texts.
"""

import json
import random
from datetime import datetime, timedelta

from shelfwise.functions.genres import GENRES

HEADER = "user_id,book_id,is_read,rating,is_reviewed"
USERS = [*range(60), -5, 2**32 + 1, 2**53 + 1, 2**63 - 1, -(2**63)]
BOOKS = [*range(600), -7, 2**32 + 1, 2**53, 2**53 + 1, 2**63 - 1]
HOT_USER, HOT_BOOK = 7, 3

MALFORMED_CSV_LINES = [
    *(
        "",
        "   ",
        HEADER,
        ",,,,",
        ",",
        "1",
        "1,2,1",
        "1,2,1,4,",
        "1,2,1,4,0,",
        "1,2,1,4,0,9",
        "1;2;1;4;0",
    ),
    *(
        '"1","2","1","4","0"',
        '1,"2,3",1,4,0',
        '1,"",1,4,0',
        '1," 2",1,4,0',
        "1,2,1, 4,0",
        " 1,2,1,4,0 ",
    ),
    *(
        "1,2,1,3.5,0",
        "1,2,1,4e0,0",
        "1,2,true,n/a,0",
        "1,2,1,★★★,0",
        "1,2,1,４,0",
        "#1,2,1,4,0",
        "1,2,1,4,0 ",
    ),
    *(
        "+1,-2,1,-1,0",
        "007,0008,1,5,1",
        "1,2,01,05,0",
        "1,2,2,4,0",
        "1,2,1,6,0",
        "1,2,1,4,\\",
        "1,2,1,1_0,0",
    ),
    *(
        "999999999999999999,2,1,4,0",
        "9223372036854775807,9223372036854775808,1,2147483648,-2147483648",
    ),
    "1,2,1,4,0," + "z" * 9000,
    "1,2,1,4,0" + "," * 30_000,
]

MALFORMED_JSON_LINES = [
    *(
        "",
        "  ",
        "fetch failed",
        "null",
        "17",
        '"b1"',
        "{}",
        '{"book_id": null, "genres": {"poetry": 1}}',
    ),
    *(
        '{"book_id": "b1", "genres"',
        '{"book_id": "b2", "genres": {"poetry": 99}',
        '{"book_id": "b3"} trailing',
    ),
    *(
        '{"book_id": "b4"}}',
        '[{"book_id": "b5"}]',
        "{'book_id': 'b6'}",
        '{"book_id": "b7"}, {"book_id": "b8"}',
    ),
    *(
        '{"book_id": "b9"} {"book_id": "b9"}',
        '{"book_id": "b10"}',
        '{"book_id": "b11", "genres": null}',
    ),
    *(
        ' \t{"book_id": "b12", "genres": {}} ',
        '{"book_id": "B13", "genres": {"poetry": -2, "comics": null}}',
    ),
    *(
        '{"book_id": "", "genres": {"poetry": 0}}',
        '{"Book_id": "b14"}',
        '{"book_id": "b15", "Genres": {"poetry": 1}}',
    ),
    json.dumps(
        {
            "genres": {"romance": 2**40},
            "note": 'a "quoted" {brace} ' * 2000,
            "book_id": "b16",
        }
    ),
]


def build_tables() -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(5)
    return {
        "interactions": _generate_interactions(rng),
        "interaction_lines": _generate_interaction_lines(rng),
        "heldout_ratings": _generate_heldout_ratings(rng),
        "user_factors": _generate_vectors(rng, USERS),
        "book_factors": _generate_vectors(rng, BOOKS),
        "user_id_map": [(user, f"u{user}") for user in USERS if user % 13 != 1],
        "book_id_map": _generate_book_id_map(),
        "book_genres": [
            (f"b{book}", _generate_genre_votes(rng))
            for book in [*BOOKS, "X", " 1"]
            if rng.random() < 0.95
        ],
        "genre_lines": _generate_genre_lines(rng),
        "book_details": [
            _generate_book_details(rng, book)
            for book in [*BOOKS, "X"]
            if rng.random() < 0.95
        ],
        "book_reviews": _generate_reviews(rng),
    }


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.12 else default


def _sample_book_id(rng: random.Random) -> int:
    return rng.choice(
        [HOT_BOOK, rng.choice(BOOKS[:40]), rng.choice(BOOKS[-8:]), rng.choice(BOOKS)]
    )


def _generate_interactions(rng: random.Random) -> list[tuple]:
    def make_row(user: int, book: int) -> tuple:
        is_read, is_reviewed = (
            _maybe_edge_case(rng, rng.randint(0, 1), None, 2, -1) for _ in range(2)
        )
        rating = _maybe_edge_case(rng, rng.randint(0, 5), None, -1, 6, 10)
        return (
            _maybe_edge_case(rng, user, None, user),
            _maybe_edge_case(rng, book, None, book),
            is_read,
            rating,
            is_reviewed,
        )

    rows = [
        make_row(user, _sample_book_id(rng))
        for user in USERS[2:]
        for _ in range(rng.choice([3, 14, 40, 90]))
    ]
    rows += [make_row(HOT_USER, book) for book in BOOKS[4:] for _ in range(2)]
    rows += [
        (user, book, 1, 4, 0)
        for user, n_rated in ((0, 10), (1, 11))
        for book in range(n_rated)
    ]
    return (
        rows
        + [(HOT_USER, HOT_BOOK, 1, 5, 0)] * 1800
        + [(None, None, None, None, None)] * 60
    )


def _generate_interaction_lines(rng: random.Random) -> list[tuple]:
    rows = [
        ("header only.csv", 1, HEADER),
        ("numeric.csv", 1, "5,5,1,5,1"),
        ("numeric.csv", 2, "5,5,1,5,1"),
    ]
    for file_name in ("a.csv", "B.csv", "late 100%+é=1.csv", "_hidden.csv"):
        lines = [
            f"{rng.choice(USERS)},{_sample_book_id(rng)},1,{rng.randint(0, 5)},0"
            for _ in range(400)
        ] + MALFORMED_CSV_LINES
        rng.shuffle(lines)
        rows += [
            (file_name, line_number, line)
            for line_number, line in enumerate([HEADER, *lines], start=1)
        ]
    return rows


def _generate_heldout_ratings(rng: random.Random) -> list[tuple]:
    splits = {
        "val": [*USERS[:25], *USERS[-4:], 999],
        "test": USERS[20:45],
        "VAL": USERS[:2],
        "strangers": [998],
    }
    rows = [
        (
            user,
            _maybe_edge_case(rng, _sample_book_id(rng), None, 7777),
            rng.randint(1, 5),
            split,
        )
        for split, users in splits.items()
        for user in users
        for _ in range(rng.choice([1, 3, 20]))
    ]
    rows += [(HOT_USER, book, 4, "val") for book in BOOKS[:560]] + [
        (HOT_USER, HOT_BOOK, 5, "val")
    ] * 300
    return [*rows, (50, None, 5, "val"), (51, 1, 2, "val"), (52, None, 4, "no books")]


def _generate_vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    """Generate quantized vectors so scores tie, including at exactly 3. A third are identical, and some are zero."""

    def sample_vector() -> list[float]:
        return [rng.choice([-0.5, 0.0, 0.5, 0.5, 1.0, 1.5]) for _ in range(10)]

    shared = sample_vector()
    included_ids = [key for key in ids if key % 17 != 5]
    return [
        (
            key,
            _maybe_edge_case(
                rng,
                rng.choice([shared, sample_vector(), sample_vector()]),
                [0.0] * 10,
                shared,
            ),
        )
        for key in included_ids
    ]


def _generate_book_id_map() -> list[tuple]:
    id_variants = {
        1: " 1",
        2: "2  ",
        4: "+4",
        6: "0006",
        8: "#8",
        9: "9x",
        10: "10.0",
        11: "",
        12: "\t12",
        14: "1e1",
    }
    rows = [
        (id_variants.get(book, str(book)), f"b{book}")
        for book in BOOKS
        if book % 29 != 20
    ]
    edge_case_ids = [
        "B1",
        " b1",
        "b1 ",
        "",
        'a "quoted", id',
        "back\\slash",
        "two\nlines",
        "cr\r\nlf",
        "null",
        "#ü",
    ]
    return (
        rows
        + [(str(9000 + i), text) for i, text in enumerate(edge_case_ids)]
        + [("9223372036854775808", "bX")]
    )


def _generate_genre_votes(rng: random.Random) -> dict | None:
    votes = {
        genre: rng.choice([-3, 0, 1, 2, 2, 5, 2**40])
        for genre in rng.sample(GENRES, rng.randint(0, 4))
    }
    return _maybe_edge_case(rng, votes, None)


def _generate_genre_lines(rng: random.Random) -> list[tuple]:
    books = BOOKS + [rng.choice(BOOKS) for _ in range(100)] + [HOT_BOOK] * 350
    lines = [
        json.dumps({"book_id": f"b{book}", "genres": _generate_genre_votes(rng)})
        for book in books
    ]
    return [
        (3 * index - 50, line)
        for index, line in enumerate(lines + MALFORMED_JSON_LINES)
    ]


def _generate_book_details(rng: random.Random, book: object) -> tuple:
    text = " ".join(
        rng.choice(["velo", "Nüma", "tarsi", "物語"]) for _ in range(rng.randint(1, 30))
    )
    return (
        f"b{book}",
        _maybe_edge_case(rng, f"Title {book}", None, "", ' "A", b\n'),
        _maybe_edge_case(rng, rng.choice([1, rng.randint(2, 90)]), None),
        _maybe_edge_case(rng, "en", None, "", "EN"),
        _maybe_edge_case(rng, rng.randint(1950, 2024), None, 0, 20144, -(2**31)),
        _maybe_edge_case(rng, rng.randint(50, 900), None, 0, -1, 2**31 - 1),
        _maybe_edge_case(rng, text, None, "", "<p>!?</p>"),
    )


def _generate_reviews(rng: random.Random) -> list[tuple]:
    week_start, rows = datetime(2025, 1, 6), []
    for event_index in range(700):
        review_id = rng.choice([1, rng.randrange(300), rng.randrange(300)])
        updated_at = week_start + timedelta(
            days=rng.randrange(21), microseconds=rng.choice([0, -1])
        )
        rows.append(
            (
                review_id,
                _maybe_edge_case(
                    rng,
                    f"u{USERS[review_id % len(USERS)]}",
                    None,
                    "U2",
                    " u2",
                    "stranger",
                ),
                _maybe_edge_case(
                    rng, f"b{review_id % 30}", None, "B1", " b1", "", "unlisted", "é"
                ),
                _maybe_edge_case(rng, rng.randint(0, 5), None, 9),
                _maybe_edge_case(
                    rng,
                    rng.choice(["velo tarsi", "NÜMA velo", "straße"]),
                    None,
                    "",
                    " \t\r\n",
                    "?!",
                ),
                _maybe_edge_case(rng, updated_at, None),
                week_start + timedelta(hours=(event_index * 37) % 701),
            )
        )
    return rows + rows[:40] + [rows[0]] * 300
