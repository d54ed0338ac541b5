"""Input tables for tests. All rows, including the malformed lines, are synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelkin.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "array<double>": pa.list_(pa.float64()),
}

RATINGS_SCHEMA = "user_id long, item_id long, rating double"
ANSWERS_SCHEMA = "guest_id long, item_id long, rating double"
PAIRS_SCHEMA = "src long, dst long, distance double"

BIG_ID = 5_000_000_000
INVALID_RATINGS = [None, math.nan, math.inf, -1.0, 5.5, 45.0]

# Intentionally malformed lines; "|" is a placeholder for the delimiter.
WRONG_FIELD_COUNT_LINES = [
    "",
    " ",
    "7",
    "7|1|4",
    "7|1|4|",
    "7|1|4|9|web",
    "7|1|4|9|",
    "7;1;4;9",
]
INVALID_FIELD_LINES = [
    "u7|1|4|9",
    "7||4|9",
    " 7|1|4|9",
    "7|1.0|4|9",
    "7|1|4.|9",
    "7|1|.5|9",
    "7|1|1e0|9",
    "7|1|NaN|9",
    "7|1|4\n|9",
    "7|1|★★★|9",
    "٧|1|4|9",
    '"7"|1|4|9',
    "1234567890123456789|1|4|9",
]
EDGE_CASE_LINES = [
    "+7|-3|+4.50|-9",
    "007|1|4|2022-11-07",
    "7|2|45|9",
    "7|2|0| 9",
    "7|3|3|:9",
]

CATALOG_LINES = [
    "movieId,title,genres",
    '1,"Harbor, The (1999)",Drama',
    '2,"""Kiln"" and the Errand",Comedy|Crime',
    "3, Caf\u00e9\\ (2001) ,",
    '"4","",""""',
    "+5,Cafe\u0301,Drama",
    "1,A Later Edition,Drama",
    '6,"' + 'long, ""quoted"" ' * 3_000 + '",Epic',
    "",
    "7,Harbor, The,Drama",
    '8,"Unclosed,Drama',
    '9,Stray " quote,Drama',
    '10,"Closed" early,Drama',
    "11,Two fields",
    "m12,Bad id,Drama",
    ",No id,Drama",
]


def write_parquet_file(path, table_name, rows):
    """Write rows to a single Parquet file using the schema of the given input table."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    columns = {
        column: pa.array([row[i] for row in rows], _ARROW_TYPES[data_type])
        for i, (column, data_type) in enumerate(fields)
    }
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(data_dir, **tables):
    """Write all input tables, leaving unspecified ones empty, and return the directory path."""
    for table_name in SCHEMAS:
        write_parquet_file(
            f"{data_dir}/{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    """Read an input table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def make_edge_case_tables(seed=1):
    """Build small tables with hot keys, ties, duplicates, nulls, and negative or very large ids."""
    rng = random.Random(seed)
    items = [-3, *range(14), *range(100, 130, 3), BIG_ID]
    users = [-8, *range(1, 56), BIG_ID + 1, BIG_ID + 7]

    def random_rating():
        return rng.choice([0.5, 1.0, 2.0, 2.5, 3.0, 3.0, 3.25, 4.0, 4.0, 4.5, 5.0])

    def random_timestamp():
        return rng.choice([None, -1, 0, 86_399, 86_400, rng.randrange(400_000)])

    ratings = [(user, 2, random_rating(), random_timestamp()) for user in users]
    ratings += [(1, item, random_rating(), random_timestamp()) for item in items[2:]]
    for user in users:
        ratings += [
            (user, item, random_rating(), random_timestamp())
            for item in rng.sample(items, user % 7)
        ]
        ratings += [
            (user, item, random_rating(), random_timestamp())
            for item in rng.sample(range(6), user % 4)
        ]
    ratings += [(900, item, 5.0, 0) for item in items[1:6]]
    ratings += [
        (910 + n, 500 + n + offset, random_rating(), 0)
        for n in range(5)
        for offset in (0, 1)
    ]
    ratings += [(920, 600, 3.0, None), (921, -9, 3.0, None), (930, 700, 0.0, 5)]
    ratings += [
        (rng.choice(users), rng.choice(items), invalid, 1)
        for invalid in INVALID_RATINGS
    ]
    ratings += rng.sample(ratings, 30)
    rng.shuffle(ratings)

    guest_ratings = [
        (guest, item, float(rng.randrange(6)))
        for guest in [-2, *range(1, 18), BIG_ID]
        for item in [2, *rng.sample([*items, 999], guest % 9)]
    ]
    guest_ratings += [(50, item, float(rng.randrange(6))) for item in items]
    guest_ratings += [(51, item, 3.0) for item in items[:8]]
    guest_ratings += [
        (52, item, invalid) for item, invalid in enumerate(INVALID_RATINGS)
    ]
    guest_ratings += [(53, 999, 4.0), (53, 998, 1.0), (54, 1, 0.0), (54, 2, 0.25)]
    guest_ratings += rng.sample(guest_ratings, 10)

    sheets = [(n, [float(rng.randrange(6)) for _ in range(n)]) for n in range(16)]
    sheets += [(20, None), (BIG_ID, [4.0, *INVALID_RATINGS, 0.0, 2.0])]

    lookups = [(rng.choice(users), rng.choice(items)) for _ in range(40)]
    lookups += [(1, item) for item in items] + [(1, 2), (None, 2), (None, None)] * 15
    lookups += [(3, None), (999, 2), (3, 999)]

    def make_raw_lines(delimiter, header):
        lines = [
            f"{rng.choice([*users, 800, 801])}|{rng.choice([*items, 400])}|{random_rating()}|{n}"
            for n in range(200)
        ]
        lines += (
            lines[:10] + EDGE_CASE_LINES + WRONG_FIELD_COUNT_LINES + INVALID_FIELD_LINES
        )
        lines = [*header, *(line.replace("|", delimiter) for line in lines), *header]
        return [(10 + 2 * n, f"part-{n // 100}", line) for n, line in enumerate(lines)][
            ::-1
        ]

    centers = [
        (cluster, item, rng.randrange(-2, 17) / 4)
        for cluster in (-1, 3, 4)
        for item in range(6)
    ]
    centers += [
        (BIG_ID, item, weight) for cluster, item, weight in centers if cluster == 3
    ]
    centers += [(7, 2, 50.0), (7, 777, 1.0), (7, 778, 0.0)]
    movies = [
        (item, f"Movie {item % 9}", "Drama|Crime")
        for item in items
        if item not in (3, 103)
    ]
    return {
        "ratings": ratings,
        "rating_text_lines": make_raw_lines("::", []),
        "rating_csv_lines": make_raw_lines(",", ["userId,movieId,rating,timestamp"]),
        "movies": [*movies, (500, None, None), (700, "Zero", ""), (701, None, "Drama")],
        "movie_csv_lines": list(enumerate(CATALOG_LINES))[::-1],
        "guest_ratings": guest_ratings,
        "guest_sheets": sheets,
        "lookup_pairs": lookups,
        "preset_centers": centers,
        "preset_bands": [
            (5, 4.0),
            (BIG_ID, 0.5),
            (0, 9.0),
            (2, 1.5),
            (-1, 20.0),
            (3, 9_000.0),
        ],
    }


def make_tables_without_valid_ratings():
    """Build the tables from ``make_edge_case_tables`` with no valid user ratings."""
    overrides = {
        "ratings": [
            (1, item, invalid, 0)
            for item, invalid in enumerate([0.0, *INVALID_RATINGS])
        ],
        "rating_text_lines": [],
        "rating_csv_lines": [(1, "part-0", "userId,movieId,rating,timestamp")],
    }
    return {**make_edge_case_tables(), **overrides}
