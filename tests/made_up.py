"""Small synthetic test inputs with deliberately corrupted text and numbers."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from effectframe.sources.tables import LISTING_COLUMNS, SCHEMAS, table_path

HEADER = (
    "Name,Platform,Year_of_Release,Genre,Publisher,NA_Sales,EU_Sales,JP_Sales,Other_Sales,Global_Sales,"
    "Critic_Score,Critic_Count,User_Score,User_Count"
)

# Seventeen listings whose expected summaries, train/test split and models were computed by hand.
WORKED_EXAMPLE = f"""{HEADER}
Alpha,A,2006,Sports,P,8.00,5.00,0,0,0,76,51,8.5,322
"Beta, Two",A,2006,Action,P,1.00,0.70,0,0,0,82,73,7.5,709
Gamma,B,2007,Action,P,1.00,0.40,0,0,0,,,tbd,
Delta,B,N/A,Sports,P,0.99,0.50,0,0,0,,,,
Epsilon,A,2007,Puzzle,P,0.50,0.20,0,0,0,76,20,6.5,15
Zeta,C,2008,Action,P,0.49,0.30,0,0,0,60,9,5.5,8
Eta,B,2006,Puzzle,P,0.25,0.10,0,0,0,,,tbd,
Theta,C,2008,Sports,P,0.24,0.05,0,0,0,82,31,8.4,40
Iota,A,N/A,Action,P,0.10,0.08,0,0,0,60,12,NA,
Kappa,B,2007,Sports,P,0.09,0.00,0,0,0,,,2.5,5
,C,2006,,P,0.05,0.01,0,0,0,,,,
Mu,C,2007,Puzzle,P,0.04,0.02,0,0,0,76,7,7.6,11
Nu,B,2008,Action,P,0.00,0.03,0,0,0,,,tbd,
Xi,A,2008,Sports,P,0.00,0.00,0,0,0,60,4,6.4,6
Omicron,D,2009,Action,P,0.30,0.10,0,0,0,90,44,9.1,90
Pi,A,2006,Sports,P,2.00,1.10,0,0,0,82,60,8.0,150
NA,A,2006,Sports,P,9.00,6.00,0,0,0,99,80,9.9,999
"""

_EDGE_CASE_TEXT = [
    None,
    "",
    " ",
    "NA",
    "N/A",
    "null",
    "a,b",
    '"',
    'say "hi", ok',
    "a\\b\\",
    " padded ",
    "é",
    "e\u0301",
]
_EDGE_CASE_NUMBER_TEXT = [
    None,
    "",
    " ",
    "NA",
    "tbd",
    "7,5",
    "1d",
    "0x8",
    "NaN",
    "Infinity",
    "1e999",
    "７",
    "\t7",
    "-0",
]
_EDGE_CASE_SCORE_TEXT = [
    *_EDGE_CASE_NUMBER_TEXT,
    "7\n",
    "+9",
    ".5",
    "6.",
    "65e-1",
    "85",
    "-0.2",
]
_EDGE_CASE_SALES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    -0.3,
    0.05,
    0.1,
    0.25,
    0.5,
    1.0,
]
_MALFORMED_LINES = [
    None,
    "",
    "  ",
    "\t",
    HEADER,
    "<p>Busy</p>",
    '"open,' + "x," * 12,
    "a" + "," * 14,
    '""x' + "," * 13,
]
_FILE_NAMES = [
    "a.csv",
    "a.csv",
    "a.csv",
    "B.csv",
    "a b+c%20.csv",
    "été/x=1.csv",
    "_007",
    "",
    "週" * 200 + ".csv",
]


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not start Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_table(path: Path | str, name: str, rows: Sequence[Mapping]) -> None:
    """Write the rows of an input table to a single Parquet file, filling missing columns with null."""
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name])), path
    )


def write_tables(tables_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all input tables and return their directory. Tables not provided are written empty."""
    for name in SCHEMAS:
        write_table(table_path(str(tables_dir), name), name, tables.get(name, []))
    return str(tables_dir)


def odd_tables() -> dict[str, list[dict]]:
    """Generate tables with edge-case values in every column, ties, duplicates, and a hot key on a third of the rows."""
    rng = random.Random(7)
    row_ids = [*range(-130, 250), *(2**62 + offset for offset in range(-10, 110, 6))]
    duplicate_listing = _random_listing(rng) | {
        "name": "Copied",
        "na_sales": 9.5,
        "critic_score": 3,
    }
    releases = [
        {
            "row_id": row_id,
            **(duplicate_listing if row_id % 29 == 0 else _random_listing(rng)),
        }
        for row_id in row_ids
    ]

    feed = []
    for scrape_id in rng.sample(range(-50, 900), 300):
        elapsed = timedelta(hours=6 * rng.randrange(40), microseconds=-rng.randrange(2))
        scraped_at = datetime(2021, 3, 1, tzinfo=UTC) + elapsed
        row_id = 7 if rng.random() < 1 / 3 else rng.randrange(200, 300)
        timestamps = {
            "scraped_at": scraped_at,
            "sent_at": scraped_at + timedelta(days=rng.randrange(400)),
        }
        feed += [
            {
                "scrape_id": scrape_id,
                "row_id": row_id,
                **timestamps,
                **_random_listing(rng),
            }
        ] * rng.choice([1, 1, 1, 3])

    lines = ["\ufeff" + HEADER]
    lines += [
        rng.choice(_MALFORMED_LINES) if rng.random() < 0.15 else _random_csv_line(rng)
        for _ in range(400)
    ]
    tables = {
        "game_releases": releases,
        "release_feed": feed,
        "scrape_lines": [
            {
                "line_id": 3 * index - 90,
                "file_name": rng.choice(_FILE_NAMES),
                "line_text": text,
            }
            for index, text in enumerate(lines + lines[:20])
        ],
        "holdout_rows": [
            {"row_id": row_id, "list_name": rng.choice(["a", "b", None])}
            for row_id in [*rng.choices(row_ids, k=100), *[5] * 50, 10**12]
        ],
        "announced_games": [
            {
                "game_id": game_id,
                **_random_listing(rng),
                **rng.choice([{}, {"platform": "Next"}, {"year_of_release": "2030"}]),
            }
            for game_id in range(80)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_listing(rng: random.Random) -> dict:
    def maybe_corrupt(
        value: object, edge_cases: Sequence, probability: float = 0.15
    ) -> object:
        return rng.choice(edge_cases) if rng.random() < probability else value

    regional_sales = [
        round(rng.expovariate(3), 2) if rng.random() < 0.65 else 0.0 for _ in range(4)
    ]
    values = [
        maybe_corrupt(
            f"Title {rng.randrange(300)}",
            [*_EDGE_CASE_TEXT, "two\nlines", "cr\r\nlf\r", "long " * 4000],
        ),
        maybe_corrupt(
            rng.choice(["Hot", "Hot", "Cube", "cube", "Cube ", "4170"]), _EDGE_CASE_TEXT
        ),
        maybe_corrupt(
            str(rng.randrange(2000, 2006)),
            [*_EDGE_CASE_NUMBER_TEXT, " 2001 ", "2002.0", "2.003e3", "2003.5", "1e19"],
        ),
        maybe_corrupt(rng.choice(["Duel", "Quest", "Cards, Dice"]), _EDGE_CASE_TEXT),
        maybe_corrupt(
            "Big" if rng.random() < 0.4 else f"House {rng.randrange(120)}",
            _EDGE_CASE_TEXT,
        ),
        maybe_corrupt(regional_sales[0], _EDGE_CASE_SALES),
        regional_sales[1],
        maybe_corrupt(0.1, [None], 0.02),
        maybe_corrupt(regional_sales[3], _EDGE_CASE_SALES, 0.05),
        maybe_corrupt(
            round(regional_sales[0] + regional_sales[1] + 0.1 + regional_sales[3], 2),
            _EDGE_CASE_SALES,
            0.05,
        ),
        maybe_corrupt(rng.randrange(60, 70), [None, None, None, -5, 1000], 0.5),
        maybe_corrupt(rng.randrange(1, 90), [None, None, None, 0, -1], 0.5),
        maybe_corrupt(f"{rng.randrange(10, 20) / 2}", _EDGE_CASE_SCORE_TEXT, 0.4),
        maybe_corrupt(int(rng.paretovariate(0.8)), [None], 0.5),
    ]
    return dict(zip(LISTING_COLUMNS, values, strict=True))


def _random_csv_line(rng: random.Random) -> str:
    listing = _random_listing(rng) | rng.choice(
        [{}, {}, {"critic_score": "62.5"}, {"user_count": "1,204"}]
    )
    fields = (
        "NA" if value is None else str(value).replace("\n", " ").replace("\r", " ")
        for value in listing.values()
    )
    return ",".join(csv_field(text, always_quote=rng.random() < 0.1) for text in fields)


def csv_field(text: str, always_quote: bool = False) -> str:
    """Format text as a CSV field, quoting it if it contains a quote or comma or if `always_quote` is set."""
    if always_quote or '"' in text or "," in text:
        return '"' + text.replace('"', '""') + '"'
    return text
