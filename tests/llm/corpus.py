"""Corpus tables for tests. All text and addresses are synthetic, including the low-quality samples."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from flightmart.sql_definitions import load_sql_definition
from tests.comparison import DUCKDB_TO_SPARK_TYPES, assert_same_rows

COLUMNS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "pages": {"page_id": "int64", "url": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}
# Added to every table to expose name collisions with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "carried row key size shard slot part host path rule verdict score features label document digest first count "
    "lines dropped n_lines length offset ids piece node rank"
).split()
FILES_PER_TABLE = 3

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def generate_text(rng: random.Random, num_words: int) -> str:
    def generate_word():
        return "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 8))) + rng.choice(
            [""] * 8 + [",", "."]
        )

    return " ".join(generate_word() for _ in range(num_words)).capitalize()


_rng = random.Random(1)
FOOTER = "Released under the MIT License. All rights reserved"
_PAGE = "\n".join([generate_text(_rng, 40), FOOTER, generate_text(_rng, 40)])
EDGE_CASE_DOCUMENTS = [
    (5, _PAGE, "en", "a"),
    (5, _PAGE, "en", "a"),
    (5, generate_text(_rng, 30) + "\n" + FOOTER, "en", "b"),
    (None, _PAGE.upper(), None, None),
    (None, generate_text(_rng, 25), "en", None),
    (None, None, None, None),
    (-3, f"\t{FOOTER.lower()} \r\n\nshort\n{FOOTER}\n", "en", "a"),
    (2**62, _PAGE + " and more", "fr", "a"),
    (7, None, "en", "a"),
    (8, "", "en", "a"),
    (9, " \n\t\n", "en", "a"),
    (10, "short", "en", "a"),
    (11, " SHORT ", "en", "a"),
    (
        12,
        "ÉÉÉÉÉÉÉÉÉÉ\n東京 \U0001f600\u00a0e\u0301\x00 İ \u2028mit\u00a0license",
        None,
        "a",
    ),
    (13, "éééééééééé\n\U0001f600\U0001f600\U0001f600", "en", "a"),
    (14, "\U0001f600\U0001f600\U0001f600\n<|endoftext|>", "en", "a"),
    (
        15,
        "\n".join(generate_text(_rng, 12) for _ in range(4000))
        + "\nApache-License\n"
        + FOOTER,
        "en",
        "a",
    ),
]


def write_corpus(folder, **tables) -> str:
    """Write all four tables, each split across several files. Omitted tables are empty and omitted columns are null."""
    for name, columns in COLUMNS.items():
        rows = [
            dict.fromkeys(CONFLICTING_COLUMNS, "mine") | dict(zip(columns, row))
            for row in tables.get(name, [])
        ]
        schema = pa.schema(
            list((columns | dict.fromkeys(CONFLICTING_COLUMNS, "string")).items())
        )
        Path(folder, f"{name}.parquet").mkdir()
        for part in range(FILES_PER_TABLE):
            path = Path(folder, f"{name}.parquet", f"{part}.parquet")
            pq.write_table(
                pa.Table.from_pylist(rows[part::FILES_PER_TABLE], schema), path
            )
    return str(folder)


def read_rows(folder, name, *columns) -> list[tuple]:
    table = pq.read_table(Path(folder, f"{name}.parquet"), columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def assert_matches_definition(query, spark, folder):
    """Assert that the query returns the same column names, types and rows as the reference SQL of the same name."""
    result = query(spark, folder)
    with duckdb.connect() as conn:
        for name, columns in COLUMNS.items():
            conn.from_arrow(
                pq.read_table(Path(folder, f"{name}.parquet"), columns=list(columns))
            ).create(name)
        expected = conn.sql(load_sql_definition(query.__name__))
        assert result.dtypes == list(
            zip(
                expected.columns,
                (DUCKDB_TO_SPARK_TYPES[str(dtype)] for dtype in expected.types),
            )
        )
        assert_same_rows(result, expected.fetchall())
