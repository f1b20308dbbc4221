"""Small test corpora. All texts, keys and tokens are synthetic."""

import re
import string
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeward.workspace import create_small_dataframe

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
}
# Names that the operators use for their temporary columns.
CLASHING_NAMES = (
    "key KEY_ result slice position filled value n before copy overlap document plan unit cut row "
    "words hash lines site fingerprint template stratum quota a.b"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def tokenize_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def random_text(seed, word_count, alphabet="etaoinshrdlu"):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(word_count)
    )


QUESTION = random_text("question", 30)
FOOTER = "Subscribe to our newsletter and never miss a thing É"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 34 !!",
    "one",
    "One TWO",
    "one two\x1cthree\x85four",
    "İ ÀÉ ß Σ K 😀 漢字 \x00 MİT license",
    "x" * 200_000,
    random_text("long", 70_000),
    random_text("long", 70_000) + " MIT License",
    f"😀 {QUESTION.upper().replace(' ', ', ')}!",
    f"{random_text(1, 700)} {QUESTION} {random_text(2, 50)}",
    "Short, answer; short ANSWER shortanswer",
    "MIT-license mit mit License; the Apache\nLicense, GNU general public license. Summit license",
    '😀 Token = \'abcdefgh\' TOKEN:short API_KEY" :  "a/b+c=d.e" paſſword=12345678',
    f"token=token=x password=passwd:12345678 AKIA{'A1' * 6} AKIAAKIA12345 {'a1' * 16}F{'0' * 31}",
    *[
        f"{random_text(n, 12)}\n {FOOTER.upper() if n % 2 else FOOTER}\t\r\n\n{FOOTER}"
        for n in range(6)
    ],
    FOOTER,
    *["é" * 39] * 5,
    *["é" * 40] * 5,
    *["z" * 40] * 4,
]
EDGE_CASE_TABLES = {
    "documents": [
        (
            3 * n - 5,
            text,
            [None, "en", "de"][n % 3],
            ["a", None, "É", "Z", ""][n % 5],
            text and len(text) or None,
        )
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ],
    "benchmark": [
        (9, QUESTION),
        (10, f"{random_text(3, 5)} {QUESTION}"),
        (2, "short answer"),
        (2, "short answer"),
        (3, None),
        (4, "?!"),
    ],
    "labels": [
        (1, 0, None),
        (4, None, 0),
        (7, 1, 0),
        (7, 1, 0),
        (None, 1, 1),
        (999, 1, 0),
    ],
    "embeddings": [
        (0, [1.0, 0.0]),
        (1, [0.0, 1.0]),
        (2, [0.0, -1.0]),
        (3, [1.0, 0.0]),
        (4, [3e38, 1e-40]),
        (5, [float("inf"), 1.0]),
        (6, [None, 1.0]),
        (7, []),
        (100, [0.0, -0.0]),
        (200, None),
        (300, [float("nan"), 1.0]),
        (-400, [-5.0, 2.0]),
    ],
}


def write_corpus(corpus_dir: Path, tables) -> Path:
    """Write the corpus tables as Parquet files. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), corpus_dir / f"{name}.parquet"
        )
    return corpus_dir


def read_table_rows(corpus_dir, table_name="documents"):
    """Read a table's rows as dictionaries."""
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) rows."""
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def with_clashing_columns(df):
    return df.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def preserves_clashing_columns(rows):
    return rows and all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)
