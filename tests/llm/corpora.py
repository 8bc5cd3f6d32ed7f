"""Small synthetic corpora, including the edge cases that every operator must handle."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "digest",
    "key",
    "size",
    "spans",
    "shard",
    "_salt",
    "place",
    "number",
    "word",
    "count",
    "a.b",
]


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng,
    count,
    syllables=("ka", "lo", "mi", "ñe", "ru", "Ta", "vé", "zo", "pi", "su", "de", "字"),
):
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_edge_case_documents(seed=0, count=60):
    """Generate documents with shared passages, near and exact duplicates, long text, and null, empty and repeated rows."""
    rng = random.Random(seed)
    passage = generate_text(rng, 30)
    original = generate_text(rng, 120)
    texts = [generate_text(rng, rng.randint(1, 90)) for _ in range(count)]
    texts += [
        f"{generate_text(rng, 9)}\n{passage}\t{generate_text(rng, 9)}"
        for _ in range(count // 3)
    ]
    texts += [
        apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(count // 3)
    ] + [original] * (count // 3)
    texts += [
        None,
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "one two",
        "one  two ",
        "\0" * 60,
        "\0" * 55,
    ]
    texts += [
        f"{generate_text(rng, 6000)} {passage} {generate_text(rng, 50)}",
        "=" * 3000,
        "x" + "=" * 80,
        "ab" * 90,
        "ba" * 70,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return (
        rows
        + rows[:4]
        + [
            (None, original),
            (None, generate_text(rng, 40)),
            (3, passage),
            (2**62, original + " end"),
        ]
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def fetch_duckdb_rows(sql, data_dir):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql).fetchall()
