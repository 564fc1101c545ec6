"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "en": ["th", "ing", "er", "wh", "sh", "ea", "ly"],
    "de": ["sch", "ung", "ei", "ü", "ß", "pf", "er"],
    "fr": ["eau", "é", "oi", "que", "è", "ç", "ment"],
    "es": ["ción", "ñ", "ll", "os", "rr", "ía", "que"],
}

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "document",
    "hash",
    "digest",
    "size",
    "rate",
    "score",
    "shard",
    "count",
    "matches",
    "a.b",
]


def prose(seed, num_words, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text, seed, num_replacements):
    """Return the text with randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_replacements):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def make_edge_case_rows():
    """Return rows covering nulls, empty, blank, short and very long texts, duplicate rows and IDs, and extreme IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n "),
        (903, "x"),
        (904, "Two WORDS"),
        (905, "two\x0bwords"),
        (906, "1234 ... 5678"),
        (907, "日本語のテキスト 🙂 é É é \x00"),
        (908, prose(908, 30_000)),
        (909, "y" * 5000),
        (910, prose(910, 90)),
        (910, prose(910, 90)),
        (911, prose(911, 80)),
        (911, prose(912, 80)),
        (None, prose(913, 70)),
        (None, None),
        (-(2**63), prose(914, 60)),
        (2**63 - 1, prose(915, 60)),
    ]


def make_docs_table(rows):
    """Build a documents table from ``(doc_id, text[, lang])`` tuples, adding columns with conflicting names."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.nulls(len(rows), pa.int64()),
    }
    return pa.table(
        columns
        | {
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        }
    )


def make_docs_df(spark, rows):
    return spark.createDataFrame(make_docs_table(rows)).coalesce(3)


def write_data_dir(folder, rows, benchmark=(), labels=()):
    """Write the documents, benchmark items and labels to ``folder`` as Parquet and return its path."""
    schemas = {
        "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
        "labels": pa.schema(
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
        ),
    }
    pq.write_table(make_docs_table(rows), folder / "documents.parquet")
    for (name, schema), records in zip(schemas.items(), (benchmark, labels)):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in records], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir, name="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def in_order(rows):
    """Convert rows or a DataFrame to a sorted list of tuples, nulls first."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
