"""Helpers for building and checking small synthetic test corpora."""

import hashlib
import random
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from xxhash import xxh64_intdigest

from tests.support import append_part_file, create_arrow_table
from tillroll.llm.tables import SCHEMAS

ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
SYLLABLES = "an ber co del en fi go hul ist ja ké lo mun nö or pa qui ro sa tu".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row text_hash goes stays cuts cut score root fingerprint size item bucket _salt".split()


def fields(table_name):
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    return [(name, ARROW_TYPES[dtype]) for name, dtype in columns]


def pad_rows(rows, table_name):
    return [
        (*row, *[None] * len(fields(table_name)))[: len(fields(table_name))]
        for row in rows
    ]


def create_df(spark, rows, table_name="documents", partitions=3):
    """Create a DataFrame with the table's schema, filling missing trailing columns with nulls."""
    arrow_table = create_arrow_table(pad_rows(rows, table_name), fields(table_name))
    return spark.createDataFrame(arrow_table).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *[f"'mine' AS {name}" for name in CONFLICTING_COLUMNS],
        "map(1, 2) AS notes",
    )


def write_corpus(corpus_dir, **tables):
    """Write each corpus table as two part files. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        rows = pad_rows(tables.get(table_name, []), table_name)
        for part_rows in (rows[::2], rows[1::2]):
            append_part_file(corpus_dir, table_name, part_rows, fields(table_name))
    return str(corpus_dir)


def read_rows(corpus_dir, table_name):
    return list(
        zip(
            *pq.read_table(Path(corpus_dir, f"{table_name}.parquet"))
            .to_pydict()
            .values()
        )
    )


def query_corpus(corpus_dir, sql):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.register(
                table_name, pq.read_table(Path(corpus_dir, f"{table_name}.parquet"))
            )
        return connection.sql(sql).to_arrow_table()


def prose(seed, num_words):
    """Generate deterministic, punctuated text with ``num_words`` synthetic words."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in tokens
    ).strip()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_near_duplicate_groups(docs):
    """Group near duplicates by brute force. Each group is a list of (doc_id, fingerprint)."""
    groups = []
    for doc_id, simhash in [(doc[0], fingerprint(doc[1])) for doc in docs]:
        matches = [
            g
            for g in groups
            if any((simhash ^ other).bit_count() <= 2 for _, other in g)
        ]
        groups = [group for group in groups if group not in matches] + [
            sum(matches, [(doc_id, simhash)])
        ]
    return groups


def make_edge_case_documents():
    """Build documents with nulls, empty and huge texts, duplicate rows/ids and shared passages."""
    shared = prose("shared", 60)
    duplicate = prose("copied", 400)
    texts = [None, "", " \t\r\n\v\f", "one", "One  TWO"]
    texts += ["a\u00a0b\u2003c\x1fd\x00e", "É é İ ß 😀 日本"]
    texts += [
        prose("long", 60_000),
        "x" * 100_000,
        "echo " * 500,
        "Echo " + "echo " * 40,
    ]
    texts += [
        duplicate,
        duplicate,
        duplicate.upper(),
        duplicate + " more",
        duplicate.replace(" ", "\t "),
    ]
    texts += [f"{prose(n, n)} {shared} {prose(-n - 50, 25)}" for n in range(40)]
    texts += [
        "a b c d e a b c d e f",
        "same line\nsame line\n\n \n\nsame line\r\n#|<b>&",
    ]
    rows = [(i * 3 - 20, text, "en", f"site{i % 2}") for i, text in enumerate(texts)]
    rows += [
        (None, duplicate),
        (None, prose("no id", 30)),
        (None, None),
        (2**62, shared),
    ]
    rows += [(500, prose("first", 50)), (500, f"{prose('second', 20)} {shared}")]
    return (
        rows
        + [(600, prose("repeated", 45), None, "site0")] * 3
        + [(601, duplicate)] * 2
    )


def make_edge_case_benchmark():
    passage = " ".join(words(prose("shared", 60))[5:30])
    rows = [
        (9, passage.upper().replace(" ", "; ")),
        (10, passage),
        (10, passage),
        (2, "one"),
    ]
    rows += [
        (3, "echo " * 12),
        (4, "TWO one"),
        (5, None),
        (6, "?!"),
        (7, prose("unused", 30)),
    ]
    return rows + [(None, " ".join(words(prose("first", 50))[:11])), (8, "é İ ß 😀")]
