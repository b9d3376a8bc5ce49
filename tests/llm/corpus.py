"""Small synthetic corpora and brute-force reference helpers for testing the operators."""

import random
import re
import string

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from flowsieve.runtime import create_local_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = (
    "size key range shard slot lane lanes members group component row cargo copy words score "
    "spans block trains label leader digest taken name number listed_key example"
).split()


def random_text(seed, num_words, vocabulary=5_000):
    """Generate ``num_words`` random words in sentences of 3-12 words (the last may be shorter)."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        length = min(num_words, rng.randint(3, 12))
        sentences.append(
            " ".join(_random_word(rng.randrange(vocabulary)) for _ in range(length))
            + "."
        )
        num_words -= length
    return " ".join(sentences)


def _random_word(word_id):
    rng = random.Random(-word_id)
    return "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(3, 8)))


def words_of(text, lower=False):
    translation = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(translation))


def make_documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        (doc_id, text, None, *(source or [None]), None if text is None else len(text))
        for doc_id, text, *source in rows
    ]
    return create_local_dataframe(spark, records, DOCUMENTS_SCHEMA)


def with_clashing_columns(df):
    extra_columns = {name: lit("x") for name in [*CLASHING_COLUMNS, "a.b"]}
    return df.withColumns({**extra_columns, "extras": create_map(lit(1), lit(2))})


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n", None),
    (4, "Word", "b"),
    (5, random_text(5, 60), "b"),
    (5, random_text(5, 60), "b"),
    (6, random_text(5, 60), None),
    (None, random_text(7, 40), "a"),
    (None, None, None),
    (-(2**63), "日本語 😀   İ\x00\x0b" * 3, "é"),
    (2**63 - 1, random_text(8, 60_000) + " " + "x" * 200_000, "a"),
]


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def sql_rows(sql, view_name, table):
    with duckdb.connect() as connection:
        connection.register(view_name, table)
        return sorted(connection.sql(sql).fetchall())


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
