"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from blotter.plans.frames import create_local_df
from blotter.sources.tables import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "Émile émile a b",
    "a b\x0bc\x0cd\re f",
    "a a a a a a a a a",
    "x" * 70_000,
]


def generate_text(seed, num_words, vocab_size=5000):
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def apply_random_edits(text, seed, num_edits):
    """Return the text with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"e{rng.randrange(9)}"] * rng.randint(0, 1)
    return " ".join(words)


def documents(spark, rows, extra_columns=(), partitions=3):
    """Create a (doc_id, text) DataFrame, with optional extra columns to test name collisions."""
    rows = [(*row, *extra_columns) for row in rows]
    schema = ", ".join(
        ["doc_id long, text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return create_local_df(spark, rows, schema).coalesce(partitions)


def read_table_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def write_tables_like(folder, reference_dir, **tables):
    """Write Parquet tables to `folder` using the schemas of the matching tables in `reference_dir`."""
    for name, rows in tables.items():
        schema = pq.read_schema(table_path(reference_dir, name))
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(folder, name))
    return str(folder)


def connected_components(ids, edges):
    """Return the smallest non-null ID in each node's component. Edges are pairs of indices into `ids`."""
    components = {i: {i} for i in range(len(ids))}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    non_null_ids = (
        [ids[i] for i in components[node] if ids[i] is not None]
        for node in range(len(ids))
    )
    return [min(member_ids, default=None) for member_ids in non_null_ids]
