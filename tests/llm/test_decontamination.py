import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import queries
from blotter.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_leaks,
    greedy_string_tiling,
)
from blotter.plans.frames import create_local_df
from tests.helpers import assert_same_rows, rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    read_table_rows,
)

ITEM = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
)


def reference_greedy_tiling(item, text, min_match):
    """Compute greedy string tiling by repeatedly marking the longest unmarked common run."""
    item, text, tiles = list(item), list(text), []
    while True:
        run_lengths, positions = {}, {}
        for position, word in enumerate(text):
            positions.setdefault(word, []).append(position)
        for i in reversed(range(len(item))):
            for j in positions.get(item[i], ()):
                run_lengths[i, j] = run_lengths.get((i + 1, j + 1), 0) + 1
        (i, j), length = min(
            run_lengths.items(), key=lambda run: (-run[1], run[0]), default=((0, 0), 0)
        )
        if length < min_match:
            return sorted(tiles)
        tiles.append((i, j, length))
        item[i : i + length], text[j : j + length] = ["marked item"] * length, [
            None
        ] * length


def brute_force_leaks(corpus, benchmark):
    for doc_id, text in corpus:
        for item_id, item in benchmark:
            words = [
                re.findall(r"[^\W_]+", (raw_text or "").lower())
                for raw_text in (item, text)
            ]
            tiles, length = reference_greedy_tiling(*words, 4), len(words[0])
            covered = sum(tile[2] for tile in tiles)
            if covered and covered >= max(math.ceil(length / 2), min(length, 10)):
                yield doc_id, item_id, covered / length, tiles


def items(spark, benchmark):
    return create_local_df(spark, benchmark, "item_id long, text string")


def collect_leak_rows(leaks_df):
    leak_rows = leaks_df.collect()
    return [
        (r.document.doc_id, r.item_id, r.coverage, list(map(tuple, r.tiles)))
        for r in leak_rows
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(*[st.lists(st.integers(1, 3), max_size=40)] * 2, st.integers(1, 4))
def test_rolling_hash_tiling_matches_reference(item, text, min_match):
    tiles = greedy_string_tiling(
        np.array(item, np.uint64), np.array(text, np.uint64), min_match
    )
    assert sorted(tiles) == reference_greedy_tiling(item, text, min_match)


def test_leaks_match_brute_force_with_shared_boilerplate(spark, many_partitions):
    rng = random.Random(0)
    boilerplate = "which of the following statements is true of the"
    benchmark = [(n, f"{boilerplate} {generate_text(n, n)}") for n in range(30)]
    benchmark += [
        (40, None),
        (41, ""),
        (42, "too short"),
        (None, ITEM),
        (43, "a " * 30),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        boilerplate,
        "a " * 5000,
        generate_text(1, 20_000) + " " + ITEM,
    ]
    for seed in range(60):
        words = apply_random_edits(
            rng.choice(benchmark[:30])[1], seed, seed % 4
        ).split()
        passages = [
            " ".join(words[start : start + 6]) for start in range(0, len(words), 6)
        ]
        sampled_passages = rng.sample(passages, max(len(passages) - seed % 3, 0))
        texts.append(f" {generate_text(100 + seed, 5)} ".join(sampled_passages))
    corpus = list(enumerate(texts))
    docs = documents(spark, corpus + corpus[-9:], ["item_id", "seeds", "found"])
    leaks_df = find_leaks(docs, items(spark, benchmark + benchmark[:2]))
    assert_same_rows(
        collect_leak_rows(leaks_df), list(brute_force_leaks(corpus, benchmark))
    )


def test_drops_documents_with_reordered_and_reformatted_item(spark):
    obfuscated = "Intro. “EIGHT, nine—ten\neleven twelve thirteen fourteen”; ｏｎｅ two three four!"
    corpus = [
        (1, obfuscated),
        (1, obfuscated),
        (1, "clean"),
        (None, "one two three four five"),
        (2, None),
    ]
    docs = documents(spark, corpus, ["row", "contaminated"])
    leaks_df = find_leaks(docs, items(spark, [(8, ITEM), (7, ITEM)]))
    contaminated_row = (1, True, 2, 7, 11 / 14, [(0, 8, 4), (7, 1, 7)])
    clean_rows = [(doc_id, False, 0, None, None, None) for doc_id in (1, None, 2)]
    assert_same_rows(
        rows(build_contamination_report(docs, leaks_df)),
        [contaminated_row, contaminated_row, *clean_rows],
    )
    assert_same_rows(rows(drop_contaminated(docs, leaks_df)), rows(docs)[2:])


@pytest.mark.parametrize("corpus, benchmark", [([], [(1, ITEM)]), ([(1, ITEM)], [])])
def test_empty_input_has_no_leaks(spark, corpus, benchmark):
    assert rows(find_leaks(documents(spark, corpus), items(spark, benchmark))) == []


def test_contamination_query_matches_brute_force(spark, tiny_dir):
    corpus = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_dir, "documents")
    ]
    benchmark = [
        (row["item_id"], row["text"]) for row in read_table_rows(tiny_dir, "benchmark")
    ]
    contaminated_ids = {leak[0] for leak in brute_force_leaks(corpus, benchmark)}
    report_df = queries.benchmark_contamination(spark, tiny_dir).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids and sorted(rows(report_df)) == [
        (doc_id, doc_id in contaminated_ids) for doc_id, _ in corpus
    ]
