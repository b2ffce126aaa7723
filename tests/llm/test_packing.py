import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.llm import queries, tokens
from blotter.llm.packing import pack_documents
from blotter.llm.tokens import Encoder
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows

BYTE_TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
WORD_TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0   　aZé7.'\x00字😀",
    "'s",
    "ll",
    "<|endoftext|>",
]


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "file", [BYTE_TOKENIZER_PATH, WORD_TOKENIZER_PATH], ids=lambda file: file.stem
)
def test_cached_fragment_encoding_matches_full_text_encoding(file, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 20_000)
    encoder = Encoder(file.read_text())
    tokenizer = Tokenizer.from_file(str(file))

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        )
    )
    def assert_encodings_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [
            token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ]
        assert actual == [encode_text(tokenizer, text) for text in texts]

    assert_encodings_match()


def test_documents_round_trip_through_packed_sequences(spark, many_partitions):
    texts = [
        *(generate_text(seed, seed * 37 % 300) for seed in range(200)),
        generate_text(0, 9000),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, enumerate(texts), ["ids", "window", "tier"])
    packed = pack_documents(
        docs, BYTE_TOKENIZER_PATH, 1, (64, 128, 512), step_tokens=1024, pool_tokens=9000
    )
    sequences = {row.sequence_id: row for row in packed.sequences().collect()}
    assert sorted(sequences) == list(range(len(sequences)))

    reconstructed = defaultdict(list)
    tokenizer = Tokenizer.from_file(str(BYTE_TOKENIZER_PATH))
    for piece in (
        packed.pieces.join(packed.schedule, "window").orderBy("start").collect()
    ):
        assert piece.start == len(reconstructed[piece.doc_id])
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        reconstructed[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert reconstructed == {
        doc_id: encode_text(tokenizer, text) + [1] for doc_id, text in enumerate(texts)
    }
    assert sum(row.tokens for row in sequences.values()) == sum(
        map(len, reconstructed.values())
    )

    for tier in (64, 128, 512):
        tier_sequences = [
            row for _, row in sorted(sequences.items()) if row.tier == tier
        ]
        assert tier_sequences and all(row.tokens <= tier for row in tier_sequences)
        assert [row.step for row in tier_sequences] == [
            i * tier // 1024 for i in range(len(tier_sequences))
        ]
        attention_costs = [
            sum(length**2 for length in row.piece_lengths) for row in tier_sequences
        ]
        assert attention_costs == sorted(attention_costs, reverse=True)


def test_query_has_correct_checksums_and_minimal_padding(spark, town_dir):
    tokenizer = Tokenizer.from_file(str(BYTE_TOKENIZER_PATH))
    docs = read_table_rows(town_dir, "documents")
    tokens_by_doc = {
        row["doc_id"]: encode_text(tokenizer, row["text"]) + [1] for row in docs
    }
    sequence_lengths = Counter()
    piece_counts = Counter()
    for piece in queries.packed_pieces(spark, town_dir).orderBy("offset").collect():
        piece_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_tokens, "<u4").tobytes())
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
        piece_counts[piece.doc_id] += 1
    assert sequence_lengths.total() == sum(map(len, tokens_by_doc.values()))
    assert (
        sum(
            length not in (256, 512, 1024, 2048) for length in sequence_lengths.values()
        )
        <= 1
    )
    assert sum(
        piece_counts[doc_id] > 1
        for doc_id in tokens_by_doc
        if len(tokens_by_doc[doc_id]) <= 2048
    ) < 0.1 * len(tokens_by_doc)


def test_packing_limits_document_fragmentation(spark, city_dir):
    pieces = (
        queries.packed_pieces(spark, city_dir).where("doc_tokens <= 2048").toPandas()
    )
    split_pieces = pieces[pieces.length < pieces.doc_tokens]
    assert split_pieces.doc_id.nunique() < 0.01 * pieces.doc_id.nunique()
    assert (split_pieces.length < 8).sum() < 0.002 * len(pieces)
    assert set(pieces.tier) == {256, 512, 1024, 2048}


@pytest.mark.parametrize(
    ("lengths", "expected"),
    [
        ([60, 4], [[60, 4]]),
        ([40, 12, 12], [[40, 12, 12]]),
        ([60, 38, 30], [[60, 38, 30]]),
        ([40, 12], [[40, 12]]),
        ([90, 80], [[90, 38], [42]]),
    ],
    ids=["one filler", "two fillers", "a tier up", "no second filler", "a cut"],
)
def test_window_uses_shortest_feasible_tier(spark, lengths, expected):
    docs = documents(
        spark, enumerate(" a" * (length - 1) for length in lengths), partitions=1
    )
    sequences = pack_documents(
        docs, BYTE_TOKENIZER_PATH, 1, tiers=(64, 128)
    ).sequences()
    assert [
        row.piece_lengths for row in sequences.orderBy("sequence_id").collect()
    ] == expected


@pytest.mark.parametrize("corpus", [[], [(1, None), (1, None), (None, "")]])
def test_each_empty_document_yields_eos_token_including_duplicates(spark, corpus):
    pieces = pack_documents(
        documents(spark, corpus), BYTE_TOKENIZER_PATH, 7
    ).pieces.collect()
    expected = Counter((doc_id, b"\7\0\0\0") for doc_id, _ in corpus)
    assert Counter((piece.doc_id, piece.ids) for piece in pieces) == expected


def test_rejects_tier_that_does_not_divide_step_tokens(spark):
    with pytest.raises(ValueError, match="divide"):
        pack_documents(documents(spark, []), BYTE_TOKENIZER_PATH, 1, tiers=(100,))
