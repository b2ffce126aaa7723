import pytest

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    write_tables_like,
)


@pytest.fixture
def planted_dir(tmp_path, tiny_dir):
    """Write a synthetic corpus. Documents 0-99 are labelled; every fifth one has a fake toxic word."""
    texts = {
        n: generate_text(n, 120) + " grobnik grobnik" * (n % 5 == 0) for n in range(100)
    }
    benchmark_text = " ".join(f"answer{n}" for n in range(30))
    texts |= {
        100: texts[1],
        101: apply_random_edits(texts[2], 0, 1),
        102: f"{generate_text(102, 99)} {benchmark_text}",
    }
    texts |= {
        103: generate_text(103, 99) + " Grobnik! Grobnik!",
        104: generate_text(0, 120),
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 200))
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
    labels = [{"doc_id": n, "toxic": int(n % 5 == 0)} for n in range(100)]
    tables = {
        "documents": docs + docs[:5],
        "labels": labels + [{}],
        "benchmark": [{"text": benchmark_text}],
    }
    return write_tables_like(tmp_path, tiny_dir, **tables)


def test_packs_only_clean_deduplicated_documents(spark, planted_dir):
    pieces = corpus_pipeline.run(spark, planted_dir).collect()
    # 104 is kept because its toxic near duplicate is filtered out before deduplication.
    # 204 is dropped as a case-insensitive duplicate of 203.
    expected = [n for n in range(100) if n % 5] + [
        104,
        200,
        201,
        202,
        203,
        205,
        206,
        207,
        208,
    ]
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert sorted(piece.doc_id for piece in first_pieces) == expected
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in first_pieces
    )


def test_empty_input_writes_empty_sequence_table(spark, tmp_path, tiny_dir, capsys):
    data_dir = write_tables_like(
        tmp_path, tiny_dir, documents=[], labels=[], benchmark=[]
    )
    corpus_pipeline.main(["--data", data_dir, "--output", f"{data_dir}/out"], spark)
    sequences = spark.read.parquet(capsys.readouterr().out.strip())
    assert "ids" in sequences.columns and sequences.isEmpty()
