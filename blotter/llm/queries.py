"""Queries that run each corpus operator on a full table, with the signature (spark, data_dir)."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    log,
    octet_length,
    struct,
    xxhash64,
)

from blotter.llm import (
    decontamination,
    embeddings,
    extraction,
    jaccard,
    language_model,
    licences,
    packing,
    sharding,
    toxicity,
)
from blotter.llm.starter_pages import generate_synthetic_pages
from blotter.plans.workspace import stored
from blotter.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1
NUM_SHARDS = 16


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components by shingle Jaccard similarity."""
    return jaccard.find_jaccard_components(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("document")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a decision tree trained on synthetic pages."""
    tree = extraction.train_block_tree(generate_synthetic_pages(spark))
    articles = extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), tree
    )
    return articles.withColumn("n_chars", length("text").cast("long"))


def build_toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ToxicityChain:
    """Train a classifier chain on the labels table: categories first, then overall toxicity."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    examples = toxicity.labelled_examples(docs, labels, ["toxic"])
    examples = toxicity.with_weak_labels(examples, "toxic")
    return toxicity.train_chain(examples, [*toxicity.CATEGORY_KEYWORDS, "toxic"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-category toxicity probabilities and overall prediction."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, build_toxicity_chain(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, as fragments in any order."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.build_contamination_report(
        docs, decontamination.find_leaks(docs, benchmark)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings (cosine similarity >= 0.9) into connected components."""
    return embeddings.find_embedding_components(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 16 size-balanced shards, split by length, language and source."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("text_hash"),
    )
    dimensions = [log("size"), "lang", "source"]
    row_key = struct("doc_id", "text_hash")
    sharded = sharding.assign_shards(
        stored(docs), dimensions, "size", row_key, shards=NUM_SHARDS, group="text_hash"
    )
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    assignments = sharding.with_slots(sharded, ["doc_id", "text_hash"])
    return assignments.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence notices in each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = licences.train_licence_model(licences.sample_background_paragraphs(docs))
    return licences.scan_licences(docs, model)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on 6/7 of the corpus."""
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(
        read_corpus_table(spark, data_dir, "documents"), is_held_out
    )


def pack_with_default_tokenizer(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> packing.PackingResult:
    """Pack documents with the default tokenizer from ``tokenizer_dir``, else ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.pack_documents(docs, tokenizer_file, EOS_TOKEN_ID)


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack the documents and return each piece's placement with a checksum of its token ids."""
    packed = pack_with_default_tokenizer(docs)
    pieces = packed.pieces.withColumn("ids_crc32", crc32("ids")).join(
        packed.schedule, "window"
    )
    source_cols = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    return pieces.select(*source_cols, "sequence_id", "offset", "tier", "step")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for packing documents into sequences of up to 2,048 tokens in balanced steps."""
    return build_packing_manifest(read_corpus_table(spark, data_dir, "documents"))
