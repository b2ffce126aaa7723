"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, data_dir)``, where ``data_dir`` contains the tables
``documents``, ``labels`` and ``benchmark``. All stages but the last return the filtered documents.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import decontamination, jaccard, toxicity
from blotter.llm.queries import (
    read_corpus_table,
    pack_with_default_tokenizer,
    build_packing_manifest,
    build_toxicity_chain,
)
from blotter.plans.workspace import Store, stored, working_tables
from blotter.session import build_session
from blotter.sources.results import save_result


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents."""
    return toxicity.drop_toxic(docs, build_toxicity_chain(spark, data_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    leaks_df = decontamination.find_leaks(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, leaks_df)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences and return the packing manifest."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each output as Parquet."""
    with working_tables(spark, "corpus") as store:
        return stored(_apply_stages(STAGES, spark, data_dir, store))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Publish the packed training sequences; :func:`run` returns only their manifest."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("--data", required=True, help="folder of the Parquet tables")
    parser.add_argument("--output", required=True, help="folder for the sequences")
    args = parser.parse_args(argv)
    spark = spark or build_session("blotter corpus")
    with working_tables(spark, "corpus") as store:
        filtered_docs = _apply_stages(STAGES[:-1], spark, args.data, store)
        print(
            save_result(
                pack_with_default_tokenizer(filtered_docs).sequences(), args.output
            )
        )


def _apply_stages(
    stages: Sequence, spark: SparkSession, data_dir: str, store: Store
) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in stages:
        docs = store(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    main()
