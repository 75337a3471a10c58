"""Preprocess raw documents into a tokenized training mixture.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns, including any extra ones. Empty input
produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from rackpulse.llm.bpe import encode, load_tokenizer
from rackpulse.llm.exact_dedup import DigestIndex
from rackpulse.llm.language_id import LanguageIdentifier
from rackpulse.llm.mixing import round_robin_weights, mix
from rackpulse.llm.near_dedup import drop_near_duplicates
from rackpulse.llm.tables import prepare_for_python_udfs, read_table
from rackpulse.session import get_or_create_session
from rackpulse.sources.scratch import materialize
from rackpulse.sources.splits import ensure_parallelism


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labeled rows and drop the documents it rejects.

    Text that is null or has no letters is always dropped. A null ``lang`` alone never drops a row.
    """
    docs = prepare_for_python_udfs(docs)
    return LanguageIdentifier.train(docs).keep_accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id; null counts as empty."""
    return DigestIndex.temporary(spark).deduplicate(
        ensure_parallelism(docs), batch="corpus"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80 percent five-word shingle similarity and keep each cluster's smallest id.

    Texts with no words never match and are always kept.
    """
    return drop_near_duplicates(prepare_for_python_udfs(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row 0 to 3 times to match round-robin source weights 1, 2, 3 (nulls last)."""
    return mix(docs, round_robin_weights([1, 2, 3]))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and flag whether they decode back to the original text.

    Null text is treated as empty. Duplicate rows are all encoded, as they are the mixture's epochs.
    """
    encoded = encode(
        prepare_for_python_udfs(docs), load_tokenizer(), ["token_ids", "round_trips"]
    )
    return encoded.drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="a folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the tokenized mixture")
    args = parser.parse_args()
    run(get_or_create_session("corpus-pipeline"), args.data_dir).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
