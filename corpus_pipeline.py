"""From raw documents to the token shards of a training run.

    spark-submit corpus_pipeline.py --data_dir CORPUS --output SHARDS

Each stage consumes the previous stage's output. Results are materialized as Parquet in shared
storage, so executor loss never triggers recomputation of an earlier stage. Stages pass extra
columns through, and handle nulls, duplicates and empty tables as documented by their operators.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortstats.llm.decontamination import drop_contaminated
from cohortstats.llm.mixing import assign_cyclic_weights, mix_sources
from cohortstats.llm.quality import drop_poor_documents
from cohortstats.llm.queries import (
    MIX_CONFIG,
    SOURCE_WEIGHTS,
    TOKEN_LAYOUT,
    compute_shard_checksums,
    get_tokenizer_path,
)
from cohortstats.llm.simhash import drop_near_duplicates
from cohortstats.llm.tables import load_corpus_table, load_documents
from cohortstats.llm.token_shards import write_token_shards
from cohortstats.session import get_or_create_session
from cohortstats.sources.workspace import create_scratch_folder, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Null and empty texts are dropped."""
    return drop_poor_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with n-gram overlap with the benchmark. Null and empty texts are kept."""
    return drop_contaminated(
        docs, load_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents by source weight, preserving ids. Each appears at most twice."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
    ).whole_documents(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows to token shards and read back each row's position, length and checksum.

    Without ``output``, the shards are temporary and deleted when the application exits.
    """
    folder = output or create_scratch_folder(spark, "tokens")
    write_token_shards(docs, folder, get_tokenizer_path(), TOKEN_LAYOUT)
    return compute_shard_checksums(spark, folder)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's result."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        stage_fn = partial(stage, output=output) if stage is write_tokens else stage
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data_dir", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder or URI for the token shards"
    )
    args = parser.parse_args()
    written_docs = run(
        get_or_create_session("corpus_pipeline"), args.data_dir, args.output
    )
    written_docs.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
