"""Queries that run each operator on a directory of corpus tables with production settings.

Each result has one compact row per document or page, with digests instead of full text, so that
runs can be compared and audited.
"""

import os
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from cohortstats.llm.captures import assemble_captures, metadata_field, resolve_revisits
from cohortstats.llm.decontamination import find_contamination
from cohortstats.llm.language_model import score_texts
from cohortstats.llm.line_dedup import remove_repeated_lines
from cohortstats.llm.mixing import Recipe, assign_cyclic_weights, mix_sources
from cohortstats.llm.quality import assess_quality
from cohortstats.llm.simhash import group_near_duplicates
from cohortstats.llm.substring_dedup import remove_repeated_substrings
from cohortstats.llm.tables import load_corpus_table, load_documents
from cohortstats.llm.token_shards import (
    Layout,
    read_token_documents,
    write_token_shards,
)
from cohortstats.llm.toxicity import fit_toxicity_model
from cohortstats.llm.warc_files import PAGE_ID_FIELD, read_warc, write_warc
from cohortstats.operators.frames import project
from cohortstats.sources.workspace import create_scratch_folder

TOXICITY_THRESHOLD = 0.3

SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = Recipe(total=1.5, max_repeats=2)

TOKENIZER_NAME = "byte_bpe_50k.json"
TOKEN_LAYOUT = Layout(end_id=0)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    return project(
        remove_repeated_substrings(load_documents(spark, data_dir), min_length=50),
        ["doc_id", "n_bytes"],
        n_removed="n_bytes - length(kept)",
        n_spans="bigint(size(spans))",
        kept_sha256="sha2(kept, 256)",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing previously seen sequences of lines.

    A sequence qualifies if it has at least three lines or 50 words, or spans the whole text.
    """
    return project(
        remove_repeated_lines(
            load_documents(spark, data_dir), min_lines=3, min_words=50
        ),
        ["doc_id", "n_lines", "n_removed"],
        n_spans="bigint(size(spans))",
        kept_sha256="sha2(text, 256)",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    held_out = f"{_fold_expr(4)} <=> 2"
    docs = load_documents(spark, data_dir)
    labels = load_corpus_table(spark, data_dir, "labels").filter(f"NOT {held_out}")
    return project(
        fit_toxicity_model(docs, labels).score(docs),
        ["doc_id"],
        held_out=held_out,
        score="score",
        predicted=f"int(score >= {TOXICITY_THRESHOLD}D)",
        n_spans="bigint(size(spans))",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, probability of being high quality, and filter decision."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assessed = assess_quality(load_documents(spark, data_dir))
    return project(assessed, ["doc_id", *metric_cols, "base_failed", "kept", "quality"])


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out 10% of documents from training."""
    scores = score_texts(
        load_documents(spark, data_dir), training=f"{_fold_expr(10)} != 0"
    ).scores
    metric_cols = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scores.selectExpr("doc_id", "NOT training AS held_out", *metric_cols)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and component ID, at a maximum Hamming distance of 4."""
    return project(
        group_near_duplicates(
            load_documents(spark, data_dir), shingle_words=4, max_distance=4
        ),
        ["doc_id"],
        fingerprint="lpad(lower(hex(fingerprint)), 16, '0')",
        component_id="component_id",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, then read them back and assemble each page's capture."""
    folder = create_scratch_folder(spark, "warc")
    write_warc(load_corpus_table(spark, data_dir, "pages"), folder, min_revisit_bytes=0)
    return project(
        resolve_revisits(assemble_captures(read_warc(spark, folder, bodies=False))),
        [],
        page_id=f"bigint({metadata_field('metadata', PAGE_ID_FIELD)})",
        payload_bytes="coalesce(original.response.payload_bytes, response.payload_bytes)",
        payload_digest="coalesce(original.response.payload_digest, response.payload_digest)",
        record_type="response.type",
        refers_to=f"bigint({metadata_field('original.metadata', PAGE_ID_FIELD)})",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document in a weighted mix of all sources."""
    docs = load_documents(spark, data_dir)
    mix = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG)
    return project(
        mix.documents, ["doc_id", "size", "source_size", "target", "taken", "source"]
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 10-gram overlap with the benchmark: matched words and items."""
    benchmark = load_corpus_table(spark, data_dir, "benchmark")
    return project(
        find_contamination(load_documents(spark, data_dir), benchmark, window_words=10),
        ["doc_id", "n_words", "n_hit"],
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256)",
        contaminated="n_hit > 0",
    )


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    write_token_shards(
        load_documents(spark, data_dir), folder, get_tokenizer_path(), TOKEN_LAYOUT
    )
    return compute_shard_checksums(spark, folder)


def compute_shard_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offset, token count and checksum of each document in a token shard folder."""
    documents = read_token_documents(spark, folder)
    metric_exprs = {"n_tokens": "length(ids) DIV 4", "ids_crc32": "crc32(ids)"}
    return project(documents, ["doc_id", "start"], **metric_exprs)


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the production tokenizer's path in ``folder``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def get_equivalent_sql(query: Callable) -> str:
    """Return the equivalent DuckDB SQL, which expects views named after the tables."""
    sql_file = resources.files(__package__).joinpath("sql", f"{query.__name__}.sql")
    return sql_file.read_text(encoding="utf-8")


def _fold_expr(num_folds: int) -> str:
    return f"crc32(binary(string(doc_id))) % {num_folds}"
