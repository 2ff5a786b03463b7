"""Run one corpus operator and write its full output: ``python -m cohortstats.llm COMMAND ...``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortstats.llm.captures import assemble_captures
from cohortstats.llm.decontamination import find_contamination
from cohortstats.llm.language_model import score_texts
from cohortstats.llm.line_dedup import remove_repeated_lines
from cohortstats.llm.mixing import Recipe, mix_sources
from cohortstats.llm.quality import assess_quality
from cohortstats.llm.simhash import group_near_duplicates
from cohortstats.llm.substring_dedup import remove_repeated_substrings
from cohortstats.llm.token_shards import Layout, write_token_shards
from cohortstats.llm.toxicity import fit_toxicity_model
from cohortstats.llm.warc_files import read_warc, write_warc
from cohortstats.session import get_or_create_session
from cohortstats.sources.filesystem import Location
from cohortstats.sources.parquet_files import overwrite_parquet

# Operators whose only required input is the documents.
SIMPLE_OPERATORS = {
    "dedup-substrings": remove_repeated_substrings,
    "dedup-lines": remove_repeated_lines,
    "near-duplicates": group_near_duplicates,
    "quality": assess_quality,
}
INPUT_ARGUMENTS = ("input", "labels", "benchmark", "weights")


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each command's ``run`` returns a DataFrame or writes its own files."""
    parser = argparse.ArgumentParser(
        prog="cohortstats.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, *extra_inputs: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name)
        for argument in ("input", "output", *extra_inputs):
            subparser.add_argument(f"--{argument}", required=True, help="folder or URI")
        subparser.set_defaults(run=handler)
        return subparser

    for name in SIMPLE_OPERATORS:
        add_command(name, _run_simple_operator)
    add_command("toxicity", _score_toxicity, "labels")
    add_command("decontaminate", _decontaminate, "benchmark")
    add_command("score", _score).add_argument(
        "--training", default="true", help="SQL condition on rows"
    )
    add_command("archive", _archive)
    add_command("captures", _read_captures)
    mix_parser = add_command("mix", _mix, "weights")
    mix_parser.add_argument("--total", type=float, default=Recipe.total)
    mix_parser.add_argument("--max_repeats", type=int, default=Recipe.max_repeats)
    mix_parser.add_argument("--seed", type=int, default=Recipe.seed)
    tokenize_parser = add_command("tokenize", _tokenize)
    tokenize_parser.add_argument(
        "--tokenizer", required=True, help="file of the tokenizers library"
    )
    tokenize_parser.add_argument("--end_id", type=int, required=True)
    tokenize_parser.add_argument(
        "--sequence_length", type=int, default=Layout.sequence_length
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Reject inputs inside the output folder, which Spark clears before writing."""
    args = build_parser().parse_args(argv)
    spark = get_or_create_session("cohortstats.llm")
    output = Location(spark, args.output)
    for name in INPUT_ARGUMENTS:
        if name in args and output.contains(Location(spark, getattr(args, name))):
            raise SystemExit(f"{name} must not lie within the output {args.output}")
    result = args.run(spark, args)
    if result is not None:
        overwrite_parquet(result, args.output)


def _run_simple_operator(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return SIMPLE_OPERATORS[args.command](spark.read.parquet(args.input))


def _score_toxicity(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    docs = spark.read.parquet(args.input)
    return fit_toxicity_model(docs, spark.read.parquet(args.labels)).score(docs)


def _decontaminate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return find_contamination(
        spark.read.parquet(args.input), spark.read.parquet(args.benchmark)
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return score_texts(spark.read.parquet(args.input), args.training).scores


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    write_warc(spark.read.parquet(args.input), args.output)


def _read_captures(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return assemble_captures(read_warc(spark, args.input))


def _mix(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    docs = spark.read.parquet(args.input)
    weights = spark.read.parquet(args.weights)
    config = Recipe(args.total, args.max_repeats, seed=args.seed)
    return mix_sources(docs, weights, config).whole_documents(docs)


def _tokenize(spark: SparkSession, args: argparse.Namespace) -> None:
    layout = Layout(args.end_id, args.sequence_length)
    write_token_shards(
        spark.read.parquet(args.input), args.output, args.tokenizer, layout
    )


if __name__ == "__main__":
    main()
