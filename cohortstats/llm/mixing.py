"""Mix sources to target weights by Sainte-Laguë apportionment, using Spark built-ins.

The mix is a sequence of *blocks* with a fixed word count. A source's successive blocks have
quotients equal to its target divided by 1, 3, 5, ..., and blocks are ordered by descending
quotient. Any contiguous range of blocks approximates the target proportions, so consecutive
ranges serve as shards with integer quotas. A source whose target requires all its full blocks is
guaranteed those blocks, and supplies the remainder of its target in a final partial block.

Each source's documents are then put in a seeded random order and split into consecutive blocks,
wrapping around for each new epoch. No word is repeated until all have been used once. Spark
shuffles only one narrow row per document, and large sources are spread across many tasks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstats.functions.sql import literal, literals
from cohortstats.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    select_texts_with_hash,
    repeat_documents,
)
from cohortstats.operators.frames import (
    aggregate,
    with_columns,
    null_safe_join,
    project,
)
from cohortstats.operators.ranking import with_cumulative_offsets
from cohortstats.operators.skew import join_group_lookup, get_shuffle_parallelism
from cohortstats.sources.workspace import materialize

# By default, use the largest block size that still gives the mix at least MIN_BLOCKS blocks.
MAX_BLOCK_WORDS = 2048
MIN_BLOCKS = 65_536

_MIN_LANE_BIDS = 256


@dataclass(frozen=True)
class Recipe:
    """Size, repetition and sharding settings for a mix.

    ``total``: the word count of the mix as a multiple of the word count of all sources.
    ``max_repeats``: the maximum number of times a word may be used. A source's shortfall is
    redistributed to the others by weight; if none has capacity left, the mix is smaller.
    """

    total: float = 1.0
    max_repeats: int = 1
    block_words: int | None = None
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self):
        sizes = (self.total, self.max_repeats, self.shard_blocks, self.block_words)
        if not all(size is None or size > 0 for size in sizes):
            raise ValueError("the total, the repeats and all sizes must be positive")


@dataclass(frozen=True)
class MixPlan:
    """The document and block allocations of a mix.

    ``documents``: one row per input row with ``doc_id``, ``text_hash``, ``source``, ``size`` (word
    count), ``start`` (word offset in the shuffled source), ``source_size``, the source's
    ``target`` and ``taken`` (words sampled from the document, including repeats).
    ``blocks``: one row per block with ``shard``, ``place`` (position in the mix), ``source`` and
    ``block_no`` (index within the source).
    """

    documents: DataFrame
    blocks: DataFrame
    block_words: int

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per shard and source."""
        return aggregate(self.blocks, ["shard", "source"], blocks="count(*)")

    def excerpts(self) -> DataFrame:
        """Return the document slices in each block: ``n_words`` words starting at ``first_word``."""
        block_words = self.block_words
        sampled_docs = self.documents.filter("taken > 0")
        epochs = with_columns(
            sampled_docs, lap="explode(sequence(0L, (taken - 1) DIV size))"
        )
        range_start = "start + lap * source_size"
        ranges = with_columns(
            epochs,
            low=range_start,
            high=f"{range_start} + least(size, taken - lap * size)",
        )
        slices = with_columns(
            ranges,
            block_no=f"explode(sequence(low DIV {block_words}, (high - 1) DIV {block_words}))",
        )
        slice_start = f"greatest(low, block_no * {block_words})"
        return project(
            null_safe_join(slices, self.blocks, ["source", "block_no"]),
            ["shard", "place", *DOCUMENT_KEY],
            offset=f"{slice_start} - block_no * {block_words}",
            first_word=f"{slice_start} - low",
            n_words=f"least(high, (block_no + 1) * {block_words}) - {slice_start}",
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs``, each repeated as many times as it is sampled.

        The document in which a source's last block ends is rounded to a whole number of copies.
        """
        return repeat_documents(
            docs, self.documents.filter("taken > 0"), "int(round(taken / size))"
        )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(project(docs, ["source"]).distinct())
    ranked = with_cumulative_offsets(
        sources, [F.asc_nulls_last("source")], "1L", "rank"
    )
    weight_expr = f"array({literals(map(float, weights))})[int(rank % {len(weights)})]"
    return project(ranked, ["source"], weight=weight_expr)


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: Recipe = Recipe()
) -> MixPlan:
    """Plan a mix of documents by ``source`` according to ``weights`` (``source, weight``).

    Null is treated as a regular source. A source without a positive weight contributes nothing,
    and multiple weights for a source are summed. Null and empty texts have size 0, and duplicate
    rows are counted separately. Quotient ties are broken by source order. The plan is
    deterministic for the same rows and config.
    """
    doc_sizes = materialize(
        project(
            select_texts_with_hash(docs, source="source"),
            [*DOCUMENT_KEY, "source"],
            size=f"bigint(regexp_count(text, {WORD_PATTERN}))",
        )
    )
    random_key = F.xxhash64(F.lit(config.seed), *DOCUMENT_KEY)
    sort_order = [F.col("source"), random_key, *map(F.col, DOCUMENT_KEY)]
    doc_offsets = materialize(
        with_cumulative_offsets(doc_sizes, sort_order, "size", "offset")
    )
    sources = _add_targets(
        aggregate(
            doc_offsets, ["source"], source_size="sum(size)", origin="min(offset)"
        ),
        weights,
        config,
    )
    block_words = config.block_words or _choose_block_words(sources)
    sources = _add_block_supply(sources, block_words, config)
    blocks = materialize(_apportion(sources, block_words, config))

    allocated_words = aggregate(blocks, ["source"], words=f"count(*) * {block_words}")
    source_allocations = null_safe_join(sources, allocated_words, ["source"], "left")
    quotas = materialize(
        with_columns(source_allocations, words="coalesce(granted, words)")
    )
    partial_epoch_words = (
        "least(greatest(words % source_size - (offset - origin), 0), size)"
    )
    documents = project(
        join_group_lookup(doc_offsets, quotas, ["source"]),
        [*DOCUMENT_KEY, "source", "size", "source_size", "target"],
        start="offset - origin",
        taken=f"if(words > 0, words DIV source_size * size + {partial_epoch_words}, 0L)",
    )
    return MixPlan(documents, blocks, block_words)


def _add_targets(sources: DataFrame, weights: DataFrame, config: Recipe) -> DataFrame:
    """Add each source's ``target`` word count, computed by water-filling.

    The words per unit of weight increase until uncapped sources cover the capped ones' shortfall.
    """
    source_weights = aggregate(
        weights.filter("weight > 0"), ["source"], weight="double(sum(weight))"
    )
    weighted_sources = materialize(
        null_safe_join(sources, source_weights, ["source"], "left")
    )
    cap = f"if(weight IS NULL, 0D, double(source_size * {config.max_repeats}))"
    requested_words = f"{literal(float(config.total))} * sum(source_size)"
    level = 0.0
    while True:
        is_uncapped = f"weight * {literal(level)} < {cap}"
        remaining_words = f"{requested_words} - sum(if({is_uncapped}, 0D, {cap}))"
        level_expr = (
            f"try_divide({remaining_words}, sum(if({is_uncapped}, weight, 0D)))"
        )
        (next_level,) = aggregate(weighted_sources, [], level=level_expr).first()
        if next_level is None or next_level <= level:
            return with_columns(
                weighted_sources, target=f"least(weight * {literal(level)}, {cap})"
            )
        level = next_level


def _choose_block_words(sources: DataFrame) -> int:
    (total_words,) = aggregate(sources, [], words="coalesce(sum(target), 0D)").first()
    return min(2 ** int(math.log2(max(total_words / MIN_BLOCKS, 1))), MAX_BLOCK_WORDS)


def _add_block_supply(
    sources: DataFrame, block_words: int, config: Recipe
) -> DataFrame:
    """Add ``supply`` (available blocks) and ``granted`` (guaranteed words) for each source.

    ``granted`` is null unless the source's target requires all of its full blocks.
    """
    full_blocks = f"source_size * {config.max_repeats} DIV {block_words}"
    granted = (
        f"if(target >= {full_blocks} * {block_words}, bigint(round(target)), NULL)"
    )
    supply = f"coalesce((granted + {block_words - 1}) DIV {block_words}, {full_blocks})"
    return with_columns(with_columns(sources, granted=granted), supply=supply)


def _apportion(sources: DataFrame, block_words: int, config: Recipe) -> DataFrame:
    """Select all guaranteed blocks, fill the remaining slots by quotient, and assign shards."""
    eligible_sources = project(
        sources,
        ["source", "supply"],
        votes=f"target / {block_words}",
        sure="granted IS NOT NULL",
    ).filter("votes > 0 AND supply > 0")
    competing_sources = eligible_sources.filter("NOT sure")
    (n_slots,) = aggregate(
        competing_sources, [], seats="bigint(round(coalesce(sum(votes), 0D)))"
    ).first()

    n_partitions = get_shuffle_parallelism(sources)
    n_salts = f"least(ceil(supply / {_MIN_LANE_BIDS}), {n_partitions})"
    salted = with_columns(
        eligible_sources, lane=f"explode(sequence(0L, {n_salts} - 1))"
    )
    # The salted rows are small until they are exploded, so their partitions must not be coalesced.
    repartitioned = salted.repartition(n_partitions, "source", "lane")
    candidates = project(
        with_columns(
            repartitioned, block_no=f"explode(sequence(lane, supply - 1, {n_salts}))"
        ),
        ["source", "block_no", "sure"],
        quotient="votes / (2 * block_no + 1)",
    )
    sort_order = [F.desc("quotient"), F.asc_nulls_last("source")]
    ranked = with_cumulative_offsets(candidates, sort_order, "if(sure, 0L, 1L)", "seat")
    selected = project(
        ranked.filter(f"sure OR seat < {n_slots}"), ["source", "block_no", "quotient"]
    )
    blocks = with_columns(
        with_cumulative_offsets(selected, sort_order, "1L", "place"),
        shard=f"place DIV {config.shard_blocks}",
    )
    return project(blocks, ["shard", "place", "source", "block_no"])
