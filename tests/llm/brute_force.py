"""Brute-force reference implementations of the operators, written for clarity over performance."""

import math
import re
from collections import Counter, defaultdict
from itertools import groupby

import xxhash


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_true_runs(mask) -> list[tuple[int, int]]:
    """Return the half-open (start, end) span of each maximal run of true values."""
    runs = (
        list(run)
        for flag, run in groupby(enumerate(mask), lambda pair: pair[1])
        if flag
    )
    return [(run[0][0], run[-1][0] + 1) for run in runs]


def coverage_mask(size: int, starts, window_size: int) -> list[bool]:
    mask = [False] * size
    for start in starts:
        mask[start : start + window_size] = [True] * window_size
    return mask


def windows(items, window_size: int) -> list:
    return [items[i : i + window_size] for i in range(len(items) - window_size + 1)]


def rank(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def substring_dedup(rows, window_size: int) -> list[tuple]:
    min_rank_by_window = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for window in windows((text or "").encode(), window_size):
            min_rank_by_window.setdefault(window, rank(doc_id))
    results = []
    for doc_id, text in rows:
        data = (text or "").encode()
        starts = (
            i
            for i, w in enumerate(windows(data, window_size))
            if min_rank_by_window[w] < rank(doc_id)
        )
        duplicate_mask = coverage_mask(len(data), starts, window_size)
        deduped_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (doc_id, len(data), find_true_runs(duplicate_mask), deduped_bytes)
        )
    return results


def line_dedup(rows, window_size: int, min_words: int = 50) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        lines = (text or "").split("\n")
        duplicate_mask = [False] * len(lines)
        nonblank_indices = [i for i, line in enumerate(lines) if words(line)]
        for indices in (
            window
            for n in range(1, window_size + 1)
            for window in windows(nonblank_indices, n)
        ):
            run = tuple(lines[i].strip(" \t\r\x0b\x0c") for i in indices)
            is_eligible = (
                len(run) in (window_size, len(nonblank_indices))
                or len(words(" ".join(run))) >= min_words
            )
            if is_eligible and run in seen:
                duplicate_mask[indices[0] : indices[-1] + 1] = [True] * (
                    indices[-1] + 1 - indices[0]
                )
            seen.add(run)
        deduped_text = "\n".join(
            line
            for line, is_duplicate in zip(lines, duplicate_mask)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(lines),
                sum(duplicate_mask),
                find_true_runs(duplicate_mask),
                deduped_text,
            )
        )
    return results


def quality_measures(text: str | None) -> tuple:
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(tokens, 8))
    repeat_mask = coverage_mask(
        len(tokens),
        (i for i, w in enumerate(windows(tokens, 8)) if ngram_counts[w] > 1),
        8,
    )
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        sum(repeat_mask),
    )


def unigram_scores(rows, is_training) -> list[tuple]:
    tokenized_docs = [[*words(lower(text)), None] for _, text in rows]
    counts = Counter(
        t
        for row, tokens in zip(rows, tokenized_docs)
        if is_training(row[0])
        for t in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            is_training(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
    ]


def simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = words(lower(text))
    shingles = windows(tokens, min(shingle_size, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges) -> set[frozenset]:
    """Return the connected components of a graph."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            smaller, larger = sorted(
                (component_by_node[a], component_by_node[b]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {frozenset(members) for members in component_by_node.values()}


def hamming_groups(fingerprints, max_distance: int) -> set[frozenset]:
    nodes = set(fingerprints)
    edges = (
        (a, b)
        for a in nodes
        for b in nodes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return groups(nodes, edges)


def contamination(rows, benchmark_items, window_size: int) -> list[tuple]:
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    item_ids_by_window = defaultdict(set)
    for item_id, text in benchmark_items:
        tokens = tokenize(text)
        for window in windows(tokens, min(window_size, len(tokens))) if tokens else []:
            item_ids_by_window[window].add(item_id)
    sizes = {len(window) for window in item_ids_by_window}
    results = []
    for doc_id, text in rows:
        tokens = tokenize(text)
        match_mask = [False] * len(tokens)
        item_ids = set()
        for size in sizes:
            for start, window in enumerate(windows(tokens, size)):
                if window in item_ids_by_window:
                    match_mask[start : start + size] = [True] * size
                    item_ids |= item_ids_by_window[window]
        results.append(
            (
                doc_id,
                len(tokens),
                sum(match_mask),
                find_true_runs(match_mask),
                sorted(item_ids - {None}),
            )
        )
    return results


def compute_capped_targets(
    sizes: dict, weights: dict, budget_ratio: float, max_repeats: int
) -> dict:
    caps, capped = {
        source: float(max_repeats * size) for source, size in sizes.items()
    }, {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(capped.values())
        targets = {
            s: remaining_budget * weights[s] / sum(weights[other] for other in uncapped)
            for s in uncapped
        }
        newly_capped = {
            source: caps[source]
            for source in uncapped
            if targets[source] > caps[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def allocate_sainte_lague(votes: dict, num_seats: int) -> list:
    """Return the winner of each seat by the Sainte-Lague method. Ties go to the first party."""
    winners = []
    for _ in range(num_seats):
        winners.append(
            max(votes, key=lambda party: votes[party] / (2 * winners.count(party) + 1))
        )
    return winners
