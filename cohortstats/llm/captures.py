"""Assemble WARC records into captures using their WARC-Concurrent-To identifiers.

A capture's records can appear in any order and in different files, and references can point in
either direction. Records are therefore joined by identifier rather than paired at read time.
Links are followed transitively, with one join per hop.
"""

from itertools import count

from pyspark.sql import DataFrame

from cohortstats.functions.sql import array_of, literal, literals, named_struct
from cohortstats.operators.frames import aggregate, with_columns, project
from cohortstats.operators.skew import join_group_lookup
from cohortstats.sources.workspace import materialize

RESPONSE_TYPES = ("response", "revisit", "resource")

_IS_RESPONSE = f"type IN ({literals(RESPONSE_TYPES)})"


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group the output of ``read_warc`` into one nested row per capture.

    ``capture_id`` is the record id of its ``response`` (a response, revisit or resource record),
    and ``requests`` and ``metadata`` list the linked records. A request or metadata record with
    no path to a response becomes its own capture with a null response. One linked to several is
    assigned to the nearest, with ties broken by smallest id. Records are deduplicated, missing
    ids are replaced with a content hash, and other record types are dropped.
    """
    filtered = records.filter(f"{_IS_RESPONSE} OR type IN ('request', 'metadata')")
    fallback_id_expr = "concat('<urn:sha256:', sha2(to_json(struct(*)), 256), '>')"
    parts = materialize(
        with_columns(filtered, record_id=f"coalesce(record_id, {fallback_id_expr})")
    )
    with_owners = parts.join(_resolve_owners(parts), "record_id", "left")
    part_struct = named_struct(
        **{name: name for name in parts.columns if name != "concurrent_to"}
    )
    nested = project(
        with_owners, [], capture_id="coalesce(owner, record_id)", part=part_struct
    )
    grouped = aggregate(nested, ["capture_id"], parts="sort_array(collect_set(part))")
    return project(
        grouped,
        ["capture_id"],
        response=f"get(filter(parts, part -> part.{_IS_RESPONSE}), 0)",
        requests="filter(parts, part -> part.type = 'request')",
        metadata="filter(parts, part -> part.type = 'metadata')",
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column with the response and metadata a revisit refers to, or null."""
    captures = materialize(with_columns(captures, _wanted="response.refers_to"))
    revisits = captures.filter("_wanted IS NOT NULL")
    referenced_ids = project(revisits, [], capture_id="_wanted").distinct()
    originals = project(
        captures.join(referenced_ids, "capture_id", "left_semi"),
        [],
        _wanted="capture_id",
        original=named_struct(response="response", metadata="metadata"),
    )
    resolved = join_group_lookup(revisits, materialize(originals), ["_wanted"])
    non_revisits = captures.filter("_wanted IS NULL")
    return resolved.unionByName(non_revisits, allowMissingColumns=True).drop("_wanted")


def metadata_field(metadata: str, name: str) -> str:
    """Build a SQL expression for a field's first value in a metadata array; null if absent."""
    lines = (
        rf"flatten(transform({metadata}, part -> split(string(part.payload), '\r?\n')))"
    )
    prefix = literal(f"{name.lower()}:")
    line = f"get(filter({lines}, line -> startswith(lower(line), {prefix})), 0)"
    return f"trim(substr({line}, {len(name) + 2}))"


def _resolve_owners(parts: DataFrame) -> DataFrame:
    """Find each reachable record's ``owner``, the nearest response's id, by breadth-first search."""
    references = project(parts, ["record_id"], other="explode(concurrent_to)")
    edges_expr = array_of(
        named_struct(known=src, record_id=dst)
        for src, dst in (references.columns, references.columns[::-1])
    )
    edges = references.selectExpr(f"inline({edges_expr})")
    owners = project(
        parts.filter(_IS_RESPONSE), ["record_id"], owner="record_id", steps="0"
    )
    for depth in count(1):
        frontier = project(
            owners.filter(f"steps = {depth - 1}"), ["owner"], known="record_id"
        )
        neighbors = join_group_lookup(edges, frontier.distinct(), ["known"], "inner")
        candidates = owners.unionByName(
            project(neighbors, ["record_id", "owner"], steps=str(depth))
        )
        nearest = aggregate(candidates, ["record_id"], best="min(struct(steps, owner))")
        owners = materialize(nearest.select("record_id", "best.*"))
        if owners.filter(f"steps = {depth}").isEmpty():
            return owners.drop("steps")
