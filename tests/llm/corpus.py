"""Small test corpora. All texts, pages and labels are synthetic."""

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortstats.llm.queries import get_equivalent_sql
from cohortstats.llm.tables import SCHEMAS
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_dataframe,
    run_sql,
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = """
    text_hash block size spans fingerprint words lines score kept start offset weight toxic training
    content payload _row _id _copies _lane odd.name
""".split()


def generate_text(seed: int, num_words: int, line_words: int = 12) -> str:
    """Generate synthetic sentences. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    syllables = [a + b for a in "bdfgklmnprstvz" for b in "aeiouäé"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    lines = (words[i : i + line_words] for i in range(0, num_words, line_words))
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


PASSAGE = generate_text(1000, 60)

# Ids are unique and non-null, but unsorted. Texts cover a wide range of edge cases.
EDGE_CASE_TEXTS = [
    (7, None),
    (3, ""),
    (4, " \t\r\n\x0b\x0c"),
    (-5, "one"),
    (2**40, PASSAGE),
    (11, PASSAGE),
    (12, PASSAGE.upper()),
    (13, f"{generate_text(1, 30)}\n{PASSAGE}\n\n{generate_text(2, 30)}\n{PASSAGE}"),
    (10, f"{generate_text(3, 5)} {PASSAGE[40:200]}"),
    (14, PASSAGE.replace("\n", "\r\n")),
    (15, "echo " * 300),
    (16, "echo " * 20),
    (17, "x" * 5000),
    (18, "\x00" * 70),
    (19, "\x00" * 55 + "!"),
    (
        20,
        "İSTANBUL Straße\u00a0nicht\u2003getrennt 😀😀 漢字 e\u0301 \x1c <|endoftext|> "
        * 4,
    ),
    (21, "a  <|endoftext|> b \u00a0c \n\n d's  'll   \u3000 e\t f "),
    (22, "# $ % & | < > * " * 10),
    (23, generate_text(4, 30_000)),
    (24, "same\nsame\n\n  same\nsame\nsame\n"),
    *((100 + seed, generate_text(seed, 20 + 7 * seed)) for seed in range(5, 30)),
]

# Null ids, duplicate rows, and different texts with the same id.
EDGE_CASE_IDS = [
    (None, PASSAGE),
    (None, None),
    (11, PASSAGE),
    (11, generate_text(31, 40)),
    (None, generate_text(32, 40)),
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition DataFrame from ``doc_id, text`` rows, adding conflicting columns."""
    df = create_dataframe(spark, rows, "doc_id bigint, text string")
    source_expr = "CASE pmod(doc_id, 4) WHEN 0 THEN NULL WHEN 1 THEN 'Web' ELSE 'books' END AS source"
    return df.selectExpr(
        "*", source_expr, *(f"'x' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def assert_query_matches_sql(
    query: Callable, spark: SparkSession, data_dir: str
) -> None:
    """Assert that a query returns the same result as its equivalent SQL run in DuckDB."""
    result, (expected_columns, expected_rows) = query(spark, data_dir), run_sql(
        data_dir, get_equivalent_sql(query)
    )
    assert expected_rows and result.columns == expected_columns
    assert_same_rows(result, expected_rows)


def write_corpus(folder: Path, **tables) -> str:
    """Write the corpus tables to Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
