"""Synthetic test documents and a brute-force reference implementation of clustering."""

import random
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.scratch import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sé",
    "vo",
    "nix",
    "bar",
    "ül",
    "po",
    "zed",
)
_INTERNAL_COLUMN_NAMES = (
    "id content bytes bucket size count rank key hash line line_no high low position offset score shard cell quality "
    "n_links kept n_lines probability sampled topic n_tokens tokens ids host rule verdict licenses message calls json"
).split()


def words(seed: int, n_words: int) -> list[str]:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with a period after every ninth word."""
    return " ".join(
        word + "." * (i % 9 == 8) for i, word in enumerate(words(seed, n_words))
    )


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame, with sequential IDs from 0 unless `ids` is given."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operator output and intermediate columns, plus an unsortable map column."""
    unsortable_col = F.create_map(F.lit(1), F.lit(2))
    return df.withColumns(
        {name: F.lit("mine") for name in _INTERNAL_COLUMN_NAMES}
        | {"a.map": unsortable_col}
    )


def collect_by_key(df: DataFrame, key_column: str, *value_columns: str) -> dict:
    """Collect a dict mapping each key to a tuple of column values, asserting that keys are unique."""
    rows = df.select(key_column, *value_columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def brute_force_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> dict[int, tuple[int, int]]:
    """Return each node's component ID (its smallest reachable node) and degree by checking all pairs."""
    component_ids, degrees = list(range(n_nodes)), [0] * n_nodes
    for left, right in combinations(range(n_nodes), 2):
        if has_edge(left, right):
            degrees[left] += 1
            degrees[right] += 1
            min_label, max_label = sorted((component_ids[left], component_ids[right]))
            if min_label != max_label:
                component_ids = [
                    min_label if label == max_label else label
                    for label in component_ids
                ]
    return dict(enumerate(zip(component_ids, degrees)))
