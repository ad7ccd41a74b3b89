"""Helpers for building small test corpora. All texts are synthetic."""

import random
import zlib
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recenso.session import summary_frame

SYLLABLES = "ba be ci do fu ga hé ki lo mu na ñe pi ro su ta ve wo xi zü".split()
# Column names used by the operators, for testing name collisions.
CLASHING_COLUMNS = (
    "row document node score words kept start end length offset ids piece fingerprint component_id shard draw "
    "place bytes masked assign hex signals settled n_tokens sequence_id digest usable label_0"
).split()


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate random pseudo-words, grouped into sentences and paragraphs."""
    parts = []
    while num_words > 0:
        length = min(num_words, rng.randrange(6, 18))
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randrange(1, 5)))
            for _ in range(length)
        )
        parts += [sentence.capitalize(), rng.choice([". ", ". ", ", ", ".\n"])]
        num_words -= length
    return "".join(parts[:-1]) + "."


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long texts, duplicates, an id with two texts, and null ids."""
    rng = random.Random(1)
    duplicate_row = (905, generate_prose(rng, 40))
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, generate_prose(rng, 70_000)),
        (
            904,
            "ÉCOLE İ ΟΔΟΣ \N{KELVIN SIGN} a\xa0b \U0001f3d8\U0001f3d8 nul\x00l <|endoftext|> 漢字  x",
        ),
        duplicate_row,
        duplicate_row,
        (906, generate_prose(rng, 30)),
        (906, generate_prose(rng, 31)),
        (None, generate_prose(rng, 20)),
        (None, generate_prose(rng, 21)),
        (-7, "One"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], add_clashing_columns: bool = True
) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame, by default with extra columns to test name collisions."""
    docs = summary_frame(spark, list(rows), "doc_id long, text string").repartition(3)
    return (
        docs.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})
        if add_clashing_columns
        else docs
    )


def read_table_rows(base_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(base_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def is_held_out(doc_id: int | None, num_folds: int) -> bool:
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % num_folds == 0


def connected_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node id in each node's connected component."""
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return list(map(min, components))
