"""Joins that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenso.session import materialize

BROADCAST_LIMIT_BYTES = 32 * 2**20
TILE_ROWS = 1000
FILTER_KEYS_PER_WORD = 5
FILTER_MAX_WORDS = 2**21


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join `rows` to a `lookup` that has one row per key and the same key types.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides come directly
    from a shuffle and nothing downstream relies on the join's partitioning. A plain join to an aggregate
    on the same keys meets neither condition, so this joins on a temporary hash and struct of the keys.
    If the lookup turns out to be small, Spark broadcasts it instead.
    """
    keys_sql = ", ".join(keys)
    join_key_exprs = [
        f"xxhash64({keys_sql}) AS _key_hash",
        f"struct({keys_sql}) AS _key",
    ]
    value_cols = [column for column in lookup.columns if column not in keys]
    joined = rows.selectExpr("*", *join_key_exprs).join(
        lookup.selectExpr(*value_cols, *join_key_exprs), ["_key_hash", "_key"], how
    )
    return joined.drop("_key_hash", "_key")


def left_join_tables(
    rows: DataFrame, tables: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left-join tables that, like `rows`, have at most one row per key.

    Tables that were grouped by the key are already co-partitioned, so the sort-merge joins need no
    further shuffle. None of the tables is ever broadcast.
    """
    return reduce(
        lambda joined, table: joined.join(table.hint("merge"), key, "left"),
        tables,
        rows,
    )


class KeyBloomFilter:
    """A Bloom filter on the `key` column, used to drop unmatched rows before a join's shuffle.

    Each key sets four bits of one 64-bit word, and only the words are broadcast. The word count is
    capped; beyond the cap the false positive rate rises, but the subsequent join remains exact.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        self._size = min(keys_df.count() // FILTER_KEYS_PER_WORD + 1, FILTER_MAX_WORDS)
        words = keys_df.selectExpr(
            self._word(key), f"{self._mask(key)} AS _mask"
        ).groupBy("_word")
        self._words = F.broadcast(
            materialize(words.agg(F.bit_or("_mask").alias("_bits")))
        )

    def candidates(self, rows: DataFrame, key: str) -> DataFrame:
        """Return rows whose `key` may be in the filter (false positive rate of about 1%). Key types must match."""
        return self._sifted(rows, key, True)

    def others(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows excluded from `candidates`."""
        return self._sifted(rows, key, False)

    def _sifted(self, rows: DataFrame, key: str, keep_matches: bool) -> DataFrame:
        joined = rows.selectExpr(
            "*", self._word(key), f"{self._mask(key)} AS _mask"
        ).join(self._words, "_word", "left")
        return joined.filter(
            f"((coalesce(_bits, 0) & _mask) = _mask) = {keep_matches}"
        ).drop("_word", "_mask", "_bits")

    def _word(self, key: str) -> str:
        return f"shiftrightunsigned(xxhash64({key}), 24) % {self._size} AS _word"

    @staticmethod
    def _mask(key: str) -> str:
        return " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )


def tiled_left_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many left join, salting skewed keys on both sides.

    AQE detects skew by input size, so it would leave a key's whole Cartesian product to one task. Instead, each
    side's rows for a key are salted into blocks of about `tile_rows`, and each pair of blocks is joined as a tile.
    """
    left, right = (
        materialize(side.withColumn("_row", F.monotonically_increasing_id()))
        for side in (left, right)
    )
    tagged_keys = left.selectExpr(key, "true AS on_left").union(
        right.selectExpr(key, "false")
    )
    block_counts = tagged_keys.groupBy(key).agg(
        F.expr(f"count_if(on_left) DIV {tile_rows} + 1 AS _left_blocks"),
        F.expr(f"count_if(NOT on_left) DIV {tile_rows} + 1 AS _right_blocks"),
    )
    skewed_keys = broadcast_if_small(
        materialize(block_counts.filter("_left_blocks * _right_blocks > 1"))
    )
    # An explicit partition count prevents AQE from coalescing the tiles.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(rows: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salted_df = join_lookup(rows, skewed_keys, [key], "left").selectExpr(
            *rows.drop("_row").columns,
            f"pmod(xxhash64(_row), coalesce({salt_col}_blocks, 1)) AS {salt_col}",
            f"explode(sequence(0, coalesce({other_salt_col}_blocks, 1) - 1)) AS {other_salt_col}",
            f"coalesce({other_salt_col}_blocks, 1) AS {other_salt_col}_blocks",
        )
        return salted_df.repartition(num_partitions, key, "_left", "_right")

    joined = add_salt(left, "_left", "_right").join(
        add_salt(right, "_right", "_left"), [key, "_left", "_right"], "left"
    )
    # A key with several right blocks always has matches, so drop unmatched rows caused by an empty block.
    filtered = joined.filter("_right_blocks = 1 OR _left_blocks IS NOT NULL")
    return filtered.drop("_left", "_right", "_left_blocks", "_right_blocks")


def within_broadcast_limit(columns: Sequence[str]) -> str:
    """Return a SQL aggregate that checks whether these code or numeric columns are small enough to broadcast."""
    row_bytes = (
        f"octet_length(concat_ws('', {', '.join(columns)})) + {16 * (len(columns) + 1)}"
    )
    return f"coalesce(sum({row_bytes}), 0) <= {BROADCAST_LIMIT_BYTES}"


def fits_broadcast(rows: DataFrame) -> bool:
    return rows.selectExpr(within_broadcast_limit(rows.columns)).first()[0]


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if the measured size allows, else a sort-merge join, regardless of Spark's estimate."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows.hint("merge")


def apply_join_hint(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Apply the same hint as `broadcast_if_small`, using an already known size."""
    return rows.hint("broadcast" if size_bytes <= BROADCAST_LIMIT_BYTES else "merge")


def with_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the values of a single-row global aggregate as literal columns, avoiding a join."""
    totals_row = totals.first()
    return rows.withColumns(
        {
            field.name: F.lit(totals_row[field.name]).cast(field.dataType)
            for field in totals.schema
        }
    )
