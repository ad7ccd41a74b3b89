"""Build the census model from a staging directory. `Census.profile` is the entry point for most jobs."""

from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recenso.catalog import TERRITORY, Source, Table
from recenso.functions.text import is_non_empty, quote_literal
from recenso.model.indicators import presence_flag, deduplicate_indicator
from recenso.model.territory import validate_sectors, select_territory_rows, with_names
from recenso.operators.joins import (
    KeyBloomFilter,
    join_lookup,
    broadcast_if_small,
    left_join_tables,
)
from recenso.session import run_concurrently, materialize
from recenso.sources.tables import read_source

# A sector code is prefixed with its municipality code.
PREFIX_DIGITS = 7
# Maximum number of prefixes to inline for Parquet predicate pushdown. Larger sets use a semi join.
LISTED_PREFIXES = 32


class Census:
    """Staged census data for one municipality, or for the whole country if none is given."""

    def __init__(
        self, spark: SparkSession, staging_dir: str, municipality: str | None = None
    ):
        self.spark = spark
        self.staging_dir = staging_dir
        self.municipality = municipality
        territory_df = select_territory_rows(
            read_source(spark, staging_dir, TERRITORY), municipality
        )
        # Every job reads the territory several times, so materialize a municipality's rows to scan the national file once.
        self.territory = (
            territory_df if municipality is None else materialize(territory_df)
        )
        self._cut = self._prefix_filter()

    @cached_property
    def sector_codes(self) -> DataFrame:
        """All non-empty sector codes in the territory, including duplicates and invalid sectors."""
        return self.territory.filter(is_non_empty("cd_setor")).select("cd_setor")

    def _prefix_filter(self) -> Callable[[DataFrame], DataFrame]:
        if self.municipality is None:
            return lambda df: df.filter(is_non_empty("cd_setor"))
        prefix_expr = f"left(cd_setor, {PREFIX_DIGITS}) AS _prefix"
        prefixes = self.sector_codes.selectExpr(prefix_expr).distinct()
        predicates = [
            f"startswith(cd_setor, {quote_literal(row[0])})"
            for row in prefixes.take(LISTED_PREFIXES + 1)
        ]
        if len(predicates) <= LISTED_PREFIXES:
            return lambda df: df.filter(" OR ".join(sorted(predicates)) or "false")
        lookup_df = broadcast_if_small(prefixes)
        return lambda df: join_lookup(
            df.selectExpr("*", prefix_expr), lookup_df, ["_prefix"], "left_semi"
        ).drop("_prefix")

    def staged(self, source: Source) -> DataFrame:
        """Read a source's rows that have a sector code, filtered to the municipality's code prefixes if one is set.

        The prefix filter may keep a few extra rows, but it runs before parsing and scales to a municipality
        of any size. A misassigned code only pulls in the one municipality that its prefix refers to.
        """
        return self._cut(read_source(self.spark, self.staging_dir, source))

    def assessed(
        self, *indicators: Table, among: KeyBloomFilter | None = None
    ) -> DataFrame:
        """Return every sector code with its validation `fault` and the measures of the given indicators.

        A presence flag is true for an accepted row, false for conflicting rows and null if there is no row.
        Each table is shuffled once, by sector, and the joins reuse that partitioning. If `among` is given,
        sectors rejected by that Bloom filter are dropped before the shuffle.
        """

        def prefilter(df: DataFrame) -> DataFrame:
            return df if among is None else among.candidates(df, "cd_setor")

        def load_indicator(table: Table) -> DataFrame:
            return deduplicate_indicator(
                table, [prefilter(self.staged(source)) for source in table.sources]
            )

        indicator_dfs = run_concurrently(
            self.spark, [partial(load_indicator, table) for table in indicators]
        )
        return left_join_tables(
            validate_sectors(prefilter(self.territory)), indicator_dfs, "cd_setor"
        )

    def profile(
        self,
        *indicators: Table,
        names: Sequence[str] = (),
        among: KeyBloomFilter | None = None,
    ) -> DataFrame:
        """Return one row per valid sector with its codes, the given indicators and the territory `names`."""
        return self.with_names(
            filter_valid_sectors(self.assessed(*indicators, among=among), indicators),
            names,
        )

    def with_names(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Add territory name or state columns to `df`, which must contain the corresponding join keys."""
        return with_names(df, self.territory, names)


def filter_valid_sectors(
    assessed_df: DataFrame, indicators: Sequence[Table]
) -> DataFrame:
    """Keep the sectors with no validation fault. Conflicting and absent indicator rows both count as missing."""
    flags = {
        flag: F.expr(f"coalesce({flag}, false)")
        for flag in map(presence_flag, indicators)
    }
    return assessed_df.filter("fault IS NULL").drop("fault").withColumns(flags)
