"""The strictly validated model of one municipality: eight tables, written only if all constraints pass."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import (
    DIMENSIONS,
    INDICATORS,
    MODEL,
    MUNICIPALITY,
    NEIGHBOURHOOD,
    REGIONAL,
    SECTOR,
    Source,
    Table,
)
from recenso.model import territory
from recenso.model.census import Census
from recenso.model.indicators import (
    count_indicator_rows,
    build_indicator_rows,
    presence_flag,
)
from recenso.operators.constraints import AuditResult, audit_tables
from recenso.operators.joins import join_lookup, left_join_tables, fits_broadcast
from recenso.session import run_concurrently, materialize
from recenso.sources.tables import as_declared, read_table, replace_tables

log = logging.getLogger(__name__)

_DIMENSION_BUILDERS = {
    MUNICIPALITY: territory.build_municipalities,
    REGIONAL: territory.build_regionals,
    NEIGHBOURHOOD: territory.build_neighbourhoods,
    SECTOR: territory.build_sector_listings,
}


class MunicipalModel:
    """Builds a municipality's model tables from staging without dropping invalid rows."""

    def __init__(self, spark: SparkSession, staging_dir: str, municipality: str):
        self._census = Census(spark, staging_dir, municipality)
        self._computed: dict[Table | Source, DataFrame] = {}
        self._codes = self._listed_codes()

    def rows(self, table: Table, may_repeat: bool = True) -> DataFrame:
        """Return a table's rows, including constraint violations. Pass `may_repeat=False` once keys are validated as unique."""
        if table in self._computed:
            return self._computed[table]
        if table in DIMENSIONS:
            return _DIMENSION_BUILDERS[table](self._census.territory).selectExpr(
                table.key, *table.values
            )
        return build_indicator_rows(
            table, list(map(self._own_rows, table.sources)), may_repeat
        )

    def outline(self, table: Table) -> DataFrame:
        """Return the data needed to count and validate a table: a dimension's rows, or an indicator's row count per key."""
        if table in DIMENSIONS:
            return self.rows(table)
        return count_indicator_rows(list(map(self._own_rows, table.sources)))

    def load(self, tables: Sequence[Table], warehouse: str) -> dict[str, AuditResult]:
        """Validate the tables, and replace them in the warehouse only if all of them pass and all can be written."""
        spark = self._census.spark
        # Validation and writing both read these, so materialize them to scan the national tables only once.
        sources = [
            source
            for table in tables
            if table in INDICATORS
            for source in table.sources
        ]
        datasets = [*(table for table in tables if table in DIMENSIONS), *sources]
        self._computed.update(
            zip(
                datasets,
                run_concurrently(
                    spark, [partial(self._compute, dataset) for dataset in datasets]
                ),
            )
        )
        audits = audit_tables(tables, self.outline)
        if all_audits_passed(audits):
            builders = {
                table.name: partial(
                    as_declared, self.rows(table, may_repeat=False), table
                )
                for table in tables
            }
            replace_tables(spark, warehouse, builders)
        else:
            violations = {
                name: result.violations
                for name, result in audits.items()
                if result.violations
            }
            log.error(
                "Nothing stored for %s. Rows that break a constraint: %s",
                self._census.municipality,
                violations,
            )
        return audits

    def _compute(self, dataset: Table | Source) -> DataFrame:
        return materialize(
            self.rows(dataset)
            if isinstance(dataset, Table)
            else self._own_rows(dataset)
        )

    def _listed_codes(self) -> DataFrame:
        codes = self._census.sector_codes
        return (
            codes.hint("broadcast")
            if fits_broadcast(codes)
            else codes.distinct().hint("merge")
        )

    def _own_rows(self, source: Source) -> DataFrame:
        if source in self._computed:
            return self._computed[source]
        return join_lookup(
            self._census.staged(source), self._codes, ["cd_setor"], "left_semi"
        )


def all_audits_passed(audits: Mapping[str, AuditResult]) -> bool:
    return not any(result.violations for result in audits.values())


def read_model(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """Read the eight warehouse tables, keyed by table name."""
    return {
        table.name: read_table(spark, warehouse, table.name, table.schema)
        for table in MODEL
    }


def register_views(spark: SparkSession, warehouse: str) -> None:
    """Register each of the eight warehouse tables as a temporary view of the same name."""
    for name, df in read_model(spark, warehouse).items():
        df.createOrReplaceTempView(name)


def build_sector_profile(model: Mapping[str, DataFrame]) -> DataFrame:
    """Join the warehouse tables into one row per sector, with the columns used by the reports."""
    locations = join_lookup(
        model[NEIGHBOURHOOD.name], model[REGIONAL.name], [REGIONAL.key]
    )
    indicators = [
        model[table.name].selectExpr("*", f"true AS {presence_flag(table)}")
        for table in INDICATORS
    ]
    sectors = left_join_tables(model[SECTOR.name], indicators, SECTOR.key).fillna(
        False, list(map(presence_flag, INDICATORS))
    )
    return join_lookup(sectors, locations, [NEIGHBOURHOOD.key])
