"""Reconcile the neighbourhood reports by counting excluded and incomplete sectors by reason."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import (
    HOUSEHOLD_HEADS,
    HOUSEHOLDS,
    INCOME,
    INDICATORS,
    LITERACY,
    MEAN_INCOME,
    SANITATION,
    Table,
)
from recenso.functions.arithmetic import all_positive, cast_to_decimal
from recenso.model.census import Census
from recenso.model.indicators import presence_flag
from recenso.model.territory import LOCATION_KEY
from recenso.operators.grouping import aggregate
from recenso.plans.reports.measures import (
    NEIGHBOURHOOD_KEY,
    SANITATION_MIN_HOUSEHOLDS,
    VULNERABILITY_MIN_HOUSEHOLDS,
)


class _ReportRequirements(NamedTuple):
    """A report's inclusion criteria: rows in `tables` and `positive` measures above zero. Measures in `reads` may be null."""

    tables: Sequence[Table]
    positive: Sequence[str]
    reads: Sequence[str] = ()
    min_households: int | None = None

    def outcome(self) -> str:
        """Return a SQL expression that classifies a sector, ignoring the neighbourhood's household threshold."""
        return f"""CASE
            WHEN NOT ({" AND ".join(map(presence_flag, self.tables))}) THEN 'no_row'
            WHEN ({all_positive(*self.positive)}) IS NOT TRUE THEN 'filtered'
            WHEN {" OR ".join(f"{measure} IS NULL" for measure in self.reads) or "false"} THEN 'partial'
            ELSE 'complete' END"""


_REPORT_REQUIREMENTS = {
    "national_income_inequality": _ReportRequirements(
        [INCOME], [HOUSEHOLD_HEADS, MEAN_INCOME, "renda_mediana_responsavel"]
    ),
    "national_sanitation_vs_income": _ReportRequirements(
        [INCOME, SANITATION],
        [HOUSEHOLD_HEADS, HOUSEHOLDS],
        [MEAN_INCOME, "esgoto_rede_geral"],
        SANITATION_MIN_HOUSEHOLDS,
    ),
    "national_vulnerability_index": _ReportRequirements(
        [INCOME, SANITATION, LITERACY],
        [HOUSEHOLD_HEADS, HOUSEHOLDS],
        [
            MEAN_INCOME,
            "esgoto_rede_geral",
            "alf_15mais_sabe_ler",
            "alf_15mais_nao_sabe_ler",
        ],
        VULNERABILITY_MIN_HOUSEHOLDS,
    ),
}


def report_reconciliation(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Count sectors and residents by municipality and outcome for the income, sanitation and vulnerability reports.

    The first matching outcome applies: 'no_row' if a required indicator row is missing, 'filtered' if a
    required measure is null or not positive, 'small_group' if the neighbourhood has too few households,
    'partial' if the sector is included with a null measure, otherwise 'complete'.
    """
    census = Census(spark, staging_dir)
    outcome_exprs = [
        f"'{name}', {rules.min_households or 'NULL'}, {rules.outcome()}"
        for name, rules in _REPORT_REQUIREMENTS.items()
    ]
    outcome_columns = ["report", "minimum", "outcome"]
    is_eligible = "outcome IN ('partial', 'complete')"
    sectors = census.profile(*INDICATORS).selectExpr(
        *LOCATION_KEY,
        "pop_total",
        HOUSEHOLDS,
        f"stack({len(outcome_exprs)}, {', '.join(outcome_exprs)}) AS ({', '.join(outcome_columns)})",
    )
    metric_exprs = {
        "sectors": "1",
        "residents": cast_to_decimal("pop_total"),
        "households": f"IF({is_eligible}, double({HOUSEHOLDS}), 0)",
    }
    location_totals = aggregate(
        sectors,
        [*LOCATION_KEY, *outcome_columns],
        **{name: f"sum({expr})" for name, expr in metric_exprs.items()},
    )
    totals_with_names = census.with_names(location_totals, ["nm_bairro"])
    neighbourhood_totals = aggregate(
        totals_with_names,
        [*NEIGHBOURHOOD_KEY, *outcome_columns],
        **{name: f"sum({name})" for name in metric_exprs},
    )

    # Window partitions are small: after aggregation, a neighbourhood has at most one row per report and outcome.
    is_below_minimum = f"sum(households) OVER (PARTITION BY {', '.join(NEIGHBOURHOOD_KEY)}, report) < minimum"
    classified_df = neighbourhood_totals.selectExpr(
        "* EXCEPT (outcome)",
        f"IF({is_eligible} AND {is_below_minimum}, 'small_group', outcome) AS outcome",
    )
    return aggregate(
        classified_df,
        ["cd_municipio", "report", "outcome"],
        qtd_setores="sum(sectors)",
        pop_total="try_cast(sum(residents) AS bigint)",
    )
