"""Coverage and deficit analyses for water, sewer and refuse services."""

from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import (
    HOUSEHOLD_HEADS,
    HOUSEHOLDS,
    INCOME,
    MEAN_INCOME,
    SANITATION,
    SERVICES,
    get_source_variables,
)
from recenso.functions.arithmetic import all_positive, safe_divide, cast_to_decimal
from recenso.model.census import Census
from recenso.model.indicators import sewer_share
from recenso.operators.grouping import aggregate
from recenso.operators.joins import join_lookup
from recenso.operators.ordered import running_sums, value_ranks
from recenso.session import materialize


def service_coverage_urban_rural(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Compute household coverage of each service by municipality and zone (urban, rural or unclassified).

    Sectors with a suppressed count for a service are also excluded from that service's denominator.
    """
    zone_expr = "IF(lower(trim(situacao)) IN ('urbana', 'rural'), lower(trim(situacao)), 'desconhecida') AS zone"
    sectors = (
        Census(spark, staging_dir)
        .profile(SANITATION)
        .filter(f"{HOUSEHOLDS} > 0")
        .selectExpr("*", zone_expr)
    )
    service_columns = [variable.name for variable in get_source_variables(SERVICES)]
    service_counts = sectors.unpivot(
        ["cd_municipio", "zone", HOUSEHOLDS], service_columns, "service", "served"
    )
    totals = aggregate(
        service_counts.filter("served IS NOT NULL"),
        ["cd_municipio", "zone", "service"],
        qtd_setores="count(*)",
        households=f"try_sum({HOUSEHOLDS})",
        service_households="try_sum(served)",
    )
    return totals.selectExpr(
        "*", f"{safe_divide('service_households', 'households')} AS share"
    )


def services_by_income_decile(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Compute service coverage by national household-weighted decile of sector income; decile 1 is the poorest.

    Decile boundaries are exact. Sectors with equal income share a decile, and no sector is split.
    """
    service_columns = {
        "water": "agua_rede_geral",
        "sewer": "esgoto_rede_geral",
        "refuse": "lixo_coletado_servico",
    }
    agg_exprs = {}
    for service, column in service_columns.items():
        agg_exprs[f"{service}_served"] = f"sum(double({column}))"
        agg_exprs[f"{service}_counted"] = (
            f"sum(IF({column} IS NULL, 0, double({HOUSEHOLDS})))"
        )
    sectors = (
        Census(spark, staging_dir)
        .profile(INCOME, SANITATION)
        .filter(all_positive(HOUSEHOLDS, MEAN_INCOME))
    )
    incomes = aggregate(
        sectors,
        [MEAN_INCOME],
        sectors="count(*)",
        homes=f"sum({cast_to_decimal(HOUSEHOLDS)})",
        **agg_exprs,
    )
    ranked = running_sums(incomes, [], [MEAN_INCOME], ["homes"])
    return aggregate(
        ranked.selectExpr(
            "*", "int(1 + (10 * homes_before) DIV homes_total) AS decile"
        ),
        ["decile"],
        qtd_setores="sum(sectors)",
        households="try_cast(sum(homes) AS bigint)",
        min_income=f"min({MEAN_INCOME})",
        max_income=f"max({MEAN_INCOME})",
        **{
            f"{service}_share": safe_divide(
                f"sum({service}_served)", f"sum({service}_counted)"
            )
            for service in service_columns
        },
    )


def sewer_deficit_priority(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Rank neighbourhoods by households without a sewer and return the fewest covering half of each state's total."""
    census = Census(spark, staging_dir)
    sectors = census.profile(SANITATION).filter(
        f"esgoto_rede_geral >= 0 AND {HOUSEHOLDS} > esgoto_rede_geral"
    )
    neighbourhoods = aggregate(
        sectors,
        ["cd_municipio", "id_bairro"],
        unserved=f"sum({cast_to_decimal(f'{HOUSEHOLDS} - esgoto_rede_geral')})",
    )
    neighbourhoods_with_state = census.with_names(neighbourhoods, ["cd_uf"]).selectExpr(
        "*", "1L AS place"
    )
    ranked = running_sums(
        neighbourhoods_with_state,
        ["cd_uf"],
        ["unserved DESC", "cd_municipio", "id_bairro"],
        ["place", "unserved"],
    )
    return ranked.filter("2 * unserved_before < unserved_total").selectExpr(
        "cd_uf",
        "place_before + 1 AS ranking",
        "cd_municipio",
        "id_bairro",
        "try_cast(unserved AS bigint) AS deficit",
        f"{safe_divide('unserved_before + unserved', 'unserved_total')} AS cumulative_share",
    )


def sewer_segregation(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Compute Duncan's dissimilarity index between households with and without a sewer in each municipality.

    The index is 0 if all sectors have the same coverage, and 1 if each is fully served or fully unserved,
    in which case targeted works can eliminate the deficit. It is null if either group is empty.
    """
    sectors = (
        Census(spark, staging_dir)
        .profile(SANITATION)
        .filter(f"esgoto_rede_geral BETWEEN 0 AND {HOUSEHOLDS}")
    )
    count_exprs = [
        "double(esgoto_rede_geral) AS served",
        f"double({HOUSEHOLDS} - esgoto_rede_geral) AS unserved",
    ]
    sectors = materialize(
        sectors.filter(f"{HOUSEHOLDS} > 0").selectExpr("cd_municipio", *count_exprs)
    )
    totals = aggregate(
        sectors,
        ["cd_municipio"],
        all_served="sum(served)",
        all_unserved="sum(unserved)",
    )
    return aggregate(
        join_lookup(sectors, totals, ["cd_municipio"], "left"),
        ["cd_municipio"],
        qtd_setores="count(*)",
        unserved_share="sum(unserved) / sum(served + unserved)",
        dissimilarity=f"sum(abs({safe_divide('served', 'all_served')} - {safe_divide('unserved', 'all_unserved')})) / 2",
    )


def sanitation_income_correlation(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations of sector income and sewer coverage per municipality.

    Both are null with fewer than three sectors, or when either variable is constant.
    """
    sectors = Census(spark, staging_dir).profile(INCOME, SANITATION)
    sectors = materialize(
        sectors.filter(all_positive(HOUSEHOLDS, HOUSEHOLD_HEADS, MEAN_INCOME))
        .filter("esgoto_rede_geral IS NOT NULL")
        .selectExpr(
            "cd_municipio", f"{MEAN_INCOME} AS income", f"{sewer_share()} AS coverage"
        )
    )
    # Rank both variables in one pass over their distinct values. Ties get their average rank.
    unpivoted = sectors.unpivot("cd_municipio", None, "variable", "value")
    ranks = value_ranks(unpivoted, ["cd_municipio", "variable"], "value")
    for variable in ("income", "coverage"):
        variable_ranks = ranks.filter(f"variable = '{variable}'").selectExpr(
            "cd_municipio",
            f"value AS {variable}",
            f"(first_rank + last_rank) / 2 AS {variable}_rank",
        )
        sectors = join_lookup(
            sectors, variable_ranks, ["cd_municipio", variable], "left"
        )

    def build_correlation_expr(x: str, y: str) -> str:
        is_defined = f"count(*) >= 3 AND min({x}) < max({x}) AND min({y}) < max({y})"
        return f"IF({is_defined}, {safe_divide(f'covar_pop({x}, {y})', f'stddev_pop({x}) * stddev_pop({y})')}, NULL)"

    return aggregate(
        sectors,
        ["cd_municipio"],
        qtd_setores="count(*)",
        pearson=build_correlation_expr("income", "coverage"),
        spearman=build_correlation_expr("income_rank", "coverage_rank"),
    )
