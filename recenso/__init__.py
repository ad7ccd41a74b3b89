"""Small-area census analytics on Spark. Each job is a function that takes a SparkSession and an input directory."""

from recenso.plans.analysis.income import (
    approx_income_quantiles,
    clipped_income_baseline,
    income_gini,
    income_variance_decomposition,
    missing_income_imputation,
)
from recenso.plans.analysis.population import (
    age_structure,
    illiteracy_by_age,
    smoothed_illiteracy,
)
from recenso.plans.analysis.services import (
    sanitation_income_correlation,
    service_coverage_urban_rural,
    services_by_income_decile,
    sewer_deficit_priority,
    sewer_segregation,
)
from recenso.plans.analysis.territory import (
    approx_distinct_territories,
    comparable_areas,
    territory_rollup,
)
from recenso.plans.analysis.vulnerability import (
    sector_vulnerability_ranking,
    vulnerability_rank_stability,
)
from recenso.plans.learning.estimates import income_prediction, sewer_gap_classifier
from recenso.plans.learning.neighbourhoods import (
    similar_neighbourhoods,
    vulnerability_pca,
)
from recenso.plans.learning.typology import sector_typology
from recenso.plans.load.municipal import (
    dim_bairro,
    dim_municipio,
    dim_regional,
    dim_setor,
    fact_alfabetizacao,
    fact_populacao,
    fact_renda,
    fact_saneamento,
    model_load,
)
from recenso.plans.load.national import (
    csv_report_sink,
    model_quarantine,
    national_sectors,
    sector_profile,
)
from recenso.plans.load.refresh import full_refresh, guarded_reload, national_refresh
from recenso.plans.load.staging import staging_load
from recenso.plans.quality.audits import (
    cross_file_consistency,
    income_outlier_sectors,
    indicator_coverage,
    neighbourhood_identity_audit,
    territory_name_conflicts,
)
from recenso.plans.quality.cells import (
    dictionary_projection,
    parse_failure_audit,
    withheld_cell_exposure,
)
from recenso.plans.quality.constraint_checks import (
    check_foreign_key,
    check_not_null,
    check_primary_key,
    check_row_predicate,
    load_readiness,
    sector_key_repairs,
)
from recenso.plans.quality.load_checks import (
    model_row_counts,
    sectors_missing_data,
    staging_row_counts,
)
from recenso.plans.quality.reconciliation import report_reconciliation
from recenso.plans.reports.files import named_report_files
from recenso.plans.reports.municipal import (
    densest_neighbourhoods,
    income_inequality,
    population_by_regional,
    sanitation_vs_income,
    vulnerability_index,
)
from recenso.plans.reports.national import (
    national_densest_neighbourhoods,
    national_income_inequality,
    national_population_by_regional,
    national_sanitation_vs_income,
    national_vulnerability_index,
)
from recenso.plans.updates.deliveries import (
    csv_text_scan,
    delivery_intake,
    delivery_merge,
    zip_csv_scan,
)
from recenso.plans.updates.income import (
    income_revision_history,
    income_revision_upsert,
    incremental_vulnerability_refresh,
    vulnerability_as_of,
)
from recenso.plans.updates.national import delivery_refresh
from recenso.streaming.deliveries import stream_delivery_ingest
from recenso.streaming.population import stream_population_totals
from recenso.streaming.revisions import stream_current_income, stream_revision_activity

__all__ = [
    "age_structure",
    "approx_distinct_territories",
    "approx_income_quantiles",
    "check_foreign_key",
    "check_not_null",
    "check_primary_key",
    "check_row_predicate",
    "clipped_income_baseline",
    "comparable_areas",
    "cross_file_consistency",
    "csv_report_sink",
    "csv_text_scan",
    "delivery_intake",
    "delivery_merge",
    "delivery_refresh",
    "densest_neighbourhoods",
    "dictionary_projection",
    "dim_bairro",
    "dim_municipio",
    "dim_regional",
    "dim_setor",
    "fact_alfabetizacao",
    "fact_populacao",
    "fact_renda",
    "fact_saneamento",
    "full_refresh",
    "guarded_reload",
    "illiteracy_by_age",
    "income_gini",
    "income_inequality",
    "income_outlier_sectors",
    "income_prediction",
    "income_revision_history",
    "income_revision_upsert",
    "income_variance_decomposition",
    "incremental_vulnerability_refresh",
    "indicator_coverage",
    "load_readiness",
    "missing_income_imputation",
    "model_load",
    "model_quarantine",
    "model_row_counts",
    "named_report_files",
    "national_densest_neighbourhoods",
    "national_income_inequality",
    "national_population_by_regional",
    "national_refresh",
    "national_sanitation_vs_income",
    "national_sectors",
    "national_vulnerability_index",
    "neighbourhood_identity_audit",
    "parse_failure_audit",
    "population_by_regional",
    "report_reconciliation",
    "sanitation_income_correlation",
    "sanitation_vs_income",
    "sector_key_repairs",
    "sector_profile",
    "sector_typology",
    "sector_vulnerability_ranking",
    "sectors_missing_data",
    "service_coverage_urban_rural",
    "services_by_income_decile",
    "sewer_deficit_priority",
    "sewer_gap_classifier",
    "sewer_segregation",
    "similar_neighbourhoods",
    "smoothed_illiteracy",
    "staging_load",
    "staging_row_counts",
    "stream_current_income",
    "stream_delivery_ingest",
    "stream_population_totals",
    "stream_revision_activity",
    "territory_name_conflicts",
    "territory_rollup",
    "vulnerability_as_of",
    "vulnerability_index",
    "vulnerability_pca",
    "vulnerability_rank_stability",
    "withheld_cell_exposure",
    "zip_csv_scan",
]
