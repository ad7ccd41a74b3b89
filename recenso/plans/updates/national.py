"""Propagate re-issued source files to the national tables and reports."""

from pyspark.sql import DataFrame, SparkSession

from recenso.model.census import Census
from recenso.model.territory import NAME_COLUMNS, LOCATION_KEY
from recenso.operators.joins import KeyBloomFilter
from recenso.plans.load.national import PROFILE_TABLE, sector_profile
from recenso.plans.load.refresh import national_refresh
from recenso.plans.load.staging import REQUIRED_COLUMNS
from recenso.plans.updates.deliveries import delivery_merge
from recenso.session import materialize, new_output_path
from recenso.sources.exports import Export
from recenso.sources.tables import read_table

CHANGES_EXPORT = Export("changed_sectors", ("cd_setor",))


def delivery_refresh(
    spark: SparkSession,
    staging_dir: str,
    delivery_dir: str | None = None,
    warehouse: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the deliveries with staging, rebuild the national outputs from the result and return the changed sectors.

    The merged tables, the model and its quarantined rows are written to `warehouse`. The five reports,
    the rejected deliveries and the list of changes are written to `output_dir`. The input staging
    tables are not modified, so the job is idempotent.
    """
    warehouse = warehouse or new_output_path(spark)
    output_dir = output_dir or new_output_path(spark)
    schema = sector_profile(spark, staging_dir).schema
    merge_actions_df = delivery_merge(
        spark, staging_dir, delivery_dir, warehouse, output_dir
    )
    national_refresh(spark, warehouse, warehouse, output_dir)
    after_df = read_table(spark, warehouse, PROFILE_TABLE, schema.toDDL()).select(
        *schema.names
    )

    # Apart from names, a sector's profile depends only on its own rows, so only delivered or renamed sectors can differ.
    delivered_keys_df = merge_actions_df.filter(
        merge_actions_df.tabela.isin(*REQUIRED_COLUMNS)
    ).select("cd_setor")
    affected_keys_df = materialize(
        delivered_keys_df.union(
            _find_renamed_sectors(Census(spark, staging_dir), after_df)
        )
    )
    bloom_filter = KeyBloomFilter(affected_keys_df, "cd_setor")
    before_df = sector_profile(spark, staging_dir, bloom_filter)
    changes_df = materialize(
        diff_profiles(before_df, bloom_filter.candidates(after_df, "cd_setor"))
    )
    changed_columns_expr = "array_join(changed_columns, ' ') AS changed_columns"
    CHANGES_EXPORT.write(
        changes_df.selectExpr("* EXCEPT (changed_columns)", changed_columns_expr),
        output_dir,
    )
    return changes_df


def _find_renamed_sectors(census: Census, profile: DataFrame) -> DataFrame:
    """Return the codes of sectors whose location names differ between `profile` and `census`.

    Uses a Bloom filter, so the result may include false positives.
    """
    names_expr = f"struct({', '.join(NAME_COLUMNS)})"
    location_hash_expr = f"xxhash64({', '.join(LOCATION_KEY)}) AS place"
    locations_df = census.with_names(
        profile.selectExpr(*LOCATION_KEY, f"{names_expr} AS names").distinct(),
        NAME_COLUMNS,
    )
    bloom_filter = KeyBloomFilter(
        materialize(
            locations_df.filter(f"NOT names <=> {names_expr}").selectExpr(
                location_hash_expr
            )
        ),
        "place",
    )
    return bloom_filter.candidates(
        profile.selectExpr("cd_setor", location_hash_expr), "place"
    ).select("cd_setor")


def diff_profiles(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the sectors 'added', 'removed' or 'changed' between two profiles, with the columns that differ."""
    joined_df = before_df.selectExpr("cd_setor", "struct(*) AS old").join(
        after_df.selectExpr("cd_setor", "struct(*) AS new"), "cd_setor", "full"
    )
    column_diffs_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in sorted(before_df.columns)
    )
    return joined_df.filter("NOT old <=> new").selectExpr(
        "cd_setor",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        f"IF(old IS NULL OR new IS NULL, array(), array_compact(array({column_diffs_sql}))) AS changed_columns",
        "old.cd_municipio AS municipio_before",
        "new.cd_municipio AS municipio_after",
    )
