"""Change feed of income revisions: sector rows upserted or deleted after the census.

Revisions can arrive late, duplicated or out of order, so publication time determines precedence.
"""

from pyspark.sql import DataFrame, SparkSession

from recenso.catalog import EARNINGS, get_source_variables
from recenso.functions.parsing import parse_variable
from recenso.functions.text import is_non_empty
from recenso.sources.tables import read_table, text_schema

REVISIONS_TABLE = "renda_revisoes"
REVISION_SCHEMA = (
    "id_revisao bigint, cd_setor string, operacao string, publicado_em timestamp, recebido_em timestamp, "
    + text_schema([variable.code for variable in get_source_variables(EARNINGS)])
)
# For each sector, the revision that sorts last by these columns takes precedence.
PUBLICATION_ORDER = ("publicado_em", "id_revisao")

# The reason a revision can't be applied to any sector; null if it is well-formed.
MALFORMED_REASON_EXPR = f"""CASE
    WHEN NOT coalesce({is_non_empty("cd_setor")}, false) THEN 'no_sector'
    WHEN publicado_em IS NULL THEN 'no_publication_time'
    WHEN NOT coalesce(operacao IN ('upsert', 'delete'), false) THEN 'unknown_operation' END"""


def read_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REVISIONS_TABLE, REVISION_SCHEMA)


def parse_revisions(revisions: DataFrame) -> DataFrame:
    """Drop malformed revisions from a table or stream, parse the measures and add a `withdrawn` flag."""
    return revisions.filter(f"{MALFORMED_REASON_EXPR} IS NULL").selectExpr(
        "cd_setor",
        *PUBLICATION_ORDER,
        "operacao = 'delete' AS withdrawn",
        *map(parse_variable, get_source_variables(EARNINGS)),
    )
