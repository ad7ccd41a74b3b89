"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory containing the labels and
the benchmark, and processes the full output of the previous stage. Every stage except the last preserves
its input columns, whatever their names. Null text is treated as empty, and empty input gives empty
output. See the operator docstrings for how duplicate rows and null ids are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from recenso.llm.credentials import mask_secrets
from recenso.llm.decontamination import drop_contaminated
from recenso.llm.jobs import build_packing_layout, read_trusted_doc_ids
from recenso.llm.quality import drop_low_quality
from recenso.llm.simhash import drop_near_duplicates
from recenso.session import new_output_path
from recenso.sources.tables import read_table, table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the trusted documents in `docs`."""
    return drop_low_quality(docs, read_trusted_doc_ids(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping any documents."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its length, token id CRC-32, sequence and offset in that sequence."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each writes `<output_dir>/<stage>.parquet`, which the next stage reads.

    Existing output is never overwritten, so `output_dir` must not contain a previous run.
    """
    run_dir = output_dir or new_output_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(table_path(run_dir, name))
        docs = read_table(spark, run_dir, name)
    return docs
