"""Jobs that run each operator on the full tables of a corpus directory and return columns for validation.

The directory contains `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `benchmark` (item_id,
text), `embeddings` (vec_id, embedding, label) and `pages` (page_id, url, html) as Parquet tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recenso.llm.context_mixing import train_context_mixing
from recenso.llm.corpus import document_key, held_out
from recenso.llm.credentials import STRONG_KINDS, find_secrets
from recenso.llm.decontamination import find_contamination
from recenso.llm.embeddings import cluster_embeddings
from recenso.llm.main_text import extract_main_text
from recenso.llm.packing import split_into_pieces, pack_pieces
from recenso.llm.quality import MIN_SCORE, train_quality
from recenso.llm.simhash import cluster_by_simhash
from recenso.llm.token_store import read_token_store, write_token_store
from recenso.llm.tokens import resolve_vocabulary_path
from recenso.llm.toxicity import (
    CATEGORY_KEYWORDS,
    sample_labelled_examples,
    derive_weak_labels,
    train_classifier_chain,
)
from recenso.llm.unigram import count_words, score_unigram
from recenso.operators.grouping import aggregate
from recenso.operators.joins import join_lookup
from recenso.session import new_output_path
from recenso.sources.tables import read_table

__all__ = [
    "benchmark_contamination",
    "embedding_near_duplicates",
    "language_model_scores",
    "packed_pieces",
    "page_texts",
    "quality_scores",
    "secret_findings",
    "simhash_near_duplicates",
    "token_files",
    "toxicity_scores",
]

PACKING_VOCABULARY = "byte_bpe_50k.json"
STORE_VOCABULARY = "word_bpe_49k.json"
# One in N documents is held out: LABEL_FOLDS for the classifiers, TEXT_FOLDS for the language models.
LABEL_FOLDS = 5
TEXT_FOLDS = 10
MIN_TOXICITY = 0.5


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels table, excluding the holdout set."""
    return read_table(spark, corpus_dir, "labels").filter(~held_out(LABEL_FOLDS))


def read_trusted_doc_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return (
        read_training_labels(spark, corpus_dir).filter("quality = 1").select("doc_id")
    )


def build_packing_layout(
    docs_df: DataFrame, vocabulary_dir: str | None = None
) -> DataFrame:
    """Assign document pieces to sequences, replacing token ids with a CRC-32 to avoid shuffling tokens."""
    pieces_df = split_into_pieces(
        docs_df, resolve_vocabulary_path(PACKING_VOCABULARY, vocabulary_dir)
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def embedding_near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its cluster, and whether to keep it."""
    return cluster_embeddings(read_table(spark, corpus_dir, "embeddings"))


def packed_pieces(
    spark: SparkSession, corpus_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position after best-effort bin packing into 1024-token sequences."""
    return build_packing_layout(
        read_table(spark, corpus_dir, "documents"), vocabulary_dir
    )


def simhash_near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest doc_id in its cluster."""
    return cluster_by_simhash(read_table(spark, corpus_dir, "documents")).selectExpr(
        "document.doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under context mixing (`score`) and word unigrams (`base_score`)."""
    docs_df = read_table(spark, corpus_dir, "documents").select(
        "doc_id", held_out(TEXT_FOLDS).alias("held_out"), "text"
    )
    training_df = docs_df.filter("NOT held_out")
    scored_df = score_unigram(
        docs_df.withColumn("mixed", train_context_mixing(training_df).score()),
        count_words(training_df),
    )
    return scored_df.selectExpr(
        "* EXCEPT (mixed)", "mixed.log10_probability AS score", "mixed.bits_per_byte"
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts_df = extract_main_text(read_table(spark, corpus_dir, "pages"))
    return texts_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's contaminated word count and a digest of the matching benchmark item ids."""
    contamination_df = find_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    return contamination_df.selectExpr(
        "document.doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def token_files(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str | None = None,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as seekable token files, then read back each document's offset, token count and checksum."""
    store_dir = output_dir or new_output_path(spark)
    vocabulary_path = resolve_vocabulary_path(STORE_VOCABULARY, vocabulary_dir)
    write_token_store(
        read_table(spark, corpus_dir, "documents"), store_dir, vocabulary_path
    )
    return read_token_store(spark, store_dir).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity probability (`score`), predicted label and per-category probabilities.

    The labels only mark overall toxicity, so the categories earlier in the chain use weak labels from keywords.
    """
    docs_df = read_table(spark, corpus_dir, "documents")
    examples_df = sample_labelled_examples(
        docs_df, read_training_labels(spark, corpus_dir).select("doc_id", "toxic")
    )
    chain = train_classifier_chain(
        derive_weak_labels(examples_df, "toxic"), [*CATEGORY_KEYWORDS, "toxic"]
    )
    scored_df = docs_df.select(
        "doc_id",
        held_out(LABEL_FOLDS).alias("held_out"),
        chain.probabilities().alias("p"),
    )
    category_columns = (
        f"p.{category} AS p_{category}" for category in CATEGORY_KEYWORDS
    )
    return scored_df.selectExpr(
        "doc_id",
        "held_out",
        "p.toxic AS score",
        f"int(p.toxic >= {MIN_TOXICITY}D) AS predicted",
        *category_columns,
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score from 0 to 1 and whether it meets `MIN_SCORE`."""
    docs_df = read_table(spark, corpus_dir, "documents")
    score = train_quality(docs_df, read_trusted_doc_ids(spark, corpus_dir)).score()
    scored_df = docs_df.select(
        "doc_id", held_out(LABEL_FOLDS).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's strong findings, plus all findings as kind:start:end.

    A strong finding spans its whole match, so an assignment starts at its keyword.
    """
    docs_df = read_table(spark, corpus_dir, "documents")
    finding_sql = (
        "struct(IF(strong, match_start, start) AS start, pattern, end, kind, strong)"
    )
    findings_df = aggregate(
        find_secrets(docs_df),
        ["document"],
        found=f"sort_array(collect_list({finding_sql}))",
    )
    doc_findings_df = join_lookup(
        docs_df.select(document_key()), findings_df, ["document"], "left"
    )
    doc_findings_df = doc_findings_df.selectExpr(
        "document.doc_id", "coalesce(found, array()) AS found"
    )

    def format_findings(array_sql: str) -> str:
        return f"array_join(transform({array_sql}, part -> concat_ws(':', part.kind, part.start, part.end)), ',')"

    return doc_findings_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(found, part -> part.strong AND part.kind = '{kind}'))) AS n_{kind}"
            for kind in STRONG_KINDS
        ),
        f"sha2({format_findings('filter(found, part -> part.strong)')}, 256) AS base_sha256",
        f"{format_findings('found')} AS spans",
    )
