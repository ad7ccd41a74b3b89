"""End-to-end tests that check each pipeline stage using synthetic documents injected into the sample."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import read_table_rows

SECRET = "password=made-up-for-this-test"


def write_corpus(folder, sample, transform):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            transform(name, pq.read_table(f"{sample}/{name}.parquet")),
            folder / f"{name}.parquet",
        )
    return str(folder)


def test_stages_handle_injected_documents_and_pack_remaining_rows(
    spark, sample, tmp_path
):
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_table_rows(sample, "labels", "doc_id", "quality")
        if quality
    }
    texts = [
        text
        for doc_id, text in read_table_rows(sample, "documents", "doc_id", "text")
        if doc_id in high_quality_ids
    ]
    sentences = [text.split(". ")[1] for text in texts if text.count(". ") > 2]
    new_texts = [
        ". ".join(part for part in sentences[n::8] if part.replace(" ", "").isalpha())
        + "."
        for n in range(3)
    ]
    benchmark_text = read_table_rows(sample, "benchmark", "text")[0][0]
    injected = {
        -1: "BUY!! NOW!! " * 80,
        -3: new_texts[0],
        -2: new_texts[0].replace(". ", ".  "),
        -4: f"{new_texts[1]} {benchmark_text}",
        -5: f"{SECRET} {new_texts[2]}",
    }

    def inject_documents(name, table):
        rows = [
            {"doc_id": doc_id, "text": text, "n_chars": len(text)}
            for doc_id, text in injected.items()
        ]
        return (
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
            if name == "documents"
            else table
        )

    corpus_dir = write_corpus(tmp_path, sample, inject_documents)
    output_dir = str(tmp_path / "stages")
    packed_df = corpus_pipeline.run(spark, corpus_dir, output_dir)
    stages = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    stage_docs = [
        dict(read_table_rows(output_dir, stage, "doc_id", "text")) for stage in stages
    ]
    assert [sorted(injected.keys() & docs) for docs in stage_docs] == [
        [-5, -4, -3, -2],
        [-5, -4, -3],
        [-5, -3],
        [-5, -3],
    ]
    assert len(high_quality_ids & stage_docs[0].keys()) > 0.98 * len(high_quality_ids)
    assert (
        stage_docs[3].keys()
        == stage_docs[2].keys()
        == {row.doc_id for row in packed_df.collect()}
    )
    assert (stage_docs[3][-3], stage_docs[3][-5]) == (
        new_texts[0],
        f"password=[REDACTED] {new_texts[2]}",
    )
    columns = pq.read_schema(f"{sample}/documents.parquet").names
    assert all(
        pq.read_table(f"{output_dir}/{stage}.parquet").column_names == columns
        for stage in stages
    )


def test_handles_empty_tables_and_rejects_existing_output(spark, sample, tmp_path):
    corpus_dir = write_corpus(tmp_path, sample, lambda name, table: table[:0])
    assert (
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "stages")).collect() == []
    )
    with pytest.raises(Exception, match="already exists"):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "stages"))
