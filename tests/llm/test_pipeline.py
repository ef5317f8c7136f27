"""Test the pipeline on a corpus with bad records injected for each filter. Toxic terms are synthetic."""

import random

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, row_multiset
from tillwatch.workspace import materialize


def write_tables(output_dir, rows=(), labels=(), items=()):
    tables = {
        "documents": make_arrow_table(DOCUMENT_SCHEMA, rows),
        "labels": make_arrow_table({"doc_id": "bigint", "toxic": "int"}, labels),
        "benchmark": make_arrow_table({"item_id": "bigint", "text": "string"}, items),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    question = generate_text(rng, 25)
    texts = {doc_id: generate_text(rng, 80) for doc_id in range(100, 400)}
    for doc_id in range(300, 400):
        texts[
            doc_id
        ] += f" you {rng.choice(['dronk', 'skulk'])} {generate_text(rng, 5)}"
    texts |= {
        400: texts[100],
        401: f"{texts[101]} vi",
        402: f"{generate_text(rng, 60)} {question}",
    }
    rows = [(doc_id, text, "north") for doc_id, text in texts.items()]
    rows += [
        (403, generate_text(rng, 80, "far")),
        *(row[:2] for row in edge_case_rows()),
    ]
    labels = [(doc_id, int(doc_id >= 300)) for doc_id in range(200, 380)]
    sf_dir = write_tables(tmp_path, labels=labels, items=[(1, question), (2, None)])
    dropped_ids_by_stage = [
        {1, 2, 3, 4, -7, 9, 403},
        set(range(300, 400)),
        {400, 401, None},
        {402},
    ]

    docs = with_conflicting_columns(documents(spark, rows))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(filters, dropped_ids_by_stage, strict=True):
        before, docs = row_multiset(docs), materialize(stage(spark, docs, sf_dir))
        after = row_multiset(docs)
        assert after <= before
        assert {row[0] for row in before} - {row[0] for row in after} == expected
    assert row_multiset(
        pack(spark, docs, sf_dir).filter("piece = 0"), "doc_id"
    ) == row_multiset(docs, "doc_id")
    assert max(row_multiset(docs, "doc_id").values()) == 1


def test_empty_input_produces_empty_output(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert packed.collect() == [] and "sequence_id" in packed.columns
