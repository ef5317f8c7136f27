"""Test the corpus queries on the sample tables using reference SQL or held-out accuracy."""

import zlib

from pyspark.sql import functions as F

from tests.support import assert_matches_sql
from tillwatch.llm import queries, queries_sql


def test_contamination_matches_reference_sql(spark, sample_dir):
    result = queries.benchmark_contamination(spark, sample_dir).toArrow()
    assert_matches_sql(result, sample_dir, queries_sql.BENCHMARK_CONTAMINATION)


def test_components_match_reference_sql(spark, sample_dir):
    result = queries.jaccard_components(spark, sample_dir).toArrow()
    assert_matches_sql(result, sample_dir, queries_sql.JACCARD_COMPONENTS)


def test_baseline_scores_match_reference_sql(spark, sample_dir):
    result = queries.language_model_scores(spark, sample_dir).drop(
        "score", "n_subwords"
    )
    assert_matches_sql(result.toArrow(), sample_dir, queries_sql.BASELINE_SCORES)


def test_packing_is_within_one_percent_of_lower_bound(spark, sample_dir):
    packed = queries.packed_pieces(spark, sample_dir)
    sequence_count, token_count = packed.agg(
        F.count_distinct("sequence_id"), F.sum("length")
    ).first()
    assert token_count / 2048 <= sequence_count <= 1.01 * token_count / 2048


def test_detects_all_mit_notices_and_archives_all_pages(spark, sample_dir):
    documents = queries.read_table(spark, sample_dir, "documents")
    scanned_df = queries.document_licenses(spark, sample_dir).join(documents, "doc_id")
    has_notice = F.col("text").contains("Released under the MIT License.")
    assert scanned_df.filter(has_notice).count() > 0
    assert scanned_df.filter(has_notice & ~F.col("licenses").contains("MIT")).isEmpty()

    pages = queries.read_table(spark, sample_dir, "pages")
    archived_df = queries.archived_pages(spark, sample_dir).join(pages, "page_id")
    assert (
        archived_df.filter("payload_bytes = octet_length(html)").count()
        == pages.count()
    )


def test_language_id_held_out_accuracy(spark, sample_dir):
    documents = queries.read_table(spark, sample_dir, "documents").drop("text")
    rows = (
        queries.predicted_languages(spark, sample_dir)
        .join(documents, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == row.lang and not row.rejected for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_toxicity_held_out_accuracy(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    scores = queries.toxicity_scores(spark, sample_dir).join(labels, "doc_id")
    is_correct = [
        row.predicted == row.toxic for row in scores.filter("held_out").collect()
    ]
    assert sum(is_correct) >= 0.93 * len(is_correct)
