"""Predefined corpus queries: functions of ``(spark, data_dir)`` that run over whole tables.

``data_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang, source), ``benchmark``
(item_id, text), ``labels`` (doc_id, toxic) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import packing, warc
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.jaccard import near_duplicate_groups
from tillwatch.llm.language_id import LanguageIdentifier
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.lm_scoring import LanguageScorer
from tillwatch.llm.toxicity import ToxicityModel, with_labels
from tillwatch.workspace import allocate_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 10-gram overlap with the benchmark: matched words and items."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_contamination(documents.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_with_checksums(read_table(spark, data_dir, "documents"))


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences, with a checksum in place of each piece's ids."""
    pieces = packing.tokenize_and_split(documents)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses and supporting sentences, comma-separated."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "license_category",
        F.array_join("license_sentences", ",").alias("license_sentences"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, and read the records back."""
    manifest = warc.write_archives(
        read_table(spark, data_dir, "pages"), allocate_scratch_path(spark)
    )
    return warc.read_archives(manifest, with_html=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four fifths of the documents, and score all with the model and its baseline."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, 5)
    scores = LanguageScorer.train(documents.filter(~held_out)).score(documents)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and Jaccard similarity >= 0.85."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, shingle_words=4, threshold=0.85)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents, and run it on all of them."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, 3)
    identifier = LanguageIdentifier.train(documents.filter(~held_out))
    texts = documents.select("doc_id", held_out.alias("held_out"), "text")
    return identifier.identify(texts).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on four fifths of the labels, and score all documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = ToxicityModel.train(with_labels(documents, labels))
    return model.score(
        documents.select("doc_id", held_out.alias("held_out"), "text")
    ).drop("text")


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
