"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the Parquet tables
``documents``, ``labels`` and ``benchmark``. Every stage except the last filters ``docs``,
preserving its schema and row values. Empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.jaccard import drop_near_duplicates
from tillwatch.llm.language_id import LanguageIdentifier
from tillwatch.llm.queries import pack_with_checksums, read_table
from tillwatch.llm.toxicity import ToxicityModel, with_labels
from tillwatch.workspace import IterationState


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``."""
    return _filter_by_operator(
        docs, LanguageIdentifier.train(docs).identify, "NOT rejected"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxic sentence. Keep all rows if either label class is missing."""
    model = ToxicityModel.train(with_labels(docs, read_table(spark, sf_dir, "labels")))
    return _filter_by_operator(docs, model.score, "predicted = 0")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate (5-word shingles, Jaccard >= 0.8), keeping one row with each group's lowest ID."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _filter_by_operator(
        docs, lambda df: find_contamination(df, benchmark), "NOT contaminated"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    (_, first_stage), *remaining_stages = STAGES
    state = IterationState(first_stage(spark, docs, sf_dir))
    for _, stage in remaining_stages:
        state.advance(stage(spark, state.rows, sf_dir))
    return state.rows


def _filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Filter on an operator's output, nesting input rows in a struct to avoid name collisions."""
    nested_df = docs.select(F.struct("*").alias("row"), "text")
    return operator(nested_df).filter(condition).select("row.*")
