"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, tables_dir)``. ``run`` writes what a stage
returns as Parquet to the shared checkpoint folder and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followrank.llm.duplicate_texts import drop_duplicate_texts
from followrank.llm.near_duplicates import drop_near_duplicates
from followrank.llm.piece_encoding import piece_round_trip
from followrank.llm.quality import fit_quality, good_documents
from followrank.llm.source_mix import mixed_documents
from followrank.llm.tables import held_out, read_table, saved
from followrank.llm.vocabularies import default_vocabulary


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    labels = read_table(spark, tables_dir, "labels")
    return good_documents(docs, fit_quality(docs, labels.filter(~held_out())))


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_duplicate_texts(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, as length and hashes."""
    return piece_round_trip(docs, default_vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good),
    ("exact_duplicates", keep_distinct),
    ("near_duplicates", keep_dissimilar),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
