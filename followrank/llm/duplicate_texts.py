"""Exact duplicates by progressive refinement: length, then a prefix hash, then a full hash.

Texts count as equal when they are identical once all blanks are deleted.
One scan takes each text's length without blanks and the hash of its first
characters. Only documents that share both are hashed in full; all others
are already known to be unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followrank.llm.tables import BLANKS, join_groups, read_table, saved, text_or_empty

#: Characters of the text that the second refinement hashes.
PREFIX_CHARS = 64


def without_blanks(text: Column) -> Column:
    """The text that decides equality: all blanks deleted."""
    return F.regexp_replace(text, f"[{BLANKS}]+", "")


def duplicate_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col, keep_id, group_size, kept``.

    ``keep_id`` names the row that stays of each group of equal texts: the one
    with the most characters, then the smallest id. Null texts equal the empty
    text. A null id sorts before all others. Of rows that repeat both id and
    text exactly one is kept. An empty table gives an empty result; other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    bare = rows.withColumn("bare", without_blanks(F.col("text")))
    short = saved(
        bare.select(
            "id",
            F.octet_length("bare").alias("length"),
            F.xxhash64(F.substring("bare", 1, PREFIX_CHARS)).alias("prefix"),
        ),
        "text-prefixes",
    )

    shared_length = short.groupBy("length").agg(F.count("*").alias("size")).filter("size > 1")
    shared_prefix = (
        join_groups(short, shared_length, ["length"], short.count())
        .groupBy("length", "prefix")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    open_ids = saved(
        join_groups(short, shared_prefix, ["length", "prefix"], short.count()).select("id").distinct(),
        "texts-to-compare",
    )

    same_id = rows["id"].eqNullSafe(open_ids["id"])
    full = saved(
        rows.join(open_ids, same_id, "left_semi").select(
            "id",
            F.length("text").alias("chars"),
            F.sha2(without_blanks(F.col("text")), 256).alias("hash"),
        ),
        "full-hashes",
    )
    groups = full.groupBy("hash").agg(
        F.count("*").alias("size"), F.min(F.struct((-F.col("chars")).alias("order"), "id")).alias("best")
    )
    # The same id and text can come in several rows; only the first of them may stay.
    repeat = F.row_number().over(Window.partitionBy("id", "hash").orderBy(F.desc("chars")))
    compared = join_groups(full, groups, ["hash"], full.count()).select(
        "id",
        F.col("best.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("id").eqNullSafe(F.col("best.id")) & (repeat == 1)).alias("kept"),
    )
    alone = short.join(open_ids, short["id"].eqNullSafe(open_ids["id"]), "left_anti").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    return compared.unionByName(alone).withColumnRenamed("id", id_col)


def drop_duplicate_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; rows equal in id and text come once."""
    marks = duplicate_texts(docs, id_col, text_col)
    kept = marks.filter("kept").select(F.col(id_col).alias("kept_id")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["kept_id"]), "left_semi").dropDuplicates([id_col, text_col])


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of equal ``documents`` stays, with the hash of each text without blanks."""
    docs = read_table(spark, tables_dir, "documents")
    hashes = docs.select("doc_id", F.sha2(without_blanks(text_or_empty("text")), 256).alias("text_sha256"))
    return duplicate_texts(docs).join(hashes, "doc_id")
