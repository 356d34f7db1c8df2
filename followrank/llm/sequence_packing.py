"""Tokenized documents packed into as few training sequences as possible.

Documents longer than a sequence are cut. Their lengths are counted, which
gives at most one number for each length, and the packing is planned on these
numbers. Every piece then finds its place from its rank among the pieces of
its length, so no task ever holds all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followrank.llm.dominance_packing import Slots, pack_lengths
from followrank.llm.tables import HOT_SHARE, read_table, saved, text_blocks, text_or_empty
from followrank.llm.token_store import WordEncoder, shared_encoder
from followrank.llm.vocabularies import default_vocabulary, vocabulary_bytes

#: Tokens that a sequence holds, and the id that ends each document.
CAPACITY, END_ID = 4096, 1

#: Pieces of one length that are ranked together, at most on average.
MOST_RANKED = 1_000_000


def _cut(encoder: WordEncoder, texts: list[str], capacity: int, end: bytes) -> Iterator[tuple[int, int, int, int, bytes]]:
    """``row, piece, start, length, token_ids`` for each piece of each text."""
    for row, ids in enumerate(encoder.encode(texts)):
        ids += end
        for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
            part = ids[at : at + 4 * capacity]
            yield row, piece, at // 4, len(part) // 4, part


def token_pieces(
    docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, piece, start, length, token_ids``: each document's ids with the end id, cut where a sequence would be full.

    ``token_ids`` are little-endian unsigned 32-bit integers. A null text is
    empty and has the end id alone.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary_bytes(vocabulary_path))
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary.value)
        kinds = (pa.int32(), pa.int64(), pa.int32(), pa.binary())
        for batch in batches:
            for part in text_blocks(batch.column(1)):
                ids, texts = (c.slice(part.start, part.stop - part.start) for c in batch.columns)
                row, *columns = zip(*_cut(encoder, texts.to_pylist(), capacity, end))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row)), *map(pa.array, columns, kinds)], ["id", "piece", "start", "length", "token_ids"]
                )

    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {id_type}, piece int, start long, length int, token_ids binary")


def _ranked(pieces: DataFrame, lengths: dict[int, int]) -> DataFrame:
    """``pieces`` with ``rank``: a number from 0 for each among the pieces of its length.

    Frequent lengths are dealt into parts by a hash, and each part is ranked on its own.
    """
    spark = pieces.sparkSession
    most = min(sum(lengths.values()) // HOT_SHARE + 1, MOST_RANKED)
    parts = spark.createDataFrame([(k, -(-v // most)) for k, v in lengths.items()], "length int, parts int")
    dealt = pieces.join(F.broadcast(parts), "length").withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.col("parts")))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "part").count()
    starts = sizes.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece", "token_ids"))
    return (
        dealt.withColumn("within", within)
        .join(F.broadcast(starts), ["length", "part"])
        .withColumn("rank", F.col("before") + F.col("within") - 1)
        .drop("parts", "part", "within", "before")
    )


def pack_documents(
    docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, piece, start, length, token_ids, sequence_id, offset`` for each piece of each document.

    Pieces fill each sequence from offset 0 without gaps and up to ``capacity``
    tokens. Only documents longer than that have several pieces. Null texts
    are empty and have the end id alone; rows with null or repeated ids are
    packed like any other. An empty table gives an empty result; other columns
    are ignored.
    """
    pieces = saved(token_pieces(docs, vocabulary_path, capacity, end_id, id_col, text_col), "token-pieces")
    # One row for each length, so at most ``capacity`` of them.
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = docs.sparkSession.sparkContext.broadcast(Slots(pack_lengths(lengths, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = slots.value.find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = _ranked(pieces, lengths).withColumn("place", place("length", "rank"))
    return placed.select(
        F.col("id").alias(id_col), "piece", "start", F.col("length").cast("long").alias("length"), "token_ids", "place.*"
    )


def token_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, token_ids``: the packed sequences themselves."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["token_ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("token_ids"))


def document_sequences(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    docs = read_table(spark, tables_dir, "documents")
    packed = pack_documents(docs, vocabulary_path or default_vocabulary("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")
