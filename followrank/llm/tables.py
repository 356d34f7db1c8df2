"""Small helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followrank.session import work_dir

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"\x20\x09-\x0D"

#: A group is hot when it holds more than one in this many rows, so at most this many groups are hot.
HOT_SHARE = 1000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_or_empty(column: str) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps read the files instead of computing the rows again, also
    after executors are lost.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, most_docs: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, text, label`` of at most ``most_docs`` documents labelled 0 or 1, drawn by a hash of their ids."""
    drawn = (
        labels.filter(F.col(label).isin(0, 1))
        .select(F.col(id_col).alias("id"), F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most_docs)
    )
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    return saved(texts.join(F.broadcast(drawn), "id"), "labelled-sample")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is in the third that is kept from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Join every row with the one row of its group; ``groups`` counts its rows in ``size``.

    A shuffled join would send a group that holds a third of all rows to one
    task. Groups with more than ``total / HOT_SHARE`` rows number at most
    ``HOT_SHARE``, whatever the input, so these are broadcast and their rows
    stay where they are. All other groups are small and join by shuffle.
    """
    limit = total // HOT_SHARE
    hot = F.broadcast(groups.filter(F.col("size") > limit))
    cold = groups.filter(F.col("size") <= limit)
    spread = rows.join(hot, keys)
    rest = rows.join(hot.select(*keys), keys, "left_anti").join(cold, keys)
    return spread.unionByName(rest)


def text_blocks(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[slice]:
    """Slices of an array of texts or bytes, of about ``most_bytes`` each, so that work arrays stay small.

    A single longer text gets a slice of its own.
    """
    start = held = 0
    for i, size in enumerate(pc.binary_length(texts).to_pylist()):
        if i > start and held + size > most_bytes:
            yield slice(start, i)
            start, held = i, 0
        held += size
    if start < len(texts):
        yield slice(start, len(texts))
