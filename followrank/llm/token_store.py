"""Token-id stores: documents as one stream of ids, in word-aligned Simple-8b code.

A store is a folder of Parquet files, so that Spark commits it as a whole and
reads it from any file system. Each row is a segment: a run of documents in
ascending id order with their lengths, the coded words, the word at which
each block starts, and escapes. ``shard_start`` counts the ids before it in its
file, so the place of a document in the whole stream follows from the files'
totals.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followrank.llm.simple8b import Packed, pack, unpack
from followrank.llm.tables import read_table, text_blocks, text_or_empty
from followrank.llm.vocabularies import default_vocabulary, vocabulary_bytes
from followrank.session import work_dir

#: The id that ends each document.
END_ID = 2

#: Word encodings that a process remembers, at most, and characters of a word that it remembers.
REMEMBERED_WORDS, REMEMBERED_CHARS = 1_000_000, 64

#: A word of Latin letters in lower case, and the signs after it.
LETTERS = "a-zß-öø-ɏ"
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([!-/:-@\\[-`{{-~]*)")

_SEGMENT = "shard int, shard_start long, ids array<{}>, sizes array<int>, size long, words binary, starts binary, escapes binary"


class WordEncoder(dict):
    """Encodes texts with the ``tokenizers`` library, each distinct word once; holds the ids of words met so far.

    For vocabularies that drop white space: nothing then reaches across a
    space or a line break, and the words between them can be encoded alone.
    Most words are Latin letters with a few signs after them. Their letters go
    straight to the library's merges, which skips its costly general preparation.
    """

    def __init__(self, vocabulary: bytes):
        super().__init__()
        self.library = tokenizers.Tokenizer.from_str(vocabulary.decode("utf-8"))
        if any(self._by_library(text) != self._by_library("a") + self._by_library("b") for text in ("a b", "a\nb")):
            raise ValueError("the vocabulary keeps white space")
        self.merge = self.library.model.tokenize
        letters = [chr(c) for c in range(0x250) if PLAIN_WORD.fullmatch(chr(c))]
        prepare = self.library.pre_tokenizer.pre_tokenize_str
        self.spelled = str.maketrans({c: "".join(piece for piece, _ in prepare(c)) for c in letters})
        # Other vocabularies may keep capitals or join letters and signs; all their words go to the library.
        self.direct = True
        self.direct = all(self[w] == self._by_library(w) for w in ("".join(letters), "Été", "word.,", "ab'"))
        self.clear()

    def _by_library(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _by_parts(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word.lower())
        if not plain:
            return self._by_library(word)
        letters, signs = plain.groups()
        if letters != word:
            return self[letters] + (self[signs] if signs else b"")
        return b"".join([t.id.to_bytes(4, "little") for t in self.merge(letters.translate(self.spelled))])

    def __missing__(self, word: str) -> bytes:
        ids = self._by_parts(word) if self.direct else self._by_library(word)
        if len(word) <= REMEMBERED_CHARS:
            self[word] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return [b"".join(map(self.__getitem__, t.replace("\n", " ").split(" "))) for t in texts]


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: bytes) -> WordEncoder:
    """The encoder of this process; it lives on between tasks."""
    return WordEncoder(vocabulary)


def write_token_store(
    docs: DataFrame, path: str, vocabulary_path: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode all texts, end each with ``end_id`` and write them in ascending id order to the new folder ``path``.

    Null texts count as empty and hold the end id alone. Rows that repeat an id
    stand side by side. A null id comes first. An empty table gives an empty
    store. Other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary_bytes(vocabulary_path))
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id").select(F.spark_partition_id().alias("shard"), "id", "text")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = shared_encoder(vocabulary.value), 0
        for batch in batches:
            for part in text_blocks(batch.column(2)):
                rows = batch.slice(part.start, part.stop - part.start)
                ids = [x + end for x in encoder.encode(rows.column(2).to_pylist())]
                packed = pack(np.frombuffer(b"".join(ids), "<u4"))
                columns = [
                    rows.column(0).slice(0, 1), pa.array([before], pa.int64()),
                    pa.ListArray.from_arrays([0, len(ids)], rows.column(1)), pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int32())),
                    pa.array([packed.size], pa.int64()), *(pa.array([x.tobytes()], pa.binary()) for x in packed[1:]),
                ]
                before += packed.size
                yield pa.RecordBatch.from_arrays(columns, ["shard", "shard_start", "ids", "sizes", "size", "words", "starts", "escapes"])

    id_type = rows.schema["id"].dataType.simpleString()
    ordered.mapInArrow(segments, _SEGMENT.format(id_type)).write.option("compression", "none").parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, token_ids`` for each document of a store.

    ``start`` counts the ids of all documents before it; ``token_ids`` holds its
    own as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(path)
    id_type = stored.schema["ids"].dataType.elementType.simpleString()
    # One row for each file of the store.
    totals = stored.groupBy("shard").agg(F.sum("size").alias("total"))
    before = Window.partitionBy(F.lit(0)).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard, start, ids, sizes, size, words, heads, escapes = (c.slice(i, 1) for c in batch.columns)
                raw = (np.frombuffer(c[0].as_py(), kind) for c, kind in ((words, "<u8"), (heads, "<u4"), (escapes, "<u8")))
                numbers = unpack(Packed(size[0].as_py(), *raw)).astype("<u4").tobytes()
                ends = np.cumsum(sizes.flatten().to_numpy())
                firsts = np.r_[0, ends[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(shard[0], len(ends)), ids.flatten(), pa.array(firsts + start[0].as_py()),
                        pa.array([numbers[4 * a : 4 * b] for a, b in zip(firsts, ends)], pa.binary()),
                    ],
                    ["shard", "id", "start", "token_ids"],
                )

    decoded = stored.mapInArrow(documents, f"shard int, id {id_type}, start long, token_ids binary")
    return decoded.join(F.broadcast(starts), "shard").select("id", (F.col("start") + F.col("before")).alias("start"), "token_ids")


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from a store written for the purpose."""
    path = work_dir(spark, "token-store")
    docs = read_table(spark, tables_dir, "documents")
    write_token_store(docs, path, vocabulary_path or default_vocabulary("word_bpe_49k.json"))
    return read_token_store(spark, path).select(
        F.col("id").alias("doc_id"),
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )
