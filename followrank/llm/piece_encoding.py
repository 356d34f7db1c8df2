"""Exact SentencePiece BPE encoding by backtracking instead of merging.

A sequence of pieces is what merging yields exactly when every two adjacent
pieces stay apart if their joint text is merged alone. So the encoder takes
the longest vocabulary match at each place, checks it against the piece
before, tries shorter matches where they don't fit together, and steps back
where none does. A bitfield marks places from which no way leads on.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import add

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followrank.llm.tables import read_table, text_blocks, text_or_empty
from followrank.llm.vocabularies import default_vocabulary, vocabulary_bytes

SPACE = "▁"

#: Word encodings, and pairs of pieces, that a process remembers, at most, and characters of a word that it remembers.
REMEMBERED_WORDS, REMEMBERED_PAIRS, REMEMBERED_CHARS = 400_000, 200_000, 64

#: Failed places that are kept behind the current one. Forgetting older ones can cost time, but never changes the result.
FAILED_BEHIND = 1024


class PieceEncoder:
    """Encodes texts like the ``sentencepiece`` library does with a BPE model that falls back to bytes."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        ids = range(lib.get_piece_size())
        self.score = {
            lib.id_to_piece(i): lib.get_score(i)
            for i in ids
            if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))
        }
        self.codes = {piece: struct.pack("<I", lib.piece_to_id(piece)) for piece in self.score}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if lib.unk_id() in self.bytes:
            raise ValueError("the model has no pieces for single bytes")
        # No piece may reach from one word into the next, or words can't be encoded alone.
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.score):
            raise ValueError("the model has pieces across words")
        self.matches = ahocorasick.Automaton()
        for piece in self.score:
            if self.merged(piece) == [piece]:
                self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        # For each beginning of a piece, the longest whole piece in it; for each piece, the next shorter one.
        self.longest: dict[str, str] = {}
        self.shorter: dict[str, str] = {}
        for piece in self.matches.keys():
            inner = ""
            for end in range(1, len(piece)):
                inner = piece[:end] if piece[:end] in self.matches else inner
                self.longest[piece[:end]] = inner
            self.longest[piece], self.shorter[piece] = piece, inner
        # Two characters that no piece holds side by side are never merged, so a word falls apart between them.
        self.pairs = {piece[i : i + 2] for piece in self.score for i in range(len(piece) - 1)}
        self.most_chars = max(map(len, self.longest))
        self.fits: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not pairs:
                break
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart when their joint text is merged."""
        pair = (left, right)
        if (fits := self.fits.get(pair)) is None:
            if len(self.fits) >= REMEMBERED_PAIRS:
                self.fits.clear()
            fits = self.fits[pair] = self.merged(left + right) == [left, right]
        return fits

    def pieces(self, word: str) -> list[str]:
        """The pieces of a word; characters outside the vocabulary stand alone."""
        longest_match, longest, shorter, fits = self.matches.longest_prefix, self.longest, self.shorter, self.fits
        taken: list[str] = []
        most, size = self.most_chars, len(word)
        # Bit i of ``failed`` marks the place ``first + i``.
        at = failed = first = 0
        piece = None
        while at < size:
            if piece is None:
                rest = word[at : at + most]
                piece = longest.get(rest[: longest_match(rest)], "")
                if not piece:  # no piece has this character, so nothing merges across it
                    return taken + [word[at]] + (self.pieces(word[at + 1 :]) if at + 1 < size else [])
            while piece and (
                failed
                and failed >> (at + len(piece) - first) & 1
                or taken
                and not (fits[pair] if (pair := (taken[-1], piece)) in fits else self.compatible(*pair))
            ):
                piece = shorter[piece]
            if piece:
                taken.append(piece)
                at += len(piece)
                piece = None
            else:
                if not failed:
                    first = at
                elif at - first > 2 * FAILED_BEHIND:
                    failed >>= at - first - FAILED_BEHIND
                    first = at - FAILED_BEHIND
                failed |= 1 << at - first
                last = taken.pop()
                at -= len(last)
                piece = shorter[last]
                if at < first:
                    failed <<= first - at
                    first = at
        return taken

    def word_ids(self, word: str) -> bytes:
        """The ids of a word as little-endian unsigned 32-bit integers."""
        pairs = self.pairs
        if not (cuts := [i for i, pair in enumerate(map(add, word, word[1:]), 1) if pair not in pairs]):
            return self._fragment_ids(word)
        known, ids = self.known, []
        for start, end in zip([0, *cuts], [*cuts, None]):
            part = word[start:end]
            if (found := known.get(part)) is None:
                found = self._fragment_ids(part)
                if len(part) <= REMEMBERED_CHARS:
                    known[part] = found
            ids.append(found)
        return b"".join(ids)

    def _fragment_ids(self, word: str) -> bytes:
        pieces, codes = self.pieces(word), self.codes
        try:
            return b"".join([codes[p] for p in pieces])
        except KeyError:  # characters outside the vocabulary become one id for each byte
            return b"".join([codes.get(p) or struct.pack(f"<{len(c := p.encode())}I", *map(self.bytes.__getitem__, c)) for p in pieces])

    def encode(self, text: str) -> bytes:
        """The ids of a text, without begin and end."""
        text = self.library.normalize(text)
        if SPACE * 2 in text or not text.startswith(SPACE):
            words = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", text)
        else:
            words = text.replace(SPACE, " " + SPACE).split(" ")[1:]
        known = self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            ids = []
            for word in words:
                if (found := known.get(word)) is None:
                    found = self.word_ids(word)
                    if len(word) <= REMEMBERED_CHARS:
                        known[word] = found
                ids.append(found)
            return b"".join(ids)


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """The encoder of this process; it lives on between tasks."""
    return PieceEncoder(model)


@lru_cache(maxsize=1)
def _library(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _per_block(load: Callable, convert: Callable[..., list[pa.Array]], model: Broadcast, made: list[str]) -> Callable:
    """A ``mapInArrow`` function that replaces the last column by those that ``convert`` makes of it, block by block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = load(model.value)
        for batch in batches:
            for part in text_blocks(batch.column(batch.num_columns - 1)):
                rows = batch.slice(part.start, part.stop - part.start)
                columns = convert(loaded, rows.column(rows.num_columns - 1).to_pylist())
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *columns], [*rows.schema.names[:-1], *made])

    return run


def _ids(encoder: PieceEncoder, texts: list[str]) -> list[bytes]:
    begin, end = (np.array([i], "<u4").tobytes() for i in (encoder.library.bos_id(), encoder.library.eos_id()))
    return [begin + encoder.encode(t) + end for t in texts]


def _texts(library: sentencepiece.SentencePieceProcessor, ids: list[bytes]) -> list[str]:
    return [library.decode(np.frombuffer(i, "<u4").tolist()) for i in ids]


def encode_pieces(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """``id_col, ids``: each text's token ids with begin and end, as little-endian unsigned 32-bit integers.

    With ``decoded``, also ``text``: what the library decodes from these ids,
    in the same pass. A null text is read as empty and gives begin and end
    alone. Texts of any length are encoded whole. Rows come back as they are,
    repeated or not; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(vocabulary_bytes(model_path))

    def convert(encoder: PieceEncoder, texts: list[str]) -> list[pa.Array]:
        ids = _ids(encoder, texts)
        return [pa.array(ids, pa.binary()), *([pa.array(_texts(encoder.library, ids), pa.string())] if decoded else [])]

    rows = docs.select(id_col, text_or_empty(text_col).alias("text"))
    made = {"ids": "binary"} | ({"text": "string"} if decoded else {})
    schema = ", ".join([f"`{id_col}` {rows.schema[0].dataType.simpleString()}", *map(" ".join, made.items())])
    return rows.mapInArrow(_per_block(_encoder, convert, model, list(made)), schema)


def decode_pieces(encoded: DataFrame, model_path: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col, ids, text``: the text that the library decodes from ``ids``."""
    model = encoded.sparkSession.sparkContext.broadcast(vocabulary_bytes(model_path))
    rows = encoded.select(id_col, "ids", F.col("ids").alias("text"))
    id_type = rows.schema[0].dataType.simpleString()

    def convert(library: sentencepiece.SentencePieceProcessor, ids: list[bytes]) -> list[pa.Array]:
        return [pa.array(_texts(library, ids), pa.string())]

    return rows.mapInArrow(_per_block(_library, convert, model, ["text"]), f"`{id_col}` {id_type}, ids binary, text string")


def piece_round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Length and hash of each document's ids, and the hash of the text decoded from them."""
    return encode_pieces(docs, model_path, decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """The SentencePiece round trip of every document."""
    return piece_round_trip(read_table(spark, tables_dir, "documents"), model_path or default_vocabulary("piece_bpe_32k.model"))
