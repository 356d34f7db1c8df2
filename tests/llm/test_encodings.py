from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers

from followrank.llm import piece_encoding
from followrank.llm.piece_encoding import PieceEncoder, decode_pieces, encode_pieces
from followrank.llm.simple8b import BLOCK, pack, unpack
from followrank.llm.token_store import END_ID, WordEncoder, read_token_store, write_token_store
from followrank.llm.vocabularies import default_vocabulary, vocabulary_bytes
from followrank.session import work_dir
from tests.llm.rows import empty_documents, odd_documents

PIECES, WORDS = default_vocabulary("piece_bpe_32k.model"), default_vocabulary("word_bpe_49k.json")


@pytest.mark.parametrize("size", [0, 1, BLOCK - 1, BLOCK, BLOCK + 1, 5000])
@pytest.mark.parametrize("highest", [0, 1, 49_407, 2**32 - 1, 2**60, 2**64 - 1])
def test_packed_numbers_come_back(size, highest):
    numbers = np.random.default_rng(size).integers(0, highest, size, np.uint64, endpoint=True)
    numbers[::5] %= 4
    packed = pack(numbers)
    assert (unpack(packed) == numbers).all()
    assert (unpack(packed, 1, 3) == numbers[BLOCK : 3 * BLOCK]).all()


def test_pieces_equal_the_library():
    encoder, library = PieceEncoder(vocabulary_bytes(PIECES)), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    drawn = random.Random(2)
    texts = ["", " ", "▁", "<s> </s>", "x" + " " * 77 + "the  ", "a" * 500] + [" " * k + w for k in range(40) for w in ("", "the")]
    texts += ["".join(drawn.choices("aebcth inorsn.,!TA é1▁\n日ẞ", k=drawn.randint(1, 40))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text), text


def test_long_words_equal_the_library():
    encoder, drawn = PieceEncoder(vocabulary_bytes(PIECES)), random.Random(6)
    for letters, size in (("acgt", 300_000), ("ab", 50_000), ("the", 50_000), ("漢字a", 20_000)):
        word = "".join(drawn.choices(letters, k=size))
        assert np.frombuffer(encoder.encode(word), "<u4").tolist() == encoder.library.encode(word)
        assert max(map(len, encoder.known), default=0) <= 64


def test_forgotten_failures_change_nothing(monkeypatch):
    monkeypatch.setattr(piece_encoding, "FAILED_BEHIND", 1)
    test_pieces_equal_the_library()


def test_piece_table_round_trip(spark):
    docs, library = odd_documents(spark), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = decode_pieces(encode_pieces(docs, PIECES), PIECES).collect()
    expected = [library.encode(r["text"] or "", add_bos=True, add_eos=True) for r in docs.collect()]
    assert sorted(np.frombuffer(r["ids"], "<u4").tolist() for r in got) == sorted(expected)
    assert sorted(r["text"] for r in got) == sorted(map(library.decode, expected))
    assert encode_pieces(empty_documents(spark), PIECES).count() == 0


def test_words_equal_the_library():
    encoder, drawn = WordEncoder(vocabulary_bytes(WORDS)), random.Random(3)
    signs = [chr(c) for c in range(32, 0x260)] + list("́̇Σ日😀 　") + list("abcdeABCDE  ''stredm.,\n\t\r") * 20
    texts = ["It's we'll o'S", "<|endoftext|> a<|endoftext|>"] + ["".join(drawn.choices(signs, k=drawn.randint(0, 12))) for _ in range(20_000)]
    expected = encoder.library.encode_batch_fast(texts, add_special_tokens=False)
    assert encoder.direct
    for text, ids, known in zip(texts, encoder.encode(texts), expected):
        assert np.frombuffer(ids, "<u4").tolist() == known.ids, text


def test_token_store_holds_all_ids_in_order(spark):
    docs, path = odd_documents(spark), work_dir(spark, "store-test")
    write_token_store(docs, path, WORDS)
    library = tokenizers.Tokenizer.from_file(WORDS)
    got = sorted(read_token_store(spark, path).collect(), key=lambda r: r["start"])
    expected, start = [], 0
    for row in sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0)):
        ids = [*library.encode(row["text"] or "", add_special_tokens=False).ids, END_ID]
        expected.append((row["doc_id"], start, zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [(r["id"], r["start"], zlib.crc32(r["token_ids"])) for r in got] == expected
    write_token_store(empty_documents(spark), path := work_dir(spark, "store-test"), WORDS)
    assert read_token_store(spark, path).count() == 0
