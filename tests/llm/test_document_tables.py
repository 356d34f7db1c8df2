"""The queries over whole tables against plain Python, on the small tables with odd rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

import corpus_pipeline
from followrank.llm.chat_perspectives import conversation_perspectives
from followrank.llm.duplicate_texts import document_duplicates
from followrank.llm.near_duplicates import document_near_duplicates
from followrank.llm.piece_encoding import document_pieces
from followrank.llm.secret_scan import document_secrets
from followrank.llm.source_mix import document_mix
from followrank.llm.token_store import document_tokens
from followrank.llm.vocabularies import default_vocabulary
from tests.llm.rows import empty_documents, odd_documents
from tests.llm.test_duplicates import _groups, _plain_fingerprint


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, odd) -> dict[int, str]:
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] or "" for r in sorted(rows)}


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def rows_of(frame) -> dict:
    rows = [tuple(r) for r in frame.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


def test_token_ids(spark, odd, texts):
    library, start, expected = tokenizers.Tokenizer.from_file(default_vocabulary("word_bpe_49k.json")), 0, {}
    for doc_id, text in texts.items():
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        expected[doc_id] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert rows_of(document_tokens(spark, odd)) == expected


def test_pieces(spark, odd, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=default_vocabulary("piece_bpe_32k.model"))
    ids = {i: library.encode(t, add_bos=True, add_eos=True) for i, t in texts.items()}
    expected = {i: (len(x), sha(np.array(x, "<u4").tobytes()), sha(library.decode(x))) for i, x in ids.items()}
    assert rows_of(document_pieces(spark, odd)) == expected


def test_secrets(spark, odd, texts):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = {"assign": (assign, 2, 6, re.I | re.A), "access": ("AKIA[A-Z0-9]+", 0, 20, 0), "hex": ("[0-9a-f]+", 0, 24, 0)}
    got = rows_of(document_secrets(spark, odd))
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, (pattern, group, least, flags)) in enumerate(kinds.items())
            for m in re.finditer(pattern, text, flags)
            if len(m[group]) >= least
        ]
        counts = Counter(order for _, order, _ in spans)
        assert got[doc_id][:4] == (counts[0], counts[1], counts[2], sha(",".join(s for *_, s in sorted(spans))))
        assert {s for *_, s in spans} <= set(got[doc_id][4].split(","))


def test_near_duplicates(spark, odd, texts):
    prints = {i: _plain_fingerprint(t) for i, t in texts.items()}
    ids, values = np.array(list(prints)), np.array(list(prints.values()), np.uint64)
    pairs = [(int(a), int(b)) for i, a in enumerate(ids) for b in ids[i + 1 :][np.bitwise_count(values[i + 1 :] ^ values[i]) <= 3]]
    roots = _groups(pairs, prints)
    assert rows_of(document_near_duplicates(spark, odd)) == {i: (f"{p:016x}", roots[i]) for i, p in prints.items()}


def test_equal_texts(spark, odd, texts):
    bare = {i: re.sub(r"[ \t-\r]", "", t) for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in bare.items():
        groups[t].append((-len(texts[i]), i))
    expected = {i: (min(groups[t])[1], len(groups[t]), i == min(groups[t])[1], sha(t)) for i, t in bare.items()}
    assert rows_of(document_duplicates(spark, odd)) == expected


def test_mix(spark, odd, texts):
    sizes = {i: len(re.findall(r"[^ \t-\r]+", t)) for i, t in texts.items()}
    source = {r["doc_id"]: r["source"] for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "source").collect()}
    whole, taken, target = Counter(), Counter(), {}
    for i, n in sizes.items():
        whole[source[i]] += n
    for i, (size, source_size, aim, words) in rows_of(document_mix(spark, odd)).items():
        assert (size, source_size) == (sizes[i], whole[source[i]]) and 0 <= words <= 2 * size
        taken[source[i]] += words
        target[source[i]] = aim
    assert all(abs(taken[s] - target[s]) <= 1000 for s in whole)


def test_perspectives(spark, odd):
    turns = {tuple(r) for r in spark.read.parquet(f"{odd}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()}
    spoken = defaultdict(set)
    for conv, _, role, _ in turns:
        spoken[conv].add(role or "unknown")
    rows = conversation_perspectives(spark, odd).collect()
    assert {(r["conv_id"], r["assistant"]) for r in rows} == {(c, s) for c, names in spoken.items() for s in names - {"system"}}
    learned = defaultdict(list)
    for r in rows:
        learned[r["conv_id"], r["assistant"]] += [r["text"][s["start"] : s["end"]] for s in r["learned"]]
    for (conv, name), found in learned.items():
        assert sorted(found) == sorted(t or "" for c, n, role, t in {(c, n, r or "unknown", t or "") for c, n, r, t in turns} if (c, role) == (conv, name))


def test_stages_on_odd_and_empty_documents(spark, odd):
    for docs in (odd_documents(spark), empty_documents(spark)):
        most = docs.count()
        for name, stage in corpus_pipeline.STAGES:
            made = stage(spark, docs, odd)
            assert name == "encode" or made.columns == docs.columns
            assert made.count() <= (2 if name == "mix" else 1) * most


def test_the_whole_pipeline(spark, odd, texts):
    rows = corpus_pipeline.run(spark, odd).collect()
    assert 0 < len(rows) and {r["doc_id"] for r in rows} <= texts.keys()
    one = sentencepiece.SentencePieceProcessor(model_file=default_vocabulary("piece_bpe_32k.model"))
    assert all(r["n_tokens"] == len(one.encode(texts[r["doc_id"]], add_bos=True, add_eos=True)) for r in rows)
