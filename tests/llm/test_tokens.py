"""Packing and token counts against the tokenizer library."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendlens.llm.packing import pack_documents
from lendlens.llm.token_counts import count_tokens
from lendlens.llm.tokenizing import PieceEncoder, encoder, tokenizer_path

TEXTS = ["Hello  world", "", None, "a  b\n\n c \t", "it's <|endoftext|> here<|endoftext|>\n", "  lead", "trail  ", "\x1c odd\x1d\x1f x\x85y", "é ́x",
         "日本語 text  z", "Straße ÀÉ ŒUVRE naïve İstanbul ǅ ŉ word,word' don't's (x) a_b \"q\"", "don't we'll 12 345!!  ...", "\r\n\r\n", "x" * 3000, "word " * 9000, "Hello  world"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    path = tokenizer_path(None, name)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        own = encoder(f.read())
    assert own.by_piece
    texts = [t or "" for t in TEXTS]
    wanted = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in own.ids(texts)] == wanted
    assert own.counts(texts) == [len(w) for w in wanted]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_every_letter_before_punctuation(name):
    path = tokenizer_path(None, name)
    with open(path, encoding="utf-8") as f:
        own = encoder(f.read())
    texts = [f"{before}{chr(c)}{after}" for c in range(0x21, 0x250) for before in ("", "a", " ") for after in (".", "'s", "-a")]
    assert [x.tolist() for x in own.ids(texts)] == [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_on_a_new_line_are_known_words(name):
    path = tokenizer_path(None, name)
    with open(path, encoding="utf-8") as f:
        known = PieceEncoder(f.read()).known
    words = ["First", "second", "Élan", "third-rate", "'s", "日本語"]
    assert [np.frombuffer(known[f"\n{w}"], "<u4").tolist() for w in words] == [
        e.ids for e in Tokenizer.from_file(path).encode_batch([f"\n{w}" for w in words], add_special_tokens=False)]
    known.encode = None  # words of Latin letters need no full encoding, wherever they stand
    assert known["\nFourth"] == known["\n"] + known["Fourth"]


def test_counts_come_from_the_cache(spark, scratch):
    path = tokenizer_path(None, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, digest int")
    cache = os.path.join(scratch, "cache")
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(spark, docs, path, cache).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "").ids)) for i, t in enumerate(TEXTS)}
    stored = spark.read.parquet(cache)
    assert stored.count() == len({t or "" for t in TEXTS})
    more = docs.unionByName(spark.createDataFrame([(99, "new one", 0), (99, "new one", 0)], docs.schema))
    assert count_tokens(spark, more, path, cache).count() == len(TEXTS) + 2
    assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS}) + 1
    assert count_tokens(spark, docs.limit(0), path, cache).count() == 0


@pytest.mark.parametrize("size,windows", [(64, 2), (4096, 16)])
def test_packing_keeps_every_id_once(spark, size, windows):
    path = tokenizer_path(None, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [t for t in TEXTS if t != "x" * 3000] + [f"short text {i} " * (i % 7) for i in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(5)
    rows = pack_documents(docs, path, size=size, open_windows=windows, merged=2).collect()
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part)) and r["doc_tokens"] == len(ids[r["doc_id"]])
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for found, lengths in ((pieces, {i: len(x) for i, x in enumerate(ids)}), (sequences, None)):
        for key, parts in found.items():
            at = 0
            for start, length in sorted(parts):
                assert start == at and length > 0
                at += length
            assert at == lengths[key] if lengths else at <= size
    assert len(pieces) == len(texts)
    # At most one window of each partition is not full.
    assert sum(sum(n for _, n in s) < size for s in sequences.values()) <= 5
    assert pack_documents(docs.limit(0), path).count() == 0
