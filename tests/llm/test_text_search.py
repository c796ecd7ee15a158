"""Decontamination, near-duplicates and fingerprints against brute force."""

import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lendlens.llm.components import connected_components
from lendlens.llm.decontamination import hit_words, mark_passages, remove_passages
from lendlens.llm.fingerprints import BITS, likeness, near_fingerprints, text_simhash, with_fingerprint
from lendlens.llm.near_dedup import GrayIndex, drop_near_duplicates, gray_rank, linked_codes, near_duplicates, text_fingerprint

DOCS = "doc_id long, text string"


def plain_words(text):
    out, word = [], b""
    for b in (text or "").encode():
        b = b + 32 if 65 <= b <= 90 else b
        if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128:
            word += bytes([b])
        else:
            out, word = out + [word] * bool(word), b""
    return out + [word] * bool(word)


def expected_hits(text, items, window=10):
    words, hit, found = plain_words(text), set(), set()
    for item, body in items:
        own = plain_words(body)
        size = min(window, len(own))
        for k in range(len(own) - size + 1) if own else ():
            for i in range(len(words) - size + 1):
                if words[i:i + size] == own[k:k + size]:
                    hit |= set(range(i, i + size))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def random_words(rng, n, vocabulary="a b c dé".split()):
    return " ".join(rng.choice(vocabulary) for _ in range(n))


@pytest.mark.parametrize("part_words", [1_000_000, 25])
def test_passages_match_brute_force(spark, part_words):
    rng = random.Random(3)
    items = [(i, random_words(rng, n)) for i, n in enumerate([14, 10, 3, 12, 5, 1, 11])] + [(20, ""), (21, None), (22, "zz! ZZ")]
    docs = [(i, random_words(rng, rng.choice([0, 2, 8, 30, 60]))) for i in range(40)]
    docs += [(40, None), (41, ""), (42, "..."), (43, "x zz-zz y"), (43, "x zz-zz y"), (None, "zz zz"), (44, items[0][1].upper() + " tail")]
    frame = spark.createDataFrame([(a, b, "x") for a, b in docs], DOCS + ", n_words string")
    got = mark_passages(frame, spark.createDataFrame(items, "item_id long, text string"), part_words=part_words).withColumn("hit", hit_words("hit_runs")).collect()
    assert len(got) == len(docs)
    for row in got:
        assert (row["n_words"], row["hit"], row["hit_items"]) == expected_hits(row["text"], items), row


def test_passages_are_removed_and_clean_documents_stay(spark):
    item = " ".join(f"w{i}" for i in range(12))
    docs = [(1, f"Before it. {item}! After it, {' '.join('abcdefghijklm')}.", 5), (2, item, 5), (3, "Nothing here.", 5), (4, None, None), (5, "", 0)]
    frame = spark.createDataFrame(docs, DOCS + ", n_chars long")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = {r["doc_id"]: r for r in remove_passages(frame, items).collect()}
    assert got[1]["text"] == f"Before it. ! After it, {' '.join('abcdefghijklm')}." and got[1]["n_chars"] == len(got[1]["text"])
    assert 2 not in got and got[3]["text"] == "Nothing here." and got[3]["n_chars"] == 5
    assert got[4]["text"] is None and got[5]["text"] == ""
    assert remove_passages(frame, items.limit(0)).count() == 5 and remove_passages(frame.limit(0), items).count() == 0


def expected_fingerprint(text, shingle):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\r\f\v" else c for c in text or "").split(" ") if w]
    if not words:
        return 0
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def expected_components(codes, radius):
    root = dict(enumerate(range(len(codes))))
    for i, j in itertools.combinations(range(len(codes)), 2):
        if (codes[i] ^ codes[j]).bit_count() <= radius:
            a, b = root[i], root[j]
            root = {k: a if v == b else v for k, v in root.items()}
    return root


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    long = [f"word{i}" for i in range(400)]
    texts = [" ".join(long), " ".join([*long[:-1], "other"]), " ".join([*long, "more"]), "  ÄB c d \n e F ", "äb C", None, "", " \t", "one two three",
             "One Two\nthree"] + [random_words(rng, 50, long) for _ in range(30)]
    docs = [(100 - i, t) for i, t in enumerate(texts)] + [(50, texts[0]), (100, texts[0]), (None, "alone")]
    got = near_duplicates(spark.createDataFrame([(*d, 1) for d in docs], DOCS + ", code int"), 4, 4).collect()
    codes = [expected_fingerprint(t, 4) for _, t in docs]
    roots = expected_components(codes, 4)
    wanted = sorted((str(d[0]), f"{c:016x}", str(min((docs[j][0] for j in roots if roots[j] == roots[i] and docs[j][0] is not None), default=None)))
                    for i, (d, c) in enumerate(zip(docs, codes, strict=True)))
    assert sorted((str(r[0]), r[1], str(r[2])) for r in got) == wanted
    kept = drop_near_duplicates(spark.createDataFrame(docs, DOCS), 4, 4)
    assert {r[0] for r in kept.select("doc_id").collect()} == {r[2] for r in got}
    assert near_duplicates(spark.createDataFrame([], DOCS), 4, 4).count() == 0


def near_codes(rng, n, centres=3):
    base = [rng.getrandbits(64) for _ in range(centres)]
    out = {rng.getrandbits(64) for _ in range(n)}
    for _ in range(n):
        code = rng.choice(base)
        for bit in rng.sample(range(64), rng.randint(0, 5)):
            code ^= 1 << bit
        out.add(code)
    return sorted(out)


def test_gray_index_finds_every_link():
    rng = random.Random(1)
    assert gray_rank(np.array([i ^ i >> 1 for i in range(100)], dtype=np.uint64)).tolist() == list(range(100))
    codes = near_codes(rng, 150)
    groups = np.sort(np.array([rng.choice([1, 1, 1, 2]) for _ in codes]))
    index = GrayIndex(np.array(codes, dtype=np.uint64), groups)
    found = {tuple(sorted((int(index.order[i]), int(index.order[j])))) for a, b in index.links(4) for i, j in zip(a, b, strict=True)}
    assert found == {(i, j) for i, j in itertools.combinations(range(len(codes)), 2)
                     if groups[i] == groups[j] and (codes[i] ^ codes[j]).bit_count() <= 4}


@pytest.mark.parametrize("most", [8192, 20])
def test_linked_codes_join_the_same_components(spark, most):
    codes = near_codes(random.Random(2), 200)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    links = linked_codes(spark.createDataFrame([(c,) for c in signed], "code long"), 4, most)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    wanted = expected_components(codes, 4)
    groups = {}
    for i, c in enumerate(signed):
        groups.setdefault(wanted[i], set()).add(c)
    assert {frozenset(g) for g in groups.values()} == {
        frozenset(c for c in signed if roots.get(c, c) == r) for r in {roots.get(c, c) for c in signed}}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(50)] + [(5, 5), (1, 0)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {1000 + i: 1000 for i in range(1, 50)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_of_hand_made_text():
    for text in ("a", "a b c d e f", "A a A a a a a", None, "", "x  y\tz"):
        assert text_fingerprint(text, 4) % (1 << 64) == expected_fingerprint(text, 4)


def test_simhash_tells_edits_from_other_texts(spark):
    rng = random.Random(8)
    vocabulary = [f"v{i}" for i in range(300)]
    rows = []
    for i in range(30):
        text = random_words(rng, 90, vocabulary)
        rows.append((i, text, text[:len(text) * 2 // 3] + random_words(rng, 30, vocabulary), random_words(rng, 90, vocabulary)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    for c in ("text", "edited", "other"):
        frame = with_fingerprint(frame, c, f"print_{c}")
    for r in frame.select(likeness("print_text", "print_edited").alias("a"), likeness("print_text", "print_other").alias("b"),
                          likeness("print_text", "print_text").alias("c")).collect():
        assert r["a"] > 0.4 > 0.3 > r["b"] and r["c"] == 1
    assert text_simhash(None) == text_simhash(" ") == "0" * (BITS // 4)


def test_block_tables_find_all_near_fingerprints(spark):
    rng = random.Random(4)
    base = rng.getrandbits(BITS)
    values = [base ^ sum(1 << b for b in rng.sample(range(BITS), n)) for n in range(12) for _ in range(4)]
    texts = [f"{v:0{BITS // 4}x}" for v in values]
    frame = spark.createDataFrame([(t,) for t in [*texts, None, texts[0]]], "fingerprint string")
    for radius in (0, 3, 8):
        got = {tuple(r) for r in near_fingerprints(frame.limit(10), frame, radius).collect()}
        assert got == {(a, b) for a in texts[:10] for b in texts if (int(a, 16) ^ int(b, 16)).bit_count() <= radius}
    assert near_fingerprints(frame.where(F.lit(False)), frame, 3).count() == 0
