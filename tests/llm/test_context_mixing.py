"""Language-model scores: exact counts, real probabilities, and independence from how rows are dealt."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlens.llm import context_mixing as cm


def made_up_texts(seed: int = 1) -> list[tuple]:
    draw = random.Random(seed)
    words = ["".join(draw.choices(["ab", "re", "ti", "on", "üb"], k=draw.randint(1, 4))) for _ in range(300)]
    texts = []
    for _ in range(120):  # each word is followed by one of three
        at, text = draw.randrange(300), []
        for _ in range(draw.randint(1, 150)):
            text.append(words[at])
            at = (7 * at + draw.choice([1, 2, 5])) % 300
        texts.append(" ".join(text))
    rows = [(i, t) for i, t in enumerate(texts)]
    return rows + [(120, None), (121, ""), (122, " \x0b\n"), (123, texts[0].upper()), (124, "Ünseen " * 300), (None, "ab re"), (5, texts[5])]


def score(spark, rows, parts):
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts).selectExpr("*", "1 as tokens", "2 as n")
    return sorted((tuple(r) for r in cm.score_texts(documents, F.col("doc_id") % 4 != 0).collect()), key=str)


def test_counts_and_baseline(spark):
    rows = made_up_texts()
    split = lambda t: [*cm.lower_words(t), b""]
    count = Counter(w for i, t in rows if i is not None and i % 4 for w in split(t))
    total = sum(count.values())
    want = []
    for i, t in rows:
        words = split(t)
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
        want.append((i, len((t or "").encode()), len(words), sum(count[w] > 0 for w in words), total, pytest.approx(base)))
    found = score(spark, rows, 3)
    assert Counter(r[0] for r in found) == Counter(i for i, _ in rows)
    assert {r[0]: r[:6] for r in found} == {w[0]: w for w in want}
    held = [r for r in found if r[0] is not None and r[0] % 4 == 0 and r[0] < 120]
    assert sum(r[6] for r in held) > sum(r[5] for r in held)
    assert all(r[6] < 0 for r in found)


def test_same_scores_for_any_partitions(spark, monkeypatch):
    one = score(spark, made_up_texts(), 1)
    monkeypatch.setattr(cm, "CHUNK", 500)
    many = score(spark, made_up_texts(), 7)
    assert [r[0] for r in one] == [r[0] for r in many]
    assert np.allclose([r[6] for r in one], [r[6] for r in many], rtol=1e-6)


def test_chances_of_all_next_tokens_sum_to_one():
    draw = np.random.default_rng(3)
    rank = np.minimum(draw.geometric(0.05, 4000) - 1, 62)
    tables = cm.new_tables()
    cm.learn(tables, cm.Tokens(rank, np.array([4000])), np.arange(4000), np.arange(5))
    tables = [t.astype(np.float32) for t in tables[:-1]] + tables[-1:]
    begin = rank[:100]
    before = cm.text_bits(tables, cm.Tokens(begin, np.array([100])), np.array([100]))
    total = 0.0
    for new in range(-1, 63):
        text = np.append(begin, new)
        total += 2 ** float((before - cm.text_bits(tables, cm.Tokens(text, np.array([101])), np.array([101])))[0])
    assert 0.9 < total <= 1.2  # a right guess is counted once more under its own rank; longer ranks hold the rest


def test_chances_of_all_spellings_sum_to_one():
    tables = cm.new_tables()
    cm.learn_spelling(tables, [b"ab", b"abc", b"b", b"a"] * 20)
    tables = [t.astype(np.float32) for t in tables]
    words = [bytes(w) for n in (1, 2, 3) for w in itertools.product(b"abc", repeat=n)]
    assert 0.5 < (2.0 ** -cm.spelling_bits(tables, words)).sum() <= 1


def test_empty_table_and_no_training_texts(spark):
    assert score(spark, [], 1) == []
    found = score(spark, [(0, "a b"), (4, None)], 2)
    assert [r[:5] for r in found] == [(0, 3, 3, 0, 0), (4, 0, 1, 0, 0)]
    assert all(np.isfinite(r[6]) for r in found)


def test_weights_follow_every_decision():
    draw = np.random.default_rng(5)
    sizes = np.array([1, 40, 7, 150])
    rank = np.minimum(draw.geometric(0.1, sizes.sum()) - 1, 62)
    counts = cm.new_tables()
    cm.learn(counts, cm.Tokens(rank, sizes), np.arange(len(rank)), np.arange(3))
    tables = [t.astype(np.float32) for t in counts[:-1]] + [np.zeros_like(counts[-1])]
    chances = (tables[0][1::2] + 0.02) / (tables[0][::2] + tables[0][1::2] + 0.04)
    want = []
    for text in np.split(rank, np.cumsum(sizes)[:-1]):
        tokens, bits = cm.Tokens(text, np.array([len(text)])), float(np.maximum(np.frexp(text + 1.0)[1] - 1 - cm.DIGITS, 0).sum())
        for gate in range(cm.GATES):
            weights = np.full(cm.CONTEXTS, cm.START_WEIGHT)
            own, nodes, outcomes = tokens.decisions(gate, np.arange(len(text)))
            for node, bit, *slots in zip(nodes, outcomes, *tokens.slots(own, nodes)):
                plain = float(chances[int(node)])
                seen = [t[2 * s:2 * s + 2] for t, s in zip(tables[1:], slots)]
                base = math.log(plain / (1 - plain))
                hints = np.array([math.log((yes + cm.PRIOR * plain) / (no + cm.PRIOR * (1 - plain))) - base for no, yes in seen])
                chance = 1 / (1 + math.exp(-base - weights @ hints))
                bits -= math.log2(chance if bit else 1 - chance)
                weights += cm.RATE * (bit - chance) * hints
        want.append(bits)
    assert np.allclose(cm.text_bits(tables, cm.Tokens(rank, sizes), sizes), want, rtol=1e-5)


def test_lanes_side_by_side_score_like_one_by_one():
    rng = np.random.default_rng(4)
    lane = np.repeat(np.arange(7), [3, 0, 40, 1, 0, 40, 12])  # two lanes have no decision
    bit = rng.integers(0, 2, len(lane)).astype(np.float32)
    inputs = [rng.normal(size=len(lane)).astype(np.float32) for _ in range(3)]
    wanted = [cm.mixed_chances(np.zeros((lane == k).sum(), dtype=np.int64), bit[lane == k], [x[lane == k] for x in inputs])
              for k in np.unique(lane)]
    assert np.allclose(cm.mixed_chances(lane, bit, inputs), np.concatenate(wanted), atol=1e-6)


def test_columns_of_decisions_score_like_each_alone():
    rng = np.random.default_rng(6)
    lane = np.repeat(np.arange(4), [5, 1, 30, 12])
    bit = rng.integers(0, 2, (len(lane), 3)).astype(np.float32)
    inputs = [rng.normal(size=bit.shape).astype(np.float32) for _ in range(3)]
    wanted = [cm.mixed_chances(lane, bit[:, k], [x[:, k] for x in inputs]) for k in range(3)]
    assert np.allclose(cm.mixed_chances(lane, bit, inputs), np.stack(wanted, axis=1), atol=1e-6)
    assert cm.mixed_chances(lane[:0], bit[:0], [x[:0] for x in inputs]).shape == (0, 3)
