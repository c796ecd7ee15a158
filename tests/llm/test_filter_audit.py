"""The filter audit against a plain walk through every order."""

from itertools import permutations

import numpy as np
import pytest

from lendlens.llm.filter_audit import filter_interactions, positional_counts

LONG = " ".join(f"w{i}" for i in range(250))
# Made-up texts: each combination of faults occurs, with copies, nulls and odd white space.
ROWS = [
    (1, "x", LONG), (2, "x", LONG), (3, "y", LONG), (4, None, LONG + " $"), (5, "", "a b\x0bc\x85d"),
    (6, "x", None), (7, "x", ""), (8, "y", "A " * 300), (9, "y", "a " * 300), (10, "x", LONG.upper()),
    (11, "x", LONG.upper() + " |"), (12, "y", "Short $"), (13, "y", "Short $"), (None, "x", LONG), (None, "z", "only one"),
    (14, "z", "é" * 10 + "É"), (15, "x", "a " * 300 + "|"), (15, "x", "a " * 300 + "|"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (8, 0, 1), (12, None, 1), (13, 1, None), (13, 0, 1), (99, 1, 1), (None, 1, 1)]


def plain_audit(rows, labels):
    def fails(i, text):
        words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
        own = i if i is not None else float("inf")
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in text for c in "#$%&*|"),
                "E": any((j if j is not None else float("inf")) < own and (t or "") == text for j, _, t in rows)}

    out = {}
    docs = [(s or "", fails(i, t or ""), any(j == i and q == 1 for j, q, _ in labels if i is not None),
             any(j == i and x == 1 for j, _, x in labels if i is not None)) for i, s, t in rows]
    for part in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone, stay = [d for d in left if d[1][f]], [d for d in left if not d[1][f]]
                total[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(stay), len(gone), sum(d[1][f] for d in own) - len(gone),
                    sum(d[1][f] and sum(d[1].values()) == 1 for d in own), sum(d[2] for d in gone), sum(d[3] for d in gone)]
                left = stay
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


@pytest.mark.parametrize("size", [0, 1, 2, 3, 100, 1001])
def test_positional_counts(size):
    words = np.random.default_rng(size).integers(0, 2**32, size, dtype=np.uint32)
    assert positional_counts(words).tolist() == [int(((words >> b) & 1).sum()) for b in range(32)]


def test_equals_a_walk_through_every_order(spark):
    documents = spark.createDataFrame(ROWS, "doc_id long, source string, text string").repartition(3).selectExpr("*", "1 as failed", "2 as place")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    rows = filter_interactions(documents, labels).collect()
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in rows} == plain_audit(ROWS, LABELS)
    assert len(rows) == 120 * 5 * 4


def test_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, source string, text string")
    assert filter_interactions(documents, spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")).count() == 0
