"""How text filters act together: what each one removes, in every order.

Five filters leave 32 subsets that a corpus could be cleaned with. A document becomes
a 32-bit word, bit s telling whether it survives subset s. Counting the set bits of
each position over a part's words gives the survivors of all subsets at once, and
these hold every figure of every order: what a filter removes after others is the
difference of two survivor counts.
"""

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
COPY = 1 << FILTERS.index("E")
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
#: Bit s of SURVIVES[f] is set when a text that fails the filters f passes all of s.
SURVIVES = np.array([sum(1 << s for s in range(SUBSETS) if not f & s) for f in range(SUBSETS)], dtype=np.uint32)
#: The same order for rows without an id: behind all others.
LAST = (1 << 63) - 1


def failed_filters(text: str | None) -> int:
    """The filters A to D that a text fails, as bits.

    A: under 200 words. B: under half of the words are distinct. C: over 2 % capitals.
    D: holds one of # $ % & * |. Null counts as empty.
    """
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return ((len(words) < 200)
            | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 2 * len(text)) << 2
            | (len(raw.translate(None, SYMBOLS)) < len(raw)) << 3)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, by carry-save addition.

    Three words of one weight become a sum word of that weight and a carry word of
    twice the weight, for all 32 positions at a time.
    """
    counts = np.zeros(32, dtype=np.int64)
    weight = 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            either = a ^ b
            carries.append((a & b) | (either & c))
            words = np.concatenate([either ^ c, words[3 * third:]])
        for word in words:
            counts += weight * ((word >> np.arange(32, dtype=np.uint32)) & np.uint32(1)).astype(np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def _marked(documents: DataFrame) -> DataFrame:
    """One short row for each document: its order, part, failed filters A to D and text digest."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            digests = [hashlib.sha256((t or "").encode("utf-8", "surrogatepass")).digest() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("place"), batch.column("part"),
                 pa.array([failed_filters(t) for t in texts], pa.int32()), pa.array(digests, pa.binary())],
                names=["doc_id", "place", "part", "failed", "digest"])

    rows = documents.select("doc_id", F.coalesce("doc_id", F.lit(LAST)).alias("place"),
                            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), "text")
    return rows.mapInArrow(mark, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, place long, part string, "
                                 "failed int, digest binary")


def subset_survivors(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part`` and, for each of the 32 subsets of filters, the documents that survive it.

    ``documents`` has an integer doc_id, text and source; ``labels`` has doc_id, quality
    and toxic. The columns ``documents``, ``good`` and ``toxic`` are arrays of 32 counts:
    of all documents, of those labelled quality 1, and of those labelled toxic 1. Bit k
    of a subset's index stands for the k-th of FILTERS.

    Filter E drops a text that a row with a smaller doc_id has too. Rows without a
    doc_id come after all others, and rows that share an id don't drop each other. A
    document with several labels has a label if one of them says so. Null texts are
    empty, a null source is the part ''. Without documents there are no rows.
    """
    rows = _marked(documents).checkpoint()
    first = rows.groupBy("digest").agg(F.min("place").alias("place")).withColumn("is_first", F.lit(True))
    known = (labels.where("doc_id is not null").groupBy("doc_id")
             .agg(F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic")))
    copy = F.when(F.col("is_first"), 0).otherwise(COPY)
    # The id is part of the key: a text with very many copies still spreads over all tasks.
    told = (rows.join(first, ["place", "digest"], "left").join(known, "doc_id", "left")
            .select("part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
                    F.col("failed").bitwiseOR(copy).alias("failed")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = batch.column("part").dictionary_encode()
            good, toxic = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("good", "toxic"))
            words, place = SURVIVES[batch.column("failed").to_numpy()], parts.indices.to_numpy()
            out: list[tuple] = []
            order = np.argsort(place, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(place[order])) + 1):
                out.append((parts.dictionary[int(place[own[0]])].as_py(), *(
                    positional_counts(words[own[keep]]).tolist() for keep in (slice(None), good[own], toxic[own]))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [pa.string()] + [pa.list_(pa.int64())] * 3)],
                names=["part", "documents", "good", "toxic"])

    counted = told.mapInArrow(count, "part string, documents array<long>, good array<long>, toxic array<long>")
    total = lambda c: F.array(*[F.sum(F.col(c)[s]) for s in range(SUBSETS)]).alias(c)
    return counted.groupBy("part").agg(total("documents"), total("good"), total("toxic"))


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of all 120 orders, for every part of the corpus.

    One row per part, filter_order and step. Counts of documents: ``kept`` after the
    step; ``removed`` by it; ``redundant``, which fail its filter but were gone before;
    ``unique_fails``, which fail its filter alone; ``good_lost`` and ``toxic_lost``,
    removed by it with quality 1 or toxic 1; ``shapley``, the filter's removals summed
    over all orders. See ``subset_survivors`` for nulls, ties and labels.
    """
    def orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = list(permutations(range(len(FILTERS))))
        for batch in batches:
            for row in batch.to_pylist():
                kept, good, toxic = row["documents"], row["good"], row["toxic"]
                out, sums = [], dict.fromkeys(range(len(FILTERS)), 0)
                for order in every:
                    done = 0
                    for step, k in enumerate(order, 1):
                        now = done | 1 << k
                        removed = kept[done] - kept[now]
                        sums[k] += removed
                        out.append((k, "".join(FILTERS[i] for i in order), step, kept[now], removed,
                                    kept[0] - kept[1 << k] - removed, kept[SUBSETS - 1 - (1 << k)] - kept[-1],
                                    good[done] - good[now], toxic[done] - toxic[now]))
                        done = now
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(out)), pa.array(columns[1]), pa.array(columns[2], pa.int32()),
                     *[pa.array(c, pa.int64()) for c in columns[3:]], pa.array([sums[k] for k in columns[0]], pa.int64())],
                    names=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                           "good_lost", "toxic_lost", "shapley"])

    return subset_survivors(documents, labels).mapInArrow(
        orders, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")
