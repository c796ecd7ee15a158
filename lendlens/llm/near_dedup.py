"""Near-duplicate documents by SimHash and a Gray-ordered hierarchical index.

Fingerprints that differ in few bits agree on at least one of several bit blocks, so
only those sharing a block meet in a task. There they are sorted by Gray rank, which
puts codes with common bits side by side. Each node of the index keeps the bits that
all codes below it share; two nodes whose shared bits already differ too often are
dropped with everything below them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlens.llm.batches import spare_name, with_text_columns
from lendlens.llm.components import connected_components
from lendlens.session import shared_dir

FAN = 8
#: Pairs of nodes that a task compares at a time.
FRONT = 20_000


def text_fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash over shingles of white-space separated words, A-Z in lower case.

    A text with fewer words is one shingle; one without words has fingerprint zero.
    A bit is set where more than half of the shingle hashes, repeats included, have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    if len(words) > shingle:
        starts, ends = starts[:len(words) - shingle + 1], ends[shingle - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], dtype=">u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big", signed=True)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Index over the codes of many groups; ``groups`` must be sorted."""

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        order = np.lexsort((gray_rank(codes), groups))
        self.order = order
        bits, shared, group = codes[order], np.full(len(codes), ~np.uint64(0)), groups[order]
        #: For each level from the codes upwards: common bits, mask of shared bits, first child, children.
        self.levels = [(bits, shared, None, None)]
        while len(group) > 1 and (group[1:] == group[:-1]).any():
            first_of_group = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            place = np.arange(len(group)) - np.repeat(first_of_group, np.diff(np.append(first_of_group, len(group))))
            first = np.flatnonzero(place % FAN == 0)
            both = np.bitwise_and.reduceat(bits, first)
            shared = np.bitwise_and.reduceat(shared, first) & ~(np.bitwise_or.reduceat(bits, first) ^ both)
            bits, group = both, group[first]
            self.levels.append((bits, shared, first, np.diff(np.append(first, len(place)))))

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of places (in index order) of codes in one group within ``radius`` bits."""
        top = np.arange(len(self.levels[-1][0]))
        stack = [(len(self.levels) - 1, top, top)]
        while stack:
            level, left, right = stack.pop()
            if len(left) > FRONT:
                half = len(left) // 2
                stack += [(level, left[:half], right[:half]), (level, left[half:], right[half:])]
                continue
            if level == 0:
                yield left, right
                continue
            _, _, first, size = self.levels[level]
            bits, shared, _, _ = self.levels[level - 1]
            i, j = np.meshgrid(np.arange(FAN), np.arange(FAN), indexing="ij")
            a, b = first[left][:, None] + i.ravel(), first[right][:, None] + j.ravel()
            real = (i.ravel() < size[left][:, None]) & (j.ravel() < size[right][:, None])
            real &= (a < b) | ((a == b) & (level > 1))
            a, b = a[real], b[real]
            near = np.bitwise_count((bits[a] ^ bits[b]) & shared[a] & shared[b]) <= radius
            if near.any():
                stack.append((level - 1, a[near], b[near]))

    def forest(self, radius: int) -> np.ndarray:
        """For each code, in the given order, the position of one code that stands for all linked to it."""
        root = np.arange(len(self.order))
        for a, b in self.links(radius):
            while True:
                low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
                if (low == high).all():
                    break
                np.minimum.at(root, high, low)
                while (root != root[root]).any():
                    root = root[root]
        out = np.empty_like(root)
        out[self.order] = self.order[root]
        return out


def linked_codes(codes: DataFrame, radius: int, most: int = 8192) -> DataFrame:
    """Links (a, b) that join all distinct ``code`` values within ``radius`` bits, directly or in steps.

    A block value that more than ``most`` codes share is dealt into chunks, and each
    pair of chunks meets in a group of its own.
    """
    blocks = radius + 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    keys = F.array(*[F.shiftrightunsigned("code", low).bitwiseAND((1 << (high - low)) - 1) * blocks + k
                     for k, (low, high) in enumerate(zip(edges, edges[1:], strict=False))])
    placed = codes.select("code", F.explode(keys).alias("key"))
    counts = placed.groupBy("key").agg(F.ceil(F.count("*") / most).cast("int").alias("chunks")).where("chunks > 1")
    chunk = F.pmod(F.xxhash64("code"), F.col("chunks")).cast("int")
    dealt = (placed.join(counts, "key", "left").fillna(1, ["chunks"])
             .select("code", "key", chunk.alias("own"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
             .select("code", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high"))

    def forest(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        code, key, low, high = (table.column(c).to_numpy() for c in ("code", "key", "low", "high"))
        new = np.append(True, (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1]))
        root = GrayIndex(code.view(np.uint64), np.cumsum(new)).forest(radius)
        other = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(code[other]), pa.array(code[root[other]])], names=["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) < 50_000:
                continue
            # The last group may go on in the next batch.
            table = pa.Table.from_batches(held).combine_chunks()
            mark = [table.column(c).to_numpy() for c in ("key", "low", "high")]
            same = np.logical_and.reduce([m == m[-1] for m in mark])
            cut = len(same) - int(same[::-1].argmin() if not same.all() else len(same))
            if cut:
                yield forest(table.slice(0, cut).to_batches())
            held = table.slice(cut).to_batches()
        if held:
            yield forest(held)

    return dealt.mapInArrow(search, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``documents``.

    Documents link when their fingerprints differ in ``radius`` bits or fewer;
    ``component_id`` is the smallest doc_id that links reach, the document's own
    included. Null and empty texts have fingerprint zero and link like any other.
    Rows without a doc_id link too; a component of only such rows has a null id.
    Repeated rows get the same result. Other columns are not used.
    """
    shared_dir(documents.sparkSession)
    prints = with_text_columns(documents.select("doc_id", "text"), "text", [T.StructField("code", T.LongType())],
                               lambda batch: [[text_fingerprint(t, shingle) for t in batch]])
    prints = prints.select("doc_id", "code").checkpoint()
    codes = prints.groupBy("code").agg(F.min("doc_id").alias("least"))
    roots = connected_components(linked_codes(codes.select("code"), radius))
    named = (codes.join(roots.withColumnRenamed("node", "code"), "code", "left")
             .select("code", F.coalesce("root", "code").alias("root"), "least"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return (prints.join(named.join(least, "root").select("code", "component_id"), "code")
            .select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(documents: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``documents`` with one document of each component: the one with the smallest doc_id.

    Rows without a doc_id stay, since nothing tells them apart; rows that share a
    doc_id are one document and stay or go together.
    """
    dropped = spare_name(documents, "dropped")
    others = (near_duplicates(documents, shingle, radius).where("doc_id != component_id")
              .select(F.col("doc_id").alias(dropped)).distinct())
    return documents.join(others, documents["doc_id"] == others[dropped], "left_anti")
