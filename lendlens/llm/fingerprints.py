"""SimHash fingerprints of documents and search within a Hamming radius.

Each term of a text votes with its weight on every bit of the fingerprint: for a one
where its hash has a one, against it elsewhere. The share of equal bits of two
fingerprints tells the angle between the two texts' term vectors.
"""

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlens.llm.batches import with_text_columns

BITS = 128
HEX = BITS // 4
#: Distinct words whose hash a task remembers before it starts anew.
REMEMBERED = 200_000
_hashes: dict[bytes, int] = {}


def _scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_simhash(text: str | None) -> str:
    """Fingerprint in hex. Terms are pairs of neighbouring words; a term that occurs n times weighs 1 + floor(log2 n)."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    if not words:
        return "0" * HEX
    if len(_hashes) > REMEMBERED:
        _hashes.clear()
    for w in [w for w in words if w not in _hashes]:
        _hashes[w] = xxhash.xxh3_64_intdigest(w)
    one = np.fromiter(map(_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    terms = _scramble(one[:-1] * np.uint64(3) + one[1:]) if len(one) > 1 else one
    terms, times = np.unique(terms, return_counts=True)
    # A term counts once more for each power of two that its occurrences reach.
    votes, weight = np.zeros(BITS, dtype=np.int64), 0
    while len(terms):
        votes += _bit_counts(terms)
        weight += len(terms)
        terms, times = terms[times > 1], times[times > 1] // 2
    return np.packbits(votes * 2 > weight).tobytes().hex()


def _bit_counts(terms: np.ndarray) -> np.ndarray:
    """How many of the terms' hashes have each bit set."""
    total = np.zeros(BITS, dtype=np.int64)
    lanes = np.arange(1, BITS // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for i in range(0, len(terms), 4096):
        hashes = _scramble(terms[i:i + 4096, None] + lanes)
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, BITS // 8), axis=1).sum(axis=0, dtype=np.int64)
    return total


def with_fingerprint(documents: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``documents`` with the fingerprint of column ``text``; null and empty texts have all bits zero."""
    return with_text_columns(documents, text, [T.StructField(name, T.StringType())],
                             lambda batch: [[text_simhash(t) for t in batch]])


def differing_bits(a: str | Column, b: str | Column) -> Column:
    """Number of bits in which two hex fingerprints differ."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    part = lambda x, k: F.conv(F.substring(x, 8 * k + 1, 8), 16, 10).cast("long")
    return sum((F.bit_count(part(a, k).bitwiseXOR(part(b, k))) for k in range(1, HEX // 8)),
               F.bit_count(part(a, 0).bitwiseXOR(part(b, 0))))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated cosine of the two texts' term vectors, 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(differing_bits(a, b) * F.lit(np.pi / BITS)))


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int) -> DataFrame:
    """All pairs (query, fingerprint) of distinct values that differ in ``radius`` bits or fewer.

    Both inputs have a column ``fingerprint``. Fingerprints are cut into radius + 1
    blocks at least, of which a pair within the radius has one in common; each block
    has its own table, keyed by the block's value. Nulls match nothing.
    """
    digits = next(d for d in (32, 16, 8, 4, 2, 1) if HEX // d > radius or d == 1)
    if radius >= HEX // digits:
        raise ValueError(f"radius must be under {HEX}")

    def table(df: DataFrame, name: str) -> DataFrame:
        blocks = F.array(*[F.concat(F.lit(f"{k}:"), F.substring("fingerprint", k * digits + 1, digits)) for k in range(HEX // digits)])
        return df.select("fingerprint").where("fingerprint is not null").distinct().select(
            F.col("fingerprint").alias(name), F.explode(blocks).alias("block"))

    return (table(queries, "query").join(table(fingerprints, "fingerprint"), "block")
            .where(differing_bits("query", "fingerprint") <= radius).select("query", "fingerprint").distinct())
