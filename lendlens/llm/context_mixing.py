"""Language-model scores of texts by online logistic mixing of hashed contexts.

A text is coded token by token. Words that the training texts know have a rank by
frequency; a token is then a row of yes-no decisions: first how many binary digits its
rank has, then the leading digits. An unknown word is spelled out, bit by bit. Several
predictors, each looking at another context through a hashed table of counts, give a
chance for every decision. Their log-odds are added under weights that belong to the
decision's place (the gate) and that each text refines after every decision. The sum of the
decisions' log-probabilities is the probability of the text.

Counts cover all training texts. Texts are dealt into chunks; each chunk is joined with
the ranks and counts of its own words, so no task holds the whole vocabulary.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lendlens.session import run_folder

#: The token that ends every text. No word is empty.
END = b""
#: Tokens after which a chunk of texts is closed.
CHUNK = 2_000_000
#: Tokens worked on at a time; a longer text is still one piece.
GROUP = 125_000
#: Words that are spelled out at a time.
SPELT = 2048
#: Places for hashed contexts in one table of counts: 2 to this power.
SLOT_BITS = 21
SLOTS = 1 << SLOT_BITS
#: Entries of a table that travel in one row.
SLICE = 1 << 18
#: Decisions for the number of digits of a rank, and leading digits that are predicted; later ones are even odds.
LENGTH_BITS, DIGITS = 5, 6
UNKNOWN = (1 << LENGTH_BITS) - 1
NODES = (1 << LENGTH_BITS) + (UNKNOWN + 1) * (1 << DIGITS)
#: Words beyond this rank are spelled out like unknown ones.
MOST_RANKS = (1 << (UNKNOWN - 1)) - 1
GATES = LENGTH_BITS + DIGITS
#: Contexts beside the plain frequency of a decision.
CONTEXTS = 2
#: Words so frequent that they tell the language, and words that are a context of their own.
MARKERS, OWN_CONTEXT = 128, 4096
#: Letters before a spelled bit that its contexts look at.
SPELLING = (1, 2, 3, 4)
#: Places for pairs of words in the table of continuations: 2 to this power.
PAIR_BITS = 21
#: Chance that a guessed continuation is right, by the number of right guesses just before it.
RIGHT = np.array([0.17, 0.65, 0.72, 0.75, 0.78, 0.8, 0.82, 0.85, 0.93])
#: Weight of the plain frequency in the estimate of a context, in occurrences.
PRIOR = 5.0
START_WEIGHT, RATE = 0.5, 0.003


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text between ASCII white space, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(0xBF58476D1CE4E5B9)


def _slots(contexts: list[np.ndarray], node: np.ndarray) -> list[np.ndarray]:
    """Places of a node under several contexts, which come multiplied by the first number of SPREAD."""
    node = node * SPREAD[1]
    return [(((context ^ node) * SPREAD[2]) >> np.uint64(64 - SLOT_BITS)).view(np.int64) for context in contexts]


class Tokens:
    """The tokens of some texts, each with its contexts and decisions. ``rank`` is -1 for unknown words."""

    def __init__(self, rank: np.ndarray, sizes: np.ndarray):
        self.first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        place = np.arange(len(rank))
        self.path = (rank + 1).astype(np.uint64)
        digits = np.frexp((rank + 1).astype(np.float64))[1] - 1
        self.digits = np.where(rank < 0, 0, digits)
        self.length = np.where(rank < 0, UNKNOWN, digits).astype(np.uint64)
        own = np.where((rank >= 0) & (rank < OWN_CONTEXT), rank, OWN_CONTEXT + self.length.astype(np.int64))
        before = np.where(place > self.first, np.roll(own, 1), OWN_CONTEXT + UNKNOWN + 1)
        marks = np.flatnonzero((rank >= 0) & (rank < MARKERS))
        passed = np.searchsorted(marks, place)
        last = [np.where(passed >= k, marks[np.maximum(passed - k, 0)], -1) if len(marks) else np.full(len(rank), -1) for k in (1, 2)]
        near, next_ = (np.where(at >= self.first, rank[at], MARKERS) for at in last)
        self.contexts = [x.astype(np.uint64) * SPREAD[0] for x in (before, near * (MARKERS + 1) + next_ + (1 << 20))]
        # The two words before a token, if known, name a place in the table of continuations.
        self.rank = rank
        known = (place > self.first + 1) & (np.roll(rank, 1) >= 0) & (np.roll(rank, 2) >= 0)
        pair = (np.roll(rank, 2).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.roll(rank, 1).astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
        pair ^= pair >> np.uint64(29)
        pair *= np.uint64(0xBF58476D1CE4E5B9)
        self.pair = np.where(known, (pair >> np.uint64(64 - PAIR_BITS)).astype(np.int64), -1)
        self.mark = ((pair >> np.uint64(20)) & np.uint64(0xFFFF)).astype(np.int64) << 40

    def continuations(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token, the run of right guesses before it (-1: no guess) and whether the guess is right.

        A guess is the word that followed the same two words in a training text.
        """
        held = table[self.pair]
        guessed = (self.pair >= 0) & (held > 0) & (held >> 40 << 40 == self.mark)
        right = guessed & ((held & ((1 << 40) - 1)) - 1 == self.rank)
        place = np.arange(len(right))
        wrong = np.maximum(np.maximum.accumulate(np.where(right, -1, place)), self.first - 1)
        run = place - 1 - np.where(place > self.first, np.roll(wrong, 1), place - 1)
        return np.where(guessed, np.minimum(run, len(RIGHT) - 1), -1), right

    def decisions(self, gate: int, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of ``tokens``, those that have the decision of this gate, its node and its outcome."""
        if gate < LENGTH_BITS:
            length = self.length[tokens]
            node = (1 << gate) + (length >> np.uint64(LENGTH_BITS - gate))
            bit = (length >> np.uint64(LENGTH_BITS - gate - 1)) & np.uint64(1)
            return tokens, node.astype(np.uint64), bit.astype(np.int64)
        depth = gate - LENGTH_BITS
        tokens = tokens[self.digits[tokens] > depth]
        left = (self.digits[tokens] - depth).astype(np.uint64)
        path = self.path[tokens]
        node = np.uint64(1 << LENGTH_BITS) + (self.length[tokens] << np.uint64(DIGITS)) + (path >> left)
        return tokens, node, ((path >> (left - np.uint64(1))) & np.uint64(1)).astype(np.int64)

    def slots(self, tokens: np.ndarray, node: np.ndarray) -> list[np.ndarray]:
        return _slots([context[tokens] for context in self.contexts], node)


def _spelling(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Word number, outcome and slots of every bit of the spelled words; byte 0 ends a word."""
    gap = bytes(max(SPELLING))
    # Zero bytes lead each word; the first of those that follow it is its end.
    letters = np.frombuffer(gap.join([b"", *words, b""]), dtype=np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])
    begin = np.cumsum([len(gap)] + [len(w) + len(gap) for w in words])[:-1]
    sizes = np.array([len(w) + 1 for w in words], dtype=np.int64)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(begin, sizes)
    shift = np.arange(8, dtype=np.uint64)
    letter = letters[at][:, None]
    node = (np.uint64(1) << shift) + (letter >> (np.uint64(8) - shift))
    bit = ((letter >> (np.uint64(7) - shift)) & np.uint64(1)).astype(np.int64)
    past, contexts = np.zeros(len(at), dtype=np.uint64), []
    for k in range(1, max(SPELLING) + 1):
        past = past * np.uint64(0x100000001B3) + letters[at - k] + np.uint64(1)
        if k in SPELLING:
            contexts.append(past + np.uint64(1 << 40))
    return np.repeat(owner, 8), bit.ravel(), _slots([np.repeat(c * SPREAD[0], 8) for c in contexts], node.ravel())


def new_tables() -> list[np.ndarray]:
    """Counts of both outcomes of each decision, of each hashed context and of spelling; last, the continuations."""
    return [np.zeros(2 * NODES, dtype=np.int64)] + [np.zeros(2 * SLOTS, dtype=np.int64) for _ in range(CONTEXTS + 1)] + [np.zeros(1 << PAIR_BITS, dtype=np.int64)]


def learn(tables: list[np.ndarray], tokens: Tokens, learnt: np.ndarray, once: np.ndarray) -> None:
    """Add the decisions of the tokens at ``learnt`` to the counts.

    Those at ``once``, whose words occur nowhere else, count as unknown words too: that
    is how often a new word turns up.
    """
    for gate in range(GATES):
        own, node, bit = tokens.decisions(gate, learnt)
        _count(tables, tokens, own, node, bit)
        if gate < LENGTH_BITS:
            _count(tables, tokens, once, np.full(len(once), (1 << gate) + (UNKNOWN >> (LENGTH_BITS - gate)), dtype=np.uint64), 1)
    follows = learnt[(tokens.pair[learnt] >= 0) & (tokens.rank[learnt] >= 0)]
    np.maximum.at(tables[-1], tokens.pair[follows], tokens.mark[follows] + tokens.rank[follows] + 1)


def _count(tables: list[np.ndarray], tokens: Tokens, own: np.ndarray, node: np.ndarray, bit: np.ndarray | int) -> None:
    tables[0] += np.bincount(2 * node.astype(np.int64) + bit, minlength=2 * NODES)
    for table, slot in zip(tables[1:], tokens.slots(own, node)):
        np.add.at(table, 2 * slot + bit, 1)


def learn_spelling(tables: list[np.ndarray], words: list[bytes]) -> None:
    """Add the spelling of ``words`` to the counts."""
    _, bit, slots = _spelling(words)
    for slot in slots:
        np.add.at(tables[-2], 2 * slot + bit, 1)


def _seen(table: np.ndarray, slot: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A context's counts of no and yes, each with its share of some occurrences that follow the chance ``prior``."""
    pair = table.view(np.int64)[slot].view(np.float32)  # both counts are fetched as one number
    yes = PRIOR * prior
    return pair[::2] + (PRIOR - yes), pair[1::2] + yes


def spelling_bits(tables: list[np.ndarray], words: list[bytes]) -> np.ndarray:
    """Bits that each word takes when spelled out: the contexts from short to long, each the prior of the next."""
    if not words:
        return np.zeros(0)
    owner, bit, slots = _spelling(words)
    chance = np.full(len(bit), 0.5, dtype=np.float32)
    for slot in slots:
        no, yes = _seen(tables[-2], slot, chance)
        no += yes
        chance = np.clip(np.divide(yes, no, out=yes), 1e-4, 1 - 1e-4, out=yes)
    return np.bincount(owner, -np.log2(np.where(bit == 1, chance, 1 - chance)), minlength=len(words))


def text_bits(tables: list[np.ndarray], tokens: Tokens, sizes: np.ndarray) -> np.ndarray:
    """Bits that each text takes, without the spelling of its unknown words.

    Every text starts with the same weights, one set for each gate, which are refined
    after every decision, so a score depends on nothing but the text and the counts.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    pair = tables[0].reshape(-1, 2).astype(np.float64) + 0.02
    chances = np.clip(pair[:, 1] / pair.sum(axis=1), 1e-6, 1 - 1e-6).astype(np.float32)
    odds_of = np.log(chances / (1 - chances))
    run, right = tokens.continuations(tables[-1])
    guess = np.flatnonzero(run >= 0)
    bits = np.bincount(owner, np.where(right, 0, np.maximum(tokens.digits - DIGITS, 0)), minlength=len(sizes))
    bits = bits - np.bincount(owner[guess], np.log2(np.where(right, RIGHT[run], 1 - RIGHT[run])[guess]), minlength=len(sizes))
    coded = np.flatnonzero(~right)
    made = tokens.digits[coded, None] > np.arange(GATES) - LENGTH_BITS
    # Decisions that a token lacks have no hints, so they leave the weights as they are.
    bit, base, *hints = np.zeros((CONTEXTS + 2, *made.shape), dtype=np.float32)
    for gate in range(GATES):
        own, node, outcome = tokens.decisions(gate, coded)
        at = slice(None) if gate < LENGTH_BITS else np.flatnonzero(made[:, gate])
        plain, odds = chances[node.view(np.int64)], odds_of[node.view(np.int64)]
        bit[at, gate], base[at, gate] = outcome, odds
        for hint, table, slot in zip(hints, tables[1:], tokens.slots(own, node)):
            no, yes = _seen(table, slot, plain)
            yes /= no
            hint[at, gate] = np.log(yes, out=yes) - odds
    chance = np.clip(mixed_chances(owner[coded], bit, [base, *hints]), 1e-6, 1 - 1e-6)
    cost = np.log2(np.where(bit == 1, chance, 1 - chance), out=chance)
    cost *= made
    return bits - np.bincount(owner[coded], cost.sum(axis=1, dtype=np.float64), minlength=len(sizes))


def mixed_chances(lane: np.ndarray, bit: np.ndarray, inputs: list[np.ndarray]) -> np.ndarray:
    """Chance of a yes for every decision, by online logistic mixing.

    ``inputs`` are log-odds: the first counts as it is, the others under weights. Each
    lane, whose decisions stand together and in order, has weights of its own; they
    take a step down the gradient of the coding cost after each decision. Where ``bit``
    and ``inputs`` have columns, so have the weights. All lanes go forward side by
    side, the longest first, so those still running are a leading part.
    """
    count = np.bincount(lane)
    place = np.empty(len(count), dtype=np.int64)
    place[np.argsort(-count, kind="stable")] = np.arange(len(count))
    # Lanes that have a first, a second, ... decision.
    ends = np.cumsum(len(count) - np.cumsum(np.bincount(count))[:-1])
    at = np.arange(len(lane))
    at -= np.repeat(np.cumsum(count) - count, count)
    at = np.append(0, ends)[at]
    at += np.repeat(place, count)
    dealt = np.empty((len(inputs) + 1, *bit.shape), dtype=np.float32)
    for row, values in zip(dealt, [bit, *inputs]):
        row[at] = values
    # With half the log-odds z, a chance is (1 + tanh z) / 2. Hints and weights are scaled so that a step needs no factor.
    scale = RATE ** 0.5
    sign, half, *hints = dealt.reshape(len(dealt), -1)
    sign *= 2
    sign -= 1
    half /= 2
    for hint in hints:
        hint *= scale / 2
    width, begin = half.size // max(len(lane), 1), 0
    weights = [np.full(len(count) * width, START_WEIGHT / scale, dtype=np.float32) for _ in hints]
    for end in (ends * width).tolist():
        now = half[begin:end]
        some = [(weight[:end - begin], hint[begin:end]) for weight, hint in zip(weights, hints)]
        for weight, hint in some:
            now += weight * hint
        error = sign[begin:end] - np.tanh(now)
        for weight, hint in some:
            weight += error * hint
        begin = end
    half *= -2
    np.exp(half, out=half)
    half += 1
    return np.reciprocal(half, out=half).reshape(bit.shape)[at]


def _chunks(documents: DataFrame) -> DataFrame:
    """The texts as numbers, one row for each chunk, with the chunk's distinct words and their training counts."""
    names = ["chunk", "doc_ids", "training", "sizes", "lengths", "tokens", "words", "times"]
    id_type = to_arrow_type(documents.schema["doc_id"].dataType)

    def close(texts: list[tuple], number: dict[bytes, int]) -> pa.RecordBatch:
        # Texts of like length are scored side by side, so none waits long for another.
        ids, training, sizes, lengths, held = zip(*sorted(texts, key=lambda t: t[2]))
        tokens = np.concatenate(held)
        times = np.bincount(tokens[np.repeat(np.array(training), sizes)], minlength=len(number))
        columns = [(ids, id_type), (training, pa.bool_()), (sizes, pa.int64()), (lengths, pa.int64())]
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().int >> 65]), *[pa.array([c], pa.list_(t)) for c, t in columns],
             pa.array([_packed(tokens)]), pa.array([list(number)], pa.list_(pa.binary())), pa.array([times], pa.list_(pa.int64()))],
            names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, number, total = [], _numbers(), 0
        for batch in batches:
            for i, learnt, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "training", "text"))):
                words = [*lower_words(text), END]
                tokens = np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))
                texts.append((i, bool(learnt), len(words), len((text or "").encode("utf-8", "surrogatepass")), tokens))
                total += len(words)
                if total >= CHUNK:
                    yield close(texts, number)
                    texts, number, total = [], _numbers(), 0
        if texts:
            yield close(texts, number)

    return documents.mapInArrow(
        read, f"chunk long, doc_ids array<{documents.schema['doc_id'].dataType.simpleString()}>, training array<boolean>, "
              "sizes array<long>, lengths array<long>, tokens binary, words array<binary>, times array<long>")


def _numbers() -> defaultdict[bytes, int]:
    """Gives every new word the next number."""
    numbers = count()
    return defaultdict(lambda: next(numbers))


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, all their low bytes first, which compresses well."""
    return pa.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    raw = np.frombuffer(pa.decompress(data, 8 * size, "zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(raw.reshape(8, size).T).view("<i8").ravel()


def _ranked_words(words: DataFrame, folder: str) -> tuple[DataFrame, int, int]:
    """``word``, ``rank`` by falling count, and ``n`` for all training words; their tokens and their number."""
    spark = words.sparkSession
    counted = words.groupBy("word").agg(F.sum("times").alias("n")).where("n > 0")
    place = F.monotonically_increasing_id().alias("place")
    counted.orderBy(F.desc("n"), "word").select("word", "n", place).write.parquet(f"{folder}/ranked")
    ranked = spark.read.schema("word binary, n long, place long").parquet(f"{folder}/ranked")
    # A place is the number of its partition and the row within it; partitions are few.
    parts = (ranked.groupBy(F.shiftright("place", 33).alias("part")).agg(F.count("*").alias("rows"), F.sum("n").alias("n"))
             .orderBy("part").collect())
    before = np.cumsum([0] + [r["rows"] for r in parts]).tolist()
    starts = spark.createDataFrame([(r["part"], b) for r, b in zip(parts, before)], "part long, start long")
    rank = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1)
    return (ranked.withColumn("part", F.shiftright("place", 33)).join(F.broadcast(starts), "part")
            .select("word", rank.alias("rank"), "n"), sum(r["n"] for r in parts), before[-1])


def _chunk_words(words: DataFrame) -> DataFrame:
    """``chunk`` and, packed in the order of the chunk's own numbers, each word's rank and count and the rare words' spelling.

    ``words`` has chunk, at, rank, n and word, the last only for rare words.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            rank, n = (table.column(c).to_numpy() for c in ("rank", "n"))
            spelling = b"\n".join(table.column("word").drop_null().to_pylist())  # no word has white space
            return pa.RecordBatch.from_arrays(
                [table.column("chunk")[:1].combine_chunks(), pa.array([len(rank)]), pa.array([_packed(rank)]), pa.array([_packed(n)]),
                 pa.array([len(spelling)]), pa.array([pa.compress(spelling, "zstd", asbytes=True)])], names=names)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            chunk = batch.column("chunk").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(chunk)]
            for begin, end in zip(cuts, cuts[1:]):
                part = batch.slice(begin, end - begin)
                if held and held[-1].column("chunk")[0] != part.column("chunk")[0]:
                    yield close()
                    held = []
                held.append(part)
        if held:
            yield close()

    names = ["chunk", "n_words", "ranks", "counts", "letters", "rare"]
    return words.repartition("chunk").sortWithinPartitions("chunk", "at").mapInArrow(
        pack, "chunk long, n_words long, ranks binary, counts binary, letters long, rare binary")


def _is_rare(rank: Column | np.ndarray, n: Column | np.ndarray) -> Column | np.ndarray:
    """Whether a word's spelling is needed: it is spelled out, or spelling is learnt from it."""
    return (n < 2) | (rank >= MOST_RANKS)


class _Chunk:
    """One row of chunk data: its texts' tokens with ranks and counts, worked on in groups of whole texts."""

    def __init__(self, row: pa.RecordBatch):
        self.doc_ids, self.lengths, training, sizes = (row.column(c).flatten() for c in ("doc_ids", "lengths", "training", "sizes"))
        self.training, self.sizes = training.to_numpy(zero_copy_only=False), sizes.to_numpy()
        value = lambda name: row.column(name)[0].as_py()
        self.tokens = _unpacked(value("tokens"), int(self.sizes.sum()))
        self.rank, self.n = (_unpacked(value(c), value("n_words")) for c in ("ranks", "counts"))
        self.rare_at = np.flatnonzero(_is_rare(self.rank, self.n))
        self.rare = pa.decompress(value("rare"), value("letters"), "zstd", asbytes=True).split(b"\n")
        self.rank = np.where(self.rank < MOST_RANKS, self.rank, -1)

    def rare_words(self, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        """Local numbers and spelling of the rare words for which ``wanted`` is true, some at a time."""
        places = np.flatnonzero(wanted[self.rare_at])
        for start in range(0, len(places), SPELT):
            some = places[start:start + SPELT]
            yield self.rare_at[some], [self.rare[i] for i in some]

    def groups(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Texts, and the local numbers of their tokens."""
        ends = np.cumsum(self.sizes)
        first = begin = 0
        while first < len(ends):
            last = max(first + 1, int(np.searchsorted(ends, begin + GROUP, side="right")))
            yield slice(first, last), self.tokens[begin:ends[last - 1]]
            first, begin = last, int(ends[last - 1])


def _learnt_tables(chunks: DataFrame) -> list[np.ndarray]:
    """The tables of all training texts. Each task sends its sums in slices, which are then added up."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = new_tables()
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = _Chunk(batch.slice(row, 1))
                for texts, local in chunk.groups():
                    learnt = np.flatnonzero(np.repeat(chunk.training[texts], chunk.sizes[texts]))
                    learn(tables, Tokens(chunk.rank[local], chunk.sizes[texts]), learnt, learnt[chunk.n[local[learnt]] == 1])
                for _, words in chunk.rare_words(chunk.n == 1):
                    learn_spelling(tables, words)
        for number, table in enumerate(tables):
            for start in range(0, len(table), SLICE):
                part = table[start:start + SLICE]
                if part.any():
                    yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([start]), pa.array([_packed(part)]), pa.array([len(part)])], names=names)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for number, start, data, size in zip(*(c.to_pylist() for c in batch.columns)):
                part = _unpacked(data, size)
                if (number, start) not in held:
                    held[number, start] = part
                elif number == len(lengths) - 1:
                    np.maximum(held[number, start], part, out=held[number, start])
                else:
                    held[number, start] += part
        for (number, start), part in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([start]), pa.array([_packed(part)]), pa.array([len(part)])], names=names)

    names, schema = ["number", "start", "data", "size"], "number long, start long, data binary, size long"
    lengths = [len(t) for t in new_tables()]
    sums = chunks.mapInArrow(read, schema).repartition("number", "start").mapInArrow(merge, schema)
    tables = [np.zeros(size, dtype=np.float32) for size in lengths[:-1]] + [np.zeros(lengths[-1], dtype=np.int64)]
    for number, start, data, size in sums.collect():
        tables[number][start:start + size] = _unpacked(data, size)
    return tables


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Log-probability of every text under a model learnt from the rows where ``training`` is true.

    Returns, for each row: doc_id, n_bytes (UTF-8), n_tokens (words and one end), n_known
    (tokens that occur in training texts), train_tokens, base_score (log10 probability by
    plain word counts plus one, all unknown words being one), score (log10 probability by
    the model, unknown words spelled out) and bits_per_byte (null for empty texts).

    Null and empty texts are an end alone. Repeated rows get one result each. Without
    training texts every word is unknown. A score depends on the text and on all training
    texts, not on how the rows are dealt out. Only the tables of counts, whose size is
    fixed, and the number of words pass through the driver.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "context-mixing")
    texts = _chunks(documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training")))
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.schema(texts.schema).parquet(f"{folder}/texts")
    words = (texts.select("chunk", F.posexplode(F.arrays_zip("words", "times")).alias("at", "w"))
             .select("chunk", "at", F.col("w.words").alias("word"), F.col("w.times").alias("times")))
    ranked, total, distinct = _ranked_words(words, folder)
    rank, n = F.coalesce("rank", F.lit(-1)), F.coalesce("n", F.lit(0))
    known = _chunk_words(words.join(ranked, "word", "left").select(
        "chunk", "at", rank.alias("rank"), n.alias("n"), F.when(_is_rare(rank, n), F.col("word")).alias("word")))
    chunks = texts.drop("words", "times").join(known, "chunk")
    chunks.write.parquet(f"{folder}/chunks")
    chunks = spark.read.schema(chunks.schema).parquet(f"{folder}/chunks")
    tables = spark.sparkContext.broadcast(_learnt_tables(chunks.coalesce(spark.sparkContext.defaultParallelism)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = _Chunk(batch.slice(row, 1))
                spelt = np.zeros(len(chunk.rank))
                for places, words in chunk.rare_words(chunk.rank < 0):
                    spelt[places] = spelling_bits(tables.value, words)
                for own, local in chunk.groups():
                    sizes, n = chunk.sizes[own], chunk.n[local]
                    starts = np.cumsum(sizes) - sizes
                    bits = text_bits(tables.value, Tokens(chunk.rank[local], sizes), sizes) + np.add.reduceat(spelt[local], starts)
                    base = np.add.reduceat(np.log10((n + 1) / (total + distinct + 1)), starts)
                    lengths = chunk.lengths.to_numpy()[own]
                    yield pa.RecordBatch.from_arrays(
                        [chunk.doc_ids[own], pa.array(lengths), pa.array(sizes),
                         pa.array(np.add.reduceat((n > 0).astype(np.int64), starts)), pa.array(np.full(len(sizes), total)), pa.array(base),
                         pa.array(-bits * np.log10(2)), pa.array(bits / np.maximum(lengths, 1), mask=lengths == 0)], names=names)

    names = ["doc_id", "n_bytes", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
    return chunks.mapInArrow(score, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, "
                                    "n_known long, train_tokens long, base_score double, score double, bits_per_byte double")
