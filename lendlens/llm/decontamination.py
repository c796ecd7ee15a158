"""Find and remove passages of test items in training documents.

A suffix automaton over the words of all items follows each document and knows, at
every word, the longest passage that ends there and stands in some item. A passage
as long as the window is a hit, and so is a whole item that is shorter.
"""

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlens.llm.batches import spare_name, with_text_columns

#: A byte of a word is a digit, a letter or part of a character beyond ASCII; letters count as lower case.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Words from ``start`` up to ``end``, which are the characters from ``first`` up to ``last``.
RUN = T.StructType([T.StructField(n, T.IntegerType()) for n in ("start", "end", "first", "last")])
RUNS = T.ArrayType(RUN)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


@dataclass
class ItemAutomaton:
    """Generalised suffix automaton over the words of test items.

    State 0 is the empty passage. ``length`` is that of a state's longest passage,
    ``link`` leads to its longest suffix that more passages end with.
    """

    window: int
    follow: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    length: list[int] = field(default_factory=lambda: [0])
    link: list[int] = field(default_factory=lambda: [-1])
    window_state: list[int] = field(default_factory=list)
    window_items: dict[int, set] = field(default_factory=dict)
    short_items: list[tuple] = field(default_factory=list)

    def _state(self, length: int, follow: dict, link: int) -> int:
        self.length.append(length)
        self.follow.append(follow)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, p: int, word: bytes) -> int:
        """The state for the passages of ``p`` followed by ``word``, apart from longer ones."""
        q = self.follow[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, dict(self.follow[q]), self.link[q])
        self.link[q] = copy
        while p >= 0 and self.follow[p].get(word) == q:
            self.follow[p][word] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.follow[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        p = last
        while p >= 0 and word not in self.follow[p]:
            self.follow[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, word)
        return new

    @classmethod
    def of(cls, items: list[tuple[int, list[bytes]]], window: int) -> "ItemAutomaton":
        self = cls(window)
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._finish(items)
        return self

    def _finish(self, items: list[tuple[int, list[bytes]]]) -> None:
        """Note which items hold each window, and which short items end in each state."""
        states = sorted(range(len(self.length)), key=self.length.__getitem__)
        self.window_state = [-1] * len(states)
        for s in states[1:]:
            if self.length[s] >= self.window:
                above = self.link[s]
                self.window_state[s] = s if self.length[above] < self.window else self.window_state[above]
        own: dict[int, list] = {}
        for item, words in items:
            state = 0
            for k, word in enumerate(words, 1):
                state = self.follow[state][word]
                if k >= self.window:
                    self.window_items.setdefault(self.window_state[state], set()).add(item)
            if 0 < len(words) < self.window:
                own.setdefault(state, []).append((len(words), item))
        self.short_items = [()] * len(states)
        for s in states[1:]:
            self.short_items[s] = (*self.short_items[self.link[s]], *own.get(s, ()))

    def trace(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word ranges of ``words`` inside occurring windows, and the items they come from."""
        follow, length, link, window = self.follow, self.length, self.link, self.window
        window_state, short_items, known = self.window_state, self.short_items, self.follow[0]
        runs: list[list[int]] = []
        states, items = set(), set()
        state = depth = 0
        for end, word in enumerate(words, 1):
            if word not in known:  # no item has this word
                state = depth = 0
                continue
            while word not in follow[state]:
                state = link[state]
                depth = length[state]
            state = follow[state][word]
            depth += 1
            start = end
            if depth >= window:
                start = end - window
                states.add(window_state[state])
            if short_items[state]:
                for n, item in short_items[state]:
                    if n <= depth:
                        start = min(start, end - n)
                        items.add(item)
            if start < end:
                while runs and runs[-1][0] >= start:
                    runs.pop()
                if runs and runs[-1][1] >= start:
                    runs[-1][1] = end
                else:
                    runs.append([start, end])
        for s in states:
            items |= self.window_items[s]
        return [(a, b) for a, b in runs], items


def located(text: str | None, runs: list[tuple[int, int]]) -> list[dict]:
    """Word ranges with the characters that they take up in ``text``."""
    if not runs:
        return []
    raw = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in WORD.finditer(raw)]
    chars = lambda n: len(raw[:n].decode("utf-8", "surrogatepass"))
    return [{"start": a, "end": b, "first": chars(places[a][0]), "last": chars(places[b - 1][1])} for a, b in runs]


def item_parts(items: DataFrame, part_words: int) -> list[list[tuple[int, list[bytes]]]]:
    """The test items as word lists, dealt into parts of about ``part_words`` words."""
    parts: list[list] = [[]]
    size = 0
    for row in items.select("item_id", "text").where("item_id is not null").toLocalIterator():
        words = words_of(row["text"])
        if size and size + len(words) > part_words:
            parts.append([])
            size = 0
        parts[-1].append((row["item_id"], words))
        size += len(words)
    return parts


def mark_passages(documents: DataFrame, items: DataFrame, window: int = 10, part_words: int = 1_000_000) -> DataFrame:
    """``documents`` with ``n_words``, ``hit_runs`` and ``hit_items``.

    ``hit_runs`` are the ranges of words that lie in a passage of ``window`` words of
    some item, or in a whole shorter item; ``hit_items`` are the ids of those items,
    sorted. The automaton that tasks hold covers ``part_words`` words of items at
    most; larger test sets take one pass for each such part. Null texts and texts
    without words have no hits; items without an id or words never hit. Columns named
    like the new ones are replaced.
    """
    fields = [T.StructField("n_words", T.LongType()), T.StructField("hit_runs", RUNS),
              T.StructField("hit_items", T.ArrayType(T.LongType()))]
    parts = item_parts(items, part_words)
    marked = documents.drop("n_words", "hit_runs", "hit_items")
    names = []
    for k, part in enumerate(parts):
        shared = documents.sparkSession.sparkContext.broadcast(ItemAutomaton.of(part, window))
        names.append((spare_name(marked, f"runs_{k}"), spare_name(marked, f"items_{k}")))

        def compute(batch: list[str | None], shared=shared) -> list:
            automaton, out = shared.value, ([], [], [])
            for text in batch:
                words = words_of(text)
                runs, found = automaton.trace(words)
                out[0].append(len(words))
                out[1].append(located(text, runs))
                out[2].append(sorted(found))
            return list(out)

        count, (runs, found) = fields[0], names[-1]
        marked = with_text_columns(marked, "text", [count, T.StructField(runs, RUNS), T.StructField(found, fields[2].dataType)], compute)
        if k + 1 < len(parts):
            marked = marked.checkpoint()
    return marked.withColumns({
        "hit_runs": F.array_sort(F.concat(*[F.col(f"`{a}`") for a, _ in names])),
        "hit_items": F.array_sort(F.array_distinct(F.concat(*[F.col(f"`{b}`") for _, b in names]))),
    }).drop(*[n for pair in names for n in pair])


def merged_runs(runs: str):
    """SQL: the sorted ranges in column ``runs``, with overlapping ones joined."""
    return F.expr(f"""aggregate({runs}, cast(array() as array<struct<start:int,end:int,first:int,last:int>>), (done, r) ->
        if(size(done) > 0 and element_at(done, -1).end >= r.start,
           concat(slice(done, 1, size(done) - 1), array(named_struct(
               'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, r.end),
               'first', element_at(done, -1).first, 'last', greatest(element_at(done, -1).last, r.last)))),
           concat(done, array(r))))""")


def hit_words(runs: str):
    """SQL: the number of words that the ranges in column ``runs`` cover."""
    return F.aggregate(merged_runs(runs), F.lit(0).cast("long"), lambda n, r: n + (r["end"] - r["start"]))


def without_runs(text: str, runs: str):
    """SQL: ``text`` without the words of ``runs`` and what stands between them."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))
    return F.aggregate(
        merged_runs(runs), start,
        lambda s, r: F.struct(r["last"].alias("at"), F.concat(s["kept"], F.substr(text, s["at"] + 1, r["first"] - s["at"])).alias("kept")),
        lambda s: F.concat(s["kept"], F.substr(text, s["at"] + 1)))


def remove_passages(documents: DataFrame, items: DataFrame, window: int = 10, most_covered: float = 0.5) -> DataFrame:
    """``documents`` without the passages that they share with test items.

    A document of which more than ``most_covered`` is such passages goes entirely;
    others lose the passages and keep the rest, and ``n_chars``, where there is such
    a column, follows. Clean documents stay as they are.
    """
    marked = mark_passages(documents, items, window)
    kept = marked.where(hit_words("hit_runs") <= most_covered * F.col("n_words"))
    hit = F.size("hit_runs") > 0
    kept = kept.withColumn("text", F.when(hit, without_runs("text", "hit_runs")).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        kept = kept.withColumn("n_chars", F.when(hit, F.length("text").cast(documents.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return kept.select(documents.columns)
