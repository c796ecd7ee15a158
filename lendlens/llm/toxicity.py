"""Toxic spans by a linear-chain conditional random field.

The chain has two states, clean and toxic. Labelled documents give labelled
tokens: a word is toxic where it stands in a toxic document and belongs to the
words that mark such documents. Forward-backward marginals of all tokens of a
text give its score and the offsets of its toxic words.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlens.llm.batches import with_text_columns

WORD = re.compile(r"[^\W\d_]+")
STEMS = range(3, 8)
#: Distinct words whose weight a task remembers before it starts anew.
REMEMBERED = 200_000
SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])


@dataclass
class ToxicityModel:
    """Weights of the chain and of the document score."""

    emission: dict[str, float]  # log odds of the toxic state that a word or stem adds
    transition: np.ndarray      # log potentials, from state to state
    document: np.ndarray        # weights of the bias and of the two document figures
    seen: dict[str, float] = field(default_factory=dict, repr=False)
    heads: set[str] = field(default_factory=set, repr=False)

    def odds(self, words: list[str]) -> np.ndarray:
        """Log odds of the toxic state that each word alone speaks for."""
        if not self.heads:
            self.heads = {x[:3] for x in self.emission}
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        plain = self.emission.get("$", 0.0)
        for w in {w for w in words if w not in self.seen}:
            # Most words share no head with any weight, and then only the bias counts.
            self.seen[w] = sum(self.emission.get(x, 0.0) for x in word_features(w)) if w[:3] in self.heads or len(w) < 3 else plain
        return np.fromiter(map(self.seen.__getitem__, words), dtype=np.float64, count=len(words))


@lru_cache(maxsize=20_000)
def word_features(word: str) -> tuple[str, ...]:
    """The word itself, the chain's bias, and the stems that the word extends."""
    return (word + "$", "$", *[word[:k] for k in STEMS if len(word) > k])


def chain_messages(odds: np.ndarray, starts: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of many chains laid end to end.

    ``odds`` holds the log odds of the toxic state for each token, ``starts`` is
    true on the first token of each chain. A message is the ratio of its toxic to
    its clean part, so one step maps r to (a r + b) / (c r + d). The tokens are cut
    into blocks of equal length: products of the steps link the blocks, after which
    all blocks advance together.
    """
    n = len(odds)
    width = max(1, int(n ** 0.5))
    blocks = -(-n // width)
    local, first = np.ones(blocks * width), np.zeros(blocks * width, dtype=bool)
    local[:n], first[:n] = np.exp(np.clip(odds, -30, 30)), starts
    (stay, enter), (leave, remain) = np.exp(transition)
    # Each row of a step is one position of all blocks.
    lay = lambda x: np.ascontiguousarray(x.reshape(blocks, width).T)
    ahead = [lay(x) for x in (np.where(first, 0, remain * local), np.where(first, local, enter * local),
                              np.where(first, 0, leave), np.where(first, 1, stay))]
    back = [lay(x) for x in (np.where(first, 0, remain * local), np.where(first, 1, leave),
                             np.where(first, 0, enter * local), np.where(first, 1, stay))]

    def sweep(step: list[np.ndarray], order: range, chain: range) -> np.ndarray:
        """The message after each position, taking positions and blocks in the given order."""
        a, b, c, d = (np.full(blocks, x) for x in (1.0, 0.0, 0.0, 1.0))
        for t in order:
            e, f, g, h = (x[t] for x in step)
            a, b, c, d = e * a + f * c, e * b + f * d, g * a + h * c, g * b + h * d
            size = a + b + c + d
            a, b, c, d = a / size, b / size, c / size, d / size
        state, at = np.ones(blocks), 1.0
        for k in chain:
            state[k] = at
            at = (a[k] * at + b[k]) / (c[k] * at + d[k])
        out = np.empty((width, blocks))
        for t in order:
            e, f, g, h = (x[t] for x in step)
            state = out[t] = (e * state + f) / (g * state + h)
        return out.T.ravel()

    forward = sweep(ahead, range(width), range(blocks))[:n]
    before = sweep(back, range(width - 1, -1, -1), range(blocks - 1, -1, -1))
    return forward, np.append(before[1:], 1.0)[:n]


def toxic_share(ratio: np.ndarray) -> np.ndarray:
    """The probability that belongs to a ratio of toxic to clean."""
    return ratio / (1 + ratio)


def toxic_marginals(odds: np.ndarray, starts: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Probability of the toxic state for every token."""
    if not len(odds):
        return np.zeros(0)
    forward, backward = chain_messages(odds, starts, transition)
    return toxic_share(forward * backward)


def marking_features(documents: list[list[str]], toxic: np.ndarray, least: int = 4, odds: float = 20.0) -> set[str]:
    """Words and stems that mark toxic documents.

    Each must stand in ``least`` toxic documents and beside as many different pairs
    of words, so that copies of one toxic document do not make all its words toxic.
    """
    around: dict[str, set] = {}
    counts = Counter(), Counter()
    for words, is_toxic in zip(documents, toxic, strict=True):
        count = counts[int(is_toxic)]
        count.update(set().union(*map(word_features, set(words))))
    n_clean, n_toxic = (max(1, int((toxic == k).sum())) for k in (False, True))
    able = {x for x, n in counts[1].items() if n >= least
            and (n / n_toxic) / ((counts[0][x] + 0.5) / n_clean) >= odds}
    for words, is_toxic in zip(documents, toxic, strict=True):
        if is_toxic:
            for i, word in enumerate(words):
                for x in able.intersection(word_features(word)):
                    around.setdefault(x, set()).add((*words[max(0, i - 1):i], "", *words[i + 1:i + 2]))
    return {x for x, seen in around.items() if len(seen) >= least}


def _fit_chain(words: list[str], starts: np.ndarray, tags: np.ndarray, steps: int = 30,
               decay: float = 1e-5) -> tuple[dict[str, float], np.ndarray]:
    """Gradient ascent (Adam) on the log likelihood of the tags."""
    # Slot 0 fills the rows of words with fewer features; its weight stays zero.
    place: dict[str, int] = {"": 0}
    rows = {w: [place.setdefault(x, len(place)) for x in word_features(w)] for w in dict.fromkeys(words)}
    width = 2 + len(STEMS)
    table = np.array([r + [0] * (width - len(r)) for r in rows.values()])
    index = {w: i for i, w in enumerate(rows)}
    slot = table[[index[w] for w in words]]
    size = len(place)
    weights = np.zeros(size + 4)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    inner = np.flatnonzero(~starts[1:]) + 1
    seen_pairs = np.bincount(tags[inner - 1] * 2 + tags[inner], minlength=4)
    for k in range(1, steps + 1):
        odds, transition = weights[:size][slot].sum(axis=1), weights[size:].reshape(2, 2)
        forward, backward = chain_messages(odds, starts, transition)
        p = toxic_share(forward * backward)
        before, after = forward[inner - 1], (np.exp(np.clip(odds, -30, 30)) * backward)[inner]
        pairs = np.exp(transition).ravel() * np.stack([np.ones_like(before), after, before, before * after], axis=1)
        pairs /= pairs.sum(axis=1, keepdims=True)
        slope = np.concatenate([
            np.bincount(slot.ravel(), np.repeat(tags - p, width), minlength=size),
            seen_pairs - pairs.sum(axis=0)]) / len(tags) - decay * weights
        slope[0] = 0
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights += 0.3 * (mean / (1 - 0.9 ** k)) / (np.sqrt(square / (1 - 0.99 ** k)) + 1e-9)
    # Weights near zero say nothing; without them most words need no lookup.
    kept = {x: w for x, w in zip(place, weights[:size].tolist(), strict=True) if abs(w) >= 0.5 or x == "$"}
    return kept, weights[size:].reshape(2, 2)


def _document_figures(p: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each document: one, its largest marginal, and the log of its expected toxic tokens."""
    out = np.zeros((len(lengths), 3))
    out[:, 0] = 1
    full = np.flatnonzero(lengths)
    if len(full):
        begin = (np.cumsum(lengths) - lengths)[full]
        out[full, 1] = np.maximum.reduceat(p, begin)
        out[full, 2] = np.log1p(np.add.reduceat(np.where(p > 0.05, p, 0), begin))
    return out


def _lay_out(documents: list[list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """All words, the starts of the documents among them, and the documents' lengths."""
    lengths = np.array([len(d) for d in documents], dtype=np.int64)
    starts = np.zeros(int(lengths.sum()), dtype=bool)
    starts[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    return [w for d in documents for w in d], starts, lengths


def fit_toxicity(texts: list[str | None], toxic: list[int], window: int = 24, clean_share: float = 3.0) -> ToxicityModel:
    """Learn the chain from labelled texts.

    The chain sees every window of ``window`` tokens that holds a marking word and
    ``clean_share`` times as many others; the document score sees all texts.
    Without toxic texts or marking words the model calls everything clean.
    """
    documents = [WORD.findall((t or "").lower()) for t in texts]
    labels = np.array([bool(x) for x in toxic], dtype=bool)
    marks = marking_features(documents, labels) if labels.any() else set()
    if not marks:
        return ToxicityModel({}, np.array([[0.0, -20.0], [0.0, -20.0]]), np.array([-3.0, 0.0, 0.0]))
    words, starts, lengths = _lay_out(documents)
    marking = {w for w in set(words) if not marks.isdisjoint(word_features(w))}
    marked = np.fromiter((w in marking for w in words), dtype=bool, count=len(words))
    tags = (marked & np.repeat(labels, lengths)).astype(np.int64)
    pad = -len(words) % window
    hot = np.pad(marked, (0, pad)).reshape(-1, window).any(axis=1)
    cold = np.flatnonzero(~hot)
    chosen = hot.copy()
    chosen[cold[:: max(1, int(len(cold) / (clean_share * hot.sum())))]] = True
    rows = np.flatnonzero(np.repeat(chosen, window)[:len(words)])
    begins = starts[rows] | (rows % window == 0)
    emission, transition = _fit_chain([words[i] for i in rows], begins, tags[rows])
    model = ToxicityModel(emission, transition, np.zeros(3))
    figures = _document_figures(toxic_marginals(model.odds(words), starts, model.transition), lengths)
    weights = model.document
    for _ in range(25):
        p = 1 / (1 + np.exp(-figures @ weights))
        slope = figures.T @ (labels - p) - 0.05 * weights
        curve = (figures * (p * (1 - p))[:, None]).T @ figures + 0.05 * np.eye(3)
        weights = weights + np.linalg.solve(curve, slope)
    model.document = weights
    return model


def score_texts(texts: list[str | None], model: ToxicityModel) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """Score and toxic offsets (in code points) of each text."""
    texts = [t or "" for t in texts]
    documents = [WORD.findall(t.lower()) for t in texts]
    words, starts, lengths = _lay_out(documents)
    p = toxic_marginals(model.odds(words), starts, model.transition)
    scores = 1 / (1 + np.exp(-_document_figures(p, lengths) @ model.document))
    begin = np.cumsum(lengths) - lengths
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    owners = np.searchsorted(begin, np.flatnonzero(p >= 0.5), side="right") - 1
    for i in np.unique(owners):
        text = texts[i]
        # Lower case may lengthen a text, and then its words are found in the text itself.
        found = [m.span() for m in WORD.finditer(text.lower() if len(text.lower()) == len(text) else text)]
        flagged = np.flatnonzero(p[begin[i]:begin[i] + lengths[i]] >= 0.5)
        spans[i] = [found[k] for k in flagged if k < len(found)]
    return scores, spans


def labelled_texts(documents: DataFrame, labels: DataFrame, most: int) -> tuple[list[str | None], list[int]]:
    """About ``most`` labelled documents at most, chosen by a hash of their id."""
    known = labels.select("doc_id", "toxic").where("doc_id is not null and toxic is not null").dropDuplicates(["doc_id"])
    n = known.count()
    share = min(1.0, most / max(1, n))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    return rows["text"].where(rows["text"].notna(), None).tolist(), rows["toxic"].tolist()


def score_toxicity(documents: DataFrame, labels: DataFrame, most_labelled: int = 3000) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``toxic_spans``.

    The chain is fitted on ``labels`` (doc_id, toxic), on a sample of about
    ``most_labelled`` labelled documents where there are more; every document is
    then scored over its whole text. Null and empty texts get the score of a text
    without toxic words, and no spans. Repeated rows are scored alike; columns of
    ``documents`` named like the new ones are replaced.
    """
    texts, toxic = labelled_texts(documents, labels, most_labelled)
    model = fit_toxicity(texts, toxic)

    def compute(batch: list[str | None]) -> list:
        scores, spans = [], []
        for i in range(0, len(batch), 1000):
            s, found = score_texts(batch[i:i + 1000], model)
            scores += s.tolist()
            spans += [[{"start": a, "end": b} for a, b in x] for x in found]
        return [scores, spans]

    return with_text_columns(documents, "text", [
        T.StructField("score", T.DoubleType()), T.StructField("toxic_spans", T.ArrayType(SPAN))], compute)
