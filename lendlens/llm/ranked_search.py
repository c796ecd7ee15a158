"""The best documents for each of many short queries, without scoring them all.

Every query term has an impact list: the documents that hold it, highest contribution
first. All lists of a query are read downwards side by side, and each new document is
looked up in the other lists too, which also tells its place there. A list's best
position is the end of its gapless run of seen places; it often lies below the place
last read. No unseen document can score more than the contributions at the best
positions together, so the search ends once the k-th score is above that sum.

Documents are searched in groups that fit a task, and the groups' best are merged.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lendlens.session import shared_dir

#: Everything but digits, ASCII letters and non-ASCII bytes parts terms; A-Z become a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Places in the impact lists that a task holds at a time.
CELLS = 4_000_000
#: Bytes of query text whose terms one pass over the documents looks for.
PASS_BYTES = 16_000_000


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def best_positions_search(impacts: np.ndarray, places: np.ndarray, lists: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k documents with the highest sums over the rows of ``impacts``, and these sums.

    ``impacts[i, d]`` is what document d gets from term i, ``lists[i]`` are the documents
    by falling impact, and ``places[i, d]`` is where document d stands there. Of equal
    sums the document with the smaller number comes first; sums of 0 are left out.
    """
    terms, size = impacts.shape
    row = np.arange(terms)
    seen = np.zeros((terms, size + 1), dtype=bool)
    scored = np.zeros(size, dtype=bool)
    found, totals = [], []
    read, step = 0, k
    while read < size:
        new = np.unique(lists[:, read:read + step])
        read, step = read + step, step * 2
        new = new[~scored[new]]
        scored[new] = True
        seen[row[:, None], places[:, new]] = True
        found.append(new)
        totals.append(impacts[:, new].sum(axis=0))
        score = np.concatenate(totals)
        best = seen.argmin(axis=1) - 1  # the last place of the gapless run; the extra column is never seen
        most = impacts[row, lists[row, np.minimum(best, size - 1)]].sum()
        if most == 0 or len(score) >= k and np.partition(score, -k)[-k] > most:
            break
    docs, score = np.concatenate(found), np.concatenate(totals)
    best = np.lexsort((docs, -score))[:k]
    best = best[score[best] > 0]
    return docs[best], score[best]


def _query_passes(queries: DataFrame) -> Iterator[dict[object, list[bytes]]]:
    """The distinct terms of each item, in passes of bounded size."""
    rows = queries.where("item_id is not null").select("item_id", "text")
    items: dict[object, set[bytes]] = {}
    held = 0
    # Sorted, so that the rows of one item meet in one pass.
    for row in rows.orderBy("item_id").toLocalIterator():
        if held > PASS_BYTES and row["item_id"] not in items:
            yield {k: sorted(v) for k, v in items.items()}
            items, held = {}, 0
        items.setdefault(row["item_id"], set()).update(terms_of(row["text"]))
        held += len(row["text"] or "")
    yield {k: sorted(v) for k, v in items.items()}


def _postings(documents: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """``doc_id``, its terms ``n`` and, for the wanted terms that it has, their numbers and frequencies."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places, times = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                own = np.fromiter(map(number.get, words, repeat(-1)), dtype=np.int32, count=len(words))
                place, count = np.unique(own[own >= 0], return_counts=True)
                sizes.append(len(words))
                places.append(place.astype("<i4").tobytes())
                times.append(count.astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(places, pa.binary()), pa.array(times, pa.binary())],
                names=["doc_id", "n", "terms", "times"])

    return documents.select("doc_id", "text").mapInArrow(
        read, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n long, terms binary, times binary")


def _document_counts(postings: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and the documents that hold each wanted term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total, having = 0, 0, np.zeros(terms, dtype=np.int64)
        for batch in batches:
            n = batch.column("n").to_numpy()
            held, total = held + int((n > 0).sum()), total + int(n.sum())
            having += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), dtype="<i4"), minlength=terms)
        own = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append([-2, -1], own)), pa.array(np.append([held, total], having[own]))], names=["term", "n"])

    sums = postings.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = dict(zip(sums.column("term").to_pylist(), sums.column("n").to_pylist()))
    having = np.zeros(terms, dtype=np.int64)
    for term, n in found.items():
        if term >= 0:
            having[term] = n
    return found.get(-2, 0), found.get(-1, 0), having


def best_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best ``documents`` for each item of ``queries``: item_id, rank, doc_id and score.

    ``documents`` has doc_id and text, ``queries`` has item_id and text; other columns
    are not used. A document's score sums, over the item's distinct terms, the term's
    weight times its saturated frequency in the document, less for long documents; all
    in whole numbers. Equal scores rank by doc_id, rows without an id last. Scores of 0
    are left out, so an item without terms has no rows, nor has any item if all texts are
    null or empty. Rows of one item_id are one item with the terms of all; rows without an
    item_id are left out. Repeated rows of ``documents`` count and rank each.

    The items pass through the driver in parts of about ``PASS_BYTES`` of text; each part
    takes one pass over the documents.
    """
    shared_dir(documents.sparkSession)
    item_type = queries.schema["item_id"].dataType
    passes = [_search(documents, items, item_type, k) for items in _query_passes(queries)]
    out = passes[0]
    for more in passes[1:]:
        out = out.unionByName(more)
    return out


def _search(documents: DataFrame, items: dict[object, list[bytes]], item_type: DataType, k: int) -> DataFrame:
    number = {t: i for i, t in enumerate(sorted(set().union(*items.values())))}
    postings = _postings(documents, number).checkpoint()
    held, total, having = _document_counts(postings, len(number))
    weight = np.floor(1000 * np.log((2 * held + 2) / (2 * having + 1))).astype(np.int64)
    wanted = [(item, np.array([number[t] for t in terms], dtype=np.int64)) for item, terms in items.items() if terms]
    names = pa.array([item for item, _ in wanted], to_arrow_type(item_type))
    longest = max((len(t) for _, t in wanted), default=1)
    most = max(16, min(4096, CELLS // longest))

    def group_best(sizes: np.ndarray, docs: np.ndarray, terms: np.ndarray, times: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The best of one group of documents for every item: its number, the documents' places and their scores."""
        length = 10 + (90 * sizes * held) // max(total, 1)
        gains = weight[terms] * ((1_000_000_000 * times) // (1000 * times + 8 * length[docs]))
        begin = 0
        while begin < len(wanted):
            end, cells = begin, 0
            while end < len(wanted) and (end == begin or cells + len(wanted[end][1]) * len(sizes) <= CELLS):
                cells += len(wanted[end][1]) * len(sizes)
                end += 1
            own = np.unique(np.concatenate([t for _, t in wanted[begin:end]]))
            at = np.full(len(number), -1)
            at[own] = np.arange(len(own))
            inside = at[terms] >= 0
            impacts = np.zeros((len(own), len(sizes)), dtype=np.int64)
            impacts[at[terms[inside]], docs[inside]] = gains[inside]
            lists = np.argsort(-impacts, axis=1, kind="stable").astype(np.int32)
            places = np.empty_like(lists)
            np.put_along_axis(places, lists, np.arange(len(sizes), dtype=np.int32)[None, :], axis=1)
            for i in range(begin, end):
                rows = at[wanted[i][1]]
                rows = rows[impacts[rows, lists[rows, 0]] > 0]
                if len(rows):
                    yield i, *best_positions_search(impacts[rows], places[rows], lists[rows], k)
            begin = end

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                part = batch.slice(start, most).sort_by("doc_id")  # so that equal scores rank by doc_id
                terms, times = (part.column(c).to_pylist() for c in ("terms", "times"))
                docs = np.repeat(np.arange(part.num_rows), [len(t) // 4 for t in terms])
                sizes = part.column("n").to_numpy()
                found = list(group_best(sizes, docs, *(np.frombuffer(b"".join(x), dtype="<i4").astype(np.int64) for x in (terms, times))))
                if found:
                    item = np.repeat([i for i, _, _ in found], [len(d) for _, d, _ in found])
                    yield pa.RecordBatch.from_arrays(
                        [names.take(pa.array(item)), part.column("doc_id").take(pa.array(np.concatenate([d for _, d, _ in found]))),
                         pa.array(np.concatenate([s for _, _, s in found]))], names=["item_id", "doc_id", "score"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    best = postings.mapInArrow(search, f"item_id {item_type.simpleString()}, doc_id {id_type}, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
