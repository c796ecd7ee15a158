"""Pack documents into training sequences of a fixed length.

Bounded-space best fit: each partition keeps a fixed number of open windows. The
rest of a document that no window can hold tops up the fullest one, which is then
written, and goes on in a new window. What a partition leaves open is merged with
the open windows of other partitions at the end.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.llm.tokenizing import encoder

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, open boolean, partition int")


class Window:
    """An open sequence: parts of documents with their ids."""

    def __init__(self):
        self.parts: list[tuple] = []
        self.filled = 0

    def add(self, doc_id, start: int, ids: np.ndarray, total: int) -> None:
        self.parts.append((doc_id, start, ids, total))
        self.filled += len(ids)


class OpenWindows:
    """At most ``most`` open windows of ``size`` ids; full ones go to ``done``."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.windows: list[Window] = []
        self.done: list[Window] = []

    def place(self, doc_id, ids: np.ndarray, start: int = 0, total: int | None = None) -> None:
        total = len(ids) if total is None else total
        at = 0
        while at < len(ids):
            rest = len(ids) - at
            fits = [w for w in self.windows if self.size - w.filled >= rest]
            if rest >= self.size:
                window, take = Window(), self.size
            elif fits:
                window, take = max(fits, key=lambda w: w.filled), rest
            elif len(self.windows) < self.most:
                window, take = Window(), rest
                self.windows.append(window)
            else:
                window = max(self.windows, key=lambda w: w.filled)
                take = self.size - window.filled
            window.add(doc_id, start + at, ids[at:at + take], total)
            at += take
            if window.filled == self.size:
                self.done.append(window)
                self.windows = [w for w in self.windows if w is not window]

    def close(self) -> None:
        """Empty the emptiest windows into the others, until at most one is not full."""
        while len(self.windows) > 1:
            least = min(self.windows, key=lambda w: w.filled)
            self.windows.remove(least)
            self.most = len(self.windows)
            for doc_id, start, ids, total in least.parts:
                self.place(doc_id, ids, start, total)


def _rows(windows: list[Window], first_id: int, is_open: bool, partition: int) -> pd.DataFrame:
    rows = []
    for k, window in enumerate(windows):
        offset = 0
        for doc_id, start, ids, total in window.parts:
            rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, first_id + k, offset, is_open, partition))
            offset += len(ids)
    return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])


def _merge_open(key, rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """Put open windows together, best fit first; a moved window goes after the parts already there."""
    sums = rows.groupby("sequence_id")["length"].sum().sort_values(ascending=False, kind="stable")
    room: list[list[int]] = []  # free ids and sequence
    shift, home = {}, {}
    for sequence, length in sums.items():
        fits = [r for r in room if r[0] >= length]
        target = min(fits, key=lambda r: r[0]) if fits else [size, sequence]
        if not fits:
            room.append(target)
        home[sequence], shift[sequence] = target[1], size - target[0]
        target[0] -= length
    rows["offset"] += rows["sequence_id"].map(shift)
    rows["sequence_id"] = rows["sequence_id"].map(home)
    return rows


def pack_documents(documents: DataFrame, tokenizer_file: str, size: int = 4096, end_id: int = 2,
                   open_windows: int = 16, merged: int = 1000) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``size`` ids.

    A document (doc_id, text) is its ids followed by ``end_id``; a null or empty text
    is that id alone, and a repeated row is one more document. Each id lies in
    exactly one piece. ``sequence_id`` and ``offset`` say where the piece lies; the
    pieces of a sequence follow each other without gaps. Open windows are merged in
    groups of ``merged`` partitions. Other columns of ``documents`` are not used.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        schema, next_id = None, partition << 32
        space = OpenWindows(size, open_windows)

        def written(windows, is_open=False):
            frame = _rows(windows, next_id, is_open, partition)
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            return pa.RecordBatch.from_pandas(frame, schema=schema, preserve_index=False)

        schema = pa.schema([(c.split()[0], {"long": pa.int64(), "boolean": pa.bool_(), "int": pa.int32()}[c.split()[1]])
                            for c in PIECES.split(", ")])
        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for i in range(0, len(texts), 500):
                for doc_id, ids in zip(doc_ids[i:i + 500], encoder(spec).ids([t or "" for t in texts[i:i + 500]]), strict=True):
                    space.place(doc_id, np.append(ids, np.array([end_id], dtype="<u4")))
                if space.done:
                    yield written(space.done)
                    next_id += len(space.done)
                    space.done = []
        space.close()
        if space.done:
            yield written(space.done)
            next_id += len(space.done)
        if space.windows:
            yield written(space.windows, is_open=True)

    pieces = documents.select("doc_id", "text").mapInArrow(pack, PIECES).checkpoint()
    left = (pieces.where("open").withColumn("part", F.expr(f"partition div {int(merged)}"))
            .groupBy("part").applyInPandas(lambda key, rows: _merge_open(key, rows.drop(columns="part"), size), PIECES))
    return pieces.where("not open").unionByName(left).drop("open", "partition")
