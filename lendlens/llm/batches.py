"""Add columns computed from a text column, one Arrow batch at a time."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def with_text_columns(df: DataFrame, text: str | list[str], fields: list[T.StructField],
                      compute: Callable[..., list[Iterable]]) -> DataFrame:
    """``df`` with one more column for each of ``fields``.

    ``compute`` gets the values of a batch, one list for each column that ``text``
    names, and returns one sequence of values for each field. All other columns pass through untouched, whatever their type and
    nulls; a column of ``df`` that has the name of a new one is replaced.
    """
    names = {f.name for f in fields}
    inputs = [text] if isinstance(text, str) else text
    kept = [f for f in df.schema.fields if f.name not in names]
    types = [to_arrow_type(f.dataType) for f in fields]
    order = [f.name for f in kept]
    columns = order + [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = compute(*[batch.column(c).to_pylist() for c in inputs])
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in order]
                + [pa.array(list(v), type=t) for v, t in zip(values, types, strict=True)],
                names=columns)

    return df.mapInArrow(run, T.StructType(kept + fields))


def spare_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
