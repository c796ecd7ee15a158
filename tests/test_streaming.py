"""The streamed tract cube equals the batch cube across stops, restarts and late records."""

import os

from pyspark.sql import functions as F

from lendlens.functions.derive import decided_non_business, derive_register
from lendlens.functions.text import clean
from lendlens.plans.cubes import TRACT_MEASURE_COLUMNS, tract_measures
from lendlens.streaming import tract_cube_stream
from lendlens.streaming.tract_cube_stream import current_tract_cube, start_tract_cube_stream


def batch_cube(df):
    rows = (derive_register(df).where(decided_non_business() & F.col("tract11").isNotNull())
            .withColumn("activity_year", clean("activity_year")).where(F.col("activity_year").isNotNull()))
    return rows.groupBy("activity_year", "tract11").agg(*tract_measures())


def as_set(df):
    return {tuple(r[c] if not isinstance(r[c], float) else round(r[c], 9) for c in ["activity_year", "tract11", *TRACT_MEASURE_COLUMNS])
            for r in df.collect()}


def test_stream_restarts_without_double_counting(spark, sf_tiny, scratch):
    register = spark.read.parquet(os.path.join(sf_tiny, "loan_register.parquet"))
    years = [r[0] for r in register.select(clean("activity_year")).distinct().collect() if r[0]]
    source = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "cube"), os.path.join(scratch, "checkpoint")
    schema = register.schema
    # First arrivals: the two latest years, two files each.
    late_first = sorted(years)[-2:]
    first = register.where(clean("activity_year").isin(*late_first))
    first.repartition(2).write.mode("append").parquet(source)
    q = start_tract_cube_stream(spark, source, schema, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    assert as_set(current_tract_cube(spark, out)) == as_set(batch_cube(first))
    # Late records for earlier years (and rows with no year) arrive after a stop.
    rest = register.where(~clean("activity_year").isin(*late_first) | clean("activity_year").isNull())
    rest.repartition(3).write.mode("append").parquet(source)
    q = start_tract_cube_stream(spark, source, schema, out, ckpt, max_files_per_trigger=2)
    q.awaitTermination()
    assert as_set(current_tract_cube(spark, out)) == as_set(batch_cube(register))
    # A restart with nothing new changes nothing.
    q = start_tract_cube_stream(spark, source, schema, out, ckpt)
    q.awaitTermination()
    assert as_set(current_tract_cube(spark, out)) == as_set(batch_cube(register))


def test_reading_costs_the_same_after_many_batches(spark, sf_tiny, scratch, monkeypatch):
    monkeypatch.setattr(tract_cube_stream, "GROUP", 3)
    register = spark.read.parquet(os.path.join(sf_tiny, "loan_register.parquet"))
    source, out, ckpt = (os.path.join(scratch, name) for name in ("landing", "cube", "checkpoint"))
    for part in register.randomSplit([1.0, 1.0], seed=3):
        part.repartition(5).write.mode("append").parquet(source)
        start_tract_cube_stream(spark, source, register.schema, out, ckpt, max_files_per_trigger=1).awaitTermination()
    cube = current_tract_cube(spark, out)
    assert as_set(cube) == as_set(batch_cube(register))
    batches = {os.path.dirname(f) for f in cube.inputFiles() if "/updates/" in f}
    assert len(batches) <= 3 and any("/snapshots/" in f for f in cube.inputFiles())


def test_snapshot_of_a_batch_that_failed_is_not_made_twice(spark, sf_tiny, scratch, monkeypatch):
    monkeypatch.setattr(tract_cube_stream, "GROUP", 1)
    register = spark.read.parquet(os.path.join(sf_tiny, "loan_register.parquet"))
    first, second = (batch_cube(register.where(clean("activity_year") == y)) for y in ("2024", "2025"))
    write = tract_cube_stream._write_batch(os.path.join(scratch, "cube"))
    write(first, 0)
    for _ in range(2):  # the second time as after a failure behind the write
        write(second, 1)
        assert as_set(current_tract_cube(spark, os.path.join(scratch, "cube"))) == as_set(first.union(second))
