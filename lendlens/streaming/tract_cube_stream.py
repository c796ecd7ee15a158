"""Keep the per-year tract cube current while register records stream in.

The stream is a Structured Streaming aggregation keyed by (activity_year,
tract11) with no watermark: every year's state stays open, so records arriving
late for an earlier year are added to that year's cells and nothing is dropped.
State (one row per year and tract, bounded by the tract list) lives in the
checkpoint, so a stopped query restarts where it left off.

Each micro-batch emits the new totals of the cells it touched; ``foreachBatch``
writes them into a folder named by the batch id, overwriting it. A batch that is
replayed after a failure therefore rewrites the same folder instead of adding
rows, and the current cube is the latest emitted total per cell.

Batches form groups of ``GROUP``. When a group is complete, the next batch first merges it
with the last snapshot of the cube into a new one. Readers take the newest snapshot and
the batches since, so reading costs the same however long the stream has run.
"""

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from lendlens.functions.derive import decided_non_business, derive_register
from lendlens.functions.text import clean
from lendlens.plans.cubes import TRACT_MEASURE_COLUMNS, tract_measures
from lendlens.functions import reference_sql as R
from lendlens.functions.codes import GROUP_ORDER
from lendlens.sources.publish import new_run, publish, published_run, runs_published
from lendlens.sources.tables import folder_exists

#: Batches between two snapshots; a stream keeps the number that it began with.
GROUP = 20


def tract_cube_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregate of the tract cube per (activity_year, tract11)."""
    rows = (derive_register(stream).where(decided_non_business() & F.col("tract11").isNotNull())
            .withColumn("activity_year", clean("activity_year"))
            .where(F.col("activity_year").isNotNull()))
    return rows.groupBy("activity_year", "tract11").agg(*tract_measures())


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, snapshots = batch.sparkSession, f"{out_dir}/snapshots"
        group = batch_id // GROUP
        # Earlier batches are final by now. A replayed batch finds its snapshot made.
        if runs_published(spark, snapshots) < group:
            snapshot = new_run(snapshots)
            current_tract_cube(spark, out_dir).write.parquet(snapshot)
            publish(spark, snapshots, snapshot)
        batch.write.mode("overwrite").parquet(f"{_updates(out_dir, group)}/batch_id={batch_id}")
    return write


def _updates(out_dir: str, group: int) -> str:
    return f"{out_dir}/updates/{group:012d}"


def start_tract_cube_stream(spark: SparkSession, source: str, schema, out_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            path_glob: str | None = None) -> StreamingQuery:
    """Start the stream over Parquet files arriving in ``source`` (a folder)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    writer = (tract_cube_updates(reader.parquet(source)).writeStream.outputMode("update")
              .foreachBatch(_write_batch(out_dir)).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_tract_cube(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cube as of the last completed batch: the latest total of every cell."""
    snapshots = f"{out_dir}/snapshots"
    group, snapshot = runs_published(spark, snapshots), published_run(spark, snapshots)
    parts = [spark.read.parquet(snapshot).withColumn("batch_id", F.lit(-1))] if snapshot else []
    if folder_exists(spark, _updates(out_dir, group)) or not snapshot:
        parts.append(spark.read.parquet(_updates(out_dir, group)))
    latest = Window.partitionBy("activity_year", "tract11").orderBy(F.col("batch_id").desc())
    return (reduce(DataFrame.unionByName, parts).withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1)
            .select("activity_year", "tract11", *TRACT_MEASURE_COLUMNS))


def run_tract_cube_stream(spark: SparkSession, table_path: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available in a register table as a stream and return the cube.

    ``table_path`` may be a folder of Parquet files or a single Parquet file.
    """
    schema = spark.read.parquet(table_path).schema
    source, glob = table_path, None
    if "://" not in table_path and os.path.isfile(table_path):
        source, glob = os.path.dirname(table_path), os.path.basename(table_path)
    query = start_tract_cube_stream(spark, source, schema, out_dir, checkpoint_dir,
                                    max_files_per_trigger=max_files_per_trigger, path_glob=glob)
    query.awaitTermination()
    return current_tract_cube(spark, out_dir)


# Reference SQL (DuckDB): the batch cube over the whole table that the stream must equal.

TRACT_CUBE_STREAM_SQL = f"""
WITH d AS ({R.DERIVED_REGISTER_SQL})
SELECT {R.clean('activity_year')} AS activity_year, tract11, count(*) AS apps,
       count(*) FILTER (WHERE is_originated = 1) AS orig, count(*) FILTER (WHERE is_denied = 1) AS den,
       coalesce(sum(loan_amount_n) FILTER (WHERE is_originated = 1), 0.0) / 1e6 AS vol_mn,
       {', '.join(f"count(*) FILTER (WHERE group_re = '{g}') AS a_{g}" for g in GROUP_ORDER)},
       {', '.join(f"count(*) FILTER (WHERE group_re = '{g}' AND is_denied = 1) AS d_{g}" for g in GROUP_ORDER)},
       {', '.join(f"count(*) FILTER (WHERE {R.clean('loan_type')} = '{k}') AS lt_{k}" for k in ('1', '2', '3', '4'))}
FROM d WHERE in_decision = 1 AND {R.not_business()} AND tract11 IS NOT NULL AND {R.clean('activity_year')} IS NOT NULL
GROUP BY 1, 2"""
