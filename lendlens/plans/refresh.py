"""From landed files to published results in one run."""

from pyspark.sql import DataFrame

from lendlens.functions.schema import REGISTER_FIELDS
from lendlens.plans.runner import analysis_run
from lendlens.sources.appraisal import appraisal_aggregate_load, appraisal_record_load
from lendlens.sources.register import (institutions_table, register_ingest, register_row_accounting, write_institutions,
                                       write_register)
from lendlens.sources.tables import Tables
from lendlens.sources.tracts import acs_payload_to_tracts, tract_dimension


def load_register(lines: DataFrame, roster: DataFrame, place: str) -> dict[str, DataFrame]:
    """Load register lines and build the lender table, both stored by year under ``place``.

    Years that ``lines`` has take the place of what was stored for them; all other years
    stay. What became of every line is counted per file in ``place/register_lines``.
    Returns the whole stored tables ``register`` and ``institutions``.
    """
    spark = lines.sparkSession
    records = register_ingest(lines)
    write_register(records, f"{place}/register")
    register_row_accounting(lines).write.mode("overwrite").parquet(f"{place}/register_lines")
    # The schema is given: a year read from a folder's name would turn into a number.
    fields = ", ".join(f"`{c}` string" for c in ["source_file", "file_lei", *REGISTER_FIELDS])
    register = spark.read.schema(fields).parquet(f"{place}/register")
    lenders = institutions_table(records, roster)
    write_institutions(lenders, f"{place}/institutions")
    return {"register": register, "institutions": spark.read.schema(lenders.schema).parquet(f"{place}/institutions")}


def replace_table(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` over what ``path`` holds and read it back."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def year_refresh(landed: Tables, place: str, year: str = "2025") -> DataFrame:
    """Load everything that has landed, then analyse ``year`` and publish the results.

    Tables are loaded into ``place/tables``, results go to ``place/results``
    (``lendlens.sources.publish`` reads them). Returns one row per table written: stage,
    table_name and rows. A load that fails stops the run with its error, and readers keep
    the results of the run before; a module of the analysis that fails has one row
    without a table. Running again over the same input changes nothing.
    """
    spark, tables = landed.spark, f"{place.rstrip('/')}/tables"
    loaded = {("load", name): table for name, table in load_register(landed.register_lines, landed.lender_roster, tables).items()}
    loaded["census", "tracts"] = replace_table(tract_dimension(acs_payload_to_tracts(landed.acs_payloads)), f"{tables}/tracts")
    loaded["appraisals", "appraisal_aggregates"] = replace_table(
        appraisal_aggregate_load(landed.appraisal_stats), f"{tables}/appraisal_aggregates")
    loaded["appraisals", "appraisal_records"] = replace_table(
        appraisal_record_load(landed.appraisal_records), f"{tables}/appraisal_records")
    rows = [(stage, name, table.count()) for (stage, name), table in loaded.items()]
    over_loaded = Tables(spark, landed.data_dir, {"loan_register": loaded["load", "register"], "census_tracts": loaded["census", "tracts"]})
    contents = analysis_run(over_loaded, f"{place.rstrip('/')}/results", year)
    return spark.createDataFrame(rows, "stage string, table_name string, rows bigint").unionByName(
        contents.selectExpr("module AS stage", "table_name", "rows"))
