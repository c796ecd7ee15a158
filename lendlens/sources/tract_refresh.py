"""Refresh the tract table from survey responses, one state at a time.

A state whose response can't be read, or has no usable row, keeps the tracts it had. What
could not be used is written down with its reason.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from lendlens.sources.tracts import ACS_INCOME, ACS_TOTAL, ACS_WHITE_NH, TRACT_COLUMNS, survey_measures, tract_dimension

SURVEY_FIELDS = {"total_pop": ACS_TOTAL, "_white": ACS_WHITE_NH, "_income": ACS_INCOME,
                 "state": "state", "county": "county", "tract": "tract"}


def _arrays(payload: Column) -> Column:
    """The arrays of a JSON array of arrays; null for anything else, also with text behind its end."""
    # A parser stops at the end of the first value. Wrapped in both ways, no other end passes.
    whole = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<array<array<string>>>")
    closed = F.try_parse_json(F.concat(F.lit('{"p":'), payload, F.lit("}"))).isNotNull()
    return F.when((F.size(whole) == 1) & closed & F.forall(whole[0], lambda row: row.isNotNull()), whole[0])


def survey_rows(payloads: DataFrame) -> DataFrame:
    """One row for each array behind a response's header, and one for each unreadable response.

    ``reason`` tells why a row can't be used and is null where it can; ``position`` is the
    place in the response, null for a whole one. Usable rows have the survey's values as text.
    """
    rows = payloads.select("state_fips", "fetched_at", "payload", _arrays(F.col("payload")).alias("rows"))
    header = F.try_element_at("rows", F.lit(1))
    places = F.struct(*[F.array_position(header, F.lit(field)).cast("int").alias(name) for name, field in SURVEY_FIELDS.items()])
    named = F.forall(F.array(*map(F.lit, SURVEY_FIELDS.values())), lambda field: F.array_contains(header, field))
    unreadable = F.when(F.col("rows").isNull(), "not a JSON array of arrays").when(~F.coalesce(named, F.lit(False)), "column missing")
    rows = rows.select("*", places.alias("at"), F.size(header).alias("width"), unreadable.alias("unreadable"))

    whole = rows.where("unreadable is not null").select(
        "state_fips", "fetched_at", F.lit(None).cast("int").alias("position"), F.col("unreadable").alias("reason"), F.col("payload").alias("record"),
        *[F.lit(None).cast("string").alias(name) for name in SURVEY_FIELDS])
    single = rows.where("unreadable is null").select("state_fips", "fetched_at", "at", "width", F.posexplode("rows").alias("position", "row")).where("position > 0")
    single = single.select("*", *[F.try_element_at("row", F.col(f"at.{name}")).alias(name) for name in SURVEY_FIELDS])
    digits = lambda c, n: F.coalesce(F.col(c).rlike(rf"\A[0-9]{{{n}}}\z"), F.lit(False))
    reason = (F.when(F.size("row") != F.col("width"), "wrong number of values")
              .when(~(digits("state", 2) & digits("county", 3) & digits("tract", 6)), "malformed tract key")
              .when(F.col("state") != F.col("state_fips"), "tract of another state"))
    return whole.unionByName(single.select("state_fips", "fetched_at", "position", reason.alias("reason"), F.to_json("row").alias("record"), *SURVEY_FIELDS))


def tract_refresh_by_state(payloads: DataFrame, census_tracts: DataFrame, target: str) -> DataFrame:
    """Write the refreshed tract table and what was rejected; report on every state.

    ``target``, a new folder, gets the tables ``tracts`` and ``rejected``. Of a tract that
    a state has several times, the last row of its latest response counts. In the report,
    ``band_changed`` counts tracts that moved to another minority band, and
    ``rejected_rows`` is null for a state without a readable response.
    """
    spark = payloads.sparkSession
    rows = survey_rows(payloads)
    rejected = rows.where("reason is not null").select("state_fips", "fetched_at", "position", "reason", "record")
    rejected.write.parquet(f"{target}/rejected")
    rejected = spark.read.schema(rejected.schema).parquet(f"{target}/rejected")

    last = Window.partitionBy("tract11").orderBy(F.desc("fetched_at"), F.desc("position"))
    fresh = (rows.where("reason is null").withColumns({
        "tract11": F.concat("state", "county", "tract"), "county_fips": F.concat("state", "county"),
        **{c: F.col(c).try_cast("double") for c in ("total_pop", "_white", "_income")}})
        .withColumn("_rn", F.row_number().over(last)).where("_rn = 1").select(*TRACT_COLUMNS[:3], *survey_measures()))
    states = fresh.select("state_fips").distinct()
    kept = census_tracts.select(*TRACT_COLUMNS).join(states, "state_fips", "left_anti").select(TRACT_COLUMNS)
    table = tract_dimension(fresh.unionByName(kept))
    table.write.parquet(f"{target}/tracts")
    table = spark.read.schema(table.schema).parquet(f"{target}/tracts")

    before, after = (t.select("state_fips", "tract11", F.col("minority_band").alias(name), F.lit(1).alias(f"in_{name}"))
                     for t, name in ((tract_dimension(census_tracts), "earlier"), (table, "later")))
    moved = F.col("in_earlier").isNotNull() & F.col("in_later").isNotNull() & ~F.equal_null("earlier", "later")
    tracts = before.join(after, ["state_fips", "tract11"], "full").groupBy("state_fips").agg(
        F.count("in_earlier").alias("tracts_before"), F.count("in_later").alias("tracts_after"), F.count_if(moved).alias("band_changed"))
    unread = rejected.groupBy("state_fips").agg(F.count("position").alias("rows"), F.count_if(F.col("position").isNull()).alias("unreadable"))
    answered = payloads.groupBy("state_fips").agg(F.count(F.lit(1)).alias("responses"))
    none = lambda c: F.coalesce(F.col(c), F.lit(0).cast("long"))
    return (answered.join(unread, "state_fips", "left").join(tracts, "state_fips", "full")
            .join(states.withColumn("refreshed", F.lit(True)), "state_fips", "left").select(
                "state_fips", F.coalesce("refreshed", F.lit(False)).alias("refreshed"), none("tracts_before").alias("tracts_before"),
                none("tracts_after").alias("tracts_after"),
                F.when(F.col("responses") > none("unreadable"), none("rows")).alias("rejected_rows"), none("band_changed").alias("band_changed")))
