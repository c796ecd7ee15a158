"""Filter captured pages by block lists as they stood when each page was fetched."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendlens.llm.batches import spare_name


def list_intervals(entries: DataFrame) -> DataFrame:
    """``host``, ``category``, ``valid_from`` and ``valid_to`` of the times when an entry was active.

    ``entries`` (host, category, listed_at, action) holds dated changes: ``add`` puts a
    host on the list, ``remove`` takes it off. Repeated adds and removes change
    nothing; of changes at the same time an add counts last. Changes without a host, a
    time or a known action are left out. ``valid_to`` is null while the entry stands.
    """
    by_entry = Window.partitionBy("host", "category").orderBy("listed_at", F.desc("action"))
    changes = (entries.where("host is not null and listed_at is not null and action in ('add', 'remove')")
               .select(F.lower("host").alias("host"), F.coalesce("category", F.lit("")).alias("category"), "listed_at", "action")
               .groupBy("host", "category", "listed_at").agg(F.min("action").alias("action"))
               .withColumn("before", F.lag("action", 1, "remove").over(by_entry)).where("action != before"))
    return (changes.withColumn("valid_to", F.lead("listed_at").over(by_entry)).where("action = 'add'")
            .select("host", "category", F.col("listed_at").alias("valid_from"), "valid_to"))


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with ``blocked``, ``categories`` and ``listed_host``.

    ``captures`` has ``url`` and ``fetched_at``. A capture is blocked if its host, or a
    domain above it, was on the list at that moment: from the time of the add up to,
    but not at, that of the remove. ``categories`` are those of all such entries,
    ``listed_host`` is the longest host among them. Captures without a url, a host or
    a time are not blocked. Repeated rows get the same result; columns named like the
    new ones are replaced.

    Only the distinct pairs of host and hour are looked up, so a host with very many
    captures costs as much as any other; the few changes within an hour are settled
    on the capture itself.
    """
    kept = captures.drop("blocked", "categories", "listed_host")
    host, hour, listed = (spare_name(kept, n) for n in ("host", "hour", "listed"))
    named = kept.withColumns({
        host: F.rtrim(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(".")),
        hour: F.date_trunc("hour", F.col("fetched_at"))})
    looked_up = named.select(F.col(host).alias("own"), F.col(hour).alias("at")).where("own != '' and at is not null").distinct()
    parts = F.split("own", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, n, F.size(parts)), "."))
    active = (looked_up.select("own", "at", F.explode(above).alias("host")).join(list_intervals(entries), "host")
              .where("valid_from < at + interval 1 hour and (valid_to is null or valid_to > at)")
              .groupBy("own", "at").agg(F.collect_set(F.struct("host", "category", "valid_from", "valid_to")).alias(listed)))
    now = F.filter(listed, lambda e: (e["valid_from"] <= F.col("fetched_at")) & (e["valid_to"].isNull() | (e["valid_to"] > F.col("fetched_at"))))
    joined = named.join(active, (named[host] == active["own"]) & (named[hour] == active["at"]), "left").withColumn(listed, now)
    longest = F.array_max(F.transform(listed, lambda e: F.struct(F.length(e["host"]), e["host"].alias("host"))))["host"]
    return joined.withColumns({
        "blocked": F.coalesce(F.size(listed) > 0, F.lit(False)),
        "categories": F.coalesce(F.array_sort(F.array_distinct(F.transform(listed, lambda e: e["category"]))), F.array().cast("array<string>")),
        "listed_host": longest}).drop(host, hour, listed, "own", "at")
