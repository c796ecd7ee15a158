"""Display helpers: code-to-label decoding and the explorer's filter lists."""

from pyspark.sql import DataFrame, functions as F

from lendlens.functions.codes import FIELD_CODE_LISTS, GROUP_LABELS
from lendlens.functions.derive import derive_register, year_is
from lendlens.functions.text import clean, is_missing
from lendlens.plans.common import with_institution
from lendlens.plans.denials import DEFAULT_YEAR
from lendlens.functions import reference_sql as R


def decode(c, code_list: dict[str, str]):
    """Label of a trimmed code; unknown codes (and null) pass through unchanged."""
    code = clean(c)
    lookup = F.create_map(*[F.lit(x) for kv in code_list.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, code), code)


def code_label_decode(register: DataFrame) -> DataFrame:
    """Every register row with a ``<field>_label`` beside each coded field and the
    derived group with its display name."""
    rows = derive_register(register)
    labels = [decode(f, codes).alias(f"{f}_label") for f, codes in FIELD_CODE_LISTS.items()]
    return rows.select("source_file", "lei", "activity_year", *[clean(f).alias(f) for f in FIELD_CODE_LISTS],
                       *labels, "group_re", decode("group_re", GROUP_LABELS).alias("group_label"))


def explorer_meta(register: DataFrame, roster: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """States, counties within states, and lenders offered as explorer filters, from one scan."""
    state, county = clean("state_code"), clean("county_code")
    none = F.lit(None).cast("string")
    offer = lambda kind, code, parent, known: F.when(known, F.struct(F.lit(kind).alias("kind"), code.alias("code"), parent.alias("parent")))
    offers = F.array_compact(F.array(
        offer("state", state, none, ~is_missing("state_code")),
        offer("county", county, state, ~is_missing("state_code") & ~is_missing("county_code")),
        offer("lender", F.col("lei"), none, F.col("lei").isNotNull())))
    found = register.where(year_is(year)).select(F.explode(offers).alias("o")).select("o.*").distinct()
    named = found.withColumn("lender", F.when(F.col("kind") == "lender", F.col("code")))
    return with_institution(named, roster, key="lender", out="name").select(
        "kind", "code", "parent", F.coalesce("name", "code").alias("name"))


# Reference SQL (DuckDB, default year) for the explorer's filter lists.

EXPLORER_META_SQL = f"""
WITH y AS (SELECT * FROM loan_register WHERE {R.year_is(DEFAULT_YEAR)}),
names AS (SELECT lei, name FROM lender_roster WHERE name IS NOT NULL AND name <> '')
SELECT DISTINCT 'state' AS kind, {R.clean('state_code')} AS code, NULL::VARCHAR AS parent, {R.clean('state_code')} AS name
FROM y WHERE NOT {R.missing('state_code')}
UNION ALL
SELECT DISTINCT 'county', {R.clean('county_code')}, {R.clean('state_code')}, {R.clean('county_code')}
FROM y WHERE NOT {R.missing('state_code')} AND NOT {R.missing('county_code')}
UNION ALL
SELECT 'lender', l.lei, NULL, coalesce(names.name, l.lei)
FROM (SELECT DISTINCT lei FROM y WHERE lei IS NOT NULL) l LEFT JOIN names ON names.lei = l.lei"""
