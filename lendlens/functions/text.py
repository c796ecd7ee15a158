"""Text cleaning and strict number parsing as Spark column expressions.

Everything here stays inside Spark's generated code: no Python runs per row.
"""

from pyspark.sql import Column, functions as F

from lendlens.functions.codes import EXEMPT_CODES, MISSING_CODES
from lendlens.functions.reuse import per_session

# ASCII white space removed by ``clean``: space, tab, newline, carriage return,
# vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"

# Accepted number grammar: optional sign, digits with an optional fraction or a
# bare fraction, optional exponent. Anything else (NaN, Infinity, '1d', '1_000')
# is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@per_session
def clean(c) -> Column:
    """Value with leading and trailing white space removed (null stays null)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


@per_session
def is_missing(c) -> Column:
    """True when the value is null or, trimmed, one of the missing sentinels."""
    t = clean(c)
    return F.coalesce(t.isin(*MISSING_CODES), F.lit(True))


@per_session
def is_exempt(c) -> Column:
    """True when the trimmed value is an exemption sentinel; false for null."""
    return F.coalesce(clean(c).isin(*EXEMPT_CODES), F.lit(False))


@per_session
def code_or_missing(c, missing_label: str = "(missing)") -> Column:
    """Trimmed code, or a label when the value is missing."""
    return F.when(is_missing(c), F.lit(missing_label)).otherwise(clean(c))


@per_session
def parse_number(c) -> Column:
    """Trimmed value as a double when it follows the number grammar, else null."""
    t = clean(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


@per_session
def parse_measure(c) -> Column:
    """A register measure: null when missing or exempt, else ``parse_number``.

    Exemption codes ('Exempt', '1111') mark a value the lender legally left
    out, so '1111' is not read as the number 1111.
    """
    return F.when(~is_exempt(c), parse_number(c))


def file_stem(path) -> Column:
    """File name without directory and without its '.txt' extension."""
    return F.regexp_extract(_col(path), r"([^/]*?)(\.txt)?$", 1)


def directory_year(path) -> Column:
    """The year folder of a landed register file path such as ``raw/2024/X.txt``."""
    return F.regexp_extract(_col(path), r"(?:^|/)([0-9]{4})/[^/]*$", 1)
