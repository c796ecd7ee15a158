"""Format-preserving pseudonyms for personal data, in Spark expressions only.

Card, account and phone numbers, social security numbers, IP addresses, dates, e-mail
names and secrets are found by pattern, checked, and permuted by a keyed Feistel
network within their own format. The same value gets the same pseudonym in every
document, so links between documents survive; who has the key can undo it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.llm.batches import spare_name

ROUNDS = 8
FIRST_DAY = "1900-01-01"

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
DATE = r"(?<![0-9A-Za-z.-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9A-Za-z-])"
SLASHED = r"(?<![0-9A-Za-z/])[0-9]{1,2}/[0-9]{1,2}/(?:19|20)[0-9]{2}(?![0-9A-Za-z/])"
SOCIAL = r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])"
ADDRESS = r"(?<![0-9A-Za-z.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9A-Za-z]|\.[0-9])"
PHONE = (r"(?<![0-9A-Za-z+.-])(?:(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-]?[0-9]{4}"
         r"|(?:\+?1)?[2-9][0-9]{2}[2-9][0-9]{6})(?![0-9A-Za-z-])")
#: Numbers with another country's code, of 8 to 15 digits.
ABROAD = r"(?<![0-9A-Za-z+.-])\+(?=(?:[^0-9+]?[0-9]){8,15}(?![0-9]))[2-9][0-9]{0,2}(?:[ .-]?\(?[0-9]{1,12}\)?){1,6}(?![0-9A-Za-z-])"
CARD = r"(?<![0-9A-Za-z-])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z-])"
ACCOUNT = r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])"
NAMED = r"""(?:(?i:token|secret|password|passwd|pwd|key) ?[=:] ?|(?i:bearer) )["']?"""
#: A secret has a digit or a capital inside, which words behind "key:" don't have. Passwords may be short and have any sign.
SECRET = (NAMED + r"(?=[^0-9\s]*+[0-9]|\S*?[a-z][A-Z])[A-Za-z0-9+/_.-]{16,}+"
          r"""|(?i:password|passwd|pwd) ?[=:] ?["']?(?=[^0-9\s]*+[0-9])[!-~&&[^"'<>]]{6,}+""")
#: The looks ahead spare letters, most of any text, the patterns that can't begin with them.
ANY = (f"(?=[0-9+(])(?:{'|'.join([DATE, SLASHED, SOCIAL, ADDRESS, PHONE, CARD, ABROAD])})|(?=[A-Z]{{2}}[0-9]){ACCOUNT}|{EMAIL}"
       f"|(?=[BKPSTbkpst])(?:{SECRET})")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def permuted(values: Column, sizes: Column, key: str, kind: Column) -> Column:
    """Keyed permutation of an array of numbers, each of which stays below its size.

    An unbalanced Feistel network: each round shifts one half by noise drawn from the
    other, so every round, and thus the whole, can be undone.
    """
    def one_round(all_of: Column, state: Column, k: Column) -> Column:
        half, first = all_of["half"], k % 2 == 0
        other = F.when(first, F.slice(state, half + 1, F.size(state))).otherwise(F.slice(state, F.lit(1), half))
        seed = F.concat_ws(":", F.lit(key), all_of["kind"], k.cast("string"), F.array_join(other.cast("array<string>"), ","))

        def shifted(seed: Column, x: Column, i: Column) -> Column:
            noise = F.conv(F.substring(F.sha2(F.concat_ws(":", seed, i.cast("string")), 256), 1, 15), 16, 10).cast("long")
            return F.pmod(x + F.pmod(noise, F.get(all_of["sizes"], i)), F.get(all_of["sizes"], i))

        return _once(seed, lambda s: F.transform(state, lambda x, i: F.when((i < half) == first, shifted(s, x, i)).otherwise(x)))

    known = F.struct(values.alias("values"), sizes.alias("sizes"), F.floor(F.size(values) / 2).cast("int").alias("half"), kind.alias("kind"))
    return _once(known, lambda v: F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), v["values"], lambda state, k: one_round(v, state, k)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _numbers(digits: Column) -> Column:
    return F.transform(F.split(digits, ""), lambda c: c.cast("long"))


def _laid_out(value: Column, digits: Column) -> Column:
    """``digits`` in the places that the digits of ``value`` have."""
    def at(new: Column, p: Column) -> Column:
        old = F.substr(value, p, F.lit(1))
        return F.when(old.between("0", "9"), F.substr(new, F.length(_digits(F.substr(value, F.lit(1), p))), F.lit(1))).otherwise(old)

    return _once(digits, lambda new: F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), lambda p: at(new, p)), ""))


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string, its last digit counted once."""
    return F.aggregate(F.transform(_numbers(F.reverse(digits)), lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)),
                       F.lit(0).cast("long"), lambda a, b: a + b)


def account_check(account: Column) -> Column:
    """The two check digits (ISO 7064) of an account number without spaces."""
    moved = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(2)), F.lit("00"))
    digits = F.array_join(F.transform(F.split(moved, ""), lambda c: F.when(c.between("0", "9"), c).otherwise((F.ascii(c) - 55).cast("string"))), "")
    rest = F.aggregate(_numbers(digits), F.lit(0).cast("long"), lambda a, d: (a * 10 + d) % 97)
    return F.lpad((98 - rest).cast("string"), 2, "0")


def _slashed(value: Column) -> Column:
    """A date with slashes, whichever of day and month comes first. Days that not all months have keep their day and month."""
    parts = F.transform(F.split(value, "/"), lambda p: p.cast("long"))
    low, high, year = F.least(parts[0], parts[1]), F.greatest(parts[0], parts[1]), parts[2]
    real = F.concat_ws("-", year.cast("string"), F.lpad(low.cast("string"), 2, "0"), F.lpad(high.cast("string"), 2, "0")).try_cast("date").isNotNull()
    return F.when(real, F.when(high <= 12, _parsed("slashed", _longs(parts[0] - 1, parts[1] - 1, year - 1900), _longs(12, 12, 200)))
                  .when(high <= 28, _parsed("slashed", _longs(high - 13, low - 1, year - 1900), _longs(16, 12, 200)))
                  # Years move by fours, so a leap year stays one.
                  .otherwise(_parsed("slashed", _longs(0, 0, F.floor((year - 1900) / 4)), _longs(1, 1, 50))))


def _slashed_again(value: Column, m: Column) -> Column:
    parts = F.split(value, "/")
    first, second, year = (parts[i].cast("long") for i in range(3))
    high = F.greatest(first, second)
    sized = lambda number, old: F.lpad(number.cast("string"), F.greatest(F.length(old), F.length(number.cast("string"))), F.lit("0"))
    both = lambda a, b, y: F.concat_ws("/", sized(a, parts[0]), sized(b, parts[1]), y.cast("string"))
    return (F.when(high <= 12, both(m[0] + 1, m[1] + 1, m[2] + 1900))
            .when(high > 28, both(first, second, m[2] * 4 + 1900 + year % 4))
            .when(first > 12, both(m[0] + 13, m[1] + 1, m[2] + 1900)).otherwise(both(m[1] + 1, m[0] + 13, m[2] + 1900)))


def _longs(*values) -> Column:
    return F.array(*[(v if isinstance(v, Column) else F.lit(v)).cast("long") for v in values])


def _parsed(kind: str, values: Column, sizes: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), values.alias("values"), sizes.alias("sizes"))


def _class_start(c: Column) -> Column:
    return F.when(c.between("0", "9"), 48).when(c.between("a", "z"), 97).when(c.between("A", "Z"), 65).otherwise(F.ascii(c))


def parsed(value: Column) -> Column:
    """Struct (kind, values, sizes) of a found value: its format as an array of numbers. Null if a check fails."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    digits = _digits(value)
    part = lambda start, n: F.substr(value, F.lit(start), F.lit(n)).cast("long")
    phone = lambda start, n: F.substr(F.right(digits, F.lit(10)), F.lit(start), F.lit(n)).cast("long")
    day = F.datediff(value.try_cast("date"), F.lit(FIRST_DAY).cast("date"))
    octets = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    body = _numbers(F.substr(digits, F.lit(1), F.length(digits) - 1))
    chars = F.split(hidden_part(value), "")
    size = lambda c: F.when(c.between("0", "9"), 10).when(c.rlike("[A-Za-z]"), 26).otherwise(1).cast("long")
    is_account = whole(ACCOUNT)
    account = F.replace(value, F.lit(" "))
    return (F.when(is_account & (account_check(account) != F.substr(account, F.lit(3), F.lit(2))), F.lit(None))
            .when(is_account | F.contains(value, F.lit("@")) | value.rlike(f"^{NAMED}"), _parsed(
                "letters", F.transform(chars, lambda c: (F.ascii(c) - _class_start(c)).cast("long")), F.transform(chars, size)))
            # 1900 to 2099 has 17 * 4297 days.
            .when(whole(DATE), F.when(day.isNotNull(), _parsed("date", _longs(F.floor(day / 4297), day % 4297), _longs(17, 4297))))
            .when(whole(SLASHED), _slashed(value))
            # Areas run from 001 to 899 without 666; group and serial are never zero.
            .when(whole(SOCIAL), F.when(part(1, 3).between(1, 899) & (part(1, 3) != 666) & (part(5, 2) > 0) & (part(8, 4) > 0), _parsed(
                "social", _longs(part(1, 3) - F.when(part(1, 3) > 666, 2).otherwise(1), part(5, 2) - 1, part(8, 4) - 1), _longs(898, 99, 9999))))
            .when(whole(ADDRESS), F.when(F.forall(octets, lambda p: p <= 255), _parsed("address", octets, _longs(256, 256, 256, 256))))
            .when(whole(PHONE), _parsed("phone", _longs(phone(1, 3), phone(4, 3), phone(7, 4)), _longs(1000, 1000, 10_000)))
            .when(whole(ABROAD), _parsed("abroad", _numbers(F.substr(digits, F.lit(3))), F.transform(_numbers(F.substr(digits, F.lit(3))), lambda _: F.lit(10).cast("long"))))
            .when((luhn_sum(digits) % 10 == 0) & digits.rlike("[1-9]"), _parsed("card", body, F.transform(body, lambda _: F.lit(10).cast("long")))))


def hidden_part(value: Column) -> Column:
    """What is hidden of a named secret, its value, of an account, all behind its check digits, or of an e-mail address, its name."""
    return (F.when(value.rlike(f"^{NAMED}"), F.regexp_replace(value, f"^{NAMED}", ""))
            .when(F.contains(value, F.lit("@")), F.substring_index(value, "@", 1)).otherwise(F.substr(value, F.lit(5))))


def rendered(value: Column, kind: Column, m: Column) -> Column:
    """The numbers ``m`` in the format of ``value``."""
    padded = lambda number, n: F.lpad(number.cast("string"), n, "0")
    digits = F.array_join(m.cast("array<string>"), "")
    hidden = F.array_join(F.zip_with(F.split(hidden_part(value), ""), m, lambda c, x: F.char(x + _class_start(c))), "")
    in_place = F.when(kind == "phone", F.concat(
        F.left(_digits(value), F.length(_digits(value)) - 10), padded(m[0], 3), padded(m[1], 3), padded(m[2], 4))).otherwise(
        F.concat(digits, F.pmod(-luhn_sum(F.concat(digits, F.lit("0"))), F.lit(10)).cast("string")))
    account = F.concat(F.left(value, F.lit(4)), hidden)
    return (F.when(kind == "letters", F.when(value.rlike(f"^{NAMED}"), F.concat(F.regexp_extract(value, f"^{NAMED}", 0), hidden))
                   .when(F.contains(value, F.lit("@")), F.concat(hidden, F.lit("@"), F.substring_index(value, "@", -1)))
                   .otherwise(F.concat(F.left(value, F.lit(2)), account_check(F.replace(account, F.lit(" "))), hidden)))
            .when(kind == "slashed", _slashed_again(value, m))
            .when(kind == "abroad", _laid_out(value, F.concat(F.left(_digits(value), F.lit(2)), digits)))
            .when(kind == "date", F.date_add(F.lit(FIRST_DAY).cast("date"), (m[0] * 4297 + m[1]).cast("int")).cast("string"))
            .when(kind == "social", F.concat_ws("-", padded(m[0] + F.when(m[0] >= 665, 2).otherwise(1), 3), padded(m[1] + 1, 2), padded(m[2] + 1, 4)))
            .when(kind == "address", F.array_join(m.cast("array<string>"), "."))
            .otherwise(_laid_out(value, in_place)))


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by pseudonyms, and ``n_replaced``.

    Numbers must pass their check (Luhn digit, octets, real dates, assignable areas);
    what only looks like one stays. Null texts stay null with 0 replaced, and
    ``n_chars``, where there is such a column, follows the text. Repeated rows are
    changed alike; a column named ``n_replaced`` is replaced.
    """
    found, fresh, numbers, moved = (spare_name(documents, n) for n in ("found", "fresh", "numbers", "moved"))
    out = (documents.withColumn(found, F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
           .withColumn(numbers, F.transform(found, parsed))
           .withColumn(moved, F.transform(numbers, lambda p: F.when(p.isNotNull(), permuted(p["values"], p["sizes"], key, p["kind"]))))
           .withColumn(fresh, F.transform(F.arrays_zip(F.col(found).alias("value"), F.col(numbers).alias("parsed"), F.col(moved).alias("moved")),
                                          lambda x: F.when(x["parsed"].isNull(), x["value"]).otherwise(
                                              rendered(x["value"], x["parsed"]["kind"], x["moved"])))))
    text = F.when(F.size(found) > 0, F.array_join(F.flatten(F.zip_with(
        F.split("text", ANY, -1), F.concat(fresh, F.array(F.lit(""))), lambda gap, m: F.array(gap, m))), "")).otherwise(F.col("text"))
    changed = F.size(F.filter(F.zip_with(found, fresh, lambda a, b: a != b), lambda x: x))
    out = out.withColumns({"text": text, "n_replaced": F.coalesce(F.greatest(changed, F.lit(0)), F.lit(0))})
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(F.col("n_replaced") > 0, F.length("text").cast(documents.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.drop(found, fresh, numbers, moved)
