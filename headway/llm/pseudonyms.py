"""Format-preserving pseudonyms for personal data in texts.

Card, phone and insurance numbers, addresses on the internet and dates become
others of the same format, by a keyed permutation of all values that the format
allows: a Feistel network with addition in place of exclusive or. Equal
values therefore get equal pseudonyms in every document, different ones never
share one, and the key turns them back. Everything is a column expression.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.tables import read_table

ROUNDS = 8
_ISO_DATE = r"(?<![0-9-])(?:1[89]|2[01])[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])"
_DAY_FIRST = r"(?<![0-9./-])(?:0?[1-9]|[12][0-9]|3[01])([./-])(?:0?[1-9]|1[0-2])\1(?:1[89]|2[01])[0-9]{2}(?![0-9]|[./-][0-9])"
#: The same without a group to refer to, as patterns are joined.
_DAY_FIRST = "|".join(_DAY_FIRST.replace("([./-])", x).replace(r"\1", x) for x in (r"\.", "/", "-"))
#: A word for telephone shortly before a number; plain groups of three digits are amounts without one.
_CALLED = (r"(?<=(?i:tel|tél|phone|teléf|mobil|móvil|handy|portable|fax|call|whatsapp|llam)[^0-9\n]{0,12})")
#: Phone numbers: with a country code, then as written in North America, France, Germany, Britain and Spain.
_PHONES = (
    r"\+[0-9]{1,3}[ -]?\(?[0-9]{3}\)?[ -]?[0-9]{3}[ -]?[0-9]{4}(?![0-9])",
    r"\+[1-9][0-9]{0,2}[ .-]?(?:\(0\) ?)?[1-9](?:[ .-]?[0-9]{2}){4}(?![0-9])",
    rf"\+(?=[0-9](?:[ ()./-]{{0,3}}[0-9]){{7}})[1-9][0-9]{{0,2}}[ .-](?:\(0\) ?)?\(?[0-9]{{1,5}}\)?(?:[ ./-](?!{_ISO_DATE}|{_DAY_FIRST})[0-9]{{2,8}}(?![0-9])){{1,3}}",
    r"\+[1-9][0-9]{7,14}(?![0-9])",
    r"(?<![0-9+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
    r"(?<![0-9+.-])0[0-9](?:[ .-][0-9]{2}){4}(?![0-9-])",
    r"(?<![0-9+.-])\(?0[0-9]{2,4}\)?[ /-][0-9]{5,8}(?![0-9-])",
    r"(?<![0-9+.-])\(?0[0-9]{2,4}\)? [0-9]{3,4} [0-9]{3,4}(?![0-9-])",
    r"(?<![0-9+.-])(?=[6-9][0-9]{2} [0-9]{3} )" + _CALLED + r"[6-9][0-9]{2}(?: [0-9]{3}){2}(?! ?[0-9]|-)",
    r"(?<![0-9+.-])[89][0-9] [0-9]{3} [0-9]{2} [0-9]{2}(?! ?[0-9]|-)",
)
_COUNTRY = "^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{1,3})"
_NAME = r"\p{L}0-9._%+-"
#: Each kind of personal data and what it looks like, in the order in which they are tried.
PATTERNS = {
    "email": rf"(?<![{_NAME}])[{_NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "phone": "|".join(_PHONES),
    "date": f"{_ISO_DATE}|{_DAY_FIRST}",
    "insurance": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "address": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
}
#: Groups of digits with 13 or more in all, up to the next value of another kind: cards are looked for among them.
#: Groups inside a card can look like a phone number, which therefore begins only where a whole card fits before it.
_OTHERS = "|".join(rf"(?:(?<=[0-9]{{13}}[ -])|(?<=[0-9 -]{{17}}))(?:{x})" if kind == "phone" else x for kind, x in PATTERNS.items())
PATTERNS["card"] = rf"(?<![0-9])(?=[0-9](?:[ -]?[0-9]){{12}})[0-9]++(?:[ -](?!{_OTHERS})[0-9]++)*+"
_ANY = "|".join(PATTERNS.values())
#: Card numbers as issuers begin and group them.
_CARD = (r"^(?:(?:[3-6]|2[2-7])[0-9]{11,17}[0-9]|(?:[3-6][0-9]|2[2-7])[0-9]{2}(?:([ -])[0-9]{4})(?:\1[0-9]{4}){2}(?:\1[0-9]{1,3})?|"
         r"3[0-9]{3}([ -])[0-9]{6}\2[0-9]{4,5})[ -]?$")
#: The session's setting for the key of pseudonyms.
KEY = "spark.headway.pseudonyms.key"
#: Days in 400 years, after which the calendar repeats: 189 * 773.
_FIRST_DAY, _DAYS = "1800-01-01", (189, 773)


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def permute(value: Column, left: Column, right: Column, key: str, kind: str, back: bool = False) -> Column:
    """A keyed permutation of the numbers from 0 to ``left * right - 1``, or its inverse."""
    def shift(number: Column, step: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step, left, right, number), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"), size)

    sign = -1 if back else 1

    def turn(x: Column, step: Column) -> Column:
        first = F.pmod(x["l"] + sign * shift(x["r"], step, left), left)
        second = F.pmod(x["r"] + sign * shift(x["l"], step, right), right)
        even = step % 2 == 0
        return F.struct(F.when(even, first).otherwise(x["l"]).alias("l"), F.when(even, x["r"]).otherwise(second).alias("r"))

    steps = list(range(2 * ROUNDS))
    start = F.struct(F.floor((value - value % right) / right).alias("l"), (value % right).alias("r"))
    return F.aggregate(F.array(*[F.lit(s) for s in (steps[::-1] if back else steps)]), start, turn,
                       lambda x: x["l"] * right + x["r"])


def _power(digits: Column) -> Column:
    """Ten to a small power, as a whole number."""
    return F.rpad(F.lit("1"), digits.cast("int") + 1, "0").cast("bigint")


def _number(digits: Column, key: str, kind: str, back: bool) -> Column:
    """Permute a string of up to 18 digits among those of its length."""
    size = F.length(digits)
    half = F.floor(size / 2)
    changed = once(_power(size - half), lambda right: once(_power(half), lambda left: permute(
        digits.cast("bigint"), left, right, key, kind, back)))
    return F.lpad(changed.cast("string"), size, "0")


def _check_digit(digits: Column) -> Column:
    """The last digit that makes a card number valid, given those before it."""
    places = F.sequence(F.lit(1), F.length(digits))
    total = F.aggregate(places, F.lit(0), lambda s, i: s + once(
        F.substr(digits, F.length(digits) + 1 - i, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1),
        lambda d: F.when(d > 9, d - 9).otherwise(d)))
    return F.pmod(-total, F.lit(10)).cast("string")


def _refill(form: Column, digits: Column) -> Column:
    """Put the digits in turn in the place of those in ``form``."""
    return F.aggregate(F.split(form, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")), lambda x, c: F.when(
        c.rlike("[0-9]"), F.struct(F.concat(x["text"], F.substr(digits, x["at"], F.lit(1))).alias("text"), (x["at"] + 1).alias("at")))
        .otherwise(F.struct(F.concat(x["text"], c).alias("text"), x["at"].alias("at"))), lambda x: x["text"])


def _cards(run: Column, key: str, back: bool) -> Column:
    """Replace the valid card numbers in a run of digit groups: from each group on, the shortest that is valid."""
    bare = lambda x: F.translate(x, " -", "")
    head = lambda d: F.substr(d, F.lit(1), F.length(d) - 1)
    valid = lambda x: x.rlike(_CARD) & F.length(bare(x)).between(13, 19) & once(bare(x), lambda d: _check_digit(head(d)) == F.right(d, F.lit(1)))
    permuted = lambda d: F.concat(F.left(d, F.lit(2)), _number(F.substr(head(d), F.lit(3)), key, "card", back))  # the issuer stays
    changed = lambda x: once(permuted(bare(x)), lambda new: _refill(x, F.concat(new, _check_digit(new))))
    groups_of = lambda x: F.split(x, "(?<=[ -])")

    def replaced(groups: Column) -> Column:
        def step(done: Column, i: Column) -> Column:
            from_here = F.transform(F.sequence(F.lit(1), F.least(F.lit(19), F.size(groups) - i)),
                                    lambda n: F.array_join(F.slice(groups, i + 1, n), ""))
            found = once(F.get(F.filter(from_here, valid), F.lit(0)), lambda x: F.when(x.isNull(), F.struct(
                F.concat(done["text"], F.get(groups, i)).alias("text"), (i + 1).alias("next"))).otherwise(F.struct(
                    F.concat(done["text"], changed(x)).alias("text"), (i + F.size(groups_of(F.regexp_replace(x, "[ -]$", "")))).alias("next"))))
            return F.when(i < done["next"], done).otherwise(found)

        return F.aggregate(F.sequence(F.lit(0), F.size(groups) - 1), F.struct(F.lit("").alias("text"), F.lit(0).alias("next")),
                           step, lambda done: done["text"])

    return once(groups_of(run), replaced)


def pseudonym(value: Column, key: str, back: bool = False) -> Column:
    """The pseudonym of one match; a number or date that fails its validation stays.

    With ``back`` pseudonyms turn into the original values, except for mail
    addresses, whose names are replaced by a keyed hash.
    """
    digits = F.regexp_replace(value, "[^0-9]", "")
    is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind].replace(_CALLED, '')})$")
    mail = F.concat(F.lit("user"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(value)), 256), 1, 16), F.lit("@example.com"))
    octets = F.split(value, r"\.")
    as_number = F.aggregate(octets, F.lit(0).cast("bigint"), lambda n, x: n * 256 + x.cast("bigint"))
    network = once(permute(as_number, F.lit(65536).cast("bigint"), F.lit(65536).cast("bigint"), key, "address", back),
                   lambda n: F.concat_ws(".", *[F.shiftright(n, s).bitwiseAND(255) for s in (24, 16, 8, 0)]))
    first = F.to_date(F.lit(_FIRST_DAY))
    parts = F.split(value, "[./-]")
    day_first = ~value.rlike("^[0-9]{4}")
    iso = F.when(day_first, F.concat_ws("-", F.get(parts, F.lit(2)), F.lpad(F.get(parts, F.lit(1)), 2, "0"), F.lpad(parts[0], 2, "0"))).otherwise(value)
    day = F.datediff(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")).cast("date"), first).cast("bigint")
    date = F.date_add(first, permute(day, *[F.lit(n).cast("bigint") for n in _DAYS], key, "date", back).cast("int")).cast("string")
    mark = F.regexp_extract(value, "[./-]", 0)
    short = value.rlike("(?:^|[./-])[0-9][./-]")
    part = lambda x, at: F.when(short, F.regexp_replace(F.substring(x, at, 2), "^0", "")).otherwise(F.substring(x, at, 2))
    date = once(date, lambda x: F.when(day_first, F.concat(part(x, 9), mark, part(x, 6), mark, F.substring(x, 1, 4))).otherwise(x))
    code = F.when(F.startswith(value, F.lit("+")), F.regexp_extract(digits, _COUNTRY, 0)).otherwise(F.substring(digits, 1, 1))
    phone = once(F.substr(digits, F.length(code) + 1), lambda local: _refill(value, F.concat(code, _number(local, key, "phone", back))))
    return (F.when(F.contains(value, F.lit("@")), F.lit(None).cast("string") if back else mail)
            .when(is_a("phone"), phone)
            .when(is_a("date"), F.coalesce(date, value))
            .when(is_a("insurance"), _refill(value, _number(digits, key, "insurance", back)))
            .when(is_a("address"), network)
            .when(is_a("card"), _cards(value, key, back)).otherwise(value))


def pseudonymize(docs: DataFrame, key: str, keep: list[str], text: str = "text") -> DataFrame:
    """Replace the personal data in every text: ``text`` and the number of values ``n_replaced``.

    A null text stays null. Other columns named ``n_replaced`` give way.
    """
    content = F.col(text).cast("string")
    found = F.when(content.rlike(_ANY), F.regexp_extract_all(content, F.lit(_ANY), F.lit(0)))
    rows = docs.select(*[c for c in keep if c not in (text, "n_replaced")], content.alias("__text"), found.alias("__found"))
    rows = rows.withColumn("__new", F.transform("__found", lambda x: pseudonym(x, key)))
    joined = F.array_join(F.zip_with(F.split("__text", _ANY, -1), "__new", lambda gap, x: F.concat(gap, F.coalesce(x, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("__found", "__new", lambda a, b: a != b), lambda x: x))
    return rows.select(*[c for c in keep if c not in (text, "n_replaced")],
                       F.when(F.col("__found").isNull(), F.col("__text")).otherwise(joined).alias(text),
                       F.when(F.col("__found").isNull(), 0).otherwise(changed).alias("n_replaced"))


def pseudonymized_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document with pseudonyms in the place of personal data.

    The key comes from the session's setting ``KEY``, which links pseudonyms
    over several runs. Without it each run draws its own.
    """
    key = spark.conf.get(KEY, None) or secrets.token_hex(32)
    return pseudonymize(read_table(spark, path, "documents"), key, ["doc_id"])
