"""Format-preserving pseudonyms for personal data in texts.

Card, phone and social security numbers, IP addresses and dates are checked for validity
and then permuted by a keyed Feistel network over all values of their format: a valid
card number becomes another valid card number, a date another date. The same value gets
the same pseudonym in every document, and who has the key could undo it. E-mail addresses
and secrets have no fixed range of values; a keyed hash in the same format takes their
place. All of it is built-in column expressions, so no row leaves Spark's own code."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.tables import unused

ROUNDS = 10
#: What may be personal data. Repeats are bounded or possessive, so each word is read once.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,8}"
SECRET = r"(?<![\p{L}\p{N}])(?:api[_-]?key|access[_-]?key|secret|token|password)\s{0,3}[=:]\s{0,3}[\"']?(?=[A-Za-z0-9+/_=.-]{16})[A-Za-z0-9+/_=-]++(?:\.[A-Za-z0-9+/_=-]++)*+"
IP = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
CARD = r"(?:\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}|\d{13,19})"
PHONE = r"(?:\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})"
SSN = r"\d{3}-\d{2}-\d{4}"
#: Country calling codes of one and two digits; the others have three.
COUNTRY_CODE = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
DATE = r"(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})"
PRIVATE = rf"{EMAIL}|{SECRET}|(?<![\p{{L}}\p{{N}}])(?<![\d.]\.)(?:{CARD}|{PHONE}|{SSN}|{DATE}|{IP})(?![\p{{L}}\p{{N}}])"

FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # 17 * 4297 days reach to 2099-12-31


def _feistel(value: Column, left: Column | int, right: Column | int, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``left`` * ``right`` - 1: the rounds
    add a hash of one half to the other half in turn."""
    a, b = (x.cast("long") if isinstance(x, Column) else F.lit(x).cast("long") for x in (left, right))

    def hashed(half: Column, turn: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), half.cast("string"))
        return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")

    def turn(s: Column, i: Column) -> Column:
        return (F.when(i % 2 == 0, F.struct(((s["l"] + hashed(s["r"], i) % a) % a).alias("l"), s["r"].alias("r")))
                .otherwise(F.struct(s["l"].alias("l"), ((s["r"] + hashed(s["l"], i) % b) % b).alias("r"))))

    start = F.struct(F.floor(value / b).cast("long").alias("l"), (value % b).cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["l"] * b + s["r"])


def _permuted(digits: Column, key: str, kind: str) -> Column:
    """As many digits, permuted among all numbers of that length (18 digits at most)."""
    n = F.length(digits)
    half = F.floor(n / 2)
    power = lambda k: F.element_at(F.lit([10**i for i in range(10)]).cast("array<long>"), (k + 1).cast("int"))
    return F.lpad(_feistel(digits.cast("decimal(18,0)").cast("long"), power(half), power(n - half), key, kind).cast("string"), n, F.lit("0"))


def _luhn_sum(digits: Column) -> Column:
    """Luhn's sum over the digits; the last one counts once."""
    def add(s: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = d * 2
        return s + F.when(i % 2 == 1, d).otherwise(twice - F.when(twice > 9, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _card(match: Column, digits: Column, key: str) -> Column:
    """Another card number of the same form, or the match itself if it isn't one."""
    body = _permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    with_check = F.transform(F.array(body), lambda b: F.concat(b, ((10 - _luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))[0]
    return F.when((_luhn_sum(digits) % 10 == 0) & ~digits.rlike("^0+$"), _filled(match, with_check)).otherwise(match)


def _filled(match: Column, digits: Column) -> Column:
    """``match`` with its digits replaced one by one."""
    def put(s: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct(F.concat(s["text"], F.when(digit, F.substring(digits, s["at"], F.lit(1))).otherwise(c)).alias("text"),
                        (s["at"] + F.when(digit, 1).otherwise(0)).alias("at"))
    return F.aggregate(F.split(match, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")), put, lambda s: s["text"])


def _phone(match: Column, digits: Column, key: str) -> Column:
    """The country code stays. Numbers that differ only in spaces or signs get the same digits."""
    code = F.when(match.startswith("+"), F.regexp_extract(digits, f"^({COUNTRY_CODE})", 1)).otherwise("")
    rest = F.substring(digits, F.length(code) + 1, F.length(digits))
    return _filled(match, F.concat(code, _permuted(rest, key, "phone")))


def _ssn(match: Column, digits: Column, key: str) -> Column:
    """Another number that can have been issued: no area 000, 666 or above 899, no group 00, no serial 0000."""
    area, group, serial = (F.substring(digits, at, n).cast("long") for at, n in ((1, 3), (4, 2), (6, 4)))
    issued = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    areas = area - F.when(area > 666, 2).otherwise(1)
    number = (areas * 99 + group - 1) * 9999 + serial - 1
    other = F.transform(F.array(_feistel(number, 898 * 99, 9999, key, "ssn")), lambda v: F.format_string(
        "%03d-%02d-%04d", F.floor(v / (99 * 9999)) + F.when(F.floor(v / (99 * 9999)) >= 665, 2).otherwise(1),
        F.floor(v / 9999) % 99 + 1, v % 9999 + 1))[0]
    return F.when(issued, other).otherwise(match)


def _ip(match: Column, key: str) -> Column:
    parts = F.transform(F.split(match, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda s, x: s * 256 + x)
    other = F.transform(F.array(_feistel(number, 65536, 65536, key, "ip")), lambda v: F.concat_ws(
        ".", *((F.shiftright(v, k).bitwiseAND(F.lit(255))).cast("string") for k in (24, 16, 8, 0))))[0]
    return F.when(F.forall(parts, lambda x: x < 256), other).otherwise(match)


def _date(match: Column, key: str) -> Column:
    """Another day from 1900 to 2099 in the same notation. With slashes the month comes first
    unless only the day can; with dots the day does. Numbers without leading zeros stay so."""
    iso, slash = match.rlike(r"^\d{4}-"), match.contains("/")
    part = F.split(match, "[/.]")
    day_first = ~slash | (part[0].cast("int") > 12)
    two = lambda x: F.lpad(x, 2, "0")
    text = F.when(iso, match).otherwise(F.concat_ws("-", part[2], two(F.when(day_first, part[1]).otherwise(part[0])),
                                                    two(F.when(day_first, part[0]).otherwise(part[1]))))
    day = F.datediff(text.try_cast("date"), F.lit(FIRST_DAY).cast("date"))
    short = (F.length(part[0]) == 1) | (F.length(part[1]) == 1)
    sign = F.when(slash, "/").otherwise(".")

    def shown(date: Column) -> Column:
        number = lambda x: F.when(short, x.cast("string")).otherwise(two(x.cast("string")))
        d, m = number(F.dayofmonth(date)), number(F.month(date))
        return F.when(iso, date.cast("string")).otherwise(F.concat(
            F.when(day_first, d).otherwise(m), sign, F.when(day_first, m).otherwise(d), sign, F.year(date).cast("string")))

    other = F.transform(F.array(_feistel(day, *DAYS, key, "date")), lambda d: shown(F.date_add(F.lit(FIRST_DAY).cast("date"), d.cast("int"))))[0]
    return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), other).otherwise(match)


def _hashed(value: Column, key: str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), value), 256)


def _secret(match: Column, key: str) -> Column:
    name = F.regexp_extract(match, r"^(\w[\w-]*\s*[=:]\s*[\"']?)", 1)
    value = F.substring(match, F.length(name) + 1, F.length(match))
    return F.concat(name, F.rpad(_hashed(value, key), F.length(value), _hashed(value, key)))


def pseudonym(match: Column, key: str) -> Column:
    """The pseudonym of one match of ``PRIVATE``; the match itself if it isn't valid."""
    digits = F.regexp_replace(match, r"\D", "")
    whole: Callable[[str], Column] = lambda pattern: match.rlike(f"^(?:{pattern})$")
    mail = F.concat(F.lit("user"), F.lpad(F.conv(F.substring(_hashed(F.lower(match), key), 1, 13), 16, 10), 16, "0"), F.lit("@example.com"))
    return (F.when(match.contains("@"), mail)
            .when(match.rlike("[=:]"), _secret(match, key))
            .when(whole(IP), _ip(match, key))
            .when(whole(DATE), _date(match, key))
            .when(whole(SSN), _ssn(match, digits, key))
            .when(whole(CARD), _card(match, digits, key))
            .otherwise(_phone(match, digits, key)))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_private") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced and the number of replaced
    values as ``count_col``, which replaces a column of that name. Null and empty texts stay, with 0. Numbers that fail their check, such as
    order numbers, stay as they are."""
    found, between, new = (unused(docs, c) for c in ("_found", "_between", "_new"))
    text = F.col(text_col)
    some = text.rlike("[0-9@=:]")
    steps = (docs.withColumn(found, F.when(some, F.regexp_extract_all(text, F.lit(f"(?i){PRIVATE}"), F.lit(0))))
             .withColumn(between, F.when(F.size(found) > 0, F.split(text, f"(?i){PRIVATE}", -1)))
             .withColumn(new, F.when(F.size(found) > 0, F.transform(found, lambda m: pseudonym(m, key)))))
    joined = F.concat(F.col(between)[0], F.array_join(F.zip_with(
        new, F.slice(between, F.lit(2), F.size(new)), lambda a, b: F.concat(a, b)), ""))
    changed = F.size(F.filter(F.arrays_zip(F.col(found).alias("a"), F.col(new).alias("b")), lambda x: x["a"] != x["b"]))
    return (steps.withColumn(text_col, F.when(F.size(found) > 0, joined).otherwise(text))
            .withColumn(count_col, F.when(F.size(found) > 0, changed).otherwise(0).cast("long"))
            .drop(found, between, new))
