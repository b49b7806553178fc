"""Format-preserving pseudonyms for personal data, in Spark column expressions alone.

Numbers, dates, network addresses, e-mail names and secret tokens are found by
pattern, validated, and permuted by a keyed Feistel network within their own
format: an address stays an address, a card or account number that passes its check
digits still passes, punctuation stays in place. Equal values get equal pseudonyms in all
documents, so records stay linked, and different values stay different.

Results for odd input: null texts stay null and empty ones empty; texts without
personal data are returned unchanged; every other column is kept as it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
DIGITS, LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # 17 * 4297 days: the years 1900 to 2099

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
DATE = r"(?<![\d./-])(?:(?:19|20)\d\d([-/.])[01]\d\1[0-3]\d|[0-3]\d([-/.])[0-3]\d\2(?:19|20)\d\d)(?![\d/-]|\.\d)"
PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)|(?<![\d(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])(?<!\d\.)\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}(?![\d-]|\.\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<![\dA-Fa-f])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\dA-Fa-f])"
# International bank account numbers: how long they are in each country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
ACCOUNT = rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(rf'(?:{c})\d\d(?:[ -]?[0-9A-Z]){{{n - 4}}}' for n, c in ACCOUNT_LENGTHS.items())})(?![0-9A-Za-z])"
SECRET = r"(?<![0-9A-Za-z])(?=[0-9A-Fa-f]*\d)[0-9A-Fa-f]{32,128}(?![0-9A-Za-z])"
# Most characters of a text are letters inside words: they fail the first test of each branch.
PERSONAL = f"(?=[0-9+(])(?:{'|'.join([DATE, ADDRESS, PHONE, SOCIAL, CARD])})|(?<![A-Za-z0-9._%+-])(?:{EMAIL}|{ACCOUNT}|{SECRET})"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _number(secret: str, *parts: Column) -> Column:
    """A keyed pseudo-random number below 2^60."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(secret), *parts), 256), 1, 15), 16, 10).cast("long")


def _feistel_number(value: Column, low: int, high: int, secret: str) -> Column:
    """Permute the numbers below ``low * high``, held as a remainder and a quotient."""
    start = F.struct(F.pmod(value, F.lit(low)).cast("long").alias("a"), F.floor(value / low).cast("long").alias("b"))

    def step(pair: Column, i: Column) -> Column:
        a = F.when(i % 2 == 0, F.pmod(pair["a"] + F.pmod(_number(secret, i, pair["b"]), F.lit(low)), F.lit(low))).otherwise(pair["a"])
        b = F.when(i % 2 == 1, F.pmod(pair["b"] + F.pmod(_number(secret, i, pair["a"]), F.lit(high)), F.lit(high))).otherwise(pair["b"])
        return F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, step, lambda pair: pair["b"] * low + pair["a"])


def _feistel_text(value: Column, secret: str, letters: str) -> Column:
    """Permute a string of ``letters`` among those of its length: each half is shifted by a hash of the other."""
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), half).alias("a"), F.substr(value, half + 1).alias("b"))

    def shifted(text: Column, by: Column, i: Column) -> Column:
        def moved(stream: Column) -> Column:
            def one(c: Column, k: Column) -> Column:
                shift = F.conv(F.substr(stream, F.pmod(k * 2, F.lit(126)) + 1, F.lit(2)), 16, 10).cast("int")
                return F.substr(F.lit(letters), F.pmod(F.instr(F.lit(letters), c) - 1 + shift, F.lit(len(letters))) + 1, F.lit(1))

            return F.array_join(F.transform(F.split(text, ""), one), "")

        return F.when(F.length(text) > 0, _let(F.sha2(F.concat_ws("|", F.lit(secret), i, F.length(text), by), 512), moved)).otherwise(text)

    def step(pair: Column, i: Column) -> Column:
        return F.struct(
            F.when(i % 2 == 0, shifted(pair["a"], pair["b"], i)).otherwise(pair["a"]).alias("a"),
            F.when(i % 2 == 1, shifted(pair["b"], pair["a"], i)).otherwise(pair["b"]).alias("b"),
        )

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, step, lambda pair: F.concat(pair["a"], pair["b"]))


def _only(value: Column, letters: str) -> Column:
    return F.regexp_replace(value, f"[^{letters}]", "")


def _put_back(value: Column, letters: str, new: Column) -> Column:
    """``value`` with its characters among ``letters`` replaced by those of ``new`` in turn, capitals kept."""

    def fill(new: Column) -> Column:
        def one(c: Column, k: Column) -> Column:
            place = F.length(_only(F.lower(F.substr(value, F.lit(1), k + 1)), letters))
            put = F.substr(new, place, F.lit(1))
            return F.when(F.instr(F.lit(letters), F.lower(c)) == 0, c).when(c != F.lower(c), F.upper(put)).otherwise(put)

        return F.array_join(F.transform(F.split(value, ""), one), "")

    return _let(new, fill)


def _permuted(value: Column, letters: str, secret: str) -> Column:
    return _put_back(value, letters, _feistel_text(_only(F.lower(value), letters), secret, letters))


def _check_sum(digits: Column) -> Column:
    """The sum of card digits from the right, every second one doubled and its own digits added."""
    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), lambda c, k: F.when(k % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0))),
        F.lit(0), lambda total, x: total + x,
    )


def _card(value: Column, secret: str) -> Column:
    digits = _only(value, DIGITS)
    body = _feistel_text(F.substr(digits, F.lit(1), F.length(digits) - 1), secret, DIGITS)
    new = _let(body, lambda b: F.concat(b, F.pmod(-_check_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(_check_sum(digits) % 10 == 0, _put_back(value, DIGITS, new)).otherwise(value)


def _remainder(account: Column) -> Column:
    """An account number's digits and letters (10 to 35) as one number, modulo 97."""

    def add(total: Column, c: Column) -> Column:
        value = F.instr(F.lit(DIGITS + LETTERS), c) - 1
        return F.pmod(total * F.when(value > 9, 100).otherwise(10) + value, F.lit(97))

    return F.aggregate(F.split(account, ""), F.lit(0), add)


def _account(value: Column, secret: str) -> Column:
    """All but the country, with new check digits."""
    signs = _only(F.lower(value), DIGITS + LETTERS)
    country, rest = F.substr(signs, F.lit(1), F.lit(2)), F.substr(value, F.lit(5))

    def checked(new: Column) -> Column:
        check = 98 - _remainder(F.concat(_only(F.lower(new), DIGITS + LETTERS), country, F.lit("00")))
        return F.concat(F.substr(value, F.lit(1), F.lit(2)), F.lpad(check.cast("string"), 2, "0"), new)

    new = _let(_let(_permuted(rest, LETTERS, secret), lambda n: _permuted(n, DIGITS, secret)), checked)
    return F.when(_remainder(F.concat(F.substr(signs, F.lit(5)), F.substr(signs, F.lit(1), F.lit(4)))) == 1, new).otherwise(value)


def _date_of(number: Column) -> Column:
    return F.date_add(F.lit(FIRST_DAY).cast("date"), number.cast("int"))


def _feistel_day(number: Column, early: Column, secret: str) -> Column:
    """Permute the days up to the 12th of a month among themselves, and the others likewise.

    A date then reads as day and month, as month and day, or as both, just as it did, so
    dates of different layouts can't meet. The permutation of all days is repeated until it
    comes back to the right ones, which takes two or three steps and never nearly as many as allowed.
    """

    def again(number: Column, _: Column) -> Column:
        return F.when((F.dayofmonth(_date_of(number)) <= 12) == early, number).otherwise(_feistel_number(number, *DAYS, secret))

    return F.aggregate(F.sequence(F.lit(1), F.lit(100)), _feistel_number(number, *DAYS, secret), again)


def _date(value: Column, secret: str) -> Column:
    digits = _only(value, DIGITS)
    formats = [(value.rlike(r"^\d{4}"), "yyyyMMdd"), (~value.rlike(r"^\d{4}"), "ddMMyyyy"), (~value.rlike(r"^\d{4}"), "MMddyyyy")]
    options = []
    for fits, layout in formats:
        day = F.when(fits, F.try_to_date(digits, layout))
        new = _date_of(_feistel_day(F.datediff(day, F.lit(FIRST_DAY).cast("date")).cast("long"), F.dayofmonth(day) <= 12, secret))
        options.append(F.when(day.isNotNull(), _put_back(value, DIGITS, F.date_format(new, layout))))
    return F.coalesce(*options, value)


def _address(value: Column, secret: str) -> Column:
    parts = F.split(value, r"\.")
    number = sum((parts[i].cast("long") * 256 ** (3 - i) for i in range(1, 4)), parts[0].cast("long") * 256**3)
    new = _feistel_number(number, 65536, 65536, secret)
    return _let(new, lambda n: F.concat_ws(".", *(F.pmod(F.shiftright(n, 8 * (3 - i)), F.lit(256)).cast("string") for i in range(4))))


def _phone(value: Column, secret: str) -> Column:
    """All digits but those of the country code."""
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    return F.concat(code, _permuted(F.substr(value, F.length(code) + 1), DIGITS, secret))


def pseudonym(value: Column, secret: str) -> Column:
    """The pseudonym of one found value; a number or date that fails its validation is returned as it is."""
    name, domain = F.substring_index(value, "@", 1), F.regexp_extract(value, "@.*$", 0)
    return (
        F.when(F.instr(value, "@") > 0, F.concat(_let(_permuted(name, LETTERS, secret), lambda n: _permuted(n, DIGITS, secret)), domain))
        .when(value.rlike(f"^(?:{DATE})$"), _date(value, secret))
        .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, secret))
        .when(value.rlike(f"^(?:{PHONE}|{SOCIAL})$"), _phone(value, secret))
        .when(value.rlike(f"^(?:{CARD})$"), _card(value, secret))
        .when(value.rlike(f"^(?:{ACCOUNT})$"), _account(value, secret))
        .otherwise(_permuted(value, DIGITS + "abcdef", secret))
    )


def pseudonymise_text(text: Column, secret: str) -> Column:
    """The text with every personal value replaced by its pseudonym."""
    between = F.split(text, PERSONAL, -1)
    new = F.transform(F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)), lambda v: pseudonym(v, secret))
    mended = F.array_join(F.zip_with(between, F.concat(new, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    return F.when(text.rlike("[0-9@]"), mended).otherwise(text)  # all that is searched for holds one of these


def pseudonymise(documents: DataFrame, secret: str, *, text: str = "text") -> DataFrame:
    """``documents`` with personal data in ``text`` replaced; keep ``secret`` to link later batches with this one."""
    return documents.withColumn(text, pseudonymise_text(F.col(text), secret))
