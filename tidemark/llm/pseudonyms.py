"""Replaces personal data in texts by pseudonyms of the same format.

A value is read as a number within its format and permuted by a keyed Feistel
network, so it stays a valid value, equal values get equal pseudonyms in every
document, and different values stay different.  Only what passes its format's
check is touched: card numbers by their check digit, addresses and dates by
their ranges.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.fingerprint import bind

ROUNDS = 8
EDGE = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
PHONE = rf"(?<![\p{{L}}\p{{N}}+])\+\d{{1,3}}[ .-]?\(?\d{{2,4}}\)?[ .-]\d{{3,4}}[ .-]?\d{{3,4}}{EDGE[1]}"
SECRET = rf"{EDGE[0]}(?:[0-9a-f]{{64}}|[0-9a-f]{{40}}|[0-9a-f]{{32}}){EDGE[1]}"
ADDRESS = r"(?<![\p{L}\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?![\p{L}\p{N}]|\.\d)"
ISO_DATE = rf"{EDGE[0]}\d{{4}}-\d\d-\d\d{EDGE[1]}"
DATE = rf"{EDGE[0]}\d\d([./])\d\d\1\d{{4}}{EDGE[1]}"
CARD = rf"{EDGE[0]}\d(?:[ -]?\d){{12,18}}{EDGE[1]}"
# Days after the 28th that every year has, as month and day.
LATE_DAYS = [f"{month:02}{day}" for month in range(1, 13) for day in (29, 30, 31)
             if month != 2 and (day < 31 or month in (1, 3, 5, 7, 8, 10, 12))]
# All but e-mail.  Looking at the character before a place is slow, so most places
# are ruled out by what follows them.
NUMBERS = "|".join([ADDRESS, ISO_DATE, DATE.replace(r"\1", "[./]").replace("([./])", "[./]"), CARD])
CODES = rf"(?=[+0-9a-f])(?:(?=\+){PHONE}|(?=[0-9a-f]{{32}}){SECRET}|(?=\d)(?:{NUMBERS}))"
ANY = f"{EMAIL}|{CODES}"
# Letters and hexadecimal digits as digits of their number system.
LETTERS, AS_DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789abcdefghijklmnop"
# Longest strings per radix whose numbers fit a bigint.
LONGEST = {10: 18, 16: 15, 26: 13}


def permuted(number: Column, high: Column, low: Column, key: str) -> Column:
    """A keyed permutation of the numbers below ``high * low``.

    Each round adds to one half a keyed hash of the other, modulo the range of
    the half; the halves then change places.
    """
    def mix(state: Column, turn: Column) -> Column:
        hashed = F.sha2(F.concat_ws(":", F.lit(key), turn.cast("string"), high.cast("string"), low.cast("string"), state["right"].cast("string")), 256)
        added = state["left"] + F.conv(F.substring(hashed, 1, 15), 16, 10).cast("bigint")
        return F.struct(state["right"].alias("left"), F.pmod(added, F.when(turn % 2 == 0, high).otherwise(low)).alias("right"))

    start = F.struct(F.call_function("div", number, low).alias("left"), F.pmod(number, low).alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, mix, lambda state: state["left"] * low + state["right"])


def permuted_digits(digits: Column, radix: int, key: str) -> Column:
    """``digits`` (a string in this radix) as another string of equal length;
    long strings are permuted piece by piece."""
    return bind(digits, lambda whole: _permuted_pieces(whole, radix, key))


def _permuted_pieces(digits: Column, radix: int, key: str) -> Column:
    size = LONGEST[radix]

    def power(length: Column) -> Column:
        return F.element_at(F.array(*[F.lit(radix ** k) for k in range(size // 2 + 2)]).cast("array<bigint>"), (length + 1).cast("int"))

    def moved(text: Column) -> Column:
        length = F.length(text)
        ranges = F.struct(power(F.ceil(length / 2)).alias("high"), power(F.floor(length / 2)).alias("low"))
        number = bind(ranges, lambda of: permuted(F.conv(text, radix, 10).cast("bigint"), of["high"], of["low"], f"{key}:{radix}"))
        return F.lpad(F.lower(F.conv(number.cast("string"), 10, radix)), length, "0")

    places = F.sequence(F.lit(0), F.floor((F.length(digits) - 1) / size).cast("int"))
    pieces = F.transform(places, lambda at: bind(F.substring(digits, at * size + 1, F.lit(size)), moved))
    return F.when(F.length(digits) > 0, F.array_join(pieces, "")).otherwise("")


def _filled(value: Column, kind: str, symbols: Column) -> Column:
    """``value`` with its characters of one kind replaced in turn.

    ``symbols`` is bound, or it would be computed again for every character."""
    state = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def filled(symbols: Column) -> Column:
        def put(so_far: Column, letter: Column) -> Column:
            fits = letter.rlike(kind)
            new = F.substring(symbols, so_far["next"], F.lit(1))
            new = F.when(letter.rlike("[A-Z]"), F.upper(new)).otherwise(new)
            return F.struct(F.concat(so_far["text"], F.when(fits, new).otherwise(letter)).alias("text"), (so_far["next"] + fits.cast("int")).alias("next"))

        return F.aggregate(F.split(value, ""), state, put, lambda so_far: so_far["text"])

    return bind(symbols, filled)


def _new_digits(value: Column, key: str) -> Column:
    return _filled(value, "[0-9]", permuted_digits(F.regexp_replace(value, "[^0-9]", ""), 10, key))


def check_digit(digits: Column) -> Column:
    """The digit that makes a card number valid, for the digits before it."""
    places = F.sequence(F.lit(1), F.length(digits))

    def worth(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(place % 2 == 1, doubled - F.when(doubled > 9, 9).otherwise(0)).otherwise(digit)

    return F.pmod(-F.aggregate(places, F.lit(0), worth), F.lit(10))


def _new_card(value: Column, key: str) -> Column:
    """Valid card numbers only; the new one is valid too."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    head = F.substring(digits, F.lit(1), F.length(digits) - 1)
    valid = check_digit(head).cast("string") == F.substring(digits, -1, 1)
    new = bind(permuted_digits(head, 10, key), lambda front: F.concat(front, check_digit(front).cast("string")))
    return F.when(valid, _filled(value, "[0-9]", new)).otherwise(value)


def _new_address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda octet: octet.cast("bigint"))

    def moved(parts: Column) -> Column:
        number = F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, octet: total * 256 + octet)
        half = F.lit(65536).cast("bigint")
        new = bind(permuted(number, half, half, f"{key}:address"), lambda n: F.concat_ws(
            ".", *[F.shiftright(n, shift).bitwiseAND(F.lit(255)).cast("string") for shift in (24, 16, 8, 0)]))
        return F.when(F.forall(parts, lambda octet: octet < 256), new).otherwise(value)

    return bind(octets, moved)


def _new_date(value: Column, key: str) -> Column:
    """Another date of the same century, written alike; invalid dates stay, and
    so does 29 February of a year that ends in 00.

    Whether the day or the month comes first is only plain when the day is above
    12.  So dates are permuted among those that can be read the same way: both
    numbers up to 12, days up to the 28th, later days, and 29 February.  In each
    of these groups every year (or every leap year) has equally many dates, so
    the numbers of a group have no gap."""
    def two(number: Column) -> Column:
        return F.lpad(number.cast("string"), 2, "0")

    def moved(parts: Column) -> Column:
        """``parts``: the year, then the other two numbers as written."""
        year, a, b = (parts[k] for k in range(3))
        day, month = F.greatest(a, b), F.least(a, b)
        in_century, century = F.pmod(year, F.lit(100)), F.call_function("div", year, F.lit(100)).cast("bigint")
        late = F.array_position(F.array(*map(F.lit, LATE_DAYS)), F.concat(two(month), two(day))) - 1

        def dealt(place: Column, per_year: int, high: int, low: int, group: str, turn: Column = in_century) -> Column:
            number = permuted(turn * per_year + place, F.lit(high).cast("bigint"), F.lit(low).cast("bigint"), f"{key}:date:{group}")
            return bind(number, lambda n: F.struct(F.call_function("div", n, F.lit(per_year)).alias("turn"), F.pmod(n, F.lit(per_year)).alias("place")))

        def written(new_year: Column, first: Column, second: Column) -> Column:
            full = F.lpad((century * 100 + new_year).cast("string"), 4, "0")
            mark = F.substring(value, 3, 1)
            return F.when(value.contains("-"), F.concat_ws("-", full, two(first), two(second))).otherwise(
                F.concat(two(first), mark, two(second), mark, full))

        def in_order(new_year: Column, new_month: Column, new_day: Column) -> Column:
            return F.when(a <= 12, written(new_year, new_month, new_day)).otherwise(written(new_year, new_day, new_month))

        def twelfth(new: Column) -> Column:
            return written(new["turn"], F.call_function("div", new["place"], F.lit(12)) + 1, F.pmod(new["place"], F.lit(12)) + 1)

        def usual(new: Column) -> Column:
            return in_order(new["turn"], F.call_function("div", new["place"], F.lit(16)) + 1, F.pmod(new["place"], F.lit(16)) + 13)

        def last(new: Column) -> Column:
            found = F.element_at(F.array(*map(F.lit, LATE_DAYS)), (new["place"] + 1).cast("int"))
            return in_order(new["turn"], F.substring(found, 1, 2), F.substring(found, 3, 2))

        valid = (year >= 100) & (month >= 1) & (month <= 12) & ~(value.contains("-") & (a > 12))
        leap = (month == 2) & (day == 29) & (F.pmod(year, F.lit(4)) == 0) & (in_century > 0)
        return (F.when(~valid, value)
                .when(day <= 12, bind(dealt((a - 1) * 12 + b - 1, 144, 120, 120, "12"), twelfth))
                .when(day <= 28, bind(dealt((month - 1) * 16 + day - 13, 192, 120, 160, "28"), usual))
                .when(late >= 0, bind(dealt(late, len(LATE_DAYS), 50, 58, "31"), last))
                .when(leap, bind(dealt(F.lit(0), 1, 4, 6, "leap", F.call_function("div", in_century, F.lit(4)) - 1),
                                 lambda new: in_order((new["turn"] + 1) * 4, F.lit(2), F.lit(29))))
                .otherwise(value))

    numbers = F.transform(F.split(value, "[-./]"), lambda part: part.cast("bigint"))
    return bind(numbers, lambda part: bind(F.when(value.contains("-"), part).otherwise(F.array(part[2], part[0], part[1])), moved))


def _new_email(value: Column, key: str) -> Column:
    """Letters and digits before the @ change; the mail host stays."""
    name = F.substring_index(value, "@", 1)
    letters = F.translate(F.regexp_replace(F.lower(name), "[^a-z]", ""), LETTERS, AS_DIGITS)
    new = F.translate(permuted_digits(letters, 26, key), AS_DIGITS, LETTERS)
    return F.concat(_filled(_new_digits(name, key), "[A-Za-z]", new), F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ANY; values that fail their check stay."""
    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    return (F.when(value.contains("@"), _new_email(value, key))
            .when(value.startswith("+"), F.concat(F.regexp_extract(value, r"^\+\d{1,3}?(?=[ .(-]|\d{2,4}[ .-])", 0),
                                                  _new_digits(F.regexp_replace(value, r"^\+\d{1,3}?(?=[ .(-]|\d{2,4}[ .-])", ""), key)))
            .when(whole(SECRET), permuted_digits(value, 16, key))
            .when(whole(ADDRESS), _new_address(value, key))
            .when(whole(ISO_DATE) | whole(DATE), _new_date(value, key))
            .otherwise(_new_card(value, key)))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace e-mail names, phone numbers, hexadecimal secrets, network
    addresses, dates and card numbers in ``text``.

    Adds ``n_replaced``, the number of values that changed; all other columns
    stay.  Null texts stay null with 0 replaced; texts without personal data
    stay as they are.  ``key`` decides the permutation; keep it secret.
    """
    text = F.col("text")
    matches = bind(F.regexp_extract_all(text, F.lit(f"({ANY})")), lambda old: F.struct(
        old.alias("old"), F.transform(old, lambda value: pseudonym(value, key)).alias("new")))
    found = docs.withColumn("_new", F.when(text.rlike(CODES) | (text.contains("@") & text.rlike(EMAIL)), matches))
    gaps = F.split(text, ANY, -1)
    joined = F.array_join(F.flatten(F.zip_with(gaps, F.col("_new.new"), lambda gap, value: F.array(gap, F.coalesce(value, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with("_new.old", "_new.new", lambda old, value: old != value), lambda differs: differs))
    return found.withColumns({"text": F.when(F.col("_new").isNull(), text).otherwise(joined),
                              "n_replaced": F.when(F.col("_new").isNull(), 0).otherwise(changed)}).drop("_new")


def documents_pseudonymized(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document's text with its personal data replaced.  Without a key a
    new random one is taken, so values are linked within this result alone."""
    return pseudonymize(spark.read.parquet(f"{tables_dir}/documents.parquet"), key or secrets.token_hex(16)).select("doc_id", "text", "n_replaced")
