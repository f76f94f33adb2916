"""Column expressions: normalization, hashes, money arithmetic, date parsing.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that it runs inside whole-stage code generation, never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The order status lookup: status text (exact, case-sensitive) to key.
# Any other text, and NULL, maps to the unknown member -1.
STATUS_KEYS = {
    "NEW": 1,
    "PROCESSING": 2,
    "SHIPPED": 3,
    "DELIVERED": 4,
    "CANCELLED": 5,
    "RETURN": 6,
}
UNKNOWN_KEY = -1
UNKNOWN = "UNKNOWN"

# Upper bound of an open order version.
OPEN_END_TIMESTAMP = "9999-12-31 23:59:59"
# Mark used when a table has never been loaded.
EMPTY_MARK = "1900-01-01 00:00:00"

# Text formats of the extracts: day-first dates, timestamps to the minute
# (orders, customers) or to the second (products); leading zeros optional.
DATE_FORMAT = "d-M-yyyy"
MINUTE_FORMAT = "d-M-yyyy H:mm"
SECOND_FORMAT = "d-M-yyyy H:mm:ss"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c: str | Column) -> Column:
    """Trimmed of spaces, lower-cased, NULL as empty text: the form in which
    dimension texts are compared, so case-only edits open no new version."""
    return F.coalesce(F.lower(F.trim(col(c))), F.lit(""))


def upper_trim(c: str | Column) -> Column:
    return F.upper(F.trim(col(c)))


def standard_status(c: str | Column = "order_status") -> Column:
    """Status trimmed and upper-cased, UNKNOWN when NULL or empty."""
    s = upper_trim(c)
    return F.when(s.isNull() | (s == ""), F.lit(UNKNOWN)).otherwise(s)


def is_cancelled(c: str | Column = "order_status") -> Column:
    """True for a cancelled order; NULL status is live (false)."""
    return F.coalesce(F.upper(col(c)) == F.lit("CANCELLED"), F.lit(False))


def default_payment_method(c: str | Column = "payment_method") -> Column:
    """Payment method trimmed and upper-cased, UNKNOWN when missing."""
    m = upper_trim(c)
    return F.when(m.isNull() | (m == ""), F.lit(UNKNOWN)).otherwise(m)


def status_key(c: str | Column = "order_status") -> Column:
    """Key of the status whose name equals the text exactly, else -1."""
    lookup = F.create_map(*[x for name, key in STATUS_KEYS.items() for x in (F.lit(name), F.lit(key).cast("bigint"))])
    return F.coalesce(F.element_at(lookup, col(c)), F.lit(UNKNOWN_KEY).cast("bigint"))


def status_name(key: str | Column) -> Column:
    """Lookup name of a status key; UNKNOWN for -1."""
    lookup = F.create_map(*[x for name, k in STATUS_KEYS.items() for x in (F.lit(k).cast("bigint"), F.lit(name))])
    return F.coalesce(F.element_at(lookup, col(key)), F.lit(UNKNOWN))


def md5_joined(cols: list[Column], null_as_empty: bool) -> Column:
    """Lower-case hex MD5 of the UTF-8 text of ``cols`` joined by ``|``.

    With ``null_as_empty`` a NULL value contributes empty text; otherwise any
    NULL makes the whole hash NULL (the raw-record hash of bronze rows).
    """
    parts = [F.coalesce(c.cast("string"), F.lit("")) if null_as_empty else c.cast("string") for c in cols]
    joined = []
    for i, p in enumerate(parts):
        if i:
            joined.append(F.lit("|"))
        joined.append(p)
    return F.md5(F.concat(*joined))


def customer_change_hash() -> Column:
    """Change-detection hash of a customer record over its tracked texts."""
    texts = ["first_name", "last_name", "email", "city", "country", "customer_segment"]
    return md5_joined([F.col("customer_id")] + [F.lower(F.trim(F.col(t))) for t in texts], null_as_empty=True)


def round_half_up(value: Column, scale: int) -> Column:
    """Decimal rounding, ties away from zero (Spark's ``round`` on decimals)."""
    return F.round(value, scale)


def gross_amount(qty: str | Column = "quantity", price: str | Column = "unit_price") -> Column:
    """quantity x unit_price, exact, NULL if either is NULL."""
    return (col(qty).cast("decimal(20,0)") * col(price)).cast("decimal(18,2)")


def line_total(qty: str | Column = "quantity", price: str | Column = "unit_price",
               pct: str | Column = "discount_percent") -> Column:
    """quantity x unit_price x (1 - discount/100), exact decimal arithmetic,
    rounded half up to 2 places; 0 when any input is NULL (a NULL discount
    therefore gives 0, not the full price)."""
    q, p, d = col(qty), col(price), col(pct)
    exact = q.cast("decimal(20,0)") * p * (F.lit(100).cast("decimal(3,0)") - d) / F.lit(100).cast("decimal(3,0)")
    total = round_half_up(exact, 2).cast("decimal(10,2)")
    return F.when(q.isNull() | p.isNull() | d.isNull(), F.lit(0).cast("decimal(10,2)")).otherwise(total)


def safe_ratio(num: Column, den: Column, scale: int, otherwise: Column | None = None) -> Column:
    """num / den rounded half up to ``scale`` places; ``otherwise`` (default
    NULL) when den is 0 or NULL.  Both sides are widened to decimal first so
    that the quotient keeps 18 places and is rounded exactly once.  Inputs
    carry at most 2 decimal places."""
    n = num.cast("decimal(20,2)")
    d = den.cast("decimal(20,2)")
    ratio = round_half_up(n / d, scale)
    fallback = otherwise if otherwise is not None else F.lit(None)
    return F.when(d.isNull() | (d == 0), fallback).otherwise(ratio)


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def parse_date(c: str | Column) -> Column:
    """Day-first date; NULL when invalid."""
    return F.to_date(parse_timestamp(c, DATE_FORMAT))


def parse_timestamp(c: str | Column, fmt: str) -> Column:
    """Day-first timestamp in ``fmt``; NULL when invalid. No time zone."""
    return F.try_to_timestamp(col(c), F.lit(fmt)).cast("timestamp_ntz")


def open_end_timestamp() -> Column:
    return F.lit(OPEN_END_TIMESTAMP).cast("timestamp_ntz")


def empty_mark() -> Column:
    return F.lit(EMPTY_MARK).cast("timestamp_ntz")
