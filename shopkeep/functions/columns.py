"""Column expressions shared across jobs. All are built-in Spark functions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopkeep.sources.schema import MONEY_LIMIT, ORDER_STATUSES


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: str | Column) -> Column:
    """Comparison key that ignores case and trailing spaces, as the shop's collation does."""
    return F.lower(F.rtrim(col(c)))


def status_key(c: str | Column = "order_status") -> Column:
    """Normalised order status: trailing spaces removed, lower case; NULL stays NULL."""
    return text_key(c)


def canonical_status(c: str | Column = "order_status") -> Column:
    """The canonical spelling of an allowed status, or NULL when the status is not allowed."""
    key = text_key(c)
    expr = F.lit(None).cast("string")
    for status in reversed(ORDER_STATUSES):
        expr = F.when(key == F.lit(status.lower()), F.lit(status)).otherwise(expr)
    return expr


def is_approved(c: str | Column = "order_status") -> Column:
    return F.coalesce(text_key(c) == F.lit("payment approved"), F.lit(False))


def fits_money(c: str | Column) -> Column:
    """True when a value fits DECIMAL(10,2) or is NULL."""
    return col(c).isNull() | (F.abs(col(c)) < F.lit(MONEY_LIMIT))


def uuid_text(c: str | Column, namespace: str) -> Column:
    """Stable lower-case UUID text (8-4-4-4-12) derived from a key, so reruns mint the same id."""
    h = F.md5(F.concat(F.lit(namespace + ":"), col(c).cast("string")))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


_UUID = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def packed_id(c: str | Column) -> Column:
    """A text id in fewer bytes, for rows that move: a lower-case UUID as the 16 bytes it stands for, other
    text as its own bytes behind a prefix. Different ids stay different; see `unpacked_id`."""
    text = col(c)
    prefix = F.lit(bytearray(17))  # longer than a UUID's bytes
    return F.when(text.rlike(_UUID), F.unhex(F.replace(text, F.lit("-"), F.lit("")))).otherwise(
        F.concat(prefix, text.cast("binary"))
    )


def unpacked_id(c: str | Column) -> Column:
    """The text that `packed_id` was given."""
    h = F.lower(F.hex(col(c)))
    parts = [F.substring(h, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.when(F.length(col(c)) == 16, F.concat_ws("-", *parts)).otherwise(
        F.substring(col(c), 18, 2**31 - 1).cast("string")
    )


def uniform(seed: int, *cols: str | Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) from a hash of the given columns.

    Unlike rand(seed) it does not depend on how the input is partitioned."""
    h = F.xxhash64(F.lit(seed).cast("long"), *[col(c) for c in cols])
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))


def month_start(c: str | Column) -> Column:
    return F.trunc(F.to_date(col(c)), "month")


def money_sum(c: Column) -> Column:
    return F.sum(c).cast("decimal(38,2)")


def in_years(time: str, first: int, last: int | None = None) -> Column:
    """Whether a time without zone lies in the years `first` to `last` (default: the same), as a
    range that scans can use to skip data."""
    start, end = (F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz") for year in (first, (last or first) + 1))
    return (F.col(time) >= start) & (F.col(time) < end)


def wall_micros(time: str | Column) -> Column:
    """Microseconds from 1970 to a time without zone, as its clock shows it. Casts and
    `timestampdiff` would go through the session's time zone, which skips an hour in spring."""
    t = col(time)
    minutes = F.hour(t).cast("long") * 60 + F.minute(t)
    seconds = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return F.unix_date(F.to_date(t)).cast("long") * 86_400_000_000 + minutes * 60_000_000 + seconds


def wall_time(micros: str | Column) -> Column:
    """The time without zone that `wall_micros` gives `micros` for."""
    seconds = (col(micros).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
