"""Column-cleaning rules as native Spark expressions.

Every rule is a function from Column to Column, so it runs inside whole-stage
code generation and applies to any number of rows. Jobs that clean the same
field share one rule: mail addresses, dates, money, age ranges, countries and
language codes are each normalised in exactly one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, en quad through hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")

# Country codes the exports abbreviate, and the names the warehouse stores.
COUNTRY_CODES = {"MX": "Mexico", "BR": "Brasil", "AR": "Argentina", "CO": "Colombia"}

# Accepted money text: optional minus, digits, optional point and digits.
_MONEY = r"^-?[0-9]+(\.[0-9]+)?$"

# Accepted date shapes. All day-first shapes read the day before the month.
ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(Z|([+-])([0-9]{2}):([0-9]{2}))$"
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
DAY_FIRST_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
DAY_FIRST_DATETIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"

DATE_FORMATS = ("iso_datetime", "iso_date", "day_first_date", "day_first_datetime")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def normalize_email(c: Column | str) -> Column:
    """Trim surrounding white space and lower-case; '' stays '' and null stays null."""
    return F.lower(strip_ws(c))


def normalize_language(c: Column | str) -> Column:
    """Trim and lower-case a language code; variants such as 'pt-BR' are kept."""
    return F.lower(strip_ws(c))


def standardize_country(c: Column | str) -> Column:
    """Trim a country and expand the four known codes (case-sensitive)."""
    trimmed = strip_ws(c)
    expr = trimmed
    for code, name in COUNTRY_CODES.items():
        expr = F.when(trimmed == F.lit(code), F.lit(name)).otherwise(expr)
    return expr


def payer_email(paypal_email: Column | str | None, email: Column | str | None) -> Column:
    """The wallet mail when present (even if blank), else the plain mail, normalised."""
    parts = [normalize_email(c) for c in (paypal_email, email) if c is not None]
    if not parts:
        return F.lit(None).cast("string")
    return F.coalesce(*parts) if len(parts) > 1 else parts[0]


def _is_money(c: Column) -> Column:
    return F.coalesce(strip_ws(c).rlike(_MONEY), F.lit(False))


def parse_money(c: Column | str) -> Column:
    """Money text to decimal(12,2), halves away from zero; not a number or too large gives null."""
    trimmed = strip_ws(_col(c))
    return F.when(_is_money(_col(c)), trimmed.try_cast("decimal(12,2)"))


def money_overflows(c: Column | str) -> Column:
    """True when the text is a number by the money rule but does not fit decimal(12,2)."""
    c = _col(c)
    return _is_money(c) & strip_ws(c).try_cast("decimal(12,2)").isNull()


def _int(c: Column) -> Column:
    return c.try_cast("int")


def date_format_of(c: Column | str) -> Column:
    """Name of the accepted shape a date text has, or null when it has none."""
    t = strip_ws(_col(c))
    return (F.when(t.rlike(ISO_DATETIME), F.lit("iso_datetime"))
            .when(t.rlike(ISO_DATE), F.lit("iso_date"))
            .when(t.rlike(DAY_FIRST_DATE), F.lit("day_first_date"))
            .when(t.rlike(DAY_FIRST_DATETIME), F.lit("day_first_datetime")))


def _assemble_timestamp(t: Column, shape: Column, nums: Column) -> Column:
    """Timestamp from trimmed text, its shape name and its digit runs (see parse_timestamp)."""
    def n(i: int) -> Column:
        return _int(F.get(nums, i))

    iso = shape.isin("iso_datetime", "iso_date")
    with_clock = shape.isin("iso_datetime", "day_first_datetime")
    year = F.when(iso, n(0)).otherwise(n(2))
    day = F.when(iso, n(2)).otherwise(n(0))
    hour = F.when(with_clock, n(3)).otherwise(F.lit(0))
    minute = F.when(with_clock, n(4)).otherwise(F.lit(0))
    second = F.when(with_clock, n(5)).otherwise(F.lit(0))
    zone = F.substring(t, 20, 1)
    offset_ok = (zone == "Z") | ((n(6) <= 23) & (n(7) <= 59))
    offset_min = F.when(zone == "-", -(n(6) * 60 + n(7))) \
        .when(zone == "+", n(6) * 60 + n(7)).otherwise(F.lit(0))
    valid = shape.isNotNull() & (hour <= 23) & (minute <= 59) & (second <= 59) \
        & ((shape != "iso_datetime") | offset_ok)
    local = F.when(valid, F.try_make_timestamp_ntz(year, n(1), day, hour, minute, second))
    return F.timestamp_add("MINUTE", -offset_min, local)


def _digit_runs(t: Column) -> Column:
    return F.regexp_extract_all(t, F.lit("([0-9]+)"), 1)


def parse_timestamp(c: Column | str) -> Column:
    """Date text in one of four shapes to a UTC wall-clock timestamp_ntz.

    Accepts ``yyyy-MM-ddTHH:mm:ss`` with ``Z`` or a ``±HH:mm`` offset (shifted
    to UTC), ``yyyy-MM-dd``, ``d/M/yyyy`` and ``d/M/yyyy HH:mm:ss`` (day
    first). Impossible dates, other shapes, blanks and nulls give null. The
    result depends only on the value, never on the session time zone.

    The shape is recognised once; the numbers are then taken from the text's
    digit runs by position, so one compact expression serves all shapes. For
    several date columns of one table prefer :func:`with_timestamps`, which
    stages the work so the generated code stays small.
    """
    t = strip_ws(_col(c))
    return _assemble_timestamp(t, date_format_of(t), _digit_runs(t))


def with_timestamps(df: DataFrame, columns: dict[str, str],
                    midnight: tuple[str, ...] = ()) -> DataFrame:
    """Add parsed timestamp columns ``out`` from date text columns ``in`` ({out: in}).

    Same rule as :func:`parse_timestamp`. The trimmed text, its shape and its
    digit runs are computed in earlier projections, which the optimizer keeps
    apart because later expressions reuse them; this keeps every generated
    method small even for tables with four date columns. Columns named in
    ``midnight`` are truncated to the day.
    """
    tmp = {o: (f"_t_{o}", f"_s_{o}", f"_n_{o}") for o in columns}
    df = df.withColumns({tmp[o][0]: strip_ws(F.col(i)) for o, i in columns.items()})
    staged = {}
    for o in columns:
        t = F.col(tmp[o][0])
        staged[tmp[o][1]] = date_format_of(t)
        staged[tmp[o][2]] = _digit_runs(t)
    df = df.withColumns(staged)
    out = {}
    for o in columns:
        ts = _assemble_timestamp(F.col(tmp[o][0]), F.col(tmp[o][1]), F.col(tmp[o][2]))
        out[o] = F.date_trunc("DAY", ts).cast("timestamp_ntz") if o in midnight else ts
    return df.withColumns(out).drop(*[c for names in tmp.values() for c in names])


def parse_date_midnight(c: Column | str) -> Column:
    """parse_timestamp truncated to midnight (kept as timestamp_ntz)."""
    return F.date_trunc("DAY", parse_timestamp(c)).cast("timestamp_ntz")


def date_key(ts: Column | str) -> Column:
    """The calendar date of a timestamp, as used for date keys."""
    return F.to_date(_col(ts))


def split_age_range(c: Column | str) -> tuple[Column, Column]:
    """Split 'min-max' at '-' into two ints; both null unless the first two pieces are whole numbers."""
    parts = F.split(_col(c), "-")
    first = strip_ws(F.get(parts, 0))
    second = strip_ws(F.get(parts, 1))
    whole = r"^[+-]?[0-9]+$"
    ok = (F.size(parts) >= 2) & first.rlike(whole) & second.rlike(whole) \
        & _int(first).isNotNull() & _int(second).isNotNull()
    return F.when(ok, _int(first)), F.when(ok, _int(second))


def too_long(c: Column | str, limit: int) -> Column:
    """True when a text has more than ``limit`` characters (Unicode code points)."""
    return F.coalesce(F.char_length(_col(c)) > limit, F.lit(False))


def fits_int(c: Column | str) -> Column:
    """True when a long value is null or fits a 32-bit int."""
    c = _col(c)
    return c.isNull() | c.between(-2147483648, 2147483647)


def phone_digits(c: Column | str) -> Column:
    """The phone number with every non-digit removed."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")
