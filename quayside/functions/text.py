"""Column expressions over delivered file names and text fields.

Every function returns a native Spark ``Column`` so it stays inside whole-stage
code generation; none of them needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Patterns end in \z: $ would also match before a final line end.
# A measurement as suppliers write it: optional minus, up to 14 integer digits,
# optionally a point and 1 to 4 decimals.  Nothing else, not even spaces.
DECIMAL_TEXT = r"^-?[0-9]{1,14}(\.[0-9]{1,4})?\z"
# Group and sample numbers: one or more ASCII digits and nothing else.
DIGITS_TEXT = r"^[0-9]+\z"
# The measurement time layout, checked before the fields are read.
WALL_CLOCK_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# The delivery date inside a file name: '-', eight digits, '.'.
NAME_DATE = r"-([0-9]{8})\."


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_delimiter(delim: str) -> None:
    if not delim:
        raise ValueError("the delimiter must not be empty")


def first_token(text: ColumnOrName, delim: str) -> Column:
    """Text before the first ``delim``; the whole text when it does not occur."""
    _check_delimiter(delim)
    if len(delim) == 1:
        return F.substring_index(_col(text), delim, 1)
    return F.split_part(_col(text), F.lit(delim), F.lit(1))


def last_token(text: ColumnOrName, delim: str) -> Column:
    """Text after the last ``delim``; the whole text when it does not occur.

    A one-character delimiter is searched from the end with
    ``substring_index``, which builds no array.  Longer delimiters use
    ``split_part``, which splits on non-overlapping matches the way Python's
    ``str.split`` does (``substring_index`` would let them overlap).
    """
    _check_delimiter(delim)
    if len(delim) == 1:
        return F.substring_index(_col(text), delim, -1)
    return F.split_part(_col(text), F.lit(delim), F.lit(-1))


def base_name(path: ColumnOrName) -> Column:
    """The last segment of a '/'-separated path."""
    return last_token(path, "/")


def has_extension(name: ColumnOrName, extension: str = "csv") -> Column:
    """True when the text after the last '.' is exactly ``extension`` (case matters).

    A name without any '.' has no extension and fails.
    """
    name = _col(name)
    return F.coalesce(name.contains(".") & (last_token(name, ".") == F.lit(extension)), F.lit(False))


def name_prefix(name: ColumnOrName) -> Column:
    """The supplier code a file name starts with: the text before its first '-'."""
    return first_token(name, "-")


def name_date(name: ColumnOrName, pattern: str = NAME_DATE) -> Column:
    """The delivery date written in a file name, or null.

    ``pattern`` must hold one group with eight digits read as ``yyyyMMdd``; the
    first match counts, and an impossible date gives null.
    """
    # Written as yyyy-MM-dd, the digits need no date format, which is far slower to read.
    digits = F.regexp_extract(_col(name), pattern, 1)
    return F.overlay(F.overlay(digits, F.lit("-"), 7, 0), F.lit("-"), 5, 0).try_cast("date")


def is_decimal_text(text: ColumnOrName) -> Column:
    """True when the text is a measurement in the accepted layout; false for null."""
    return F.coalesce(_col(text).rlike(DECIMAL_TEXT), F.lit(False))


def is_digits(text: ColumnOrName) -> Column:
    """True when the text is one or more ASCII digits; false for null."""
    return F.coalesce(_col(text).rlike(DIGITS_TEXT), F.lit(False))


def to_decimal(text: ColumnOrName, precision: int = 18, scale: int = 4) -> Column:
    """The exact value of a measurement text, or null when the text does not qualify.

    Values that qualify but do not fit ``decimal(precision, scale)`` give null
    too; the value is rounded half away from zero to ``scale`` decimals.
    """
    text = _col(text)
    exact = text.try_cast("decimal(18,4)")
    if (precision, scale) == (18, 4):
        return F.when(is_decimal_text(text), exact)
    return F.when(is_decimal_text(text), exact.try_cast(f"decimal({precision},{scale})"))


def wall_clock(text: ColumnOrName) -> Column:
    """A 'yyyy-MM-dd HH:mm:ss' text as a timestamp without time zone, else null.

    The layout is checked first, then the fields must form a real date and
    time; nothing is read leniently and no error is raised.
    """
    text = _col(text)
    return F.when(text.rlike(WALL_CLOCK_TEXT), text.try_cast("timestamp_ntz"))


def text_date(text: ColumnOrName) -> Column:
    """The date of a 'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss' text, else null."""
    text = _col(text)
    day = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(text.rlike(DATE_TEXT), day).otherwise(F.to_date(wall_clock(text)))


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock timestamp read as UTC.

    Computed from the calendar fields, so the session time zone plays no part.
    """
    ts = _col(ts)
    day = F.unix_date(F.to_date(ts)).cast("bigint")
    return day * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def glob_regex(glob: str) -> str:
    """A Java regex that matches a whole name against a shell glob.

    '*' is any run of characters, '?' one character; everything else is literal.
    """
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch.isascii() and not ch.isalnum():
            # Java treats a backslash before any non-letter as a literal.
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "(?s)^" + "".join(out) + r"\z"


def exact_mean(value: ColumnOrName) -> Column:
    """Mean of a decimal column as a double, from the exact sum and count.

    ``avg`` on decimals rounds to a few more decimals than the input before the
    result becomes a double; dividing the exact sum keeps 14 decimals.
    """
    value = _col(value)
    return (F.sum(value) / F.count(value)).cast("double")


# Partition folders cannot hold empty text: file sources read it back as null.
_EMPTY_MARK = "__EMPTY__"


def partition_text(value: Column) -> Column:
    """Text as a partition value that keeps empty text apart from null.

    Empty text becomes a mark; text that starts with the mark gets a second
    one, so ``from_partition_text`` restores every value.
    """
    marked = (value == "") | value.startswith(_EMPTY_MARK)
    return F.when(marked, F.concat(F.lit(_EMPTY_MARK), value)).otherwise(value)


def from_partition_text(value: Column) -> Column:
    """The text that ``partition_text`` turned into a partition value."""
    marked = value.startswith(_EMPTY_MARK)
    return F.when(marked, F.substring(value, len(_EMPTY_MARK) + 1, 1 << 30)).otherwise(value)
