"""Month and date grammars of the two feeds, and month display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellscope.functions.text import UNICODE_SPACE, trim_unicode

# Portuguese month abbreviations, January to December, as typed in sell-in labels.
PT_MONTH_PREFIXES = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]

# Display abbreviations used in month labels such as 'Fev/23', January to December.
PT_MONTH_LABELS = ["Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"]

# Sell-out date formats, tried in this order; the last two mean day 1.
SELL_OUT_DATE_FORMATS = ["yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy-MM", "yyyy/MM"]

# Cells that mean "missing" when a processed CSV or a sell-out date is read.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

_NUMERIC_MONTH = r"^(0?[1-9]|1[0-2])/([0-9]{4})\z"
_NAMED_MONTH = rf"^([^\t-\r\x{{85}}\p{{Z}}]+){UNICODE_SPACE}+([0-9]{{4}})\z"
_VALID_MONTH = (
    r"^((0?[1-9]|1[0-2])/[0-9]{4}|(" + "|".join(PT_MONTH_PREFIXES) + r")[^\t-\r\x{85}\p{Z}]*" + UNICODE_SPACE + r"+[0-9]{4})\z"
)


def is_sell_in_month(c: Column) -> Column:
    """True when :func:`parse_sell_in_month` reads a month from the label (one regular expression)."""
    return F.coalesce(F.lower(trim_unicode(c)).rlike(_VALID_MONTH), F.lit(False))


def parse_sell_in_month(c: Column) -> Column:
    """First day of the month a sell-in label names, or null.

    The label is trimmed of Unicode white space and lower-cased. ``M/yyyy``
    (one or two digit month, four-digit year) is read directly. Otherwise the
    text must split on white space into exactly two tokens: the first starting
    with a Portuguese month abbreviation (only its first three characters
    matter, so ``Março`` and ``mar/`` both work) and the second a four-digit
    year. Anything else, null included, gives null.
    """
    s = F.lower(trim_unicode(c))
    numeric = s.rlike(_NUMERIC_MONTH)
    numeric_month = F.make_date(
        F.regexp_extract(s, _NUMERIC_MONTH, 2).cast("int"),
        F.regexp_extract(s, _NUMERIC_MONTH, 1).cast("int"),
        F.lit(1),
    )
    # Exactly two white-space separated tokens, the second a four-digit year.
    first = F.regexp_extract(s, _NAMED_MONTH, 1)
    year = F.regexp_extract(s, _NAMED_MONTH, 2)
    month_no = F.array_position(F.array(*[F.lit(m) for m in PT_MONTH_PREFIXES]), F.substring(first, 1, 3))
    named = (year != "") & (month_no > 0)
    named_month = F.make_date(year.cast("int"), month_no.cast("int"), F.lit(1))
    return F.when(numeric, numeric_month).when(named, named_month)


def parse_sell_out_date(c: Column) -> Column:
    """Date of a sell-out text, read whole with the first matching format.

    Formats: ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM`` and
    ``yyyy/MM`` (the last two give day 1). The date must exist in the
    calendar. Returns null when nothing matches; use :func:`is_missing_text`
    to tell missing from unreadable.
    """
    day = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))
    stamp = F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))),
    )
    dash_month = F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}\z"), F.try_to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd")
    )
    slash_month = F.when(
        c.rlike(r"^[0-9]{4}/[0-9]{2}\z"),
        F.try_to_date(F.concat(F.translate(c, "/", "-"), F.lit("-01")), "yyyy-MM-dd"),
    )
    return F.coalesce(day, stamp, dash_month, slash_month)


def year_text(c: Column) -> Column:
    """The four digits of the year in a readable sell-in label or sell-out date text."""
    return F.when(c.rlike(r"^[0-9]{4}[-/]"), F.substring(c, 1, 4)).otherwise(F.regexp_extract(c, r"(?s).*([0-9]{4})", 1))


def is_missing_text(c: Column) -> Column:
    """True for null or a missing-value token (``NA``, ``#N/A``, empty, ...)."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")


def month_key(d: Column) -> Column:
    """``yyyy-MM`` key of a date."""
    return F.date_format(d, "yyyy-MM")


def month_label(d: Column) -> Column:
    """Display label of a month: Portuguese abbreviation, '/', two-digit year.

    2023-02-01 gives ``Fev/23``; null stays null.
    """
    names = F.array(*[F.lit(m) for m in PT_MONTH_LABELS])
    return F.concat(F.element_at(names, F.month(d)), F.lit("/"), F.date_format(d, "yy"))
