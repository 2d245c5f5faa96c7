"""Free-text normalisation as built-in Spark column expressions.

Everything here compiles to JVM regular expressions and casts, so it runs
inside whole-stage code generation with no Python in the data path.

Regex notes: ``(?U)`` makes ``\\s`` match every Unicode white space (such as a
no-break space) and ``\\d`` every Unicode digit; ``(?d)`` makes ``.`` stop only
at ``\\n``. ``regexp_substr`` gives NULL when nothing matches, while
``regexp_extract`` gives an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def try_cast(col: Column, type_name: str) -> Column:
    """Cast that gives NULL instead of failing on unreadable input."""
    return col.try_cast(type_name)


# --- film ids ---------------------------------------------------------------

# A film id in a link: lower-case tt and seven digits (longer runs are cut).
FILM_ID_PATTERN = r"(?U)tt\d{7}"


def extract_film_id(link: Column) -> Column:
    """First ``tt`` + seven digits in the text, else NULL."""
    return F.regexp_substr(link, F.lit(FILM_ID_PATTERN))


# --- money ------------------------------------------------------------------

# Worded amounts: "$1.5 million", "$ 2 billion", with the tolerated one-letter
# misspelling "millon" / "billon".
MONEY_WORDED = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
# Digit-grouped amounts: "$123,456,789", not followed by a scale word.
MONEY_GROUPED = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"
# A dollar range, from the first "$" to the last dash of the line that is not
# followed by a lower-case letter; it is reduced to its last bound.
MONEY_RANGE = r"(?dU)\$.*[-—–](?![a-z])"
# Citation marks such as "[3]" and the white space after them.
CITATION = r"(?U)\[\d+\]\s*"


def collapse_money_range(text: Column) -> Column:
    """Replace a dollar range by ``$`` so the last bound is read."""
    return F.regexp_replace(text, F.lit(MONEY_RANGE), F.lit("\\$"))


def strip_citations(text: Column) -> Column:
    """Remove bracketed citation numbers and the white space after them."""
    return F.regexp_replace(text, F.lit(CITATION), F.lit(""))


def matches_money_form(text: Column) -> Column:
    """True when the text holds a worded or grouped dollar amount (any case)."""
    return (text.rlike(f"(?iU){MONEY_WORDED}") | text.rlike(f"(?iU){MONEY_GROUPED}"))


def extract_money_text(text: Column) -> Column:
    """Leftmost dollar amount in worded or grouped form; worded wins at a tie."""
    return F.regexp_substr(text, F.lit(f"(?iU)(?:{MONEY_WORDED}|{MONEY_GROUPED})"))


def money_value(amount: Column) -> Column:
    """Dollar value of an amount found by ``extract_money_text``.

    One match takes the amount apart into its number and the first letter of
    its scale. Commas group digits; a number with two dots can't be read and
    gives NULL.
    """
    parts = r"(?iU)^\$\s*([\d.,]+)\s*([mb]?)"
    number = try_cast(F.replace(F.regexp_extract(amount, parts, 1), F.lit(","), F.lit("")), "double")
    scale = F.create_map(F.lit("m"), F.lit(1e6), F.lit("b"), F.lit(1e9))
    return number * F.coalesce(scale[F.lower(F.regexp_extract(amount, parts, 2))], F.lit(1.0))


def parse_money(text: Column, strip_citation_marks: bool = False) -> Column:
    """Free-text money (already joined into one string) -> dollars as DOUBLE."""
    t = collapse_money_range(text)
    if strip_citation_marks:
        t = strip_citations(t)
    return money_value(extract_money_text(t))


# --- release dates ----------------------------------------------------------

# English month names, capitalised, in calendar order.
MONTHS = ["January", "February", "March", "April", "May", "June", "July",
          "August", "September", "October", "November", "December"]
_MONTH_ALT = "(?:" + "|".join(MONTHS) + ")"
# Date forms, tried in this order at each position: "July 11, 1990";
# "1990-07-11" with any separator; "July 1990"; a bare year.
DATE_FULL = _MONTH_ALT + r"\s[123]\d,\s\d{4}"
DATE_NUMERIC = r"\d{4}.[01]\d.[123]\d"
DATE_MONTH_YEAR = _MONTH_ALT + r"\s\d{4}"
DATE_YEAR = r"\d{4}"
DATE_ANY = f"(?dU)(?:{DATE_FULL}|{DATE_NUMERIC}|{DATE_MONTH_YEAR}|{DATE_YEAR})"


def _month_number(name: Column) -> Column:
    expr = None
    for i, m in enumerate(MONTHS, start=1):
        expr = (F.when(name == m, F.lit(i)) if expr is None
                else expr.when(name == m, F.lit(i)))
    return expr


def _date(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"),
                       month.cast("string"), day.cast("string"))
    return F.try_to_date(text, "yyyy-M-d")


def date_from_match(found: Column) -> Column:
    """DATE of a text found by ``DATE_ANY``; missing parts default to 1.

    An impossible date (February 31, month 13) gives NULL.
    """
    digits = F.regexp_extract_all(found, F.lit(r"(?U)\d+"), 0)
    month_name = F.regexp_substr(found, F.lit(_MONTH_ALT))
    full = found.rlike(f"(?dU)^{DATE_FULL}$")
    numeric = found.rlike(f"(?dU)^{DATE_NUMERIC}$")
    month_year = found.rlike(f"(?dU)^{DATE_MONTH_YEAR}$")

    def num(i: int) -> Column:
        return try_cast(F.element_at(digits, i), "int")

    def numeric_part(start: int, length: int) -> Column:
        return try_cast(F.substring(found, start, length), "int")

    return (F.when(full, _date(num(2), _month_number(month_name), num(1)))
            .when(numeric, _date(numeric_part(1, 4), numeric_part(6, 2), numeric_part(9, 2)))
            .when(month_year, _date(num(1), _month_number(month_name), F.lit(1)))
            .when(found.isNotNull(), _date(try_cast(found, "int"), F.lit(1), F.lit(1))))


def parse_release_date(text: Column) -> Column:
    """Leftmost date in free text -> DATE (see ``date_from_match``)."""
    return date_from_match(F.regexp_substr(text, F.lit(DATE_ANY)))


# --- running time -----------------------------------------------------------

# "1 hour 42 minutes", "1h42", "2 hrs" (hours, then optional minutes), or
# "102 minutes" / "102m"; case-sensitive.
DURATION = r"(?U)(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"


def parse_minutes(text: Column) -> Column:
    """Free-text duration -> minutes as DOUBLE; unreadable text gives 0."""
    def group(i: int) -> Column:
        return F.coalesce(
            try_cast(F.regexp_extract(text, DURATION, i), "double"), F.lit(0.0))

    hours, minutes, only_minutes = group(1), group(2), group(3)
    return F.when(text.isNotNull(),
                  F.when(only_minutes == 0, hours * 60 + minutes).otherwise(only_minutes))
