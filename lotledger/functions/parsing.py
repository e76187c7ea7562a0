"""Strict parsers for text in uploaded files. Malformed input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.columns import ColumnOrName, as_column
from lotledger.functions.dates import date_or_null

# A CSV field is either quoted, with inner quotes doubled, or contains no quotes or commas. The possessive
# quantifiers keep the regex engine from recursing on very long fields.
CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
CSV_FIELD_CONTENT = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'
PLAIN_CSV_FIELD = r'(?:"[^",]*+"|[^",]*+)'

MONTH_NAMES = "january february march april may june july august september october november december".split()

# A date layout is a regex with the named groups day, month and year.
DAY_FIRST = r"(?<day>\d{1,2})[/-](?<month>\d{1,2}|[A-Za-z]+)[/-](?<year>\d{4}|\d{2})"
DAY_FIRST_DIGITS = r"(?<day>\d{1,2})[/-](?<month>\d{1,2})[/-](?<year>\d{4})"
DAY_FIRST_SLASHES = r"(?<day>\d{1,2})/(?<month>\d{1,2})/(?<year>\d{4})"

# Maps each strftime directive supported in an upload's date format to its regex group.
DATE_DIRECTIVES = {
    "%d": r"(?<day>\d{1,2})",
    "%m": r"(?<month>\d{1,2})",
    "%b": r"(?<month>[A-Za-z]{3})",
    "%B": r"(?<month>[A-Za-z]+)",
    "%Y": r"(?<year>\d{4})",
    "%y": r"(?<year>\d{2})",
}


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def split_csv(line: ColumnOrName, num_fields: int) -> Column:
    """Split a CSV line for :func:`csv_field`. Return null unless it has exactly ``num_fields`` well-formed fields.

    Most lines have no commas or quotes inside a field, so they take a much cheaper fast path that splits on commas.
    """

    def all_fields_match(field_pattern: str) -> Column:
        return as_column(line).rlike(
            "^" + ",".join([field_pattern] * num_fields) + r"\z"
        )

    fast_split = F.split(F.replace(line, F.lit('"')), ",")
    return F.when(all_fields_match(PLAIN_CSV_FIELD), fast_split).when(
        all_fields_match(CSV_FIELD), _extract_csv_fields(line)
    )


def split_any_csv(line: ColumnOrName) -> Column:
    """Split a CSV line into any number of trimmed, unescaped fields, returning null if the quoting is malformed."""
    values = F.transform(
        _extract_csv_fields(line),
        lambda field: F.trim(F.replace(field, F.lit('""'), F.lit('"'))),
    )
    return F.when(as_column(line).rlike(rf"^(?:{CSV_FIELD},)*+{CSV_FIELD}\z"), values)


def csv_field(fields: ColumnOrName, position: int) -> Column:
    """Return the trimmed, unescaped field at ``position``, or null if it is empty."""
    return blank_to_null(F.replace(F.get(fields, position), F.lit('""'), F.lit('"')))


def parse_digits(text: ColumnOrName) -> Column:
    """Parse a digits-only string as a bigint."""
    return _cast_if_matches(text, r"^\d+\z", "bigint")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse digits with an optional leading minus sign as a bigint."""
    return _cast_if_matches(text, r"^-?\d+\z", "bigint")


def parse_decimal(
    text: ColumnOrName, decimal_type: str, max_digits: int | None = None
) -> Column:
    """Parse digits with an optional minus sign and fractional part as ``decimal_type``, rounding half-up."""
    return _cast_if_matches(
        text, rf"^-?\d{{1,{max_digits or ''}}}(?:\.\d+)?\z", decimal_type
    )


def declared_date_layout(date_format: ColumnOrName) -> Column:
    """Convert a strftime format to a date layout regex, defaulting to ``DAY_FIRST`` if the format is null.

    The format must contain exactly one day, month and year directive. Otherwise the result is null and matches no date.
    """
    layout = F.concat(F.lit(r"\Q"), date_format, F.lit(r"\E"))
    for directive, group in DATE_DIRECTIVES.items():
        layout = F.replace(layout, F.lit(directive), F.lit(rf"\E{group}\Q"))
    is_valid = ~as_column(date_format).contains("\\")
    for directive_pattern in ("%d", "%[mbB]", "%[Yy]"):
        is_valid &= F.regexp_count(date_format, F.lit(directive_pattern)) == 1
    return F.when(F.isnull(date_format), DAY_FIRST).when(is_valid, layout)


def date_parts(text: ColumnOrName, layout: Column | str) -> Column:
    """Extract the year, month and day as three strings, all empty if the text does not match ``layout``.

    Non-matching text falls through to ``.*``. This avoids a check with ``rlike``, which recompiles a non-literal
    pattern for every row.
    """
    full_pattern = F.concat(F.lit("(?s)^(?:"), F.lit(layout), F.lit(r"|.*)\z"))
    return F.split(F.regexp_replace(text, full_pattern, "${year} ${month} ${day}"), " ")


def date_from_parts(parts: ColumnOrName) -> Column:
    """Build a date from :func:`date_parts` output. Months may be English names, and two-digit years mean 20yy."""
    year, month, day = (F.get(parts, position) for position in range(3))
    months_by_name = {
        name: number
        for number, full_name in enumerate(MONTH_NAMES, 1)
        for name in (full_name, full_name[:3])
    }
    month_numbers = F.str_to_map(
        F.lit(",".join(f"{name}:{number}" for name, number in months_by_name.items()))
    )
    return date_or_null(
        F.nullif(F.lpad(year, 4, "20"), F.lit("0000")),
        F.coalesce(F.try_element_at(month_numbers, F.lower(month)), month),
        day,
    )


def _extract_csv_fields(line: ColumnOrName) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD_CONTENT))


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(pattern), text.try_cast(data_type))
