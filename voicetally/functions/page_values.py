"""Parse page text into section names, amounts, years and IDs."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    md5,
    regexp_extract,
    regexp_like,
    replace,
    timestamp_seconds,
    unix_seconds,
    when,
)

from voicetally.functions.text import NOT_SPACE, find_all
from voicetally.functions.times import DAY, HOUR, utc_date

ENROLLMENT = "enrollment"
# Section names contain at most two digits.
LAST_PAYMENT = 99

# The length of each time unit as (calendar months, seconds).
UNIT_LENGTHS = {
    "year": (12, 0),
    "month": (1, 0),
    "week": (0, 7 * DAY),
    "day": (0, DAY),
    "hour": (0, HOUR),
    "minute": (0, 60),
}
MAX_QUANTITY_DIGITS = 3


@dataclass(frozen=True)
class ParsingRules:
    """Rules for parsing section names, numbers and relative times from a page.

    Attributes:
        name_end: regex that must match immediately after a section name.
        number: regex for a payment number or the quantity in a relative time.
        dollars: regex for the amount after a "$".
        local: regex for the amount in local currency.
        units: time units, in matching order.
        article_is_one: whether "a" or "an" parses as 1, as in "a year ago".
    """

    name_end: str
    number: str
    dollars: str
    local: str
    units: tuple[str, ...]
    article_is_one: bool

    def section_names(self, html: Column) -> Column:
        """Return the distinct payment section names found anywhere in the HTML, plus enrollment."""
        payments = array_distinct(find_all(html, "payment_[0-9]{1,2}" + self.name_end))
        return array_append(payments, ENROLLMENT)

    def holds_section(self, div_id: Column, section: Column) -> Column:
        """Check whether the div with this ID is a container for the section."""
        section_pattern = concat(section, lit(self.name_end))
        return div_id.contains(section) & regexp_like(div_id, section_pattern)

    def payment(self, section: Column) -> Column:
        """Return a section's payment number, or 0 for enrollment."""
        return when(section == ENROLLMENT, 0).otherwise(
            _extract_number(section, f"({self.number})")
        )

    def usdollar(self, text: Column) -> Column:
        """10 for "1,050 VLM ($10.50)"."""
        return _extract_number(text, rf"\$({self.dollars})")

    def localfx(self, text: Column) -> Column:
        """1050 for "1,050 VLM ($10.50)": the first number, even if that is the dollar amount."""
        return _extract_number(text, f"({self.local})")

    def unit(self, text: Column) -> Column:
        """Return the first entry of `units` that appears in a relative time."""
        return coalesce(*(when(text.contains(unit), unit) for unit in self.units))

    def quantity(self, text: Column) -> Column:
        """Extract the quantity, e.g. 10 from "10 months ago", or null if missing or implausible."""
        digits = regexp_extract(text, self.number, 0)
        quantity = when(
            length(digits).between(1, MAX_QUANTITY_DIGITS), digits.cast("bigint")
        )
        if not self.article_is_one:
            return quantity
        return quantity.when(
            (digits == "") & text.rlike(f"(?<!{NOT_SPACE})an?(?!{NOT_SPACE})"), 1
        )

    def year(self, text: Column, seen_at: Column) -> Column:
        """Resolve a time relative to `seen_at` to a calendar year, or null if it cannot be parsed."""
        unit_length = coalesce(
            *(
                when(text.contains(unit), lit(list(UNIT_LENGTHS[unit])))
                for unit in self.units
            )
        )
        quantity = self.quantity(text)
        timestamp = timestamp_seconds(unix_seconds(seen_at) - quantity * unit_length[1])
        return F.year(add_months(utc_date(timestamp), -quantity * unit_length[0])).cast(
            "bigint"
        )


STANDARD_RULES = ParsingRules(
    name_end="(?![0-9])",
    number="[0-9]+",
    dollars="[0-9][0-9,]*",
    local="[0-9][0-9,]*",
    units=tuple(UNIT_LENGTHS),
    article_is_one=True,
)

# The patterns used to parse older warehouse rows. Numbers are truncated at the first zero or
# comma, so payment 10 parses as payment 1 and "1,050" as 1.
LEGACY_RULES = ParsingRules(
    name_end="",
    number="[1-9]+",
    dollars="[1-9]+",
    local="[0-9]+",
    units=("year", "month", "day", "hour"),
    article_is_one=False,
)


def _extract_number(text: Column, pattern: str) -> Column:
    return replace(regexp_extract(text, pattern, 1), lit(",")).try_cast("bigint")


def parse_age(text: Column) -> Column:
    """Parse a digits-only age, returning null for anything else."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def response_id(recipient_id: Column, section: Column, response: Column) -> Column:
    """Return a response's content hash. It excludes the question, so it is not a unique key."""
    return md5(concat(recipient_id.cast("string"), section, response))


def survey_id(recipient_id: Column | str, payment: Column | str) -> Column:
    """Build the survey ID for a recipient and payment, e.g. "158000_10"."""
    return concat_ws("_", recipient_id, payment)
