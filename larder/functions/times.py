"""Expressions for wall-clock timestamps and calendar periods, independent of the session time zone.

Parsing accepts only the years 1678 to 2261. A table with one row per day is therefore bounded at
about 213,000 rows regardless of data volume, which makes it safe to broadcast.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_TYPE = "timestamp_ntz"
GRAINS = ("day", "week", "month", "quarter", "year")

_SPACE = r"\p{IsWhite_Space}*+"
_YEAR = r"(?:2[01]\d\d|22[0-5]\d|226[01]|167[89]|16[89]\d|1[7-9]\d\d)"
_TIME_OF_DAY = r"(?:[ T]\d\d?:\d\d(?::\d\d)?)?"
_YEAR_FIRST = rf"^{_SPACE}({_YEAR}-\d\d?-\d\d?{_TIME_OF_DAY}){_SPACE}\z"
# The second alternative is a catch-all, so any other input is replaced with a string that casts to null.
_MONTH_FIRST = (
    rf"^(?:{_SPACE}(\d\d?)/(\d\d?)/({_YEAR})({_TIME_OF_DAY}){_SPACE}\z|(?s).*)"
)

# Maps each format token to its timestamp field and the regex that matches it.
_FORMAT_TOKENS = {
    "yyyy": ("year", _YEAR),
    "yy": ("year", r"\d\d"),
    "M": ("month", r"\d\d?"),
    "d": ("day", r"\d\d?"),
    "H": ("hour", r"[01]?\d|2[0-3]"),
    "h": ("hour", r"0?[1-9]|1[0-2]"),
    "mm": ("minute", r"[0-5]\d"),
    "ss": ("second", r"[0-5]\d"),
    "a": ("half", "[AP]M"),
}
_FORMAT_TOKEN_PATTERN = re.compile("|".join([*_FORMAT_TOKENS, "."]))


def parse_date(text: Column) -> Column:
    """Parse ``M/d/yyyy`` or ``yyyy-M-d`` with an optional time of day, returning null for other input.

    Values are parsed independently, so a column may mix formats.
    """
    reordered = F.regexp_replace(text, _MONTH_FIRST, "$3-$1-$2$4")
    return (
        F.when(text.contains("/"), reordered)
        .otherwise(F.regexp_extract(text, _YEAR_FIRST, 1))
        .try_cast(TIMESTAMP_TYPE)
    )


@dataclass(frozen=True)
class DateFormats:
    """Accepted timestamp formats: a date format from ``days``, optionally followed by a time format from ``clocks``.

    Date formats require ``yyyy`` or ``yy`` (20yy), ``M`` and ``d``. Time formats require ``H``, or ``h`` and ``a``
    (AM/PM), plus ``mm`` and optionally ``ss``. Single-letter numeric tokens match one or two digits, and non-token
    characters are literals. If several date formats match a value, the first takes precedence.
    """

    days: tuple[str, ...] = ("M/d/yyyy", "yyyy-M-d")
    clocks: tuple[str, ...] = (" H:mm", " H:mm:ss", "TH:mm", "TH:mm:ss")

    def __post_init__(self) -> None:
        for date_format in self.days:
            if _extract_format_fields(date_format) != ["day", "month", "year"]:
                raise ValueError(
                    f"{date_format!r} must have one each of yyyy or yy, M and d"
                )
        for time_format in self.clocks:
            if _extract_format_fields(time_format) != ["half"] * (
                "h" in time_format
            ) + ["hour", "minute"] + ["second"] * ("ss" in time_format):
                raise ValueError(
                    f"{time_format!r} must have H, or h and a, then mm and perhaps ss"
                )

    def parse(self, text: Column) -> Column:
        """Parse each value with the first matching format, returning null if none matches."""
        if self == DEFAULT_DATE_FORMATS:
            return parse_date(text)
        first_match = F.when(text.isNotNull(), F.get(self.readings(text), 0)["time"])
        # If the default formats come first, try the custom formats only on values the defaults fail to parse.
        default_dates = DEFAULT_DATE_FORMATS.days
        default_times = DEFAULT_DATE_FORMATS.clocks
        extends_defaults = (
            self.days[: len(default_dates)] == default_dates
            and self.clocks[: len(default_times)] == default_times
        )
        return (
            F.coalesce(parse_date(text), first_match)
            if extends_defaults
            else first_match
        )

    def readings(self, text: Column) -> Column:
        """Return an array of each matching ``date_format`` and its parsed ``time``, in priority order."""
        date_regex, time_regex = (
            "|".join(map(_format_to_regex, formats))
            for formats in (self.days, (*self.clocks, ""))
        )
        time_match = F.when(
            text.rlike(_anchor_pattern(f"(?:{date_regex})")),
            F.lit(["", "0", "0", "0", ""]),
        )
        for time_format in self.clocks:
            pattern = _anchor_pattern(
                f"(?:{date_regex}){_format_to_regex(time_format, named=True)}"
            )
            group_refs = [
                "${hour}",
                "${minute}",
                "${second}" if "ss" in time_format else "0",
                "${half}" * ("h" in time_format),
            ]
            captured_parts = F.split(
                F.regexp_replace(text, pattern, ",".join(group_refs)), ","
            )
            time_match = time_match.when(
                text.rlike(pattern), F.array_prepend(captured_parts, time_format)
            )

        def parse_candidates(time_parts: Column) -> Column:
            hour = F.when(time_parts[4] == "", time_parts[1].cast("int")).otherwise(
                time_parts[1].cast("int") % 12
            )
            hour += F.when(time_parts[4] == "PM", 12).otherwise(0)
            time_of_day = F.make_dt_interval(
                F.lit(0), hour, time_parts[2].cast("int"), time_parts[3].cast("int")
            )
            candidates = []
            for date_format in self.days:
                pattern = _anchor_pattern(
                    f"{_format_to_regex(date_format, named=True)}(?:{time_regex})"
                )
                date_text = F.regexp_replace(
                    text,
                    pattern,
                    "20" * ("yyyy" not in date_format) + "${year}-${month}-${day}",
                )
                timestamp = (
                    F.when(text.rlike(pattern), date_text).try_cast(TIMESTAMP_TYPE)
                    + time_of_day
                )
                candidates.append(
                    F.struct(
                        F.concat(F.lit(date_format), time_parts[0]).alias(
                            "date_format"
                        ),
                        timestamp.alias("time"),
                    )
                )
            return F.filter(
                F.array(*candidates), lambda candidate: candidate["time"].isNotNull()
            )

        # Transform a single-element array so the time of day is parsed once instead of at every reference.
        return F.transform(F.array(time_match), parse_candidates)[0]


def _extract_format_fields(layout: str) -> list[str]:
    return sorted(
        _FORMAT_TOKENS[token][0]
        for token in _FORMAT_TOKEN_PATTERN.findall(layout)
        if token in _FORMAT_TOKENS
    )


def _format_to_regex(layout: str, named: bool = False) -> str:
    template = "(?<{0}>{1})" if named else "(?:{1})"
    return "".join(
        (
            template.format(*_FORMAT_TOKENS[token])
            if token in _FORMAT_TOKENS
            else re.escape(token)
        )
        for token in _FORMAT_TOKEN_PATTERN.findall(layout)
    )


def _anchor_pattern(pattern: str) -> str:
    return rf"^{_SPACE}{pattern}{_SPACE}\z"


DEFAULT_DATE_FORMATS = DateFormats()


def period_start(timestamp: Column | str, grain: str = "week") -> Column:
    """Truncate a timestamp to the start date of its period. Weeks run from Monday to Sunday."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}, not {grain!r}")
    date = F.to_date(timestamp)
    return date if grain == "day" else F.trunc(date, grain)


def weekday_name(timestamp: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return F.date_format(F.to_date(timestamp), "EEEE")


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return ``day``, ``month``, ``year`` and ``weekday`` expressions for use with ``withColumns``."""
    return {
        "day": F.dayofmonth(timestamp),
        "month": F.month(timestamp),
        "year": F.year(timestamp),
        "weekday": weekday_name(timestamp),
    }


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour days between two timestamps, unlike ``datediff``, which counts date boundaries."""
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def days_between_counts(previous: Column, current: Column) -> Column:
    """Return the full days between two stock counts (minimum 1), used to average daily consumption."""
    return F.greatest(elapsed_days(previous, current), F.lit(1))
