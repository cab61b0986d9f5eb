"""Date layouts: detection families, parsing and output formats."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT = "compact"
DAY_FIRST = "day_first"
MONTH_FIRST = "month_first"
FAMILY_ORDER = [COMPACT, DAY_FIRST, MONTH_FIRST]

# Layouts accepted by both the day-first and the month-first family.
SHARED_PATTERNS = ["yyyy-M-d", "yyyy/M/d", "d MMM yyyy", "d MMMM yyyy", "MMM d, yyyy", "MMMM d, yyyy"]

# Spark datetime patterns per layout family (month names are English; parsing ignores case).
FAMILY_PATTERNS = {
    COMPACT: ["dMMMyyyy"],
    DAY_FIRST: ["d/M/yyyy", "d-M-yyyy", "d.M.yyyy"] + SHARED_PATTERNS,
    MONTH_FIRST: ["M/d/yyyy", "M-d-yyyy", "M.d.yyyy"] + SHARED_PATTERNS,
}

# Output formats by code; 5 is the default.
FORMAT_CODES = {
    1: "dd-MM-yyyy",
    2: "dd/MM/yyyy",
    3: "MM-dd-yyyy",
    4: "MM/dd/yyyy",
    5: "yyyy-MM-dd",
    6: "yyyy/MM/dd",
    7: "yyyy-dd-MM",
    8: "yyyy/dd/MM",
    9: "dd MMMM yyyy",
    10: "dd MMM yyyy",
}


# English month names, as the month-name patterns accept them (any case).
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
               "october", "november", "december"]


_DAY = "(0?[1-9]|[12][0-9]|3[01])"
_MONTH = "(0?[1-9]|1[0-2])"
_TIME_SHAPE = "( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?"
# Patterns of a family may carry a time of day.
_TIME = "[ H:mm[:ss]]"


def shape_of(pattern: str, time: bool = True) -> str:
    """A regular expression for the shape of a date pattern, with an optional time of day unless ``time`` is false.

    Day, month, hour and minute fields are range-checked, so the datetime parser (whose failures
    are slow) runs only on text that can be a date; it then rejects impossible days such as 31/02.
    """
    out, i = "", 0
    while i < len(pattern):
        ch = pattern[i]
        run = 1
        while i + run < len(pattern) and pattern[i + run] == ch:
            run += 1
        if ch == "d" and run <= 2:
            out += _DAY
        elif ch == "M" and run <= 2:
            out += _MONTH
        elif ch == "M":
            names = MONTH_NAMES if run > 3 else [m[:3] for m in MONTH_NAMES]
            out += "(?i:" + "|".join(names) + ")"
        elif ch == "y":
            out += "[0-9]{4}"
        else:
            out += re.escape(ch * run)
        i += run
    return "^" + out + _TIME_SHAPE * time + "$"


def parse_with(c: Column, patterns: list[str], time: bool = True) -> Column:
    """Trim the text and parse it with the first matching pattern, as a timestamp without zone.

    Text that no pattern accepts (including impossible dates such as 31/02/2019) is NULL.
    Requires a UTC session time zone so that the wall-clock value is kept exactly.
    """
    trimmed = F.trim(c)
    parsed = [F.when(trimmed.rlike(shape_of(p, time)), F.try_to_timestamp(trimmed, F.lit(p + _TIME)))
              for p in patterns]
    value = parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)
    return value.cast("timestamp_ntz")


def parse_family(c: Column, family: str) -> Column:
    return parse_with(c, FAMILY_PATTERNS[family])


def parse_day_first(c: Column) -> Column:
    """Read text written day first (d/M/yyyy)."""
    return parse_with(c, ["d/M/yyyy"], time=False)


def parse_month_first(c: Column) -> Column:
    """Read text written month first (M/d/yyyy)."""
    return parse_with(c, ["M/d/yyyy"], time=False)


def parse_iso(c: Column) -> Column:
    return parse_with(c, ["yyyy-M-d"], time=False)


def format_date(c: Column, code: int = 5) -> Column:
    """Render a date or timestamp in one of the ten output formats."""
    if code not in FORMAT_CODES:
        raise ValueError(f"unknown date format code {code}")
    return F.date_format(c, FORMAT_CODES[code])


def epoch_day(c: Column) -> Column:
    """Whole days since 1970-01-01, time of day dropped."""
    return F.unix_date(F.to_date(c))
