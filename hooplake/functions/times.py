"""Game clock parsing, date parsing and year arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)


def clock_to_minutes(clock: Column) -> Column:
    """Convert time played to minutes, reading the first colon-separated field as minutes and the last as seconds.

    `36:30` becomes 36.5 and `1:02:30` becomes 1.5. Returns null if either numeric field is missing, as in `35`.
    """
    minutes, seconds = (
        F.substring_index(clock, ":", index).cast("double") for index in (1, -1)
    )
    return F.when(clock.rlike(r"(?s)\A[0-9]+:(?:.*:)?[0-9]+\z"), minutes + seconds / 60)


def clock_to_seconds(clock: Column) -> Column:
    """Convert a period clock like `11:42` to seconds; null for any other format."""
    minutes, seconds = (
        F.substring_index(clock, ":", index).cast("int") for index in (1, -1)
    )
    return F.when(clock.rlike(r"\A[0-9]{1,2}:[0-9]{2}\z"), minutes * 60 + seconds)


def parse_long_date(text: Column) -> Column:
    """Parse a date in the exact format `March 4, 1988`, ignoring case; null for other formats and invalid dates.

    The fields are extracted by pattern because Spark's date parser, depending on the session's parser policy,
    raises an error or rolls `February 30` over into March.
    """
    month = F.coalesce(
        *(
            F.when(text.rlike(rf"(?i)\A{name} "), str(number))
            for number, name in enumerate(MONTHS, start=1)
        )
    )
    iso_date = F.concat(
        F.substring(text, -4, 4),
        F.lit("-"),
        month,
        F.lit("-"),
        F.regexp_extract(text, "[0-9]+", 0),
    )
    return F.when(
        text.rlike(r"\A[A-Za-z]+ [0-9]{1,2}, (?!0000)[0-9]{4}\z"),
        iso_date.try_cast("date"),
    )


def years_between(start_year: Column, end_year: Column) -> Column:
    """Return `end_year - start_year`, or null on overflow. A career within a single year has a duration of 0."""
    return F.try_subtract(end_year, start_year)


def age_in(year: Column, birth_date: Column) -> Column:
    """Return the age reached during the given calendar year."""
    return years_between(F.year(birth_date), year)


def season_end_year(season: Column) -> Column:
    """Return the year a season ends. Seasons are labeled by start year, while careers use season end years."""
    return F.try_add(season, F.lit(1))
