"""Cleaning of raw police incident lines.

An incident export has one line per offence, so an incident number repeats; lines keep
their place as ``(source_file, line_number)``.  The cleaning keeps the first line of each
incident number exactly as stored, then the occurrence years in range, then normalizes
text and converts calendar and neighbourhood fields to integers.  The order matters: an
incident whose first line is out of range disappears, and two spellings of one number
(``GO-1``, ``go-1``) both survive and only then become equal.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.functions import (
    lowercase_columns,
    lowercase_values,
    month_number,
    replace_whole,
    require_columns,
    strict_int,
)
from stellate.operators import flag_first, keep_first

FILE_ORDER = ("source_file", "line_number")

# Occurrence years the warehouse covers.
KEPT_YEARS = (2017, 2018, 2019, 2020)

# Text columns whose values are lower-cased, in the order of the export.
TEXT_COLUMNS = ("event_id", "location_type", "occurrence_month", "day_of_week", "crime_type", "neighbourhood_name")

# Sentinels for a neighbourhood that is not specified, and what the warehouse stores instead.
UNKNOWN_HOOD_ID = ("NSA", "0")
UNKNOWN_HOOD_NAME = ("nsa", "random")

CLEAN_COLUMNS = (
    "event_id", "location_type", "year", "month", "day", "day_of_year",
    "day_of_week", "crime_type", "hood_id", "neighbourhood_name",
)

RAW_COLUMNS = (
    "event_id", "location_type", "occurrence_year", "occurrence_month", "occurrence_day",
    "day_of_year", "day_of_week", "crime_type", "hood_id", "neighbourhood_name",
)


# The columns of an incident export, with their types.
EXPORT_SCHEMA = (
    "event_id string, location_type string, occurrence_year int, occurrence_month string, occurrence_day int, "
    "day_of_year int, day_of_week string, crime_type string, hood_id string, neighbourhood_name string, "
    "offence string, ucr_code int, premises_type string, occurrence_hour int, reported_at timestamp_ntz, "
    "division string, longitude double, latitude double"
)


def filter_years(df: DataFrame, years: Sequence[int] = KEPT_YEARS, column: str = "occurrence_year") -> DataFrame:
    """Keep rows whose ``column`` is in ``years``; null drops out."""
    return df.where(F.col(column).isin(list(years)))


def dedup_incidents(raw: DataFrame) -> DataFrame:
    """The first line in file order of each incident number, compared exactly as stored."""
    return keep_first(raw, ["event_id"], FILE_ORDER)


def normalize_neighbourhood(df: DataFrame) -> DataFrame:
    """Lower-case the name, then turn the not-specified sentinels into the unknown values."""
    return df.withColumns({
        "neighbourhood_name": replace_whole(F.lower("neighbourhood_name"), *UNKNOWN_HOOD_NAME),
        "hood_id": replace_whole("hood_id", *UNKNOWN_HOOD_ID),
    })


def convert_calendar(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Integer year, month, day, day_of_year and hood_id; the job fails on null or junk.

    The month comes from the full English month name in any case; an unknown name is
    treated like a null and fails the job.
    """
    return df.select(
        *keep,
        strict_int("occurrence_year", "year").alias("year"),
        strict_int(month_number("occurrence_month"), "month").alias("month"),
        strict_int("occurrence_day", "day").alias("day"),
        strict_int("day_of_year", "day_of_year").alias("day_of_year"),
        strict_int("hood_id", "hood_id").alias("hood_id"),
    )


def clean_incidents(
    raw: DataFrame,
    years: Sequence[int] = KEPT_YEARS,
    keep_order: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Cleaned incidents: one row per kept line, in the ten columns of ``CLEAN_COLUMNS``.

    With ``keep_order`` the file-order columns ``source_file`` and ``line_number`` are
    appended, for steps that number things by first appearance; ``carry`` appends other
    raw columns unchanged.  A kept line whose number fields do not convert fails the job, also
    when the reader of the result does not use these columns.
    """
    raw = lowercase_columns(raw)
    require_columns(raw, [*RAW_COLUMNS, *FILE_ORDER])
    kept = filter_years(dedup_incidents(raw), years)
    text = lowercase_values(kept, TEXT_COLUMNS)
    named = normalize_neighbourhood(text)
    order = list(FILE_ORDER) if keep_order else []
    numbers = {
        "year": strict_int("occurrence_year", "year"),
        "month": strict_int(month_number("occurrence_month"), "month"),
        "day": strict_int("occurrence_day", "day"),
        "day_of_year": strict_int("day_of_year", "day_of_year"),
        "hood_id": strict_int("hood_id", "hood_id"),
    }
    converts = reduce(and_, [value.isNotNull() for value in numbers.values()])
    checked = named.where(F.when(F.col("occurrence_year").isin(list(years)), converts).otherwise(False))
    return checked.select(
        "event_id",
        "location_type",
        *[numbers[c].alias(c) for c in ("year", "month", "day", "day_of_year")],
        "day_of_week",
        "crime_type",
        numbers["hood_id"].alias("hood_id"),
        "neighbourhood_name",
        *order,
        *carry,
    )


def cast_in_range_lines(raw: DataFrame, years: Sequence[int] = KEPT_YEARS) -> DataFrame:
    """Integer calendar and neighbourhood fields of every in-range line, repeats included."""
    lines = filter_years(raw, years).withColumn("hood_id", replace_whole("hood_id", *UNKNOWN_HOOD_ID))
    return convert_calendar(lines, keep=list(FILE_ORDER))


def incident_quarantine(raw: DataFrame, years: Sequence[int] = KEPT_YEARS) -> DataFrame:
    """Every line the cleaning drops, with the reason; kept plus listed equals the input.

    ``duplicate_event_id``: an earlier line in file order has the same number (a second
    copy of a repeated line counts too); else ``year_out_of_range``.  The first line per
    number is found without gathering any number's lines into one task (``flag_first``).
    """
    flagged = flag_first(raw, ["event_id"], list(FILE_ORDER), carry=["occurrence_year"], name="_is_first")
    reason = (
        F.when(~F.col("_is_first"), F.lit("duplicate_event_id"))
        .when(~F.coalesce(F.col("occurrence_year").isin(list(years)), F.lit(False)), F.lit("year_out_of_range"))
    )
    return flagged.select(*FILE_ORDER, "event_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def event_id_case_collisions(raw: DataFrame, years: Sequence[int] = KEPT_YEARS) -> DataFrame:
    """Incident numbers that survive deduplication in two spellings and collide when lower-cased."""
    kept = filter_years(dedup_incidents(raw), years)
    attrs = F.struct(*[
        F.lower(c).alias(c) if c in TEXT_COLUMNS else F.col(c)
        for c in ("crime_type", "location_type", "occurrence_year", "occurrence_month",
                  "occurrence_day", "day_of_year", "day_of_week")
    ])
    grouped = kept.groupBy(F.lower("event_id").alias("event_id")).agg(
        F.count_distinct(F.col("event_id")).alias("spellings"),
        F.count_distinct(attrs).alias("_variants"),
    )
    return grouped.where(F.col("spellings") > 1).select(
        "event_id", F.col("spellings").cast("long"), (F.col("_variants") == 1).alias("same_attributes")
    )


def repeated_event_ids(raw: DataFrame) -> DataFrame:
    """Incident numbers on more than one raw line, with their line count."""
    return (
        raw.groupBy("event_id").agg(F.count(F.lit(1)).alias("line_count"))
        .where(F.col("line_count") > 1)
    )
