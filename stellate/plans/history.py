"""The names that a neighbourhood has had, each with the days on which it held.

A renamed neighbourhood has two names under one id, which no single-row dimension can hold.  Here each
name gets a period and each period a key, so that an incident can refer to the name of its own day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.operators import bounded_broadcast, dense_number
from stellate.plans.reports import calendar_date
from stellate.session import materialize

HISTORY_KEY = "neighbourhood_history_key"


def _same_hood(left: str, right: str) -> Column:
    return F.col(f"{left}.hood_id").eqNullSafe(F.col(f"{right}.hood_id"))


def neighbourhood_history(clean: DataFrame) -> DataFrame:
    """One row per neighbourhood and period in which its name stayed the same, numbered by id and first day.

    A day's name is the one on most of its incidents, of several the least.  A period lasts until the day
    before the next one begins, the last is open.  Incidents without a calendar date are left out.
    """
    names = (clean.select("hood_id", "neighbourhood_name", calendar_date().alias("_date")).where("_date IS NOT NULL")
             .groupBy("hood_id", "_date", "neighbourhood_name").agg(F.count(F.lit(1)).alias("_rows")))
    days = names.groupBy("hood_id", "_date").agg(
        F.min(F.struct(-F.col("_rows"), "neighbourhood_name"))["neighbourhood_name"].alias("neighbourhood_name"),
        F.sum("_rows").alias("_rows"))
    # At most one row per day for each neighbourhood from here on.
    by_day = Window.partitionBy("hood_id").orderBy("_date")
    renamed = F.row_number().over(by_day) == 1
    renamed = renamed | ~F.col("neighbourhood_name").eqNullSafe(F.lag("neighbourhood_name").over(by_day))
    periods = (days.withColumn("_new", renamed.cast("int")).withColumn("_period", F.sum("_new").over(by_day))
               .groupBy("hood_id", "_period").agg(
                   F.min_by("neighbourhood_name", "_date").alias("neighbourhood_name"),
                   F.min("_date").alias("valid_from"), F.sum("_rows").alias("incidents")))
    following = F.lead("valid_from").over(Window.partitionBy("hood_id").orderBy("valid_from"))
    numbered = dense_number(periods.withColumn("valid_to", F.date_sub(following, 1)), ["hood_id", "valid_from"], HISTORY_KEY)
    return numbered.select(F.col(HISTORY_KEY).cast("long").alias(HISTORY_KEY), "hood_id", "neighbourhood_name",
                           "valid_from", "valid_to", "incidents")


def attach_history(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Incidents with the key of the period of their neighbourhood that holds their day.

    Each period is first spread over the days that have incidents, so the incidents join on equal keys.
    """
    dated = clean.withColumn("_date", calendar_date()).where("_date IS NOT NULL")
    days = dated.select("hood_id", "_date").distinct().alias("d")
    held = F.col("d._date").between(F.col("h.valid_from"), F.coalesce("h.valid_to", F.col("d._date")))
    keys = materialize(days.join(history.alias("h"), _same_hood("d", "h") & held).select("d.*", HISTORY_KEY), "history-days")
    side = bounded_broadcast(keys, materialize=False).alias("k")
    on_day = _same_hood("c", "k") & (F.col("c._date") == F.col("k._date"))
    return dated.alias("c").join(side, on_day).select("c.*", HISTORY_KEY).drop("_date")
