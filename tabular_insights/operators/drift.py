"""How far new measurements have moved from known ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabular_insights.config import reliable_checkpoint
from tabular_insights.functions import utc_date
from tabular_insights.sources.samples import MEASURES


def _values(rows: DataFrame, measures: list[str], month: Column) -> DataFrame:
    """One row per row and measure: ``month``, ``measure`` and ``value``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures])
    return rows.select(month.alias("month"), F.explode(pairs).alias("pair")).select("month", "pair.*")


def monthly_drift(known: DataFrame, new: DataFrame, measures: list[str] = MEASURES, time_col: str = "submitted_at") -> DataFrame:
    """The distance between known and new values of each measure, per UTC month of the new rows.

    ``distance`` is the largest difference between the share of known values up to x and that of
    the month's values, over all numbers x; NaN lies above all of them. It is null without known
    or new values. ``n_new`` counts the month's values; nulls don't count.

    Values are counted first and then sorted over all tasks. Running counts add up within a
    partition and start from what lies in those before it, so no task holds a whole distribution.
    The difference is largest at a new value or just below one, so only those are compared.
    """
    month = F.trunc(utc_date(F.col(time_col)), "month")
    new_values = _values(new.where(F.col(time_col).isNotNull()), measures, month)
    values = _values(known, measures, F.lit(None).cast("date")).unionByName(new_values).where(F.col("value").isNotNull())
    counts = values.groupBy("measure", "value", "month").agg(F.count("*").alias("n"))
    ordered = reliable_checkpoint(counts.repartitionByRange("measure", "value"))
    counts = ordered.withColumn("part", F.spark_partition_id()).withColumn("known", F.when(F.col("month").isNull(), F.col("n")).otherwise(0))

    def before(*keys: str) -> Column:
        """Sum over all earlier partitions."""
        return Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    # One row per partition and measure or month: small whatever the number of values.
    sums = counts.groupBy("part", "measure", "month").agg(F.sum("n").alias("n"), F.sum("known").alias("known"))
    of_month = sums.where("month is not null").select("part", "measure", "month", F.coalesce(F.sum("n").over(before("measure", "month")), F.lit(0)).alias("n_before"))
    of_known = sums.groupBy("part", "measure").agg(F.sum("known").alias("known"))
    of_known = of_known.select("part", "measure", F.coalesce(F.sum("known").over(before("measure")), F.lit(0)).alias("known_before"))

    up_to = Window.partitionBy("part", "measure").orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    at_value = Window.partitionBy("part", "measure", "value")
    of_own = Window.partitionBy("part", "measure", "month").orderBy("value")
    running = counts.select(
        "part", "measure", "month", "value", "n", F.sum("known").over(up_to).alias("known_to"),
        F.sum("known").over(at_value).alias("known_at"), F.sum("n").over(of_own).alias("n_to"),
    ).where("month is not null")
    running = running.join(of_month, ["part", "measure", "month"]).join(of_known, ["part", "measure"])
    months = new_values.groupBy("month", "measure").agg(F.count("value").alias("n_new"))
    totals = months.join(sums.groupBy("measure").agg(F.sum("known").alias("n_known")), "measure", "left")
    running = running.join(totals, ["month", "measure"])
    known_to, n_to = F.col("known_before") + F.col("known_to"), F.col("n_before") + F.col("n_to")

    def difference(known: Column, n: Column) -> Column:
        return F.abs(F.try_divide(known, F.col("n_known")) - F.try_divide(n, F.col("n_new")))

    largest = F.greatest(F.when(~F.isnan("value"), difference(known_to, n_to)), difference(known_to - F.col("known_at"), n_to - F.col("n")))
    distances = running.groupBy("month", "measure").agg(F.max(largest).alias("distance"))
    return months.join(distances, ["month", "measure"], "left").select("month", "measure", "n_new", "distance")
