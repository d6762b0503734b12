"""How long warehouses run, from the statements they execute.

A warehouse runs while a statement does and for some idle time after it. Merging
overlapping statements takes the latest end among all earlier ones. It is carried
from hour to hour in a small table, so that rows are sorted only within an hour and
a warehouse that holds most statements is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR, DAY = 3_600_000_000, 86_400_000_000  # microseconds


def running_time(history: DataFrame, idle_seconds: int = 60) -> DataFrame:
    """Starts, running seconds and busy seconds of each warehouse and UTC day on which it ran.

    A warehouse suspends ``idle_seconds`` after its last running statement has
    ended. Time is split at midnight; a start counts on the day it happens.
    """
    idle = idle_seconds * 1_000_000
    start = F.unix_micros(F.col("start_time").cast("timestamp"))
    statements = history.select(
        F.col("warehouse_name").alias("WAREHOUSE_NAME"), start.alias("BEGINS"), (start + F.col("total_elapsed_time") * 1000).alias("ENDS"), F.floor(start / HOUR).alias("HOUR"))
    hours = statements.groupBy(F.col("WAREHOUSE_NAME").alias("W"), F.col("HOUR").alias("H")).agg(F.max("ENDS").alias("LAST"))
    earlier = Window.partitionBy("W").orderBy("H").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("W", "H", F.max("LAST").over(earlier).alias("CARRIED"))
    within = Window.partitionBy("WAREHOUSE_NAME", "HOUR").orderBy("BEGINS").rowsBetween(Window.unboundedPreceding, -1)
    known = statements.join(carried, F.expr("WAREHOUSE_NAME <=> W AND HOUR = H")).withColumn("BEFORE", F.greatest("CARRIED", F.max("ENDS").over(within)))

    # What a statement adds to the time that earlier ones cover, on each day that it touches.
    days = known.withColumn("D", F.explode(F.sequence(F.floor(F.col("BEGINS") / DAY), F.floor((F.col("ENDS") + idle) / DAY))))

    def added(more: int):
        since = F.greatest(F.col("BEGINS"), F.col("BEFORE") + more, F.col("D") * DAY)
        return F.sum(F.greatest(F.least(F.col("ENDS") + more, (F.col("D") + 1) * DAY) - since, F.lit(0)))

    starts = (F.floor(F.col("BEGINS") / DAY) == F.col("D")) & (F.col("BEFORE").isNull() | (F.col("BEGINS") > F.col("BEFORE") + idle))
    return days.groupBy("WAREHOUSE_NAME", F.date_from_unix_date(F.col("D").cast("int")).alias("DAY")).agg(
        F.count_if(starts).alias("STARTS"), (added(idle) / 1e6).alias("RUNNING_SECONDS"), (added(0) / 1e6).alias("BUSY_SECONDS")).where("RUNNING_SECONDS > 0")


WAREHOUSE_RUNNING_TIME_SQL = """
WITH spans AS (
  SELECT warehouse_name AS w, idle, epoch_us(start_time) AS a, epoch_us(start_time) + total_elapsed_time * 1000 + idle AS b
  FROM query_history, (VALUES (0), (60000000)) AS v(idle)),
marked AS (
  SELECT *, CASE WHEN a <= MAX(b) OVER (PARTITION BY w, idle ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS fresh FROM spans),
numbered AS (SELECT *, SUM(fresh) OVER (PARTITION BY w, idle ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS n FROM marked),
islands AS (SELECT w, idle, n, MIN(a) AS a, MAX(b) AS b FROM numbered GROUP BY ALL),
days AS (SELECT *, unnest(range(a // 86400000000, b // 86400000000 + 1)) AS d FROM islands)
SELECT w AS WAREHOUSE_NAME, DATE '1970-01-01' + CAST(d AS INTEGER) AS DAY,
       COUNT(*) FILTER (WHERE idle > 0 AND a // 86400000000 = d) AS STARTS,
       COALESCE(SUM(least(b, (d + 1) * 86400000000) - greatest(a, d * 86400000000)) FILTER (WHERE idle > 0), 0) / 1e6 AS RUNNING_SECONDS,
       COALESCE(SUM(least(b, (d + 1) * 86400000000) - greatest(a, d * 86400000000)) FILTER (WHERE idle = 0), 0) / 1e6 AS BUSY_SECONDS
FROM days GROUP BY 1, 2 HAVING RUNNING_SECONDS > 0
"""
