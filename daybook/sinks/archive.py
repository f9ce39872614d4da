"""A typed archive of all bars by trading day, so that reports need not read the
raw CSV objects again.

A load only adds files, to the folders of the days it has bars for.  Which deliveries
it brought is written last: bars of an interrupted load are not read, and running a
load again counts once.  Readers leave out deliveries that a later one of the same
object replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook import schemas as S
from daybook.operators.quality import logical_object_key

DAY = "bar_day"
COLUMNS = [*S.BAR_COLUMNS, S.SOURCE_KEY]


class BarArchive:
    """The archive at ``path``: ``bars`` in one folder per day, and ``deliveries``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.bars_path, self.deliveries_path = f"{path.rstrip('/')}/bars", f"{path.rstrip('/')}/deliveries"

    def load(self, bars: DataFrame, objects: DataFrame) -> None:
        """Adds the ``bars`` of the landed ``objects`` (``object_key`` and
        ``last_modified``), which include those without bars."""
        load = F.lit(uuid.uuid4().hex).alias("load")
        dated = bars.select(*COLUMNS, load, F.col(S.DATE).alias(DAY))
        # One task writes a day's file, or several if the day is large.
        dated.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(self.bars_path)
        objects.select(F.col("object_key").alias(S.SOURCE_KEY), F.col("last_modified").alias("landed_at"), load).write.mode("append").parquet(self.deliveries_path)

    def read(self, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
        """The archived bars, each object's latest delivery once; with bounds only
        those days' folders are read.  Bars without a date come without bounds only."""
        deliveries = self.spark.read.parquet(self.deliveries_path)
        newest = Window.partitionBy(logical_object_key()).orderBy(F.desc("landed_at"), F.desc(S.SOURCE_KEY), F.desc("load"))
        replaced = deliveries.withColumn("place", F.row_number().over(newest)).where("place > 1").select(S.SOURCE_KEY, "load")
        bars = self.spark.read.parquet(self.bars_path)
        if first_day is not None:
            bars = bars.where(F.col(DAY) >= F.lit(first_day).cast("date"))
        if last_day is not None:
            bars = bars.where(F.col(DAY) <= F.lit(last_day).cast("date"))
        complete = bars.join(deliveries.select("load").distinct(), "load", "left_semi")  # a row for each load
        return complete.join(replaced, [S.SOURCE_KEY, "load"], "left_anti").select(*COLUMNS)
