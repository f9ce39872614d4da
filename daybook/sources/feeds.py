"""Reading bars across a change of supplier.

Each feed has its own separator, encoding and column names.  A feed delivers the
objects whose keys start with a date from its first day on, until the next feed
takes over; the bars of all feeds form one table, so a report over them takes the
first previous close after a change from the feed before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas as S
from daybook.functions.dates import key_date
from daybook.sources.csv_bars import read_bar_objects


@dataclass(frozen=True)
class Feed:
    """How one supplier writes its objects; ``source_names`` lists its column names by role."""

    first_day: dt.date | None = None
    sep: str = ","
    encoding: str = "utf-8"
    source_names: Mapping[str, str | None] = field(default_factory=dict)


def read_feeds(spark: SparkSession, root: str, keys: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """The bars of the objects ``keys``, each read as its feed writes it.

    ``feeds`` are in the order of their first days; the first one also has the
    objects before its first day and those whose keys start with no date.  An object
    whose header does not fit its feed raises ``SchemaDriftError`` with its key.
    """
    later = [feed.first_day for feed in feeds[1:]]
    if not feeds or None in later or later != sorted(set(later)):
        raise ValueError("feeds need rising first days")
    day = key_date("object_key")
    number = reduce(lambda n, i: F.when(day >= F.lit(later[i]), i + 1).otherwise(n), range(len(later)), F.lit(0))
    parts = [read_bar_objects(spark, root, keys.where(number == i), feed.sep, feed.encoding, renames=S.source_renames(feed.source_names))
             for i, feed in enumerate(feeds)]
    return reduce(DataFrame.unionByName, parts)
