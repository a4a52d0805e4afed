"""Partitioning of streaming tables by server group and day.

A micro-batch reads and writes only the partitions its rows belong to. Its cost is therefore
independent of history length and fleet size, and rows can arrive arbitrarily late.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from fleetlens.functions.columns import ColumnLike, as_column
from fleetlens.functions.numbers import safe_int_divide
from fleetlens.sinks.tables import distinct_partitions

# Part of the on-disk partition layout; changing it is incompatible with existing tables.
SERVERS_PER_GROUP = 256

SERVER_GROUP, DAY = CELL = ("server_group", "day")
PARTITION_SCHEMA = f"{SERVER_GROUP} bigint, {DAY} date"

_DEFAULT_PARTITION_DATE = date(1970, 1, 1)


def server_group() -> Column:
    return safe_int_divide("server_id", SERVERS_PER_GROUP).alias(SERVER_GROUP)


def server_day_partition(time_column: ColumnLike) -> list[Column]:
    return [
        server_group(),
        coalesce(
            as_column(time_column).cast("date"), lit(_DEFAULT_PARTITION_DATE)
        ).alias(DAY),
    ]


def server_group_partitions(df: DataFrame) -> list[str]:
    return distinct_partitions(df.select(server_group()), SERVER_GROUP)
