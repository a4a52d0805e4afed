"""Join strategy selection based on the actual row count of the smaller side."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fleetlens.session import materialize

# At this limit, keys made of a few ids, timestamps or handles need a 100 to 200 MB hash table.
MAX_BROADCAST_KEYS = 1_000_000


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Materialize and count a DataFrame of join keys, adding a broadcast hint if it is small enough.

    Spark cannot estimate the output size of an aggregation or an anti-join. By the time it knows
    the actual size, it has already shuffled the large side of the join.
    """
    keys = materialize(keys)
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys
