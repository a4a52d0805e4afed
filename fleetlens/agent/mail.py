"""Reports on failed mail delivery."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlens.defaults import AS_OF
from fleetlens.functions.times import timestamp_literal
from fleetlens.sources.inventory import read_inventory_list
from fleetlens.sources.tables import Source, read_feed


def failed_mail(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF, days: int = 1
) -> DataFrame:
    """Return recently failed mail with its log messages; a failure often means a missed alert."""
    join_keys = ["server_id", "mailitem_id"]
    display_cols = ("subject", "recipients", "last_mod_date")
    mail_log_df = read_feed(
        spark,
        source,
        "monitor_log",
        "server_id",
        col("ref_no").alias("mailitem_id"),
        col("message").alias("description"),
        where=col("origin") == "mail",
    )
    return (
        read_inventory_list(
            spark, source, "mail_items", "mailitem_id", "sent_status", *display_cols
        )
        .filter(col("sent_status") == "failed")
        .filter(col("last_mod_date") > timestamp_literal(as_of - timedelta(days=days)))
        .join(mail_log_df, join_keys, "left")
        .select(*join_keys, "line_id", *display_cols, "description")
    )
