"""Human-readable job schedules and the last manual run of unscheduled jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    inline_outer,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    when,
)

from fleetlens.agent.runs import JOB_KEY, OUTCOME_STEP_ID, started_at
from fleetlens.functions.columns import decode_flags, map_code_to_label
from fleetlens.functions.text import concat_text
from fleetlens.functions.times import format_datetime, unpack_clock, unpack_datetime
from fleetlens.sources.inventory import read_inventory_list
from fleetlens.sources.tables import Source, read_table

# Agent codes for schedule frequency types and recurrence fields.
ONCE = 1
DAILY = 4
WEEKLY = 8
MONTHLY = 16
MONTHLY_RELATIVE = 32
AT_START_UP = 64
WHEN_IDLE = 128
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
RELATIVE_DAYS = dict(enumerate((*WEEKDAYS, "day", "weekday", "weekend day"), start=1))
ORDINALS = {1: "first", 2: "second", 4: "third", 8: "fourth", 16: "last"}
SUBDAY_UNITS = {2: "second", 4: "minute", 8: "hour"}

# The agent's placeholder job description, and the log pattern for the user who started a run.
NO_DESCRIPTION = "No description available."
INVOKED_BY_PATTERN = r"(?s) invoked by User (.*?)\.  The last step to run "

_JOB_DISPLAY_COLUMNS = ("job_name", "owner_name", "enabled")


def job_schedule_descriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per job and schedule, with the owner and an English schedule description.

    An unscheduled job gets a single row that says so and gives its last run time and user.
    """
    user_suffix = coalesce(
        concat_text(" by user ", nullif("invoked_by", lit(""))), lit("")
    )
    last_run_text = concat_text(
        "Last run on ",
        format_datetime("last_run", "yyyy-MM-dd HH:mm"),
        user_suffix,
        ".",
    )
    unscheduled_text = concat_ws(" ", lit("Not scheduled."), last_run_text)
    schedule_text = when(col("schedule_id").isNull(), unscheduled_text).otherwise(
        describe_schedule()
    )
    return (
        _jobs_with_last_outcome(spark, source)
        .select("*", inline_outer("schedules"))
        .select(
            *JOB_KEY,
            *_JOB_DISPLAY_COLUMNS,
            "schedule_id",
            schedule_text.alias("schedule_text"),
            "description",
        )
    )


def unscheduled_job_last_run(spark: SparkSession, source: Source) -> DataFrame:
    """Return the last run time and user of each unscheduled job, to help find unused jobs."""
    return (
        _jobs_with_last_outcome(spark, source)
        .filter(get("schedules", 0).isNull())
        .select(
            *JOB_KEY, *_JOB_DISPLAY_COLUMNS, "description", "last_run", "invoked_by"
        )
    )


def describe_schedule() -> Column:
    """Format a schedule as a sentence, e.g. ``Every 2 weeks on Monday and Friday at 06:30.``"""
    frequency = col("freq_type")
    interval = col("freq_interval")
    month_interval_text = _format_interval("freq_recurrence_factor", lit("month"))
    weekdays_text = nullif(array_join(decode_flags(interval, WEEKDAYS), ", "), lit(""))
    recurrence_text = map_code_to_label(
        frequency,
        {
            DAILY: _format_interval("freq_interval", lit("day")),
            WEEKLY: concat_text(
                _format_interval("freq_recurrence_factor", lit("week")),
                " on ",
                regexp_replace(weekdays_text, r", (\w+)$", " and $1"),
            ),
            MONTHLY: concat_text(month_interval_text, " on day ", interval),
            MONTHLY_RELATIVE: concat_text(
                month_interval_text,
                " on the ",
                map_code_to_label("freq_relative_interval", ORDINALS),
                " ",
                map_code_to_label(interval, RELATIVE_DAYS),
            ),
        },
    )
    start_time = unpack_clock("active_start_time")
    end_time = unpack_clock("active_end_time")
    subday_text = _format_interval(
        "freq_subday_interval", map_code_to_label("freq_subday_type", SUBDAY_UNITS)
    )
    time_text = coalesce(
        concat_text(
            ", every ", subday_text, " between ", start_time, " and ", end_time
        ),
        concat_text(" at ", start_time),
    )
    start_date = unpack_datetime("active_start_date", lit(0)).cast("date")
    schedule_text = map_code_to_label(
        frequency,
        {
            ONCE: concat_text("Once on ", start_date, " at ", start_time),
            AT_START_UP: "Whenever the agent starts",
            WHEN_IDLE: "Whenever the CPUs become idle",
        },
        default=concat_text("Every ", recurrence_text, time_text),
    )
    return concat_text(
        coalesce(schedule_text, lit("On a schedule that cannot be described")), "."
    )


def _format_interval(count_col: str, unit: Column) -> Column:
    """Format the interval that follows "every", e.g. ``day`` or ``3 days``."""
    return when(
        col(count_col) > 1, concat_text(col(count_col), " ", unit, "s")
    ).otherwise(unit)


def _jobs_with_last_outcome(spark: SparkSession, source: Source) -> DataFrame:
    last_outcomes_df = (
        read_table(spark, source, "job_history")
        .filter(col("step_id") == OUTCOME_STEP_ID)
        .groupBy(*JOB_KEY)
        .agg(
            F.max(struct("run_date", "run_time", "instance_id", "message")).alias(
                "last"
            )
        )
        .select(*JOB_KEY, "last.*")
        .select(
            *JOB_KEY,
            started_at().alias("last_run"),
            regexp_extract("message", INVOKED_BY_PATTERN, 1).alias("invoked_by"),
        )
    )
    description = when(col("description") == NO_DESCRIPTION, "").otherwise(
        translate("description", "\r\n", "")
    )
    jobs_df = read_inventory_list(
        spark,
        source,
        "jobs",
        "job_id",
        *_JOB_DISPLAY_COLUMNS,
        "description",
        "schedules",
    )
    return jobs_df.withColumn("description", description).join(
        last_outcomes_df, JOB_KEY, "left"
    )
