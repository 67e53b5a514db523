"""Rank-change alert messages and the outbox sink.

``rank_changes`` (one row per product) is the scalable output; a message is a
rendering of it. A message body is one text value by definition, so its lines
meet in one aggregate group, bounded by the number of products that changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.functions import split_addresses
from pricewatch.sources.tables import replace_runs

HEADER = "Rank change detected:"
FOOTER = "Automated notification (Task 4)."
SUBJECT = "Rank Change Alert"


def change_line() -> Column:
    """``- PRODUCT: PREV (on yyyy-MM-dd) -> CURR (on yyyy-MM-dd)``."""
    return F.format_string(
        "- %s: %d (on %s) -> %d (on %s)",
        F.col("product"),
        F.col("prev_rank"),
        F.date_format("prev_date", "yyyy-MM-dd"),
        F.col("curr_rank"),
        F.date_format("curr_date", "yyyy-MM-dd"),
    )


def message_body(sorted_lines: Column, header: str = HEADER, footer: str = FOOTER) -> Column:
    """The body text around already sorted change lines."""
    lines = F.concat(F.array(F.lit(header), F.lit("")), sorted_lines, F.array(F.lit(""), F.lit(footer)))
    return F.array_join(lines, "\n")


def sorted_change_lines() -> Column:
    """Aggregate: the change lines of a group, in product order."""
    # Sorting (product, line) pairs orders lines by product code point.
    pairs = F.array_sort(F.collect_list(F.struct(F.col("product"), change_line().alias("line"))))
    return F.transform(pairs, lambda p: p["line"])


def rank_change_message(changes: DataFrame, header: str = HEADER, footer: str = FOOTER) -> DataFrame:
    """Exactly one row: the number of changes and the plain-text body."""
    return changes.agg(F.count(F.lit(1)).alias("n_changes"), sorted_change_lines().alias("_lines")).select(
        "n_changes", message_body(F.col("_lines"), header, footer).alias("body")
    )


def alert_recipients(profiles: DataFrame) -> DataFrame:
    """Per profile, the clean recipient addresses and their ``", "``-joined text."""
    addrs = split_addresses("recipients")
    return profiles.select("profile_id", addrs.alias("recipients")).withColumn(
        "recipients_text", F.array_join("recipients", ", ")
    )


def outbox_messages(changes: DataFrame, profiles: DataFrame, header: str = HEADER, footer: str = FOOTER,
                    subject: str = SUBJECT) -> DataFrame:
    """One message per profile with at least one change (``changes`` keyed by profile_id)."""
    per_profile = changes.groupBy("profile_id").agg(sorted_change_lines().alias("_lines"))
    return per_profile.join(profiles, "profile_id").select(
        "profile_id",
        "sender",
        split_addresses("recipients").alias("recipients"),
        F.lit(subject).alias("subject"),
        message_body(F.col("_lines"), header, footer).alias("body"),
    )


def write_outbox(messages: DataFrame, outbox_path: str, run_id: str) -> None:
    """Store a run's messages in the outbox, one per profile and run.

    A rerun replaces the run's messages: a profile never gets a second one, and a message
    whose changes no longer hold is withdrawn. Read the outbox with ``read_runs``.
    """
    run = messages.sparkSession.range(1).select(F.lit(run_id).alias("run_id"))
    replace_runs(messages.withColumn("run_id", F.lit(run_id)), outbox_path, run, "run_id")
