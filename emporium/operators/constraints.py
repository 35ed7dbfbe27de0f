"""Source constraints: keep the rows that meet them, set the others aside with a reason.

Reasons, first that applies: ``too_long`` (a text of more than 50 characters),
``not_positive`` (price or quantity of 0 or less), ``no_parent`` (a reference,
NULL included, that no accepted row has) and ``repeated_key`` (another row with
the same key was accepted instead).

The accepted row of a key is the smallest by an aggregate, and the repeats are
what is left after taking accepted rows away one for one. Both work on rows dealt
out by key, of which a task keeps one per key or distinct row in memory, however often it comes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.sources.tables import materialize, spread_by_key

MAX_LENGTH = 50


def row_fault(texts: tuple[str, ...] = (), amount: str | None = None) -> Column:
    """The first fault a row has by itself, or NULL."""
    fault = F.lit(None).cast("string")
    if amount:
        fault = F.when(F.col(amount) <= 0, "not_positive")
    for text in texts:
        fault = F.when(F.char_length(text) > MAX_LENGTH, "too_long").otherwise(fault)
    return fault


def judge_rows(rows: DataFrame, fault: Column, parents: dict[str, DataFrame]) -> DataFrame:
    """Add ``reason``: the row's own fault, else ``no_parent``, else NULL.

    ``parents`` maps a referring column to the accepted rows whose ``id`` it must match.
    """
    joined, orphan = rows.withColumn("reason", fault), F.lit(False)
    for column, accepted in parents.items():
        found = f"_{column}_found"
        ids = spread_by_key(accepted.select(F.col("id").alias(found)), found).distinct()
        joined = joined.join(ids, F.col(column) == F.col(found), "left")
        orphan = orphan | F.col(found).isNull()
    reason = F.coalesce("reason", F.when(orphan, "no_parent"))
    return joined.select(*rows.columns, reason.alias("reason"))


def accept_one_per_key(rows: DataFrame, key: list[str], nulls_repeat: bool = True) -> DataFrame:
    """The smallest row of each key, comparing columns from the first on.

    With ``nulls_repeat`` false, every row with a NULL in its key is accepted.
    """
    known = F.lit(True)
    if not nulls_repeat:
        for column in key:
            known = known & F.col(column).isNotNull()
    first = rows.where(known).groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(
        F.min(F.struct(*rows.columns)).alias("_row"))
    return first.select("_row.*").unionByName(rows.where(~known))


def split_by_constraints(
    rows: DataFrame, key: list[str], fault: Column, parents: dict[str, DataFrame] | None = None,
    nulls_repeat: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Accepted rows, and rejected rows with their ``reason``; together they are ``rows``."""
    judged = materialize(judge_rows(rows, fault, parents or {}), "judged")
    sound = spread_by_key(judged.where("reason IS NULL").drop("reason"), *key)
    accepted = materialize(accept_one_per_key(sound, key, nulls_repeat), "accepted")
    repeats = sound.exceptAll(spread_by_key(accepted, *key)).withColumn("reason", F.lit("repeated_key"))
    return accepted, judged.where("reason IS NOT NULL").unionByName(repeats)
