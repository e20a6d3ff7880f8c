"""Deterministic sampling of users and rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from shelfwise.functions.draws import uniform


def in_user_sample(percent: float, seed: int) -> Column:
    """Return whether the row's user is sampled. For a given seed, each sample is a subset of every larger one."""
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie between 0 and 100, not {percent}")
    user_id = col("user_id")
    return user_id.isNotNull() & (
        uniform("sample", seed, user_id.cast("bigint")) < percent / 100
    )


def sample_users(log: DataFrame, percent: float, seed: int) -> DataFrame:
    """Return all rows for a percentage of the users. This is a filter on the scan and needs no shuffle."""
    return log.filter(in_user_sample(percent, seed))


def smallest_sample_percent(percents: Sequence[int], seed: int) -> Column:
    """Return the smallest of ``percents`` whose sample includes the row's user, or 100 if none does."""
    cases = [
        when(in_user_sample(percent, seed), percent) for percent in sorted(percents)
    ]
    return coalesce(*cases, lit(100))


def sample_exact_size(df: DataFrame, key_col: str, size: int, seed: int) -> DataFrame:
    """Uniformly sample exactly ``size`` rows with distinct keys, or return all rows if there are at most ``size``.

    Selects the rows with the lowest random priorities. Only about ``size`` rows are sorted to find the cutoff.
    """
    n_rows = df.count()
    if n_rows <= size:
        return df
    priority = uniform("exact sample", seed, key_col)
    priorities = df.select(priority.alias("draw"), col(key_col).alias("key"))
    fraction = (size + 6 * math.sqrt(size) + 10) / n_rows
    while True:
        sampled = (
            priorities.filter(col("draw") < fraction).orderBy("draw", "key").limit(size)
        )
        n_sampled, cutoff = sampled.agg(
            count("*"), F.max(struct("draw", "key"))
        ).first()
        if n_sampled == size:
            break
        fraction *= 2
    if cutoff is None:
        return df.limit(0)
    return df.filter(
        (priority < cutoff.draw)
        | ((priority == cutoff.draw) & (col(key_col) <= cutoff.key))
    )
