"""The per-track age and gender vote estimate, as array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _count_in(xs: Column, x: Column) -> Column:
    return F.size(F.filter(xs, lambda y: y == x))


def mode_first(xs: Column) -> Column:
    """Most frequent element; ties go to the one seen first."""
    return F.array_max(F.transform(xs, lambda x, i: F.struct(
        _count_in(xs, x).alias("c"), (-i).alias("ni"), x.alias("v"))))["v"]


def _damped(a: Column, c: Column) -> Column:
    return a * (1 - F.abs(c - a) / 100.0)


def age_estimate(ages: Column) -> Column:
    """Age estimate from the window's ages so far (1 to 5 votes, in order).

    1, 2 or 4 votes: the most frequent age.  5 votes counted 2-2-1:
    c = the mean of the two repeated ages rounded half to even, and the
    estimate is (2c + d(single, c)) / 3.  Otherwise c is the most frequent
    age if any repeats, else the median, and the estimate is the mean of
    d(a, c) = a * (1 - |c - a| / 100).
    """
    n = F.size(ages)
    mode = mode_first(ages)
    any_rep = F.exists(ages, lambda a: _count_in(ages, a) > 1)
    median = F.get(F.array_sort(ages), F.floor((n - 1) / 2).cast("int"))
    c = F.when(any_rep, mode).otherwise(median)
    dmean = F.aggregate(ages, F.lit(0.0),
                        lambda acc, a: acc + _damped(a, c)) / n
    pairs = F.filter(ages, lambda a: _count_in(ages, a) == 2)
    reps = F.array_distinct(pairs)
    is221 = (n == 5) & (F.size(pairs) == 4)
    c221 = F.bround((F.get(reps, 0) + F.get(reps, 1)) / 2.0, 0)
    single = F.get(F.filter(ages, lambda a: _count_in(ages, a) == 1), 0)
    return (F.when(n.isin(1, 2, 4), mode.cast("double"))
            .when(is221, (2 * c221 + _damped(single, c221)) / 3.0)
            .otherwise(dmean))
