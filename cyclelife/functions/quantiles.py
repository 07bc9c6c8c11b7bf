"""Exact, linearly interpolated quantiles that scale past one task's memory.

Spark's exact ``percentile`` keeps every distinct value of a group in one buffer, which fails
on billions of samples. Here each wanted rank is first bracketed with ``percentile_approx``, then
one pass counts the values below each bracket and gathers only the few values inside it, so
the exact order statistics are picked from a list of about ``8 / accuracy`` of the group. A
bracket that misses its rank (the sketch's error bound makes that rare) is redone with Spark's
exact percentile for the affected groups only, so the answer is always exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelife.session import materialize

DEFAULT_ACCURACY = 100_000
# Most values gathered per bracket; the sketch accuracy is chosen so that a bracket of
# +-4/accuracy around a rank holds about this many values at most.
MAX_BRACKET_VALUES = 1 << 20


def bracket_accuracy(rows: int) -> int:
    """Sketch accuracy for a column of ``rows`` values: coarse (cheap) for small inputs, fine
    enough for large ones that the exact selection step stays within one task's memory."""
    return int(min(1_000_000, max(1_000, math.ceil(8 * rows / MAX_BRACKET_VALUES))))


def _interp(low: Column, at_low: Column, between: Column, high: Column, k: Column, frac: Column) -> Column:
    """Interpolate at rank ``k`` of a bracket: ``low`` repeated ``at_low`` times, then the sorted
    values ``between``, then ``high``."""

    def value(rank: Column) -> Column:
        inner = F.try_element_at(between, (rank - at_low + 1).cast("int"))
        return F.when(rank < at_low, low).when(rank - at_low < F.size(between), inner).otherwise(high)

    return F.when(frac == 0, value(k)).otherwise(value(k) + (value(k + 1) - value(k)) * frac)


def _narrow_brackets(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    counts: list[int],
    lows: dict,
    highs: dict,
    accuracy: int,
    max_values: int,
) -> tuple[dict, dict]:
    """Shrink whole-table brackets until each has at most ``max_values`` values between its ends.

    Each round counts the values below and inside every bracket (one aggregate), then sketches
    only the values inside the brackets that are still too wide, at the wanted rank relative to
    the bracket (a second aggregate). Repeats of the two ends are only counted, so a bracket
    between two heavily repeated values is narrow enough. Brackets that no longer move end it.
    """
    eps = 4.0 / accuracy
    while True:
        aggs = []
        for (j, i), lo in lows.items():
            if lo is None:
                continue
            v = F.col(cols[j]).cast("double")
            hi = highs[(j, i)]
            aggs += [
                F.count_if(v < F.lit(lo)).alias(f"b{j}_{i}"),
                F.count_if((v >= F.lit(lo)) & (v <= F.lit(hi))).alias(f"m{j}_{i}"),
                F.count_if((v > F.lit(lo)) & (v < F.lit(hi))).alias(f"w{j}_{i}"),
            ]
        if not aggs:
            return lows, highs
        c = df.agg(*aggs).first()
        wide = {
            key: (c[f"b{key[0]}_{key[1]}"], c[f"m{key[0]}_{key[1]}"])
            for key, lo in lows.items()
            if lo is not None and lo != highs[key] and c[f"w{key[0]}_{key[1]}"] > max_values
        }
        if not wide:
            return lows, highs
        sketches = []
        for (j, i), (below, inside) in wide.items():
            v = F.col(cols[j]).cast("double")
            local = math.floor(probs[i] * (counts[j] - 1)) - below
            lo_p = max(0.0, local / (inside - 1) - eps)
            hi_p = min(1.0, (local + 1) / (inside - 1) + eps)
            in_br = (v >= F.lit(lows[(j, i)])) & (v <= F.lit(highs[(j, i)]))
            sketches.append(F.percentile_approx(F.when(in_br, v), [lo_p, hi_p], accuracy).alias(f"s{j}_{i}"))
        r = df.agg(*sketches).first()
        moved = False
        for key in wide:
            new_lo, new_hi = r[f"s{key[0]}_{key[1]}"]
            moved = moved or (new_lo, new_hi) != (lows[key], highs[key])
            lows[key], highs[key] = new_lo, new_hi
        if not moved:
            return lows, highs


def column_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    accuracy: int | None = None,
    extra_aggs: Sequence[Column] = (),
    max_bracket_values: int = MAX_BRACKET_VALUES,
) -> DataFrame:
    """Exact quantiles of several columns at once, in wide form.

    Per group (or once for the whole table), returns the group columns, ``_n{j}`` (non-NULL
    count of column j), the ``extra_aggs`` and ``_q{j}_{i}`` (the quantile of column j at
    ``probs[i]``, interpolated at position p * (n - 1)).

    Two passes over ``df`` and no unpivot: the first aggregates counts and approximate
    brackets of every column; the second computes ``extra_aggs``, counts the values below each
    bracket and gathers the few inside it. Without groups the brackets are literals; with
    groups (few by construction, such as folds) the one-row-per-group bracket table is
    broadcast. By default the sketch accuracy follows the row count (``bracket_accuracy``).
    For a whole table so large that even the finest sketch leaves more than
    ``max_bracket_values`` values in a bracket, the brackets are first narrowed
    (``_narrow_brackets``); repeats of a bracket's ends are
    counted, not gathered.
    """
    g = list(group_cols)
    cols = list(cols)
    np_ = len(probs)
    rows = None
    if accuracy is None:
        rows = df.count()
        accuracy = bracket_accuracy(rows)
    eps = 4.0 / accuracy
    lows = [max(0.0, p - eps) for p in probs]
    highs = [min(1.0, p + eps) for p in probs]
    counts = [f"_n{j}" for j in range(len(cols))]
    first = df.groupBy(*g).agg(
        *[F.count(c).alias(f"_n{j}") for j, c in enumerate(cols)],
        *[F.percentile_approx(F.col(c).cast("double"), lows + highs, accuracy).alias(f"_br{j}") for j, c in enumerate(cols)],
    )
    if g:
        # One group column is a fold; of several, there may be too many groups to broadcast.
        source = df.join(F.broadcast(first) if len(g) == 1 else first, g)

        def bound(j, k):
            return F.col(f"_br{j}")[k]

        def count_of(j):
            return F.col(f"_n{j}")
    else:
        row = first.first()
        source = df
        lows = {(j, i): (row[f"_br{j}"][i] if row[f"_br{j}"] is not None else None) for j in range(len(cols)) for i in range(np_)}
        highs = {(j, i): (row[f"_br{j}"][np_ + i] if row[f"_br{j}"] is not None else None) for j in range(len(cols)) for i in range(np_)}
        counts_v = [int(row[f"_n{j}"]) for j in range(len(cols))]
        if 8 * max(counts_v, default=0) / accuracy > max_bracket_values:
            lows, highs = _narrow_brackets(df, cols, probs, counts_v, lows, highs, accuracy, max_bracket_values)

        def bound(j, k):
            key = (j, k) if k < np_ else (j, k - np_)
            val = lows[key] if k < np_ else highs[key]
            return F.lit(None).cast("double") if val is None else F.lit(float(val))

        def count_of(j):
            return F.lit(counts_v[j]).cast("bigint")

    aggs = []
    for j, c in enumerate(cols):
        v = F.col(c).cast("double")
        for i in range(np_):
            lo, hi = bound(j, i), bound(j, np_ + i)
            inside = (v >= lo) & (v <= hi)
            # Repeats of the ends are counted, so a heavily repeated value is never gathered.
            gathered = F.collect_list(F.when((v > lo) & (v < hi), v))
            aggs += [
                F.count_if(v < lo).alias(f"_below{j}_{i}"),
                F.count_if(inside).alias(f"_inside{j}_{i}"),
                F.count_if(v == lo).alias(f"_atlow{j}_{i}"),
                F.min(lo).alias(f"_low{j}_{i}"),
                F.min(hi).alias(f"_high{j}_{i}"),
                gathered.alias(f"_vals{j}_{i}"),
            ]
    if g:
        second = source.groupBy(*g, *counts).agg(*extra_aggs, *aggs)
    else:
        second = source.agg(*extra_aggs, *aggs).select(
            *[count_of(j).alias(f"_n{j}") for j in range(len(cols))], "*"
        )
    extra_names = [c for c in second.columns if c not in set(g) | set(counts) and not c.startswith(("_below", "_inside", "_atlow", "_low", "_high", "_vals"))]
    outs, misses = [], []
    for j in range(len(cols)):
        n = F.col(f"_n{j}")
        for i, p in enumerate(probs):
            pos = F.lit(float(p)) * (n - 1)
            k = F.floor(pos).cast("bigint")
            frac = pos - k
            local = k - F.col(f"_below{j}_{i}")
            ok = (local >= 0) & (local + F.when(frac > 0, 1).otherwise(0) < F.col(f"_inside{j}_{i}"))
            misses.append((n > 0) & ~ok)
            low, high, at_low = (F.col(f"{c}{j}_{i}") for c in ("_low", "_high", "_atlow"))
            picked = _interp(low, at_low, F.array_sort(F.col(f"_vals{j}_{i}")), high, local, frac)
            outs.append(F.when(ok, picked).alias(f"_q{j}_{i}"))
    miss = misses[0]
    for m in misses[1:]:
        miss = miss | m
    result = materialize(second.select(*g, *counts, *extra_names, *outs, miss.alias("_miss")))
    if result.where(F.col("_miss")).limit(1).count() == 0:
        return result.drop("_miss")
    # A bracket missed its rank: recompute the affected groups with exact percentiles.
    exact = [
        F.percentile(F.col(c).cast("double"), float(p)).alias(f"_q{j}_{i}")
        for j, c in enumerate(cols)
        for i, p in enumerate(probs)
    ]
    if not g:
        return df.agg(*[F.count(c).alias(f"_n{j}") for j, c in enumerate(cols)], *extra_aggs, *exact)
    bad = result.where(F.col("_miss")).select(*g)
    redo = df.join(F.broadcast(bad) if len(g) == 1 else bad, g).groupBy(*g).agg(*exact)
    qnames = [f"_q{j}_{i}" for j in range(len(cols)) for i in range(np_)]
    fixed = result.where(F.col("_miss")).drop(*qnames, "_miss").join(redo, g)
    return result.where(~F.col("_miss")).drop("_miss").unionByName(fixed)
