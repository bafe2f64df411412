"""Exact best single split by Gini gain, searched over every slot and value.

Candidate thresholds lie halfway between consecutive distinct values of a
slot, so the search needs, for each slot, running counts in value order.
A window over a whole slot would put every distinct value of that slot in
one task; instead the values of each slot are cut into ranges by
approximate quantiles, each range is summed on its own, and a small table
of range totals supplies each range's starting offsets (a distributed
prefix sum).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinlens.sources.storage import stored

RANGES_PER_SLOT = 64


def running_counts(
    cells: DataFrame, group: str, order: str, sums: tuple[str, ...], ranges: int = RANGES_PER_SLOT
) -> DataFrame:
    """Add, per ``group`` in ``order`` order, inclusive running totals of ``sums``
    (as ``cum_<name>``) and the next ``order`` value (``next_<order>``).

    ``cells`` must have one row per (group, order) value.
    """
    probs = [i / ranges for i in range(1, ranges)]
    # Quantiles can come out differently when they are computed again, but both uses
    # below need the same ranges.  So they are stored: ``ranges - 1`` cut points for each
    # group, which is small enough to broadcast.
    cuts = stored(cells.groupBy(group).agg(F.percentile_approx(order, probs, 10000).alias("_cuts")), "range-cuts")
    bucketed = cells.join(F.broadcast(cuts), group).withColumn(
        "_range", F.size(F.filter(F.col("_cuts"), lambda c: c < F.col(order)))
    ).drop("_cuts")
    totals = bucketed.groupBy(group, "_range").agg(
        *[F.sum(s).alias(f"_tot_{s}") for s in sums], F.min(order).alias("_first")
    )
    by_range = Window.partitionBy(group).orderBy("_range")
    offsets = totals.select(
        group,
        "_range",
        *[
            F.coalesce(
                F.sum(f"_tot_{s}").over(by_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias(f"_off_{s}")
            for s in sums
        ],
        F.lead("_first").over(by_range).alias("_next_first"),
    )
    # At most ``ranges`` rows per group.
    within = Window.partitionBy(group, "_range").orderBy(order)
    running = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        bucketed.join(F.broadcast(offsets), [group, "_range"])
        .select(
            "*",
            *[(F.col(f"_off_{s}") + F.sum(s).over(running)).alias(f"cum_{s}") for s in sums],
            F.coalesce(F.lead(order).over(within), F.col("_next_first")).alias(f"next_{order}"),
        )
        .drop("_range", "_next_first", *[f"_off_{s}" for s in sums])
    )


def best_gini_split(rows: DataFrame, features: str, positive: Column) -> DataFrame:
    """One row: slot, threshold, gain, left/right rows and positives.

    ``rows`` holds an array<double> ``features`` column; ``positive`` is a
    boolean Column marking class '1'.  Ties go to the lower slot, then the
    lower threshold.
    """
    cells = (
        rows.select(F.posexplode_outer(features).alias("slot", "value"), positive.cast("long").alias("y"))
        .where(F.col("slot").isNotNull())
        .groupBy("slot", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("pos"))
    ).persist()
    # Every row has a value in slot 0, so that slot's cells count all rows.
    overall = cells.where(F.col("slot") == 0).agg(F.sum("n").alias("n"), F.sum("pos").alias("pos")).first()
    n_all, pos_all = int(overall["n"] or 0), int(overall["pos"] or 0)
    if n_all == 0:
        cells.unpersist()
        return rows.sparkSession.createDataFrame(
            [],
            "slot int, threshold double, gain double, left_rows bigint, left_positives bigint,"
            " right_rows bigint, right_positives bigint",
        )
    scanned = running_counts(cells, "slot", "value", ("n", "pos")).where(F.col("next_value").isNotNull())
    nl, pl = F.col("cum_n"), F.col("cum_pos")
    nr, pr = F.lit(n_all) - nl, F.lit(pos_all) - pl
    # With two classes the gain is 2 / n^2 times this quotient of whole numbers.
    # Equal gains give the same quotient, so ties are seen as ties.
    excess = pl.cast("double") * n_all - nl.cast("double") * pos_all
    quotient = excess * excess / (nl.cast("double") * nr.cast("double"))
    candidates = scanned.select(
        F.col("slot").cast("int").alias("slot"),
        ((F.col("value") + F.col("next_value")) / 2.0).alias("threshold"),
        (quotient * 2.0 / (float(n_all) * n_all)).alias("gain"),
        nl.cast("long").alias("left_rows"),
        pl.cast("long").alias("left_positives"),
        nr.cast("long").alias("right_rows"),
        pr.cast("long").alias("right_positives"),
        quotient.alias("_quotient"),
    )
    best = candidates.agg(
        F.min_by(
            F.struct(*[c for c in candidates.columns if c != "_quotient"]),
            F.struct(-F.col("_quotient"), F.col("slot"), F.col("threshold")),
        ).alias("b")
    )
    # The answer is one row: compute it now and release the cached cells.
    result = best.select("b.*").where(F.col("slot").isNotNull())
    rows_out = result.collect()
    cells.unpersist()
    return rows.sparkSession.createDataFrame(rows_out, result.schema)
