"""Vector-pair text lines: comma-separated fields, two-space-separated vectors.

Each line is classified as a header (any field exactly equal to the file's
marker), accepted, or rejected with the first reason it fails, checked in
this order: wrong field count, a piece that is not a decimal number, a
non-finite number, a vector whose width differs from the expected width W.
W defaults to the most common vec1 width among the file's data lines.
Nothing is fatal: rejected lines are kept for a quarantine table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinlens.functions.vectors import has_bad_number, has_non_finite, to_doubles, vector_pieces


@dataclass(frozen=True)
class LineLayout:
    fields: tuple[str, ...]
    header_marker: str
    vectors: tuple[str, ...] = ("vec1", "vec2")

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(f for f in self.fields if f not in self.vectors)


TRAIN_LINES = LineLayout(("id", "key2", "key3", "key4", "vec1", "vec2", "label"), "id")
SCORE_LINES = LineLayout(("test_id", "key2", "vec1", "vec2"), "test_id")
TRAIN_SHORT = LineLayout(("id", "key2", "key3", "vec1", "vec2", "label"), "id")
SCORE_SHORT = LineLayout(("test_id", "vec1", "vec2"), "test_id")

LAYOUTS = {
    "vector_train_lines": TRAIN_LINES,
    "vector_score_lines": SCORE_LINES,
    "vector_train_short": TRAIN_SHORT,
    "vector_score_short": SCORE_SHORT,
}


def _split_lines(lines: DataFrame, layout: LineLayout) -> DataFrame:
    fields = F.split(F.col("line"), ",", -1)
    out = lines.select(
        "line_id",
        "line",
        F.array_contains(fields, layout.header_marker).alias("_header"),
        (F.size(fields) == len(layout.fields)).alias("_count_ok"),
        *[F.get(fields, i).alias(name) for i, name in enumerate(layout.fields)],
    )
    for v in layout.vectors:
        out = out.withColumn(f"_{v}", vector_pieces(F.col(v)))
    return out


def most_common_width(lines: DataFrame, layout: LineLayout) -> int | None:
    """Most common vec1 width among data lines (not headers, right field count)."""
    split = _split_lines(lines, layout)
    row = (
        split.where(~F.col("_header") & F.col("_count_ok"))
        .groupBy(F.size(f"_{layout.vectors[0]}").alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("w").asc())
        .first()
    )
    return None if row is None else int(row["w"])


def classify_lines(lines: DataFrame, layout: LineLayout, width: int | None = None) -> DataFrame:
    """All lines with status ('header', 'accepted', 'rejected'), reason and typed fields."""
    if width is None:
        width = most_common_width(lines, layout)
    w = F.lit(-1 if width is None else width)
    split = _split_lines(lines, layout)
    pieces = [F.col(f"_{v}") for v in layout.vectors]
    bad = F.lit(False)
    non_finite = F.lit(False)
    wrong_width = F.lit(False)
    for p in pieces:
        bad = bad | has_bad_number(p)
        non_finite = non_finite | has_non_finite(p)
        wrong_width = wrong_width | (F.size(p) != w)
    reason = (
        F.when(~F.col("_count_ok"), "field_count")
        .when(bad, "bad_number")
        .when(non_finite, "not_finite")
        .when(wrong_width, "width")
    )
    status = F.when(F.col("_header"), "header").when(reason.isNull(), "accepted").otherwise("rejected")
    # Vectors are typed only for accepted lines, so no later step, in any
    # order the optimizer picks, meets a piece that failed to parse.
    accepted = ~F.col("_header") & reason.isNull()
    return split.select(
        "line_id",
        "line",
        status.alias("status"),
        F.when(~F.col("_header"), reason).alias("reason"),
        *[
            (F.when(accepted, to_doubles(F.col(f"_{f}"))) if f in layout.vectors else F.col(f)).alias(f)
            for f in layout.fields
        ],
    )


def accepted_lines(lines: DataFrame, layout: LineLayout, width: int | None = None) -> DataFrame:
    return (
        classify_lines(lines, layout, width)
        .where(F.col("status") == "accepted")
        .select("line_id", *layout.fields)
    )


def rejected_lines(lines: DataFrame, layout: LineLayout, width: int | None = None) -> DataFrame:
    return (
        classify_lines(lines, layout, width)
        .where(F.col("status") == "rejected")
        .select("line_id", "line", "reason")
    )


def read_vector_lines(spark, path: str, layout: LineLayout, width: int | None = None) -> DataFrame:
    """Parse vector-pair text files directly: accepted lines with typed fields."""
    from twinlens.sources.lines import read_lines

    return accepted_lines(read_lines(spark, path), layout, width)
