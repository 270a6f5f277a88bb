"""Neighbours and sessions in each visitor's event-time sequence.

The obvious plan, a window partitioned by visitor, puts all events of one
visitor on one task.  Shared ids such as ``anonymous`` can hold a large share
of all rows, so that task would dominate the job or run out of memory.

Instead each visitor's sequence is cut into fixed time slices.  The window
runs per (visitor, slice), so a hot visitor spreads over as many tasks as it
has busy slices.  Only the first and last event of each slice cross slice
edges: they form a small boundary table (one row per visitor and slice) on
which a second window finds the neighbouring slice, and one co-partitioned
join stitches the answer back.  The result is exactly the per-visitor window,
whatever the slice width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

SLICE = "_slice"

# Per-visitor event order: time, then reads ('f') before tickets ('i'), then
# the id in binary order.  Identical rows are adjacent in this order.
EVENT_ORDER = ("eventTime", "type", "eid")


def _slice_of(time_col: str, slice_seconds: int) -> Column:
    return F.floor(F.unix_seconds(F.col(time_col)) / F.lit(slice_seconds)).cast("bigint")


def dense_slices(df: DataFrame, most_rows: int, key: str = "uid", time_col: str = "eventTime", slice_seconds: int = 3600) -> DataFrame:
    """Slices with more than ``most_rows`` rows of one key, and the seconds after which to cut them.

    Their number is at most that of all rows divided by ``most_rows``.  One
    second is never cut, as its rows may be tied.
    """
    counts = df.groupBy(key, _slice_of(time_col, slice_seconds).alias(SLICE)).agg(F.count(F.lit(1)).alias("_n"))
    step = F.greatest(F.lit(1), F.floor(F.lit(slice_seconds) * most_rows / F.col("_n"))).cast("bigint")
    return counts.where(F.col("_n") > most_rows).select(key, SLICE, step.alias("_step"))


def with_neighbours(
    df: DataFrame,
    key: str = "uid",
    order: Sequence[str] = EVENT_ORDER,
    carry: Sequence[str] = ("eventTime", "eid", "type"),
    slice_seconds: int = 3600,
    time_col: str = "eventTime",
    nxt: str | None = "next",
    prev: str | None = None,
    keep_slice: bool = False,
    distinct: bool = False,
    most_rows: int | None = None,
) -> DataFrame:
    """Add the next and/or previous row of the same key as struct columns.

    ``nxt``/``prev`` name the new columns (``None`` skips one); each holds the
    ``carry`` columns of the neighbour in ``order``, or null at the ends of the
    key's sequence.  ``order`` must start with ``time_col``.  Rows with a null
    key get neighbours only within their slice and should be filtered first.

    With ``distinct``, rows equal in the key and all ``order`` columns (which
    must then identify a row) are kept once.  Such copies are adjacent in the
    window's order, so they are dropped inside the same (key, slice) window,
    without a shuffle of their own.

    With ``most_rows``, rows are counted first, and slices in which a key has
    more are cut into shorter ones of about that many rows.
    """
    if order[0] != time_col:
        raise ValueError("the order must start with the time column")
    carry = list(carry)
    w = Window.partitionBy(key, SLICE).orderBy(*order)
    d = df.withColumn(SLICE, _slice_of(time_col, slice_seconds))
    if most_rows:
        # a slice is then known by the second in which it starts
        second = F.unix_seconds(F.col(time_col)) - F.col(SLICE) * slice_seconds
        start = F.col(SLICE) * slice_seconds + F.coalesce(second - second % F.col("_step"), F.lit(0))
        d = d.join(dense_slices(df, most_rows, key, time_col, slice_seconds), [key, SLICE], "left").withColumn(SLICE, start).drop("_step")
    if distinct:
        d = _without_copies(d, w, order)
    # Plain columns cross the shuffle; neighbours are read after it.
    d = d.withColumn("_has_nb", F.lead(F.lit(True)).over(w)).withColumn(
        "_has_pb", F.lag(F.lit(True)).over(w)
    )
    if nxt:
        d = d.withColumn("_nb", F.struct(*[F.lead(c).over(w).alias(c) for c in carry]))
    if prev:
        d = d.withColumn("_pb", F.struct(*[F.lag(c).over(w).alias(c) for c in carry]))
    packed = F.struct(*[F.col(c) for c in carry])
    # First and last event of every (key, slice); same partitioning as the
    # window above, so this aggregate needs no exchange of its own.
    edges = d.where(F.col("_has_nb").isNull() | F.col("_has_pb").isNull()).groupBy(key, SLICE).agg(
        F.max(F.when(F.col("_has_pb").isNull(), packed)).alias("_first"),
        F.max(F.when(F.col("_has_nb").isNull(), packed)).alias("_last"),
    )
    ws = Window.partitionBy(key).orderBy(SLICE)
    bridge_cols = [key, SLICE]
    if nxt:
        edges = edges.withColumn("_after", F.lead("_first").over(ws))
        bridge_cols.append("_after")
    if prev:
        edges = edges.withColumn("_before", F.lag("_last").over(ws))
        bridge_cols.append("_before")
    out = d.join(edges.select(*bridge_cols), [key, SLICE], "left")
    if nxt:
        out = out.withColumn(nxt, F.when(F.col("_has_nb"), F.col("_nb")).otherwise(F.col("_after")))
    if prev:
        out = out.withColumn(prev, F.when(F.col("_has_pb"), F.col("_pb")).otherwise(F.col("_before")))
    out = out.drop("_has_nb", "_has_pb", "_nb", "_pb", "_after", "_before")
    return out if keep_slice else out.drop(SLICE)


def next_within(
    df: DataFrame,
    reach_seconds: int,
    key: str = "uid",
    order: Sequence[str] = EVENT_ORDER,
    carry: Sequence[str] = ("eventTime", "eid", "type"),
    slice_seconds: int = 3600,
    time_col: str = "eventTime",
    distinct: bool = False,
) -> DataFrame:
    """Add ``next``, the next row of the same key if it comes within ``reach_seconds``, else null.

    Every slice also gets copies of the rows up to ``reach_seconds`` after it,
    so one window per (key, slice) sees all that can matter and no boundary
    table has to be joined.  In slices narrower than that, copies would
    outnumber the rows; there ``with_neighbours`` looks across the edges.
    With ``distinct``, rows equal in the key and all ``order`` columns are
    kept once.
    """
    seconds = F.unix_seconds(F.col(time_col))
    near = F.unix_seconds(F.col(f"next.{time_col}")) - seconds <= reach_seconds
    if slice_seconds < reach_seconds:
        d = with_neighbours(df, key, order, carry, slice_seconds, time_col, distinct=distinct)
        return d.withColumn("next", F.when(near, F.col("next")))
    own = _slice_of(time_col, slice_seconds)
    earliest = F.floor((seconds - reach_seconds) / F.lit(slice_seconds)).cast("bigint")
    w = Window.partitionBy(key, SLICE).orderBy(*order)
    d = df.withColumn(SLICE, F.explode(F.sequence(earliest, own)))
    if distinct:
        d = _without_copies(d, w, order)
    d = d.withColumn("next", F.struct(*[F.lead(c).over(w).alias(c) for c in carry]))
    return d.where(F.col(SLICE) == own).withColumn("next", F.when(near, F.col("next"))).drop(SLICE)


def _without_copies(df: DataFrame, w: WindowSpec, order: Sequence[str]) -> DataFrame:
    """Rows that differ in ``order`` from the row before them in the window."""
    same = F.lag(F.lit(True)).over(w).isNotNull()
    for c in order:
        same = same & F.lag(F.col(c)).over(w).eqNullSafe(F.col(c))
    return df.withColumn("_copy", same).where(~F.col("_copy")).drop("_copy")


def carry_marker(
    df: DataFrame,
    marker: Column,
    name: str,
    key: str = "uid",
    order: Sequence[str] = EVENT_ORDER,
    time_col: str = "eventTime",
    slice_seconds: int = 3600,
    forward: bool = True,
) -> DataFrame:
    """Give each row the nearest marker of its key, looking back or ahead.

    ``marker`` is a struct column, null on rows that carry none; it must sort
    like the rows (start it with the order columns).  With ``forward`` each
    row gets the latest marker at or before it, otherwise the earliest marker
    at or after it.  Inside a slice this is a running max (or min); across
    slice edges the per-slice extreme is carried over the small boundary
    table, so no task ever holds a whole visitor.
    """
    # Reuse a slice column left by ``with_neighbours(keep_slice=True)``: the
    # rows are then already partitioned by (key, slice) and need no exchange.
    own_slice = SLICE not in df.columns
    d = df.withColumn(SLICE, _slice_of(time_col, slice_seconds)) if own_slice else df
    d = d.withColumn("_mk", marker)
    if forward:
        frame = Window.partitionBy(key, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        within = F.max("_mk").over(frame)
        per_slice, slices = F.max("_mk"), F.asc(SLICE)
        pick = F.max("_edge")
    else:
        # the same running frame over the reversed order; a frame that shrinks would be summed anew for each row
        frame = Window.partitionBy(key, SLICE).orderBy(*(F.desc(c) for c in order)).rowsBetween(Window.unboundedPreceding, 0)
        within = F.min("_mk").over(frame)
        per_slice, slices = F.min("_mk"), F.desc(SLICE)
        pick = F.min("_edge")
    d = d.withColumn("_within", within)
    edges = d.groupBy(key, SLICE).agg(per_slice.alias("_edge"))
    carried = edges.withColumn(
        "_carried", pick.over(Window.partitionBy(key).orderBy(slices).rowsBetween(Window.unboundedPreceding, -1))
    ).select(key, SLICE, "_carried")
    out = (
        d.join(carried, [key, SLICE], "left")
        .withColumn(name, F.coalesce("_within", "_carried"))
        .drop("_mk", "_within", "_carried")
    )
    return out.drop(SLICE) if own_slice else out


def sessions(
    df: DataFrame,
    gap_seconds: int,
    key: str = "uid",
    time_col: str = "eventTime",
    order: Sequence[str] | None = None,
    slice_seconds: int = 3600,
    totals: Sequence[Column] | None = None,
) -> DataFrame:
    """Tag every row with ``session_start``: sessions split at silences.

    A row starts a new session when it is the key's first row or comes more
    than ``gap_seconds`` after the previous row; its session start is the
    latest start at or before it.

    One pass per (key, slice) window finds the starts inside each slice and
    their running maximum.  Whether a slice's first row starts a session, and
    the latest start before the slice, depend only on earlier slices; both
    come from a per-slice summary (first, last and latest inner start), which
    is one row per key and slice, ordered by a small window per key.

    With ``totals``, aggregates of the rows, the result has one row for each
    part of a session that lies in one slice: the key, ``session_start``,
    ``part_end`` (its last time) and these.  Parts are summed up where the
    slice is, so that far fewer rows are sent on and none is sent back.
    """
    order = tuple(order or (time_col,))
    t = F.unix_seconds(F.col(time_col))
    w = Window.partitionBy(key, SLICE).orderBy(*order)
    d = df.withColumn(SLICE, _slice_of(time_col, slice_seconds)).withColumn(
        "_prev_t", F.lag(F.col(time_col)).over(w)
    )
    inner_start = F.col("_prev_t").isNotNull() & (t - F.unix_seconds("_prev_t") > gap_seconds)
    d = d.withColumn("_inner", F.when(inner_start, F.col(time_col))).withColumn(
        "_run", F.max("_inner").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    if totals:
        parts = d.groupBy(key, SLICE, "_run").agg(F.min(time_col).alias("_first"), F.max(time_col).alias("part_end"), *totals)
        by_time = Window.partitionBy(key).orderBy("_first")
        silence = F.unix_seconds("_first") - F.unix_seconds(F.lag("part_end").over(by_time))
        starts = F.when(silence.isNull() | (silence > gap_seconds), F.col("_first"))
        return parts.withColumn("_starts", starts).withColumn(
            "session_start", F.max("_starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
        ).drop(SLICE, "_run", "_first", "_starts")
    summary = d.groupBy(key, SLICE).agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last"), F.max("_inner").alias("_inner_max")
    )
    ws = Window.partitionBy(key).orderBy(SLICE)
    prev_last = F.lag("_last").over(ws)
    summary = summary.withColumn(
        "_first_starts",
        prev_last.isNull() | (F.unix_seconds("_first") - F.unix_seconds(prev_last) > gap_seconds),
    ).withColumn(
        "_slice_latest", F.greatest("_inner_max", F.when(F.col("_first_starts"), F.col("_first")))
    ).withColumn(
        "_before", F.max("_slice_latest").over(ws.rowsBetween(Window.unboundedPreceding, -1))
    )
    bridge = summary.select(key, SLICE, "_first", "_first_starts", "_before")
    return (
        d.join(bridge, [key, SLICE], "left")
        .withColumn(
            "session_start",
            F.greatest("_run", F.when(F.col("_first_starts"), F.col("_first")), "_before"),
        )
        .drop("_prev_t", "_inner", "_run", "_first", "_first_starts", "_before", SLICE)
    )


def running_position(
    df: DataFrame,
    name: str,
    key: str = "uid",
    order: Sequence[str] = ("eventTime",),
    time_col: str = "eventTime",
    slice_seconds: int = 3600,
) -> DataFrame:
    """Add each row's 1-based position in its key's sequence.

    Positions inside a slice come from ``row_number``; the rows of earlier
    slices are counted on the per-slice summary and added, so a key's rows
    are never numbered on one task.
    """
    w = Window.partitionBy(key, SLICE).orderBy(*order)
    d = df.withColumn(SLICE, _slice_of(time_col, slice_seconds)).withColumn("_rn", F.row_number().over(w))
    counts = d.groupBy(key, SLICE).agg(F.count(F.lit(1)).alias("_n"))
    before = counts.withColumn(
        "_before", F.sum("_n").over(Window.partitionBy(key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1))
    ).select(key, SLICE, "_before")
    return (
        d.join(before, [key, SLICE], "left")
        .withColumn(name, (F.col("_rn") + F.coalesce("_before", F.lit(0))).cast("bigint"))
        .drop("_rn", "_before", SLICE)
    )
