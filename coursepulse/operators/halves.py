"""Split each customer's rows into an earlier and a later half without a per-customer sort.

A customer's rows are ordered by (date ascending, NULL last; id ascending) and
the first floor(n / 2) of them are the early half. Sorting all rows of a
customer in one task breaks down when one account (a shared team login, say)
holds a large share of a table, so the split is found in two steps:

1. Count rows per (customer, date). A window over these daily counts, at most one
   row per calendar day of a customer, tells for each day whether it lies wholly
   in the early half, wholly in the late half, or straddles the boundary, and in
   the last case how many of its rows are early.
2. Only the rows of the one straddling day per customer are ranked by id, through
   the range-partitioned positions of :mod:`coursepulse.operators.ranking`. They
   spread even a single day of an automated account over many tasks.

The classified days are written to the reliable checkpoint folder once, so the
window over them runs a single time.

:func:`half_points` keeps only where each customer's halves meet, for any number of
dates at once: one row per customer and date, however many days lie behind it.

Few customers need this. :func:`busy_groups` names those that hold a notable share of
the rows; :func:`half_sums` halves all others with one shuffle and a plain sort of their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.operators.ranking import GROUP_SIZE, POSITION, positions_within
from coursepulse.session import checkpoint_root

EARLY = "early"
LATE = "late"
SPLIT = "split"
KIND = "_kind"
EARLY_ROWS = "_m"


#: A group is busy if it holds more than one in this many rows.
BUSY_SHARE = 1000


def busy_groups(rows: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` held by more than one in ``BUSY_SHARE`` rows: at most so many.

    One pass with bounded memory, which tracks ten times as many values. That misses none
    of them; its estimates may add a value just below the share.
    """
    top = rows.agg(F.expr(f"approx_top_k({column}, {BUSY_SHARE}, {10 * BUSY_SHARE})").alias("_top"), F.count(column).alias("_all"))
    return top.select("_all", F.inline("_top")).where(F.col("count") * BUSY_SHARE > F.col("_all")).select(F.col("item").alias(column))


def half_sums(rows: DataFrame, group_cols: Sequence[str], date_col: str, id_col: str, value_col: str,
              dates: Sequence[Column] = (), date_name: str = "") -> DataFrame:
    """``early_sum, early_cnt, late_sum, late_cnt`` of ``value_col`` per group, or per group and date in ``dates``.

    All rows of a group are sorted in one task. With ``dates``, a group is halved anew for
    each of them from its rows up to that date.
    """
    # Ids often begin alike, so rows are told apart by a hash of the group before its id is compared.
    keys = ["_hash", *group_cols]
    order = Window.partitionBy(*keys).orderBy(F.col(date_col).asc_nulls_last(), F.col(id_col).asc_nulls_first())
    group = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seen = [F.col(date_col) <= d for d in dates] or [F.lit(True)]
    ranked = rows.repartition(*group_cols).withColumn("_hash", F.xxhash64(*group_cols)).select(
        *keys, date_col, value_col, F.row_number().over(order).alias("_rank"),
        *[F.count_if(s).over(group).alias(f"_n{i}") for i, s in enumerate(seen)])
    halves = []
    for i, s in enumerate(seen):
        early = F.col("_rank") * 2 <= F.col(f"_n{i}")
        parts = {"early": F.when(s & early, F.col(value_col)), "late": F.when(s & ~early, F.col(value_col))}
        halves.append(F.struct(
            *[d.alias(date_name) for d in dates[i:i + 1]], F.max(f"_n{i}").alias("_n"),
            *[f(part).alias(f"{half}_{name}") for half, part in parts.items()
              for name, f in (("sum", lambda v: F.coalesce(F.sum(v), F.lit(0))), ("cnt", F.count))]))
    return ranked.groupBy(*keys).agg(F.array(*halves).alias("_halves")).select(
        *group_cols, F.inline("_halves")).where("_n > 0").drop("_n")


def classify_days(daily: DataFrame, group_cols: Sequence[str], date_col: str,
                  count_col: str) -> DataFrame:
    """Label each (group, date) row of ``daily`` early, late or split.

    ``_m`` is the number of the day's rows that belong to the early half.
    """
    order = Window.partitionBy(*group_cols).orderBy(F.col(date_col).asc_nulls_last())
    before = F.coalesce(
        F.sum(count_col).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum(count_col).over(Window.partitionBy(*group_cols))
    with_pos = daily.select("*", before.alias("_before"), F.floor(total / 2).alias("_half"))
    kind = (F.when(F.col("_before") + F.col(count_col) <= F.col("_half"), F.lit(EARLY))
             .when(F.col("_before") >= F.col("_half"), F.lit(LATE))
             .otherwise(F.lit(SPLIT)))
    classified = with_pos.select(*daily.columns, kind.alias(KIND),
                                 (F.col("_half") - F.col("_before")).alias(EARLY_ROWS))
    checkpoint_root(daily.sparkSession)
    return classified.checkpoint(eager=True)


def half_points(daily: DataFrame, group_cols: Sequence[str], date_col: str, count_col: str,
                sum_cols: Sequence[str] = (), dates: Column | None = None, date_name: str = "") -> DataFrame:
    """Where the halves of each group meet: one row per group, or per group and date in ``dates``.

    Days up to ``_until`` are early. If ``_m`` is above 0, ``date_col`` holds the
    straddling day, whose first ``_m`` rows are early too; all other days are late.
    ``early_<column>`` and ``late_<column>`` sum each of ``sum_cols`` over the whole days of
    a half. With ``dates``, a group is halved anew for each of them, named ``date_name``, from
    its days up to that date. Days are read once: their running totals, at most one per
    calendar day, answer for every date.
    """
    order = Window.partitionBy(*group_cols).orderBy(F.col(date_col).asc_nulls_last())
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.select(*group_cols, F.struct(
        F.sum(count_col).over(upto).alias("n"), F.col(date_col).alias("day"),
        *[F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in sum_cols]).alias("_day"))
    seen = running.groupBy(*group_cols).agg(F.array_sort(F.collect_list("_day")).alias("_days"))
    keys = list(group_cols)
    if dates is not None:
        keys.append(date_name)
        seen = seen.select("*", F.explode(dates).alias(date_name)).withColumn(
            "_days", F.filter("_days", lambda d: d["day"] <= F.col(date_name))).where(F.size("_days") > 0)
    halved = seen.select(*keys, "_days", F.element_at("_days", -1).alias("_last"))
    halved = halved.select("*", F.size(F.filter("_days", lambda d: d["n"] * 2 <= F.col("_last.n"))).alias("_k"))
    met = halved.select(*keys, "_last", F.get("_days", F.col("_k") - 1).alias("_before"), F.get("_days", F.col("_k")).alias("_mid"))
    before = F.coalesce(F.col("_before.n"), F.lit(0))
    met = met.select("*", (F.floor(F.col("_last.n") / 2) - before).alias(EARLY_ROWS))

    def early(c: str) -> Column:
        return F.coalesce(F.col(f"_before.{c}"), F.lit(0))

    return met.select(
        *keys, F.col("_before.day").alias("_until"), F.when(F.col(EARLY_ROWS) > 0, F.col("_mid.day")).alias(date_col), EARLY_ROWS,
        *[early(c).alias(f"early_{c}") for c in sum_cols],
        *[(F.col(f"_last.{c}") - F.when(F.col(EARLY_ROWS) > 0, F.col(f"_mid.{c}")).otherwise(early(c))).alias(f"late_{c}")
          for c in sum_cols])


def flag_split_rows(rows: DataFrame, days: DataFrame, group_cols: Sequence[str],
                    date_col: str, id_col: str,
                    join_keys: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``rows`` on split days with a boolean ``_early``.

    Within a split day the first ``_m`` rows by ``id_col`` are early. Rows sharing
    an id are identical copies, so which copy ranks first does not matter.
    ``join_keys`` (default: all group columns and the date) are the columns
    ``rows`` is matched on; group columns missing from ``rows`` come from ``days``.
    """
    keys = list(group_cols) + [date_col]
    renamed = [f"_s{i}" for i in range(len(keys))]
    matched = list(join_keys) if join_keys is not None else keys
    split = days.where(F.col(KIND) == SPLIT).select(
        *[F.col(c).alias(n) for c, n in zip(keys, renamed)], EARLY_ROWS)
    cond = [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(keys, renamed) if c in matched]
    carried = [F.col(n).alias(c) for c, n in zip(keys, renamed) if c not in rows.columns]
    on_days = rows.join(split, cond, "inner").select(*rows.columns, *carried, EARLY_ROWS)
    ranked = positions_within(on_days, keys, [F.col(id_col).asc_nulls_first()])
    return ranked.withColumn("_early", F.col(POSITION) < F.col(EARLY_ROWS)).drop(POSITION, GROUP_SIZE)
