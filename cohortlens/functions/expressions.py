"""Column expressions shared by the monitoring jobs.

All are built-in Spark expressions, so they run inside whole-stage code
generation; nothing here calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Session statuses as the platform writes them. Only the two attended values
# earn score; the absent value fills cells that have no event.
LIVE = "EN VIVO"
RECORDING = "GRABACIÓN"
ABSENT = "SIN ASISTENCIA"
ATTENDED = (LIVE, RECORDING)

# Weights of the completion score: attendance share, delivery share, and
# one point block per answered survey.
ATTENDANCE_WEIGHT = 40.0
DELIVERY_WEIGHT = 50.0
SURVEY_WEIGHT = 5.0

# Prefixes of the pending-item names, e.g. "sesion_3", "trabajo_7".
SESSION_PREFIX = "sesion_"
ASSIGNMENT_PREFIX = "trabajo_"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_half_up(count, total) -> Column:
    """``100 * count / total`` rounded half up to one decimal, uncapped.

    Integer arithmetic, ``floor((2000*count + total) / (2*total)) / 10``, so
    exact ties round up whatever their binary representation. Null when the
    count is null or the total is not positive.
    """
    count, total = col(count), col(total)
    scaled = F.floor((count.cast("long") * 2000 + total) / (total.cast("long") * 2))
    return F.when(total > 0, scaled / F.lit(10.0))


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is 0."""
    numerator, denominator = col(numerator), col(denominator)
    return F.when(denominator != 0, numerator.cast("double") / denominator)


def first_row_key(ts, event_id, *payload: str) -> Column:
    """Sort key whose minimum is a cell's first row.

    The first row has the lowest timestamp, then the lowest event id, with
    null timestamps last; the payload columns ride along so that ``F.min``
    over this struct returns the whole first row in one partial-aggregable
    aggregate.
    """
    ts = col(ts)
    fields = [ts.isNull().alias("ts_nulo"), ts.alias("ts"), col(event_id).alias("evento_id")]
    fields += [F.col(p).alias(p) for p in payload]
    return F.struct(*fields)


def is_attended(status: Column) -> Column:
    """True when a session status is exactly one of the attended values."""
    return status.isin(*ATTENDED)


def item_range(total) -> Column:
    """``[1, ..., total]``, empty when the total is 0 or null."""
    total = col(total)
    return F.when(total >= 1, F.sequence(F.lit(1), total)).otherwise(
        F.array().cast("array<int>"))


def session_cells_array(cells_map, total) -> Column:
    """Statuses of sessions 1..total from a map ordinal -> first status."""
    cells_map = col(cells_map)
    return F.transform(item_range(total),
                       lambda i: F.coalesce(cells_map[i], F.lit(ABSENT)))


def assignment_cells_array(delivered, total) -> Column:
    """0/1 flags of assignments 1..total from the array of delivered ordinals."""
    delivered = F.coalesce(col(delivered), F.array().cast("array<int>"))
    flags = F.map_from_arrays(delivered, F.array_repeat(F.lit(1).cast("tinyint"),
                                                        F.size(delivered)))
    return F.transform(item_range(total),
                       lambda j: F.coalesce(flags[j], F.lit(0).cast("tinyint")))


def before_cutoff(ts, cutoff) -> Column:
    """Rows strictly before midnight at the start of the cutoff date.

    A null timestamp is never before the cutoff, so it is dropped too.
    """
    return col(ts) < F.lit(f"{cutoff.isoformat()} 00:00:00").cast("timestamp_ntz")


def item_names(ordinals, prefix: str) -> Column:
    """``[prefix + i for i in ordinals]`` with built-in array functions only.

    The ordinals are joined into one text and split again
    (``"sesion_" + "1,sesion_3"`` -> ``["sesion_1", "sesion_3"]``), which
    stays inside generated code instead of evaluating a lambda per element.
    """
    ordinals = col(ordinals)
    joined = F.concat(F.lit(prefix),
                      F.array_join(ordinals.cast("array<string>"), "," + prefix))
    return F.when(F.size(ordinals) > 0, F.split(joined, ",")).otherwise(
        F.array().cast("array<string>"))


def ordinals_within(ordinals, total) -> Column:
    """The ordinals (sorted, >= 1) that are at most ``total``."""
    return F.filter(col(ordinals), lambda i: i <= col(total))
