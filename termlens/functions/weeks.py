"""Sets of week numbers stored as bitmasks.

A *mask* is a bigint in which bit ``w`` represents week ``w``. Masks merge with ``bit_or``, so tracking the distinct
weeks of any number of rows takes eight bytes and no extra shuffle.

A *week set* also supports week numbers outside the calendar range. It is a struct of a mask and ``strays``, an
array of the distinct out-of-range values.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    collect_set,
    flatten,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    when,
    zip_with,
)

from termlens.functions.numeric import single_bit
from termlens.functions.windows import over

FIRST_WEEK, LAST_WEEK = 1, 53
_ALL_WEEKS_MASK = (1 << (LAST_WEEK + 1)) - (1 << FIRST_WEEK)


def is_calendar_week(week: Column) -> Column:
    """Return whether ``week`` is a valid calendar week number."""
    return week.between(FIRST_WEEK, LAST_WEEK)


def calendar_weeks() -> Column:
    """Return an array of all calendar week numbers."""
    return sequence(lit(FIRST_WEEK), lit(LAST_WEEK))


def week_mask(week: Column, condition: Column | None = None) -> Column:
    """Aggregate a group's calendar weeks into a mask, optionally filtering rows by ``condition``."""
    is_included = (
        is_calendar_week(week)
        if condition is None
        else is_calendar_week(week) & condition
    )
    return bit_or(when(is_included, single_bit(week)).otherwise(0))


def invert_week_mask(mask: Column) -> Column:
    """Return a mask of the calendar weeks missing from ``mask``."""
    return mask.bitwiseXOR(_ALL_WEEKS_MASK)


def count_weeks_after(mask: Column, week: Column) -> Column:
    """Count the weeks in ``mask`` that come after ``week``."""
    return bit_count(call_function("shiftright", mask, week + 1))


def count_week_runs(mask: Column) -> Column:
    """Count the runs of consecutive weeks in ``mask``."""
    return bit_count(_clear_bits(mask, shiftleft(mask, 1)))


def get_week_runs(mask: Column) -> Column:
    """Return the runs of consecutive weeks in ``mask``, in order, as structs of ``from_week`` and ``to_week``."""
    starts = _mask_to_weeks(_clear_bits(mask, shiftleft(mask, 1)))
    ends = _mask_to_weeks(_clear_bits(mask, shiftright(mask, 1)))
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("from_week"), end.alias("to_week")),
    )


def _clear_bits(mask: Column, bits: Column) -> Column:
    return mask.bitwiseAND(bitwise_not(bits))


def _mask_to_weeks(mask: Column) -> Column:
    return F.filter(calendar_weeks(), lambda week: bit_get(mask, week) == 1)


def week_set(mask: Column, out_of_range_week: Column) -> Column:
    """Build a week set from ``mask``, including ``out_of_range_week`` unless it is null."""
    out_of_range_weeks = when(
        out_of_range_week.isNotNull(), array(out_of_range_week)
    ).otherwise(array())
    return struct(mask.alias("mask"), out_of_range_weeks.alias("strays"))


def week_set_union(weeks: Column, window: WindowSpec | None = None) -> Column:
    """Aggregate week sets into their union, over a group or ``window``."""
    mask = over(bit_or(weeks["mask"]), window)
    out_of_range_weeks = over(
        collect_set(when(size(weeks["strays"]) > 0, weeks["strays"])), window
    )
    return struct(
        mask.alias("mask"), array_distinct(flatten(out_of_range_weeks)).alias("strays")
    )


def week_set_size(weeks: Column) -> Column:
    """Return the number of weeks in a week set."""
    return bit_count(weeks["mask"]) + size(weeks["strays"])
