"""Preserve the timestamps that do not round-trip through Spark's ORC files.

ORC shifts fractional timestamps in the last second before 1970 into the following second, and
dates from 5 to 14 October 1582 to the 15th. Rows with a timestamp in either range are also written
to a side table, as epoch microseconds. Readers load those rows from the side table instead.
"""

from datetime import UTC, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_micros, unix_micros

from graphlake.functions.dates import EPOCH, MICROS_PER_SECOND
from graphlake.model import Table

EXACT_DATES_FOLDER = "meta/exact_dates"

# The days skipped by the Gregorian calendar reform, with a margin for the writer's time zone.
_CALENDAR_REFORM = (
    datetime(1582, 10, 3, tzinfo=UTC),
    datetime(1582, 10, 18, tzinfo=UTC),
)


def has_orc_unsafe_date(table: Table) -> Column:
    """Build a predicate for rows with a timestamp that ORC may shift. Shifted rows still match."""
    gap_start, gap_end = (
        (day - EPOCH) // timedelta(microseconds=1) for day in _CALENDAR_REFORM
    )
    conditions = (
        F.abs(micros).between(1, MICROS_PER_SECOND - 1)
        | micros.between(gap_start, gap_end)
        for micros in map(unix_micros, table.timestamps)
    )
    return reduce(or_, conditions).eqNullSafe(True)


def select_side_table_rows(df: DataFrame, table: Table) -> DataFrame:
    """Select the rows for the side table, with timestamps converted to epoch microseconds."""
    unsafe_df = df.where(has_orc_unsafe_date(table)).select(*table.columns)
    return unsafe_df.withColumns({name: unix_micros(name) for name in table.timestamps})


def restore_exact_dates(
    orc_df: DataFrame, side_df: DataFrame, table: Table
) -> DataFrame:
    """Replace ORC rows whose timestamps may have shifted with the originals from the side table."""
    exact_df = side_df.withColumns(
        {name: timestamp_micros(name) for name in table.timestamps}
    )
    return orc_df.where(~has_orc_unsafe_date(table)).unionByName(exact_df)
