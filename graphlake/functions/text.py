"""Functions to parse URLs, file names and commit messages, and to format byte sizes."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lower,
    regexp_extract,
    shiftright,
    substring_index,
    translate,
    when,
)

from graphlake.functions import ColumnOrName, as_column

# Binary size units, in increasing powers of 1024.
SIZE_UNITS = ("bytes", "KiB", "MiB", "GiB", "TiB", "PiB", "EiB")


def format_size(num_bytes: ColumnOrName) -> Column:
    """Format a byte count in the largest unit that fits, rounding down: 1536 is ``1 KiB``."""
    num_bytes = as_column(num_bytes).cast("bigint")
    size_by_unit = {
        unit: shiftright(num_bytes, 10 * power) for power, unit in enumerate(SIZE_UNITS)
    }
    return coalesce(
        *(
            when(n < 1024, format_string(f"%d {unit}", n))
            for unit, n in size_by_unit.items()
        )
    )


def url_host(url: ColumnOrName) -> Column:
    """Extract a URL's host (no user or port), lowercasing ASCII only; empty without a scheme."""
    authority = regexp_extract(url, "://([^/]*)", 1)
    host = substring_index(substring_index(authority, "@", -1), ":", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def file_extension(filename: ColumnOrName) -> Column:
    """Extract the lowercased ASCII alphanumeric suffix after the last dot; empty for dotfiles."""
    text = as_column(filename).cast("string")
    return lower(regexp_extract(text, r"(?s)\.(?<=..)([A-Za-z0-9]++)\z", 1))


def first_word(message: ColumnOrName) -> Column:
    """Extract a message's first run of ASCII letters, lowercased; empty if there is none."""
    return lower(regexp_extract(as_column(message).cast("string"), "[A-Za-z]+", 0))
