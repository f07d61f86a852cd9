"""Functions to hash and display names, messages and person fields, which are arbitrary bytes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    col,
    concat,
    expr,
    lit,
    lower,
    octet_length,
    replace,
    sha1,
    sha2,
    substring,
    unhex,
)

from graphlake.functions import ColumnOrName, as_column

MAX_FULLNAME_BYTES = 32000


def to_hex(data: ColumnOrName) -> Column:
    """Encode bytes as a lowercase hex string."""
    return lower(F.hex(data))


def to_base64(data: ColumnOrName) -> Column:
    """Encode bytes as padded base64, without the line breaks Spark adds every 76 characters."""
    return replace(base64(data), lit("\r\n"))


def to_text(column_name: str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte or truncated character with ``?``."""
    return expr(to_text_sql(column_name))


def to_text_sql(data: str) -> str:
    """Return the SQL expression for :func:`to_text`, also used to define it as a SQL function."""
    text = f"CAST({data} AS STRING)"
    # Spark replaces invalid sequences with U+FFFD. Percent-escape any U+FFFD already in the
    # input during the repair so that it is preserved.
    escaped = rf"replace(replace({text}, '%', '%25'), '\uFFFD', '%FD')"
    repaired = rf"replace(make_valid_utf8({escaped}), '\uFFFD', '?')"
    unescaped = rf"replace(replace({repaired}, '%FD', '\uFFFD'), '%25', '%')"
    return f"IF(is_valid_utf8({text}), {text}, {unescaped})"


def cut_fullname(fullname: ColumnOrName) -> Column:
    """Truncate a full name to the bytes that identify a person, possibly splitting a character."""
    return substring(as_column(fullname).cast("binary"), 1, MAX_FULLNAME_BYTES)


def pseudonymize_fullname(fullname: ColumnOrName) -> Column:
    """Return the pseudonym used in public tables: the SHA-256 of the truncated full name."""
    return unhex(sha2(cut_fullname(fullname), 256))


def git_object_hash(object_type: str, body: ColumnOrName) -> Column:
    """Compute the git object id (SHA-1) of ``body`` as a ``blob`` or ``tree``."""
    header = concat(
        lit(f"{object_type} "), octet_length(body).cast("string"), lit("\0")
    )
    return sha1(concat(header.cast("binary"), body))


def to_display_types(df: DataFrame) -> DataFrame:
    """Convert binary columns to hex strings and smallint columns to int for reporting."""
    converters = {"binary": to_hex, "smallint": lambda name: col(name).cast("int")}
    return df.withColumns(
        {
            name: converters[data_type](name)
            for name, data_type in df.dtypes
            if data_type in converters
        }
    )
