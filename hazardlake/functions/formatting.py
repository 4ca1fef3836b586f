"""Text renderings of values for document and wide-column stores."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardlake.functions.times import timestamp_text

ISO_UTC_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


@F.pandas_udf(T.StringType())
def _shortest_float_text(values: pd.Series) -> pd.Series:
    return values.map(repr)


def double_text(value: Column) -> Column:
    """A double as the shortest decimal that reads back to the same value.

    Whole numbers end in ``.0``; values below 1e-4 or from 1e16 use exponent
    form (``1e-05``, ``1e+16``); NaN is ``nan`` and infinities ``inf``/``-inf``.
    The JVM's own rendering is not always shortest on Java 17, so this one
    step runs as an Arrow-batched pandas function; nulls stay null.
    """
    return F.when(value.isNotNull(), _shortest_float_text(value))


def value_text(value: Column, data_type: T.DataType) -> Column:
    """Text of a value by type: strings unchanged, integers in decimal,
    doubles as in :func:`double_text`, timestamps as UTC
    ``yyyy-MM-dd HH:mm:ss[.ffffff]``."""
    if isinstance(data_type, T.StringType):
        return value
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return double_text(value.cast("double"))
    if isinstance(data_type, T.TimestampType):
        return timestamp_text(value)
    return value.cast("string")


def base64_text(text: Column) -> Column:
    """Standard base64 of the UTF-8 bytes, with padding and no line breaks."""
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), r"[\r\n]", "")
