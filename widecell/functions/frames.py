"""Small DataFrames of literal rows, built inside the JVM.

Run-log events, region lists and similar metadata are a handful of rows
known on the driver.  They are written as an inline ``VALUES`` table, which
Spark keeps as a local relation: no Python worker processes and no code
generation for the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string


def sql_literal(value, data_type) -> str:
    """A Spark SQL literal of ``value`` cast to ``data_type``."""
    type_sql = data_type.simpleString()
    if value is None:
        return f"CAST(NULL AS {type_sql})"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return f"CAST({value} AS {type_sql})"
    if isinstance(value, float):
        return f"CAST('{value!r}' AS {type_sql})"
    if isinstance(value, (list, tuple)):
        element = getattr(data_type, "elementType", None)
        if element is None:
            raise TypeError(f"a list needs an array type, not {type_sql}")
        items = ", ".join(sql_literal(v, element) for v in value)
        return f"CAST(array({items}) AS {type_sql})"
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        micros = int(value.timestamp()) * 1_000_000 + value.microsecond
        return f"timestamp_micros({micros})"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"CAST('{text}' AS {type_sql})"


def rows_frame(spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType) -> DataFrame:
    """A DataFrame of ``rows`` with ``schema`` (a DDL string or a StructType)."""
    st = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in st.fields])
    names = ", ".join(f"`{f.name}`" for f in st.fields)
    values = ", ".join(
        "(" + ", ".join(sql_literal(v, f.dataType) for v, f in zip(row, st.fields)) + ")" for row in rows
    )
    df = spark.sql(f"SELECT * FROM VALUES {values} AS t({names})")
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in st.fields])
