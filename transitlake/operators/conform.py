"""Fixed types for landed Bronze text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.functions.parsing import parse_fix_time, strict_double
from transitlake.rules import DEFAULT_RULES, Rules


def conform_schema(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply the nine-field position types to Bronze rows; one row per input row.

    Ids, line fields, ingest columns and ``record_id`` pass unchanged.  Text
    fix times are parsed strictly and the four numbers, when text, are read
    as plain decimals or NaN; unreadable values become NULL.  Columns that
    already have a typed value are cast, and optional columns missing from
    the input become typed NULLs.
    """
    types = dict(bronze.dtypes)

    def src(name: str):
        return F.col(name) if name in types else F.lit(None)

    def is_text(name: str) -> bool:
        return types.get(name, "string") == "string"

    cols = []
    for f in S.TYPED_SCHEMA.fields:
        if f.name == S.FIX_TIME:
            e = (parse_fix_time(src(f.name), rules.time_format) if is_text(f.name)
                 else src(f.name).cast("timestamp"))
        elif f.name in S.NUMERIC_FIELDS:
            e = strict_double(src(f.name)) if is_text(f.name) else src(f.name).cast("double")
        elif f.name == S.INGEST_TIME:
            e = src(f.name).cast("timestamp")
        else:
            e = src(f.name).cast(f.dataType)
        cols.append(e.alias(f.name))
    return bronze.select(*cols)


def parse_fix_times(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every landed row with its fix-time text and the parsed time (or NULL)."""
    return bronze.select(
        S.RECORD_ID,
        F.col(S.FIX_TIME).alias("fix_text"),
        parse_fix_time(S.FIX_TIME, rules.time_format).alias("fix_time"),
    )
