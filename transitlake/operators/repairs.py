"""Fixes lost only to how a time or number was written: a second, more lenient reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.functions.parsing import day_key, parse_fix_time, strict_double
from transitlake.operators.quality import (
    SILVER_WITH,
    STATUS_CTE,
    duck_double,
    duck_fix_time,
    latest_copy,
    precheck_status,
)
from transitlake.rules import DEFAULT_RULES, Rules

_TIME_OF_DAY = r"[ T](\d{2}:\d{2}:\d{2})(?:\.\d+)?\z"
YEAR_FIRST = r"\A(\d{4}-\d{2}-\d{2})" + _TIME_OF_DAY
DAY_FIRST = r"\A(\d{2})/(\d{2})/(\d{4})" + _TIME_OF_DAY

#: Fields that get a second reading, in the order in which ``repaired`` names them.
REPAIRABLE = (S.FIX_TIME, *S.NUMERIC_FIELDS)


def lenient_fix_time(text: Column) -> Column:
    """A fix time with a ``T``, with parts of a second (dropped), or with the day first."""
    plain = F.when(text.rlike(YEAR_FIRST), F.regexp_replace(text, YEAR_FIRST, "$1 $2")).when(
        text.rlike(DAY_FIRST), F.regexp_replace(text, DAY_FIRST, "$3-$2-$1 $4"))
    return parse_fix_time(plain)


def lenient_double(text: Column) -> Column:
    """A number whose only comma is its decimal point."""
    one_comma = ~text.contains(".") & (F.length(text) - F.length(F.translate(text, ",", "")) == 1)
    return F.when(one_comma, strict_double(F.translate(text, ",", ".")))


def recover_rejected_fixes(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows that Silver would gain if unreadable times and numbers were read leniently.

    Fixes that Silver already has stay as they are.  ``repaired`` names the fields that needed the
    second reading.  Only rows that become valid by it are ranked; of the others only the keys
    travel, and only those that such a row shares.
    """
    first = {c: strict_double(c) for c in S.NUMERIC_FIELDS} | {
        S.FIX_TIME: parse_fix_time(S.FIX_TIME, rules.time_format)}
    again = {c: lenient_double(F.col(c)) for c in S.NUMERIC_FIELDS} | {S.FIX_TIME: lenient_fix_time(F.col(S.FIX_TIME))}
    both = bronze.select(*[first.get(c, F.col(c)).alias(c) for c in S.TYPED_COLUMNS],
                         *[again[c].alias(f"second_{c}") for c in REPAIRABLE])
    needed = [F.when(F.col(c).isNull() & F.col(f"second_{c}").isNotNull(), F.lit(c)) for c in REPAIRABLE]
    read = both.select(*[F.coalesce(c, f"second_{c}").alias(c) if c in REPAIRABLE else c for c in S.TYPED_COLUMNS],
                       precheck_status(rules).isNull().alias("known"),
                       F.array_compact(F.array(*needed)).alias("repaired"))
    valid = read.where(precheck_status(rules).isNull())
    gained = valid.where(~F.col("known"))
    key = list(S.FIX_KEY)
    in_silver = valid.where("known").select(*key).join(gained.select(*key), key, "left_semi")
    return (latest_copy(gained.join(in_silver, key, "left_anti"))
            .select(*[c for c in S.SILVER_COLUMNS if c != S.FIX_DAY], day_key(S.FIX_TIME).alias(S.FIX_DAY), "repaired"))


# Check SQL (DuckDB dialect): Silver over the re-read rows, without the keys of Silver itself.

def _second_number(col: str) -> str:
    point = f"replace({col}, ',', '.')"
    return (f"CASE WHEN NOT contains({col}, '.') AND length({col}) - length(replace({col}, ',', '')) = 1 "
            f"THEN {duck_double(point)} END")


_CLOCK = "[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?"
_REWRITTEN_TIME = f"""(CASE
    WHEN regexp_full_match(timestamp_posicao, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{_CLOCK}')
      THEN timestamp_posicao[:10] || ' ' || timestamp_posicao[12:19]
    WHEN regexp_full_match(timestamp_posicao, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}{_CLOCK}')
      THEN timestamp_posicao[7:10] || '-' || timestamp_posicao[4:5] || '-' || timestamp_posicao[1:2]
        || ' ' || timestamp_posicao[12:19] END)"""
_FIRST = {c: duck_double(c) for c in S.NUMERIC_FIELDS} | {S.FIX_TIME: duck_fix_time(S.FIX_TIME)}
_SECOND = {c: _second_number(c) for c in S.NUMERIC_FIELDS} | {S.FIX_TIME: duck_fix_time(_REWRITTEN_TIME)}
_REREAD = ",\n  ".join(f"coalesce({_FIRST[c]}, {_SECOND[c]}) AS {c}" for c in REPAIRABLE)
_NAMES = ",\n  ".join(f"CASE WHEN ({_FIRST[c]}) IS NULL AND ({_SECOND[c]}) IS NOT NULL THEN '{c}' END"
                      for c in REPAIRABLE)

RECOVER_REJECTED_FIXES_SQL = f"""WITH published AS ({SILVER_WITH} SELECT id_veiculo, timestamp_posicao FROM silver),
typed AS (SELECT * REPLACE ({_REREAD}), list_filter([{_NAMES}], lambda x: x IS NOT NULL) AS repaired
  FROM bronze_positions),
{STATUS_CTE}
SELECT record_id, id_veiculo, timestamp_posicao, latitude, longitude, velocidade, direcao, id_linha, nome_linha,
  data_ingestao, strftime(timestamp_posicao, '%Y-%m-%d') AS data_posicao, repaired
FROM statused ANTI JOIN published USING (id_veiculo, timestamp_posicao)
WHERE pre IS NULL
QUALIFY row_number() OVER (PARTITION BY id_veiculo, timestamp_posicao
                           ORDER BY data_ingestao DESC NULLS LAST, record_id DESC) = 1"""
