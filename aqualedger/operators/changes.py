"""Set-based table changes: keyed updates and snapshot publication helpers.

Parquet tables are not updated in place. A change is a new version of the
table: the stored rows left-joined to the accepted changes by key, the changed
columns taken from the change where one matched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualedger.functions.dates import ts_lit


def keyed_update(table: DataFrame, changes: DataFrame, key: str, columns: list[str], as_of: str | None = None,
                 stamp: str | None = "updated_at") -> DataFrame:
    """Replace ``columns`` of ``table`` rows whose ``key`` appears in ``changes`` (one row per key).

    Rows with a matching change get ``stamp`` set to ``as_of``; others are kept
    as they are. Changes for unknown keys are ignored (find them with a
    ``left_anti`` join).
    """
    ch = changes.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_new_{c}") for c in columns],
                        F.lit(True).alias("_hit"))
    j = table.join(ch, table[key] == ch["_k"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    updates = {c: F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in columns}
    if stamp and as_of is not None and stamp in table.columns:
        updates[stamp] = F.when(hit, ts_lit(as_of)).otherwise(F.col(stamp))
    out = j.withColumns(updates)
    return out.select(*table.columns)


def rows_to_append(rows: DataFrame, table: DataFrame, number: str = "seq") -> DataFrame:
    """``rows`` in the columns of ``table``, with ids that follow the largest stored one.

    ``number`` is a positive number of each row; columns that ``rows`` lack are NULL.
    """
    key = table.schema.fields[0].name
    last = table.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    numbered = rows.withColumn(key, last + F.col(number))
    return numbered.select(*[(F.col(f.name) if f.name in numbered.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in table.schema.fields])
