"""Finds direct identifiers left in the text columns of any table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_GAP = r"(?:[-. ]|\) )"
#: What a value that holds an identifier contains, by kind.
IDENTIFIERS = {
    "ssn": r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
    "phone": rf"(?<![0-9])[0-9]{{3}}{_GAP}[0-9]{{3}}{_GAP}[0-9]{{4}}(?![0-9])",
    "email": r"[^ ]@[A-Za-z0-9.-]+\.[A-Za-z]{2}",
}


def scan_columns(df: DataFrame) -> DataFrame:
    """``column_name, filled, ssn_values, phone_values, email_values``: one row for each text column of ``df``.

    ``filled`` counts values that are not NULL, the others those that hold at least one identifier of the
    kind. All columns are tested in one pass that returns a single row of counts.
    """
    columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    kinds = [f"{kind}_values" for kind in IDENTIFIERS]
    if not columns:
        return df.sparkSession.createDataFrame([], ", ".join(["column_name string, filled long", *(f"{k} long" for k in kinds)]))
    counts = df.agg(*(F.struct(F.count(F.col(f"`{c}`")).alias("filled"), *(F.count_if(F.col(f"`{c}`").rlike(pattern)).alias(kind)
                               for kind, pattern in zip(kinds, IDENTIFIERS.values(), strict=True))).alias(f"c{i}") for i, c in enumerate(columns)))
    rows = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("counts")) for i, c in enumerate(columns)))
    return counts.select(F.explode(rows).alias("r")).select("r.column_name", "r.counts.*")
