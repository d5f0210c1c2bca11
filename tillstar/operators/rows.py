"""Row-level DataFrame operators used by the cleaning jobs.

Each cleaning job decides, per row, the first step that rejects it. Kept rows
and rejected rows are two filters of one projection, so a rejected row is
never silently lost: it lands in a rejects table with the step's name.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REJECT_COLUMN = "_rejected_by"
ROW_COLUMN = "_rejected_row"


@dataclass(frozen=True)
class Cleaned:
    """Result of a cleaning job as one frame, ``checked``: the job's output
    columns, ``_rejected_by`` (the first step that rejects the row, null when
    kept) and ``_rejected_row`` (a rejected row as JSON, as it stood when
    rejected). Kept rows and rejects are two filters of it, so writing
    ``checked`` once gives both without running the job twice.
    """

    checked: DataFrame
    load_name: str

    @property
    def kept(self) -> DataFrame:
        return self.checked.filter(F.col(REJECT_COLUMN).isNull()).drop(REJECT_COLUMN, ROW_COLUMN)

    @property
    def rejects(self) -> DataFrame:
        """Columns ``load_name``, ``step`` and ``row``."""
        return self.checked.filter(F.col(REJECT_COLUMN).isNotNull()).select(
            F.lit(self.load_name).alias("load_name"),
            F.col(REJECT_COLUMN).alias("step"),
            F.col(ROW_COLUMN).alias("row"),
        )

    def over(self, table: DataFrame) -> Cleaned:
        """The same job's result read from a written copy of ``checked``."""
        return Cleaned(table, self.load_name)


def checked_rows(df: DataFrame, load_name: str, row_columns: list[str], outputs: list[Column | str]) -> Cleaned:
    """Project ``df`` (which carries ``_rejected_by``) to the job's outputs,
    keeping the step and, for rejected rows only, the raw row as JSON."""
    row = F.when(F.col(REJECT_COLUMN).isNotNull(), F.to_json(F.struct(*row_columns)))
    return Cleaned(df.select(*outputs, F.col(REJECT_COLUMN), row.alias(ROW_COLUMN)), load_name)


def nothing_rejected(kept: DataFrame, load_name: str) -> Cleaned:
    """A job that keeps every row."""
    none = F.lit(None).cast("string")
    return Cleaned(kept.select("*", none.alias(REJECT_COLUMN), none.alias(ROW_COLUMN)), load_name)


def replace_sentinels(df: DataFrame, tokens: tuple[str, ...] = ("NULL",), subset: list[str] | None = None) -> DataFrame:
    """Turn string cells exactly equal to one of ``tokens`` into null."""
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    targets = [c for c in (subset or df.columns) if c in string_cols]
    return df.withColumns({c: F.when(~F.col(c).isin(*tokens), F.col(c)) for c in targets})


def any_null(columns: list[str]) -> Column:
    """True when any of ``columns`` is null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check whose keep-condition is not true, else null.

    A null keep-condition counts as failing.
    """
    expr = None
    for name, keep in checks:
        failed = ~F.coalesce(keep, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop named columns, failing when one is absent (Spark itself would
    silently ignore an unknown name)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns to drop are absent: {missing}")
    return df.drop(*columns)
