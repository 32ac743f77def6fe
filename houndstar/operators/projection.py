"""Generic projections: renames, cleaning every text column, tag lists and previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houndstar.functions.text import blank_to_null, split_items


def project_rename(df: DataFrame, mapping: Mapping[str, str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Keep all columns except ``drop``, renaming those in ``mapping`` (old -> new)."""
    mapping = dict(mapping or {})
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns if c not in set(drop)])


def blank_to_null_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Trim Unicode white space and turn empty text into NULL in ``cols`` (default: every string column)."""
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    chosen = set(cols if cols is not None else text)
    return df.select(*[blank_to_null(c).alias(c) if c in chosen else F.col(c) for c in df.columns])


def filter_present(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is neither NULL nor the empty string."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != F.lit("")))


def explode_tags(df: DataFrame, key: str, col: str, sep: str = ",", transform=None,
                 out: str | None = None) -> DataFrame:
    """One row per item of a separated list, trimmed, empty items dropped, repeats kept.

    ``transform`` maps each item Column to its output (for example title case).
    """
    items = df.where(F.col(col).isNotNull()).select(key, F.explode(split_items(col, sep)).alias("__item"))
    value: Column = transform(F.col("__item")) if transform else F.col("__item")
    return items.select(key, value.alias(out or col))


def preview(df: DataFrame, order: Sequence[str], where: Column | str | None = None, n: int = 10) -> DataFrame:
    """The first ``n`` rows in ``order`` (optionally filtered): a quick, comparable look at a table."""
    if where is not None:
        df = df.where(F.expr(where) if isinstance(where, str) else where)
    return df.orderBy(*order).limit(n)
