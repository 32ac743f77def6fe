"""Declarative data-quality checks evaluated with as few passes as possible.

A check is declared with :class:`Check` and evaluated by :func:`run_checks`,
which gives every check a failure count, a severity and a status
(``pass``, ``warn`` or ``fail``). Work per table:

* every row-level, aggregate and schema check shares one ``agg`` pass;
* every uniqueness check shares one grouped pass: rows are expanded to
  (check, key) pairs and counted with partial aggregation, so a hot key is
  pre-counted in each task before the shuffle;
* a relationship check is a ``left_anti`` join against the parent's keys;
* checks that compare two tables combine one-row counts by ``union`` and a
  grouped sum, never by a cross join.

A row fails only when its predicate is false; a NULL predicate passes unless
the check says otherwise. ``where`` limits a check to some rows
of its own table; checks of the schema refuse it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KINDS = {
    "not_null", "between", "length_between", "in_set", "pair_greater", "expression",
    "row_count_between", "mean_between", "median_between", "type", "type_in", "columns_ordered",
}
SCHEMA_KINDS = {"type", "type_in", "columns_ordered"}
GROUP_KINDS = {"unique", "compound_unique", "unique_combination", "accepted_values"}
SIMPLE_TYPE_NAMES = {"int64": "bigint", "integer": "bigint", "string": "string", "boolean": "boolean",
                     "float64": "double", "double": "double", "bigint": "bigint", "int": "int"}


@dataclass(frozen=True)
class Check:
    """One declared check.

    ``kind`` is one of: not_null, unique, accepted_values, relationship,
    between, length_between, in_set, pair_greater, expression,
    compound_unique, unique_combination, row_count_between, equal_rowcount,
    mean_between, median_between, type, type_in, columns_ordered, coverage.
    """

    name: str
    kind: str
    columns: tuple[str, ...] = ()
    params: dict = field(default_factory=dict, hash=False, compare=False)
    severity: str = "error"
    where: str | None = None

    def __post_init__(self):
        if self.where and self.kind in SCHEMA_KINDS:
            raise ValueError(f"{self.name}: a {self.kind} check looks at the schema and takes no where")


def _scope(check: Check) -> Column:
    return F.expr(check.where) if check.where else F.lit(True)


def _bad_row(check: Check) -> Column:
    """Predicate true for the rows that fail a row-level check."""
    p = check.params
    if check.kind == "not_null":
        bad = F.col(check.columns[0]).isNull()
    elif check.kind == "between":
        c = F.col(check.columns[0])
        lo, hi = p.get("min"), p.get("max")
        inside = F.lit(True)
        if lo is not None:
            inside = inside & (c > F.lit(lo) if p.get("strict") else c >= F.lit(lo))
        if hi is not None:
            inside = inside & (c < F.lit(hi) if p.get("strict") else c <= F.lit(hi))
        bad = c.isNotNull() & ~inside
    elif check.kind == "length_between":
        n = F.length(F.col(check.columns[0]))
        bad = n.isNotNull() & ~n.between(p["min"], p["max"])
    elif check.kind == "in_set":
        c = F.col(check.columns[0])
        bad = c.isNull() | ~c.isin(list(p["values"]))
    elif check.kind == "pair_greater":
        a, b = F.col(check.columns[0]), F.col(check.columns[1])
        ok = a >= b if p.get("or_equal", True) else a > b
        bad = F.coalesce(~ok, F.lit(False))
    elif check.kind == "expression":
        bad = F.coalesce(~F.expr(p["expression"]), F.lit(False))
    else:
        raise ValueError(check.kind)
    return F.coalesce(bad, F.lit(False)) & F.coalesce(_scope(check), F.lit(False))


def _type_name(df: DataFrame, col: str) -> str | None:
    return df.schema[col].dataType.simpleString() if col in df.columns else None


def _row_level_failures(df: DataFrame, check: Check) -> Column:
    """Failure count of a check that one aggregate pass can answer."""
    p = check.params
    if check.kind in {"not_null", "between", "length_between", "in_set", "pair_greater", "expression"}:
        return F.count_if(_bad_row(check)).cast("bigint")
    if check.kind == "row_count_between":
        n = F.count_if(_scope(check))
        return F.when(n.between(p["min"], p["max"]), 0).otherwise(1).cast("bigint")
    if check.kind == "mean_between":
        c = F.when(_scope(check), F.col(check.columns[0]))
        m = F.avg(c)
        return F.when(m.isNotNull() & m.between(p["min"], p["max"]), 0).otherwise(1).cast("bigint")
    if check.kind == "median_between":
        c = F.when(_scope(check), F.col(check.columns[0]))
        m = F.approx_percentile(c, 0.5) if p.get("approximate") else F.median(c)
        return F.when(m.isNotNull() & m.between(p["min"], p["max"]), 0).otherwise(1).cast("bigint")
    if check.kind == "type":
        want = SIMPLE_TYPE_NAMES.get(p["type"], p["type"])
        return F.lit(0 if _type_name(df, check.columns[0]) == want else 1).cast("bigint")
    if check.kind == "type_in":
        wants = {SIMPLE_TYPE_NAMES.get(t, t) for t in p["types"]}
        return F.lit(0 if _type_name(df, check.columns[0]) in wants else 1).cast("bigint")
    if check.kind == "columns_ordered":
        want, have = list(p["columns"]), df.columns
        diff = sum(1 for i in range(max(len(want), len(have)))
                   if i >= len(want) or i >= len(have) or want[i] != have[i])
        return F.lit(diff).cast("bigint")
    raise ValueError(check.kind)


def _group_key(check: Check) -> tuple[Column, Column]:
    """(key as exact JSON text, predicate of rows that take part) for grouped checks."""
    cols = [F.col(c) for c in check.columns]
    key = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    if check.kind in {"unique", "accepted_values"}:
        take = cols[0].isNotNull()
    elif check.kind == "compound_unique":
        take = F.lit(False)
        for c in cols:
            take = take | c.isNotNull()
    else:
        take = F.lit(True)
    if check.kind == "accepted_values":
        take = take & ~cols[0].isin(list(check.params["values"]))
    return key, take & F.coalesce(_scope(check), F.lit(False))


def _grouped_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame | None:
    """All uniqueness-type checks of one table in one grouped pass."""
    if not checks:
        return None
    entries = []
    for ch in checks:
        key, take = _group_key(ch)
        entries.append(F.when(take, F.struct(F.lit(ch.name).alias("check"), key.alias("key"))))
    keyed = df.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    counts = keyed.groupBy(F.col("e.check").alias("check"), F.col("e.key").alias("key")).agg(
        F.count(F.lit(1)).alias("n"))
    accepted = {ch.name for ch in checks if ch.kind == "accepted_values"}
    failing = counts.where((F.col("n") > 1) | F.col("check").isin(list(accepted) or [""]))
    return failing.groupBy("check").agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def _relationship_failures(df: DataFrame, check: Check, parents: dict[str, DataFrame]) -> DataFrame:
    parent = parents[check.params["to"]]
    field_ = check.params.get("field", check.columns[0])
    keys = parent.select(F.col(field_).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct()
    child = df.where(F.col(check.columns[0]).isNotNull() & F.coalesce(_scope(check), F.lit(False)))
    orphans = child.join(keys, child[check.columns[0]] == keys["__parent_key"], "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(check.name).alias("check"), "failures")


def _cross_table_failures(df: DataFrame, check: Check, others: dict[str, DataFrame]) -> DataFrame:
    other, df = others[check.params["to"]], df.where(_scope(check))
    if check.kind == "equal_rowcount":
        parts = df.agg(F.count(F.lit(1)).alias("n")).unionByName(
            other.agg((-F.count(F.lit(1))).alias("n")))
        return parts.agg(F.abs(F.sum("n")).cast("bigint").alias("failures")).select(
            F.lit(check.name).alias("check"), "failures")
    if check.kind == "coverage":
        key = check.columns[0]
        mine = df.agg(F.count_distinct(F.col(key)).alias("ids"), F.count(F.lit(1)).alias("rows"),
                      F.lit(0).cast("bigint").alias("parent_rows"))
        theirs = other.agg(F.lit(0).cast("bigint").alias("ids"), F.lit(0).cast("bigint").alias("rows"),
                           F.count(F.lit(1)).alias("parent_rows"))
        s = mine.unionByName(theirs).agg(F.sum("ids").alias("ids"), F.sum("rows").alias("rows"),
                                        F.sum("parent_rows").alias("parent_rows"))
        ratio = float(check.params.get("ratio", 0.8))
        bad = (F.col("rows") == 0) | (F.col("ids") < F.col("parent_rows") * F.lit(ratio))
        return s.select(F.lit(check.name).alias("check"), F.when(bad, 1).otherwise(0).cast("bigint").alias("failures"))
    raise ValueError(check.kind)


def failure_parts(df: DataFrame, checks: Sequence[Check], parents: dict[str, DataFrame] | None = None
                  ) -> list[DataFrame]:
    """Partial (check, failures) rows of one table's checks, to be summed per check.

    Checks without failures may have no row here; :func:`check_failures`
    adds a zero for every declared check.
    """
    parents = parents or {}
    row = [ch for ch in checks if ch.kind in ROW_KINDS]
    grouped = [ch for ch in checks if ch.kind in GROUP_KINDS]
    rest = [ch for ch in checks if ch.kind not in ROW_KINDS | GROUP_KINDS]
    parts = []
    if row:
        one = df.agg(*[_row_level_failures(df, ch).alias(f"c{i}") for i, ch in enumerate(row)])
        pairs = F.array(*[F.struct(F.lit(ch.name).alias("check"), F.col(f"c{i}").alias("failures"))
                          for i, ch in enumerate(row)])
        parts.append(one.select(F.inline(pairs)))
    g = _grouped_failures(df, grouped)
    if g is not None:
        parts.append(g)
    for ch in rest:
        if ch.kind == "relationship":
            parts.append(_relationship_failures(df, ch, parents))
        else:
            parts.append(_cross_table_failures(df, ch, parents))
    return parts


def sum_parts(parts: list[DataFrame], keys: list[str]) -> DataFrame:
    """Union partial failure rows and sum them per key."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy(*keys).agg(F.sum("failures").cast("bigint").alias("failures"))


def check_failures(df: DataFrame, checks: Sequence[Check], parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """(check, failures) for every declared check of one table, lazily."""
    zeros = df.sparkSession.createDataFrame([(ch.name, 0) for ch in checks], "check string, failures bigint")
    return sum_parts([zeros] + failure_parts(df, checks, parents), ["check"])


def with_status(failures: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add severity and status: pass at 0 failures, else warn or fail by severity."""
    warn = [ch.name for ch in checks if ch.severity == "warn"]
    severity = F.when(F.col("check").isin(warn or [""]), F.lit("warn")).otherwise(F.lit("error"))
    status = (F.when(F.col("failures") == 0, F.lit("pass"))
              .when(severity == "warn", F.lit("warn")).otherwise(F.lit("fail")))
    return failures.select("check", "failures", severity.alias("severity"), status.alias("status"))


def run_checks(df: DataFrame, checks: Sequence[Check], parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Failure count, severity and status of each check on one table."""
    return with_status(check_failures(df, checks, parents), checks)


def failing_rows(df: DataFrame, check: Check, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """The offending rows of one check as JSON text, tagged with the check.

    Row checks give their failing rows; uniqueness checks every row of a
    repeated key; relationship checks the orphans; table-level checks one
    record that describes the table.
    """
    parents = parents or {}
    as_json = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    tag = F.lit(check.name).alias("check")
    if check.kind in {"not_null", "between", "length_between", "in_set", "pair_greater", "expression"}:
        return df.where(_bad_row(check)).select(tag, as_json.alias("row"))
    if check.kind in GROUP_KINDS:
        key, take = _group_key(check)
        keyed = df.where(take).withColumn("__key", key)
        if check.kind == "accepted_values":
            return keyed.select(tag, as_json.alias("row"))
        dup = keyed.groupBy("__key").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select("__key")
        return keyed.join(dup, "__key", "left_semi").select(tag, as_json.alias("row"))
    if check.kind == "relationship":
        parent = parents[check.params["to"]]
        field_ = check.params.get("field", check.columns[0])
        keys = parent.select(F.col(field_).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct()
        child = df.where(F.col(check.columns[0]).isNotNull() & _scope(check))
        orphans = child.join(keys, child[check.columns[0]] == keys["__parent_key"], "left_anti")
        return orphans.select(tag, as_json.alias("row"))
    summary = F.to_json(F.struct(F.lit(check.kind).alias("kind"), F.count(F.lit(1)).alias("rows")))
    return df.where(_scope(check)).agg(summary.alias("row")).select(tag, "row")
