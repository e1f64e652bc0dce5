"""Declared-rule checks of the base tables, each returning its violating rows.

Parquet has no constraints, so a load computes these before writing and
refuses to publish when any exist. All rules return the same shape:
(table_name, rule, key_text, column_name).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolcast.session import sized

NOT_NULL = "not_null"
LENGTH = "length"
UNIQUE = "unique"
FOREIGN_KEY = "foreign_key"

VIOLATION_COLUMNS = ["table_name", "rule", "key_text", "column_name"]


def key_text(cols: list[str]) -> Column:
    """The row's key values joined by '|'; a null part is left empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _per_column(df: DataFrame, table: str, key: list[str], rule: str,
                tests: dict[str, Column]) -> DataFrame:
    """One pass over `df`: a violation row for every (row, column) whose test is true."""
    if not tests:
        return df.sparkSession.createDataFrame([], "table_name string, rule string, key_text string, column_name string")
    flagged = F.array(*[F.when(t, F.lit(c)) for c, t in tests.items()])
    return (df.select(key_text(key).alias("key_text"), F.explode(flagged).alias("column_name"))
            .where(F.col("column_name").isNotNull())
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "key_text", "column_name"))


def not_null(df: DataFrame, table: str, key: list[str], columns: list[str]) -> DataFrame:
    return _per_column(df, table, key, NOT_NULL, {c: F.col(c).isNull() for c in columns})


def max_length(df: DataFrame, table: str, key: list[str], limits: dict[str, int]) -> DataFrame:
    return _per_column(df, table, key, LENGTH, {c: F.char_length(F.col(c)) > n for c, n in limits.items()})


def unique(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """One violation per key value held by more than one row (null keys excluded)."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    dup = df.where(present).groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
    return dup.select(F.lit(table).alias("table_name"), F.lit(UNIQUE).alias("rule"),
                      key_text(key).alias("key_text"), F.lit("|".join(key)).alias("column_name"))


def foreign_key(child: DataFrame, table: str, key: list[str], column: str,
                parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows whose non-null reference in `column` has no parent row."""
    parents = parent.select(F.col(parent_column).alias("_ref")).distinct()
    orphans = child.where(F.col(column).isNotNull()).join(parents, F.col(column) == F.col("_ref"), "left_anti")
    return orphans.select(F.lit(table).alias("table_name"), F.lit(FOREIGN_KEY).alias("rule"),
                          key_text(key).alias("key_text"), F.lit(column).alias("column_name"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


@dataclass(frozen=True)
class Rules:
    """The declared rules of one table. `references` gives the parent's key values, as a one-column frame, per column.

    `few` names a key column whose parent is small, such as the match of a
    prediction. The rows of one participant are then checked together.
    """

    key: list[str]
    required: list[str]
    limits: dict[str, int]
    references: dict[str, DataFrame] = field(default_factory=dict)
    few: str | None = None


def violations(df: DataFrame, table: str, rules: Rules) -> DataFrame:
    """Every violation of the rules, one row each. With `few`, only groups that have a fault are read for each rule."""
    if rules.few:
        df = _in_faulty_groups(df, rules)
    frames = [not_null(df, table, rules.key, rules.required), max_length(df, table, rules.key, rules.limits),
              unique(df, table, rules.key)]
    frames += [foreign_key(df, table, rules.key, c, parent, parent.columns[0]) for c, parent in rules.references.items()]
    return union_all(frames)


def _row_faults(rules: Rules) -> list[Column]:
    tests = [F.col(c).isNull() for c in rules.required]
    return tests + [F.coalesce(F.char_length(F.col(c)) > n, F.lit(False)) for c, n in rules.limits.items()]


def _with_orphans(df: DataFrame, references: dict[str, DataFrame]) -> tuple[DataFrame, list[Column]]:
    """`df` joined to the parents' keys, and a test for each reference that has no parent."""
    tests = []
    for i, (column, parent) in enumerate(references.items()):
        known = parent.select(F.col(parent.columns[0]).alias(column), F.lit(True).alias(f"_known{i}")).distinct()
        df = df.join(known, column, "left")
        tests.append(F.col(column).isNotNull() & F.col(f"_known{i}").isNull())
    return df, tests


def _any(tests: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def _faulty_groups(df: DataFrame, rules: Rules) -> DataFrame:
    """The values of the key without `few` that have a faulty row.

    Each value of `few` is one bit. A group with more rows than different bits
    repeats a key. Counts and bits are combined before the shuffle, so a group
    travels as one short row, however many rows it has.
    """
    lead = [c for c in rules.key if c != rules.few]
    parent = rules.references[rules.few]
    values = sorted(r[0] for r in parent.distinct().collect() if r[0] is not None)
    masks = [f"_bits{i}" for i in range(len(values) // 63 + 1)]
    bits = [(v, *[1 << at % 63 if at // 63 == i else 0 for i in range(len(masks))]) for at, v in enumerate(values)]
    kind = parent.schema[0].dataType.simpleString()
    numbered = df.sparkSession.createDataFrame(bits, f"{rules.few} {kind}, " + ", ".join(f"{m} bigint" for m in masks))
    rows = df.join(F.broadcast(numbered), rules.few, "left")
    fault = _any([*_row_faults(rules), F.col(rules.few).isNotNull() & F.col(masks[0]).isNull()])
    groups = rows.groupBy(*lead).agg(F.count(masks[0]).alias("_rows"), F.bool_or(fault).alias("_fault"),
                                     *[F.bit_or(m).alias(m) for m in masks])
    groups, orphans = _with_orphans(groups, {c: p for c, p in rules.references.items() if c in lead})
    different = sum((F.coalesce(F.bit_count(m), F.lit(0)) for m in masks), F.lit(0))
    whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in lead], F.lit(True))
    return groups.where(_any([F.col("_fault"), whole & (F.col("_rows") > different), *orphans])).select(*lead)


def _in_faulty_groups(df: DataFrame, rules: Rules) -> DataFrame:
    groups = sized(_faulty_groups(df, rules), "faulty-groups")
    if groups.isEmpty():
        return df.limit(0)
    same = reduce(lambda a, b: a & b, [df[c].eqNullSafe(groups[c]) for c in groups.columns], F.lit(True))
    return df.join(groups, same, "left_semi")


def faulty_keys(df: DataFrame, rules: Rules) -> DataFrame:
    """The keys that break any rule, from one scan and one aggregation.

    Cheaper than `violations`, which reads the table once per rule; it tells
    whether there is anything to list. With `few`, only the groups that have a
    fault are aggregated by their whole key.
    """
    if rules.few:
        df = _in_faulty_groups(df, rules)
    df, orphans = _with_orphans(df, rules.references)
    whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in rules.key])
    found = df.groupBy(*rules.key).agg(F.count("*").alias("_rows"), F.bool_or(_any([*_row_faults(rules), *orphans])).alias("_fault"))
    return found.where(F.col("_fault") | (whole & (F.col("_rows") > 1))).select(*rules.key)


class ValidationError(ValueError):
    """A load was refused because its candidate tables break declared rules."""

    def __init__(self, what: str, examples: list, count: int):
        self.examples = examples
        self.count = count
        super().__init__(f"{what}: {count} violation(s), e.g. {examples}")


def refuse_if_any(violations: DataFrame, what: str, show: int = 10) -> None:
    """Raise ValidationError when `violations` has rows; only a few reach the driver."""
    examples = [tuple(r) for r in violations.limit(show).collect()]
    if examples:
        raise ValidationError(what, examples, violations.count() if len(examples) == show else len(examples))


def refuse_broken(tables: dict[str, tuple[DataFrame, Rules]], what: str) -> None:
    """Raise ValidationError when a table breaks its rules; the violations are listed only then."""
    if any(not faulty_keys(df, rules).isEmpty() for df, rules in tables.values()):
        refuse_if_any(union_all([violations(df, name, rules) for name, (df, rules) in tables.items()]), what)
