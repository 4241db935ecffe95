"""Data-quality jobs: required columns, string widths, key audits.

Parquet keeps no NOT NULL, width or key constraints, so they are checked
here as aggregates.  ``null_counts`` and ``width_counts`` each take one
pass with one conditional count per column; the audits only report and
never reject, as the declared keys are informational.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.schemas import TableSpec
from playmart.session import DataQualityError


def _counts(df: DataFrame, table_name: str, rows: list[tuple[str, dict, Column]], count_name: str) -> DataFrame:
    """One row per ``(column name, further fields, condition)`` with the rows that meet the condition.

    All conditions are counted in one pass; exploding one array keeps Spark from reading
    the table again for each output row.
    """
    counted = df.agg(*[F.count_if(condition).alias(f"_c{i}") for i, (_, _, condition) in enumerate(rows)])
    listed = F.array(*[F.struct(F.lit(name).alias("column_name"), *[F.lit(v).alias(k) for k, v in more.items()],
                                F.col(f"_c{i}").alias(count_name)) for i, (name, more, _) in enumerate(rows)])
    return counted.select(F.lit(table_name).alias("table_name"), F.explode(listed).alias("_row")).select("table_name", "_row.*")


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """``(table_name, column_name, null_count)`` for each listed column, zeros kept."""
    return _counts(df, table_name, [(c, {}, F.col(c).isNull()) for c in columns], "null_count")


def width_counts(df: DataFrame, table_name: str, widths: dict[str, int]) -> DataFrame:
    """``(table_name, column_name, max_width, over_count)``; length counts code points."""
    return _counts(df, table_name, [(c, {"max_width": w}, F.length(c) > w) for c, w in widths.items()], "over_count")


def require_valid(df: DataFrame, spec: TableSpec) -> None:
    """Raise ``DataQualityError`` if ``df`` breaks ``spec``'s constraints."""
    require_all_valid([(df, spec)])


def _violation_rows(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    checks = [(f"{c} is null", F.col(c).isNull()) for c in spec.required]
    checks += [(f"{c} longer than {spec.width_of(c)}", F.length(F.col(c)) > F.lit(spec.width_of(c)))
               for c in spec.checked_widths]
    if not checks:
        return None
    agg = df.agg(*[F.count_if(cond).alias(f"_v{i}") for i, (_, cond) in enumerate(checks)])
    pairs = F.array(*[
        F.struct(F.lit(label).alias("check"), F.col(f"_v{i}").alias("rows"))
        for i, (label, _) in enumerate(checks)
    ])
    return agg.select(F.lit(spec.name).alias("table_name"), F.explode(pairs).alias("_p")).select(
        "table_name", "_p.check", "_p.rows"
    )


def require_all_valid(tables: list[tuple[DataFrame, TableSpec]]) -> None:
    """Check several tables in one Spark job; raise listing every violation."""
    parts = [p for p in (_violation_rows(df, spec) for df, spec in tables) if p is not None]
    if not parts:
        return
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    bad = [r for r in union.where(F.col("rows") > 0).collect()]
    if bad:
        by_table: dict[str, list[str]] = {}
        for r in bad:
            by_table.setdefault(r["table_name"], []).append(f"{r['check']}: {r['rows']} rows")
        detail = "; ".join(f"{t}: {', '.join(sorted(v))}" for t, v in by_table.items())
        raise DataQualityError(detail)


def duplicate_keys(df: DataFrame, table_name: str, key: str, fmt: str | None = None) -> DataFrame:
    """Key values occurring more than once: ``(table_name, key_value, occurrences)``."""
    text = F.date_format(F.col(key), fmt) if fmt else F.col(key).cast("string")
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table_name).alias("table_name"), text.alias("key_value"), "occurrences")
    )


def orphan_count(fact: DataFrame, fact_col: str, dim: DataFrame, dim_col: str, label: str) -> DataFrame:
    """``(foreign_key, orphans)``: fact rows whose value has no equal dimension key."""
    keys = dim.select(F.col(dim_col).alias("_k")).distinct()
    # Counting first leaves one row per value, however often the fact repeats it.
    used = fact.groupBy(F.col(fact_col).alias("_used")).agg(F.count("*").alias("_n"))
    missing = used.join(keys, F.col("_used") == F.col("_k"), "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphans")).select(
        F.lit(label).alias("foreign_key"), "orphans"
    )
