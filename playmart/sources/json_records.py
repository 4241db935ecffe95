"""Staging JSON text as typed rows, with bad records set aside.

Raw records arrive as text: one log line per event, one file body per
song.  Each record is parsed once into a ``VARIANT`` (JVM-side, no Python)
and every staged column is read from it by a JSON path.  Conversion rules:

* a record must be one complete JSON object, else it is ``malformed``;
* keys match exactly, absent keys and JSON ``null`` give NULL, extra keys
  are ignored, strings keep their decoded text, and an empty string is NULL;
* a numeric column accepts a JSON number or a string holding one; integer
  columns accept a zero fraction (``1540919166796.0``) and reject any other
  fraction or a value outside the type's range; doubles must be finite.
  Spark reads an unquoted number with an exponent as a double, so a fraction too
  small for one is not seen there.  Anything else is a ``type`` error;
* a string longer than its declared width (in code points) is a ``width``
  error.

The first rule that fails names the record's ``reason``; good records have
a NULL reason.  Loading never drops a bad record silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.schemas import TableSpec

REASON_MALFORMED = "malformed"
REASON_TYPE = "type"
REASON_WIDTH = "width"

_NUMBER = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$"
_WS = "[ \\t\\n\\r]*"
_INT_RANGES = {
    "int": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1),
}


def key_path(key: str) -> str:
    """JSON path selecting one top-level key exactly (case included)."""
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def is_blank(text: Column) -> Column:
    """Empty or white-space-only records, which are skipped, not rejected."""
    return text.isNull() | text.rlike(f"^{_WS}$")


def object_shape(text: Column) -> Column:
    """True when the text is exactly one JSON value that starts with ``{`` and ends with ``}``.

    The variant parser stops after the first value, so trailing content is
    checked separately: wrapped as ``[text,0]`` the text must give an array
    of exactly two elements, which holds only when it is one complete value.
    """
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == F.lit(2)
    return text.rlike(f"^{_WS}\\{{") & text.rlike(f"\\}}{_WS}$") & F.coalesce(single, F.lit(False))


def _whole(text: Column) -> Column:
    """Whether a JSON number has no fraction; every digit counts, also beyond a decimal's scale."""
    digits = F.regexp_replace(F.regexp_replace(text, "[eE].*$", ""), r"[-.]", "")
    fraction = F.length(F.regexp_extract(text, r"\.(\d+)", 1))
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]\+?(-?\d+)$", 1).try_cast("bigint"), F.lit(0))
    zeros = F.length(F.regexp_extract(digits, "(0*)$", 1))
    with_exponent = (fraction - exponent <= zeros) | (zeros == F.length(digits))
    return text.rlike(r"^-?\d+(\.0+)?$") | (text.rlike("[eE]") & with_exponent)


def _numeric(text: Column, dtype: T.DataType) -> Column:
    """The text as a wide number, NULL when it is not a number as JSON writes them."""
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(text.rlike(_NUMBER) & _whole(text), text.try_cast("decimal(38,18)"))
    if isinstance(dtype, T.DoubleType):
        return F.when(text.rlike(_NUMBER), text.try_cast("double"))
    raise TypeError(f"unsupported staged type {dtype}")


def _fits(num: Column, dtype: T.DataType) -> Column:
    """Whether a parsed number is a valid value of the column type."""
    if isinstance(dtype, T.DoubleType):
        return ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
    lo, hi = _INT_RANGES[dtype.simpleString()]
    return (num == F.floor(num)) & (num >= F.lit(lo)) & (num <= F.lit(hi))


def parse_records(
    records: DataFrame,
    text_col: str,
    spec: TableSpec,
    paths: dict[str, str],
    keep: list[str],
) -> DataFrame:
    """Typed ``spec`` columns plus ``reason`` for every non-blank record.

    ``paths`` maps staged column names to JSON paths; columns without a
    path are NULL.  ``keep`` lists record columns carried along (such as
    the file path and line number) for the quarantine.

    The work is laid out in successive projections (parse once, extract
    each path once, convert each value once, then check) so that no
    expression is evaluated twice per record.
    """
    text = F.col(text_col)
    fields = spec.schema.fields
    # A key that repeats within an object is allowed; its last value counts.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = records.where(~is_blank(text))
    parsed = rows.select(*keep, F.try_parse_json(text).alias("_v"), object_shape(text).alias("_shape"))
    raw = parsed.select(
        *keep,
        (F.col("_v").isNull() | ~F.col("_shape")).alias("_malformed"),
        *[
            (F.try_variant_get(F.col("_v"), paths[f.name], "string") if f.name in paths
             else F.lit(None).cast("string")).alias(f"_r{i}")
            for i, f in enumerate(fields)
        ],
    )
    texts = raw.select(
        *keep, "_malformed",
        *[F.when(F.col(f"_r{i}") != F.lit(""), F.col(f"_r{i}")).alias(f"_s{i}") for i in range(len(fields))],
    )
    numbers = texts.select(
        *keep, "_malformed",
        *[F.col(f"_s{i}") for i in range(len(fields))],
        *[_numeric(F.col(f"_s{i}"), f.dataType).alias(f"_n{i}")
          for i, f in enumerate(fields) if not isinstance(f.dataType, T.StringType)],
    )
    values, type_errors = [], []
    for i, f in enumerate(fields):
        if isinstance(f.dataType, T.StringType):
            values.append(F.col(f"_s{i}").alias(f.name))
            continue
        n = F.col(f"_n{i}")
        ok = n.isNotNull() & _fits(n, f.dataType)
        values.append(F.when(ok, n.cast(f.dataType)).alias(f.name))
        type_errors.append(F.col(f"_s{i}").isNotNull() & ~ok)
    type_bad = F.lit(False)
    for e in type_errors:
        type_bad = type_bad | e
    typed = numbers.select(*keep, "_malformed", type_bad.alias("_type_bad"), *values)
    width_bad = F.lit(False)
    for c, w in spec.string_widths().items():
        width_bad = width_bad | F.coalesce(F.length(F.col(c)) > F.lit(w), F.lit(False))
    reason = (
        F.when(F.col("_malformed"), F.lit(REASON_MALFORMED))
        .when(F.col("_type_bad"), F.lit(REASON_TYPE))
        .when(width_bad, F.lit(REASON_WIDTH))
    )
    return typed.select(*keep, *spec.columns, reason.alias("reason"))


def split_by_reason(parsed: DataFrame, spec: TableSpec, keep: list[str], location: str) -> tuple[DataFrame, DataFrame]:
    """Write a parse once, partitioned good/bad, and read both sides back.

    Filtering the parse on ``reason`` directly would let the optimizer push
    the whole conversion into the filter and evaluate it twice; one
    partitioned write evaluates it once, and each side is then a pruned
    scan of stored rows (so it also survives executor loss).
    """
    spark = parsed.sparkSession
    parsed.withColumn("_good", F.col("reason").isNull()).write.mode("errorifexists").partitionBy(
        "_good"
    ).parquet(location)
    schema = T.StructType(parsed.schema.fields + [T.StructField("_good", T.BooleanType())])
    stored = spark.read.schema(schema).parquet(location)
    good = stored.where(F.col("_good")).select(*keep, *spec.columns)
    bad = stored.where(~F.col("_good")).select(*keep, "reason")
    return good, bad


def good_rows(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Good records of a parse that is already materialized (cached or stored)."""
    return parsed.where(F.col("reason").isNull()).select(*spec.columns)


def bad_rows(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Bad records of a parse that is already materialized (cached or stored)."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "reason")
