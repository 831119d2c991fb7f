"""Parsing delivered CSV files held as text lines.

Deliveries arrive as ``(file_name, line_no, line)`` rows, one per physical
line.  Line 1 of every file is a header and empty lines are ignored.  The
other lines are split into fields with a regular expression evaluated in the
JVM (no Python per row):

* fields are comma-separated and may be double-quoted, ``""`` standing for
  one quote inside a quoted field;
* an unquoted empty field is NULL, a quoted empty field is the empty string;
* integers are an optional minus sign and digits, money the same with at
  most two decimal places; anything else in a numeric field is bad;
* a line is bad when it does not split cleanly, has the wrong number of
  fields, or has a value that does not fit its column type.

Kinds of file are told apart by their name prefix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.sources.schemas import PRODUCT_SCHEMA, TRANSACTION_SCHEMA

# One field preceded by its comma (the line is parsed with a leading comma,
# so no field is ever a zero-length match).
# Possessive repeats keep the matcher's stack flat however long a quoted field is.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*)'
INTEGER_PATTERN = r"^-?[0-9]+\z"
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# The same field for engines without possessive repeats.
FIELD_PATTERN_SQL = r',("(?:[^"]|"")*"|[^,"]*)'


@dataclass(frozen=True)
class DeliveryKind:
    name: str
    prefix: str
    schema: T.StructType


TRANSACTIONS = DeliveryKind("transaction_data", "transaction_data_", TRANSACTION_SCHEMA)
PRODUCTS = DeliveryKind("product", "product_", PRODUCT_SCHEMA)
KINDS = [TRANSACTIONS, PRODUCTS]


def data_lines(deliveries: DataFrame, kind: DeliveryKind | None = None) -> DataFrame:
    """Lines other than headers and empty lines, optionally of one kind of file."""
    lines = deliveries.where((F.col("line_no") != 1) & (F.col("line") != ""))
    if kind is not None:
        lines = lines.where(F.col("file_name").startswith(kind.prefix))
    return lines


def _field_value(token: Column) -> Column:
    """Unquote a raw field: NULL when unquoted and empty, '' when quoted and empty."""
    inner = F.replace(F.substring(token, F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"'))
    return F.when(token.startswith('"'), inner).when(token == "", F.lit(None).cast("string")).otherwise(token)


def _typed(text: Column, dtype: T.DataType) -> Column:
    """A field's text as its column type; NULL when it does not parse."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))
    if isinstance(dtype, T.DecimalType):
        return F.when(text.rlike(MONEY_PATTERN), text.try_cast(dtype))
    raise TypeError(f"unsupported column type {dtype}")


def parse_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Split and type delivery lines against ``schema``.

    Returns the schema's columns plus ``file_name``, ``line_no``, ``line`` and
    ``is_bad``.  A bad line's typed columns are meaningless.  The work is
    staged (split, unquote, type, judge) so each regular expression runs once
    per line and the generated code stays small.
    """
    names = [f.name for f in schema.fields]
    prefixed = F.concat(F.lit(","), F.col("line"))
    pattern = F.lit(FIELD_PATTERN)
    split = lines.select(
        "file_name",
        "line_no",
        "line",
        F.regexp_extract_all(prefixed, pattern, 1).alias("_tokens"),
        (F.array_join(F.regexp_extract_all(prefixed, pattern, 0), "") == prefixed).alias("_clean_split"),
    )
    values = split.select(
        "file_name",
        "line_no",
        "line",
        (F.col("_clean_split") & (F.size("_tokens") == len(names))).alias("_shape_ok"),
        F.transform("_tokens", _field_value).alias("_values"),
    )
    texts = values.select(
        "file_name",
        "line_no",
        "line",
        "_shape_ok",
        *[F.try_element_at(F.col("_values"), F.lit(i + 1)).alias(f"_t{i}") for i in range(len(names))],
    )
    typed = texts.select(
        "file_name",
        "line_no",
        "line",
        "_shape_ok",
        *[F.col(f"_t{i}") for i in range(len(names))],
        *[_typed(F.col(f"_t{i}"), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)],
    )
    ok = F.col("_shape_ok")
    for i, f in enumerate(schema.fields):
        if not isinstance(f.dataType, T.StringType):
            ok = ok & (F.col(f"_t{i}").isNull() | F.col(f.name).isNotNull())
    return typed.select(*names, "file_name", "line_no", "line", (~ok).alias("is_bad"))


def parsed_kind(deliveries: DataFrame, kind: DeliveryKind) -> DataFrame:
    """Parsed data lines of one kind of file."""
    return parse_lines(data_lines(deliveries, kind), kind.schema)


def refused_files(parsed: DataFrame) -> DataFrame:
    """Files holding at least one bad line, with their bad line count."""
    return parsed.where(F.col("is_bad")).groupBy("file_name").agg(F.count(F.lit(1)).alias("bad_lines"))


def accepted_rows(parsed: DataFrame, kind: DeliveryKind) -> DataFrame:
    """Typed rows of files without any bad line, with file name and line number.

    The refused files are few (one row per file): after a size check they are
    broadcast, so excluding them never shuffles every line of a large file
    into one task.
    """
    refused = refused_files(parsed).select("file_name")
    good = parsed.join(refused, "file_name", "left_anti")
    return good.select(*[f.name for f in kind.schema.fields], "file_name", "line_no")


def good_rows(parsed: DataFrame, kind: DeliveryKind) -> DataFrame:
    """Every good line, whatever else its file holds."""
    return parsed.where(~F.col("is_bad")).select(*[f.name for f in kind.schema.fields], "file_name", "line_no")


def quarantined_lines(deliveries: DataFrame) -> DataFrame:
    """Bad data lines of every known kind of file, exactly as delivered."""
    out = None
    for kind in KINDS:
        bad = parsed_kind(deliveries, kind).where(F.col("is_bad")).select("file_name", "line_no", "line")
        out = bad if out is None else out.unionByName(bad)
    return out


def load_deliveries(deliveries: DataFrame, kind: DeliveryKind) -> tuple[DataFrame, DataFrame]:
    """(rows of accepted files, refused files) of one kind; a bad line refuses its file."""
    parsed = parsed_kind(deliveries, kind)
    return accepted_rows(parsed, kind), refused_files(parsed)


# DuckDB text of the parser, for oracles over the csv_deliveries table.

def _duck_type(dtype: T.DataType) -> str:
    if isinstance(dtype, T.IntegerType):
        return "INTEGER"
    if isinstance(dtype, T.LongType):
        return "BIGINT"
    if isinstance(dtype, T.DecimalType):
        return f"DECIMAL({dtype.precision},{dtype.scale})"
    return "VARCHAR"


def parsed_sql(kind: DeliveryKind) -> str:
    """DuckDB query of :func:`parsed_kind` for one kind of file."""
    fields = kind.schema.fields
    texts = ", ".join(f"vals[{i + 1}] AS _t{i}" for i in range(len(fields)))
    typed, ok = [], ["shape_ok"]
    for i, f in enumerate(fields):
        if isinstance(f.dataType, T.StringType):
            typed.append(f"_t{i} AS {f.name}")
            continue
        pat = INTEGER_PATTERN if isinstance(f.dataType, (T.IntegerType, T.LongType)) else MONEY_PATTERN
        expr = f"CASE WHEN regexp_matches(_t{i}, '{pat}') THEN TRY_CAST(_t{i} AS {_duck_type(f.dataType)}) END"
        typed.append(f"{expr} AS {f.name}")
        ok.append(f"(_t{i} IS NULL OR ({expr}) IS NOT NULL)")
    return f"""
WITH l AS (SELECT file_name, line_no, line, ',' || line AS p FROM csv_deliveries
           WHERE line_no <> 1 AND line <> '' AND starts_with(file_name, '{kind.prefix}')),
s AS (SELECT *, regexp_extract_all(p, '{FIELD_PATTERN_SQL}', 1) AS toks,
             array_to_string(regexp_extract_all(p, '{FIELD_PATTERN_SQL}', 0), '') = p AS clean FROM l),
v AS (SELECT *, list_transform(toks, lambda x: CASE WHEN starts_with(x, '"')
                                           THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                           WHEN x = '' THEN NULL ELSE x END) AS vals FROM s),
t AS (SELECT file_name, line_no, line, clean AND len(toks) = {len(fields)} AS shape_ok, {texts} FROM v)
SELECT {', '.join(typed)}, file_name, line_no, line, NOT ({' AND '.join(ok)}) AS is_bad FROM t
"""


def _columns(kind: DeliveryKind) -> str:
    return ", ".join(f.name for f in kind.schema.fields)


QUARANTINE_DELIVERY_LINES_SQL = " UNION ALL ".join(
    f"SELECT file_name, line_no, line FROM ({parsed_sql(k)}) WHERE is_bad" for k in KINDS
)


def _accepted_sql(kind: DeliveryKind) -> str:
    return f"""
WITH p AS ({parsed_sql(kind)})
SELECT {_columns(kind)}, file_name, line_no FROM p
WHERE file_name NOT IN (SELECT file_name FROM p WHERE is_bad)
"""


LOAD_TRANSACTION_DELIVERIES_SQL = _accepted_sql(TRANSACTIONS)
LOAD_PRODUCT_DELIVERIES_SQL = _accepted_sql(PRODUCTS)

UPSERT_PRODUCT_DELIVERIES_SQL = f"""
WITH good AS (SELECT * FROM ({parsed_sql(PRODUCTS)}) WHERE NOT is_bad AND product_id IS NOT NULL),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY file_name DESC, line_no DESC) AS rn
                       FROM good) WHERE rn = 1)
SELECT {_columns(PRODUCTS)} FROM product
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM win)
UNION ALL
SELECT {_columns(PRODUCTS)} FROM win
"""
