"""Parse CSV export files held as one row per physical line.

Each line is tokenized with Java regular expressions inside Spark SQL, so the
parse runs JVM-side in generated code with no Python per row, and it is a
per-line map: files of any size and number spread over all tasks.

Line rules: one leading U+FEFF and one trailing carriage return are ignored;
blank lines and lines equal to the header are skipped. Fields are separated
by commas; a field opening with a double quote runs to its closing quote,
and a doubled quote inside stands for one quote. A line is valid when it has
exactly 14 fields and every non-empty numeric field parses. Other lines are
rejected with a reason: ``unclosed_quote``, ``field_count`` or ``bad_number``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vinoscope.schemas import CSV_COLUMNS, CSV_HEADER, CSV_TYPES

HEADER_TEXT = ",".join(CSV_HEADER)

# A quoted field: possessive, so a quote inside is either doubled or closing.
_QUOTED = '"(?:[^"]|"")*+"[^,]*'
# An unquoted field starts with neither a quote nor a comma; it may be empty.
_UNQUOTED = '[^",][^,]*'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED}|)"
# Every quote that opens a field closes before the line ends.
WELL_FORMED = f"\\A{_FIELD}(?:,{_FIELD})*+\\z"
# One match per field once the line is prefixed with a comma.
FIELD_TOKEN = f',({_QUOTED}|[^,]*)'
_QUOTED_PARTS = '\\A"((?:[^"]|"")*+)"(.*)\\z'

INT_PATTERN = "\\A[+-]?[0-9]+\\z"
DECIMAL_PATTERN = "\\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"


def strip_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "\\A\ufeff", ""), "\r\\z", "")


def split_fields(text: Column) -> Column:
    """The raw field tokens of a well-formed line (quotes still in place)."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_TOKEN), 1)


def field_value(token: Column) -> Column:
    """A token's value: quotes removed and doubled quotes undone; empty is null."""
    quoted = F.concat(F.regexp_replace(F.regexp_extract(token, _QUOTED_PARTS, 1), '""', '"'),
                      F.regexp_extract(token, _QUOTED_PARTS, 2))
    value = F.when(token.startswith('"'), quoted).otherwise(token)
    return F.nullif(value, F.lit(""))


def is_int32(value: Column) -> Column:
    return value.rlike(INT_PATTERN) & value.try_cast("int").isNotNull()


def is_int64(value: Column) -> Column:
    return value.rlike(INT_PATTERN) & value.try_cast("bigint").isNotNull()


def is_decimal(value: Column) -> Column:
    return value.rlike(DECIMAL_PATTERN) & value.try_cast("double").isNotNull()


def _parses(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.IntegerType):
        return is_int32(value)
    if isinstance(dtype, T.DoubleType):
        return is_decimal(value)
    return F.lit(True)


def _computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` through a one-row generator.

    Later expressions read the generator's output columns, so the optimizer
    cannot copy an expensive expression into every place that uses it.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def tokenize(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``text`` (stripped line), ``kind`` and ``tokens`` (raw fields).

    ``kind`` is ``blank``, ``header``, ``unclosed_quote`` or ``fields``;
    ``tokens`` is set for ``fields`` lines only. Each line is stripped and
    tokenized exactly once.
    """
    stripped = _computed_once(lines, text=strip_line(F.col(line_col)))
    text = F.col("text")
    kind = (F.when(text == F.lit(""), F.lit("blank"))
            .when(text == F.lit(HEADER_TEXT), F.lit("header"))
            .when(~text.rlike(WELL_FORMED), F.lit("unclosed_quote"))
            .otherwise(F.lit("fields")))
    split = _computed_once(stripped, kind=kind, raw_tokens=split_fields(text))
    return (split.withColumn("tokens", F.when(F.col("kind") == "fields", F.col("raw_tokens")))
            .drop("raw_tokens"))


def value_at(i: int, tokens: str = "tokens") -> Column:
    """The unquoted value of field ``i`` (null when empty or absent).

    Written per position rather than with a higher-order function, so the
    whole parse stays in generated code and the token array is computed once.
    """
    return field_value(F.get(F.col(tokens), i))


def classify(lines: DataFrame, columns: Sequence[str] = CSV_COLUMNS,
             types: dict[str, T.DataType] = CSV_TYPES) -> DataFrame:
    """Add ``values`` (unquoted fields), ``reason`` (null for a valid line) and ``n_fields``."""
    n = len(columns)
    tok = tokenize(lines).where(F.col("kind").isin("fields", "unclosed_quote"))
    parsed = _computed_once(tok, values=F.array(*[value_at(i) for i in range(n)]))
    bad_number = F.lit(False)
    for i, c in enumerate(columns):
        v = F.col("values")[i]
        bad_number = bad_number | (v.isNotNull() & ~_parses(v, types[c]))
    reason = (F.when(F.col("kind") == "unclosed_quote", F.lit("unclosed_quote"))
              .when(F.size("tokens") != F.lit(n), F.lit("field_count"))
              .when(bad_number, F.lit("bad_number")))
    return (parsed.withColumn("reason", reason)
            .withColumn("n_fields", F.when(F.col("kind") == "fields", F.size("tokens")).cast("int")))


def typed_rows(classified: DataFrame, keys: Sequence[str] = ("file_name", "line_no"),
               columns: Sequence[str] = CSV_COLUMNS,
               types: dict[str, T.DataType] = CSV_TYPES) -> DataFrame:
    """The valid lines as typed rows under the declared schema (no inference)."""
    return (classified.where(F.col("reason").isNull())
            .select(*keys, *[F.col("values")[i].cast(types[c]).alias(c) for i, c in enumerate(columns)]))


def rejected_rows(classified: DataFrame, keys: Sequence[str] = ("file_name", "line_no"),
                  line_col: str = "line") -> DataFrame:
    """The invalid lines with their original text, reason and field count."""
    return (classified.where(F.col("reason").isNotNull())
            .select(*keys, line_col, "reason", "n_fields"))


def infer_types(lines: DataFrame, width: int = len(CSV_HEADER),
                order: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Infer each column's type from every line that splits into ``width`` fields.

    A column is ``int`` when every non-empty value is an integer within 32
    bits, else ``bigint`` within 64 bits, else ``double`` when every value is
    a decimal number, else ``string``; with no non-empty value it is
    ``string``. All columns are decided in one aggregation; the column names
    come from the first non-blank line of the first file.
    """
    tok = tokenize(lines)
    tok = _computed_once(tok, values=F.array(*[value_at(i) for i in range(width)]))
    counted = (F.col("kind") == "fields") & (F.size("tokens") == F.lit(width))
    aggs = [F.min_by(F.when(F.col("kind") != "blank", F.col("text")),
                     F.when(F.col("kind") != "blank", F.struct(*order))).alias("h")]
    for i in range(width):
        v = F.col("values")[i]
        present = counted & v.isNotNull() & (v != F.lit(""))
        aggs += [F.count_if(present).alias(f"n{i}"),
                 F.bool_and(F.when(present, is_int32(v))).alias(f"i{i}"),
                 F.bool_and(F.when(present, is_int64(v))).alias(f"l{i}"),
                 F.bool_and(F.when(present, is_decimal(v))).alias(f"d{i}")]
    verdict = tok.agg(*aggs).withColumn("names", split_fields(F.col("h")))
    structs = []
    for i in range(width):
        kind = (F.when(F.col(f"n{i}") == 0, F.lit("string"))
                .when(F.col(f"i{i}"), F.lit("int"))
                .when(F.col(f"l{i}"), F.lit("bigint"))
                .when(F.col(f"d{i}"), F.lit("double"))
                .otherwise(F.lit("string")))
        structs.append(F.struct(F.lit(i + 1).alias("position"), value_at(i, "names").alias("column_name"),
                                kind.alias("inferred_type")))
    return verdict.select(F.inline(F.array(*structs)))
