"""Tables as CSV text with a chosen null token."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A quoted field may hold line breaks, so a file is read by one task; this keeps files small enough for that.
ROWS_PER_FILE = 1_000_000


def _format(null_token: str, header: bool) -> dict[str, str]:
    """Options shared by both directions: every field quoted, quotes doubled, white space and backslashes kept."""
    return {"header": str(header).lower(), "nullValue": null_token, "emptyValue": "", "quote": '"', "escape": '"',
            "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, null_token: str = "NULL", header: bool = True,
              partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` to a new folder of CSV files, nulls as ``null_token``; one subfolder per partition value."""
    writer = df.write.options(**_format(null_token, header), quoteAll="true", maxRecordsPerFile=str(ROWS_PER_FILE))
    (writer.partitionBy(*partition_by) if partition_by else writer).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType, null_token: str = "NULL", header: bool = True
             ) -> DataFrame:
    """Read CSV files as ``schema``; fields equal to ``null_token`` become null.

    With a header line its names must be those of ``schema``, or reading
    fails; without one the fields are taken by position.  Text that is not a
    value of its column's type also fails instead of turning into a null.
    """
    return spark.read.schema(schema).options(**_format(null_token, header), multiLine="true", enforceSchema="false",
                                             mode="FAILFAST", maxCharsPerColumn="-1").csv(path)


def read_csv_columns(spark: SparkSession, path: str, columns: T.StructType | Sequence[str], null_token: str = "NULL"
                     ) -> DataFrame:
    """Read some columns of CSV files by their names in the header line, in the order given here.

    The files below ``path`` have one header; other paths may have theirs in another order.  A row that ends early
    has nulls in its last fields.  With a schema, text that is not a value of its column's type stops the read;
    with names only, each column gets the narrowest type that fits all its values (see :func:`column_types`).
    """
    text = spark.read.options(**_format(null_token, True), multiLine="true", enforceSchema="false", mode="PERMISSIVE",
                              maxCharsPerColumn="-1").csv(path)
    if not isinstance(columns, T.StructType):
        text = text.select(*(F.col(f"`{c}`") for c in columns))
        kinds = {r.field: r.data_type or "string" for r in column_types(text).collect()}
        return text.select(*(F.trim(F.col(f"`{c}`")).cast(kinds[c]).alias(c) if kinds[c] != "string" else F.col(f"`{c}`")
                             for c in columns))

    def typed(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            return value
        number = value.try_cast(field.dataType)
        wrong = F.concat(F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), value)
        return F.when(number.isNull() & value.isNotNull(), F.raise_error(wrong)).otherwise(number).alias(field.name)

    return text.select(*map(typed, columns))


# How numbers are written in JSON; anything else is text, such as a code with leading zeros.
NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
WHOLE = r"^-?[0-9]+$"
KINDS = ("bigint", "double", "string")


def column_types(text: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per text column, and per value of the ``by`` columns, the narrowest type that fits all its values.

    One row per group and ``field`` with ``n_null``, ``n_text`` (values that are no numbers) and ``data_type``: bigint,
    double or string, null if all values are null.  Spaces around numbers don't matter, and empty text is text.
    """
    fields = [c for c in text.columns if c not in by]

    def width(c: str) -> Column:
        value = F.trim(F.col(f"`{c}`"))
        whole = value.rlike(WHOLE) & value.try_cast("bigint").isNotNull()
        return F.when(value.isNull(), None).when(~value.rlike(NUMBER), 2).when(whole, 0).otherwise(1)

    levels = text.select(*by, *(width(c).alias(f"w{i}") for i, c in enumerate(fields)))
    found = levels.groupBy(*by).agg(*(F.struct(
        F.lit(c).alias("field"), (F.count(F.lit(1)) - F.count(f"w{i}")).alias("n_null"),
        F.count_if(F.col(f"w{i}") == 2).alias("n_text"), F.max(f"w{i}").alias("width")).alias(f"f{i}")
        for i, c in enumerate(fields)))
    names = F.array(*map(F.lit, KINDS))
    return found.select(*by, F.inline(F.array(*(f"f{i}" for i in range(len(fields)))))).select(
        *by, "field", "n_null", "n_text", F.get(names, F.col("width")).alias("data_type"))


def with_token_as_null(df: DataFrame, null_token: str) -> DataFrame:
    """``df`` as it looks after a trip through CSV: text equal to the token is null."""
    return df.select(*[F.when(F.col(f.name) != null_token, F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether both tables hold the same rows equally often, by row count and two sums of row hashes."""
    def digest(df):
        row = F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in a.columns],
                       *[F.col(c).isNull() for c in a.columns])
        return df.agg(F.count(F.lit(1)), *[F.sum(F.xxhash64(row, F.lit(i)).cast("decimal(38,0)")) for i in (1, 2)]).first()
    return tuple(digest(a)) == tuple(digest(b))
