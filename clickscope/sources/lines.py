"""Line-oriented inputs: plain text files, raw click log lines and CSV click records.

A raw click line is ``user, url, ts_ms``. Two parsers are offered:

* ``parse_click_lines``: the plain comma split of the streaming jobs. Split on ',', no
  quoting; at least three fields; the first three stripped of every character up to U+0020
  at both ends; the third a signed decimal 64-bit integer; extra fields ignored.
* ``parse_csv_records``: a CSV record of exactly three fields. Fields are split on ','
  outside double quotes, a quoted field loses its quotes, spaces and tabs around a field and
  a trailing carriage return are ignored, empty and all-space lines are skipped.

Both keep every line's identity, so rejected lines can go to a quarantine output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.functions.text import java_trim, signed_long

CLICK_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TEXT_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])


def click_lines_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/click_lines.parquet"


def read_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CLICK_LINE_SCHEMA).parquet(click_lines_path(data_dir))


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(TEXT_LINE_SCHEMA).parquet(f"{data_dir.rstrip('/')}/text_lines.parquet")


def read_text_files(spark: SparkSession, path: str, stream: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files as rows of ``value`` (the line without its line break) and ``file_name``.

    As a stream, every new file in ``path`` is read once.
    """
    if stream:
        reader = spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.load(path)
    else:
        df = spark.read.text(path)
    return df.withColumn("file_name", F.col("_metadata.file_path"))


def click_fields(line: Column) -> Column:
    """Struct(ok, user, url, ts_ms) from a raw click line by the plain comma split."""
    fields = F.split(line, ",", -1)
    enough = F.size(fields) >= 3
    user = java_trim(F.get(fields, 0))
    url = java_trim(F.get(fields, 1))
    ts = signed_long(java_trim(F.get(fields, 2)))
    ok = enough & ts.isNotNull()
    return F.struct(
        ok.alias("ok"),
        F.when(ok, user).alias("user"),
        F.when(ok, url).alias("url"),
        F.when(ok, ts).alias("ts_ms"),
    )


def parse_click_lines(lines: DataFrame, line: str = "line", strict: bool = False) -> DataFrame:
    """Add ``ok``, ``user``, ``url`` and ``ts_ms`` parsed from ``line``; nulls where not ok.

    With ``strict`` the job fails on the first line that does not parse.
    """
    parsed = lines.withColumn("_p", click_fields(F.col(line)))
    if strict:
        parsed = parsed.withColumn(
            "_p", F.when(F.col("_p.ok"), F.col("_p")).otherwise(
                F.raise_error(F.concat(F.lit("unparsable click line: "), F.col(line)))))
    return parsed.select("*", "_p.ok", "_p.user", "_p.url", "_p.ts_ms").drop("_p")


def valid_clicks(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("ok")).drop("ok")


def rejected_lines(parsed: DataFrame, keep: tuple[str, ...] = ("line_id", "line")) -> DataFrame:
    """The quarantine: lines that did not parse, with their identity and raw text."""
    return parsed.where(~F.col("ok")).select(*keep)


# A CSV record of exactly three fields; each field is a double-quoted string (which may hold
# commas) or an unquoted run without commas, with spaces and tabs around it, and an optional
# carriage return at the end of the line.
_CSV_FIELD = r'[ \t]*(?:"([^"]*)"|([^,]*?))[ \t]*'
CSV_THREE_FIELDS = "^" + _CSV_FIELD + "," + _CSV_FIELD + "," + _CSV_FIELD + r"\r?\z"


def csv_fields(line: Column) -> Column:
    """Struct(ok, skip, user_name, url, ts) of a three-field CSV click record."""
    matched = line.rlike(CSV_THREE_FIELDS)

    def field(i: int) -> Column:
        # Exactly one of the quoted and plain groups takes part; the other extracts as "".
        return F.concat(F.regexp_extract(line, CSV_THREE_FIELDS, 2 * i - 1),
                        F.regexp_extract(line, CSV_THREE_FIELDS, 2 * i))

    ts = signed_long(field(3))
    skip = F.rtrim(F.regexp_replace(line, r"\r$", "")) == F.lit("")
    ok = ~skip & matched & ts.isNotNull()
    return F.struct(
        ok.alias("ok"), skip.alias("skip"),
        F.when(ok, field(1)).alias("user_name"),
        F.when(ok, field(2)).alias("url"),
        F.when(ok, ts).alias("ts"),
    )


def parse_csv_records(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``ok``, ``user_name``, ``url`` and ``ts``; empty and all-space lines are removed."""
    parsed = lines.withColumn("_p", csv_fields(F.col(line)))
    parsed = parsed.where(~F.col("_p.skip"))
    return parsed.select("*", "_p.ok", "_p.user_name", "_p.url", "_p.ts").drop("_p")


def declare_table(spark: SparkSession, name: str, columns: str, source: str, folder: str,
                  options: dict[str, str] | None = None) -> None:
    """Declare table ``name`` over the files in ``folder``. Declaring it again replaces only its
    definition, never the files."""
    def quoted(text: str) -> str:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"

    given = ", ".join(f"{key} {quoted(value)}" for key, value in (options or {}).items())
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING {source} "
              + (f"OPTIONS ({given}) " if given else "") + f"LOCATION {quoted(folder)}")


def declare_csv_source(spark: SparkSession, database: str, table: str, folder: str) -> DataFrame:
    """Declare a typed table ``database.table`` (user_name, url, ts) over headerless CSV files.

    Spaces around fields are ignored (the files put one after each comma), a quoted field may
    hold commas, and malformed records read as nulls instead of failing the job. The database is
    created if absent.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    declare_table(spark, f"`{database}`.`{table}`", "user_name STRING, url STRING, ts BIGINT", "csv", folder,
                  {"header": "false", "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true",
                   "mode": "PERMISSIVE"})
    return spark.table(f"`{database}`.`{table}`")
