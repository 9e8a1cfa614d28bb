"""CSV outputs, such as one-row reports and predictions.

Lines are formatted with column expressions and written with the text writer. Spark's CSV
writer skips a row whose fields are all null, since it would be an empty line, and the reports
need exactly one line per row, with an empty field for a null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tabular_insights.sinks.text import read_lines_back


def _field(df: DataFrame, name: str) -> Column:
    col = F.col("`" + name.replace("`", "``") + "`")
    text = col if isinstance(df.schema[name].dataType, StringType) else col.cast("string")
    needs_quotes = text.rlike('[",\r\n]') | text.startswith(" ") | text.endswith(" ") | (text == "")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def csv_line(df: DataFrame) -> Column:
    """One CSV line per row: fields joined by commas, a null as an empty field, text quoted
    only when it holds a comma, a quote, a line break, edge spaces or nothing."""
    return F.concat_ws(",", *[_field(df, c) for c in df.columns])


def write_csv(
    df: DataFrame, path: str, header: bool = True, single_file: bool = True, mode: str = "overwrite"
) -> None:
    """Write CSV, replacing earlier output by default.

    With ``single_file`` the rows move to one partition right before the write, so the work
    before it keeps its parallelism; the header line is sorted in front of the data lines with
    a two-valued key (a linear radix sort). Without it every task writes its own part file,
    and no header is written.
    """
    lines = df.select(F.lit(1).alias("_order"), csv_line(df).alias("value"))
    if not single_file:
        if header:
            raise ValueError("a header needs a single-file output")
        lines.select("value").write.mode(mode).text(path)
        return
    if header:
        head = df.sparkSession.createDataFrame([(0, ",".join(df.columns))], "_order int, value string")
        lines = head.unionByName(lines)
    one = lines.repartition(1).sortWithinPartitions("_order")
    one.select("value").write.mode(mode).text(path)


def read_csv_back(spark: SparkSession, path: str, schema: StructType | str, header: bool = True) -> DataFrame:
    """Read a CSV output back, one row per data line (empty lines included).

    With ``header`` the output is a single file whose first line is the header.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    if header:
        lines = read_lines_back(spark, path, numbered=True).where(F.col("line_no") > 1).select("value")
    else:
        lines = spark.read.text(path)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in struct.fields)
    # Quotes inside quoted fields are doubled, as written by write_csv.
    return lines.select(F.from_csv(F.col("value"), ddl, {"escape": '"'}).alias("r")).select("r.*")
