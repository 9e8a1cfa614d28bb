"""Table profiles: null counts, schema and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def null_counts(df: DataFrame) -> DataFrame:
    """One row, one ``bigint`` per column: rows where that column is null, in one pass.

    NaN, empty strings and empty arrays are values, not nulls.
    """
    return df.agg(*[F.count_if(_quoted(c).isNull()).alias(c) for c in df.columns])


SCHEMA_PROFILE = StructType(
    [
        StructField("position", IntegerType(), False),
        StructField("name", StringType(), False),
        StructField("type", StringType(), False),
        StructField("nullable", BooleanType(), False),
    ]
)


def required_columns(table: DataFrame) -> set[str]:
    """Columns that a stored Parquet table declares as never null.

    Spark's reader marks every column as nullable, so the footer of the table's first file is asked.
    """
    spark = table.sparkSession
    jvm, parquet = spark._jvm, spark._jvm.org.apache.parquet.hadoop
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(table.inputFiles()[0]))
    file = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(path, spark._jsc.hadoopConfiguration()))
    try:
        fields = file.getFooter().getFileMetaData().getSchema().getFields()
        return {f.getName() for f in fields if f.getRepetition().name() == "REQUIRED"}
    finally:
        file.close()


def describe_schema(df: DataFrame, required: set[str] = frozenset()) -> DataFrame:
    """The columns of ``df``: 1-based position, name, SQL type and nullability. Reads no rows.

    Columns in ``required`` are never null, whatever ``df`` says.
    """
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable and f.name not in required)
        for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(rows, SCHEMA_PROFILE)


def preview(df: DataFrame, n: int = 5, order_by: list[Column] | None = None) -> DataFrame:
    """Up to ``n`` rows; in no stated order unless ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
