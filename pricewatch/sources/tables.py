"""Table sources and sinks.

Readers bind the declared schemas of :mod:`pricewatch.schemas` and select
columns by name, so column order in a file never changes meaning. Writers
overwrite or append whole tables, or replace what the runs of a job stored, which
keeps reruns idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricewatch import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_landed(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read landed rows of table ``name`` (for example ``responses``) as Parquet or JSON lines.

    JSON is read with the declared schema, so a landing process that writes
    one JSON object per fetch needs no schema inference.
    """
    schema = schemas.TABLES[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "json":
        return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path).select(*schema.fieldNames())
    raise ValueError(f"unsupported format: {fmt}")


def _csv_reader(spark: SparkSession, schema: StructType):
    # The schema must follow the file's column order: callers build it from the header.
    # enforceSchema=false makes another file with a differing header an error.
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
    )


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load the product catalog from CSV or Parquet, selecting columns by name.

    Extra columns in the file are ignored; the result carries
    ``input_seq, product, listing_url, own_price, brand``. Rows of a CSV file without
    ``input_seq`` are numbered in file order.
    """
    cols = [f.name for f in schemas.CATALOG.fields]
    if fmt == "parquet":
        return spark.read.schema(schemas.CATALOG).parquet(path).select(*cols)
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        df = _csv_reader(spark, StructType(_header_schema(header, schemas.CATALOG))).csv(path)
        df = _with_row_id(df)
        return df.select(*[_col_or_null(df, f) for f in schemas.CATALOG.fields])
    raise ValueError(f"unsupported catalog format: {fmt}")


def _header_schema(header: list[str], declared: StructType) -> list[StructField]:
    """Schema in file-column order: declared types by name, strings elsewhere."""
    by_name = {f.name: f for f in declared.fields}
    return [by_name.get(h, StructField(h, StringType(), True)) for h in header]


def _with_row_id(df: DataFrame) -> DataFrame:
    """Give rows of a hand-kept list an ``input_seq`` from 1 in file order, unless they have one.

    Such lists are read with ``multiLine``, which never splits a file, so the same file
    always gets the same numbers. Over several files they are unique, with gaps.
    """
    if "input_seq" in df.columns:
        return df
    return df.withColumn("input_seq", F.monotonically_increasing_id() + 1)


def _col_or_null(df: DataFrame, field: StructField):
    if field.name in df.columns:
        return F.col(field.name).cast(field.dataType).alias(field.name)
    return F.lit(None).cast(field.dataType).alias(field.name)


def read_url_list(spark: SparkSession, path: str, url_col: str, site: str) -> DataFrame:
    """Load one shop's listing URLs from a headed CSV.

    The URL column is chosen by header name; every row is kept, repeated URLs
    included. ``input_seq`` is the file's own, or else the row's place in the file.
    """
    header = spark.read.option("header", True).csv(path).columns
    if url_col not in header:
        raise ValueError(f"column {url_col!r} not in {header}")
    fields = [
        StructField(h, schemas.LISTING_URLS["input_seq"].dataType if h == "input_seq" else StringType(), True)
        for h in header
    ]
    df = _csv_reader(spark, StructType(fields)).csv(path)
    return _with_row_id(df).select("input_seq", F.lit(site).alias("site"), F.col(url_col).alias("url"))


def write_csv_offers(df: DataFrame, path: str) -> None:
    """Overwrite a headed UTF-8 CSV extract (one folder of part files).

    Quotes are escaped by doubling and white space is kept as it is, so text
    such as ``" 12,99 €"`` or multi-line titles read back unchanged.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("emptyValue", "")
        .csv(path)
    )


def read_csv_offers(spark: SparkSession, path: str, schema: StructType = schemas.RAW_OFFERS) -> DataFrame:
    """Read a CSV extract back with a declared schema, binding columns by header name."""
    header = spark.read.option("header", True).csv(path).columns
    df = (
        _csv_reader(spark, StructType(_header_schema(header, schema)))
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.select(*[f.name for f in schema.fields])


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, whole (``overwrite``/``append``).

    Overwriting also removes partitions that no longer have rows, whatever the session's
    overwrite mode. To replace single runs use :func:`replace_runs`. The rows of a partition
    are brought together first, else every task would leave a small file in each of them.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def save_offers_table(df: DataFrame, name: str = "products", path: str | None = None,
                      bucket_by: tuple[str, ...] | None = None, buckets: int | None = None) -> None:
    """Replace catalog table ``name`` with ``df``.

    With ``path`` the table is external at that location; otherwise it lives
    in the session's warehouse. With ``bucket_by`` its rows are stored in buckets of these
    columns, as many as the session has shuffle partitions unless ``buckets`` is given, and
    jobs that group or join by them read it without a shuffle.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if bucket_by:
        buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        writer = df.repartition(buckets, *bucket_by).write.mode("overwrite").format("parquet")
        writer = writer.bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def replace_runs(df: DataFrame, path: str, runs: DataFrame, key: str = "run_date") -> None:
    """Replace everything that the runs named in ``runs`` stored under ``path`` with the rows of ``df``.

    Other runs stay. Partitions without rows are never overwritten, so each run also gets
    one row that only says that it was written. A run that no longer has rows thus loses
    its old ones. :func:`read_runs` leaves those rows out.
    """
    written = runs.select(key).distinct().withColumn("is_row", F.lit(False))
    (
        df.withColumn("is_row", F.lit(True))
        .unionByName(written, allowMissingColumns=True)
        .hint("rebalance", key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .parquet(path)
    )


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table written by :func:`replace_runs`."""
    return spark.read.parquet(path).where("is_row").drop("is_row")
