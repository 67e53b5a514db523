"""Lists as users keep them: headed CSV files without row ids, numbered in file order.

Spark's own CSV reader skips blank lines, although in a list with one column a blank line
is an entry, and it can't split files whose values hold line breaks. Here a file is read
line by line in parallel. A line starts an entry if the quotes before it are even in
number, and both the quotes and the entries before each part of a file come from small
counts per part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

PART = ["file", "start"]


def _running(rows: DataFrame, count: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``count`` over all lines before, in file order."""
    parts = rows.groupBy(*PART).agg(F.sum(count).alias("n"))
    before = W.orderBy(*PART).rowsBetween(W.unboundedPreceding, -1)  # one row per part of a file
    offsets = parts.select(*PART, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset"))
    inside = W.partitionBy(*PART).orderBy("line").rowsBetween(W.unboundedPreceding, -1)
    return rows.join(offsets, PART).withColumn(out, F.coalesce(F.sum(count).over(inside), F.lit(0)) + F.col("_offset")).drop("_offset")


def read_list(spark: SparkSession, path: str) -> DataFrame:
    """``row_no`` and the file's columns, as text, of every entry of a headed UTF-8 CSV list.

    ``path`` is a file, or a folder of files that each have the header and follow each
    other by name. Entries are numbered 1..N without gaps, those with only empty fields
    included. Empty fields are null; everything else stays as it is, with white space,
    commas, quotes and line breaks. Quotes inside a value must be doubled, and the value
    in quotes.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), "value")
    header = lines.where("start = 0").orderBy("file", "line").select("value").first()
    if header is None:
        raise ValueError(f"no header in {path}")
    names = next(iter(_split_header(header.value)))
    first = F.row_number().over(W.partitionBy(*PART).orderBy("line")) == 1
    body = lines.withColumn("first", first & (F.col("start") == 0)).where("not first").drop("first")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    opened = _running(body.withColumn("quotes", quotes), "quotes", "before")
    starts = opened.withColumn("starts", F.when(F.col("before") % 2 == 0, 1).otherwise(0))
    numbered = _running(starts, "starts", "entry").select((F.col("entry") + F.col("starts")).alias("row_no"), "file", "line", "value")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("file", "line", "value"))), lambda r: r["value"]), "\n")
    entries = numbered.groupBy("row_no").agg(F.regexp_replace(text, "\r$", "").alias("entry"))
    schema = StructType([StructField(n, StringType()) for n in names])
    options = {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
    fields = F.from_csv("entry", F.lit(schema.simpleString()), options)
    return entries.select("row_no", fields.alias("f")).select(
        F.col("row_no").cast("long").alias("row_no"), *[F.nullif(F.col("f")[n], F.lit("")).alias(n) for n in names])


def _split_header(line: str) -> list[list[str]]:
    import csv

    return list(csv.reader([line.removeprefix("﻿").removesuffix("\r")]))


def read_input_lists(spark: SparkSession, catalog: str, url_lists: dict[str, str]) -> DataFrame:
    """``list, row_no, product, url, own_price`` of the catalog and the shops' URL lists.

    ``url_lists`` has the path of each shop's list. Columns are found by name, in any
    order; the catalog needs ``product``, ``listing_url`` and ``own_price``, the others ``url``.
    """
    price = F.col("own_price").try_cast("double")
    found = read_list(spark, catalog).select(
        F.lit("catalog").alias("list"), "row_no", "product", F.col("listing_url").alias("url"),
        F.when(~F.isnan(price), price).alias("own_price"))
    for name, path in url_lists.items():
        found = found.unionByName(read_list(spark, path).select(F.lit(name).alias("list"), "row_no", "url"), allowMissingColumns=True)
    return found
