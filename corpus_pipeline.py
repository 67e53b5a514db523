"""The corpus pipeline: from stored documents to encoded training text.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written
as Parquet and read back as the next stage's ``docs``. All but the last keep the columns
of documents. :func:`run` applies the stages to the stored documents. Every stage works row
by row on repeated rows unless it says otherwise, and gives an empty result for an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.bpe import encode_documents
from pricewatch.llm.decontamination import contaminated_documents
from pricewatch.llm.documents import read_documents
from pricewatch.llm.near_duplicates import near_duplicate_classes
from pricewatch.llm.personal_data import redacted
from pricewatch.llm.pretokens import read_tokenizer
from pricewatch.llm.quality import passes_quality
from pricewatch.sources.workdir import new_work_dir

ROW_KEY = "pipeline_row_key"


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; texts that are null or empty fail them."""
    return docs.where(passes_quality("text"))


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows with a key of their own each, as ids may be missing or repeated; stored, so that keys stay the same."""
    path = new_work_dir(spark, "keyed-documents")
    docs.withColumn(ROW_KEY, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of near duplicates, keep one row: that with the least id, or any if none has an id.

    Texts without words, null ones included, are no duplicates of each other.
    """
    keyed = with_row_keys(spark, docs)
    classes = near_duplicate_classes(keyed, id_col=ROW_KEY).select(F.col("doc_id").alias(ROW_KEY), "class_id")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW_KEY)
    first = keyed.select(ROW_KEY, "doc_id").join(classes, ROW_KEY).groupBy("class_id").agg(F.min_by(ROW_KEY, order).alias(ROW_KEY))
    return keyed.join(first, ROW_KEY, "left_semi").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark texts; null or empty texts hold none and stay."""
    benchmark, keyed = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"), with_row_keys(spark, docs)
    found = contaminated_documents(keyed, benchmark, id_col=ROW_KEY).select(F.col("doc_id").alias(ROW_KEY)).distinct()
    return keyed.join(found, ROW_KEY, "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text. A null text stays null."""
    text = redacted(docs.sparkSession)(F.col("text"))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids, and the text decoded from them; a null or empty text has no ids."""
    return encode_documents(docs, read_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", redact_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs, folder = read_documents(spark, tables_dir), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
