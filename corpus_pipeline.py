"""From raw documents to training tokens.

Each stage takes the documents that the one before it kept, written as Parquet
and read again, so a lost executor costs no more than its own stage's work:

- quality: documents that the classifier finds poor are dropped;
- near_duplicates: one document of each group of similar ones stays;
- decontaminate: documents that repeat benchmark passages are dropped;
- secrets: credentials in texts are masked;
- encode: whole texts become token ids.

A stage returns all columns of the documents, whatever their names; only the last adds its own.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crecer.llm import bpe, contamination, jaccard, quality, secrets
from crecer.llm.columns import ROW_KEY, with_row_keys
from crecer.plans.common import write_table
from crecer.session import new_run_dir


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
READ = ("doc_id", "text", "n_chars")  # columns that stages read; n_chars may be absent


def keeps_columns(stage: Stage) -> Stage:
    """``stage``, with all columns that it doesn't read under names that can't clash with its own.

    A column that it adds gets underscores behind its name if the documents have one of that name.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        names = {c if c in READ else f"_document_column_{i}": c for i, c in enumerate(docs.columns)}
        result = stage(spark, docs.toDF(*names), folder)
        taken = {c.lower() for c in docs.columns}
        shown = []
        for column in result.columns:
            name = names.get(column)
            if name is None:
                name = column
                while name.lower() in taken:
                    name += "_"
            shown.append(name)
        return result.toDF(*shown)

    return run


@keeps_columns
def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    net = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.score_documents(docs, net).where(F.col("score") >= quality.THRESHOLD).select(*docs.columns)


@keeps_columns
def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of similar documents: that with the smallest id, if any has one."""
    target = new_run_dir(spark, "one-of-each")
    rows = with_row_keys(docs, f"{target}/documents")
    found = jaccard.similar_documents(rows.select(F.col(ROW_KEY).alias("doc_id"), "text")).where("n_links > 0")
    found = found.select(F.col("doc_id").alias(ROW_KEY), "class_id").join(rows.select(ROW_KEY, "doc_id"), ROW_KEY)
    found = write_table(found, f"{target}/groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY))[ROW_KEY]
    kept = found.groupBy("class_id").agg(first.alias(ROW_KEY))
    others = found.join(kept, ROW_KEY, "left_anti").select(ROW_KEY)
    return rows.join(others, ROW_KEY, "left_anti").select(*docs.columns)


@keeps_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    found = contamination.find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(~contamination.contaminated()).select(*docs.columns)


@keeps_columns
def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    found = secrets.with_secrets(docs, new_run_dir(spark, "secret-ledger"))
    masked = found.withColumn("text", secrets.masked())
    if "n_chars" in docs.columns:
        length = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
        masked = masked.withColumn("n_chars", length)
    return masked.select(*docs.columns)


@keeps_columns
def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, as packed 32-bit integers, with their number."""
    table = bpe.rank_table(spark, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    encoded = bpe.encode(docs, table, keep=[c for c in docs.columns if c not in ("text", "n_chars")])
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontaminate", drop_contaminated),
    ("secrets", mask_secrets),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    target = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{target}/{name}")
    return docs
