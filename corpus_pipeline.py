"""Build a training corpus from raw documents, stage by stage.

``run`` applies the stages in order to the ``documents`` table of a folder.
Each stage is a function of the session, the documents so far and the folder;
its result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.decontamination import without_benchmark
from tremor.llm.frames import free_name, read_table
from tremor.llm.jobs import QUALITY_THRESHOLD, fit_quality
from tremor.llm.mixing import mix_sources
from tremor.llm.near_duplicates import near_duplicate_groups
from tremor.llm.quality import keep_good, with_statistics
from tremor.llm.sharding import shard_by_size
from tremor.session import scratch_path

SHARDS = 8


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality rules accept; the rules learn from the labelled ones."""
    examples = docs.select("doc_id", "text")
    return keep_good(docs, fit_quality(spark, sf_dir, with_statistics(examples, "text", "statistics")), QUALITY_THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80 percent alike.

    Of rows that repeat both doc_id and text one stays, also where the doc_id is null.
    """
    copies = near_duplicate_groups(docs, width=5, threshold=0.8).filter("NOT kept").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.groupBy(F.col("doc_id").alias("again")).count().filter("count > 1").select("again")
    same = F.col("doc_id").eqNullSafe(F.col("again"))
    return kept.join(repeated, same, "left_anti").union(
        kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, at most twice, so that large ones weigh less; none is lost."""
    return mix_sources(docs, repetition=2.0).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document and its place there; shards have nearly equal bytes."""
    size = free_name(docs, "size")
    sized = docs.withColumn(size, (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long"))
    return shard_by_size(sized, "doc_id", size, SHARDS).drop(size)


STAGES = [
    ("quality", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
