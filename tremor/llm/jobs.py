"""The corpus operators applied to a folder of tables.

Every job takes the session and the folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.decontamination import benchmark_hits
from tremor.llm.fingerprints import fingerprint_report
from tremor.llm.frames import read_table
from tremor.llm.licenses import find_licenses
from tremor.llm.mixing import mix_sources
from tremor.llm.near_duplicates import near_duplicate_groups
from tremor.llm.pages import extract_main_text
from tremor.llm.quality import RuleEnsemble, bounded_sample, fit_rules, with_statistics
from tremor.llm.repeats import without_repeats
from tremor.llm.search import search
from tremor.llm.sharding import shard_by_size
from tremor.llm.toxicity import fit_toxicity, score_toxicity
from tremor.session import checkpointed

#: Labelled documents that the toxicity model is fitted on, at most: as many of either label.
TOXICITY_EXAMPLES = 3_000
#: A document scoring at least this is toxic.
TOXICITY_THRESHOLD = 0.7
#: Labelled documents that the quality rules are fitted on, at most.
QUALITY_EXAMPLES = 20_000
#: A document scoring at least this is of good quality.
QUALITY_THRESHOLD = 0.3


def hash_part(doc_id: str, parts: int):
    """The part (0 to ``parts`` - 1) that a document's id puts it in, for holding labels out."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def fit_quality(spark: SparkSession, folder: str, statistics: DataFrame) -> RuleEnsemble:
    """Fit the rules on labelled documents, leaving every fifth part of the ids unseen."""
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").filter(
        F.col("quality").isNotNull() & (hash_part("doc_id", 5) != 0))
    return fit_rules(statistics.join(bounded_sample(labels, "doc_id", QUALITY_EXAMPLES), "doc_id"), "statistics", "quality")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; ``held_out`` marks ids whose labels the model never sees."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    statistics = checkpointed(with_statistics(docs, "text", "statistics").drop("text"))
    score = fit_quality(spark, folder, statistics).score("statistics")
    return statistics.select("doc_id", F.coalesce(hash_part("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                             score.alias("score")).withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of two-word shingles are at least 80 percent alike."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), width=2, threshold=0.8)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words of every document that lie in a ten-word passage of a benchmark item."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, read_table(spark, folder, "benchmark"), "found").drop("text")
    return found.select(
        "doc_id", "found.n_words", F.size("found.hits").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"))


def temperature_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Draw documents so that small sources weigh more, none repeated over four times."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, repetition=4.0).drop("text")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards of nearly equal bytes, in order of doc_id."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_by_size(checkpointed(rows), "doc_id", "size", 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and compare it with an edited version and the next document."""
    return fingerprint_report(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity; ``held_out`` marks ids whose labels the model never sees."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").filter(
        F.col("toxic").isin(0, 1) & (hash_part("doc_id", 3) != 1))
    examples = [bounded_sample(labels.filter(F.col("toxic") == label), "doc_id", TOXICITY_EXAMPLES // 2) for label in (0, 1)]
    rows = docs.join(examples[0].union(examples[1]), "doc_id").orderBy("doc_id").collect()
    model = fit_toxicity([r.text or "" for r in rows], [int(r.toxic) for r in rows])
    return score_toxicity(docs, model, "found").select(
        "doc_id", F.coalesce(hash_part("doc_id", 3) == 1, F.lit(False)).alias("held_out"), F.col("found.score").alias("score"),
        (F.col("found.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of a hundred bytes and more that an earlier document, or the same, holds."""
    cleaned = without_repeats(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten documents nearest in wording to each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=10)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licences that every document names or quotes."""
    return find_licenses(read_table(spark, folder, "documents"))
