"""Mixing sources to target weights by temperature.

A source's natural share of the tokens is raised to an exponent between 0
(all sources alike) and 1 (shares as they are) and normalised. The exponent
is found by bisection, so that the mix reaches a wanted entropy, or repeats
no source more often than allowed. Each source then fills its part of the
budget with passes over its documents, every pass in an order of its own,
the last one cut where the budget is met. Only built-in column functions are
used, and the sources themselves stay in a table of any size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.frames import free_name, uniform, with_running_total
from tremor.session import checkpointed

#: Exponents tried in one pass over the sources; each pass narrows the bracket this many times.
LADDER = 16


#: Up to so many sources their quotas go to every task; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def mixing_exponent(shares: DataFrame, entropy: float | None, repetition: float | None) -> float:
    """The exponent for a table of source shares (column ``share``, summing to 1).

    With ``entropy`` (in nats) it is the largest exponent whose mix has at
    least that entropy, or 0 where even equal weights have less. With
    ``repetition`` it is the smallest exponent at which no source is repeated
    more than that often when the largest is used once. Both: the larger.
    """
    def bracket(reached) -> tuple[float, float]:
        """Narrow [0, 1] to where ``reached`` turns true; it is true from some exponent on."""
        low, high = 0.0, 1.0
        for _ in range(5):
            steps = [low + (high - low) * i / LADDER for i in range(1, LADDER)]
            held = reached(steps)
            turned = next((i for i, ok in enumerate(held) if ok), len(steps))
            low, high = ([low, *steps])[turned], ([*steps, high])[turned]
        return low, high

    def entropies(steps: list[float]) -> list[float]:
        share = F.col("share")
        row = shares.agg(*[F.sum(share ** a) for a in steps], *[F.sum(share ** a * F.log(share)) for a in steps]).first()
        return [math.log(z) - a * e / z for a, z, e in zip(steps, row, row[len(steps):])]

    least, most, count = shares.agg(F.min("share"), F.max("share"), F.count(F.lit(1))).first()
    found = []
    if entropy is not None:
        found.append(bracket(lambda steps: [h < entropy for h in entropies(steps)])[0] if math.log(count) >= entropy else 0.0)
    if repetition is not None:
        spread = math.log(most / least)
        found.append(0.0 if spread <= math.log(repetition)
                     else bracket(lambda steps: [(1 - a) * spread <= math.log(repetition) for a in steps])[1])
    return max(found, default=1.0)


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", entropy: float | None = None,
                repetition: float | None = None, budget: float | None = None, seed: int = 0) -> DataFrame:
    """Draw documents so that sources meet their tempered weights; a document drawn twice gives two rows.

    Adds ``pass`` (0 for a document's first use) and ``position`` (0 to 1: sorted
    by it, every stretch of the output has the target weights); columns so
    named are replaced. ``budget`` is the number of tokens to draw. By
    default it is what uses the source that is shortest of its weight
    exactly once, so every document is used and only smaller sources repeat.
    A document's tokens are its words plus one for its end, so empty and
    null texts take part. A null source is a source. Equal rows are separate
    documents. An empty table gives an empty result.
    """
    docs = docs.drop(*({"pass", "position"} - {source, text}))
    names = {base: free_name(docs, base) for base in (
        "tokens", "tie", "origin", "bin", "ahead", "rank", "quota", "all_tokens", "bins")}
    tokens, tie, origin, bin_, ahead, rank, quota, all_tokens, bins = names.values()
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"\S+"))
    counted = docs.withColumn(tokens, words.cast("long") + 1).withColumn(tie, F.xxhash64(*docs.columns))
    # A key that is never null: a named source starts with "=".
    counted = counted.withColumn(origin, F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")))
    sources = checkpointed(counted.groupBy(F.col(origin).alias("_source"))
                           .agg(F.sum(tokens).alias(all_tokens), F.count(F.lit(1)).alias("_rows")))
    total, largest = sources.agg(F.sum(all_tokens), F.max(all_tokens)).first()
    if total is None:
        return docs.withColumn("pass", F.lit(0)).withColumn("position", F.lit(0.0))
    shares = sources.withColumn("share", F.col(all_tokens) / total)
    exponent = mixing_exponent(shares, entropy, repetition)
    norm = shares.agg(F.sum(F.col("share") ** exponent)).first()[0]
    if budget is None:
        budget = largest * norm / (largest / total) ** exponent
    quotas = shares.select("_source", all_tokens, F.ceil(F.sqrt("_rows")).alias(bins),
                           (F.col("share") ** exponent / norm * budget).alias(quota))
    if sources.count() <= BROADCAST_SOURCES:
        quotas = F.broadcast(quotas)
    # In whole tokens: a quota that is a whole number but for rounding is that number.
    nearest = F.round(quota)
    whole = F.when(F.abs(F.col(quota) - nearest) <= F.col(quota) * 1e-12, nearest).otherwise(F.ceil(quota)).cast("long")
    passes = F.ceil(whole / F.col(all_tokens))
    drawn = (
        counted.join(quotas, counted[origin] == quotas["_source"]).drop("_source")
        .filter(passes > 0)
        .withColumn("pass", F.explode(F.sequence(F.lit(0), (passes - 1).cast("int"))))
        .withColumn(tie, F.xxhash64(F.lit(seed), F.col("pass"), F.col(tie)))
        .withColumn(bin_, F.floor(uniform(F.col(tie)) * F.col(bins)))
    )
    placed = with_running_total(drawn, [origin, "pass"], [bin_], [F.col(tie)], tokens, ahead, rank)
    taken = F.col("pass") * F.col(all_tokens) + F.col(ahead)
    return placed.filter(taken < whole).withColumn("position", taken / F.col(quota)).drop(*names.values())
