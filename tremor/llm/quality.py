"""Text quality by a sparse ensemble of rules.

Small trees fitted on text statistics are taken apart into their paths. Each
path is a rule, a conjunction of comparisons such as ``symbol_share > 0.08 AND
mean_word <= 11``. A logistic regression with an L1 penalty gives most rules
no weight; the others become one Spark column expression, so scoring a corpus
runs no model code.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.llm.frames import free_name, uniform
from tremor.session import checkpointed

STATISTICS = ["chars", "words", "mean_word", "distinct_words", "long_words", "distinct_lines",
              "upper_share", "digit_share", "symbol_share"]


def text_statistics(text: Column) -> Column:
    """A struct of the statistics that rules compare; null counts as empty text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    lines = F.split(text, "\n")
    chars, count = F.length(text), F.size(words)

    def share(part: Column, whole: Column) -> Column:
        return (part / F.greatest(whole, F.lit(1))).cast("double")

    def chars_in(pattern: str) -> Column:
        return share(F.regexp_count(text, F.lit(pattern)), chars)

    return F.struct(
        chars.cast("double").alias("chars"),
        count.cast("double").alias("words"),
        share(chars, count).alias("mean_word"),
        share(F.size(F.array_distinct(words)), count).alias("distinct_words"),
        share(F.size(F.filter(words, lambda w: F.length(w) > 12)), count).alias("long_words"),
        share(F.size(F.array_distinct(lines)), F.size(lines)).alias("distinct_lines"),
        chars_in(r"\p{Lu}").alias("upper_share"),
        chars_in(r"[0-9]").alias("digit_share"),
        chars_in(r"[^\p{L}0-9\s.,]").alias("symbol_share"),
    )


def with_statistics(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the statistics struct as ``name``, computed once however often rules read it."""
    return docs.select("*", F.inline(F.array(F.struct(text_statistics(docs[text]).alias(name)))))


@dataclass(frozen=True)
class Rule:
    """Comparisons that must all hold: (statistic, True for at most / False for above, bound)."""

    terms: frozenset[tuple[str, bool, float]]

    def column(self, statistics: str) -> Column:
        out = F.lit(True)
        for name, at_most, bound in sorted(self.terms):
            value = F.col(f"{statistics}.{name}")
            out = out & ((value <= bound) if at_most else (value > bound))
        return out


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of the weights of the rules that hold."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: str) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(rule.column(statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str) -> set[Rule]:
    """Every path from a root to another node in the printed trees of a forest."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [(d, term) for d, term in path if d < depth]
            path.append((depth, (STATISTICS[int(found[2])], found[3] == "<=", float(found[4]))))
            rules.add(Rule(frozenset(term for _, term in path)))
    return rules


def fit_rules(examples: DataFrame, statistics: str, label: str, trees: int = 16, depth: int = 3,
              penalty: float = 0.001, seed: int = 7) -> RuleEnsemble:
    """Fit a rule ensemble on labelled rows that carry a statistics struct.

    Rows without a label are left out. Where the labels hold fewer than two
    classes there is nothing to tell apart: the ensemble has no rules and
    scores every text with the only class seen, or 0.5 without any label.
    """
    rows = checkpointed(examples.filter(F.col(label).isNotNull())
                        .select(F.col(label).cast("double").alias("label"), F.col(statistics).alias("s")))
    classes = [r.label for r in rows.select("label").distinct().limit(3).collect()]
    if len(classes) < 2:
        return RuleEnsemble({0.0: -20.0, 1.0: 20.0}.get(classes[0], 0.0) if classes else 0.0, {})
    features = VectorAssembler(inputCols=STATISTICS, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird")
    rules = sorted(tree_rules(forest.fit(features.transform(rows.select("label", "s.*"))).toDebugString), key=lambda r: sorted(r.terms))
    if not rules:
        return RuleEnsemble(0.0, {})
    held = rows.select("label", *[r.column("s").cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    matrix = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
    model = lasso.fit(matrix.select("label", "features"))
    return RuleEnsemble(float(model.intercept),
                        {r: float(w) for r, w in zip(rules, model.coefficients) if abs(w) > 1e-6})


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of ``key``; all rows where there are no more."""
    count = rows.count()
    return rows if count <= limit else rows.filter(uniform(F.col(key), F.lit("sample")) < limit / count)


def keep_good(docs: DataFrame, ensemble: RuleEnsemble, threshold: float, text: str = "text") -> DataFrame:
    """The documents that score at least ``threshold``, with their own columns only."""
    name = free_name(docs, "statistics")
    return with_statistics(docs, text, name).filter(ensemble.score(name) >= threshold).drop(name)
