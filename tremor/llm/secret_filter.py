"""Secrets left in texts: pattern candidates, and a random forest that removes false alarms.

Candidates are long runs of token characters with a digit or the beginning of a
known kind of key in them, and, whatever their length and characters, values
assigned to names such as password, secret or key, and passwords in URLs. The
forest judges them by their length, the changes between kinds of characters,
how much of them dictionary words cover, the path of the text and the words
next to them. It learns from findings that people have labelled. Only built-in
column functions and Spark's own forest are used.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.session import checkpointed


_TOKEN = "[A-Za-z0-9+/_=-]"
#: Beginnings of keys that may hold no digit.
_KEY_STARTS = (r"(?<![A-Za-z0-9])(?:A(?:KIA|SIA|GPA|IDA|ROA|IPA|NPA|NVA)[A-Z]{16}|AIza|eyJ|gh[pousr]_|github_pat_|glpat-|npm_|"
               r"xox[a-z]-|[srp]k[_-](?:live|test|proj|ant)|sk-|hf_)")
#: Long runs of token characters. The first group of each pattern is what stands before the candidate.
RUN = rf"()(?<!{_TOKEN})(?={_TOKEN}{{16}})(?=[A-Za-z+/_=-]*(?:[0-9]|{_KEY_STARTS})){_TOKEN}+"
#: Values assigned to a telling name: to the closing quote, or to the next white space where there is none.
ASSIGNED = (r"((?:(?i:passw|passphrase|passcode|pwd|secret|token|api.?key|credential|bearer|auth)|(?<![A-Za-z])(?:pass|key|pin)|"
            r"Pass|PASS|Key|KEY)[\w.-]*+[\"'`\])\\]*+\h*+[=:>]{1,3}+\h*+[\"'`]?+)"
            r"(?:(?<=\")[^\"\n]+(?=\")|(?<=')[^'\n]+(?=')|(?<=`)[^`\n]+(?=`)|[^\s\"'`<]+)")
#: Passwords between the user and the host of a URL.
IN_URL = r"(://[^\s/:@]*+:)[^\s/\"'<>]+(?=@)"
#: Characters of text on either side in which neighbouring words are looked for.
CONTEXT = 40
FEATURES = ["length", "changes", "digits", "capitals", "distinct", "covered", "quiet_path",
            "secret_word", "record_word", "assigned", "quoted", "in_url"]

_SECRET_WORDS = r"(?i)(secret|token|passw|pwd|api.?key|access|auth|credential|private|bearer)"
_RECORD_WORDS = r"(?i)(commit|sha|md5|checksum|digest|uuid|card|account|order|phone|invoice|isbn|version|revision)"
_QUIET_PATHS = r"(?i)(^|[/._-])(tests?|examples?|samples?|fixtures?|docs?|mocks?)([/._-]|$)"


def common_words(docs: DataFrame, count: int = 2_000, text: str = "text") -> list[str]:
    """The most frequent words of at least three letters in all of ``docs``."""
    words = docs.select(F.explode(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+")).alias("word"))
    top = words.filter(F.length("word") >= 3).groupBy("word").count().orderBy(F.desc("count"), "word").limit(count)
    return [r.word for r in top.collect()]


def candidates(docs: DataFrame, dictionary: list[str], path: str = "source", text: str = "text") -> DataFrame:
    """Every candidate with its features.

    Returns ``doc_id``, ``start`` (character offset), ``candidate`` and the
    features. Null texts have no candidates; a null path is an ordinary one.
    ``dictionary`` lists lower-case words. An assigned value and a longer run
    around it are two candidates.
    """
    def matches(pattern: str) -> Column:
        return F.when(F.col(text).rlike(pattern), F.struct(
            F.lit(pattern == RUN).alias("run"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("runs"),
            F.regexp_extract_all(text, F.lit(pattern), 1).alias("leads"), F.split(text, pattern, -1).alias("between")))

    found = docs.select("doc_id", F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
                        F.explode(F.array(*[matches(p) for p in (RUN, ASSIGNED, IN_URL)])).alias("found"))
    spread = found.filter(F.col("found").isNotNull()).select("doc_id", "path", "found.*").select(
        "*", F.posexplode("runs").alias("at", "match"))

    def lengths(column: str, count: Column) -> Column:
        return F.aggregate(F.slice(column, 1, count), F.lit(0), lambda n, part: n + F.length(part))

    lead = F.element_at("leads", F.col("at") + 1)
    before, after = F.concat(F.element_at("between", F.col("at") + 1), lead), F.element_at("between", F.col("at") + 2)
    rows = spread.select("doc_id", "path", "run", F.expr("substring(match, length(leads[at]) + 1)").alias("candidate"),
                         (lengths("runs", F.col("at")) + lengths("between", F.col("at") + 1) + F.length(lead)).alias("start"),
                         F.right(before, F.lit(CONTEXT)).alias("before"), F.left(after, F.lit(CONTEXT)).alias("after"))
    # A value that is a whole run has been found as one already.
    whole = (F.regexp_extract("candidate", RUN, 0) == F.col("candidate")) & ~F.col("before").rlike(f"{_TOKEN}$") & ~F.col("after").rlike(f"^{_TOKEN}")
    rows = rows.filter(F.col("run") | ~whole)
    size = F.length("candidate")

    def share(pattern: str) -> Column:
        return F.regexp_count("candidate", F.lit(pattern)) / size

    pieces = F.array_intersect(F.split(F.lower("candidate"), "[^a-z]+"), F.lit(dictionary).cast("array<string>"))
    number = {
        "length": size,
        "changes": share(r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "distinct": F.size(F.array_distinct(F.split("candidate", ""))) / size,
        "covered": F.aggregate(pieces, F.lit(0), lambda n, word: n + F.length(word)) / size,
        "quiet_path": F.col("path").rlike(_QUIET_PATHS),
        "secret_word": F.col("before").rlike(_SECRET_WORDS),
        "record_word": F.concat_ws(" ", "before", "after").rlike(_RECORD_WORDS),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$"),
        "quoted": F.col("before").rlike(r"[\"']$") & F.col("after").rlike(r"^[\"']"),
        "in_url": F.col("before").rlike(r"[^\s/@]:$") & F.col("after").startswith("@"),
    }
    return rows.select("doc_id", "start", "candidate", *[number[f].cast("double").alias(f) for f in FEATURES])


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def fit_secret_filter(findings: DataFrame, label: str = "secret", trees: int = 24, depth: int = 6,
                      seed: int = 3) -> RandomForestClassificationModel | None:
    """Fit the forest on candidates labelled 1 (secret) or 0 (false alarm); None without both labels."""
    rows = checkpointed(findings.filter(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), *FEATURES))
    if rows.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(_vectors(rows))


def judged(found: DataFrame, model: RandomForestClassificationModel | None) -> DataFrame:
    """Candidates with ``score`` (0 to 1) and ``secret`` (at least one half); without a model all stay, scored 1."""
    keep = ["doc_id", "start", "candidate"]
    if model is None:
        return found.select(*keep, F.lit(1.0).alias("score"), F.lit(True).alias("secret"))
    score = F.element_at(vector_to_array("probability"), 2)
    return model.transform(_vectors(found)).select(*keep, score.alias("score"), (score >= 0.5).alias("secret"))


def scan_secrets(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Find the secrets of ``docs`` (``doc_id``, ``source``, ``text``).

    ``labelled`` holds texts with known findings: the same columns, and
    ``finding`` (the run of characters) with ``secret`` (1 or 0). Returns
    every candidate of ``docs`` with its score and whether it is a secret.
    """
    dictionary = common_words(docs)
    known = labelled.select("doc_id", F.col("finding").alias("candidate"), "secret").distinct()
    examples = candidates(labelled.dropDuplicates(["doc_id"]), dictionary).join(known, ["doc_id", "candidate"])
    return judged(candidates(docs, dictionary), fit_secret_filter(examples))
