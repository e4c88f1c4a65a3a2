"""Toxic words and documents by a linear-chain conditional random field.

The model tags each word of a text as toxic or not, from the word, its
beginning and the tags beside it. It learns from documents that are labelled
as a whole: words that occur in toxic ones far more often than chance allows
are the labelled tokens. Forward-backward marginals give each word's
probability; their sum over a document gives its score, and the words above
one half are the offending places.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.frames import ship_package

_WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that are features beside the word itself.
STEMS = (4, 5, 6)
#: Association (log-likelihood ratio) from which a feature marks the tokens of toxic documents.
LEAST_ASSOCIATION = 18.0
#: Words in one training sequence; longer texts are cut for training only.
SEQUENCE = 100
_KNOWN_WORDS = 500_000


def features(word: str) -> list[str]:
    return ["=" + word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


def association(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Log-likelihood ratio of a feature's document counts; 0 where it leans to clean documents."""
    share = (toxic + clean) / (all_toxic + all_clean)
    if toxic <= share * all_toxic:
        return 0.0

    def fit(k: int, n: int, p: float) -> float:
        return (k * math.log(p) if k else 0.0) + ((n - k) * math.log(1 - p) if n > k else 0.0)

    return 2 * (fit(toxic, all_toxic, toxic / all_toxic) + fit(clean, all_clean, clean / all_clean if all_clean else 0.5)
                - fit(toxic, all_toxic, share) - fit(clean, all_clean, share))


def toxic_marks(docs: list[set[str]], toxic: np.ndarray) -> set[str]:
    """Features that mark toxic documents.

    Documents that a mark explains are set aside and the rest is searched
    again, so words of a small language stand out once the large ones are done.
    """
    clean = Counter(f for doc, label in zip(docs, toxic) if not label for f in doc)
    rest, marks = [doc for doc, label in zip(docs, toxic) if label], set()
    while rest:
        counts, sizes = Counter(f for doc in rest for f in doc), (len(rest), len(docs) - int(toxic.sum()))
        found = {f for f, n in counts.items() if n > 3 * clean[f] and association(n, clean[f], *sizes) >= LEAST_ASSOCIATION}
        if not found:
            break
        marks |= found
        rest = [doc for doc in rest if not doc & found]
    return marks


def forward_backward(scores: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tag probabilities of many sequences at once, and the expected number of each tag change.

    ``scores`` are the log odds of a tag from the word alone, sequence after
    sequence; ``steps`` the weights of going from one tag to the next (2 x 2).
    All sequences take each step together, the longest first in line.
    """
    rank = np.argsort(np.argsort(-lengths, kind="stable"), kind="stable")
    alive = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    begins = np.concatenate(([0], np.cumsum(alive)))
    place = np.arange(len(scores)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    index = begins[place] + np.repeat(rank, lengths)
    odds = np.empty(len(scores))
    odds[index] = np.exp(np.clip(scores, -30, 30))
    ahead, behind, pairs = np.empty(len(scores)), np.ones(len(scores)), np.zeros((2, 2))
    for t, n in enumerate(alive):
        now = slice(begins[t], begins[t] + n)
        if t == 0:
            ahead[now] = odds[now] / (1 + odds[now])
            continue
        p = ahead[begins[t - 1]:begins[t - 1] + n]
        one = (steps[0, 1] * (1 - p) + steps[1, 1] * p) * odds[now]
        ahead[now] = one / (one + steps[0, 0] * (1 - p) + steps[1, 0] * p)
    for t in range(len(alive) - 2, -1, -1):  # behind: how much better tag 1 explains what follows
        n = alive[t + 1]
        after = odds[begins[t + 1]:begins[t + 1] + n] * behind[begins[t + 1]:begins[t + 1] + n]
        ones, zeros = steps[1, 0] + steps[1, 1] * after, steps[0, 0] + steps[0, 1] * after
        behind[begins[t]:begins[t] + n] = ones / zeros
        p = ahead[begins[t]:begins[t] + n]
        whole = p * ones + (1 - p) * zeros
        pairs += [[((1 - p) * steps[0, 0] / whole).sum(), ((1 - p) * steps[0, 1] * after / whole).sum()],
                  [(p * steps[1, 0] / whole).sum(), (p * steps[1, 1] * after / whole).sum()]]
    both = ahead * behind
    return (both / (both + 1 - ahead))[index], pairs


@dataclass
class ToxicityModel:
    """Weights of the tagger, and the curve from the expected number of toxic words to a score."""

    weights: dict[str, float]
    bias: float
    steps: np.ndarray
    curve: tuple[float, float]
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def word_score(self, word: str) -> float:
        score = self.known.get(word)
        if score is None:
            if len(self.known) >= _KNOWN_WORDS:
                self.known.clear()
            score = self.known[word] = self.bias + sum(self.weights.get(f, 0.0) for f in features(word))
        return score

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """The probability of every word to be toxic."""
        scores = [[self.word_score(w) for w in _WORD.findall(t.lower())] for t in texts]
        lengths = np.array([len(s) for s in scores], np.int64)
        marginals, _ = forward_backward(np.array([x for s in scores for x in s], float), lengths, self.steps)
        return np.split(marginals, np.cumsum(lengths)[:-1]) if len(texts) else []

    def score(self, marginals: np.ndarray) -> float:
        return 1 / (1 + math.exp(-self.curve[0] - self.curve[1] * evidence(marginals)))


def evidence(marginals: np.ndarray) -> float:
    """Expected number of toxic words on a log scale; words that are hardly suspect don't add up in long texts."""
    return math.log(0.05 + marginals[marginals > 0.1].sum())


def fit_toxicity(texts: list[str], toxic: list[int], rounds: int = 60, decay: float = 0.02) -> ToxicityModel:
    """Fit the tagger and its score curve on labelled documents.

    Without a word that marks toxic documents the model scores every text
    alike, with the share of toxic ones (0.5 without documents).
    """
    labels = np.array(toxic, bool)
    words = [_WORD.findall(t.lower()) for t in texts]
    marks = toxic_marks([{f for w in set(doc) for f in features(w)} for doc in words], labels)
    if not marks:
        share = (labels.sum() + 0.5) / (len(texts) + 1)
        return ToxicityModel({}, -20.0, np.ones((2, 2)), (math.log(share / (1 - share)), 0.0))

    number: dict[str, int] = {}
    of_word: dict[str, tuple[list[int], bool]] = {}
    for w in {w for doc in words for w in doc}:
        own = features(w)
        of_word[w] = [number.setdefault(f, len(number)) for f in own], any(f in marks for f in own)
    width = 1 + len(STEMS)
    table, row_of, marked = np.full((len(of_word), width), len(number)), {}, np.zeros(len(of_word), bool)
    for i, (w, (ids, mark)) in enumerate(of_word.items()):
        table[i, :len(ids)], row_of[w], marked[i] = ids, i, mark
    rows = np.array([row_of[w] for doc in words for w in doc], np.int64)
    of_doc = np.repeat(labels, [len(doc) for doc in words])
    tags = (marked[rows] & of_doc).astype(float)
    lengths = np.array([min(SEQUENCE, len(doc) - at) for doc in words for at in range(0, len(doc), SEQUENCE)], np.int64)
    inner = np.ones(len(rows), bool)
    inner[np.cumsum(lengths) - lengths] = False
    pairs = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (tags[pairs - 1].astype(int), tags[pairs].astype(int)), 1)

    # Gradient ascent on the penalised likelihood, with a step size of its own for each weight.
    theta, bias, moves = np.zeros(len(number) + 1), -3.0, np.zeros((2, 2))
    past, past_bias, past_moves = np.full(len(theta), 1e-3), 1e-3, np.full((2, 2), 1e-3)
    hits = np.bincount(rows, tags, len(table))
    for _ in range(rounds):
        by_word = theta[table].sum(axis=1) + bias
        marginals, expected = forward_backward(by_word[rows], lengths, np.exp(moves))
        gap = hits - np.bincount(rows, marginals, len(table))
        slope = np.bincount(table.ravel(), np.repeat(gap, width), len(theta)) - decay * theta
        slope[-1] = 0.0
        past += slope ** 2
        theta += slope / np.sqrt(past)
        past_bias += gap.sum() ** 2
        bias += gap.sum() / math.sqrt(past_bias)
        turn = seen - expected - moves
        past_moves += turn ** 2
        moves += 0.3 * turn / np.sqrt(past_moves)
    model = ToxicityModel({f: float(theta[i]) for f, i in number.items() if abs(theta[i]) > 0.05}, float(bias), np.exp(moves), (0.0, 1.0))
    model.curve = _fit_curve(np.array([evidence(m) for m in model.tag(texts)]), labels.astype(float))
    model.known.clear()
    return model


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one variable, with a weak pull towards 0, by Newton steps."""
    both, at = np.stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(at @ both, -30, 30)))
        at = at + np.linalg.solve((both * p * (1 - p)) @ both.T + 0.05 * np.eye(2), both @ (y - p) - 0.05 * at)
    return float(at[0]), float(at[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str, text: str = "text") -> DataFrame:
    """Add a struct ``name``: ``score`` (0 to 1) and ``spans``, the offending words as character offsets.

    Null texts are empty; an empty text has the score of one without any suspect word.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, spans array<struct<start: int, end: int>>")
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for at in range(0, len(batch), 500):
                texts = [t or "" for t in batch.iloc[at:at + 500]]
                for t, marginals in zip(texts, shared.value.tag(texts)):
                    found = set(np.flatnonzero(marginals > 0.5).tolist())
                    spans = [m.span() for i, m in enumerate(_WORD.finditer(t)) if i in found] if found else []
                    rows.append((shared.value.score(marginals), spans))
            yield pd.DataFrame(rows, columns=["score", "spans"])

    return docs.withColumn(name, tag(docs[text]))
