"""Benchmark passages in documents, found in one scan with an Aho-Corasick automaton.

A window is ten consecutive words of a benchmark item (the whole item where it
is shorter). Any window holds one of the item's aligned five-word pieces
entirely, so the automaton holds just those pieces. Where one occurs, the
match is followed word by word to both sides; it counts if it covers a window.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.frames import free_name, ship_package
from tremor.session import checkpointed

WINDOW = 10
#: Benchmark text that one automaton takes, in characters; more text is searched in further scans.
MAX_AUTOMATON_CHARS = 4_000_000

_FOUND = "n_words long, hits array<int>, items array<string>, spans array<struct<start: int, end: int>>"
#: Bytes as they compare: A to Z in lower case, digits and everything beyond ASCII kept, the rest white space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def folded_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Passages:
    """An automaton over the pieces of benchmark items."""

    def __init__(self, items: tuple[tuple[str, str], ...], window: int):
        self.window, self.items = window, [(name, folded_words(text)) for name, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for i, (_, words) in enumerate(self.items):
            size = min(len(words), window)
            piece = (size + 1) // 2 if len(words) > window else size
            for at in range(0, len(words) - piece + 1, piece or 1):
                if piece:
                    places.setdefault(self.joined(words[at:at + piece]), []).append((i, at))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (piece.count(" ") - 1, found))
        self.automaton.make_automaton()

    @staticmethod
    def joined(words: list[bytes]) -> str:
        return " " + b" ".join(words).decode("latin-1") + " "

    def search(self, text: str | None, hits: Iterable[int] = (),
               names: Iterable[str] = ()) -> tuple[int, list[int], list[str], list[tuple[int, int]]]:
        """Number of words, hit words, items found and the hit stretches as offsets in ``text``.

        ``hits`` and ``names`` are hit words and items that other automata have found in the text.
        """
        words = folded_words(text)
        ends, hits, names = None, set(map(int, hits)), set(names)
        for end, (size, found) in self.automaton.iter(self.joined(words)) if words and len(self.automaton) else ():
            if ends is None:
                ends = {e: i for i, e in enumerate(accumulate(len(w) + 1 for w in words))}
            first = ends[end] - size + 1
            for item, at in found:
                name, own = self.items[item]
                low, high = 0, size
                while first + low > 0 and at + low > 0 and words[first + low - 1] == own[at + low - 1]:
                    low -= 1
                while first + high < len(words) and at + high < len(own) and words[first + high] == own[at + high]:
                    high += 1
                if high - low >= min(self.window, len(own)):
                    hits.update(range(first + low, first + high))
                    names.add(name)
        if not hits:
            return len(words), [], [], []
        places, spans = [m.span() for m in _WORD.finditer(text)], []
        for word in sorted(hits):
            if spans and word - 1 in hits:
                spans[-1] = (spans[-1][0], places[word][1])
            else:
                spans.append(places[word])
        return len(words), sorted(hits), sorted(names), spans


@lru_cache(maxsize=1)
def _passages(items: tuple[tuple[str, str], ...], window: int) -> Passages:
    return Passages(items, window)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, name: str, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add a struct ``name``: ``n_words``, ``hits`` (positions of hit words), ``items`` and ``spans``.

    ``benchmark`` has the columns ``item_id`` and ``text``. Items are named by
    their item_id as text; items that share one count once, and a null
    item_id is named "". ``spans`` are the hit stretches as character offsets
    in the document. Null and wordless texts have no hits and find none. A
    benchmark too large for one automaton is searched block by block, the
    documents being written in between.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.coalesce("text", F.lit("")).alias("text"))
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + chars // MAX_AUTOMATON_CHARS
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        shared = spark.sparkContext.broadcast(tuple(sorted((r.item, r.text) for r in rows)))

        @F.pandas_udf(_FOUND)
        def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
            passages = _passages(shared.value, window)
            for batch in batches:
                yield pd.DataFrame([passages.search(*row) for row in zip(*batch)], columns=["n_words", "hits", "items", "spans"])

        if block == 0:
            docs = docs.withColumn(name, search(docs[text], F.array().cast("array<int>"), F.array().cast("array<string>")))
        else:
            docs = checkpointed(docs).withColumn(name, search(F.col(text), F.col(f"{name}.hits"), F.col(f"{name}.items")))
    return docs


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents in which no benchmark window occurs, with their own columns only."""
    name = free_name(docs, "found")
    return benchmark_hits(docs, benchmark, name, text).filter(F.size(f"{name}.hits") == 0).drop(name)
