"""Ranked lexical search of many queries at once over all documents.

A document's score for a query is a sum over the query's terms, so queries that
share terms share parts of their sums. The shared parts are mined from the
queries beforehand: again and again the pair of terms that most queries hold
together becomes a node of its own, until no pair occurs twice. What comes out
is a graph of additions. Each task computes every node once for a block of
documents and keeps only the best documents of each query.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremor.llm.frames import ship_package
from tremor.session import checkpointed

#: Queries are answered in blocks of about this many characters; the documents are read once for each block.
QUERY_BLOCK_CHARS = 2_000_000
#: Numbers that a task holds at a time: nodes times documents.
CELLS = 6_000_000
#: How much a document's length counts, in percent.
LENGTH_PERCENT = 75
_NO_ID = np.iinfo(np.int64).max

#: Letters and digits of ASCII, A to Z in lower case, and all other characters stay; the rest separates terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


@dataclass
class SharedSums:
    """Queries as sums: ``nodes`` adds up two earlier places each, ``queries`` lists the places each query adds up.

    Places below ``n_leaves`` are terms, later ones are nodes in order.
    """

    n_leaves: int
    nodes: list[tuple[int, int]]
    queries: list[list[int]]


def share_sums(queries: list[list[int]], n_leaves: int) -> SharedSums:
    """Find terms that queries have in common and add them up once.

    A term that a query repeats stays outside the shared sums from its second time on.
    """
    repeats = [list((Counter(q) - Counter(set(q))).elements()) for q in queries]
    sets = [set(q) for q in queries]
    holders: dict[tuple[int, int], set[int]] = {}
    for i, members in enumerate(sets):
        for pair in combinations(sorted(members), 2):
            holders.setdefault(pair, set()).add(i)
    heap = [(-len(who), pair) for pair, who in holders.items() if len(who) > 1]
    heapq.heapify(heap)
    nodes = []
    while heap:
        count, pair = heapq.heappop(heap)
        who = {i for i in holders[pair] if pair[0] in sets[i] and pair[1] in sets[i]}
        if len(who) != -count:
            holders[pair] = who
            if len(who) > 1:
                heapq.heappush(heap, (-len(who), pair))
            continue
        node = n_leaves + len(nodes)
        nodes.append(pair)
        fresh: dict[int, set[int]] = {}
        for i in who:
            sets[i] -= set(pair)
            for other in sets[i]:
                fresh.setdefault(other, set()).add(i)
            sets[i].add(node)
        for other, shared in fresh.items():
            if len(shared) > 1:
                holders[other, node] = shared
                heapq.heappush(heap, (-len(shared), (other, node)))
    return SharedSums(n_leaves, nodes, [sorted(s) + r for s, r in zip(sets, repeats)])


def count_terms(batches: Iterator[pd.DataFrame], vocabulary: dict[bytes, int]) -> Iterator[pd.DataFrame]:
    """Length of each document in terms, and which terms of the vocabulary it holds how often."""
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = terms(text)
            found = Counter(map(vocabulary.get, words))
            found.pop(None, None)
            rows.append((len(words), np.fromiter(found.keys(), np.int32, len(found)), np.fromiter(found.values(), np.int32, len(found))))
        frame = pd.DataFrame(rows, columns=["n_terms", "terms", "counts"])
        frame.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
        yield frame


def best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    return found.sort_values(["query", "score", "doc_id"], ascending=[True, False, True]).groupby("query", sort=False).head(k)


def score_block(block: pd.DataFrame, sums: SharedSums, weights: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """Scores of all queries (rows) for the documents of a block (columns)."""
    sizes = np.fromiter(map(len, block["terms"]), np.int64, len(block))
    column = np.repeat(np.arange(len(block)), sizes)
    term, times = np.concatenate(block["terms"].to_list()), np.concatenate(block["counts"].to_list()).astype(np.int64)
    length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * block["n_terms"].to_numpy(np.int64) * n_docs // n_terms
    values = np.zeros((sums.n_leaves + len(sums.nodes), len(block)), np.int64)
    values[term, column] = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[column]))
    for place, (a, b) in enumerate(sums.nodes, sums.n_leaves):
        np.add(values[a], values[b], out=values[place])
    return np.stack([values[places].sum(axis=0) for places in sums.queries])


def best_of_task(batches: Iterator[pd.DataFrame], k: int, sums: SharedSums, *statistics) -> Iterator[pd.DataFrame]:
    kept = pd.DataFrame({"query": [], "doc_id": [], "score": []}, dtype=np.int64)
    least = np.ones(len(sums.queries), np.int64)
    rows = max(1, CELLS // (sums.n_leaves + len(sums.nodes)))
    for batch in batches:
        ids = batch["doc_id"].fillna(_NO_ID).to_numpy(np.int64)
        for start in range(0, len(batch), rows):
            scores = score_block(batch[start:start + rows], sums, *statistics)
            bound = least
            if scores.shape[1] > k:
                bound = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
            query, column = np.nonzero(scores >= bound[:, None])
            found = pd.DataFrame({"query": query, "doc_id": ids[start + column], "score": scores[query, column]})
            kept = best(pd.concat([kept, found]), k)
            full = kept.groupby("query")["score"].agg(["size", "min"]).query("size == @k")
            least[full.index] = full["min"]
    kept = kept.astype({"doc_id": "Int64"})
    yield kept.assign(doc_id=kept["doc_id"].mask(kept["doc_id"] == _NO_ID))


def search_block(counted: DataFrame, queries: list[list[int]], n_leaves: int, k: int) -> DataFrame:
    """The best documents of each query (``query``, ``doc_id``, ``score``), a few from every task."""
    n_docs, n_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(n_leaves, np.int64)
    for term, df in held:
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    sums = share_sums(queries, n_leaves)
    return counted.filter(F.size("terms") > 0).select("doc_id", "n_terms", "terms", "counts").mapInPandas(
        lambda batches: best_of_task(batches, k, sums, weights, n_docs, n_terms), "query long, doc_id long, score long")


def query_blocks(items: DataFrame):
    """The distinct queries, in blocks of bounded size."""
    block, size = [], 0
    for row in items.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        words = terms(row.text)
        if words:
            block.append((row.item_id, words))
            size += len(row.text)
        if size > QUERY_BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best, over all of ``docs`` (``doc_id``, ``text``).

    ``items`` has ``item_id`` and ``text``. Terms are runs of letters and digits;
    only A to Z compare in lower case. Rare terms weigh more, long documents
    less. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, the
    latter above 0; equal scores rank by doc_id, rows without one last. Items
    without a term, or of terms that no document holds, give no rows. Item rows
    that repeat are one query.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found = spark.createDataFrame([], items.select("item_id").schema.add("rank", "integer").add("doc_id", "long").add("score", "long"))
    for block in query_blocks(items):
        vocabulary: dict[bytes, int] = {}
        queries = [[vocabulary.setdefault(word, len(vocabulary)) for word in words] for _, words in block]
        counted = checkpointed(docs.select("doc_id", "text").mapInPandas(
            lambda batches, vocabulary=vocabulary: count_terms(batches, vocabulary),
            "doc_id long, n_terms long, terms array<int>, counts array<int>"))
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = search_block(counted, queries, len(vocabulary), k).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        found = found.union(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return found
