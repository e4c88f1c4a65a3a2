"""Passages that repeat across a corpus, removed byte by byte after their first occurrence.

A byte goes if it lies in a string of a given length (100 bytes) that also
starts earlier in the corpus. In terms of a suffix array: where the longest
previous factor of a position reaches that length.

No task could sort the suffixes of a whole corpus, so they are dealt out by
content. The anchor of a string is its 16-byte piece with the smallest hash;
equal strings have equal anchors, so suffixes meet where their anchors do.
Consecutive starts with the same anchor form a tile. Tiles that occur
nowhere else drop out, tiles that equal an earlier one are repeats as a
whole, and only those that share an anchor with a different tile have their
suffixes sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.frames import ship_package
from tremor.session import checkpointed

LENGTH = 100
_PIECE = 16
#: A tile's place is its first start times this, plus its number of starts.
_STARTS = 128
#: Anchors are sorted together until they have about this many suffixes.
_SORTED_AT_ONCE = 20_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from each position on."""
    def joined(h: np.ndarray, step: int) -> np.ndarray:
        left = h[:-step]
        return (left ^ (left >> np.uint64(31))) * _MIX + h[step:]

    h = data.astype(np.uint64) + np.uint64(1)
    for step in (1, 2, 4, 8):
        h = joined(h, step)
    return (h ^ (h >> np.uint64(31))) * _MIX


def tiles(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first start and number of starts of each tile of a text."""
    if len(raw) < LENGTH:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = _piece_hashes(np.frombuffer(raw, np.uint8))
    # The upper half of a hash before its position: the least of these is the leftmost smallest piece.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width, reach = LENGTH - _PIECE + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    return hashes[(least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)], starts, np.diff(starts, append=len(least))


def _tile_table(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part, parts = batch.iloc[at:at + 500], []
            for doc_id, text in zip(part["doc_id"], part["text"]):
                raw = text.encode("utf-8", "surrogatepass")
                anchors, starts, counts = tiles(raw)
                ends = (starts + counts + LENGTH - 1).tolist()
                whole = [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(starts.tolist(), ends)]
                parts.append((np.full(len(starts), doc_id), anchors.view(np.int64), np.array(whole, np.uint64).view(np.int64),
                              starts * _STARTS + counts))
            yield pd.DataFrame(dict(zip(("doc_id", "anchor", "tile", "place"), map(np.concatenate, zip(*parts)))))


def repeated_starts(raw: bytes, begins: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which suffixes have a previous factor of full length.

    ``raw`` joins tiles in corpus order, ``begins`` and ``starts`` give where each
    begins and its number of suffixes. The suffixes are sorted stably by their
    first 100 bytes, so among equal ones the previous smaller position is
    the left neighbour.
    """
    place = np.repeat(begins - np.cumsum(starts) + starts, starts) + np.arange(starts.sum())
    suffixes = np.lib.stride_tricks.sliding_window_view(np.frombuffer(raw, np.uint8), LENGTH)[place]
    suffixes = np.ascontiguousarray(suffixes).view(f"V{LENGTH}").ravel().view(f"S{LENGTH}")
    order = np.argsort(suffixes, kind="stable")
    known = np.zeros(len(place), bool)
    known[order[1:]] = suffixes[order[1:]] == suffixes[order[:-1]]
    return known


def _sorted_tiles(group: pd.DataFrame) -> pd.DataFrame:
    """Runs of repeated suffixes in the tiles of one bucket of anchors."""
    group = group.sort_values(["anchor", "doc_id", "start"], kind="stable")
    out = []
    sizes, starts = group["bytes"].str.len().to_numpy(np.int64), group["starts"].to_numpy(np.int64)
    edges = np.concatenate(([0], np.flatnonzero(np.diff(group["anchor"].to_numpy())) + 1, [len(group)]))
    # Equal suffixes have equal anchors, so many small anchors can share one sort.
    ahead = np.concatenate(([0], np.cumsum(starts)))[edges] // _SORTED_AT_ONCE
    edges = edges[np.concatenate(([True], ahead[1:-1] != ahead[:-2], [True]))]
    for a, b in zip(edges[:-1], edges[1:]):
        known = repeated_starts(b"".join(group["bytes"].iloc[a:b]), np.cumsum(sizes[a:b]) - sizes[a:b], starts[a:b])
        row = np.repeat(np.arange(a, b), starts[a:b])
        within = np.arange(len(known)) - np.repeat(np.cumsum(starts[a:b]) - starts[a:b], starts[a:b])
        first = known & ~(np.concatenate(([False], known[:-1])) & (within > 0))
        last = known & ~(np.concatenate((known[1:], [False])) & (np.append(within[1:], 0) > 0))
        i, j = np.flatnonzero(first), np.flatnonzero(last)
        begin = group["start"].to_numpy()[row[i]] + within[i]
        out.append(pd.DataFrame({"doc_id": group["doc_id"].to_numpy()[row[i]], "begin": begin,
                                 "end": begin + (j - i) + LENGTH}))
    return pd.concat(out) if out else pd.DataFrame({"doc_id": [], "begin": [], "end": []})


def repeated_runs(docs: DataFrame, buckets: int) -> DataFrame:
    """Byte runs (``doc_id``, ``begin``, ``end``) that repeat an earlier string; runs may overlap."""
    texts = docs.filter("doc_id IS NOT NULL AND length(text) > 0").select("doc_id", "text")
    table = texts.mapInPandas(_tile_table, "doc_id long, anchor long, tile long, place long")
    common = table.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    shared = checkpointed(table.join(common, "anchor"))
    at = F.struct("doc_id", "place")
    firsts = shared.groupBy("anchor", "tile").agg(F.min(at).alias("first"), F.count(F.lit(1)).alias("n"))
    copies = (shared.join(firsts.filter("n > 1").select("anchor", "tile", "first"), ["anchor", "tile"])
              .filter(at > F.col("first")))
    start, starts = (lambda place: F.floor(place / _STARTS)), (lambda place: place % _STARTS)
    whole = copies.select("doc_id", start(F.col("place")).alias("begin"),
                          (start(F.col("place")) + starts(F.col("place")) + (LENGTH - 1)).alias("end"))

    mixed = (shared.groupBy("anchor").agg(F.min("tile").alias("least"), F.max("tile").alias("most"))
             .filter("least < most").select("anchor"))
    tile = F.struct("anchor", start(F.col("first.place")).alias("start"), starts(F.col("first.place")).alias("starts"))
    wanted = (firsts.join(mixed, "anchor").select("first.doc_id", tile.alias("t"))
              .groupBy("doc_id").agg(F.collect_list("t").alias("tiles")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["tiles"]):
                if found is None:
                    continue
                raw = text.encode("utf-8", "surrogatepass")
                rows += [(doc_id, t["anchor"], t["start"], t["starts"], raw[t["start"]:t["start"] + t["starts"] + LENGTH - 1])
                         for t in found]
            yield pd.DataFrame(rows, columns=["doc_id", "anchor", "start", "starts", "bytes"])

    # Joined just as the spans are in the end, so that Spark shuffles the texts once for both.
    pieces = docs.select("doc_id", "text").join(wanted, "doc_id", "left").mapInPandas(cut, "doc_id long, anchor long, start long, starts long, bytes binary")
    part = (pieces.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets)))
            .applyInPandas(_sorted_tiles, "doc_id long, begin long, end long"))
    return whole.union(part)


def without_repeats(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """Remove from every text (``doc_id``, ``text``) the bytes whose 100-byte string starts earlier.

    Earlier means a smaller doc_id, or the same text and a smaller offset. Returns
    ``doc_id``, ``n_bytes``, ``kept`` (the remaining bytes joined) and ``spans`` (the
    removed runs as byte offsets). Null texts are empty. Texts are whole UTF-8 and what
    remains may cut a character. doc_ids should be unique; rows without one are left as they are.
    ``buckets`` is the number of groups in which suffixes are sorted; by default one for
    every hundred documents.
    """
    ship_package(docs.sparkSession)
    buckets = buckets or 1 + docs.count() // 100
    runs = repeated_runs(docs, buckets).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("runs"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["runs"]):
                raw, spans, kept, at = (text or "").encode("utf-8", "surrogatepass"), [], [], 0
                for begin, end in sorted((r["begin"], r["end"]) for r in (found if found is not None else [])):
                    if spans and begin <= spans[-1][1]:
                        spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
                    else:
                        spans.append((begin, end))
                for begin, end in spans:
                    kept.append(raw[at:begin])
                    at = end
                rows.append((doc_id, len(raw), b"".join([*kept, raw[at:]]), spans))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "kept", "spans"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").join(runs, "doc_id", "left").mapInPandas(
        remove, "doc_id long, n_bytes long, kept binary, spans array<struct<begin: long, end: long>>")
