"""Fingerprints of documents by context-triggered piecewise hashing.

A hash of the last seven bytes decides where a chunk ends, so an insertion
moves only the chunks around it. Each chunk gives one character of a
signature. A fingerprint is ``block:signature:signature`` with the chunks of
one mean size and of twice that size; the size follows the length of the text.
Two fingerprints compare where they have a size in common, by the edit
distance of those signatures.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.alignment import common_length
from tremor.llm.frames import ship_package

WINDOW, SMALLEST_BLOCK, SIGNATURE_SIZE = 7, 4, 64
_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_WEIGHTS = np.random.default_rng(5).integers(0, 1 << 32, (WINDOW, 256), dtype=np.uint32)


def _triggers(data: np.ndarray) -> np.ndarray:
    """A hash of each byte with the six before it."""
    out = np.take(_WEIGHTS[0], data)
    for back in range(1, WINDOW):
        out[back:] ^= np.take(_WEIGHTS[back], data[:-back])
    return out


def fingerprint(text: str | None) -> str:
    """Fingerprint of a text; equal texts have equal fingerprints, an empty text has empty signatures."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    block = SMALLEST_BLOCK
    while block * SIGNATURE_SIZE < len(raw):
        block *= 2
    hashes = _triggers(np.frombuffer(raw, np.uint8))

    def signature(size: int) -> str:
        ends = (np.flatnonzero(hashes & np.uint32(size - 1) == size - 1) + 1).tolist()
        if raw and (not ends or ends[-1] < len(raw)):
            ends.append(len(raw))
        return "".join([_ALPHABET[crc32(raw[a:b]) & 63] for a, b in zip([0, *ends], ends)])

    return f"{block}:{signature(block)}:{signature(2 * block)}"


@lru_cache(maxsize=4096)
def _parts(mark: str) -> dict[int, str]:
    block, fine, coarse = mark.split(":")
    return {int(block): fine, 2 * int(block): coarse}


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, down to 0; insertions and deletions count against the signatures' length."""
    if a == b:
        return 1.0
    one, two = _parts(a), _parts(b)
    best = 0.0
    for size in one.keys() & two.keys():
        x, y = one[size], two[size]
        if x and y:
            best = max(best, 2 * common_length(x, y) / (len(x) + len(y)))
    return best


def edited(text: str, other: str) -> str:
    """``text`` with its last third replaced by as much of the beginning of ``other``."""
    third = len(text) // 3
    return text[:len(text) - third] + other[:third]


def fingerprint_report(docs: DataFrame, ranges: int = 256) -> DataFrame:
    """Fingerprint every document (``doc_id``, ``text``) and show how it withstands an edit.

    The edit puts the beginning of the next document, in descending order of
    doc_id, in place of the last third; the first follows the last. Null
    texts are empty, rows without a doc_id come last, and rows that share one
    follow each other by text. Documents are dealt out by ranges of doc_id,
    each with a copy of the document that begins the next range.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ids = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges + 1)], 100 * ranges),
                   F.max("doc_id")).first()
    starts = sorted({*(ids[0] or []), ids[1]} - {None})  # each range ends, in ascending order, at one of these ids
    table = spark.sparkContext.broadcast(np.array(starts, np.int64))

    @F.pandas_udf("array<int>")
    def homes(doc_ids: pd.Series) -> pd.Series:
        """The range of a document, and the one that needs a copy of it."""
        known = doc_ids.notna().to_numpy()
        values = doc_ids.fillna(0).to_numpy(np.int64)
        at = np.where(known, np.searchsorted(table.value, values), 0)
        ends = known & (table.value[np.minimum(at, len(table.value) - 1)] == values) if len(table.value) else known
        last = max(1, len(table.value))
        return pd.Series([[a, (a + 1) % last] if e else [a] for a, e in zip(at.tolist(), ends.tolist())])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.posexplode(homes("doc_id")).alias("guest", "range"))
    dealt = rows.repartitionByRange("range").sortWithinPartitions("range", "guest", F.desc_nulls_last("doc_id"), "text")

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the document whose successor has not come yet; none comes where no row has a doc_id
        for batch in batches:
            out = []
            for doc_id, text, guest, span in zip(batch["doc_id"], batch["text"], batch["guest"], batch["range"]):
                row = (doc_id, text, span, fingerprint(text))
                if held and held[2] == span:
                    changed = edited(held[1], text)
                    mark = fingerprint(changed)
                    out.append((held[0], len(held[1]), sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(), held[3],
                                mark, likeness(held[3], mark), likeness(held[3], row[3])))
                held = None if guest else row
            frame = pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                               "near_edited", "near_next"])
            yield frame.astype({"doc_id": "Int64"})
        if held:
            changed = edited(held[1], held[1])
            mark = fingerprint(changed)
            yield pd.DataFrame({"doc_id": pd.array([held[0]], "Int64"), "n_chars": len(held[1]),
                                "edited_sha256": sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(), "fingerprint": held[3],
                                "edited_fingerprint": mark, "near_edited": likeness(held[3], mark), "near_next": 1.0})

    return dealt.mapInPandas(report, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                     "edited_fingerprint string, near_edited double, near_next double")
