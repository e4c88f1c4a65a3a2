"""Prefix trie of conversations, to find and cost the turns that many of them share.

Every task inserts its conversations into a z-fast trie of its own. A node of
that trie spans a run of depths without a branch and is hashed by one depth of
the run only, its two-fattest number, so that a conversation finds the node at
which it leaves the trie in a binary search over its length. The runs are then
expanded to one row per depth, and rows of the same prefix from all tasks add
up. A prefix that a large share of conversations starts with costs each task
one row.

Each node belongs to its smallest conversation. The nodes of one conversation
form the end of its path, so sums over subtrees need no walk through the trie:
each conversation adds what its own nodes hold to the prefixes above them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremor.llm.frames import ship_package
from tremor.session import checkpointed

#: A task hands on its trie and starts a new one when it holds this many turns.
TURNS_IN_TRIE = 500_000


def two_fattest(low: int, high: int) -> int:
    """The number in (``low``, ``high``] that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Run:
    """A branchless run of depths (``start``, ``end``] on the path of one conversation."""

    __slots__ = ("path", "sizes", "start", "end", "parent", "below", "members", "least")

    def __init__(self, path: list[bytes], sizes: list[int], start: int, end: int, parent: Run | None):
        self.path, self.sizes, self.start, self.end, self.parent = path, sizes, start, end, parent
        self.below: dict[bytes, Run] = {}
        self.members, self.least = 0, None

    def add(self, members: int, least: int) -> None:
        self.members += members
        self.least = least if self.least is None else min(self.least, least)


class ZFastTrie:
    """Compacted trie over paths of prefix digests, hashed at two-fattest depths."""

    def __init__(self):
        self.root = Run([], [], 0, 0, None)
        self.handles: dict[bytes, Run] = {}
        self.runs = [self.root]
        self.turns = 0

    def _hash(self, run: Run) -> None:
        self.handles[run.path[two_fattest(run.start, run.end) - 1]] = run

    def exit_run(self, path: list[bytes]) -> tuple[Run, int]:
        """The deepest run that ``path`` enters, and how deep they agree."""
        run, low, high = self.root, 0, len(path)
        while low < high:
            depth = two_fattest(low, high)
            found = self.handles.get(path[depth - 1])
            if found is None:
                high = depth - 1
                continue
            run = found
            if run.end > len(path) or run.path[run.end - 1] != path[run.end - 1]:
                break
            low = run.end
        else:
            if low == len(path) or path[low] not in run.below:
                return run, low
            run, depth = run.below[path[low]], low + 1
        low, high = depth, min(run.end, len(path))
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if run.path[middle - 1] == path[middle - 1] else (low, middle - 1)
        return run, low

    def insert(self, conv_id: int, path: list[bytes], sizes: list[int]) -> None:
        run, agree = self.exit_run(path)
        if agree < run.end:
            upper = Run(run.path, run.sizes, run.start, agree, run.parent)
            run.parent.below[run.path[run.start]] = upper
            del self.handles[run.path[two_fattest(run.start, run.end) - 1]]
            run.start, run.parent = agree, upper
            upper.below[run.path[agree]] = run
            self._hash(upper)
            self._hash(run)
            self.runs.append(upper)
            run = upper
        if agree < len(path):
            leaf = Run(path, sizes, agree, len(path), run)
            run.below[path[agree]] = leaf
            self._hash(leaf)
            self.runs.append(leaf)
            self.turns += len(path) - agree
            run = leaf
        run.add(1, conv_id)

    def expanded(self) -> pd.DataFrame:
        """One row for each depth of each run: its prefix, members and smallest member."""
        rows = []
        for run in sorted(self.runs, key=lambda r: r.end, reverse=True):
            if run.parent is None:
                rows.append((b"", None, 0, run.members, run.least, 0))
                continue
            run.parent.add(run.members, run.least)
            above = run.path[run.start - 1] if run.start else b""
            for depth in range(run.start, run.end):
                rows.append((run.path[depth], above, depth + 1, run.members, run.least, run.sizes[depth]))
                above = run.path[depth]
        return pd.DataFrame(rows, columns=["node", "parent", "depth", "n_convs", "conv_id", "n_bytes"])


def prefix_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each turn's digest by that of all turns up to it."""
    for batch in batches:
        paths = []
        for turns in batch["turns"]:
            path, prefix = [], b""
            for turn in turns:
                prefix = xxhash.xxh3_128_digest(prefix + turn)
                path.append(prefix)
            paths.append(path)
        yield pd.DataFrame({"conv_id": batch["conv_id"], "path": paths, "sizes": batch["sizes"]})


def trie_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    trie = ZFastTrie()
    for batch in batches:
        for conv_id, path, sizes in zip(batch["conv_id"].tolist(), batch["path"], batch["sizes"]):
            trie.insert(conv_id, list(path), list(sizes))
        if trie.turns > TURNS_IN_TRIE:
            yield trie.expanded()
            trie = ZFastTrie()
    if trie.root.members or trie.root.below:
        yield trie.expanded()


def list_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, comma-joined; rows come sorted by node and id, and none is kept in memory."""
    node, digest = None, None
    for batch in batches:
        done = []
        for group, ids in batch.groupby("node", sort=False)["conv_id"]:
            text = ",".join(map(str, ids)).encode()
            if digest is not None and group == node:
                digest.update(b"," + text)
                continue
            if digest is not None:
                done.append((node, digest.hexdigest()))
            node, digest = group, hashlib.sha256(text)
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if digest is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def turns_in_order(turns: DataFrame) -> DataFrame:
    """One row per conversation with the digest and the text bytes of each turn, from one row per turn.

    Turns follow the column ``turn``, null first, and their digests where that
    ties. A null ``role`` or ``text`` counts as empty, a row without a
    ``conv_id`` as no turn. Rows that repeat are turns of their own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    kept = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("n_bytes")).alias("turn"))
    return kept.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one included.

    ``conversations`` has the columns that ``turns_in_order`` makes: one row per
    ``conv_id`` (not null) with its ``turns``. A conversation without turns
    counts for the empty beginning. No conversations give no rows.

    Returns ``conv_id`` (the smallest that starts so), ``depth`` (number of
    turns), ``parent_conv_id`` (that of the beginning one turn shorter; null at
    the root), ``n_convs``, ``n_children``, ``n_leaves`` (beginnings in the
    subtree that nothing continues), ``saved_tokens`` (bytes that storing each
    beginning of the subtree once would save) and ``ends_sha256`` (digest of the
    ids, in order, of the conversations that end here).
    """
    ship_package(conversations.sparkSession)
    lists = conversations.select("conv_id", F.col("turns.digest").alias("turns"), F.col("turns.n_bytes").alias("sizes"))
    paths = checkpointed(lists.mapInPandas(prefix_digests, "conv_id long, path array<binary>, sizes array<long>"))
    partial = paths.mapInPandas(
        trie_rows, "node binary, parent binary, depth long, n_convs long, conv_id long, n_bytes long")
    nodes = checkpointed(partial.groupBy("node", "parent", "depth", "n_bytes").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")))
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    known = checkpointed(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("n_bytes"))
                         .join(children, "node", "left").fillna(0, ["n_children"]))

    root = F.lit(bytearray())
    chains = known.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.min_by("parent", "depth").alias("parent"), F.sum("saved").alias("saved"),
        (F.min("n_children") == 0).cast("long").alias("leaves"))
    above = chains.filter("top > 0").join(paths.select("conv_id", "path"), "conv_id").select(
        F.explode(F.concat(F.array(root), F.slice("path", F.lit(1), (F.col("top") - 1).cast("int")))).alias("node"), "saved", "leaves")
    from_below = above.groupBy("node").agg(F.sum("saved").alias("saved_below"), F.sum("leaves").alias("leaves_below"))

    ends = (paths.select(F.coalesce(F.try_element_at("path", F.lit(-1)), root).alias("node"), "conv_id")
            .repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInPandas(list_digests, "node binary, ends_sha256 string"))
    heads = known.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tops = chains.join(heads, "parent", "left").select("conv_id", "top", "leaves", "parent_conv_id")

    deeper = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    full = known.join(from_below, "node", "left").join(ends, "node", "left")
    return full.withColumn("saved_here", F.sum("saved").over(deeper)).join(tops, "conv_id").select(
        "conv_id", "depth", F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", (F.col("leaves") + F.coalesce("leaves_below", F.lit(0))).alias("n_leaves"),
        (F.col("saved_here") + F.coalesce("saved_below", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
