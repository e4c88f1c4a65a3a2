"""Near-duplicate documents by MinHash with tensored banding.

Documents are linked when the sets of their word shingles have a Jaccard
similarity of at least a threshold. Each document gets two small collections
of minhash groups; every pair of a group from the first and one from the
second is a table key, so a hundred tables need only twenty groups.
Documents that share a key are candidates, and links count only after the
full shingle sets have been compared.

Within a table a group of copies is not expanded into all its pairs. Members
are compared with the most central one first. Where a table entry still holds
more than one component after that, the remaining links are looked up by what
sets its members apart from the central one: a document that is not linked to
the centre can only link with one that shares half of its differences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.llm.components import connected_components
from tremor.llm.frames import ship_package
from tremor.llm.shingles import shingle_hashes
from tremor.operators.spatial import fits
from tremor.session import checkpointed

#: Groups in each collection, and minhashes in a group. At similarity 0.8 a pair shares no key once in 14,000 times.
GROUPS, GROUP_SIZE = 10, 2
MINHASHES = 2 * GROUPS * GROUP_SIZE
#: Two bits of each of the first 32 minhashes make a sketch. Alike documents differ in more of them than this less than once in 100,000 times.
SKETCH_MISSES = 16

#: Members of a table entry up to which all its remaining pairs are compared.
PAIRED_ENTRY = 16
#: Tasks that a centre's members are spread over.
GROUP_PARTS = 32
#: Slots of a parity sketch of differences. It rules out pairs of texts of up to some 500 words; longer ones pass it.
SLOTS = 256
#: Bytes of shingle sets that one task compares at a time, about.
BUCKET_BYTES = 16 << 20

_FAMILY = np.random.default_rng(11).integers(0, 1 << 32, (2, MINHASHES, 1), dtype=np.uint32)
_FAMILY[0] |= np.uint32(1)
_EVEN_BITS = 0x5555555555555555


def signatures(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    """Set size, digest of the set, sketch and minhash groups of each document."""
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            hashes = shingle_hashes(text, width)
            least = np.zeros(MINHASHES, np.uint32)
            if len(hashes):
                least = ((hashes >> np.uint64(32)).astype(np.uint32) * _FAMILY[0] + _FAMILY[1]).min(axis=1)
            bits = (least[:32] & np.uint32(3)).astype(np.uint64) << np.arange(0, 64, 2, dtype=np.uint64)
            groups = least.reshape(-1, GROUP_SIZE)
            rows.append((doc_id, len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()),
                         np.bitwise_or.reduce(bits).view(np.int64), [xxhash.xxh3_64_intdigest(g.tobytes(), i) >> 1
                                                                     for i, g in enumerate(groups)]))
        frame = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "sketch", "groups"])
        yield frame.astype({"doc_id": batch["doc_id"].dtype})


def shingle_tables(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["id"], "shingles": [shingle_hashes(t, width).tobytes() for t in batch["text"]]})


def table_keys(groups: str) -> Column:
    first, second = F.slice(groups, 1, GROUPS), F.slice(groups, GROUPS + 1, GROUPS)
    return F.flatten(F.transform(first, lambda a: F.transform(second, lambda b: F.xxhash64(a, b))))


def sketches_agree(a: str, b: str) -> Column:
    differ = F.col(a).bitwiseXOR(F.col(b))
    return F.bit_count(differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(F.lit(_EVEN_BITS))) <= SKETCH_MISSES


def may_link(threshold: float) -> Column:
    """Whether candidates ``a`` and ``b`` can reach the threshold, by their set sizes and sketches."""
    return sketches_agree("a.sketch", "b.sketch") & (F.least("a.n", "b.n") >= threshold * F.greatest("a.n", "b.n") - 1e-6)


def few_rows(rows: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """``rows`` of a few numbers each, marked for broadcasting if there are at most ``limit`` of them."""
    return F.broadcast(rows) if fits(rows, limit) else rows


def compared(pairs: DataFrame, shingles: DataFrame, compare: Callable[[Iterator[tuple]], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``compare`` to the pairs (``a``, ``b`` and ``n``, the size of b's set) with both shingle sets.

    Pairs are dealt into buckets by ``b``. A bucket gets each set that it needs
    once, so the set of a document with very many partners is not sent along
    with every one of them. The buckets grow in number with the sets.
    """
    pairs = checkpointed(pairs)
    size = 16 * (pairs.agg(F.sum("n")).first()[0] or 0)
    pairs = pairs.select("a", "b", F.pmod(F.xxhash64("b"), F.lit(1 + size // BUCKET_BYTES)).alias("bucket"))
    needed = checkpointed(pairs.select("bucket", F.explode(F.array("a", "b")).alias("id")).distinct())
    sets = shingles.join(few_rows(needed), "id")

    def bucket(pairs: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        of: dict[int, set[bytes]] = {}
        for node, shingles in zip(sets["id"], sets["shingles"]):
            of.setdefault(node, set()).add(shingles)
        return compare((a, b, np.frombuffer(x, np.int64), np.frombuffer(y, np.int64))
                       for a, b in zip(pairs["a"], pairs["b"]) for x in of.get(a, ()) for y in of.get(b, ()))

    return pairs.groupBy("bucket").cogroup(sets.groupBy("bucket")).applyInPandas(bucket, schema)


def confirmed(pairs: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``, ``n``) whose full shingle sets are alike enough."""
    percent = round(threshold * 100)

    def alike(a: np.ndarray, b: np.ndarray) -> bool:
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * shared >= percent * (len(a) + len(b) - shared)

    def links(pairs: Iterator[tuple]) -> pd.DataFrame:
        return pd.DataFrame([(a, b) for a, b, of_a, of_b in pairs if alike(of_a, of_b)], columns=["a", "b"], dtype="int64")

    return compared(pairs, shingles, links, "a long, b long")


def slot_parity(hashes: np.ndarray) -> np.ndarray:
    """One bit for each slot, set where an odd number of ``hashes`` falls, as 64-bit words.

    What two sets share cancels out, so their bits differ in no more slots than the sets have shingles apart.
    """
    slots = np.bincount((hashes.view(np.uint64) >> np.uint64(56)).astype(np.int64), minlength=SLOTS) & 1
    return np.packbits(slots.astype(bool)).view(np.int64)


def differences(pairs: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """For centres ``a`` and members ``b``, the shingles that only one of them has, their parity, and whether the two are linked."""
    percent = round(threshold * 100)

    def differ(pairs: Iterator[tuple]) -> pd.DataFrame:
        rows = []
        for a, b, centre, member in pairs:
            apart = np.setxor1d(centre, member, assume_unique=True)
            shared = (len(centre) + len(member) - len(apart)) // 2
            rows.append((a, b, len(centre), 100 * shared >= percent * (shared + len(apart)), apart, slot_parity(apart)))
        return pd.DataFrame(rows, columns=["centre", "id", "centre_n", "linked", "differ", "parity"])

    return compared(pairs, shingles, differ, "centre long, id long, centre_n int, linked boolean, differ array<long>, parity array<long>")


def pairs_by_differences(told: DataFrame, about: DataFrame, threshold: float) -> DataFrame:
    """Candidates ``a``, ``b`` among members of the same centre of which ``a`` is not linked to it.

    Let d be the number of differences from the centre and s the total size of
    the sets. A pair links if its members differ by at most s * r from each other,
    r = (1 - t) / (1 + t), while ``a`` differs by more from the centre. So they must
    share at least (d of a + d of b - s * r) / 2 differences, which is over half
    of those of ``b``. Hence one of the first half of b's differences, the rarest in
    front, is shared, and enough of them follow it in either list.

    Members of a large group share single differences with very many others. The
    parities of two members show that most of those are too far apart to link,
    before a row is made of them.
    """
    ratio = (1 - threshold) / (1 + threshold)
    # Differences of more than a twentieth of a centre's members: at most twenty times as many as a member has.
    members = few_rows(checkpointed(told.groupBy("centre").agg(F.count(F.lit(1)).alias("members"))))
    common = (told.select("centre", F.explode("differ").alias("shingle")).groupBy("centre", "shingle").count()
              .join(members, "centre").filter("20 * count > members").groupBy("centre")
              .agg(F.transform(F.sort_array(F.collect_list(F.struct("count", "shingle"))), lambda s: s["shingle"]).alias("common")))
    # The members of a large group are spread over several tasks.
    common = common.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(GROUP_PARTS - 1))))
    known = (told.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(GROUP_PARTS)).cast("int")).join(common, ["centre", "part"], "left")
             .join(about, "id").withColumn("d", F.size("differ")))
    common = F.coalesce("common", F.slice("differ", 1, 0))
    ordered = F.concat(F.array_except("differ", common), F.array_intersect(common, "differ"))
    shared = (F.col("d") + (F.col("centre_n") - F.col("n")) * ratio) / 2
    first = F.col("d") - F.greatest(F.floor(shared + 1e-6), F.lit(0)).cast("int")
    known = known.withColumn("ordered", ordered)
    about_b = [F.col(c).alias(f"{c}_b") for c in ("n", "sketch", "parity", "root", "d")]
    telling = known.select("centre", F.col("id").alias("b"), *about_b,
                           F.posexplode(F.slice("ordered", F.lit(1), F.greatest(first, F.lit(0)))).alias("at_b", "shingle"))
    # The two are at most n * (1 - t) / t apart, and as many of a's differences at most are not shared.
    about_a = [F.col(c).alias(f"{c}_a") for c in ("n", "sketch", "parity", "root", "d")]
    apart = (known.filter("NOT linked").select("centre", F.col("id").alias("a"), *about_a, F.posexplode("ordered").alias("at_a", "shingle"))
             .filter(F.col("at_a") * threshold <= F.col("n_a") * (1 - threshold) + 1e-6))
    most = (F.col("n_a") + F.col("n_b")) * ratio + 1e-6
    rest = F.least(F.col("d_a") - F.col("at_a"), F.col("d_b") - F.col("at_b"))
    odd = sum(F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(SLOTS // 64))
    return (apart.join(telling, ["centre", "shingle"]).filter("root_a <> root_b")
            .filter(F.col("d_a") + F.col("d_b") - 2 * rest <= most).filter(odd <= most).filter(sketches_agree("sketch_a", "sketch_b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.greatest("n_a", "n_b").alias("n")))


def pairs_not_met(candidates: DataFrame, met: DataFrame) -> DataFrame:
    """Each pair (``a`` < ``b``, ``n``) of ``candidates`` once, without those that ``met`` holds in either order.

    A pair has a row for every table entry that it shares, up to a hundred. One
    aggregate merges them before they are moved, and leaves out the met ones.
    """
    met = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "n", F.lit(True).alias("met"))
    return (candidates.select("a", "b", "n", F.lit(False).alias("met")).union(met).groupBy("a", "b")
            .agg(F.max("n").alias("n"), F.max("met").alias("met")).filter("NOT met").drop("met"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row for each row of ``docs`` (columns ``doc_id``, ``text``) with its group of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links, its own included) and ``kept`` (whether that is its
    own). Words are split at ASCII white space and A to Z compare in lower case.
    ``threshold`` counts in whole percent. Texts that are null or hold no word
    link with nothing. Rows that repeat a doc_id are one document. Rows without
    a doc_id are kept and lead no group.
    """
    ship_package(docs.sparkSession)
    signed = checkpointed(docs.select("doc_id", "text").mapInPandas(
        lambda batches: signatures(batches, width),
        "doc_id long, n_shingles long, digest binary, sketch long, groups array<long>"))
    # Equal sets are one node from here on, named by their smallest doc_id.
    nodes = (signed.filter("n_shingles > 0").groupBy("digest", "n_shingles", "sketch", "groups")
             .agg(F.min("doc_id").alias("id")).filter("id IS NOT NULL"))
    entries = nodes.select(F.explode(table_keys("groups")).alias("key"), "id")
    shared = entries.groupBy("key").count().filter("count > 1")
    about = nodes.select("id", F.struct("id", F.col("n_shingles").alias("n"), "sketch").alias("b"))
    # Copies differ less from their original than from each other, and it meets them under the most keys.
    met = F.sum("count").over(Window.partitionBy("id"))
    members = entries.join(shared, "key").join(about, "id").select("key", "count", "b", met.alias("met"))
    centres = members.groupBy("key").agg(F.max("met").alias("met"), F.max_by("b", F.struct("met", "b.id")).alias("a"))
    members = checkpointed(members.drop("met").join(centres, "key"))

    texts = docs.select(F.col("doc_id").alias("id"), "text").join(few_rows(checkpointed(members.select("b.id").distinct())), "id")
    shingles = checkpointed(texts.mapInPandas(lambda batches: shingle_tables(batches, width), "id long, shingles binary"))
    first = checkpointed(members.filter("a.id <> b.id").filter(may_link(threshold))
                         .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), "b.n").distinct())
    links = checkpointed(confirmed(first, shingles, threshold))

    roots = connected_components(links)

    placed = members.join(roots, F.col("b.id") == roots["node"], "left").withColumn("root", F.coalesce("root", "b.id"))
    split = placed.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).filter("least < most").select("key")
    mixed = checkpointed(placed.join(split, "key").select("key", "count", "met", F.col("a.id").alias("centre"), "b", "root"))
    few = mixed.filter(F.col("count") <= PAIRED_ENTRY).select("key", "b", "root")
    small = (few.select("key", F.col("b").alias("a"), F.col("root").alias("root_a")).join(few, "key")
             .filter("root_a < root").filter(may_link(threshold))
             .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"), F.greatest("a.n", "b.n").alias("n")))

    # A table entry takes the best centre that its own centre is known to be related to, and so on once more.
    of_centre = roots.toDF("centre", "centre_root")
    many = mixed.filter(F.col("count") > PAIRED_ENTRY)
    better = (many.join(of_centre, "centre", "left").filter(F.coalesce("centre_root", "centre") == F.col("root")).groupBy(F.col("b.id").alias("id"))
              .agg(F.max_by("centre", F.struct("met", "centre")).alias("next")))
    better = better.join(better.toDF("next", "best"), "next", "left").select(F.col("id").alias("centre"), F.coalesce("best", "next").alias("a"))
    related = many.join(better, "centre").select("a", F.col("b.id").alias("b"), "b.n").filter("a <> b").distinct()
    told = checkpointed(differences(related, shingles, threshold))
    large = pairs_by_differences(told, many.select("b.id", "b.n", "b.sketch", "root").distinct(), threshold)
    rest = pairs_not_met(small.union(large), first)
    to_centre = told.filter("linked").select(F.least("centre", "id").alias("a"), F.greatest("centre", "id").alias("b"))
    more = checkpointed(confirmed(rest, shingles, threshold).union(to_centre))
    if not more.isEmpty():
        roots = connected_components(roots.toDF("a", "b").union(more))

    of_node = roots.select(F.col("node").alias("id"), F.col("root").alias("component"))
    of_set = nodes.select("digest", "id").join(of_node, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.join(of_set, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
