"""Ranked search, licence notices and the conversation trie on small tables, against plain versions."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tremor.llm.conversation_trie import ZFastTrie, conversation_trie, turns_in_order, two_fattest
from tremor.llm.licenses import find_licenses
from tremor.llm.search import search, share_sums, terms

WORDS = ["alpha", "Beta", "gamma", "delta", "x1", "été", "zeta", "eta"]


def test_search_equals_scores_of_all_pairs(spark):
    pick = random.Random(2)
    docs = {i: " ".join(pick.choices(WORDS, k=pick.randint(1, 30))) for i in range(60)}
    docs |= {100: None, 101: "", 102: "!?", 103: docs[3], 104: docs[3], 105: "alpha " * 3000}
    items = {1: "alpha beta", 2: "Alpha, BETA gamma alpha", 3: "beta gamma zeta", 4: "unknown", 5: None, 6: "", 7: "ÉTÉ été"}
    counts = {i: Counter(terms(t)) for i, t in docs.items()}
    size = {i: c.total() for i, c in counts.items()}
    n_docs, n_terms = sum(map(bool, size.values())), sum(size.values())
    expected = []
    for item, text in items.items():
        scores = Counter()
        for word in terms(text):
            df = sum(word in c for c in counts.values())
            for i, c in counts.items():
                if c[word]:
                    length = 25 + 75 * size[i] * n_docs // n_terms
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    scores[i] += weight * (10**9 * c[word] // (1000 * c[word] + 8 * length))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:10]
        expected += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    table = spark.createDataFrame([(i, t, "extra") for i, t in docs.items()], "doc_id long, text string, score string").repartition(3)
    queries = spark.createDataFrame([*items.items(), (1, items[1])], "item_id long, text string")
    assert sorted(map(tuple, search(table, queries).collect())) == sorted(expected)
    assert search(table.limit(0), queries).count() == search(table, queries.limit(0)).count() == 0


def test_shared_sums_add_up_to_their_queries():
    pick = random.Random(5)
    queries = [[pick.randrange(12) for _ in range(pick.randint(1, 9))] for _ in range(40)]
    sums = share_sums(queries, 12)
    parts = [Counter([leaf]) for leaf in range(12)]
    for a, b in sums.nodes:
        parts.append(parts[a] + parts[b])
    assert [sum((parts[p] for p in places), Counter()) for places in sums.queries] == [Counter(q) for q in queries]
    assert sum(map(len, sums.queries)) + len(sums.nodes) < sum(map(len, queries))


NOTICE = ("Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this software and associated "
          "documentation files, to deal\n# in the software without restriction")


def test_license_phrases_and_notices(spark):
    filler = "word " * 500
    texts = {1: "Released under the MIT License.", 2: filler + NOTICE + " " + filler, 3: "mit  license, MIT-License; cc by cc by",
             4: "permit license", 5: None, 6: "", 7: "gnu general public", 8: NOTICE.replace("granted", "given"), 9: NOTICE[:90],
             10: "GNU General Public LICENSE"}
    table = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(1, texts[1], 0)], "doc_id long, text string, words int")
    got = {r.doc_id: tuple(r)[1:] for r in find_licenses(table).collect()}
    assert got[1] == (5, 1, 3, 3, "mit", "mit", 1.0)
    assert got[2][:6] == (1027, 0, None, None, "", "mit") and got[2][6] == 1.0
    assert got[3] == (8, 4, 0, 6, "cc-by,mit", "cc-by,mit", 1.0)
    assert got[4] == (2, 0, None, None, "", "", 0.0)
    assert got[5] == got[6] == (0, 0, None, None, "", "", 0.0)
    assert got[8][5] == "mit" and 0.9 <= got[8][6] < 1
    assert got[7][5] == got[9][5] == "" and got[10][4] == "gpl"
    assert find_licenses(table).count() == 11 and find_licenses(table.limit(0)).count() == 0


@pytest.mark.parametrize("alphabet", [1, 2, 5])
def test_trie_counts_every_prefix(alphabet):
    pick = random.Random(alphabet)
    paths = {i: [pick.randrange(alphabet) for _ in range(pick.randint(0, 40))] for i in range(300)}
    trie = ZFastTrie()
    for i, symbols in paths.items():
        trie.insert(i, [bytes(symbols[:d + 1]) for d in range(len(symbols))], symbols)
    members: dict[bytes, list[int]] = {}
    for i, symbols in paths.items():
        for d in range(len(symbols) + 1):
            members.setdefault(bytes(symbols[:d]), []).append(i)
    rows = trie.expanded()
    assert {r.node: (r.depth, r.n_convs, r.conv_id) for r in rows.itertuples()} == {
        p: (len(p), len(m), min(m)) for p, m in members.items()}
    assert len(rows) == len(members) and two_fattest(4, 11) == 8 and two_fattest(8, 11) == 10


def test_trie_of_conversations(spark):
    """Made-up chats: two alike, one that goes on longer, one of its own, one without a role, and rows without an id."""
    turns = [(1, 0, "user", "hi"), (1, 1, "bot", "yes"), (2, 0, "user", "hi"), (2, 1, "bot", "yes"), (3, None, "user", "hi"),
             (3, 1, "bot", "yes"), (3, 2, "user", None), (4, 0, None, "hi"), (None, 0, "user", "hi")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = conversation_trie(turns_in_order(table)).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()
    assert sorted(tuple(r) for r in rows) == [
        (1, 0, None, 4, 2, 2, 10), (1, 1, 1, 3, 1, 1, 10), (1, 2, 1, 3, 1, 1, 6), (3, 3, 1, 1, 0, 1, 0), (4, 1, 1, 1, 0, 1, 0)]
    assert conversation_trie(turns_in_order(table.limit(0))).count() == 0
