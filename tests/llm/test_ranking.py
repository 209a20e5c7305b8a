"""Token counts, hard negatives and ranked search against brute force. All texts and vectors are made up for the tests."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rotorlog.llm import negatives, prefixes, ranking
from tests.llm.test_texts import SCHEMA, made_up_docs

ODD = ["", "don't we'll they've 'sure", "<|startoftext|>a<|endoftext|>!!b <|start", "!<|endoftext|>'s", "ΑΣ ΣΑΣ İstanbul",
       "!\x1c!\x1d a\x1e.", "\x85! ?", "x" * 300, "한국어 한", "12345 a1b2", "ﬁ ß", "\x00 \x00a", "👩‍👩‍👧 é!?'ll"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def n_tokens(library, text):
    return len(library.encode(text, add_special_tokens=False).ids)


def test_counts_at_every_prefix(library):
    counter = prefixes.PrefixCounter(prefixes.read_tokenizer())
    for text in ODD:
        counts = counter.counts(text)
        assert counts.tolist() == [n_tokens(library, text[:i]) for i in range(len(text) + 1)], ascii(text)
    accented = "été ą́x"  # marks that composition joins to their letters
    counts = counter.counts(accented)
    assert len(counts) == len(accented) + 1 and counts[-1] == n_tokens(library, accented)
    assert counts[1] == counts[2] == n_tokens(library, accented[:2])
    assert prefixes.longest_within(counter.counts("the cat sat"), 2) == len("the cat ")


def test_token_counts_of_documents(spark, library):
    rows = made_up_docs() + [(None, text, None, None, None, None, None) for text in ODD] + [
        (900, "long text, " * 300_000, None, None, None, None, None)]
    found = prefixes.count_tokens(spark.createDataFrame(rows, SCHEMA), prefixes.read_tokenizer(), 100).collect()
    expected = Counter()
    for doc_id, text, *_ in rows:
        expected[doc_id, len((text or "").encode()), n_tokens(library, text or "")] += 1
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == expected
    long = next(r for r in found if r.doc_id == 900)
    assert n_tokens(library, ("long text, " * 100)[:long.n_fitting]) <= 100 < n_tokens(library, ("long text, " * 100)[:long.n_fitting + 1])
    assert prefixes.count_tokens(spark.createDataFrame([], SCHEMA), prefixes.read_tokenizer(), 5).count() == 0


def expected_ranking(docs, items, k):
    terms = lambda text: [t.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
                          for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_all = sum(bool(bag) for _, bag in bags), sum(bag.total() for _, bag in bags)
    holding = Counter(term for _, bag in bags for term in bag)
    wanted, found = {}, []
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    for item, asked in wanted.items():
        scores = []
        for doc_id, bag in bags:
            length = 50 + 50 * bag.total() * n_docs // max(n_all, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * bag[t] // (1000 * bag[t] + 20 * length)) for t in asked if bag[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("block_bytes, window, at_once", [(32 << 20, 4096, 10 ** 6), (2000, 4, 10 ** 6), (2000, 4, 40)])
def test_ranked_search(spark, monkeypatch, block_bytes, window, at_once):
    monkeypatch.setattr(ranking, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(ranking, "WINDOW", window)
    monkeypatch.setattr(ranking, "TERMS_AT_ONCE", at_once)
    rows = made_up_docs()
    rows += [(1000 + i, rows[i % 9][1], *rows[0][2:]) for i in range(60)] + [(None, rows[1][1], *rows[0][2:])]
    items = [(i, " ".join((rows[i][1] or "").split()[:12])) for i in range(0, 40, 3)]
    items += [(3, "more Words"), (700, None), (701, "?!"), (702, "ONE é"), (None, rows[2][1][:40])]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    table = spark.createDataFrame(items, "item_id long, text string")
    found = ranking.search(docs, table, k=7).collect()
    by_key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, found), key=by_key) == sorted(expected_ranking([r[:2] for r in rows], items, 7), key=by_key)
    assert ranking.search(docs.limit(0), table, k=7).count() == 0 == ranking.search(docs, table.limit(0), k=7).count()


def expected_negatives(rows, is_anchor):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, vector in filter(lambda r: is_anchor(r[0]), whole):
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, their) for i, their, other in whole if i != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            close = [s for s in scored if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:5]
            found += [(anchor, positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(close, 1)]
    return sorted(found)


@pytest.mark.parametrize("scale, anchors, at_once", [(1, 512, 32 << 20), (40_000, 3, 3000)])
def test_hard_negatives(spark, monkeypatch, scale, anchors, at_once):
    monkeypatch.setattr(negatives, "ANCHORS", anchors)
    monkeypatch.setattr(negatives, "ROWS", 50)
    monkeypatch.setattr(negatives, "ANCHOR_BYTES", at_once)
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(40, 70)), 10, axis=0) + 0.3 * rng.normal(size=(400, 70))
    vectors[50:90] = vectors[50]
    rows = [(i, int(rng.integers(4)), (scale * v).tolist()) for i, v in enumerate(vectors)]
    rows += [(400, 1, None), (410, None, rows[0][2]), (420, 1, [float("nan")] * 70), (430, 1, [None] * 70), (440, 2, []),
             (450, 1, rows[50][2][:30]), (None, 1, rows[0][2]), (460, 9, rows[3][2]), (470, 3, [0.0] * 70)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(4)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    expected = expected_negatives(rows, lambda i: i % 10 == 0)
    assert len(expected) > 100 and sorted(map(tuple, found)) == expected
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    with pytest.raises(Exception, match="too large"):
        negatives.hard_negatives(spark.createDataFrame([(1, 1, [1e300])], table.schema), F.lit(True)).count()
