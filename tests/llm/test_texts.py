"""Operators on texts against brute-force versions. All texts here are made up for the tests."""

import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rotorlog.llm import bpe, fingerprints, language, lines, lm, mixing, near, rans, toxicity
from rotorlog.llm.storage import new_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, key string"
SPACE = " \t\n\r\x0b\x0c"


def low(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def words(text):
    return "".join(" " if c in SPACE else c for c in low(text or "")).split(" ") if text else []


def made_up_docs():
    """Random sentences with repeated lines, near copies and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    sentence = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    common = [sentence(8) for _ in range(4)]
    texts = ["\n".join([sentence(rng.randint(1, 60)), rng.choice(common), sentence(5)]) for _ in range(40)]
    for text in texts[:12]:
        changed = text.split(" ")
        changed[len(changed) // 2] = "other"
        texts.append(" ".join(changed))
    texts += [texts[0], texts[0], None, "", " ", "\n\n", "ONE", "one", "a <|endoftext|> b", "x" * 3000, "é  \x00 　\n ",
              f"  {common[0].upper()}\t\r\n{common[0]}", sentence(4000)]
    return [(i, text, None if i % 7 == 3 else "xy"[i % 2], None if i % 9 == 4 else f"s{i % 5}", None, 0.5, "clash")
            for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_docs()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.read_tokenizer()


def library_ids(tokenizer, text):
    return Tokenizer.from_str(tokenizer).encode(text or "", add_special_tokens=False).ids


def test_encoding_equals_the_library(docs, rows, empty, tokenizer):
    got = {r.doc_id: r for r in bpe.encode_documents(docs, tokenizer).collect()}
    library = Tokenizer.from_str(tokenizer)
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == ids
        assert got[doc_id].decoded == library.decode(ids, skip_special_tokens=False) == (text or "")
    assert bpe.encode_documents(empty, tokenizer).count() == 0


def test_encoding_of_white_space_and_every_token(tokenizer):
    codec, library, rng = bpe.codec_of(tokenizer), Tokenizer.from_str(tokenizer), random.Random(2)
    texts = ["".join(rng.choice("ab \n\t'sé1.\x1c\xa0") for _ in range(rng.randrange(30))) for _ in range(3000)]
    texts += [library.id_to_token(i) for i in range(0, 50_000, 7)]
    for text in texts:
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def kept_lines(rows):
    key = lambda line: low(line.strip(SPACE))
    held = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                held[key(line)].add(doc_id)
    return {doc_id: "\n".join(line for line in (text or "").split("\n")
                              if len(held.get(key(line), ())) < 2 or min(held[key(line)]) == doc_id)
            for doc_id, text, *_ in rows}


def test_repeated_lines_stay_in_one_document(docs, rows, empty):
    got = lines.deduplicate(docs)
    assert set(docs.columns) < set(got.columns)
    assert {r.doc_id: r.text for r in got.collect()} == kept_lines(rows)
    assert lines.deduplicate(empty).count() == 0
    assert {r.doc for r in lines.deduplicate(docs.withColumn("doc", F.lit(7))).collect()} == {7}


def test_deleted_documents_give_their_lines_back(spark, docs, rows):
    index = lines.LineIndex(spark)
    index.add(docs)
    gone = [r[0] for r in rows if r[0] % 3 == 0]
    index.delete(spark.createDataFrame([(i,) for i in gone], "doc_id long"))
    left = [r for r in rows if r[0] % 3]
    kept = index.deduplicated(docs.filter("doc_id % 3 <> 0"))
    assert {r.doc_id: r.text for r in kept.collect()} == kept_lines(left)
    # Added again, they take their lines back.
    index.add(docs.filter("doc_id % 3 = 0"))
    assert {r.doc_id: r.text for r in index.deduplicated(docs).collect()} == kept_lines(rows)


def test_an_empty_index_is_not_probed(spark, docs, monkeypatch):
    index = lines.LineIndex(spark)
    monkeypatch.setattr(index, "_maybe_known", lambda keys: pytest.fail("one task would read all keys"))
    index.add(docs.limit(0))
    index.add(docs)


def test_cuckoo_filter_forgets_what_is_removed():
    keys = np.random.default_rng(1).integers(1 << 63, size=30_000).astype(np.uint64)
    held = lines.CuckooFilter.for_keys(10_000)
    held.add(keys[:20_000])
    assert held.contains(keys[:20_000]).all() and held.contains(keys[20_000:]).mean() < 0.01
    held.remove(keys[:10_000])
    assert held.contains(keys[10_000:20_000]).all() and held.contains(keys[:10_000]).mean() < 0.01


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, rows, empty, width):
    sets = {}
    for doc_id, text, *_ in rows:
        own = [w for w in words(text) if w]
        sets[doc_id] = {tuple(own[i:i + width]) for i in range(max(1, len(own) - width + 1))} if own else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least = min(component[a], component[b])
                    changed |= component[a] != component[b]
                    component[a] = component[b] = least
    got = near.near_duplicates(docs, width, 80).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(sets[i]), component[i], component[i] == i) for i in sets}
    assert len(got) == len(rows) and near.near_duplicates(empty).count() == 0


def test_the_only_link_in_a_large_bucket_is_found(spark):
    # All texts share most words, but only the two with few words of their own share 80 percent of their union.
    shared, short = [f"s{i}" for i in range(80)], (700, 1100)
    texts = [(n, " ".join(shared + [f"o{n}x{i}" for i in range(8 if n in short else 17)])) for n in range(1500)]
    got = near.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 1, 80).collect()
    assert {(r.doc_id, r.component_id) for r in got if r.doc_id != r.component_id} == {(1100, 700)}


def test_mix_meets_its_targets(docs, rows, empty):
    used = mixing.mix(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for _, text, _, source, *_ in rows:
        sizes[source] += len([w for w in words(text) if w])
    for r in used:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= r["size"]
    assert all(abs(taken[s] - target[s]) < 1 and target[s] <= 2 * sizes[s] for s in sizes)
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    order = sorted(sizes, key=lambda s: (s is None, s))
    free = {s: target[s] / (5, 2, 1)[i % 3] for i, s in enumerate(order) if target[s] < 2 * sizes[s] - 1e-6}
    assert max(free.values(), default=1) == pytest.approx(min(free.values(), default=1))
    assert mixing.mix(empty).count() == 0


def test_base_scores_are_exact_and_the_model_is_better(docs, rows, empty):
    learned = ~language.held_out(5, 1)
    tokens = {r[0]: [w for w in words(r[1]) if w] + [None] for r in rows}
    counts = Counter(w for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in own)
    total = sum(counts.values())
    got = lm.score_documents(docs, learned).collect()
    for r in got:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        expected = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert r.base_score == pytest.approx(expected) and r.score < 0
    assert sum(r.score for r in got) > sum(r.base_score for r in got)
    assert lm.score_documents(empty, learned).count() == 0


@pytest.mark.parametrize("shard_tokens, piece", [(4 << 20, 8 << 20), (500, 2000)])
def test_scores_come_from_counts_of_word_pairs(docs, rows, monkeypatch, shard_tokens, piece):
    monkeypatch.setattr(lm, "SHARD_TOKENS", shard_tokens)
    monkeypatch.setattr(lm, "PIECE", piece)
    tokens = [(r[0], [None, *(w for w in words(r[1]) if w), None]) for r in rows]
    learned = [own for i, own in tokens if zlib.crc32(str(i).encode()) % 5 != 1]
    single = Counter(w for own in learned for w in own[1:])
    pairs = Counter(pair for own in learned for pair in zip(own, own[1:]))
    total = single.total() + 0.5 * (len(single) + 1)

    def chance(before, word):
        n = pairs[before, word]
        rounded = lm.STEP ** math.floor(math.log(n) / math.log(lm.STEP) + 1e-9) if n else 0
        follows = min(max(rounded - lm.DISCOUNT, 0) / max(single[before], 1), 1)
        return lm.PAIR_WEIGHT * follows + (1 - lm.PAIR_WEIGHT) * (single[word] + 0.5) / total

    expected = {i: sum(math.log10(chance(*pair)) for pair in zip(own, own[1:])) for i, own in tokens}
    off = [r.score - expected[r.doc_id] for r in lm.score_documents(docs, ~language.held_out(5, 1)).collect()]
    # A filter never counts a pair too low, and seldom too high.
    assert len(off) == len(rows) and min(off) > -1e-6 and np.mean(np.array(off) > 1e-6) < 0.4


def test_a_pair_that_was_seen_beats_one_of_like_words(spark):
    texts = spark.createDataFrame([(0, "newly york"), (1, "big pork"), (2, "newly york"), (3, "newly pork")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in lm.score_documents(texts, F.col("doc_id") < 2).collect()}
    assert scores[2] == scores[0] > scores[3] + 0.2


def test_language_network_learns_alphabets(spark, empty):
    rng = random.Random(3)
    text = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(40))
    labelled = spark.createDataFrame([(i, text("abcdefg" if i % 2 else "efghijk"), "xy"[i % 2]) for i in range(200)],
                                     "doc_id long, text string, lang string")
    network = language.train(*language.sample_stretches(labelled), rounds=80)
    found = language.with_language(labelled, network).collect()
    assert sum(r.lang == r.lang_pred for r in found) > 190
    assert language.identify(network, [None, "", "123 !?"]) == [("und", 0.0)] * 3
    assert language.with_language(empty, language.train(*language.sample_stretches(empty))).count() == 0


def test_network_gradients_match_differences():
    network = language.Network(["a", "b", "c"], units=3, seed=1)
    rng = np.random.default_rng(0)
    codes, labels = rng.integers(256, size=(6, 4)), rng.integers(3, size=4)
    loss = lambda: -np.log(network.label(codes)[:, labels, np.arange(4)]).mean()
    for weights, gradient in zip(network.weights, network.gradients(codes, labels)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before, step = weights[at], 1e-2
        weights[at] = before + step
        up = loss()
        weights[at] = before - step
        down = loss()
        weights[at] = before
        assert (up - down) / (2 * step) == pytest.approx(gradient[at], rel=0.05, abs=1e-4)


def test_fingerprints_and_edited_texts(docs, rows, empty):
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs, 4).collect()}
    assert len(got) == len(rows)
    for (doc_id, text, *_), (_, after, *_) in zip(rows, rows[1:] + rows[:1]):
        text, half = text or "", len(text or "") // 2
        edited, r = text[:len(text) - half] + (after or "")[:half], got[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        shared = next((i for i, (a, b) in enumerate(zip(text, edited)) if a != b), min(len(text), len(edited)))
        assert r.shared_prefix == shared and 0 <= r.near_edited <= 1
    assert got[0].fingerprint == got[52].fingerprint == got[53].fingerprint
    assert fingerprints.fingerprint_documents(empty, 4).count() == 0


def test_token_files_round_trip(spark, docs, rows, empty, tokenizer):
    path = new_folder(spark, "test")
    rans.write_documents(docs, tokenizer, path, 3)
    start, expected = 0, set()
    for doc_id, text, *_ in rows:
        ids = np.array([*library_ids(tokenizer, text), rans.END_ID], "<u4")
        expected.add((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert set(map(tuple, rans.read_ids(spark.newSession(), path).collect())) == expected
    path = new_folder(spark, "test")
    rans.write_documents(empty, tokenizer, path, 3)
    assert rans.read_ids(spark, path).count() == 0


def test_blocks_decode_from_checkpoints_and_notice_damage():
    ids = np.random.default_rng(4).zipf(1.3, 200_000) % 1000
    tables = rans.Frequencies.of_counts(np.bincount(ids, minlength=1000)).tables()
    block = rans.encode_block(ids, tables)
    assert (rans.decode_block(block, tables) == ids).all()
    assert (rans.decode_block(block, tables, 150_001, 70) == ids[150_001:150_071]).all()
    damaged = block | {"payload": b"\0" + block["payload"][1:]}
    with pytest.raises(ValueError):
        rans.decode_block(damaged, tables)


def test_segments_equal_all_ranges():
    rng = np.random.default_rng(6)
    for _ in range(50):
        scores = rng.normal(-0.3, 1, rng.integers(1, 30))
        starts, ends, totals = toxicity.segments(scores)
        best = max(scores[i:j].sum() for i in range(len(scores)) for j in range(i + 1, len(scores) + 1))
        assert totals.max(initial=0) == pytest.approx(max(best, 0))
        assert all(scores[a:b].sum() == pytest.approx(t) for a, b, t in zip(starts, ends, totals))


def test_segments_are_the_best_range_and_those_on_either_side():
    def split(scores, at=0):
        ranges = [(scores[i:j].sum(), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        total, i, j = max(ranges, default=(0, 0, 0))
        return split(scores[:i], at) + [(at + i, at + j)] + split(scores[j:], at + j) if total > 0 else []

    rng = np.random.default_rng(9)
    for scores in [np.array([30.0, -20.0, 15.0]), *(rng.normal(-0.3, 1, rng.integers(0, 40)) for _ in range(100))]:
        starts, ends, _ = toxicity.segments(scores)
        assert list(zip(starts, ends)) == split(scores)


def test_weaker_significant_passages_are_reported(spark):
    # Insults made up for the test.
    clean, bad = "aaa bbb ccc ddd " * 20, lambda n: "zorg " * n
    docs = spark.createDataFrame([(i, clean + bad(20) + clean + bad(6) + clean if i % 5 == 0 else clean * 3) for i in range(200)],
                                 "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    for r in toxicity.score_toxicity(docs, labels, F.lit(True)).collect():
        assert [(p.first_word, p.after_word) for p in r.passages] == ([(80, 100), (180, 186)] if r.doc_id % 5 == 0 else [])


def test_toxic_words_are_found_in_unseen_documents(spark, empty):
    rng = random.Random(7)
    # Insults made up for the test.
    text = lambda bad: " ".join(rng.choice(["zorg", "blarf"]) if bad and i % 9 == 4 else rng.choice("abcdefghij") * 3
                                for i in range(60))
    docs = spark.createDataFrame([(i, text(i % 5 == 0)) for i in range(600)], "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    found = toxicity.score_toxicity(docs, labels, F.col("doc_id") < 400).filter("doc_id >= 400").collect()
    assert all(r.predicted == (r.doc_id % 5 == 0) and 0 <= r.score <= 1 for r in found)
    assert all(bool(r.passages) for r in found if r.predicted)
    assert toxicity.score_toxicity(empty, labels, F.lit(True)).count() == 0
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, labels.limit(0), F.lit(True)).collect())
