"""Nearest neighbours against brute force, and the corpus pipeline on odd rows. All data is made up for the tests."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from rotorlog.llm import neighbours
from tests.llm.test_texts import SCHEMA, made_up_docs


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(20, 16))
    vectors = centres[rng.integers(20, size=3000)] + 0.3 * rng.normal(size=(3000, 16))
    vectors[500:900] = vectors[500]
    odd = [(3000, None), (3001, []), (3002, [0.0] * 16), (3003, [None] * 16), (3004, [float("nan")] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, 20).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 3000, 20))
    hits = []
    for query, ranked in found.items():
        scores = np.round(vectors @ vectors[query], 9)
        order = [i for i in np.lexsort((np.arange(3000), -scores)).tolist() if i != query][:20]
        assert sorted(ranked) == list(range(1, 21)) and query not in {i for i, _ in ranked.values()}
        hits.append(len({i for i, _ in ranked.values()} & set(order)) / 20)
    assert np.mean(hits) >= 0.9
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_memory_of_a_search_does_not_grow_with_its_queries():
    rng = np.random.default_rng(3)
    block, pivots = rng.normal(size=(4096, 8)), rng.normal(size=(64, 9))
    longest = float((block ** 2).sum(axis=1).max())

    def peak(queries: int) -> int:
        tracemalloc.start()
        try:
            for near in neighbours._search(block[:queries], block, pivots, longest):
                assert len(near) < len(block)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(4096) < 1.5 * peak(256)


def test_pipeline_stages_keep_the_columns(spark):
    docs = spark.createDataFrame(made_up_docs(), SCHEMA).select(corpus_pipeline.COLUMNS)
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            table = stage(spark, table, "")
            assert name == "encoding" or table.columns == corpus_pipeline.COLUMNS
            table = table.checkpoint()
    assert table.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
