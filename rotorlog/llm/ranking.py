"""Ranked lexical search: the documents that answer each query text best.

Documents are cut into blocks, each with posting lists for the terms that the
queries hold. A query first adds up its short lists, term at a time. The sums make
one more list with a bound of its own. Together with the long lists it is then read
document at a time, a window of documents after the other: a window whose bounds
can't reach the best results so far is skipped, and in the others only documents
that can still reach them are looked up in the next list.

Terms are the longest runs of letters, digits and characters beyond ASCII, with A-Z
in lower case. Scores are whole numbers, so that equal documents tie on any machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorlog.llm.storage import saved

#: Query terms, counted per query, that are searched at once; further queries take another pass over the documents.
TERMS_AT_ONCE = 1_000_000
#: Bytes of packed postings that make a block, and documents of one window in it.
BLOCK_BYTES, WINDOW = 32 << 20, 1 << 12
#: Lists that together hold at most this share of a block's documents are short.
SHORT = 1 / 16
#: Groups that a query's results are first narrowed down in, so that no task gets those of all blocks.
GROUPS = 64

_TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
_NOTHING = np.zeros(0, np.int64)


def terms_of(text: bytes | None) -> list[bytes]:
    """All terms of a UTF-8 text in order; a null text has none."""
    return text.translate(_TERM_BYTES).split(b" ") if text else []


def _query_terms(queries: DataFrame, query_id: str) -> DataFrame:
    """query_id and its distinct terms; queries that share an id count as one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [sorted(set(terms_of(text.as_py())) - {b""}) for text in batch["text"].cast(pa.large_binary())]
            yield pa.record_batch([batch["query_id"], pa.array(terms, pa.list_(pa.binary()))], names=["query_id", "terms"])

    return (queries.select(F.col(query_id).cast("long").alias("query_id"), "text")
            .mapInArrow(run, "query_id long, terms array<binary>")
            .select("query_id", F.explode("terms").alias("term")).distinct())


def index_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """doc_id, n_terms (with repeats), and packed numbers and occurrences of those ``terms`` that a document holds."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: i for i, term in enumerate(shared.value)}.get
        for batch in batches:
            sizes, numbers, times = [], [], []
            for text in batch["text"].cast(pa.large_binary()):
                found = terms_of(text.as_py())
                sizes.append(len(found) - found.count(b""))
                known = np.array([n for n in map(number, found) if n is not None], np.int32)
                held, count = np.unique(known, return_counts=True)
                numbers.append(held.tobytes())
                times.append(count.astype(np.int32).tobytes())
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(numbers, pa.binary()),
                                   pa.array(times, pa.binary())], names=["doc_id", "n_terms", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_terms long, terms binary, times binary")


def _documents_holding(index: DataFrame, n_terms: int) -> np.ndarray:
    """For each term the number of documents that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(_numbers(batch["terms"]), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held.astype(np.int32)), pa.array(total[held])], names=["term", "docs"])

    found = np.zeros(n_terms, np.int64)
    for row in index.select("terms").mapInArrow(run, "term int, docs long").groupBy("term").agg(F.sum("docs")).collect():
        found[row[0]] = row[1]
    return found


def _numbers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32)


class Block:
    """Posting lists over some documents, in the order of doc_id."""

    def __init__(self, rows: pa.Table, weights: np.ndarray, n_docs: int, n_all: int):
        rows = rows.sort_by("doc_id")
        self.doc_ids = rows["doc_id"].to_numpy()
        self.windows = -(-len(self.doc_ids) // WINDOW)
        held = pc.binary_length(rows["terms"]).to_numpy().astype(np.int64) // 4
        doc = np.repeat(np.arange(len(self.doc_ids), dtype=np.int32), held)
        term, times = (_numbers(rows[c]) for c in ("terms", "times"))
        length = 50 + 50 * rows["n_terms"].to_numpy().astype(np.int64) * n_docs // max(n_all, 1)
        score = weights[term] * (1_000_000_000 * times.astype(np.int64) // (1000 * times.astype(np.int64) + 20 * length[doc]))
        order = np.argsort(term, kind="stable")
        self._docs, self._scores = doc[order], score[order]
        self._starts = np.searchsorted(term[order], np.arange(len(weights) + 1))
        self._lists: dict[int, tuple] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Documents of a term, their scores, where each window starts, and each window's highest score."""
        if term not in self._lists:
            span = slice(self._starts[term], self._starts[term + 1])
            self._lists[term] = self._bounded(self._docs[span], self._scores[span])
        return self._lists[term]

    def _bounded(self, docs: np.ndarray, scores: np.ndarray) -> tuple:
        starts = np.searchsorted(docs, np.arange(self.windows + 1) * WINDOW)
        bounds = np.zeros(self.windows, np.int64)
        np.maximum.at(bounds, docs // WINDOW, scores)
        return docs, scores, starts, bounds

    def best(self, terms: list[int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """doc_ids and scores of the ``k`` best documents that score at least ``least``; may hold a few more."""
        lists = sorted((self.postings(t) for t in terms if self._starts[t] < self._starts[t + 1]), key=lambda p: len(p[0]))
        room, short = int(len(self.doc_ids) * SHORT), 0
        while short < len(lists) and len(lists[short][0]) <= room:
            room -= len(lists[short][0])
            short += 1
        lists, added = lists[short:], lists[:short]
        if added:
            docs, place = np.unique(np.concatenate([p[0] for p in added]), return_inverse=True)
            sums = np.zeros(len(docs), np.int64)
            np.add.at(sums, place, np.concatenate([p[1] for p in added]))
            lists.append(self._bounded(docs, sums))
        if not lists:
            return _NOTHING, _NOTHING
        # The rest of the lists, from each one on, can add no more than this in a window.
        lists.sort(key=lambda p: -int(p[3].max()))
        rest = np.cumsum([p[3] for p in lists[::-1]], axis=0)[::-1]
        found_docs, found_scores = _NOTHING, _NOTHING
        for window in np.argsort(-rest[0], kind="stable").tolist():
            if rest[0][window] < least:
                break
            first = window * WINDOW
            sums = np.zeros(min(WINDOW, len(self.doc_ids) - first), np.int64)
            alive = None
            for i, (docs, scores, starts, _) in enumerate(lists):
                here = slice(starts[window], starts[window + 1])
                if alive is None:
                    sums[docs[here] - first] += scores[here]
                    after = rest[i + 1][window] if i + 1 < len(lists) else 0
                    # Once documents without a score so far can't reach the best, only the others are looked up.
                    if after < least:
                        alive = np.flatnonzero(sums + after >= least)
                elif len(alive):
                    places = np.searchsorted(docs[here], alive + first)
                    places[places == here.stop - here.start] = 0
                    if here.stop > here.start:
                        sums[alive] += np.where(docs[here][places] == alive + first, scores[here][places], 0)
                    after = rest[i + 1][window] if i + 1 < len(lists) else 0
                    alive = alive[sums[alive] + after >= least]
            alive = np.flatnonzero(sums >= least) if alive is None else alive[sums[alive] >= least]
            found_docs = np.concatenate([found_docs, self.doc_ids[alive + first]])
            found_scores = np.concatenate([found_scores, sums[alive]])
            if len(found_scores) > k:
                found_docs, found_scores = top(found_docs, found_scores, k)
                least = max(least, int(found_scores[-1]))
        return found_docs, found_scores


def top(doc_ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, equal ones by doc_id."""
    order = np.lexsort((doc_ids, -scores))[:k]
    return doc_ids[order], scores[order]


def search(docs: DataFrame, queries: DataFrame, k: int, query_id: str = "item_id") -> DataFrame:
    """query_id, rank (from 1), doc_id and score of the ``k`` best documents above 0 for each query; equal scores by doc_id.

    ``docs`` has doc_id and text, ``queries`` an id and text. Null and empty texts have no
    terms: such documents answer nothing and such queries get nothing. Rows of
    ``docs`` without a doc_id count in the statistics only; rows that share one are
    separate documents. Queries that share an id are one query.

    Queries are searched in sets of about ``TERMS_AT_ONCE`` terms, which every task
    holds. Documents are never shuffled, only the best ones of each task are.
    """
    asked = saved(_query_terms(queries, query_id), "query-terms")
    sets = max(1, -(-asked.count() // TERMS_AT_ONCE))
    chosen, results = F.pmod(F.xxhash64("query_id"), F.lit(sets)), None
    for number in range(sets):
        found = _search_set(docs, asked.filter(chosen == number), k)
        results = found if results is None else results.unionByName(found)
    return results.withColumnRenamed("query_id", query_id)


def _search_set(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    rows = asked.groupBy("query_id").agg(F.collect_list("term").alias("terms")).collect()
    terms = sorted({bytes(term) for row in rows for term in row.terms})
    number = {term: i for i, term in enumerate(terms)}
    wanted = [(row.query_id, [number[bytes(term)] for term in row.terms]) for row in rows]

    index = saved(index_terms(docs, terms), "term-index")
    n_docs, n_all = index.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = _documents_holding(index, len(terms))
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    shared = spark.sparkContext.broadcast((wanted, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = shared.value
        best = [(_NOTHING, _NOTHING)] * len(wanted)

        def search_block(rows: list[pa.RecordBatch]) -> None:
            block = Block(pa.Table.from_batches(rows), weights, n_docs, n_all)
            for i, (_, terms) in enumerate(wanted):
                doc_ids, scores = best[i]
                least = int(scores[-1]) if len(scores) == k else 1
                more_ids, more_scores = block.best(terms, k, least)
                if len(more_ids):
                    best[i] = top(np.concatenate([doc_ids, more_ids]), np.concatenate([scores, more_scores]), k)

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > BLOCK_BYTES:
                search_block(held)
                held, size = [], 0
        if held:
            search_block(held)
        ids = [query for (query, _), (found, _) in zip(wanted, best) for _ in range(len(found))]
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(np.concatenate([d for d, _ in best] or [_NOTHING])),
                               pa.array(np.concatenate([s for _, s in best] or [_NOTHING]))],
                              names=["query_id", "doc_id", "score"])

    found = (index.filter("doc_id IS NOT NULL AND length(terms) > 0")
             .mapInArrow(run, "query_id long, doc_id long, score long")
             .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS))))
    order = [F.desc("score"), "doc_id"]
    narrowed = (found.withColumn("place", F.row_number().over(Window.partitionBy("query_id", "part").orderBy(*order)))
                .filter(F.col("place") <= k))
    return (narrowed.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
            .filter(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score"))
