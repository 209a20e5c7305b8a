"""Token-id files in blocks of interleaved range asymmetric numerals.

All blocks share one table of symbol frequencies. A block holds the ids of whole
documents, dealt in turn to ``LANES`` coder states, so numpy
codes one id of every lane per step. Blocks are independent: each carries its
final states, checksums of its payload and of its ids, and checkpoints (states
and stream position) from which a reader can start inside it.

The files are Parquet tables, one of blocks and one of frequencies beside it, so any
application reads the ids from their path alone. Spark writes and reads them: a failed
task leaves no partial block, and blocks decode in parallel.
"""

from __future__ import annotations

import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rotorlog.llm.bpe import byte_alphabet
from rotorlog.llm.chunks import PRETOKEN, ChunkedEncoder, special_tokens
from rotorlog.llm.storage import saved

LANES = 512
BLOCK_IDS = LANES * 512
#: Steps between two checkpoints, of ``LANES`` ids each.
CHECKPOINT_STEPS = 128
SCALE_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD, _SCALE, _MASK = np.uint64(32), np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
END_ID = 0


@dataclass(frozen=True)
class Frequencies:
    """Symbol frequencies that add up to 2^20, each at least 1, and what follows from them."""

    share: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> "Frequencies":
        """Frequencies in proportion to counts; every symbol of the vocabulary can be coded."""
        total, free = max(int(counts.sum()), 1), (1 << SCALE_BITS) - len(counts)
        share = 1 + (counts.astype(np.float64) * free / total).astype(np.int64)
        share[int(share.argmax())] += (1 << SCALE_BITS) - share.sum()
        return cls(share.astype(np.uint64))

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Share and start of each symbol, and the symbol of each slot."""
        starts = np.cumsum(self.share) - self.share
        return self.share, starts, np.repeat(np.arange(len(self.share), dtype=np.uint32), self.share.astype(np.int64))


def encode_block(ids: np.ndarray, tables: tuple) -> dict:
    """Payload, checkpoints and checksums of the ids of one block."""
    share, starts, _ = tables
    steps = -(-len(ids) // LANES)
    padded = np.full(steps * LANES, END_ID, np.int64)
    padded[:len(ids)] = ids
    state, words, marks, written = np.full(LANES, _LOW), [], [], 0
    for step in range(steps - 1, -1, -1):
        symbols = padded[step * LANES:(step + 1) * LANES]
        f = share[symbols]
        full = state >= f << np.uint64(63 - SCALE_BITS)
        words.append(state[full].astype(np.uint32))
        written += len(words[-1])
        state = np.where(full, state >> _WORD, state)
        state = (state // f << _SCALE) + state % f + starts[symbols]
        if step % CHECKPOINT_STEPS == 0:
            marks.append((step, written, state.tobytes()))
    payload = np.concatenate(words[::-1]).astype("<u4").tobytes() if words else b""
    return {"payload": payload, "n_ids": len(ids), "payload_crc": zlib.crc32(payload),
            "ids_crc": zlib.crc32(ids.astype("<u4").tobytes()),
            "checkpoints": [{"step": s, "word": written - w, "states": x} for s, w, x in reversed(marks)]}


def decode_block(block: dict, tables: tuple, first: int = 0, count: int | None = None) -> np.ndarray:
    """``count`` ids of a block from ``first`` on, read from the last checkpoint before them."""
    share, starts, symbol_of = tables
    end = block["n_ids"] if count is None else min(first + count, block["n_ids"])
    if end <= first:
        return np.zeros(0, np.uint32)
    if zlib.crc32(block["payload"]) != block["payload_crc"]:
        raise ValueError("the payload of a block is damaged")
    mark = block["checkpoints"][first // LANES // CHECKPOINT_STEPS]
    words, at = np.frombuffer(block["payload"], "<u4"), mark["word"]
    state = np.frombuffer(mark["states"], np.uint64).copy()
    out = np.empty((-(-end // LANES) - mark["step"], LANES), np.uint32)
    for row in out:
        slot = state & _MASK
        row[:] = symbol_of[slot]
        state = share[row] * (state >> _SCALE) + slot - starts[row]
        empty = np.flatnonzero(state < _LOW)
        state[empty] = state[empty] << _WORD | words[at:at + len(empty)]
        at += len(empty)
    ids = out.reshape(-1)[first - mark["step"] * LANES:end - mark["step"] * LANES]
    if len(ids) == block["n_ids"] and zlib.crc32(ids.astype("<u4").tobytes()) != block["ids_crc"]:
        raise ValueError("the ids of a block don't match their checksum")
    return ids


def library_encoder(tokenizer_json: str) -> ChunkedEncoder:
    """Encodes with the BPE model of the tokenizers library, chunk by chunk."""
    model = Tokenizer.from_str(tokenizer_json).model
    # The letter of each byte, in the order of the bytes.
    letters = "".join(sorted(byte_alphabet(), key=byte_alphabet().get))
    tokenize = model.tokenize

    def encode(chunk: str) -> bytes:
        # Letters after at most one space are a single pretoken.
        pieces = [chunk] if chunk.removeprefix(" ").isalpha() else PRETOKEN.findall(chunk)
        return array("I", [token.id for piece in pieces
                           for token in tokenize(charmap_decode(piece.encode(), "strict", letters)[0])]).tobytes()

    return ChunkedEncoder(encode, special_tokens(tokenizer_json), marks=".,;:!?")


_encoders: dict[int, ChunkedEncoder] = {}


def encoder_of(tokenizer_json: str) -> ChunkedEncoder:
    """One encoder per Python worker, so that its cache outlives a task."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = library_encoder(tokenizer_json)
    return _encoders[key]


_DOCS = "part int, block int, doc_ids array<long>, sizes array<long>"
_DOC_FIELDS = [("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))]


def id_blocks(docs: DataFrame, tokenizer_json: str, partitions: int) -> DataFrame:
    """Ids of whole texts in ascending doc_id order, gathered into blocks.

    Each document is closed by the end id; a null text has only that. A block is
    closed by the document that fills it. Null doc_ids come first, and rows with
    the same doc_id follow each other by a hash of their text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    kind = id_kind(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_of(shared.value), END_ID.to_bytes(4, "little")
        part, number, ids, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            row = {"part": part, "block": number, "doc_ids": ids, "sizes": [len(x) for x in held],
                   "ids": np.concatenate(held).tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([*_DOC_FIELDS, ("ids", pa.binary())]))

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                held.append(np.frombuffer(encoder.encode(text.as_py() or "") + end, "<u4").astype(kind))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    ids, held, size, number = [], [], 0, number + 1
        if ids:
            yield block()

    order = ["doc_id", F.xxhash64("text")]
    return (docs.select("doc_id", "text").repartitionByRange(partitions, *order).sortWithinPartitions(*order)
            .mapInArrow(run, f"{_DOCS}, ids binary"))


def id_kind(tokenizer_json: str) -> str:
    """The smallest type that holds every id."""
    return "<u2" if vocabulary_size(tokenizer_json) <= 1 << 16 else "<u4"


def vocabulary_size(tokenizer_json: str) -> int:
    return Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True)


def count_symbols(blocks: DataFrame, size: int, kind: str) -> np.ndarray:
    """How often each of ``size`` symbols occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for packed in batch["ids"]:
                counts += np.bincount(np.frombuffer(packed.as_buffer(), kind), minlength=size)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"symbol": pa.array(seen), "n": pa.array(counts[seen])})

    rows = blocks.select("ids").mapInArrow(run, "symbol long, n long").groupBy("symbol").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[rows["symbol"].to_numpy()] = rows["n"].to_numpy()
    return counts


_BLOCKS = (f"{_DOCS}, n_ids long, payload binary, payload_crc long, ids_crc long, "
           "checkpoints array<struct<step: int, word: bigint, states: binary>>")
_BLOCK_SCHEMA = pa.schema([
    *_DOC_FIELDS, ("n_ids", pa.int64()), ("payload", pa.binary()), ("payload_crc", pa.int64()), ("ids_crc", pa.int64()),
    ("checkpoints", pa.list_(pa.struct([("step", pa.int32()), ("word", pa.int64()), ("states", pa.binary())])))])


def write_ids(blocks: DataFrame, frequencies: Frequencies, kind: str, path: str) -> None:
    """Write blocks of ids and their frequency table as files under ``path``; blocks encode in parallel."""
    spark = blocks.sparkSession
    shared = spark.sparkContext.broadcast(frequencies)
    table = pa.table({"symbol": pa.array(np.arange(len(frequencies.share))), "share": pa.array(frequencies.share.astype(np.int64))})
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/frequencies")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = shared.value.tables()
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                coded = encode_block(np.frombuffer(row.pop("ids"), kind), tables)
                yield pa.RecordBatch.from_pylist([row | coded], schema=_BLOCK_SCHEMA)

    blocks.mapInArrow(run, _BLOCKS).write.parquet(f"{path}/blocks")


def read_frequencies(spark: SparkSession, path: str) -> Frequencies:
    """The frequency table that the files under ``path`` were written with, one row per symbol of the vocabulary."""
    table = spark.read.parquet(f"{path}/frequencies").toArrow().sort_by("symbol")
    return Frequencies(table["share"].to_numpy().astype(np.uint64))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of every document in the files under ``path``."""
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    earlier = Window.unboundedPreceding, -1
    # Each part's blocks are few, and so are the parts.
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
             .select("part", F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(*earlier)),
                                        F.lit(0)).alias("part_start")))
    starts = (blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(
                  Window.partitionBy("part").orderBy("block").rowsBetween(*earlier)), F.lit(0)).alias("block_start"))
              .join(parts, "part").select("part", "block", (F.col("block_start") + F.col("part_start")).alias("block_start")))
    shared = spark.sparkContext.broadcast(read_frequencies(spark, path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = shared.value.tables()
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                packed, sizes = decode_block(block, tables).astype("<u4").tobytes(), np.array(block["sizes"])
                ends = np.cumsum(sizes)
                yield pa.record_batch({
                    "part": pa.array(np.full(len(sizes), block["part"], np.int32)),
                    "block": pa.array(np.full(len(sizes), block["block"], np.int32)),
                    "doc_id": pa.array(block["doc_ids"], pa.int64()), "inner": pa.array(ends - sizes),
                    "n_tokens": pa.array(sizes),
                    "ids_crc32": pa.array([zlib.crc32(packed[4 * (end - n):4 * end])
                                           for n, end in zip(sizes.tolist(), ends.tolist())], pa.int64())})

    docs = blocks.mapInArrow(run, "part int, block int, doc_id long, inner long, n_tokens long, ids_crc32 long")
    return (docs.join(starts, ["part", "block"])
            .select("doc_id", (F.col("block_start") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32"))


def write_documents(docs: DataFrame, tokenizer_json: str, path: str, partitions: int) -> None:
    """Encode whole texts and write their ids to ``path``."""
    kind = id_kind(tokenizer_json)
    blocks = saved(id_blocks(docs, tokenizer_json, partitions), "id-blocks")
    frequencies = Frequencies.of_counts(count_symbols(blocks, vocabulary_size(tokenizer_json), kind))
    write_ids(blocks, frequencies, kind, path)
