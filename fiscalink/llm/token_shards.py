"""Token ids as binary shards that can be read, counted and searched without unpacking them.

A shard is a wavelet matrix: one row of bits for each bit of the ids, highest first, where
each row's order puts the tokens with a 0 in the row before first. Rows are cut into blocks, each
compressed, and the directory says how many ones lie before a block. So the token at a place,
the uses of a token in a stretch, and the places of a token are found by following one id
through the rows, reading one block of each at a time.

File: magic; blocks; the documents and the directory as Arrow streams; their two lengths; magic."""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalink.llm.byte_bpe import encoder, token_bytes
from fiscalink.llm.shared import open_store, stored
from fiscalink.session import shared_scratch

MAGIC = b"TOKENWM1"
TAIL = "<QQ8s"
BLOCK = 1 << 18  # bits, and tokens that are put in order at a time
SHARD_TOKENS = 1 << 24
BATCH_TOKENS = 1 << 20


def _stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def shard_bytes(doc_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray, width: int) -> bytes:
    """A shard of whole documents whose ids take ``width`` bits. ``tokens``: unsigned integers."""
    parts, place, directory = [MAGIC], len(MAGIC), []
    for bit in reversed(range(width)):
        zeros, ones, before = [], [], 0
        for start in range(0, len(tokens), BLOCK):
            block = tokens[start : start + BLOCK]
            is_one = (block >> bit & 1).astype(bool)
            zeros.append(block.take(np.flatnonzero(~is_one)))
            ones.append(block.take(np.flatnonzero(is_one)))
            packed = pa.compress(np.packbits(is_one).tobytes(), "zstd", asbytes=True)
            parts.append(packed)
            directory.append((before, place, len(packed)))
            before, place = before + len(ones[-1]), place + len(packed)
        tokens = np.concatenate([*zeros, *ones]) if len(tokens) else tokens
    docs = _stream(pa.table({"doc_id": doc_ids, "n_tokens": pa.array(lengths, pa.int64())}))
    before, start, size = np.array(directory, np.int64).reshape(-1, 3).T
    blocks = pa.table({"ones_before": before, "start": start, "size": size}, metadata={"tokens": str(len(tokens)), "width": str(width)})
    blocks = _stream(blocks)
    return b"".join([*parts, docs, blocks, struct.pack(TAIL, len(docs), len(blocks), MAGIC)])


class TokenShard:
    """Reads a shard through ``read(start, length)``, which gives bytes of the file."""

    def __init__(self, read: Callable[[int, int], bytes], size: int):
        tail = struct.calcsize(TAIL)
        docs, blocks, magic = struct.unpack(TAIL, read(size - tail, tail))
        if magic != MAGIC:
            raise ValueError("this file is no token shard, or it is cut short")
        data = read(size - tail - docs - blocks, docs + blocks)
        self.documents = pa.ipc.open_stream(data[:docs]).read_all()
        directory = pa.ipc.open_stream(data[docs:]).read_all()
        self.tokens, self.width = (int(directory.schema.metadata[k]) for k in (b"tokens", b"width"))
        rows = max(1, -(-self.tokens // BLOCK))
        self.before, self.start, self.size = (directory[c].to_numpy().reshape(self.width, -1) for c in ("ones_before", "start", "size"))
        self.read = read
        self.bits = lru_cache(4 * self.width)(self._bits)
        self.ones = [int(self.before[r, -1]) + int(self._bits(r, rows - 1).sum()) if self.tokens else 0 for r in range(self.width)]

    def _bits(self, row: int, block: int) -> np.ndarray:
        count = min(BLOCK, self.tokens - block * BLOCK)
        packed = pa.decompress(self.read(int(self.start[row, block]), int(self.size[row, block])), -(-count // 8), "zstd", asbytes=True)
        return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).view(bool)

    def rank(self, row: int, place: int) -> int:
        """Ones before ``place`` in a row of bits."""
        if place >= self.tokens:
            return self.ones[row]
        block, rest = divmod(place, BLOCK)
        return int(self.before[row, block]) + int(np.count_nonzero(self.bits(row, block)[:rest]))

    def select(self, row: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """Places of the ``nth`` (from 0, ascending) ones or zeros of a row."""
        before = self.before[row] if bit else np.arange(self.before.shape[1]) * BLOCK - self.before[row]
        block = np.searchsorted(before, nth, "right") - 1
        out = np.empty(len(nth), np.int64)
        for b in np.unique(block):
            mine = block == b
            out[mine] = b * BLOCK + np.flatnonzero(self.bits(row, int(b)) == bool(bit))[nth[mine] - before[b]]
        return out

    def token(self, place: int) -> int:
        """The token at a place."""
        if not 0 <= place < self.tokens:
            raise IndexError(place)
        token = 0
        for row in range(self.width):
            block, rest = divmod(place, BLOCK)
            bit, ones = int(self.bits(row, block)[rest]), self.rank(row, place)
            place = self.tokens - self.ones[row] + ones if bit else place - ones
            token = token << 1 | bit
        return token

    def _stretch(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the uses of a token between two places lie after the last row."""
        for row in range(self.width):
            ones = self.rank(row, start), self.rank(row, end)
            zeros = self.tokens - self.ones[row]
            start, end = (zeros + ones[0], zeros + ones[1]) if token >> (self.width - 1 - row) & 1 else (start - ones[0], end - ones[1])
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Uses of a token from one place up to another."""
        first, last = self._stretch(token, start, self.tokens if end is None else end)
        return last - first if 0 <= token < 1 << self.width else 0

    def find(self, token: int) -> np.ndarray:
        """All places of a token, ascending."""
        if not 0 <= token < 1 << self.width:
            return np.empty(0, np.int64)
        places = np.arange(*self._stretch(token, 0, self.tokens))
        for row in reversed(range(self.width)):
            bit = token >> (self.width - 1 - row) & 1
            places = self.select(row, bit, places - (self.tokens - self.ones[row]) * bit)
        return places

    def all_tokens(self) -> np.ndarray:
        """Every token, in order: the rows are undone from the last to the first."""
        tokens = np.zeros(self.tokens, np.uint16 if self.width <= 16 else np.uint32)
        for row in reversed(range(self.width)):
            out, zero, one = np.empty_like(tokens), 0, self.tokens - self.ones[row]
            tokens[one:] |= tokens.dtype.type(1 << (self.width - 1 - row))
            for block in range(-(-self.tokens // BLOCK)):
                is_one = self._bits(row, block)
                zeros, ones = np.flatnonzero(~is_one), np.flatnonzero(is_one)
                part = out[block * BLOCK : (block + 1) * BLOCK]
                part[zeros], part[ones] = tokens[zero : zero + len(zeros)], tokens[one : one + len(ones)]
                zero, one = zero + len(zeros), one + len(ones)
            tokens = out
        return tokens


def write_token_shards(docs: DataFrame, tokenizer: str, end_id: int = 2, folder: str | None = None,
                       shard_tokens: int = SHARD_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(path, bytes, documents, tokens, first_id, start) of the shards written to ``folder``, by
    default a new one in the shared checkpoint folder.

    Documents follow each other by id over all shards; ``start`` is the number of tokens in
    the shards before. Each document is its ids and ``end_id``; a null text is an empty one.
    Null ids come first, and rows that repeat an id keep the order they were read in. A shard
    ends with the first document that takes it to ``shard_tokens``. An empty table gives no
    shards. A task that runs again writes new files; only those listed count."""
    folder = folder or shared_scratch(docs.sparkSession, "token-shards")
    width = (max(len(token_bytes(tokenizer)) - 1, end_id)).bit_length()
    kind = np.uint16 if width <= 16 else np.uint32
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("_row", F.monotonically_increasing_id())
    # As many ranges as the session's shuffles have: encoding costs far more than the rows' size tells.
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(ranges, "doc_id", "_row").sortWithinPartitions("doc_id", "_row").drop("_row")
    id_type = rows.schema["doc_id"].dataType
    schema = T.StructType([*T.StructType.fromDDL("part INT, shard INT, path STRING, bytes BIGINT, documents BIGINT, tokens BIGINT"), T.StructField("first_id", id_type)])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, part = encoder(tokenizer), TaskContext.get().partitionId()
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        ids, tokens, held, shard = [], [], 0, 0

        def saved() -> pa.RecordBatch:
            doc_ids = pa.chunked_array(ids).combine_chunks()
            data = shard_bytes(doc_ids, np.array([len(t) for t in tokens]), np.concatenate(tokens), width)
            name = f"part-{part:05d}-{shard:05d}-{uuid.uuid4().hex}.tokens"
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(data)
            values = [part, shard, f"{folder.rstrip('/')}/{name}", len(data), len(doc_ids), held]
            return pa.RecordBatch.from_arrays([pa.array([v], f) for v, f in zip(values, [pa.int32(), pa.int32(), pa.string(), *[pa.int64()] * 3])] + [doc_ids[:1]],
                                              names=schema.fieldNames())

        for batch in batches:
            first = 0
            for i, text in enumerate(batch.column(1)):
                tokens.append(np.append(np.frombuffer(encode_text(text.as_py()), "<u4"), end_id).astype(kind))
                held += len(tokens[-1])
                if held >= shard_tokens:
                    ids.append(batch.column(0)[first : i + 1])
                    yield saved()
                    ids, tokens, held, shard, first = [], [], 0, shard + 1, i + 1
            if first < len(batch):
                ids.append(batch.column(0)[first:])
        if tokens:
            yield saved()

    files = stored(rows.mapInArrow(write, schema), "shard-list")
    # One row a shard, so one task can sum them.
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start")
    return files.select("path", "bytes", "documents", "tokens", "first_id", start)


def open_shard(path: str) -> TokenShard:
    store, inside = open_store(path)
    file = store.open_input_file(inside)
    return TokenShard(lambda start, length: file.read_at(length, start), file.size())


def _per_shard(files: DataFrame) -> DataFrame:
    """A task for each shard, as far as the session's partitions go."""
    return files.repartition(max(1, min(files.count(), 100_000)), "path")


def read_token_shards(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the listed shards: ``start`` counts the
    tokens of all documents before it; ids are little-endian unsigned 32-bit integers."""
    schema = T.StructType([T.StructField("doc_id", files.schema["first_id"].dataType), *T.StructType.fromDDL("start BIGINT, n_tokens BIGINT, ids BINARY")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shard = open_shard(path)
                tokens, n = shard.all_tokens(), shard.documents["n_tokens"].to_numpy()
                ends = np.cumsum(n)
                doc_ids, first = shard.documents["doc_id"].combine_chunks(), 0
                while first < len(n):
                    last = max(first + 1, int(np.searchsorted(ends, ends[first] - n[first] + BATCH_TOKENS, "right")))
                    ids = [tokens[e - k : e].astype("<u4").tobytes() for e, k in zip(ends[first:last], n[first:last])]
                    yield pa.RecordBatch.from_arrays([doc_ids[first:last], pa.array(start + (ends - n)[first:last]), pa.array(n[first:last]), pa.array(ids, pa.binary())],
                                                     names=schema.fieldNames())
                    first = last

    return _per_shard(files.select("path", "start")).mapInArrow(read, schema)


def find_token(files: DataFrame, token: int) -> DataFrame:
    """(doc_id, place) of every use of a token: ``place`` counts the document's tokens before it.
    Only the blocks that the search passes through are read."""
    schema = T.StructType([T.StructField("doc_id", files.schema["first_id"].dataType), T.StructField("place", T.LongType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                shard = open_shard(path)
                places, n = shard.find(token), shard.documents["n_tokens"].to_numpy()
                doc = np.searchsorted(np.cumsum(n), places, "right")
                yield pa.RecordBatch.from_arrays([shard.documents["doc_id"].combine_chunks().take(pa.array(doc)), pa.array(places - (np.cumsum(n) - n)[doc])], names=schema.fieldNames())

    return _per_shard(files.select("path")).mapInArrow(find, schema)
