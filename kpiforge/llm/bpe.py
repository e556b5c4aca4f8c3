"""Byte-level BPE encoding that encodes passages shared by many documents once, and decoding.

Texts are cut where a rolling hash of the last bytes is small, so equal passages give equal chunks wherever they stand. Chunks
that documents share are encoded once, and each document joins the tokens of its chunks. A cut may split what would be one
token, so the tokens around it are encoded again, over a stretch that widens until its outer tokens agree with the chunks'.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.common import slices, staged, table
from kpiforge.llm.hashing import WindowHasher, mix

#: Cuts depend on the WINDOW bytes before them and come about every CHUNK bytes, at least LEAST and at most MOST bytes apart.
WINDOW, CHUNK, LEAST, MOST = 32, 1024, 64, 4096
BYTES_AT_ONCE = 500_000
#: How byte-level vocabularies split a text into words before merging; tokens never cross these borders.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
SHARED = pa.schema([("key", pa.binary()), ("ids", pa.binary())])
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def chunk_ends(texts: list[bytes]) -> list[list[int]]:
    """Where the chunks of each text end. Characters stay whole; an empty text is one empty chunk."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    inside = (data & 0xC0) == 0x80
    small = WindowHasher(_VALUES[data]).fixed(WINDOW) < np.uint64((1 << 64) // CHUNK)
    at = np.flatnonzero(small[:-1]) + WINDOW if len(small) else np.empty(0, np.int64)
    at = at[~inside[at]]
    # Of candidates close to each other only the first counts, so that runs of one character stay in one piece.
    at = at[np.diff(at, prepend=-LEAST) >= LEAST]
    out = []
    for start, end, low, high in zip(starts.tolist(), ends.tolist(), np.searchsorted(at, starts + WINDOW), np.searchsorted(at, ends)):
        cuts, last = [], start
        for cut in [*at[low:high].tolist(), end]:
            while cut - last > MOST:
                last += MOST
                while inside[last]:
                    last -= 1
                cuts.append(last - start)
            cuts.append(cut - start)
            last = cut
        out.append(cuts)
    return out


class Vocabulary:
    """A byte-level BPE vocabulary, read from a file of the ``tokenizers`` library, with the bytes of each token.

    Short texts are encoded by ``tiktoken``, several times faster than ``tokenizers`` and with the same ids, since the ids of
    such a vocabulary follow the order of its merges. Its time grows with the square of an unbroken word, so longer texts
    are left to ``tokenizers``."""

    def __init__(self, tokenizer_file: str):
        self.file = tokenizer_file
        with open(tokenizer_file, encoding="utf-8") as file:
            parsed = json.load(file)
        # Byte-level vocabularies write printable Latin-1 characters as themselves and all other bytes from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        self.added = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        self.ids = {bytes(map(byte_of.__getitem__, t)): i for t, i in parsed["model"]["vocab"].items() if t not in self.added}
        self.bytes = [b""] * (max([*self.ids.values(), *self.added.values()]) + 1)
        for token, i in [*self.ids.items(), *((t.encode(), i) for t, i in self.added.items())]:
            self.bytes[i] = token
        # No token reaches from a character other than white space into white space.
        self.starts_blank = np.array([bool(b) and _SPACE[b[0]] for b in self.bytes])
        self.ends_solid = np.array([bool(b) and b[-1] < 128 and b[-1] > 32 for b in self.bytes])

    @cached_property
    def short(self):
        import tiktoken

        return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=self.ids, special_tokens=self.added)

    @cached_property
    def long(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        if len(text) > MOST:
            return np.array(self.long.encode(text, add_special_tokens=False).ids, "<u4")
        return self.short.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the tokens, special ones included."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))


def _stretches(safe: np.ndarray, joins: np.ndarray, reach: int) -> list[tuple[int, int, int, int]]:
    """Stretches of tokens around the joins from one safe place to another, each with the ends of its first and the start of
    its last part between safe places. Stretches that meet become one."""
    low = np.maximum(np.searchsorted(safe, joins, side="left") - reach, 0)
    high = np.minimum(np.searchsorted(safe, joins, side="right") + reach - 1, len(safe) - 1)
    new = np.flatnonzero(low > np.append(-1, np.maximum.accumulate(high)[:-1]))
    last = np.append(new[1:] - 1, len(joins) - 1) if len(new) else new
    return [(int(safe[a]), int(safe[min(a + 1, b)]), int(safe[max(b - 1, a)]), int(safe[b])) for a, b in zip(low[new], high[last])]


def repair(documents: list[list[np.ndarray]], vocabulary: Vocabulary) -> list[np.ndarray]:
    """The token ids of whole documents from those of their consecutive chunks."""
    out = [np.concatenate(parts) if len(parts) > 1 else parts[0] for parts in documents]
    reach = {}
    for i, parts in enumerate(documents):
        if len(parts) > 1:
            joins = np.cumsum([len(p) for p in parts])[:-1]
            # A join where white space follows another character needs no repair.
            places = vocabulary.ends_solid[out[i][:-1]] & vocabulary.starts_blank[out[i][1:]]
            safe = np.concatenate([[0], np.flatnonzero(places) + 1, [len(out[i])]])
            joins = joins[~np.isin(joins, safe)]
            if len(joins):
                reach[i] = (safe, joins, 2)
    while reach:
        stretches = {i: _stretches(*work) for i, work in reach.items()}
        again = {}
        for i, found in stretches.items():
            ids, pieces, at, agreed = out[i], [], 0, True
            for a, b, c, d in found:
                new = vocabulary.encode(vocabulary.decode(ids[a:d]).decode())
                # The parts at both ends lie outside the join: there the chunks' tokens must come out again.
                agreed &= a == 0 or np.array_equal(new[: b - a], ids[a:b])
                agreed &= d == len(ids) or np.array_equal(new[len(new) - (d - c) :], ids[c:d])
                pieces += [ids[at:a], new]
                at = d
            if agreed:
                out[i] = np.concatenate([*pieces, ids[at:]])
            else:
                safe, joins, reached = reach[i]
                again[i] = (safe, joins, 2 * reached)
        reach = again
    return out


def _cut(batch: pa.RecordBatch) -> Iterator[tuple[slice, list[list[bytes]]]]:
    """The chunks of each text of a batch, a bounded number of bytes at a time."""
    column = batch.column("text")
    for part in slices(pc.fill_null(pc.binary_length(column), 0).to_pylist(), BYTES_AT_ONCE):
        texts = [t or b"" for t in column[part].cast(pa.binary()).to_pylist()]
        yield part, [[t[a:b] for a, b in zip([0, *ends], ends)] for t, ends in zip(texts, chunk_ends(texts))]


def _key(chunk: bytes) -> bytes:
    return hashlib.blake2b(chunk, digest_size=16).digest()


def most_shared(chunks: DataFrame, shared_bytes: int) -> DataFrame:
    """The chunks that occur most often, as many as fit into so many bytes: ``key, row``, where ``row`` has the chunk.

    ``chunks`` has ``key``, ``row`` and ``length``. Chunks are ranked by how often they occur, in classes a quarter of a
    doubling wide; of the last class to fit, the share that fits is taken, by the keys' hashes."""
    cost, level = F.col("length") + 100, F.floor(4 * F.log2("n")).cast("int")
    shared = staged(
        chunks.groupBy("key").agg(F.count("*").alias("n"), F.min("row").alias("row"), F.max("length").alias("length")).where("n > 1")
        .select("key", "row", cost.alias("cost"), level.alias("level")), "shared-chunks"
    )
    left, last, share = shared_bytes, -1, 1.0
    for row in sorted(shared.groupBy("level").agg(F.sum("cost").alias("cost")).collect(), reverse=True):
        if row["cost"] > left:
            last, share = row["level"], left / row["cost"]
            break
        left -= row["cost"]
    chosen = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < int(share * (1 << 20))
    return shared.where((F.col("level") > last) | ((F.col("level") == last) & chosen)).select("key", "row")


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None, shared_bytes: int = 32_000_000) -> DataFrame:
    """The token ids of every document: ``doc_id`` and ``ids``, unsigned 32-bit little-endian numbers in one binary value.

    ``docs`` has ``doc_id`` and ``text`` and is read three times, so it should be a stored table. A null text is empty and has
    no ids. Repeated rows are returned each. The ids are those of the ``tokenizers`` library without special tokens around
    the text; strings of special tokens inside it become these tokens.

    Chunks that several documents share are encoded once and sent to all tasks, up to ``shared_bytes`` of text, those that
    occur most often first. The others are encoded where they stand, once per batch: sending their tokens would cost more than
    it saves. The bound never changes the ids.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "text")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_pylist()
            for part, texts in _cut(batch):
                found = [(_key(c), row, len(c)) for row, chunks in zip(rows[part], texts) for c in chunks]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], ["key", "row", "length"])

    chosen = most_shared(numbered.mapInArrow(places, "key binary, row long, length long"), shared_bytes).toPandas()
    context = docs.sparkSession.sparkContext
    rows_of = context.broadcast(dict(zip(map(bytes, chosen["key"]), chosen["row"])))

    def encode_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, row_of = Vocabulary(tokenizer_file), rows_of.value
        for batch in batches:
            rows = batch.column("row").to_pylist()
            for part, texts in _cut(batch):
                found = {key: c for row, chunks in zip(rows[part], texts) for c in chunks if row_of.get(key := _key(c)) == row}
                ids = [vocabulary.encode(c.decode()).tobytes() for c in found.values()]
                yield pa.RecordBatch.from_pydict({"key": list(found), "ids": ids}, SHARED)

    shared = numbered.mapInArrow(encode_shared, "key binary, ids binary").toPandas() if len(chosen) else chosen.assign(ids=None)
    encoded = context.broadcast(dict(zip(map(bytes, shared["key"]), map(bytes, shared["ids"]))))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = Vocabulary(tokenizer_file), encoded.value
        for batch in batches:
            for part, texts in _cut(batch):
                own = {}
                for chunk in {c for chunks in texts for c in chunks}:
                    ids = known.get(_key(chunk))
                    own[chunk] = vocabulary.encode(chunk.decode()) if ids is None else np.frombuffer(ids, "<u4")
                ids = repair([[own[c] for c in chunks] for chunks in texts], vocabulary)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part], pa.array([i.tobytes() for i in ids], pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``encoded`` with the ``text`` of its ``ids``, special tokens written out."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(tokenizer_file)
        for batch in batches:
            for part in slices(pc.binary_length(batch.column("ids")).to_pylist(), BYTES_AT_ONCE):
                rows = batch[part]
                texts = [vocabulary.decode(np.frombuffer(ids, "<u4")).decode("utf-8", "replace") for ids in rows.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, "text"])

    return encoded.mapInArrow(decode, "doc_id long, ids binary, text string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number and hash of every document's token ids, and the hash of the text decoded from them."""
    return decode_documents(encode_documents(table(spark, tables_dir, "documents"))).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
