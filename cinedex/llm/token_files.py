"""Documents as token ids in binary shards, with constant-time access by document key.

A token table is a Parquet folder with one row per shard:

=========  ==================================================================================
shard      shard number; ascending shards hold ascending document ids
width      bytes per id, 2 or 4
ids        all ids of the shard, little-endian unsigned, document after document
doc_ids    document key of each record, in file order
index      minimal perfect hash: record key -> fingerprint, first id and number of ids
=========  ==================================================================================

The index is a cascade of bit arrays.  A record whose slot no other record shares is placed at
the first level; the others try the next, smaller level.  The number of set bits before a slot
is the record's place in the fingerprint and offset columns, so a lookup reads a few bits and
one entry whatever the shard's size.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinedex.llm.text_arrays import hash_spans, mix, split_words, text_slices
from cinedex.session import read_table, scratch_path, ship_package

#: Ids after which a shard ends at the next document.
SHARD_IDS = 4_000_000
#: Distinct word pieces whose ids a worker remembers before it starts afresh (about 100 MB).
REMEMBERED_PIECES = 2_000_000

_SUFFIX = np.zeros(256, bool)
_SUFFIX[list(b'.,;:!?*&%$#|')] = True
_ALNUM = np.zeros(256, bool)
_ALNUM[48:58] = _ALNUM[65:91] = _ALNUM[97:123] = True


class PieceEncoder:
    """Encodes texts with a ``tokenizers`` tokenizer, each distinct word piece once.

    Only for tokenizers that split at white space and between letters and punctuation, and
    ignore case.  Pieces are found by a 64-bit hash in an open-addressing table.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self._clear()

    def _clear(self):
        self.mask = np.uint64((1 << (2 * REMEMBERED_PIECES).bit_length()) - 1)
        self.keys = np.zeros(int(self.mask) + 1, np.uint64)
        self.places = np.zeros(int(self.mask) + 1, np.int32)
        self.bounds = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each hash, -1 where it is new."""
        out = np.full(len(hashes), -1, np.int32)
        left, slots = np.arange(len(hashes)), hashes & self.mask
        while len(left):
            kept = self.keys[slots]
            hit = kept == hashes[left]
            out[left[hit]] = self.places[slots[hit]]
            go = ~hit & (kept != 0)
            left, slots = left[go], (slots[go] + np.uint64(1)) & self.mask
        return out

    def _add(self, hashes: np.ndarray, ids: list[list[int]]):
        left, slots = np.arange(len(hashes)), hashes & self.mask
        places = np.arange(len(hashes), dtype=np.int32) + np.int32(len(self.bounds) - 1)
        while len(left):
            free = self.keys[slots] == 0
            self.keys[slots[free]] = hashes[left[free]]
            mine = self.keys[slots] == hashes[left]
            self.places[slots[mine]] = places[left[mine]]
            left, slots = left[~mine], (slots[~mine] + np.uint64(1)) & self.mask
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(counts)])
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.uint32, int(counts.sum()))])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a slice of texts, and each text's number of ids."""
        starts, ends, first = split_words(data, offsets)
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        # Punctuation at the end of a word is a piece of its own if a plain letter or digit comes before it.
        cut = ends - 1
        while (more := _SUFFIX[data[cut]] & (cut > starts)).any():
            cut = cut - more
        cut = np.where(_ALNUM[data[cut]] & (cut + 1 < ends), cut + 1, ends)
        has_tail = cut < ends
        at = np.concatenate([[0], np.cumsum(1 + has_tail)])
        begin, end = np.empty(at[-1], np.int64), np.empty(at[-1], np.int64)
        begin[at[:-1]], end[at[:-1]] = starts, cut
        begin[at[1:][has_tail] - 1], end[at[1:][has_tail] - 1] = cut[has_tail], ends[has_tail]
        # Case only folds in plain ASCII pieces: composing a letter with a mark can depend on its case.
        hashes = hash_spans(data, begin, end)
        foreign = np.concatenate([[0], np.cumsum(data > 127, dtype=np.int64)])
        foreign = np.flatnonzero(foreign[end] > foreign[begin])
        hashes[foreign] = hash_spans(data, begin[foreign], end[foreign], fold=False)
        hashes |= np.uint64(1)

        places = self._find(hashes)
        new = np.flatnonzero(places < 0)
        if len(new):
            if len(self.bounds) + len(new) > REMEMBERED_PIECES:
                self._clear()
                new = np.arange(len(hashes))
            unseen, example = np.unique(hashes[new], return_index=True)
            pieces = [data[a:b].tobytes().decode() for a, b in zip(begin[new[example]].tolist(), end[new[example]].tolist())]
            for i in range(0, len(pieces), 10_000):
                made = self.tokenizer.encode_batch_fast(pieces[i:i + 10_000], add_special_tokens=False)
                self._add(unseen[i:i + 10_000], [e.ids for e in made])
            places[new] = self._find(hashes[new])
        sizes = (self.bounds[1:] - self.bounds[:-1])[places]
        to = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.bounds[places] - to[:-1], sizes) + np.arange(to[-1])]
        return ids, np.diff(to[at[first]])


_encoders: dict[int, PieceEncoder] = {}


def _encoder(definition: str) -> PieceEncoder:
    """One encoder per worker process and tokenizer, kept between tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(definition)
    return _encoders[key]


# ---- minimal perfect hash ---------------------------------------------------------


def record_keys(doc_ids: pa.Array) -> np.ndarray:
    """64-bit key of every record; the second and later records of one document get keys of their own."""
    missing = doc_ids.is_null().to_numpy(zero_copy_only=False)
    ids = doc_ids.fill_null(0).to_numpy(zero_copy_only=False)
    same = np.zeros(len(ids), bool)
    same[1:] = (ids[1:] == ids[:-1]) & (missing[1:] == missing[:-1])
    row = np.arange(len(ids))
    copy = row - np.maximum.accumulate(np.where(same, 0, row))
    return document_key(ids, copy, missing)


def document_key(doc_id, copy=0, missing=False) -> np.ndarray:
    key = mix(np.atleast_1d(np.asarray(doc_id, np.int64)).view(np.uint64))
    return mix(key + np.asarray(copy).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(missing).astype(np.uint64))


def build_index(keys: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> bytes:
    """Index of distinct keys: header, level sizes, bits with running counts, then one entry per key."""
    levels, left, order = [], np.arange(len(keys)), []
    while len(left):
        size = np.uint64(max(64, 2 * len(left)))
        slots = (mix(keys[left] + np.uint64(len(levels))) % size).astype(np.int64)
        alone = np.bincount(slots, minlength=int(size)) == 1
        placed = alone[slots]
        levels.append(alone)
        order.append(left[placed][np.argsort(slots[placed])])
        left = left[~placed]
    order = np.concatenate(order) if order else np.empty(0, np.int64)
    bits = np.packbits(np.concatenate(levels) if levels else np.empty(0, bool), bitorder="little")
    bits = np.pad(bits, (0, -len(bits) % 8))
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits.view(np.uint64)), dtype=np.uint32)])[:-1].astype(np.uint32)
    parts = [np.array([len(levels), len(keys), len(bits)], np.uint64), np.array([len(x) for x in levels], np.uint64), bits,
             before, (keys[order] >> np.uint64(32)).astype(np.uint32), starts[order].astype(np.uint64), counts[order].astype(np.uint64)]
    return b"".join(p.tobytes() for p in parts)


def look_up(index: bytes, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First id and number of ids of each key's record; -1 and 0 for keys the shard doesn't hold."""
    n_levels, n, n_bits = (int(x) for x in np.frombuffer(index, np.uint64, 3))
    sizes, at = np.frombuffer(index, np.uint64, n_levels, 24), 24 + 8 * n_levels
    bits, at = np.frombuffer(index, np.uint8, n_bits, at).view(np.uint64), at + n_bits
    before, at = np.frombuffer(index, np.uint32, n_bits // 8, at), at + n_bits // 2
    prints, at = np.frombuffer(index, np.uint32, n, at), at + 4 * n
    starts, counts = np.frombuffer(index, np.uint64, n, at), np.frombuffer(index, np.uint64, n, at + 8 * n)
    found, length = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
    left, base = np.arange(len(keys)), np.uint64(0)
    for level, size in enumerate(sizes):
        slot = base + mix(keys[left] + np.uint64(level)) % size
        word, bit = bits[slot >> np.uint64(6)], slot & np.uint64(63)
        here = (word >> bit & np.uint64(1)).astype(bool)
        place = before[slot[here] >> np.uint64(6)] + np.bitwise_count(word[here] & ((np.uint64(1) << bit[here]) - np.uint64(1)))
        known = prints[place] == (keys[left[here]] >> np.uint64(32)).astype(np.uint32)
        found[left[here][known]], length[left[here][known]] = starts[place[known]], counts[place[known]]
        left, base = left[~here], base + size
    return found, length


# ---- writing and reading ----------------------------------------------------------


def _shards(definition, end_id, shard_ids):
    def shard(number, doc_ids, counts, ids):
        doc_ids, counts, ids = pa.concat_arrays(doc_ids), np.concatenate(counts), np.concatenate(ids)
        width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
        index = build_index(record_keys(doc_ids), np.cumsum(counts) - counts, counts)
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([width], pa.int32()), pa.array([ids.astype(f"<u{width}").tobytes()]),
             pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids), pa.array([index])],
            names=["shard", "width", "ids", "doc_ids", "index"])

    def run(batches):
        from pyspark import TaskContext

        encoder, part, made = _encoder(definition.value), TaskContext.get().partitionId() << 32, 0
        doc_ids, counts, ids, last = [], [], [], None
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(1), 2 << 20):
                keys = batch.column(0).slice(row, len(offsets) - 1)
                if sum(map(len, ids)) >= shard_ids and keys[0].as_py() != last:
                    yield shard(part + made, doc_ids, counts, ids)
                    doc_ids, counts, ids, made = [], [], [], made + 1
                found, sizes = encoder.encode(data, offsets)
                ids.append(np.insert(found, np.cumsum(sizes), np.uint32(end_id)))
                counts.append(sizes + 1)
                doc_ids.append(keys)
                last = keys[-1].as_py()
        if doc_ids:
            yield shard(part + made, doc_ids, counts, ids)
    return run


def write_token_table(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, shard_ids: int = SHARD_IDS) -> None:
    """Encode every whole text and write a token table in ascending ``doc_id`` order, nulls first.

    ``end_id`` follows each document; a null or empty text is that id alone.  Rows that share a
    ``doc_id`` are all written, one after the other, in text order.  Columns other than
    ``doc_id`` and ``text`` are ignored.  ``tokenizer_file`` is read once, by the calling process.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    (docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_shards(definition, end_id, shard_ids),
                 "shard bigint, width int, ids binary, doc_ids array<bigint>, index binary")
     .write.option("compression", "zstd").parquet(path))


def _records(batches):
    for batch in batches:
        for shard, width, ids, doc_ids, index in zip(*(batch.column(i) for i in range(5))):
            keys = doc_ids.values
            starts, counts = look_up(index.as_buffer(), record_keys(keys))
            payload = np.frombuffer(ids.as_buffer(), f"<u{width.as_py()}")
            sums = [zlib.crc32(payload[a:a + n].astype("<u4")) for a, n in zip(starts.tolist(), counts.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(shard, len(keys)), keys, pa.array(starts), pa.array(counts), pa.array(sums, pa.int64())],
                names=["shard", "doc_id", "start", "n_tokens", "ids_crc32"])


def token_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token table, found through the shards' indexes.

    Returns ``doc_id``, ``start`` (ids before it in the whole table), ``n_tokens`` (with the end
    id) and ``ids_crc32`` (CRC-32 of its ids as little-endian 32-bit integers).
    """
    table = spark.read.parquet(path)
    before = (table.select("shard", F.expr("length(ids) div width").alias("n"))
              .withColumn("before", F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")))
    rows = table.select("shard", "width", "ids", "doc_ids", "index").mapInArrow(
        _records, "shard bigint, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return (rows.join(before.drop("n"), "shard")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def read_document(spark: SparkSession, path: str, doc_id: int, copy: int = 0) -> list[int] | None:
    """The ids of one document (``copy`` counts rows that share the key), or None if it isn't there."""
    held = spark.read.parquet(path).where(F.array_min("doc_ids") <= doc_id).where(F.array_max("doc_ids") >= doc_id)
    for row in held.select("width", "ids", "index").toLocalIterator():
        start, count = (int(x[0]) for x in look_up(bytes(row["index"]), document_key(doc_id, copy)))
        if start >= 0:
            return np.frombuffer(bytes(row["ids"]), f"<u{row['width']}")[start:start + count].tolist()
    return None


def token_table_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as a token table and list its records."""
    path = scratch_path(spark, "tokens")
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_table(read_table(spark, tables_dir, "documents"), path, os.path.join(tokenizer_dir, "word_bpe_49k.json"), end_id)
    return token_records(spark, path)
