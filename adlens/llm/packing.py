"""Packing of tokenised documents into training sequences by a grouping genetic algorithm.

Documents are tokenised and cut into pieces no longer than a sequence; pieces that
fill a sequence stand alone. The others are dealt at random into shards of a few
thousand. Several islands evolve packings of each shard: crossover puts whole
well-filled sequences of one parent into the other, drops the sequences that would
repeat their pieces, and puts displaced pieces where they fit best. After each
epoch an island's best packings migrate to the next one.

Results for odd input: a null or empty text is one piece holding the end token;
repeated rows are packed once each; an empty table gives an empty result. A piece
longer than a sequence is an error, since cutting comes first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.byte_bpe import ByteBpe


def cut_into_pieces(
    documents: DataFrame, tokenizer_path: str, *, capacity: int = 1024, end_id: int = 2,
    key: str = "doc_id", text: str = "text", keep_ids: bool = True,
) -> DataFrame:
    """Tokenise whole texts, append ``end_id``, and cut what is longer than ``capacity``.

    Returns the key, ``piece`` from 0, ``start`` (ids before it), ``length``,
    ``ids_crc32`` of the little-endian 32-bit ids and, with ``keep_ids``, the
    ``ids``. Only the first piece of a document may be shorter than ``capacity``
    when the document has several.
    """
    fields = [
        T.StructField(key, documents.schema[key].dataType), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
    ]
    if keep_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))
    names = [f.name for f in fields]
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteBpe.load(tokenizer_path)
        for batch in batches:
            rows: list[int] = []
            pieces: list[tuple[int, int, int, int]] = []
            ids: list[np.ndarray] = []
            for row, data in enumerate(codec.encode(batch.column(1).to_pylist())):
                data += end
                n = len(data) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = data[4 * a : 4 * b]
                    rows.append(row)
                    pieces.append((piece, a, b - a, zlib.crc32(part)))
                    if keep_ids:
                        ids.append(np.frombuffer(part, dtype="<u4").astype("int32"))
            columns = zip(*pieces) if pieces else [[]] * 4
            arrays = [batch.column(0).take(pa.array(rows, pa.int64()))]
            arrays += [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays + ([pa.array(ids, pa.list_(pa.int32()))] if keep_ids else []), names=names)

    return documents.select(key, text).mapInArrow(cut, T.StructType(fields))


def best_fit(lengths: np.ndarray, items: np.ndarray, bins: np.ndarray, fill: list[int], capacity: int) -> None:
    """Put ``items``, in the given order, each into the fullest bin with room for it, else into a new one.

    ``bins`` holds the bin of every item and ``fill`` the tokens in every bin; both change.
    """
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room for exactly r more
    for b, used in enumerate(fill):
        if 0 < used < capacity:
            waiting[capacity - used].append(b)
            rooms |= 1 << (capacity - used)
    for item, size in zip(items.tolist(), lengths[items].tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = waiting[room].pop()
            if not waiting[room]:
                rooms ^= 1 << room
        else:
            b, room = len(fill), capacity
            fill.append(0)
        bins[item] = b
        fill[b] += size
        if room > size:
            waiting[room - size].append(b)
            rooms |= 1 << (room - size)


class Packings:
    """The operations of one island on packings of one shard; a packing is the bin of every piece."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: int):
        self.lengths, self.capacity, self.random = lengths, capacity, np.random.default_rng(seed)

    def cost(self, bins: np.ndarray) -> tuple[int, float]:
        """Fewer sequences first, then rather full and nearly empty ones than even ones."""
        fill = np.bincount(bins, self.lengths)
        fill = fill[fill > 0]
        return len(fill), -float(((fill / self.capacity) ** 2).sum())

    def _longest_first(self, items: np.ndarray, noise: float) -> np.ndarray:
        return items[np.argsort(-(self.lengths[items] + self.random.uniform(0, noise, len(items))), kind="stable")]

    def start(self, noise: float) -> np.ndarray:
        bins = np.zeros(len(self.lengths), dtype="int64")
        best_fit(self.lengths, self._longest_first(np.arange(len(bins)), noise), bins, [], self.capacity)
        return bins

    def cross(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Full sequences of ``one`` enter ``other``; what they displace is fitted in anew, with its emptiest sequences."""
        fill = np.bincount(one, self.lengths)
        injected = ((fill >= self.capacity * 0.998) & (self.random.random(len(fill)) < 0.5))[one]
        fill = np.bincount(other, self.lengths)
        dissolved = (fill < self.capacity * 0.98) | (self.random.random(len(fill)) < 0.02)
        dissolved[other[injected]] = True
        displaced = np.flatnonzero(dissolved[other] & ~injected)
        child = np.where(injected, one + len(fill), other)
        child[displaced] = -1
        _, packed = np.unique(child[child >= 0], return_inverse=True)
        child[child >= 0] = packed
        fill = np.bincount(child[child >= 0], self.lengths[child >= 0]).astype("int64").tolist()
        best_fit(self.lengths, self._longest_first(displaced, self.random.choice([0, 4, 32])), child, fill, self.capacity)
        return child

    def evolve(self, population: list[np.ndarray], size: int, generations: int) -> list[np.ndarray]:
        """The best packings after some generations, best first."""
        population = population + [self.start(noise) for noise in (0, 8, 32, 64, 128)[: max(0, size - len(population))]]
        for _ in range(generations):
            ranked = sorted(population, key=self.cost)[:size]
            if self.cost(ranked[0])[0] * self.capacity < self.lengths.sum() + self.capacity:
                return ranked  # no packing has fewer sequences
            a, b = self.random.choice(len(ranked), 2, replace=len(ranked) < 2)
            population = ranked + [self.cross(ranked[a], ranked[b]), self.cross(ranked[b], ranked[0])]
        return sorted(population, key=self.cost)[:size]


def pack(
    pieces: DataFrame, *, capacity: int = 1024, length: str = "length", shard_size: int = 8192,
    islands: int = 2, epochs: int = 2, generations: int = 6, population: int = 4, elites: int = 2,
) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and the ``offset`` of each piece in its sequence.

    All columns of ``pieces`` travel along, so any payload may be packed. Each
    shard wastes at most about one sequence beyond what its lengths force.
    """
    row, shard = "_row", "_shard"
    numbered = pieces.checkpoint().withColumn(row, F.monotonically_increasing_id())
    full = numbered.filter(F.col(length) >= capacity)
    full = full.withColumn("sequence_id", F.when(F.col(length) == capacity, F.col(row) * 2 + 1).otherwise(F.raise_error(F.lit("a piece is longer than a sequence"))))
    open_ended = numbered.filter(F.col(length) < capacity)
    shards = max(1, -(-open_ended.count() // shard_size))
    held = (
        open_ended.groupBy(F.pmod(F.xxhash64(row), F.lit(shards)).alias(shard))
        .agg(F.collect_list(F.struct(*pieces.columns)).alias("_pieces"))
        .checkpoint()
    )
    state_type = f"{shard} long, _island int, _lengths array<long>, _best array<array<long>>"
    state = held.select(
        F.col(shard).cast("long").alias(shard), F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("_island"),
        F.col(f"_pieces.{length}").cast("array<long>").alias("_lengths"), F.array().cast("array<array<long>>").alias("_best"),
    )

    for epoch in range(epochs):
        def evolve(batches: Iterator[pd.DataFrame], epoch: int = epoch) -> Iterator[pd.DataFrame]:
            for batch in batches:
                best = []
                for s, i, lengths, given in zip(batch[shard], batch["_island"], batch["_lengths"], batch["_best"]):
                    island = Packings(np.asarray(lengths), capacity, seed=hash((int(s), int(i), epoch)) & 0xFFFFFFFF)
                    best.append(island.evolve([np.asarray(x) for x in given], population, generations)[:elites])
                yield batch.assign(_best=[[b.tolist() for b in found] for found in best])

        state = state.repartition(shard, "_island").mapInPandas(evolve, state_type).checkpoint()
        if epoch + 1 < epochs:
            migrants = state.select(shard, ((F.col("_island") + 1) % islands).alias("_island"), F.col("_best").alias("_migrants"))
            state = state.join(migrants, [shard, "_island"]).select(shard, "_island", "_lengths", F.concat("_best", "_migrants").alias("_best"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Keep the best packing of all islands and lay its pieces end to end."""
        for batch in batches:
            places = []
            for lengths, found in zip(batch["_lengths"], batch["_best"]):
                lengths = np.asarray(lengths)
                bins = min((np.asarray(x) for x in found), key=Packings(lengths, capacity, 0).cost)
                order = np.argsort(bins, kind="stable")
                before = np.cumsum(lengths[order]) - lengths[order]
                opens = np.concatenate([[True], np.diff(bins[order]) > 0])
                offsets = np.empty(len(bins), dtype="int64")
                offsets[order] = before - np.repeat(before[opens], np.diff(np.append(np.flatnonzero(opens), len(bins))))
                places.append([{"bin": b, "offset": o} for b, o in zip(bins.tolist(), offsets.tolist())])
            yield pd.DataFrame({shard: batch[shard], "_places": places})

    best = state.groupBy(shard).agg(F.first("_lengths").alias("_lengths"), F.flatten(F.collect_list("_best")).alias("_best"))
    placed = best.mapInPandas(place, f"{shard} long, _places array<struct<bin: long, offset: long>>")
    packed = held.join(placed, shard).select(shard, F.explode(F.arrays_zip("_pieces", "_places")).alias("_one")).select(
        *(F.col(f"_one._pieces.`{c}`").alias(c) for c in pieces.columns),
        ((F.col(shard) * F.lit(1 << 20) + F.col("_one._places.bin")) * 2).alias("sequence_id"), F.col("_one._places.offset").alias("offset"),
    )
    return packed.unionByName(full.select(*pieces.columns, "sequence_id", F.lit(0).cast("long").alias("offset")))


def pack_documents(documents: DataFrame, tokenizer_path: str, *, capacity: int = 1024, end_id: int = 2, key: str = "doc_id", text: str = "text", keep_ids: bool = True) -> DataFrame:
    """Tokenise, cut and pack ``documents``; see :func:`cut_into_pieces` and :func:`pack`."""
    return pack(cut_into_pieces(documents, tokenizer_path, capacity=capacity, end_id=end_id, key=key, text=text, keep_ids=keep_ids), capacity=capacity)
