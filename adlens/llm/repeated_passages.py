"""Removal of long passages that occur earlier in the corpus, byte for byte.

Every window of ``length`` bytes has an anchor: the 16-byte gram with the smallest
hash in it. Equal windows have equal anchors, so windows are compared in runs that
share one. A run whose whole span occurred earlier goes at once; only where spans
around one anchor differ (at the ends of a repeat, and in periodic text) are windows
compared, first in blocks by the bytes they share, then one by one. All comparisons are by 64-bit hashes of whole spans.

This replaces sorting all suffixes: it groups just what a suffix array would put
side by side with a common prefix of ``length`` bytes, in one pass instead of one
per level of a recursion.

Results for odd input: null and empty texts have no bytes; texts shorter than a
window stay whole; of equal passages the one with the smallest key and start
stays; an empty table gives an empty result. Keys are distinct integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.span_hashes import mix, span_hashes
from adlens.llm.stored import stored

GRAM = 16
#: Windows around one anchor are first compared in so many blocks.
BLOCKS = 5


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbours, by doubling."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def _anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each gram, the least one in each window, and the places of grams that are least somewhere."""
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(data, at, at + GRAM)
    width = length - GRAM + 1
    least = _sliding(grams, width, np.minimum)
    # A gram is an anchor somewhere if it equals the largest minimum of the windows around it.
    padded = np.concatenate([np.zeros(width - 1, dtype="uint64"), least, np.zeros(width - 1, dtype="uint64")])
    return grams, least, np.flatnonzero(grams == _sliding(padded, width, np.maximum))


RUN = {"gram": "int64", "span": "int64", "start": "int32", "stop": "int32", "periodic": "bool"}


def anchor_runs(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor, as the columns of RUN; their windows start at ``start`` to ``stop``."""
    if len(data) < length:
        return tuple(np.zeros(0, dtype=t) for t in RUN.values())
    grams, least, anchors = _anchors(data, length)
    width = length - GRAM + 1
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    stops = np.append(starts[1:] - 1, len(least) - 1)
    order = np.argsort(grams[anchors], kind="stable")
    values, places = grams[anchors][order], anchors[order]
    twice = np.unique(values[1:][(values[1:] == values[:-1]) & (np.diff(places) < width)])
    firsts = least[starts]
    return firsts.view("int64"), span_hashes(data, starts, stops + length).view("int64"), starts, stops, np.isin(firsts, twice)


def window_blocks(data: bytes, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows in blocks: a hash of the bytes that all windows of a block share, its first and last start.

    Blocks are laid out from the first anchor in each window, so equal windows lie in
    blocks of equal hash. ``at`` holds the starts of the windows, in order.
    """
    grams, least, anchors = _anchors(data, length)
    names, which = np.unique(grams[anchors], return_inverse=True)
    size = len(data) + 1
    places = np.sort(which * size + anchors)
    anchor = places[np.searchsorted(places, np.searchsorted(names, least[at]) * size + at)] % size
    step = -(-(length - GRAM + 1) // BLOCKS)
    block = (anchor - at) // step
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(block) != 0) | (np.diff(at) != 1)]))
    core = anchor[new] - block[new] * step
    shared = span_hashes(data, core, core - step + 1 + length)
    return mix(shared + block[new].astype("uint64")).view("int64"), at[new], at[np.append(new[1:], len(at)) - 1]


def covered(size: int, starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Which bytes lie in a window that starts in one of the ranges."""
    edges = np.zeros(size + 1, dtype="int64")
    np.add.at(edges, starts, 1)
    np.add.at(edges, stops + length, -1)
    return np.cumsum(edges)[:-1] > 0


def repeated_ranges(documents: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """``id, start, stop``: windows starting in these ranges also start earlier in the corpus."""
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = [anchor_runs((t or "").encode("utf-8", "replace"), length) for t in batch["text"]]
                columns = {name: np.concatenate(parts).astype(kind) for (name, kind), parts in zip(RUN.items(), zip(*found))}
                yield pd.DataFrame(columns).assign(id=np.repeat(batch["id"].to_numpy(), [len(x[0]) for x in found]))

    runs = rows.mapInPandas(find, "gram long, span long, start int, stop int, periodic boolean, id long")
    # Most grams occur once in the corpus; only runs around the others can repeat.
    grams = runs.groupBy("gram").agg(F.sum(F.when(F.col("periodic"), 2).otherwise(1)).alias("n")).filter("n > 1").select("gram")
    runs = stored(runs.join(stored(grams, "repeated-grams"), "gram"), "runs")
    spans = runs.groupBy("gram", "span").agg(F.min(F.struct("id", "start", "stop", "periodic")).alias("first"), F.count("*").alias("n"))
    spans = stored(spans, "spans")
    again = spans.filter("n > 1").select("gram", "span", F.col("first.id").alias("first_id"), F.col("first.start").alias("first_start"))
    whole = runs.join(again, ["gram", "span"]).filter("id <> first_id OR start <> first_start").select("id", "start", "stop")

    mixed = stored(spans.groupBy("gram").agg(F.count("*").alias("spans")).filter("spans > 1"), "mixed-grams")
    single = spans.select("gram", "first.*").join(mixed, "gram", "left").filter("periodic OR spans IS NOT NULL")
    wanted = stored(single.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges")), "wanted-ranges")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, t, ranges in zip(batch["id"], batch["text"], batch["ranges"]):
                at = np.unique(np.concatenate([np.arange(r["start"], r["stop"] + 1) for r in ranges]))
                shared, starts, stops = window_blocks(t.encode("utf-8", "replace"), at, length)
                yield pd.DataFrame({"block": shared, "id": i, "start": starts, "stop": stops})

    # Only windows in blocks that occur twice can be equal, so only those are compared one by one.
    parts = stored(rows.join(wanted, "id").mapInPandas(blocks, "block long, id long, start int, stop int"), "window-blocks")
    twice = stored(parts.groupBy("block").agg(F.count("*").alias("n")).filter("n > 1").select("block"), "repeated-blocks")
    wanted = parts.join(twice, "block").groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in range(0, len(batch), 200):
                some = batch.iloc[part : part + 200]
                places = [np.concatenate([np.arange(r["start"], r["stop"] + 1) for r in ranges]) for ranges in some["ranges"]]
                hashes = [span_hashes(t.encode("utf-8", "replace"), at, at + length).view("int64") for t, at in zip(some["text"], places)]
                ids = np.repeat(some["id"].to_numpy(), [len(at) for at in places])
                yield pd.DataFrame({"window": np.concatenate(hashes), "id": ids, "start": np.concatenate(places)})

    each = stored(rows.join(wanted, "id").mapInPandas(windows, "window long, id long, start int"), "windows")
    earliest = each.groupBy("window").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    earliest = stored(earliest, "repeated-windows")
    later = each.join(earliest, "window").filter("id <> first.id OR start <> first.start").select("id", "start", F.col("start").alias("stop"))
    return whole.unionByName(later)


def remove_repeated(documents: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """One row per document: its key, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (the bytes left) and ``kept_sha256``."""
    ranges = repeated_ranges(documents, key=key, text=text, length=length).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    ranges = stored(ranges, "repeated-ranges")
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(ranges, "id", "left")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for t, spans in zip(batch["text"], batch["ranges"]):
                data, gone = (t or "").encode("utf-8", "replace"), np.zeros(0, dtype=bool)
                kept = data
                if spans is not None and len(spans):
                    gone = covered(len(data), np.array([r["start"] for r in spans]), np.array([r["stop"] for r in spans]), length)
                    kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                found.append((len(data), len(data) - len(kept), runs, kept, sha256(kept).hexdigest()))
            yield pd.DataFrame(found, columns=["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]).assign(**{key: batch["id"].to_numpy()})

    return rows.mapInPandas(cut, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
