"""Removal of repeated lines by an exact set-similarity join.

A line is the set of its words. Words are ordered by rarity, so two similar lines
must share one of their few rarest words (prefix filter), with enough words left
behind the first that they share (positional filter), and have about as many words
(length filter); 128 parity bits of each line rule out most chance meetings. Among the
lines that show a word, each looks for its earliest likely partners only, so a large
group of similar lines gives a few pairs for each and not all. Pairs are verified on the
full sets, and the later line goes; a line that is unlike all partners tried meets the others.

Rarity comes from a table of counters of fixed size that words are hashed into;
words that share a counter only sort less well, which costs time, never a match.

Results for odd input: null texts stay null; lines without a word are always kept, and
with ``min_words`` also those with fewer distinct words; a line in a script without
spaces is one word, so it goes if it repeats an earlier one exactly; repeated documents
lose all lines but those of the first; equal keys are taken as one order of arrival.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.near_dedup import LOWER
from adlens.llm.span_hashes import mix, span_hashes
from adlens.llm.stored import stored

COUNTERS = 1 << 20
SEGMENTS = 64
PIECE = 1 << 19  # bytes of text that are cut into words at once
LINE_COLUMNS = "same long, check long, id long, line int, size int, parity long, parity2 long, head array<int>"
REMEMBERED = 500_000  # lines that a task knows again
LONGEST = 65_535  # longer sizes count as this in the filters, which then let more through
TRIED = 4  # partners that a line is compared with before it asks for all
AT_ONCE = 200_000  # rows of prefixes that are searched at once, if no word has more
MARKS = 1 << 26  # bits that lines to be read again are marked in
SPREAD = 2_147_483_647, 1_000_003  # a modulus and a factor that deal keys and line numbers out over the marks


def line_pieces(ids: Iterable[int], texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    """Whole lines of many texts joined to pieces: the key and line number of each line, and the bytes."""
    keys, numbers, parts, size = [], [], [], 0
    for key, text in zip(ids, texts):
        data, start, line = (text or "").encode("utf-8", "replace").translate(LOWER), 0, 0
        while start < len(data):
            end = len(data)
            if end - start > PIECE:
                end = data.rfind(b"\n", start, start + PIECE) + 1 or data.find(b"\n", start + PIECE) + 1 or end
            part = data[start:end]
            n = part.count(b"\n") + 1
            keys.append(np.full(n, key))
            numbers.append(np.arange(line, line + n))
            parts.append(part)
            start, line, size = end, line + n - 1, size + len(part)
            if size >= PIECE:
                yield np.concatenate(keys), np.concatenate(numbers), b"\n".join(parts)
                keys, numbers, parts, size = [], [], [], 0
    if parts:
        yield np.concatenate(keys), np.concatenate(numbers), b"\n".join(parts)


def _pieces_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    """The pieces of a batch of keys and texts, of which only those of one piece are taken out at a time."""
    return line_pieces(*((value.as_py() for value in batch.column(c)) for c in ("id", "text")))


def line_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The line and the 64-bit hash of every word, in order."""
    signs = np.frombuffer(data, dtype=np.uint8)
    blank = np.ones(len(signs) + 2, dtype=bool)
    blank[1:-1] = (signs == 32) | ((signs >= 9) & (signs <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    return np.searchsorted(np.flatnonzero(signs == 10), starts), span_hashes(data, starts, ends)


def line_sets(data: bytes, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of all lines, the rarest of each line first: lines, where each one starts, words."""
    lines, words = line_words(data)
    # One number sorts by line, then by rarity, then by word; a piece has fewer than 2^22 lines.
    order = lines.astype("uint64") << np.uint64(42) | rarity[words % np.uint64(COUNTERS)] << np.uint64(37) | words >> np.uint64(27)
    at = np.argsort(order)
    order = order[at]
    at = at[np.concatenate([[True], order[1:] != order[:-1]])[: len(at)]]
    lines, words = lines[at], words[at]
    starts = np.flatnonzero(np.concatenate([[True], lines[1:] != lines[:-1]])[: len(at)])
    return lines[starts], starts, words


def _word_counts(rows: DataFrame) -> np.ndarray:
    """How often the words of each counter occur; summed segment by segment, in two levels, on the executors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype="int64")
        for batch in batches:
            for _, _, data in _pieces_of(batch):
                total += np.bincount((line_words(data)[1] % np.uint64(COUNTERS)).astype("int64"), minlength=COUNTERS)
        parts = np.minimum(total, 2**32 - 1).astype("uint32").reshape(SEGMENTS, -1)
        yield pa.RecordBatch.from_pydict({"segment": np.arange(SEGMENTS, dtype="int32"), "counts": [p.tobytes() for p in parts]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(COUNTERS // SEGMENTS, dtype="uint64")
        for part in parts["counts"]:
            total += np.frombuffer(part, dtype="uint32")
        return pd.DataFrame({"segment": parts["segment"].iloc[:1], "counts": [np.minimum(total, 2**32 - 1).astype("uint32").tobytes()]})

    kind = "segment int, counts binary"
    found = rows.mapInArrow(count, kind).withColumn("task", F.spark_partition_id() % 512)
    found = found.groupBy("segment", "task").applyInPandas(lambda parts: add(parts), kind)
    found = found.groupBy("segment").applyInPandas(add, kind).orderBy("segment").collect()
    return np.concatenate([np.frombuffer(r["counts"], dtype="uint32") for r in found]) if found else np.zeros(COUNTERS, dtype="uint32")


def repeated_lines(documents: DataFrame, *, key: str = "doc_id", text: str = "text", percent: int = 80, min_words: int = 1) -> DataFrame:
    """``id, line``: lines whose words match those of an earlier line by ``percent`` of their union.

    Earlier means a smaller key, or a smaller line number in the same document.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).filter("id IS NOT NULL AND text <> ''")
    counts = _word_counts(rows)
    shared = rows.sparkSession.sparkContext.broadcast(np.log2(np.maximum(counts, 1)).astype("uint8"))

    def each_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, seen = shared.value.astype("uint64"), {}
        for batch in batches:
            for keys, numbers, data in _pieces_of(batch):
                lines, starts, words = line_sets(data, rarity)
                if not len(lines):
                    continue
                sizes = np.diff(np.append(starts, len(words)))
                names = _names(words, starts)
                # With 64 bits, lines of over 100 words would differ in about half of them by chance, which is no more than they may.
                bit = (words >> np.uint64(40)) % np.uint64(128)
                flag = np.uint64(1) << bit % np.uint64(64)
                parity = [np.bitwise_xor.reduceat(flag * half, starts).view("int64") for half in (bit < 64, bit >= 64)]
                if len(seen) > REMEMBERED:
                    seen.clear()
                shown = _prefix(sizes, percent) * _first_seen(seen, names, keys[lines], numbers[lines])
                place = np.arange(len(words)) - np.repeat(starts, sizes)
                heads = (words[place < np.repeat(shown, sizes)] >> np.uint64(32)).astype("uint32").view("int32")
                found = [
                    names, _names(~words, starts), keys[lines].astype("int64"), numbers[lines].astype("int32"), sizes.astype("int32"), *parity,
                    pa.ListArray.from_arrays(np.append(0, np.cumsum(shown)).astype("int32"), heads),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], [c.split()[0] for c in LINE_COLUMNS.split(", ")]).filter(pa.array(sizes >= min_words))

    lines = stored(rows.mapInArrow(each_line, LINE_COLUMNS), "lines")
    # Of the lines with the same words only the first can stay; it goes if an earlier line of other words is similar.
    firsts = lines.groupBy("same", "check").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    firsts = stored(firsts.select("same", "check", "first"), "first-lines")
    copies = lines.select("same", "check", "id", "line").join(firsts, ["same", "check"]).filter("id <> first.id OR line <> first.line").select("id", "line")

    heads = _heads(lines)
    pairs = stored(_partners(heads.withColumn("asks", F.lit(True)), percent, TRIED), "line-pairs")
    near = stored(_verified(_full_sets(rows, pairs), pairs, percent), "near-lines")
    # The few lines that are unlike all partners tried, and may have others, meet every one.
    rest = pairs.groupBy("id", "line").agg(F.max("more").alias("asks")).filter("asks").join(near, ["id", "line"], "left_anti")
    rest = stored(rest, "open-lines")
    if not rest.isEmpty():
        words = stored(lines.join(rest, ["id", "line"]).select(F.explode("head").alias("word")).distinct(), "open-words")
        met = heads.join(words, F.shiftright("packed", 32) == words["word"], "left_semi")
        met = met.withColumn("line", F.shiftright("place", 32).cast("int")).join(rest, ["id", "line"], "left").drop("line")
        pairs = stored(_partners(met.withColumn("asks", F.col("asks").isNotNull()), percent), "more-pairs")
        near = near.union(_verified(_full_sets(rows, pairs), pairs, percent))
    return copies.union(near).distinct()


def _first_seen(seen: dict[int, int], names: np.ndarray, ids: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which lines come before all those in ``seen`` that have the same words.

    Only these show their prefix, so that a very common line doesn't crowd the search.
    """
    new = np.zeros(len(names), dtype=bool)
    for i, (name, key, number) in enumerate(zip(names.tolist(), ids.tolist(), numbers.tolist())):
        at = (key << 32) + number
        if name not in seen or at < seen[name]:
            seen[name], new[i] = at, True
    return new


def _heads(lines: DataFrame) -> DataFrame:
    """One row for each word of each prefix."""
    size, left = F.least("size", F.lit(LONGEST)), F.least(F.col("size") - F.col("before"), F.lit(LONGEST))
    heads = lines.select("same", "id", "line", "parity", "parity2", "size", F.posexplode("head").alias("before", "word"))
    # A word, the line's size and the words left from this one on share a number, as do the line and half of its name,
    # since this table is by far the largest.
    packed = F.shiftleft(F.col("word").cast("long"), 32) + F.shiftleft(size.cast("long"), 16) + left
    place = F.shiftleft(F.col("line").cast("long"), 32) + F.col("same").bitwiseAND(0xFFFFFFFF)
    return heads.select(packed.alias("packed"), "id", place.alias("place"), "parity", "parity2")


def find_partners(rows: dict[str, np.ndarray], percent: int, most: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of lines that may be similar: the later one, the earlier one, and whether the later one may have more.

    ``rows`` are sorted by word, then in the order of their lines. Each one that ``asks``
    meets the earlier ones of its word, the first of all to begin with. With ``most`` it
    stops after so many partners, or after one that is very likely similar, so a large
    group of similar lines gives a few pairs for each line.
    """
    word, at = rows["packed"] >> 32, np.arange(len(rows["packed"]))
    size, left = (rows["packed"] >> 16 & LONGEST).astype("int32"), (rows["packed"] & LONGEST).astype("int32")
    name, parity, parity2 = rows["place"] & 0xFFFFFFFF, rows["parity"].view("uint64"), rows["parity2"].view("uint64")
    start = np.maximum.accumulate(np.where(np.append(True, word[1:] != word[:-1]), at, 0))
    tried, found = np.zeros(len(at), dtype="int32"), [(at[:0], at[:0], at[:0] > 0)]
    asking, step = at[rows["asks"] & (at > start)], 0
    while len(asking):
        other = start[asking] + step
        # With enough words left from the shared one on, the lines have about as many words, too.
        fit = np.flatnonzero(np.minimum(left[asking], left[other]) * (100 + percent) >= (size[asking] + size[other]) * percent)
        later, earlier = asking[fit], other[fit]
        # Each word in just one of two lines flips one parity at most.
        flips = np.bitwise_count(parity[later] ^ parity[earlier]).astype("int32") + np.bitwise_count(parity2[later] ^ parity2[earlier])
        slack = (size[later] + size[earlier]) * (100 - percent) - flips * (100 + percent)
        near = (slack >= 0) & ((flips > 0) | (name[later] != name[earlier]) | (size[later] != size[earlier]))
        goes_on = other + 1 < asking
        if near.any():
            fit, later, earlier = fit[near], later[near], earlier[near]
            tried[later] += 1
            ends = np.zeros(len(fit), dtype=bool)
            if most:
                ends = (tried[later] >= most) | (slack[near] >= flips[near] * (100 + percent))
            found.append((later, earlier, ends & goes_on[fit]))
            goes_on[fit[ends]] = False
        asking, step = asking[goes_on], step + 1
    later, earlier, more = (np.concatenate(x) for x in zip(*found))
    return later, earlier, more


def _whole_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in larger tables that hold all rows of each of their words."""
    held, size, last = [], 0, 0
    for batch in batches:
        if not len(batch):
            continue
        words = batch.column("packed").to_numpy() >> 32
        cut = int(np.searchsorted(words, last, "right"))
        if size >= AT_ONCE and cut < len(batch):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size, last = size + len(batch), words[-1]
    if held:
        yield pa.Table.from_batches(held)


def _partners(heads: DataFrame, percent: int, most: int | None = None) -> DataFrame:
    """``id, line, earlier_id, earlier_line, more``: the pairs of :func:`find_partners`."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_words(batches):
            rows = {c: table.column(c).to_numpy() for c in table.column_names}
            later, earlier, more = find_partners(rows, percent, most)
            lines = (rows["place"] >> 32).astype("int32")
            found = {"id": rows["id"][later], "line": lines[later], "earlier_id": rows["id"][earlier], "earlier_line": lines[earlier], "more": more}
            yield pa.RecordBatch.from_pydict(found)

    word = F.shiftright("packed", 32)
    ordered = heads.repartition(word).sortWithinPartitions(word, "id", "place")
    pairs = ordered.mapInArrow(search, "id long, line int, earlier_id long, earlier_line int, more boolean")
    return pairs.groupBy("id", "line", "earlier_id", "earlier_line").agg(F.max("more").alias("more"))


def _slots(keys: np.ndarray, numbers: np.ndarray | int) -> np.ndarray:
    """The bit that stands for a line, as in :func:`_marks`."""
    return (keys % SPREAD[0] * SPREAD[1] + numbers) % MARKS


def _marks(lines: DataFrame) -> Broadcast[np.ndarray]:
    """A table of fixed size, for every task, with the bits of all ``lines`` set; a few other lines share these bits."""
    slot = F.pmod(F.pmod("id", F.lit(SPREAD[0])) * SPREAD[1] + F.col("line"), F.lit(MARKS)).alias("slot")
    bit = F.expr("shiftleft(1L, cast(slot & 63 AS int))")
    found = lines.select(slot).groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(MARKS // 64, dtype="int64")
    marks[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return lines.sparkSession.sparkContext.broadcast(marks)


def _is_marked(marks: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (marks[slots >> 6] >> (slots & 63) & 1).astype(bool)


def _full_sets(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """``id, line, words``: the full sets of all lines in ``pairs``, and of few others."""
    # The texts are far larger than the marks, so these go to them.
    marks = _marks(pairs.select("id", "line").union(pairs.select("earlier_id", "earlier_line")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity = np.zeros(COUNTERS, dtype="uint64")
        for batch in batches:
            for keys, numbers, data in _pieces_of(batch):
                asked = np.flatnonzero(_is_marked(marks.value, _slots(keys, numbers)))
                ends = np.append(np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10), len(data))
                starts = np.append(0, ends[:-1] + 1)
                lines, starts, words = line_sets(b"\n".join([data[a:b] for a, b in zip(starts[asked], ends[asked])]), rarity)
                lines, ends = asked[lines], np.append(starts[1:], len(words))
                found = pa.array([words[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
                yield pa.RecordBatch.from_pydict({"id": keys[lines], "line": numbers[lines].astype("int32"), "words": found})

    return stored(rows.mapInArrow(read, "id long, line int, words binary"), "line-sets")


def _verified(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """``id, line``: the later lines of those pairs whose full sets of words are similar enough."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            similar = []
            for x, y in zip(batch["words"], batch["earlier_words"]):
                one, other = np.frombuffer(x, dtype="uint64"), np.frombuffer(y, dtype="uint64")
                common = len(np.intersect1d(one, other, assume_unique=True))
                similar.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.loc[similar, ["id", "line"]]

    both = pairs.join(sets.select(*(F.col(c).alias(f"earlier_{c}") for c in sets.columns)), ["earlier_id", "earlier_line"]).join(sets, ["id", "line"])
    return both.select("id", "line", "words", "earlier_words").mapInPandas(compare, "id long, line int").distinct()


def _names(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One number for each set of words, whatever their order."""
    return np.add.reduceat(mix(words), starts).view("int64")


def _prefix(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of its rarest words a line must show so that any similar line of other words shares one of them."""
    alone = 100 * sizes < percent * (sizes + 1)  # even one word more or less makes too great a difference
    return np.where(alone, 0, sizes - -(-sizes * percent // 100) + 1)


def drop_repeated_lines(documents: DataFrame, *, key: str = "doc_id", text: str = "text", percent: int = 80, min_words: int = 1) -> DataFrame:
    """``documents`` without the lines that repeat earlier ones; other columns and all rows stay."""
    gone = repeated_lines(documents, key=key, text=text, percent=percent, min_words=min_words).groupBy("id").agg(F.collect_set("line").alias("lines"))
    gone = stored(gone, "lines-to-drop")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, lines: pd.Series) -> pd.Series:
        drop = [set() if x is None else set(x) for x in lines]
        return pd.Series([t and "\n".join(line for i, line in enumerate(t.split("\n")) if i not in d) for t, d in zip(texts, drop)], dtype=object)

    marks = _marks(gone.select("id", F.lit(0).alias("line")))

    @F.pandas_udf("boolean")
    def may_lose(ids: pd.Series) -> pd.Series:
        return pd.Series(_is_marked(marks.value, _slots(ids.to_numpy(), 0)))

    # Only documents that lose lines need to move to where these are listed.
    loses = may_lose(F.coalesce(documents[key].cast("long"), F.lit(0)))
    joined = documents.filter(loses).join(gone, documents[key].cast("long") == gone["id"], "left")
    known = gone["lines"].isNotNull()
    mended = F.when(known, cut(F.when(known, documents[text]), gone["lines"])).otherwise(documents[text])
    return joined.select(*(mended.alias(c) if c == text else documents[c] for c in documents.columns)).union(documents.filter(~loses))
