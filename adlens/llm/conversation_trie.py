"""A prefix trie over conversations that reuse each other's opening turns.

Every conversation is rebuilt as the head of a base conversation, followed by its own turns
after as many. The nodes of the trie are the distinct openings of the rebuilt conversations.

No rebuilt text is ever written. A run of turns has a fingerprint, the sum of each turn's
number times a power for its place, modulo a prime, and the fingerprint of two runs one
after the other follows from theirs and the first one's length. So each stored conversation
is fingerprinted once, and each opening of a rebuilt one is the product of a head and a run
of own turns.

Openings with one fingerprint form a node. Each carries the reference of its last stored
turn (a digest of role and text) and the fingerprint of the opening one turn shorter. If
members of a node differ in either, the job ends; so they are alike turn for turn.

Sums over subtrees need no walk through the tree. A conversation owns the nodes of which it
is the smallest member; they are the last ones on its path, so the nodes below an opening
are those that its members own.

Results for odd input: turns without a number come first, and turns with equal numbers are
ordered by role and text; null roles and texts are empty; turns without a conversation are
left out; an empty table gives an empty trie.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.spread import ranked, running_totals
from adlens.llm.stored import stored

PRIME = 2**31 - 1
BASES = (1_103_515_245, 1_664_525_013, 1_812_433_253)  # one for each of three independent sums
LONGEST_HEAD = 5
IDS_AT_ONCE = 1000


def _constants(numbers: Iterable[int]) -> Column:
    """An array of numbers as one literal, which plans much faster than one for each."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")


def _power(base: int, exponent: Column) -> Column:
    """``base ** exponent`` modulo the prime, looked up by the exponent's digits of eight bits."""
    found = F.lit(1).cast("long")
    for digit in range(5):
        step = pow(base, 256**digit, PRIME)
        found = found * F.get(_constants(pow(step, i, PRIME) for i in range(256)), F.shiftright(exponent, 8 * digit).bitwiseAND(255).cast("int")) % PRIME
    return found


def fingerprinted(turns: DataFrame) -> DataFrame:
    """Each turn's ``place`` in its conversation (from 1) and, of the conversation before it and up to it, fingerprint and characters."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    reference = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("number"), role.alias("role"),
        F.substring(text, 1, 64).alias("start"), reference.alias("turn_ref"), F.char_length(text).cast("long").alias("length"),
    )
    rows = ranked(rows, ["conv_id"], [F.col("number").asc_nulls_first(), "role", "start", "turn_ref"], "turns")
    place = F.col("rank") + 1
    terms = {
        f"term{i}": (F.conv(F.substring("turn_ref", 1 + 7 * i, 7), 16, 10).cast("long") + 1) * _power(base, place) % PRIME
        for i, base in enumerate(BASES)
    }
    rows = rows.withColumns(terms).select("conv_id", "part", "row", place.alias("place"), "turn_ref", "length", *terms)
    rows = running_totals(rows, "conv_id", {"chars": F.col("length")} | {f"sum{i}": F.col(t) for i, t in enumerate(terms)})
    upto = F.array(*(F.col(f"sum{i}") % PRIME for i in range(len(BASES))))
    before = F.array(*((F.col(f"sum{i}") - F.col(t)) % PRIME for i, t in enumerate(terms)))
    return rows.select("conv_id", "place", "turn_ref", "chars", (F.col("chars") - F.col("length")).alias("chars_before"), upto.alias("upto"), before.alias("before"))


def _followed_by(taken: Column, skipped: Column, upto: Column) -> Column:
    """The fingerprint of a head and then of what a conversation holds after the turns it skips.

    The head is never longer than what is skipped, by as many places as the run moves up.
    """
    moved = skipped["place"] - taken["place"]
    sums = []
    for i, base in enumerate(BASES):
        back = F.get(_constants(pow(base, -n, PRIME) for n in range(LONGEST_HEAD + 1)), moved.cast("int"))
        sums.append((taken["upto"][i] + F.pmod(upto[i] - skipped["upto"][i], F.lit(PRIME)) * back) % PRIME)
    return F.array(*sums)


def openings(turns: DataFrame, base_id: Column, head: Column) -> DataFrame:
    """Every opening of every rebuilt conversation, from the one without turns on.

    ``fingerprint`` and ``shorter`` name the opening and the one without its last turn,
    ``turn_ref`` that turn; ``rest`` counts the characters from there to the end, and
    ``length`` the turns of the whole conversation.
    """
    prints = stored(fingerprinted(turns), "fingerprints")
    early = F.when(F.col("place") <= LONGEST_HEAD, F.struct("place", "turn_ref", "chars", "chars_before", "upto", "before"))
    whole = prints.groupBy("conv_id").agg(F.max("place").alias("n"), F.max("chars").alias("total"), F.array_sort(F.collect_list(early)).alias("first"))
    bases = whole.select(F.col("conv_id").alias("base_id"), F.col("first").alias("base_first"))

    zero = F.lit(0).cast("long")
    nothing = F.struct(zero.alias("place"), zero.alias("chars"), F.array(*(zero for _ in BASES)).alias("upto"))

    def end_of(run: Column) -> Column:
        return F.coalesce(F.get(F.transform(run, lambda t: F.struct(t["place"], t["chars"], t["upto"])), F.size(run) - 1), nothing)

    own_head = F.slice("first", F.lit(1), head)
    rebuilt = whole.withColumn("base_id", base_id.cast("long")).join(bases, "base_id", "left")
    rebuilt = rebuilt.withColumn("head", F.coalesce(F.slice("base_first", F.lit(1), head), F.slice("first", 1, 0)))
    rebuilt = rebuilt.withColumns({"taken": end_of(F.col("head")), "skipped": end_of(own_head)})
    left = lambda all_of_it, kind: F.col(f"taken.{kind}") + F.col(all_of_it) - F.col(f"skipped.{kind}")
    rebuilt = stored(rebuilt.select("conv_id", "head", "taken", "skipped", left("n", "place").alias("length"), left("total", "chars").alias("total")), "rebuilt-conversations")

    def named(depth: Column, upto: Column, before: Column, turn_ref: Column, chars_before: Column) -> list[Column]:
        name = lambda sums: F.array_join(sums.cast("array<string>"), " ")
        return ["conv_id", depth.alias("depth"), name(upto).alias("fingerprint"), name(before).alias("shorter"), turn_ref.alias("turn_ref"), (F.col("total") - chars_before).alias("rest"), "length"]

    empty = rebuilt.select(*named(zero, nothing["upto"], nothing["upto"], F.lit(""), zero))
    turn = F.col("turn")
    heads = rebuilt.withColumn("turn", F.explode("head"))
    heads = heads.select(*named(turn["place"], turn["upto"], turn["before"], turn["turn_ref"], turn["chars_before"]))
    own = prints.join(rebuilt.drop("head"), "conv_id").filter("place > skipped.place")
    taken, skipped = F.col("taken"), F.col("skipped")
    own = own.select(*named(
        F.col("place") + taken["place"] - skipped["place"], _followed_by(taken, skipped, F.col("upto")), _followed_by(taken, skipped, F.col("before")),
        F.col("turn_ref"), F.col("chars_before") + taken["chars"] - skipped["chars"],
    ))
    return empty.unionByName(heads).unionByName(own)


def ending_ids(members: DataFrame) -> DataFrame:
    """A digest of the ids of the conversations that end at each node, in ascending order and joined by commas.

    Ids are joined in runs; only the finished runs of a node meet in one task, which reads
    them one after the other.
    """
    ends = members.filter("depth = length").select("depth", "fingerprint", "conv_id")
    ends = ranked(ends, ["depth", "fingerprint"], ["conv_id"], "conversation-ends").withColumn("run", F.floor(F.col("rank") / IDS_AT_ONCE))
    runs = ends.groupBy("depth", "fingerprint", "run").agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    runs = runs.repartition("depth", "fingerprint").sortWithinPartitions("depth", "fingerprint", "run")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids, found = None, None, []
        for batch in batches:
            for *key, run in zip(*(batch.column(c).to_pylist() for c in ("depth", "fingerprint", "ids"))):
                if key == node:
                    ids.update(b"," + run.encode())
                    continue
                if node:
                    found.append((*node, ids.hexdigest()))
                node, ids = key, sha256(run.encode())
            yield _table(found)
            found = []
        yield _table([(*node, ids.hexdigest())] if node else [])

    def _table(rows: list[tuple[int, str, str]]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))], ["depth", "fingerprint", "ends_sha256"])

    return runs.mapInArrow(digest, "depth long, fingerprint string, ends_sha256 string")


def conversation_trie(turns: DataFrame, base_id: Column, head: Column) -> DataFrame:
    """One row per node of the trie of all rebuilt conversations.

    ``turns`` has ``conv_id, turn, role, text``. ``base_id`` and ``head`` (0 to
    ``LONGEST_HEAD``), both from ``conv_id``, say whose first turns a conversation starts
    with and how many. A node is known by ``conv_id``, the smallest of its ``n_convs``
    members, and ``depth``; ``turn_ref`` names its last turn. ``saved_tokens`` is what a
    store of all openings below it saves by writing each turn once, in characters.
    """
    members = stored(openings(turns, base_id, head), "openings")
    node = ["depth", "fingerprint"]
    # For each conversation, what it owns: the characters of its nodes, and whether one has no children.
    smallest = members.groupBy(*node).agg(F.min(F.struct("conv_id", "rest")).alias("owner"), F.max("length").alias("longest"))
    owned = smallest.groupBy("owner.conv_id").agg(F.max("owner.rest").alias("own"), F.max((F.col("longest") == F.col("depth")).cast("int")).alias("leaf"))

    alike = lambda c: F.when(F.min(c) == F.max(c), F.min(c)).otherwise(F.raise_error(F.lit("different openings share a fingerprint")))
    own_below = F.sum("own") - F.min_by("own", "conv_id") + F.min_by("rest", "conv_id")
    nodes = members.join(owned, "conv_id", "left").groupBy(*node).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("leaf").cast("long").alias("n_leaves"),
        (F.sum("rest") - own_below).alias("saved_tokens"), alike("turn_ref").alias("turn_ref"), alike("shorter").alias("shorter"),
    )
    nodes = stored(nodes, "trie-nodes")
    up = [(F.col("depth") - 1).alias("depth"), F.col("shorter").alias("fingerprint")]
    children = nodes.filter("depth > 0").groupBy(*up).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("fingerprint").alias("shorter"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(children, node, "left").join(ending_ids(members), node, "left").join(parents, ["depth", "shorter"], "left")
    return whole.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"), "turn_ref",
    )
