import hashlib
import random

import pytest
from pyspark.sql import functions as F

from adlens.llm import merkle_manifest
from adlens.llm.merkle_manifest import folded, leaf_digest, manifest, proof_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, levels int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def spelled(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def paths(digests):
    """The digest on top of a tree, and for each leaf the digests before and after its path."""
    found, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for leaf, i in enumerate(at):
            run = digests[i // 3 * 3 : i // 3 * 3 + 3]
            found[leaf].append((sha(*run[: i % 3]), sha(*run[i % 3 + 1 :])))
        digests = [sha(*digests[i : i + 3]) for i in range(0, len(digests), 3)]
        at = [i // 3 for i in at]
    return digests[0], found


def by_hand(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0], sha(*map(spelled, row[:5]))))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: paths([leaf for *_, leaf in sorted(sources[s])]) for s in order}
    root, above = paths([trees[s][0] for s in order])
    return sorted(
        (str(key), leaf, trees[s][0], root, [list(x) for x in path + top])
        for s, top in zip(order, above) for (_, key, leaf), path in zip(sorted(sources[s]), trees[s][1])
    )


@pytest.mark.parametrize("digits", [2, 7])
def test_proofs_equal_a_tree_built_by_hand(spark, monkeypatch, digits):
    monkeypatch.setattr(merkle_manifest, "DIGITS", digits)
    rng = random.Random(3)
    sizes = {None: 4, "": 1, "a": 60, "é": 28, "z": 27, "Z": 3}
    rows = [(rng.randrange(10**6), s, rng.choice(["en", None]), 7, rng.choice(["", None, "x\ny", "é" * 50]), 0) for s, n in sizes.items() for _ in range(n)]
    rows += [(None, "a", None, None, None, 0), (5, "a", "en", 1, "one", 0), (5, "a", "en", 1, "two", 0), (5, "a", "en", 1, "two", 0)]
    found = manifest(spark.createDataFrame(rows, SCHEMA))
    beside = F.transform("levels", lambda x: F.array(F.sha2(x["before"], 256), F.sha2(x["after"], 256)))
    got = found.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("None")), "leaf", "subroot", "root", beside)
    assert sorted(tuple(r) for r in got.collect()) == by_hand(rows)
    assert found.filter(folded(F.col("leaf"), F.col("levels")) != F.col("root")).isEmpty()


def test_a_changed_document_does_not_fold_to_the_root(spark):
    rows = [(i, "a", "en", 1, f"text {i}", 0) for i in range(10)]
    changed = F.when(F.col("doc_id") == 4, F.lit("other")).otherwise(F.col("text"))
    documents = spark.createDataFrame(rows, SCHEMA)
    found = manifest(documents, leaf_digest("doc_id", "source", "lang", "n_chars", changed))
    wrong = found.filter(folded(F.col("presented"), F.col("levels")) != F.col("root"))
    assert [r["doc_id"] for r in wrong.collect()] == [4]


def test_one_document_and_none(spark):
    one = manifest(spark.createDataFrame([(1, "a", None, 1, "x" * 1_000_000, 0)], SCHEMA)).withColumn("proof", proof_digest(F.col("levels"))).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["levels"] == [] and one["proof"] == sha()
    assert manifest(spark.createDataFrame([], SCHEMA)).isEmpty()
