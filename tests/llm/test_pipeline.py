"""Stages of the corpus pipeline with the settings they run with, on small invented rows."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from adlens.llm.byte_bpe import decode_ids


def test_packed_sequences_hold_the_texts(spark):
    texts = ["a short text", "many words in a row " * 700, "", "çava 中文"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = corpus_pipeline.pack_sequences(spark, docs, "")
    in_order = F.array_sort(F.collect_list(F.struct("piece", "ids")))
    ids = pieces.groupBy("doc_id").agg(F.flatten(in_order["ids"]).alias("ids"))
    without_end = F.slice("ids", F.lit(1), F.size("ids") - 1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert {r.doc_id: r.text for r in ids.select("doc_id", decode_ids(without_end, path).alias("text")).collect()} == dict(enumerate(texts))


def test_near_copies_from_four_fifths_on_go(spark):
    words = [f"w{i}" for i in range(104)]  # 100 runs of five words
    with_tail = lambda n: " ".join(words + [f"tail{i}" for i in range(n)])
    texts = [with_tail(0), with_tail(25), " ".join(f"x{w}" for w in words), " ".join([f"x{w}" for w in words] + [f"end{i}" for i in range(26)])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # 100 of 125 runs are shared by the first two texts, 100 of 126 by the others.
    assert {r.doc_id for r in corpus_pipeline.remove_near_copies(spark, docs, "").collect()} == {0, 2, 3}
