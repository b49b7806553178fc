import os
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from adlens.llm.sentence_pieces import SentencePieces, decode_ids, encode_texts, piece_round_trip

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
# Made up for the test, with white space, signs and names of special pieces in odd places.
ODD = ["", None, " ", "  ", "\n", "\n ", "\nab c", " \n x", "a  b", "▁x ▁ y", "</s> <0x41> <unk>", "日本語。", "a" * 3000, "\0a\0", "t\tb", "so,and... so!?\n\n  end  ", "😀 é"]


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=MODEL)


def test_ids_and_texts_equal_the_library(spark, library):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("ab ▁\n,.'he t😀é0") for _ in range(rng.randrange(40))) for _ in range(2000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", encode_texts(F.col("text"), MODEL))
    for row in rows.withColumn("back", decode_ids(F.col("ids"), MODEL)).collect():
        ids = library.encode(row["text"] or "")
        assert row["ids"] == ids and row["back"] == (library.decode(ids) if ids else ""), row["text"]


def test_digests_of_the_round_trip(spark, library):
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD)], "doc_id long, text string, n_tokens int")
    for row in piece_round_trip(rows, MODEL).collect():
        ids = library.encode(ODD[row["doc_id"]] or "")
        spelled, text = ",".join(map(str, ids)), library.decode(ids) if ids else ""
        assert tuple(row)[1:] == (len(ids), sha256(spelled.encode()).hexdigest(), sha256(text.encode()).hexdigest())
    assert piece_round_trip(rows.limit(0), MODEL).isEmpty()


def test_words_beyond_the_cache_get_the_same_ids(library, monkeypatch):
    monkeypatch.setattr("adlens.llm.sentence_pieces.CACHED_WORDS", 3)
    codec, texts = SentencePieces(MODEL), ["one two three four, five.", "five four three, six."] * 3
    assert [list(memoryview(x).cast("i")) for x in codec.encode(texts)] == library.encode(texts)
    assert len(codec.cache) <= 3


def test_other_kinds_of_vocabulary_are_refused(tmp_path, library):
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    model = ModelProto.FromString(library.serialized_model_proto())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="merge-type"):
        SentencePieces(str(tmp_path / "other.model"))
