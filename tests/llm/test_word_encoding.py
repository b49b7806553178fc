"""Word by word encoding against the tokenizers library on whole texts."""

import os
from array import array

import pytest

from adlens.llm import byte_bpe


@pytest.mark.parametrize("cached", [600_000, 3])
def test_ids_are_those_of_whole_texts(monkeypatch, cached):
    monkeypatch.setattr(byte_bpe, "CACHED_WORDS", cached)
    codec = byte_bpe.ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [
        "Plain words, plain words.\nNext line", "\nÜber größe\nñandú!!!", "don't a1b2 x_y 3rd", "中文 文字\nтекст ᏣᎳᎩ ࡰ", "été ª º ʰ",
        "word%%% word", "ࡰࡱ \U00031350", "<|endoftext|> end", " leading", "trailing ", "two  spaces\ttab", "", "\n",
    ]
    expected = [array("I", e.ids).tobytes() for e in codec.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert codec.encode(texts) == expected
    assert codec.encode(texts[::-1] + [None]) == expected[::-1] + [b""]
