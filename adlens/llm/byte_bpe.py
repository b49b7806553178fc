"""Byte-level BPE encoding and decoding over Arrow batches.

The tokenizers library encodes words; ids of words seen before come from a
bounded cache in each Python worker, since most words of a corpus repeat. Texts
are cut only at single spaces and line breaks, where the split pattern always
starts a new piece, so the ids are those of the whole text. A new word of letters
alone is one piece, which goes straight to the library's merge model.

Results for odd input: null and empty texts give no ids; special-token strings in
a text are ordinary text; texts are encoded whole whatever their length.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How a text is cut into pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 600_000
TEXTS_AT_ONCE = 500  # a text cut into words takes many times its size
CLOSING_SIGNS = ".,;:!?|#$%&*"
RECENT_LETTERS = "\u0870"  # from here on, Unicode versions differ in what is a letter
# A text with runs of white space, or any but spaces and line breaks, is not cut into words.
SPACES_IN_NEED_OF_CARE = ["  ", "\n\n", " \n", "\n ", "\0", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")]


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def _tokenizer_of_ranks(path: str):
    """A tokenizer with the ids of a rank file; merges are the two parts each token is built from."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    letters = byte_characters()
    spell = lambda token: "".join(letters[b] for b in token)

    def parts(token: bytes, rank: int) -> tuple[str, str]:
        pieces = [token[i : i + 1] for i in range(len(token))]
        while len(pieces) > 2:
            best = min(range(len(pieces) - 1), key=lambda i: ranks.get(pieces[i] + pieces[i + 1], rank))
            pieces[best : best + 2] = [pieces[best] + pieces[best + 1]]
        return spell(pieces[0]), spell(pieces[1])

    merges = [parts(t, r) for t, r in sorted(ranks.items(), key=lambda x: x[1]) if len(t) > 1]
    found = Tokenizer(models.BPE({spell(t): r for t, r in ranks.items()}, merges))
    found.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return found


class ByteBpe:
    """A vocabulary file (``.json`` of the tokenizers library, or ``.tiktoken`` ranks) with a word cache."""

    _loaded: dict[str, ByteBpe] = {}

    @classmethod
    def load(cls, path: str) -> ByteBpe:
        """The codec of ``path``, kept for the life of the Python worker."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = _tokenizer_of_ranks(path) if path.endswith(".tiktoken") else Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        self.letters = dict(enumerate(byte_characters()))
        byte_of = {c: b for b, c in self.letters.items()}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.bytes_of = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, i in vocabulary.items():
            self.bytes_of[i] = bytes(byte_of[c] for c in token)
        self.cache: dict[str, bytes] = {}
        self.line_break = self._merged("\n")

    def _merged(self, piece: str) -> bytes:
        """The ids of text that the split pattern leaves in one piece."""
        return array("I", [t.id for t in self.merge(piece.encode().decode("latin-1").translate(self.letters))]).tobytes()

    def _encode_new(self, words: list[str]) -> dict[str, bytes]:
        """Little-endian ids of words not in the cache; closing signs are encoded apart from the word."""
        cuts = {}
        for word in words:
            core = word.rstrip(CLOSING_SIGNS)
            if core and len(core) < len(word) and core[-1].isalpha():
                cuts[word] = core, "\0" + word[len(core) :]
        known = self.cache
        parts = [w for w in words if w not in cuts]
        parts += {p for pair in cuts.values() for p in pair if p not in known}.difference(parts)
        new, mixed = {}, []
        # A word stands for itself after a space, after its own line break, or, behind a zero, for itself alone.
        for part in parts:
            word = part[1:] if part[:1] == "\n" else part
            if not word.isalpha() or max(word) >= RECENT_LETTERS:
                mixed.append(part)
            elif word is part:
                new[part] = self._merged(" " + part)
            else:
                new[part] = self.line_break + self._merged(word)
        spelled = [p[1:] if p[0] == "\0" and len(p) > 1 else p if p[0] == "\n" else " " + p for p in (p or "\0 " for p in mixed)]
        encoded = self.tokenizer.encode_batch_fast(spelled, add_special_tokens=False)
        new.update((p, array("I", e.ids).tobytes()) for p, e in zip(mixed, encoded))
        ids = lambda part: new[part] if part in new else known[part]
        for word, (core, tail) in cuts.items():
            new[word] = ids(core) + ids(tail)
        return new

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as 32-bit numbers in the machine's (little-endian) order."""
        return [ids for start in range(0, len(texts), TEXTS_AT_ONCE) for ids in self._encode_some(texts[start : start + TEXTS_AT_ONCE])]

    def _encode_some(self, texts: list[str | None]) -> list[bytes]:
        split, whole = [], []
        for text in texts:
            if not text or any(s in text for s in SPACES_IN_NEED_OF_CARE):
                whole.append(text or "")
                split.append(None)
            else:
                split.append(("\n" + text.replace("\n", " \n")).split(" "))
        known = self.cache
        missing = set().union(*(set(words).difference(known) for words in split if words))
        new = self._encode_new(list(missing))
        known.update(new)
        others = iter(self.tokenizer.encode_batch_fast(whole, add_special_tokens=False))
        # Every text was given a line break in front, which is one token: four bytes.
        found = [b"".join(map(known.__getitem__, words))[4:] if words else array("I", next(others).ids).tobytes() for words in split]
        if len(known) > CACHED_WORDS:
            for word in new:
                del known[word]
        return found

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids spell; a character split over tokens comes out whole."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where each token starts in the text's UTF-8 bytes."""
        lengths = np.fromiter((len(self.bytes_of[i]) for i in ids), dtype="int64", count=len(ids))
        return np.cumsum(lengths) - lengths


def encode_texts(text: Column, tokenizer_path: str) -> Column:
    """A struct of the token ids of each text and where each token starts, counted in UTF-8 bytes."""

    @F.arrow_udf(T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("starts", T.ArrayType(T.LongType()))]))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = ByteBpe.load(tokenizer_path)
        for texts in batches:
            ids = [np.frombuffer(x, dtype="<u4") for x in codec.encode(texts.to_pylist())]
            yield pa.StructArray.from_arrays(
                [pa.array([x.astype("int32") for x in ids], pa.list_(pa.int32())), pa.array([codec.offsets(x) for x in ids], pa.list_(pa.int64()))],
                ["ids", "starts"],
            )

    return encode(text)


def decode_ids(ids: Column, tokenizer_path: str) -> Column:
    """The text that the token ids spell; bytes that are no UTF-8 become replacement characters."""

    @F.arrow_udf(T.StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = ByteBpe.load(tokenizer_path)
        for rows in batches:
            yield pa.array([codec.decode(np.array(x or [], dtype="int64")).decode("utf-8", "replace") for x in rows.to_pylist()], pa.string())

    return decode(ids)


def round_trip(documents: DataFrame, tokenizer_path: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each whole text, decode its ids, and return digests of both sides.

    One row per document: its key, ``n_tokens``, ``ids_sha256`` of the decimal ids
    joined by a space, and ``decoded_sha256`` of the decoded bytes. Ids stay in the
    worker, so a corpus is checked without writing its tokens anywhere.
    """
    from hashlib import sha256

    key_type = documents.schema[key].dataType
    schema = T.StructType([
        T.StructField(key, key_type), T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType()),
    ])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteBpe.load(tokenizer_path)
        decimal = [str(i) for i in range(len(codec.bytes_of))]
        for batch in batches:
            ids = [np.frombuffer(x, dtype="<u4").tolist() for x in codec.encode(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(map(len, ids), pa.int64()),
                pa.array([sha256(" ".join(map(decimal.__getitem__, x)).encode()).hexdigest() for x in ids]),
                pa.array([sha256(b"".join(map(codec.bytes_of.__getitem__, x))).hexdigest() for x in ids]),
            ], names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select(key, text).mapInArrow(digest, schema)
