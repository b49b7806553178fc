"""SentencePiece encoding and decoding over Arrow batches, for vocabularies of the merge type.

A text is a row of symbols, at first its characters. An agenda holds the adjacent pairs
that form a piece of the vocabulary, the best score first and the leftmost among equals;
the pair on top becomes one symbol and offers new pairs with its neighbours, until no pair
is left. Characters outside the vocabulary become their UTF-8 bytes.

Two characters that stand side by side in no piece are never joined, so a text may be cut
between them. That holds in front of every run of spaces, so ids of words seen before come
from a bounded cache. Each new word, and one whole text of each Arrow batch, is also
encoded by the sentencepiece library; any difference ends the job.

Results for odd input: null and empty texts give no ids; names of special pieces in a text
are ordinary text; a text is encoded whole whatever its length.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"  # stands for a space inside pieces
CACHED_WORDS = 800_000
TEXTS_AT_ONCE = 500  # a text cut into words takes many times its size
CLOSING_SIGNS = ".,;:!?|#$%&*"
WORDS = re.compile(f"(?:{SPACE}+|\n)[^{SPACE}\n]*")


class SentencePieces:
    """A vocabulary file of the sentencepiece library with a word cache."""

    _loaded: dict[str, SentencePieces] = {}

    @classmethod
    def load(cls, path: str) -> SentencePieces:
        """The codec of ``path``, kept for the life of the Python worker."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        self.library = SentencePieceProcessor(model_file=path)
        model = ModelProto.FromString(self.library.serialized_model_proto())
        kinds = ModelProto.SentencePiece
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback:
            raise ValueError(f"{path} is no merge-type vocabulary with a piece for every byte")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
            raise ValueError(f"{path} rewrites texts before it encodes them")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces):
            raise ValueError(f"{path} has pieces that are not merged by score")
        normal = [(i, p) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL]
        self.cost = {p.piece: -p.score for _, p in normal}
        self.id_of = {p.piece: i for i, p in normal}
        self.byte_ids = [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE]
        self.neighbours = {a + b for _, p in normal for a, b in pairwise(p.piece)}
        if any(b == SPACE != a or "\n" in (a, b) for a, b in self.neighbours):
            raise ValueError(f"{path} has pieces that reach over the start of a word")
        self.cache: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}

    def merge(self, text: str) -> list[int]:
        """The ids of a text in which spaces are already spelled as in the pieces."""
        cost, end = self.cost, len(text)
        symbols, before, after = list(text), list(range(-1, end - 1)), list(range(1, end + 1))
        agenda = [(cost[a + b], i, 2) for i, (a, b) in enumerate(pairwise(text)) if a + b in cost]
        heapify(agenda)
        while agenda:
            _, left, size = heappop(agenda)
            right = after[left]
            if not symbols[left] or right == end or len(symbols[left]) + len(symbols[right]) != size:
                continue  # one of the two has meanwhile become part of another symbol
            symbols[left] += symbols[right]
            symbols[right] = ""
            after[left] = after[right]
            if after[left] < end:
                before[after[left]] = left
            for a, b in ((before[left], left), (left, after[left])):
                if a >= 0 and b < end:
                    pair = symbols[a] + symbols[b]
                    if pair in cost:
                        heappush(agenda, (cost[pair], a, len(pair)))
        ids = []
        for symbol in filter(None, symbols):
            known = self.id_of.get(symbol)
            ids += [known] if known is not None else [self.byte_ids[b] for b in symbol.encode()]
        return ids

    def _encode_new(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words not in the cache; closing signs are encoded apart from the word where no piece joins them."""
        known, cuts, whole = self.cache, [], []
        for word in words:
            core = word.rstrip(CLOSING_SIGNS)
            if core and len(core) < len(word) and word[len(core) - 1 : len(core) + 1] not in self.neighbours:
                cuts.append((word, core, word[len(core) :]))
            else:
                whole.append(word)
        parts = {core for _, core, _ in cuts if core not in known}.union(whole)
        new = self._merge_and_compare({p: p if p[:1] == "\n" else SPACE + p for p in parts})
        self.tails |= self._merge_and_compare({tail: tail for *_, tail in cuts if tail not in self.tails})
        if len(known) + len(new) <= CACHED_WORDS:
            known.update(new)
        for word, core, tail in cuts:
            new[word] = (new[core] if core in new else known[core]) + self.tails[tail]
        return new

    def _merge_and_compare(self, words: dict[str, str]) -> dict[str, bytes]:
        """The ids of each word, merged here and encoded by the library, under the word's name."""
        found = {}
        # The library puts a space before a text; a line break keeps it off the word.
        for (name, word), ids in zip(words.items(), self.library.encode([f"\n{w}" for w in words.values()], num_threads=1)):
            found[name] = array("i", self.merge(word)).tobytes()
            if array("i", ids[2:]).tobytes() != found[name]:
                raise ValueError(f"the sentencepiece library encodes {word!r} differently")
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as 32-bit numbers in the machine's (little-endian) order."""
        encoded = [ids for start in range(0, len(texts), TEXTS_AT_ONCE) for ids in self._encode_some(texts[start : start + TEXTS_AT_ONCE])]
        if texts and array("i", self.library.encode(texts[0] or "")).tobytes() != encoded[0]:
            raise ValueError("the sentencepiece library encodes a text differently")
        return encoded

    def _encode_some(self, texts: list[str | None]) -> list[bytes]:
        rows, known = list(map(words_of, texts)), self.cache
        new = self._encode_new(list(set().union(*(set(words).difference(known) for words in rows))))
        return [b"".join([known[w] if w in known else new[w] for w in words]) for words in rows]


def words_of(text: str | None) -> list[str]:
    """A text cut in front of line breaks and runs of spaces; the first space of a run is left out."""
    if not text:
        return []
    if text[0] == " " or "  " in text or SPACE in text:
        return [w if w[0] == "\n" else w[1:] for w in WORDS.findall(SPACE + text.replace(" ", SPACE))]
    return text.replace("\n", " \n").split(" ")


def encode_texts(text: Column, model_path: str) -> Column:
    """The ids of each text's pieces."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = SentencePieces.load(model_path)
        for texts in batches:
            yield pa.array([np.frombuffer(x, dtype="int32") for x in codec.encode(texts.to_pylist())], pa.list_(pa.int32()))

    return encode(text)


def decode_ids(ids: Column, model_path: str) -> Column:
    """The text that the ids spell; null for null, and bytes that are no UTF-8 become replacement characters."""

    @F.arrow_udf(T.StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = SentencePieces.load(model_path).library
        for rows in batches:
            yield pa.array([None if x is None else library.decode(x) if x else "" for x in rows.to_pylist()], pa.string())

    return decode(ids)


def piece_round_trip(documents: DataFrame, model_path: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each whole text, decode its ids, and return digests of both sides.

    One row per document: its key, ``n_tokens``, ``ids_sha256`` of the decimal ids joined
    by commas, and ``decoded_sha256`` of the decoded text in UTF-8. Ids stay in the worker.
    """
    from hashlib import sha256

    schema = T.StructType([
        T.StructField(key, documents.schema[key].dataType), T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType()),
    ])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = SentencePieces.load(model_path)
        decimal = [str(i) for i in range(codec.library.get_piece_size())]
        for batch in batches:
            found = []
            for packed in codec.encode(batch.column(1).to_pylist()):
                ids = np.frombuffer(packed, dtype="int32").tolist()
                decoded = codec.library.decode(ids) if ids else ""
                found.append((len(ids), sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest(), sha256(decoded.encode()).hexdigest()))
            counts, of_ids, of_texts = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())], schema.names
            )

    return documents.select(key, text).mapInArrow(digest, schema)
