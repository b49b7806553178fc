"""Document operators against brute force, exact round trips and held-out labels, on small invented rows."""

import os
import random
from collections import Counter
from datetime import date, timedelta
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm import line_dedup, packing
from adlens.llm.byte_bpe import ByteBpe, SPLIT_PATTERN, decode_ids, encode_texts, round_trip
from adlens.llm.line_dedup import drop_repeated_lines, repeated_lines
from adlens.llm.near_dedup import drop_near_duplicates, near_duplicates, shingles
from adlens.llm.pseudonyms import pseudonymise
from adlens.llm.quality import fit_quality, score_quality
from adlens.llm.repeated_passages import remove_repeated
from adlens.llm.stored import stored
from adlens.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, _id string"


def documents(spark, texts):
    """Rows with one more column, whose name is like those the operators use inside."""
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA)


def invented(seed, n, words=("alpha beta gamma delta of the in to and é ñu".split())):
    draw = random.Random(seed)
    vocabulary = [*words, *("".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 8))) for _ in range(200))]
    return [" ".join(draw.choice(vocabulary) for _ in range(draw.randint(0, 90))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_texts():
    base = invented(1, 60)
    copies = [base[5], base[5], base[7] + " tail", base[9].replace("the", "a", 1), base[11] + "\n" + base[12]]
    return [*base, *copies, None, "", " \n\t ", "one", "x" * 99, "ab" * 200, "ab" * 150, "word " * 30_000]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeated_passages_match_a_scan_of_all_windows(spark, odd_texts):
    seen, expected = set(), {}
    for i, text in enumerate(odd_texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for j in range(len(data) - 99):
            window = data[j : j + 100]
            if window in seen:
                gone[j : j + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        spans = sum(1 for j, g in enumerate(gone) if g and not (j and gone[j - 1]))
        expected[i] = (len(data), sum(gone), spans, sha256(kept).hexdigest())
    found = remove_repeated(documents(spark, odd_texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected
    assert remove_repeated(documents(spark, [])).count() == 0


@pytest.mark.parametrize("small_node", [4000, 3])
def test_near_duplicates_match_all_pairs(spark, odd_texts, small_node):
    draw = random.Random(4)
    family = ("seed " + " ".join(invented(8, 3))).split()
    texts = odd_texts + [" ".join(w if draw.random() > 0.01 else "new" for w in family) for _ in range(12)]
    sets = [set(shingles(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_duplicates(documents(spark, texts), small_node=small_node).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_near_copies_go_and_columns_stay(spark, odd_texts):
    kept = drop_near_duplicates(documents(spark, odd_texts))
    assert kept.columns == ["doc_id", "text", "_id"]
    ids = {r.doc_id for r in kept.collect()}
    assert 5 in ids and not {60, 61} & ids and {65, 66, 67} <= ids
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_repeated_lines_match_all_pairs(spark):
    draw, common = random.Random(2), "the of and in to ab cd ef gh ij kl".split()
    texts = ["\n".join(" ".join(draw.choice(common) for _ in range(draw.randint(0, 14))) for _ in range(5)) for _ in range(60)] + [None, "", "a b c d e f"]
    earlier, expected = [], set()
    for i, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            words = frozenset(line.split())
            if words:
                if any(100 * len(words & w) >= 80 * len(words | w) for w in earlier):
                    expected.add((i, n))
                earlier.append(words)
    table = documents(spark, texts)
    assert {(r.id, r.line) for r in repeated_lines(table).collect()} == expected
    left = {r.doc_id: r.text for r in drop_repeated_lines(table).collect()}
    for i, text in enumerate(texts):
        assert left[i] == (None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in expected))
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_short_lines_and_lines_without_spaces_go_if_they_repeat(spark):
    texts = ["All rights reserved.\n版权所有，未经许可不得转载。\n\none two three four", "new\nall rights reserved.\n版权所有，未经许可不得转载。\n\none two three", "one two three four five\nnew"]
    left = [r.text for r in drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()]
    assert left == [texts[0], "new\n\none two three", ""]


def test_long_lines_that_share_few_words_are_not_compared(spark, monkeypatch):
    found = {}

    def noted(table, label):
        found.setdefault(label, []).append(stored(table, label))
        return found[label][-1]

    monkeypatch.setattr(line_dedup, "stored", noted)
    draw = random.Random(6)
    texts = [" ".join(f"w{draw.randrange(3000)}" for _ in range(150)) for _ in range(60)]
    texts.append(" ".join(texts[0].split()[:-3]))
    assert [(r.id, r.line) for r in repeated_lines(documents(spark, texts)).collect()] == [(60, 0)]
    assert found["line-pairs"][0].count() == 1


def test_a_large_group_of_similar_lines_gives_few_pairs(spark, monkeypatch):
    found = {}

    def noted(table, label):
        found.setdefault(label, []).append(stored(table, label))
        return found[label][-1]

    monkeypatch.setattr(line_dedup, "stored", noted)
    template = " ".join(f"common{i}" for i in range(30))
    texts = [f"{template} only{i}" for i in range(300)]
    assert {(r.id, r.line) for r in repeated_lines(documents(spark, texts)).collect()} == {(i, 0) for i in range(1, 300)}
    assert found["line-pairs"][0].count() <= 4 * len(texts)


def test_a_line_meets_all_partners_if_the_first_ones_are_unlike_it(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "TRIED", 1)
    words = [f"w{i}" for i in range(20)]
    # The first lines share 17 of 23 words with the last one, just too few; the one before it shares enough.
    texts = [" ".join(words[:17] + [f"a{i}", f"b{i}", f"c{i}"]) for i in range(6)] + [" ".join(words[:19] + ["z"]), " ".join(words)]
    sets, expected = [set(t.split()) for t in texts], set()
    for i, one in enumerate(sets):
        if any(100 * len(one & other) >= 80 * len(one | other) for other in sets[:i]):
            expected.add((i, 0))
    assert (7, 0) in expected
    assert {(r.id, r.line) for r in repeated_lines(documents(spark, texts)).collect()} == expected


def test_encoding_equals_the_rank_based_encoder_and_decodes(spark, odd_texts):
    import base64

    import tiktoken

    path = tokenizer("byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    other = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    signs = ["a", "b", " ", "  ", "\n", "\t", "'s", "1", "é", "　", "!", "🙂", "中", "\x85", "<|endoftext|>", "\r\n", "\0"]
    texts = odd_texts + ["".join(draw.choice(signs) for _ in range(12)) for _ in range(3000)]
    ids = [np.frombuffer(x, dtype="<u4").tolist() for x in ByteBpe(path).encode(texts)]
    assert ids == [other.encode_ordinary(t or "") for t in texts]
    table = documents(spark, odd_texts).withColumn("encoded", encode_texts(F.col("text"), path))
    for r in table.withColumn("back", decode_ids(F.col("encoded.ids"), path)).collect():
        assert r.back == (r.text or "") and len(r.encoded.ids) == len(r.encoded.starts)
    for r in round_trip(documents(spark, odd_texts), path).collect():
        assert r.decoded_sha256 == sha256((odd_texts[r.doc_id] or "").encode()).hexdigest() and r.n_tokens == len(ids[r.doc_id])


def test_packing_is_gapless_and_nearly_full(spark, odd_texts):
    packed = packing.pack_documents(documents(spark, odd_texts), tokenizer("byte_bpe_50k.json"), capacity=64).collect()
    assert {r.doc_id for r in packed} == set(range(len(odd_texts)))
    sequences, pieces = {}, {}
    for r in packed:
        assert len(r.ids) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for parts in (*sequences.values(), *([(s, n) for _, s, n in sorted(p)] for p in pieces.values())):
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
    assert max(sum(n for _, n in s) for s in sequences.values()) <= 64
    assert len(sequences) <= -(-sum(r.length for r in packed) // 64) + 2
    assert packing.pack_documents(documents(spark, []), tokenizer("byte_bpe_50k.json")).count() == 0


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    # All personal data here is made up.
    texts = [
        "call +1 (017) 555-7713", "ip 97.51.17.173, not 256.1.1.1", "card 4111-1111-1111-1111 not 4111111111111112", "born 1987-02-28 not 1987-02-30",
        "Ann.34@mail7.example.com", "again 4111111111111111", None, "", "version 3.0 of 12 lines", 'token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"',
    ]
    new = [r.text for r in pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()]
    shape = lambda t: "".join("9" if c.isdigit() else c for c in t)
    assert new[0] != texts[0] and shape(new[0]) == shape(texts[0])
    assert "97.51.17.173" not in new[1] and new[1].endswith(", not 256.1.1.1")
    card = new[2][5:24].replace("-", "")
    assert new[5] == "again " + card != texts[5] and new[2].endswith("not 4111111111111112")
    assert sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(card))) % 10 == 0
    assert "1987-02-28" not in new[3] and new[3].endswith("not 1987-02-30")
    assert "34" not in new[4] and new[4].endswith("@mail7.example.com") and new[6:9] == texts[6:9] and new[9] != texts[9]


def test_pseudonyms_cover_more_layouts_of_phones_cards_and_accounts(spark):
    # All personal data here is made up.
    found = ["555.123.4567", "555 123 4567", "3782 822463 10005", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "BE68 5390 0754 7034"]
    others = ["3782 822463 10006", "DE88 3704 0044 0532 0130 00", "1.555.123.4567", "5555 123 4567"]
    new = [r.text for r in pseudonymise(documents(spark, [f"see {t} BIC" for t in found + others]), "key").orderBy("doc_id").collect()]
    shape = lambda t: "".join("9" if c.isdigit() else "A" if c.isupper() else c for c in t)
    for old, text in zip(found, new):
        assert old not in text and shape(text) == shape(f"see {old} BIC")
    assert new[len(found) :] == [f"see {t} BIC" for t in others]
    for text in new[3:6]:
        account = text[4:-4].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_dates_of_mixed_layouts_stay_distinct(spark):
    days = [date(2023, 1, 1) + timedelta(days=i) for i in range(1461)]
    texts = sorted({d.strftime(layout) for d in days for layout in ("%d/%m/%Y", "%m/%d/%Y", "%Y-%m-%d")})
    new = [r.text for r in pseudonymise(documents(spark, texts), "key").collect()]
    assert len(set(new)) == len(texts)
    assert sum(a == b for a, b in zip(texts, new)) < 5  # a permutation may leave a few where they are


def test_pseudonyms_are_distinct(spark):
    values = spark.range(3000).select(F.concat(F.lit("10.0."), F.floor(F.col("id") / 250).cast("string"), F.lit("."), (F.col("id") % 250).cast("string")).alias("text"))
    assert pseudonymise(values, "key").distinct().count() == 3000


def test_toxicity_learns_words_and_folds_disguises(spark):
    draw = random.Random(5)
    texts = invented(3, 400)
    toxic = [i % 4 == 0 for i in range(400)]
    texts = [f"{t} {draw.choice(['nastyword', 'vileword'])} x" if bad else t for t, bad in zip(texts, toxic)]
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    model = fit_toxicity(documents(spark, texts), labels.filter("doc_id % 5 <> 0"))
    scores = {r.doc_id: r.score for r in score_toxicity(documents(spark, texts), model).collect()}
    assert sum((scores[i] >= 0.5) == toxic[i] for i in range(0, 400, 5)) >= 78
    assert model.score("a n4styw0rd here") == model.score("a nastyword here") > model.score("a fine word here")
    assert model.score(None) == model.score("") < 0.5
    assert drop_toxic(documents(spark, [None, "", "n4styw0rd"]), model).count() == 2
    assert fit_toxicity(documents(spark, []), labels).weights == {}


def test_exception_phrases_cancel_entries():
    model = ToxicityModel({"scum": 5.0}, ("scum of the pond",))
    assert model.features("scum of the pond") == model.features("some of the pond")
    assert model.features("scum of the town")[0] > 0


def test_quality_tells_shouted_tables_from_prose(spark):
    texts = [t if i % 3 else " | ".join(t.upper().split()) for i, t in enumerate(invented(6, 300))]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    model = fit_quality(documents(spark, texts), labels.filter("doc_id % 4 <> 2"))
    scores = {r.doc_id: r.score for r in score_quality(documents(spark, [*texts, None, ""]), model).collect()}
    held = [i for i in range(2, 300, 4) if len(texts[i].split()) > 3]
    assert sum((scores[i] >= 0.5) == (i % 3 > 0) for i in held) >= 0.95 * len(held)
    assert scores[300] == scores[301] and 0 <= scores[300] <= 1
    assert Counter(score_quality(documents(spark, []), fit_quality(documents(spark, []), labels)).dtypes)["score", "double"] == 1
