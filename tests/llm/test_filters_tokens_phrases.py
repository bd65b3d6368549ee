"""Filter orders, joined token ids and phrases against plain versions. All texts are made up."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlens.llm import bpe, filter_audit, phrases

LABELS = "doc_id int, good int, toxic int"


def odd_documents():
    draw = random.Random(3)
    words = ["one", "Two", "THREE", "four|five", "é", "ÀB", " x"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.choice([0, 5, 99, 100, 130]))) for _ in range(60)]
    texts += ["", None, "AB", "same", "same", " ".join(map(str, range(100))), "é" * 9 + "A", "é" * 8 + "A"] + texts[:20]
    draw.shuffle(texts)
    return [(i, text, draw.choice(["en", "de", None, ""])) for i, text in enumerate(texts)]


def fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    capitals = len(re.findall("[A-Z]", text))
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * capitals > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
    }


def test_every_filter_order_matches_applying_the_filters(spark):
    docs, draw = odd_documents(), random.Random(4)
    labels = {i: (draw.randint(0, 1), draw.randint(0, 1)) for i, _, _ in docs if i % 3}
    failing = {}
    for i, text, _ in docs:
        failing[i] = fails(text or "") | {"E": any((other or "") == (text or "") for _, other, _ in docs[:i])}
    expected, removed_by = {}, Counter()
    for part in {lang or "" for _, _, lang in docs}:
        ids = [i for i, _, lang in docs if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = ids
            for step, name in enumerate(order, 1):
                gone = [i for i in left if failing[i][name]]
                left = [i for i in left if not failing[i][name]]
                removed_by[part, name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(failing[i][name] for i in ids) - len(gone),
                    sum(failing[i][name] and sum(failing[i].values()) == 1 for i in ids),
                    sum(labels.get(i, (0, 0))[0] for i in gone), sum(labels.get(i, (0, 0))[1] for i in gone),
                ]
    table = spark.createDataFrame(docs, "doc_id int, text string, part string").repartition(5)
    counts = filter_audit.failed_filters(table, spark.createDataFrame([(i, *x) for i, x in labels.items()], LABELS))
    found = filter_audit.audit(counts).collect()
    assert {(r["part"], r["filter_order"], r["step"]): [*r[3:9]] for r in found} == expected
    assert all(r["shapley"] == removed_by[r["part"], r["filter_order"][r["step"] - 1]] for r in found)
    assert len(found) == len(expected)


def test_of_repeated_rows_and_rows_without_id_one_is_no_copy(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", "x"), (None, "b", "x"), (None, "b", "x")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id int, text string, part string, docs string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], LABELS)
    first = filter_audit.audit(filter_audit.failed_filters(docs, labels)).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r["kept"], r["removed"], r["good_lost"]) for r in first] == [(2, 3, 1)]
    assert filter_audit.audit(filter_audit.failed_filters(docs.limit(0), labels)).count() == 0


PIECES = ["a", "the ", "'s", "'re", "'", " ", "\n", "é", "é", "́", "İ", "1", "23", "!", "...", "漢字", "가", "ᆨ", "aaaa",
          "thththth", "<|endoftext|>", "<|ENDoftext|>", "<|end", "oftext|>", "\U0001f642", "hello", "ing"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_joined_ids_equal_those_of_the_whole_text(name):
    tokenizer = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")
    draw = random.Random(1)
    texts = ["".join(draw.choices(draw.sample(PIECES, draw.choice([2, 5, 20])), k=draw.choice([1, 50, 600]))) for _ in range(150)]
    texts += ["", "a" * 3001, "漢" * 1000, "th" * 1500]
    library = Tokenizer.from_str(tokenizer)
    whole = [library.encode(text, add_special_tokens=False).ids for text in texts]
    for longest_part in (11, 170, 400, 1 << 30):
        joined = bpe.TreeEncoder(tokenizer, longest_part).encode(texts)
        assert all(np.array_equal(a, b) for a, b in zip(joined, whole, strict=True))


def test_texts_encode_and_decode_like_the_library(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    texts = ["Hello there, it's 12 o'clock", None, "", "word " * 3000 + "end", "word " * 3000 + "end", "x<|endoftext|>y"]
    docs = spark.createDataFrame([(i // 2, t, b"clash") for i, t in enumerate(texts)], "doc_id int, text string, ids binary")
    rows = bpe.encode_texts(docs.coalesce(1), file, longest_part=500).collect()
    assert [r["doc_id"] for r in rows] == [0, 0, 1, 1, 2, 2]
    for row, text in zip(rows, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(docs.limit(0), file).count() == 0


def plain_collocations(rows, least, most, covered):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            inside = any(
                len(q) > len(p) and 100 * b >= covered * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
                for q, b in candidates.items()
            )
            if not inside:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        words = sum(n for p, n in f.items() if len(p) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words, -score))
    return sorted(result)


@pytest.mark.parametrize("together", [50, phrases.COUNTED_TOGETHER])
def test_phrases_match_counting_them_plainly(spark, monkeypatch, together):
    monkeypatch.setattr(phrases, "COUNTED_TOGETHER", together)
    draw = random.Random(7)
    words = ["new", "New", "york", "city", "a", "b", "é", "x y", "ÄÖ", ".", "\n", ",", "\t", "once"]
    rows = [(" ".join(draw.choices(words, k=draw.choice([0, 4, 80]))), draw.choice(["en", "de", None])) for _ in range(80)]
    rows += [("Same phrase again here. " * 9, "en")] * 2 + [(None, "fr"), ("", "en"), ("lonely " * 40, "es")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, word int").repartition(6)
    found = phrases.collocations(docs, least=4, most=25, covered=80).collect()
    expected = plain_collocations(rows, 4, 25, 80)
    assert expected and sorted(tuple(r) for r in found) == expected
    assert phrases.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("words,bits,quotient", [(2, 4, 4), (3, 17, 8), (4, 16, 8), (4, 25, 11), (4, 31, 8)])
def test_phrases_are_read_back_from_the_filter(words, bits, quotient):
    stored = phrases.Filter(words, bits, quotient)
    ids = np.random.default_rng(0).integers(1, 1 << bits, (500, words), dtype=np.int64).astype(np.int32)
    quotients, upper, lower = stored.split(list(ids.T))
    assert quotients.max() < 1 << quotient
    for row in range(500):
        high, low = stored.unpack(stored.pack(upper[row : row + 1], lower[row : row + 1]).tobytes())
        assert stored.join(int(quotients[row]), high, low).tolist() == [ids[row].tolist()]
