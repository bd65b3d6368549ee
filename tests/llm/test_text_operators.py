"""Text operators against brute force on small invented rows."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from math import log10

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from orderlens.llm import hidden_markov, language, mixing, packing, quality, simhash, toxicity

SYLLABLES = "ka lo mi ter un ship vor del ran gu".split()
DOCS = "doc_id long, text string, lang string, source string, length string"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words(random, n):
    return " ".join("".join(random.choice(SYLLABLES, random.integers(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Invented texts with NULLs, empty and very long ones, copies, and a column
    whose name operators also use."""
    random = np.random.default_rng(1)
    texts = [words(random, int(n)) for n in random.integers(1, 300, 40)]
    texts += [None, "", " \t\n", "1234 !!", "Don't stop. Now: <|endoftext|> İstanbul ΣΑΣ x́!'s", words(random, 9000), "x" * 30000]
    texts += [texts[3]] * 5 + [texts[4] + " end"]
    rows = [(i, t, None if i % 9 == 0 else "ab"[i % 2], None if i % 7 == 0 else f"s{i % 4}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def brute_force_bins(sizes, capacity):
    """Fewest bins by trying every place for every item."""
    best = len(sizes)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(sizes):
            best = len(bins)
            return
        for b in sorted(set(bins)):
            if b + sizes[i] <= capacity:
                rest = list(bins)
                rest[rest.index(b)] += sizes[i]
                place(i + 1, rest)
        place(i + 1, [*bins, sizes[i]])

    place(0, [])
    return best


def test_fixed_fillings_never_cost_a_sequence():
    random = np.random.default_rng(0)
    for _ in range(150):
        sizes = sorted(random.integers(1, 21, random.integers(1, 9)).tolist(), reverse=True)
        fixed, rest = packing.fix_dominating(np.bincount(sizes, minlength=21), 20)
        left = np.repeat(np.arange(21), rest).tolist()[::-1]
        assert sum(n for n, _ in fixed) + (brute_force_bins(left, 20) if left else 0) == brute_force_bins(sizes, 20)


def test_plan_packing_places_every_item():
    sizes = Counter(np.random.default_rng(2).integers(1, 101, 5000).tolist())
    plan, placed = packing.plan_packing(sizes, 100), Counter()
    for copies, items in plan:
        assert sum(size * n for size, n in items) <= 100
        for size, n in items:
            placed[size] += copies * n
    assert placed == sizes
    assert packing.plan_packing({}, 100) == []
    with pytest.raises(ValueError, match="101"):
        packing.plan_packing({101: 1}, 100)


def test_packed_sequences_hold_the_tokenizers_ids(spark, odd_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = packing.token_pieces(odd_docs, tokenizer_file(), capacity=256)
    placed = packing.pack(pieces, ["doc_id", "piece"], capacity=256)
    sequences = {row["sequence_id"]: np.frombuffer(row["ids"], "<u4") for row in packing.sequences(placed).collect()}
    found = defaultdict(list)
    for row in placed.orderBy("doc_id", "piece").collect():
        found[row["doc_id"]] += sequences[row["sequence_id"]][row["offset"] : row["offset"] + row["length"]].tolist()
    for row in odd_docs.collect():
        assert found[row["doc_id"]] == [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0]
    assert sum(map(len, sequences.values())) == sum(map(len, found.values()))
    assert max(map(len, sequences.values())) <= 256
    assert packing.pack(pieces.where("false"), ["doc_id"], 256).count() == 0


def shared_by_rounds(sizes, weights, share, cap):
    """Targets by fixing, round after round, the sources above their cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, fixed = share * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        left = total - sum(fixed.values())
        target = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if target[s] > cap * sizes[s]]
        if not above:
            return fixed | target
        fixed |= {s: cap * sizes[s] for s in above}


def test_mix_meets_its_targets_and_repeats_itself(spark, odd_docs):
    mixed = mixing.mix_sources(odd_docs).cache()
    rows = mixed.select("doc_id", "source", "text", "mix.*").collect()
    sizes = defaultdict(int)
    for row in rows:
        assert row["size"] == len((row["text"] or "").encode().split())
        assert 0 <= row["copies"] <= 2
        sizes[row["source"]] += row["size"]
    targets = shared_by_rounds(sizes, (3, 1, 2), 1.5, 2)
    taken = defaultdict(int)
    for row in rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        taken[row["source"]] += row["size"] * row["copies"]
    longest = max(row["size"] for row in rows)
    assert all(abs(taken[s] - targets[s]) <= longest for s in sizes)
    again = mixing.mix_sources(odd_docs.repartition(7)).select("doc_id", "mix.copies")
    assert sorted(again.collect()) == sorted((r["doc_id"], r["copies"]) for r in rows)
    repeated = mixing.repeat_copies(mixed)
    assert repeated.columns == odd_docs.columns
    assert repeated.count() == sum(row["copies"] for row in rows)
    assert mixing.mix_sources(odd_docs.where("false")).count() == 0


def test_mix_prefers_documents_with_more_weight(spark):
    rows = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"), (F.col("id") % 2 * 2 + 1).alias("weight")
    )
    mixed = mixing.mix_sources(rows, weights=(1,), total_share=0.4, max_copies=1, weight_col="weight")
    light, heavy = (r[1] for r in sorted(mixed.groupBy("weight").agg(F.avg("mix.copies")).collect()))
    assert heavy / light == pytest.approx(3, rel=0.2)


def test_mix_passes_over_documents_that_do_not_fit(spark):
    sizes = [300] * 1000 + [200_000]
    docs = spark.createDataFrame([(i, "a " * n, "s") for i, n in enumerate(sizes)], "doc_id long, text string, source string").cache()
    for seed in (11, 12):  # the long document is drawn midway
        mixed = mixing.mix_sources(docs, weights=(1,), total_share=0.5, max_copies=1, seed=seed)
        assert abs(mixed.agg(F.sum(F.col("mix.size") * F.col("mix.copies"))).first()[0] - 250_000) <= 150


def plain_fingerprint(text, shingle=3):
    parts = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(parts[i : i + shingle]), 42) for i in range(max(len(parts) - shingle + 1, min(len(parts), 1)))]
    return sum(1 << bit for bit in range(64) if hashes and 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_plain_counting(odd_docs):
    found = {r["doc_id"]: r["fingerprint"] % 2**64 for r in simhash.fingerprints(odd_docs).collect()}
    assert found == {r["doc_id"]: plain_fingerprint(r["text"] or "") for r in odd_docs.collect()}


def test_near_pairs_find_all_within_two_bits(spark):
    random = np.random.default_rng(3)
    values = set(random.integers(-(2**63), 2**63 - 1, 60).tolist()) | {0, -1}
    for value in list(values)[:20]:
        for flips in (1, 2, 3):
            bits = random.choice(64, flips, replace=False)
            other = value % 2**64
            for bit in bits.tolist():
                other ^= 1 << bit
            values.add(other - 2**64 if other >= 2**63 else other)
    near = {(a, b) for a, b in combinations(sorted(values), 2) if ((a ^ b) % 2**64).bit_count() <= 2}
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for segments in (8, 16):
        assert {tuple(r) for r in simhash.near_pairs(frame, 2, segments).collect()} == near


def test_cells_of_fingerprints_are_never_broadcast(spark):
    pairs = simhash.near_pairs(spark.range(50).select(F.xxhash64("id").alias("fingerprint")))
    pairs.collect()
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_document_of_each_group_stays(odd_docs):
    kept = simhash.keep_one_per_group(odd_docs.unionByName(odd_docs.where("doc_id < 3")))
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(odd_docs).collect()}
    assert groups[3] == groups[47] == groups[51] == 3 and groups[40] == groups[41] == groups[42] == 40
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_texts_without_an_id_of_their_own_stay(spark):
    random = np.random.default_rng(8)
    texts = [words(random, 50) for _ in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (2, texts[4]), (None, texts[4])]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[1], *rows[3:6]])


def test_texts_without_an_id_are_scored(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (None, "c"), (1, "a")], "doc_id long, text string")
    rows = hidden_markov.score_texts(docs, F.lit(True), states=2).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in rows) == [(0, 2), (0, 3), (0, 3), (1, 2)]


def test_base_scores_match_plain_counts(spark, odd_docs):
    training = F.col("doc_id") % 3 != 1
    repeated = odd_docs.unionByName(odd_docs.where("doc_id = 4"))
    rows = hidden_markov.score_texts(repeated, training, states=3).collect()
    texts = [(r["doc_id"], (r["text"] or "").encode().lower().split() + [b""]) for r in repeated.collect()]
    counts = Counter(word for i, text in texts if i % 3 != 1 for word in text)
    total = sum(counts.values())
    plain = {i: sum(log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in text) for i, text in texts}
    assert sorted(r["doc_id"] for r in rows) == sorted(i for i, _ in texts)
    for row in rows:
        text = dict(texts)[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(text), sum(counts[w] > 0 for w in text), total)
        assert row["base_score"] == pytest.approx(plain[row["doc_id"]])
        assert np.isfinite(row["score"]) and row["score"] < 0
    assert hidden_markov.score_texts(odd_docs, F.lit(False)).count() == odd_docs.count()


def test_rare_words_learn_which_state_emits_them(spark, monkeypatch):
    """Two invented topics; words beyond the most frequent ones must tell them apart too."""
    monkeypatch.setattr(hidden_markov, "FREQUENT", 20)
    random = np.random.default_rng(7)
    topics = [[f"{topic}{i}end" for i in range(10)] + [f"{topic}x{i}end" for i in range(60)] for topic in "ab"]
    chance = np.repeat([0.08, 0.2 / 60], [10, 60])
    rows = [(i, " ".join(random.choice(topics[i % 2], 120, p=chance))) for i in range(300)]
    pure, mixed = topics[0][10:] * 2, [word for pair in zip(topics[0][10:], topics[1][10:], strict=True) for word in pair]
    docs = spark.createDataFrame([*rows, (1000, " ".join(pure)), (1001, " ".join(mixed))], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] - r["base_score"] for r in hidden_markov.score_texts(docs, F.col("doc_id") < 1000, states=2).collect()}
    assert scores[1000] > scores[1001] + 20


def test_scores_do_not_depend_on_how_texts_are_divided_into_shards(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(hidden_markov, "FREQUENT", 5)
    found = []
    for shard_words in (hidden_markov.SHARD_WORDS, 2):
        monkeypatch.setattr(hidden_markov, "SHARD_WORDS", shard_words)
        rows = hidden_markov.score_texts(odd_docs, F.col("doc_id") % 3 != 1, states=5).collect()
        found.append(sorted((r["doc_id"], r["n_known"], r["base_score"], r["score"]) for r in rows))
    for whole, divided in zip(*found, strict=True):
        assert divided == pytest.approx(whole, rel=1e-3)


def test_forward_recursion_sums_over_all_state_paths():
    random = np.random.default_rng(4)
    model = hidden_markov._estimate(random.random(3) * 9, random.random((3, 3)) * 9, random.random((5, 3)) * 9, np.full(5, 0.001))
    texts = [random.integers(0, 5, n).astype("<u2") for n in (1, 4, 130, 300)]
    for text, found in zip(texts, hidden_markov.log_likelihoods(model, texts), strict=True):
        state = model.start.astype(float) * model.emits[text[0]]
        likelihood = 0.0
        for symbol in text[1:]:
            likelihood += log10(state.sum())
            state = state / state.sum() @ model.moves.astype(float) * model.emits[symbol]
        assert found == pytest.approx(likelihood + log10(state.sum()), abs=1e-3)


def test_baum_welch_never_lowers_the_likelihood():
    random = np.random.default_rng(5)
    windows = np.where(np.arange(128) // 32 % 2, random.integers(0, 3, (50, 128)), random.integers(3, 6, (50, 128))).astype("<u2")
    corpus = np.full(6, 1e-6)
    scores = [hidden_markov.log_likelihoods(hidden_markov.first_model(windows, corpus, 2, n), list(windows)).sum() for n in (0, 2, 10, 30)]
    assert scores == sorted(scores) and scores[-1] > scores[0] + 100


@pytest.fixture(scope="module")
def labelled(spark):
    """Two invented languages; junk with odd characters; made-up insults, some misspelt."""
    random = np.random.default_rng(6)
    rows = []
    for i in range(600):
        kinds = (SYLLABLES[:5], SYLLABLES[5:])[i % 2]
        text = ["".join(random.choice(kinds, 3)) for _ in range(random.integers(20, 60))]
        if i % 5 == 0:
            text[7] = ["blorfhead", "zwickling"][i % 2]
        if i % 7 == 0:
            text = [word + "$$%" for word in text]
        rows.append((i, " ".join(text), "xy"[i % 2], f"s{i % 3}", "clash", int(i % 7 != 0), int(i % 5 == 0)))
    return spark.createDataFrame(rows, DOCS + ", quality int, toxic int").cache()


ODD = [(1000, None), (1001, ""), (1002, "42 !?"), (1003, "blorfhead"), (1004, "you zwickkling")]


def test_quality_on_held_out_documents(spark, labelled):
    docs = labelled.drop("quality", "toxic")
    model = quality.fit_quality(docs, labelled.where("doc_id < 300").select("doc_id", "quality"))
    scored = quality.score_quality(docs, model, F.col("source"), F.col("lang"))
    assert scored.columns == [*docs.columns, "site_quality"]
    wrong = scored.join(labelled.select("doc_id", "quality"), "doc_id").where("doc_id >= 300 and (site_quality.score >= 0.5) != (quality = 1)")
    assert scored.count() == 600 and wrong.count() <= 6
    odd = spark.createDataFrame([(i, t, None, None, "") for i, t in ODD], DOCS)
    assert all(0 <= r[0] <= 1 for r in quality.score_quality(odd, model, F.col("source"), F.col("lang")).select("site_quality.score").collect())
    empty = quality.fit_quality(docs, labelled.where("false"))
    assert quality.score_quality(docs.where("false"), empty, F.col("source"), F.col("lang")).count() == 0


def test_neighbours_move_the_prior_of_large_sites_only(spark):
    rows = [("good", "a", 0.99)] * 300 + [("bad", "a", 0.05)] * 300 + [("new", "a", 0.05)]
    sites = {r["host"]: r for r in quality.site_priors(spark.createDataFrame(rows, "host string, path string, p double")).collect()}
    assert sites["bad"]["n"] == 300 and sites["new"]["mean"] == pytest.approx(0.52, abs=0.01)
    assert 1 <= sites["bad"]["host_lean"] < 30


def test_language_on_held_out_texts(spark, labelled):
    model = language.fit_languages(labelled.where("doc_id < 300"))
    found = labelled.where("doc_id >= 300").withColumn("found", language.detect_language(F.col("text"), model))
    assert found.where("found.lang != lang or found.rejected").count() == 0
    odd = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("found", language.detect_language(F.col("text"), model))
    assert [r["found"]["lang"] for r in odd.orderBy("doc_id").collect()][:3] == ["und"] * 3
    nothing = language.fit_languages(labelled.where("false"))
    assert labelled.where(language.detect_language(F.col("text"), nothing)["lang"] != "und").count() == 0


def test_toxicity_on_held_out_and_misspelt_texts(spark, labelled):
    model = toxicity.fit_toxicity(labelled, labelled.where("doc_id < 300").select("doc_id", "toxic"))
    scored = labelled.where("doc_id >= 300").withColumn("score", toxicity.toxicity(F.col("text"), model))
    assert scored.where("(score >= 0.5) != (toxic = 1)").count() <= 6
    odd = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("score", toxicity.toxicity(F.col("text"), model))
    scores = [r["score"] for r in odd.orderBy("doc_id").collect()]
    assert scores[:2] == [0, 0] and min(scores[3:]) >= 0.5
    untrained = toxicity.fit_toxicity(labelled, labelled.where("false").select("doc_id", "toxic"))
    assert labelled.where(toxicity.toxicity(F.col("text"), untrained) > 1e-6).count() == 0


def test_folds_follow_the_id_as_text(spark):
    from orderlens.llm.common import id_fold

    folds = spark.range(50).select("id", id_fold(F.col("id"), 5).alias("fold")).collect()
    assert all(r["fold"] == zlib.crc32(str(r["id"]).encode()) % 5 for r in folds)
