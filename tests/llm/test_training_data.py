"""Training-data operators against brute force, round trips and held-out texts.

All texts, names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aerolap.llm import (conversations, language_model, languages, mixing, neighbours, packing, personal_data, phrases,
                         simhash, toxicity)
from aerolap.llm.components import connected_components

DOCS = "doc_id bigint, text string, source string"


def sentence(rng: random.Random, words: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with copies, near copies, a hot source, NULLs, empty texts and a repeated row."""
    rng = random.Random(1)
    base = sentence(rng, 300)
    rows = [(i, sentence(rng, rng.randint(1, 80)), f"s{i % 3}") for i in range(60)]
    rows += [(100 + i, base, "hot") for i in range(20)]
    rows += [(200 + i, base + f" end{i}", "hot") for i in range(20)]
    rows += [(300, None, None), (301, "", None), (302, " \n", "s1"), (None, "lost words here", "s1"),
             (303, "x" * 50_000, "s2"), (0, rows[0][1], "s0")]
    return spark.createDataFrame(rows, DOCS).cache()


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("most", [2, 4096])
def test_near_pairs_connect_like_comparing_all(spark, most):
    rng = np.random.default_rng(2)
    values = [int(v) for v in rng.integers(-2**63, 2**63, 60)]
    for v in values[:6]:  # clusters whose members drift apart bit by bit
        for _ in range(12):
            v ^= (1 << int(rng.integers(0, 62))) | (1 << int(rng.integers(0, 62)))
            values.append(v)
    values = list(dict.fromkeys(values))
    root = {v: v for v in values}

    def find(v):
        return v if root[v] == v else find(root[v])

    for a in values:
        for b in values:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                root[find(a)] = find(b)
    want = {frozenset(v for v in values if find(v) == r) for r in map(find, values)}
    links = simhash.near_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), 4, 7, most)
    groups: dict[int, set] = {}
    for r in connected_components(links).collect():
        groups.setdefault(r.root, set()).add(r.node)
    assert {g for g in want if len(g) > 1} == {frozenset(g) for g in groups.values()}


def test_near_duplicate_groups(docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    group = {r.doc_id: r.component_id for r in rows}
    assert {group[i] for i in [*range(100, 120), *range(200, 220)]} == {100}
    assert group[300] == group[301] == group[302] == 300 and group[5] == 5
    kept = simhash.keep_first(docs.withColumn("id", F.lit(1)).withColumn("own", F.lit(2)))
    assert kept.columns == ["doc_id", "text", "source", "id", "own"]
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) == len(set(group.values()) | {None})


def test_one_text_without_a_word_stays(spark, docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert [r.doc_id for r in kept.where("coalesce(trim(text), '') in ('', '\\n')").collect()] == [300]


def test_fingerprint_of_few_words():
    import xxhash

    for text, shingle in (("One TWO", "one two"), ("a", "a")):
        assert simhash.text_fingerprint(text) % 2**64 == xxhash.xxh64_intdigest(shingle, 42)
    assert simhash.text_fingerprint(None) == simhash.text_fingerprint(" \t") == 0


def test_cycle_keeps_every_source_within_a_block(spark):
    shares = {"a": 7, "b": 4, None: 2, "c": 1}
    rows = sorted((r.slot, r.source, r.turn) for r in mixing.cycle(
        spark.createDataFrame(list(shares.items()), "source string, share int")).collect())
    assert [r[0] for r in rows] == list(range(14))
    for source, share in shares.items():
        assert sum(r[1] == source for r in rows) == share
        for now in range(15):
            assert abs(sum(r[1] == source for r in rows[:now]) - now * share / 14) < 1


def test_mix_places_every_document(docs):
    size = F.length("text")
    placed = mixing.mix(docs.withColumn("slot", F.lit("own")), mixing.tempered_shares(docs, size), size, 500)
    rows = placed.select("document.*", "block", placed["slot"].alias("at"), "place").collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    assert all(r.slot == "own" for r in rows)
    assert len({(r.source, r.block) for r in rows}) == len({r["at"] for r in rows})
    with pytest.raises(ValueError, match="no share"):
        mixing.mix(docs, mixing.tempered_shares(docs.where("source = 'hot'"), size), size)


def test_conversations_keep_the_longest_snapshot(spark):
    said = [("user", "hello"), ("assistant", "hi"), ("user", "bye")]
    rows = [(c, t, *said[t]) for c, n in ((1, 1), (2, 3), (3, 2), (4, 3)) for t in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, None, None), (2, 0, *said[0]), (None, 0, "user", "x"), (6, None, "user", "late"), (6, 1, "user", "hi")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: (r.turns, r.text) for r in conversations.render_conversations(table, "[{role}:{text}]").collect()}
    assert got == {2: (3, "[user:hello][assistant:hi][user:bye]"), 5: (2, "[user:hi][:]"), 6: (2, "[user:hi][user:late]")}
    assert conversations.render_conversations(table.limit(0)).count() == 0


def test_word_scores_match_plain_counting(docs):
    training = docs.where(F.coalesce(F.col("doc_id") % 3, F.lit(0)) != 1)

    def words(text):
        return [w for w in re.split("[\x20\x09-\x0D]+", (text or "").lower()) if w] + [None]

    counts = Counter(w for r in training.collect() for w in words(r.text))
    total = sum(counts.values())
    want = Counter()
    for r in docs.collect():
        own = words(r.text)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        want[r.doc_id, len(own), sum(counts[w] > 0 for w in own), total, round(base, 6)] += 1
    for most_words in (5, 10_000):
        got = language_model.score_documents(docs, training, most_words=most_words).collect()
        assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
        assert all(r.score < 0 for r in got)


def byte_sequences(texts):
    return language_model._grams(*language_model.padded_bytes(pa.array(texts, pa.string()), language_model.PAD))


def test_byte_model_is_a_distribution(spark):
    codes, begin = byte_sequences(["abracadabra", "abc", ""])
    assert begin.tolist() == [0, 12, 16]
    counts = spark.createDataFrame([(int(c), n) for c, n in Counter(codes.tolist()).items()], "key bigint, n bigint")
    tables = language_model.context_tables(counts)
    contexts = {(c >> 8) for c in codes.tolist()} | {int.from_bytes(b"zzabr"), int.from_bytes(b"zzzzz")}
    asked = spark.createDataFrame([((c << 8) + b,) for c in contexts for b in range(256)], "key bigint")
    totals = (language_model.sequence_probabilities(asked, tables).groupBy(F.shiftright("key", 8))
              .agg(F.sum(F.pow(F.lit(10.0), "value")).alias("p"), F.count("*").alias("n")).collect())
    assert len(totals) == len(contexts) and all(r.n == 256 and r.p == pytest.approx(1, abs=1e-6) for r in totals)


def test_byte_scores_use_every_sequence(docs):
    training = docs.where(F.coalesce(F.col("doc_id") % 3, F.lit(0)) != 1)
    counts = {6: Counter(byte_sequences([r.text for r in training.collect()])[0].tolist())}
    for k in range(5, 0, -1):
        counts[k] = Counter(c % 256 ** k for c in counts[k + 1])
    after: dict[tuple, dict] = {}
    for k in counts:
        for c, n in counts[k].items():
            after.setdefault((k, c >> 8), {})[c & 255] = n

    def probability(code, k=6):
        if k == 1:
            return (counts[1][code] + 1) / (sum(counts[1].values()) + 256)
        following = after.get((k, code >> 8))
        if following and code & 255 in following:
            return (following[code & 255] - 0.5) / sum(following.values())
        shorter = probability(code % 256 ** (k - 1), k - 1)
        if not following:
            return shorter
        if (k, code >> 8) not in escapes:
            seen = sum(probability(((code >> 8 << 8) + b) % 256 ** (k - 1), k - 1) for b in following)
            escapes[k, code >> 8] = len(following) / 2 / sum(following.values()) / (1 - seen)
        return shorter * escapes[k, code >> 8]

    escapes: dict[tuple, float] = {}
    want = sorted(sum(math.log10(probability(c)) for c in byte_sequences([r.text])[0].tolist()) for r in docs.collect())
    for most in (5, 1_000_000):
        got = sorted(r.score for r in language_model.score_documents(docs, training, most_sequences=most).collect())
        assert got == pytest.approx(want, rel=1e-5)


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = Tokenizer.from_file(file).encode
    rows = packing.pack(docs, file, size=100, share=50).collect()
    got = Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows)
    want = Counter()
    for d in docs.collect():
        ids = encode(d.text or "", add_special_tokens=False).ids + [0]
        for i, s in enumerate(range(0, len(ids), 100)):
            want[d.doc_id, i, s, len(ids[s:s + 100]), zlib.crc32(np.array(ids[s:s + 100], "<u4").tobytes())] += 1
    assert got == want
    bins: dict[int, list] = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in bins.values():
        places.sort()
        assert all(o == sum(n for _, n in places[:i]) for i, (o, _) in enumerate(places))
        assert sum(n for _, n in places) <= 100


def test_sequences_follow_the_written_order(spark, scratch_dir):
    ids = random.Random(9).sample(range(1000), 24)
    rows = spark.createDataFrame([(at, i, "a " * 1500) for at, i in enumerate(ids)], "at int, doc_id bigint, text string")
    rows.repartitionByRange(3, "at").sortWithinPartitions("at").drop("at").write.parquet(f"{scratch_dir}/mixed")
    packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{scratch_dir}/mixed"), "")
    assert [r.doc_id for r in packed.orderBy("sequence_id").collect()] == ids


def test_local_search_fills_bins():
    rng = random.Random(3)
    lengths = [rng.randint(1, 60) for _ in range(400)]
    bins = packing.pack_lengths(lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(400))
    assert all(sum(lengths[i] for i in b) <= 100 for b in bins) and len(bins) <= -(-sum(lengths) // 100) + 1


@pytest.mark.parametrize("per_task", [7, 1000])
def test_edited_texts_follow_descending_ids(docs, per_task):
    rows = phrases.compare_with_next(docs, per_task).collect()
    order = sorted(docs.collect(), key=lambda d: (d.doc_id is not None, d.doc_id or 0, d.text or ""), reverse=True)
    want = Counter()
    for i, d in enumerate(order):
        text, following = d.text or "", order[(i + 1) % len(order)].text or ""
        n = len(text) // 3
        want[d.doc_id, len(text), hashlib.sha256((text[:len(text) - n] + following[:n]).encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in rows) == want
    near = {r.doc_id: r for r in rows}
    # Two thirds of a copy stay; the rest becomes its own beginning once more.
    assert near[110].near_next == 1 and 0.5 < near[110].near_edited < 0.8 and near[210].near_next > 0.8
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)


def test_equal_passages_share_phrases():
    rng = random.Random(4)
    passage = sentence(rng, 400)
    one, other, none = phrases.fingerprints(pa.array([passage, "zz " + passage, sentence(rng, 400, "klmnop")]))
    assert phrases.likeness(one, other) > 0.9 and phrases.likeness(one, none) < 0.1


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.standard_normal(8)]) for i in range(300)]
    rows += [(1000 + i, [1.0] * 8) for i in range(50)]  # one common vector
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8), (2004, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got: dict[int, list] = {}
    for r in neighbours.nearest(table.where("vec_id % 25 = 0"), table).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = np.array([v for _, v in rows], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    ids, right = np.array([i for i, _ in rows]), 0
    for q in got:
        score = (unit * unit[ids == q]).sum(1).round(12)
        score[ids == q] = -2
        right += len(set(got[q]) & set(ids[np.lexsort((ids, -score))[:5]].tolist()))
    assert set(got) == {i for i, _ in rows if i % 25 == 0} and right >= 0.9 * 5 * len(got)
    assert got[1000] == [1001, 1002, 1003, 1004, 1005]


def test_a_search_looks_at_a_small_part_of_a_large_shard():
    looked_at = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            looked_at.append(np.size(at))
            return np.asarray(self)[at]

    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(300, 32))[rng.integers(0, 300, 12_000)] + 0.6 * rng.normal(size=(12_000, 32))).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    built = neighbours.SmallWorldGraph.build(vectors)
    graph = neighbours.SmallWorldGraph(vectors.view(Counted), built.links, built.entry)
    right = 0
    for query in vectors[:200]:
        right += len(set(graph.search(query, 32)[:6].tolist()) & set(np.argsort(-(vectors @ query))[:6].tolist()))
    assert right >= 0.9 * 6 * 200 and sum(looked_at) / 200 < 0.1 * len(vectors)


def test_personal_data_patterns_and_tagger():
    text = "write a.b@mail.example or +1 (425) 555-0100, card 4111 1111 1111 1111, at 10.0.0.1 not 999.1.1.1"
    good, failed = personal_data.pattern_spans(text)
    assert [(k, text[a:b]) for k, a, b in good] == [
        ("email", "a.b@mail.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (425) 555-0100")]
    assert "999.1.1.1" in [text[a:b] for a, b in failed]
    rng, texts = random.Random(6), []
    for i in range(150):
        card = "".join(rng.choice("0123456789") for _ in range(15))
        card += next(d for d in "0123456789" if personal_data._luhn(card + d))
        texts.append(f"{sentence(rng, 20)} {card} {sentence(rng, 9)} version 2.0 {sentence(rng, 9)} x{i}@mail.example {sentence(rng, 20)}")
    finder = personal_data.train(texts, steps=120)
    mistyped = f"{sentence(rng, 15)} 4111111111111112 {sentence(rng, 15)}"
    spans = finder.find([mistyped, sentence(rng, 50) + " version 2.0 " + sentence(rng, 30)])
    assert [(k, mistyped[a:b], l) for k, a, b, l in spans[0]] == [("card", "4111111111111112", True)] and spans[1] == []
    assert "<card>" in personal_data.replace_spans(mistyped, spans[0])


def test_toxicity_finds_spaced_insults():
    rng, texts, toxic = random.Random(7), [], []
    for i in range(200):  # "zorkwump" stands for an insult
        words = sentence(rng, 40).split()
        if i % 4 == 0:
            words.insert(rng.randrange(40), "zorkwump")
        texts.append(" ".join(words))
        toxic.append(int(i % 4 == 0))
    model = toxicity.train(pa.array(texts), np.array(toxic))
    clean = sentence(rng, 60)
    score = model.probabilities(pa.array([clean, clean + " zorkwump", clean + " zor-kwump", "", None]))
    assert score[0] < 0.5 < min(score[1], score[2]) and score[3] == score[4] < 0.5
    assert toxicity.train(pa.array(["a"]), np.array([0])).probabilities(pa.array(["a"]))[0] < 0.5


def test_languages_of_mixed_texts(spark):
    rng = random.Random(8)
    rows = [(sentence(rng, 50, letters), lang) for letters, lang in (("abcdef", "aa"), ("uvwxyz", "zz")) for _ in range(20)]
    model = languages.fit(spark.createDataFrame(rows + [("abc", None), (None, "aa")], "text string, lang string"))
    texts = [sentence(rng, 40, "abcdef") + " " + sentence(rng, 15, "uvwxyz"), sentence(rng, 5, "uvwxyz"), "123 !", "", None]
    got = [r.p for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
           .select("i", model.predict(F.col("text")).alias("p")).orderBy("i").collect()]
    assert [p.lang_pred for p in got] == ["aa", "zz", "und", "und", "und"] and 0.6 < got[0].score < 0.85
    nothing = languages.LanguageModel([], np.zeros((languages.BUCKETS, 0), np.float32))
    assert nothing.proportions(pa.array(["a"])).shape == (1, 0)
