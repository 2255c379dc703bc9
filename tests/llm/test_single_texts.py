"""Results of a text depend on that text alone, and hold for any letters and lengths.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
import unicodedata

import numpy as np
import pyarrow as pa
import pytest

from aerolap.llm import languages, packing, personal_data, phrases, toxicity

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghijé漢-.", k=rng.randint(1, 8))) for _ in range(300)]
    out = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(120)] + ["", None, "a", "éé", "!?"]
    out = out + [out[k] for k in range(0, 120, 3)]
    rng.shuffle(out)
    return out


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def alone_and_together(function, texts):
    together = function(pa.array(texts, pa.string()))
    backwards = function(pa.array(texts[::-1], pa.string()))[::-1]
    for text, a, b in zip(texts, together, backwards):
        own = function(pa.array([text], pa.string()))[0]
        assert np.array_equal(own, a) and np.array_equal(own, b), text


def test_fingerprints(texts):
    alone_and_together(phrases.fingerprints, texts)


def test_toxicity(texts):
    rng = np.random.default_rng(1)
    model = toxicity.ToxicityModel(rng.normal(size=toxicity.SEQUENCES).astype(np.float32), 1.0, 0.0)
    alone_and_together(model.probabilities, texts)


def test_languages(texts):
    weights = np.random.default_rng(2).normal(size=(languages.BUCKETS, 2)).astype(np.float32)
    alone_and_together(lambda t: list(languages.LanguageModel(["aa", "bb"], weights).proportions(t).round(5)), texts)


def test_a_short_passage_leaves_names_in_a_long_text():
    rng = random.Random(12)

    def passage(words):
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(words))

    shared = passage(60)
    one, other = phrases.fingerprints(pa.array([f"{passage(9000)} {shared} {passage(9000)}", f"{passage(500)} {shared}"]))
    assert len(np.intersect1d(one, other)) > 0


def test_spaced_insults():
    """``zorkwump`` stands for an insult."""
    rng = random.Random(13)
    clean = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(30)) for _ in range(160)]
    toxic = [t + " zorkwump" if i % 4 == 0 else t for i, t in enumerate(clean)]
    model = toxicity.train(pa.array(toxic), np.array([int(i % 4 == 0) for i in range(160)]))
    spaced = ["z-o-r-k-w-u-m-p", "z--o--r--k--w--u--m--p", "z·o·r·k·w·u·m·p", "z o…r k w u m p"]
    assert (model.probabilities(pa.array([f"{clean[1]} {s} {clean[2]}" for s in spaced])) > 0.5).all()
    assert model.probabilities(pa.array([clean[3]]))[0] < 0.5


def test_token_ids_of_every_letter_before_punctuation(tokenizer_file):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer_file).encode
    letters = [c for c in map(chr, range(0xA1, 0x2000)) if unicodedata.category(c)[0] in "LMN"]
    texts = ["TÜRKİYE'Yİ, ŞEHRİ.", "<|endoftext|> A,b", "ΟΔΟΣ."] + [f"A{c}, {c}' b{c}b's {c}x{c}-T. x{c}'d" for c in letters]
    ids, counts = packing.WordTokenizer(tokenizer_file).ids(pa.array(texts))
    for text, end, n in zip(texts, np.cumsum(counts), counts):
        assert ids[end - n:end].tolist() == encode(text, add_special_tokens=False).ids, text


def test_exchange_between_any_two_sequences():
    assert len(packing.pack_lengths([6, 4, 4, 4, 3, 3], 12)) == 2
    rng, saved = random.Random(14), 0
    for _ in range(500):
        size = rng.choice([12, 40, 100])
        lengths = [rng.randint(1, size) for _ in range(rng.randint(1, 60))]
        bins = packing.pack_lengths(lengths, size)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in b) <= size for b in bins)
        saved += len(packing._best_fit(np.array(lengths), size)[1]) - len(bins)
    assert saved > 0 and packing.pack_lengths([], 12) == []


def test_patterns_equal_plain_search():
    rng = random.Random(15)
    for _ in range(30_000):
        text = "".join(rng.choices("a14.@-+ _", k=rng.randint(0, 40)))
        want = [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text)
                if personal_data._holds(kind, m.group())]
        assert personal_data.pattern_spans(text)[0] == want, text


@pytest.mark.parametrize("text", ["1" * 10**6, "a" * 10**6 + "@" + "a" * 10**6, "a@" * 300_000, "+1 " * 300_000])
def test_patterns_take_time_in_proportion_to_the_text(text):
    begun = time.process_time()
    assert personal_data.pattern_spans(text)[0] == []
    assert time.process_time() - begun < 5  # a search that grows with the square takes hours


def test_finder_warns_when_there_is_nothing_to_learn():
    with pytest.warns(UserWarning, match="only the patterns"):
        assert personal_data.train(["version 2.0", "nothing"]).tagger is None
