"""Weighed quality rules, on texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np

from tidemark.llm.quality_rules import MEASURES, estimate_trust, fit_rules, judge, measure_texts

SCHEMA = "doc_id bigint, text string, kept string, n_words string"
WORDS = "time when people were asked about the weather they said nothing of interest until their dinner was ready".split()


def _plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_measures_match_a_plain_count(spark):
    draws = random.Random(8)
    texts = ["".join(draws.choice(["a", "b", "É", "𝄞", " ", "\n", "\t", "\x0b", "#", "|", "\xa0", "\x00"]) for _ in range(draws.randrange(120)))
             for _ in range(300)]
    texts += [None, "", " \n ", "a b a b a b a b a b a b", "x\nx\n x\nx", "A a A a", " ".join(draws.choices(WORDS, k=60_000)), "y" * 100_000]
    frame = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], SCHEMA)
    for r in measure_texts(frame).collect():
        assert tuple(r[m] for m in MEASURES[:5]) == _plain_measures(r.text) and r.kept == "own"


def _prose(draws, n):
    return " ".join(draws.choice(WORDS) + draws.choice(["", "", "", ",", "."]) for _ in range(n))


def test_faulty_texts_go_and_plain_ones_stay(spark):
    draws = random.Random(9)
    plain = [_prose(draws, draws.randrange(40, 90)) for _ in range(400)]
    plain += ["今天天气很好我们去公园散步" + f" {i} 他们说 晚饭 准备 好了 没有 人 知道 为什么 这样 做" for i in range(5)]
    faulty = [" ".join(w + "###" for w in _prose(draws, 60).split()) for _ in range(20)]
    faulty += [" ".join(w.upper() + "!!" for w in _prose(draws, 60).split()) for _ in range(20)]
    base = [None, "", "too short", "the very same words come again " * 20]
    rows = [(i, t, None, None) for i, t in enumerate(plain + faulty + base)]
    measured = measure_texts(spark.createDataFrame(rows, SCHEMA), ["doc_id"])
    out = {r.doc_id: r for r in judge(measured, fit_rules(measured)).collect()}
    kept = [out[i].kept for i in range(len(rows))]
    assert np.mean(kept[:len(plain)]) > 0.99 and not any(kept[len(plain):])
    assert [i for i in out if out[i].base_failed] == list(range(len(plain) + len(faulty), len(rows)))


def test_a_clean_corpus_stays_whole(spark):
    draws = random.Random(10)
    measured = measure_texts(spark.createDataFrame([(i, _prose(draws, 80), None, None) for i in range(200)], SCHEMA))
    assert judge(measured, fit_rules(measured)).where("kept").count() == 200
    assert judge(measured.limit(0), fit_rules(measured.limit(0))).count() == 0


def test_error_rates_are_found_again():
    """Votes drawn with known error rates; a rule that votes by chance counts for nothing."""
    draws = np.random.default_rng(2)
    good = draws.random(20_000) < 0.8
    errs = np.array([[0.05, 0.02, 0.1, 0.3], [0.7, 0.6, 0.8, 0.3]])
    votes = np.where(draws.random((20_000, 4)) < np.where(good[:, None], errs[0], errs[1]), -1, 1)
    kinds, where, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = estimate_trust(kinds, counts.astype(float))
    assert np.allclose(found.errs, errs, atol=0.05) and abs(found.good - 0.8) < 0.03
    assert np.mean((found.odds(kinds)[where.ravel()] >= 0) == good) > 0.93
