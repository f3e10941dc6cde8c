"""Domain scores against counting and adding up in plain Python, over made-up texts."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from docshift.llm import domain_scores
from docshift.llm.domain_scores import PAIR_WEIGHT, score_domain


def plain_losses(docs, target):
    """doc -> (tokens, target loss, background loss), both per token."""
    texts = [(i, (text or "").lower().split()) for i, text in docs]
    every_word, every_pair = (Counter(x for _, t in texts for x in f(t)) for f in (list, pairwise))
    losses = {}
    for name, chosen in (("target", [t for i, t in texts if i in target]), ("background", [t for _, t in texts])):
        words, pairs = Counter(w for t in chosen for w in t), Counter(p for t in chosen for p in pairwise(t))
        common = [w for w, n in every_word.items() if n >= 2]
        size = sum(words.values()) + len(common) + 1
        rare = sum(n for w, n in words.items() if every_word[w] < 2)

        def loss(before, w):
            alone = ((words[w] if every_word[w] >= 2 else rare) + 1) / size
            if every_word[before] < 2 or not words[before]:
                return -math.log(alone)
            after = pairs[before, w] / words[before] if every_pair[before, w] >= 2 else 0
            return -math.log((1 - PAIR_WEIGHT) * alone + PAIR_WEIGHT * after)

        losses[name] = [sum(map(loss, [None, *t], t)) / len(t) if t else None for _, t in texts]
    return {i: (len(t), a, b) for (i, t), a, b in zip(texts, losses["target"], losses["background"])}


@pytest.mark.parametrize("held", [2_000_000, 20, 0])
def test_scores_equal_plain_counting(spark, monkeypatch, held):
    monkeypatch.setattr(domain_scores, "HELD", held)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(rng.choices(words, [1 / (k + 1) for k in range(60)], k=rng.randrange(1, 40)))) for i in range(80)]
    docs += [(100, None), (101, ""), (102, "once"), (103, docs[3][1]), (104, "W1 w1\tW1 " * 500)]
    target = {i for i, _ in docs if i % 4 == 0}
    found = score_domain(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                         spark.createDataFrame([(i,) for i in target], "doc_id long")).collect()
    want = plain_losses(docs, target)
    assert len(found) == len(docs)
    for r in found:
        n, in_target, in_all = want[r.doc_id]
        assert r.n_tokens == n
        if n:
            assert (r.target_loss, r.background_loss) == pytest.approx((in_target, in_all), abs=1e-5)
        else:
            assert r.target_loss is None and r.background_loss is None and r.difference is None


@pytest.mark.parametrize("numbered", [200_000, 7])
def test_pairs_of_frequent_words_need_no_shuffled_table(spark, monkeypatch, numbered):
    """Counts of the numbered words come from memory; those of the others from the table of words."""
    monkeypatch.setattr(domain_scores, "NUMBERED", numbered)
    if numbered > 7:  # then every word has a number, and the table may as well be empty
        monkeypatch.setattr(domain_scores, "sized", lambda rows: rows.limit(0) if "word" in rows.columns else rows)
    rng = random.Random(6)
    docs = [(i, " ".join(rng.choices("abcdefghijklmnop", range(1, 17), k=30))) for i in range(40)]
    found = score_domain(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame([(i,) for i in range(9)], "doc_id long")).collect()
    want = plain_losses(docs, set(range(9)))
    assert {r.doc_id: r.n_tokens for r in found} == {i: 30 for i, _ in docs}
    for r in found:
        assert (r.target_loss, r.background_loss) == pytest.approx(want[r.doc_id][1:], abs=1e-5)
