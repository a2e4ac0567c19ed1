"""Trees, language profiles and benchmark windows against plain versions, on random rows made up here."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.llm import boosting, decontamination, language


def test_tree_walk_equals_a_plain_one():
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(500, 3))
    trees = boosting.fit(rows, (rows[:, 0] * rows[:, 1] > 0).astype(int), trees=5)
    for row, score in zip(rows, trees.score(rows)):
        margin = trees.prior
        for node in trees.roots:
            while trees.left[node] != node:
                node = (trees.left if row[trees.feature[node]] <= trees.threshold[node] else trees.right)[node]
            margin += trees.value[node]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_first_split_is_the_best_of_all():
    draw = np.random.default_rng(2)
    for _ in range(10):
        rows = draw.integers(0, 4, size=(300, 4)).astype(float)
        labels = (rows[:, draw.integers(4)] + draw.normal(size=300) > 2).astype(int)
        trees = boosting.fit(rows, labels, trees=1, depth=1)
        p = (labels.sum() + 1) / (len(labels) + 2)

        def gain(feature, threshold):
            sides = rows[:, feature] <= threshold
            return sum((p - labels[s]).sum() ** 2 / (p * (1 - p) * s.sum() + 1) for s in (sides, ~sides))

        best = max(gain(f, t) for f in range(4) for t in range(3))
        root = trees.roots[0]
        assert gain(trees.feature[root], trees.threshold[root]) == pytest.approx(best)


def _profile(texts):
    counts = Counter()
    for text in texts:
        text = "\0" + "".join(c if c.isalpha() else "\0" for c in text.lower()) + "\0"
        for i in range(1, len(text) - 1):
            counts.update([text[i]] * (text[i] != "\0") + [text[i - 1:i + 1]] * (text[i - 1:i + 1] != "\0\0"))
            counts.update([text[i - 1:i + 2]] * (text[i] != "\0"))
    return sorted(counts, key=lambda g: (-counts[g], len(g), g))[:language.PROFILE_SIZE]


def test_languages_equal_plain_distances(spark):
    draw = random.Random(3)
    letters = {"aa": "aeinrst", "bb": "aeioklm", "cc": "aéinuvz"}
    rows = [(i, " ".join("".join(draw.choices(letters[lang], k=draw.randint(1, 7))) for _ in range(draw.randint(1, 30))).capitalize(), lang)
            for i, lang in enumerate(draw.choices(sorted(letters), [6, 1, 1], k=120))]
    rows += [(200, None, "aa"), (201, "", "bb"), (202, "12 - 3", "cc"), (203, "aie", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learnt = [r for r in rows if r[1] is not None and r[2] and zlib.crc32(str(r[0]).encode()) % 4 != 2]
    profiles = {lang: _profile(t for _, t, own in learnt if own == lang) for lang in sorted(letters)}
    size = language.PROFILE_SIZE
    for found in language.identify(docs, language.learn_profiles(docs)).collect():
        own = _profile([next(t for i, t, _ in rows if i == found.doc_id) or ""])
        far = {lang: sum(abs(p.index(g) - i) if g in p else size for i, g in enumerate(own)) for lang, p in profiles.items()}
        best = min(far, key=far.get)
        expected = (best, 1 - far[best] / (size * len(own))) if own else (language.UNKNOWN, 0.0)
        assert (found.lang_pred, found.score) == (expected[0], pytest.approx(expected[1])), found.doc_id


def test_profile_sample_is_the_smallest_hashes(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("text"),
                                   F.when(F.col("id") % 5 == 0, "bb").otherwise("aa").alias("lang"))
    usable = docs.where(~language.held_out()).select("doc_id", "lang", F.xxhash64("doc_id").alias("place")).collect()
    first = [r.doc_id for lang in ("aa", "bb") for r in sorted((r for r in usable if r.lang == lang), key=lambda r: r.place)[:7]]
    sampled, chosen = language.learn_profiles(docs, sample=7), language.learn_profiles(docs.where(F.col("doc_id").isin(first)))
    assert {k: v.tolist() for k, v in sampled.items()} == {k: v.tolist() for k, v in chosen.items()}


@pytest.mark.parametrize("block", [25, 1_000_000])
def test_contamination_equals_a_plain_search(spark, block):
    draw = random.Random(4)

    def text(longest):
        return "".join(draw.choice(["one", "Two", "TWO", "3", "é"]) + draw.choice([" ", ", ", "\n"]) for _ in range(draw.randint(0, longest)))

    docs = [(i, text(40)) for i in range(60)] + [(60, None), (61, ""), (62, text(20_000))]
    items = [(i, text(8)) for i in range(12)] + [(12, None), (13, "two"), (14, "two")]

    def words(value):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), value or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    windows = {}
    for item, value in items:
        said = words(value)
        for i in range(max(1, len(said) - 3) if said else 0):
            windows.setdefault(tuple(said[i:i + 4]), set()).add(item)
    expected = []
    for doc, value in docs:
        said, hit, found = words(value), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(said) - n + 1):
                if tuple(said[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(said[i:i + n])]
        ids = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        expected.append((doc, len(said), len(hit), len(found), ids, bool(hit)))
    found = decontamination.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string"), 4, block)
    assert sorted(map(tuple, found.collect())) == expected
