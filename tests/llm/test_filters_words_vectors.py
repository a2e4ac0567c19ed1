"""The filter audit, spelling variants and near vectors against plain versions, on small rows built here."""

import itertools
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from coursepulse.llm import filter_audit, near_vectors, spelling


def connected(size, links):
    """The smallest position that each of ``size`` points is connected to."""
    root = list(range(size))
    for _ in range(size):
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = low
        if not changed:
            return root
    return root


def test_filters_in_every_order(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(900)]
    texts = [" ".join(rng.choices(vocabulary[:rng.choice([5, 900])], k=rng.choice([3, 199, 200, 260]))) for _ in range(60)]
    texts += [t.upper() for t in texts[:9]] + [t + " #" for t in texts[5:20]] + texts[:30] + [None, "", "", " \n", "A" * 90_000]
    rng.shuffle(texts)
    rows = [(i, t, rng.choice(["en", "de", None, ""]), "clash", i) for i, t in enumerate(texts)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(rows), 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, failed string, n_words int").repartition(4)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.filter_interactions(docs, marks).collect()}

    seen, sets = set(), []
    marks = {i: (quality == 1, toxic == 1) for i, quality, toxic in labels}
    for i, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": text in seen}
        seen.add(text)
        sets.append((lang or "", {f for f in fails if fails[f]}, *marks.get(i, (False, False))))
    expected, removed = {}, Counter()
    for part, order in itertools.product({s[0] for s in sets}, itertools.permutations("ABCDE")):
        for step, f in enumerate(order, 1):
            mine = [s for s in sets if s[0] == part]
            left = [s for s in mine if not s[1] & set(order[:step - 1])]
            out = [s for s in left if f in s[1]]
            removed[part, f] += len(out)
            expected[part, "".join(order), step] = (
                len(left) - len(out), len(out), sum(f in s[1] for s in mine) - len(out), sum(s[1] == {f} for s in mine),
                sum(s[2] for s in out), sum(s[3] for s in out))
    assert found == {k: (*v, removed[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_filters_without_documents_and_with_repeated_rows(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    schema = "doc_id long, text string, lang string"
    assert filter_audit.filter_interactions(spark.createDataFrame([], schema), labels).isEmpty()
    twice = spark.createDataFrame([(1, "x", "en"), (1, "x", "en"), (None, "x", "en")], schema)
    first = {r.filter_order[0]: r for r in filter_audit.filter_interactions(twice, labels).where("step = 1").collect()}
    assert (first["E"].removed, first["E"].good_lost, first["E"].toxic_lost) == (2, 1, 1)
    assert first["A"].removed == 3


def test_matrix_rows_hold_the_counts_of_their_words(spark):
    texts = ["b a b", None, "c a", "z " * 5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    matrix, numbers = filter_audit.term_matrix(docs)
    numbers = {(r.block, r["at"]): r.number for r in numbers.collect()}
    blocks = matrix.collect()
    known = {(word, numbers[block.block, at]) for block in blocks for at, word in enumerate(block.words)}
    assert sorted(word for word, _ in known) == ["a", "b", "c", "z"] and len({number for _, number in known}) == 4
    known = dict(known)
    for block in blocks:
        for doc, begin, end in zip(block.doc_id, [0, *block.row_ends], block.row_ends):
            row = {numbers[block.block, c]: n for c, n in zip(block.columns[begin:end], block.counts[begin:end])}
            assert row == {known[w]: n for w, n in Counter((texts[doc] or "").split()).items()}


def plain_variants(rows, min_count=5, ratio=5, typo_rate=199):
    counts = Counter()
    for doc, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda c: c[0].lower(), word)
            h = zlib.crc32(f"{'' if doc is None else doc}:{word}".encode())
            at = h % len(word)
            counts[word[:at] + word[at + 1:] if h % typo_rate == 0 else word] += 1
    counts = {w: n for w, n in counts.items() if n >= min_count and len(w) >= 6}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    nears = {a: [b for b in counts if near(a, b)] for a in counts}
    best = {a: min(b, key=lambda w: (-counts[w], w)) for a, b in nears.items() if b}
    forms = {a: b for a, b in best.items() if counts[b] >= ratio * counts[a]}
    found = {}
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        found[word] = (forms.get(word), root, n, len(nears[word]), counts[forms[word]] if word in forms else None)
    return found


@pytest.mark.parametrize("cell_words", [spelling.CELL_WORDS, 8])
def test_spelling_variants(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)  # few words a cell: many cells, crowded ones shared out
    rng = random.Random(4)
    stems = ["".join(rng.choices("abcÀéÿz×", k=rng.choice([6, 7, 8, 30]))) for _ in range(25)] + ["abcabc", "x" * 300]
    stems += ["".join(p) for p in itertools.islice(itertools.permutations("abcdefg"), 0, 1200, 29)]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([5, 30, 200])
        for _ in range(4):
            at = rng.randrange(len(stem))
            variant = stem[:at] + rng.choice(["", "q", stem[at] + "q"]) + stem[at + 1:]
            words += [variant] * rng.choice([4, 5, 6, 25])
    rng.shuffle(words)
    rows = [(i, rng.choice([" ", "-", "1"]).join(words[i::40]).title()) for i in range(40)] + [(None, words[0]), (41, None), (42, "")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n int").repartition(3)
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs, typo_rate=3).collect()}
    assert found == plain_variants(rows, typo_rate=3)
    assert any(form for form, *_ in found.values())


def test_spelling_variants_without_words(spark):
    docs = spark.createDataFrame([(1, "too few words here"), (2, None)], "doc_id long, text string")
    assert spelling.spelling_variants(docs).isEmpty()


def test_near_vectors(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((400, 32))
    base /= np.linalg.norm(base, axis=1)[:, None]
    group = base[0] + 0.03 * rng.standard_normal((150, 32))  # near copies, all linked with each other
    chain = np.array([np.cos(a) * base[1] + np.sin(a) * base[2] for a in np.arange(0, 2, 0.3)])
    edge = base[3:150] + rng.uniform(0.3, 0.6, (147, 1)) * base[203:350]
    vectors = np.concatenate([base, group, chain, edge, base[:5], 3 * base[:5]]).astype(np.float32)
    order = rng.permutation(len(vectors))
    odd = [None, [], [0.0] * 32, [1.0, None] * 16, [float("nan")] * 32, [float("inf")] * 32, [1.0, 0.0]]
    rows = [(int(i), vectors[i].tolist(), "x") for i in order] + [(10_000 + i, v, "x") for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in near_vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, row string").repartition(4)).collect()}
    assert len(found) == len(rows)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(10_000, 10_000 + len(odd)))
    units = vectors.astype(np.float64)
    units /= np.linalg.norm(units, axis=1)[:, None]
    links = (units @ units.T >= 0.9) & ~np.eye(len(units), dtype=bool)
    n_links = np.array([found[i].n_links for i in range(len(units))])
    assert (n_links <= links.sum(axis=1)).all() and n_links.sum() >= 0.95 * links.sum()
    groups = connected(len(units), np.argwhere(np.triu(links)).tolist())
    assert np.mean([found[i].component_id == groups[i] for i in range(len(units))]) > 0.9


def test_repeated_vectors_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    assert near_vectors.near_vectors(spark.createDataFrame([], schema)).isEmpty()
    rows = [(5, [1.0, 0.0]), (5, [1.0, 0.0]), (7, [2.0, 0.1]), (8, [0.0, 1.0])]
    found = sorted(tuple(r) for r in near_vectors.near_vectors(spark.createDataFrame(rows, schema)).collect())
    assert found == [(5, 2, 5), (5, 2, 5), (7, 2, 5), (8, 0, 8)]
