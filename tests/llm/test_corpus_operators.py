"""Corpus operators against plain versions of the same rules, on small rows built here."""

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coursepulse.llm import (
    boosting, components, decontamination, differencing, jaccard, language, packing, private_data, quality_model,
    quality_rules, repeats, sequence_model, token_files, tokens, warc)
from coursepulse.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {ord(c): ord(c.lower()) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, odd and long ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    said = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 12, 19, 20, 60, 300]))) for _ in range(40)]
    said += said[5:9]
    for text in list(said[10:30]):
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        said.append(" ".join(words))
    said += [said[3] + "\n" + said[31] + " " + said[3], said[31][20:260], "x" * 250, "x" * 101, "Aa bB", "aA Bb", "one"]
    said += [None, "", " \n\t ", "!!! ???", "ab cd  ef", "word " * 3000]
    return list(enumerate(said))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "other", 1, 2.0) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n int, score double").repartition(5).cache()


def collected(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_quality_measurements_and_ablation(docs, texts):
    ledger = quality_rules.rule_ledger(docs)
    found = collected(ledger, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "failed")
    for i, text in texts:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} \
            if len(windows) < 1000 else set(range(len(words)))
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert found[i][:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                len(lines) - len(set(lines)), len(repeated)), i
        assert bool(found[i][5] & 1) == (len(words) < 10)
    rows = {(r.version, r.rule): r for r in quality_rules.ablation(ledger).collect()}
    assert rows["base", "few_words"].failed == sum(f[5] & 1 for f in found.values())
    assert rows["2024-1", "repeated_words"].failed_alone == sum(f[5] == 2 for f in found.values())


def test_archives_round_trip(spark):
    same, short = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 80, "<b>short</b>"
    pages = [(1, "http://a/x", same), (2, None, same), (9, "http://a/\nz", same), (4, "u", short), (5, "u", short),
             (6, "v", None), (7, "v", ""), (8, "w", "y" * 300_000)]
    path = work_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path,
                        "2024-01-01T00:00:00Z", records_per_file=7)
    captures = warc.assemble_captures(warc.read_records(spark, path)).collect()
    found = {int(c.metadata.fields["page-id"]): c for c in captures}
    assert len(captures) == len(found) == len(pages)
    for page, _, html in pages:
        payload, capture = (html or "").encode(), found[page]
        assert capture.response.payload_bytes == len(payload)
        assert capture.response.payload_digest == hashlib.sha1(payload).hexdigest()
        revisit = page in (1, 2)
        assert capture.response.type == ("revisit" if revisit else "response")
        assert capture.metadata.fields.get("refers-to-page-id") == ("9" if revisit else None)
        assert revisit or bytes(capture.response.payload) == payload
        assert capture.request is not None


def test_archives_keep_pages_that_share_or_lack_an_id(spark):
    same = "<p>made up</p>" * 100
    pages = [(1, "a", "one"), (1, "a", "two"), (1, "b", "one"), (None, "c", "three"), (None, "d", "three"), (None, None, None),
             (5, "e", same), (5, "f", same), (None, "g", same), (3, "h", same), (3, "h", same)]
    path = work_dir(spark, "test-shared")
    docs = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    warc.write_archives(docs, path, "2024-01-01T00:00:00Z")
    captures = warc.assemble_captures(warc.read_records(spark, path)).collect()
    found = {(c.metadata.fields.get("page-id"), c.response.uri, c.response.payload_digest): c for c in captures}
    digest = {p: hashlib.sha1((p[2] or "").encode()).hexdigest() for p in pages}
    assert len(captures) == len(found) == len(set(pages))
    assert set(found) == {(None if p[0] is None else str(p[0]), p[1] or "urn:unknown", digest[p]) for p in pages}
    original = found["5", "f", digest[pages[6]]]
    revisits = [c for c in captures if c.response.type == "revisit"]
    assert sorted(c.response.uri for c in revisits) == ["e", "g", "h"]
    assert {c.response.refers_to for c in revisits} == {original.capture_id} and bytes(original.response.payload) == same.encode()
    warc.write_archives(docs.limit(0), path + "-none", "2024-01-01T00:00:00Z")
    assert warc.assemble_captures(warc.read_records(spark, path + "-none")).count() == 0


def plain_ids(file, text, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_hold_the_ids_in_order(spark, docs, texts):
    path = work_dir(spark, "test-tokens")
    token_files.write_token_files(docs, path)
    found = collected(token_files.token_index(spark, path), "start", "n_tokens", "ids_crc32")
    start = 0
    for i, text in texts:
        ids = plain_ids(token_files.TOKENIZER, text, 0)
        assert found[i] == (start, len(ids), crc(ids)), i
        start += len(ids)


def test_packing_covers_every_id_once(docs, texts):
    pieces = packing.pack_documents(docs, capacity=64, with_ids=True).collect()
    sequences: dict[int, list] = {}
    for i, text in texts:
        ids = plain_ids(packing.TOKENIZER, text, 1)
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [x for p in own for x in p.ids] == ids
        assert all(p.ids_crc32 == crc(p.ids) and p.doc_tokens == len(ids) and len(p.ids) == p.length for p in own)
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_differencing_balances_windows():
    weights = np.random.default_rng(1).integers(1, 500, 400)
    window, windows = differencing.pack(weights, 2048)
    sums = np.bincount(window, weights, windows)
    assert sums.max() <= 2048 and weights.sum() / (windows * 2048) > 0.96
    assert differencing.partition(np.array([4, 5, 6, 7, 8]), 2)[1].tolist() == [16, 14]


def test_boosted_trees_learn_a_rule():
    rows = np.random.default_rng(2).random((3000, 4))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(int)
    model = boosting.fit(rows[:2000], labels[:2000])
    assert ((model.score(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.97
    assert boosting.fit(rows[:0], labels[:0]).score(rows[:3]).tolist() == [0.5] * 3


def test_quality_scores_on_held_out_documents(spark):
    rng = random.Random(3)
    good = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(50)) for _ in range(150)]
    rows = [(i, text if i % 3 else "buy *** now $$$ " * 20, int(i % 3 > 0), i) for i, text in enumerate(good)]
    rows.append((999, None, None, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, score int")
    model = quality_model.train(docs, docs.select("doc_id", "quality"))
    scored = quality_model.score_documents(docs, model).where(quality_model.held_out()).collect()
    assert scored and all((r.score > 0.5) == r.quality for r in scored if r.quality is not None)


def test_languages_of_held_out_documents(spark):
    words = {"xx": "the and of in that with which from".split(), "yy": "der und die nicht ein auch sich mit".split()}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(words[lang], k=15)), lang) for i in range(120) for lang in [("xx", "yy")[i % 2]]]
    rows += [(500, None, "xx"), (501, "12 !?", None), (502, "", "yy"), (503, "und der die", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = collected(language.identify(docs, language.learn_profiles(docs)), "lang_pred", "score")
    assert all(found[i][0] == lang for i, _, lang in rows[:120])
    assert [found[i] for i in (500, 501, 502)] == [("und", 0.0)] * 3 and found[503][0] == "yy"
    assert {v for v in collected(language.identify(docs, {}), "lang_pred").values()} == {"und"}


def plain_patterns(text):
    """The patterns as regular expressions, without the shortcuts."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and private_data.luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], private_data.KINDS.index(s[0])))


def test_personal_data_patterns_and_model(spark):
    rng = random.Random(6)
    # Invented fragments, joined at random so that patterns touch and overlap.
    parts = ["a.b@c.de", "@", "x@y", "@z.org", "1.2.3.4", ".5", "300.1.1.1", "0001.2.3.4", "4111 1111 1111 1111", "-", " ",
             "+1 (202) 555-0143", "7", "é", "4111111111111111", "+", "  ", "(", "00000000000000000000255.1.1.1", "a@b.c@d.e"]
    said = ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(1500)]
    for text in said:
        assert private_data.pattern_spans(text) == plain_patterns(text), text
    model = private_data.train()
    rows = [(1, 'key = "0f9d2b7c4a1e8d6f3b5c7a9e1d2f4b6c8a0e1f3d", bye'), (2, "In 1998, 35,000 people; version 3."),
            (3, None), (4, ""), (5, "mail me: é@x jo@x.org!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = collected(private_data.find_private_data(docs, model), "spans")
    assert [(s.kind, s.start, s.end) for s in spans[1]] == [("secret", 7, 47)]
    assert [len(spans[i]) for i in (2, 3, 4)] == [0, 0, 0]
    masked = collected(private_data.mask_private_data(docs, model), "text")
    assert masked == {1: 'key = "<secret>", bye', 2: rows[1][1], 3: None, 4: "", 5: "mail me: é@x <email>!"}


def made_up_data(rng, count):
    """Invented lines that hold personal data or a secret, or numbers and names that are neither."""
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    makers = {
        "email": lambda: f"{rng.choice(['eva', 'tom_k', 'r.lind'])}{digits(2)}@{rng.choice(['post', 'mail3'])}.example.org",
        "ip": lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        "phone": lambda: rng.choice([f"+1 ({digits(3)}) 555-{digits(4)}", f"({digits(3)}) 555-{digits(4)}"]),
        "secret": lambda: "".join(rng.choices("0123456789abcdef", k=rng.choice([32, 40, 64]))),
        "letters": lambda: "".join(rng.choices(letters, k=rng.randint(24, 40)))}
    plain = [lambda: digits(rng.randint(1, 9)), lambda: f"{digits(2)}.{digits(2)}.20{digits(2)}", lambda: f"{digits(2)}:{digits(2)}",
             lambda: "parseTheNextLineOfInput", lambda: "Lebensversicherungsgesellschaft", lambda: f"B{digits(2)}", lambda: "INTERNATIONALIZATION"]
    for _ in range(count):
        kind = rng.choice([*makers, None, None])
        words = [rng.choice("we saw the old file and then wrote down what was left of it".split()) for _ in range(rng.randint(0, 9))]
        words += [rng.choice(plain)() if rng.random() < 0.5 else "then"]
        said = makers[kind]() if kind else rng.choice(plain)()
        before = "".join(w + " " for w in words)
        span = ("secret" if kind == "letters" else kind, len(before), len(before) + len(said)) if kind else None
        # A word follows, as the fixed pattern of phone numbers runs on into any digits.
        yield kind, before + said + " and " + " ".join(reversed(words)), span


def test_personal_data_of_unseen_lines(spark):
    lines = list(made_up_data(random.Random(8), 3000))
    docs = spark.createDataFrame([(i, text) for i, (_, text, _) in enumerate(lines)], "doc_id long, text string")
    found = collected(private_data.find_private_data(docs, private_data.train()), "spans")
    hits, held, extra = collections.Counter(), collections.Counter(), 0
    for i, (kind, _, span) in enumerate(lines):
        spans = {tuple(s) for s in found[i]}
        held[kind] += 1
        hits[kind] += span in spans
        extra += len(spans - {span})
    recall = {kind: hits[kind] / held[kind] for kind in held if kind}
    precision = sum(hits.values()) / (sum(hits.values()) + extra)
    assert min(recall.values()) >= 0.9 and precision >= 0.9, (recall, precision)


def test_chains_are_labelled_like_whole_texts():
    model, rng = private_data.train(), random.Random(9)
    text = " ".join(text for _, text, _ in made_up_data(rng, 300))
    words = [(m.start(), m.end()) for m in WORD.finditer(text)]
    labels = model.decode([[private_data.word_shape(text[a:b]) for a, b in words]])[0]
    data = np.frombuffer(text.encode(), np.uint8)
    spans = private_data._model_spans(data, np.array([0, len(data)]), private_data._Judge(model))[0]
    told = [next((k for k, a, b in spans if a < end and start < b), "O") for start, end in words]
    assert told == labels


def test_best_path_equals_trying_all():
    rng = np.random.default_rng(3)
    model = sequence_model.Chain(("O", "a", "b"), {f: i for i, f in enumerate("xyz")}, rng.normal(size=(3, 3)),
                                 rng.normal(size=(3, 3)), rng.normal(size=3))
    sequences = [[list(rng.choice(list("xyz"), rng.integers(0, 3), replace=False)) for _ in range(n)] for n in (1, 5, 0, 3, 6)]
    for words, labels in zip(sequences, model.decode(sequences, cells=7)):
        scores = model.scores(words)
        paths = itertools.product(range(3), repeat=len(words))
        best = max(paths, key=lambda p: sum(scores[i, k] for i, k in enumerate(p)) + sum(model.move[a, b] for a, b in zip(p, p[1:]))
                   + (model.start[p[0]] if p else 0))
        assert labels == [model.labels[k] for k in best]


def test_shape_of_a_long_word():
    # Made-up words that only begin like a secret, or like an address.
    assert "hex" in private_data.word_shape("0a" * 150)
    assert "hex" not in private_data.word_shape("0a" * 150 + "/and-more")
    assert "mailbox" not in private_data.word_shape("a@" + "x." * 100_000 + "@1")
    assert "mailbox" in private_data.word_shape("a1@" + "x." * 200 + "org")


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_near_duplicates_lose_no_link(docs, texts, words, percent):
    sets, parent = {}, {i: i for i, _ in texts}
    for i, text in texts:
        said = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(said[k:k + words]) for k in range(max(1, len(said) - words + 1))} if said else set()

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    found = collected(jaccard.near_duplicates(docs, words, percent), "n_shingles", "component_id")
    assert found == {i: (len(sets[i]), root(i)) for i in sets}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in components.connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


@pytest.mark.parametrize(("length", "gram"), [(100, 32), (30, 8)])
def test_repeats_keep_the_first_place(docs, texts, length, gram):
    found = collected(repeats.remove_repeats(docs, length, gram), "kept", "removed")
    seen = set()
    for i, text in texts:
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - length + 1):
            if data[k:k + length] in seen:
                gone.update(range(k, k + length))
            seen.add(data[k:k + length])
        assert bytes(found[i][0]) == bytes(b for k, b in enumerate(data) if k not in gone), i
        assert len(found[i][1]) == sum(k in gone and k - 1 not in gone for k in range(len(data)))


def test_repeats_around_a_frequent_passage(spark):
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdefgh ", k=140))
    ends = ["".join(rng.choices("abcdefgh ", k=90)) for _ in range(40)]
    rows = [(i, rng.choice(ends) + passage + rng.choice(ends)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = collected(repeats.remove_repeats(docs, crowd_bytes=5_000), "kept")
    seen = set()
    for i, text in rows:
        starts = range(len(text) - 99)
        gone = {k + j for k in starts if text[k:k + 100] in seen for j in range(100)}
        seen.update(text[k:k + 100] for k in starts)
        assert found[i].decode() == "".join(c for k, c in enumerate(text) if k not in gone), i

    said = [text[:110].encode() for _, text in rows]
    batches = [pa.record_batch({"key": pa.array([key] * len(part), pa.binary()), "doc_id": pa.array(range(len(part))),
                                "at": pa.array([7] * len(part)), "said": pa.array(part, pa.binary())})
               for key, part in ((b"a", said[:20]), (b"b", said[:200]), (b"b", said[200:]), (b"c", said[:20]))]
    passed = pa.Table.from_batches(repeats._match(100, 5_000)(iter(batches)))
    assert passed["said"].drop_null().to_pylist() == said  # the frequent key is not held in memory


def test_repeats_of_rows_with_one_id(spark):
    rng = random.Random(9)
    one, two = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(2))
    rows = [(4, one), (4, one), (4, "x" + two), (7, two), (7, two[:150]), (9, "short"), (9, "short")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    kept = sorted((r.doc_id, r.n_bytes, r.kept.decode()) for r in found)
    assert kept == [(4, 300, ""), (4, 300, one), (4, 301, "x" + two), (7, 150, ""), (7, 300, ""),
                    (9, 5, "short"), (9, 5, "short")]


def test_contamination_marks_words_of_benchmark_windows(spark):
    item = "Zero one, two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame(
        [(2, item), (10, item), (3, "Short ITEM"), (4, None), (5, "..."), (None, "nameless words here")], "item_id long, text string")
    rows = [(1, "so " + item.upper().replace(" ", "-") + " end"), (2, "a short item"), (3, "short, then item"), (4, None),
            (5, "one two three four five six seven eight nine"), (6, "nameless words here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (1, 1000):  # one window a block, and all at once
        found = collected(decontamination.contamination(docs, benchmark, block_windows=block),
                          "n_words", "n_hit", "n_items", "items_sha256")
        assert found[1] == (14, 12, 2, hashlib.sha256(b"10,2").hexdigest())
        assert found[2][:3] == (3, 2, 1) and found[6][:3] == (3, 3, 0)
        assert [found[i][1] for i in (3, 4, 5)] == [0, 0, 0]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, item_id long, quality int")
    model = quality_model.train(none, none)
    results = [
        quality_rules.rule_ledger(none), quality_model.score_documents(none, model), packing.pack_documents(none),
        language.identify(none, language.learn_profiles(none)), jaccard.near_duplicates(none), repeats.remove_repeats(none),
        private_data.find_private_data(none, private_data.train()), decontamination.contamination(none, none)]
    assert [df.count() for df in results] == [0] * len(results)
    path = work_dir(spark, "test-empty")
    token_files.write_token_files(none, path)
    assert token_files.token_index(spark, path).where(F.col("doc_id").isNotNull()).count() == 0


@pytest.mark.parametrize("file", [token_files.TOKENIZER, packing.TOKENIZER])
@pytest.mark.parametrize("cache_words", [tokens.CACHE_WORDS, 100])
def test_token_ids_equal_the_plain_call(monkeypatch, file, cache_words):
    monkeypatch.setattr(tokens, "CACHE_WORDS", cache_words)  # a small cache forgets words all the time
    rng = random.Random(7)
    parts = ["word", "Don't", "é", "12", "!?", "  ", "\n", "\n\n", "\t", " ", " ", "\r\n", "\x0b", "<|endoftext|>",
             "<|startoftext|>", "'LL", "CamelCase", "日本", "x" * 90]
    texts = ["".join(rng.choices(parts[:12] if i % 2 else parts, k=rng.randint(0, 14))) for i in range(800)]
    ids, offsets = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], file)).encode(pa.array([None, *texts]), 3)
    for text, a, b in zip([None, *texts], offsets[:-1], offsets[1:]):
        assert ids[a:b].tolist() == plain_ids(file, text, 3), repr(text)
