"""Find and mask personal data: fixed patterns first, then a sequence model for what they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm import sequence_model
from coursepulse.llm.text import NON_BLANK, blocks, giving_back, runs

KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
#: Every fixed pattern needs one of these.
TELLING = re.compile(r"[0-9@]")
_TELLING_BYTES = np.zeros(256, dtype=bool)
_TELLING_BYTES[[*range(0x30, 0x3A), 0x40]] = True
#: Letters that a word needs before their mix of cases can tell a random one, and judged words remembered.
RANDOM_LETTERS = 16
KNOWN_WORDS = 200_000

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_MAILBOX = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_EDGES = "\"'`.,;:!?[]{}<>*#$%&|=~"

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost and without overlap within a kind, in code points."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:  # from each @, so that long words without one cost nothing
        domain = _DOMAIN.match(text, at)
        start = at
        while domain and start > end and _MAILBOX.match(text, start - 1):
            start -= 1
        if start < at:
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", match[0]) if match.end() - match.start() < 40 else ""
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append(("phone", *match.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _random_cases(word: str) -> bool:
    """Whether upper and lower case alternate as in a random string, not as in a sentence or a compound name."""
    letters = re.sub(r"[^A-Za-z]", "", word)
    upper = len(re.findall(r"[A-Z]", letters))
    changes = len(re.findall(r"(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]", letters))
    return (len(letters) >= RANDOM_LETTERS and 3 * len(letters) <= 10 * upper <= 7 * len(letters)
            and 10 * changes >= 3 * len(letters))


def word_shape(word: str) -> list[str]:
    """Features of a word: how many digits of how long a word, and the marks that give data away."""
    mixed = len(word) >= RANDOM_LETTERS and _random_cases(word)
    if not TELLING.search(word):
        return ["letters", "mixed"] if mixed else ["plain"]
    core = word.strip(_EDGES)
    digits, letters = sum(c.isdigit() for c in core), sum(c.isalpha() for c in core)
    size = next(n for n in (1, 2, 3, 5, 8, 13, 19, 10**9) if digits <= n)
    shape = re.sub(r"(.)\1+", r"\1", re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "9", core)))
    names = [f"digits<={size}", f"shape={shape[:12]}" if len(shape) <= 12 else "shape=long", f"letters={letters > 0}"]
    if mixed:
        names.append("mixed")
    if re.fullmatch(r"[0-9a-fA-F]{24,}", core) and letters and digits:
        names.append("hex")
    if re.fullmatch(r"[0-9]{14,19}", core):
        names.append(f"checksum={luhn(core)}")
    if re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", core):
        names.append("dotted")
    name, _, host = core.partition("@")
    if name and "@" not in host and "." in host[1:-1]:
        names.append("mailbox")
    if core.startswith("+"):
        names.append("plus")
    if core.startswith("(") and core.endswith(")"):
        names.append("bracketed")
    return names


@lru_cache(maxsize=1)
def labelled_examples() -> tuple[list[list[list[str]]], list[list[str]]]:
    """Features and labels of the example lines that come with the package."""
    features, labels = [], []
    for line in files(__package__).joinpath("private_examples.txt").read_text("utf-8").splitlines():
        if line.startswith("#") or not line.strip():
            continue
        spans, plain, last = [], "", 0
        for match in re.finditer(r"\[(\w+)\|([^\]]*)\]", line):
            plain += line[last:match.start()]
            spans.append((match[1], len(plain), len(plain) + len(match[2])))
            plain, last = plain + match[2], match.end()
        plain += line[last:]
        words = list(_WORD.finditer(plain))
        features.append([word_shape(w[0]) for w in words])
        labels.append([next((k for k, a, b in spans if a < w.end() and w.start() < b), "O") for w in words])
    return features, labels


def train() -> sequence_model.Chain:
    """Fit the sequence model on the labelled examples."""
    return sequence_model.train(*labelled_examples())


class _Judge:
    """Remembers which words are calm to the model: three in a row are plain wherever they stand."""

    def __init__(self, model: sequence_model.Chain):
        self.model = model
        self.known: dict[str, bool] = {}

    def calm(self, words: list[str]) -> np.ndarray:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        shapes = [tuple(word_shape(w)) for w in new]
        kinds = list(dict.fromkeys(shapes))
        calm = dict(zip(kinds, self.model.calm(kinds).tolist()))
        judged = dict(zip(new, map(calm.__getitem__, shapes)))
        out = np.fromiter((judged[w] if w in judged else self.known[w] for w in words), bool, len(words))
        self.known.update((w, is_calm) for w, is_calm in judged.items() if len(w) <= 64)
        return out


def _model_spans(data: np.ndarray, offsets: np.ndarray, judge: _Judge) -> dict[int, list[Span]]:
    """Spans that the sequence model finds in a block of texts, by text, without punctuation around them.

    The model sees every word. A text is cut into chains inside rows of calm words,
    which leaves the labels as they would be for the text as a whole.
    """
    starts, ends = runs(NON_BLANK[data], offsets)
    if not len(starts):
        return {}
    edges = np.stack([starts, ends], axis=1).ravel().astype(np.int64)  # words, and the blanks between them
    pieces = pa.LargeStringArray.from_buffers(
        len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
    calm = judge.calm(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()[::2]]
    text = np.searchsorted(offsets, starts, "right") - 1
    same = text[1:] == text[:-1]
    rows = calm[1:] & calm[:-1] & same
    plain = np.zeros(len(calm) + 2, dtype=bool)
    for shift in range(3):
        plain[shift:shift + max(0, len(rows) - 1)] |= rows[1:] & rows[:-1]
    plain = plain[:len(calm)]
    touched = ~plain  # with a word on each side, whose label is known
    touched[1:] |= ~plain[:-1] & same
    touched[:-1] |= ~plain[1:] & same
    at = np.flatnonzero(touched)
    if calm[at].all():
        return {}
    cuts = np.flatnonzero((np.diff(at) > 1) | (np.diff(text[at]) > 0)) + 1
    chains = np.split(at, cuts)
    points = np.cumsum((data & 0xC0) != 0x80)  # code points up to and with each byte

    def said(first: int, last: int) -> str:
        return data[starts[first]:ends[last]].tobytes().decode()

    found: dict[int, list[Span]] = {}
    decoded = judge.model.decode([[word_shape(said(i, i)) for i in chain] for chain in chains])
    for chain, labels in zip(chains, decoded):
        i = 0
        while i < len(labels):
            end = i + 1
            while end < len(labels) and labels[end] == labels[i]:
                end += 1
            if labels[i] != "O":
                words, row = said(chain[i], chain[end - 1]), int(text[chain[i]])
                core = words.strip(_EDGES)
                start = int(points[starts[chain[i]]] - points[offsets[row]]) + len(words) - len(words.lstrip(_EDGES))
                if core:
                    found.setdefault(row, []).append((labels[i], start, start + len(core)))
            i = end
    return found


def _apart(spans: list[Span], base: list[Span]) -> list[Span]:
    """Those of ``spans`` that overlap none of ``base``; both are in order of start."""
    kept, at, reach = [], 0, 0
    for span in spans:
        while at < len(base) and base[at][1] < span[2]:
            reach = max(reach, base[at][2])
            at += 1
        if reach <= span[1]:
            kept.append(span)
    return kept


def _search(column: pa.Array, judge: _Judge) -> Iterator[tuple[int, str, list[Span], list[Span]]]:
    """(row, text, pattern spans, those with what the model adds) of texts that may have any.

    The model never overrides a pattern.
    """
    for first, _, data, offsets in blocks(column):
        added = _model_spans(data, offsets, judge)
        at = np.flatnonzero(_TELLING_BYTES[data])
        telling = np.flatnonzero(np.diff(np.searchsorted(at, offsets))).tolist()
        for row in sorted({*telling, *added}):
            text = column[first + row].as_py()
            base = pattern_spans(text)
            spans = base + _apart(added.get(row, []), base)
            yield first + row, text, base, sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def find_private_data(docs: DataFrame, model: sequence_model.Chain) -> DataFrame:
    """doc_id with the spans of the patterns (``base``) and all spans (``spans``) of every document.

    A span is a kind and a range of code points, the end exclusive, in order of
    start and kind. A null or empty text has none. Repeated rows get a row each.
    """
    def find(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        judge = _Judge(model)
        for batch in source:
            base: list[list[Span]] = [[] for _ in range(batch.num_rows)]
            spans = list(base)
            for row, _, patterns, every in _search(batch.column("text"), judge):
                base[row], spans[row] = patterns, every
            as_rows = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in own] for own in column], kind)
                       for column in (base, spans)]
            yield pa.record_batch([batch.column("doc_id"), *as_rows], names=["doc_id", "base", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        giving_back(find), f"doc_id long, base {SPANS}, spans {SPANS}")


def mask_private_data(docs: DataFrame, model: sequence_model.Chain) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in ``<email>``. Nulls stay null."""
    def mask(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _Judge(model)
        for batch in source:
            at = batch.schema.get_field_index("text")
            texts = None
            for row, text, _, spans in _search(batch.column(at), judge):
                parts, end = [], 0
                for kind, a, b in spans:
                    if b > end:
                        parts += [text[end:max(a, end)], f"<{kind}>" if a >= end else ""]
                        end = b
                if end:
                    texts = texts or batch.column(at).to_pylist()
                    texts[row] = "".join(parts) + text[end:]
            yield batch if texts is None else batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type))

    docs = docs.withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(giving_back(mask), docs.schema)
