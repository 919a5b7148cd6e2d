"""Personal data: e-mail and IP addresses, payment cards and phone numbers.

Fixed patterns find the usual forms. A character-level LSTM with a CRF adds forms that they miss,
such as a phone number without country code. It learns from windows around spans that the
patterns found, some of them rewritten in looser forms. All four kinds contain a digit or an at
sign, so only windows with one are tagged. Windows overlap by half; their scores are averaged,
more weight going to the middle of a window, and each run of windows is decoded as one sequence.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswave.llm.arrays import text_slices
from crosswave.llm.common import text_of, with_text
from crosswave.llm.tagger import Tagger, char_codes

KINDS = ("email", "ip", "card", "phone")
WIDTH = 64
SURE = 0.6
TAGS = "012345678"  # 0: outside; 1 to 4: a span of each kind begins; 5 to 8: it goes on
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_NO_DIGIT = re.compile(r"[^0-9]")

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from their at signs so that long words cost no more than short ones."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text[start - 1]):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of everything the patterns find, by kind and start."""
    out = [(0, a, b) for a, b in _emails(text)] if "@" in text else []
    if _SIGN.search(text):
        out += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16:
                digits = _NO_DIGIT.sub("", m[0])
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    out.append((2, *m.span()))
        if "+" in text:
            out += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return out


def _windows(text: str) -> list[int]:
    """Starts of the half-overlapping windows that hold a digit or an at sign."""
    half, last = WIDTH // 2, -1
    starts = set()
    for m in _SIGN.finditer(text):
        block = m.start() // half
        if block != last:
            starts |= {max(0, block - 1) * half, block * half}
            last = block
    return sorted(starts)


def _loosen(kind: int, span: str, rng: random.Random) -> str:
    """A looser way to write a span, which the patterns miss."""
    if kind == 0:
        return span.replace("@", " @ ")
    if kind == 2:
        return ".".join(re.findall(".{1,4}", _NO_DIGIT.sub("", span)))
    if kind == 3:
        return re.sub(r"^\+[0-9]+[ .-]*", "", span) if rng.random() < 0.7 else span.replace("+", "00")
    return span


def examples(text: str, seed: int) -> Iterator[tuple[str, str]]:
    """(window, tags) around each span of a text, as it stands and loosened, and around other digits."""
    rng = random.Random(seed)
    spans = pattern_spans(text)
    covered = [s[1:] for s in spans]
    for kind, start, end in spans:
        for span in (text[start:end], _loosen(kind, text[start:end], rng)):
            if len(span) < WIDTH - 8:
                before = min(start, rng.randint(0, WIDTH - len(span)))
                window = (text[start - before:start] + span + text[end:end + WIDTH])[:WIDTH]
                tags = "0" * before + TAGS[kind + 1] + TAGS[kind + 5] * (len(span) - 1)
                around = text[start - before:start] + text[end:end + WIDTH - before - len(span)]
                if not _SIGN.search(around):  # another span there would lack its tags
                    yield window, tags.ljust(len(window), "0")
    for start in _windows(text):
        window = text[start:start + WIDTH]
        if _SIGN.search(window) and not any(a < start + WIDTH and b > start for a, b in covered):
            yield window, "0" * len(window)


def learn(docs: DataFrame, text_col: str = "text", texts: int = 20_000, windows: int = 800) -> Tagger | None:
    """Train on windows from about ``texts`` documents; None without any span to learn from.

    At most ``windows`` windows are taken for each kind of span, and as many without a span, so
    that common digits don't crowd out rare spans.
    """
    share = texts / max(1, docs.count())
    draw = F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1_000_003)) / 1_000_003
    sample = docs.select(text_of(text_col).alias("text")).filter(draw < share)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [e for t in batch.column(0).to_pylist() if _SIGN.search(t) for e in examples(t, len(t))]
            yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in found], pa.string()) for i in (0, 1)], ["text", "tags"])

    by_kind = Window.partitionBy(F.regexp_extract("tags", "[1-4]", 0)).orderBy(F.xxhash64("text"), "text", "tags")
    found = sample.mapInArrow(cut, "text string, tags string").distinct()
    rows = found.withColumn("place", F.row_number().over(by_kind)).filter(F.col("place") <= windows).orderBy("text", "tags").collect()
    if not any(r["tags"].strip("0") for r in rows):
        return None
    tags = np.array([list(map(int, r["tags"].ljust(WIDTH, "0"))) for r in rows])
    tagger = Tagger(len(TAGS))
    tagger.fit(char_codes([r["text"] for r in rows], WIDTH), tags)
    return tagger


def _plausible(kind: int, span: str) -> bool:
    """Whether a span that the model found can be of its kind at all."""
    digits = _NO_DIGIT.sub("", span)
    if kind == 0:
        return "@" in span.strip("@ ")
    if kind == 1:
        return 4 <= len(digits) <= 12
    if kind == 2:
        return 16 <= len(digits) <= 19 and digits.isascii() and passes_luhn(digits)
    return 7 <= len(digits) <= 15


def _runs(starts: list[int]) -> Iterator[list[int]]:
    """Indices of windows that overlap one another without a gap."""
    run: list[int] = []
    for i, start in enumerate(starts):
        if run and start > starts[i - 1] + WIDTH // 2:
            yield run
            run = []
        run.append(i)
    if run:
        yield run


def model_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """The spans that the model finds in each text."""
    starts = [_windows(t) for t in texts]
    cuts = [t[s:s + WIDTH] for t, at in zip(texts, starts, strict=True) for s in at]
    scores = [tagger.emissions(char_codes(cuts[i:i + 512], WIDTH)) for i in range(0, len(cuts), 512)]
    scores = np.concatenate(scores) if scores else np.zeros((0, WIDTH, len(TAGS)))
    middle = np.minimum(np.arange(WIDTH) + 1, np.arange(WIDTH, 0, -1))[:, None].astype(np.float32)
    out, first = [], 0
    for text, at in zip(texts, starts, strict=True):
        spans = []
        for run in _runs(at):
            begin, end = at[run[0]], min(len(text), at[run[-1]] + WIDTH)
            total, weight = np.zeros((at[run[-1]] + WIDTH - begin, len(TAGS))), np.zeros((at[run[-1]] + WIDTH - begin, 1))
            for i in run:
                place = slice(at[i] - begin, at[i] - begin + WIDTH)
                total[place] += middle * scores[first + i]
                weight[place] += middle
            mean = (total / weight)[:end - begin]
            path = tagger.best_path(mean)
            p = np.exp(mean - mean.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            for a in np.flatnonzero((path >= 1) & (path <= 4)):
                b, kind = a + 1, int(path[a]) - 1
                while b < len(path) and path[b] == path[a] + 4:
                    b += 1
                inside = p[a:b, [kind + 1, kind + 5]].sum(axis=1).mean()
                if inside > SURE and _plausible(kind, text[begin + a:begin + b]):
                    spans.append((kind, int(begin + a), int(begin + b)))
        out.append(spans)
        first += len(at)
    return out


def find_personal_data(docs: DataFrame, tagger: Tagger | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans``, an array of (kind, start, end, by_pattern) by kind and start; an input ``spans`` is replaced.

    Positions count characters from 0; the end is exclusive. All that the patterns find stays. The
    model adds spans that touch none of these. Null and empty texts have no spans.
    """
    given, kept, text = with_text(docs, text_col, "spans")
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])
    names = [*given.columns[:kept], "spans"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for _, texts in text_slices(batch.column(text)):
                fixed = [pattern_spans(t) for t in texts]
                added = model_spans(shared.value, texts) if shared.value else [[] for _ in texts]
                for base, more in zip(fixed, added, strict=True):
                    new = [s for s in more if not any(s[1] < b and a < s[2] for _, a, b in base)]
                    out.append([{"kind": KINDS[k], "start": a, "end": b, "by_pattern": old}
                                for k, a, b, old in sorted([(*s, True) for s in base] + [(*s, False) for s in new])])
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], pa.array(out, pa.list_(span))], names)

    fields = "".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}, " for f in given.schema.fields[:kept])
    return given.mapInArrow(find, fields + "spans array<struct<kind:string,start:int,end:int,by_pattern:boolean>>")
