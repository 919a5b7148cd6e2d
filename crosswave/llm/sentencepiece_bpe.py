"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is cut where a word begins, since no piece reaches across that point, and each distinct
word is encoded once. An agenda holds the score of every pair of adjacent symbols that
forms a piece; the best pair, the leftmost of equals, is merged until none is left. The agendas
of all words of a batch advance together in numpy; very long words have a heap of their own.
Every distinct word is checked against the ``sentencepiece`` library. A difference stops the job
instead of giving wrong ids.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from crosswave.llm.arrays import Lookup, text_slices
from crosswave.llm.common import with_text

SPACE = "▁"
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")
NEVER = int(np.iinfo(np.int32).max)
NOTHING = int(np.iinfo(np.int32).min)
WIDTHS = (8, 16, 32, 64)
MOST_WORDS = 1 << 18


class Vocabulary:
    """The pieces of a model, the rank of each by score, and the pairs of symbols that merge into them."""

    def __init__(self, model: bytes):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        plain = [i for i in range(size) if not (sp.is_unknown(i) or sp.is_control(i) or sp.is_byte(i) or sp.is_unused(i))]
        pieces = {sp.id_to_piece(i): i for i in plain}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("a piece of this vocabulary reaches across words")
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Characters that only occur within pieces get symbols above the ids.
        inner = sorted({c for piece in pieces for c in piece} - set(pieces))
        symbols = pieces | {c: size + i for i, c in enumerate(inner)}
        self.size = size
        self.first = np.arange(-1, -0x110001, -1, np.int32)  # a character without symbol stands for itself
        self.first[:128] = self.bytes[:128]
        for s, i in symbols.items():
            if len(s) == 1:
                self.first[ord(s)] = i
        scores = -np.array([sp.get_score(i) for i in plain])
        ranks = dict(zip(plain, np.searchsorted(np.unique(scores), scores).tolist(), strict=True))
        pairs = {}
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[(left << 32 | right) + 1] = (ranks[i], i)
        keys = np.array(list(pairs), np.uint64)
        values = np.array(list(pairs.values()), np.int64)
        self.merges = Lookup(keys, values[:, 0] << 32 | values[:, 1], NEVER << 32)

    def agenda(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and piece of each pair in one number, ordered by rank."""
        keys = (left.astype(np.int64) << 32 | right.astype(np.int64)).view(np.uint64) + np.uint64(1)
        return self.merges.get(np.where((left >= 0) & (right >= 0), keys, np.uint64(0)))

    def merge_together(self, s: np.ndarray) -> np.ndarray:
        """Merge the symbols in each row of ``s`` until no pair is left; rows end in ``NOTHING``."""
        done, rows, width = s.copy(), np.arange(len(s)), np.arange(s.shape[1])
        agenda = self.agenda(s[:, :-1], s[:, 1:])
        while len(rows):
            best = agenda.argmin(axis=1)
            top = agenda[np.arange(len(rows)), best]
            live = top < NEVER << 32
            done[rows[~live]] = s[~live]
            rows, s, agenda, best, top = rows[live], s[live], agenda[live], best[live], top[live]
            if not len(rows):
                break
            here = np.arange(len(rows))
            s = np.where(width > best[:, None], np.pad(s[:, 1:], ((0, 0), (0, 1)), constant_values=NOTHING), s)
            s[here, best] = top & 0xFFFFFFFF
            agenda = np.where(width[:-1] >= best[:, None], np.pad(agenda[:, 1:], ((0, 0), (0, 1)), constant_values=NEVER << 32), agenda)
            after = np.minimum(best + 1, s.shape[1] - 1)
            inner = best < agenda.shape[1]
            agenda[here[inner], best[inner]] = self.agenda(s[here, best], s[here, after])[inner]
            inner = best > 0
            agenda[here[inner], best[inner] - 1] = self.agenda(s[here, best - 1], s[here, best])[inner]
        return done

    def merge_alone(self, symbols: list[int]) -> list[int]:
        """Merge one long word with a heap of its pairs."""
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        pairs = self.agenda(np.array(symbols[:-1]), np.array(symbols[1:])).tolist()
        heap = [(p >> 32, i, symbols[i], symbols[i + 1], p & 0xFFFFFFFF) for i, p in enumerate(pairs) if p < NEVER << 32]
        heapq.heapify(heap)
        while heap:
            _, i, left, right, piece = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j], after[i] = piece, NOTHING, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    p = int(self.agenda(np.array([symbols[a]]), np.array([symbols[b]]))[0])
                    if p < NEVER << 32:
                        heapq.heappush(heap, (p >> 32, a, symbols[a], symbols[b], p & 0xFFFFFFFF))
        return [s for s in symbols if s != NOTHING]

    def _ids(self, symbols: list[int]) -> list[int]:
        """Ids of merged symbols; a character that is no piece becomes its bytes."""
        out: list[int] = []
        for s in symbols:
            if 0 <= s < self.size:
                out.append(s)
            else:
                char = chr(-s - 1) if s < 0 else chr(int(np.flatnonzero(self.first == s)[0]))
                out += [self.bytes[b] for b in char.encode("utf-8", "surrogatepass")]
        return out

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in order, number of ids of each), checked against the library."""
        found: list = [None] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        low = 0
        for width in WIDTHS:
            group = np.flatnonzero((lengths > low) & (lengths <= width))
            low = width
            if not len(group):
                continue
            codes = np.frombuffer("".join([words[i] for i in group]).encode("utf-32-le", "surrogatepass"), "<u4")
            s = np.full((len(group), width), NOTHING, np.int32)
            s[np.arange(width) < lengths[group, None]] = self.first[codes]
            merged = self.merge_together(s)
            for i, row, n in zip(group.tolist(), merged.tolist(), (merged != NOTHING).sum(axis=1).tolist(), strict=True):
                found[i] = row[:n]
            for k in np.flatnonzero((((merged < 0) & (merged != NOTHING)) | (merged >= self.size)).any(axis=1)):
                found[group[k]] = self._ids(found[group[k]])
        for i in np.flatnonzero(lengths > low):
            found[i] = self._ids(self.merge_alone([int(self.first[ord(c)]) for c in words[i]]))
        # The library puts the first space itself.
        expected = self.library.encode([w[1:].replace(SPACE, " ") for w in words], num_threads=1)
        for word, ours, theirs in zip(words, found, expected, strict=True):
            if ours != theirs and word != SPACE:
                raise ValueError(f"the library encodes {word[:50]!r} as {theirs[:20]}, not {ours[:20]}")
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((x for ids in found for x in ids), np.int32, int(counts.sum())), counts


class Encoder:
    """Encodes texts through a store of distinct words, emptied when it holds ``MOST_WORDS``."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._empty()

    def _empty(self) -> None:
        self.index: dict[str, int] = {}
        self.ids, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str], end: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in order, number of ids of each); ``end`` adds the end id to each text."""
        words = [WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.index) > MOST_WORDS:
            self._empty()
        new = [w for w in dict.fromkeys(w for text in words for w in text) if w not in self.index]
        if new:
            ids, counts = self.vocabulary.encode_words(new)
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new)), strict=True))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts])
            self.ids = np.concatenate([self.ids, ids])
        at = np.fromiter((self.index[w] for text in words for w in text), np.int64, sum(map(len, words)))
        counts = self.counts[at]
        before = np.cumsum(counts) - counts
        ids = self.ids[np.repeat(self.starts[at] - before, counts) + np.arange(counts.sum())]
        edges = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, words)])]
        sizes = np.diff(edges)
        if not end:
            return ids, sizes
        out = np.full(len(ids) + len(texts), self.vocabulary.library.eos_id(), np.int32)
        out[np.arange(len(ids)) + np.repeat(np.arange(len(texts)), sizes)] = ids
        return out, sizes + 1


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> Encoder:
    """The encoder of a Python worker, kept with its words for the worker's next task."""
    return Encoder(Vocabulary(model))


def encode_and_decode(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (array of int, the end id last) and ``decoded``, the text these ids give.

    Input columns of these names are replaced. Null and empty texts have only the end id and
    decode to an empty text. The model file is read once and sent to the tasks.
    """
    given, kept, text = with_text(docs, text_col, "ids", "decoded")
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    names = [*given.columns[:kept], "ids", "decoded"]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            for first, texts in text_slices(batch.column(text)):
                ids, sizes = encoder.encode(texts)
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                decoded = [encoder.vocabulary.library.decode(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:kept], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
                     pa.array(decoded, pa.string())], names)

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in given.schema.fields[:kept])
    return given.mapInArrow(code, f"{fields}, ids array<int>, decoded string".lstrip(", "))
