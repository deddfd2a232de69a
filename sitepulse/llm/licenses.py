"""Finds licence notices in texts, also where words were changed, added or left out.

The templates' word n-grams are thinned by winnowing: of every few in a row
the one with the smallest hash is kept, so that any longer run of words shared
with a text still holds one. They form an inverted index small enough to
broadcast. A text's n-grams are looked up in it, and only where some are found
is a template aligned with the text, word by word, in a narrow band around the
place the hits point to. The alignment says how much of the template is there,
and from where to where. Words that tell a licence or its version from others
must be there as they are.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.batches import in_small_batches
from sitepulse.llm.license_texts import NAMED_BY, TEMPLATES
from sitepulse.llm.shingles import mix, text_blocks, word_hashes

#: Words in an n-gram, and n-grams in a row of which one is kept.
NGRAM, WINNOW = 3, 2
#: Words by which an alignment may drift from the diagonal.
BAND = 8
#: Share of a template's words that a notice has at least.
COVERAGE = 0.75

# Words are runs of letters and digits, so punctuation does not matter.
_GAP = np.array([not (chr(b).isalnum() and b < 128 or b >= 128) for b in range(256)])

Match = tuple[str, float, int, int, int]


def _words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]), _GAP)[0]


def _holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the words of a phrase follow one another somewhere."""
    return len(words) >= len(phrase) and bool(
        (np.lib.stride_tricks.sliding_window_view(words, len(phrase)) == phrase).all(axis=1).any())


def _ngrams(words: np.ndarray) -> np.ndarray:
    n = max(0, len(words) - NGRAM + 1)
    out = np.zeros(n, np.uint64)
    for k in range(NGRAM):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k: k + n]
    return mix(out)


class Index:
    """Winnowed n-grams of templates: where each hash occurs."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        self.names, self.words, self.named_by, places = [], [], [], defaultdict(list)
        for name, text in templates:
            words = _words(text)
            grams = _ngrams(words)
            kept = {a + int(np.argmin(grams[a: a + WINNOW])) for a in range(max(1, len(grams) - WINNOW + 1))}
            for at in kept if len(grams) else ():
                places[int(grams[at])].append((len(self.names), at))
            self.names.append(name)
            self.words.append(words)
            self.named_by.append([p for p in map(_words, NAMED_BY.get(name, ())) if _holds(words, p)])
        self.places = dict(places)
        self.hashes = np.array(sorted(places), np.uint64)

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Positions of a block's n-grams that are in the index."""
        grams = _ngrams(words)
        at = np.minimum(np.searchsorted(self.hashes, grams), len(self.hashes) - 1)
        return np.flatnonzero(self.hashes[at] == grams)

    def matches(self, words: np.ndarray, hits: np.ndarray) -> list[Match]:
        """The notices in one text: name, coverage, matched words, first and last word (exclusive).

        Where notices overlap, the one with the better alignment stays.
        """
        diagonals = defaultdict(set)
        for at, gram in zip(hits.tolist(), _ngrams(words)[hits].tolist()):
            for template, place in self.places[gram]:
                diagonals[template].add(at - place)
        found = []
        for template, starts in diagonals.items():
            size, after = len(self.words[template]), min(starts)
            for start in sorted(starts):
                if start >= after:
                    score, same, a, b = align(self.words[template], words, start)
                    after = start + BAND + 1  # hits nearer than that lay in the same band
                    if same >= COVERAGE * size and all(_holds(words[a:b], p) for p in self.named_by[template]):
                        after = b - size // 4
                        found.append((score, self.names[template], same / size, same, a, b))
        out: list[Match] = []  # by first word; as none overlap, only neighbours can be in the way
        for _, *match in sorted(found, key=lambda m: (-m[0], m[4], m[1])):
            at = bisect_left(out, match[3], key=lambda m: m[3])
            if (at == 0 or out[at - 1][4] <= match[3]) and (at == len(out) or match[4] <= out[at][3]):
                out.insert(at, tuple(match))
        return out


def align(template: np.ndarray, words: np.ndarray, start: int) -> tuple[int, int, int, int]:
    """Best local alignment of a template with a text near ``start``: score, equal words, first and last word.

    Equal words count 1, others and gaps -1. Only cells at most BAND words off
    the diagonal through ``start`` are filled; of equally good alignments the
    one that ends nearest to it counts.
    """
    width, none = 2 * BAND + 1, (0, 0, 0)  # score, equal words, first word
    above, best, nearest = [none] * (width + 1), (0, 0, 0, 0), (0, 0, 0)
    for i, symbol in enumerate(template.tolist()):
        row, left = [], none
        for k in range(width):
            j = start + i + k - BAND
            if not 0 <= j < len(words):
                row.append(none)
                left = none
                continue
            score, same, first = above[k]
            if int(words[j]) == symbol:
                cell = (score + 1, same + 1, first if score else j)
            else:
                cell = max((score - 1, same, first), (above[k + 1][0] - 1, *above[k + 1][1:]), (left[0] - 1, *left[1:]))
                cell = cell if cell[0] > 0 else none
            row.append(cell)
            left = cell
            if cell[0] and (*cell[:2], -abs(k - BAND)) > nearest:
                best, nearest = (*cell, j + 1), (*cell[:2], -abs(k - BAND))
        above = [*row, none]
    return best


def find_licenses(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """One row per licence notice in the texts.

    Columns: ``doc_id``, ``license``, ``coverage`` (share of the template's
    words that are there), ``n_words`` (those words), ``start`` and ``end`` (code
    points, end exclusive). Texts without a notice, and NULL texts, give no row;
    a notice that a text repeats gives a row each time.
    """
    index = docs.sparkSession.sparkContext.broadcast(Index(templates))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = [], 0
            for data, starts_of in text_blocks(batch.column("text")):
                words, begins, ends, bounds = word_hashes(data, starts_of, _GAP)
                hits = index.value.hits(words)
                chars = np.cumsum(np.append(0, (data & 0xC0) != 0x80)) if len(hits) else None  # code points before a byte
                # The n-grams of a text are those that end before the next text begins.
                for t in np.unique(np.searchsorted(bounds, hits, "right") - 1).tolist():
                    a, b = bounds[t], bounds[t + 1]
                    own = hits[np.searchsorted(hits, a): np.searchsorted(hits, b - NGRAM, "right")] - a
                    for name, share, same, first, last in index.value.matches(words[a:b], own):
                        where = chars[[begins[a + first], ends[a + last - 1]]] - chars[starts_of[t]]
                        rows.append((at + t, name, share, same, *where.tolist()))
                at += len(starts_of) - 1
            if rows:
                of, *columns = zip(*rows)
                kinds = [pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(of)), *map(pa.array, columns, kinds)],
                    ["doc_id", "license", "coverage", "n_words", "start", "end"])

    rows = in_small_batches(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, license string, coverage double, n_words long, start long, end long")
