"""Find license notices in texts, exact phrases and misspelled short notices.

Exact phrases are matched on word hashes. Misspelled notices are searched for with bounded
errors: a notice with at most k errors keeps at least one of k + 1 parts unchanged, so an
Aho-Corasick pass over these parts finds every candidate place, and the regex library's
bounded-error matching verifies a short stretch around each and reports the span. The word that
names the license has a bound of its own, as another license may differ in this word alone.
Notices wrapped in comments are searched for without their line breaks and comment marks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.llm.words import ALPHANUMERIC, windows, words_of

#: Phrases whose words identify a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Short notices searched for with errors, and their labels.
NOTICES = {
    "licensed under the apache license": "apache",
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "released under the mit license": "mit",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "all rights reserved": "proprietary",
}
#: Errors (letters inserted, deleted or replaced) allowed per this many letters of a notice.
LETTERS_PER_ERROR = 10
#: Words of the notices that name the license, and the errors allowed in each. Two swapped letters are two
#: errors; in names of three or four letters these could spell another license.
NAMES = {"apache": 2, "gnu": 1, "general": 2, "lesser": 2, "mit": 1, "mozilla": 2, "attribution": 2, "zero": 1}
#: Characters that only part words: white space, and the marks and frames of comments.
_MARKS = "*/#;%!<>|\"'~=+-\\"
_PARTING = np.zeros(0x3002, bool)
_PARTING[[ord(c) for c in _MARKS] + [c for c in range(0x3001) if chr(c).isspace()]] = True

_SPAN = "struct<label:string,start:long,end:long,errors:int>"
_SCHEMA = f"id long, n_words long, phrases array<struct<label:string,word:long>>, notices array<{_SPAN}>"
_PHRASE_TYPE = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
_NOTICE_TYPE = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int32())]))
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _joined(text: str) -> tuple[str, np.ndarray]:
    """The text with one space for each run of white space and comment marks, and where its characters were."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    parting = _PARTING[np.minimum(codes, len(_PARTING) - 1)]
    kept = ~parting
    kept[1:] |= ~parting[:-1]
    kept[:1] = True
    return np.where(parting, np.uint32(0x20), codes)[kept].astype("<u4").tobytes().decode("utf-32-le"), np.flatnonzero(kept)


def _pattern(notice: str, errors: int) -> str:
    """The notice with at most so many errors, and fewer in the words that name the license."""
    import regex

    words = [f"(?:{word}){{e<={min(errors, NAMES[word])}}}" if word in NAMES else regex.escape(word) for word in notice.split(" ")]
    return f"(?b)(?:{' '.join(words)}){{e<={errors}}}"


@lru_cache(maxsize=4)
def _phrase_hashes(phrases: tuple[tuple[str, str], ...]) -> list[tuple[int, int, str]]:
    found = []
    for phrase, label in phrases:
        n = len(phrase.split())
        (words,) = words_of(pa.array([phrase]), ALPHANUMERIC)
        found.append((n, int(windows(words, n)[0][0]), label))
    return found


class _Notices:
    """Exact parts of the notices in one automaton, and a bounded-error pattern for each."""

    def __init__(self, notices: tuple[tuple[str, str], ...], letters_per_error: int):
        import ahocorasick
        import regex

        parts: dict[str, list[tuple[int, int]]] = {}
        self.patterns = []
        for k, (notice, label) in enumerate(notices):
            notice, _ = _joined(notice)
            errors = len(notice) // letters_per_error
            cuts = np.linspace(0, len(notice), errors + 2).astype(int).tolist()
            for a, b in zip(cuts, cuts[1:]):
                parts.setdefault(notice[a:b], []).append((k, a))
            self.patterns.append((label, len(notice), errors, regex.compile(_pattern(notice, errors))))
        self.automaton = ahocorasick.Automaton()
        for part, places in parts.items():
            self.automaton.add_word(part, (len(part), places))
        self.automaton.make_automaton()

    def search(self, text: str) -> list[dict]:
        text, places_in_text = _joined(text.translate(_LOWER))
        ranges: dict[int, list[list[int]]] = {}
        for last, (length, places) in self.automaton.iter(text):
            for k, offset in places:
                _, size, errors, _ = self.patterns[k]
                begin = last + 1 - length - offset - errors
                own = ranges.setdefault(k, [])
                if own and begin <= own[-1][1]:
                    own[-1][1] = max(own[-1][1], begin + size + 2 * errors)
                    own[-1][0] = min(own[-1][0], begin)
                else:
                    own.append([begin, begin + size + 2 * errors])
        found = []
        for k, own in ranges.items():
            label, _, _, pattern = self.patterns[k]
            for a, b in own:
                for m in pattern.finditer(text, max(0, a), min(len(text), b)):
                    start, end = int(places_in_text[m.start()]), int(places_in_text[m.end() - 1]) + 1
                    found.append({"label": label, "start": start, "end": end, "errors": sum(m.fuzzy_counts)})
        return sorted(found, key=lambda s: (s["start"], s["end"], s["label"]))


@lru_cache(maxsize=4)
def _searcher(notices: tuple[tuple[str, str], ...], letters_per_error: int) -> _Notices:
    return _Notices(notices, letters_per_error)


def find_notices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    letters_per_error: int = LETTERS_PER_ERROR,
) -> DataFrame:
    """Per document: ``id_col, n_words``, exact ``phrases`` (label, first word) and fuzzy ``notices``.

    A notice has its label, its span in characters and its number of errors. Letters A-Z count
    as lower-case. Null and empty texts have no words and no finds; repeated rows each get a row.
    """
    exact, fuzzy = tuple(phrases.items()), tuple(notices.items())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = _searcher(fuzzy, letters_per_error)
        for batch in batches:
            n_words = np.zeros(len(batch), np.int64)
            places: list[list[dict]] = [[] for _ in range(len(batch))]
            for words in words_of(batch.column(1), ALPHANUMERIC):
                n_words[words.rows] = words.counts()
                for n, phrase_hash, label in _phrase_hashes(exact):
                    hashes, begins = windows(words, n, whole=False)
                    for word in begins[hashes == np.uint64(phrase_hash)].tolist():
                        row = int(np.searchsorted(words.first, word, side="right")) - 1
                        places[words.rows.start + row].append({"label": label, "word": word - int(words.first[row])})
            found = [searcher.search(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words), pa.array(places, _PHRASE_TYPE), pa.array(found, _NOTICE_TYPE)],
                names=["id", "n_words", "phrases", "notices"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, _SCHEMA).withColumnRenamed("id", id_col)


def license_summary(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Labels, places and a confidence per document from the finds of ``find_notices``.

    The score is 1 with an exact phrase, otherwise 0.9 less a tenth per error of the best
    notice (at least 0.1), and 0 without any find.
    """
    words = F.transform("phrases", lambda p: p["word"])
    base = F.transform("phrases", lambda p: p["label"])
    fewest = F.array_min(F.transform("notices", lambda n: n["errors"]))
    return found.select(
        id_col,
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, F.transform("notices", lambda n: n["label"])))), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).when(F.size("notices") > 0, F.greatest(F.lit(0.1), 0.9 - fewest / 10)).otherwise(0.0).alias("score"),
        "notices",
    )
