"""Find licence notices in texts, misspelt ones included.

A notice with at most k edits, cut into k + 1 pieces, holds at least one
piece unchanged. So the exact pieces of all notices are searched first, in
one pass over the text, and only around them a regular expression with
bounded errors verifies the notice and counts its edits. The words that name
the licence must be unchanged.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that settle a label by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Usual short notices, lower-cased, with single spaces for punctuation: the label and the words that tell the
# licence from similar ones, which must be spelt right.
NOTICES = {
    "released under the mit license": ("mit", "mit"),
    "permission is hereby granted free of charge to any person obtaining a copy": ("mit", "free of charge"),
    "licensed under the apache license version 2 0": ("apache", "apache"),
    "licensed under the gnu general public license version 3": ("gpl", "gnu general"),
    "redistribution and use in source and binary forms with or without modification are permitted": ("bsd", "source and binary"),
    "subject to the terms of the mozilla public license v 2 0": ("mpl", "mozilla"),
    "licensed under cc by nc 4 0": ("cc-by-nc", "cc by nc 4"),
    "licensed under a creative commons attribution 4 0 international license": ("cc-by", "attribution 4"),
}

# One edit is allowed for so many characters of a notice.
CHARS_PER_EDIT = 12

_SCHEMA = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, " \
          "labels array<string>, score double, notices array<struct<label:string,start:long,end:long,edits:int>>"
_PLAIN = bytes(c + 32 if 65 <= c < 91 else c if c > 127 or chr(c) in string.ascii_lowercase + string.digits else 32 for c in range(256))


@cache
def _search() -> tuple[ahocorasick.Automaton, dict[str, regex.Pattern]]:
    pieces: dict[str, list[tuple[str, int, int]]] = {}
    patterns = {}
    for notice in NOTICES:
        edits = len(notice) // CHARS_PER_EDIT
        cuts = [i * len(notice) // (edits + 1) for i in range(edits + 2)]
        for start, end in zip(cuts, cuts[1:]):
            pieces.setdefault(notice[start:end], []).append((notice, start, edits))
        patterns[notice] = regex.compile(f"(?b)(?:{regex.escape(notice, literal_spaces=True)}){{e<={edits}}}")
    seeds = ahocorasick.Automaton()
    for piece, places in pieces.items():
        seeds.add_word(piece, (len(piece), places))
    seeds.make_automaton()
    return seeds, patterns


def _names(text: str, match: regex.Match, words: str) -> bool:
    """Whether the words that the match touches include ``words``."""
    end = text.find(" ", match.end() - 1)
    touched = text[text.rfind(" ", 0, match.start() + 1) + 1: end if end >= 0 else len(text)]
    return f" {words} " in f" {touched} "


def find_notices(text: str) -> list[dict]:
    """Notices in a plain text (lower case, single spaces): label, start and
    end in words, and edits. Of overlapping hits of one label the one with
    the fewest edits stays."""
    seeds, patterns = _search()
    tried, found = {}, []
    for last, (size, places) in seeds.iter(text):
        for notice, offset, edits in places:
            done = tried.get(notice, 0)
            if last < done:
                continue
            start = max(done, last + 1 - size - offset - edits)
            match = patterns[notice].search(text, start, min(len(text), start + len(notice) + 3 * edits))
            if match and _names(text, match, NOTICES[notice][1]):
                found.append((sum(match.fuzzy_counts), match.start(), match.end(), NOTICES[notice][0]))
                tried[notice] = match.end()
    kept: list[tuple] = []
    for hit in sorted(found):
        if all(hit[3] != k[3] or hit[2] <= k[1] or k[2] <= hit[1] for k in kept):
            kept.append(hit)
    return [{"label": label, "start": text.count(" ", 0, start + 1), "end": text.count(" ", 0, end - 1) + 1, "edits": edits}
            for edits, start, end, label in sorted(kept, key=lambda k: k[1:])]


def _phrases(padded: bytes) -> Iterator[tuple[int, str]]:
    for phrase, label in PHRASES.items():
        sought = f" {phrase} ".encode()
        at = padded.find(sought)
        while at >= 0:
            yield padded.count(b" ", 0, at), label
            at = padded.find(sought, at + 1)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = None
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            words = (text.as_py() or "").encode().translate(_PLAIN).split(b" ")
            words = [w for w in words if w]
            plain = b" ".join(words)
            places = list(_phrases(b" " + plain + b" "))
            notices = find_notices(plain.decode())
            starts = [start for start, _ in places]
            exact = {label for _, label in places}
            score = max([0.0, *(1.0 for _ in exact), *(1 - n["edits"] / CHARS_PER_EDIT / (n["end"] - n["start"]) for n in notices)])
            rows.append({"doc_id": doc_id, "n_words": len(words), "n_base": len(places), "first_word": min(starts, default=None),
                         "last_word": max(starts, default=None), "base_labels": sorted(exact),
                         "labels": sorted(exact | {n["label"] for n in notices}), "score": max(0.0, score), "notices": notices})
        schema = schema or pa.schema([
            ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
            ("last_word", pa.int64()), ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())),
            ("score", pa.float64()), ("notices", pa.list_(pa.struct([
                ("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())])))])
        yield pa.RecordBatch.from_pylist(rows, schema)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in each whole text, one row per input row.

    Words are lower-cased runs of letters, digits and non-ASCII characters,
    counted from 0. ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` describe the exact phrases; ``notices`` are the fuzzy
    finds, ``labels`` both together, and ``score`` is 1 for an exact phrase,
    less with each edit, and 0 without a find. Null and empty texts have no
    words and no finds.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan, _SCHEMA)
