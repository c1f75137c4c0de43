"""Find license notices in texts: exact phrases, and blocks that hold most of a known notice."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a license.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Creative Commons conditions, with the ways to write them; the second is that of the full notice.
CONDITIONS = {
    "nc": ("nc", "noncommercial", "non commercial"),
    "nd": ("nd", "noderivatives", "no derivatives", "noderivs"),
    "sa": ("sa", "sharealike", "share alike"),
}

#: Creative Commons licenses and their conditions, in the order in which notices give them.
CREATIVE_COMMONS = {"cc-by": (), "cc-by-nc": ("nc",), "cc-by-nd": ("nd",), "cc-by-sa": ("sa",), "cc-by-nc-nd": ("nc", "nd"), "cc-by-nc-sa": ("nc", "sa")}

#: Opening sentences of common license notices; one license may have several.
NOTICES = {
    label: (" ".join(["licensed under cc by", *short, "4 0"]),
            " ".join(["this work is licensed under a creative commons attribution", *(CONDITIONS[one][1] for one in short), "4 0 international license"]))
    for label, short in CREATIVE_COMMONS.items()
} | {
    "apache": "licensed under the apache license version 2 0 you may not use this file except in compliance with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files to deal in the software without restriction",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
}

#: Part of a notice's distinct words that a block must hold.
CONTAINMENT = 0.8

#: Digits, a-z and every byte of non-ASCII characters stay; A-Z becomes a-z; the rest separates words.
_TO_WORDS = bytes(
    c if c >= 0x80 or chr(c) in "0123456789abcdefghijklmnopqrstuvwxyz" else c + 32 if chr(c) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else 0x20
    for c in range(256)
)


def text_words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text; none for NULL."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


def phrase_places(words: list[bytes], phrases: Mapping[str, str]) -> list[tuple[int, str]]:
    """(word index, label) of every place where a phrase's words stand consecutively."""
    line = b" " + b" ".join(words) + b" "
    found = []
    for phrase, label in phrases.items():
        sought = b" " + phrase.encode() + b" "
        place, counted, at = 0, 0, line.find(sought)
        while at >= 0:
            place, counted = place + line.count(b" ", counted, at), at
            found.append((place, label))
            at = line.find(sought, at + 1)
    return found


_WRITTEN = "|".join(way for ways in CONDITIONS.values() for way in ways)
_NAMED = re.compile(rf" (?:cc by|creative commons attribution)((?: (?:{_WRITTEN})(?= ))*) ")


def creative_commons(words: list[bytes]) -> set[str]:
    """The Creative Commons licenses that are named in full; their notices differ in one or two words."""
    line = b" ".join([b"", *words, b""]).decode("utf-8", "replace")
    return {
        "-".join(["cc-by", *(short for short, ways in CONDITIONS.items() if any(f" {way} " in f"{named[1]} " for way in ways))])
        for named in _NAMED.finditer(line)
    }


def texts_of(notices: str | tuple[str, ...]) -> tuple[str, ...]:
    return (notices,) if isinstance(notices, str) else notices


class NoticeIndex:
    """Containment search for notices, with words ordered from rare to frequent in the corpus.

    A block with a share ``containment`` of a notice's n words lacks at most
    n - need of them, so it holds one of the notice's n - need + 1 rarest
    words. Only blocks around those are looked at (prefix filter); a block
    with fewer than ``need`` distinct words is left out (length filter), and so
    is one whose rarest common word stands so late in the order that too few
    words follow (positional filter). What remains is counted exactly.
    A notice of n words is sought in blocks of 2n words, one every n words, so
    any stretch of n + 1 words lies within one block. A Creative Commons notice
    counts only where the block names that very license.
    """

    def __init__(self, notices: Mapping[str, str | tuple[str, ...]], frequency: Mapping[bytes, int], containment: float):
        self.notices, self.by_word = [], {}
        for label, notice in sorted((label, one) for label, several in notices.items() for one in texts_of(several)):
            length = len(text_words(notice))
            words = sorted(set(text_words(notice)), key=lambda word: (frequency.get(word, 0), word))
            need = max(1, -int(-containment * len(words) // 1))
            for rank, word in enumerate(words[: len(words) - need + 1]):
                self.by_word.setdefault(word, []).append((len(self.notices), rank))
            self.notices.append((label, length, frozenset(words), need))

    def search(self, words: list[bytes]) -> dict[str, float]:
        """The greatest containment of each notice that some block holds."""
        if self.by_word.keys().isdisjoint(words):
            return {}
        rarest: dict[tuple[int, int], int] = {}
        for place, word in enumerate(words):
            for notice, rank in self.by_word.get(word, ()):
                block = place // self.notices[notice][1]
                for at in (block - 1, block) if block else (0,):
                    rarest[notice, at] = min(rank, rarest.get((notice, at), rank))
        found: dict[str, float] = {}
        for (notice, at), rank in rarest.items():
            label, length, sought, need = self.notices[notice]
            stretch = words[at * length : (at + 2) * length]
            block = set(stretch)
            if len(block) < need or len(sought) - rank < need:
                continue
            if label in CREATIVE_COMMONS and label not in creative_commons(stretch):
                continue
            if (common := len(block & sought)) >= need:
                found[label] = max(found.get(label, 0.0), common / len(sought))
        return found


def word_frequency(docs: DataFrame, vocabulary: frozenset[bytes], text: str = "text") -> dict[bytes, int]:
    """In how many texts of the corpus each word of ``vocabulary`` stands; the result is no larger than that."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = dict.fromkeys(vocabulary, 0)
        for batch in batches:
            for one in batch.column(0):
                for word in vocabulary.intersection(text_words(one.as_py())):
                    seen[word] += 1
        yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})

    counted = docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row.word): row.n for row in counted.collect()}


def scan_licenses(docs: DataFrame, text: str = "text", phrases: Mapping[str, str] = PHRASES,
                  notices: Mapping[str, str | tuple[str, ...]] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Add a column ``license`` that tells which licenses each whole text names.

    Its fields: ``n_words``; ``n_base``, the places where one of ``phrases``
    stands; ``first_word`` and ``last_word``, the word index of the first and
    last of them (NULL without any); ``base_labels`` of the phrases and
    ``labels`` of phrases and notices together, each distinct, sorted and
    joined by commas; ``score``, 1 where a phrase stands, else the greatest
    part of a notice that a block of the text holds, 0 below ``containment``.
    A NULL or empty text has no words and empty labels. A column of ``docs``
    named ``license`` is replaced.
    """
    vocabulary = frozenset(word for several in notices.values() for notice in texts_of(several) for word in text_words(notice))
    index = NoticeIndex(notices, word_frequency(docs, vocabulary, text), containment)

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for one in texts:
            words = text_words(one)
            places = phrase_places(words, phrases)
            near = index.search(words)
            at = [place for place, _ in places]
            base = {label for _, label in places}
            rows.append((len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted(base)),
                         ",".join(sorted(base | near.keys())), 1.0 if base else max(near.values(), default=0.0)))
        columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        return pd.DataFrame(rows, columns=columns).astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn("license", scan(F.col(text)))
