"""Fingerprints of documents as Merkle trees, built with Spark's own functions.

Paragraphs are cut into passages at sentence ends, the beginning of each text
into words, so that short texts have parts to compare too; passages hash into
sections and sections into the root.  Equal roots mean equal texts, and where
roots differ, only sections that differ need a look at their passages.

A fingerprint is text: ``root:section.section...:passage.passage...``, hashes
in hexadecimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Longest passage in characters: text without sentence ends is cut there.
PASSAGE_CHARS = 64
#: Characters at the beginning of every text that are cut into words: a text of two passages or less is all words.
WORDS_CHARS = 2 * PASSAGE_CHARS
#: Passages hashed into one section.
SECTION_PASSAGES = 16

#: Up to a sentence end or line break, or as many characters as a passage may have; covers every character.
PASSAGES = rf"(?s).{{1,{PASSAGE_CHARS}}}?(?:(?<=[.!?])\s|\n|\z)|.{{1,{PASSAGE_CHARS}}}"
#: Words with the white space after them, long ones in parts; covers every character.
WORDS = r"\S{1,8}\s?|\s"


def passages(text: Column) -> Column:
    """The text cut into words at its beginning, then passages; joined, they are the text again.  A null or empty text has none."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(F.substring(text, 1, WORDS_CHARS), F.lit(WORDS), F.lit(0))
    rest = F.regexp_extract_all(F.substring(text, WORDS_CHARS + 1, 2**31 - 1), F.lit(PASSAGES), F.lit(0))
    return F.concat(words, rest)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text; a null text counts as empty."""
    leaves = F.transform(passages(text), F.md5)
    return F.transform(F.array(leaves), _tree)[0]  # as a lambda's argument the passages are hashed once


def _tree(leaves: Column) -> Column:
    starts = F.when(F.size(leaves) > 0, F.sequence(F.lit(1), F.greatest(F.size(leaves), F.lit(1)), F.lit(SECTION_PASSAGES))).otherwise(F.array().cast("array<int>"))
    sections = F.transform(starts, lambda start: F.md5(F.array_join(F.slice(leaves, start, SECTION_PASSAGES), ".")))
    return F.transform(F.array(sections), lambda sections: _shown(sections, leaves))[0]


def _shown(sections: Column, leaves: Column) -> Column:
    """The root over the whole hashes; those below it are shortened only here."""
    root = F.substring(F.sha2(F.array_join(sections, "."), 256), 1, 32)
    return F.concat_ws(":", root, *(F.array_join(F.transform(hashes, lambda h: F.substring(h, 1, n)), ".") for hashes, n in ((sections, 16), (leaves, 8))))


def _level(print_: Column, level: int) -> Column:
    return F.split(F.split_part(print_, F.lit(":"), F.lit(level)), r"\.")


def likeness(one: Column, other: Column) -> Column:
    """Share of the passages of the longer document that both have, from 0 to 1; 1 for equal roots."""
    a, b = F.array_distinct(_level(one, 3)), F.array_distinct(_level(other, 3))
    same = F.split_part(one, F.lit(":"), F.lit(1)) == F.split_part(other, F.lit(":"), F.lit(1))
    return F.when(same, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b)))


def changed_passages(one: Column, other: Column) -> Column:
    """Places, from 0, of the first document's passages that differ from the other's at the same place.

    Only passages of sections that differ are compared.
    """
    a, b, sections, others = _level(one, 3), _level(other, 3), _level(one, 2), _level(other, 2)
    differs = F.filter(
        F.transform(sections, lambda section, i: F.when(section.eqNullSafe(F.get(others, i)), F.lit(None)).otherwise(i)),
        lambda i: i.isNotNull(),
    )
    return F.flatten(
        F.transform(
            differs,
            lambda i: F.filter(
                F.sequence(i * SECTION_PASSAGES, F.least((i + 1) * SECTION_PASSAGES, F.size(a)) - 1),
                lambda k: ~F.get(a, k).eqNullSafe(F.get(b, k)),
            ),
        )
    )
