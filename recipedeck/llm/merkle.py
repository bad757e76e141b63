"""Document fingerprints: a Merkle tree over paragraphs and sections.

Paragraphs are the lines of a text; a section is a run of them that ends after a
paragraph chosen by its own digest, so an inserted paragraph leaves the other
sections as they were.  The root digests the sections' digests, which digest the
paragraphs': equal roots mean equal texts.  Two trees are compared from the top:
only sections that differ are opened, and only paragraphs that differ in them are
compared by their phrases, of a few words each.

A fingerprint is written ``root:section;section...``, a section as
``digest/paragraph,paragraph...`` and a paragraph as its digest and the hashes of
its phrases, all in hexadecimal digits. Rows are fingerprinted one by one, so
repeated rows and empty tables need no care.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

#: Up to four words with the spaces after them, ending early at the end of a sentence.
_PHRASE = re.compile(r"(?:[^ ]*[^ .!?] +){0,3}[^ ]* *")
_MARK_BYTES = 4
_DIGEST_BYTES = 16
_DIGEST_CHARS = 2 * _DIGEST_BYTES
_PARAGRAPHS_PER_SECTION = 4


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=_DIGEST_BYTES).digest()


def text_fingerprint(text: str | None) -> str:
    """The fingerprint of a text; a null text has that of an empty one."""
    sections, section_digests, paragraphs, digests = [], [], [], []
    mark = xxhash.xxh32_digest

    def close_section():
        section_digests.append(_digest(b"".join(digests)))
        sections.append(f"{section_digests[-1].hex()}/{','.join(paragraphs)}")
        paragraphs.clear()
        digests.clear()

    for paragraph in (text or "").split("\n"):
        digest = _digest(paragraph.encode())
        digests.append(digest)
        marks = b"".join([mark(phrase) for phrase in _PHRASE.findall(paragraph) if phrase])
        paragraphs.append((digest + marks).hex())
        if digest[0] % _PARAGRAPHS_PER_SECTION == 0:
            close_section()
    if digests:
        close_section()
    return f"{_digest(b''.join(section_digests)).hex()}:{';'.join(sections)}"


def _apart(one: list[str], other: list[str]) -> tuple[list[str], list[str]]:
    """The branches of each side that the other lacks, told by their digests."""
    def lacking(branches: list[str], others: list[str]) -> list[str]:
        left = Counter(branch[:_DIGEST_CHARS] for branch in others)
        missing = []
        for branch in branches:
            left[branch[:_DIGEST_CHARS]] -= 1
            if left[branch[:_DIGEST_CHARS]] < 0:
                missing.append(branch)
        return missing

    return lacking(one, other), lacking(other, one)


def _paragraphs(sections: list[str]) -> list[str]:
    return [paragraph for section in sections for paragraph in section.partition("/")[2].split(",")]


def _marks(paragraphs: list[str]) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(p[_DIGEST_CHARS:] for p in paragraphs)), np.uint32)


def _mark_count(sections: list[str]) -> int:
    """Phrases in sections, from how long they are written."""
    return sum((len(section) - _DIGEST_CHARS - (section.count(",") + 1) * (_DIGEST_CHARS + 1)) // (2 * _MARK_BYTES)
               for section in sections)


def fingerprint_likeness(one: str, other: str) -> float:
    """The share of phrases that two texts have in common, 1 for equal roots.

    Equal sections and paragraphs count with all their phrases, unopened.
    """
    if one.split(":")[0] == other.split(":")[0]:
        return 1.0
    trees = [fingerprint.split(":")[1].split(";") for fingerprint in (one, other)]
    total = sum(map(_mark_count, trees))
    paragraphs = _apart(*map(_paragraphs, _apart(*trees)))
    (left, left_count), (right, right_count) = (np.unique(_marks(side), return_counts=True) for side in paragraphs)
    _, at_left, at_right = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    differing = left_count.sum() + right_count.sum() - 2 * np.minimum(left_count[at_left], right_count[at_right]).sum()
    return float(1 - differing / total) if total else 0.0


def differing_sections(one: str, other: str) -> list[int]:
    """Numbers of the sections of ``one`` that ``other`` lacks: where an edit is."""
    others = {section[:_DIGEST_CHARS] for section in other.split(":")[1].split(";")}
    return [place for place, section in enumerate(one.split(":")[1].split(";"))
            if section[:_DIGEST_CHARS] not in others]


@F.arrow_udf(StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([text_fingerprint(text.as_py()) for text in texts], pa.string())


@F.arrow_udf(DoubleType())
def _likenesses(ones: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array([fingerprint_likeness(one.as_py(), other.as_py()) if one.is_valid and
                     other.is_valid else None for one, other in zip(ones, others)], pa.float64())


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text."""
    return _fingerprints(text)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; null if one is null."""
    return _likenesses(one, other)
