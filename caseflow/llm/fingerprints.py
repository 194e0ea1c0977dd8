"""Fingerprints of texts from spot signatures, and how alike two fingerprints are.

A spot signature is a common word, the anchor, with the next content words after it. Prose is full of
anchors while menus and lists have few, so the set of a text's signatures speaks for its running text. Two
sets are compared by Jaccard similarity. The ratio of their sizes bounds it, so where a least similarity is
given, pairs whose sizes rule it out are not compared.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa

from caseflow.llm.spans import _LOWER, mix, ranges, span_hashes, utf8, word_spans

CHAIN = 2
"""Content words that follow an anchor in its signature."""

ANCHORS = """
a an and are as at be by for from had has have he her his i in is it its not of on or she that the their they this to was were which with you
au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous par pas pour que qui se son sur un une vous
als auch auf aus bei das dem den der des die ein eine einen er es für ich im ist mit nicht sich sie sind und von war wie wir zu zum zur
al como con del el ella es esta este la las lo los más no o para pero por que se sin su sus un una y
""".split()
"""Frequent function words of English, French, German and Spanish."""

_WORD = _LOWER.copy()
_WORD[[b for b in range(33, 127) if not chr(b).isalnum()]] = 0x20  # marks part words


def signatures(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct signatures of all texts in ascending order as uint32, and each text's first one.

    A text that has words but no anchor with content words after it gets one signature made of all its words.
    """
    data, offsets = utf8(column)
    data = _WORD[data]
    start, end, first = word_spans(data, offsets)
    words = span_hashes(data, start, end)
    anchor = np.isin(words, _anchor_hashes())
    content = np.flatnonzero(~anchor)
    text = np.repeat(np.arange(len(column)), np.diff(first))
    at = np.flatnonzero(anchor)
    after = np.searchsorted(content, at)  # place of the first content word behind each anchor
    made = words[at]
    whole = after + CHAIN <= len(content)
    for k in range(CHAIN):
        word = content[np.minimum(after + k, len(content) - 1)] if len(content) else at
        whole &= text[word] == text[at]
        made = mix(made + words[word])
    made, owner = made[whole], text[at][whole]
    none = np.setdiff1d(np.flatnonzero(np.diff(first)), owner)
    rest = np.array([np.bitwise_xor.reduce(mix(words[a:b] + np.arange(b - a, dtype=np.uint64))) for a, b in zip(first[none], first[none + 1], strict=True)], np.uint64)
    keys = np.unique((np.concatenate([owner, none]).astype(np.uint64) << np.uint64(32)) | (np.concatenate([made, rest]) >> np.uint64(32)))
    return (keys & np.uint64(0xFFFFFFFF)).astype("<u4"), np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(32))


def _anchor_hashes() -> np.ndarray:
    data, offsets = utf8(pa.array([" ".join(ANCHORS)]))
    start, end, _ = word_spans(data, offsets)
    return span_hashes(data, start, end)


def fingerprints(made: np.ndarray, first: np.ndarray) -> pa.Array:
    """Each text's signatures as one string; equal texts have equal strings, and texts without words an empty one."""
    return pa.array([base64.b64encode(made[a:b]).decode() for a, b in zip(first[:-1], first[1:], strict=True)], pa.string())


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], least: float = 0.0) -> np.ndarray:
    """Jaccard similarity of each pair of signature sets, 0 where it is below `least`; two empty sets are equal."""
    size_a, size_b = np.diff(a[1]), np.diff(b[1])
    large, small = np.maximum(size_a, size_b), np.minimum(size_a, size_b)
    open_pairs = np.flatnonzero((small > 0) & (small >= least * large))
    keys = []
    for (values, first), size in ((a, size_a), (b, size_b)):
        own = values[ranges(first[open_pairs], size[open_pairs])].astype(np.uint64)
        keys.append(own | (np.repeat(open_pairs, size[open_pairs]).astype(np.uint64) << np.uint64(32)))
    both = np.intersect1d(*keys, assume_unique=True) >> np.uint64(32)
    common = np.bincount(both.astype(np.int64), minlength=len(size_a))
    alike = np.where(large == 0, 1.0, common / np.maximum(size_a + size_b - common, 1))
    return np.where(alike >= least, alike, 0.0)
