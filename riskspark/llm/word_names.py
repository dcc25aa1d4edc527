"""The words of many texts at once, cut where byte-level BPE cuts too."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Splits a text into the pieces that byte-level BPE encodes separately.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
split = regex.compile(PATTERN).findall

#: A blank before white space or the end of a text.
_LOOSE = " (?:[\\s\x0b\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]|$)"


def _name(word: str) -> str:
    return word[1:] if word.startswith(" ") and not word.startswith("  ") else " " + word


def words_of(names: list[str]) -> list[str]:
    """The words that have these names."""
    return [name[1:] if name.startswith(" ") else " " + name for name in names]


def cut(texts: pa.Array, added: Sequence[str] = ()) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all texts by their names, where those of each text end, and the texts' order in that.

    A space before a character that is no white space always starts a new word.
    As most words start with one, a word's name leaves it out; any other gets
    one in front.  Texts with other spaces come last, cut by the split pattern;
    so do those that spell out an ``added`` token, which are not cut at all.
    """
    odd = pc.match_substring_regex(texts, _LOOSE)
    for token in added:
        odd = pc.or_(odd, pc.match_substring(texts, token))
    odd = odd.to_numpy(zero_copy_only=False)
    order = np.argsort(odd, kind="stable")
    parts = pc.split_pattern(texts.filter(pa.array(~odd)), " ")
    plain, ends = parts.flatten(), parts.offsets.to_numpy()
    first = np.zeros(len(plain), bool)
    first[ends[:-1]] = True
    # A text that begins with a space has an empty first word, which has no ids.
    plain = pc.replace_with_mask(plain, pa.array(first), pc.binary_join_element_wise(" ", plain.filter(pa.array(first)), ""))
    rest = [[_name(word) for word in ([text] if any(token in text for token in added) else split(text))]
            for text in texts.filter(pa.array(odd)).to_pylist()]
    names = pa.concat_arrays([plain, pa.array(chain.from_iterable(rest), pa.string())])
    return names, np.append(ends, ends[-1] + np.cumsum([*map(len, rest)], dtype=np.int64)).astype(np.int64), order
