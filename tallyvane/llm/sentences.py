"""Sentence splitting and word tokenisation that reverses common word obfuscations."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyvane.llm import arrays

# Longer sentences are split into chunks so that length alone does not increase their weight.
MAX_WORDS = 24

_SENTENCE_END = r"[.!?]+\s|[。！？]"
_WORD_BREAK = r"[,;:/()\"，、]([\pL])"
_NON_WORD_CHARS = r"[^\pL\pM\pZ\s]+"


class Sentences(NamedTuple):
    """Sentence ``i`` belongs to text ``texts[i]`` and starts at offset ``starts[i]`` in ``words``."""

    texts: np.ndarray
    starts: np.ndarray
    words: pa.DictionaryArray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences and return the distinct lowercase words of each.

    Symbols and digits inside a word are removed and consecutive single letters are merged, so
    ``w.o.r.d``, ``wo*rd`` and ``w o r d`` all normalise to ``word``.
    """
    cleaned = pc.utf8_lower(texts)
    for pattern, replacement in (
        (_SENTENCE_END, "\n"),
        (_WORD_BREAK, r" \1"),
        (_NON_WORD_CHARS, ""),
    ):
        cleaned = pc.replace_substring_regex(cleaned, pattern, replacement)
    lines = pc.split_pattern(cleaned, "\n")
    tokens = pc.utf8_split_whitespace(lines.flatten())
    lengths = pc.utf8_length(tokens.flatten()).to_numpy()
    starts = np.flatnonzero(lengths)
    line_idx = tokens.value_parent_indices().to_numpy()
    text_idx = lines.value_parent_indices().to_numpy()[line_idx]

    # Adjacent tokens form a run, and so merge, only if they are single letters from the same text.
    starts = starts[
        arrays.find_run_starts(
            np.where(lengths[starts] == 1, ~text_idx[starts], starts)
        )
    ]
    data, offsets = arrays.to_bytes_and_offsets(tokens.flatten())
    words = arrays.from_bytes_and_offsets(
        data, np.append(offsets[starts], len(data))
    ).dictionary_encode()

    is_first_word = arrays.position_in_run(line_idx[starts]) % MAX_WORDS == 0
    pairs = np.sort(np.cumsum(is_first_word) << 32 | words.indices.to_numpy())
    pairs = pairs[arrays.find_run_starts(pairs)]
    distinct = pa.DictionaryArray.from_arrays(
        pairs & 0xFFFFFFFF, words.dictionary.cast("string")
    )
    return Sentences(
        text_idx[starts[is_first_word]], arrays.find_run_starts(pairs >> 32), distinct
    )
