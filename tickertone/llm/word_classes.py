"""Tokenization for the quality model: known words are kept, and others map to their word shape.

Shapes such as `Aa` or `a,` let the model distinguish an unseen name or number from symbols.
"""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickertone.llm.batches import (
    as_strings,
    from_strings,
    lengths_to_offsets,
    offsets_after_drop,
)

# Negative token ids are reserved for word shapes.
START, UNKNOWN, REPEAT, FIRST_WORD = range(4)


def map_words_to_tokens(
    token_ids: np.ndarray, codes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Map every word in the texts to a token, given the `token_ids` of the distinct words.

    A word that repeats the previous one maps to `REPEAT`, because a run of one high-probability
    word would otherwise score as high-quality text.
    """
    is_repeat = np.zeros(len(codes) + 1, bool)
    is_repeat[1:-1] = codes[1:] == codes[:-1]
    is_repeat[offsets] = False
    return np.where(is_repeat[:-1], REPEAT, token_ids.take(codes))


def get_word_shapes(words: pa.StringArray) -> pa.StringArray:
    """Collapse runs of capitals to `A`, other letters to `a`, digits to `0`. Keep ASCII symbols."""
    text = from_strings(words)[0].tobytes().decode()
    classes = _build_shape_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    )
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
    is_repeat = np.zeros(len(classes) + 1, bool)
    is_repeat[1:-1] = (classes[1:] == classes[:-1]) & np.isin(classes[1:], list(b"Aa0"))
    is_repeat[offsets] = False
    return as_strings(classes[~is_repeat[:-1]], offsets_after_drop(offsets, is_repeat))


def ngrams(tokens: np.ndarray, offsets: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token, as one array per position, padded with `START`."""
    grams = [tokens]
    starts = offsets[:-1][np.diff(offsets) > 0]
    for _ in range(1, order):
        grams.insert(0, np.roll(grams[0], 1))
        grams[0][starts] = START
    return grams


@cache
def _build_shape_table() -> np.ndarray:
    """Build a lookup table from each code point to its character class in a word shape."""

    def classify_char(char: str) -> str:
        category = unicodedata.category(char)
        if category[0] in "LM":
            return "A" if category in ("Lu", "Lt") else "a"
        return "0" if category[0] == "N" else char if char.isascii() else "~"

    classes = "".join(
        classify_char(chr(code_point)) for code_point in range(sys.maxunicode + 1)
    )
    return np.frombuffer(classes.encode(), np.uint8)
