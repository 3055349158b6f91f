"""Pre-tokenize texts into the pieces that a byte-level tokenizer encodes independently.

The pieces are the matches of ``SPLIT_PATTERN``. Boundaries are computed from the classes of adjacent characters,
vectorized over all texts in a slice, to avoid allocating a Python string for every word in the corpus.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from readingpacks.llm.arrays import from_binary, to_binary

# The split pattern used with the public byte-level rank files, and the contraction suffixes it recognizes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def _character_offsets(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def _classify_characters(data: np.ndarray, first_bytes: np.ndarray) -> np.ndarray:
    """Return the class of each character in UTF-8 ``data``, given each character's first byte."""
    all_bytes = [bytes([byte]) for byte in range(256)]
    ascii_classes = [
        b.isalpha() * _LETTER + b.isdigit() * _NUMBER + b.isspace() * _SPACE
        for b in all_bytes
    ]
    classes = np.uint8(ascii_classes).take(first_bytes)
    non_ascii_bytes = data[data >= 0x80]
    characters = to_binary(non_ascii_bytes, _character_offsets(non_ascii_bytes)).view(
        pa.string()
    )
    masks = [
        np.asarray(predicate(characters))
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    ]
    classes[first_bytes >= 0x80] = np.select(masks, [_LETTER, _NUMBER, _SPACE], _OTHER)
    return classes


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the pieces of all texts as a flat binary array, and each text's offset into that array."""
    data, byte_offsets = from_binary(texts)
    char_offsets = _character_offsets(data)
    first_bytes = data[char_offsets[:-1]]
    text_offsets = np.searchsorted(char_offsets, byte_offsets)
    classes = _classify_characters(data, first_bytes)
    # Both masks have one entry for the boundary before each character, plus one for the end of the data.
    starts_text = np.zeros(len(char_offsets), bool)
    starts_text[text_offsets] = True
    starts_piece = starts_text.copy()
    starts_piece[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a plain space, it prefixes the next piece.
    last_spaces = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~starts_text[1:-1]
    )
    starts_piece[last_spaces] = True
    starts_piece[last_spaces + 1] = first_bytes[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((first_bytes == ord("'")) & starts_piece[:-1])
    for suffix in CONTRACTIONS:
        ends = apostrophes + 1
        for letter in suffix:
            ends = ends[~starts_text[ends]]
            ends = ends[first_bytes[ends] == letter] + 1
        starts_piece[ends - len(suffix)], starts_piece[ends] = False, True

    boundaries = np.flatnonzero(starts_piece)
    return to_binary(data, char_offsets[boundaries]), np.searchsorted(
        boundaries, text_offsets
    )
