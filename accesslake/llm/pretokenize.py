r"""Vectorized pre-tokenization for byte-level BPE, using array operations instead of a regex.

The resulting pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the pattern's lookaheads. Each class
defines a transition function of a small finite automaton. Function composition is associative, so
a parallel prefix scan computes the state before every code point, which gives the piece boundaries.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from accesslake.llm.arrays import binary_column, flat_bytes

# Character classes. LAST_SPACE and LAST_WHITE directly precede a non-whitespace character. An
# apostrophe is SHORT_SUFFIX or LONG_SUFFIX if the next one or two letters form a contraction.
_CLASSES = (
    LETTER,
    DIGIT,
    OTHER,
    WHITE,
    LAST_SPACE,
    LAST_WHITE,
    SHORT_SUFFIX,
    LONG_SUFFIX,
) = range(8)
# Automaton states. The first four continue a run of the class with the same value.
_STATES = (
    IN_LETTERS,
    IN_DIGITS,
    IN_OTHER,
    IN_WHITE,
    SPACED,
    FRESH,
    ONE_LEFT,
    TWO_LEFT,
) = range(8)

_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
# The code points with Unicode's White_Space property.
_WHITE_SPACE = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the pieces of all texts as one binary array, plus each text's offset into it."""
    data, text_offsets = flat_bytes(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(byte_offsets, text_offsets)] = True

    starts = byte_offsets[
        _mark_piece_starts(_classify(code_points, is_text_start), is_text_start[:-1])
    ]
    return binary_column(data, np.append(starts, len(data))), np.searchsorted(
        starts, text_offsets
    )


@cache
def _build_class_table() -> np.ndarray:
    code_points = np.concatenate(
        [np.arange(0xD800), np.arange(0xE000, 0x110000)]
    ).astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    characters = binary_column(data, offsets).cast(pa.large_string())
    table = np.full(0x110000, OTHER, np.uint8)
    table[code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]] = (
        LETTER
    )
    table[
        code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
    ] = DIGIT
    table[list(_WHITE_SPACE)] = WHITE
    return table


def _classify(code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    classes = _build_class_table().take(code_points)
    is_whitespace = classes == WHITE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    classes[last_whitespace] = np.where(
        code_points[last_whitespace] == ord(" "), LAST_SPACE, LAST_WHITE
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in _SUFFIXES:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_text_start[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        classes[positions] = SHORT_SUFFIX if len(suffix) == 1 else LONG_SUFFIX
    return classes


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether a code point of `char_class` starts a new piece."""
    if char_class == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (FRESH if state == ONE_LEFT else ONE_LEFT), False
    if char_class in (SHORT_SUFFIX, LONG_SUFFIX):
        if state in (IN_OTHER, SPACED):
            return IN_OTHER, False
        return (ONE_LEFT if char_class == SHORT_SUFFIX else TWO_LEFT), True
    if char_class in (LAST_SPACE, LAST_WHITE):
        return (SPACED if char_class == LAST_SPACE else FRESH), True
    return char_class, state not in (char_class, SPACED)


@cache
def _build_transition_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Enumerate all composed transition functions. A constant function's id is its output state.

    Returns the function id of each class, `composition[f, g]` for f followed by g, and
    `starts_piece[state, class]`.
    """
    transitions = np.array(
        [
            [_transition(state, char_class) for char_class in _CLASSES]
            for state in _STATES
        ]
    )
    class_functions = [tuple(transitions[:, char_class, 0]) for char_class in _CLASSES]
    functions = list(
        dict.fromkeys([(state,) * len(_STATES) for state in _STATES] + class_functions)
    )

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    for function in functions:
        composed = dict.fromkeys(compose(function, step) for step in class_functions)
        functions.extend(
            candidate for candidate in composed if candidate not in functions
        )
    composition = [
        [functions.index(compose(f, g)) for g in functions] for f in functions
    ]
    function_ids = [functions.index(function) for function in class_functions]
    return (
        np.array(function_ids, np.uint8),
        np.array(composition, np.uint8),
        transitions[:, :, 1].astype(bool),
    )


def _mark_piece_starts(classes: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    function_ids, composition, starts_piece = _build_transition_tables()
    prefixes = function_ids.take(classes)
    prefixes[is_text_start] = composition[FRESH, prefixes[is_text_start]]
    # A prefix has converged once its function is constant: earlier input cannot change its result.
    stride = 1
    while prefixes.max(initial=0) >= len(_STATES):
        prefixes[stride:] = _look_up(composition, prefixes[:-stride], prefixes[stride:])
        stride *= 2
    return _look_up(
        starts_piece, np.where(is_text_start, FRESH, np.roll(prefixes, 1)), classes
    )


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return `table[rows, columns]` via a flat `take`, several times faster than fancy indexing."""
    return table.take(rows.astype(np.uint16) * table.shape[1] + columns)
