r"""Pre-tokenize texts for byte pair encoding (BPE) without a regular expression.

The pre-tokens (pieces) match those of the standard byte-level BPE pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, which also encodes the pattern's limited lookahead.
Each class defines a transition function of a small finite-state machine. Function composition is
associative, so a vectorized prefix scan gives the state at every code point, and therefore the
start of every piece.
"""

from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelworth.llm.arrays import binary_array

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Contraction suffixes that form a single piece with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class CharClass(IntEnum):
    OTHER = 0
    LETTER = 1
    NUMBER = 2
    BLANK = 3  # whitespace followed by more whitespace or the end of the text
    LAST_SPACE = (
        4  # a space followed by non-whitespace; becomes the prefix of that piece
    )
    LAST_BLANK = 5  # any other whitespace followed by non-whitespace
    SHORT_APOSTROPHE = 6  # starts a one-letter contraction
    LONG_APOSTROPHE = 7  # starts a two-letter contraction


class ScanState(IntEnum):
    BETWEEN_PIECES = 0
    IN_OTHERS = 1
    IN_LETTERS = 2
    IN_NUMBERS = 3
    IN_BLANKS = 4
    AFTER_SPACE = 5
    ONE_LETTER_DUE = 6
    TWO_LETTERS_DUE = 7


def _transition(state: ScanState, char_class: CharClass) -> tuple[ScanState, bool]:
    """Return the state after a code point, and whether that code point starts a piece."""
    if state == ScanState.TWO_LETTERS_DUE and char_class == CharClass.LETTER:
        return ScanState.ONE_LETTER_DUE, False
    if state == ScanState.ONE_LETTER_DUE and char_class == CharClass.LETTER:
        return ScanState.BETWEEN_PIECES, False
    next_state = {
        CharClass.OTHER: ScanState.IN_OTHERS,
        CharClass.LETTER: ScanState.IN_LETTERS,
        CharClass.NUMBER: ScanState.IN_NUMBERS,
        CharClass.BLANK: ScanState.IN_BLANKS,
        CharClass.LAST_SPACE: ScanState.AFTER_SPACE,
        CharClass.LAST_BLANK: ScanState.BETWEEN_PIECES,
        CharClass.SHORT_APOSTROPHE: ScanState.ONE_LETTER_DUE,
        CharClass.LONG_APOSTROPHE: ScanState.TWO_LETTERS_DUE,
    }[char_class]
    if char_class in (CharClass.OTHER, CharClass.LETTER, CharClass.NUMBER):
        return next_state, state not in (next_state, ScanState.AFTER_SPACE)
    if char_class == CharClass.BLANK:
        return next_state, state != next_state
    is_apostrophe = char_class in (
        CharClass.SHORT_APOSTROPHE,
        CharClass.LONG_APOSTROPHE,
    )
    if is_apostrophe and state in (ScanState.IN_OTHERS, ScanState.AFTER_SPACE):
        return ScanState.IN_OTHERS, False
    return next_state, True


class Pretokenizer:
    """A pre-tokenizer backed by lookup tables of character classes and composed transitions."""

    def __init__(self):
        self._kinds = _build_char_class_table()
        self._starts_piece = np.array(
            [
                [_transition(state, char_class)[1] for char_class in CharClass]
                for state in ScanState
            ]
        )

        # A transition is a tuple of next states. Id k is the transition for class k, and id
        # len(CharClass) + k is its start-of-text variant, which ignores the previous state.
        transitions = [
            tuple(_transition(state, char_class)[0] for state in ScanState)
            for char_class in CharClass
        ]
        transitions += [
            (transition[ScanState.BETWEEN_PIECES],) * len(ScanState)
            for transition in transitions
        ]
        base_transitions = transitions.copy()
        for first in transitions:
            composed = dict.fromkeys(
                _compose_transitions(first, second) for second in base_transitions
            )
            transitions += [
                transition for transition in composed if transition not in transitions
            ]
        transition_ids = {
            transition: index for index, transition in enumerate(transitions)
        }
        self._compositions = np.zeros((256, 256), np.uint8)
        self._compositions[: len(transitions), : len(transitions)] = [
            [
                transition_ids[_compose_transitions(first, second)]
                for second in transitions
            ]
            for first in transitions
        ]
        self._is_constant = np.array(
            [len(set(transition)) == 1 for transition in transitions]
        )
        self._results = np.array(
            [transition[0] for transition in transitions], np.uint8
        )

    def piece_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offset of each piece in the concatenated UTF-8 texts in `data`."""
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
        # Pad by two so that lookahead from the last code points stays in bounds.
        is_text_start = np.zeros(len(char_offsets) + 2, bool)
        is_text_start[np.searchsorted(char_offsets, offsets)] = True
        char_classes = self._classify(code_points, is_text_start)

        is_text_start = is_text_start[:-2]
        previous_states = np.roll(
            self._scan(char_classes + is_text_start * np.uint8(len(CharClass))), 1
        )
        previous_states[is_text_start] = ScanState.BETWEEN_PIECES
        return char_offsets[
            self._starts_piece.take(
                previous_states * np.uint8(len(CharClass)) + char_classes
            )
        ]

    def _classify(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        padded = np.append(code_points, np.zeros(2, np.uint32))
        char_classes = self._kinds.take(padded)
        is_whitespace = char_classes == CharClass.BLANK.value
        run_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:]
        )
        char_classes[run_ends] = np.where(
            padded[run_ends] == ord(" "), CharClass.LAST_SPACE, CharClass.LAST_BLANK
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for lookahead, letter in enumerate(suffix, 1):
                matches = matches[
                    (padded[matches + lookahead] == ord(letter))
                    & ~is_text_start[matches + lookahead]
                ]
            char_classes[matches] = (
                CharClass.SHORT_APOSTROPHE
                if len(suffix) == 1
                else CharClass.LONG_APOSTROPHE
            )
        return char_classes[:-2]

    def _scan(self, transition_ids: np.ndarray) -> np.ndarray:
        """Return the state after each code point, using a prefix scan with a doubling stride.

        A constant transition does not depend on earlier input, so few iterations are needed.
        """
        stride = 1
        while not self._is_constant.take(transition_ids).all():
            pairs = (
                transition_ids[:-stride].astype(np.uint16) << 8
                | transition_ids[stride:]
            )
            transition_ids[stride:] = self._compositions.take(pairs)
            stride *= 2
        return self._results.take(transition_ids)


def _compose_transitions(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


def _build_char_class_table() -> np.ndarray:
    code_points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    characters = binary_array(data, offsets).cast(pa.large_string())
    char_classes = np.full(0x110000, CharClass.OTHER, np.uint8)
    for char_class, predicate in (
        (CharClass.LETTER, pc.utf8_is_alpha),
        (CharClass.NUMBER, pc.utf8_is_numeric),
    ):
        char_classes[
            code_points[predicate(characters).to_numpy(zero_copy_only=False)]
        ] = char_class
    char_classes[[ord(character) for character in WHITE_SPACE]] = CharClass.BLANK
    return char_classes
