"""Splits texts into the pieces that byte-level BPE merges within, without regular expressions.

The rule is the usual one of byte-level vocabularies: English contractions, runs of letters,
of numbers or of other signs, each with one leading space, and runs of white space that leave
their last character to what follows. It is written here as a small automaton. Every character
is a function from the automaton's states to its states; composing such functions is
associative, so whole batches are scanned block by block with numpy."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa

LETTER, NUMBER, SIGN, SPACES, LEADING_SPACE, LONE_SPACE, SHORT_FORM, LONG_FORM = range(8)
FRESH, IN_LETTERS, IN_NUMBERS, IN_SIGNS, IN_SPACES, AFTER_SPACE, ONE_LEFT, TWO_LEFT = range(8)
TEXT_START = 8  # added to the symbol of a text's first character

# Unicode's White_Space property.
WHITE_SPACE = (
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)

BLOCK = 128


def character_classes() -> np.ndarray:
    """LETTER, NUMBER, SIGN or SPACES for every code point."""
    classes = np.full(0x110000, SIGN, np.uint8)
    for i in range(0x110000):
        kind = unicodedata.category(chr(i))[0]
        if kind == "L":
            classes[i] = LETTER
        elif kind == "N":
            classes[i] = NUMBER
    classes[list(WHITE_SPACE)] = SPACES
    return classes


def transitions() -> tuple[np.ndarray, np.ndarray]:
    """For symbol * 8 + state: the next state, and whether a piece starts at the character."""
    step = np.zeros((16, 8), np.uint8)
    starts = np.ones((16, 8), bool)
    for symbol, run in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (SIGN, IN_SIGNS), (SPACES, IN_SPACES)):
        step[symbol] = run
        starts[symbol, run] = False
        if symbol != SPACES:
            starts[symbol, AFTER_SPACE] = False
    # The letters of a contraction belong to it; the piece after it starts afresh.
    step[LETTER, ONE_LEFT], step[LETTER, TWO_LEFT] = FRESH, ONE_LEFT
    starts[LETTER, [ONE_LEFT, TWO_LEFT]] = False
    step[LEADING_SPACE], step[LONE_SPACE] = AFTER_SPACE, FRESH
    # An apostrophe opens a contraction only where a piece starts.
    for symbol, left in ((SHORT_FORM, ONE_LEFT), (LONG_FORM, TWO_LEFT)):
        step[symbol] = left
        step[symbol, [IN_SIGNS, AFTER_SPACE]] = IN_SIGNS
        starts[symbol, [IN_SIGNS, AFTER_SPACE]] = False
    step[TEXT_START:], starts[TEXT_START:] = step[:TEXT_START, :1], True
    return step.ravel(), starts.ravel()


def symbols(codes: np.ndarray, text_starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Symbols of the characters, which hold what has to be known of the next two."""
    out = classes[codes]
    n = len(out)
    last = np.zeros(n + 2, bool)
    last[text_starts[1:] - 1] = True
    last[n - 1 :] = True
    spaces = np.flatnonzero(out == SPACES)
    before_sign = spaces[~last[spaces]]
    before_sign = before_sign[classes[codes[before_sign + 1]] != SPACES]
    marks = np.flatnonzero(codes == ord("'"))
    if marks.size:
        following = np.concatenate([codes, np.zeros(2, codes.dtype)])
        one, two = following[marks + 1], following[marks + 2]
        one = np.where(last[marks], 0, one)
        two = np.where(last[marks] | last[marks + 1], 0, two)
        out[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_FORM
        pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
        out[marks[np.logical_or.reduce(pairs)]] = LONG_FORM
    out[before_sign] = np.where(codes[before_sign] == 0x20, LEADING_SPACE, LONE_SPACE)
    out[text_starts] += TEXT_START
    return out


class Splitter:
    """Finds the piece starts of many texts at once."""

    def __init__(self):
        self.classes = character_classes()
        step, self.starts = transitions()
        self.table = step.tobytes().ljust(256, b"\0")

    def step(self, moves: np.ndarray) -> np.ndarray:
        """Next states for an array of symbol * 8 + state; ``bytes.translate`` is the fastest lookup."""
        return np.frombuffer(moves.tobytes().translate(self.table), np.uint8).reshape(moves.shape)

    def states(self, symbols: np.ndarray) -> np.ndarray:
        """The automaton's state before each character."""
        n = len(symbols)
        blocks = -(-n // BLOCK)
        padded = np.zeros(blocks * BLOCK, np.uint8)
        padded[:n] = symbols
        columns = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T) * np.uint8(8)
        # The function of each whole block, for all eight states.
        whole = np.tile(np.arange(8, dtype=np.uint8), (blocks, 1))
        for column in columns:
            whole = self.step(column[:, None] + whole)
        # Prefix composition over the blocks, doubling the reach each time.
        whole, reach = whole.copy(), 1
        while reach < blocks:
            whole[reach:] = np.take_along_axis(whole[reach:], whole[:-reach], axis=1)
            reach *= 2
        state = np.concatenate([np.zeros(1, np.uint8), whole[:-1, FRESH]])
        out = np.empty((BLOCK, blocks), np.uint8)
        for i, column in enumerate(columns):
            out[i] = state
            state = self.step(column + state)
        return out.T.ravel()[:n]

    def pieces(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts in one array, and for each text the number of pieces before
        it (with the total at the end)."""
        joined = "".join(texts)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        edges = np.concatenate([[0], np.cumsum(lengths)])
        if not joined:
            return pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        found = symbols(codes, edges[:-1][lengths > 0], self.classes)
        starts = np.flatnonzero(self.starts[found * np.uint8(8) + self.states(found)])
        data = joined.encode()
        characters = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        cuts = np.append(characters[starts], len(data)).astype(np.int32)
        return pa.StringArray.from_buffers(len(starts), pa.py_buffer(cuts), pa.py_buffer(data)), np.searchsorted(starts, edges)
