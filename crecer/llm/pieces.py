"""Cutting texts into pieces for byte-level BPE, as a finite-state transducer.

Byte-level BPE merges bytes only inside pieces: contractions, runs of letters,
numbers or other signs with at most one leading space, and runs of white space.
The split pattern is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Here it is compiled into a table: a state and a character class give the next
state and mark where pieces start (at this character, or one character back,
which settles the pattern's look-ahead).  The text is cut into chunks of equal
length; every chunk's map from entry state to exit state is found for all
states at once, the maps are composed by a parallel prefix scan, and with the
entry states known all chunks mark their pieces side by side.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

LETTER, SHORT, OPENS_E, OPENS_L, E, NUMBER, OTHER, QUOTE, SPACE, BLANK, END = range(11)
UNKNOWN = 255
CHUNK = 64  # characters whose state map is built at once
SETTLE = 8  # characters after which most chunks end alike from any state

# States: a run of letters, numbers or signs; a quote that may open a
# contraction, with the letter it then needs; white space of one or more
# characters, ending in a space or another blank; and no open piece.
STATES = ("clear", "letters", "numbers", "signs", "quote", "needs_e", "needs_l", "space", "blank", "spaces", "blanks")
AT, BEFORE = 1, 2  # a piece starts at this character; at the one before


def _step(state: str, kind: int) -> tuple[str, int]:
    """Next state and marks for one character class."""
    if kind == END:
        return "clear", AT | (BEFORE if state in ("needs_e", "needs_l") else 0)
    if kind in (SPACE, BLANK):
        marks = BEFORE if state in ("needs_e", "needs_l") else 0
        if state in ("space", "blank", "spaces", "blanks"):
            return ("spaces" if kind == SPACE else "blanks"), marks
        return ("space" if kind == SPACE else "blank"), marks | AT
    letter = kind in (LETTER, SHORT, OPENS_E, OPENS_L, E)
    if state == "quote" and letter:
        if kind == SHORT:
            return "clear", 0
        if kind in (OPENS_E, OPENS_L):
            return ("needs_e" if kind == OPENS_E else "needs_l"), 0
        return "letters", AT
    if (state, kind) in (("needs_e", E), ("needs_l", OPENS_L)):
        return "clear", 0
    marks = 0
    if state in ("needs_e", "needs_l"):  # no contraction: that letter opened a run
        state, marks = "letters", BEFORE
    run = "letters" if letter else "numbers" if kind == NUMBER else "signs"
    if state == run or (state == "quote" and run == "signs"):
        return run, marks
    if state == "space":
        return run, marks
    if state == "spaces":
        return run, BEFORE
    if state == "blanks":
        marks |= BEFORE
    return ("quote" if kind == QUOTE else run), marks | AT


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Next states and marks, by state + class; a state is a multiple of the class count."""
    rows = [_step(s, k) for s in STATES for k in range(END + 1)]
    return np.array([STATES.index(s) * (END + 1) for s, _ in rows]), np.array([m for _, m in rows], np.uint8)


@cache
def _classes() -> np.ndarray:
    """Class of each code point; those beyond ASCII are looked up when first seen."""
    table = np.full(0x110000, UNKNOWN, np.uint8)
    for c in range(128):
        char = chr(c)
        table[c] = LETTER if char.isalpha() else NUMBER if char.isdigit() else OTHER
    table[[9, 10, 11, 12, 13]], table[32], table[39] = BLANK, SPACE, QUOTE
    for letters, kind in (("stmd", SHORT), ("rv", OPENS_E), ("l", OPENS_L), ("e", E)):
        table[[ord(x) for x in letters]] = kind
    return table


_SPLIT = ByteLevel(add_prefix_space=False, use_regex=True)


def _classify(char: str) -> int:
    """The tokenizer library's own class of a character, seen from how it splits."""
    pieces = [span for _, span in _SPLIT.pre_tokenize_str(f"a{char}{char}1")]
    return {((0, 3), (3, 4)): LETTER, ((0, 1), (1, 4)): NUMBER, ((0, 1), (1, 3), (3, 4)): OTHER}.get(tuple(pieces), BLANK)


def _exits(columns: np.ndarray) -> np.ndarray:
    """Exit states by entry state, for the text up to and with each chunk."""
    following, _ = _tables()
    maps = np.repeat(np.arange(len(STATES))[:, None] * (END + 1), columns.shape[1], axis=1)
    for column in columns[:SETTLE]:
        maps = following.take(maps + column)
    open_ = np.flatnonzero((maps != maps[0]).any(axis=0))  # chunks whose entry state still matters
    rest, maps = maps[:, open_], maps[0]
    for column in columns[SETTLE:]:
        maps = following.take(maps + column)
    maps = np.repeat(maps[None], len(STATES), axis=0)
    for column in columns[SETTLE:, open_]:
        rest = following.take(rest + column)
    maps[:, open_] = rest
    hop = 1
    while hop < maps.shape[1]:  # prefix scan: each map is composed with the one ``hop`` chunks before
        joint = np.take_along_axis(maps[:, hop:], maps[:, :-hop] // (END + 1), axis=0)
        maps = np.concatenate([maps[:, :hop], joint], axis=1)
        hop *= 2
    return maps


def piece_starts(texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The texts in UTF-8, joined by one end mark each, with the byte offsets at
    which all pieces and marks start and those of the marks."""
    joined = "\n".join([*texts, ""])
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    table = _classes()
    kinds = table[points]
    if (kinds == UNKNOWN).any():
        for point in np.unique(points[kinds == UNKNOWN]):
            table[point] = _classify(chr(point))
        kinds = table[points]
    kinds[ends] = END

    chunks = -(-len(kinds) // CHUNK)
    columns = np.full(chunks * CHUNK, END, np.uint8)
    columns[: len(kinds)] = kinds
    columns = np.ascontiguousarray(columns.reshape(chunks, CHUNK).T).astype(np.intp)

    following, marks = _tables()
    state = np.concatenate([[0], _exits(columns)[0, :-1]])  # texts begin in the first state
    found = np.empty((CHUNK, chunks), np.uint8)
    for i, column in enumerate(columns):
        at = state + column
        found[i], state = marks.take(at), following.take(at)
    found = found.T.reshape(-1)[: len(kinds)]
    starts = (found & AT).astype(bool)
    starts[:-1] |= (found[1:] & BEFORE).astype(bool)
    starts, data = np.flatnonzero(starts), joined.encode()
    if len(data) > len(joined):  # from characters to bytes
        offsets = np.arange(len(points))
        for least in (0x80, 0x800, 0x10000):
            longer = np.cumsum(points >= least)
            offsets[1:] += longer[:-1]
        starts, ends = offsets[starts], offsets[ends]
    return data, starts, ends


def split(texts: list[str]) -> list[list[bytes]]:
    """The UTF-8 bytes of each text's pieces, in order."""
    if not texts:
        return []
    data, starts, ends = piece_starts(texts)
    bounds = starts.tolist()
    pieces = [data[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
    out, first = [], 0
    for last in np.searchsorted(starts, ends).tolist():  # the piece that is the end mark
        out.append(pieces[first:last])
        first = last + 1
    return out
