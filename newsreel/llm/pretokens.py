"""Split text into the pieces that byte-level BPE merges, without a regex.

The pieces are the matches of the usual byte-level BPE pattern: an English
contraction; letters, numbers or other signs with at most one space before
them; white space.  Characters become symbols of a small alphabet (their
class, plus what one look ahead tells), and each symbol is a transition
function over the states of an automaton.  Composing functions is
associative, so all states of a long run of text come from a blocked prefix
scan over numpy arrays, and a piece starts wherever the automaton says so.
"""

from __future__ import annotations

import functools

import numpy as np
import tiktoken

# Characters that \s matches besides the control characters 9 to 13.
WHITE_SPACE = (0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
               0x205F, 0x3000)
LETTER, NUMBER, OTHER, SHORT_SUFFIX, LONG_SUFFIX, GAP, LAST_SPACE, LAST_GAP = range(8)
(CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_GAP, ONE_LEFT, TWO_LEFT) = range(8)
BLOCK = 128


def step(state: int, symbol: int) -> tuple[int, bool]:
    """The automaton: state after ``symbol``, and whether a piece starts at it."""
    if symbol == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (CLOSED if state == ONE_LEFT else ONE_LEFT), False
    if symbol in (LETTER, NUMBER, OTHER):
        own = (IN_LETTERS, IN_NUMBERS, IN_OTHERS)[symbol]
        return own, state not in (own, AFTER_SPACE)
    if symbol in (SHORT_SUFFIX, LONG_SUFFIX):
        if state in (IN_OTHERS, AFTER_SPACE):
            return IN_OTHERS, False
        return (ONE_LEFT if symbol == SHORT_SUFFIX else TWO_LEFT), True
    if symbol == GAP:
        return IN_GAP, state != IN_GAP
    return (AFTER_SPACE if symbol == LAST_SPACE else CLOSED), True


@functools.cache
def char_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or GAP for each code point.

    Letters and numbers are those of the tokenizer library's Unicode version,
    so that new characters split as they do there: it is asked once which
    characters it matches.  It's asked for a few thousand at a time, since its answer
    takes a hundred times their memory.
    """
    table = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        library = tiktoken.Encoding("classes", pat_str=pattern, special_tokens={},
                                    mergeable_ranks={bytes([i]): i for i in range(256)})
        for start in range(0, 0x110000, 0x2000):
            valid = "".join(chr(c) for c in range(start, start + 0x2000) if not 0xD800 <= c < 0xE000)
            matched = library.decode(library.encode_ordinary(valid))
            table[np.frombuffer(matched.encode("utf-32-le"), np.uint32)] = kind
    table[[*range(9, 14), *WHITE_SPACE]] = GAP
    return table


@functools.cache
def transitions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The functions that symbols can compose to.

    Returns the function of each symbol (row 1: at the start of a text, where
    the state before does not matter), the composition table, the state that
    each function leads to from CLOSED, and the piece starts by state and symbol.
    """
    symbols = [tuple(step(q, s)[0] for q in range(8)) for s in range(8)]
    first = [(f[CLOSED],) * 8 for f in symbols]
    known = {tuple(range(8)): 0}
    for f in (*symbols, *first):
        known.setdefault(f, len(known))
    queue = list(known)
    for f in queue:
        for g in symbols:
            h = tuple(g[q] for q in f)
            if h not in known:
                known[h] = len(known)
                queue.append(h)
    assert len(known) <= 16  # so that two of them fit in a byte
    table = np.zeros((16, 16), np.uint8)
    for f, i in known.items():
        for g, j in known.items():
            table[i, j] = known[tuple(g[q] for q in f)]
    of = np.array([[known[f] for f in symbols], [known[f] for f in first]], np.uint8)
    starts = np.array([step(q, s)[1] for q in range(8) for s in range(8)], np.uint8)
    return of, table.ravel(), np.array([f[CLOSED] for f in known], np.uint8), starts


def look_up(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """``table[codes]`` for bytes, by one pass of ``bytes.translate``."""
    padded = np.zeros(256, np.uint8)
    padded[:len(table)] = table
    out = bytearray(np.ascontiguousarray(codes)).translate(padded.tobytes())
    return np.frombuffer(out, np.uint8).reshape(codes.shape)


def compose_prefixes(functions: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Inclusive prefix compositions of ``functions``, block by block."""
    n = len(functions)
    blocks = -(-n // BLOCK)
    padded = np.zeros(blocks * BLOCK, np.uint8)
    padded[:n] = functions
    rows = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T)
    for i in range(1, BLOCK):
        rows[i] = look_up(table, rows[i - 1] << 4 | rows[i])
    if blocks > 1:
        before = compose_prefixes(rows[-1], table)[:-1]
        rows[:, 1:] = look_up(table, before << 4 | rows[:, 1:])
    return rows.T.ravel()[:n]


def piece_starts(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The joined texts, where each piece starts in them, and the pieces per text."""
    joined = "".join(texts)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    if not joined:
        return joined, np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum(sizes)
    head = (ends - sizes)[sizes > 0]
    symbols = char_classes()[points]
    space = symbols == GAP
    follows = np.append(~space[1:], False)  # a character that is no white space comes next
    follows[ends[sizes > 0] - 1] = False
    last = space & follows
    symbols[last] = np.where(points[last] == 0x20, LAST_SPACE, LAST_GAP)
    text_end = np.repeat(ends, sizes) if (points == 0x27).any() else None
    if text_end is not None:
        quotes = np.flatnonzero(points == 0x27)
        room = text_end[quotes] - quotes
        padded = np.append(points, [0, 0])
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = (room > 1) & np.isin(one, [ord(c) for c in "stmd"])
        long = (room > 2) & np.isin(one * 256 + two, [ord(a) * 256 + ord(b)
                                                      for a, b in ("re", "ve", "ll")])
        symbols[quotes[short]] = SHORT_SUFFIX
        symbols[quotes[long]] = LONG_SUFFIX
    of, table, result, starts = transitions()
    functions = look_up(of[0], symbols)
    functions[head] = of[1][symbols[head]]
    states = look_up(result, compose_prefixes(functions, table))
    before = np.empty_like(states)
    before[1:] = states[:-1]
    before[head] = CLOSED
    found = np.flatnonzero(look_up(starts, before << 3 | symbols))
    counts = np.searchsorted(found, ends) - np.searchsorted(found, ends - sizes)
    return joined, found, counts


def split_pieces(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """All pieces of the texts in order, and how many each text has."""
    joined, starts, counts = piece_starts(texts)
    bounds = [*starts.tolist(), len(joined)]
    return [joined[a:b] for a, b in zip(bounds, bounds[1:])], counts
