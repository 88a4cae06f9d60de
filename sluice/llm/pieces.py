"""A fixed subword vocabulary as a double-array trie, matched against many strings at once.

The vocabulary is read from a SentencePiece model file, on Spark's driver, and
travels to the tasks as a few numpy arrays whose size depends on the vocabulary
alone. Matching is vectorised: every start position of every string walks the
trie in step, so the Python interpreter runs once per depth, not per character.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np

SPACE = "▁"  # the mark that SentencePiece writes for a blank
UNKNOWN = -1      # the piece of a character that no piece covers


@dataclass
class Trie:
    """Double-array trie: child ``b`` of state ``s`` is cell ``base[s] + b`` if its ``check`` is ``s``."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray

    @classmethod
    def build(cls, words: list[bytes]) -> Trie:
        """Place the words breadth first; a node's children take the first cells where all of them fit."""
        order = sorted((w, i) for i, w in enumerate(words) if w)
        size = 4 * sum(map(len, words)) + 1024
        base, check, piece = [0] * size, [-1] * size, [-1] * size
        check[0] = 0
        free = 256
        nodes = [(0, 0, len(order), 0)]
        for state, low, high, depth in nodes:
            while low < high and len(order[low][0]) == depth:
                piece[state] = order[low][1]
                low += 1
            children: dict[int, int] = {}
            for k in range(low, high):
                children.setdefault(order[k][0][depth], k)
            if not children:
                continue
            first, *rest = children
            while check[free] >= 0:
                free += 1
            cell = free
            while check[cell] >= 0 or any(check[cell - first + b] >= 0 for b in rest):
                cell += 1
            base[state] = cell - first
            ends = [*list(children.values())[1:], high]
            for (byte, start), end in zip(children.items(), ends):
                check[cell - first + byte] = state
                nodes.append((cell - first + byte, start, end, depth + 1))
        used = max(k for k in range(size) if check[k] >= 0) + 257
        return cls(*(np.array(x[:used], dtype=np.int32) for x in (base, check, piece)))

    def matches(self, text: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces that begin at ``start`` and end by ``stop``: start, end and piece, one row per match."""
        found = []
        at, state = start, np.zeros(len(start), dtype=np.int32)
        while len(at):
            inside = at < stop
            start, stop, at, state = start[inside], stop[inside], at[inside], state[inside]
            cell = self.base[state] + text[at]
            fits = self.check[cell] == state
            start, stop, at, state = start[fits], stop[fits], at[fits] + 1, cell[fits]
            ends = self.piece[state] >= 0
            found.append((start[ends], at[ends], self.piece[state[ends]]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (start, at, state)


@dataclass
class Vocabulary:
    """Pieces with their ids and log scores.

    ``texts[i]`` are the bytes that id ``i`` stands for. A model file whose
    scores are merge ranks gives no log scores; they then follow Zipf's law over
    the ranks, which are frequency ranks by construction.
    """

    texts: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: Trie

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        scores = np.array([model.get_score(i) for i in range(len(model))])
        texts, plain, byte_ids = [], [], np.full(256, -1, dtype=np.int32)
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            text = b"" if model.is_control(i) or model.is_unknown(i) else piece.encode()
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                text = bytes([int(piece[3:5], 16)])
            texts.append(text)
            plain.append(b"" if model.is_byte(i) else text)
        if (byte_ids < 0).any():
            raise ValueError(f"{model_file} has no byte pieces to fall back on")
        if any(SPACE.encode() in p.lstrip(SPACE.encode()) for p in plain):
            raise ValueError(f"{model_file} has pieces that run across a blank")
        is_plain = np.array([bool(p) for p in plain])
        if (scores[is_plain] % 1 == 0).all():  # merge ranks
            scores = log_scores(scores, is_plain)
        return cls(texts, scores, byte_ids, Trie.build(plain))


def default_model() -> str:
    """The vocabulary file that TOKENIZER_DIR offers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def log_scores(scores: np.ndarray, plain: np.ndarray) -> np.ndarray:
    """Natural log probabilities by Zipf's law over the order of the plain pieces' scores."""
    rank = np.empty(len(scores))
    rank[np.argsort(np.where(plain, -scores, np.inf), kind="stable")] = np.arange(1, len(scores) + 1)
    weight = np.where(plain, 1 / rank, 0)
    return np.log(np.where(plain, weight / weight.sum(), 1))


@dataclass
class Lattice:
    """Every segmentation of some strings: edges between the places of each string, nearest ends first.

    String ``u`` owns the nodes ``first[u] .. last[u]``. ``steps`` cuts the edges
    into runs whose ends lie equally far into their strings; all edges into an
    earlier place come before those out of it.
    """

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    first: np.ndarray
    last: np.ndarray
    steps: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, strings: list[bytes], trie: Trie) -> Lattice:
        lengths = np.fromiter(map(len, strings), dtype=np.int64, count=len(strings))
        text = np.frombuffer(b"".join(strings), dtype=np.uint8)
        end = np.cumsum(lengths)
        owner = np.repeat(np.arange(len(strings)), lengths)
        begins = np.flatnonzero((text & 0xC0) != 0x80)
        source, target, piece = trie.matches(text, begins, end[owner[begins]])
        after = np.minimum(np.append(begins[1:], len(text)), end[owner[begins]])  # where each character ends
        single = np.zeros(len(text) + 1, dtype=bool)
        char_end = np.zeros(len(text) + 1, dtype=np.int64)
        char_end[begins] = after
        single[source[target == char_end[source]]] = True
        bare = ~single[begins]
        source = np.concatenate([source, begins[bare]])
        target = np.concatenate([target, after[bare]])
        piece = np.concatenate([piece, np.full(bare.sum(), UNKNOWN, dtype=piece.dtype)])
        unit = owner[source]
        first = end - lengths + np.arange(len(strings))
        depth = target - (end - lengths)[unit]
        length = target - source  # a piece has fewer than 128 bytes
        order = np.argsort((depth * (len(text) + 1) + target) * 128 - length)
        steps = np.flatnonzero(np.diff(depth[order], prepend=-1, append=-1))
        return cls((source + unit)[order], (target + unit)[order], piece[order], first, first + lengths, steps, text)

    def runs(self):
        """For each step: its slice of the edges, and where in it the edges of another target begin."""
        for low, high in zip(self.steps[:-1], self.steps[1:]):
            yield slice(low, high), np.flatnonzero(np.diff(self.target[low:high], prepend=-1))


def best_pieces(strings: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The most probable segmentation of each string (Viterbi), bytes where no piece fits.

    Gives the ids of all strings in a row, and how many each string has. Of
    equally probable segmentations, the one whose last piece is longest wins.
    """
    if not strings:
        return np.empty(0, dtype=np.int32), np.empty(0, dtype=np.int64)
    grid = Lattice.of(strings, vocabulary.trie)
    worst = vocabulary.scores.min() - 10  # an uncovered character costs more than any piece
    cost = np.where(grid.piece == UNKNOWN, worst, vocabulary.scores[grid.piece])
    total = np.zeros(grid.last[-1] + 1)
    back = np.zeros(len(total), dtype=np.int64)
    for edges, heads in grid.runs():
        sums = total[grid.source[edges]] + cost[edges]
        best = np.maximum.reduceat(sums, heads)
        wins = np.flatnonzero(sums == np.repeat(best, np.diff(heads, append=len(sums))))[::-1]
        total[grid.target[edges][heads]] = best
        back[grid.target[edges][wins]] = wins + edges.start
    unit, node = np.arange(len(strings)), grid.last
    parts = []
    while len(unit):
        open_ = node > grid.first[unit]
        unit, node = unit[open_], node[open_]
        edge = back[node]
        parts.append((unit, edge))
        node = grid.source[edge]
    unit, edge = (np.concatenate(x)[::-1] for x in zip(*parts))
    order = np.argsort(unit, kind="stable")
    unit, edge = unit[order], edge[order]
    ids, widths = grid.piece[edge], np.ones(len(edge), dtype=np.int64)
    bare = ids == UNKNOWN
    if bare.any():
        widths[bare] = (grid.target - grid.source)[edge[bare]]
        within = np.arange(widths.sum()) - np.repeat(np.cumsum(widths) - widths, widths)
        at = np.minimum(np.repeat(grid.source[edge] - unit, widths) + within, len(grid.text) - 1)
        ids = np.where(np.repeat(bare, widths), vocabulary.byte_ids[grid.text[at]], np.repeat(ids, widths))
    counts = np.bincount(unit, widths, minlength=len(strings)).astype(np.int64)
    return ids.astype(np.int32), counts
