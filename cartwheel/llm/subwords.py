"""Sampled segmentations of texts into the pieces of a SentencePiece model, and decoding.

Every way to cut a text into pieces is a path through a lattice, with the product of its pieces'
probabilities as its weight.  Forward filtering sums the weights of all paths up to each character;
backward sampling then draws a path from the end, piece by piece, in proportion to its weight.  The
random numbers depend on the row's key alone, so that a row gets the same segmentation in every run.

No piece crosses the start of a run of spaces or a line break, so a text's words are drawn one by one
from the same distribution.  A word's sums are computed once and kept, and all words of a batch take their steps
back together.  Characters without a piece are spelt in bytes, which keeps every text lossless.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
#: A run of spaces and the word after it, or a line break.
UNIT = re.compile(r" *[^ \n]+| +|\n")
#: Weight of a character spelt in bytes, far below that of any piece.
SPELT = 1e-9
#: Characters whose words are drawn together, and lattice states that a worker keeps.
TOGETHER, KEPT_STATES = 1 << 20, 2_000_000


class Lattice:
    """The model's pieces and the filtered sums of the words seen so far.

    A state is a place in a word.  The choices of all states lie in one sorted array: state number
    plus cumulative probability, so that a search for state + random number finds the choice.
    """

    def __init__(self, file: str, alpha: float):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=file)
        self.pieces, self.bytes, self.spelling, self.alpha = {}, [0] * 256, [b""] * model.get_piece_size(), alpha
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.spelling[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                if SPACE in piece.lstrip(SPACE) or "\n" in piece:
                    raise ValueError(f"piece {piece!r} crosses a word's start")
                # The model ranks its pieces; the weight of rank r is Zipf's 1 / r.
                self.pieces[piece.replace(SPACE, " ")] = (i, (1 + i) ** -alpha)
                self.spelling[i] = piece.replace(SPACE, " ").encode()
        self._build_trie()
        self.forget()

    def _build_trie(self) -> None:
        """The pieces' characters as edges: parent node and character in one sorted number, child by place."""
        steps, depth = {p: 0 for p in self.pieces}, 0
        self.edges, self.first_edge, self.id_at, self.weight_at = [], [], [], []
        total = 1
        while steps:
            grown = {p: (node << 21) + ord(p[depth]) for p, node in steps.items() if len(p) > depth}
            if not grown:
                break
            edges = np.unique(np.fromiter(grown.values(), dtype=np.int64, count=len(grown)))
            places = np.searchsorted(edges, np.fromiter(grown.values(), dtype=np.int64, count=len(grown)))
            ids, weights = np.full(len(edges), -1, dtype=np.int64), np.zeros(len(edges))
            for p, place in zip(grown, places.tolist()):
                if len(p) == depth + 1:
                    ids[place], weights[place] = self.pieces[p]
            steps = {p: total + place for p, place in zip(grown, places.tolist())}
            self.edges.append(edges), self.id_at.append(ids), self.weight_at.append(weights), self.first_edge.append(total)
            total, depth = total + len(edges), depth + 1

    def forget(self) -> None:
        self.ends: dict[str, int] = {}
        self.states = self.choices = 0
        room = 1 << 16
        self.reach, self.before, self.piece = np.full(room, np.inf), np.empty(room, np.int32), np.empty(room, np.int32)

    def _matches(self, chars: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every piece at every place: first and last character, piece and weight."""
        at, node, out = np.arange(len(chars)), np.zeros(len(chars), dtype=np.int64), []
        for depth, edges in enumerate(self.edges):
            inside = left[at] > depth
            at, node = at[inside], node[inside]
            edge = (node << 21) + chars[at + depth]
            place = np.minimum(np.searchsorted(edges, edge), len(edges) - 1)
            known = edges[place] == edge
            at, place = at[known], place[known]
            node, ids = self.first_edge[depth] + place, self.id_at[depth][place]
            whole = ids >= 0
            out.append((at[whole], at[whole] + depth, ids[whole], self.weight_at[depth][place[whole]]))
        single = np.zeros(len(chars), dtype=bool)
        single[out[0][0]] = True
        spelt = np.flatnonzero(~single)
        # A character of several bytes is kept as its negative code until the word is drawn.
        codes = np.where(chars[spelt] < 128, np.array(self.bytes)[np.minimum(chars[spelt], 127)], -1 - chars[spelt])
        out.append((spelt, spelt, codes, np.full(len(spelt), SPELT)))
        return tuple(np.concatenate(column) for column in zip(*out))

    def learn(self, words: list[str]) -> None:
        """Forward filtering of new words: for each place, the share of each last piece in all paths to it.

        All words advance together, one character at a time.  A state is a character's place.
        """
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(lengths)
        place = np.arange(len(chars)) - np.repeat(ends - lengths, lengths)
        first, last, piece, weight = self._matches(chars, np.repeat(lengths, lengths) - place)
        order = np.argsort(last, kind="stable")
        first, last, piece, weight = first[order], last[order], piece[order], weight[order]
        before = np.where(place[first] > 0, first - 1, -1)
        total, reach = np.ones(len(chars) + 1), np.empty(len(first))  # total[-1], before a word, stays 1 until scaled
        turn = place[last]
        turns = np.argsort(turn, kind="stable")
        for chosen in np.split(turns, np.flatnonzero(np.diff(turn[turns])) + 1):
            start = np.flatnonzero(np.r_[True, np.diff(last[chosen]) > 0])
            part = weight[chosen] * np.where(before[chosen] >= 0, total[before[chosen]], 1.0)
            sums, group = np.add.reduceat(part, start), np.repeat(np.arange(len(start)), np.diff(np.r_[start, len(chosen)]))
            at = last[chosen][start]
            reach[chosen] = last[chosen] + np.clip(np.cumsum(part / sums[group]) - group, 0, 1)
            reach[chosen[np.r_[start[1:], len(chosen)] - 1]] = at + 1.0
            total[at] = sums
            for i in at[sums < 1e-150]:  # only ratios count: scale up what later places look back to
                total[max(i - len(self.edges), i - place[i]) : i + 1] *= 1e150
        new = slice(self.choices, self.choices + len(reach))
        while new.stop > len(self.reach):  # doubled, so that a batch does not copy all that is known
            self.reach = np.concatenate([self.reach, np.full_like(self.reach, np.inf)])
            self.before, self.piece = (np.concatenate([a, np.empty_like(a)]) for a in (self.before, self.piece))
        self.reach[new], self.piece[new] = self.states + reach, piece
        self.before[new] = np.where(before >= 0, self.states + before, -1)
        self.choices = new.stop
        self.ends.update(zip(words, (self.states + ends - 1).tolist()))
        self.states += len(chars)

    def sample(self, texts: list[str], seeds: np.ndarray) -> list[np.ndarray]:
        """One drawn segmentation for each text, as piece ids."""
        if self.states > KEPT_STATES:
            self.forget()
        words = [UNIT.findall(" " + t) if t else [] for t in texts]
        new = [w for w in set(chain.from_iterable(words)) if w not in self.ends]
        if new:
            self.learn(new)
        counts = np.array([len(w) for w in words])
        state = np.fromiter(map(self.ends.__getitem__, chain.from_iterable(words)), dtype=np.int64, count=counts.sum())
        row = np.repeat(np.arange(len(texts)), counts)
        number = np.arange(len(state)) - np.repeat(np.cumsum(counts) - counts, counts)
        seed = _mixed(seeds.astype(np.int64).view(np.uint64)[row] ^ _mixed(number.astype(np.uint64)))
        # In order of their states, the words' searches stay close to each other in memory.
        word = np.argsort(state)
        state, step, drawn = state[word], 0, []
        while len(word):
            # 30 random bits, so that the sum stays below the next state's number
            chance = (_mixed(seed[word] + np.uint64(step)) >> np.uint64(34)).astype(float) / 2**30
            choice = np.searchsorted(self.reach, state + chance, side="right")
            drawn.append((word, self.piece[choice]))
            state = self.before[choice]
            word, state, step = word[state >= 0], state[state >= 0], step + 1
        if not drawn:
            return [np.empty(0, dtype=np.int32) for _ in texts]
        # A word's pieces were drawn from its end: step k goes k places before its last.
        sizes = np.zeros(len(row), dtype=np.int64)
        for word, _ in drawn:
            sizes[word] += 1
        last, piece = np.cumsum(sizes) - 1, np.empty(sizes.sum(), dtype=np.int32)
        for step, (word, chosen) in enumerate(drawn):
            piece[last[word] - step] = chosen
        bounds = np.r_[0, last + 1][np.cumsum(counts)[:-1]]
        out = np.split(piece, bounds)
        return [self._spelt(ids) if len(ids) and ids.min() < 0 else ids for ids in out]

    def _spelt(self, ids: np.ndarray) -> np.ndarray:
        """Characters without a piece, kept as negative code points, as the pieces of their bytes."""
        return np.array([
            i for p in ids.tolist() for i in ([p] if p >= 0 else [self.bytes[b] for b in chr(-1 - p).encode("utf-8", "replace")])
        ])

    def text(self, ids) -> str:
        """The text of a segmentation, without the space that marks its first word."""
        return b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", "replace")[1:]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each number evenly (a 64-bit finalizer)."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def lattice(file: str, alpha: float) -> Lattice:
    """The lattice of a model file, made once in each Python worker."""
    return Lattice(file, alpha)


def sampled_pieces(text: Column | str, key: Column | str, model_file: str, alpha: float = 1.0, seed: int = 0) -> Column:
    """Piece ids of a segmentation drawn for each row; null for a null text, empty for an empty one.

    ``key`` names the row: equal keys and texts get equal segmentations.  A larger ``alpha``
    favours likely segmentations, 0 makes all of them equally likely.
    """

    def drawn(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        model = lattice(model_file, alpha)
        for texts, seeds in batches:
            known = [t if isinstance(t, str) else "" for t in texts]
            seeds, out = seeds.to_numpy(dtype=np.int64), []
            cuts = np.flatnonzero(np.diff(np.cumsum([0, *map(len, known)]) // TOGETHER)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(known)]):
                out += model.sample(known[a:b], seeds[a:b]) if b > a else []
            yield pd.Series([ids if isinstance(t, str) else None for ids, t in zip(out, texts)], dtype=object)

    key = F.col(key) if isinstance(key, str) else key
    return F.pandas_udf(drawn, "array<int>")(text, F.xxhash64(F.lit(seed), key))


def decoded(pieces: Column | str, model_file: str) -> Column:
    """The text of each row's piece ids; null stays null."""

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = lattice(model_file, 1.0)
        for rows in batches:
            yield pd.Series([None if ids is None else model.text(ids) for ids in rows], dtype=object)

    return F.pandas_udf(texts, "string")(pieces)
