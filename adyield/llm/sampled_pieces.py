"""Sampled SentencePiece segmentations, and their lossless decoding.

A text is a sequence of words that each begin at a space. No piece reaches from
one word into the next, so the lattice of all segmentations of a text falls
into small word lattices. Forward filtering goes over the distinct words of a
batch, backward sampling over all its words, both for all words at once.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from adyield.llm.shared import ship_package
from adyield.llm.token_counts import load_model

SPACE = "▁"
BATCH_CHARS = 500_000
FALLBACK_SHARE = 1e-6


class Vocabulary:
    """The pieces of a model as a trie in arrays, with the logarithm of each piece's share."""

    def __init__(self, path: str, temperature: float):
        model = load_model(path)
        self.byte_pieces, self.decoded = np.zeros(256, np.int32), []
        words: dict[str, tuple[int, float]] = {}
        for i in range(model.get_piece_size()):
            piece, text = model.id_to_piece(i), b""
            if model.is_byte(i):
                text = bytes([int(piece[1:-1], 16)])
                self.byte_pieces[text[0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                text = piece.replace(SPACE, " ").encode()
                # BPE scores only rank the pieces; by Zipf's law their shares fall as one over the rank.
                rank = -model.get_score(i) if model.get_score(i) > -1e8 else i
                words[piece] = (i, -np.log(2.0 + max(0.0, rank)) / temperature)
            self.decoded.append(text)
        alphabet = {c: n + 1 for n, c in enumerate(sorted({c for w in words for c in w}))}
        self.letters = np.zeros(0x110000, np.int64)
        self.letters[[ord(c) for c in alphabet]] = list(alphabet.values())
        # Texts are read as they are: a space is the model's SPACE, and a SPACE of the text has no piece.
        self.letters[[ord(" "), ord(SPACE)]] = alphabet[SPACE], 0
        self.width = len(alphabet) + 1
        # Nodes are the beginnings of pieces; node 0 is the empty one.
        nodes = {b: n for n, b in enumerate(sorted({w[:k] for w in words for k in range(len(w) + 1)}))}
        self.piece, self.share = np.full(len(nodes), -1, np.int32), np.zeros(len(nodes))
        for word, (i, share) in words.items():
            self.piece[nodes[word]], self.share[nodes[word]] = i, share
        steps = [(nodes[b[:-1]] * self.width + alphabet[b[-1]], n) for b, n in nodes.items() if b]
        # Steps between nodes lie in an open hash table, eight slots for each at least.
        self.bits = (len(steps) * 8).bit_length()
        self.keys, self.targets = np.full((1 << self.bits) + 64, -1, np.int64), np.zeros((1 << self.bits) + 64, np.int32)
        slots = self.slots(np.array([key for key, _ in steps], np.int64)).tolist()
        for (key, target), slot in zip(steps, slots):
            while self.keys[slot] >= 0:
                slot += 1
            self.keys[slot], self.targets[slot] = key, target

    def slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def step(self, node: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """The node one letter on, -1 where no piece continues so."""
        keys = node * self.width + letter
        slots = self.slots(keys)
        held = self.keys[slots]
        out = np.where(held == keys, self.targets[slots], -1)
        rest = np.flatnonzero((held != keys) & (held >= 0))
        while len(rest):
            slots[rest] += 1
            held = self.keys[slots[rest]]
            hit = held == keys[rest]
            out[rest[hit]] = self.targets[slots[rest[hit]]]
            rest = rest[~hit & (held >= 0)]
        return out

    def edges(self, codes: np.ndarray, ends: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """``start, last, piece, share`` of every piece that fits into the words whose
        characters are ``codes``, by length; ``ends`` has for each character where its
        word ends. Pieces of one length end at different characters."""
        letters = self.letters[codes]
        at, node, depth, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0, []
        while len(at):
            node = self.step(node, letters[at + depth])
            known = node >= 0
            at, node, depth = at[known], node[known], depth + 1
            piece = self.piece[node]
            whole = np.flatnonzero(piece >= 0)
            start = at[whole]
            found.append((start, start + depth - 1, piece[whole], self.share[node[whole]]))
            if depth == 1:
                # A character without a piece is one edge, numbered below zero, that stands for its bytes.
                single = np.zeros(len(codes), bool)
                single[start] = True
                rest = np.flatnonzero(~single)
                found.append((rest, rest, -codes[rest].astype(np.int32) - 1, np.full(len(rest), np.log(FALLBACK_SHARE))))
            more = at + depth < ends[at]
            at, node = at[more], node[more]
        return found


@lru_cache(maxsize=2)
def vocabulary(path: str, temperature: float = 1.0) -> Vocabulary:
    return Vocabulary(path, temperature)


def forward(codes: np.ndarray, lengths: np.ndarray, known: Vocabulary) -> tuple[np.ndarray, ...]:
    """``last, firsts, shares, pieces, sources``: the lattices of distinct words.

    ``codes`` are the characters of all words, ``lengths`` their numbers. A node
    is a character position. ``firsts`` is the first of its incoming edges, which
    have their running share of the node's forward sum, their piece, and the node
    they come from (-1: the beginning of the word). ``last`` is the final node of
    each word.
    """
    ends = np.cumsum(lengths)
    offset = np.arange(len(codes)) - np.repeat(ends - lengths, lengths)
    by_length = known.edges(codes, np.repeat(ends, lengths))
    # Nodes are numbered by their position in the word, so that sums need only earlier nodes.
    rank = np.empty(len(codes), np.int64)
    rank[np.argsort(offset.astype(np.uint16) if lengths.max() < 1 << 16 else offset, kind="stable")] = np.arange(len(codes))
    sizes = np.zeros(len(codes), np.int64)
    for _, last, _, _ in by_length:
        sizes[rank[last]] += 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    free, total = bounds[:-1].copy(), int(bounds[-1])
    pieces, sources, logs = np.empty(total, np.int32), np.empty(total, np.int64), np.empty(total)
    for start, last, piece, share in by_length:
        node = rank[last]
        at = free[node]
        free[node] += 1
        pieces[at], logs[at] = piece, share
        sources[at] = np.where(offset[start] > 0, rank[start - 1], -1)
    level = np.concatenate([[0], np.cumsum(np.bincount(offset))])
    sums = np.zeros(len(codes) + 1)  # the extra last sum belongs to source -1
    for low, high in zip(level[:-1], level[1:]):
        a, b = bounds[low], bounds[high]
        groups, each = bounds[low:high] - a, sizes[low:high]
        value = sums[sources[a:b]] + logs[a:b]
        top = np.maximum.reduceat(value, groups)
        value = np.exp(value - np.repeat(top, each))
        share = np.add.reduceat(value, groups)
        sums[low:high] = top + np.log(share)
        logs[a:b] = value / np.repeat(share, each)
    running = np.cumsum(logs)
    shares = running - np.repeat(running[bounds[:-1]] - logs[bounds[:-1]], sizes)
    shares[bounds[1:] - 1] = 1.0
    return rank[ends - 1], bounds[:-1], shares, pieces, sources


def uniform(key: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) by mixing the bits of 64-bit keys."""
    key = (key ^ (key >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    key = (key ^ (key >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((key ^ (key >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def distinct_words(texts: list[str]) -> tuple[np.ndarray, ...]:
    """``counts, of, codes, lengths``: the words of each text, and the distinct ones.

    Each text gets a space in front, and a word begins at each space that follows
    another character. ``counts`` is the number of words of each text, ``of`` the
    number of the distinct word at each place, told apart by 64-bit hashes.
    """
    codes = np.frombuffer("".join(" " + t for t in texts if t).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter((len(t) + 1 if t else 0 for t in texts), np.int64, len(texts))
    space = codes == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    starts = np.flatnonzero(begins)
    lengths = np.diff(starts, append=len(codes))
    # In place: these arrays have a number for each character.
    offset = np.arange(len(codes), dtype=np.uint64)
    offset -= np.repeat(starts.astype(np.uint64), lengths)
    offset *= np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = codes.astype(np.uint64)
    mixed += np.uint64(1)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed += offset
    mixed ^= np.right_shift(mixed, np.uint64(29), out=offset)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= np.right_shift(mixed, np.uint64(32), out=offset)
    _, at, of = np.unique(np.add.reduceat(mixed, starts), return_index=True, return_inverse=True)
    counts = np.diff(np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)])))
    chosen = lengths[at]
    ramp = np.arange(int(chosen.sum())) - np.repeat(np.cumsum(chosen) - chosen, chosen)
    return counts, of, codes[np.repeat(starts[at], chosen) + ramp], chosen


def sample_batch(texts: list[str], seeds: np.ndarray, known: Vocabulary) -> list[np.ndarray]:
    """Piece ids of each text. A text's draws depend on its seed alone."""
    if not any(texts):
        return [np.zeros(0, np.int32) for _ in texts]
    counts, of, codes, lengths = distinct_words(texts)
    last, firsts, shares, pieces, sources = forward(codes, lengths, known)
    begin = np.cumsum(counts) - counts
    node, ordinal = last[of], (np.arange(len(of)) - np.repeat(begin, counts)).astype(np.uint64)
    keys = np.repeat(seeds, counts) + ordinal * np.uint64(0x9E3779B97F4A7C15)
    active, lengths, steps = np.arange(len(node)), np.zeros(len(node), np.int64), []
    while len(active):
        keys = keys + np.uint64(0xD1342543DE82EF95)
        edge, drawn = firsts[node], uniform(keys)
        rest = np.flatnonzero(shares[edge] <= drawn)
        while len(rest):
            edge[rest] += 1
            rest = rest[shares[edge[rest]] <= drawn[rest]]
        steps.append((active, pieces[edge]))
        lengths[active] += 1
        node = sources[edge]
        more = node >= 0
        active, node, keys = active[more], node[more], keys[more]
    ends = np.cumsum(lengths)
    out = np.empty(int(lengths.sum()), np.int32)
    for step, (at, found) in enumerate(steps):
        out[ends[at] - 1 - step] = found
    bounds = np.concatenate([[0], ends])[np.concatenate([begin, [len(of)]])]
    return [spelled(out[a:b], known) for a, b in zip(bounds[:-1], bounds[1:])]


def spelled(ids: np.ndarray, known: Vocabulary) -> np.ndarray:
    """The ids with characters outside the vocabulary written as the pieces of their bytes."""
    missing = np.flatnonzero(ids < 0)
    if not len(missing):
        return ids
    data = [chr(-i - 1).encode("utf-8", "surrogatepass") for i in ids[missing].tolist()]
    widths = np.ones(len(ids), np.int64)
    widths[missing] = [len(d) for d in data]
    out = np.repeat(ids, widths)
    out[out < 0] = known.byte_pieces[np.frombuffer(b"".join(data), np.uint8)]
    return out


def decode(ids: np.ndarray, known: Vocabulary) -> str:
    """The text of piece ids, without the space that the model puts in front."""
    return b"".join(map(known.decoded.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def sample_pieces(text: Column, key: Column, model_path: str, temperature: float = 1.0, seed: int = 0) -> Column:
    """``pieces`` (ids) and ``lossless`` (they decode to the text) of every text.

    One segmentation is drawn from all those that the vocabulary allows, each
    with a chance proportional to the product of its pieces' shares; a higher
    ``temperature`` evens them out. Draws depend on ``key`` and ``seed`` only,
    so reruns agree and copies under other keys differ. NULL and empty texts
    have no pieces. Memory grows with the longest single text.
    """
    ship_package(SparkSession.active())

    # Arrow in and out: only the texts of one small batch become Python strings at a time.
    @F.arrow_udf("pieces array<int>, lossless boolean")
    def sample(texts: pa.Array, keys: pa.Array) -> pa.Array:
        known, seeds = vocabulary(model_path, temperature), keys.to_numpy(zero_copy_only=False).view(np.uint64)
        ids, sizes, lossless = [np.zeros(0, np.int32)], [0], []
        waiting: list[str] = []
        chars = 0
        for at, text in enumerate(texts, start=1):
            waiting.append(text.as_py())
            chars += len(waiting[-1])
            if chars >= BATCH_CHARS or at == len(texts):
                found = sample_batch(waiting, seeds[at - len(waiting) : at], known)
                ids.append(np.concatenate(found))
                sizes += map(len, found)
                lossless += [decode(i, known) == t for i, t in zip(found, waiting)]
                waiting, chars = [], 0
        pieces = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
        return pa.StructArray.from_arrays([pieces, pa.array(lossless, pa.bool_())], ["pieces", "lossless"])

    return sample(F.coalesce(text, F.lit("")), F.xxhash64(key, F.lit(seed)))


def decode_pieces(pieces: Column, model_path: str) -> Column:
    """The text that piece ids stand for; NULL counts as no pieces."""
    ship_package(SparkSession.active())

    @F.pandas_udf("string")
    def joined(batch: pd.Series) -> pd.Series:
        known = vocabulary(model_path)
        return pd.Series([decode(np.asarray(ids), known) for ids in batch], dtype=object)

    return joined(F.coalesce(pieces, F.array().cast("array<int>")))
