"""Encode texts as sampled sequences of subword pieces, and decode them.

A text can be cut into the pieces of a vocabulary in many ways.  Training on
sampled cuts makes a model robust to how words are split.  Forward filtering
sums the weights of all cuts up to each position, and backward sampling then
draws one cut in proportion to its weight.  Draws are seeded by the row's key,
so a row is cut the same way in every run and on every executor.

No piece joins a word to the space before the next one, so a text's cuts are
independent between words.  The filtered sums of a word are kept for its next
occurrence, and the words of many texts are drawn at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import read
from runnel.session import ship_package

#: How the vocabulary writes a space, and the form of its pieces for single bytes.
SPACE, BYTE = "▁", re.compile(r"<0x([0-9A-F]{2})>")
#: Positions of words that a worker remembers before it starts anew.
REMEMBERED_STATES = 4_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers so that neighbours give unrelated bits."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PieceSampler:
    """Draws cuts of texts into pieces; ``sharpness`` above 1 favours frequent pieces more.

    A piece weighs as much as its rank in the vocabulary suggests by Zipf's
    law.  Characters without a piece, and spaces written in the vocabulary's
    own way, become single bytes, so that every text can be decoded exactly.
    """

    def __init__(self, pieces: list[str], sharpness: float = 1.5):
        single = {i: int(m[1], 16) for i, p in enumerate(pieces) if (m := BYTE.fullmatch(p))}
        self.bytes = {byte: i for i, byte in single.items()}
        self.values = [bytes([single[i]]) if i in single else p.replace(SPACE, " ").encode()
                       for i, p in enumerate(pieces)]
        self.ascii = np.array([self.bytes[i] for i in range(128)])
        first = max(single, default=-1) + 1
        codes = [np.array([ord(c) for c in p.replace(SPACE, " ")], np.uint64) for p in pieces[first:]]
        keys = np.zeros(len(codes), np.uint64)
        self.longest = max(map(len, codes), default=0)
        for k in range(self.longest):
            longer = np.array([i for i, c in enumerate(codes) if len(c) > k])
            keys[longer] = self._extend(keys[longer], np.array([codes[i][k] for i in longer]))
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], order + first
        self.weights = -sharpness * np.log(order + 10.0)
        # Units of independent cuts: a line break, or spaces and the word after them; a word also ends before a mark
        # that no piece has after a letter.
        marks = "".join(m for m in ".,!?" if not any(re.search(rf"[^\W\d_]\{m}", p) for p in pieces[first:]))
        word = rf" *[^\W\d_]+(?=[{marks}])|" if marks else ""
        self.unit = re.compile(rf"\n|{word} *[^ \n]+| +")
        self.forget()

    @staticmethod
    def _extend(keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Keys of strings that are one character longer."""
        return mix(keys + codes + np.uint64(1))

    def forget(self) -> None:
        # State 0 is the start of every unit; any other is a position in a unit.  The choices of a state lie side by
        # side from ``first`` on: the pieces that can end there, with the running sum of their probabilities.
        self.ends: dict[str, int] = {}
        self.sums, self.first = np.zeros(0, np.float32), np.zeros(1, np.int32)
        self.pieces, self.before = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.states = 1

    def _matches(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every piece that occurs in the units: its start, length, id and log-weight.

        A character without a piece has its byte's piece, or if it has several
        bytes, the number of pieces plus its code as id.
        """
        found, at, keys = [], np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        for length in range(1, self.longest + 1):
            inside = at + length <= ends[at]
            at, keys = at[inside], keys[inside]
            if not len(at):
                break
            keys = self._extend(keys, codes[at + length - 1])
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = self.keys[place] == keys
            found.append((at[hit], np.full(hit.sum(), length), self.ids[place[hit]], self.weights[place[hit]]))
            if length == 1:
                rest = at[~hit]
                code = codes[rest].astype(np.int64)
                ids = np.where(code < 128, self.ascii[np.minimum(code, 127)], len(self.values) + code)
                found.append((rest, np.ones(len(rest), np.int64), ids, np.zeros(len(rest))))
        return tuple(np.concatenate(column) for column in zip(*found))

    def _learn(self, units: list[str]) -> None:
        """Sum the weights of all cuts up to each position of new units, all units at once."""
        codes = np.frombuffer("".join(units).encode("utf-32-le"), "<u4").astype(np.uint64)
        sizes = np.array([len(u) for u in units])
        last = np.cumsum(sizes)
        begins, ends = np.repeat(last - sizes, sizes), np.repeat(last, sizes)
        start, length, piece, weight = self._matches(codes, ends)
        final = start + length - 1
        depth = final - begins[start]
        order = np.lexsort((final, depth))
        start, piece, weight, final, depth = (x[order] for x in (start, piece, weight, final, depth))
        inner = start > begins[start]
        groups = np.flatnonzero(np.r_[True, np.diff(final) != 0])
        steps = np.searchsorted(depth[groups], np.arange(depth[-1] + 2))
        total = np.zeros(len(codes))  # logarithms
        for d in range(depth[-1] + 1):
            own = groups[steps[d]:steps[d + 1]]
            part = slice(own[0], groups[steps[d + 1]] if steps[d + 1] < len(groups) else len(final))
            # Relative to the position before, so that sums of long units neither vanish nor overflow.
            near = total[final[part] - 1] if d else 0.0
            ways = np.exp(np.where(inner[part], total[start[part] - 1], 0.0) + weight[part] - near)
            total[final[own]] = np.log(np.add.reduceat(ways, own - own[0])) + (total[final[own] - 1] if d else 0.0)
        chance = np.exp(np.where(inner, total[start - 1], 0.0) + weight - total[final])
        order = np.argsort(final, kind="stable")
        start, piece, final, inner, chance = (x[order] for x in (start, piece, final, inner, chance))
        closing = np.r_[np.diff(final) != 0, True]
        run = np.cumsum(chance)
        run -= np.r_[0.0, run[closing][:-1]][final]
        self.first = np.concatenate([self.first, len(self.sums) + np.flatnonzero(np.r_[True, closing[:-1]])], dtype=np.int32, casting="unsafe")
        self.sums = np.concatenate([self.sums, np.where(closing, 1.0, run)], dtype=np.float32, casting="unsafe")
        self.pieces = np.concatenate([self.pieces, piece], dtype=np.int32, casting="unsafe")
        self.before = np.concatenate([self.before, np.where(inner, self.states + start - 1, 0)], dtype=np.int32, casting="unsafe")
        self.ends.update(zip(units, (self.states + last - 1).tolist()))
        self.states += len(codes)

    def _spell(self, ids: np.ndarray) -> np.ndarray:
        """Replace characters without a piece by the pieces of their bytes."""
        if not len(ids) or ids.max() < len(self.values):
            return ids
        return np.array([b for i in ids.tolist() for b in (
            [i] if i < len(self.values) else [self.bytes[x] for x in chr(i - len(self.values)).encode()])], np.int32)

    def encode(self, texts: list[str], seeds: np.ndarray) -> list[np.ndarray]:
        """Draw one cut of each text, as piece ids, from its own seed."""
        if self.states > REMEMBERED_STATES:
            self.forget()
        units = [self.unit.findall(t) for t in texts]
        new = list(set().union(*units).difference(self.ends))
        if new:
            self._learn(new)
        sizes = np.array([len(own) for own in units])
        state = np.array([self.ends[u] for own in units for u in own], np.int64)
        text, unit = np.repeat(np.arange(len(texts)), sizes), np.arange(len(state))
        with np.errstate(over="ignore"):
            place = unit - np.repeat(np.cumsum(sizes) - sizes, sizes)
            draw = mix(np.repeat(seeds, sizes) + mix(place.astype(np.uint64)))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        while len(unit):  # from each unit's end, one piece back at a time
            draw = mix(draw + np.uint64(0x9E3779B97F4A7C15))
            chance = (draw >> np.uint64(41)).astype(np.float32) * np.float32(2.0**-23)
            way, more = self.first[state], np.arange(len(state))
            while len(more := more[self.sums[way[more]] <= chance[more]]):
                way[more] += 1
            found.append((unit, self.pieces[way]))
            state = self.before[way]
            going = state > 0
            unit, state, draw = unit[going], state[going], draw[going]
        if not found:
            return [np.zeros(0, np.int32) for _ in texts]
        # The last steps hold the first pieces, so a stable sort by unit of the steps in reverse puts all in order.
        at = np.concatenate([u for u, _ in reversed(found)])
        ids = np.concatenate([p for _, p in reversed(found)])[np.argsort(at, kind="stable")].astype(np.int32)
        ends = np.cumsum(np.bincount(text[at], minlength=len(texts)))
        return [self._spell(own) for own in np.split(ids, ends[:-1])]

    def decode(self, ids) -> str:
        """The text that the pieces stand for."""
        return b"".join([self.values[i] for i in ids]).decode("utf-8", "replace")


def read_pieces(folder: str | None = None, name: str = "piece_bpe_32k.model") -> list[str]:
    """A vocabulary's pieces by id, from ``folder`` or the folder that TOKENIZER_DIR names."""
    import os

    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return [model.id_to_piece(i) for i in range(model.get_piece_size())]


def sample_pieces(docs: DataFrame, vocabulary: list[str], seed: int = 0, chars_per_step: int = 2_000_000) -> DataFrame:
    """A sampled cut of each text: ``doc_id``, ``pieces`` (ids) and whether they ``decode`` to the text.

    The cut depends on ``seed``, ``doc_id`` and the text only.  A null text has
    null pieces that do not decode, an empty one none.  Repeated rows are cut alike.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = PieceSampler(shared.value)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy()) // chars_per_step
            steps = np.flatnonzero(np.r_[True, np.diff(sizes) > 0]) if len(batch) else []
            for start, end in zip(steps, [*steps[1:], len(batch)]):
                part = batch.slice(start, end - start)
                texts = part["text"].to_pylist()
                cuts = sampler.encode([t or "" for t in texts], part["key"].to_numpy().view(np.uint64))
                exact = [t is not None and sampler.decode(c) == t for c, t in zip(cuts, texts)]
                ids = [None if t is None else c for c, t in zip(cuts, texts)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array(exact)],
                                                 ["doc_id", "pieces", "decodes"])

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", F.lit(seed)).alias("key"))
    return keyed.mapInArrow(encode, "doc_id long, pieces array<int>, decodes boolean")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible sampled cut of every document into subword pieces."""
    return sample_pieces(read(spark, root, "documents", ["doc_id", "text"]), read_pieces())
