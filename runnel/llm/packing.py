"""Pack tokenized documents into training sequences of a fixed size.

Best-fit decreasing places the longest piece first, each into the open
sequence with the least room that still holds it.  Pieces of one length are
interchangeable, so the choice is made once per length for as many sequences
as it holds for, from a table of how often each length occurs.  That table
has one row per possible length however large the corpus is, while the plan
is that of best-fit decreasing over all pieces at once.  Spark then looks up
each piece's place by its length and its rank among pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.llm.common import kept_by_worker, read
from runnel.session import checkpointed, ship_package

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Words whose ids a worker remembers at most.
REMEMBERED_WORDS = 300_000
#: A batch of pieces is closed when it has so many, or so many token ids.
BATCH_ROWS, BATCH_TOKENS = 20_000, 1_000_000
#: Marks that never share a token with the letter they follow.
MARKS = b".,!?;:)#$%&*"
#: Characters of Latin-1; no letter among them changes with those around it.
LATIN = "".join(map(chr, range(0x100)))


class OpenSequences:
    """Sequences with room left, found through a segment tree over the room."""

    def __init__(self, size: int):
        self.size = size
        self.width = 1 << size.bit_length()
        self.tree = [0] * (2 * self.width)
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def _add(self, room: int, change: int) -> None:
        node = room + self.width
        while node:
            self.tree[node] += change
            node >>= 1

    def put(self, room: int, first: int, count: int) -> None:
        """``count`` sequences from number ``first`` on have ``room`` left."""
        if count and room:
            self.runs.setdefault(room, []).append((first, count))
            self._add(room, 1)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """The sequences with the least room for ``length``: room, first number and count."""
        node = length + self.width
        while not self.tree[node]:
            while node & 1:  # a right child: go up until there is something to the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.width
        first, count = self.runs[room].pop()
        self._add(room, -1)
        return room, first, count


def plan_sequences(counts: dict[int, int], size: int) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length, by best-fit decreasing.

    A row holds for the pieces of ``length`` from ``rank`` on, up to the next
    row's: ``per_sequence`` of them go into each sequence from ``first`` on,
    side by side from ``offset``.
    """
    open_ones, rows, used = OpenSequences(size), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            found = open_ones.take(length)
            if found:
                room, first, count = found
            else:
                room, first, count = size, used, -(-left // (size // length))
                used += count
            each = room // length
            full, rest = min(count, left // each), 0
            if full < count:
                rest = left - full * each
            rows.append((length, rank, first, each, size - room))
            open_ones.put(room - each * length, first, full)
            if rest:
                open_ones.put(room - rest * length, first + full, 1)
            open_ones.put(room, first + full + bool(rest), count - full - bool(rest))
            rank += full * each + rest
            left -= full * each + rest
    return pd.DataFrame(rows, columns=["length", "rank", "first", "per_sequence", "offset"], dtype="int64")


class WordTokens(dict):
    """Token ids of texts, from a tokenizer whose tokens never join across white space.

    Remembers the ids of words, since encoding a word costs far more than
    looking it up.  Upper-case ASCII letters and marks after a letter change
    no other id of such a tokenizer, so words differing in them are shared.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.encoder = Tokenizer.from_str(tokenizer)
        self.model = self.encoder.model
        self.spelled = {ord(c): self._spelled(c) for c in LATIN if c.isalpha()}
        latin = "".join(map(chr, self.spelled))
        self.by_letter = self._of_letters(latin) == self.encoder.encode(latin, add_special_tokens=False).ids

    def _spelled(self, letter: str) -> str:
        """A letter as the tokenizer hands it to its model."""
        if self.encoder.normalizer:
            letter = self.encoder.normalizer.normalize_str(letter)
        if self.encoder.pre_tokenizer:
            letter = "".join(part for part, _ in self.encoder.pre_tokenizer.pre_tokenize_str(letter))
        return letter

    def _of_letters(self, word: str) -> list[int]:
        """The ids of a word of Latin letters, in a third of the time that the whole tokenizer takes."""
        return [token.id for token in self.model.tokenize(word.translate(self.spelled))]

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(MARKS)
        if len(stem) < len(word) and stem[-1:].isalpha():
            ids = self[stem] + self[word[len(stem):]]
        else:
            text = word.decode()
            latin = self.by_letter and text.isalpha() and (text.isascii() or max(text) <= LATIN[-1])
            found = self._of_letters(text) if latin else self.encoder.encode(text, add_special_tokens=False).ids
            ids = np.array(found, "<u4").tobytes()
        if len(self) >= REMEMBERED_WORDS:  # the words met first stay: most frequent ones are among them
            for _ in range(REMEMBERED_WORDS // 4):
                self.popitem()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as unsigned little-endian 32-bit integers; none for a null text."""
        data = (text or "").encode("utf-8", "replace")
        if b"<|" not in data:  # special tokens are written in lower case only
            data = data.lower()
        return b"".join(map(self.__getitem__, data.replace(b"\n", b" ").split(b" ")))


def piece_batches(rows: Iterable[tuple], with_ids: bool) -> Iterator[pa.RecordBatch]:
    """Pieces as record batches, each small enough for several tasks to hold theirs at once."""
    fields = list(zip([field.split()[0] for field in PIECES.split(", ")] + ["ids"],
                      [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]))
    schema = pa.schema(fields if with_ids else fields[:-1])
    many = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
    batch, tokens = [], 0
    for row in rows:
        batch.append(row)
        tokens += row[3] if with_ids else 0
        if len(batch) >= BATCH_ROWS or tokens >= BATCH_TOKENS:
            yield many(batch)
            batch, tokens = [], 0
    if batch:
        yield many(batch)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 2048, with_ids: bool = False) -> DataFrame:
    """Cut each document's token ids, closed by id 0, into pieces of at most ``size``.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the text of a file
    for ``WordTokens``.  A null or empty text has the one id 0.  Repeated rows
    each have pieces of their own.  ``with_ids`` adds the ids themselves as
    unsigned little-endian 32-bit integers.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = kept_by_worker(("word tokens", zlib.crc32(shared.value.encode()), len(shared.value)), lambda: WordTokens(shared.value))
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    data = tokens.encode(text.as_py()) + bytes(4)
                    for number, start in enumerate(range(0, len(data), 4 * size)):
                        part = data[start:start + 4 * size]
                        yield (doc_id, number, start // 4, len(part) // 4, zlib.crc32(part)) + ((part,) if with_ids else ())

        yield from piece_batches(rows(), with_ids)

    schema = PIECES + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` there.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``size``); other
    columns stay, but for ones named like those added here.  Sequences are filled without gaps.  Ranks within a length
    are counted in as many shares as there are shuffle partitions, so that a
    length that most pieces have is spread over all tasks.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = checkpointed(pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares))))
    counts = pieces.groupBy("length", "share").count()
    before = counts.withColumn("before", F.sum("count").over(
        Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(plan_sequences(totals, size).sort_values(["length", "rank"]))
    ranked = (pieces.drop("rank", "before").join(before.drop("count"), ["length", "share"])
              .withColumn("rank", F.coalesce("before", F.lit(0)) - 1 + F.row_number().over(
                  Window.partitionBy("length", "share").orderBy("doc_id", "piece"))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = plan.value
        # One number orders both length and rank; ranks stay below 2 ** 48.
        starts = (steps["length"].to_numpy() << 48) + steps["rank"].to_numpy()
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            step = steps.iloc[np.searchsorted(starts, (length << 48) + rank, "right") - 1]
            nth, each = rank - step["rank"].to_numpy(), step["per_sequence"].to_numpy()
            sequence, offset = step["first"].to_numpy() + nth // each, step["offset"].to_numpy() + nth % each * length
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(sequence), pa.array(offset)], names)

    kept = [c for c in pieces.columns if c not in ("share", "rank", "before", "sequence_id", "offset")]
    names = [*kept, "sequence_id", "offset"]
    schema = ranked.select(*kept, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.select(*kept, "rank").mapInArrow(place, schema)


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's text, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces placed in sequences of at most 2,048 tokens."""
    docs = read(spark, root, "documents", ["doc_id", "text"])
    return pack(token_pieces(docs, read_tokenizer()))
