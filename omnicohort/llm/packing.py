"""Packs documents into training sequences that all hold the same mixture of sources.

Every source has a queue of its documents' tokens, and a deficit round-robin serves the queues:
in each round a queue is credited its part of a sequence, gives as many whole tokens as its
credit allows and carries the rest of the credit, its deficit, to the next round. Sequences are
cut from the resulting stream, so they are full but for the last, and each holds every source in
the target proportion to within a few tokens.

The credit of a round never changes, so what a queue has given after any number of rounds is a
single product. A task can therefore place its documents from their position in their queue
alone, with all deficits as the rounds before left them, wherever those rounds are worked out.

1. Sources with at least 1/64 of the text get a queue each; the others, too small for a steady
   part of a sequence, share one.
2. Documents are encoded once and written with their position in the task's part of the queue.
3. Sums over tasks and queues turn these into positions in the queues. This table is joined, so
   Spark broadcasts it only while it is small.
4. Each document is cut where a round or a sequence ends.

A document is its token ids and an end id. Null and empty texts are only the end id. Repeated
rows are packed one by one. A null source belongs to the shared queue. An empty table gives no
pieces. Columns other than id, text and source are ignored.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnicohort.llm import flat_text as ft
from omnicohort.llm.tables import materialise, read_table
from omnicohort.llm.vocabulary import Vocabulary, byte_letters, settled

SEQUENCE_TOKENS = 2048
END_ID = 1
#: A source has its own queue from this part of all text on: 32 tokens of a sequence.
OWN_QUEUE = 64
#: Distinct words that a task remembers before it starts afresh.
REMEMBERED = 600_000
#: White space before a space, which a pre-token may hold together.
SPACES = re.compile(r"\s ")


class Encoder:
    """Token ids of texts, looked up word by word."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        if self.vocabulary.suffix:
            raise ValueError("packing supports vocabularies without a word-end suffix")
        value = {c: bytes([b]) for b, c in enumerate(byte_letters())}
        pieces = {t: i for t, i in self.vocabulary.ids.items() if t not in self.vocabulary.special}
        ranks = {b"".join(value[c] for c in t): i for t, i in pieces.items()}
        own = functools.partial(tiktoken.Encoding, mergeable_ranks=ranks, special_tokens={})
        self._split = own("pre-tokens", pat_str=self.vocabulary.pattern).encode_ordinary
        self._whole = own("pieces", pat_str=r"[\s\S]+").encode_ordinary
        size = max(*self.vocabulary.ids.values(), *self.vocabulary.special.values()) + 1
        # Two bytes hold the ids of most vocabularies, and halve what is written.
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self._begins_word = np.zeros(size, bool)
        self._begins_word[[i for piece, i in ranks.items() if piece.startswith(b" ")]] = True
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, one after another as ``kind``."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        segments = [self.vocabulary.segments(text) if text else [] for text in texts]
        # A single space begins a pre-token, so words can be looked up with the space before them.
        split = [[part.split(" ") if not special and not SPACES.search(part) else part for special, part in s] for s in segments]
        self._learn({word for parts in split for words in parts if isinstance(words, list) for word in words[1:]})
        return [b"".join([self._ids(x, special) for x, (special, _) in zip(parts, s)]) for parts, s in zip(split, segments)]

    def _ids(self, part: list[str] | str, special: bool) -> bytes:
        if special:
            return self._packed([self.vocabulary.special[part]])
        if isinstance(part, str):
            return self._packed(self._pieces(part))
        first, *words = part
        return self._packed(self._pieces(first)) + b"".join(map(self._known.__getitem__, words))

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.kind).tobytes()

    def _pieces(self, text: str) -> list[int]:
        if settled(text):
            return self._split(text)
        return [i for token in self.vocabulary.pre_tokens(text) for i in self._whole(token)]

    def _learn(self, words: set[str]) -> None:
        """Encodes new words together, and parts their ids where a token begins with a space."""
        fresh = [w for w in words if w not in self._known]
        plain = [w for w in fresh if w and settled(w)]
        ids = np.array(self._split("".join([" " + w for w in plain])), self.kind)
        at = (np.append(np.flatnonzero(self._begins_word[ids]), len(ids)) * self.kind.itemsize).tolist()
        data = ids.tobytes()
        self._known.update(zip(plain, (data[a:b] for a, b in zip(at[:-1], at[1:]))))
        self._known.update((w, self._packed(self._pieces(" " + w))) for w in fresh if w not in self._known)


_encoder = functools.lru_cache(maxsize=1)(Encoder)


def _encode(batches, path: str):
    """Ids of a task's documents, and where each begins in the task's part of its queue."""
    encoder, lane = _encoder(path), TaskContext.get().partitionId()
    end = np.array([END_ID], encoder.kind).tobytes()
    given: dict[int, int] = {}
    for batch in ft.chunks(batches):
        ids = [x + end for x in encoder.encode(batch.column(1).to_pylist())]
        sizes, starts = [len(x) // encoder.kind.itemsize for x in ids], []
        for queue, size in zip(batch.column(2).to_pylist(), sizes):
            starts.append(given.get(queue, 0))
            given[queue] = starts[-1] + size
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()), batch.column(2), pa.array([lane] * len(ids), pa.int32()), pa.array(starts, pa.int64())],
            names=["id", "ids", "doc_tokens", "queue", "lane", "at"],
        )


class RoundRobin:
    """What each queue has given after each round, and so where its tokens come in the stream.

    ``totals`` are the tokens that it takes from each queue, from token ``begins`` on, and
    ``place`` is where it begins in the stream. Each queue has its part of all these tokens in
    every round. Its credit is kept in units of ``2 ** -scale`` tokens and rounded up, so none
    lags behind its target, and all end in the last round.
    """

    def __init__(self, totals: list[int], begins: list[int], place: int = 0, size: int = SEQUENCE_TOKENS):
        self.size, self.place = size, place
        self.scale = 61 - max(sum(totals), size).bit_length()
        credit = [max(-(-(t * size << self.scale) // sum(totals)), 1) for t in totals]
        self.totals, self.begins, self.credit = (np.array(x, np.int64) for x in (totals, begins, credit))
        self.rounds = np.array([-(-(t << self.scale) // c) for t, c in zip(totals, credit)], np.int64)

    def given(self, queue, rounds: np.ndarray) -> np.ndarray:
        """Tokens that ``queue`` has given after so many rounds."""
        credit = np.minimum(rounds, self.rounds[queue]) * self.credit[queue]
        return np.minimum(credit >> self.scale, self.totals[queue])

    def round_of(self, queue: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The round in which a queue gives its token number ``at``."""
        return (((at + 1) << self.scale) - 1) // self.credit[queue]

    def pieces(self, queue: np.ndarray, at: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Cuts documents, by their place in their queue, into columns of pieces: document,
        start, length, sequence and offset of each."""
        begin = np.maximum(at, self.begins[queue])
        length = np.minimum(at + length, self.begins[queue] + self.totals[queue]) - begin
        own = np.flatnonzero(length > 0)
        skipped, at, queue, length = (begin - at)[own], (begin - self.begins[queue])[own], queue[own], length[own]
        first, last = self.round_of(queue, at), self.round_of(queue, at + length - 1)
        # A queue that gives less than a token in a round has each token in a round of its own.
        slow = self.credit[queue] < 1 << self.scale
        doc, k = _repeated(np.where(slow, length, last - first + 1))
        queue, at, end = queue[doc], at[doc], (at + length)[doc]
        turn = np.where(slow[doc], self.round_of(queue, np.minimum(at + k, end - 1)), first[doc] + k)
        begin, end = np.maximum(at, self.given(queue, turn)), np.minimum(end, self.given(queue, turn + 1))
        # Queues take their turns in order, so earlier ones have already given in this round.
        place = self.place + begin - self.given(queue, turn)
        for other in range(len(self.totals)):
            place += self.given(other, turn + (other < queue))
        sequences = (place + (end - begin) - 1) // self.size - place // self.size + 1
        piece, k = _repeated(np.where(end > begin, sequences, 0))
        edge = (place[piece] // self.size + k) * self.size
        low, high = np.maximum(place[piece], edge), np.minimum((place + end - begin)[piece], edge + self.size)
        start = skipped[doc[piece]] + (begin - at)[piece] + low - place[piece]
        return np.stack((own[doc[piece]], start, high - low, low // self.size, low % self.size))


def schedule(totals: list[int], weights: list[float] | None = None) -> list[RoundRobin]:
    """Rounds that use up all queues: with their parts of all tokens, or with ``weights`` until a
    queue is empty, then with those of the others, and so on."""
    given, place, phases = [0] * len(totals), 0, []
    while open_ := [q for q, total in enumerate(totals) if given[q] < total]:
        left = [total - g for total, g in zip(totals, given)]
        if weights:
            # The queue that ends first decides how much the others give.
            scale = min(Fraction(left[q]) / Fraction(weights[q]) for q in open_)
            left = [min(n, max(1, int(scale * Fraction(w)))) if n else 0 for n, w in zip(left, weights)]
        phases.append(RoundRobin(left, given, place))
        given, place = [g + n for g, n in zip(given, left)], place + sum(left)
    return phases


def _repeated(times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index so many times, and the count within each."""
    index = np.repeat(np.arange(len(times)), times)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(times) - times, times)


def _cut(batches, phases: list[RoundRobin]):
    for batch in ft.chunks(batches):
        sizes, queue, at = (batch.column(k).to_numpy() for k in (2, 3, 4))
        doc, start, length, sequence, offset = np.concatenate([p.pieces(queue, at, sizes) for p in phases], axis=1)
        data = b"".join(batch.column(1).to_pylist())
        ids = np.frombuffer(data, f"<u{len(data) // int(sizes.sum())}")
        # Pieces of a document may lie anywhere in it; each is a run of the batch's ids.
        begins = (np.cumsum(sizes) - sizes)[doc] + start
        piece, k = _repeated(length)
        values = ids[begins[piece] + k].astype("<u4")
        ends = np.concatenate(([0], np.cumsum(length))) * 4
        data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(values)])
        columns = [batch.column(0).take(pa.array(doc)), *map(pa.array, (start, length, sizes[doc], sequence, offset)), data.cast(pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def own_queues(docs: DataFrame, text_col: str = "text", source_col: str = "source") -> list[str]:
    """The sources with at least 1/64 of all text, so 64 at most."""
    sizes = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).alias("size"))
    sizes = materialise(sizes, "packing")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    return [r.source for r in sizes.where("source is not null").where(F.col("size") * OWN_QUEUE >= total).orderBy("source").collect()]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    mixture: Mapping[str, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per piece of a document: id, ``start`` (the document's ids before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (little-endian
    unsigned 32-bit integers).

    ``mixture`` gives the target weight of each source in it; the other sources together have
    weight 1. Once a queue is empty, the others go on in their proportions. By default each
    source has its part of all tokens, the one mixture that lasts to the end.
    """
    named = sorted(mixture) if mixture else own_queues(docs, text_col, source_col)
    own = F.array(*map(F.lit, named)).cast("array<string>")
    queue = F.coalesce(F.array_position(own, F.col(source_col).cast("string")), F.lit(0)).cast("long")
    kind = docs.schema[id_col].dataType.simpleString()
    encoded = materialise(
        docs.select(F.col(id_col), F.col(text_col).cast("string"), queue).mapInArrow(
            functools.partial(_encode, path=tokenizer_path), f"id {kind}, ids binary, doc_tokens long, queue long, lane int, at long"
        ),
        "packing",
    )
    lanes = materialise(encoded.groupBy("queue", "lane").agg(F.sum("doc_tokens").alias("tokens")), "packing")
    totals = {r.queue: r.tokens for r in lanes.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect()}
    totals = [totals.get(q, 0) for q in range(len(named) + 1)]
    phases = schedule(totals, [1, *(mixture[s] for s in named)] if mixture else None)
    earlier = Window.partitionBy("queue").orderBy("lane")
    begins = lanes.select("queue", "lane", (F.sum("tokens").over(earlier) - F.col("tokens")).alias("begins"))
    placed = encoded.join(begins, ["queue", "lane"]).select("id", "ids", "doc_tokens", "queue", (F.col("begins") + F.col("at")).alias("at"))
    cut = functools.partial(_cut, phases=phases)
    columns = f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return placed.mapInArrow(cut, columns).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Packs all documents, each source in its part of all tokens; ids as their checksum."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(read_table(spark, source_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
