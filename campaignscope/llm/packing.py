"""Packing of tokenised documents into training sequences of a fixed length.

Only the number of pieces of each length matters for the packing, so a corpus of any size is
planned from at most ``capacity`` counts. The plan names patterns (sets of lengths that share a
sequence) and how often to use each; pieces then find their place by their rank among the pieces
of their length.
"""

from __future__ import annotations

import os
import string
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignscope.llm.storage import Workspace, read_documents
from campaignscope.llm.words import Texts, hash_spans, list_array, slices

CAPACITY = 2048
TOKENIZER = "word_bpe_49k.json"
END = 0                       # id that closes every document
CACHED_WORDS = 600_000        # words whose ids a worker remembers
LINE_WORDS = 64               # words encoded together
RANK_BUCKET = 20_000          # pieces ranked together in one window

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LETTER = np.zeros(256, bool)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[ord("A"):ord("Z") + 1] = True
_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in string.punctuation if c != "|"]] = True  # "|" closes the names of special tokens


class WordTokenizer:
    """Token ids of whole texts, encoding each different word once.

    For tokenizers that split at white space and at punctuation after a letter, drop white space
    and ignore case, so that a text's ids are those of its parts in order.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.encoder = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.bounds, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _parts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, with final marks after a letter as a part of their own: starts, ends, text."""
        plain = np.maximum.accumulate(np.where(_MARK[texts.data], 0, np.arange(len(texts.data))))
        cut = plain[texts.ends - 1] + 1
        marked = (cut > texts.starts) & (cut < texts.ends) & _LETTER[texts.data[cut - 1]]
        word = np.repeat(np.arange(len(cut)), 1 + marked)
        second = np.append(False, word[1:] == word[:-1])[:len(word)]
        starts = np.where(second, cut[word], texts.starts[word])
        ends = np.where(marked[word] & ~second, cut[word], texts.ends[word])
        return starts, ends, texts.row[word]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many belong to each. Encoding several words at once takes half the time."""
        lines = [" ".join(words[i:i + LINE_WORDS]) for i in range(0, len(words), LINE_WORDS)]
        found = self.encoder.encode_batch(lines, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(x.ids for x in found), np.uint32)
        at = np.fromiter((start for x in found for start, _ in x.offsets), np.int64, len(ids))
        begins = np.cumsum([0, *(len(x) + 1 for x in lines)])[:-1]
        ends = np.cumsum([len(x) + 1 for x in words])
        word = np.searchsorted(ends, at + np.repeat(begins, [len(x) for x in found]), "right")
        return ids, np.bincount(word, minlength=len(words))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts, and how many belong to each text."""
        data = texts.data
        if b"<|" not in data.tobytes():  # names of special tokens keep their case
            plain = np.ones(len(data), bool)
            plain[:-1] = data[1:] < 0x80  # a letter may join with a following accent
            data = np.where(plain, _LOWER[data], data)
        starts, ends, row = self._parts(texts)
        _, first, inverse = np.unique(hashes := hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self.forget()
        keys = hashes[first].tolist()
        new = [k for k, key in enumerate(keys) if key not in self.known]
        body, spans = data.tobytes(), (x[first[new]].tolist() for x in (starts, ends))
        words = [body[a:b].decode("utf-8", "replace") for a, b in zip(*spans)]
        ids, lengths = self._encode_words(words)
        self.known.update(zip([keys[k] for k in new], range(len(self.bounds) - 1, len(self.bounds) - 1 + len(new))))
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, ids])
        places = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[inverse]
        begins, lengths = self.bounds[places], self.bounds[places + 1] - self.bounds[places]
        at = np.repeat(begins - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return self.ids[at], np.bincount(row, lengths, texts.n).astype(np.int64)


_tokenizers: dict[str, WordTokenizer] = {}


def _cut(path: str, capacity: int, with_ids: bool) -> Callable:
    """Batches of documents to pieces of at most ``capacity`` ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _tokenizers:
            _tokenizers[path] = WordTokenizer(path)
        for batch, texts in slices(batches):
            ids, counts = _tokenizers[path].encode(texts)
            # Every document ends with one more id.
            ids = np.insert(ids, np.cumsum(counts), END).astype("<u4")
            counts = counts + 1
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(texts.n), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(counts[row] - start, capacity)
            ends = np.cumsum(length)
            checks = [zlib.crc32(ids[a:b]) for a, b in zip(ends - length, ends)]
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()), "start": pa.array(start),
                "length": pa.array(length), "ids_crc32": pa.array(checks, pa.int64()),
            }
            if with_ids:
                columns["ids"] = list_array(pa.array(ids.astype(np.int32)), length)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def reduce_instance(counts: list[int], capacity: int) -> Counter:
    """Fix the sets of pieces that provably belong to some best packing, and take them from ``counts``.

    A set holding a piece dominates when every other set that could hold the piece can be
    exchanged for it without needing more sequences (Martello and Toth). That is so for a piece
    that nothing fits beside, for two pieces that fill a sequence exactly, and for a piece with
    its largest partner when no two pieces fit beside it. Fixing sets removes small pieces, which
    can make further sets dominant, so this repeats until nothing changes.
    """
    fixed: Counter = Counter()
    changed = True
    while changed:
        changed = False
        present = [x for x in range(1, capacity + 1) if counts[x]]
        for length in reversed(present):
            while counts[length]:
                room = capacity - length
                counts[length] -= 1
                smallest = list(islice((x for x in present if counts[x]), 2))
                two = smallest and (2 * smallest[0] if counts[smallest[0]] > 1 else sum(smallest[:2]) if len(smallest) > 1 else capacity + 1)
                counts[length] += 1
                if not smallest or smallest[0] > room:
                    chosen, times = (length,), counts[length]
                elif counts[room] > (room == length):
                    chosen = (length, room)
                    times = counts[length] // 2 if room == length else min(counts[length], counts[room])
                elif two > room:
                    partner = next(x for x in range(room, 0, -1) if counts[x] > (x == length))
                    chosen = (length, partner)
                    times = counts[length] // 2 if partner == length else min(counts[length], counts[partner])
                else:
                    break
                fixed[chosen] += times
                for x in chosen:
                    counts[x] -= times
                changed = True
    return fixed


def best_fit(counts: list[int], capacity: int) -> Counter:
    """Pack the remaining pieces, longest first, each into the fullest sequence that it fits into."""
    open_: dict[int, Counter] = defaultdict(Counter)   # sequences by room left
    rooms: list[int] = []

    def put(room: int, pattern: tuple[int, ...], times: int) -> None:
        if not open_[room]:
            insort(rooms, room)
        open_[room][pattern] += times

    for length in range(capacity, 0, -1):
        left = counts[length]
        while left:
            k = bisect_left(rooms, length)
            if k == len(rooms):
                each = min(capacity // length, left)
                put(capacity - each * length, (length,) * each, times := left // each)
                left -= times * each
                continue
            room = rooms[k]
            pattern, times = next(iter(open_[room].items()))
            used = min(times, left)
            open_[room][pattern] -= used
            if not open_[room][pattern]:
                del open_[room][pattern]
            if not open_[room]:
                rooms.pop(k)
            put(room - length, (*pattern, length), used)
            left -= used
        counts[length] = 0
    return sum(open_.values(), Counter())


def plan_sequences(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Places for all pieces: rows (length, first rank, copies in a sequence, first sequence, offset)."""
    counts = [histogram.get(x, 0) for x in range(capacity + 1)]
    patterns = reduce_instance(counts, capacity) + best_fit(counts, capacity)
    used, sequence, rows = Counter(), 0, []
    for pattern, times in sorted(patterns.items(), reverse=True):
        offset = 0
        for length, copies in sorted(Counter(pattern).items(), reverse=True):
            rows.append((length, used[length], copies, sequence, offset))
            used[length] += copies * times
            offset += copies * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _place(plan: np.ndarray) -> Callable:
    keys = plan[:, 0] * (1 << 48) + plan[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = np.asarray(batch.column("length")), np.asarray(batch.column("rank"))
            _, first, copies, sequence, offset = plan[np.searchsorted(keys, length * (1 << 48) + rank, "right") - 1].T
            within = rank - first
            found = [pa.array(sequence + within // copies), pa.array(offset + within % copies * length)]
            names = [x for x in batch.schema.names if x != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in names), *found], [*names, "sequence_id", "offset"])

    return run


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` token ids.

    ``tokenizer`` is the path of a tokenizer file on every machine (see ``WordTokenizer`` for the
    kinds it may be). A document's ids are followed by id 0. Only documents longer than
    ``capacity`` are cut, into full pieces and a rest.

    Returns one row per piece: doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32 (of the ids as little-endian 32-bit integers), ids if asked for,
    sequence_id, and offset in the sequence. Sequences are filled without gaps from 0. Every
    input row is packed, repeated rows and null ids included; a null or empty text is a piece
    with id 0 alone.
    """
    work = Workspace(documents.sparkSession, "packing")
    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    pieces = work.keep(documents.select("doc_id", "text").mapInArrow(_cut(tokenizer, capacity, with_ids), kinds))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length at most
    plan = plan_sequences(histogram, capacity)

    # Rank the pieces of a length: first in buckets that stay small however common the length is.
    buckets = 1 + sum(histogram.values()) // RANK_BUCKET
    bucketed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    before = bucketed.groupBy("length", "bucket").count().select(
        "length", "bucket", (F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")).alias("before")
    )
    order = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = bucketed.withColumn("place", F.row_number().over(order)).join(before, ["length", "bucket"])
    ranked = ranked.select(*pieces.columns, (F.col("before") + F.col("place") - 1).alias("rank"))
    return ranked.mapInArrow(_place(plan), kinds + ", sequence_id long, offset long")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document of the folder lies in the packed sequences."""
    return pack_documents(read_documents(spark, folder), tokenizer_path(), with_ids=False)
