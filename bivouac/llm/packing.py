"""Packing tokenised documents into training sequences with controlled source proportions.

Every source is a queue of tokens. A deficit round robin serves the queues in rounds of one
sequence each: per round a queue earns its share of the sequence as credit, sends as many whole
tokens as its credit covers and carries the rest, its deficit, to the next round. The served
tokens form one stream without gaps, cut into sequences, so every sequence holds the target
proportions to within a token or two per source and only the last one needs padding. Queues that
run dry leave; the others go on in their own proportions.

The credit after any number of rounds is a multiplication, so the place of every token follows
from its place in its queue. Tasks therefore pack their documents on their own, wherever the
deficits of other tasks' sequences stand.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bivouac.session import stored
from bivouac.sources import read_table

SEQUENCE = 2048
END_OF_DOCUMENT = 1
#: Credit is counted in this fraction of a token.
FRACTION = 16
#: Numbers in one table of rounds and queues; longer lists of rounds are worked through in parts.
TABLE = 1 << 22
#: Words whose ids a process remembers before it starts to forget those that it no longer meets.
KNOWN_WORDS = 400_000
#: Texts whose distinct words are looked up together.
GROUP = 500


def runs(ids: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
    """The bytes of the ids from each start to its stop."""
    return map(ids.tobytes().__getitem__, map(slice, (starts * ids.itemsize).tolist(), (stops * ids.itemsize).tolist()))


@cache
def joined_stop() -> re.Pattern:
    """Finds a full stop or comma that the tokenizer joins with what stands before it.

    That is punctuation or a mark. Some letters end in a mark once the tokenizer has normalised them.
    """
    letters = (chr(c) for c in range(0x80, 0x30000) if chr(c).isalnum())
    marked = [c for c in letters if not re.match(r"\w", unicodedata.normalize("NFC", c.lower())[-1])]
    # Looking back from the few stops is faster than looking ahead from every character.
    return re.compile(rf"[.,](?<=(?:[^\w\s]|[_{''.join(marked)}])[.,])")


@cache
def plain_word() -> re.Pattern:
    """Matches words of Latin, Greek and Cyrillic letters that normalising only puts in lower case."""
    small = ((c, c.lower()) for c in map(chr, range(0x530)) if c.isalpha() and c != "\u03a3")  # its lower case varies
    return re.compile(f"[{''.join(c for c, low in small if len(low) == 1 and unicodedata.is_normalized('NFC', c + low))}]+")


class WordTokenizer:
    """Ids of texts under a tokenizer that never joins text across white space.

    Each distinct word is tokenised once and remembered. Only the space, tab and newline
    characters split a text here; other white space stays within a word for the tokenizer to treat.
    The tokenizer must work on bytes, take a run of letters as one word in lower case, and have a
    special token, which parts the words that it is given together.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.mark, special = next(iter(self.tokenizer.get_added_tokens_decoder().items()))
        self.between = special.content
        # Plain words need no normalising and no search for their ends, which take most of the time.
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Sequence([])
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)  # a space becomes \u0120
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([as_bytes, pre_tokenizers.CharDelimiterSplit("\u0120")])
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)

    def _tokenised(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids."""
        plain = list(filter(plain_word().fullmatch, words))
        for k in range(0, len(plain), 200):
            part = plain[k : k + 200]
            found = self.plain.encode_batch([" ".join(part).lower()], add_special_tokens=False)[0]
            stops = np.cumsum(np.bincount(found.word_ids, minlength=len(part)))
            yield from zip(part, runs(np.array(found.ids, self.kind), np.append(0, stops[:-1]), stops), strict=True)
        others = list(set(words).difference(plain))
        for k in range(0, len(others), 200):
            part = others[k : k + 200]
            joined = self.between.join(part)
            if joined.count("<|") >= len(part):  # a word may hold a special token itself
                yield from ((word, self._encode(word).tobytes()) for word in part)
                continue
            ids = self._encode(joined)
            marks = np.flatnonzero(ids == self.mark)
            yield from zip(part, runs(ids, np.append(0, marks + 1), np.append(marks, len(ids))), strict=True)

    def _look_up(self, words: list[str]) -> list[bytes]:
        """The ids of each of these distinct words."""
        own = list(map(self.known.get, words))
        new = [k for k, ids in enumerate(own) if ids is None]
        found = {words[k]: self.older.get(words[k]) for k in new}
        found.update(self._tokenised([word for word, ids in found.items() if ids is None]))
        for k in new:
            own[k] = found[words[k]]
        self.known.update(found)
        if len(self.known) > KNOWN_WORDS:
            self.older, self.known = self.known, {}
        return own

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, in the byte order of this machine."""
        for k in range(0, len(texts), GROUP):
            spaced = []
            for text in texts[k : k + GROUP]:
                # Upper and lower case share their ids; special tokens are case-sensitive.
                if text.isascii() and "<|" not in text:
                    text = text.lower()
                if not joined_stop().search(text):
                    # It is a token of its own after a word; apart, fewer distinct words remain.
                    text = text.replace(". ", " . ").replace(", ", " , ").replace(".\n", " .\n")
                spaced.append(text.replace("\n", " ").replace("\t", " ").replace("\r", " "))
            split = pc.split_pattern(pa.array(spaced, pa.large_string()), " ")
            coded = split.flatten().dictionary_encode()
            own = self._look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
            # The words' ids stand one after another; each text takes those of its words.
            pool = np.frombuffer(b"".join(own), self.kind)
            sizes = np.fromiter(map(len, own), np.int64, len(own)) // pool.itemsize
            code = coded.indices.to_numpy()
            size = sizes[code]
            stops = np.append(0, np.cumsum(size))
            shift = (np.cumsum(sizes) - sizes)[code] - stops[:-1]
            ends = stops[split.offsets.to_numpy()]
            yield from runs(pool[np.repeat(shift, size) + np.arange(stops[-1])], ends[:-1], ends[1:])


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per process, so that tasks that follow each other share its words."""
    return WordTokenizer(path)


def tokenised(docs: DataFrame, tokenizer: str, end: int = END_OF_DOCUMENT, order: str | None = None) -> DataFrame:
    """``(doc_id, source, turn, part, before, n, ids)``: each document's ids and its place in its queue.

    ``turn`` is the document's number in the column ``order``, 0 without one. ``before`` counts the
    tokens of the same source and turn before it in its part, the task that read it.
    """

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, queued = word_tokenizer(tokenizer), {}
        part = TaskContext.get().partitionId()
        last = np.array([end], words.kind).tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = [x + last for x in words.ids(pc.fill_null(batch.column("text"), "").to_pylist())]
                sizes = [len(x) // words.kind().itemsize for x in ids]
                before = []
                for queue, n in zip(zip(batch.column("source").to_pylist(), batch.column("turn").to_pylist()), sizes):
                    before.append(queued.get(queue, 0))
                    queued[queue] = before[-1] + n
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        batch.column("source"),
                        batch.column("turn"),
                        pa.array([part] * len(ids), pa.int64()),
                        pa.array(before, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "source", "turn", "part", "before", "n", "ids"],
                )

    turn = F.coalesce(F.col(order).cast("bigint"), F.lit(0)) if order else F.lit(0).cast("bigint")
    slim = docs.select(
        F.col("doc_id").cast("bigint"), F.col("source").cast("string"), F.col("text").cast("string"), turn.alias("turn")
    )
    return slim.mapInArrow(
        tokenise, "doc_id bigint, source string, turn bigint, part bigint, before bigint, n bigint, ids binary"
    )


class RoundRobin:
    """Places in the served stream, from places in the queues."""

    def __init__(self, totals: np.ndarray, shares: np.ndarray, length: int) -> None:
        self.totals, self.length = totals, length
        self.credit = np.maximum(1, np.round(shares / shares.sum() * (length << FRACTION))).astype(np.int64)

    def sent(self, rounds: np.ndarray, queues: slice) -> np.ndarray:
        """Tokens that each of the queues has sent after each number of rounds: a row per queue."""
        return np.minimum(self.totals[queues, None], rounds * self.credit[queues, None] >> FRACTION)

    def begins(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Places in the stream at which a queue's turns in these rounds begin."""
        step = max(1, TABLE // len(self.totals))
        out = [np.zeros(0, np.int64)]
        for k in range(0, len(rounds), step):
            part = rounds[k : k + step]
            out.append(self.sent(part + 1, slice(queue)).sum(axis=0) + self.sent(part, slice(queue, None)).sum(axis=0))
        return np.concatenate(out)

    def pieces(self, queue: int, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where runs of a queue's tokens go: ``(run, start in it, length, place in the stream)``."""
        credit = int(self.credit[queue])
        low = ((first + 1 << FRACTION) - 1) // credit
        high = ((first + size << FRACTION) - 1) // credit
        # A queue that earns less than a token a round sends nothing in most; each token has its own turn.
        slow = credit < 1 << FRACTION
        count = size if slow else high - low + 1
        run = np.repeat(np.arange(len(first)), count)
        turn = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        turn = ((first[run] + turn + 1 << FRACTION) - 1) // credit if slow else turn + low[run]
        rounds, at = np.unique(turn, return_inverse=True)
        begins = self.begins(queue, rounds)[at]
        own, end = (self.sent(n, slice(queue, queue + 1))[0][at] for n in (rounds, rounds + 1))
        start = np.maximum(first[run], own)
        stop = np.minimum((first + size)[run], end)
        place = begins + start - own
        # A turn is no longer than a sequence, so it meets at most one cut.
        cut = (place // self.length + 1) * self.length - place
        over = stop - start > cut
        run, start, stop, place = (
            np.concatenate(x)
            for x in (
                (run, run[over]),
                (start, (start + cut)[over]),
                (np.where(over, start + cut, stop), stop[over]),
                (place, (place + cut)[over]),
            )
        )
        order = np.lexsort((start, run))
        run, start, stop, place = run[order], start[order], stop[order], place[order]
        # Turns that follow each other within a sequence are one piece.
        fresh = np.ones(len(run), bool)
        fresh[1:] = (run[1:] != run[:-1]) | (place[1:] != place[:-1] + (stop - start)[:-1]) | (place[1:] % self.length == 0)
        heads = np.flatnonzero(fresh)
        ends = np.append(heads[1:], len(run)) - 1
        return run[heads], start[heads] - first[run[heads]], stop[ends] - start[heads], place[heads]


def pack(
    docs: DataFrame,
    tokenizer: str,
    shares: Mapping[str | None, float] | None = None,
    length: int = SEQUENCE,
    end: int = END_OF_DOCUMENT,
    order: str | None = None,
) -> DataFrame:
    """All documents' tokens in sequences of ``length``, a row per piece.

    Columns: doc_id; start and length of the piece in its document's ids, the closing ``end`` id
    included; the CRC-32 of its ids as little-endian 32-bit numbers; doc_tokens; sequence_id and
    offset; source. ``shares`` gives target proportions by source and defaults to the sources'
    own tokens, which makes all queues end together; sources it leaves out get their own tokens'
    share. The table of sources, one row each, passes through the driver. ``order`` names a column of
    whole numbers that each source's documents are served by; without one their order is free.

    NULL and empty texts are the closing id alone; a NULL source is a queue of its own; long texts
    run over as many sequences as they need; repeated rows are packed again; an empty table gives
    no rows; further columns are ignored.
    """
    tokens = stored(tokenised(docs, tokenizer, end, order), "tokens")
    parts = tokens.groupBy("source", "turn", "part").agg(F.sum("n").alias("tokens"))
    earlier = Window.partitionBy("source").orderBy("turn", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))), "queues")
    queues = {r["source"]: r["n"] for r in parts.groupBy("source").agg(F.sum("tokens").alias("n")).collect()}
    names = sorted(queues, key=lambda s: (s is None, s or ""))
    number = {name: k for k, name in enumerate(names)}
    totals = np.array([queues[s] for s in names], np.int64)
    own = totals / max(1, totals.sum())
    wanted = np.array([float((shares or {}).get(s, own[k])) for k, s in enumerate(names)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = RoundRobin(totals, wanted, length)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                sizes = batch.column("n").to_numpy()
                first = batch.column("first").to_numpy()
                queue = np.array([number[s] for s in batch.column("source").to_pylist()])
                ids = batch.column("ids")
                found = []
                for q in np.unique(queue).tolist():
                    rows = np.flatnonzero(queue == q)
                    run, *rest = order.pieces(q, first[rows], sizes[rows])
                    found.append((rows[run], *rest))
                row, start, size, where = (np.concatenate(x) for x in zip(*found))
                sums = np.zeros(len(row), np.int64)
                known, wide = -1, b""
                for k, (r, a, n) in enumerate(zip(row.tolist(), start.tolist(), size.tolist())):
                    if r != known:
                        raw = ids[r].as_buffer()
                        kind = np.uint16 if len(raw) == 2 * sizes[r] else np.uint32
                        known, wide = r, memoryview(np.frombuffer(raw, kind).astype("<u4")).cast("B")
                    sums[k] = zlib.crc32(wide[4 * a : 4 * (a + n)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(row)),
                        pa.array(start),
                        pa.array(size),
                        pa.array(sums),
                        pa.array(sizes[row]),
                        pa.array(where // length),
                        pa.array(where % length),
                        batch.column("source").take(pa.array(row)),
                    ],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"],
                )

    base = parts.select(F.col("source").alias("_source"), F.col("turn").alias("_turn"), F.col("part").alias("_part"), "base")
    same = tokens.source.eqNullSafe(F.col("_source")) & (tokens.turn == F.col("_turn")) & (tokens.part == F.col("_part"))
    here = tokens.join(base, same)
    return here.select("doc_id", "source", "n", "ids", (F.col("base") + F.col("before")).alias("first")).mapInArrow(
        place,
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
        "offset bigint, source string",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed with the tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return pack(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
