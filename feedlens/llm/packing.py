"""Packing token sequences by first-fit decreasing in randomised groups.

Documents are dealt to groups at random. In each group, whole sequences are cut
off long documents, and what remains is packed, the longest first, each into
the first sequence that has room. A tournament tree over the sequences' free
room finds that sequence in logarithmic time.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PIECE = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Bytes of one token id.
ID_BYTES = 4


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers, kept for later use.

    For tokenizers that drop white space, so that a text's ids are those of its
    words in turn. That lets frequent words be encoded once.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        super().__init__()
        self._tokenizer, self._most = Tokenizer.from_file(path), most
        if self._encode(b"two  words.") != b"".join(map(self._encode, (b"two", b"words."))):
            raise ValueError(f"{path} doesn't drop white space between words")
        self._folds = self._encode(b"ABC") == self._encode(b"abc")

    def _encode(self, word: bytes) -> bytes:
        return array("I", self._tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = self._encode(word)
        if len(self) < self._most:
            self[word] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        data = (text or "").encode()
        if self._folds and b"<|" not in data:  # special tokens keep their case
            data = data.lower()
        return b"".join(map(self.__getitem__, data.split()))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One dictionary for all tasks of a Python worker."""
    return WordIds(path)


class Room:
    """Tournament tree of the free room of sequences, all empty at first."""

    def __init__(self, sequences: int, room: int):
        self._leaves = 1 << max(0, sequences - 1).bit_length()
        self._room = [room] * (2 * self._leaves)

    def first_fit(self, length: int) -> int:
        """Takes ``length`` off the first sequence that has as much room."""
        room, node = self._room, 1
        while node < self._leaves:
            node *= 2
            if room[node] < length:
                node += 1
        room[node] -= length
        sequence, node = node - self._leaves, node // 2
        while node:
            room[node] = max(room[2 * node], room[2 * node + 1])
            node //= 2
        return sequence


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` in each sequence; no length is over ``capacity``."""
    room, packed = Room(len(lengths), capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        sequence = room.first_fit(lengths[i])
        if sequence == len(packed):
            packed.append([])
        packed[sequence].append(i)
    return packed


def fill_gaps(sequences: list[list[tuple[int, int, int]]], capacity: int, least: int) -> list[list[tuple[int, int, int]]]:
    """Cuts up the emptiest sequences to fill the gaps of the others.

    Items are (document, start, length). Gaps under ``least`` tokens stay.
    """
    used = lambda items: sum(length for *_, length in items)
    waiting = sorted(sequences, key=used, reverse=True)
    done = []
    while waiting:
        items = waiting.pop(0)
        gap = capacity - used(items)
        while gap >= least and waiting:
            document, start, length = waiting[-1].pop()
            part = min(gap, length)
            items.append((document, start, part))
            if part < length:
                waiting[-1].append((document, start + part, length - part))
            if not waiting[-1]:
                waiting.pop()
            gap -= part
        done.append(items)
    return done


def pack(lengths: list[int], capacity: int, least_gap: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that hold each token once."""
    whole = [
        [(i, start, capacity)] for i, n in enumerate(lengths) for start in range(0, n - capacity + 1, capacity)
    ]
    rests = [(i, n - n % capacity, n % capacity) for i, n in enumerate(lengths) if n % capacity]
    packed = [[rests[i] for i in s] for s in first_fit_decreasing([r[2] for r in rests], capacity)]
    return whole + fill_gaps(packed, capacity, least_gap)


def packed_sequences(
    docs: DataFrame,
    tokenizer: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
    group_rows: int = 500,
    least_gap: int = 16,
    seed: int = 11,
) -> DataFrame:
    """Packs all documents' token ids into sequences of up to ``capacity``.

    One row per piece: doc_id, start (ids of its document before it), ids (of
    the piece, little-endian 32-bit), doc_tokens, sequence_id, offset. Every
    document ends in ``end_id``; a null text has that id alone. Documents are
    only cut where they are longer than a sequence or fill a gap of at least
    ``least_gap``. ``tokenizer`` is a file of the tokenizers library, by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = array("I", [end_id]).tobytes()
    groups = max(1, docs.count() // group_rows)

    def pack_group(table: pa.Table) -> pa.Table:
        encode = word_ids(path).of
        # Sorted, so that a group that is computed again gives the same sequences.
        rows = sorted(
            ((i, encode(t.as_py()) + end) for i, t in zip(table["doc_id"].to_pylist(), table["text"])),
            key=lambda r: (r[0] is None, r[0] or 0, len(r[1])),
        )
        group = table["pack_group"][0].as_py()
        pieces = []
        for k, sequence in enumerate(pack([len(ids) // ID_BYTES for _, ids in rows], capacity, least_gap)):
            offset = 0
            for i, start, length in sequence:
                doc_id, ids = rows[i]
                piece = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                pieces.append((doc_id, start, piece, len(ids) // ID_BYTES, (group << 32) + k, offset))
                offset += length
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.table(
            [pa.array(c, t) for c, t in zip(zip(*pieces), kinds)],
            names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"],
        )

    group = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(groups))
    return (
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
        .withColumn("pack_group", group)
        .groupBy("pack_group")
        .applyInArrow(pack_group, PIECE)
    )
