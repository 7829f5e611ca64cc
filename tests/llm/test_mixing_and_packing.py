import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedlens.llm import mixing, packing


def highest_quotients(votes, seats):
    bids = sorted(((v / (2 * k + 1), i) for i, v in enumerate(votes) for k in range(seats) if v > 0), reverse=True)
    won = [0] * len(votes)
    for _, i in bids[:seats]:
        won[i] += 1
    return won


@pytest.mark.parametrize("votes,seats", [
    ([53_001, 24_000, 23_001], 7), ([1_000_003, 11, 12, 13, 17, 0], 100), ([5.5, 4.4, 3.3, 2.2], 1),
    ([1000.5 - i for i in range(30)], 9), ([997, 10.1, 9.9, 3], 5000),
])
def test_apportion_takes_the_highest_quotients(spark, votes, seats):
    rows = [("g", i, float(v), seats) for i, v in enumerate(votes)] + [("other", 99, 2.0, 3)]
    frame = spark.createDataFrame(rows, "g string, party int, votes double, house int")
    won = {r.party: r.won for r in mixing.apportion(frame, "votes", "house", ["g"], "won").collect()}
    assert won.pop(99) == 3
    assert won == dict(enumerate(highest_quotients(votes, seats)))


def plain_targets(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] >= most * sizes[s]}
        for s in over or free:
            target[s] = most * sizes[s] if over else level * weight[s]
        left -= sum(target[s] for s in over)
        free -= over or free
    return target


def test_mix_meets_its_targets(spark):
    draw = random.Random(5)
    texts = [(i, " ".join("w" * draw.randrange(1, 5) for _ in range(draw.randrange(0, 400))),
              draw.choice(["a", "a", "a", "b", "ä", "", None, "d"])) for i in range(3000)]
    texts += [(5000, None, "empty"), (5001, "just one", "tiny"), (5002, "x " * 9000, "a")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs, shard_rows=500).collect()
    assert sorted(r.doc_id for r in rows) == sorted(i for i, *_ in texts)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in texts}
    source = {i: s for i, _, s in texts}
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, s in source.items():
        sizes[s] += size[i]
    targets = plain_targets(sizes, (5, 2, 1), 1.5, 2.0)
    for r in rows:
        assert r["size"] == size[r.doc_id] and r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        assert 0 <= r.taken <= 2 * r["size"]
        taken[source[r.doc_id]] += r.taken
    for s, target in targets.items():
        assert abs(taken[s] - target) <= max(40, 0.01 * target), s
    again = mixing.mix_sources(docs.repartition(5), shard_rows=500).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_mix_of_odd_rows(documents):
    assert mixing.mix_sources(documents).count() == documents.count()
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_room_finds_the_first_sequence_that_fits():
    draw = random.Random(2)
    lengths = [draw.randrange(1, 101) for _ in range(300)]
    packed, room = [], []
    for i in sorted(range(300), key=lambda i: -lengths[i]):
        fits = [k for k, r in enumerate(room) if r >= lengths[i]]
        if not fits:
            fits = [len(room)]
            room.append(100)
            packed.append([])
        room[fits[0]] -= lengths[i]
        packed[fits[0]].append(i)
    assert packing.first_fit_decreasing(lengths, 100) == packed


def test_words_are_encoded_as_in_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, words = Tokenizer.from_file(path), packing.WordIds(path, most=20)
    for text in ["", "It's  the END., really...\n don't. A.B, 3.14, x,.", "Größe été, …. 漢字。", "<|ENDOFTEXT|> a<|endoftext|>b A"]:
        assert np.frombuffer(words.of(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_is_an_exact_round_trip(documents):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packing.packed_sequences(docs, group_rows=5).collect()
    ids, used = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        part = np.frombuffer(p.ids, "<u4").tolist()
        ids[p.doc_id][p.start] = part
        used[p.sequence_id][p.offset] = len(part)
    for row in docs.collect():
        parts, at = [], 0
        for start in sorted(ids[row.doc_id]):
            assert start == at
            parts += ids[row.doc_id][start]
            at = len(parts)
        assert parts == whole.encode(row.text or "", add_special_tokens=False).ids + [1]
    for sequence in used.values():
        at = 0
        for offset in sorted(sequence):
            assert offset == at
            at += sequence[offset]
        assert at <= 2048


def test_packing_of_odd_rows(documents):
    pieces = packing.packed_sequences(documents)
    assert pieces.where("start = 0").count() == documents.count()
    assert packing.packed_sequences(documents.limit(0)).count() == 0


def test_gaps_are_filled_without_losing_tokens():
    draw = random.Random(4)
    lengths = [draw.randrange(1, 5000) for _ in range(400)]
    sequences = packing.pack(lengths, 2048, 16)
    seen = defaultdict(list)
    for s in sequences:
        assert sum(n for *_, n in s) <= 2048
        for i, start, n in s:
            seen[i].append((start, n))
    for i, n in enumerate(lengths):
        at = 0
        for start, k in sorted(seen[i]):
            assert start == at
            at += k
        assert at == n
    assert len(sequences) * 2048 < 1.01 * sum(lengths)
