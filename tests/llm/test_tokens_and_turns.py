"""Best-fit packing, token alignment and conversation prefixes against brute force.

All texts and chat turns here are made up for the tests.
"""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from driftlens.llm import best_fit, jobs, prefix_trie, token_alignment

PARTS = ["a", "Word", "'s", "'LL", " ", "  ", "\n", "\t", "\r", "́", "é", "Σ", "12", "<|endoftext|>", "<|STARTOFTEXT|>", "\x85",
         "中", "😀", "x" * 40, "<0x0A>", "<s>", "\0", "İ", "​", ".", "\x0b", "ﬁ"]
ODD = [None, "", " ", "\n", "▁ a", "a<|endoftext|>b", "same words " * 3000]


def stored(spark, folder, texts):
    """A documents table, with columns that have names of results."""
    rows = [(i, t, "x", 5) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, offset string, links int").repartition(3).write.parquet(
        os.path.join(folder, "documents.parquet"))
    return folder


def random_texts(n):
    draw = random.Random(n)
    return ["".join(draw.choices(PARTS, k=draw.randrange(60))) for _ in range(n)]


def brute_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(20))
def test_planned_windows_are_those_of_best_fit(seed):
    draw = random.Random(seed)
    capacity = draw.choice([5, 40, 100])
    lengths = [draw.randint(1, capacity) for _ in range(draw.randrange(200))] + [draw.randint(1, capacity)] * 50
    windows, taken = defaultdict(list), Counter()
    for length, first, slots, each, window, place in best_fit.plan_windows(dict(Counter(lengths)), capacity):
        assert first == taken[length]
        taken[length] += slots
        for i in range(slots):
            windows[window + i // each].append((place + i % each * length, length))
    assert taken == Counter(lengths)
    for pieces in windows.values():
        pieces.sort()
        assert [p for p, _ in pieces] == np.cumsum([0] + [n for _, n in pieces])[:-1].tolist()
    assert sorted(capacity - sum(n for _, n in p) for p in windows.values()) == brute_best_fit(lengths, capacity)


def test_best_fit_windows_hold_every_document(spark, scratch):
    texts = ODD + random_texts(300) + ["same"] * 400
    rows = jobs.best_fit_windows(spark, stored(spark, scratch, texts)).collect()
    assert rows[0].__fields__ == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    library = Tokenizer.from_str(jobs.tokenizer_text(name="word_bpe_49k.json"))
    expected = set()
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start: start + 2048]
            expected.add((i, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert len(rows) == len(expected) and {tuple(r[:5]) for r in rows} == expected
    windows = defaultdict(list)
    for r in rows:
        windows[r.sequence_id].append((r.offset, r.length))
    for pieces in windows.values():
        pieces.sort()
        ends = np.cumsum([n for _, n in pieces]).tolist()
        assert [o for o, _ in pieces] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(windows) == -(-sum(r.length for r in rows) // 2048)


def test_best_fit_of_other_pieces(spark):
    empty = spark.createDataFrame([], "id int, length int, offset int")
    assert best_fit.pack_pieces(empty, 10).columns == ["id", "length", "sequence_id", "offset"]
    assert best_fit.pack_pieces(empty, 10).count() == 0
    with pytest.raises(ValueError):
        best_fit.pack_pieces(spark.createDataFrame([(1, 11)], "id int, length int"), 10)
    docs = spark.createDataFrame([("a", "x y"), ("a", "x y"), (None, None)], "doc_id string, text string")
    packed = best_fit.pack_documents(docs, jobs.tokenizer_text(name="word_bpe_49k.json"), capacity=2, end_id=7)
    ids = sorted((str(r.doc_id), r.start, np.frombuffer(r.ids, "<u4").tolist()[-1]) for r in packed.collect())
    assert [x[:2] for x in ids] == [("None", 0), ("a", 0), ("a", 0), ("a", 2), ("a", 2)] and ids[-1][2] == 7


def token_bytes(library, token):
    symbols = {}
    for b in range(256):
        printable = 33 <= b <= 126 or 161 <= b <= 172 or b >= 174
        symbols[chr(b) if printable else chr(256 + sum(1 for s in symbols if ord(s) >= 256))] = b
    return bytes(symbols[c] for c in library.id_to_token(token))


def brute_alignment(texts):
    a_library = Tokenizer.from_str(jobs.tokenizer_text())
    a_library.encode_special_tokens = True
    b_library = SentencePieceProcessor(model_proto=jobs.piece_model())
    cached, rows, links = {}, [], []
    for text in texts:
        a, b = (a_library.encode(" " + text, add_special_tokens=False).ids, b_library.encode(text)) if text else ([], [])
        a_parts = [cached.setdefault(t, token_bytes(a_library, t)) for t in a]
        b_parts = [bytes([t - 3]) if b_library.is_byte(t) else b_library.id_to_piece(t).replace("▁", " ").encode() for t in b]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == f" {text}".encode():
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        a_ends, b_ends = (np.cumsum([len(p) for p in parts]).tolist() for parts in (a_parts, b_parts))
        groups, start = [], 0
        for end in sorted({*a_ends} & {*b_ends}):
            groups.append(tuple([t for t, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a, a_ends), (b, b_ends))))
            start = end
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append((len(a), len(b), len(groups), hashlib.sha256(written.encode()).hexdigest()))
        links.append([(g[0][-1], g[1][-1]) for g in groups])
    counts = Counter(link for own in links for link in own)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return {i: (*row[:3], len(own), sum(counts[x] == highest[x[1]] for x in own), sum(counts[x] for x in own), row[3])
            for i, (row, own) in enumerate(zip(rows, links))}


def test_token_alignment(spark, scratch):
    texts = ODD[:-1] + ["same words " * 50] * 2 + random_texts(300)
    rows = jobs.aligned_tokens(spark, stored(spark, scratch, texts)).collect()
    assert {r.doc_id: tuple(r[1:]) for r in rows} == brute_alignment(texts) and len(rows) == len(texts)


def test_token_alignment_keeps_other_columns(spark):
    docs = spark.createDataFrame([(1, "ab cd", 3), (1, "ab cd", 3)], "id int, body string, n_a int")
    aligned = token_alignment.align_tokens(docs, jobs.tokenizer_text(), jobs.piece_model(), text="body")
    assert aligned.columns == ["id", "body", "n_a", "n_b", "n_groups", "groups", "links"]
    assert [(r.id, r.n_groups) for r in aligned.collect()] == [(1, 2)] * 2
    rated = token_alignment.rate_links(aligned)
    assert [(r.n_best, r.count_sum) for r in rated.collect()] == [(2, 4)] * 2
    assert token_alignment.rate_links(aligned.where("id = 2")).count() == 0


def brute_prefixes(conversations):
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(p[:-1] for p in members if p)
    saved, leaves = Counter(), Counter()
    for prefix, convs in members.items():
        for depth in range(len(prefix) + 1):
            saved[prefix[:depth]] += (len(convs) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            leaves[prefix[:depth]] += prefix not in children
    ends = lambda p, convs: hashlib.sha256(",".join(str(c) for c in convs if len(conversations[c]) == len(p)).encode()).hexdigest()
    return sorted((c[0], len(p), members[p[:-1]][0] if p else -1, len(c), children[p], leaves[p], saved[p], ends(p, c))
                  for p, c in members.items())


@pytest.mark.parametrize("seed", range(3))
def test_conversation_prefixes(spark, seed):
    draw = random.Random(seed)
    say = lambda: (draw.choice(["user", "", None]), draw.choice([None, "", "hi", "Grüße", "x" * draw.randrange(4)]))
    plain = lambda turns: tuple((r or "", t or "") for r, t in turns)
    common = [say() for _ in range(6)]
    conversations = {c: common[:draw.randrange(7)] + [say() for _ in range(draw.randrange(1, 4))] for c in range(-20, 250)}
    conversations |= {c: common for c in range(300, 500)}  # very many equal ones
    conversations[999] = [("user", str(i)) for i in range(200)]  # a very long one
    rows = [(c, None if not i else i, r, t, 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", 1)], "conv_id int, turn int, role string, text string, depth int")
    turns = prefix_trie.conversation_turns(table)
    empty = spark.createDataFrame([(7000, None), (7001, [])], "conv_id long, turns array<struct<id:long,size:int>>")
    found = prefix_trie.shared_prefixes(turns.unionByName(empty)).collect()
    expected = {c: plain(t) for c, t in conversations.items()} | {7000: (), 7001: ()}
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == brute_prefixes(expected)


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.shared_prefixes(prefix_trie.conversation_turns(table)).count() == 0


def test_tree_layouts_grow():
    draw = random.Random(5)
    for n in (3, 10, 30, 100, 3000):
        keys = [bytes(draw.randrange(256) for _ in range(8 * draw.randrange(4))) for _ in range(n)] + [b"", b"\0" * 8]
        found, stack = {}, [(prefix_trie.radix_tree(keys), b"")]
        while stack:
            node, path = stack.pop()
            path += node.path
            found.update(dict.fromkeys(node.ends, path))
            stack += [(child, path) for child in node.children()]
        assert found == dict(enumerate(keys))
