"""Operators on training text against brute force, on small rows that the tests build.

All texts here are made up for the tests, addresses and numbers included.
"""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftlens.llm import (
    components, decontaminate, jaccard_join, jobs, license_scan, line_dedup, packing, personal_data, spot_signatures,
    token_counts, toxicity, url_rules,
)

DOCS = "doc_id long, text string, n_tokens string"  # one column has the name of a result
ODD = [None, "", " \n ", "one", "Ünïcode ß 日本語 words", "same same same same same same same same same same same same"]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS).repartition(3)


def prose(seed, n):
    draw = random.Random(seed)
    return [draw.choice("the of and a in to".split()) if draw.random() < 0.3 else f"w{draw.randrange(4000)}" for _ in range(n)]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def test_components(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, 101), (101, 102), (7, 7), (200, 201), (200, 201)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100, 200: 200, 201: 200}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_longest_url_rule_decides(spark):
    rules = [url_rules.UrlRule("block", "org/"), url_rules.UrlRule("allow", "a.org/en/1"), url_rules.UrlRule("block", "a.org/en/12/x")]
    urls = ["http://A.org/en/12?q", "x://www.a.org/en/12/xy#t", "http://b.org/", "http://b.org", "a.org/en/1", None, "http://a.com/en/1"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "id int, url string, host string")
    found = {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {
        0: ("a.org", "/en/12", "a.org/en/1", "allow"), 1: ("www.a.org", "/en/12/xy", "a.org/en/12/x", "block"),
        2: ("b.org", "/", "org/", "block"), 3: ("b.org", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("a.com", "/en/1", None, "allow")}


@pytest.mark.parametrize("block_bytes", [64_000_000, 300])
def test_benchmark_overlap_matches_brute_force(spark, block_bytes):
    items = {"b": prose(1, 40), "a": prose(2, 25), "short": ["w1", "w2", "w3"], "same": ["same"] * 11}
    texts = [*ODD, " ".join(prose(3, 30) + items["b"][5:25] + prose(4, 9)), " ".join(items["a"][:9]),
             "x W1, w2; w3 y", " ".join(items["a"] + items["b"])]
    benchmark = spark.createDataFrame([*((k, " ".join(v)) for k, v in items.items()), ("none", None)], "item_id string, text string")
    windows = defaultdict(set)
    for name, item in items.items():
        size = min(10, len(item))
        for i in range(len(item) - size + 1):
            windows[tuple(item[i: i + size])].add(name)
    found = decontaminate.benchmark_overlap(documents(spark, texts), benchmark, block_bytes=block_bytes)
    for row in found.select("*", decontaminate.hit_words().alias("n")).collect():
        own, hit, names = words(texts[row.doc_id]), set(), set()
        for window, owners in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i: i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names |= owners
        assert (row.n_words, row.n, row.hit_items) == (len(own), len(hit), sorted(names))
        assert {w for s in row.hit_spans for w in range(s.first_word, s.end_word)} == hit


def test_groups_of_near_copies_match_brute_force(spark):
    base, texts = prose(5, 120), [*ODD, "one", " ".join(prose(6, 300))]
    draw = random.Random(7)
    for _ in range(60):  # copies with few or many edits, so similarities lie around the threshold
        copy = base[: draw.randrange(100, 121)]
        for _ in range(draw.randrange(5)):
            copy[draw.randrange(len(copy))] = "edit"
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(own[i: i + 3]) for i in range(max(1, len(own) - 2))} if own else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 90 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(documents(spark, texts)).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_only_similar_texts_around_a_common_passage_are_compared(spark, monkeypatch):
    passage = " ".join(f"common{i}" for i in range(14))
    texts = [f"{passage} a{i} b{i} c{i} d{i}" for i in range(120)]
    texts += [f"{passage} a{i} b{i} c{i} other" for i in range(0, 120, 10)]
    largest = []

    def watched(edges):
        groups = components.components(edges)
        largest.append(max([r["count"] for r in groups.groupBy("component").count().collect()], default=0))
        return groups

    monkeypatch.setattr(jaccard_join, "components", watched)
    monkeypatch.setattr(jaccard_join, "UNIT", 20)
    found = jaccard_join.similar_groups(documents(spark, texts), size=5, threshold=0.8).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i if i < 120 else (i - 120) * 10 for i in range(132)}
    assert largest[0] > 20  # all share blocks, yet
    assert largest[-2] == 2  # only these are compared


def test_repeated_lines_go(spark):
    line, near = " ".join(prose(8, 60)), " ".join(prose(8, 60)[:-1] + ["edit"])
    texts = [f"intro\n{line}", f"{line}\nintro\n{' '.join(prose(9, 30))}", f"{near}\nown line number three here", None, "", "short\n\nshort\n"]
    found = {r.doc_id: (r.text, r.n_dropped) for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert found == {0: (texts[0], 0), 1: (texts[1].split("\n")[2], 2), 2: ("own line number three here", 1),
                     3: (None, 0), 4: ("", 0), 5: ("short\n\n", 1)}


def test_lines_with_one_edit_in_the_middle_go(spark):
    draw = random.Random(13)
    lines = [["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n)] for n in range(10, 31)]
    edited = [[*line[: len(line) // 2], line[len(line) // 2][:3] + "#" + line[len(line) // 2][4:], *line[len(line) // 2 + 1:]] for line in lines]
    texts = ["\n".join(map(" ".join, version)) for version in (lines, edited)]
    assert [r.n_dropped for r in line_dedup.drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()] == [0, 21]


def test_similar_lines_meet_among_many_that_share_a_passage(spark):
    passage = " ".join(prose(14, 70))
    own = [prose(200 + i, 30) for i in range(60)]
    texts = [f"{passage} {' '.join(words)}" for words in own] + [f"{passage} {' '.join([*words[:-1], 'edit'])}" for words in own]
    assert [r.n_dropped for r in line_dedup.drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()] == [0] * 60 + [1] * 60


def test_similar_lines_meet_where_most_of_each_is_a_common_passage(spark):
    passage = " ".join(prose(17, 88))
    draw = random.Random(18)
    own = [["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(12)] for _ in range(200)]
    texts = [f"{passage} {' '.join(words)}" for words in own] + [f"{passage} {' '.join([*words[:-1], 'edit'])}" for words in own]
    assert [r.n_dropped for r in line_dedup.drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()] == [0] * 200 + [1] * 200


def test_near_copies_of_lines_that_longer_ones_contain(spark):
    texts, draw = [], random.Random(15)
    for i in range(60):
        line = prose(500 + i, 40)
        longer = [" ".join([*line, *prose(1000 * i + j, 30)]) for j in range(30)]
        texts += [" ".join(line), " ".join([*line[:20], line[20] + "#", *line[21:]]), *longer]
    shuffled = draw.sample(range(len(texts)), len(texts))
    found = {r.doc_id: r.n_dropped for r in line_dedup.drop_repeated_lines(documents(spark, [texts[i] for i in shuffled])).collect()}
    dropped = {shuffled[i] for i, n in found.items() if n}
    assert len(dropped) >= 57 and all(i % 32 < 2 for i in dropped)  # one of each pair, and no longer line


def test_similar_lines_against_brute_force(spark):
    draw, lines = random.Random(16), []
    for i in range(300):
        line = " ".join(prose(3000 + i, draw.randrange(4, 60))) if i % 3 else "".join(draw.choices("天地玄黄宇宙洪荒日月盈昃", k=draw.randrange(20, 90)))
        lines.append(line)
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(line))
            line = line[:at] + draw.choice("xyz ") + line[at + draw.randrange(3):]
            lines.append(line)
    lines = sorted({line for line in lines if len(line) >= 20})
    shingles = [{line.lower()[i: i + 5] for i in range(len(line) - 4)} for line in lines]
    links = [(i, j) for i in range(len(lines)) for j in range(i) if len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j])]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    table = line_dedup._lines(docs, "doc_id", "text")
    key = {r.doc: r.key for r in table.collect()}
    group = {r.node: r.component for r in line_dedup.similar_lines(table, line_dedup._distinct_lines(table), 0.8).collect()}
    met = sum(group.get(key[i], i) == group.get(key[j], -j) for i, j in links)
    assert len(links) > 200 and met >= 0.95 * len(links)
    graph = components.components(spark.createDataFrame([(key[i], key[j]) for i, j in links], "a long, b long"))
    whole = {r.node: r.component for r in graph.collect()}
    assert all(whole[node] == whole[component] for node, component in group.items())  # and no line in a wrong group


def test_tokens_and_windows_match_the_tokenizer(spark):
    definition = jobs.tokenizer_text()
    tokenizer = Tokenizer.from_str(definition)
    pieces = [" ", "  ", "\n", "'", "'s", "'re", "don", "é", "1", "²", "!", "\u2003", "日", "<|endoftext|>", "'T", "\x1c", "Antidis", "\U00010FFFF"]
    draw = random.Random(10)
    texts = [*ODD, *("".join(draw.choices(pieces, k=draw.randrange(14))) for _ in range(400)), " ".join(prose(11, 5000))]
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    docs = documents(spark, texts)
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, definition).collect()} == dict(enumerate(map(len, ids)))
    covered, windows = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, definition, capacity=256).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == (ids[r.doc_id] + [0])[r.start: r.start + r.length]
        covered[r.doc_id].append((r.start, r.length))
        windows[r.sequence_id].append((r.offset, r.length))
    for parts, total in [*((covered[i], len(x) + 1) for i, x in enumerate(ids)), *((w, None) for w in windows.values())]:
        end = 0
        for start, length in sorted(parts):
            assert start == end
            end += length
        assert end == total if total else end <= 256


def test_fingerprints_compare_with_the_next_document(spark):
    texts = [*ODD, *(" ".join(prose(i, 200)) for i in range(20, 26)), " ".join(prose(25, 200))]
    rows = {r.doc_id: r for r in spot_signatures.compare_neighbours(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert rows[11].near_next == 1 and rows[11].fingerprint == rows[12].fingerprint
    assert rows[8].near_next < 0.1 < 0.2 < rows[8].near_edited < 0.6
    assert rows[0].n_chars == 0 and rows[3].fingerprint != rows[5].fingerprint


def test_toxic_terms_are_learned_and_misspellings_found(spark):
    draw = random.Random(12)
    rows = []
    for i in range(400):
        text, toxic = prose(100 + i, 60), int(i % 4 == 0)
        if toxic:
            text.insert(draw.randrange(60), draw.choice(["blorfus", "grimwit"]))
        rows.append((i, " ".join(text), toxic))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled.drop("toxic"), labelled.drop("text"))
    texts = ["you blorfus", "you blrofus", "you Grimwitt!", "he said \"blorfus\" again", *ODD]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(spark, texts), model).collect()}
    assert min(scores[0], scores[1], scores[2]) > 0.5 > max(scores[i] for i in range(3, len(texts)))


def test_personal_data_matches_patterns(spark):
    texts = [*ODD, "a.b@c.de_f@g.hi 1.2.3.4.5.6.7.8 999.1.1.1", "card 4111 1111-1111 1111, +1 (555) 123-4567.", "1" * 50_000,
             "x" * 50_000, *(f"badge: ZX-{i}77 and call +49 30 1234{i:04d}" for i in range(3))]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert found[6] == [("email", 0, 8), ("email", 8, 15), ("ip", 16, 23), ("ip", 24, 31)]
    assert found[7] == [("card", 5, 24), ("phone", 26, 43)]
    assert all(found[i] == [] for i in (*range(6), 8, 9)) and found[10] == [("phone", 23, 38)]


def test_contexts_of_known_data_reveal_other_identifiers(spark):
    texts = [f"contact: user{i}@mail.example" for i in range(12)] + ["contact: QX-99817", "room: QX-99817"]
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert found[12] == ["id"] and found[13] == [] and found[0] == ["email"]


def test_licence_phrases_and_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any other person obtaining a copy of this software and associated documentation files"
    texts = [*ODD, "The MIT License; an Apache\nLicense and the mit license", notice, "CC BY-NC 4.0", "mit", "li\u212aense"]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert {i: r.n_words for i, r in rows.items()} == {i: len(words(t)) for i, t in enumerate(texts)}
    assert (rows[6].n_phrases, rows[6].first_word, rows[6].last_word, rows[6].phrase_labels) == (3, 1, 8, ["apache", "mit"])
    assert rows[7].phrase_labels == [] and rows[7].labels == ["mit"] and 0.6 <= rows[7].score < 1
    assert rows[8].labels == ["cc-by", "cc-by-nc"] and rows[9].score == 0
