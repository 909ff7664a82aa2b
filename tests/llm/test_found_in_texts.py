"""Personal data and licence mentions against brute force.  All texts, numbers and addresses are made up for the tests."""

import hashlib
import os
import random
import re

from driftlens.llm import jobs, license_scan

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PIECES = ["12 apples", "none", "call +1 23", "x 7 y", "a.b@c.de", "@", "_f@g.hi", "1.2.3.4", ".5", "999.1.1.1", "4111 1111-1111 1111",
          "+1 (555) 123-4567", " ", "  ", "\n", "-", "+", "é", "日本", "0", "00", "5105105105105100", "id: AB-", "😀", "."]


def stored(spark, folder, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, kind string").repartition(3).write.parquet(
        os.path.join(folder, "documents.parquet"))
    return folder


def valid(kind, hit):
    digits = [int(d) for d in re.sub("[^0-9]", "", hit)]
    if kind == "ip":
        return all(int(part) <= 255 for part in hit.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    doubled = [d * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return kind == "email" or 12 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data_columns(spark, scratch):
    draw = random.Random(1)
    texts = [None, "", *PIECES[:4], "1 " * 9000] + ["".join(draw.choices(PIECES, k=draw.randrange(1, 9))) for _ in range(600)]
    expected = {}
    for i, text in enumerate(texts):
        found = [(m.start(), k, kind, m.end()) for k, (kind, pattern) in enumerate(KINDS.items())
                 for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
        expected[i] = (*(sum(f[2] == kind for f in found) for kind in KINDS), hashlib.sha256(listed.encode()).hexdigest(), listed)
    rows = jobs.personal_data_spans(spark, stored(spark, scratch, texts)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: tuple(r[1:6]) for r in rows} == {i: e[:5] for i, e in expected.items()}
    for r in rows:  # learned spans come on top
        assert ",".join(s for s in r.spans.split(",") if not s.startswith("id:")) == expected[r.doc_id][5]


def test_long_identifiers_in_learned_contexts(spark, scratch):
    long = "q" * 90
    texts = [f"{long}: user{i}@mail.example" for i in range(12)] + [f"so {long}: {'z' * 200}-9", f"{long[1:]}: QX-99817"]
    rows = {r.doc_id: r.spans for r in jobs.personal_data_spans(spark, stored(spark, scratch, texts)).collect()}
    assert rows[12] == "id:95:297" and rows[13] == ""


def test_licence_columns(spark, scratch):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    parts = [*phrases, "GNU", "general", "License", "mit", "cc", "by", "MIT License", "é", "other words", "\n", "-"]
    draw = random.Random(2)
    texts = [None, "", "?!"] + [" ".join(draw.choices(parts, k=draw.randrange(1, 12))) for _ in range(400)]
    expected = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(words))
                  if words[at: at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        expected[i] = (len(words), len(places), min(starts, default=None), max(starts, default=None),
                       ",".join(sorted({label for _, label in places})))
    rows = jobs.license_mentions(spark, stored(spark, scratch, texts)).collect()
    assert len(rows) == len(texts) and {r.doc_id: tuple(r[1:6]) for r in rows} == expected
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)


def test_notices_are_verified(spark, scratch):
    draw = random.Random(3)
    notices = [t for t in license_scan.NOTICES if not t.exact]
    junk = "you can run you can hide " + " ".join(f"you can w{i}" for i in range(12))
    texts, labels = [junk, junk * 200], ["", ""]
    for notice in notices:
        words = notice.words.split()
        for change in ("none", "missing", "added", "after"):
            changed = list(words)
            if change == "missing":
                del changed[len(words) // 2]
            if change == "added":
                changed[len(words) // 3: len(words) // 3] = ["really", "so"]
            before = [junk] if change == "after" else [f"x{draw.randrange(99)}" for _ in range(draw.randrange(9))]
            texts.append(" ".join([*before, *changed, "and", "more"]))
            labels.append(notice.label)
        draw.shuffle(words)
        texts.append(" ".join(words))
        labels.append("")
    rows = {r.doc_id: r.labels for r in jobs.license_mentions(spark, stored(spark, scratch, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == labels
