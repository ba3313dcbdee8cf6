"""Token counts, filter interactions and conversation repair on small made-up rows,
against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import permutations

import pytest

from emberline.llm import conversations, filters, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER)


# Token counts


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts: copies, NULLs, an end-of-text mark, a run of spaces that the fast encoder
    gives up on, repeated rows, a row without id and a column named like a result."""
    own = ["plain words", "plain words", None, "", "a<|endoftext|>b", " " * 1_000_000, "é ñ 日本 👩‍🚀\x00\x07", "x y " * 2_000]
    rows = [*enumerate(own), (0, "plain words"), (None, "no id")]
    return spark.createDataFrame([(i, t, "n") for i, t in rows], "doc_id long, text string, n_tokens string")


def test_token_counts_match_the_library(texts, tokenizer, scratch):
    import tokenizers

    exact = tokenizers.Tokenizer.from_file(tokenizer)
    want = []
    for row in texts.collect():
        n = len(exact.encode(row.text or "", add_special_tokens=False).ids)
        want.append((row.doc_id, len((row.text or "").encode()), n, n > 1024))
    got = tokens.token_counts(texts, tokenizer, scratch)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_second_run_encodes_nothing(spark, texts, tokenizer, scratch, monkeypatch):
    first = tokens.token_counts(texts, tokenizer, scratch).collect()
    cache = spark.read.parquet(f"{scratch}/{tokens.tokenizer_version(tokenizer)}")
    assert cache.count() == len({r.text or "" for r in texts.collect()})
    asked = []
    encode = tokens.encoded_counts
    monkeypatch.setattr(tokens, "encoded_counts", lambda once, path: asked.append(once.count()) or encode(once, path))
    # by broadcast, then as if there were too many digests to send to every task
    for limit in (tokens.BROADCAST_ROWS, -1):
        monkeypatch.setattr(tokens, "BROADCAST_ROWS", limit)
        assert sorted(map(str, tokens.token_counts(texts, tokenizer, scratch).collect())) == sorted(map(str, first))
    assert asked == [0, 0]


def test_cached_twice_counts_once(spark, texts, tokenizer, scratch):
    first = tokens.token_counts(texts, tokenizer, scratch).collect()
    path = f"{scratch}/{tokens.tokenizer_version(tokenizer)}"
    spark.createDataFrame(spark.read.parquet(path).collect(), tokens.COUNTS).write.mode("append").parquet(path)
    assert len(tokens.token_counts(texts, tokenizer, scratch).collect()) == len(first)


def test_no_documents_no_counts(texts, tokenizer, scratch):
    assert tokens.token_counts(texts.limit(0), tokenizer, scratch).count() == 0


def test_versions_differ_by_tokenizer(tokenizer):
    other = os.path.join(os.path.dirname(tokenizer), "piece_bpe_32k.model")
    assert tokens.tokenizer_version(tokenizer) != tokens.tokenizer_version(other)
    assert len(tokens.load_encoder(other)("a few words")) >= 3


# Filters


def failed(text: str) -> set[str]:
    words = WORD.findall(text)
    found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words)}
    found["C"] = 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)
    found["D"] = bool(re.search(r"[#$%&*|]", text))
    return {letter for letter, fails in found.items() if fails}


def test_filter_interactions_match_brute_force(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["ALL", "caps", "#tag"]
    own = [" ".join(draw.choices(words[: draw.choice([60, 400, 403])], k=draw.choice([50, 250, 300]))) for _ in range(40)]
    own += [own[0], own[0], own[1], None, "", " \t\r\n", " ", "A" * 300]
    rows = [(i, t, draw.choice(["en", "de", None])) for i, t in enumerate(own)]
    rows += [rows[0], rows[0], (None, own[0], "en"), (None, None, None)]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 48, 2)] + [(0, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, failed string")
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filters.filter_interactions(docs, table).collect()}

    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    judged = []
    for i, text, lang in rows:
        copy = i is not None and any(j is not None and j < i and (t or "") == (text or "") for j, t, _ in rows)
        judged.append((lang or "", failed(text or "") | ({"E"} if copy else set()), i is not None and i in good, i is not None and i in toxic))
    want = {}
    for part in {j[0] for j in judged}:
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order):
                own_part = [(f, q, t, bool(f & set(order[:step]))) for p, f, q, t in judged if p == part]
                here = [(q, t) for f, q, t, gone in own_part if letter in f and not gone]
                removed_by[letter] += len(here)
                want[part, "".join(order), step + 1] = [
                    sum(letter not in f and not gone for f, _, _, gone in own_part),
                    len(here),
                    sum(letter in f and gone for f, _, _, gone in own_part),
                    sum(f == {letter} for f, _, _, _ in own_part),
                    sum(q for q, _ in here),
                    sum(t for _, t in here),
                ]
        for (p, order, step), values in want.items():
            if p == part:
                values.append(removed_by[order[step - 1]])
    assert got == {key: tuple(values) for key, values in want.items()}
    assert filters.filter_interactions(docs.limit(0), table).count() == 0


# Conversations


def cheapest_by_trying_all(turns, most_inserted=2):
    """The least (cost, audit) over every way to keep, rerole, delete and insert turns."""
    best = None

    def go(at, roles, audit, cost, inserted):
        nonlocal best
        if best and cost > best[0]:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, audit), (cost, audit))
        if inserted < most_inserted:
            for role in "ua":
                go(at, roles + role, audit + "I", cost + 5, inserted + 1)
        if at < len(turns):
            role, truncated, must_go = turns[at]
            go(at + 1, roles, audit + "D", cost + 2, inserted)
            if not must_go:
                cost += 5 * truncated
                go(at + 1, roles + role, audit + "K", cost, inserted)
                for new in "ua":
                    go(at + 1, roles + new, audit + "R", cost + 1, inserted)

    go(0, "", "", 0, 0)
    return best


def test_repair_is_the_cheapest_of_all():
    draw = random.Random(4)
    for _ in range(500):
        turns = [(draw.choice("suauax"), draw.random() < 0.3, draw.random() < 0.2) for _ in range(draw.randint(0, 5))]
        assert conversations.cheapest_repair(turns) == cheapest_by_trying_all(turns), turns


def test_repaired_conversations(spark):
    # Invented chat turns, some of them damaged on purpose.
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
        (2, 5, "assistant", "Late."), (2, 3, "user", "Early?"), (2, None, "user", "First!"),
        (3, 0, "user", "Same."), (3, 1, "assistant", "Yes."), (3, 1, "assistant", "Yes."), (3, 4, "user", " \n"),
        (4, 0, "user", "Cut"), (4, 1, "assistant", "Done. "),
        (5, 0, None, None),
        (None, 0, "user", "Who?"), (None, 1, "tool", "Me."),
    ]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, cost string")
    repaired, report = conversations.repair_conversations(table)
    got = {r.conv_id: r for r in report.collect()}
    audits = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()}
    assert audits == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 0, 0, 0, 1, 2, "DKK"),
        3: (2, 1, 1, 0, 1, 4, "KKDD"),
        4: (0, 0, 0, 1, 0, 4, "DD"),
        5: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 1, 1, "KR"),
    }
    lines: dict = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines[None] == ["user:Who?", "assistant:Me."]
    assert lines[2] == ["user:Early?", "assistant:Late."]
    for conv, row in got.items():
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines.get(conv, [])).encode()).hexdigest()
    assert [t.count() for t in conversations.repair_conversations(table.limit(0))] == [0, 0]


def test_long_conversation_is_repaired_whole(spark):
    turns = spark.range(60_000).selectExpr("7L AS conv_id", "id AS turn", "'user' AS role", "concat('Number ', id, '.') AS text")
    repaired, report = conversations.repair_conversations(turns)
    row = report.first()
    assert (row.cost, row.audit, row.illegal) == (30_000, "KR" * 30_000, 59_999)
    assert repaired.count() == 60_000
