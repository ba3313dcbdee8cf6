"""Corpus operators on small made-up rows, against brute force and round trips."""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.llm import lines, licenses, mixing, packing, quality, repeats, similarity, toxicity, vectors
from emberline.llm.components import components
from emberline.llm.rows import stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"
WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrs"]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: copies, near copies, a shared line, NULLs, an empty and a long text,
    repeated rows, and a column whose name the operators use themselves."""
    long = prose(1, 300)
    texts = [long, long, long.replace(" ", "  ", 1), long + " bal", prose(2, 80), prose(3, 6000), None, "", "one two", "one two"]
    shared = prose(9, 40)
    texts += [f"{prose(20 + i, 30)}\n{shared}\n{prose(40 + i, 30)}" for i in range(6)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, None if t is None else len(t), "x") for i, t in enumerate(texts)]
    return stored(spark.createDataFrame([*rows, rows[4], (None, prose(5, 20), None, None, None, None)], DOCS), "docs")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {k: 100 for k in range(101, 130)}


def test_mix_meets_targets_within_three_copies(docs, none):
    rows = mixing.words_taken(docs).collect()
    assert len(rows) == docs.count()
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    for source in {r["source_size"] for r in rows if r["source_size"]}:
        own = [r for r in rows if r["source_size"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 2 * mixing.BLOCK_WORDS
    assert sorted(map(str, rows)) == sorted(map(str, mixing.words_taken(docs).collect()))
    assert mixing.words_taken(none).count() == 0


def test_mixed_documents_hold_the_words_taken(docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(r["taken"] for r in mixing.words_taken(docs).collect())


def test_packing_keeps_every_token_once(docs, none):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    pieces = stored(packing.tokenized_pieces(docs, vocabulary), "pieces")
    placed = packing.packed(pieces, ["row", "piece"]).collect()
    encode = packing.load_encoder(vocabulary)
    texts: dict = {}
    for r in sorted(placed, key=lambda r: (r["row"], r["piece"])):
        texts.setdefault((r["row"], r["doc_id"]), []).extend(np.frombuffer(r["tokens"], "<u4").tolist())
    assert sorted(map(str, texts.values())) == sorted(str([*encode(r["text"] or ""), 2]) for r in docs.collect())
    for _, own in itertools.groupby(sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        end = 0
        for r in own:
            assert r["offset"] == end
            end += r["length"]
        assert end <= packing.CAPACITY
    assert packing.pack_documents(none, vocabulary).count() == 0


def test_packed_ids_are_those_of_the_tokenizer(spark):
    """Made-up texts that encoders differ on: a special string, a million spaces, control characters."""
    import tokenizers

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    texts = ["a<|endoftext|>b", " " * 1_000_000, "👩‍🚀 é\x00\x1f\u2028", "don't  stop\n\n"]
    pieces = packing.tokenized_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary)
    got: dict = {}
    for r in sorted(pieces.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        got.setdefault(r["doc_id"], []).extend(np.frombuffer(r["tokens"], "<u4").tolist())
    exact = tokenizers.Tokenizer.from_file(vocabulary)
    assert got == {i: [*exact.encode(t, add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}


def test_two_fit_better_than_one():
    counts = np.zeros(11, dtype=int)
    counts[[6, 3, 2]] = 1, 1, 2
    assert packing.plan_bins(counts)[0] == ([6, 2, 2], 1)


def test_similar_texts_match_brute_force(docs, none):
    def shingled(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingled(r["text"]) for r in docs.collect()]
    links = [sum(i != j and bool(a | b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    found = similarity.similar_texts(docs).collect()
    assert sorted(r["n_links"] for r in found) == sorted(links)
    assert {r["class_id"] for r in found if r["doc_id"] in (0, 1, 2, 3)} == {0}
    assert similarity.one_of_each(docs).columns == docs.columns
    assert similarity.one_of_each(docs).count() == sum(r["kept"] for r in found)
    assert similarity.similar_texts(none).count() == 0


def passages_removed(rows):
    """By brute force: doc_id to the number of bytes removed and the bytes kept."""
    seen, want = set(), {}
    for r in sorted(rows, key=lambda r: r["doc_id"]):
        data = (r["text"] or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 99):
            window = data[i : i + 100]
            gone[i : i + 100] |= window in seen
            seen.add(window)
        want[r["doc_id"]] = (int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    return want


def test_repeated_passages_match_brute_force(docs, none):
    plain = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    want = passages_removed(plain.collect())
    found = repeats.deduplicated_passages(stored(plain, "plain")).collect()
    assert {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in found} == want
    assert repeats.deduplicated_passages(docs).count() == docs.count()
    assert repeats.deduplicated_passages(none).count() == 0


def test_a_passage_in_many_documents_is_compared_in_many_tasks(spark, monkeypatch):
    """Made-up texts around one passage; some share a part of their surroundings too."""
    monkeypatch.setattr(repeats, "WINDOWS_PER_TASK", 1_000)
    monkeypatch.setattr(repeats, "WINDOWS_PER_ANCHOR", 1_000, raising=False)
    shared = prose(60, 60)
    texts = [f"{prose(i, 20)} {prose(2000 + i % 40, 3)} {shared} {prose(3000 + i % 50, 3)} {prose(4000 + i, 20)}" for i in range(200)]
    compare = repeats.repeated_windows

    def watched(batches, size):
        def counted():
            windows = 0
            for batch in batches:
                windows += sum(batch.column("windows").to_pylist())
                assert windows <= 5_000, "too many windows for one task"
                yield batch

        return compare(counted(), size)

    monkeypatch.setattr(repeats, "repeated_windows", watched)
    table = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "passages")
    found = repeats.deduplicated_passages(table).collect()
    assert {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in found} == passages_removed(table.collect())


def test_suffix_levels_know_earlier_windows():
    draw = np.random.default_rng(1).integers(0, 300, 2000).astype("S4")
    index, seen = repeats.SuffixLevels(), set()
    for start in range(0, 2000, 90):
        batch = draw[start : start + 90]
        known = [w in seen or w in batch[:i] for i, w in enumerate(batch)]
        assert index.add(batch).tolist() == known
        seen |= set(batch)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def check_later_lines(spark, rows):
    """Every pair within two edits must show in one of two opposite orders of the lines."""
    close = [(i, j) for i, j in itertools.combinations(range(len(rows)), 2) if distance(rows[i], rows[j]) <= lines.MAX_EDITS]
    for sign in (1, -1):
        places = random.Random(5).sample(range(len(rows)), len(rows))
        first = [sign * p for p in places]
        table = stored(spark.createDataFrame(list(zip(range(len(rows)), first, rows)), "line_no long, first long, line string"), "lines")
        want = {i if first[i] > first[j] else j for i, j in close}
        assert {r.line_no for r in lines.later_lines(table).collect()} == want


def test_similar_lines_match_brute_force(spark):
    draw, rows = random.Random(4), set()
    for _ in range(25):
        base = "".join(draw.choice("abcdé ") for _ in range(draw.choice([24, 25, 26, 31])))
        for _ in range(8):
            letters = list(base)
            for _ in range(draw.choice([0, 1, 2, 3])):
                at = draw.randrange(len(letters))
                letters[at : at + draw.choice([0, 1])] = draw.choice(["", "a", "é"])
            rows.add("".join(letters))
    rows = [r for r in sorted(rows) if len(r) >= lines.MIN_CHARS]
    check_later_lines(spark, rows)


def test_segments_hash_alike_whatever_the_other_characters(spark):
    rows = [(0, "one two three four five six"), (1, "one two three four five sié")]
    plain, other = (
        {r.segment for r in lines.segments(spark.createDataFrame([row], "line_no long, line string"), lines.MAX_EDITS).collect()}
        for row in rows
    )
    assert len(plain) == len(other) == 3 and len(plain & other) == 2


@pytest.mark.parametrize("per_cell", [lines.LINES_PER_CELL, 7])
def test_crowded_segments_match_brute_force(spark, monkeypatch, per_cell):
    """Made-up boilerplate: one long sentence with words and digits filled in."""
    monkeypatch.setattr(lines, "LINES_PER_CELL", per_cell)
    draw, base = random.Random(8), prose(70, 6)
    rows = {f"{base} {draw.choice(WORDS[:12])} {draw.randrange(40)} {prose(71, 3)}" for _ in range(150)}
    rows = sorted(rows | {f"{base} é{draw.choice(WORDS[:5])}, {prose(71, 3)}" for _ in range(20)})
    assert len(rows) > 2 * lines.CROWDED
    check_later_lines(spark, rows)


def test_shared_lines_stay_once(docs, none):
    shared = prose(9, 40)
    left = lines.without_repeated_lines(docs)
    assert left.columns == docs.columns
    texts = [r["text"] for r in left.collect()]
    assert sum(shared in (t or "").split("\n") for t in texts) == 1
    assert None in texts and "" in texts
    assert lines.without_repeated_lines(none).count() == 0


def test_licenses_are_found_and_nothing_else(spark, docs):
    notices = spark.createDataFrame([(k, t) for k, ts in licenses.NOTICES.items() for t in ts], "license string, notice string")
    made = docs.limit(0).unionByName(docs.sparkSession.createDataFrame([(1, f"{prose(7, 900)}. released under\nthe MIT license! {prose(8, 50)}", "en", "s", 1, "x")], DOCS))
    assert [(r["doc_id"], r["license"]) for r in licenses.license_matches(made, notices).collect()] == [(1, "MIT")]
    assert licenses.license_matches(docs, notices).count() == 0


def test_notices_of_few_words_are_found_whole(spark):
    """The texts are made up."""
    texts = [f"{prose(7, 90)}\nAll rights reserved.\n{prose(8, 50)}", "all RIGHTS reserved", "all rights are reserved", "rights reserved", None, "Released under the MIT License. All rights reserved."]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = [(k, t) for k, ts in licenses.NOTICES.items() for t in ts]
    found = licenses.license_matches(made, spark.createDataFrame(rows, "license string, notice string")).collect()
    name = "All-rights-reserved"
    assert sorted((r["doc_id"], r["license"], r["word"]) for r in found) == [(0, name, 90), (1, name, 0), (5, name, 5), (5, "MIT", 0)]
    only = spark.createDataFrame([(name, "All rights reserved."), ("none", "...")], "license string, notice string")
    assert sorted(r["doc_id"] for r in licenses.license_matches(made, only).collect()) == [0, 1, 5]


def test_vector_duplicates_and_matches_by_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((400, 16))
    x[200:260] = x[0] + 0.05 * rng.standard_normal((60, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(400, None), (401, []), (402, [0.0] * 16), (403, [float("nan")] * 16), (404, [None] * 16), (405, x[5].tolist())]
    table = stored(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vectors")
    good = np.vstack([x, x[5]])
    unit = good / np.linalg.norm(good, axis=1, keepdims=True)
    links = (unit @ unit.T >= vectors.THRESHOLD).sum(axis=1) - 1
    found = {r["vec_id"]: r for r in vectors.near_duplicates(table).collect()}
    assert len(found) == 406 and all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(400, 405))
    assert sum(found[i]["n_links"] for i in range(400)) >= 0.9 * links[:400].sum()
    assert found[405]["component_id"] == 5 and not found[405]["kept"]
    whole = np.floor(good * 256).astype(int)
    ids = np.array([*range(400), 405])
    got = vectors.top_matches(vectors.whole_vectors(table).where("vec_id % 50 = 0"), vectors.whole_vectors(table)).collect()
    for q in range(0, 400, 50):
        want = sorted((-int(whole[q] @ w), int(i)) for w, i in zip(whole, ids) if i != q)[:5]
        assert [(-r["score"], r["vec_id"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == want


def test_large_groups_of_near_copies_keep_their_links(spark):
    """One group 24 times a leaf, in which most pairs, not all, are close enough to link."""
    rng = np.random.default_rng(6)
    x = rng.standard_normal((15_000, 16))
    x[3_000:] = x[0] + 0.055 * np.linalg.norm(x[0]) * rng.standard_normal((12_000, 16))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = np.concatenate([(part @ unit.T >= vectors.THRESHOLD).sum(axis=1) - 1 for part in np.array_split(unit, 30)])
    table = stored(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"), "crowd")
    found = {r["vec_id"]: r["n_links"] for r in vectors.near_duplicates(table).collect()}
    assert all(found[i] <= n for i, n in enumerate(links.tolist()))
    assert sum(found.values()) >= 0.99 * links.sum()


def test_classifiers_on_held_out_rows(spark, docs):
    """The texts are made up: a few mild insults mark the toxic ones, shouting the bad ones."""
    def text(i):
        words = prose(i, 60).split()
        if i % 4 == 0:
            words[5::20] = ["idiot", "loser", "clown"]
        return " ".join(words).upper() + "!!" if i % 5 == 0 else " ".join(words)

    made = spark.createDataFrame([(i, text(i), "en", f"s{i % 3}", 300, "x") for i in range(600)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 != 0), int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    toxic = toxicity.toxicity(made, made.select("doc_id", "text").join(labels, "doc_id")).collect()
    assert np.mean([(r["score"] >= 0.7) == (r["doc_id"] % 4 == 0) for r in toxic if r["doc_id"] >= 400]) > 0.95
    good = quality.quality_scores(made, labels).collect()
    assert np.mean([(r["quality_score"] >= 0.5) == (r["doc_id"] % 5 != 0) for r in good if r["doc_id"] >= 400]) > 0.95
    assert all(0 <= r["quality_score"] <= 1 for r in quality.quality_scores(docs, labels).collect())
    assert toxicity.toxicity(docs, made.limit(0).join(labels, "doc_id")).count() == docs.count()


def test_label_model_weighs_copied_votes_once():
    rng = np.random.default_rng(3)
    truth = rng.random(2000) < 0.4
    voters = [np.where(rng.random(2000) < p, truth, ~truth) * 2 - 1 for p in (0.9, 0.85, 0.8, 0.55)]
    likely = toxicity.label_model(np.stack([*voters, voters[3], voters[3]], axis=1))
    assert ((likely > 0.5) == truth).mean() > 0.9
    assert hashlib.sha256(likely.tobytes()).digest() == hashlib.sha256(toxicity.label_model(np.stack([*voters, voters[3], voters[3]], axis=1)).tobytes()).digest()


def test_columns_with_the_operators_own_names_keep_their_values(spark):
    extra = ["row", "size", "doc", "text_key", "score", "quality_score", "repeated"]
    docs = spark.createDataFrame([(i, prose(i, 50), "en", "s", 300) for i in range(40)], "doc_id long, text string, lang string, source string, n_chars long")
    docs = stored(docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in extra]), "clashing")
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(40)], "doc_id long, quality int, toxic int")
    results = {
        "mixing": (mixing.mixed_documents(docs), ()),
        "lines": (lines.without_repeated_lines(docs), ()),
        "similarity": (similarity.one_of_each(docs), ()),
        "quality": (quality.quality_scores(docs, labels), ("quality_score",)),
        "toxicity": (toxicity.toxicity(docs, docs.select("doc_id", "text").join(labels, "doc_id")), ("score",)),
    }
    for name, (result, replaced) in results.items():
        assert sorted(result.columns) == sorted(docs.columns), name
        rows = result.collect()
        assert len({r["doc_id"] for r in rows}) == 40, name
        assert all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in extra if c not in replaced), name


def test_classifiers_without_documents_or_with_few_labels(spark, none):
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, None)], "doc_id long, quality int")
    assert quality.quality_scores(none, labels).count() == 0
    made = spark.createDataFrame([(i, "!!! $$$ ###" if i % 2 else prose(i, 60), None, None, None, None) for i in range(6)], DOCS)
    scores = {r["doc_id"]: r["quality_score"] for r in quality.quality_scores(made, labels).collect()}
    assert min(scores[i] for i in (0, 2, 4)) > max(scores[i] for i in (1, 3, 5))


def test_vectors_without_an_id_match_nothing(spark):
    rows = spark.createDataFrame([(None, [1.0, 2.0]), (1, [1.0, 1.0]), (2, [3.0, 0.0]), (2, [3.0, 0.0])], "vec_id long, vector array<double>")
    found = vectors.top_matches(rows, rows).collect()
    assert {(r["query_id"], r["vec_id"], r["score"]) for r in found} == {(1, 2, 3), (2, 1, 3)}
    assert vectors.top_matches(rows.limit(0), rows).count() == vectors.top_matches(rows, rows.limit(0)).count() == 0
