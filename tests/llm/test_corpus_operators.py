"""Operators that compare documents with each other, against brute force on small made-up tables."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.llm import exact_dedup, line_dedup, merkle, minhash, ngram_join, similarity
from cohortlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, keep_id string, class_id int"


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash", -1) for i, t in enumerate(texts)], SCHEMA)


def _classes(nodes, linked):
    """The smallest connected node of each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_exact_copies(spark):
    texts = ["b  c", None, "a b", "", "a\t\n b", "b c", " ", "a b ", "é\xa0x", "é x", *["hot"] * 50]
    want = defaultdict(list)
    for i, t in enumerate(texts):
        want[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    rows = exact_dedup.find_copies(_frame(spark, texts).repartition(5)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = re.sub(r"[\x20\x09-\x0D]+", " ", texts[row["doc_id"]] or "")
        group = want[text]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (group[0], len(group), row["doc_id"] == group[0])
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies_of_odd_rows(spark):
    assert exact_dedup.find_copies(_frame(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "x"), (3, "x"), (3, "x"), (None, "y")], "doc_id long, text string")
    found = sorted(map(tuple, exact_dedup.find_copies(rows).select("doc_id", "keep_id", "group_size", "kept").collect()), key=str)
    assert found == sorted([(None, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True), (None, None, 1, True)], key=str)


def test_components(spark):
    pick = random.Random(4)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(160)]
    edges += [(i, i + 1) for i in range(400, 480)] + [(500, i) for i in range(501, 560)]
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == _classes(nodes, [e for e in edges if e[0] != e[1]])


def _near_copies(pick, vocabulary, groups, size, words):
    texts = []
    for _ in range(groups):
        base = pick.choices(vocabulary, k=words)
        for _ in range(size):
            changed = list(base)
            for _ in range(pick.randint(0, 3)):
                changed[pick.randrange(words)] = pick.choice(vocabulary)
            texts.append(" ".join(changed))
    pick.shuffle(texts)
    return texts


def _word_sets(texts, n=5):
    runs = []
    for t in texts:
        w = (t or "").lower().split()
        runs.append({tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    return runs


def _similar(sets, threshold=0.8):
    return [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if sets[i] and sets[j] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]) - 1e-9
    ]


@pytest.mark.parametrize("blocks", [None, 7])
def test_similar_documents(spark, monkeypatch, blocks):
    if blocks:  # groups larger than a cell
        monkeypatch.setattr(similarity, "SIGNATURE_BLOCK", blocks)
        monkeypatch.setattr(similarity, "TEXT_BLOCK", blocks)
    pick = random.Random(8)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = _near_copies(pick, vocabulary, 6, 12, 90)
    texts += [None, "", "  ", "one two", "One  two", "one two three", texts[0], texts[0].upper(), "x" * 20_000]
    pairs = _similar(_word_sets(texts))
    links = defaultdict(int)
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    want = _classes(range(len(texts)), pairs)
    got = ngram_join.join_similar(_frame(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == want
    assert {r["doc_id"]: r["n_links"] for r in got} == {i: links[i] for i in range(len(texts))}


def test_prefixes_shorten_until_the_recall_is_reached():
    assert ngram_join.prefix_length(0.8, 20, 0.999) == 5
    assert ngram_join.prefix_length(0.8, 20, 0.9) == 8
    assert ngram_join.prefix_length(0.1, 2, 0.999) == 1


def test_minhash_estimates_jaccard():
    one = " ".join(f"a{i}" for i in range(1000))
    other = " ".join(f"a{i}" for i in range(200, 1200))
    hashes, sizes = minhash.word_shingles([one, other])
    a, b = minhash.signatures(hashes, sizes, 2000)
    assert np.mean(a == b) == pytest.approx(796 / 1196, abs=0.04)
    assert minhash.common_shingles(hashes, sizes)[0][0, 1] == 796


def test_repeated_lines(spark):
    pick = random.Random(2)
    base = ["".join(pick.choices("abcdefghij klmno", k=120)) for _ in range(20)]
    documents = []
    for _ in range(40):
        lines = [pick.choice(base) for _ in range(4)]
        at = pick.randrange(4)
        lines[at] = lines[at][:60] + pick.choice("XYZ") + lines[at][61:]
        documents.append("\n".join([*lines, "", "short"]))
    documents += [None, "", "\n\n", "é"]
    occurrences = [(i, n, line) for i, t in enumerate(documents) for n, line in enumerate((t or "").split("\n")) if line.strip()]
    different = sorted({line for *_, line in occurrences})
    sets = [{t[i : i + 5] for i in range(max(1, len(t) - 4))} for t in different]
    classes = _classes(range(len(different)), _similar(sets))
    first = {}
    for i, n, line in sorted(occurrences):
        first.setdefault(classes[different.index(line)], (i, n))
    want = {(i, n): first[classes[different.index(line)]] for i, n, line in occurrences}
    got = line_dedup.find_repeated_lines(_frame(spark, documents)).collect()
    assert {(r["doc_id"], r["line"]): (r["keep_doc_id"], r["keep_line"]) for r in got} == want
    assert all(r["kept"] == ((r["doc_id"], r["line"]) == (r["keep_doc_id"], r["keep_line"])) for r in got)
    left = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(_frame(spark, documents)).collect()}
    for i, text in enumerate(documents):
        kept = [line for n, line in enumerate((text or "").split("\n")) if want.get((i, n), (i, n)) == (i, n)]
        assert left[i] == (None if text is None else "\n".join(kept))


def test_fingerprints(spark):
    texts = ["one two three four five six\nseven\n\neight", "one two three four five six\nseven\n\nnine", None, "", "a\nb", "a b"]
    printed = merkle.with_fingerprint(_frame(spark, [*texts, texts[0]])).orderBy("doc_id").collect()
    prints = [r["fingerprint"] for r in printed]
    assert prints[0] == prints[6] and prints[2] == prints[3]
    assert len(set(prints)) == 5
    pair = spark.createDataFrame([(prints[0], prints[1])], "a string, b string")
    row = pair.select(merkle.likeness(F.col("a"), F.col("b")), merkle.changed_passages(F.col("a"), F.col("b"))).first()
    assert row[0] == pytest.approx(0.75) and row[1] == [3]


def test_likeness_counts_repeated_passages(spark):
    same, other = "a b c d e\n", "v w x y z\n"
    pairs = [
        (same * 9 + other, same * 9 + "new", 9 / 10),
        (same * 3 + other, same + other * 3, 2 / 4),
        (same + other, other + same, 3 / 4),
        (same * 4, same * 4, 1.0),
        ("", same, 0.0),
    ]
    frame = spark.createDataFrame([p[:2] for p in pairs], "a string, b string").coalesce(1)
    printed = merkle.with_fingerprint(merkle.with_fingerprint(frame, "one", "a"), "other", "b")
    got = [r[0] for r in printed.select(merkle.likeness(F.col("one"), F.col("other"))).collect()]
    assert got == pytest.approx([p[2] for p in pairs])


def test_next_document_across_ranges(spark):
    ids = random.Random(1).sample(range(-5000, 5000), 300)
    frame = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(7)
    order = sorted(ids)
    want = {a: f"t{b}" for a, b in zip(order, order[1:] + order[:1])}
    assert {r["doc_id"]: r["next_text"] for r in merkle.with_next(frame, ["text"]).collect()} == want
    assert merkle.with_next(frame.limit(0), ["text"]).count() == 0
    only = merkle.with_next(frame.where(F.col("doc_id") == ids[0]), ["text"]).first()
    assert only["text"] == only["next_text"]
    unnamed = frame.withColumn("doc_id", F.lit(None).cast("long"))
    assert merkle.with_next(unnamed, ["text"]).count() == 300


def test_pipeline(spark, scratch_dir):
    """All stages over a small made-up table with copies, near copies, a secret and junk."""
    pick = random.Random(6)
    words = {"en": ["the", "thing", "with", "and", "shown"], "de": ["und", "über", "schön", "nicht", "ach"]}
    long = {k: [" ".join(pick.choices(v, k=120)) for _ in range(30)] for k, v in words.items()}
    texts = [(t, k) for k, group in long.items() for t in group]
    texts += [texts[0], (texts[1][0] + " the end", "en"), ("12 34", "en"), (None, None), (long["en"][5] + " password=0123abcdefgh45", None)]
    rows = [(i, t, k, "s", len(t or "")) for i, (t, k) in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch_dir}/documents.parquet"
    )
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, scratch_dir).checkpoint()
        assert docs.columns == columns
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    everything = set(range(len(texts)))
    assert kept[0] == everything - {62, 63}
    assert kept[1] == kept[0] - {60}
    assert kept[2] == kept[1] - {61, 64}
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r["doc_id"] for r in packed.collect()} == kept[3]
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, docs.limit(0), scratch_dir).count()


def test_classes_equal_those_of_all_similar_pairs():
    pick = random.Random(6)
    for _ in range(100):
        base = ["".join(pick.choices("abc ", k=60)) for _ in range(3)]
        texts = []
        for _ in range(pick.randrange(1, 25)):
            text = list(pick.choice(base))
            for _ in range(pick.randrange(4)):
                text[pick.randrange(60)] = pick.choice("xyz")
            texts.append("".join(text))
        shingles = minhash.character_shingles(texts, 5)
        for threshold in (0.5, 0.8):
            want = minhash.spanning_roots(len(texts), *np.nonzero(minhash.similar_pairs(*shingles, threshold)))
            assert (minhash.similar_classes(*shingles, threshold) == want).all()
            group = np.sort([pick.randrange(4) for _ in texts])
            similar = minhash.similar_pairs(*shingles, threshold) & (group[:, None] == group)
            want = minhash.spanning_roots(len(texts), *np.nonzero(similar))
            assert (minhash.classes_in_groups(*shingles, group, threshold) == want).all()


def test_lines_are_not_shuffled_to_be_sketched(spark, monkeypatch):
    """Copies of a line within a batch are sketched once, those of other batches are dropped afterwards."""
    shuffled = []
    frames = type(spark.range(1))
    sketch = frames.mapInArrow

    def watched(rows, *args, **kwargs):
        shuffled.append("Exchange" in rows._jdf.queryExecution().executedPlan().toString())
        return sketch(rows, *args, **kwargs)

    monkeypatch.setattr(frames, "mapInArrow", watched)
    rows = [(n, f"the same line of text\n{n * 7919} is another") for n in range(30)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = line_dedup.find_repeated_lines(documents.repartition(3).localCheckpoint()).where("line = 0").collect()
    assert {(r.keep_doc_id, r.keep_line) for r in found} == {(0, 0)} and len(found) == 30
    assert not shuffled[0]
