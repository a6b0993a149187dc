"""Each operator on small made-up rows against a brute-force version, a round
trip or a second library, odd rows included."""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from waferline.llm import (bpe, hosts, jobs, lengths, neighbours, packing, quality, rules, similar, spans,
                           suffixes)
from waferline.llm.textarrays import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = "doc_id long, text string, known string, lang string"


def frame(spark, texts):
    """Texts under their place as key, with extra columns whose names clash."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], TEXTS)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: unique, copied, edited, with shared passages, and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghé", k=rng.randint(1, 7))) for _ in range(900)]
    make = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = make(90), make(400)
    out = [None, "", "  \n\t ", "one", make(19), make(20), "again " * 500, base, base, base + " end"]
    for _ in range(25):
        edited = base.split(" ")
        for at in rng.sample(range(400), 4):
            edited[at] = "edit"
        out += [" ".join(edited), make(60) + " " + passage + "\n" + make(30), make(150)]
    return out + [make(30_000)]


def test_encoding_equals_tiktoken_and_decodes(spark, texts):
    tiktoken = pytest.importorskip("tiktoken")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    ranks = bpe.read_ranks("byte_bpe_multi_50k.tiktoken")
    pattern = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    other = tiktoken.Encoding("test", pat_str=pattern, special_tokens={},
                              mergeable_ranks=bpe.Vocabulary(ranks).ids)
    rng = random.Random(1)
    parts = ["'", "s", "re", "ll", "d", " ", "  ", "\n", "\t", "a", "é", "1", "!", "😀", " ", "漢"]
    odd = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(4000)] + ["a" * 3000]
    rows = bpe.decode(bpe.encode(frame(spark, texts + odd), ranks), ranks).collect()
    assert len(rows) == len(texts + odd)
    for row in rows:
        text = (texts + odd)[row.doc_id] or ""
        assert np.frombuffer(row.ids, bpe.ID).tolist() == other.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_length_histogram_answers_every_limit(spark):
    sizes = [0, 3, 3, 7, 5000, 5000, 9000]
    df = spark.createDataFrame([(n,) for n in [*sizes, None]], "n_tokens long")
    got = {r.length: r for r in lengths.length_histogram(df).collect()}
    assert sorted(got) == sorted(set(sizes))
    for limit, row in got.items():
        assert row.truncated_total == sum(min(n, limit) for n in sizes)
        assert row.total_tokens == sum(n for n in sizes if n <= limit)
        assert row.n_longer == sum(n > limit for n in sizes)
    assert lengths.length_histogram(df.where("false")).count() == 0


def test_packing_places_every_part_once(spark):
    rng = random.Random(2)
    sizes = [rng.randint(0, 300) for _ in range(700)] + [5000, None]
    df = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n long")
    rows = packing.pack(df, F.col("n"), (64, 128, 256), group_pieces=100).collect()
    parts = {}
    for row in rows:
        assert row.used == sum(p.length for p in row.pieces) <= row.capacity
        assert row.capacity == min(c for c in (64, 128, 256) if c >= row.used)
        for p in row.pieces:
            parts.setdefault(p.doc_id, []).append((p.start, p.length))
    for doc, size in enumerate(sizes):
        at = 0
        for start, length in sorted(parts.get(doc, [])):
            assert start == at
            at += length
        assert at == (size or 0)
    assert sum(r.used for r in rows) / sum(r.capacity for r in rows) > 0.95
    assert packing.pack(df.where("false"), F.col("n"), (64,)).count() == 0


def test_sequences_are_filled_by_tokens(spark, tmp_path, monkeypatch):
    # A made-up vocabulary: every byte, and two letters joined.
    tokens = [bytes([b]) for b in range(256)] + [b"ab"]
    lines = [b"%s %d" % (base64.b64encode(token), i) for i, token in enumerate(tokens)]
    (tmp_path / jobs.RANKS).write_bytes(b"\n".join(lines))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    made = ["x" * 10_000, "ab" * 300, "a b", "", None]
    rows = jobs.packed(frame(spark, made)).collect()
    filled = Counter()
    for row in rows:
        assert row.used == sum(p.length for p in row.pieces) <= row.capacity <= 4096
        for piece in row.pieces:
            filled[piece.doc_id] += piece.length
    assert filled == {0: 10_000, 1: 300, 2: 3}


@pytest.mark.parametrize("frequent", [2, spans.FREQUENT])
def test_repeated_passages_match_brute_force(spark, texts, frequent, monkeypatch):
    monkeypatch.setattr(spans, "FREQUENT", frequent)
    seen, want = set(), []
    for text in texts:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        want.append((len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    rows = spans.without_repeats(frame(spark, texts)).collect()
    assert {r.doc_id: tuple(r.parsed) for r in rows} == dict(enumerate(want))
    assert rows[0].known == "x"


def test_a_text_looks_up_each_of_its_windows_once(spark, monkeypatch):
    """A phrase said over and over adds no rows to the search for its first place."""
    looked_up, first_place = {}, spans.with_first_place

    def counted(found, key):
        looked_up[key] = found.count()
        return first_place(found, key)

    monkeypatch.setattr(spans, "with_first_place", counted)
    rows = spans.without_repeats(frame(spark, ["left right " * 300, "left right " * 200])).collect()
    assert {r.doc_id: (r.parsed.n_words, r.parsed.n_removed) for r in rows} == \
        {0: (600, 598), 1: (400, 400)}
    # Two different windows, one from each word, in either text.
    assert looked_up["window"] <= 4


def test_repeated_strings_match_brute_force(spark, texts):
    raw = [(t or "").encode() for t in texts]
    count = Counter(t[i:i + 400] for t in raw for i in range(len(t) - 399))
    got = {r.doc_id: r.cut for r in suffixes.without_repeated_strings(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    for doc, text in enumerate(raw):
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 399):
            if count[text[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if text else 0
        assert (got[doc].n_bytes, got[doc].n_removed, got[doc].n_spans) == \
            (len(text), int(gone.sum()), runs)
        assert hashlib.sha256(got[doc].kept).digest() == hashlib.sha256(kept).digest()


def test_suffix_sort_matches_plain_sort():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 2, 4000).astype(np.uint8)
    starts = rng.integers(0, 3900, 500)
    ends = starts + rng.integers(0, 100, 500)
    group = rng.integers(0, 4, 500)
    order = suffixes.sort_suffixes(data, suffixes.prefix_hash(data), group, starts, ends)
    keys = [(g, data[a:b].tobytes()) for g, a, b in zip(group, starts, ends)]
    assert sorted(order.tolist()) == list(range(500))
    assert [keys[i] for i in order] == sorted(keys)


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = []
    for text in texts:
        words = WORD.findall(text or "")
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))})
    root = list(range(len(texts)))

    def find(x):
        return x if root[x] == x else find(root[x])

    linked = set()
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                linked |= {a, b}
                x, y = sorted((find(a), find(b)))
                root[y] = x
    rows = {r.doc_id: r for r in similar.near_duplicates(frame(spark, texts)).collect()}
    assert {d: r.class_id for d, r in rows.items()} == {d: find(d) for d in range(len(texts))}
    assert {d for d, r in rows.items() if r.n_links} == linked


@pytest.fixture(scope="module")
def patchwork(spark):
    """Made-up texts of ten passages from a small pool, with a version of each that
    differs in one and copies of some; and all similar pairs that share a band."""
    rng = random.Random(8)
    pool = [[rng.randrange(10**6) for _ in range(40)] for _ in range(20)]
    made = []
    for _ in range(500):
        chosen = rng.sample(pool, 10)
        made += [chosen, [*chosen[:9], [rng.randrange(10**6) for _ in range(40)]]]
    made = [" ".join(str(word) for passage in text for word in passage) for text in made]
    made += made[:40] + made[:20]
    sign = similar.signer(*similar.choose_bands(similar.SIMILARITY, similar.RECALL))
    signed = frame(spark, made).select("doc_id", sign("text").alias("keys")).orderBy("doc_id")
    keys = np.array([r["keys"] for r in signed.collect()])
    sets = [set(zip(*[words[i:] for i in range(5)])) for words in map(str.split, made)]
    pairs = [(a, int(b)) for a in range(len(made))
             for b in np.flatnonzero((keys[a + 1:] == keys[a]).any(axis=1)) + a + 1
             if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    return made, pairs


@pytest.mark.parametrize("few", [1, similar.FEW_TEXTS])
def test_near_duplicates_far_from_the_rest_of_their_bucket(spark, patchwork, few, monkeypatch):
    monkeypatch.setattr(similar, "FEW_TEXTS", few)
    monkeypatch.setattr(similar, "BLOCK_TEXTS", 40)
    made, pairs = patchwork
    assert len(pairs) > 500
    found = {r.doc_id: r for r in similar.near_duplicates(frame(spark, made)).collect()}
    assert [(a, b) for a, b in pairs if found[a].class_id != found[b].class_id] == []
    linked = Counter(text for pair in pairs for text in pair)
    assert {doc: r.n_links for doc, r in found.items()} == {d: linked[d] for d in range(len(made))}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 95), (95, 91)],
                                  "a long, b long")
    got = {r.node: r.root for r in similar.components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 91: 90, 95: 90}


def test_neighbours_have_high_recall_and_exact_scores(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 24)).astype(np.float32)
    vectors[700:740] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9100, [0.0] * 24), (9200, [float("nan")] * 24), (9300, [None] + [1.0] * 23)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(df, df.where("vec_id % 100 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    wide, hits = vectors.astype(float), 0
    assert sorted(found) == list(range(0, 1500, 100))
    for query, got in found.items():
        distance = np.sqrt(((wide - wide[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(1500), distance)) if i != query][:10]
        hits += len({v for v, _ in got.values()} & set(order))
        assert all(abs(distance[v] - score) < 1e-12 for v, score in got.values())
    assert hits >= 0.9 * 10 * len(found)
    assert [found[0][k][0] for k in range(1, 11)] == list(range(700, 710))


@pytest.mark.parametrize("size", [6, 400])
def test_every_query_finds_its_neighbours(spark, size):
    # Few vectors, and a tight cluster that outlying queries look for.
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=24) + 0.01 * rng.normal(size=(size, 24))
    asked = rng.normal(size=(60, 24))
    of = lambda first, rows: spark.createDataFrame(
        [(first + i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(of(0, vectors), of(1000, asked)).collect():
        found.setdefault(r.query_id - 1000, []).append(r.rank)
    assert {q: sorted(ranks) for q, ranks in found.items()} == {
        q: list(range(1, min(size, 10) + 1)) for q in range(60)}


def test_url_rules_and_reputation(spark):
    # Hosts and outcomes are made up.
    rule = [("allow", "org/"), ("block", "a.org/x/"), ("block", "com/de/")]
    urls = ["http://WWW.A.org/x/1?q", "https://a.org/y#z", "http://b.com/de/", "http://bad.net/1",
            "http://good.net/2", "http://new.net", None, "no host"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    seen = [("bad.net", 0)] * 60 + [("good.net", 1)] * 60 + [("new.net", None), (None, 1)]
    outcomes = spark.createDataFrame(seen, "host string, good int")
    got = [tuple(r) for r in hosts.filter_urls(pages, outcomes, rule).orderBy("page_id")
           .select("host", "path", "rule", "verdict").collect()]
    assert got == [("www.a.org", "/x/1", "a.org/x/", "block"), ("a.org", "/y", "org/", "allow"),
                   ("b.com", "/de/", "com/de/", "block"), ("bad.net", "/1", None, "block"),
                   ("good.net", "/2", None, "allow"), ("new.net", "", None, "allow"),
                   ("", "", None, "allow"), ("", "", None, "allow")]


def test_rule_counts_match_brute_force(spark, texts):
    rows = rules.quality_rules(frame(spark, texts + ["a # b\nsame\nsame\n\n\n"]),
                               spark.createDataFrame([(5,)], "doc_id long")).collect()
    for row in rows:
        text = row.text or ""
        words, seen, lines = WORD.findall(text), Counter(), set()
        for i in range(len(words) - 2):
            seen[tuple(words[i:i + 3])] += 1
        covered = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1
                   for k in range(3)}
        doubled = 0
        for line in text.split("\n"):
            doubled += bool(WORD.search(line)) and line in lines
            lines.add(line)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == \
            (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), doubled,
             len(covered))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_likelihood_does_not_depend_on_size(spark, texts):
    def ratios(times):
        made = frame(spark, texts * times)
        trusted = made.where(F.col("doc_id") % len(texts) % 3 == 0)
        rows = rules.quality_rules(made, trusted).where(F.col("doc_id") < len(texts)).collect()
        return {r.doc_id: r.likelihood_ratio for r in rows}

    once = ratios(1)
    assert len(set(once.values())) > 10 and ratios(5) == pytest.approx(once, abs=1e-4)


def test_likelihood_counts_all_trusted_texts(spark):
    made = spark.range(60_000).select(F.col("id").alias("doc_id"), F.expr(
        "concat_ws(' ', id % 7, id % 11, id % 13)").alias("text"))
    assert rules.quality_rules(made, made).where("likelihood_ratio <> 0").count() == 0


def test_classifier_separates_held_out_texts(spark):
    # Plain and shouted texts, made up for the test.
    rng = random.Random(6)
    make = lambda: " ".join("".join(rng.choices("abcdefg", k=4)) for _ in range(60))
    rows = [(i, make() if i % 2 else make().upper() + "!!") for i in range(400)] + [(400, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    forest = quality.train(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select(
        "doc_id", quality.quality_score(forest, F.col("text")).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(300, 400))
    assert 0 <= scores[400] <= 1
    one_kind = quality.train(docs, labels.where("quality = 1"))
    assert one_kind.score(np.zeros((1, len(quality.STATISTICS))))[0] > 0.99


def test_slices_hold_whole_texts():
    column = pa.array(["ab", None, "", "cdé", "x" * 50])
    parts = list(slices(column[1:], 4))
    assert b"".join(p.data.tobytes() for p in parts) == ("cdé" + "x" * 50).encode()
    assert [p.last for p in parts][-1] == 4


def test_words_repeated_far_apart_in_a_very_long_text(spark):
    """A text of more words than 24 bits of position could tell apart would take too
    long here; the order of equal runs must not depend on how far apart they lie."""
    filler = [f"w{i}" for i in range(70_000)]
    text = " ".join(["a b c", *filler, "a b c", *filler[:3]])
    [row] = rules.quality_rules(frame(spark, [text]), frame(spark, [text]).select("doc_id")).collect()
    assert (row.n_words, row.n_repeat_words, row.base_failed) == (70_009, 12, False)


def test_counting_tokens_equals_encoding(spark, texts):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    ranks = bpe.read_ranks("byte_bpe_multi_50k.tiktoken")
    odd = frame(spark, texts + ["x" * 700, "'s're", "\n\n a"] * 2)
    want = {r.doc_id: r.n for r in bpe.encode(odd, ranks).select("doc_id", bpe.token_count().alias("n")).collect()}
    assert {r.doc_id: r.n_tokens for r in bpe.count_tokens(odd, ranks).collect()} == want
    assert bpe.count_tokens(odd.where("false"), ranks).count() == 0


def test_pipeline_stages_on_odd_tables(spark, tmp_path):
    """Empty tables, repeated rows and extra columns pass through every stage."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    import corpus_pipeline
    from tests.conftest import data_root
    labels = spark.read.parquet(f"{data_root('odd')}/labels.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{data_root('odd')}/documents.parquet")
    clashing = docs.union(docs.limit(20)).withColumn("kept", F.lit("x")).withColumn("score", F.lit(1))
    for start in (clashing, clashing.where("false")):
        rows = start
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = similar.stored(stage(spark, rows, str(tmp_path)), "test")
            assert kept.columns == start.columns, name
            assert kept.count() <= rows.count()
            rows = kept
        packed = corpus_pipeline.STAGES[-1][1](spark, rows, str(tmp_path))
        assert (packed.count() > 0) == (rows.count() > 0)
