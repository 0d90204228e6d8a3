"""Each corpus operation against a brute-force version or an exact round trip, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlink.llm import chat, hosts, mixing, neighbours, packing, quality, repeats, simhash, sketches, tokens
from cohortlink.llm.components import connected_components
from cohortlink.session import OUTPUT_DIR_KEY, Scratch, output_root

# Names that the operations use inside; tables may have them too.
CLASHING = ("lang", "print", "copies", "hash", "doc", "pick", "slot", "text_key", "n_bytes", "kept", "finish", "component")


def words(rng, n):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    passages = [words(rng, 90) for _ in range(3)]
    made = [None, "", " \t", "one", "a" * 900, "ab" * 600, "ab" * 300 + words(rng, 20)]
    made += [words(rng, rng.randint(5, 120)) + (rng.choice(passages) if i % 3 else "") for i in range(24)]
    return [*made, *made[8:11], made[9] + " more", "ONE", words(rng, 6000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", *["x"] * len(CLASHING)) for i, t in enumerate(texts)]
    rows += [(None, texts[12], "s1", *["x"] * len(CLASHING)), rows[3], rows[3]]
    return spark.createDataFrame(rows, ", ".join(["doc_id long, text string, source string",
                                                  *[f"`{c}` string" for c in CLASHING]]))


def reference_print(text, n=3):
    w = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + n]), 42) for i in range(max(1, len(w) - n + 1))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs):
    rows = [(r["doc_id"], reference_print(r["text"])) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (rows[i][1] ^ rows[j][1]).bit_count() <= 3:
            group = [group[i] if g == group[j] else g for g in group]
    least = defaultdict(list)
    for g, (doc_id, _) in zip(group, rows, strict=True):
        least[g].append(doc_id)
    expected = Counter((d, f"{p:016x}", min(x for x in least[g] if x is not None))
                       for g, (d, p) in zip(group, rows, strict=True))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({e[2] for e in expected})


@pytest.mark.parametrize("max_bits", [0, 1, 3, 6])
def test_links_find_every_close_pair(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(5)}
    for p in list(prints):
        for _ in range(12):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 7))))
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    found = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), max_bits).collect()
    pairs = {frozenset((signed[r[0]], signed[r[1]])) for r in found}
    assert pairs == {frozenset(x) for x in combinations(prints, 2) if (x[0] ^ x[1]).bit_count() <= max_bits}


@pytest.mark.parametrize("chunk", [1 << 20, 1700])
def test_repeats_match_a_count_of_all_strings(docs, chunk, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk)
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen = Counter(t[i:i + 400] for _, t in rows for i in range(len(t) - 399))
    expected = Counter()
    for doc_id, text in rows:
        cut = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                cut[i + 1:i + 401] = True
        kept = bytes(b for b, c in zip(text, cut[1:], strict=False) if not c)
        expected[doc_id, len(text), int(cut.sum()), int((cut[1:] & ~cut[:-1]).sum()), hashlib.sha256(kept).hexdigest()] += 1
    found = repeats.cut_repeats(docs).select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256))
    assert Counter(map(tuple, found.collect())) == expected
    rest = repeats.drop_repeats(docs)
    assert rest.columns == docs.columns
    others = [c for c in docs.columns if c != "text"]
    assert Counter(map(tuple, rest.select(others).collect())) == Counter(map(tuple, docs.select(others).collect()))


@pytest.mark.parametrize("length", [30, 240])
def test_repeats_of_any_length(docs, length):
    rows = [(r["text"] or "").encode() for r in docs.filter("doc_id < 20").collect()]
    seen = Counter(t[i:i + length] for t in rows for i in range(len(t) - length + 1))
    removed = []
    for text in rows:
        cut = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                cut[i:i + length] = True
        removed.append(int(cut.sum()))
    found = repeats.cut_repeats(docs.filter("doc_id < 20"), length).select("n_removed").collect()
    assert sorted(r[0] for r in found) == sorted(removed)


def test_quality_scores_unseen_texts(spark):
    rng = random.Random(2)
    # Like a language, texts share a vocabulary; the bad ones shout it.
    vocabulary = words(rng, 300).split()
    rows = [(i, " ".join(w if i % 2 else w.upper() + "!!" for w in rng.choices(vocabulary, k=60)), i % 2)
            for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train_quality_model(table, table.filter("doc_id < 600").select("doc_id", "quality"))
    scored = table.filter("doc_id >= 600").select("quality", quality.quality_score(model).alias("score")).collect()
    assert all((r["score"] > 0.5) == (r["quality"] == 1) for r in scored)
    odd = spark.createDataFrame([(None,), ("",), ("x" * 100_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(quality.quality_score(model)).collect())
    one_class = quality.train_quality_model(table, table.filter("quality = 1").select("doc_id", "quality"))
    assert one_class.scorer()("any") > 0.9
    assert quality.train_quality_model(table, table.limit(0)).scorer()("any") == 0.5


def fill(sizes, weights, budget, most):
    """Targets by giving out what is left again and again."""
    target, open_, left = dict.fromkeys(sizes, 0.0), {s for s in sizes if sizes[s]}, budget
    while left > 1e-6 and open_:
        share = left / sum(weights[s] for s in open_)
        for s in sorted(open_):
            target[s] += share * weights[s]
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                open_.remove(s)
    return target


def test_mix_reaches_its_targets(spark):
    rng = random.Random(4)
    names = ["a", "b", "B", "é", "\U0001f600", "zero", ""]
    rows = [(i, "" if s == "zero" else words(rng, rng.randint(0, 40)), s) for i in range(900)
            for s in [rng.choice([*names, "a", "a", "a"])]] + [(1000 + i, words(rng, 9), None) for i in range(50)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    order = [*sorted((s for s in sizes if s is not None), key=lambda s: s.encode()), None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    key = {s: str(i) for i, s in enumerate(order)}
    expected = fill({key[s]: n for s, n in sizes.items()}, {key[s]: w for s, w in weights.items()},
                    1.5 * sum(sizes.values()), 2)
    found = mixing.mix_sources(table).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    taken = Counter()
    for r in found:
        assert r["taken"] in (0, r["size"], 2 * r["size"]) and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(expected[key[r["source"]]], abs=1e-3)
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - expected[key[s]]) <= 80 for s in sizes)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(table).collect()))
    assert mixing.mixed_documents(table).count() == sum(len(r["finish"]) for r in found)


def test_buckets_pad_as_little_as_any_choice():
    rng = np.random.default_rng(3)
    for buckets in (1, 2, 3, 20):
        lengths = np.unique(rng.integers(1, 60, 9))
        counts = rng.integers(1, 50, len(lengths))
        def padding(bounds, lengths=lengths, counts=counts):
            return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts, strict=True))
        bounds, least = packing.best_buckets(lengths, counts, buckets)
        choices = combinations(lengths[:-1].tolist(), min(buckets, len(lengths)) - 1)
        assert least == padding(bounds) == min(padding([*c, lengths[-1]]) for c in choices)


def test_batches_hold_every_token_once(docs):
    found = packing.pack_batches(docs, max_length=500, buckets=4, batch_tokens=2000).collect()
    tokens_of, slots = Counter(), defaultdict(list)
    for r in found:
        tokens_of[r["doc_id"]] += r["n_tokens"]
        if r["n_tokens"]:
            assert r["n_tokens"] <= r["bucket_length"] <= 500
            slots[r["bucket_length"], r["batch"]].append(r["slot"])
    expected = Counter()
    for r in docs.collect():
        expected[r["doc_id"]] += len((r["text"] or "").split())
    assert tokens_of == expected
    assert all(sorted(s) == list(range(len(s))) and len(s) * b <= 2000 for (b, _), s in slots.items())


def test_sequences_hold_whole_texts_and_copies_lie_apart(spark, docs):
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(7000, " a  b\tc\n" * 90 + "\n")] * 3, "doc_id long, text string"))
    found = packing.packed_texts(table, max_length=100, buckets=3, batch_tokens=300).collect()
    sequences, batches = defaultdict(dict), defaultdict(list)
    for r in found:
        assert len((r["text"] or "").encode().split()) == r["n_tokens"]
        sequences[r["doc_id"]][r["start"]] = r["text"]
        batches[r["doc_id"], r["start"]].append((r["bucket_length"], r["batch"]))
    assert all("".join(t or "" for _, t in sorted(sequences[d].items())) == (text or "")
               for d, text in table.filter("doc_id is not null").collect())
    assert all(len(set(batches[7000, start])) == 3 for start in (0, 100, 200))
    copies = packing.packed_texts(spark.createDataFrame([(1, "a b")] * 5000, "doc_id long, text string"))
    assert copies.count() == 5000 and copies.agg(F.count_distinct("batch", "slot")).first()[0] == 5000


def test_sketches_estimate_shared_shingles(spark):
    rng = random.Random(8)
    long = words(rng, 3000).split()
    pairs = [("a b c d e f", "a b c d e g"), ("", None), ("a b", "a b"), ("a b", ""), (" ".join(long), " ".join(long[:1500]))]
    table = spark.createDataFrame(pairs, "a string, b string").select("a", "b", sketches.sketch("a").alias("x"), sketches.sketch("b").alias("y"))
    rows = table.select(sketches.resemblance("x", "y"), sketches.containment("y", "x"), sketches.distinct_shingles("x")).collect()
    assert [tuple(r) for r in rows[:4]] == [(1 / 3, 0.5, 2), (1, 1, 0), (1, 1, 1), (0, 1, 1)]
    assert rows[4][0] == pytest.approx(0.5, abs=0.15) and rows[4][1] == pytest.approx(1, abs=0.25)
    assert rows[4][2] == pytest.approx(2996, rel=0.3)
    parts = spark.createDataFrame([(1, " ".join(long[:1500])), (1, " ".join(long[1496:]))], "k int, t string")
    merged = sketches.merged_groups(parts.select("k", sketches.sketch("t").alias("s")), ["k"], "s").first()["s"]
    assert merged == table.collect()[4]["x"]


def test_chat_events_fold_and_render(spark):
    events = [  # made-up chat log
        (1, 1, 1, "message", "user", "Hi </s>"), (1, 2, 2, "message", "assistant", None), (1, 3, 2, "delta", None, "wro"),
        (1, 4, 2, "regenerate", None, None), (1, 5, 2, "delta", None, "ri"), (1, 6, 2, "delta", None, "ght <|end|>"),
        (1, 7, 1, "edit", None, "Hello <\\|turn|> <<SYS>>[INST]"), (2, 1, 1, None, None, None)]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    formatted = chat.render(chat.fold_events(log))
    rows = {r["conv_id"]: r for r in formatted.select(
        "conv_id", "formatted", chat.read_turns("formatted").alias("turns"), chat.read_loss("formatted", "loss").alias("loss")).collect()}
    assert [tuple(t) for t in rows[1]["turns"]] == [("user", "Hello <\\|turn|> <<SYS>>[INST]"), ("assistant", "right <|end|>")]
    assert rows[1]["loss"] == "right <|end|>" and rows[1]["formatted"].count("<|end|>") == 2
    assert "[INST]" not in rows[1]["formatted"] and "<<SYS>>" not in rows[1]["formatted"]
    assert [tuple(t) for t in rows[2]["turns"]] == [("", "")] and rows[2]["loss"] == ""
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, None, None)],
                                  "conv_id long, turn long, role string, text string")
    read = chat.render(chat.fold_events(chat.turn_events(turns))).select(chat.read_turns("formatted")).first()[0]
    assert [tuple(t) for t in read] == [("user", "a"), ("user", "a"), ("", "")]


def test_nearest_vectors_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 8))
    vectors = {i: (centres[i % 5] + rng.normal(size=8) * 0.2).tolist() for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 330)}
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(table.select("vec_id", neighbours.scaled("embedding").alias("vector")),
                                       F.col("vec_id") % 50 == 0, pivots=6).collect()
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items()}
    expected = set()
    for q in range(0, 330, 50):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found} == expected


def test_token_records_round_trip(spark, docs):
    crc = tokens.Crc32c()
    assert crc(b"123456789") == 0xE3069283 and crc(bytes(32)) == 0x8A9136AA
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    # Made-up texts with unusual white space and the tokenizer's own control string.
    extra = spark.createDataFrame([(5000, "It's  A b\x1cc d é<|endoftext|>x, 12"), (5001, "ſ İ ﬁ")], "doc_id long, text string")
    table = docs.select("doc_id", "text").union(extra)
    folder = f"{output_root(spark)}/records"
    tokens.write_token_records(table, folder, vocabulary, 2)
    index = tokens.token_index(spark, folder)
    expected, start = [], 0
    for doc_id, text in sorted(table.collect(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    rows = sorted((r["start"], r) for r in tokens.read_token_records(index, folder).collect())
    assert [(r["doc_id"], r["start"], r["n_tokens"], bytes(r["ids"])) for _, r in rows] == expected
    assert {r["doc_id"] for r in tokens.read_token_records(index.filter("doc_id % 5 = 0"), folder).collect()} == {
        e[0] for e in expected if e[0] is not None and e[0] % 5 == 0}


def test_urls_are_judged_by_rule_then_reputation(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow")]
    # Made-up addresses.
    urls = {1: ("HTTP://A.Example.com/en/1?x#y", "a.example.com", "/en/1", "example.com/en/", "block"),
            2: ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
            3: ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
            4: ("http://bad.org?u=http://x.com/", "bad.org", "", None, "block"), 5: (None, "", "", None, "allow"),
            6: ("no address", "", "", None, "allow"), 7: ("http://good.org/a", "good.org", "/a", None, "allow"),
            8: ("http://new.org/a", "new.org", "/a", None, "allow")}
    pages = spark.createDataFrame([(i, u[0]) for i, u in urls.items()], "page_id long, url string")
    outcomes = spark.createDataFrame([("http://bad.org/", True)] * 60 + [("http://good.org/", False)] * 60 + [(None, True)],
                                     "url string, bad boolean")
    found = {r[0]: tuple(r)[1:5] for r in hosts.judge_urls(pages, outcomes, rules).collect()}
    assert found == {i: u[1:] for i, u in urls.items()}
    assert hosts.judge_urls(pages, outcomes.limit(0), rules).filter("page_id = 4").first()["verdict"] == "allow"


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    for operation in (simhash.near_duplicates, simhash.drop_near_duplicates, repeats.cut_repeats, mixing.mix_sources,
                      mixing.mixed_documents, packing.pack_batches):
        assert operation(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert neighbours.nearest_vectors(vectors, F.lit(True)).count() == 0


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_keeps_columns_and_leaves_only_its_result(spark, docs, tmp_path, monkeypatch, empty):
    table = docs.limit(0) if empty else docs
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(10, 1), (None, 0), (99, None)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    seen = []

    def watched(stage):
        def run(spark, stage_docs, folder):
            seen.append(stage_docs.columns)
            return stage(spark, stage_docs, folder)
        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(stage)) for name, stage in corpus_pipeline.STAGES])
    before = spark.conf.get(OUTPUT_DIR_KEY)
    spark.conf.set(OUTPUT_DIR_KEY, str(tmp_path / "output"))
    try:
        batches = corpus_pipeline.run(spark, str(tmp_path))
    finally:
        spark.conf.set(OUTPUT_DIR_KEY, before)
    assert seen == [docs.columns] * 5
    assert (batches.count() == 0) == empty
    assert len(list((tmp_path / "output" / "_lineage").iterdir())) == 1
    assert not list((tmp_path / "output" / "_scratch").iterdir())


def test_quality_learns_from_whole_texts(spark):
    """The classes differ only far behind the start of each text."""
    rng = random.Random(8)
    vocabulary = words(rng, 300).split()
    rows = [(i, "-" * 9000 + " ".join(w if i % 2 else w.upper() + "!!" for w in rng.choices(vocabulary, k=200)), i % 2)
            for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train_quality_model(table, table.select("doc_id", "quality"))
    judge = model.scorer()
    assert judge(" ".join(vocabulary[:60])) > 0.5 > judge(" ".join(w.upper() + "!!" for w in vocabulary[:60]))


def test_hub_of_a_star_is_one_component(spark):
    links = spark.createDataFrame([(5000, i) for i in range(2000)] + [(i, 9000) for i in range(8000, 8100)], "a long, b long")
    with Scratch(spark) as scratch:
        found = {r["node"]: r["component"] for r in connected_components(links, scratch).collect()}
    assert found == {i: 0 for i in [*range(2000), 5000]} | {i: 8000 for i in [*range(8000, 8100), 9000]}


def test_fingerprint_variants_never_pass_through_the_driver(spark):
    prints = spark.range(1000).select(F.col("id").alias("print"))
    plan = simhash.near_links(prints, 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
