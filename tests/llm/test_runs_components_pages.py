"""Periodic runs, whitening and main texts, each against a plain version, on small made-up rows."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlink.llm import extraction, jobs, periodic, whitening
from cohortlink.llm.dom import read_page
from cohortlink.llm.labelled_pages import labelled_examples
from cohortlink.llm.neighbours import scaled


def all_runs(words, min_words, min_repeats):
    """Runs by trying every period at every place."""
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start:start + length]
            if end > start and length >= max(min_words, min_repeats * period) and not any(
                    run[p:] == run[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_texts():
    rng = random.Random(3)
    for _ in range(400):
        text = [rng.choice("abcde"[:rng.randint(1, 5)]) for _ in range(rng.randint(0, 90))]
        for _ in range(rng.randint(0, 3)):
            if len(text) > 5:
                at, period = rng.randrange(len(text)), rng.randint(1, 8)
                for i in range(at + period, min(len(text), at + rng.randint(1, 60))):
                    text[i] = text[i - period]
        yield text


@pytest.mark.parametrize(("min_words", "min_repeats"), [(24, 3), (6, 3), (9, 4)])
def test_runs_match_a_search_of_all_periods(min_words, min_repeats):
    for text in repetitive_texts():
        coded = [w.encode() for w in text]
        assert periodic.word_runs(coded, min_words, min_repeats) == all_runs(text, min_words, min_repeats)


def test_texts_keep_one_period_of_each_run(spark):
    long = " ".join(f"w{i % 4000}" for i in range(16_000))
    texts = [None, "", " \t ", "a b", "x  " * 30 + "end", "so " + "a b c " * 8 + "a b d", long, long]
    docs = spark.createDataFrame([(None if i == 1 else i, t, "own") for i, t in enumerate(texts)],
                                 "n_runs long, text string, collapsed string")
    found = periodic.collapse_runs(docs)
    rows = sorted(found.collect(), key=lambda r: r["doc"]["n_runs"] or 0)
    assert all(r["doc"]["collapsed"] == "own" for r in rows)
    kept = {r["doc"]["text"]: (r["n_runs"], r["longest"] and tuple(r["longest"]), r["collapsed"]) for r in rows}
    assert [kept[t] for t in texts[:4]] == [(0, None, ""), (0, None, ""), (0, None, ""), (0, None, "a b")]
    assert kept[texts[4]] == (1, (0, 30, 1), "x end")
    assert kept[texts[5]] == (1, (1, 26, 3), "so a b c d")
    assert kept[long] == (1, (0, 16_000, 4000), " ".join(f"w{i}" for i in range(4000)))
    assert len(rows) == len(texts) and periodic.collapse_runs(docs.limit(0)).count() == 0
    report = jobs.text_runs(docs.withColumn("doc_id", F.col("n_runs"))).filter("doc_id = 5").first()
    assert report["exponent_milli"] == 8666 and report["start"] == 1


def covariance_check(found, vectors, k):
    """Compare with the eigenvectors of the whole covariance matrix."""
    fit = np.unique(np.array(list(vectors.values())), axis=0).astype(float)
    n, mean = len(fit), fit.mean(axis=0)
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    values, axes = values[::-1], axes[:, ::-1]
    signs = {}
    for vec_id, component, rows, deviation, whitened, explained, error in found:
        x, j = np.array(vectors[vec_id]), component - 1
        expected = (x - mean) @ axes[:, j] / np.sqrt(values[j])
        sign = signs.setdefault(component, np.sign(expected * whitened))
        assert whitened * sign == pytest.approx(expected, abs=1e-8)
        assert deviation == ((n * x - fit.sum(axis=0).astype(int))**2).sum()
        assert rows == n and explained == pytest.approx(values[j] / values.sum()) and error < 1e-9
    assert len(found) == len(vectors) * k


def test_whitening_matches_the_whole_covariance(spark):
    rng = np.random.default_rng(7)
    mixed = rng.normal(size=(400, 40)) * np.linspace(1, 2, 40)
    embeddings = {i: v.tolist() for i, v in enumerate(mixed)} | {i: mixed[3].tolist() for i in range(400, 460)}
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 40), (903, [1.0]), (904, [])]
    table = spark.createDataFrame([(i, v, 0) for i, v in [*embeddings.items(), *odd]],
                                  "vec_id long, embedding array<double>, n int")
    vectors = table.select("vec_id", scaled("embedding", 256).alias("vector"), "n")
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in embeddings.items()}
    covariance_check([tuple(r) for r in whitening.whiten(vectors).collect()], whole, 4)
    assert whitening.whiten(vectors.limit(0)).count() == 0
    assert whitening.whiten(vectors.filter("vec_id in (3, 400, 401)")).count() == 0
    flat = {1: [0, 0, 1], 2: [0, 0, 5], 3: [0, 0, 2]}
    few = whitening.whiten(spark.createDataFrame(list(flat.items()), "vec_id long, vector array<int>"))
    covariance_check([tuple(r) for r in few.collect()], flat, 1)


@pytest.mark.parametrize("values", [
    np.linspace(1800, 700, 64), np.ones(64), np.r_[5.0, 4, 3, 2, np.zeros(60)], np.linspace(10, 9.99, 200)])
def test_filter_finds_leading_components(values):
    turn, _ = np.linalg.qr(np.random.default_rng(5).normal(size=(len(values), len(values))))
    matrix = (turn * values) @ turn.T
    found, axes, error = whitening.leading_components(lambda block: matrix @ block, len(values), 4)
    assert found == pytest.approx(np.sort(values)[:-5:-1]) and error < 1e-9
    assert np.abs(matrix @ axes - axes * found).max() < 1e-10 * values.max()


def test_pages_are_read_like_in_a_browser():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p {x: "<p>"}</style></head><BODY>
    <div class="postBody">intro <b>bold<p>para &amp;&nbsp;one<br>two<!-- <p>no --><p title="a > b">x<i>y</i>
    <ul><li>1<li>2</ul><table><tr><td>a<td>b<tr><td>c</table></div>tail &lt;b&gt;<script>"</p>"</script><button>Go</button>
    <p hidden>unseen</p><p style="display: none">unseen</p></body></html>after < all"""
    tree = read_page(page)
    assert [t for t in tree.text if t] == ["intro bold", "para & one two", "xy", "1", "2", "a b", "c", "tail <b>", "after < all"]
    assert all(parent < node for node, parent in enumerate(tree.parent))
    assert "name post" in tree.traits[2] and tree.parent[2] == 1
    deep = "<div>" * 20_000 + "end"
    assert read_page(deep).text[-1] == "end" and read_page(None).text == [] and read_page("<a 'x").text[-1] == "<a 'x"


def test_marginals_match_a_sum_over_all_states():
    rng = np.random.default_rng(2)
    trees = [read_page("<div><p>a<p>b</div><ul><li>c</ul>"), read_page("x"), read_page("")]
    names = sorted({t for tree in trees for own in tree.traits for t in own})
    traits = {name: i for i, name in enumerate(names)}
    forest = extraction.Forest(trees, traits)
    weights, ties = rng.normal(size=len(names)), rng.normal(size=(2, 2, 2))
    n = len(forest.parent)
    total, held, tied = 0.0, np.zeros(n), np.zeros((2, 2, 2))
    for code in range(1 << n):
        state = [code >> i & 1 for i in range(n)]
        edges = [(forest.leaf[i], state[p], state[i]) for i, p in enumerate(forest.parent) if p >= 0]
        chance = np.exp(sum(weights[t] for a, t in zip(forest.at, forest.trait, strict=True) if state[a])
                        + sum(ties[e] for e in edges))
        total += chance
        held += chance * np.array(state)
        for edge in edges:
            tied[edge] += chance
    shares, expected = forest.marginals(weights, ties)
    assert shares == pytest.approx(held / total) and expected == pytest.approx(tied / total)


def test_extractor_finds_the_text_of_layouts_it_has_not_seen(spark):
    examples = labelled_examples(120)
    assert len({text for _, text in examples}) == 120 and all(a != b for a, b in pairwise(examples))
    model = extraction.train_extraction_model(examples[:90])
    unseen = spark.createDataFrame([(i, h, t) for i, (h, t) in enumerate(examples[90:])], "id int, html string, text string")
    found = unseen.select("text", extraction.main_text(model).alias("found")).collect()
    assert sum(r["text"] == r["found"] for r in found) >= 0.9 * len(found)
    odd = spark.createDataFrame([(None,), ("",), (" <p> </p>",)], "html string")
    assert [r[0] for r in odd.select(extraction.main_text(model)).collect()] == ["", "", ""]
    assert odd.limit(0).select(extraction.main_text(model)).count() == 0


def test_page_job_learns_from_the_documents_that_pages_show(spark, tmp_path):
    texts = {i: f"Headline {i}\nFirst {i} of all\nthen {i} this" for i in range(12)}
    # Made-up pages with a name for the main text that no other layout has.
    pages = [(i, f"http://x.org/en/{i}", "<div class=gizmo>" + "".join(f"<p>{line}" for line in t.split("\n"))
              + f"</div><div class=doohickey><p>Nothing {i} here</div>") for i, t in texts.items()]
    spark.createDataFrame([*pages, (50, None, None), (51, "http://x.org/en/777", "")],
                          "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in jobs.page_texts(spark, str(tmp_path)).collect()}
    assert found == {**{i: (t, len(t)) for i, t in texts.items()}, 50: ("", 0), 51: ("", 0)}
