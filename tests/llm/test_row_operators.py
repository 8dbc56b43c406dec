"""URL verdicts, chat formatting and embeddings, and every operator on empty and irregular tables made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from boxoffice.llm import chat_format, license_scan, sharding, url_filters, vector_groups


def test_cascade_is_exact_on_its_universe(spark):
    keys = spark.range(3000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % 5 == 0).alias("listed"))
    cascade = url_filters.BloomCascade(keys)
    assert keys.where(cascade.contains(F.col("key")) != F.col("listed")).count() == 0 and len(cascade.levels) > 1


def test_url_rules(spark):
    urls = ["http://A.Example.net/en/x", "https://example.net/de", "http://q.org/fr/1?x=/", "ftp://bad.com", "//none", None, "http://x.bad.com#a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    domains = spark.createDataFrame([("bad.com",), ("unseen.org",)], "domain string")
    judged = url_filters.judge_urls(pages, ["example.net/en/", "org/fr/"], ["net/"], domains).orderBy("page_id").collect()
    assert [r.rule for r in judged] == ["example.net/en/", "net/", "org/fr/", None, None, None, None]
    assert [r.verdict for r in judged] == ["allow", "block", "allow", "block", "allow", "allow", "block"]
    assert (judged[0].host, judged[0].path, judged[5].host, judged[6].path) == ("a.example.net", "/en/x", "", "")


def test_chat_round_trip(spark):
    # Made-up turns, with markers, backslashes and adjacent turns of one role.
    texts = ["<|end|>", r"<\|role|> \<|", "", None, "<", "|text|> é", r"a<\\|next|>", "plain"]
    roles = ["user", "user", "assistant", "assistant", "assistant", "<|role|>", None, "user"]
    turns = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(zip(roles, texts, strict=True))], "conv_id int, turn int, role string, text string")
    row = chat_format.format_conversations(turns).select(
        "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.learned_text(F.col("segments")).alias("learned")
    ).first()
    assert [(t.role, t.text) for t in row.turns] == [(r or "", t or "") for r, t in zip(roles, texts, strict=True)]
    assert row.learned == "".join(t or "" for r, t in zip(roles, texts, strict=True) if r == "assistant")
    assert row.formatted.count("<|role|>") == 5


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((150, 16))
    near = base[rng.integers(0, 12, 100)] + 0.03 * rng.standard_normal((100, 16))
    rows = [(i, v.astype(np.float32).tolist(), int(i % 2)) for i, v in enumerate(np.vstack([base, near, base[:5]]))]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, rows[0][1], None), (904, [None] * 16, 1)]
    found = vector_groups.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    unit = np.array([v for _, v, _ in rows[:255]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(255)[:, None] % 2 == np.arange(255) % 2)
    counts = {i: int(n) - 1 for i, n in enumerate(linked.sum(axis=1))} | dict.fromkeys(range(900, 905), 0)
    assert {r.vec_id: r.n_links for r in found.collect()} == counts


def test_tight_groups_that_link_are_one_group(spark):
    rng = np.random.default_rng(6)
    centres = np.eye(16)[0], np.array([0.988, (1 - 0.988**2) ** 0.5, *[0] * 14])
    vectors = np.vstack([c + 0.002 * rng.standard_normal((10, 16)) for c in centres])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = vector_groups.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {(r.n_links, r.component_id, r.kept) for r in found.collect()} == {(19, 0, True), (19, 0, False)}


def test_large_group_does_not_hide_missed_small_ones(spark):
    rng = np.random.default_rng(7)
    large = np.eye(32)[0] + 0.001 * rng.standard_normal((300, 32))
    pairs = np.repeat(rng.standard_normal((5, 32)), 2, axis=0) + 0.001 * rng.standard_normal((10, 32))
    rows = [(i, v.tolist(), 1, 0 if i < 300 else i) for i, v in enumerate(np.vstack([large, pairs]))]
    members = spark.createDataFrame(rows, "id long, vector array<double>, label int, component long")
    assert vector_groups.recall(members, 0.98) < vector_groups.LEAST_RECALL
    assert vector_groups.recall(members.where("id < 300"), 0.98) == 1


def test_large_tight_group_is_counted_without_comparing_all(spark):
    rng = np.random.default_rng(8)
    tight = np.eye(16)[0] + 0.01 * rng.standard_normal((900, 16))
    aside = np.eye(16)[0] + 0.05 * rng.standard_normal((60, 16))
    vectors = np.vstack([tight, aside])
    rows = [(i, v.tolist(), 1 + i % 3, 0) for i, v in enumerate(vectors)]
    members = spark.createDataFrame(rows, "id long, vector array<double>, copies long, component long")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    np.fill_diagonal(linked, False)
    expected = dict(enumerate((linked @ (1 + np.arange(960) % 3)).tolist()))
    assert {r.id: r.links for r in vector_groups.count_links(members, 0.98, block_rows=100).collect()} == expected
    split = vector_groups.split_cores(members.where("id < 900"), 0.98, 100)
    assert split.where("core").count() == 900


def test_full_lists_go_on_outside_their_group(spark):
    """Ten groups in a row, each linked with the next by its outermost vectors alone."""
    rng = np.random.default_rng(9)
    angles = np.concatenate([0.25 * k + np.append(0.001 * rng.standard_normal(40), 0.08) for k in range(10)])
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = vector_groups.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    linked = vectors @ vectors.T >= 0.98
    assert {r.vec_id: r.n_links for r in found.collect()} == dict(enumerate((linked.sum(axis=1) - 1).tolist()))
    assert {r.component_id for r in found.collect()} == {0}


@pytest.fixture(scope="module")
def irregular(spark):
    """Nulls in every column, repeated rows, an empty and a long text, and extra columns named like results."""
    words = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, words, "en", "a", 5), (1, words, "en", "a", 5), (2, None, None, None, None), (3, "", "de", "b", 0), (None, "x y", "en", "a", 3)]
    rows += [(4, " ".join(f"v{i}" for i in range(90)), None, "b", 1)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumns({"size": F.lit("s"), "score": F.lit("t"), "count": F.lit(1), "key": F.lit(2), "kept": F.lit(3)})


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("labelled"))
    spark.createDataFrame([(1, 1, 0), (4, None, 0), (2, 0, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("rows", ["irregular", "none"])
@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_any_table(spark, irregular, labelled, stage, rows):
    docs = irregular if rows == "irregular" else irregular.limit(0)
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, labelled)
    assert (result.count() > 0) == (rows == "irregular")
    if stage != "packing":
        assert result.columns == docs.columns
        assert {tuple(r) for r in result.select("size", "score", "count", "key", "kept").collect()} <= {("s", "t", 1, 2, 3)}


def test_row_operators_take_irregular_tables(spark):
    """Nulls, repeated rows and a very long text, beside columns named like results and like steps on the way."""
    clashes = {c: F.lit("mine") for c in ["row", "folder", "license", "host", "rule", "key", "id", "links", "turns", "segments", "slot", "size"]}
    long = "code word\n" * 50_000
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x", long), ("a/x", long), ("a/y", None), (None, ""), ("b/z", "z")]
    found = license_scan.scan_licenses(spark.createDataFrame(files, "path string, text string").withColumns(clashes)).collect()
    assert sorted((r.path or "", r.license, r.folder) for r in found if r.license) == [(p, "MIT", "mine") for p in ("a/LICENSE", "a/x", "a/x", "a/y")]
    assert len(found) == len(files)

    pages = spark.createDataFrame([(1, "http://bad.com/" + "x" * 100_000), (1, None), (None, ""), (2, "a://b"), (2, "a://b")], "page_id int, url string")
    judged = url_filters.judge_urls(pages.withColumns(clashes), [], [], spark.createDataFrame([("bad.com",), (None,)], "domain string")).collect()
    assert sorted((r.host, r.verdict, r.links) for r in judged) == [("", "allow", "mine")] * 2 + [("b", "allow", "mine")] * 2 + [("bad.com", "block", "mine")]

    turns = spark.createDataFrame([(None, None, None, None), (1, 0, "user", long), (1, 0, "user", long), (1, None, "assistant", "")], "conv_id int, turn int, role string, text string")
    read = chat_format.format_conversations(turns.withColumns(clashes)).select("conv_id", chat_format.read_turns(F.col("formatted")).alias("t"))
    assert {r.conv_id: [tuple(t) for t in r.t] for r in read.collect()} == {None: [("", "")], 1: [("assistant", ""), ("user", long), ("user", long)]}

    rows = spark.createDataFrame([(None, None), (1, 5), (1, 5), (2, None)], "doc int, a int").withColumns(clashes)
    shards = sharding.assign_shards(rows, [F.col("a"), F.col("doc")], "doc", 2).collect()
    assert sorted((r.shard, r.slot) for r in shards) == [(0, 0), (0, 1), (1, 0), (1, 1)] and {r.row for r in shards} == {"mine"}

    vectors = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (3, [1.0, 0.01], 1), (4, [1.0], 1), (5, [], 1), (None, None, None)]
    groups = vector_groups.near_duplicate_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int").withColumns(clashes))
    assert sorted((r.vec_id or 0, r.n_links) for r in groups.collect()) == [(0, 0), (0, 3), (1, 3), (1, 3), (3, 3), (4, 0), (5, 0)]


def test_row_operators_take_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id int, url string")
    assert url_filters.judge_urls(pages, [], [], spark.createDataFrame([], "domain string")).count() == 0
    turns = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert chat_format.format_conversations(turns).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_groups.near_duplicate_vectors(vectors).count() == 0
    assert license_scan.scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0
