"""Document operators on small tables made up here, against plain Python versions of the same rules."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxoffice.llm import license_scan, line_rules, mixing, packing, quality_classifier, sharding, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], DOCS)


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


def repeated_by_hand(text, window=3):
    words = text.split()
    seen = Counter(tuple(words[i : i + window]) for i in range(len(words) - window + 1))
    inside = {i + k for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for k in range(window)}
    return len(inside)


def test_repeated_words(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(list("abc"), n)) for n in range(14)] + ["a a a a a", "a b c", "a b c a b c x a b c"]
    found = line_rules.judge_documents(documents(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.n_repeat_words for r in found} == {i: repeated_by_hand(t) for i, t in enumerate(texts)}


def test_boilerplate_pages_go_and_copies_stay(spark):
    menu = "\n".join(prose(900 + i, 12) for i in range(5))
    pages = [(i, menu + "\n" + prose(i, 4), "host") for i in range(40)]
    articles = [(100 + i, menu + "\n" + "\n".join(prose(1000 + 20 * i + k, 20) for k in range(20)), "host") for i in range(40)]
    copies = [(200 + i, "\n".join(prose(5000 + k, 20) for k in range(5)), "host") for i in range(60)]
    near = [(300 + i, "\n".join(prose(7000 + k, 20) for k in range(12)) + f"\n{prose(i, 3)}", "host") for i in range(60)]
    kept = line_rules.keep_good_documents(documents(spark, pages + articles + copies + near))
    assert {r.doc_id for r in kept.collect()} == {i for i, _, _ in articles + copies + near}


def judged_by_hand(pages, max_documents=20, least=0.3):
    """Lines of different documents counted by host, and what they leave of each page."""
    holders = defaultdict(set)
    for _, text, host in pages:
        for line in text.split("\n"):
            holders[host, line].add(text)
    kept = {}
    for i, text, host in pages:
        lines = text.split("\n")
        own = sum(len(x) for x in lines if len(holders[host, x]) <= max_documents)
        kept[i] = len(text.split()) >= 50 and own / sum(map(len, lines)) >= least
    return kept


def test_verdicts_equal_a_plain_count(spark):
    menu = [prose(900 + i, 16) for i in range(6)]
    thin = [(i, "\n".join(menu) + "\n" + prose(i, 6), "host") for i in range(200)]  # 94% menu, and no other pages
    mixed = [(1000 + i, "\n".join(menu[: i % 7] + [prose(2000 + i, 10 + i % 60)]), "b") for i in range(120)]
    copies = [(2000 + i, prose(5000, 80), "b") for i in range(60)]
    few = [(3000 + i, "\n".join(menu) + "\n" + prose(i, 6), None if i % 2 else "c") for i in range(40)]
    pages = thin + mixed + copies + few
    found = line_rules.judge_documents(documents(spark, pages).withColumn("line", F.lit("mine"))).collect()
    expected = judged_by_hand(pages)
    assert {r.doc_id: r.kept for r in found} == expected
    assert not any(expected[i] for i, _, _ in thin) and all(expected[i] for i, _, _ in copies + few)


def test_thin_pages_go_without_help_of_others(spark):
    menu = "\n".join(prose(900 + i, 12) for i in range(5))
    pages = [(i, menu + "\n" + prose(i, 15), "host") for i in range(60)]
    edited = [[prose(3000 + k, 20) for k in range(6)] for _ in range(60)]
    for i, lines in enumerate(edited):
        lines[i % 6] += " " + prose(i, 1)
    copies = [(100 + i, "\n".join(lines), "host") for i, lines in enumerate(edited)]
    kept = line_rules.keep_good_documents(documents(spark, pages + copies))
    assert {r.doc_id for r in kept.collect()} == {i for i, _, _ in copies}


def test_kept_documents_lose_frequent_lines_only(spark):
    own = {i: prose(i, 40) + "\n\n" + prose(100 + i, 40) for i in range(30)}
    pages = [(i, f"Menu {i}\n{text}\n  menu 7", "host") for i, text in own.items()] + [(50, "Menu 1\n" + own[1], "other")]
    kept = line_rules.keep_good_documents(documents(spark, pages), length="n_chars").collect()
    expected = {i: (f"Menu {i}\n" if i > 9 else "") + text for i, text in own.items()} | {50: "Menu 1\n" + own[1]}
    assert {r.doc_id: r.text for r in kept} == expected and all(r.n_chars == len(r.text) for r in kept)


def test_mix_meets_targets(spark):
    rows = [(i, prose(i, 1 + i % 40), ["a", "b", "c", None][min(3, i % 20)]) for i in range(700)]
    drawn = mixing.draw(documents(spark, rows))
    plan = mixing.plan_mix(drawn, mixing.cycle_weights(drawn, (5.0, 2.0, 1.0)))
    used = mixing.count_uses(drawn, plan).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in used:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.uses
        target[r.source] = r.target
        assert 0 <= r.uses <= 3
    assert target["a"] == 3 * sizes["a"]  # at its limit
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= 20 for s in sizes)
    assert mixing.mix(documents(spark, rows), (5.0, 2.0, 1.0)).count() == sum(r.uses for r in used)


def test_hilbert_curve_steps_to_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    along = grid[np.argsort(sharding.hilbert_index(grid, 3))]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_gapless(spark, tmp_path):
    rows = spark.range(1003).select("id", (F.col("id") % 7).alias("a"), F.when(F.col("id") % 5 > 0, F.col("id")).alias("b"))
    sharded = sharding.assign_shards(rows, [F.col("a"), F.col("b")], "id", 24)
    slots = defaultdict(list)
    for r in sharded.collect():
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(24)) and {len(x) for x in slots.values()} == {41, 42}
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    sharding.write_shards(sharded, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 1003


def test_fingerprint_bits():
    hashes = simhash.shingle_hashes("One two\tTHREE four five\nsix")
    assert len(hashes) == 3 and len(simhash.shingle_hashes("a b")) == 1 and simhash.fingerprint(simhash.shingle_hashes(None)) == 0
    bits = [sum(int(h) >> b & 1 for h in hashes) * 2 > 3 for b in range(64)]
    assert simhash.fingerprint(hashes) == sum(1 << b for b, on in enumerate(bits) if on)


def test_trie_join_finds_every_close_pair(spark):
    rng = np.random.default_rng(2)
    codes = [int(x) for x in rng.integers(0, 2**63, 60)]
    for code in codes[:40]:
        codes += [code ^ sum(1 << int(b) for b in rng.choice(64, n, replace=False)) for n in (1, 3, 4, 5)]
    codes = list(dict.fromkeys(codes))
    root = np.arange(len(codes))
    close = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 4]
    simhash.merge(root, *np.array(close).T)
    rows = [(i, int(np.uint64(c).astype(np.int64))) for i, c in enumerate(codes)]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "id long, code long"))
    found = np.arange(len(codes))
    simhash.merge(found, *np.array([tuple(x) for x in links.collect()]).T)
    assert (found == root).all()


def test_one_document_of_each_group_stays(spark):
    text = prose(1, 300)
    rows = [(5, text, "s"), (3, text, "s"), (3, text, "s"), (9, text + " end", "s"), (4, prose(2, 80), "s"), (7, None, "s"), (8, "", "s")]
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(documents(spark, rows)).collect()) == [3, 4, 7]


def test_texts_that_share_an_id_stay(spark):
    texts = {(1, "a"): prose(1, 90), (5, "b"): prose(2, 90), (5, "c"): prose(3, 90), (5, "d"): prose(4, 90)}
    rows = [(i, t, name) for (i, name), t in texts.items()]
    rows += [(9, texts[5, "b"], "copy"), (5, texts[1, "a"], "copy"), (5, texts[5, "c"], "c"), (None, texts[1, "a"], "no id")]
    kept = simhash.drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.source) for r in kept) == [(0, "no id"), (1, "a"), (5, "b"), (5, "c"), (5, "d")]


def test_packing_respects_every_limit():
    rng = np.random.default_rng(0)
    needs = np.column_stack([rng.integers(1, 60, 500), np.ones(500, int), rng.integers(0, 30, 500)])
    limits = np.array([100, 5, 40])
    into, n = packing.fill(needs, limits)
    totals = np.stack([needs[into == k].sum(axis=0) for k in range(n)])
    assert (totals <= limits).all() and (totals.max(axis=1) > 0).all()


def test_packed_pieces_hold_all_ids(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["The cat's 12 hats, don't!", "", None, prose(3, 3000), "Ünïcode » <|endoftext|> \x1c x.", "a"]
    packed = packing.pack_documents(documents(spark, [(i, t, "s") for i, t in enumerate(texts)]), path).toPandas()
    plain = tokenizers.Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        for piece in packed[packed.doc_id == i].itertuples():
            part = ids[piece.start : piece.start + piece.length]
            assert piece.doc_tokens == len(ids) and piece.ids_crc32 == zlib.crc32(part.tobytes())
        assert packed[packed.doc_id == i].length.sum() == len(ids)
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist() and sequence.length.sum() <= 4096


def test_classifier_on_held_out_documents(spark):
    good = [(i, prose(i, 80).capitalize() + ".", "s") for i in range(200)]
    bad = [(200 + i, prose(i, 80).upper().replace(" ", "### "), "s") for i in range(100)]
    docs = documents(spark, good + bad)
    labels = docs.select("doc_id", (F.col("doc_id") < 200).cast("int").alias("quality"))
    model = quality_classifier.train(docs, labels)
    again = quality_classifier.train(docs.unionByName(docs), labels)  # repeated rows change nothing
    assert np.array_equal(model.leaf, again.leaf) and np.array_equal(model.bound, again.bound)
    scored = docs.where(quality_classifier.held_out(F.col("doc_id"))).select(
        "doc_id", quality_classifier.quality_score(F.col("text"), model).alias("score")
    )
    rows = scored.collect()
    assert len(rows) > 30 and all((r.score >= 0.3) == (r.doc_id < 200) for r in rows)


def test_licenses_by_notice_and_by_folder(spark):
    files = spark.createDataFrame(
        [
            ("a/LICENSE", "Released under the MIT License."),
            ("a/b/x.py", "# Licensed under the Apache License, Version 2.0.\ncode"),
            ("a/b/y.py", "code"),
            ("a/c/LICENSE.txt", "This work is licensed under the GNU General Public License, version 3."),
            ("a/c/d/e/z.py", None),
            ("ab/w.py", "a note on how a license is chosen by those who write programs"),
            (None, "code"),
        ],
        "path string, text string",
    )
    found = {r.path: r.license for r in license_scan.scan_licenses(files).collect()}
    expected = ["MIT", "Apache-2.0", "MIT", "GPL-3.0", "GPL-3.0", None, None]
    assert found == dict(zip([r.path for r in files.collect()], expected, strict=True))


def test_usual_wordings_of_licenses(spark):
    mit, bsd2, bsd3 = (license_scan.FILE_TEXTS[name][0] for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause"))
    gnu = "it under the terms of the GNU {} as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."
    texts = [
        # Made-up files around the licences' own wording.
        ("1/LICENSE", "Copyright (c) 2024 Jane Roe\n\n" + mit[:460], "MIT"),
        ("2/LICENSE", "Copyright 2024 Acme Inc.\n\n" + mit, "MIT"),
        ("3/COPYING", "Copyright (c) 2021, Jane Roe\n" + bsd2, "BSD-2-Clause"),
        ("4/LICENSE.md", "Copyright (c) 2021, Jane Roe\n" + bsd3, "BSD-3-Clause"),
        ("5/a.py", "# GNU General Public License, version 2\nimport os", "GPL-2.0"),
        ("6/a.py", "// SPDX-License-Identifier: MIT\nint x;", "MIT"),
        ("7/a.py", "# SPDX-License-Identifier: Zlib", "Zlib"),
        ("8/a.py", "# Licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        ("9/a.py", "# This program is free software: you can redistribute it and/or modify\n# " + gnu.format("General Public License"), "GPL-3.0"),
        ("10/a.py", "# This program is free software: you can redistribute it and/or modify\n# " + gnu.format("Affero General Public License"), "AGPL-3.0"),
        ("11/a.py", "Copyright 2024 Acme Inc. Licensed under the Apache License, Version 2.0. See the notes of the authors.", "Apache-2.0"),
        ("12/a.py", "The license of a driver is granted by the public office.", None),
    ]
    plain = [(f"p/{i}", "Copyright of the notes and the code by authors in 2024. " + prose(i, 20), None) for i in range(40)]
    files = spark.createDataFrame([(p, t) for p, t, _ in texts + plain], "path string, text string")
    assert {r.path: r.license for r in license_scan.scan_licenses(files).collect()} == {p: name for p, _, name in texts + plain}
