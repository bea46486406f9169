"""Corpus operators on small rows, with nulls, empty and repeated texts, no rows at all, and clashing column names."""

import hashlib
import time
import zlib

import numpy as np
import pytest

from bazaarlens.llm import (components, decontaminate, hosts, language_model, mixing, near_duplicates, neighbours, repeats, surrogates,
                            templates, toxicity)
from bazaarlens.llm.suffix_array import new_starts, suffix_array

DOCS = "doc_id long, text string, source string, SIZE int, n_hit string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "ab"[i % 2], 1, "x") for i, t in enumerate(texts)], DOCS)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_benchmark_passages_over_one_and_several_blocks(spark):
    item = "One two three four five six seven eight nine ten eleven"
    docs = documents(spark, [f"Before, {item.upper()}! after", "one two three", None, "", "short  ITEM here"])
    bench = spark.createDataFrame([(7, item), (8, "Short item"), (9, None), (10, "--")], "item_id long, text string")
    for size in (1 << 20, 8):
        found = decontaminate.find_passages(docs, bench, block_bytes=size)
        assert by_id(found, "n_words", "n_hit", "items") == {0: (13, 11, ["7"]), 1: (3, 0, []), 2: (0, 0, []), 3: (0, 0, []), 4: (3, 2, ["8"])}
        span = found.where("doc_id = 0").first()["hit_spans"][0]
        assert (span["start"], span["end"]) == (8, 8 + len(item))


def test_source_targets_pass_their_excess_on():
    assert mixing.source_targets([100, 100, 100], [5, 2, 1], 450, 2).tolist() == [200, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert mixing.source_targets([0, 10], [1, 1], 15, 2).tolist() == [0, 15]


def test_mix_meets_targets_and_agrees_on_reruns(spark):
    docs = documents(spark, ["w " * (1 + i % 40) for i in range(2000)] + [None, ""])
    mixed = mixing.mix_sources(docs)
    sums = {r[0]: (r[1], r[2]) for r in mixed.groupBy("source").agg({"taken": "sum", "target": "max"}).select("source", "sum(taken)", "max(target)").collect()}
    assert all(abs(taken - target) <= 40 for taken, target in sums.values())
    assert mixed.where("taken > 2 * size").count() == 0
    assert by_id(mixed, "taken") == by_id(mixing.mix_sources(docs.repartition(5)), "taken")


def test_page_rules_and_links(spark):
    pages = spark.createDataFrame([
        (0, "http://Good.net/en/1?x", '<a href="http://friend.io/">'), (1, "http://bad.com/", ""), (2, "http://friend.io", ""),
        (3, "https://fan.io/x", "<a href='//bad.com/'>"), (4, None, None), (5, "no scheme", "")], "page_id long, url string, html string")
    rules = [("net", "/", "block"), ("good.net", "/en/", "allow"), ("bad.com", "/", "block")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge_pages(pages, rules).collect()}
    assert got == {0: ("good.net", "/en/1", "good.net/en/", "allow"), 1: ("bad.com", "/", "bad.com/", "block"), 2: ("friend.io", "", None, "allow"),
                   3: ("fan.io", "/x", None, "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow")}


def test_distrust_passes_a_long_chain_and_spares_parent_domains(spark):
    chain = [(i, f"http://h{i}.io/", f'<a href="http://h{i + 1}.io/">') for i in range(20)]
    pages = spark.createDataFrame([*chain, (20, "http://h20.io/", ""), (21, "http://a.site.com/de/x", ""), (22, "http://b.site.com/", ""), (23, "http://site.com/", "")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in hosts.judge_pages(pages, [("h20.io", "/", "block"), ("site.com", "/de/", "block")]).collect()}
    assert [got[i] for i in range(24)] == ["block"] * 22 + ["allow"] * 2


def test_unsettled_work_is_an_error(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    with pytest.raises(RuntimeError):
        components.connected_components(links, rounds=1)
    assert {r["component"] for r in components.connected_components(links).collect()} == {0}
    sizes = spark.createDataFrame([(0, 3, 5), (0, 40, 5)], "source_no int, size long, n long")
    with pytest.raises(RuntimeError):
        mixing.balance(sizes, np.array([215.0]), np.array([10.0]), np.array([300.0]), 2, steps=1)


def test_rows_without_an_id_count(spark):
    passage = "".join(chr(97 + (i * i + i // 7) % 26) for i in range(70))
    rows = spark.createDataFrame([(1, passage), (None, passage), (None, None)], "doc_id long, text string")
    got = {(r.doc_id, r.text and bytes(r.text), r.n_bytes, r.n_removed) for r in repeats.remove_repeats(rows).collect()}
    assert got == {(1, passage.encode(), 70, 0), (None, passage.encode(), 70, 0), (None, None, 0, 0)}
    found = decontaminate.find_passages(documents(spark, ["a short item"]), spark.createDataFrame([(None, "short item")], "item_id long, text string"))
    assert by_id(found, "n_hit", "items") == {0: (2, [])}


def test_surrogates_keep_kind_and_identity(spark):
    # invented persons and numbers
    docs = documents(spark, ["Mr. John Smith, a.b@corp.org, 4111111111111111", "Mr. Smith at a.b@corp.org or +1 (212) 555-0101", None, "", "no data 12"])
    out = by_id(surrogates.replace_entities(docs, "key"), "text", "n_entities")
    assert (out[2], out[3], out[4]) == ((None, 0), ("", 0), ("no data 12", 0))
    first, second = out[0][0], out[1][0]
    assert (out[0][1], out[1][1]) == (3, 3) and "Smith" not in first + second and "corp" not in first + second
    name, mail, card = first.split(", ")
    assert second.startswith(f"Mr. {name.split()[-1]} at {mail} or +1 (")
    digits = [int(d) for d in card[::-1]]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_names_are_replaced_whole_and_long_runs_take_no_time(spark):
    # invented persons
    people = ["Mr. John Ronald Smith", "Mr. J. Smith", "MR. JOHN SMITH", "Dr. John Smith", "Mr. John Smith", "Mr. John Peter Smith"]
    run = "x" * 1_000_000
    texts = [f"Then {p} left. Smoke" for p in people] + [run, f"{run}.a@b", "write to .john.@corp.org, or JOHN.@corp.org"]
    begin = time.monotonic()
    out = by_id(surrogates.replace_entities(documents(spark, texts), "key"), "text")
    assert time.monotonic() - begin < 120
    for i, person in enumerate(people):
        assert out[i].startswith(f"Then {person.split()[0]} ") and out[i].endswith(" left. Smoke")
        assert not {"smith", "john", "ronald", "peter", "j."} & set(out[i].lower().split())
    families = {out[i].removesuffix(" left. Smoke").split()[-1].lower() for i in range(len(people))}
    assert len(families) == 1 and out[2].split()[2].isupper() and out[2].lower() == out[4].lower()
    assert len({out[i].lower() for i in (0, 1, 3, 4, 5)}) == 5
    assert out[6] == run and "corp" not in out[8].lower()


def test_people_of_one_surname_stay_a_family(spark):
    # invented persons
    people = [f"Mr. {a}{b} Smith" for a in ("Al", "Ber", "Con", "Dor", "Ed", "Fre") for b in ("an", "bert", "do", "fried", "mund", "ric", "win")]
    out = by_id(surrogates.replace_entities(documents(spark, [*people, "Mr. Smith", "Mrs. Smith", "Mrs. Alan Jones"]), "key"), "text")
    family = out[len(people)].split()[-1]
    assert {out[i].split()[-1] for i in range(len(people) + 2)} == {family} != {out[len(people) + 2].split()[-1]}
    assert len({out[i] for i in range(len(people))}) == len(people)


def test_recurring_lines_keep_their_first_document(spark):
    docs = documents(spark, [f"own words of {'abcdefghijkl'[i]}\nposted on day {i} by the editor" for i in range(12)] + [None, ""])
    out = by_id(templates.drop_recurring_lines(docs), "text", "n_dropped")
    assert out[0] == ("own words of a\nposted on day 0 by the editor", 0) and out[5] == ("own words of f", 1)
    assert out[12] == (None, 0) and out[13] == ("", 0)


def test_short_and_tabbed_lines_recur_too(spark):
    docs = documents(spark, [f"All rights reserved.\n\nown {i}\nname\tprice\tstock\tcolour\tsize  {i}\nSince 1999" for i in range(12)])
    out = by_id(templates.drop_recurring_lines(docs), "text", "n_dropped")
    assert out[0][1] == 0 and all(out[i] == (f"\nown {i}", 3) for i in range(1, 12))


def test_lines_in_just_enough_documents_recur(spark):
    # 4,096 hash buckets, as in a sketch of distinct values, hold 69 and 72 in one
    held = [*range(8), 69, 72]
    docs = documents(spark, ["all of this line recurs here" if i in held else "" for i in range(73)])
    out = by_id(templates.drop_recurring_lines(docs), "n_dropped")
    assert sorted(i for i in out if out[i]) == held[1:]


def test_short_and_long_lines_are_read_together(spark, monkeypatch):
    plans = []

    def stage(df, session, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return kept(df, session, name)

    kept = templates.stage
    monkeypatch.setattr(templates, "stage", stage)
    docs = documents(spark, [f"same line\none two three four five {i}\nown {'x' * i}" for i in range(12)])
    out = by_id(templates.drop_recurring_lines(docs), "n_dropped")
    assert out == {i: 2 if i else 0 for i in range(12)}
    assert sum("posexplode(split(" in plan for plan in plans) == 2  # once to find leaves, once to keep their lines


def test_dropped_lines_are_not_broadcast(spark):
    out = templates.drop_recurring_lines(documents(spark, [f"all of this line recurs here\nown {i}" for i in range(12)]))
    assert sorted(r["n_dropped"] for r in out.collect()) == [0] + [1] * 11
    joins = [line for line in out._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftOuter" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_near_duplicates_match_brute_force(spark):
    draw = np.random.default_rng(3)
    base = [" ".join(f"w{x}" for x in draw.integers(0, 500, 80)) for _ in range(6)]
    docs = documents(spark, [*base, *[b + " tail" for b in base], base[0], "a b", "A, b!", None, ""])
    got = by_id(near_duplicates.group_near_duplicates(docs), "class_id", "n_copies", "n_links")
    assert got[0] == (0, 2, 1) and got[12] == (0, 2, 1) and got[7] == (1, 1, 1)
    assert got[13] == got[14] == (13, 2, 0) and got[15] == (15, 1, 0) and got[16] == (16, 1, 0)


def test_blocks_find_the_pairs_of_the_whole():
    draw = np.random.default_rng(5)
    sets = [np.unique(draw.integers(0, 12, 9)).astype(np.uint64) for _ in range(40)]
    want = {(i, j) for j in range(40) for i in range(j) if len(np.intersect1d(sets[i], sets[j])) >= 0.8 * len(np.union1d(sets[i], sets[j]))}
    assert set(zip(*map(np.ndarray.tolist, near_duplicates.similar_pairs(sets, None, 0.8)), strict=True)) == want
    across = near_duplicates.similar_pairs(sets[:15], sets[15:], 0.8)
    assert set(zip(*map(np.ndarray.tolist, across), strict=True)) == {(i, j) for i, j in want if i < 15 <= j}


def test_toxicity_on_held_out_texts(spark):
    # invented insults in invented prose
    draw = np.random.default_rng(1)
    prose = [" ".join(f"word{x}" for x in draw.integers(0, 90, 30)) + (" foolish clod" if i % 4 == 0 else "") for i in range(400)]
    docs = documents(spark, [*prose, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    scores = by_id(toxicity.score_texts(docs, toxicity.train(docs, labels)), "score")
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(400)) and scores[400] == scores[401] < 0.5
    empty = toxicity.train(docs.limit(0), labels.limit(0))
    assert empty.score([b"x", None]).tolist() == [0.5, 0.5]


def test_neighbours_are_exact_on_few_vectors(spark):
    draw = np.random.default_rng(2)
    rows = [(i, [float(x) for x in draw.normal(size=6)]) for i in range(60)]
    rows += [(60, rows[0][1]), (61, None), (62, [0.0] * 6), (63, [float("nan")] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect()
    x = np.array([r[1] for r in rows[:61]], np.float32).astype(float)
    for query in (0, 20, 40, 60):
        scores = x @ x[query]
        want = sorted((i for i in range(61) if i != query), key=lambda i: (-round(scores[i], 9), i))[:5]
        assert [r["vec_id"] for r in got if r["query_id"] == query] == want


def test_suffixes_sort_to_the_given_depth():
    draw = np.random.default_rng(4)
    for n in (1, 2, 7, 60, 200):
        text = draw.integers(97, 100, n).astype(np.uint8)
        order = suffix_array(text, 50)
        assert sorted(order) == list(range(n)) and [text.tobytes()[i:i + 50] for i in order] == sorted(text.tobytes()[i:i + 50] for i in order)


@pytest.mark.parametrize("width", [1, 3, 8, 9, 50])
def test_sorted_suffixes_are_told_apart_by_their_first_bytes(width):
    text = np.random.default_rng(5).integers(97, 99, 300).astype(np.uint8)
    text[100:200] = text[:100]
    order = suffix_array(text, width)
    order = order[order + width <= len(text)]
    starts = [text.tobytes()[i:i + width] for i in order]
    assert new_starts(text, order, width).tolist() == [i for i, s in enumerate(starts) if not i or s != starts[i - 1]]


def test_texts_are_not_shuffled_to_their_repeated_spans(spark):
    docs = spark.createDataFrame([(1, "a" * 80), (2, "b" + "a" * 80)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = repeats.remove_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == 1 and plan.count("Exchange") == 1


def test_repeated_passages(spark):
    passage = "".join(chr(97 + (i * i + i // 7) % 26) for i in range(70))
    docs = documents(spark, ["start " + passage, passage + " end", passage[:49], None, "", "start " + passage, "ä" * 60])
    got = by_id(repeats.remove_repeats(docs), "text", "n_bytes", "n_removed", "n_spans")
    assert got[1] == (b" end", 74, 70, 1) and got[2][2] == 0 and got[3] == (None, 0, 0, 0) and got[4] == (b"", 0, 0, 0)
    assert got[5] == (b"", 76, 76, 1) and got[6][1:3] == (120, 0)
    assert hashlib.sha256(got[0][0]).digest() == hashlib.sha256(("start " + passage).encode()).digest()


def test_sequences_are_exchanged_by_their_parts(spark, monkeypatch):
    plans, plain = [], language_model.stage
    monkeypatch.setattr(language_model, "stage", lambda df, session, name: plans.append((name, df._jdf.queryExecution().executedPlan().toString())) or plain(df, session, name))
    _, tree, *_ = language_model.grow_tree(spark.createDataFrame([("a b c d",)] * 30 + [("c b a",)] * 30, "text string").selectExpr("cast(text as binary) as text"))
    counted = [plan for name, plan in plans if name == "sequences"]
    assert len(counted) == 3 and all("hashpartitioning(context" in plan for plan in counted[1:]) and tree.count() > 0


def test_exchanged_hashes_compress():
    rng = np.random.default_rng(1)
    hashes, owner = rng.integers(0, 2**64, 50_000, dtype=np.uint64), rng.integers(0, 500, 50_000)
    rows = list(language_model._deal(hashes, owner, 16))
    assert sum(len(zlib.compress(bytes(r[c]), 1)) for r in rows for c in ("words", "runs", "docs", "times")) < 8.5 * len(hashes)
    assert np.array_equal(np.concatenate([language_model._hashes(r["words"]) for r in rows]), np.unique(hashes))


def test_language_model_base_and_gain(spark):
    docs = documents(spark, ["the same old line"] * 40 + [f"x{i} y{i}" for i in range(20)] + [None, "unseen the"])
    got = by_id(language_model.score_texts(docs.selectExpr("*", "doc_id < 60 as train"), "train"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
    total, distinct = 40 * 5 + 20 * 3, 4 + 40 + 1
    log = lambda c: np.log10((c + 0.5) / (total + 0.5 * (distinct + 1)))
    assert got[61][:3] == (3, 2, total) and got[61][3] == pytest.approx(log(0) + log(40) + log(60)) and got[60][3] == pytest.approx(log(60))
    assert got[0][4] > got[0][3]


def test_contexts_with_evidence_stay_in_a_large_corpus(spark):
    docs = documents(spark, ["new york city"] * 20 + [f"x{i} y{i} z{i}" for i in range(400)]).selectExpr("*", "true as train")
    rare, frequent = (by_id(language_model.score_texts(docs, "train", min_share=share), "base_score", "score") for share in (0.2, 1e-6))
    assert rare[0][1] > rare[0][0] + 2 and all(rare[i] == pytest.approx(frequent[i]) for i in frequent)


@pytest.mark.parametrize("apply", [
    templates.drop_recurring_lines, near_duplicates.group_near_duplicates, mixing.mix_sources, repeats.remove_repeats,
    lambda d: surrogates.replace_entities(d, "key"), lambda d: language_model.score_texts(d.selectExpr("*", "true as train"), "train")])
def test_no_rows(spark, apply):
    assert apply(documents(spark, ["x"]).limit(0)).count() == 0
