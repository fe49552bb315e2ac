"""The corpus operators on small invented tables, against brute force where results are exact."""

import contextlib
import io
import itertools
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicklens.llm import (decontaminate, graph, language, licenses, line_dedup, minhash, mixing, quality, rarity,
                           substrings, tokens, toxicity)
from clicklens.llm.stored import possibly_among, stored

# Columns named like ones that operators use themselves.
SCHEMA = ("doc_id long, text string, source string, id long, n long, key string, places string, copies int, copy int, "
          "cut string, name string, members string")


def table(spark, texts, sources=("a", "b", None)):
    return spark.createDataFrame([(i, t, sources[i % len(sources)] if i is not None else None, 1, 2, "k", "p", 3, 4, "c",
                                   "n", "m") for i, t in texts], SCHEMA)


def invented(seed, n_words, vocabulary=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


@pytest.fixture(scope="module")
def texts():
    """Random words, with copies, near copies, an empty and a null text, a long text and a null id."""
    base = [" ".join(invented(s, 60)) for s in range(12)]
    near = [" ".join(b.split()[:-2] + ["x", "y"]) for b in base[:4]]
    far = " ".join(invented(0, 60)[:30] + invented(99, 30))
    return list(enumerate(base + near + [base[0]] * 6 + [far, "", None, "two words", "two words", "  \n\t",
                                                         " ".join(invented(5, 9000))])) + [(None, base[1])]


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = {i: shingle_set(t) for i, t in texts if i is not None}
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(table(spark, texts)).collect()}
    assert found.pop(None)[1] is None
    assert found == {i: (len(sets[i]), component[i]) for i in sets}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 130)}


def test_similar_later_lines_go(spark):
    line, other = " ".join(invented(1, 24)), " ".join(invented(2, 24))
    near = line + " more"
    rows = [(0, f"{line}\n\n{other}"), (1, f"{near}\nkept line of text here"), (2, line), (3, ""), (4, None),
            (5, f"short\nshort\n{other.upper()}"), (6, "\n \n")]
    docs = table(spark, rows)
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert kept == {0: rows[0][1], 1: "kept line of text here", 3: "", 4: None, 5: "short", 6: "\n \n"}
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns


def test_texts_without_an_own_id_lose_only_their_own_repeated_lines(spark):
    a, b, c, d, e = (" ".join(invented(s, 20)) for s in range(60, 65))
    rows = [(0, a), (None, f"{a}\n{b}"), (None, f"{c}\n{a}"), (5, f"{a}\n{d}"), (5, f"{e}\n{a}")]
    kept = sorted((r.doc_id or -1, r.text) for r in line_dedup.drop_repeated_lines(table(spark, rows)).collect())
    texts = [text for _, text in kept]
    assert sum(text.split("\n").count(a) for text in texts) == 1
    assert all(sum(line in text.split("\n") for text in texts) == 1 for line in (b, c, d, e))


def test_line_pairs_match_all_pairs(spark):
    rng = random.Random(3)
    lines = [invented(s, rng.randrange(5, 30)) for s in range(20)]
    for words in lines[:15]:
        changed = list(words)
        changed[rng.choice([0, len(words) - 1])] = "new"
        lines.append(changed + ["end"] * rng.randrange(2))
    # A line that drifts away from its first version, so that only later ones resemble each other.
    drift = invented(50, 40)
    lines += [drift[k:] + invented(51, k) for k in range(0, 40, 3)]
    docs = [(i, " ".join(w)) for i, w in enumerate(lines)]
    sets = [shingle_set(t) for _, t in docs]
    expected = {i for i in range(len(docs)) if any(len(sets[i] & sets[j]) >= 0.75 * len(sets[i] | sets[j]) for j in range(i))}
    assert {r.doc_id for r in line_dedup.repeated_lines(table(spark, docs)).filter("repeated").collect()} == expected


def test_repeated_strings_match_a_byte_search(spark, texts):
    rows = [(i, t) for i, t in texts if i is not None] + [(90, "é" * 350), (91, "ab" * 99), (92, "x" * 200)]
    data = {i: (t or "").encode() for i, t in rows}
    seen = {}
    for b in data.values():
        for i in range(len(b) - 199):
            seen[b[i:i + 200]] = seen.get(b[i:i + 200], 0) + 1
    for r in substrings.remove_repeated_strings(table(spark, rows)).collect():
        b = data[r.doc_id]
        gone = {p for i in range(len(b) - 199) if seen[b[i:i + 200]] > 1 for p in range(i, i + 200)}
        assert bytes(r.cut.kept) == bytes(x for p, x in enumerate(b) if p not in gone)
        assert (r.cut.n_removed, r.cut.n_spans) == (len(gone), sum(p - 1 not in gone for p in gone))


def test_strings_are_named_once_per_pass(spark):
    out, schema = io.StringIO(), "key long, place int, name long"
    named = spark.createDataFrame([(1, 2, 3)], schema).mapInPandas(lambda batches: batches, schema)
    with contextlib.redirect_stdout(out):
        substrings._repeated_places(named).explain("formatted")
    assert len(re.findall(r"^\(\d+\) MapInPandas", out.getvalue(), re.M)) == 1


def test_stored_rows_leave_no_shuffle_behind(spark):
    def files():
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {name for name in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}

    before = files()
    assert stored(spark.range(1000).repartition("id")).count() == 1000
    # The count's own shuffle has one file for its few rows per task; the stored rows had the larger ones.
    end = time.monotonic() + 20
    while sum(os.path.getsize(f) for f in files() - before if os.path.exists(f)) > 2000 and time.monotonic() < end:
        time.sleep(0.2)
    assert sum(os.path.getsize(f) for f in files() - before if os.path.exists(f)) <= 2000


def test_every_distance_has_a_sampled_pair():
    places = {int(x) for x in substrings.COVER}
    assert {(a - b) % substrings.CYCLE for a in places for b in places} == set(range(substrings.CYCLE))


def test_token_counts_equal_the_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = texts + [(50, "aaaa" * 999), (51, "It's ΌΣΟΣ 123 a<|endoftext|>B <|ENDOFTEXT|> 🙂🙂 日本語\u0085x")]
    library = Tokenizer.from_file(path)
    for r in tokens.count_tokens(table(spark, rows), path).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)


def test_licence_phrases_and_statements(spark):
    rows = [(0, "Released under the MIT\nLicense. mit license!"), (1, "apache-license"), (2, None), (3, ""),
            (4, "x licensed under the new cc by nc 4.0"), (5, "mit licenses, general public")]
    found = {}
    for r in licenses.find_licenses(table(spark, rows)).collect():
        found.setdefault(r.doc_id, set()).add((r.label, r.exact, r.start))
    assert found == {0: {("mit", True, 3), ("mit", True, 5), ("mit", False, 0)}, 1: {("apache", True, 0)}} | (
        {4: found[4]} if 4 in found else {})


def test_quality_counts(spark, texts):
    words = invented(7, 30)
    rows = texts + [(60, " ".join(words[:10] * 3)), (61, "a # b\na # b\n\n\nc")]
    labels = spark.createDataFrame([(i, 1) for i in range(12)], "doc_id long, quality int")
    found = {r.doc_id: r.quality for r in quality.apply_quality_rules(table(spark, rows), labels).collect()}
    assert (found[60].n_words, found[60].n_repeat_words, found[60].base_failed) == (30, 30, True)
    assert (found[61].n_symbols, found[61].n_dup_lines, found[61].word_chars, found[61].n_words) == (2, 1, 7, 7)
    assert found[3].kept and not found[23].kept and found[24].n_words == 0


def test_mix_meets_its_targets_and_reruns_agree(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60))) for i in range(900)] + [(900, None), (901, "")]
    docs = table(spark, rows, sources=("a", "a", "a", "b", None))
    first, again = (sorted(mixing.mix_sources(docs).collect(), key=lambda r: r.doc_id) for _ in range(2))
    assert first == again
    for source in ("a", "b", None):
        own = [r for r in first if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 60 and max(r.copies for r in own) <= 3
    mixed = mixing.mixed_corpus(docs)
    assert mixed.count() == sum(r.copies for r in first)


def test_a_long_document_does_not_move_its_source_off_target(spark):
    rows = [(i, " ".join(["w"] * n)) for i, n in enumerate([3000] + [5] * 400 + [3, 7, 11] * 150)]
    mixed = mixing.mix_sources(table(spark, rows, sources=("a",)).unionByName(table(spark, [(9000 + i, "w " * 40) for i in range(300)],
                                                                                 sources=("b",)))).collect()
    for source in ("a", "b"):
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 20
    for fraction in np.linspace(0.01, 0.99, 25):
        open_first = np.append(fraction, np.tile([0.0, 1.0], 500))
        sizes = np.append(3000, np.arange(1000) % 12)
        assert abs((mixing.close_last(open_first, sizes) - open_first) @ sizes) <= 1


def test_the_closest_subset():
    rng = random.Random(3)
    for _ in range(300):
        sizes, wanted = [rng.randrange(1, 30) for _ in range(rng.randrange(9))], rng.randrange(90)
        sums = [sum(c) for n in range(len(sizes) + 1) for c in itertools.combinations(sizes, n)]
        found = mixing.closest_subset(sizes, wanted)
        assert abs(sum(sizes[i] for i in found) - wanted) == min(abs(s - wanted) for s in sums) and len(set(found)) == len(found)


def test_targets_stop_at_three_times_a_source():
    assert mixing.source_targets([("a", 10), ("b", 100), (None, 90)]) == {"a": 30.0, "b": pytest.approx(340 / 3), None: pytest.approx(170 / 3)}


def test_pivot_keeps_the_total():
    rng = np.random.default_rng(5)
    fractions, sizes = rng.random(500), rng.integers(1, 50, 500)
    out = mixing.pivot(fractions, sizes, rng.random(500))
    assert ((out > 0) & (out < 1)).sum() <= 1 and abs((out - fractions) @ sizes) < 1e-6


def test_benchmark_items_are_found_inside_documents(spark):
    item = invented(1, 30)
    changed = item[:28] + ["other"] + item[29:]
    rows = [(0, " ".join(invented(2, 50) + item + invented(3, 50))), (1, " ".join(changed).upper()),
            (2, " ".join(item[:12])), (3, None), (4, ""), (5, " ".join(invented(4, 200)))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (7, " ".join(item))], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start) for r in decontaminate.find_leaks(table(spark, rows), benchmark).collect()}
    assert found == {(0, 7, 50), (1, 7, 0)}


def similar_windows(text, item):
    """Whether some window of the item's length is similar, by comparing every one."""
    def counted(words):
        return Counter(zip(*[words[i:] for i in range(5)]))

    text, item, best = text.split(), item.split(), 0
    for start in range(5 - len(item), len(text) - 4):
        left, right = counted(text[max(start, 0):start + len(item)]), counted(item)
        best = max(best, (left & right).total() / (left | right).total())
    return best >= 0.75


def test_items_with_one_or_two_changed_words_are_found(spark):
    rng = random.Random(8)
    items, docs = [invented(100 + i, rng.randrange(15, 60)) for i in range(150)], []
    for i, item in enumerate(items):
        for n_changed in (1, 2):
            copy = list(item)
            for at in rng.sample(range(len(item)), n_changed):
                copy[at] = "changed"
            docs.append((2 * i + n_changed, " ".join(invented(300 + i, 20) + copy + invented(500 + i, 20))))
    expected = {(i, (i - 1) // 2) for i, text in docs if similar_windows(text, " ".join(items[(i - 1) // 2]))}
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table(spark, docs), benchmark).collect()}
    assert len(expected) > 60 and found == expected


def test_items_with_swapped_sentences_are_found(spark):
    first, second = invented(1, 26), invented(2, 24)
    rows = [(0, " ".join(invented(3, 40) + second + first + invented(4, 40))), (1, " ".join(second + first))]
    benchmark = spark.createDataFrame([(7, " ".join(first + second))], "item_id long, text string")
    found = {(r.doc_id, r.start, r.n_words) for r in decontaminate.find_leaks(table(spark, rows), benchmark).collect()}
    assert found == {(0, 40, 50), (1, 0, 50)}


def test_documents_with_a_null_id_are_searched(spark):
    item, clean = " ".join(invented(1, 30)), " ".join(invented(2, 60))
    docs = table(spark, [(None, f"start {item} end"), (None, clean), (None, None), (1, clean), (2, item)])
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(None, 7), (2, 7)}
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, clean), (None, None), (1, clean)}


def test_toxicity_on_held_out_text(spark):
    # Invented texts: a made-up insult marks the toxic ones.
    rng = random.Random(6)
    rows = [(i, " ".join(invented(i, 40) + (["grumblefop"] if i % 5 == 0 else []))) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400) if rng.random() < 0.7], "doc_id long, toxic int")
    docs = table(spark, rows + [(700, None), (701, "")])
    weights = toxicity.toxicity_model(docs.filter("doc_id < 400"), labels)
    scores = {r.doc_id: r.score for r in docs.filter("doc_id >= 400").select(
        "doc_id", toxicity.toxicity_score(docs.text, weights).alias("score")).collect()}
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(400, 600)) and scores[700] == scores[701] < 0.5
    # Labels of toxic texts alone do as well, given how much of the text is toxic.
    weights = toxicity.toxicity_model(docs.filter("doc_id < 400"), labels.filter("toxic = 1"),
                                      toxicity.ToxicityFit(prior_without_clean=0.2))
    held_out = docs.filter("doc_id >= 400").select("doc_id", toxicity.toxicity_score(docs.text, weights).alias("score"))
    assert {r.doc_id for r in held_out.filter("score >= 0.7").collect()} == set(range(400, 600, 5))
    none = toxicity.toxicity_model(docs, labels.limit(0))
    assert {r[0] for r in docs.select(toxicity.toxicity_score(docs.text, none)).collect()} == {0.0}


def test_languages_of_pages(spark):
    german = "der hund und die katze sind nicht mit dem mann auf der straße"
    pages = [(1, "https://a.example.de/x", f'<html lang="en"><p>{german}</p>'), (2, "https://b.example.org", "<p>the cat is on the mat</p>"),
             (3, None, None), (4, "https://a.example.de/y", "")]
    found = {r.page_id: r for r in language.identify_languages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {i: r.language for i, r in found.items() if i != 3} == {1: "de", 2: "en", 4: "de"}
    assert found[3].from_text is None and len(found) == 4


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [minhash.near_duplicates(docs), line_dedup.drop_repeated_lines(docs), mixing.mixed_corpus(docs),
               substrings.remove_repeated_strings(docs), licenses.find_licenses(docs), quality.apply_quality_rules(docs, labels),
               decontaminate.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")),
               docs.select(toxicity.toxicity_score(docs.text, toxicity.toxicity_model(docs, labels))),
               language.identify_languages(spark.createDataFrame([], "page_id long, url string, html string"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_changed_copies_of_one_line_need_few_pairs(spark, monkeypatch):
    rng, words, docs = random.Random(9), invented(70, 40), []
    for i in range(450):
        changed = list(words)
        for at in rng.sample(range(40), 2):
            changed[at] = f"x{i}"
        docs.append((i, " ".join(changed)))
    sets = [shingle_set(t) for _, t in docs]
    expected = {i for i in range(450) if any(len(sets[i] & sets[j]) >= 0.75 * len(sets[i] | sets[j]) for j in range(i))}
    compared, confirmed = [], line_dedup._confirmed
    monkeypatch.setattr(line_dedup, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirmed(pairs, *rest))
    assert {r.doc_id for r in line_dedup.repeated_lines(table(spark, docs)).filter("repeated").collect()} == expected
    assert sum(compared) < 3 * len(docs)


def test_rows_outside_the_keys_go_before_a_join(spark):
    rows = spark.range(20_000).select(F.struct(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit(1).alias("line")).alias("key"),
                                      F.lit("text").alias("text"))
    keys = rows.filter("key.doc_id is null or key.doc_id % 100 = 0").select("key")
    left = possibly_among(rows, keys, "key")
    assert left.columns == rows.columns and keys.subtract(left.select("key")).count() == 0
    assert keys.count() == 200 and left.count() < 300


def test_bitmaps_of_keys_are_converted_once_and_not_for_every_row(spark):
    rows = spark.range(200_000).select(F.col("id").alias("key"))
    keys = rows.filter("key % 4 = 0")
    left = possibly_among(rows, keys, "key")
    assert left.filter("key % 4 = 0").count() == keys.count() and left.count() < 1.02 * keys.count()
    per_row = [step for step in left._jdf.queryExecution().optimizedPlan().toString().split("\n") if "getbit" in step]
    assert per_row and not any("conv(" in step for step in per_row)


def test_lines_that_differ_in_white_space_or_case_only_are_repeated(spark):
    line = " ".join(invented(80, 12))
    docs = [(1, line), (2, "\t" + line.upper().replace(" ", " \t\x0b\f") + "\r\nfour words\tstand here"), (3, "Four\rwords stand here ")]
    found = {(r.doc_id, r.line): r.repeated for r in line_dedup.repeated_lines(table(spark, docs)).collect()}
    assert found == {(1, 0): False, (2, 0): True, (2, 1): False, (3, 0): True}


def test_lines_without_candidates_go_before_the_shuffle_of_texts(spark, monkeypatch):
    plans, keep = [], line_dedup.stored
    monkeypatch.setattr(line_dedup, "stored", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or keep(df))
    line = " ".join(invented(81, 12))
    docs = table(spark, [(1, line), (2, f"{line} more"), (3, " ".join(invented(82, 12)))])
    assert {r.doc_id for r in line_dedup.repeated_lines(docs).filter("repeated").collect()} == {2}
    filtered = [p for p in plans if "bitmap" in p and "content" in p]
    assert filtered and not any("LeftSemi" in p for p in filtered)


def test_rarity_orders_members_and_keeps_plans_short(spark):
    hashes = spark.range(2000).select(F.xxhash64("id").alias("member"))
    often = hashes.limit(1).crossJoin(spark.range(500)).select("member")
    levels = rarity.rarity_levels(hashes.union(often))
    ordered = hashes.agg(F.collect_list("member").alias("all"), F.first("member").alias("often")).select(
        rarity.rare_first(F.col("all"), levels).alias("ordered"), F.shiftrightunsigned("often", 64 - rarity.LEVEL_SHIFT).alias("often"))
    found = ordered.first()
    assert len(found.ordered) == 2000 and found.ordered[-1] & (1 << rarity.LEVEL_SHIFT) - 1 == found.often
    assert len(ordered._jdf.queryExecution().optimizedPlan().toString()) < 5 * rarity.RARITY_BUCKETS
