"""Document operators against brute-force versions over small tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash

from corpuslens.llm import gray_tree, language, licenses, line_templates, mixture, quality, simhash_dedup
from corpuslens.llm import text_fingerprints as prints
from corpuslens.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, codes, bits):
    label = dict.fromkeys(codes)
    for code in label:
        label[code] = min((i for i, c in zip(ids, codes) if c == code and i is not None), default=None)
    changed = True
    while changed:
        changed = False
        for a in label:
            near = [label[b] for b in label if (a ^ b).bit_count() <= bits and label[b] is not None]
            if near and label[a] != min(near):
                label[a], changed = min(near), True
    return label


def test_near_duplicates_match_brute_force(make_docs, odd_rows):
    got = Counter(map(tuple, simhash_dedup.near_duplicates(make_docs(odd_rows)).collect()))
    codes = [plain_fingerprint(r[1]) for r in odd_rows]
    group = smallest_reachable([r[0] for r in odd_rows], codes, 3)
    assert got == Counter((r[0], f"{c:016x}", group[c]) for r, c in zip(odd_rows, codes))


@pytest.mark.parametrize("spread, bits", [(14, 1), (62, 3)])
def test_tree_search_matches_brute_force(spark, spread, bits):
    """Crowded fingerprints, all within few bits of others, and scattered ones with planted neighbours."""
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 1 << spread, 1500)
    codes = np.unique(np.concatenate([codes, codes[:300] ^ (1 << rng.integers(0, spread, 300)), -codes[:50]]))
    frame = spark.createDataFrame([(int(c),) for c in codes], "fp long")
    roots = {r.node: r.root for r in connected_components(gray_tree.link_fingerprints(frame, bits, node_size=64)).collect()}
    unsigned = codes.view(np.uint64)
    near = np.bitwise_count(unsigned[:, None] ^ unsigned[None, :]) <= bits
    label = codes.copy()
    while True:
        lower = np.where(near, label[None, :], np.iinfo(np.int64).max).min(1)
        if (lower == label).all():
            break
        label = lower
    assert {int(c): roots.get(int(c), int(c)) for c in codes} == dict(zip(codes.tolist(), label.tolist()))


def test_tree_search_prunes_groups(spark):
    codes = np.random.default_rng(4).integers(-(1 << 63), 1 << 63, 20_000)
    levels = gray_tree.build_tree(spark.createDataFrame([(int(c),) for c in codes], "fp long"), node_size=16)
    nodes = levels[0].count()
    assert len(levels) == 4 and nodes == 1250
    # Runs of 16 among 20,000 random words share 9 to 10 bits; 3 or fewer of 9 differ in a quarter of all pairs.
    assert gray_tree.close_nodes(levels, 3).count() < nodes * (nodes + 1) / 2 / 3
    assert gray_tree.close_nodes(levels, 64).count() == nodes * (nodes + 1) / 2


def test_one_document_of_each_group_stays(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    groups = simhash_dedup.near_duplicates(docs).where("doc_id is not null").collect()
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {g.component_id for g in groups} | {None}


def test_repeated_ids_lose_no_other_text(make_docs):
    text = lambda word: " ".join(f"{word}{i}" for i in range(40))
    rows = [(1, text("a")), (2, text("a")), (2, text("b")), (2, text("b")), (None, text("a")), (None, text("c")), (None, text("c"))]
    kept = simhash_dedup.drop_near_duplicates(make_docs(rows)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, text("a")), (2, text("b")), (None, text("c"))])


def test_boilerplate_goes_and_copies_stay(make_docs):
    body = lambda i: "\n".join(f"line {'abcdefghij'[k]} of text {'xyzuvw'[i % 6]}{'klmnop'[i // 6]} alone" for k in range(5))
    rows = [(i, f"{body(i)}\nPosted on {i} May by user{i}@site", "en", "s") for i in range(30)]
    copied = "\n".join(f"a long copied sentence {w} that many hold" for w in ("one", "two", "three"))
    rows += [(100 + i, copied, "en", "s") for i in range(40)]
    rows += [(200, None), (201, ""), (None, "Posted on 7 May by me@x"), rows[0]]
    docs = make_docs(rows)
    out = line_templates.drop_recurring_lines(docs)
    assert out.columns == docs.columns
    got = Counter((r.doc_id, r.text, r.n_chars) for r in out.collect())
    want = [(i, body(i), len(body(i))) for i in [*range(30), 0]] + [(100 + i, copied, len(copied)) for i in range(40)]
    assert got == Counter([*want, (200, None, 0), (201, "", 0), (None, "", 0)])


@pytest.mark.parametrize("line", ["Posted in section {}", "Posted in the section {}", "Read more in our {} pages every single day"])
def test_short_lines_allow_one_variable_token(make_docs, line):
    names = [f"{a}{b}" for a in "klmno" for b in "xyz"]
    rows = [(i, f"{n} {n * 2} has a story\n{line.format(n)}") for i, n in enumerate(names)]
    out = line_templates.drop_recurring_lines(make_docs(rows)).collect()
    assert {r.text for r in out} == {f"{n} {n * 2} has a story" for n in names}


@pytest.mark.parametrize("copies", [1, 12])
def test_lines_that_always_occur_together_go(make_docs, copies):
    """One layout around many unlike texts, each published once or by many."""
    names = [f"{a}{b}" for a in "klmno" for b in "xyz"]
    body = lambda n: "\n".join(f"{n} {w} {n * 2} tells a story of its own" for w in ("first", "then", "last"))
    page = "News of the town\nHome and sports and weather\n{}\nAll rights reserved by the town"
    rows = [(100 * i + c, page.format(body(n))) for i, n in enumerate(names) for c in range(copies)]
    out = line_templates.drop_recurring_lines(make_docs(rows)).collect()
    assert Counter(r.text for r in out) == {body(n): copies for n in names}


def test_templates_allow_one_variable_part(make_docs):
    names = [f"{a}{b}" for a in "klmno" for b in "xyz"]
    line = "this page was last changed by the friendly editor {} at noon and nobody has complained since then"
    rows = [(i, f"unique text {n * 3}\n{line.format(n)}") for i, n in enumerate(names)]
    out = line_templates.drop_recurring_lines(make_docs(rows)).collect()
    assert {r.text for r in out} == {f"unique text {n * 3}" for n in names}


def plain_quality(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_measures_match_brute_force(make_docs, odd_rows):
    # repeated phrases, overlapping windows and symbols, made up for the test
    rows = odd_rows + [(300, "a b c a b c a b c d"), (301, "x x x x x"), (302, "same\nsame\n\nsame # $"), (303, "a b a b a b " * 20)]
    docs = make_docs(rows)
    got = quality.judge_documents(docs).collect()
    want = Counter((r[0], *plain_quality(r[1])) for r in rows)
    assert Counter(tuple(r)[:6] for r in got) == want
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(r.doc_id for r in got if r.kept)


def test_rule_order_never_changes_the_verdict(make_docs, odd_rows):
    docs = make_docs(odd_rows).where("text is not null")
    verdicts = [
        [r[0] for r in docs.select(quality._with_words(quality.cascade(order))).collect()]
        for order in (list(quality.RULES), list(quality.RULES)[::-1])
    ]
    assert verdicts[0] == verdicts[1]


def test_license_places_and_labels(make_docs):
    rows = [
        (1, "Released under the MIT License. See mit  license; CC-BY-SA 4.0"),
        (2, "GNU General\nPublic License, or gnu lesser general public license"),
        (3, "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software"),
        (4, "the license of mit and apache"),
        (5, None),
        (None, "Apache License"),
        (1, "Released under the MIT License. See mit  license; CC-BY-SA 4.0"),
    ]
    got = Counter(tuple(r)[:7] for r in licenses.scan_licenses(make_docs(rows)).collect())
    assert got == Counter(
        [
            (1, 13, 3, 3, 8, "cc-by,mit", "cc-by,cc-by-sa,mit"),
            (1, 13, 3, 3, 8, "cc-by,mit", "cc-by,cc-by-sa,mit"),
            (2, 10, 1, 0, 0, "gpl", "gpl,lgpl"),
            (3, 17, 0, None, None, "", "mit"),
            (4, 6, 0, None, None, "", ""),
            (5, 0, 0, None, None, "", ""),
            (None, 2, 1, 0, 0, "apache", "apache"),
        ]
    )


def word_edits(template, words):
    """Fewest words added, left out or replaced between the template and any run of ``words``."""
    row = [0] * (len(words) + 1)
    for i, wanted in enumerate(template, 1):
        last, row = row, [i]
        for j, word in enumerate(words, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (word != wanted)))
    return min(row)


def test_edited_licenses_match_plain_scanner(make_docs):
    """Notices with made-up edits among other words, some of them beyond the end of a block."""
    rng = random.Random(5)
    templates = {t: (label, len(t.split()) // 4 if len(t.split()) >= licenses.EDITABLE else 0)
                 for t, label in (licenses.PHRASES | licenses.NOTICES).items()}
    rows = [(0, "all rights and rights reserved"), (1, "All rights reserved.")]
    for i in range(2, 200):
        words = rng.choice(list(templates)).split()
        for _ in range(rng.randrange(6)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = rng.choices(["x", "the", "software", "license"], k=rng.randrange(2))
            words = words or ["x"]
        pad = lambda n: rng.choices(["of", "some", "the", "words", "software"], k=n)
        rows.append((i, " ".join(pad(rng.choice([0, 3, 250, 510])) + words + pad(rng.randrange(9)))))
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(make_docs(rows)).collect()}
    want = {}
    for i, text in rows:
        words = re.findall("[a-z0-9]+", text.lower())
        want[i] = ",".join(sorted({label for t, (label, edits) in templates.items() if word_edits(t.split(), words) <= edits}))
    assert got[0] == "" and got[1] == "all-rights-reserved"
    assert sum(map(bool, want.values())) > 50
    assert got == want


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = language.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows) > 100
    assert all(0 <= r.score <= 1 for r in rows)


def test_phrase_counts_match_greedy_parsing():
    model = language.PhraseTables({"a": ["abracadabra"], "b": ["banana bandana"]})
    text = "abrabanacadanaxq"
    for sample, found in zip(("abracadabra", "banana bandana"), model.count_phrases(model.encode(text)[:, None])):
        at = ended = 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at : at + size + 1] in sample:
                size += 1
            at += size
            ended += at < len(text) or text[at - 1] not in sample
        assert found[0] == ended


def test_language_without_letters_or_labels(make_docs):
    rows = [(1, None, "en"), (2, "123 !?", "en"), (3, "words here", None)]
    assert {r.lang_pred for r in language.identify_languages(make_docs(rows)).where("doc_id < 3").collect()} == {"und"}
    assert [r.lang_pred for r in language.identify_languages(make_docs(rows[2:])).collect()] == ["und"]


def test_languages_with_thousands_of_letters():
    samples = {
        "en": ["the weather is fine today and we walk to the park"],
        "ja": ["今日は天気がいいので、公園まで歩いて行きます。明日は雨が降るでしょう。"],
        "ko": ["오늘은 날씨가 좋아서 공원까지 걸어갑니다. 내일은 비가 올 것입니다."],
        "zh": ["今天天气很好,我们走路去公园。明天可能会下雨,所以我们在家看书。"],
    }
    model = language.PhraseTables(samples)
    texts = ["明日は公園まで行きます", "내일은 공원까지 걸어갑니다", "明天我们去公园看书", "we walk today", "😀😀 🎉", "。、!?「」"]
    got = language.identify_batch(pd.Series(texts), model)
    assert got.lang_pred.tolist() == ["ja", "ko", "zh", "en", "und", "und"]


def test_mixture_meets_targets(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    got = mixture.mix_documents(docs).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((r[0], len(WORD.findall(r[1] or ""))) for r in odd_rows)
    sizes, weights, by_target = defaultdict(int), {}, defaultdict(int)
    for r in odd_rows:
        sizes[r[3] if len(r) > 3 else "web"] += len(WORD.findall(r[1] or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    targets, open_ = dict.fromkeys(order, 0.0), set(order)
    while True:
        left = 1.5 * sum(sizes.values()) - sum(targets[s] for s in order if s not in open_)
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        targets |= share | {s: 2.0 * sizes[s] for s in full}
        if not full:
            break
        open_ -= full
    assert {(r.source_size, round(r.target, 3)) for r in got} == {(sizes[s], round(targets[s], 3)) for s in order}
    for r in got:
        assert r.taken == r.copies * r.size <= 2 * r.size
        by_target[r.source_size] += r.taken
    largest = max(r.size for r in got)
    assert all(abs(by_target[r.source_size] - r.target) <= largest for r in got)
    assert Counter(got) == Counter(mixture.mix_documents(docs).collect())
    assert mixture.write_out_mix(docs).columns == docs.columns


def test_mixture_takes_documents_by_their_odds(make_docs):
    """Long documents are taken more often than short ones, each length as often as planned."""
    rows = [(i, "w " * n, "en", s) for s, k in (("a", 1), ("b", 2)) for n in (4, 64) for i in range(10_000 * k + n * 100, 10_000 * k + n * 100 + 1500)]
    got = mixture.mix_documents(make_docs(rows), weights=(1.0, 3.0), share=1.0).collect()
    for source in (1, 2):
        mine = [r for r in got if r.doc_id // 10_000 == source]
        mean = {n: np.mean([r.copies for r in mine if r.size == n]) for n in (4, 64)}
        level = mine[0].target / (1500 * (4 * 3 + 64 * 7))
        assert mean[4] == pytest.approx(3 * level, abs=0.05) and mean[64] == pytest.approx(7 * level, abs=0.05)
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 64


def test_written_mix_has_each_row_as_often_as_taken(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    want = Counter()
    for r in mixture.mix_documents(docs).collect():
        want[r.doc_id, r.size] += r.copies
    got = Counter((r.doc_id, len(WORD.findall(r.text))) for r in mixture.write_out_mix(docs).collect())
    assert got == +want and any(doc_id is None for doc_id, _ in got)


def test_rejected_documents_skip_later_rules(make_docs, monkeypatch):
    """A rule that fails when evaluated shows which documents reach it."""
    monkeypatch.setitem(quality.MEASURES, "n_trap", "raise_error('evaluated')")
    monkeypatch.setitem(quality.RULES, "trap", "n_trap > 0")
    docs = make_docs([(1, "too short"), (2, "word " * 60)])
    order = ["too_few_words", "trap"]
    verdict = lambda rows: [r[0] for r in rows.select(quality._with_words(quality.cascade(order))).collect()]
    assert verdict(docs.where("doc_id = 1")) == [False]
    with pytest.raises(Exception, match="evaluated"):
        verdict(docs)


def test_search_counts_match_brute_force(spark):
    rng = np.random.default_rng(5)
    codes = [int(c) for c in rng.integers(0, 1 << 12, 500)] * 2
    frame = spark.createDataFrame([(c,) for c in codes], "fp long")
    got = {r.fp: r.n_near for r in prints.count_near(frame.limit(100), frame, 2).collect()}
    assert got == {c: sum((c ^ o).bit_count() <= 2 for o in codes) for c in got} and got


def test_fingerprints_follow_shared_words(make_docs, odd_rows):
    out = prints.add_fingerprints(make_docs(odd_rows).select("doc_id", "text"), {"text": "code"}).collect()
    code = {r.doc_id: r.code for r in out if r.doc_id is not None}
    assert code[3] == code[90] and code[91] == code[92] == code[93] == 0
    assert ((code[60] ^ code[61]) & (1 << 64) - 1).bit_count() < ((code[60] ^ code[96]) & (1 << 64) - 1).bit_count()


@pytest.mark.parametrize(
    "operator",
    [
        simhash_dedup.near_duplicates,
        simhash_dedup.drop_near_duplicates,
        line_templates.drop_recurring_lines,
        quality.judge_documents,
        quality.keep_good_documents,
        licenses.scan_licenses,
        language.identify_languages,
        mixture.mix_documents,
        mixture.write_out_mix,
    ],
)
def test_empty_table(make_docs, operator):
    assert operator(make_docs([])).collect() == []
