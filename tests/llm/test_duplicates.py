"""Duplicate operators against brute force on made-up texts."""

import hashlib
import os
import random
import re

from itertools import combinations

import numpy as np

from tripyard.llm import substring_dedup
from tripyard.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tripyard.llm.near_dedup import (
    allowed_differences, chunk_keys, drop_near_duplicates, near_duplicates, signature_layout,
)
from tripyard.llm.substring_dedup import Words, remove_repeated_passages, repeated_spans
from tripyard.operators import checkpoint_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")


def words(rng, n):
    return [f"w{rng.randrange(100_000)}" for _ in range(n)]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_copies_match_brute_force(spark):
    rng = random.Random(2)
    rows = [(n, rng.choice(["Hot text", "hot TEXT", "HOT text"]) if n % 3 == 0 else f"text {n // 4}") for n in range(400)]
    rows += [(500, None), (501, ""), (502, "É"), (503, "é"), (None, "alone"), (504, "text 1"), (504, "text 1")]
    groups = {}
    for i, t in rows:
        groups.setdefault(lower(t), []).append(i)
    got = exact_duplicates(frame(spark, rows), counters=20).collect()
    assert len(got) == len(rows)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_digest[r.text_sha256]
        keep = max((i for i in ids if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(ids), r.doc_id == keep)
    left = drop_exact_duplicates(frame(spark, rows))
    assert sorted(lower(r.text) for r in left.collect()) == sorted(groups)
    assert exact_duplicates(frame(spark, [])).count() == 0


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for base in range(12):
        text = words(rng, rng.choice([20, 80, 300]))
        for _ in range(8):
            copy = list(text)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = "edit"
            rows.append((len(rows) + 10, " ".join(copy)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "two words"), (204, "Two\tWORDS"), (205, "two"), (1, rows[3][1])]
    sets = {}
    for i, t in rows:
        w = WORD.findall(lower(t))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    def components(percent):
        root = {i: i for i in sets}

        def find(i):
            return i if root[i] == i else find(root[i])

        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                a, b = sorted((find(a), find(b)))
                root[b] = a
        return {i: find(i) for i in sets}

    want = components(85)
    for unit_shingles in (3_000_000, 900):
        got = {r.doc_id: r for r in near_duplicates(frame(spark, rows), unit_shingles=unit_shingles).collect()}
        assert {i: r.component_id for i, r in got.items()} == want
        assert all(r.n_shingles == len(sets[i]) and r.kept == (want[i] == i) for i, r in got.items())
    assert {r.doc_id for r in drop_near_duplicates(frame(spark, rows)).collect()} == set(components(80).values())
    assert near_duplicates(frame(spark, [])).count() == 0


def test_dropping_near_copies_links_from_four_fifths_on(spark):
    """Pairs of a similarity between 0.80 and 0.85 lose one text, pairs below 0.80 none."""
    rng, rows = random.Random(6), []
    for n in range(400):
        text = words(rng, 104)
        copy = text + words(rng, 24 if n % 4 else 26)  # 100 of 124 or 126 shingles in common
        rows += [(2 * n, " ".join(text)), (2 * n + 1, " ".join(copy))]
    left = {r.doc_id for r in drop_near_duplicates(frame(spark, rows)).collect()}
    assert left == {i for i, _ in rows if i % 2 == 0 or i % 8 == 1}


def sentences(rng, n):
    return " ".join(" ".join(words(rng, rng.randrange(3, 14))) + "." for _ in range(n))


def test_repeated_passages_stay_once(spark):
    rng = random.Random(5)
    passages = [sentences(rng, 9) for _ in range(6)]
    assert all(len(p.split()) >= 50 for p in passages)
    short = "all rights are reserved here."
    rows, has = [], {}
    for n in range(60):
        inside = rng.sample(range(6), rng.choice([0, 1, 2]))
        parts = [sentences(rng, 5), short, sentences(rng, 3)]
        for p in inside:
            parts += [passages[p], sentences(rng, 4)]
            has.setdefault(p, []).append(n)
        rows.append((n, " ".join(parts)))
    rows += [(100, None), (101, "few words")]
    got = {r.doc_id: r for r in remove_repeated_passages(frame(spark, rows)).collect()}
    for p, holders in has.items():
        assert [n for n in holders if passages[p] in got[n].text] == [min(holders)]
    for n, text in rows:
        first = all(min(h) == n for h in has.values() if n in h)
        assert (got[n].text == (text or "")) == first and (got[n].removed is None) == first
        assert short in got[n].text or n >= 100
        gone = {at for r in got[n].removed or [] for at in range(r["start"], r["end"])}
        assert got[n].text.split() == "".join(c for at, c in enumerate(text or "") if at not in gone).split()
    assert remove_repeated_passages(frame(spark, [])).count() == 0


def test_passages_without_punctuation_are_cut(spark):
    """Passages of 50 words, half of them with one word changed, between other words."""
    rng, rows = random.Random(7), []
    for n in range(200):
        passage = words(rng, 50)
        copy = passage[:25] + ["changed"] + passage[26:] if n % 2 else passage
        rows += [(2 * n, " ".join(words(rng, 70) + passage + words(rng, 70))),
                 (2 * n + 1, " ".join(words(rng, 40) + copy + words(rng, 90)))]
    got = {r.doc_id: r for r in remove_repeated_passages(frame(spark, rows)).collect()}
    assert all(len(got[i].text.split()) == (130 if i % 2 else 190) for i, _ in rows)


def test_holders_of_a_passage_meet_when_others_have_its_parts(spark):
    rng = random.Random(8)
    passage = [w + "." * (n % 20 == 19) for n, w in enumerate(words(rng, 60))]
    parts = [passage[:42], passage[18:], passage, passage]  # the first two hold every stretch of 25 words between them
    rows = [(n, " ".join([*words(rng, 20), f"end{n}.", *part, *words(rng, 19)])) for n, part in enumerate(parts, 1)]
    got = {r.doc_id: r for r in remove_repeated_passages(frame(spark, rows)).collect()}
    assert [len(got[n].text.split()) for n in (1, 2, 3, 4)] == [82, 82, 100, 40]
    assert [r["hub"] for r in got[4].removed] == [3]


def test_edited_copies_meet_when_an_earlier_text_has_only_their_common_part(spark):
    """Made-up texts: the first and the last have 42 of the passage's 60 words, the third has all but one word."""
    rng = random.Random(11)
    passage = words(rng, 60)
    parts = [passage[:42], passage, passage[:42] + ["changed"] + passage[43:], passage[:42]]
    rows = [(n, " ".join([*words(rng, 20), *part, *words(rng, 20)])) for n, part in enumerate(parts, 1)]
    got = {r.doc_id: r for r in remove_repeated_passages(frame(spark, rows)).collect()}
    assert [len(got[n].text.split()) for n in (1, 2, 3, 4)] == [82, 100, 40, 82]
    assert [(r["hub"], r["words"]) for r in got[3].removed] == [(2, 60)]
    assert [got[n].cluster_id for n in (1, 2, 3, 4)] == [None, 2, 2, None]


def test_a_common_phrase_does_not_bring_all_its_texts_together(spark, monkeypatch):
    """Made-up texts that have 40 words in common, too few for a passage, are compared with the first of them only."""
    rng, pairs, passages = random.Random(12), [], substring_dedup._passages
    monkeypatch.setattr(substring_dedup, "_passages", lambda docs, new, *rest: pairs.append(new.count()) or passages(docs, new, *rest))
    phrase = words(rng, 40)
    rows = [(n, " ".join([*words(rng, 60), *phrase, *words(rng, 60)])) for n in range(60)]
    assert all(r.removed is None for r in remove_repeated_passages(frame(spark, rows)).collect())
    assert sum(pairs) == 59


def test_tables_of_single_words_and_stretches_do_not_stay(spark):
    """Made-up texts that share a passage; what only one step reads is gone after it."""
    rng, folder = random.Random(14), checkpoint_folder(spark).removeprefix("file:")
    passage, before = words(rng, 60), set(os.listdir(folder))
    rows = [(n, " ".join([*words(rng, 40), *passage, *words(rng, 40)])) for n in range(3)]
    assert [r.removed is None for r in remove_repeated_passages(frame(spark, rows)).orderBy("doc_id").collect()] == [True, False, False]
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert "shared-stretches" in left
    assert not left & {"stretch-keys", "whole-runs", "surroundings", "common-shingles", "word-hashes"}


def test_edited_passage_is_found_though_its_phrases_occur_elsewhere():
    rng = random.Random(9)
    passage = words(rng, 80)
    copy = passage[:40] + ["changed"] + passage[41:]
    other = passage[10:16] + words(rng, 500) + passage + words(rng, 300) + passage[60:66]
    own = words(rng, 30) + copy + words(rng, 30)
    assert repeated_spans(Words(" ".join(own)), Words(" ".join(other)), 50, 0.8) == [(30, 110)]


def test_rows_with_the_same_id_are_cut_each_by_its_own_words(spark):
    """Made-up rows: the second ID comes three times, once with a longer text."""
    rng = random.Random(16)
    passage, before = words(rng, 60), words(rng, 200)
    rows = [(1, " ".join(passage + words(rng, 9))), *[(2, " ".join(passage))] * 2, (2, " ".join(before + passage))]
    got = remove_repeated_passages(frame(spark, rows)).where("doc_id = 2").collect()
    assert [sorted((r["words"], r["start"] > 0) for r in g.removed) for g in got] == [[(60, False), (60, False), (60, True)]] * 3


def test_only_the_first_text_is_sorted_to_compare_others_with_it():
    rng = random.Random(15)
    passage = words(rng, 80)
    first = Words(" ".join(words(rng, 30) + passage + words(rng, 30)))
    own = Words(" ".join(words(rng, 20) + passage + words(rng, 20)))
    assert repeated_spans(own, first, 50, 0.8) == [(20, 100)]
    assert "order" in vars(first) and "order" not in vars(own)


def test_signatures_within_the_limit_always_share_a_key():
    rng = np.random.default_rng(1)
    for share in ((85, 100), (80, 100), (9, 10)):
        chunks, size = signature_layout(share)
        most = allowed_differences(share, chunks * size)
        first = rng.integers(0, 1 << 16, (500, chunks * size), dtype=np.uint16)
        second = first.copy()
        for row in second[:250]:
            row[rng.permutation(chunks * size)[:most]] ^= 1
        for row in second[250:]:  # as evenly spread over the chunks as can be
            row[[at % chunks * size + at // chunks for at in range(most)]] ^= 1
        a, b = chunk_keys(first, chunks), chunk_keys(second, chunks)
        assert all(np.intersect1d(x, y).size for x, y in zip(a, b))


def test_phrases_that_stand_apart_in_the_other_text_are_no_passage():
    rng = random.Random(10)
    phrases = [words(rng, 6) for _ in range(10)]
    apart = [w for p in phrases for w in p + words(rng, 40)]
    together = words(rng, 20) + [w for p in phrases for w in p] + words(rng, 20)
    assert repeated_spans(Words(" ".join(together)), Words(" ".join(apart)), 50, 0.8) == []
