"""Quality, decontamination, line removal and deduplication against plain versions on small invented texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tripmart.llm import decontaminate, line_dedup, near_duplicates, quality

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\n", "one", "a b c d e f g h i", "É É\té x", "A b\x0bC\x1fd e f g h i j k l", "x# y$ |"]


@pytest.fixture(scope="module")
def texts():
    """Invented texts: random ones, copies with a few words changed, repeated lines and passages."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["The", "of", "and", "É", "ß"]
    plain = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 120))) for _ in range(40)]
    made = list(plain)
    for text in plain[:12]:
        for _ in range(4):
            words = text.split()
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            made.append(" ".join(words))
    made += [text.upper() for text in plain[:3]] + [plain[5] + "\n" + plain[6], (plain[7] + "\n") * 3, "ab " * 200]
    return dict(enumerate([*ODD, *made, *ODD]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The extra columns have names that the operators use themselves."""
    rows = [(i, t, 1, f"s{i % 9}", "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, source string, kept string")


def test_quality_counts(docs, texts):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        text = text or ""
        words, lines = WORDS.findall(text), [line for line in text.split("\n") if WORDS.search(line)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        hit = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit))
        assert r.base_failed == (len(words) < 10 or 100 * len(hit) > 20 * len(words))
        assert not (r.kept and r.base_failed)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_stop_words_count_in_any_case_and_with_punctuation(spark):
    names = " ".join(f"name{chr(97 + i)}" for i in range(24))
    rows = [(1, f"The {names} «De, (Pas.)"), (2, " ".join(names.split()[:12])), (3, f"{names} other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_stop_words, r.kept) for r in quality.judge_quality(docs).collect()}
    assert got == {1: (3, True), 2: (0, True), 3: (0, False)}


def _plain_words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("set_limit", [100_000, 3, 0])
def test_contamination(spark, docs, texts, set_limit):
    items = {1: " ".join(texts[12].split()[:14]), 2: "one", 3: None, 4: "!!", 5: "É é x", 10: texts[15], 11: "never seen here"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.find_contamination(docs, benchmark, set_limit=set_limit).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        words, hit, found = _plain_words(text), set(), set()
        for item, passage in items.items():
            own = _plain_words(passage)
            size = min(10, len(own))
            windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    found.add(item)
                    hit.update(range(k, k + size))
        assert (got[i].n_words, got[i].n_hit, set(got[i]["items"])) == (len(words), len(hit), found)


def test_contaminated_rows_go_by_their_own_text(spark):
    passage, clean = (" ".join(f"{w}{i}" for i in range(12)) for w in "ab")
    rows = [(None, passage), (None, clean), (1, f"so {passage}"), (1, clean), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = decontaminate.remove_contaminated(docs, spark.createDataFrame([(7, passage)], "item_id long, text string"))
    assert left.columns == docs.columns
    assert Counter(map(tuple, left.collect())) == Counter([rows[1], *rows[3:]])


def test_groups(docs, texts, spark):
    sets = {}
    for i, text in texts.items():
        words = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_rows_without_an_id_or_with_a_shared_one_stay(spark):
    first, second, third = (" ".join(f"{w}{i}" for i in range(30)) for w in "abc")
    rows = [(None, first), (None, second), (None, second), (1, first), (1, second), (2, second + " more"), (3, None), (3, ""), (0, third),
            (4, third), (4, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter(rows[:5] + rows[6:9])


def test_widespread_lines_go_and_copies_stay(spark):
    notice = "all rights of this page are reserved"
    rows = [(i, f"own words number {i} make up most of this text and more\n{notice}\nthe end", f"site{i % 6}") for i in range(12)]
    rows += [(20 + i, "a whole copied text with enough words in it", f"site{i}") for i in range(6)] + [(99, None, None), (98, "", "site1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in line_dedup.remove_boilerplate(docs).collect()}
    assert len(got) == len(rows)
    assert all(got[i].text == rows[i][1].replace(notice + "\n", "") and got[i].n_removed == 1 for i in range(12))
    assert all(got[i].text == text and got[i].n_removed == 0 for i, text, _ in rows[12:])


def test_short_pages_lose_their_boilerplate_but_near_copies_stay(spark):
    notice = "this long notice about the use of the site stands below every page of it"
    page = [f"passage {i} of a longer text that six sites have copied with hardly a change" for i in range(12)]
    rows = [(i, f"own words {i}\n{notice}", f"site{i}") for i in range(6)]
    rows += [(10 + i, "\n".join([*page, f"seen by reader {i}"]), f"site{i}") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(docs).collect()}
    assert got == {i: f"own words {i}" if i < 10 else text for i, text, _ in rows}


def test_short_lines_go_from_the_ends_only(spark):
    rows = [(i, "\n".join([f"own text {k} of page {i} with enough words" for k in range(4)] + ["Yes."]
                          + [f"more text {k} of page {i} with enough words" for k in range(4)] + ["All rights reserved.", ""]), f"site{i}")
            for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(docs).collect()}
    assert got == {i: text.replace("All rights reserved.\n", "") for i, text, _ in rows}


def test_difference_keys_meet_all_links():
    """Of two linked sets, one of them not linked with the hub, the keys have one in common."""
    rng = np.random.default_rng(1)
    pairs = 0

    def linked(a, b):
        return 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))

    for _ in range(60):
        base, extra = (np.unique(rng.integers(0, 2**63, n).astype(np.uint64)) for n in (rng.integers(5, 60), 12))
        sets = [np.union1d(base[rng.random(len(base)) > rng.choice([0, .05, .1, .2])], rng.choice(extra, rng.integers(1, 6)))
                for _ in range(20)]
        frequent = np.sort(np.concatenate([base[::2], extra[::3]]))
        place = rng.permutation(len(frequent)).astype(np.int32)
        keys = [near_duplicates.difference_keys(s, sets[0], min(map(len, sets)), frequent, place) for s in sets]
        for far, (found, as_far, _, left) in zip(sets, keys, strict=True):
            for other, (others, _, as_other, other_left) in zip(sets, keys, strict=True):
                if not linked(far, sets[0]) and linked(far, other) and not np.array_equal(far, other):
                    pairs += 1
                    _, at, other_at = np.intersect1d(found[as_far], others[as_other], return_indices=True)
                    lost = near_duplicates.lost_places(far, sets[0]) | near_duplicates.lost_places(other, sets[0])
                    most = len(sets[0]) - np.bitwise_count(lost.view(np.uint64)).sum() + np.minimum(
                        left[as_far][at], other_left[as_other][other_at])
                    assert (most >= len(np.intersect1d(far, other))).any()
    assert pairs > 1000


@pytest.mark.parametrize("set_limit", [100_000, 0])
def test_benchmark_items_without_id_count(spark, set_limit):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"so {passage}"), (2, "clean")], "doc_id long, text string")
    items = spark.createDataFrame([(None, passage)], "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in decontaminate.find_contamination(docs, items, set_limit=set_limit).collect()}
    assert found == {1: (12, []), 2: (0, [])}


def test_boilerplate_keeps_columns_of_any_name(spark):
    footer = "this footer line stands on every single site"
    rows = [(i, f"own words of page {i} here\nand {i} more of them follow\n{footer}", f"site{i}", "a", "b", "c", "d") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, text_key string, _lines string, _removed string, row string")
    left = line_dedup.remove_boilerplate(docs)
    assert left.columns == [*docs.columns, "n_lines", "n_removed"]
    assert sorted(map(tuple, left.collect())) == [(i, text.removesuffix("\n" + footer), *rest, 3, 1) for i, text, *rest in rows]


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100])
def test_hubs_are_the_first_of_each_shared_key(size):
    """Rows of a key may end in another batch; repeated rows count once."""
    rng = random.Random(size)
    rows = sorted((rng.randrange(12), rng.randrange(4), 5) for _ in range(40)) + [(20, 1, 5), (20, 1, 5), (21, 1, 5)]
    names = ["key", "id", "n_shingles"]
    batches = [pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows[i:i + size]]) for i in range(0, len(rows), size)]
    got = [tuple(r.values()) for batch in near_duplicates.with_hubs(iter([batches[0][:0], *batches])) for r in batch.to_pylist()]
    different = sorted(set(rows))
    members = Counter(key for key, _, _ in different)
    first = {key: (i, n) for key, i, n in reversed(different)}
    assert got == [(*r, *first[r[0]]) for r in different if members[r[0]] > 1]
    assert list(near_duplicates.with_hubs(iter([]))) == []
