"""Quality rules, toxic passages and near duplicates on small made-up texts, against plain counts."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraglens.llm import near_duplicates, quality, toxicity

SCHEMA = "doc_id long, text string, kept string, id string"  # clashing names must not matter
LABELS = "doc_id long, quality int, toxic int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("dan", "bel", "fis", "gor", "nup")]


def prose(seed: int, size: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) + rng.choice(["", "", ",", "."]) for _ in range(size)]


ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "# a b #\nx y\nx y\n\nx y"), (905, "word " * 30_000)]


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)


def counted(text: str | None) -> tuple[int, ...]:
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    times = Counter(runs)
    covered = {i + j for i, r in enumerate(runs) if times[r] > 1 for j in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_verdicts(spark):
    good = [(i, " ".join(prose(i, 60))) for i in range(40)]
    bad = [(100 + i, " ".join(w.upper() + "$$%" for w in prose(i, 60))) for i in range(10)]
    twice = [(200, " ".join(prose(3, 20) * 3) + "\nénd\nénd")]
    rows = good + bad + twice + ODD
    labels = spark.createDataFrame([(i, int(i < 100), 0) for i, _ in good + bad], LABELS)
    got = {r.doc_id: r for r in quality.rate(docs(spark, rows), labels).collect()}
    for i, text in rows:
        assert tuple(got[i][c] for c in quality.COUNTS) == counted(text), i
        assert got[i].base_failed == (counted(text)[0] < 20 or 100 * counted(text)[4] > 30 * counted(text)[0])
    assert all(got[i].kept for i, _ in good) and not any(got[i].kept for i, _ in bad + twice)


def test_quality_without_labels_or_rows(spark):
    none = spark.createDataFrame([], LABELS)
    assert quality.rate(docs(spark, [(1, " ".join(prose(1, 40)))]), none).first().kept
    assert quality.rate(docs(spark, []), none).count() == 0


def test_quality_is_fitted_on_every_trusted_text(spark):
    """If all texts are trusted, trusted and corpus n-grams are equally frequent, however many texts there are."""
    ids = spark.range(60_000).withColumnRenamed("id", "doc_id")
    texts = ids.withColumn("text", F.concat_ws(" ", F.sha1(F.col("doc_id").cast("string")), F.lit("made up")))
    weights, least = quality.fit(texts, ids.withColumn("quality", F.lit(1)))
    assert not weights.any() and least == 0


def test_segments_are_the_maximal_ones():
    """A segment is maximal if no other start or end within it scores higher; compared with all segments."""
    rng = np.random.RandomState(5)
    for _ in range(200):
        score = rng.choice([-2.0, -1.0, 0.75, 1.5, 3.0], 12)
        best = max(score[i:j].sum() for i, j in combinations(range(13), 2))
        found = toxicity.segments(np.arange(12), score)
        if best <= 0:
            assert not found
            continue
        assert max(s for _, _, s in found) == pytest.approx(best)
        assert all(score[a : b + 1].sum() == pytest.approx(s) for a, b, s in found)
        assert all(one[1] < two[0] for one, two in zip(found, found[1:]))
        covered = {i for a, b, _ in found for i in range(a, b + 1)}
        assert covered >= set(np.flatnonzero(score > 0))


def test_segments_of_a_long_text_stay_apart():
    at = np.arange(0, 30_000_000, 100)
    assert len(toxicity.segments(at, np.ones(len(at)))) == len(at)


def test_toxicity_on_held_out_documents(spark):
    rows, labels = [], []
    for i in range(600):
        own = prose(i, 40 + i % 50)
        if i % 4 == 0:  # made-up insult words
            for at in (5, 9, 13):
                own[at] = ["grobnak", "vilsnot", "drekfot"][(i + at) % 3]
        rows.append((i, " ".join(own)))
        labels.append((i, 1, int(i % 4 == 0)))
    got = {r.doc_id: r for r in toxicity.score(docs(spark, rows + ODD), spark.createDataFrame(labels, LABELS)).collect()}
    held = [i for i, _ in rows if got[i].held_out]
    assert held and all(got[i].predicted == int(i % 4 == 0) for i in held)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got.values())
    assert not any(got[i].predicted or got[i].segments for i, _ in ODD)
    assert toxicity.score(docs(spark, rows[:3]), spark.createDataFrame([], LABELS)).where("predicted = 1").count() == 0


def components_by_hand(rows):
    sets = {}
    for i, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(sorted(sets), 2):
            one, two = sets[a], sets[b]
            if one and root[a] != root[b] and 100 * len(one & two) >= 80 * len(one | two):
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("frequent", [3, 10_000])
def test_near_duplicate_components(spark, monkeypatch, frequent):
    """With a low bound nearly every shared 5-gram counts as frequent, so all links come from token pairs."""
    monkeypatch.setattr(near_duplicates, "FREQUENT", frequent)
    rng, rows = random.Random(2), []
    for family in range(6):
        base = prose(family, 30 + 40 * family)
        for copy in range(12):
            own = list(base)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(own)))
    rows += [(300, "A b"), (301, "a  B"), (302, "a b c"), *ODD]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.join(docs(spark, rows)).collect()}
    assert got == components_by_hand(rows)


def test_a_passage_in_every_text_ties_nothing_together(spark):
    """A notice of 200 words stands in 2,000 texts; those with the same second notice are near copies, others aren't."""
    shared = prose(900, 200)
    rows = [(i, " ".join(shared + prose(901 + i % 20, 200) + [f"{i}a", f"{i}b"])) for i in range(2000)]
    rows += [(3000 + i, " ".join(shared[:60] + prose(2000 + i, 80))) for i in range(500)]
    got = {r.doc_id: r.component_id for r in near_duplicates.join(docs(spark, rows)).collect()}
    assert got == {i: i % 20 if i < 2000 else i for i, _ in rows}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.join(docs(spark, [])).count() == 0
