"""Runs of words against a brute-force search, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import numpy as np
from hypothesis import given, settings, strategies as st

from cohortlens.llm import periodic_runs

LOOP = "one two three "
TEXTS = [None, "", " \t\n", "a", "a " * 5, "a " * 6, "a " * 5000, "start " + LOOP * 4 + "one two end", LOOP * 3 + "one two",
         "x y " * 4 + "z " * 9 + "x y " * 5, "é è " * 6, " a  b " * 4,
         " ".join(random.Random(1).choices("abc", k=3000)), (LOOP * 5 + "pause ") * 5,
         " ".join(random.Random(2).choices("abcdefgh", k=700)) + " " + "p q r s t u v w " * 2000]


def brute_force(numbers, least_words, least_periods):
    """Compare all words ``q`` apart, for each period ``q`` by rising length."""
    numbers, found = np.asarray(numbers), {}
    for q in range(1, len(numbers) // least_periods + 1):
        same = np.concatenate([[0], (numbers[:-q] == numbers[q:]).astype(int), [0]])
        edges = np.flatnonzero(np.diff(same))
        for start, end in zip(edges[::2].tolist(), (edges[1::2] + q).tolist()):
            if end - start >= max(least_words, least_periods * q):
                found.setdefault((start, end), q)
    return sorted((start, end, q) for (start, end), q in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(2, 4))
def test_runs_of_short_rows(numbers, least_periods):
    found = periodic_runs.find_runs(np.array(numbers + [9]), 3, least_periods)
    assert list(zip(*(column.tolist() for column in found))) == brute_force(numbers, 3, least_periods)


def test_reports(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(9, TEXTS[9], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    expected = []
    for doc_id, text, _ in rows:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        runs = [(a, b - a, q) for a, b, q in brute_force([words.index(word) for word in words], 6, 4)]
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        kept = " ".join(word for i, word in enumerate(words) if i not in repeated)
        expected.append((doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                         hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest()))
    found = periodic_runs.run_report(docs)
    assert found.columns == ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256",
                             "collapsed_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def test_groups_do_not_matter(spark):
    """Texts are searched the same alone as with others."""
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1)
    together = sorted(map(tuple, periodic_runs.collapse_runs(docs).collect()))
    alone = [tuple(row) for i in range(len(TEXTS)) for row in
             periodic_runs.collapse_runs(docs.where(f"doc_id = {i}")).collect()]
    assert together == alone
