"""Near-equal documents, repeated lines and repeated strings against plain Python. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from hardfit.llm import graph, similar
from hardfit.llm.lineruns import drop_repeated_lines
from hardfit.llm.repeats import drop_repeated_strings
from hardfit.llm.similar import similar_documents

SCHEMA = "doc_id long, text string, n_lines string, starts string, node string"


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    base = [[rng.choice(words) for _ in range(rng.randint(20, 120))] for _ in range(12)]
    rows = [(None, None), (1, ""), (2, " \t\n"), (3, "One two"), (4, "one TWO"), (5, "one")]
    for i in range(10, 130):
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, " ".join(text)))
    return rows + rows[-3:] + [(500, " ".join(w for b in base for w in b) * 20)]


@pytest.fixture(scope="module")
def variants():
    """Many variants of one text, about as different from it as documents that link may be."""
    rng = random.Random(6)
    base = [f"v{rng.randrange(300)}" for _ in range(150)]
    rows = []
    for i in range(400):
        text = list(base)
        for _ in range(rng.choice([1, 2, 3, 3, 3, 4, 5])):
            at = rng.randrange(len(text))
            text[at:at + rng.randrange(2)] = [f"v{rng.randrange(300)}"] * rng.randrange(2)
        rows.append((i, " ".join(text)))
    return rows


@pytest.mark.parametrize("given", ["texts", "variants"])
def test_similar_documents_equal_all_pairs(spark, given, request):
    texts = request.getfixturevalue(given)

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()

    sets = {i: shingles(t) for i, t in texts if i is not None}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    want = Counter((i, len(shingles(t)), find(i) if i is not None else None) for i, t in texts)
    assert Counter(map(tuple, similar_documents(table(spark, texts), 4, 85).collect())) == want


def test_repeated_lines(spark):
    run = "a\nb\nc"
    rows = [(1, f"x\n{run}\ny"), (2, f"{run}\nd"), (3, f"{run}\n{run}"), (4, "a\nb"), (5, None), (6, ""), (2, f"{run}\nd"), (None, run)]
    got = drop_repeated_lines(table(spark, rows)).select("doc_id", "text", "n_lines", "n_removed", "n_runs", "starts", "node")
    assert Counter(tuple(r)[:5] for r in got.collect()) == Counter([
        (1, f"x\n{run}\ny", 5, 0, 0), (2, "d", 4, 3, 1), (2, "d", 4, 3, 1), (3, "", 6, 6, 1), (4, "a\nb", 2, 0, 0),
        (5, None, 0, 0, 0), (6, "", 1, 0, 0), (None, "", 3, 3, 1),
    ])
    assert drop_repeated_lines(table(spark, [])).count() == 0


def test_repeated_lines_equal_a_scan(spark):
    """All repeated runs with enough text go, whether of one line or of many; short lines alone stay."""
    rng = random.Random(9)
    lines = ["", "", " ", "a", "b c", "so it is", "one line of five words", "x" * 70, "all of this text is given as it is"]
    rows = [(i, "\n".join(rng.choice(lines) if rng.random() < 0.8 else f"own {i}" for _ in range(rng.randint(1, 9)))) for i in range(150)]
    held = lambda run: sum(n + (n > 0) for n in (sum(-(-len(w) // 12) for w in line.split()) for line in run))
    seen, want = set(), {}
    for i, text in rows:
        run = text.split("\n")
        gone = [False] * len(run)
        for start in range(len(run)):
            own = [tuple(run[start:stop]) for stop in range(start + 1, len(run) + 1)]
            for part in own:
                if part in seen and held(part) >= 6:
                    gone[start:start + len(part)] = [True] * len(part)
            seen.update(own)
        want[i] = ("\n".join(x for x, g in zip(run, gone, strict=True) if not g), sum(gone))
    got = drop_repeated_lines(table(spark, rows)).select("doc_id", "text", "n_removed").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want
    assert 0 < sum(n for _, n in want.values()) < sum(text.count("\n") + 1 for _, text in rows)


def test_repeated_strings_equal_a_scan(spark, texts):
    rng = random.Random(8)
    rows = texts[:60] + [(600, "é" * 200), (601, "ab" * 150), (602, "ab" * 149 + "c"), (603, None)]
    rows += [(700 + k, rows[rng.randrange(10, 40)][1][rng.randrange(30):][:rng.randrange(90, 400)]) for k in range(40)]
    seen, want = set(), Counter()
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data, own = (text or "").encode(), set()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen or data[k:k + 100] in own:
                gone[k:k + 100] = [True] * 100
            own.add(data[k:k + 100])
        seen |= own
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        want[i, bytes(c for c, g in zip(data, gone, strict=True) if not g), len(data), sum(gone), spans] += 1
    got = drop_repeated_strings(table(spark, rows)).select("doc_id", "kept", "n_bytes", "n_removed", "n_spans").collect()
    assert Counter((r[0], bytes(r[1]), *r[2:]) for r in got) == want


def test_sets_do_not_meet_by_the_usual_changes_of_their_group(spark, monkeypatch):
    # Invented sets of 100 tokens: each has three changes that all share and forty of its own.
    members = [(i, 0, [1, 2, 3, *range(100 * i, 100 * i + 40)], 43, 185 * 43 - 1500, False) for i in range(1, 41)]
    groups = spark.createDataFrame(
        [(0, 0, [], 0, -1500, True), *members],
        "node long, center long, changes array<long>, n_changes int, excess long, near boolean",
    )
    compared = []

    def cut(df):
        if df.columns == ["a", "b"]:
            compared.append(df.count())
        return df

    monkeypatch.setattr(similar, "cut_lineage", cut)
    assert similar.links_within(groups, 85).isEmpty()
    assert compared == [0]


def test_sets_meet_only_by_changes_that_others_have_too(spark, monkeypatch):
    # Invented sets. Ten far ones share four changes with ten near ones, but would have to share seven to be alike.
    # The near ones have enough changes, but only five that occur twice. Thirty more make other changes usual.
    far = [(i, 0, [1, 2, 3, 4, 5, 11, 12, 13, 14, *range(100 * i, 100 * i + 25)], 34, 3500, False) for i in range(1, 11)]
    near = [(i, 0, [6, 11, 12, 13, 14, *range(100 * i, 100 * i + 15)], 20, -1000, True) for i in range(11, 21)]
    more = [(i, 0, [1, 2, 3, 4, 5, 6], 6, -1400, True) for i in range(21, 51)]
    groups = spark.createDataFrame(
        [(0, 0, [], 0, -1500, True), *far, *near, *more],
        "node long, center long, changes array<long>, n_changes int, excess long, near boolean",
    )
    compared = []

    def cut(df):
        if df.columns == ["a", "b"]:
            compared.append(df.count())
        return df

    monkeypatch.setattr(similar, "cut_lineage", cut)
    similar.links_within(groups, 85)
    assert compared == [0]


def test_components_take_few_rounds(spark, monkeypatch):
    written, kept = [], graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: written.append(df) or kept(df))

    def roots(links):
        return sorted(map(tuple, graph.components(spark.createDataFrame(links, "a long, b long")).collect()))

    assert roots([(1, 5), (5, 7), (5, 7), (7, 1), (2, 3), (4, 4)]) == [(1, 1), (2, 2), (3, 2), (5, 1), (7, 1)]
    assert len(written) == 3
    assert roots([(i, i + 1) for i in range(40)]) == [(i, 0) for i in range(41)]
    assert roots([]) == []


def test_groups_meet_only_by_tokens_of_sets_that_may_link(spark):
    # Made-up sets that all have token 7: a larger one, one connected already, and one that may link with the first.
    rows = [(7, 1, 100, 1, 1), (7, 2, 300, 2, 2), (7, 3, 100, 3, 1), (7, 4, 90, 4, 4), (8, 4, 90, 4, 4)]
    matrix = spark.createDataFrame(rows, "token long, node long, n long, group long, root long")
    found = similar.shared_first_tokens(matrix, 85).select("a", "group").collect()
    assert sorted(map(tuple, found)) == [(1, 4), (3, 4)]


def test_sets_meet_few_members_of_a_large_group(spark, monkeypatch):
    # Made-up variants of one short text. Most pairs share changes, but few are alike.
    rng = random.Random(7)
    base = [f"v{k}" for k in range(60)]
    rows = []
    for i in range(1000):
        text = list(base)
        for _ in range(rng.choice([1, 2, 3, rng.randint(1, 8)])):
            text[rng.randrange(60)] = f"w{rng.randrange(4000)}"
        rows.append((i, " ".join(text)))
    kept, compared = similar.cut_lineage, []

    def cut(df):
        df = kept(df)
        if df.columns == ["a", "b"]:
            compared.append(df.count())
        return df

    monkeypatch.setattr(similar, "cut_lineage", cut)
    similar_documents(table(spark, rows), 4, 85)
    assert compared and max(compared) <= 6 * len(rows)
