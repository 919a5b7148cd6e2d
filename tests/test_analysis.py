"""Raking, donors, scales and near copies against plain Python. All survey rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from crosswave.operators import quality, scales, similar
from crosswave.operators.raking import rake
from crosswave.plans import jobs

WAVES, LANDS = ["SX1", "SX2"], ["BE", "FR", None]


@pytest.fixture(scope="module")
def people():
    """Respondents with two answers, odd weights and a left-right answer that is often missing."""
    dice = random.Random(4)
    rows = []
    for case in range(600):
        land = dice.choice(LANDS)
        sex, town = dice.choice(["1", "2", None]), dice.choice(["a", "b", "c"])
        weight = dice.choice([0.5, 1.0, 3.0, None, 0.0, -2.0, float("nan"), float("inf")])
        rows.append((dice.choice(WAVES), case, land, weight, sex, town, dice.choice([None, 1.0, 5.0, 10.0])))
    rows += [("SX3", 1, "BE", 1.0, "1", "a", 3.0), ("SX3", 2, "BE", 1.0, "2", "b", None)]  # answers that hang together can't meet every margin
    return rows + [("SX3", 3, "LU", 1.0, "1", "a", None)]


@pytest.fixture(scope="module")
def table(spark, people):
    return spark.createDataFrame(people, "archive_id string, caseid long, country string, weight double, sex string, town string, lrscale double").repartition(5)


def plain_rake(rows: list[tuple], margins: dict) -> dict[int, float] | None:
    """Each respondent's weight, raked one respondent at a time."""
    weights = {r[1]: r[3] if r[3] is not None and 0 < r[3] < float("inf") else 1.0 for r in rows}
    for _ in range(100):
        worst = 0.0
        for check in (False, True):
            for q in (4, 5):
                share = {c: margins[rows[0][2], q, c] for c in {r[q] for r in rows}}
                total = sum(weights.values())
                now = Counter()
                for r in rows:
                    now[r[q]] += weights[r[1]] / total
                for r in rows:
                    wanted = share[r[q]] / sum(share.values())
                    if check:
                        worst = max(worst, abs(now[r[q]] - wanted))
                    else:
                        weights[r[1]] *= wanted / now[r[q]]
        if worst <= 1e-6:
            mean = sum(weights.values()) / len(weights)
            return {case: w / mean for case, w in weights.items()}
    return None


def test_raked_weights_equal_plain_raking(table, people):
    margins = {}
    for land in {r[2] for r in people}:
        own = [r for r in people if r[2] == land]
        for q in (4, 5):
            margins |= {(land, q, c): n / len(own) for c, n in Counter(r[q] for r in own).items()}
    raked, groups = rake(table, ["sex", "town"])
    got = {(r["archive_id"], r["caseid"]): r["weight_raked"] for r in raked.collect()}
    by_group = defaultdict(list)
    for r in people:
        by_group[r[0], r[2]].append(r)
    assert len(got) == len(people)
    for (wave, _), rows in by_group.items():
        want = plain_rake(rows, margins)
        for r in rows:
            assert got[wave, r[1]] == (want and pytest.approx(want[r[1]], rel=1e-6))
    unmet = {(r["archive_id"], r["country"]) for r in groups.where("not converged").collect()}
    assert unmet == {group for group, rows in by_group.items() if plain_rake(rows, margins) is None} == {("SX3", "BE")}


def test_margins_of_the_caller(spark, table):
    shares = [("BE", "sex", "1", 0.3), ("BE", "sex", "2", 0.3), ("BE", "sex", None, 0.4)]
    margins = spark.createDataFrame(shares, "country string, question string, category string, share double")
    raked, _ = rake(table.where("archive_id = 'SX1' and country = 'BE'"), ["sex"], margins)
    found = {r["sex"]: r["w"] for r in raked.groupBy("sex").agg(F.sum("weight_raked").alias("w")).collect()}
    assert {k: v / sum(found.values()) for k, v in found.items()} == pytest.approx({"1": 0.3, "2": 0.3, None: 0.4})


def _plain_alpha(rows: list[list[float]]) -> float | None:
    def variance(x):
        return sum((v - sum(x) / len(x)) ** 2 for v in x) / len(x)

    if len(rows) < 2 or len(rows[0]) < 2 or not variance([sum(r) for r in rows]):
        return None
    return len(rows[0]) / (len(rows[0]) - 1) * (1 - sum(map(variance, zip(*rows, strict=True))) / variance([sum(r) for r in rows]))


def test_reliability(spark):
    sheets = {"BE": [(0, 0), (1, 1), (1, 0), (1, None)], "FR": [(1, 3, 2), (2, 2, 5), (0, 1, 1), (4, 4, 0)], None: [(1,), (2,)], "LU": [(1, None), (None, 2)]}
    rows = [("SX1", 10 * i + j, land, f"v{k}", None if x is None else float(x)) for i, (land, people) in enumerate(sheets.items())
            for j, sheet in enumerate(people) for k, x in enumerate(sheet)]
    long = spark.createDataFrame(rows, "archive_id string, caseid long, country string, var string, value double")
    got = {(r["country"], r["var"]): r for r in scales.reliability(long).collect()}
    assert len(got) == 8 and got["BE", "v0"]["alpha"] == pytest.approx(0.666667, abs=1e-6)
    assert (got["LU", "v0"]["n_items"], got["LU", "v0"]["n"], got["LU", "v0"]["alpha"], got[None, "v0"]["alpha"]) == (2, 0, None, None)
    for k in range(3):
        rest = [[x for i, x in enumerate(s) if i != k] for s in sheets["FR"]]
        assert (got["FR", f"v{k}"]["alpha"], got["FR", f"v{k}"]["alpha_without"]) == pytest.approx((_plain_alpha(sheets["FR"]), _plain_alpha(rest)))
    shifted = scales.reliability(long.withColumn("value", F.col("value") + F.when(F.col("var") == "v1", 7).otherwise(0)))
    assert {(r["country"], r["var"]): r["alpha"] for r in shifted.collect()} == pytest.approx({k: r["alpha"] for k, r in got.items()})


def test_linked_scales_keep_the_mean_of_the_reference(spark):
    def wave(name, year, land, counts):
        return [(name, land, "police", float(v), year) for v, n in counts.items() for _ in range(n)]

    rows = wave("SX1", 2001, "BE", {0: 5, 1: 5}) + wave("SX2", 2009, "BE", {0: 9, 1: 1}) + wave("SX4", 2003, "BE", {0: 1, 1: 3, 2: 4, 3: 2, 7: 4})
    rows += wave("SX4", 2003, "FR", {3: 50}) + wave("SX5", 2003, "PT", {0: 3}) + wave("SX0", None, "BE", {0: 1}) + [("SX1", "BE", "police", None, 2001)]
    long = spark.createDataFrame(rows, "archive_id string, country string, var string, value double, year int")
    got = {(r["archive_id"], r["value"]): (r["n"], r["reference_wave"], r["linked"]) for r in scales.link_to_binary(long, {3: ["SX4", "SX5"]}).collect()}
    assert [got["SX4", float(v)] for v in range(4)] == [(1, "SX1", 0.0), (3, "SX1", 0.0), (4, "SX1", 0.75), (52, "SX1", 1.0)]
    assert got["SX1", 1.0] == (5, None, 1.0) and got["SX5", 0.0] == (3, None, None) and ("SX4", 7.0) not in got


@pytest.mark.parametrize("questions", [1, 9, 12, 25, 37])
def test_near_identical_interviews_equal_all_pairs(spark, questions):
    dice = random.Random(questions)
    bases = [[dice.choice(["1", "2", "3", None]) for _ in range(questions)] for _ in range(8)]
    sheets = []
    for _ in range(70):
        sheet = list(dice.choice(bases))
        for at in dice.sample(range(questions), min(questions, dice.choice([0, 0, 1, 2, 3, 5]))):
            sheet[at] = dice.choice(["1", "2", "3", None])
        sheets.append(sheet)
    names = [f"v{i:02}" for i in range(questions)]
    cells = [("SX1", pos, n, None, code) for pos, sheet in enumerate(sheets) for n, code in zip(names, sheet, strict=True) if code or pos % 2]
    cells += [("SX2", pos, n, None, code) for pos, sheet in enumerate(sheets[:1]) for n, code in zip(names, sheet, strict=True)] + cells[:9]
    table = spark.createDataFrame(cells + [("SX1", 99, "free", None, "text")], "archive_id string, row_pos long, var_name string, num_code double, str_code string")
    asked = spark.createDataFrame([(w, n, n == "v00" and questions > 1) for n in names for w in ("SX1", "SX2")], "archive_id string, var_name string, is_country boolean")
    present = sorted({c[1] for c in cells if c[0] == "SX1"} | {99})
    case = {pos: i + 1 for i, pos in enumerate(present)}
    counted = [i for i, s in enumerate(sheets) if any(s[questions > 1:])]
    want = {}
    for i in counted:
        same = {j: sum(x == y for x, y in zip(sheets[i], sheets[j], strict=True)) for j in counted if j != i}
        near = {case[j]: n for j, n in same.items() if n * 10 >= questions * 9}
        if near:
            best = max(near.values())
            want[case[i]] = (len(near), min(c for c, n in near.items() if n == best), pytest.approx(best / questions))
    got = {r["caseid"]: (r["n_similar"], r["closest_caseid"], r["share"]) for r in similar.near_identical_interviews(table, asked).collect()}
    assert got == want and want


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_reworded_questions_equal_all_pairs(spark):
    dice = random.Random(8)
    labels = ["", " ", "a", "A", "TRUST  IN ä", "Trust in ä "]
    for _ in range(40):
        label = "".join(dice.choice("abc ") for _ in range(dice.randint(1, 24)))
        labels.append(label)
        for _ in range(3):
            at, edited = dice.randrange(len(label) + 1), label
            for _ in range(dice.randint(1, 4)):
                edited = edited[:at] + dice.choice(["", "a", "b", "xy"]) + edited[at + dice.randint(0, 1):]
            labels.append(edited)
    rows = [(f"SX{dice.randint(1, 30)}", label) for label in labels for _ in range(2)] + [("SX1", None)]
    waves = defaultdict(set)
    for wave, label in rows:
        if label is not None:
            waves[label].add(wave)
    plain = {label: " ".join(label.lower().split()) for label in waves}
    want = {}
    for a in waves:
        for b in waves:
            if a < b and not waves[a] & waves[b]:
                distance = _distance(plain[a], plain[b])
                if distance * 5 <= max(len(plain[a]), len(plain[b])):
                    want[a, b] = (distance, len(waves[a]), len(waves[b]))
    got = {(r[0], r[1]): tuple(r[2:]) for r in similar.reworded_questions(spark.createDataFrame(rows, "archive_id string, var_label string")).collect()}
    assert got == want and len({d for d, *_ in want.values()}) > 3


def _cells(spark, answers: dict) -> object:
    """Cells of (wave, respondent) to {variable: number or text}; the first ones are harvested twice."""
    rows = [(w, pos, name, None if isinstance(v, str) else v, v if isinstance(v, str) else None) for (w, pos), sheet in answers.items() for name, v in sheet.items()]
    return spark.createDataFrame(rows + rows[:6], "archive_id string, row_pos long, var_name string, num_code double, str_code string")


def test_interview_quality_and_its_reasons(spark):
    items = [f"t{i}" for i in range(5)]
    same = dict.fromkeys(items, 1.0)
    answers = {("SX1", 1): same | {"c": "BE", "m": 40.0, "id": 7.0}, ("SX1", 2): same | {"t4": 2.0, "c": "BE", "m": 19.0, "id": 7.0},
               ("SX1", 3): same | {"t4": None, "c": "BE", "m": float("nan"), "id": None}, ("SX1", 4): same | {"t0": 9.0, "c": "BE", "m": 60.0, "id": None},
               ("SX1", 5): {"c": None, "m": None, "id": 8.0}}
    roles = [("SX1", v, v == "c", v in items, v in items, v == "m", v == "id", 5) for v in [*items, "c", "m", "id"]]
    roles = spark.createDataFrame(roles, "archive_id string, var_name string, is_country boolean, is_labelled boolean, is_item boolean, is_duration boolean, is_id boolean, n_items long")
    missing = spark.createDataFrame([("SX1", "t0", "9")], "archive_id string, var_name string, value_code string")
    flags = quality.interview_flags(_cells(spark, answers), roles, missing)
    assert {r["row_pos"]: r["reasons"] for r in flags.collect()} == {1: ["straight", "shared_id"], 2: ["fast", "shared_id"], 3: [], 4: [], 5: []}
    found = {r["country"]: tuple(r[2:]) for r in quality.interview_quality(flags, roles.where("is_labelled")).collect()}
    assert found == {"BE": (4, pytest.approx(2 / 20), 1, 1, 2), None: (1, 1.0, 0, 0, 0)}


def test_question_coverage_finds_gaps(spark):
    answers = {(f"SX{w}", pos): {"c": "BE" if pos else None, "q": None if w == 2 else 99.0 if w == 3 and pos else 1.0, "q2": None} for w in (1, 2, 3, 4) for pos in (0, 1)}
    words = [(f"SX{w}", v, label) for w in (1, 2, 3, 4) for v, label in (("c", "COUNTRY"), ("q", "TRUST"), ("q2", "TRUST"))]
    dictionary = spark.createDataFrame(words + words[:1], "archive_id string, var_name string, var_label string")
    missing = spark.createDataFrame([("SX3", "q", "99")], "archive_id string, var_name string, value_code string")
    years = spark.createDataFrame([("SX1", 2001), ("SX4", 2004)], "archive_id string, year int")
    found = quality.question_coverage(_cells(spark, answers), dictionary, dictionary.where("var_name = 'c'"), missing, years).where("var_label = 'TRUST'")
    assert {r["country"]: tuple(r[2:]) for r in found.collect()} == {
        "BE": (2, ["SX1", "SX4"], ["SX2", "SX3"], 2001, 2004), None: (3, ["SX1", "SX3", "SX4"], ["SX2"], 2001, 2004)}


def test_sheets_hold_every_question_of_a_long_interview(spark):
    """Forty questions take several pages; the second respondent answered none on the middle ones. All answers are made up."""
    names = [f"q{i:02}" for i in range(40)]
    full = dict.fromkeys(names, 1.0) | {"q03": "1", "q20": None}
    answers = {("SX1", 1): full, ("SX1", 2): {n: v for n, v in full.items() if not "q16" <= n <= "q31"}, ("SX1", 3): full | {"q39": 2.0, "q00": "x"}}
    questions = spark.createDataFrame([("SX1", n, n == "q00") for n in names], "archive_id string, var_name string, is_country boolean")
    sheets = {r["caseid"]: r["sheet"] for r in similar.answer_sheets(_cells(spark, answers), questions).collect()}
    assert {len(sheet) for sheet in sheets.values()} == {40} and len({type(code) for code in sheets[1]} - {type(None)}) == 1
    assert sheets[1][3] == sheets[1][4] and [i for i, code in enumerate(sheets[2]) if code is None] == list(range(16, 32))
    assert isinstance(sheets[1][0], int) and [i for i in range(40) if sheets[1][i] != sheets[3][i]] == [0, 39]
    near = {r["caseid"]: (r["closest_caseid"], r["share"]) for r in similar.near_identical_interviews(_cells(spark, answers), questions).collect()}
    assert near == {1: (3, pytest.approx(0.95)), 3: (1, pytest.approx(0.95))}


def test_interviews_with_more_questions_than_bits_of_a_number(spark):
    names = [f"q{i:03}" for i in range(130)]
    answers = {("SX1", 1): dict.fromkeys(names, 1.0), ("SX1", 2): dict.fromkeys(names[60:], 1.0) | {"q129": None}}
    roles = spark.createDataFrame([("SX1", n, False, True, True, False, False, 130) for n in names], "archive_id string, var_name string, "
                                  "is_country boolean, is_labelled boolean, is_item boolean, is_duration boolean, is_id boolean, n_items long")
    missing = spark.createDataFrame([], "archive_id string, var_name string, value_code string")
    flags = {r["row_pos"]: (r["n_answered"], r["reasons"]) for r in quality.interview_flags(_cells(spark, answers), roles, missing).collect()}
    assert flags == {1: (130, ["straight"]), 2: (69, [])}


def test_interview_answers_are_counted_without_sets(spark, monkeypatch):
    """Sets of names make Spark sort every cell."""
    monkeypatch.setattr(quality.F, "collect_set", None)
    test_interviews_with_more_questions_than_bits_of_a_number(spark)


def test_positions_join_respondents_before_institutions(spark, sf0001):
    plan = jobs.trust(spark, sf0001)
    people = plan.respondents(plan.crosswalk()).withColumn("lrscale", F.col("caseid") * 2.0)
    rows = plan.finish(people, ["lrscale"])
    assert rows.count() == plan.long().count() > 0 and rows.where("lrscale <> caseid * 2").count() == 0
