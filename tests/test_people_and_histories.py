"""Duplicate people, timelines, funding days, lengths of stay, plan lists and the
de-identified extract, against plain-Python versions.  All people are made up."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from caseflow.operators import evaluation as X
from caseflow.operators import histories as H
from caseflow.operators import identity as N
from caseflow.plans import jobs
from caseflow.plans.periods import Periods
from tests.builders import d, sources
from tests.oracle import as_bag
from tests.test_brute_force import low, rows, table

YEAR = Periods.window("2024-01-01", "2024-12-31", "2024")


@pytest.fixture(params=("sf0.001", "odd"))
def data(request, root):
    return f"{root}/{request.param}"


def one_edit(a, b):
    """Whether two names are equal or one character inserted, removed or replaced apart."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a == b or a[i + (len(a) == len(b)):] == b[i + 1:])


def expected_pairs(people):
    found = {}
    known = [(p["participant_id"], low(p["first_name"]), low(p["last_name"]), p["birth_date"]) for p in people]
    known = sorted(p for p in known if all(p[1:]))
    for n, (a, f, l, born) in enumerate(known):
        for b, g, m, other in known[n + 1:]:
            near = any((f == x and one_edit(l, y)) or (l == y and one_edit(f, x)) for x, y in ((g, m), (m, g)))
            if born == other and near:
                found[a, b] = "same" if (f, l) == (g, m) else "swapped" if (f, l) == (m, g) else "similar"
    return found


def made_up_people():
    rng = random.Random(8)
    first, last = ["Ann", "Anna", " ANN", "Ana", "Bo", "B", "José", "Jose", "", None], ["Lee", "Leo", "Ann", "lee ", "Li", "Ng"]
    return [{"participant_id": i, "first_name": rng.choice(first), "last_name": rng.choice(last),
             "birth_date": rng.choice([d("2001-02-03"), d("2001-02-04"), None])} for i in range(90)]


def test_duplicate_pairs_match_all_pairs(spark, data):
    for src, people in ((sources(spark, participants=made_up_people()), made_up_people()),
                        (jobs.load_tables(spark, data), table(data, "participants"))):
        found = {(r.participant_id, r.other_id): r.match for r in N.duplicate_participants(src).collect()}
        assert found == expected_pairs(people)


def test_merged_people_and_their_records(spark, tmp_path):
    people = made_up_people()
    group = {p["participant_id"]: p["participant_id"] for p in people}
    for a, b in expected_pairs(people):
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {p: new if g == old else g for p, g in group.items()}
    links = [{"linkage_id": i, "participant_id": i % 100} for i in range(300)]
    src = sources(spark, participants=people, linkages=links)
    found = {r.participant_id: r for r in N.merge_participants(src, str(tmp_path)).collect()}
    sizes = Counter(group.values())
    assert {p: (r.person_id, r.registrations) for p, r in found.items()} == {p: (g, sizes[g]) for p, g in group.items()}
    assert all(r.moved_rows == (3 if r.person_id != p else 0) for p, r in found.items())
    written = spark.read.parquet(str(tmp_path / "linkages"))
    assert written.columns == src.linkages.columns
    assert {r.linkage_id: r.participant_id for r in written.collect()} == {
        i: group.get(i % 100, i % 100) for i in range(300)}
    assert spark.read.parquet(str(tmp_path / "programs")).count() == 0


def test_timeline_lists_every_dated_event(spark, data):
    kinds = [("program start", "programs", "program_start", "program_type"), ("program end", "programs", "program_end", "program_type"),
             ("service start", "services", "service_start", "service_type"), ("service end", "services", "service_end", "service_type"),
             ("contact", "case_sessions", "session_date", "contact_type"), ("referral", "linkages", "linked_date", "linkage_type"),
             ("assessment", "assessments", "assessment_date", "assessment_form"), ("plan", "service_plans", "isp_start", None),
             ("custody", "custody_statuses", "custody_status_date", "custody_status"), ("case start", "court_cases", "case_start", "case_type"),
             ("case outcome", "court_cases", "case_outcome_date", "case_outcome")]
    events = defaultdict(list)
    for order, (kind, name, day, detail) in enumerate(kinds):
        for r in {repr(r): r for r in table(data, name)}.values():
            when = r[day] or (r["arrest_date"] if kind == "case start" else None)
            what = r[detail] if detail else None
            if kind == "referral" and what is None:
                what = r["internal_program"]
            if when is not None:
                events[r["participant_id"]].append((when, order, what is not None, what or "", kind))
    want = []
    for person, own in events.items():
        own.sort()
        for i, (when, _, known, what, kind) in enumerate(own):
            want.append((person, i + 1, when, kind, what if known else None, (when - own[i - 1][0]).days if i else None))
    assert as_bag(jobs.participant_timeline(spark, data).collect()) == as_bag(want)


def test_timeline_of_odd_rows(spark):
    """Repeated rows count once, texts may be missing, and rows without a date or a person are left out."""
    contact = {"participant_id": 1, "session_date": d("2024-01-31"), "contact_type": None, "description": "call"}
    link = {"linkage_id": 5, "participant_id": 1, "linked_date": d("2024-02-01"), "internal_program": "Legal"}
    src = sources(
        spark, case_sessions=[contact, contact, contact | {"description": None}, contact | {"description": ""},
                              contact | {"contact_type": "Visit"}, contact | {"session_date": None}, contact | {"participant_id": None}],
        linkages=[link, link, link | {"linkage_id": 6, "linked_date": None}],
        programs=[{"program_id": 1, "participant_id": 1, "program_start": d("2023-12-31"), "program_end": d("2024-02-01")},
                  {"program_id": 2, "participant_id": 2}])
    assert sorted(tuple(r) for r in H.participant_timeline(src).collect()) == [
        (1, 1, d("2023-12-31"), "program start", None, None), (1, 2, d("2024-01-31"), "contact", None, 31),
        (1, 3, d("2024-01-31"), "contact", None, 0), (1, 4, d("2024-01-31"), "contact", None, 0),
        (1, 5, d("2024-01-31"), "contact", "Visit", 0), (1, 6, d("2024-02-01"), "program end", None, 1),
        (1, 7, d("2024-02-01"), "referral", "Legal", 0)]
    assert H.participant_timeline(sources(spark)).collect() == []


def test_funding_days_are_counted_day_by_day(spark, data):
    t1, t2 = date(2023, 11, 5), date(2024, 4, 2)
    grants = defaultdict(list)
    for g in table(data, "service_grants"):
        if g["grant_id"] is not None:
            grants[g["service_id"]].append(g)
    want = []
    for s in table(data, "services"):
        if s["service_start"] is None:
            continue
        first, last = max(s["service_start"], t1), min(s["service_end"] or t2, t2)
        days = [first + timedelta(i) for i in range((last - first).days + 1)]
        if not days or (s["service_end"] and s["service_end"] < s["service_start"]):
            continue
        paying = [len({g["grant_id"] for g in grants[s["service_id"]]
                       if (g["grant_start"] or s["service_start"]) <= day <= (g["grant_end"] or t2)}) for day in days]
        funded, shared = sum(p > 0 for p in paying), sum(p > 1 for p in paying)
        want.append((s["service_id"], s["participant_id"], s["service_type"], len(days), funded, shared, len(days) - funded))
    assert as_bag(jobs.funding_coverage(spark, data, t1, t2).collect()) == as_bag(want)


def test_adjoining_and_repeated_spans_of_a_grant_pay_once(spark):
    span = {"service_id": 1, "grant_id": 7, "service_start": d("2024-01-01")}
    spans = [span | {"grant_start": d(a), "grant_end": d(b)} for a, b in (
        ("2024-01-01", "2024-01-10"), ("2024-01-11", "2024-01-20"), ("2024-01-05", "2024-01-12"), ("2024-02-02", "2024-02-01"))]
    src = sources(spark, services=[{"service_id": 1, "service_start": d("2024-01-01"), "service_end": d("2024-01-31")}],
                  service_grants=spans + spans + [span | {"grant_id": 8, "grant_start": d("2024-01-20")}])
    found = H.funding_coverage(src, YEAR).first()
    assert (found.service_days, found.funded_days, found.shared_days, found.unfunded_days) == (31, 31, 1, 0)


def test_time_in_program_matches_its_definition(spark, data):
    t2 = date(2024, 6, 30)
    stays = defaultdict(list)
    names = defaultdict(set)
    for p in table(data, "programs"):
        start, end, kind = p["program_start"], p["program_end"], p["program_type"]
        if start is None or start > t2 or (end is not None and end < start):
            continue
        done = end is not None and end <= t2
        stays[low(kind)].append((((end if done else t2) - start).days, done))
        names[low(kind)].add(kind.strip() if kind is not None else None)
    want = []
    for kind, own in stays.items():
        left = 1.0
        for days in sorted({n for n, done in own if done}):
            risk, ended = sum(n >= days for n, _ in own), sum(n == days and done for n, done in own)
            left *= 1 - ended / risk
            want.append((min(names[kind]) if kind is not None else None, days, risk, ended, left))
    assert as_bag(jobs.time_in_program(spark, data, t2).collect()) == as_bag(want)


def test_plan_status_list(spark, data):
    cohort = rows(jobs.period_cohort(spark, data))
    managed = {r["participant_id"] for r in cohort if low(r["service_type"]) == "case management"}
    newest, latest = {}, defaultdict(lambda: date.min)
    for r in cohort:
        if r["program_start"] is not None:
            key = r["participant_id"], low(r["program_type"])
            latest[key] = max(latest[key], r["program_start"])
    custody = {}
    for c in table(data, "custody_statuses"):
        if c["custody_status_id"] > custody.get(c["participant_id"], {"custody_status_id": -1})["custody_status_id"]:
            custody[c["participant_id"]] = c
    forms, plans = defaultdict(list), defaultdict(list)
    for a in table(data, "assessments"):
        if low(a["assessment_form"]) == "assm" and a["assessment_date"] is not None:
            forms[a["participant_id"]].append((a["assessment_date"], a["score"] if a["score"] is not None else -1))
    for p in table(data, "service_plans"):
        plans[p["participant_id"]].append(p)
    for r in cohort:
        pid, start = r["participant_id"], r["program_start"]
        if start is None or start != latest[pid, low(r["program_type"])]:
            continue
        c, (day, score) = custody.get(pid, {}), max(forms[pid], default=(None, -1))
        newest[r["program_id"]] = (
            pid, r["program_id"], r["first_name"], r["last_name"], r["program_type"],
            ((r["program_end"] or jobs.SAMPLE_T2) - start).days, pid in managed, c.get("custody_status"),
            c.get("custody_status_date"), day, score if score >= 0 else None,
            *(max((p[k] for p in plans[pid] if p[k] is not None), default=None) for k in ("isp_start", "latest_update")))
    assert as_bag(jobs.plan_status_list(spark, data).collect()) == as_bag(newest.values())


def test_nobody_stands_out_in_the_extract(spark, data, tmp_path):
    src = jobs.load_tables(spark, data)
    found = X.evaluation_extract(src, str(tmp_path), "made-up secret", k=4).collect()
    groups = Counter(tuple(r)[1:] for r in found)
    assert min(groups.values()) >= 4 and len({r.study_id for r in found}) == len(found)
    again = X.evaluation_extract(src, str(tmp_path), "made-up secret", k=4).collect()
    assert as_bag(found) == as_bag(again)
    other = X.evaluation_extract(src, str(tmp_path / "other"), "another", k=4).collect()
    assert not {r.study_id for r in found} & {r.study_id for r in other}
    programs = spark.read.parquet(str(tmp_path / "programs"))
    assert programs.columns == ["study_id", "program_start_day", "program_end_day", "program_type", "program_status"]
    assert programs.where("program_start_day < 0").count() == 0
    assert programs.select("study_id").distinct().count() == len(found)


def test_details_are_given_up_step_by_step(spark):
    people = [("18-25", "F", "x", "North")] * 3 + [("18-25", "F", "x", "South")] * 2 + [("18-25", "F", "x", "West")] \
        + [("26+", "M", "y", "North"), ("26+", "M", "z", "North"), ("26+", "F", "y", "South")]
    frame = spark.createDataFrame(people, ", ".join(f"_{c} string" for c in X.DETAILS))
    kept = {tuple(r)[:4]: r["_kept"] for r in X.shared_details(frame, 3).collect()}
    # Three keep all; the other three of their kind give up their community; the rest share their age.
    assert kept == {people[0]: 4, people[3]: 3, people[5]: 3, people[6]: 1, people[7]: 1, people[8]: 1}


def test_mediation_outcomes(spark, data):
    taken = [m for m in table(data, "mediations") if m["mediation_start"] and jobs.SAMPLE_T1 <= m["mediation_start"] <= jobs.SAMPLE_T2]
    counts = Counter(low(m["mediation_outcome"]) for m in taken)
    found = jobs.mediation_outcomes(spark, data).collect()
    assert {low(r.mediation_outcome): r["count"] for r in found} == counts
