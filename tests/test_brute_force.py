"""Queries without reference SQL, checked against plain-Python versions of their
rules over the same rows.  Inputs that have their own reference SQL (the
period cohort, the case ledger, service staffing) are taken from Spark."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from caseflow.plans import jobs
from tests.oracle import as_bag

T1, T2 = jobs.SAMPLE_T1, jobs.SAMPLE_T2
DATASETS = ("sf0.001", "odd")


def table(data, name):
    return pq.read_table(f"{data}/{name}.parquet").to_pylist()


def low(v):
    return v.strip().lower() if v is not None else None


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(params=DATASETS)
def data(request, root):
    return f"{root}/{request.param}"


def test_participant_teams(spark, data):
    cohort = rows(jobs.period_cohort(spark, data))
    open_rows = [r for r in cohort if r["program_end"] is None and r["service_end"] is None]

    def role(t):
        t = low(t) or ""
        if t.startswith("outreach"):
            return "outreach"
        if t.startswith("case"):
            return "case management"
        if "attorney" in t:
            return "legal"
        return None

    staff = [a for a in table(data, "staff_assignments")
             if low(a["staff_active"]) == "yes" and a["staff_end_date"] is None
             and a["staff_team"] is not None and role(a["staff_type"])]
    services = {(r["participant_id"], r["service_id"], low(r["service_type"])) for r in open_rows}
    matched = defaultdict(set)
    for pid, sid, key in services:
        for a in staff:
            if a["participant_id"] == pid and role(a["staff_type"]) == key:
                matched[pid].add((sid, key, a["staff_team"]))
    want = []
    names = {}
    for r in open_rows:
        names[r["participant_id"]] = (r["first_name"], r["last_name"], r["case_managers"],
                                      r["outreach_workers"], r["attorneys"])
    for pid, n in names.items():
        m = matched.get(pid, set())

        def joined(values):
            values = sorted(set(values))
            return ", ".join(values) if values else None

        types = len({k for _, k, _ in m})
        hits = defaultdict(set)
        for sid, _, team in m:
            hits[team].add(sid)
        want.append((pid, *n, joined(t for _, k, t in m if k == "case management"),
                     joined(t for _, k, t in m if k == "outreach"),
                     joined(t for _, k, t in m if k == "legal"),
                     joined(t for t, s in hits.items() if len(s) >= types)))
    got = jobs.participant_teams(spark, data).collect()
    assert as_bag(got) == as_bag(want)


def test_plan_compliance(spark, data):
    cohort = rows(jobs.period_cohort(spark, data))
    custody = {}
    for c in sorted(table(data, "custody_statuses"), key=lambda c: c["custody_status_id"]):
        custody[c["participant_id"]] = c["custody_status"]
    assm = {a["participant_id"] for a in table(data, "assessments")
            if low(a["assessment_form"]) == "assm"}
    plans = {p["participant_id"] for p in table(data, "service_plans")}
    latest = {}
    lowest = (0, "")

    def order(r):
        return tuple((1, v) if v is not None else lowest for v in (r["service_start"],
                                                                    r["service_end"]))

    for r in cohort:
        if low(r["service_type"]) != "case management":
            continue
        pid = r["participant_id"]
        if pid not in latest or order(r) > order(latest[pid]):
            latest[pid] = r
    counts = defaultdict(lambda: [0, 0, 0, 0, 0])
    for pid, r in latest.items():
        end = min(r["service_end"] or T2, T2)
        days = (end - r["service_start"]).days if r["service_start"] else None
        optional = low(custody.get(pid)) == "in custody" or (days is not None and days <= 45)
        label = "plan optional" if optional else "plan required"
        a, p = pid in assm, pid in plans
        c = counts[label]
        c[0] += 1
        c[1 if a and p else 2 if a else 3 if p else 4] += 1
    want = [(k, *v) for k, v in counts.items()]
    assert as_bag(jobs.plan_compliance(spark, data).collect()) == as_bag(want)


def _rank(c):
    ranks = {"felony x": 1, "felony 1": 2, "felony 2": 3, "felony 3": 4, "felony 4": 5,
             "misdemeanor a": 6}
    return ranks.get(low(c), 10)


def _member_cases(spark, data):
    members = {r["participant_id"] for r in rows(jobs.period_cohort(spark, data))}
    ledger = rows(jobs.C.case_ledger(jobs.load_tables(spark, data)))
    return [c for c in ledger if c["participant_id"] in members]


def test_case_breakdown_default(spark, data):
    cases = []
    for c in _member_cases(spark, data):
        od = c["case_outcome_date"]
        live = (od is not None and T1 <= od <= T2) or (
            od is None and (c["case_end"] is None or c["case_end"] >= T1))
        if live and (c["case_start"] is None or c["case_start"] <= T2):
            cases.append(c)
    best = {}
    for c in cases:
        best[c["participant_id"]] = min(best.get(c["participant_id"], 99),
                                        _rank(c["class_prior_to_trial_plea"]))
    groups = defaultdict(set)
    for c in cases:
        if _rank(c["class_prior_to_trial_plea"]) == best[c["participant_id"]]:
            groups[(c["class_type"], c["fel_reduction"])].add(c["mycase_id"])
    want = [(*k, len(v)) for k, v in groups.items()]
    assert as_bag(jobs.case_breakdown(spark, data).collect()) == as_bag(want)


def test_severity_by_attorney(spark, data):
    cases = [c for c in _member_cases(spark, data)
             if (c["case_start"] is None or c["case_start"] <= T2)
             and (c["case_outcome_date"] is None or c["case_outcome_date"] >= T1)]
    best = {}
    for c in cases:
        best[c["participant_id"]] = min(best.get(c["participant_id"], 99),
                                        _rank(c["class_prior_to_trial_plea"]))
    worst = [c for c in cases if _rank(c["class_prior_to_trial_plea"]) == best[c["participant_id"]]]
    buckets = {"felony x": 0, "felony 1": 1, "felony 2": 2, "felony 3": 2, "felony 4": 2,
               "misdemeanor a": 3}

    def counts(group):
        out = [set() for _ in range(5)]
        for c in group:
            b = buckets.get(low(c["class_prior_to_trial_plea"]))
            if b is not None:
                out[b].add(c["mycase_id"])
            out[4].add(c["mycase_id"])
        return [len(s) for s in out]

    by = defaultdict(list)
    for c in worst:
        by[c["attorney"].strip() if c["attorney"] is not None else None].append(c)
    want = [(k, *counts(v)) for k, v in by.items()] + [("Total", *counts(worst))]
    got = jobs.severity_by_team(spark, data, attorneys=True).collect()
    assert as_bag(got) == as_bag(want)


def test_audit_custody(spark, data):
    scoped = rows(jobs._scoped_cases(spark, data, T1, T2, True, False)[1])
    custody = defaultdict(list)
    for c in table(data, "custody_statuses"):
        custody[c["participant_id"]].append(c)
    want = []
    by_person = defaultdict(list)
    for c in scoped:
        by_person[c["participant_id"]].append(c)
    for pid, cases in by_person.items():
        mine = custody.get(pid, [])
        if not any(c["custody_status_date"] is not None for c in mine):
            want += [(c["mycase_id"], pid, c["attorney"], c["case_name"],
                      "No dated custody status", None) for c in cases]
            continue
        top = max(mine, key=lambda c: c["custody_status_id"])
        dated = [c["case_outcome_date"] for c in cases if c["case_outcome_date"] is not None]
        if not dated:
            continue
        for c in cases:
            if c["case_outcome_date"] != max(dated):
                continue
            prison = low(c["sentence"]) in ("idoc", "idjj")
            held = low(top["custody_status"]) == "in custody"
            if prison and not held and top["custody_status_date"] is not None \
                    and c["case_outcome_date"] > top["custody_status_date"]:
                item = "Prison sentence but not in custody"
            elif held and not prison:
                item = "In custody without prison sentence"
            else:
                continue
            want.append((c["mycase_id"], pid, c["attorney"], c["case_name"], item))
    got = [tuple(r)[:5] if r.item != "No dated custody status" else tuple(r)
           for r in jobs.audit_custody(spark, data).collect()]
    assert as_bag(got) == as_bag(want)


def test_worklist_stacks_the_case_audits(spark, data):
    parts = [jobs.audit_missing_case_number, jobs.audit_custody, jobs.audit_attorney_mismatch,
             jobs.audit_unlinked_cases, jobs.audit_missing_charge_class,
             jobs.audit_undated_outcomes]
    want = []
    for part in parts:
        want += [(r.attorney, r.participant_id, r.mycase_id, r.item)
                 for r in part(spark, data).collect()]
    got = jobs.audit_case_worklist(spark, data).collect()
    assert as_bag((r.attorney, r.participant_id, r.mycase_id, r.item) for r in got) == as_bag(want)
    people = {p["participant_id"]: p for p in table(data, "participants")}
    cases = {c["mycase_id"]: c for c in table(data, "court_cases")}
    for r in got:
        case_name = cases[r.mycase_id]["case_name"]
        p = people.get(r.participant_id, {})
        client = " ".join(v for v in (p.get("first_name"), p.get("last_name")) if v is not None)
        assert r.name == (case_name if case_name is not None else (client if p else None))


def test_service_detail_stacks_its_parts(spark, data):
    want = []
    for label, part in (("in_kind", jobs.grant_in_kind), ("touchpoints", jobs.grant_touchpoints),
                        ("session_topics", jobs.grant_session_topics)):
        want += [(label, *r) for r in part(spark, data).collect()]
    assert as_bag(jobs.grant_service_detail(spark, data).collect()) == as_bag(want)


def test_grant_touchpoints(spark, data):
    grant = rows(jobs.grant_cohort(spark, data))
    flags = defaultdict(lambda: [False, False])
    for r in grant:
        flags[r["participant_id"]][0] |= r["new_client"] == "new"
        flags[r["participant_id"]][1] |= r["new_client"] == "continuing"

    def inside(v):
        return v is not None and T1 <= v <= T2

    hit = defaultdict(set)
    for p in table(data, "service_plans"):
        if p["participant_id"] in flags and inside(p["latest_update"]):
            hit["Plan update"].add(p["participant_id"])
    for a in table(data, "assessments"):
        pid, form, day = a["participant_id"], low(a["assessment_form"]), a["assessment_date"]
        if pid not in flags or day is None:
            continue
        if form == "assm" and inside(day):
            hit["ASSM assessment"].add(pid)
        if form == "outreach eligibility" and inside(day):
            hit["Eligibility screening"].add(pid)
        if form in ("safety assessment", "safety intervention") and inside(day):
            hit["Safety assessment or intervention"].add(pid)
    for s in table(data, "case_sessions"):
        pid = s["participant_id"]
        if pid in flags and inside(s["session_date"]) and low(s["successful_contact"]) == "yes":
            hit[low(s["contact_type"])].add(pid)
    fixed = ("Plan update", "ASSM assessment", "Eligibility screening",
             "Safety assessment or intervention")
    want = [(k, sum(flags[p][0] for p in v), sum(flags[p][1] for p in v))
            for k, v in hit.items() if k in fixed or v]
    want += [(k, 0, 0) for k in fixed if k not in hit]
    assert as_bag(jobs.grant_touchpoints(spark, data).collect()) == as_bag(want)


def test_adhoc_example_matches_the_operators(spark, data):
    got = {r.program_type: (r.people, r.new_people) for r in jobs.adhoc_sql(spark, data).collect()}
    cohort = rows(jobs.period_cohort(spark, data))
    people, new = defaultdict(set), defaultdict(set)
    for r in cohort:
        people[r["program_type"]].add(r["participant_id"])
        if r["program_start"] is not None and T1 <= r["program_start"] <= T2:
            new[r["program_type"]].add(r["participant_id"])
    assert got == {k: (len(v), len(new[k])) for k, v in people.items()}


def test_example_report_rows_match_their_metrics(spark, root):
    data = f"{root}/sf0.001"
    digest = jobs.data_digest_report(spark, data, T1, T2)
    flow = {r.row_key: int(r.value) for r in
            digest.where("title = 'caseload flow'").collect()}
    assert flow == {f"status={r.status}": r["count"]
                    for r in jobs.caseload_flow(spark, data, T1, T2).collect()}
    funder = jobs.funder_quarterly_report(spark, data, T1, T2)
    totals = {(r.row_key, r.measure): int(r.value) for r in
              funder.where("title = 'grant enrollment, grant idhs'").collect()}
    for r in jobs.grant_enrollment(spark, data, T1, T2).collect():
        for m in ("clients", "new", "continuing", "discharged"):
            assert totals[(f"service_type={r.service_type if r.service_type is not None else 'NULL'}",
                           m)] == r[m]


ASSM_FIELDS = ("edu_adult", "edu_juv", "employment", "family_relations", "peer_relations",
               "legal", "community_involvement", "mental_health", "substance_abuse", "safety",
               "housing", "food", "life_skills", "mobility")


def test_improvement_by_goal(spark, data):
    import re
    cohort = rows(jobs.period_cohort(spark, data))
    start = {}
    for r in cohort:
        if low(r["program_type"]) != "rjcc" and r["program_type"] is not None \
                and r["program_start"] is not None:
            pid = r["participant_id"]
            start[pid] = min(start.get(pid, r["program_start"]), r["program_start"])
    days = defaultdict(dict)
    for a in table(data, "assessments"):
        pid, day = a["participant_id"], a["assessment_date"]
        if (low(a["assessment_form"]) != "assm" or day is None or a["score"] is None
                or a["score"] <= 0 or pid not in start or day < start[pid]):
            continue
        scores = days[pid].setdefault(day, {})
        for f in ASSM_FIELDS:
            v = (a["domain_scores"] or {}).get(f)
            if v is not None:
                scores[f] = max(scores.get(f, v), v)

    def improved(pid, field):
        first = min(days[pid])
        base = days[pid][first].get(field)
        later = [s[field] for d, s in days[pid].items() if d > first and field in s]
        return base is not None and bool(later) and max(later) > base

    def field_of(goal_domain):
        key = low(goal_domain)
        if key is None:
            return None
        return {"education (adult)": "edu_adult", "education (juvenile)": "edu_juv"}.get(
            key, re.sub(r"[^a-z]+", "_", key))

    planned = defaultdict(set)
    for p in table(data, "service_plans"):
        pid = p["participant_id"]
        if len(days.get(pid, {})) < 2 or p["isp_start"] is None or p["isp_start"] < start[pid]:
            continue
        for g in p["goals"] or []:
            field = field_of(g["goal_domain"])
            if field is not None:
                planned[pid].add(field)
    per_domain = defaultdict(lambda: [set(), set()])
    anyone = [set(), set()]
    for pid, fields in planned.items():
        for f in fields:
            per_domain[f][0].add(pid)
            anyone[0].add(pid)
            if f in ASSM_FIELDS and improved(pid, f):
                per_domain[f][1].add(pid)
                anyone[1].add(pid)
    want = [(f, len(a), len(b)) for f, (a, b) in per_domain.items()]
    if planned:
        want.append(("ANY DOMAIN", len(anyone[0]), len(anyone[1])))
    assert as_bag(jobs.improvement_by_goal(spark, data).collect()) == as_bag(want)


def test_referral_coverage(spark, data):
    from datetime import timedelta
    cohort = rows(jobs.period_cohort(spark, data))
    start = {}
    for r in cohort:
        if low(r["service_type"]) == "case management":
            pid, s = r["participant_id"], r["program_start"]
            if pid not in start:
                start[pid] = s
            elif s is not None:
                start[pid] = s if start[pid] is None else min(start[pid], s)
    latest = {}
    for c in table(data, "custody_statuses"):
        if c["custody_status_date"] is None:
            continue
        key = (c["custody_status_date"], c["custody_status_id"])
        if c["participant_id"] not in latest or key > latest[c["participant_id"]][0]:
            latest[c["participant_id"]] = (key, c)
    linked = set()
    for link in table(data, "linkages"):
        pid = link["participant_id"]
        if pid not in start or low(link["client_initiated"]) == "yes" or start[pid] is None:
            continue
        since = ((link["linked_date"] is not None and link["linked_date"] >= start[pid])
                 or (link["start_date"] is not None and link["start_date"] >= start[pid]))
        if since and link["linked_date"] is not None and T1 <= link["linked_date"] <= T2:
            linked.add(pid)
    groups = defaultdict(lambda: [0, 0])
    for pid, s in start.items():
        newness = "continuing" if s is not None and (T2 - s).days > 45 else "new"
        held = False
        if pid in latest and s is not None:
            c = latest[pid][1]
            held = (low(c["custody_status"]) == "in custody"
                    and c["custody_status_date"] >= s - timedelta(days=60))
        g = groups[(newness, "in custody" if held else "not in custody")]
        g[0] += 1
        g[1] += pid in linked
    want = [(*k, a, b, b / a) for k, (a, b) in groups.items()]
    assert as_bag(jobs.referral_coverage(spark, data).collect()) == as_bag(want)


def test_school_work_outcomes(spark, data):
    from datetime import timedelta
    cohort = [r for r in rows(jobs.period_cohort(spark, data))
              if low(r["service_type"]) == "case management"]
    per = {}
    for r in cohort:
        p = per.setdefault(r["participant_id"], {"program_start": None, "service_start": None,
                                                  "birth_date": None})
        for k in ("program_start", "service_start"):
            if r[k] is not None:
                p[k] = r[k] if p[k] is None else min(p[k], r[k])
        if r["birth_date"] is not None:
            p["birth_date"] = r["birth_date"] if p["birth_date"] is None else max(
                p["birth_date"], r["birth_date"])
    latest = {}
    for c in table(data, "custody_statuses"):
        if c["custody_status_date"] is None:
            continue
        key = (c["custody_status_date"], c["custody_status_id"])
        if c["participant_id"] not in latest or key > latest[c["participant_id"]][0]:
            latest[c["participant_id"]] = (key, c)
    intake = {p["participant_id"]: p for p in table(data, "participants")}
    links = defaultdict(list)
    for link in table(data, "linkages"):
        if link["start_date"] is not None:
            links[link["participant_id"]].append(link)
    groups = defaultdict(lambda: [0] * 7)
    for pid, p in per.items():
        ps, ss, born = p["program_start"], p["service_start"], p["birth_date"]
        age = None if ss is None or born is None else (ss - born).days // 365.25
        age_group = "missing" if age is None else "juvenile" if age <= 18 else "adult"
        newness = "cont" if ss is not None and (T2 - ss).days > 45 else "new"
        held = False
        if pid in latest and ps is not None:
            c = latest[pid][1]
            held = (low(c["custody_status"]) == "in custody"
                    and c["custody_status_date"] >= ps - timedelta(days=60))
        person = intake.get(pid, {})
        fresh = (person.get("intake_date") is not None and ps is not None
                 and person["intake_date"] >= ps)
        enrolled = fresh and low(person.get("currently_enrolled")) == "yes"
        employed = fresh and low(person.get("currently_employed")) == "yes"
        mine = [x for x in links.get(pid, []) if ps is not None and x["linked_date"] is not None
                and x["linked_date"] >= ps]
        school = any("education" in (low(x["linkage_type"]) or "") for x in mine)
        job = any(w in (low(x["linkage_type"]) or "") for x in mine for w in ("employ", "work"))
        g = groups[(age_group, newness, "in custody" if held else "not in custody")]
        for i, flag in enumerate((True, enrolled, school, school and not enrolled, employed, job,
                                  job and not employed)):
            g[i] += bool(flag)
    want = [(*k, *v) for k, v in groups.items()]
    assert as_bag(jobs.school_work_outcomes(spark, data).collect()) == as_bag(want)
