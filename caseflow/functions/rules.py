"""Business rules of the agency's reports, stated once.

Text values here are compared trimmed and case-blind by the operators.
"""

from __future__ import annotations

# Program types that make up the core caseload (matched as substrings).
CORE_PROGRAMS = ("chd", "community navigation", "violence prevention")

# Program types excluded when tying a court case to an enrollment.
CASE_UNRELATED_PROGRAMS = ("rjcc", "community navigation")

# Staff role -> the service type that role serves.
ROLE_TO_SERVICE = {
    "case manager": "Case Management",
    "assigned attorney": "Legal",
    "outreach worker": "Outreach",
    "therapist": "Therapy",
    "victim services advocate": "Victim Services",
}

# Funder alias -> grant_type as recorded on the funding rows.
GRANT_ALIASES = {
    "idhs": "IDHS VP",
    "idhs_r": "IDHS - R",
    "cvi": "ICJIA - CVI",
    "r3": "ICJIA - R3",
    "scan": "DFSS - SCAN",
    "ryds": "IDHS - RYDS",
}

# Severity rank of a charge class: lower is more severe; unknown classes rank 10.
CHARGE_CLASS_RANK = {
    "felony x": 1,
    "felony 1": 2,
    "felony 2": 3,
    "felony 3": 4,
    "felony 4": 5,
    "misdemeanor a": 6,
}
UNKNOWN_CLASS_RANK = 10

# Communities the agency reports by name; every other address reads 'Other'.
FOCUS_COMMUNITIES = ("North Lawndale", "Austin", "Little Village",
                     "East Garfield Park", "West Garfield Park")

# Sentences that mean prison.
PRISON_SENTENCES = ("idoc", "idjj")

# Age bands (label, lowest age, highest age; None is open) of the funder reports.
PROFILE_AGE_BANDS = (("0-5", 0, 5), ("6-11", 6, 11), ("12-14", 12, 14),
                     ("15-17", 15, 17), ("18-25", 18, 25), ("26+", 26, None))
GRANT_AGE_BANDS = (("11-13", 11, 13), ("14-17", 14, 17), ("18-24", 18, 24), ("25+", 25, None))
CVI_AGE_BANDS = (("Under 18", None, 17), ("18-24", 18, 24), ("25+", 25, None))
YOUTH_AGE_BANDS = (("6-11", 6, 11), ("12-14", 12, 14), ("15-17", 15, 17),
                   ("18-25", 18, 25), ("26+", 26, None))
NEW_CLIENT_AGE_BANDS = (("0-10", 0, 10), ("11-13", 11, 13), ("14-17", 14, 17),
                        ("18-21", 18, 21), ("22+", 22, None))
GENDER_AGE_BANDS = (("13 and Under", None, 13), ("14-15", 14, 15), ("16-17", 16, 17),
                    ("18-20", 18, 20), ("21-24", 21, 24), ("25+", 25, None))

# Contact cadence bands: (label, greatest days per successful contact).
CADENCE_BANDS = (("weekly", 7.0), ("every two weeks", 14.0), ("monthly", 30.4),
                 ("every two months", 60.8))

# Days before a program start within which a custody record still describes the
# person at enrollment.
CUSTODY_LOOKBACK_DAYS = 90

# Seriousness of a court outcome and of a sentence, used to pick each person's
# most serious decided case (higher is more serious; unknown values rank 0).
OUTCOME_RANK = {
    "found guilty": 5,
    "pled guilty": 4,
    "diverted": 3,
    "case dismissed after diversion": 2,
    "sol": 1,
    "nolle prosequi": 1,
    "dismissed": 1,
    "acquitted": 1,
}
SENTENCE_RANK = {
    "idoc": 6,
    "idjj": 6,
    "probation": 4,
    "supervision": 3,
    "conditional discharge": 3,
    "time served": 2,
    "fine": 1,
}

# Charge-class columns of the severity report: (column, classes it counts).
SEVERITY_COLUMNS = (
    ("felony_x", ("felony x",)),
    ("felony_1", ("felony 1",)),
    ("felony_2_4", ("felony 2", "felony 3", "felony 4")),
    ("misdemeanor_a", ("misdemeanor a",)),
)

# Case statuses by which a case has reached sentencing.
SENTENCED_STATUSES = ("case closed", "post-sentencing", "probation")
