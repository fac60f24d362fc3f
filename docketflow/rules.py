"""Business rules of the eviction-court analysis, kept as data.

Every value here must stay exactly as written: the flat file and the reports
compare case text against these labels verbatim (case- and space-sensitive).
Functions take these as defaults and accept overrides.
"""

from __future__ import annotations

import datetime as _dt

# Eviction moratorium periods, bounds inclusive: statewide, then Multnomah County.
STATE_MORATORIUM = (_dt.date(2020, 3, 22), _dt.date(2021, 6, 30))
MULTNOMAH_MORATORIUM = (_dt.date(2020, 3, 17), _dt.date(2021, 2, 1))
MULTNOMAH = "Multnomah"

# A first-appearance hearing counts only when dated strictly before this day.
FIRST_APPEARANCE_CUTOFF = _dt.date(2022, 9, 9)

# Reports cover filings (county summary) or judgments (weekly report) from this day.
REPORT_SINCE = _dt.date(2022, 1, 1)
WEEKLY_REPORT_LOCATION = "Multnomah"

# Name of the statewide total row of the county summary.
STATE_NAME = "Oregon"

# Final-judgment labels that mean the landlord won possession (current flat file).
GENERAL_JUDGMENTS = (
    "Judgment - General",
    "Judgment - General Creates Lien",
    "Judgment - Corrected General",
    "Judgment - Corrected General Creates Lien",
    "Amended Judgment - General",
    "Amended Judgment - General Creates Lien",
)

# Legacy flat file: any judgment of these types sets Judgment_General.
LEGACY_GENERAL_JUDGMENTS = (
    "Judgment - General",
    "Judgment - Corrected General",
    "Amended Judgment - General",
    "Amended Judgment - Corrected General",
    "Judgment - General Creates Lien",
    "Judgment - Corrected General Creates Lien",
    "Amended Judgment - General Creates Lien",
)

# Legacy flat file: any judgment of these types sets Judgment_Creates_Lien.
LEGACY_LIEN_JUDGMENTS = (
    "Judgment - General Creates Lien",
    "Judgment - Supplemental Creates Lien",
    "Judgment - Limited Creates Lien",
    "Judgment - General Dismissal Creates Lien",
    "Judgment - Limited Dismissal Creates Lien",
    "Judgment - Corrected General Creates Lien",
    "Judgment - Corrected Supplemental Creates Lien",
    "Amended Judgment - General Creates Lien",
    "Amended Judgment - Supplemental Creates Lien",
    "Amended Judgment - Limited Creates Lien",
    "Amended Judgment - Corrected General Creates Lien",
    "Amended Judgment - Corrected Limited Creates Lien",
    "Amended Judgment - Corrected Supplemental Creates Lien",
)

# Legacy flat file: any judgment of these types sets Judgment_Dismissal.
LEGACY_DISMISSAL_JUDGMENTS = (
    "Judgment - General Dismissal",
    "Judgment - Limited Dismissal",
    "Amended Judgment - General Dismissal",
)

# Event titles that count as a first appearance (FA flag).
FIRST_APPEARANCE_TITLES = (
    "Hearing - Landlord/Tenant",
    "Hearing - Initial Appearance",
    "Hearing",
    "Appearance",
)

# Event titles that show a stipulated agreement or non-compliance (SA flag).
STIPULATION_TITLES = (
    "Affidavit/Declaration - Non-Compliance",
    "Agreement",
    "Agreement - Mediation",
    "Hearing - Mediation",
    "Hearing - Non Compliance",
    "Notice - Non-Compliance",
    "Order - Stipulated",
)

# Hearing results recorded as a failure to appear (legacy FTA flags, exact match).
FTA_RESULTS = ("FTA - Default", "Failure to Appear")
FTA_DEFAULT_RESULT = "FTA - Default"

# Regular expressions; (?i) where the match ignores case. All are unanchored.
SUPPLEMENTAL_TYPE = r"(?i)supplemental"
UNDONE_DECISION = r"(?i)vacated|set aside|set-aside"
LIEN_TYPE = r"(?i)lien"
VACATED_DECISION = r"(?i)vacated"
STIPULATED_DECISION = r"(?i)stip"
WRIT_TITLE = r"(?i)writ"
HEARING_TITLE = r"(?i)hearing"
FTA_RESULT = r"(?i)Failure to Appear|FTA"
DEFAULT_DECISION = r"(?i)FTA|default"
PENDING_STATUS = r"Appeal|Arbitration|Reinstated|Stayed|Closed"
DISMISSAL_LABEL = "Dismissal"
NAME_SPLIT = r", |; "

# Leading M/D/YYYY of a stored date text; anything after it is ignored.
DATE_PREFIX = r"^\s*(\d{1,2}/\d{1,2}/\d{4})"

# Text written for a missing value inside joined lists, and the list separator.
NULL_TOKEN = "NA"
LIST_SEPARATOR = "; "

# Search grid of the crawl: windows of 15 days from 1 January, 25 per year.
WINDOW_STEP_DAYS = 15
WINDOW_LENGTH_DAYS = 14
WINDOWS_PER_YEAR = 25

# Party sides as written on the case page.
DEFENDANT, AGENT, PLAINTIFF = "Defendant", "Agent", "Plaintiff"
PARTY_SIDES = (DEFENDANT, AGENT, PLAINTIFF)

# Base of the court portal, used to make document links absolute.
PORTAL_BASE_URL = "https://records.court-portal.invalid/"

# Caption of the optional related-cases table on a case page.
RELATED_CASES_CAPTION = "Related Case Information"
# Header of the docket row after which the other events and hearings follow.
OTHER_EVENTS_HEADER = "OTHER EVENTS AND HEARINGS"
# Case-type prefix on listing pages.
CASE_TYPE_PREFIX = "Landlord/Tenant - "
