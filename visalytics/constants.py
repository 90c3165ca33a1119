"""Fixed values the analyses depend on.

These are research decisions, not tunables: the phrases that classify a
notice, the hand-checked patches for pairs the scraper got wrong or missed,
code overrides for countries that a code dictionary does not cover, and the
legend of the rejection map.  They are kept together so a reader can audit
them in one place.
"""

from __future__ import annotations

# Code of the merged free-movement bloc in every country-pair table.
BLOC = "EU"

# Phrases of a notice text (case-sensitive, anywhere in the text).
# Tested first: any of these means a visa is needed (waiver 0); visa on
# arrival counts as needed.
VISA_REQUIRED_PHRASES = (
    "Visa is required",
    "Es ist ein Visum erforderlich",
    "Visa may be obtained on arrival",
)
# Tested second: this means the visa is waived (waiver 1).
VISA_NOT_REQUIRED_PHRASE = "Visa is not required"

# Destinations dropped before anything else (Kosovo is also listed as RKS).
DROPPED_DESTINATIONS = ("XKX",)
# Codes dropped at either end of a pair (few observations, unclear status).
DROPPED_CODES = ("ESH", "PSE")
# Codes left out of the waiver network and its maps.
NETWORK_EXCLUDED_CODES = ("TUV",)

# Hand-checked corrections of scraped pairs: (destination, nationality,
# visa_requirement text, waiver).  A patch overwrites an existing pair and
# never adds one.
DYAD_PATCHES = (
    ("CAN", "SOM", "Visa is required.", 0),
    ("CHN", "HKG", "Visa is required.", 0),
    ("BRA", "RKS", "Visa is required.", 0),
    ("ZAF", "RKS", "Visa is required.", 0),
    ("BRA", "CAF", "Visa is required.", 0),
    ("ARE", "ISR", "Visa is required.", 0),
    ("GBR", "NAM", "Visa is not required.", 1),
    ("BGD", "RKS", "Visa may be obtained on arrival.", 0),
    ("BLZ", "PAN", "Visa is not required.", 1),
    ("CHN", "MAC", "Visa is required.", 0),
    ("ARE", "QAT", "Visa is required.", 0),
    ("CHN", "TWN", "Visa is required.", 0),
    ("CUB", "RKS", "Visa is required.", 0),
    ("SRB", "RKS", "Visa is required.", 0),
)

# Waiver corrections used only by the selection model: country -> waiver.
MODEL_WAIVER_PATCHES = (("TWN", 1), ("XKX", 0))

# Free-text country names resolved before pattern matching.
NAME_OVERRIDES = (("Kosovo", "RKS"), ("Grand Total", "Total"))

# Continent and region for codes the dictionary leaves without one.
CONTINENT_OVERRIDES = (("RKS", "Europe"), ("MKD", "Europe"), ("VAT", "Europe"))
REGION_OVERRIDES = (
    ("RKS", "Europe & Central Asia"),
    ("MKD", "Europe & Central Asia"),
    ("TWN", "East Asia & Pacific"),
    ("VAT", "Europe"),
)

# Numeric regime-data codes mapped by hand: code -> ISO3.
REGIME_CODE_OVERRIDES = ((342, "SRB"), (348, "MNE"), (525, "SSD"), (529, "ETH"), (818, "VNM"))

# Membership page: the total row, and the rows whose signing date is fixed.
MEMBERSHIP_TOTAL_ROW = 27
MEMBERSHIP_SIGNED_PATCH_ROWS = (11, 19)
MEMBERSHIP_SIGNED_PATCH_DATE = "1996-12-19"
MEMBERSHIP_URL = "https://encyclopedia.example/wiki/Free_Movement_Area"

# Workbook links: saved-file prefix and link fragments that are not visa statistics.
WORKBOOK_PREFIX = "visa_statistics_"
WORKBOOK_LINK_EXCLUDES = ("bcps", "external_border_crossing", "list_of_consular_presence")
PANEL_FIRST_YEAR = 2015
PANEL_LAST_YEAR = 2020
PANEL_SHEET = 7

# Per-country summary sheet: 1-based cell position of each column.
SHEET_COLUMNS = (
    ("country", 2),
    ("applications", 3),
    ("issued", 4),
    ("issued_ltv", 6),
    ("not_issued", 7),
    ("rejection_rate", 8),
)

# Rejection map legend: left-closed rate cuts and the labels of classes 1-9.
RATE_CUTS = (0.1, 0.2, 0.3, 0.4, 0.5)
MAP_LABELS = (
    "<10%",
    "<20%",
    "<30%",
    "<40%",
    "<50%",
    ">50%",
    "Visa-free entry",
    "Schengen area",
    "No data",
)
# Fill colours of classes 1-9 and of the waiver map's statuses.
MAP_COLORS = ("#fef0d9", "#fdd49e", "#fdbb84", "#fc8d59", "#e34a33", "#b30000", "#a1d99b", "#e0e0e0", "#1a1a1a")
WAIVER_COLORS = (("EU", "#f0f0f0"), ("visa not required", "#636363"), ("visa required", "#cccccc"))
CLASS_VISA_FREE = 7
CLASS_BLOC = 8
CLASS_NO_DATA = 9

# Map features kept, and how features are merged into map units.
MAP_FEATURE_TYPES = ("Sovereign country", "Country")
MAP_EXCLUDED_NAMES = ("Greenland",)
MAP_BLOC_SOVEREIGNS = ("Norway",)
KOSOVO_SOVEREIGN = "Kosovo"
# The two maps code Kosovo differently.
MAP_VARIANT_KOSOVO = (("rejection_map", "XKX"), ("waiver_map", "RKS"))

# Development indicators used by the model: indicator code -> column.
INDICATORS = (("NY.GDP.PCAP.PP.CD", "gdp_pp_pc"), ("SP.POP.TOTL", "population_size"))

# Fee survey CSV header.
FEE_HEADER = "source_iso3,target_iso3,tourist_visa,business_visa,currency,notes"
FEE_COLUMNS = ("source_iso3", "target_iso3", "tourist_visa", "business_visa", "currency", "notes")
