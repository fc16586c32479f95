"""Fixed dimension lists: funnel steps, RFM segments, countries and Egyptian governorates.

These are small literal tables (at most a few dozen rows) and are the only frames the
operators broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Funnel steps in dashboard order: (step number, event type).
FUNNEL_STEPS = [
    (1, "view_session"),
    (2, "add_to_cart"),
    (3, "begin_checkout"),
    (4, "add_shipping_info"),
    (5, "add_payment_info"),
    (6, "purchase"),
]

# Event types a browser may report itself; every other client type is rejected.
CLIENT_EVENT_TYPES = ["add_to_cart", "add_shipping_info", "add_payment_info"]

# RFM segments in dashboard order.
RFM_SEGMENTS = ["champions", "loyal", "new_customers", "promising", "at_risk", "lost"]

# Order statuses that count as sales.
VALID_STATUSES = ["wc-completed", "wc-processing", "wc-on-hold", "wc-refunded"]

# Country names shown when the store supplies none: ISO code and English name.
COUNTRY_NAMES = [
    ("EG", "Egypt"),
    ("SA", "Saudi Arabia"),
    ("AE", "United Arab Emirates"),
    ("KW", "Kuwait"),
    ("QA", "Qatar"),
    ("OM", "Oman"),
    ("BH", "Bahrain"),
    ("JO", "Jordan"),
    ("IQ", "Iraq"),
    ("LB", "Lebanon"),
    ("LY", "Libya"),
    ("MA", "Morocco"),
    ("DZ", "Algeria"),
    ("TN", "Tunisia"),
    ("SD", "Sudan"),
    ("YE", "Yemen"),
    ("US", "United States"),
    ("GB", "United Kingdom"),
    ("CA", "Canada"),
    ("DE", "Germany"),
    ("FR", "France"),
    ("TR", "Turkey"),
]

# Egyptian governorates: store state alias and name. The region code is 'EG-' + alias.
EG_REGIONS = [
    ("C", "Cairo"),
    ("ALX", "Alexandria"),
    ("GZ", "Giza"),
    ("QAL", "Qalyubia"),
    ("DK", "Dakahlia"),
    ("BH", "Beheira"),
    ("FYM", "Faiyum"),
    ("GH", "Gharbia"),
    ("KB", "Monufia"),
    ("IS", "Ismailia"),
    ("SUZ", "Suez"),
    ("PTS", "Port Said"),
    ("ASW", "Aswan"),
    ("AST", "Asyut"),
    ("BNS", "Beni Suef"),
    ("DA", "Damietta"),
    ("KSH", "Kafr el-Sheikh"),
    ("LX", "Luxor"),
    ("MN", "Minya"),
    ("MS", "Matrouh"),
    ("NS", "North Sinai"),
    ("SHG", "Sohag"),
    ("SHR", "Sharqia"),
    ("SS", "South Sinai"),
    ("WAD", "New Valley"),
    ("BA", "Red Sea"),
    ("QNA", "Qena"),
]
# Extra state aliases: alias -> governorate alias.
EG_EXTRA_ALIASES = [("KH", "C")]


def countries(spark: SparkSession) -> DataFrame:
    """Fallback country names by ISO code."""
    return spark.createDataFrame(COUNTRY_NAMES, "code string, name string")


def eg_regions(spark: SparkSession) -> DataFrame:
    """One row per governorate: code ('EG-' + alias) and name."""
    return spark.createDataFrame([(f"EG-{a}", n) for a, n in EG_REGIONS], "code string, name string")


def eg_region_aliases(spark: SparkSession) -> DataFrame:
    """State alias -> governorate code, including extra aliases."""
    rows = [(a, f"EG-{a}") for a, _ in EG_REGIONS] + [(x, f"EG-{a}") for x, a in EG_EXTRA_ALIASES]
    return spark.createDataFrame(rows, "alias string, code string")
