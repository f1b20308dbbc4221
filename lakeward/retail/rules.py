"""Business rules: thresholds, lookup mappings, reporting dates and data quality rules.

These are the default parameter values for the cleaning and scoring functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from operator import ge, le, lt

from lakeward.functions.labels import Bands

# As-of dates for calculating customer tenure and purchase recency.
TENURE_AS_OF = datetime(2024, 1, 1)
RECENCY_AS_OF = datetime(2024, 1, 31)

# Bands for sale amount, product list price and customer tenure in days.
AMOUNT_CATEGORIES = Bands(lt, {20: "Low", 50: "Medium"}, otherwise="High")
PRICE_TIERS = Bands(lt, {20: "Budget", 50: "Standard"}, otherwise="Premium")
TENURE_SEGMENTS = Bands(lt, {90: "New", 365: "Regular"}, otherwise="Loyal")


@dataclass(frozen=True)
class RfmBands:
    """Scoring bands for days since the last purchase, purchase count and total spend."""

    recency: Bands
    frequency: Bands
    monetary: Bands


RFM_BANDS = RfmBands(
    recency=Bands(le, {10: "3-Recent", 20: "2-Moderate"}, otherwise="1-Inactive"),
    frequency=Bands(ge, {15: "3-Frequent", 10: "2-Regular"}, otherwise="1-Rare"),
    monetary=Bands(ge, {800: "3-High", 500: "2-Medium"}, otherwise="1-Low"),
)

# Maps point-of-sale payment method spellings to canonical names.
PAYMENT_METHODS = {
    "credit_card": "Credit Card",
    "credit card": "Credit Card",
    "creditcard": "Credit Card",
    "debit_card": "Debit Card",
    "debit card": "Debit Card",
    "debitcard": "Debit Card",
    "cash": "Cash",
    "digital_wallet": "Digital Wallet",
    "digital wallet": "Digital Wallet",
    "digitalwallet": "Digital Wallet",
}

# Maps CRM country abbreviations to canonical names.
COUNTRY_ALIASES = {
    "USA": "United States",
    "US": "United States",
    "U.S.A.": "United States",
    "UK": "United Kingdom",
    "U.K.": "United Kingdom",
}

# Maps canonical country names to sales regions.
COUNTRY_REGIONS = {
    "United States": "North America",
    "Canada": "North America",
    "United Kingdom": "Europe",
    "Germany": "Europe",
    "France": "Europe",
}

# Not-null and uniqueness constraints for each cleaned dataset.
TRANSACTION_RULES = {
    "no_nulls": [
        "transaction_id",
        "customer_id",
        "product_id",
        "amount",
        "payment_method",
    ],
    "unique": ["transaction_id"],
}
CUSTOMER_RULES = {
    "no_nulls": ["customer_id", "email"],
    "unique": ["customer_id", "email"],
}
PRODUCT_RULES = {
    "no_nulls": ["product_id", "product_name", "category"],
    "unique": ["product_id"],
}

# Sensitivity tags for transaction columns.
TRANSACTION_COLUMN_TAGS = {
    "customer_id": "personal_identifiers",
    "amount": "financial_data",
    "payment_method": "financial_data",
}
