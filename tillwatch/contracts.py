"""Versioned payload contracts for the five payment sources.

Published contracts are immutable. To accept a new field, add a version here: validation, the
feed schemas and Silver's columns are all derived from this list.
"""

from __future__ import annotations

from dataclasses import dataclass

from tillwatch.functions.money import MONEY_TYPE

# Fields present in every payload.
SHARED_FIELDS = (
    "transaction_id",
    "user_id",
    "amount",
    "transaction_timestamp",
    "location_city",
    "source",
    "schema_version",
)
COMMON_FIELDS = (*SHARED_FIELDS, "transaction_type")
# Personal identifiers (PII), which are tokenized before anything is stored.
IDENTIFIER_FIELDS = ("user_id", "no_rekening")
# Spark types of the non-string fields.
FIELD_TYPES = {
    "amount": MONEY_TYPE,
    "transaction_timestamp": "timestamp",
    "cashback_amount": MONEY_TYPE,
}


@dataclass(frozen=True)
class PayloadContract:
    """The optional fields that one version of a source's payload adds to the common fields."""

    source: str
    version: str
    own_fields: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"{self.source}/{self.version}"


CONTRACTS = (
    PayloadContract("bca", "1.0", ("no_rekening", "bca_terminal_id")),
    PayloadContract("mandiri", "1.0", ("no_rekening", "mandiri_channel")),
    PayloadContract("gopay", "1.0", ("gopay_merchant_id", "payment_method")),
    PayloadContract("ovo", "1.0", ("ovo_merchant_name", "cashback_amount")),
    PayloadContract(
        "visa", "1.0", ("card_last_four", "merchant_category_code", "merchant_name")
    ),
    PayloadContract(
        "bca", "2.0", ("no_rekening", "bca_terminal_id", "merchant_category")
    ),
)

# The reporting category of each source.
SOURCE_CATEGORIES = {
    "bca": "Bank Transfer",
    "mandiri": "Bank Transfer",
    "gopay": "E-Wallet",
    "ovo": "E-Wallet",
    "visa": "Credit Card",
}

SOURCES = tuple(dict.fromkeys(contract.source for contract in CONTRACTS))
SOURCE_SPECIFIC_FIELDS = tuple(
    dict.fromkeys(name for contract in CONTRACTS for name in contract.own_fields)
)
PAYLOAD_FIELDS = (*COMMON_FIELDS, *SOURCE_SPECIFIC_FIELDS)

TOPIC_PREFIX = "transactions."
TRANSACTION_TOPICS = tuple(TOPIC_PREFIX + source for source in SOURCES)
ALERT_TOPIC = "fraud.alerts"


def get_field_type(field: str) -> str:
    """Return the Spark type used to store a payload field."""
    return FIELD_TYPES.get(field, "string")


def get_contracts_with_field(field: str) -> list[PayloadContract]:
    """Return the contracts that declare ``field`` as a source-specific field."""
    return [contract for contract in CONTRACTS if field in contract.own_fields]
