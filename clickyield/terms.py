"""Configurable business terms, such as conversion actions and organic traffic mediums."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from clickyield.schemas import CATEGORY_FIELDS, DESCRIPTIVE_FIELDS

# Terms are inlined as literals in query plans, enabling predicate pushdown to the Parquet scan.
# A settings table with more rows than this is treated as a configuration error.
MAX_TERMS = 100_000

# Defaults for the car-subscription site, used when no settings table is provided.
TARGET_ACTIONS = (
    "sub_car_claim_click",
    "sub_car_claim_submit_click",
    "sub_open_dialog_click",
    "sub_custom_question_submit_click",
    "sub_call_number_click",
    "sub_callback_submit_click",
    "sub_submit_success",
    "sub_car_request_submit_click",
)
ORGANIC_MEDIUMS = ("organic", "referral", "(none)")
SOCIAL_SOURCES = (
    "QxAxdyPLuQMEcrdZWdWb",
    "MvfHsxITijuriZxsqZqt",
    "ISrKoXQCxqqYvAZICvjs",
    "IZEXUFLARCUMynmHNBGo",
    "PlbkrSYoHuZBWfYjYnfw",
    "gVRrcxiDQubJiljoTbGm",
)
PRESENCE_CITIES = ("Moscow", "Moscow Oblast", "Saint Petersburg", "St. Petersburg")
VOCABULARIES = {
    "device_category": ("mobile", "desktop", "tablet"),
    "utm_medium": (
        "banner",
        "cpc",
        "(none)",
        "cpm",
        "referral",
        "organic",
        "email",
        "push",
    ),
    "utm_source": (
        "ZpYIoDJMcFzVoPFsHGJL",
        "fDLlAcSmythWSCVMvqvL",
        "kjsLglQLzykiRbcDiGcD",
    ),
    "geo_country": ("Russia", "unknown"),
    "geo_city": ("Moscow", "Saint Petersburg", "unknown"),
}
FALLBACK_VOCABULARY = ("unknown",)


@dataclass(frozen=True)
class BusinessTerms:
    """Term lists that configure reports and models. Values are compared by exact match."""

    target_actions: tuple[str, ...] = TARGET_ACTIONS
    organic_mediums: tuple[str, ...] = ORGANIC_MEDIUMS
    social_sources: tuple[str, ...] = SOCIAL_SOURCES
    presence_cities: tuple[str, ...] = PRESENCE_CITIES
    vocabularies: Mapping[str, tuple[str, ...]] = field(
        default_factory=VOCABULARIES.copy
    )

    def vocabulary(self, category_type: str) -> tuple[str, ...]:
        """Return the ordered vocabulary for a request field, defaulting to `("unknown",)`."""
        return self.vocabularies.get(category_type, FALLBACK_VOCABULARY)

    @classmethod
    def from_table(cls, terms_df: DataFrame) -> BusinessTerms:
        """Load a (term_id, list_name, term) settings table. Lists with no rows are left empty."""
        rows = terms_df.orderBy("term_id").limit(MAX_TERMS + 1).collect()
        if len(rows) > MAX_TERMS:
            raise ValueError(f"a settings table may hold at most {MAX_TERMS} terms")
        term_lists = defaultdict(list)
        for row in rows:
            term_lists[row.list_name].append(row.term)
        vocab_fields = [
            name
            for name in DESCRIPTIVE_FIELDS
            if name in CATEGORY_FIELDS or term_lists[name]
        ]
        return cls(
            target_actions=tuple(term_lists["target_action"]),
            organic_mediums=tuple(term_lists["organic_medium"]),
            social_sources=tuple(term_lists["social_source"]),
            presence_cities=tuple(term_lists["presence_city"]),
            vocabularies={name: tuple(term_lists[name]) for name in vocab_fields},
        )

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> BusinessTerms:
        """Deserialize terms after a round trip through `dataclasses.asdict` and JSON."""
        term_lists = {
            name: tuple(terms) for name, terms in data.items() if name != "vocabularies"
        }
        vocabularies = {
            name: tuple(terms) for name, terms in data["vocabularies"].items()
        }
        return cls(**term_lists, vocabularies=vocabularies)
