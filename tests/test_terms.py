import pytest

from clickyield.schemas import BUSINESS_TERM_SCHEMA
from clickyield.sources.tables import read_terms
from clickyield.terms import BusinessTerms
from tests.support import make_df

TERM_ROWS = [
    (7, "utm_medium", "cpc"),
    (2, "utm_medium", "mail"),
    (3, "target_action", "buy"),
]


def test_from_table_orders_by_term_id_and_ignores_defaults(spark):
    terms = BusinessTerms.from_table(make_df(spark, BUSINESS_TERM_SCHEMA, TERM_ROWS))
    assert terms.vocabularies["utm_medium"] == ("mail", "cpc")
    assert (terms.target_actions, terms.organic_mediums) == (("buy",), ())


def test_read_terms_returns_defaults_when_table_is_missing(spark, tmp_path):
    assert read_terms(spark, str(tmp_path)) == BusinessTerms()


def test_oversized_terms_table_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr("clickyield.terms.MAX_TERMS", 2)
    with pytest.raises(ValueError, match="at most 2 terms"):
        BusinessTerms.from_table(make_df(spark, BUSINESS_TERM_SCHEMA, TERM_ROWS))


def test_unconfigured_vocabulary_contains_only_unknown():
    assert BusinessTerms().vocabulary("geo_country") == ("Russia", "unknown")
    assert BusinessTerms().vocabulary("device_brand") == ("unknown",)
