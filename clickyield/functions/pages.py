"""Expressions that classify and parse page URL paths."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path segments that identify a car product page.
PRODUCT_MARKERS = ("/cars/", "/auto/")

_MAKE_MODEL_PATTERN = (
    rf"\A[^?#]*?(?:{'|'.join(map(re.escape, PRODUCT_MARKERS))})([^/?#]*+/?[^/?#]*+)"
)


def is_product_page(path: Column) -> Column:
    """Check the path and query string for a product marker (case-sensitive); false for null."""
    return path.isNotNull() & reduce(
        or_, (path.contains(marker) for marker in PRODUCT_MARKERS)
    )


def page_type(path: Column) -> Column:
    """Return `car_card` for a product page, otherwise `other`."""
    return F.when(is_product_page(path), "car_card").otherwise("other")


def make_and_model(path: Column) -> Column:
    """Extract up to two path segments after the first marker, ignoring the query and fragment."""
    return F.split(F.regexp_extract(path, _MAKE_MODEL_PATTERN, 1), "/")
