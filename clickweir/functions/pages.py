"""Parse and classify the shop's page URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweir.functions.columns import ColumnOrName, as_column

HOME_PAGE = "/"
BASKET_PAGE = "/basket"
PAYMENT_PAGE = "/pay"
ORDER_DONE_PAGE = "/pay/done"
SEARCH_PAGE = "/find"
ITEM_PREFIX = "/item/"


def is_item_page(url: ColumnOrName = "page_url") -> Column:
    return as_column(url).startswith(ITEM_PREFIX)


def page_path(url: ColumnOrName = "page_url") -> Column:
    """Strip the query string and fragment from a URL: `/item/7?tag=a#top` gives `/item/7`."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def page_section(url: ColumnOrName = "page_url") -> Column:
    """Extract the first path segment: `/item/7?tag=a` gives `/item`."""
    return F.substring_index(page_path(url), "/", 2)


def search_term(url: ColumnOrName = "page_url") -> Column:
    """Extract the search term without URL-decoding it: `/find?q=red+hat` gives `red+hat`. Null on other pages."""
    return F.when(
        page_path(url) == SEARCH_PAGE, F.regexp_extract(url, "^[^#]*?[?&]q=([^&#]*)", 1)
    )
