"""Search a table of the shop's own ads or other advertisers' ads."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, lower

from martloom.functions.columns import fill_null
from martloom.functions.ratios import round_for_comparison
from martloom.functions.text import build_search_text
from martloom.operators.ranking import get_top_n, with_position


@dataclass(frozen=True)
class AdSearch:
    """Parameters of an ad search.

    Attributes:
        text_columns: Columns to concatenate and search.
        sort_by: Column to sort by; ties are broken by ad id and then by the text columns.
        text: Literal substring to match, case-insensitively.
        filters: Equality filters, keyed by column name.
        descending: Whether to sort ``sort_by`` in descending order.
        limit: Maximum number of results; unlimited by default.
        null_sorts_as: Sort value to use when ``sort_by`` is null; by default nulls sort last.
    """

    text_columns: Sequence[str]
    sort_by: str
    text: str = ""
    filters: Mapping[str, object] = field(default_factory=dict)
    descending: bool = True
    limit: int | None = None
    null_sorts_as: float | None = None


def search_ads(ads: DataFrame, search: AdSearch) -> DataFrame:
    """Return matching ads with a 1-based rank in ``place``. Without a limit, ranking uses a distributed sort."""
    condition = build_search_text(*search.text_columns).contains(
        lower(lit(search.text))
    )
    for column, value in search.filters.items():
        condition &= col(column).eqNullSafe(value)
    sort_key = fill_null(search.sort_by, search.null_sorts_as)
    if dict(ads.dtypes)[search.sort_by] == "double":
        sort_key = round_for_comparison(sort_key)
    primary_order = (
        sort_key.desc_nulls_last() if search.descending else sort_key.asc_nulls_last()
    )
    order_by = [primary_order, *map(asc_nulls_last, ("ad_id", *search.text_columns))]
    if search.limit is not None:
        return get_top_n(ads.filter(condition), order_by, search.limit).select(
            "place", *ads.columns
        )
    ranked, _ = with_position(ads.filter(condition), order_by)
    return ranked.select((col("position") + 1).cast("int").alias("place"), *ads.columns)
