"""Mappings from political-bias ratings and sentiments to sides and numeric scores."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from newslens.functions.columns import ColumnOrName, as_column

# The five ratings and their scores, ordered from left to right.
BIAS_SCORES = {
    "left": -2,
    "leaning left": -1,
    "center": 0,
    "leaning right": 1,
    "right": 2,
}
BIAS_SIDES = {
    "left": "left",
    "leaning left": "left",
    "center": "center",
    "leaning right": "right",
    "right": "right",
}

# Image URL substrings that identify a rating. Any other image maps to "center".
RATINGS_BY_IMAGE_MARKER = {
    "bias-left": "left",
    "bias-leaning-left": "leaning left",
    "bias-right": "right",
    "bias-leaning-right": "leaning right",
}


def _look_up(key: ColumnOrName, mapping: Mapping[str, str | int]) -> Column:
    return coalesce(
        *[when(as_column(key) == name, value) for name, value in mapping.items()]
    )


def bias_score(rating: ColumnOrName) -> Column:
    """Map a rating to a score from -2 (left) to 2 (right), or null if it is unrecognised."""
    return _look_up(rating, BIAS_SCORES)


def bias_side(rating: ColumnOrName) -> Column:
    """Map a rating to ``left``, ``center`` or ``right``, or null if it is unrecognised."""
    return _look_up(rating, BIAS_SIDES)


def sentiment_score(sentiment: ColumnOrName) -> Column:
    """Return 1 for positive sentiment, -1 for negative and 0 otherwise."""
    return coalesce(_look_up(sentiment, {"positive": 1, "negative": -1}), lit(0))


def bias_from_image(address: ColumnOrName) -> Column:
    """Derive the rating from a card's image URL, or return null if there is no image."""
    address = as_column(address)
    marker_cases = [
        when(address.contains(marker), rating)
        for marker, rating in RATINGS_BY_IMAGE_MARKER.items()
    ]
    return coalesce(*marker_cases, when(address.isNotNull(), "center"))
