"""Record layouts for delimited text files: fields, types and validation rules.

All layouts treat quotes as literal characters and ignore extra trailing fields.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemill.functions.numbers import is_finite
from tastemill.functions.ratings import MAX_RATING

WHITESPACE = " \t\r"

# Validation patterns for trimmed fields. Casts alone would also accept 'NaN', '4.2d' or '+7'.
_ID_PATTERN = r"[0-9]{1,18}"
_RATING_PATTERN = r"[0-9]+(\.[0-9]+)?"
_EPOCH_SECONDS_PATTERN = r"[0-9]{1,10}"
_NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


@dataclass(frozen=True)
class Field:
    """A typed column parsed from the next `width` fields of a line.

    `parse` returns null for invalid text. In that case, if `fault` is set, the line is rejected
    with `fault` as its error status.
    """

    name: str
    parse: Callable[..., Column]
    fault: str | None = None
    width: int = 1
    required: bool = True


@dataclass(frozen=True)
class Layout:
    """The record layout of a delimited text file.

    If set, `counter` names a column that numbers the valid lines within each file.
    """

    separator: str
    fields: tuple[Field, ...]
    has_header: bool = False
    counter: str | None = None

    @property
    def columns(self) -> list[str]:
        """The names of the typed columns."""
        names = [field.name for field in self.fields]
        return [self.counter, *names] if self.counter else names


def trimmed(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and carriage returns."""
    return F.btrim(text, F.lit(WHITESPACE))


def _parse_string(text: Column) -> Column:
    return text


def _cast_if_matches(text: Column, pattern: str, sql_type: str) -> Column:
    text = trimmed(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(sql_type))


def _parse_id(text: Column) -> Column:
    return _cast_if_matches(text, _ID_PATTERN, "bigint")


def _parse_rating(text: Column) -> Column:
    rating = _cast_if_matches(text, _RATING_PATTERN, "double")
    return F.when(rating <= MAX_RATING, rating)


def _parse_timestamp(text: Column) -> Column:
    epoch_offset = F.make_dt_interval(
        secs=_cast_if_matches(text, _EPOCH_SECONDS_PATTERN, "bigint")
    )
    return F.lit("1970-01-01").cast("timestamp_ntz") + epoch_offset


def _parse_double(text: Column) -> Column:
    return _cast_if_matches(text, _NUMBER_PATTERN, "double")


def _parse_coordinates(*texts: Column) -> Column:
    coordinates = F.array(*map(_parse_double, texts))
    return F.when(F.forall(coordinates, is_finite), coordinates)


_USER_ID_FIELD = Field("user_id", _parse_id, "bad_id")
_MOVIE_ID_FIELD = Field("movie_id", _parse_id, "bad_id")
_RATED_AT_FIELD = Field("rated_at", _parse_timestamp, required=False)
_RATING_FIELDS = (
    _USER_ID_FIELD,
    _MOVIE_ID_FIELD,
    Field("rating", _parse_rating, "bad_rating"),
    _RATED_AT_FIELD,
)

RATINGS_DAT = Layout("::", _RATING_FIELDS)
USERS_DAT = Layout("::", (_USER_ID_FIELD, Field("gender", _parse_string)))
MOVIES_DAT = Layout(
    "::",
    (_MOVIE_ID_FIELD, Field("title", _parse_string), Field("genres", _parse_string)),
)
RATINGS_CSV = Layout(",", _RATING_FIELDS, has_header=True)
PAIRS_DAT = Layout("::", (_USER_ID_FIELD, _MOVIE_ID_FIELD))
PAIRS_CSV = Layout(",", (_USER_ID_FIELD, _MOVIE_ID_FIELD), has_header=True)

# Accept any numeric rating here. Jobs filter out-of-range values, as they do for table inputs.
_RATING_LOG_FIELDS = (
    _USER_ID_FIELD,
    _MOVIE_ID_FIELD,
    Field("rating", _parse_double, "bad_rating"),
)
RATING_LOG_DAT = Layout("::", _RATING_LOG_FIELDS)
RATING_LOG_CSV = Layout(",", _RATING_LOG_FIELDS, has_header=True)
TIMESTAMPED_RATING_LOG_CSV = Layout(
    ",", (*_RATING_LOG_FIELDS, _RATED_AT_FIELD), has_header=True
)
VISITS_DAT = Layout(
    "::",
    (
        _USER_ID_FIELD,
        _MOVIE_ID_FIELD,
        Field("rating", _parse_double, required=False),
        _RATED_AT_FIELD,
    ),
)


def build_labeled_points_layout(dims: int = 4) -> Layout:
    """Build the layout for a headerless CSV with `dims` coordinates and a label per line."""
    fields = (
        Field("features", _parse_coordinates, "bad_number", width=dims),
        Field("label", trimmed),
    )
    return Layout(",", fields, counter="point_no")
