"""Extract recording metadata from file paths. Matching is literal and ignores separators and depth."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, regexp_substr, split, when

from kinetrace.study import GAMES, MODALITIES, Modality

# The subject id pattern, and the id's 0-based segment index in an identity path.
SUBJECT_PATTERN = "group[0-9]+_order[0-9]+_user[0-9]+"
SUBJECT_SEGMENT_POSITION = 4

ACCEPTED = "accepted"


def extract_modality(path: Column) -> Column:
    """Return the modality whose marker appears in ``path``, or null unless exactly one matches."""
    return _get_unique_match(
        path, {modality.marker: modality.name for modality in MODALITIES}
    )


def extract_game(path: Column) -> Column:
    """Return the game whose name appears anywhere in ``path``, or null unless exactly one matches."""
    return _get_unique_match(path, {game: game for game in GAMES})


def extract_subject(path: Column, pattern: str = SUBJECT_PATTERN) -> Column:
    """Return the first subject id in ``path``, or null if there is none."""
    return regexp_substr(path, lit(pattern))


def extract_subject_segment(
    id_path: Column, position: int = SUBJECT_SEGMENT_POSITION
) -> Column:
    """Return the identity path segment expected to hold the subject id, or null if the path is too short."""
    return get(split(id_path, "/"), position)


def is_recording(path: Column, modalities: Sequence[Modality] = MODALITIES) -> Column:
    """Return whether ``path`` contains the marker of any of ``modalities``."""
    return _count_matches(path, [modality.marker for modality in modalities]) > 0


def classify_path(path: Column) -> Column:
    """Return ``accepted`` if ``path`` matches exactly one modality and one game, else the rejection reason."""
    game_count = _count_matches(path, GAMES)
    return (
        when(~is_recording(path), "ignored")
        .when(extract_modality(path).isNull() | (game_count > 1), "ambiguous")
        .when(game_count == 0, "no_game")
        .otherwise(ACCEPTED)
    )


def extract_path_fields(path: Column) -> dict[str, Column]:
    """Extract the ``modality``, ``game`` and ``subject`` columns from a path."""
    return {
        "modality": extract_modality(path),
        "game": extract_game(path),
        "subject": extract_subject(path),
    }


def _count_matches(path: Column, markers: Sequence[str]) -> Column:
    return reduce(add, (path.contains(marker).cast("int") for marker in markers))


def _get_unique_match(path: Column, names_by_marker: Mapping[str, str]) -> Column:
    first_match = coalesce(
        *(when(path.contains(marker), name) for marker, name in names_by_marker.items())
    )
    return when(_count_matches(path, list(names_by_marker)) == 1, first_match)
