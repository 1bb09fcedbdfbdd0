"""Detect licence notices and texts in documents using the Dice coefficient over word bigrams.

A notice is usually a small part of a document, so matching is done on passages: runs of consecutive lines,
sentences or clauses. Normalisation applies NFKC and lower-casing, standardises the spelling of "licence",
and keeps only letters and digits, which also strips comment markers and line wrapping.
"""

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_join, get, size, sort_array

from kinetrace.llm.batches import (
    add_text_metrics,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from kinetrace.llm.corpus import read_documents
from kinetrace.llm.license_templates import build_standard_templates, load_templates

MAX_TEMPLATE_CHARS = 16 << 20

_WORD_PATTERN = re.compile(r"[^\W_]+")
_UNIT_END_PATTERN = re.compile(r"\n|[.!?,;](?= )|\Z")
# Below this word count, templates for different versions of a licence differ mainly in the version number.
_NOTICE_WORDS = 100
# Added to the base weight of 1 for version bigrams, so one sum packs both the bigram count and the version count.
_VERSION = 1 << 32
# Number of consecutive start positions that share one upper bound on match strength.
_STRETCH_UNITS = 64


class LicenseMatch(NamedTuple):
    """A passage that matches a template, with offsets in code points."""

    start: int
    end: int
    license: str
    dice: float
    shared_bigrams: int

    @property
    def strength(self) -> float:
        """Score for ranking overlapping matches, favouring longer, closer ones. Never exceeds ``shared_bigrams``."""
        return self.dice**2 * self.shared_bigrams


class _TextUnit(NamedTuple):
    """A line, sentence or clause."""

    start: int
    end: int
    words: list[str]


class _Template(NamedTuple):
    """A template's licence id, its bigram weights, and the maximum word count of a matching passage."""

    name: str
    weights: dict[tuple[str, str], int]
    most_words: int


class _CandidateRange(NamedTuple):
    """Unscored passages that start in units ``[first, stop)``, with candidate template indices in ``places``."""

    first: int
    stop: int
    places: list[int]


def extract_normalised_words(text: str) -> list[str]:
    """Normalise ``text`` and tokenise it into words for matching."""
    return _WORD_PATTERN.findall(
        unicodedata.normalize("NFKC", text).lower().replace("licence", "license")
    )


class TemplateIndex:
    """An inverted index from bigrams to templates.

    Sets of sizes a and b with overlap s have a Dice coefficient of 2 s / (a + b). A match therefore contains at
    least ``threshold / (2 - threshold)`` of a template's bigrams, and is larger by at most the inverse of that
    ratio. With ``same_version``, a notice must also contain the version number of the matched licence.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        threshold: float,
        same_version: bool = False,
    ):
        self.threshold = threshold
        self.least_share = threshold / (2 - threshold) - 1e-9
        self.templates = []
        self.owners = defaultdict(list)
        for name, text in sorted(templates):
            words = extract_normalised_words(text)
            version = (
                tuple(re.findall("[0-9]+", name))
                if same_version and len(words) < _NOTICE_WORDS
                else ()
            )
            weights = {
                bigram: 1 + _VERSION * bigram[1].endswith(version)
                for bigram in pairwise(words)
            }
            for bigram in weights:
                self.owners[bigram].append(len(self.templates))
            # Long licences repeat phrases, so allow a passage up to twice the repetition of its template.
            self.templates.append(
                _Template(name, weights, int(2 * len(words) / self.least_share))
            )

    def scan(self, text: str) -> list[LicenseMatch]:
        """Return the best non-overlapping matches, strongest first.

        Ties are broken by earliest start, then longest passage, then licence name. Every passage that starts with
        a bigram of a candidate template is considered, in time linear in the text length. A passage is only scored
        once its upper bound is the highest remaining, so most passages inside a long licence are pruned.
        """
        known_bigrams = self.owners.keys() & pairwise(extract_normalised_words(text))
        overlap_counts = sorted(
            Counter(chain.from_iterable(map(self.owners.get, known_bigrams))).items()
        )
        candidates = [
            self.templates[i]
            for i, n in overlap_counts
            if n >= self.least_share * len(self.templates[i].weights)
        ]
        if not candidates:
            return []
        sequence = _BigramSequence(text, candidates, self.threshold)
        heap = []
        matches = []
        covered = bytearray(len(sequence.units))
        end_limits = {}

        def enqueue_ranges(first: int, end: int) -> None:
            end_limits.update(dict.fromkeys(range(first, end), end))
            for bound, candidate_range in sequence.stretches(first, end):
                heappush(heap, (-bound, -1, 0, end, candidate_range))

        def score_range(candidate_range: _CandidateRange, end: int) -> None:
            for is_available, run in groupby(
                range(*candidate_range[:2]),
                lambda unit: end_limits[unit] == end and not covered[unit],
            ):
                if is_available:
                    starts = list(run)
                    first_covered = covered.find(1, starts[0], end)
                    for start, stop, match in sequence.sweep(
                        starts,
                        end if first_covered < 0 else first_covered,
                        candidate_range.places,
                    ):
                        heappush(heap, (-match.strength, start, -stop, end, match))

        enqueue_ranges(0, len(covered))
        while heap:
            _, start, neg_stop, end, best = heappop(heap)
            if isinstance(best, _CandidateRange):
                score_range(best, end)
            elif (first_covered := covered.find(1, start, -neg_stop)) < 0:
                covered[start:-neg_stop] = b"\1" * (-neg_stop - start)
                matches.append(best)
            elif first_covered > start and end_limits[start] == end:
                enqueue_ranges(
                    max(
                        covered.rfind(1, 0, start) + 1,
                        sequence.earliest_start(first_covered),
                    ),
                    first_covered,
                )
        return matches


class _BigramSequence:
    """A text's bigrams in order, each linked to its next occurrence, for distinct counts over a sliding window."""

    def __init__(self, text: str, templates: Sequence[_Template], threshold: float):
        boundaries = [
            0,
            *(delimiter.end() for delimiter in _UNIT_END_PATTERN.finditer(text)),
        ]
        units = (
            _TextUnit(start, end, extract_normalised_words(text[start:end]))
            for start, end in pairwise(boundaries)
        )
        self.units = [unit for unit in units if unit.words]
        self._templates = templates
        self._threshold = threshold
        totals = np.array([sum(template.weights.values()) for template in templates])
        self._sizes = totals % _VERSION
        self._versions = totals - totals % _VERSION
        self._most_words = np.array([template.most_words for template in templates])
        self._firsts = lengths_to_offsets(
            np.array([len(unit.words) for unit in self.units], int)
        )
        self._unit_of = offsets_to_parent_indices(self._firsts)[1:]
        vocabulary: dict[tuple[str, str], int] = {}
        bigrams = pairwise(word for unit in self.units for word in unit.words)
        bigram_ids = np.array(
            [vocabulary.setdefault(bigram, len(vocabulary)) for bigram in bigrams], int
        )
        order = bigram_ids.argsort(kind="stable")
        prev_positions, next_positions = (
            positions[np.diff(bigram_ids[order]) == 0]
            for positions in (order[:-1], order[1:])
        )
        self._previous = np.full(len(bigram_ids), -1)
        self._next = np.full(len(bigram_ids), len(bigram_ids))
        self._previous[next_positions], self._next[prev_positions] = (
            prev_positions,
            next_positions,
        )

        # One row of weights per bigram: a 1 that counts towards the passage size, then one weight per template.
        # Bigrams that appear in no template share row 0.
        shared_bigrams = list(
            vocabulary.keys()
            & chain.from_iterable(template.weights for template in templates)
        )
        rows = np.zeros(len(vocabulary), int)
        self._weights = np.zeros(
            (len(shared_bigrams) + 1, len(templates) + 1), np.int64
        )
        rows[[vocabulary[bigram] for bigram in shared_bigrams]], self._weights[:, 0] = (
            np.arange(1, len(shared_bigrams) + 1),
            1,
        )
        for column, template in enumerate(templates, start=1):
            for bigram in vocabulary.keys() & template.weights.keys():
                self._weights[rows[vocabulary[bigram]], column] = template.weights[
                    bigram
                ]
        self._rows, self._holds = rows[bigram_ids], np.ascontiguousarray(
            self._weights.T[1:] > 0
        )

    def earliest_start(self, unit: int) -> int:
        """Return the earliest unit at which a passage can start and still extend to ``unit``."""
        return int(
            self._firsts.searchsorted(self._firsts[unit] - self._most_words.max())
        )

    def stretches(
        self, first: int, end: int
    ) -> Iterator[tuple[float, _CandidateRange]]:
        """Yield candidate start ranges per template size class, each with a strict upper bound on match strength."""
        size_classes = np.log2(self._most_words) // 3
        for size_class in np.unique(size_classes):
            template_ids = np.flatnonzero(size_classes == size_class)
            membership = self._holds[template_ids]
            for start, stop in pairwise([*range(first, end, _STRETCH_UNITS), end]):
                if (
                    bounds := self._bounds(start, stop, end, template_ids, membership)
                ).any():
                    yield bounds.max() + 1e-6, _CandidateRange(
                        start, stop, template_ids[bounds > 0].tolist()
                    )

    def _bounds(
        self,
        first: int,
        stop: int,
        end: int,
        template_ids: np.ndarray,
        membership: np.ndarray,
    ) -> np.ndarray:
        """Return each template's upper bound on the strength of matches starting in ``[first, stop)``, or 0 if none.

        For any end position, a passage has no more shared bigrams than one from the earliest start, and no
        fewer unmatched bigrams than one from the latest start.
        """
        earliest = self._firsts[first]
        latest = self._firsts[stop - 1]
        positions = np.arange(
            earliest,
            min(self._firsts[end] - 1, latest + self._most_words[template_ids].max()),
        )
        in_template = membership.take(self._rows[positions], axis=1)
        previous = self._previous[positions]
        n_shared = (in_template & (previous < earliest)).cumsum(axis=1, dtype=np.int32)
        n_unmatched = (
            ~in_template & ((previous < latest) & (positions >= latest))
        ).cumsum(axis=1, dtype=np.int32)
        dice = 2 * n_shared / (n_shared + n_unmatched + self._sizes[template_ids, None])
        return (dice**2 * n_shared).max(
            axis=1, initial=0, where=dice >= self._threshold
        )

    def sweep(
        self, starts: list[int], end: int, candidates: list[int]
    ) -> Iterator[tuple[int, int, LicenseMatch]]:
        """Yield ``(start, stop, match)`` for the best passage before ``end`` from each of the consecutive ``starts``.

        Each unit's contribution is updated incrementally: when the window start moves past a bigram, its next
        occurrence is counted instead.
        """
        first = starts[0]
        template_ids = np.array(candidates)
        offsets = self._firsts
        rows = self._rows
        weights = self._weights.take([0, *template_ids + 1], axis=1)
        # A passage meets the threshold if and only if its bigram gains sum to at least threshold * template size.
        gains = 2.0 * (weights[:, 1:] > 0) - self._threshold
        required_gain = self._threshold * self._sizes[template_ids] - 1e-6
        max_bigrams = self._sizes[template_ids].max() * (2 / self._threshold - 1) + 1
        max_words = self._most_words[template_ids].max()
        end = min(end, offsets.searchsorted(offsets[starts[-1]] + max_words, "right"))
        is_known = weights[:, 1:].any(axis=1)
        bigram_end = offsets[end] - 1
        unit_weights = np.zeros((end - first, len(template_ids) + 1), np.int64)
        unit_gains = np.zeros((len(template_ids), end - first))

        def update_totals(positions: np.ndarray, op: np.ufunc) -> None:
            op.at(
                unit_weights, self._unit_of[positions] - first, weights[rows[positions]]
            )
            op.at(
                unit_gains.T, self._unit_of[positions] - first, gains[rows[positions]]
            )

        update_totals(
            offsets[first]
            + np.flatnonzero(
                self._previous[offsets[first] : bigram_end] < offsets[first]
            ),
            np.add,
        )
        for start in starts:
            unit_positions = np.arange(
                offsets[start], min(offsets[start + 1], bigram_end)
            )
            if is_known[rows[unit_positions]].any():
                window = unit_weights[
                    start
                    - first : offsets.searchsorted(offsets[start] + max_words, "right")
                    - 1
                    - first
                ]
                window = window[: window[:, 0].cumsum().searchsorted(max_bigrams)]
                max_gain = (
                    unit_gains[:, start - first :][:, : len(window)]
                    .cumsum(axis=1)
                    .max(axis=1, initial=0)
                )
                if len(viable := np.flatnonzero(max_gain >= required_gain)):
                    yield from self._best(
                        start,
                        template_ids[viable],
                        window.T[[0, *viable + 1]].cumsum(axis=1).T,
                    )
            update_totals(
                self._next[unit_positions][self._next[unit_positions] < bigram_end],
                np.add,
            )
            if start + 1 < end:
                update_totals(unit_positions[-1:], np.subtract)

    def _best(
        self, start: int, template_ids: np.ndarray, prefix_sums: np.ndarray
    ) -> Iterator[tuple[int, int, LicenseMatch]]:
        """Yield the strongest match that begins at ``start``, if any. ``prefix_sums`` has one row per end position."""
        n_shared = prefix_sums[:, 1:] & _VERSION - 1
        n_words = (
            self._firsts[start + 1 :][: len(prefix_sums), None] - self._firsts[start]
        )
        dice = 2 * n_shared / (prefix_sums[:, :1] + self._sizes[template_ids])
        has_version = prefix_sums[:, 1:] >= self._versions[template_ids]
        is_match = (
            (dice >= self._threshold)
            & has_version
            & (n_words <= self._most_words[template_ids])
        )
        row_from_end, best_col = map(
            int,
            np.unravel_index(
                (is_match * dice**2 * n_shared)[::-1].argmax(), is_match.shape
            ),
        )
        if is_match[~row_from_end, best_col]:
            stop = start + len(prefix_sums) - row_from_end
            name = self._templates[template_ids[best_col]].name
            scores = float(dice[~row_from_end, best_col]), int(
                n_shared[~row_from_end, best_col]
            )
            yield start, stop, LicenseMatch(
                self.units[start].start, self.units[stop - 1].end, name, *scores
            )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Add ``license_matches``: ``start``, ``end``, ``license``, ``dice`` and ``shared_bigrams``, strongest first.

    ``templates`` holds (licence id, text) pairs and is shipped in the task closure, so no shuffle is needed.
    The array is empty if the text is null or no passage meets ``threshold``. An existing column with that
    name is overwritten. Duplicate rows get identical results, and empty input returns no rows.
    """
    templates = build_standard_templates() if templates is None else templates
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates hold more than {MAX_TEMPLATE_CHARS} characters"
        )
    index = TemplateIndex(templates, threshold, same_version=True)

    def scan_batch(texts: pa.Array) -> list[list[list[LicenseMatch]]]:
        return [[index.scan(text) for text in texts.to_pylist()]]

    match_schema = "struct<start: int, end: int, license: string, dice: double, shared_bigrams: int>"
    return add_text_metrics(docs, scan_batch, f"license_matches array<{match_schema}>")


def document_licenses(
    spark: SparkSession, data_dir: str, template_dir: str | None = None
) -> DataFrame:
    """Return each document's best licence match with its score and offsets (null if none), and all licences found.

    Full licence texts in ``template_dir`` are matched in addition to the built-in templates.
    """
    templates = build_standard_templates() + (
        load_templates(template_dir) if template_dir else []
    )
    best_match = get("license_matches", 0)
    return scan_licenses(read_documents(spark, data_dir), templates).select(
        "doc_id",
        best_match.license.alias("license"),
        best_match.dice.alias("dice"),
        best_match.start.alias("match_start"),
        best_match.end.alias("match_end"),
        size("license_matches").alias("n_matches"),
        array_join(sort_array(array_distinct("license_matches.license")), ",").alias(
            "licenses"
        ),
    )
