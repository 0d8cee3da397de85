"""Detect license notices using conditional compression.

Text that contains a license compresses much better when the compressor is primed with that license. Each block
around a cue (a legal term matched by the prefilter) is compressed with each template as a raw Zstandard dictionary,
and the templates are ranked by bytes saved. Compression cannot distinguish version 2 from version 3, so the top
candidates are then verified by word-level alignment. Full license texts are matched first, since they quote notices
and mention other licenses. SPDX tags are unambiguous and are parsed directly. Each document is scanned in full and
independently, so no shuffle is needed.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from wardlake.llm.license_texts import (
    TEMPLATES,
    LicenseTemplate,
    load_full_text_templates,
)
from wardlake.llm.texts import sanitize_text

FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "saved_bytes": pa.int32(),
            "similarity": pa.float64(),
            "differences": pa.list_(pa.string()),
        }
    )
)

# Phrases that grant a license, including labels such as "License:". All are normalised to GRANT_TOKEN.
GRANT_PATTERN = (
    r"(?:licen[sc]ed|released|distributed|available|provided|published|offered)\W+under(?:\W+the\W+terms\W+of)?\b"
    r"|under\W+the\W+terms\W+of\b|licen[sc]e[\"'*]* ?[:=]"
)
GRANT_TOKEN = "licensed under"
# Cues used only to locate candidate blocks. Every template must contain at least one.
PREFILTER_PATTERN = (
    r"licen[sc]|copyright|rights\W+reserved|permission|redistribut|public\W+domain|creative\W+commons|cc.by|cc0|"
    + GRANT_PATTERN
)
# Captures a grant phrase, a bare version number without a trailing ".0", the name in "GPLv3", or any other word.
WORD_PATTERN = re.compile(
    rf"({GRANT_PATTERN})|(?:v(?:ersion)?\W*+)?([0-9]+(?:\.[1-9][0-9]*)*)(?:\.0)?\b|([al]?gpl(?=v?[0-9])|[^\W_]+)",
    re.IGNORECASE,
)
# Optional words that are ignored during matching, and spelling variants that are treated as equal.
STOP_WORDS = frozenset("a an the either gnu".split())
SPELLING_VARIANTS = {"licence": "license"}
# Patterns for an SPDX identifier, a tag with its license expression, and an identifier's version suffix.
SPDX_ID_PATTERN = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?"
SPDX_TAG_PATTERN = re.compile(
    rf"(?i:SPDX-License-Identifier):[ \t(]*({SPDX_ID_PATTERN}(?:[ \t)]+(?:OR|AND|WITH|or|and|with)[ \t(]+{SPDX_ID_PATTERN})*+)"
)
SPDX_SUFFIX_PATTERN = re.compile(r"(?:-only|-or-later|\+)\Z", re.IGNORECASE)
# Words that, when added to a template, indicate a different license or negate the notice.
QUALIFIERS = frozenset(
    "lesser affero documentation nc nd sa noncommercial noderivatives noderivs sharealike".split()
)
NEGATIONS = frozenset(("not", "never", "longer", "t"))

MIN_SIMILARITY = 0.75
WINNERS, FULL_TEXT_WINNERS = 8, 2
# Longer templates are treated as full license texts.
MAX_NOTICE_CHARS = 4000
MAX_INSERTED_WORDS = 12
COMPRESSION_LEVEL = 16


class TemplateMatch(NamedTuple):
    """A verified template match on the words ``first:stop`` of a block. ``merit`` is its word alignment score."""

    merit: int
    saved_bytes: int
    license: str
    first: int
    stop: int
    similarity: float
    differences: list[str]


def detect_licenses(
    text: Column | str,
    templates: Sequence[LicenseTemplate] | None = None,
    cue_pattern: str = PREFILTER_PATTERN,
) -> Column:
    """Return an array of ``(license, start, end, saved_bytes, similarity, differences)`` per notice, in text order.

    Offsets are in code points, end exclusive. Case, punctuation and line breaks are ignored. ``differences`` lists
    missing template words as ``-words`` and inserted words as ``+words``; it is empty for a verbatim notice. When
    several templates match the same words, the one with more matching words is chosen, with ties broken by bytes
    saved. Null and empty texts return an empty array, and long texts are not truncated. The result depends only on
    the text, so ids, duplicate rows and other columns have no effect.

    A multi-license notice produces one finding per license. Findings from SPDX tags report zero saved bytes, and
    identifiers without a template are kept as written. ``templates`` defaults to the common notices and full texts
    bundled with this package.
    """
    templates = (
        [*TEMPLATES, *load_full_text_templates()] if templates is None else templates
    )
    if undetectable_licenses := [
        template.license
        for template in templates
        if not re.search(cue_pattern, template.text, re.IGNORECASE)
    ]:
        raise ValueError(
            f"No cue occurs in the templates of {undetectable_licenses}, so they would never be found."
        )

    @arrow_udf(from_arrow_type(FINDINGS_TYPE))
    def scan_licenses(texts: pa.Array) -> pa.Array:
        scanner = LicenseScanner(templates, cue_pattern)
        pairs = zip(
            texts,
            pc.match_substring_regex(texts, cue_pattern, ignore_case=True).to_pylist(),
            strict=True,
        )
        return pa.array(
            [scanner.scan(text.as_py()) if has_cue else [] for text, has_cue in pairs],
            FINDINGS_TYPE,
        )

    return scan_licenses(sanitize_text(text))


class LicenseScanner:
    """Scans for full license texts, then SPDX tags, then notices. Each stage only sees text that is still unmatched."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], cue_pattern: str = PREFILTER_PATTERN
    ):
        full_text_matcher = TemplateMatcher(
            [t for t in templates if len(t.text) > MAX_NOTICE_CHARS],
            cue_pattern,
            FULL_TEXT_WINNERS,
        )
        notice_matcher = TemplateMatcher(
            [t for t in templates if len(t.text) <= MAX_NOTICE_CHARS],
            cue_pattern,
            WINNERS,
        )
        self._steps = full_text_matcher.scan, self._tags, notice_matcher.scan
        self._identifiers = {
            template.license.lower(): template.license for template in templates
        }

    def scan(self, text: str) -> list[tuple]:
        """Return all license findings in ``text``, sorted by start offset."""
        findings = []
        for step in self._steps:
            gap_starts = [0, *(finding[2] for finding in findings)]
            gap_ends = [*(finding[1] for finding in findings), len(text)]
            for offset, stop in zip(gap_starts, gap_ends, strict=True):
                findings += [
                    (name, offset + start, offset + end, *rest)
                    for name, start, end, *rest in step(text[offset:stop])
                ]
            findings.sort(key=lambda finding: finding[1])
        return findings

    def _tags(self, text: str) -> Iterator[tuple]:
        for tag in SPDX_TAG_PATTERN.finditer(text):
            tokens = list(re.compile(SPDX_ID_PATTERN).finditer(text, *tag.span(1)))
            for operator, id_match in zip(
                ["", *(token[0].upper() for token in tokens[1::2])],
                tokens[::2],
                strict=True,
            ):
                base_id = SPDX_SUFFIX_PATTERN.sub("", id_match[0])
                differences = [
                    f"+{suffix.lstrip('-')}"
                    for suffix in SPDX_SUFFIX_PATTERN.findall(id_match[0])
                ]
                if operator != "WITH":
                    yield self._identifiers.get(
                        base_id.lower(), base_id
                    ), *id_match.span(), 0, 1.0, differences


class TemplateMatcher:
    """Matches text against license templates, using one dictionary-primed compressor per template."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], cue_pattern: str, top_k: int
    ):
        self._templates = templates
        self._n_winners = top_k
        self._key_words = [set(_words(template.key_words)) for template in templates]
        self._cues = re.compile(cue_pattern, re.IGNORECASE | re.ASCII)
        self._wordings = [_words(template.text) for template in templates]
        self._plain = _build_compressor([])
        self._primed = [
            _build_compressor(template_words) for template_words in self._wordings
        ]
        self._best_savings = [
            max(
                1,
                _size(self._plain, template_words) - _size(compressor, template_words),
            )
            for compressor, template_words in zip(
                self._primed, self._wordings, strict=True
            )
        ]
        self._longest = 2 * max(map(len, self._wordings), default=1)
        self._reach = 40 + max(
            (len(gap) for t in templates for gap in self._cues.split(t.text)), default=0
        )
        self._min_cues = (
            min(
                (len(self._cues.findall(template.text)) for template in templates),
                default=0,
            )
            / 2
        )

    def scan(self, text: str) -> Iterator[tuple]:
        """Yield a finding for each template match in ``text``."""
        for start, end in self._blocks(text):
            word_matches = _find_words(text, start, end)
            for match in self._matches(list(map(_normalise_word, word_matches))):
                span = (
                    word_matches[match.first].start(),
                    word_matches[match.stop - 1].end(),
                )
                yield match.license, *span, match.saved_bytes, match.similarity, match.differences

    def winners(self, words: list[str]) -> list[tuple[int, int]]:
        """Return ``(template index, saved bytes)`` for the top templates by absolute and by relative savings.

        Relative savings are measured against the most a template can save. Short notices save too few bytes to stand
        out, so templates whose keywords are missing from the block are filtered out before taking the top candidates.
        """
        block, word_set = _encode_words(words), set(words)
        baseline_size = len(self._plain.compress(block))
        savings = [
            (i, baseline_size - len(compressor.compress(block)))
            for i, compressor in enumerate(self._primed)
        ]
        by_bytes = sorted(savings, key=lambda saving: -saving[1])
        by_ratio = sorted(
            savings, key=lambda saving: -saving[1] / self._best_savings[saving[0]]
        )
        rankings = (
            [s for s in ranking if self._key_words[s[0]] <= word_set]
            for ranking in (by_bytes, by_ratio)
        )
        return sorted(
            {saving for ranking in rankings for saving in ranking[: self._n_winners]}
        )

    def _blocks(self, text: str) -> list[tuple[int, int]]:
        """Return the padded spans around clusters that have enough cues to match a template."""
        clusters = []
        for cue in self._cues.finditer(text):
            if not clusters or clusters[-1][-1].end() + 2 * self._reach < cue.start():
                clusters.append([])
            clusters[-1].append(cue)
        clusters = [cues for cues in clusters if len(cues) >= self._min_cues]
        return [
            (max(0, cues[0].start() - self._reach), cues[-1].end() + self._reach)
            for cues in clusters
        ]

    def _matches(self, words: list[str]) -> Iterator[TemplateMatch]:
        """Scan a block in sliding windows, sized to fully contain any notice that starts in a window's first half."""
        start = 0
        while start < len(words):
            stop = start + 2 * self._longest
            next_start = start + self._longest if stop < len(words) else len(words)
            for match in self._matches_between(words, start, stop):
                if match.first < next_start:
                    next_start = max(next_start, match.stop)
                    yield match
            start = next_start

    def _matches_between(
        self, words: list[str], start: int, stop: int
    ) -> Iterator[TemplateMatch]:
        """Find the best match in ``words[start:stop]`` and recursively search both sides for further notices."""
        window = words[start:stop]
        if not self._cues.search(" ".join(window)):
            return
        matches = (
            self._confirm(template_index, saved_bytes, window)
            for template_index, saved_bytes in self.winners(window)
        )
        if best_match := max(filter(None, matches), default=None):
            match_start = start + best_match.first
            match_stop = start + best_match.stop
            yield from self._matches_between(words, start, match_start)
            if match_start == 0 or words[match_start - 1] not in NEGATIONS:
                yield best_match._replace(first=match_start, stop=match_stop)
                # In "licensed under A or B", the grant phrase also applies to B.
                if words[match_start] == GRANT_TOKEN and words[
                    match_stop : match_stop + 1
                ] in (["or"], ["and"]):
                    words[match_stop] = GRANT_TOKEN
            yield from self._matches_between(words, match_stop, stop)

    def _confirm(
        self, template_index: int, saved_bytes: int, words: list[str]
    ) -> TemplateMatch | None:
        template_words = self._wordings[template_index]
        keywords = self._key_words[template_index]
        if not (runs := _find_aligned_runs(template_words, words)):
            return None
        start = runs[0][1]
        stop = runs[-1][1] + runs[-1][2]
        differences, inserted_words = [], []
        for (a, b, size), (next_a, next_b, _) in pairwise(
            [(0, start, 0), *runs, (len(template_words), stop, 0)]
        ):
            missing, extra = template_words[a + size : next_a], words[b + size : next_b]
            differences += [
                sign + " ".join(changed)
                for sign, changed in (("-", missing), ("+", extra))
                if changed
            ]
            inserted_words += extra
        matched_words = [
            word for a, _, size in runs for word in template_words[a : a + size]
        ]
        similarity = len(matched_words) / max(len(template_words), stop - start)
        if (
            similarity < MIN_SIMILARITY
            or not keywords.issubset(matched_words)
            or not QUALIFIERS.isdisjoint(inserted_words)
        ):
            return None
        score = 2 * len(matched_words) - len(template_words) - 2 * len(inserted_words)
        return TemplateMatch(
            score,
            saved_bytes,
            self._templates[template_index].license,
            start,
            stop,
            similarity,
            differences,
        )


def _find_aligned_runs(
    template_words: list[str], words: list[str]
) -> list[tuple[int, int, int]]:
    """Return the largest cluster of matching runs ``(template offset, text offset, length)``, excluding outliers."""
    clusters = []
    for run in SequenceMatcher(
        None, template_words, words, autojunk=False
    ).get_matching_blocks()[:-1]:
        previous = clusters[-1][-1] if clusters else None
        max_gap = (
            min(MAX_INSERTED_WORDS, 2 * min(run.size, previous.size)) if previous else 0
        )
        if previous is None or (run.b - previous.b) - (run.a - previous.a) > max_gap:
            clusters.append([])
        clusters[-1].append(run)
    return max(clusters, key=lambda runs: sum(run.size for run in runs), default=[])


def _find_words(text: str, start: int, end: int) -> list[re.Match]:
    return [
        word
        for word in WORD_PATTERN.finditer(text, start, end)
        if word[0].lower() not in STOP_WORDS
    ]


def _normalise_word(word: re.Match) -> str:
    lowered = word[word.lastindex].lower()
    return GRANT_TOKEN if word[1] else SPELLING_VARIANTS.get(lowered, lowered)


def _words(text: str) -> list[str]:
    return list(map(_normalise_word, _find_words(text, 0, len(text))))


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _build_compressor(template_words: list[str]) -> zstandard.ZstdCompressor:
    """Build a compressor primed with a template. Sizing it for one block keeps its tables down to kilobytes."""
    dictionary = zstandard.ZstdCompressionDict(
        _encode_words(template_words), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL, source_size=8192
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _size(compressor: zstandard.ZstdCompressor, words: list[str]) -> int:
    return len(compressor.compress(_encode_words(words)))
