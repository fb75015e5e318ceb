"""Detect licence texts and notices using conditional compression.

Licence keywords identify candidate blocks. Each block is compressed once without a dictionary and
once with each template as a raw zstandard dictionary, which only saves bytes on shared text. The
templates with the largest savings are then verified by word-level alignment, because compression
cannot distinguish a harmless edit from a different version number or an added "not".
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_sort

from reelmart.llm.columns import text_or_empty
from reelmart.llm.license_templates import TEMPLATES, Template
from reelmart.llm.tasks import with_computed_columns

# Keyword stems that identify a candidate block.
_LICENSE_KEYWORD_PATTERN = re.compile(
    r"(?i)licen[cs]|copyright|rights|permi(?:ssion|tted)|warrant|liab(?:le|ility)|damages"
    r"|redistribut|public\W+domain"
)
# These words change which licence is meant, so a match is rejected if it adds or omits one.
_DISTINGUISHING_WORDS = frozenset(
    "no not never non only later lesser affero nc nd sa noncommercial noderivatives sharealike "
    "commercial advertising endorse".split()
)
_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
# A negation applies until its clause ends. A line starting with a capital begins a new clause.
_NEGATION_PATTERN = re.compile(
    r"(?i)\b(?:not|cannot|never|neither|nor|none|nothing|no)\b|n['’]t\b"
)
_CLAUSE_END_PATTERN = re.compile(
    r"[;!?]|\.(?!\w)|\n[^\w\n]*(?=[A-Z\n])|(?i:\b(?:and|but|except|unless|instead|only)\b)"
)
# A candidate template must save at least this fraction of the bytes it saves on its own text.
_MIN_SAVINGS_RATIO = 0.3
# Maximum characters in a notice and in a short licence. Each length bucket has its own block size.
_TEMPLATE_LENGTH_BOUNDS = (100, 3000)
# The fast strategy with a target length disables literal compression, so compressed size depends
# only on matches and not on whether Huffman coding happens to help.
_COMPRESSION_PARAMETERS = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_FAST,
    target_length=1,
    min_match=5,
    hash_log=13,
    window_log=17,
)

_FINDINGS_SCHEMA = """findings array<struct<
    license: string, start: long, end: long, saved_bytes: int, similarity: double,
    missing_words: array<string>, added_words: array<string>, negated: boolean
>>"""


def scan(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = 0.9,
) -> DataFrame:
    """Add ``findings``, ordered by position, and ``licenses``, their sorted distinct licence IDs.

    Each finding holds the licence, its span in code points (end exclusive), the bytes saved by its
    template and the word-level diff. A finding in a negated clause, such as "not released under",
    is flagged ``negated`` and excluded from ``licenses``. Overlaps are resolved by highest net
    matched word count, then by most bytes saved, then by template order.

    The full text is scanned regardless of padding, and null or empty texts get empty arrays. Rows,
    including duplicates, are scanned independently. Existing output columns are overwritten, and
    empty input returns no rows.
    """
    templates = tuple(templates)
    _build_scanners(templates, min_similarity)

    def scan_batch(texts: pa.Array) -> list[list]:
        scanners = _build_scanners(templates, min_similarity)
        keyword_mask = pc.match_substring_regex(
            texts, _LICENSE_KEYWORD_PATTERN.pattern
        ).to_pylist()
        return [
            [
                _scan_text(doc.as_py(), scanners) if has_keyword else []
                for doc, has_keyword in zip(texts, keyword_mask)
            ]
        ]

    findings_df = with_computed_columns(
        docs, text_or_empty(text), _FINDINGS_SCHEMA, scan_batch
    )
    license_ids = F.filter("findings", lambda finding: ~finding["negated"])["license"]
    return findings_df.withColumn("licenses", array_sort(array_distinct(license_ids)))


class _Finding(NamedTuple):
    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    missing_words: list[str]
    added_words: list[str]
    negated: bool = False


class _CompiledTemplate:
    """A template with a prebuilt dictionary compressor and sequence matcher."""

    def __init__(
        self, template: Template, baseline_compressor: zstandard.ZstdCompressor
    ):
        self.license = template.license
        self.words = _spellings(_WORD_PATTERN.finditer(template.wording))
        content = " ".join(self.words).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=_COMPRESSION_PARAMETERS
        )
        self.own_saving = len(baseline_compressor.compress(content)) - len(
            self.compressor.compress(content)
        )
        self._matcher = SequenceMatcher(b=self.words, autojunk=False)

    def align(self, words: list[str]) -> tuple[list[int], list[int]]:
        """Return matching indices in ``words`` and the template, anchored on the longest match."""
        self._matcher.set_seq1(words)
        anchor = self._matcher.find_longest_match()
        margin = len(self.words) // 5 + 1
        window_start = max(0, anchor.a - anchor.b - margin)
        self._matcher.set_seq1(
            words[window_start : anchor.a - anchor.b + len(self.words) + margin]
        )
        runs = self._matcher.get_matching_blocks()
        return (
            [
                window_start + run.a + offset
                for run in runs
                for offset in range(run.size)
            ],
            [run.b + offset for run in runs for offset in range(run.size)],
        )


class _TemplateScanner:
    """Scans for templates of similar length, using a block size suited to that length.

    In a block sized for a long licence, spurious matches would outweigh a short notice.
    """

    def __init__(self, templates: Sequence[Template], min_similarity: float):
        for template in templates:
            if not _LICENSE_KEYWORD_PATTERN.search(template.wording):
                raise ValueError(
                    f"a wording of {template.license} has no legal word to find it by"
                )
        self._plain = zstandard.ZstdCompressor(
            compression_params=_COMPRESSION_PARAMETERS
        )
        self._wordings = [
            _CompiledTemplate(template, self._plain) for template in templates
        ]
        self._min_similarity = min_similarity
        # Context radius and block overlap are measured in words and doubled to allow insertions.
        gaps = (
            gap for _, text in templates for gap in _LICENSE_KEYWORD_PATTERN.split(text)
        )
        self._reach = 2 * max(len(_WORD_PATTERN.findall(gap)) for gap in gaps)
        self._overlap = 2 * max(len(compiled.words) for compiled in self._wordings)

    def matches(
        self, words: list[re.Match], keyword_positions: list[int]
    ) -> Iterator[tuple[int, _Finding]]:
        """Yield (net matched word count, finding) for each verified match."""
        for block in self._blocks(keyword_positions):
            yield from self._matches_in(words[block])

    def _blocks(self, keyword_positions: list[int]) -> Iterator[slice]:
        """Yield word slices around keywords, splitting long spans with overlap to fit any template."""
        spans = []
        for position in keyword_positions:
            if spans and position - self._reach <= spans[-1][1]:
                spans[-1][1] = position + 1 + self._reach
            else:
                spans.append(
                    [max(0, position - self._reach), position + 1 + self._reach]
                )
        for start, end in spans:
            for block_start in range(
                start, max(start + 1, end - self._overlap), self._overlap
            ):
                yield slice(block_start, min(end, block_start + 2 * self._overlap))

    def _matches_in(self, block: list[re.Match]) -> Iterator[tuple[int, _Finding]]:
        """Yield verified matches for candidate templates, in descending order of bytes saved."""
        content = " ".join(_spellings(block)).encode()
        baseline_size = len(self._plain.compress(content))
        savings = {
            template: baseline_size - len(template.compressor.compress(content))
            for template in self._wordings
        }
        for template in sorted(savings, key=savings.get, reverse=True):
            if savings[template] >= _MIN_SAVINGS_RATIO * template.own_saving:
                yield from self._confirm(template, block, savings[template])

    def _confirm(
        self, template: _CompiledTemplate, block: list[re.Match], saved_bytes: int
    ) -> Iterator[tuple[int, _Finding]]:
        """Yield each occurrence of the template in the block that passes the alignment checks."""
        words = _spellings(block)
        while True:
            block_positions, template_positions = template.align(words)
            if len(block_positions) < max(1, len(template.words) // 2):
                return
            span = range(block_positions[0], block_positions[-1] + 1)
            added = [
                words[position] for position in sorted(set(span) - set(block_positions))
            ]
            unmatched = sorted(
                set(range(len(template.words))) - set(template_positions)
            )
            missing = [template.words[position] for position in unmatched]
            similarity = 2 * len(block_positions) / (len(span) + len(template.words))
            conflicting_words = _DISTINGUISHING_WORDS.intersection(added + missing)
            lacks_version = any(word[0].isdigit() for word in missing)
            if (
                similarity >= self._min_similarity
                and not conflicting_words
                and not lacks_version
            ):
                start = block[span[0]].start()
                end = block[span[-1]].end()
                finding = _Finding(
                    template.license,
                    start,
                    end,
                    saved_bytes,
                    similarity,
                    missing,
                    added,
                )
                yield len(block_positions) - len(added) - len(missing), finding
            words[span.start : span.stop] = [""] * len(span)


@lru_cache(maxsize=1)
def _build_scanners(
    templates: Sequence[Template], min_similarity: float
) -> list[_TemplateScanner]:
    length_buckets = defaultdict(list)
    for template in templates:
        length_buckets[
            bisect_left(_TEMPLATE_LENGTH_BOUNDS, len(template.wording))
        ].append(template)
    return [
        _TemplateScanner(length_buckets[bucket], min_similarity)
        for bucket in sorted(length_buckets, reverse=True)
    ]


def _scan_text(text: str, scanners: Sequence[_TemplateScanner]) -> list[_Finding]:
    words = list(_WORD_PATTERN.finditer(text))
    keyword_positions = [
        bisect_right(words, hit.start(), key=re.Match.start) - 1
        for hit in _LICENSE_KEYWORD_PATTERN.finditer(text)
    ]
    return _select_best_matches(
        text,
        [
            match
            for scanner in scanners
            for match in scanner.matches(words, keyword_positions)
        ],
    )


def _select_best_matches(
    text: str, matches: list[tuple[int, _Finding]]
) -> list[_Finding]:
    """Return the best non-overlapping matches in text order, flagging those that are negated."""
    covered, findings = bytearray(len(text)), []
    for _, finding in sorted(matches, key=lambda match: -match[0]):
        if 1 not in covered[finding.start : finding.end]:
            covered[finding.start : finding.end] = b"\1" * (finding.end - finding.start)
            findings.append(finding)
    results, cursor, is_negated = [], 0, False
    for finding in sorted(findings, key=lambda finding: finding.start):
        for clause_end in _CLAUSE_END_PATTERN.finditer(text, cursor, finding.start + 1):
            cursor, is_negated = clause_end.end(), False
        is_negated = is_negated or bool(
            _NEGATION_PATTERN.search(text, cursor, finding.start)
        )
        results.append(finding._replace(negated=is_negated))
        cursor = finding.end
    return results


def _spellings(words: Iterable[re.Match]) -> list[str]:
    return [word[0].lower().replace("licenc", "licens") for word in words]
