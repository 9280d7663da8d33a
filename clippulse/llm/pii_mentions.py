"""Extract candidate PII mentions from text, along with their lexical context patterns."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clippulse.llm.sieve import HashFilter

# The regex-detected kinds, followed by the generic kind for PII detected only from context.
PII_KINDS = ("email", "ip", "card", "phone", "identifier")

# Labels for mentions known not to be PII and for mentions not yet classified.
HARMLESS, UNKNOWN = "harmless", "unknown"

# Lookbehinds and possessive quantifiers keep the search linear without changing the matches.
_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_EMAIL_NO_BOUNDARY = re.compile(
    rf"{_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_EMAIL = re.compile(rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_NO_BOUNDARY.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_TRIGGER_CHAR = re.compile(r"[0-9@]")
_TRIGGER_TO_LINE_END = re.compile(rf"{_TRIGGER_CHAR.pattern}.*")
_TOKEN = re.compile(r"(?<!\w)@?\w++(?:[.@+/-]\w++)*+")
_MIN_CANDIDATE_CHARS = 6

_DATE = re.compile(r"\d{4}[-/]\d\d?[-/]\d\d?(?:T\d\d)?|\d\d?[-/.]\d\d?[-/.]\d{2,4}")

# Dates, year ranges, decimals, version numbers, and numbers with a unit or suffix.
_BENIGN_TOKEN = re.compile(
    _DATE.pattern + r"|[12]\d{3}[-/][12]?\d{2,3}"
    r"|[vV]?\d++(?:\.\d++){1,2}|\d{1,4}(?:\.\d++)?-?[^\W\d]++(?:-[^\W\d]++)*+"
)

_CONTEXT_TOKEN = re.compile(r"[^\W\d_]+|\d+|[:=#]")
_CONTEXT_CHARS = 60
_INSIDE_WORD = re.compile(r"(?<=[^\W\d_])[^\W\d_]")

# Punctuation that is safe to trim from words because it is never part of a context token.
_PUNCTUATION = ".,;!?()\"'"

# A matching word is already a single context token and can bypass the tokenizer.
_PLAIN_WORD = "^[a-zß-öø-ÿα-ωа-я]+$"

# Templates for multi-token patterns. Integers are offsets from the first context token. A value
# between two tokens can itself span any number of tokens: zero for "__", one for "bob", and two
# for "bob7".
_PATTERN_TEMPLATES = (
    (0, 1, "_"),
    (0, 1, 2, "_"),
    ("_", 0, 1),
    (0, "_", 1),
    (0, "_", 2),
    (0, "_", 3),
)
_MAX_CONTEXT_TOKENS = 3


class Mention(NamedTuple):
    """A candidate PII span with its kind, code point offsets, text and context patterns."""

    kind: str
    start: int
    end: int
    value: str
    patterns: list[str]


def find_mentions(text: str) -> list[Mention]:
    """Return the seed mentions for bootstrapping: regex matches and other candidate tokens.

    IP addresses and card numbers that match their regex but fail validation are labelled harmless,
    as are common numeric formats.
    """
    if not _TRIGGER_CHAR.search(text):
        return []
    regex_spans = sorted(_find_regex_matches(text), key=lambda span: span[1])
    candidates = (
        token
        for token in _iter_candidate_tokens(text)
        if len(token[0]) >= _MIN_CANDIDATE_CHARS and _TRIGGER_CHAR.search(token[0])
    )
    return _build_mentions(text, [*regex_spans, *_token_spans(candidates, regex_spans)])


def mentions_in_each(texts: pa.Array) -> list[list[Mention]]:
    """Apply ``find_mentions`` to each text, decoding only those with a digit or an ``@``."""
    trigger_mask = pc.match_substring_regex(texts, _TRIGGER_CHAR.pattern).to_pylist()
    return [
        find_mentions(texts[row].as_py()) if has_trigger else []
        for row, has_trigger in enumerate(trigger_mask)
    ]


def fillers_in_each(wanted: HashFilter, texts: pa.Array) -> list[list[Mention]]:
    """Apply ``find_fillers`` to each text.

    ``wanted`` must contain the patterns, their individual tokens, and the wildcard form ``a _ *``
    of each pattern ``a _ b``.
    """
    return [
        (
            find_fillers(wanted, texts[row].as_py(), anchors.tolist())
            if len(anchors)
            else []
        )
        for row, anchors in enumerate(_find_pattern_anchors(wanted, texts))
    ]


def values_in_each(wanted: HashFilter, texts: pa.Array) -> list[list[Mention]]:
    """Apply ``find_values`` to each text."""
    return [find_values(wanted, text) for text in texts.to_pylist()]


def find_fillers(wanted: HashFilter, text: str, anchors: list[int]) -> list[Mention]:
    """Return mentions for non-date tokens whose context matches a pattern in ``wanted``.

    Each mention lists only its matching patterns. ``anchors`` holds context token indices in
    ascending order, and only tokens near an anchor are checked.
    """
    if not anchors:
        return []
    lowered = text.lower()
    context_tokens = islice(_CONTEXT_TOKEN.finditer(lowered), anchors[-1] + 4)
    offsets = [*map(re.Match.start, context_tokens), *[len(text)] * 3]
    # Lowercasing expands some characters, which shifts the offsets after them.
    max_shift, nearby_indices = len(lowered) - len(text), []
    scan_start = max(offsets[anchors[0] - 2] - max_shift, 0) if anchors[0] >= 2 else 0
    token_iter = _TOKEN.finditer(text, text.rfind(" ", 0, scan_start) + 1)
    tokens = list(
        takewhile(lambda token: token.start() <= offsets[anchors[-1] + 3], token_iter)
    )
    for anchor in anchors:
        first = bisect_left(
            tokens, offsets[anchor - 2] - max_shift, key=re.Match.end
        ) * (anchor >= 2)
        end = bisect_right(tokens, offsets[anchor + 3], key=re.Match.start)
        nearby_indices += range(
            max(first, nearby_indices[-1] + 1 if nearby_indices else 0), end
        )
    candidates = [
        (index, pattern)
        for index in nearby_indices
        for pattern in _extract_context_patterns(text, *tokens[index].span())
    ]
    patterns_by_token: dict[re.Match, list[str]] = {}
    for index, pattern in map(
        candidates.__getitem__, wanted.passing([pair[1] for pair in candidates])
    ):
        if not _DATE.fullmatch(tokens[index][0]):
            patterns_by_token.setdefault(tokens[index], []).append(pattern)
    patterns_by_start = {
        token.start(): patterns for token, patterns in patterns_by_token.items()
    }
    return [
        Mention(kind, start, end, text[start:end], patterns_by_start[start])
        for kind, start, end in _token_spans(
            patterns_by_token, _find_regex_matches(text) if patterns_by_token else ()
        )
    ]


def find_values(wanted: HashFilter, text: str) -> list[Mention]:
    """Return mentions for tokens that pass the ``wanted`` filter, regardless of format."""
    hit_indices = wanted.passing(_TOKEN.findall(text))
    if not hit_indices:
        return []
    tokens = list(_TOKEN.finditer(text))
    return _build_mentions(
        text,
        _token_spans(
            (tokens[index] for index in hit_indices), _find_regex_matches(text)
        ),
    )


def _iter_candidate_tokens(text: str) -> Iterator[re.Match]:
    """Yield tokens containing a digit or an ``@``, plus the remaining tokens on their lines."""
    scan_end = 0
    for line_tail in _TRIGGER_TO_LINE_END.finditer(text):
        start = max(text.rfind(" ", scan_end, line_tail.start()), scan_end)
        scan_end = line_tail.end()
        yield from _TOKEN.finditer(text, start, scan_end)


def _find_pattern_anchors(wanted: HashFilter, texts: pa.Array) -> list[np.ndarray]:
    """Return, per text, the context token indices where a pattern in ``wanted`` may start."""
    chunks = pc.ascii_split_whitespace(texts)
    ids_by_chunk, vocabulary = _context_ids(chunks.flatten())
    ids = ids_by_chunk.flatten().to_numpy()
    chunk_indices = ids_by_chunk.value_parent_indices().to_numpy()
    vocabulary_mask = wanted.passes(vocabulary)
    token_mask = np.pad(vocabulary_mask[ids], (0, _MAX_CONTEXT_TOKENS))

    def match_template(
        starts: np.ndarray, template: tuple[int | str, ...]
    ) -> np.ndarray:
        for part in template:
            if isinstance(part, int):
                starts = starts[token_mask[starts + part]]
        parts = (
            vocabulary.take(ids[starts + part]) if isinstance(part, int) else part
            for part in template
        )
        return starts[wanted.passes(pc.binary_join_element_wise(*parts, " "))]

    starts, pattern_token_ids = np.flatnonzero(token_mask), np.flatnonzero(
        vocabulary_mask
    )
    unigram_ids = pattern_token_ids[
        wanted.passes(
            pc.binary_join_element_wise(vocabulary.take(pattern_token_ids), "_", " ")
        )
    ]
    matches = [starts[np.isin(ids[starts], unigram_ids)]]
    matches += [match_template(starts, template) for template in _PATTERN_TEMPLATES]
    # A value too long for the templates lies within one chunk, so match its right context with a
    # wildcard.
    starts = starts[starts + _MAX_CONTEXT_TOKENS < len(ids)]
    matches.append(
        match_template(
            starts[
                chunk_indices[starts + 1] == chunk_indices[starts + _MAX_CONTEXT_TOKENS]
            ],
            (0, "_", "*"),
        )
    )

    anchors = np.unique(np.concatenate(matches))
    text_offsets = ids_by_chunk.offsets.to_numpy()[chunks.offsets.to_numpy()[:-1]]
    anchors_by_text = np.split(anchors, np.searchsorted(anchors, text_offsets))[1:]
    return [
        text_anchors - offset
        for text_anchors, offset in zip(anchors_by_text, text_offsets, strict=True)
    ]


def _context_ids(chunks: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return each chunk's ``_tokenize_context`` tokens as ids, and the vocabulary they index.

    A chunk is a whitespace-delimited substring. Each distinct chunk is tokenized only once.
    """
    encoded = pc.ascii_lower(pc.ascii_trim(chunks, _PUNCTUATION)).dictionary_encode()
    needs_tokenizing = pc.invert(
        pc.match_substring_regex(encoded.dictionary, _PLAIN_WORD)
    )
    raw_chunks = encoded.dictionary.filter(needs_tokenizing).to_numpy(
        zero_copy_only=False
    )
    tokenized = pa.array(
        [" ".join(_tokenize_context(chunk)) or None for chunk in raw_chunks],
        chunks.type,
    )
    tokens = pc.split_pattern(
        pc.replace_with_mask(encoded.dictionary, needs_tokenizing, tokenized), " "
    )
    vocabulary = tokens.flatten().cast(pa.string())
    ids = pa.ListArray.from_arrays(
        tokens.offsets, np.arange(len(vocabulary), dtype=np.int32)
    )
    return ids.take(encoded.indices), vocabulary


def _build_mentions(text: str, spans: Iterable[tuple[str, int, int]]) -> list[Mention]:
    return [
        Mention(
            kind,
            start,
            end,
            text[start:end],
            _extract_context_patterns(text, start, end),
        )
        for kind, start, end in spans
    ]


def _token_spans(
    tokens: Iterable[re.Match], regex_spans: Iterable[tuple[str, int, int]]
) -> Iterator[tuple[str, int, int]]:
    """Yield labelled spans for tokens not fully covered by a valid regex match.

    A token is harmless if it has a benign format or lies within a match that failed validation.
    """
    regex_spans = sorted(regex_spans, key=lambda span: span[1])
    starts = [start for _, start, _ in regex_spans]
    max_ends = [0, *accumulate((end for _, _, end in regex_spans), max)]
    max_valid_ends = [
        0,
        *accumulate((end * (kind != HARMLESS) for kind, _, end in regex_spans), max),
    ]
    for token in tokens:
        start, end = token.span()
        n_preceding = bisect_right(starts, start)
        if max_valid_ends[n_preceding] < end:
            is_harmless = max_ends[n_preceding] >= end or _BENIGN_TOKEN.fullmatch(
                token[0]
            )
            yield HARMLESS if is_harmless else UNKNOWN, start, end


def _find_regex_matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind. Invalid matches are not retried."""
    email = "@" in text and _EMAIL.search(text)
    while email:
        yield "email", *email.span()
        email = _EMAIL_NO_BOUNDARY.match(text, email.end()) or _EMAIL.search(
            text, email.end()
        )
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        is_valid = all(
            len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets
        )
        yield "ip" if is_valid else HARMLESS, *match.span()
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19:
            yield "card" if _passes_luhn(digits) else HARMLESS, *match.span()
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _passes_luhn(digits: str) -> bool:
    undoubled = map(int, digits[::-2])
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (sum(undoubled) + sum(sum(divmod(value, 10)) for value in doubled)) % 10 == 0


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the span's context patterns, built from tokens on the same line.

    A pattern uses one to three preceding tokens, two following tokens, or one on each side. It must
    contain a word, since patterns of only symbols and numbers, such as ``= _``, match any value.
    """
    window_start = max(start - _CONTEXT_CHARS, 0)
    window_end = end + _CONTEXT_CHARS
    while _INSIDE_WORD.match(text, window_start):
        window_start -= 1
    while _INSIDE_WORD.match(text, window_end):
        window_end += 1
    before = _tokenize_context(text[window_start:start].rpartition("\n")[2])
    after = _tokenize_context(text[end:window_end].partition("\n")[0])
    patterns = (
        " ".join([*before[len(before) - n_before :], "_", *after[:n_after]])
        for n_before, n_after in ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
        if n_before <= len(before) and n_after <= len(after)
    )
    return [pattern for pattern in patterns if any(map(str.isalpha, pattern))]


def _tokenize_context(text: str) -> list[str]:
    return [
        "0" if token.isdigit() else token
        for token in _CONTEXT_TOKEN.findall(text.lower())
    ]
