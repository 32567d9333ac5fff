"""Extract rule-based PII matches, candidate identifiers and their context patterns from text."""

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

# PII kinds detected by rules, in the sort order used for spans with the same start offset.
RULE_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Consume a run of digits even if it does not start an IP address, so it is scanned only once.
_DIGITS_OR_IP = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_DIGIT_OR_AT = re.compile(r"[0-9@]")

# Digit groups, or alphanumeric tokens joined by common identifier separators.
_CANDIDATE = re.compile(
    r"[+(]{0,2}[0-9]++(?:[ ().-]{1,2}[0-9]++)*(?![\w@])|\w++(?:[.:/@+-]\w++)*"
)
# Secret keys and checksums share this format, so a match is only a hint about the kind.
_HEX_KEY = re.compile(r"[0-9a-f]{32,}")
_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]+")
_CONTEXT_CHARS = 64
_MIN_CANDIDATE_CHARS = 6
_MIN_CANDIDATE_DIGITS = 4
# Number of (left, right) context tokens in each pattern.
_PATTERN_SHAPES = ((2, 0), (3, 0), (1, 1), (0, 2))


def find_rule_matches(text: str) -> list[tuple[int, int, str]]:
    """Return ``(start, end, kind)`` for the leftmost non-overlapping matches of each rule."""
    spans = [(start, end, "email") for start, end in _find_email_spans(text)]
    for kind, pattern, is_valid in (
        ("ip", _DIGITS_OR_IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            (*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[0])


def extract_mentions(text: str) -> list[dict]:
    """Return rule matches and candidates that do not overlap them, with their context patterns.

    A candidate has at least six characters and contains an ``@`` or at least four digits.
    """
    if not _DIGIT_OR_AT.search(text):
        return []
    rule_matches = find_rule_matches(text)
    mentions = [
        _build_mention(text, start, end, kind, True)
        for start, end, kind in rule_matches
    ]
    starts = [start for start, _, _ in rule_matches]
    running_max_ends = list(
        accumulate((end for _, end, _ in rule_matches), max, initial=0)
    )
    for match in _CANDIDATE.finditer(text):
        value = match[0]
        if len(value) < _MIN_CANDIDATE_CHARS or value.isalpha():
            continue
        is_disjoint = (
            running_max_ends[bisect_left(starts, match.end())] <= match.start()
        )
        if is_disjoint and (
            "@" in value or len(_DIGIT.findall(value)) >= _MIN_CANDIDATE_DIGITS
        ):
            kind_hint = "secret" if _HEX_KEY.fullmatch(value) else None
            mentions.append(_build_mention(text, *match.span(), kind_hint, False))
    return mentions


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning outwards from each ``@`` to avoid quadratic time on long words."""
    last_end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _EMAIL_LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield start, last_end


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_card(value: str) -> bool:
    digits = [int(digit) for digit in _DIGIT.findall(value)]
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(_DIGIT.findall(value)) <= 15


def _build_mention(
    text: str, start: int, end: int, kind: str | None, is_rule_match: bool
) -> dict:
    left_tokens = _tokenize_context(text[max(0, start - _CONTEXT_CHARS) : start])
    right_tokens = _tokenize_context(text[end : end + _CONTEXT_CHARS])
    patterns = (
        " ".join(
            [
                *left_tokens[len(left_tokens) - num_left :],
                "<>",
                *right_tokens[:num_right],
            ]
        )
        for num_left, num_right in _PATTERN_SHAPES
        if num_left <= len(left_tokens) and num_right <= len(right_tokens)
    )
    return {
        "start": start,
        "end": end,
        "value": text[start:end],
        "kind": kind,
        "proven": is_rule_match,
        "patterns": [pattern for pattern in patterns if any(map(str.isalpha, pattern))],
    }


def _tokenize_context(context: str) -> list[str]:
    return _CONTEXT_TOKEN.findall(_DIGIT.sub("0", context.lower()))
