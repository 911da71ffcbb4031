"""Split a message into original text and quoted passages, by quote level."""

import re
import unicodedata
from itertools import groupby

import xxhash

_QUOTE_MARKS = re.compile(r"[ \t>]*>|")
# Verbs that email clients use in attribution lines, in English, German, French and Spanish.
_ATTRIBUTION = re.compile(r"\b(wrote|writes|schrieb|a écrit|escribió)\b")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|(?<=[。！？])")
_WORD = re.compile(r"\w+")


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return (quote level, content) for each line, stripping leading ">" markers and dropping attribution lines.

    Inside a fenced code block, ">" is treated as ordinary text.
    """
    lines = []
    in_code_block = False
    last_nonblank = None
    for line in text.split("\n"):
        in_code_block ^= line.lstrip().startswith("```") and line.count("```") == 1
        prefix = "" if in_code_block else _QUOTE_MARKS.match(line)[0]
        level = prefix.count(">")
        content = line[len(prefix) :]
        if content.strip():
            if (
                last_nonblank is not None
                and level > lines[last_nonblank][0]
                and _introduces_quote(lines[last_nonblank][1])
            ):
                del lines[last_nonblank]
            last_nonblank = len(lines)
        lines.append((level, content))
    return lines


def _introduces_quote(line: str) -> bool:
    return line.rstrip().endswith(":") and bool(_ATTRIBUTION.search(line))


def strip_quotes(text: str) -> str:
    """Remove quoted text from a message. Messages without quotes are returned unchanged."""
    lines = parse_quote_levels(text)
    if not any(level for level, _ in lines):
        return text
    by_level = groupby(lines, lambda line: line[0])
    unquoted_blocks = (
        "\n".join(content for _, content in group)
        for level, group in by_level
        if not level
    )
    return "\n\n".join(
        block.lstrip("\r\n").rstrip() for block in unquoted_blocks if block.strip()
    )


def passages(text: str) -> list[tuple[int, bytes, int]]:
    """Return the distinct (quote level, hash, word count) fingerprints of a message's lines and sentences.

    Case, punctuation and whitespace are ignored. Sentences can span lines, so their hashes are stable under rewrapping.
    """
    fingerprints = set()
    for (level, _), group in groupby(
        parse_quote_levels(text), lambda line: (line[0], not line[1].strip())
    ):
        lines = [
            unicodedata.normalize("NFKC", content).casefold() for _, content in group
        ]
        for passage in {*lines, *_SENTENCE_END.split(" ".join(lines))}:
            if words := _WORD.findall(passage):
                fingerprints.add(
                    (level, xxhash.xxh3_64_digest(" ".join(words).encode()), len(words))
                )
    return sorted(fingerprints)
