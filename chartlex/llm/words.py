"""The plain words that several operators compare texts by."""

from __future__ import annotations

#: ASCII letters in lower case, digits as they are, all other ASCII characters to a space.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256))


def plain_words(text: bytes | str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    body = text.encode("utf-8", "replace") if isinstance(text, str) else text or b""
    return body.translate(WORD_BYTES).split()
