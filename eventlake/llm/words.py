"""Word splitting shared by the text scans, on UTF-8 bytes."""

from __future__ import annotations

import string

_WORD_CHARS = string.ascii_lowercase + string.digits


def _folded(code: int) -> int:
    if code >= 0x80:
        return code
    char = chr(code).lower()
    return ord(char) if char in _WORD_CHARS else 0x20


#: Lower-cases A-Z and turns every ASCII character other than letters and digits into a space.
FOLD = bytes(map(_folded, range(256)))


def word_list(text: str | None) -> list[bytes]:
    """The words of ``text``: runs of ASCII letters and digits (lower-cased) and of any non-ASCII characters."""
    return text.encode("utf-8", "replace").translate(FOLD).split() if text else []
