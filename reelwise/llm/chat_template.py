"""A chat template that round-trips losslessly for any turn content."""

from __future__ import annotations

import re
from collections.abc import Sequence

# A (role, text) pair.
Turn = tuple[str, str]

BEGIN = "<s>"
# Opening and closing markers for the standard roles. Custom roles are written out by name.
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_OF_TEXT = "[/TEXT]"
CONTROL_STRINGS = (
    BEGIN,
    ROLE,
    TEXT,
    END_OF_TEXT,
    *(marker for pair in MARKERS.values() for marker in pair),
)

_ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in MARKERS.items()}
_CONTROL_PATTERN = re.compile("(" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")")
# Matches a control string with zero or more backslashes after its first character.
_ESCAPABLE_PATTERN = re.compile(
    "|".join(re.escape(s[0]) + r"\\*" + re.escape(s[1:]) for s in CONTROL_STRINGS)
)


def escape(text: str) -> str:
    """Insert a backslash after the first character of every control string, even if it is already escaped."""
    return _ESCAPABLE_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Remove one backslash from every escaped control string. Inverse of `escape`."""
    return _ESCAPABLE_PATTERN.sub(lambda match: match[0].replace("\\", "", 1), text)


def render(turns: Sequence[Turn]) -> str:
    """Render a conversation as a single string."""
    parts = [BEGIN]
    for role, text in turns:
        opening, closing = MARKERS.get(role) or (
            ROLE + escape(role) + TEXT,
            END_OF_TEXT,
        )
        parts += [opening, escape(text), closing]
    return "".join(parts)


def parse(rendered: str) -> list[Turn]:
    """Parse a rendered conversation into turns. Inverse of `render`."""
    _, *parts = _CONTROL_PATTERN.split(rendered)
    turns, custom_role = [], ""
    for marker, content in zip(parts[::2], parts[1::2], strict=True):
        if marker == ROLE:
            custom_role = unescape(content)
        elif marker == TEXT or marker in _ROLE_BY_OPENING_MARKER:
            turns.append(
                (_ROLE_BY_OPENING_MARKER.get(marker, custom_role), unescape(content))
            )
    return turns
