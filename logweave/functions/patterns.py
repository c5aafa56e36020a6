"""Text patterns of the Common Log Format rules.

All patterns are Java regular expressions (they also run unchanged in RE2,
so the same text serves the SQL checks). They end with ``\\z`` rather than
``$`` because Java's ``$`` also matches before a final U+0085.
"""

# Whitespace as Python's str.isspace() sees it within U+0000..U+00FF:
# TAB, LF, VT, FF, CR, U+001C..U+001F, SPACE, U+0085 (NEL), U+00A0 (NBSP).
WHITESPACE_CHARS = "".join(chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0])
# Written without ranges: Java looks single characters up in one table, but tries
# ranges one by one for each character of the text, which takes several times as long.
WHITESPACE_CLASS = "".join(rf"\x{ord(c):02X}" for c in WHITESPACE_CHARS)
WS = f"[{WHITESPACE_CLASS}]"
TOKEN = f"[^{WHITESPACE_CLASS}]+"

# Joins captured groups inside one string. A private-use character cannot
# occur in text decoded from Latin-1, so splitting on it is unambiguous.
FIELD_SEP = "\uE000"

# host ident user [time] "request" status bytes, single spaces, nothing after.
LINE_SHAPE = (
    rf"^({TOKEN}) ({TOKEN}) ({TOKEN}) \[([^\]]+)\] \"([^\"]*)\" ({TOKEN}) ({TOKEN})\z"
)

# method path [protocol], single spaces.
REQUEST_SHAPE = rf"^({TOKEN}) ({TOKEN})(?: ({TOKEN}))?\z"

# English month abbreviations, case-sensitive, in calendar order (Jan = 1).
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# DD/Mon/YYYY:HH:MM:SS +ZZZZ with ASCII digits; values are not range-checked.
TIME_SHAPE = (
    r"^[0-9]{2}/(?:" + "|".join(MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"
)

# Integer text as Python's int() reads it: optional sign, digits, single
# underscores only between digits.
INTEGER_SHAPE = r"^[+-]?[0-9]+(?:_[0-9]+)*\z"
