"""A synthetic listing and catalog covering every rule, with hand-computed expected results."""

from tests.support import at

TEN_AM = at("10:00")

FILES = [
    ("1.jpg", TEN_AM),
    ("1.PNG", at("11:00")),
    ("2.jpg", TEN_AM),
    ("2.png", TEN_AM),
    ("3", TEN_AM),
    ("4.", TEN_AM),
    ("5.txt", TEN_AM),
    ("6.jpg", at("10:00:00.100")),
    ("6.png", at("10:00:00.900")),
    ("7.gif", at("09:00")),
    ("007.jpg", at("12:00")),
    ("8.tar.gz", TEN_AM),
    (" 9 .jpg", TEN_AM),
    (".10", TEN_AM),
    ("-11.jpg", TEN_AM),
    ("Thumbs.db", TEN_AM),
    ("١٢.jpg", TEN_AM),
    ("².jpg", TEN_AM),
    ("9223372036854775808.jpg", TEN_AM),
]
ENTRIES = [("/pictures", name, True, mtime) for name, mtime in FILES]
ENTRIES.append(("/pictures", "13", False, TEN_AM))

CANDIDATES = ["8.tar.gz", ".10", "-11.jpg", "Thumbs.db"]

CATALOG_BEFORE = [
    (1, "jpg", TEN_AM),
    (2, "jpg", TEN_AM),
    (3, "jpg", TEN_AM),
    (4, "jpg", at("09:00")),
    (5, "txt", None),
    (7, "jpg", at("13:00")),
    (7, "gif", at("09:00")),
    (99, "jpg", TEN_AM),
    (None, "jpg", TEN_AM),
]
DECISIONS = [
    (1, "png", at("11:00"), "update"),
    (2, "jpg", TEN_AM, "unchanged"),
    (3, "jpg", TEN_AM, "unchanged"),
    (4, None, TEN_AM, "update"),
    (5, "txt", None, "unchanged"),
    (6, "png", TEN_AM, "insert"),
    (7, "jpg", at("12:00"), "update"),
    (7, "jpg", at("12:00"), "update"),
    (12, "jpg", TEN_AM, "insert"),
    (99, "jpg", TEN_AM, "delete"),
    (None, "jpg", TEN_AM, "delete"),
]
NULL_SAFE_DECISIONS = [
    *(row for row in DECISIONS if row[0] not in (3, 5)),
    (3, None, TEN_AM, "update"),
    (5, "txt", TEN_AM, "update"),
]


def catalog_from_decisions(decisions):
    return [row[:3] for row in decisions if row[3] != "delete"]


CATALOG_AFTER = catalog_from_decisions(DECISIONS)
