"""The text rules as plain-Python scans, to compare the Spark expressions with."""

from webtables.config import DEFAULT


def normalized(text):
    """White space runs become one space; footnote numbers and edit markers go."""
    text = text or ""
    spaced = "".join(" " if c.isspace() else c for c in text)
    kept = [c for i, c in enumerate(spaced) if c != " " or i == 0 or spaced[i - 1] != " "]
    return _without("(", ")", _without("[", "]", "".join(kept), str.isdecimal), lambda t: "edit" in t.lower()).strip()


def _without(opening, closing, text, unwanted):
    """`text` without the bracketed parts whose inside is unwanted."""
    out, at = [], 0
    while at < len(text):
        end = text.find(closing, at) if text[at] == opening else -1
        if end > at and unwanted(text[at + 1 : end]):
            at = end + 1
        else:
            out.append(text[at])
            at += 1
    return "".join(out)


def values(text):
    """The values of a cell: cut at every separator, in the order of the separators."""
    for separator in DEFAULT.separators:
        text = text.replace(separator, "\0")
    found = [v for v in map(normalized, text.split("\0")) if len(v) >= DEFAULT.min_length]
    return [v for v in found if v.lower() not in DEFAULT.placeholders]
