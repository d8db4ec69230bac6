"""Parameters of the catalog jobs.

Every rule that decides which tables, rows and values count is a field here, so a
caller can point the jobs at another kind of web table without touching code.
The defaults describe lists of creatures and their adjectives.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    # Class token a data table must carry.
    table_class: str = "wikitable"
    # Header substrings (matched in lower case) that mark the value column.
    header_keywords: tuple[str, ...] = (
        "collateral adjective",
        "adjective",
        "collateral",
        "adjectival",
        "relating adjective",
    )
    # Cell holding the entity name.
    entity_index: int = 0
    # Joins the stripped text nodes of a cell; '' reads `Red <b>fox</b>` as `Redfox`.
    node_separator: str = ""
    # Prefix of an internal wiki link; removed to give the link key.
    link_prefix: str = "/wiki/"
    # Cell texts (lower case) that mean "no value": em dash, hyphen, n/a, none.
    # The en dash is deliberately not one of them.
    placeholders: tuple[str, ...] = ("—", "-", "n/a", "none")
    # Separators of multi-valued cells, applied in this order, case-sensitively.
    separators: tuple[str, ...] = (",", ";", " or ", " and ", "/", " & ")
    # Substrings (lower case) that disqualify an entity name.
    blocked_terms: tuple[str, ...] = (
        "see also",
        "references",
        "external links",
        "notes",
        "male",
        "female",
        "young",
        "group",
        "adjective",
    )
    # Shortest acceptable entity or value, in code points.
    min_length: int = 2
    # Value endings counted by the suffix analysis, and the length of top-k lists.
    suffix_lengths: tuple[int, ...] = (2, 3, 4)
    top_k: int = 10
    # Summary lookup service: the link is percent-encoded and appended.
    lookup_base: str = "https://api.atlas.wiki.test/rest/page/summary/"
    # Decode a link that is already percent-encoded before encoding it, so
    # `Gr%C3%A9vy` is asked for as `Gr%C3%A9vy` rather than `Gr%25C3%25A9vy`.
    decode_links_first: bool = False
    # Image URL used when a pair has none; %s is the entity with spaces as '_'.
    # None turns the fallback off.
    fallback_template: str | None = "http://files.commons.test/wiki/File:%s.jpg"
    # Image file extensions kept in file names; anything else becomes the default.
    extensions: tuple[str, ...] = (".jpg", ".jpeg", ".png", ".gif", ".webp", ".svg")
    default_extension: str = ".jpg"
    # File-name slug: maximum length and the name used when nothing is left.
    slug_length: int = 50
    empty_slug: str = "unknown_animal"
    # Largest image accepted, declared or received (15 MiB).
    max_bytes: int = 15_728_640
    # Top folder of the asset store and the number of hex digits of the URL hash.
    asset_prefix: str = "assets"
    hash_digits: int = 16
    # Plain-text report wording.
    report_title: str = "Animal Adjectives Report"
    report_entities_label: str = "Total unique animals"
    report_pairs_label: str = "Total animal-adjective pairs"


DEFAULT = Params()
