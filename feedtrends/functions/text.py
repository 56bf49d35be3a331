"""Text functions over post text, all as JVM-side column expressions.

Tokens follow Python's ``str.split()``: maximal runs of characters that are
not Unicode white space. Java's ``\\s`` misses most of those characters, so
the class is spelled out: the ASCII controls TAB..CR and FS..US, space, NEL
and the Unicode separator categories (``\\p{Z}``).
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"\t-\r\x1c-\x20\x85\p{Z}"
TOKEN_PATTERN = f"[^{WHITESPACE}]+"


def tokens(text: Column) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def lower_tokens(text: Column) -> Column:
    """Tokens of the lower-cased text (full Unicode lower-casing)."""
    return tokens(F.lower(text))


def strip_whitespace(text: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(text, f"^[{WHITESPACE}]+|[{WHITESPACE}]+$", "")


def clean_word(word: Column) -> Column:
    """Lexicon clean-up: drop byte-order marks, strip, lower-case; empty gives null."""
    cleaned = F.lower(strip_whitespace(F.regexp_replace(word, "﻿", "")))
    return F.when(F.length(cleaned) > 0, cleaned)


def escape_line_breaks(text: Column) -> Column:
    """Write line feeds as ``\\n`` and carriage returns as ``\\r`` (two characters each)."""
    return F.replace(F.replace(text, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def urls_display(text: Column) -> Column:
    """Links as displayed: ``http(s)://`` up to the next white space."""
    return F.regexp_extract_all(text, F.lit(f"https?://[^{WHITESPACE}]*"), 0)


def urls_expand(text: Column) -> Column:
    """Links as cut for redirect expansion: ``http(s)://`` up to a space or ``)``."""
    return F.regexp_extract_all(text, F.lit(r"https?://[^ )]*"), 0)


def spans_starting_with(text: Column, sigil: str) -> Column:
    """Non-overlapping spans that start with ``sigil`` and run to white space (two characters at least)."""
    return F.regexp_extract_all(text, F.lit(f"{sigil}[^{WHITESPACE}]+"), 0)


# '@' plus letters, digits or underscores, then one skipped character.
ADDRESSEE = r"(?s)(?U)(@\w+).?"
ADDRESSEE_RUN = r"(?s)(?U)^(?:@\w+.?)*"


def leading_addressees(text: Column) -> Column:
    """The leading run of ``@name`` addressees, each followed by one skipped character."""
    run = F.regexp_extract(text, ADDRESSEE_RUN, 0)
    return F.regexp_extract_all(run, F.lit(ADDRESSEE), 1)


# Pieces that cover a text completely: numeric and named character references,
# a lone '&', and runs without '&'. Decoding maps each piece once, so the
# output of one reference is never decoded again.
_ENTITY_PIECES = r"&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&[A-Za-z][A-Za-z0-9]*;|&|[^&]+"


def _named_entities() -> Column:
    """Map from HTML 4 entity name to its character (the standard library's table)."""
    pairs = []
    for name, codepoint in sorted(name2codepoint.items()):
        pairs += [F.lit(name), F.lit(chr(codepoint))]
    return F.create_map(*pairs)


def _code_point_char(code: Column) -> Column:
    valid = (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "utf-32"))


def decode_entities(text: Column, numeric: bool = True) -> Column:
    """Decode ``&name;`` (HTML 4 names, case-sensitive) and, if ``numeric``, ``&#N;`` and ``&#xH;``.

    Unknown names, invalid code points and references without ``;`` stay as written.
    """
    names = _named_entities()

    def piece(p: Column) -> Column:
        named = F.coalesce(names[F.substring(p, 2, F.length(p) - 2)], p)
        if not numeric:
            return F.when(p.startswith("&#"), p).when(p.startswith("&") & p.endswith(";"), named).otherwise(p)
        hex_code = F.conv(F.substring(p, 4, F.length(p) - 4), 16, 10).cast("bigint")
        dec_code = F.substring(p, 3, F.length(p) - 3).cast("bigint")
        return (F.when(p.startswith("&#x") | p.startswith("&#X"), F.coalesce(_code_point_char(hex_code), p))
                .when(p.startswith("&#"), F.coalesce(_code_point_char(dec_code), p))
                .when(p.startswith("&") & p.endswith(";"), named)
                .otherwise(p))

    pieces = F.regexp_extract_all(text, F.lit(_ENTITY_PIECES), 0)
    return F.when(text.contains("&"), F.array_join(F.transform(pieces, piece), "")).otherwise(text)


def canonical_text(msg: Column) -> Column:
    """Full post text: a retweet as ``RT @name: original``, line breaks escaped."""
    rt = msg["retweeted_status"]
    rebuilt = F.concat(F.lit("RT @"), F.coalesce(rt["user"]["screen_name"], F.lit("")), F.lit(": "),
                       F.coalesce(rt["text"], F.lit("")))
    return escape_line_breaks(F.when(rt.isNotNull(), rebuilt).otherwise(msg["text"]))


def split_parts(text: Column, limit: int = 140) -> Column:
    """``text`` cut at spaces into an array of parts of at most ``limit`` characters.

    Every part begins with the leading addressees and a space. If they leave
    no room for a character, the text is cut without repeating them. A word
    longer than the room is cut into pieces that fill it.
    """
    joined = F.array_join(leading_addressees(text), " ")
    fits = joined.startswith("@") & (F.length(joined) + 1 < limit)
    lead = F.when(fits, F.concat(joined, F.lit(" "))).otherwise("")
    # Each addressee is followed by one character that belongs to neither side.
    body = F.when(fits, F.substring(text, F.length(joined) + 2, F.length(text))).otherwise(text)
    # Within the transform both are values, not expressions that every word evaluates again.
    return F.transform(F.array(F.struct(lead.alias("lead"), body.alias("body"))),
                       lambda s: _filled_parts(s["lead"], s["body"], limit))[0]


def _filled_parts(lead: Column, body: Column, limit: int) -> Column:
    room = F.lit(limit) - F.length(lead)

    def cut(word: Column) -> Column:
        last = F.floor((F.length(word) - 1) / room).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(word, i * room + 1, room))

    def add(parts: Column, word: Column) -> Column:
        last = F.try_element_at(parts, F.lit(-1))
        joins = F.coalesce(F.length(last) + 1 + F.length(word) <= room, F.lit(False))
        return F.when(joins, F.concat(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))),
                                      F.array(F.concat(last, F.lit(" "), word)))
                      ).otherwise(F.concat(parts, F.array(word)))

    words = F.flatten(F.transform(F.filter(F.split(body, " "), lambda w: w != ""), cut))
    parts = F.aggregate(words, F.array().cast("array<string>"), add)
    return F.transform(parts, lambda p: F.concat(lead, p))


def url_host(url: Column) -> Column:
    """Lower-cased host of an absolute URL, without user info or port; null when there is none.

    The authority is taken leniently, as Python's ``urlparse`` does, so a
    link cut short inside its host name still yields that host.
    """
    authority = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":[^:\]]*$", "")
    return F.when(F.length(host) > 0, F.lower(host))
