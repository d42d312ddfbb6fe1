"""Language-agnostic parsing of name-value pairs from source code and configuration.

The text is tokenized, each token kind is encoded as one letter, and assignments are matched with
regular expressions over those letters. Surrounding prose matches none of the patterns.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_UNQUOTED_CHAR = r"""[^\s"'`=:+()\[\]{},;<>&?]"""

# Token kinds: string (s), YAML block (y), reference (r), opening tag (t), closing tag (c),
# definition keyword (d), typed variable keyword (v), word (w), assignment operator (b) and
# newline (n). Any other character is its own kind.
_TOKEN = re.compile(
    rf"""
      (?<!\w)[rbfuRBFU]{{0,2}}(?P<s>
          \"\"\"[\s\S]*?\"\"\" | '''[\s\S]*?'''
        | "(?:[^"\\\n]|\\.)*+" | '(?:[^'\\\n]|\\.)*+' | `[^`\n]*+` )
    | (?<=:[ ])[|>][+-]?[ ]*+\r?\n(?P<indent>[ ]++)
      (?P<y>[^\r\n]++(?:[\r\n]++(?P=indent)[^\r\n]++)*+)
    | (?P<r>\$\{{[\w.]++\}})
    | (?P<t><[\w.-]++>)
    | (?P<c></[\w.-]++>)
    | (?P<d>\#define\b|ENV(?=[ ]\w++[ ]))
    | (?P<v>(?:var|const)(?=[ ]++\w++[ ]++string[ ]*+=))
    | \\["']
    | (?P<w>{_UNQUOTED_CHAR}++(?:\+{_UNQUOTED_CHAR}++)*+(?:={{1,2}}(?=[;\r\n]|\Z))?)(?:(?<=\\)["'])?
      (?:\[\d*+\](?=[ ]*+=))?
    | (?P<b>:=|=>|(?<![=!<>])=(?!=))
    | (?P<n>\n\s*+)
    | \S
    """,
    re.VERBOSE,
)

_VALUE = r"[wsry](?:n?\+n?[wsr]|(?<=s)s)*+"
_ASSIGNMENT_PATTERNS = (
    r"(?<![^n;])(w(?:,w)++)b([wsr](?:,[wsr])++)(?![^n;w])",  # a, b = v, w
    r"([ws])[b:]n(s++)(?![b:(\[])",  # "a": and "v" on the next line
    rf"v(w)wb({_VALUE})(?![(\[])",  # var a string = v
    rf"([ws])\]?(?::w(?:\[w\])?b|b|:)(?:\(n?)?({_VALUE})(?![b(\[])",  # a = v, "a": v, a: type = v
    rf"d(w)({_VALUE})",  # #define a v
    rf"(t)n?({_VALUE})n?c",  # <a>v</a>
    rf"\((s),({_VALUE})\)",  # put("a", v)
    rf"(w)\(({_VALUE})\)",  # setA(v)
    r"v(w)wb()",  # var a string = <expression>
    r"(w)(?::w(?:\[w\])?)?b()",  # a = <expression>, a: type = <expression>
)
_ASSIGNMENT = re.compile("|".join(_ASSIGNMENT_PATTERNS))
_INTERPOLATION = re.compile(r"\$?\{[A-Za-z_][\w.]*\}")

# The rest of an unquoted value, up to whitespace, a trailing separator or the next setting.
_UNQUOTED_VALUE_TAIL = re.compile(r"(?:[^\s;,]|[;,](?!\s|\Z|\w++=))*+")

# Additional words of an unquoted value. They must extend to a comment or the end of the line, with
# no sentence punctuation, command-line option or other setting in between.
_TRAILING_WORDS = re.compile(
    r"(?:[ \t]++(?![#;]|//|--|[\w.-]++[:=])\S++(?<![.,;]))++(?=[ \t]*+(?:[#;\r\n]|//|\Z))"
)

URL_PASSWORD = re.compile(r"://[^\s:/@]*+:([^\s/@]++)@")

# Maximum recursion depth when parsing assignments nested in strings and YAML blocks.
_MAX_NESTING = 6


class Term(NamedTuple):
    """A ``quoted`` literal, a ``reference`` to a name, or a ``bare`` word that may be either.

    ``later_words`` holds the rest of a bare value. Only the first word is used to distinguish the
    value from prose.
    """

    kind: str
    text: str
    start: int
    later_words: str = ""

    @property
    def end(self) -> int:
        return self.start + len(self.text) + len(self.later_words)


class Assignment(NamedTuple):
    """A name and the terms concatenated to form its value. Non-constant values have no terms."""

    name: str
    terms: list[Term]


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield top-level assignments in order, followed by those nested in strings and URLs.

    A ``value`` entry takes its name from a preceding ``name`` or ``key`` entry, as in lists of
    environment variables and in XML settings.
    """
    pending_name = None
    for name, terms in _parse_recursive(text, 0, _MAX_NESTING):
        yield Assignment(
            pending_name if pending_name and name.lower() == "value" else name, terms
        )
        pending_name = (
            terms[0].text
            if name.lower() in ("name", "key") and len(terms) == 1
            else None
        )
    for match in URL_PASSWORD.finditer(text):
        yield Assignment(
            "url_password", list(_split_interpolated(match[1], match.start(1)))
        )


def normalize_name(raw_name: str) -> str:
    """Strip surrounding quotes, brackets and sigils from a name."""
    return raw_name.strip("\"'`<>${}-")


def _parse_recursive(text: str, offset: int, max_depth: int) -> Iterator[Assignment]:
    tokens = list(_TOKEN.finditer(text))
    kinds = "".join(token.lastgroup or token[0][0] for token in tokens)
    for match in _ASSIGNMENT.finditer(kinds):
        lhs_start, lhs_end = match.span(match.lastindex - 1)
        names = [
            normalize_name(tokens[i][kinds[i]]) for i in range(lhs_start, lhs_end, 2)
        ]
        rhs = tokens[slice(*match.span(match.lastindex))]
        starts_line = f"n{kinds[max(lhs_start - 2, 0) : lhs_start]}".endswith(
            ("n", "nw")
        )
        if len(names) > 1:
            for name, token in zip(names, rhs[::2]):
                yield Assignment(name, list(_parse_terms(token, offset)))
        elif (
            kinds[lhs_start : match.end()] in ("w:w", "wbw")
            and starts_line
            and not offset
        ):
            yield Assignment(names[0], [_parse_unquoted_value(text, rhs[0])])
        elif kinds[lhs_start + 1] != "(" or names[0].rpartition(".")[2].startswith(
            ("set", "with")
        ):
            yield Assignment(
                names[0],
                [term for token in rhs for term in _parse_terms(token, offset)],
            )
    for token in tokens if max_depth else ():
        if token.lastgroup in ("s", "y") and ("=" in token[0] or ":" in token[0]):
            yield from _parse_recursive(*_unquote(token, offset), max_depth - 1)


def _parse_unquoted_value(text: str, token: re.Match) -> Term:
    """Parse a complete unquoted value. In shell-style ``a=v``, whitespace ends the value."""
    start = token.start()
    end = _UNQUOTED_VALUE_TAIL.match(text, token.end("w")).end()
    trailing_match = text[start - 1].isspace() and _TRAILING_WORDS.match(text, end)
    return Term(
        "bare", text[start:end], start, trailing_match[0] if trailing_match else ""
    )


def _unquote(token: re.Match, offset: int) -> tuple[str, int]:
    """Return the content of a string or YAML block and its start offset."""
    if token.lastgroup == "y":
        return token["y"], offset + token.start("y")
    literal = token["s"]
    n_quotes = 3 if literal.startswith(('"""', "'''")) else 1
    return literal[n_quotes:-n_quotes], offset + token.start("s") + n_quotes


def _parse_terms(token: re.Match, offset: int) -> Iterator[Term]:
    if token.lastgroup in ("w", "r"):
        kind = "bare" if token.lastgroup == "w" else "reference"
        yield Term(kind, token[token.lastgroup], offset + token.start())
    elif token.lastgroup in ("s", "y"):
        yield from _split_interpolated(*_unquote(token, offset))


def _split_interpolated(content: str, start: int) -> Iterator[Term]:
    pos = 0
    for placeholder in _INTERPOLATION.finditer(content):
        yield Term("quoted", content[pos : placeholder.start()], start + pos)
        yield Term("reference", placeholder[0], start + placeholder.start())
        pos = placeholder.end()
    yield Term("quoted", content[pos:], start + pos)
