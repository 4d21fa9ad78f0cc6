"""Column expressions for matching search patterns and extracting the literals a match requires.

The *outline* of a pattern is a simplified prefilter that matches a superset of the same names. In
an outline, ``%`` matches anything, ``|`` separates alternatives, a space is a word boundary, and
any other character is a literal. Ambiguous constructs become ``%``, so an outline can produce false
positives but never false negatives.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchvault.functions.arrays import let
from matchvault.functions.grams import trigrams

# The subset of Java regex syntax supported when building an outline.
_QUANTIFIER = r"(?:[*+?]|\{[0-9]+,?[0-9]*\})"
_ATOMS = (
    r"\\[pP]\{\w+\}",
    r"\\[dDsSwWhHvVRXbBGAzZtnrfae]",
    r"\\\P{Alnum}",
    r"\[\^?+(?:[^\[\]\\]|\\[^Qc])++\]",
    r"\(\?[ism-]*\)",
    r"\((?:\?(?:[=!>]|<[=!]|<\w+>|[ism-]*:)|(?!\?))",
    r"[^\\\[(*+?{]",
)
_REGEX_TOKEN = f"(?s)(?:{'|'.join(_ATOMS)}){_QUANTIFIER}*"
_LOOKAROUND = r"\A\(\?<?[=!]"
_WILDCARD_TOKEN = r"(?s)\\?."
# A group that would expand a branch into more alternatives than this is replaced with ``%``.
_MAX_ALTERNATIVES = 32
# Lowercasing a capital sigma depends on adjacent characters, which a pattern may not include.
_AMBIGUOUS_CHARS = "[%σς]"


def literal_regex(text: Column) -> Column:
    """Escape the text so that a regex matches it literally."""
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def is_valid_regex(pattern: Column) -> Column:
    """Return whether the pattern compiles as a Java regex, so matching it will not fail."""
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()


def wildcard_regex(pattern: Column) -> Column:
    """Convert a wildcard pattern to an equivalent regex.

    ``%`` matches any sequence of code points and ``_`` matches exactly one. A backslash escapes the
    next character; a trailing backslash is a literal. Each segment between two ``%`` becomes an
    atomic group that commits to its first match, which prevents catastrophic backtracking.
    """

    def translate_token(token: Column) -> Column:
        literal = literal_regex(F.substring(token, -1, 1))
        return (
            F.when(token == "%", ")(?>.*?").when(token == "_", ".").otherwise(literal)
        )

    parts = F.transform(_tokenize(pattern, _WILDCARD_TOKEN), translate_token)
    return F.concat(F.lit(r"(?s)\A(?>"), F.array_join(parts, ""), F.lit(r"\z)"))


def wildcard_outline(pattern: Column) -> Column:
    """Build the outline of a wildcard pattern."""
    unescaped = F.regexp_replace(pattern, r"(?s)\\(.)", "$1")
    return F.concat(F.lit(" "), F.translate(unescaped, "_", "%"), F.lit(" "))


def regex_outline(pattern: Column) -> Column:
    """Build the outline of a regex that may match anywhere in a name.

    Unquantified literals and anchors are kept, including those inside required groups. Group
    alternatives are expanded up to ``_MAX_ALTERNATIVES``. A pattern with any unsupported construct,
    such as a flag that changes which characters are literals, falls back to the outline ``%``.
    """

    def join_alternatives(groups: Column) -> Column:
        return F.concat(
            F.lit("%"), F.array_join(_group_alternatives(groups), "%|%"), F.lit("%")
        )

    def build_outline(tokens: Column) -> Column:
        outline = F.aggregate(
            tokens, F.array(_new_group(F.lit(True))), _consume_token, join_alternatives
        )
        return F.when(F.array_join(tokens, "") == pattern, outline).otherwise("%")

    return let(_tokenize(pattern, _REGEX_TOKEN), build_outline)


def alternatives(outline: Column) -> Column:
    """Split an outline into distinct lowercase alternatives. A name must match one of them."""
    return F.array_distinct(F.split(F.lower(outline), r"\|"))


def required_trigrams(alternative: Column) -> Column:
    """Return the :func:`grams.trigrams` present in every name that matches the alternative."""
    padded = F.regexp_replace(alternative, r"[^\p{L}\p{N}%]+", "  ")
    return F.filter(trigrams(padded), lambda gram: ~gram.rlike(_AMBIGUOUS_CHARS))


def required_character(alternative: Column) -> Column:
    """Return a character present in every lowercased matching name, or ``""`` if none is known."""
    literal_chars = F.regexp_replace(alternative, f"{_AMBIGUOUS_CHARS}| ", "")
    return F.coalesce(F.array_max(F.split(literal_chars, "")), F.lit(""))


def _tokenize(pattern: Column, token: str) -> Column:
    return F.regexp_extract_all(pattern, F.lit(token), 0)


def _new_group(consumes_input: Column) -> Column:
    """Create an open group's state: outlines of its ``closed`` branches and ``current`` branch."""
    closed = F.array().cast("array<string>")
    current = F.array(F.lit(""))
    return F.struct(
        consumes_input.alias("consumes"),
        closed.alias("closed"),
        current.alias("current"),
    )


def _group_alternatives(groups: Column) -> Column:
    return F.concat(F.get(groups, 0)["closed"], F.get(groups, 0)["current"])


def _consume_token(groups: Column, token: Column) -> Column:
    """Consume one regex token and return the updated stack of open groups, innermost first."""
    innermost = F.get(groups, 0)
    outer = F.slice(groups, 2, F.size(groups))
    with_new_group = F.array_prepend(groups, _new_group(~token.rlike(_LOOKAROUND)))
    with_new_branch = _new_group(innermost["consumes"]).withField(
        "closed", _group_alternatives(groups)
    )
    repeated = F.transform(
        _group_alternatives(groups), lambda branch: F.concat(branch, F.lit("%"))
    )
    suffixes = (
        F.when(innermost["consumes"] & (token == ")"), _group_alternatives(groups))
        .when(innermost["consumes"] & (token == ")+"), repeated)
        .when(token.isin("^", "$", r"\A", r"\z", r"\Z"), F.lit([" "]))
        .when(
            token.rlike(r"\A(?:\\\P{Alnum}|[^.()])\z"),
            F.array(F.substring(token, -1, 1)),
        )
        .otherwise(F.lit(["%"]))
    )
    step = F.struct(
        F.when(token.startswith(")"), outer).otherwise(groups).alias("groups"),
        suffixes.alias("ways"),
    )
    return (
        F.when(token.startswith("(") & ~token.contains(")"), with_new_group)
        .when(token.startswith("|"), F.array_prepend(outer, with_new_branch))
        .otherwise(
            let(step, lambda state: _extend_branch(state["groups"], state["ways"]))
        )
    )


def _extend_branch(groups: Column, suffixes: Column) -> Column:
    """Return the stack with the innermost group's current branch extended by each suffix."""
    innermost = F.get(groups, 0)
    within_limit = F.size(innermost["current"]) * F.size(suffixes) <= _MAX_ALTERNATIVES
    suffixes = F.when(within_limit, suffixes).otherwise(F.lit(["%"]))
    extended = F.transform(
        innermost["current"],
        lambda prefix: F.transform(suffixes, lambda suffix: F.concat(prefix, suffix)),
    )
    outer = F.slice(groups, 2, F.size(groups))
    return F.array_prepend(outer, innermost.withField("current", F.flatten(extended)))
