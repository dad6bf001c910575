"""Licences in texts, recognized by their sentences with built-in functions and no shuffle.

A text is cut into sentences, each is normalized and mapped to the identifiers of the known licence
sentences in it, and the sequence of identifiers is matched against the ordered ``RULES``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roofmatch.llm.columns import unique_column_name
from roofmatch.llm.license_rules import (
    CATEGORIES,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# A sentence ends with its mark, but not in "v. 2", or at a line without words. A mere line break
# may be wrapping.
_SENTENCE_END_PATTERN = r"[.!?](?<! [vV]\.)\s|\n[^\p{L}\p{N}\n]*+\n"
_NORMALIZATION_RULES = (
    ("[^a-z0-9]+", " "),
    ("licenc", "licens"),
    ("(?:(?<=gpl)| )v ?(?=[0-9])", " version "),
)
# A licence that a sentence denies, and the reservation that is part of a licence's copyright line.
_NEGATION_PATTERN = r"<DENIAL><\w+>"
_HEADER_PATTERN = "(?:<COPYRIGHT><RIGHTS_RESERVED>)?"


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Add ``sentence_ids``, ``licenses``, ``license`` and ``category`` to every row.

    ``sentence_ids`` are the known sentences in order, with ``_`` for a run of others between them.
    ``licenses`` are all that the rules find, the most restrictive first; ``license`` and
    ``category`` are those of that first one. A null or empty text, like any without a licence, has
    empty lists and nulls. Texts of any length are read whole, and repeated rows each get a result.
    An empty table stays empty, and columns of these four names are replaced.
    """
    sequence = unique_column_name(docs, "sequence")
    found = unique_column_name(docs, "found")
    # A generator is evaluated once for each row, however many expressions use its value.
    scanned = docs.selectExpr(
        "*", f"explode(array({_sentence_sequence_sql('text')})) AS {sequence}"
    )
    matched = scanned.selectExpr(
        "*", f"explode(array({_matching_rules_sql(sequence, rules)})) AS {found}"
    )
    results = {
        "sentence_ids": rf"regexp_extract_all({sequence}, r'<(\w+)>')",
        "licenses": f"array_distinct({found}.license)",
        "license": f"get({found}, 0).license",
        "category": f"get({found}, 0).category",
    }
    added = matched.withColumns({name: expr(sql) for name, sql in results.items()})
    return added.drop(sequence, found)


def _has_keyword_sql(text: str) -> str:
    mentions = " OR ".join(f"contains(lowered, '{keyword}')" for keyword in KEYWORDS)
    return f"exists(array(lower({text})), lowered -> {mentions})"


def _sentence_sequence_sql(text: str) -> str:
    """SQL for the identifiers of a text's sentences as one string, such as ``<A><_><B>``."""
    identified = rf"""transform(split({text}, r'{_SENTENCE_END_PATTERN}'), sentence -> CASE
        WHEN {_has_keyword_sql("sentence")} THEN {_sentence_ids_sql("sentence")}
        WHEN sentence RLIKE r'\p{{L}}' THEN '_' ELSE '' END)"""
    trimmed = f"btrim(array_join({identified}, ''), '_')"
    return (
        f"IF({_has_keyword_sql(text)}, regexp_replace({trimmed}, '>_+<', '><_><'), '')"
    )


def _sentence_ids_sql(sentence: str) -> str:
    """SQL for the known wordings in a sentence in the order in which they begin, or ``_``."""
    normalized = f"concat(' ', lower({sentence}), ' ')"
    for pattern, replacement in _NORMALIZATION_RULES:
        normalized = f"regexp_replace({normalized}, '{pattern}', '{replacement}')"
    places = ", ".join(
        f"struct(regexp_instr(words, ' (?:{pattern}) ') AS place, '<{name}>' AS id)"
        for name, pattern in SENTENCE_PATTERNS.items()
    )
    known = f"sort_array(filter(array({places}), wording -> wording.place > 0)).id"
    joined = f"transform(array({normalized}), words -> array_join({known}, ''))[0]"
    return f"regexp_replace({joined}, '^$', '_')"


def _matching_rules_sql(sequence: str, rules: Sequence[LicenseRule]) -> str:
    """SQL for the rules that match, each on what the rules before it have left."""
    table = ", ".join(
        f"struct({CATEGORIES.index(rule.category)} AS leniency, {rank} AS rank,"
        f" '{rule.license}' AS license, '{rule.category}' AS category,"
        f" '{_HEADER_PATTERN}{_rule_to_regex(rule)}' AS pattern)"
        for rank, rule in enumerate(rules)
    )
    nothing = """CAST(array() AS array<
        struct<leniency: int, rank: int, license: string, category: string, pattern: string>>)"""
    return f"""IF({sequence} = '', {nothing}, aggregate(
        array({table}),
        struct(regexp_replace({sequence}, r'{_NEGATION_PATTERN}', '<_>') AS rest, {nothing} AS found),
        (state, rule) -> IF(
            state.rest RLIKE rule.pattern,
            struct(regexp_replace(state.rest, rule.pattern, '<_>') AS rest,
                   array_append(state.found, rule) AS found),
            state),
        state -> sort_array(state.found)))"""


def _rule_to_regex(rule: LicenseRule) -> str:
    """A rule's sequence as a regular expression over bracketed identifiers."""
    return "".join(
        f"(?:<(?:{step.removesuffix('?')})>){'?' * step.endswith('?')}"
        for step in rule.sequence.split()
    )
