"""Column expressions that read one XML element per line, entirely on the JVM.

A post line is a single XML element such as ``<row Id="1" PostTypeId="1" Tags="&lt;a&gt;" />``.
Batch and streaming jobs both run these expressions, so one definition decides which
lines are posts and how their attributes decode.

The checks follow XML 1.0 well-formedness for a one-element document:

* white space around the element is limited to XML white space (space, tab, CR, LF);
* the element is self-closing or ends with its matching end tag; what is between may hold
  character data, well-formed child elements, comments, CDATA and processing instructions;
* attribute values are quoted with ``"`` or ``'`` and hold no raw ``<``;
* every ``&`` starts one of the five predefined entities or a character reference to a
  legal XML character;
* no control character outside tab, CR and LF appears, and no attribute repeats.

Attribute names match exactly, case included. Attribute values are normalised as an XML
parser does (a literal tab, CR or LF becomes a space) and then entity-decoded.

Patterns are matched by ``java.util.regex``. Loops over single characters run iteratively,
and the loop over attributes is possessive: it never returns to an attribute it has read,
so it needs no stack for each. Lines with any number of attributes are safe.

Expressions are written as Spark SQL text (functions ending in ``_sql``) and turned into
columns with one ``expr`` call each, which keeps building a plan cheap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# XML white space: space, tab, carriage return and line feed.
_S = "[ \\t\\r\\n]"
# XML names: a letter, underscore or colon, then letters, digits, marks and . - _ : ·
_NAME = "[\\p{L}_:][\\p{L}\\p{N}\\p{M}_:.\\-\\u00B7]*"
# A quoted attribute value without a raw '<'.
_VALUE = "(?:\"[^\"<]*\"|'[^'<]*')"

# The whole line: one element, self-closing or with character data only.
ELEMENT_LINE = (
    f"\\A{_S}*<({_NAME})(?:{_S}+{_NAME}{_S}*={_S}*{_VALUE})*+{_S}*"
    f"(?:/>|>[^<]*</\\1{_S}*>){_S}*\\z"
)
# A self-closing line end, where ']]>' can only sit inside attribute values.
SELF_CLOSED_END = f"/>{_S}*\\z"
# Characters XML 1.0 forbids anywhere in a document. A separate scan is cheaper than
# excluding them inside the element pattern, and naming the legal ones halves its time:
# nearly every character falls into the first range.
ILLEGAL_CHAR = "[^ -\\uFFFD\\t\\n\\r\\x{10000}-\\x{10FFFF}]"
# An ampersand that does not start a predefined entity or a character reference.
BAD_AMPERSAND = "&(?!(?:lt|gt|amp|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);)"
# An ampersand that starts neither a predefined entity nor a character reference whose
# legality is plain from its text (hex 9, A, D, 20..FF; decimal 9, 10, 13, 32..999).
# Lines without one skip the exact character-reference check.
UNUSUAL_AMPERSAND = (
    "&(?!(?:lt|gt|amp|quot|apos|#x0*(?:[9aAdD]|[2-9a-fA-F][0-9a-fA-F])"
    "|#0*(?:9|10|13|3[2-9]|[4-9][0-9]|[1-9][0-9]{2}));)"
)
# Character data may not contain this sequence.
CDATA_END = "]]>"
# Content that is neither character data nor an element: comments, CDATA sections and
# processing instructions (whose name is never 'xml').
NON_ELEMENT = (
    f"<!--(?:[^-]|-[^-])*+-->|<!\\[CDATA\\[(?s:.*?)\\]\\]>|<\\?(?![xX][mM][lL](?:{_S}|\\?)){_NAME}(?:{_S}(?s:.*?))?\\?>"
)
# A start, end or empty-element tag, and the start of the line's first tag.
TAG = f"</{_NAME}{_S}*>|<{_NAME}(?:{_S}+{_NAME}{_S}*={_S}*{_VALUE})*+{_S}*/?>"
FIRST_TAG = f"\\A{_S}*(<{_NAME}(?:{_S}+{_NAME}{_S}*={_S}*{_VALUE})*+)"
TAG_NAME = f"\\A</?({_NAME})"
TAG_ATTRIBUTE = f"{_S}({_NAME}){_S}*={_S}*{_VALUE}"
# One attribute: name in group 1, quoted value in group 2.
ATTRIBUTE = f"{_S}({_NAME}){_S}*={_S}*(\"[^\"]*\"|'[^']*')"
# The start of an element line: what comes before its attributes, and the attributes, each
# with the white space before it.
ATTRIBUTE_TEXT = f"{_S}+{_NAME}{_S}*={_S}*{_VALUE}"
OPENING = f"\\A({_S}*<{_NAME})((?:{ATTRIBUTE_TEXT})*+)"
# Character references by base, digits without leading zeros in group 1.
HEX_REF = "&#x0*([0-9a-fA-F]+);"
DECIMAL_REF = "&#0*([0-9]+);"
# Any entity or character reference, name in group 1.
ENTITY_REF = "&([^;]*);"
# The predefined entities and their characters; '&amp;' is decoded last.
NAMED_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"))
# Character references common enough to replace directly: line feed, written two ways.
COMMON_CHAR_REFS = (("&#xA;", "\n"), ("&#10;", "\n"))
# Stands in for a referenced '&' until '&amp;' is decoded. U+0001 is not a legal XML
# character, so it never occurs in a decoded well-formed value.
AMP_HOLDER = "\u0001"
# Attribute-value normalisation: CRLF, CR, LF and tab each become one space.
ATTRIBUTE_BREAK = "\\r\\n?|[\\t\\n]"


def sql_str(text: str) -> str:
    """``text`` as a Spark SQL string literal (backslashes, quotes and controls escaped)."""
    out = []
    for ch in text:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ord(ch) < 0x20 or (0x7F <= ord(ch) <= 0xFFFF and not ch.isprintable()):
            out.append(f"\\u{ord(ch):04X}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def _hex_value_sql(d: str) -> str:
    return f"CASE WHEN length({d}) > 8 THEN -1L ELSE CAST(conv({d}, 16, 10) AS BIGINT) END"


def _decimal_value_sql(d: str) -> str:
    return f"CASE WHEN length({d}) > 10 THEN -1L ELSE CAST({d} AS BIGINT) END"


def _legal_code_point_sql(cp: str) -> str:
    return (
        f"({cp} IN (9, 10, 13) OR {cp} BETWEEN 32 AND 55295 "
        f"OR {cp} BETWEEN 57344 AND 65533 OR {cp} BETWEEN 65536 AND 1114111)"
    )


def references_ok_sql(v: str) -> str:
    """Every '&' starts a predefined entity or a reference to a legal character."""
    code_points = (
        f"concat(transform(regexp_extract_all({v}, {sql_str(HEX_REF)}, 1), d -> {_hex_value_sql('d')}), "
        f"transform(regexp_extract_all({v}, {sql_str(DECIMAL_REF)}, 1), d -> {_decimal_value_sql('d')}))"
    )
    exact = (
        f"(NOT {v} RLIKE {sql_str(BAD_AMPERSAND)} "
        f"AND forall({code_points}, cp -> {_legal_code_point_sql('cp')}))"
    )
    return f"(NOT {v} RLIKE {sql_str(UNUSUAL_AMPERSAND)} OR {exact})"


def without_content_sql(v: str) -> str:
    """The line with a well-formed element's children and other content taken out.

    Post lines hold one tag, so only lines with a second ``<`` are looked at. If tags nest
    properly and everything between them is well-formed, the element is rewritten as an
    empty one with the same attributes. Any other line is returned as it is, for the checks
    of a single element to judge.
    """
    # A dot stands for what was taken out, so that it still counts as text: outside the
    # element it makes the line no post, and inside it keeps neighbours apart.
    elements = f"regexp_replace({v}, {sql_str(NON_ELEMENT)}, '.')"
    name = f"regexp_extract(t, {sql_str(TAG_NAME)}, 1)"
    names = f"regexp_extract_all(t, {sql_str(TAG_ATTRIBUTE)}, 1)"
    # Open elements as 'outer<inner<'. Null once tags do not match or the first element is over.
    nesting = (
        f"aggregate(x.tags, CAST('<' AS STRING), (open, t) -> CASE "
        f"WHEN open = '' THEN NULL "
        f"WHEN startswith(t, '</') THEN CASE WHEN endswith(open, concat('<', {name}, '<')) "
        f"THEN CASE WHEN length(open) = length({name}) + 2 THEN '' ELSE left(open, length(open) - length({name}) - 1) END END "
        f"WHEN endswith(t, '/>') THEN CASE WHEN open = '<' THEN '' ELSE open END "
        f"ELSE concat(open, {name}, '<') END)"
    )
    whole = f"\\A{_S}*<>(?:(?s:.*)<>)?{_S}*\\z"
    well_formed = (
        f"x.text RLIKE {sql_str(whole)} AND instr(replace(x.text, '<>', ''), '<') = 0 "
        f"AND instr(x.text, {sql_str(CDATA_END)}) = 0 AND {references_ok_sql('line')} "
        f"AND forall(x.tags, t -> size(array_distinct({names})) = size({names})) AND {nesting} <=> ''"
    )
    # Each lambda names a value that the next step reads more than once.
    parts = f"struct(regexp_replace(line, {sql_str(TAG)}, '<>') AS text, regexp_extract_all(line, {sql_str(TAG)}, 0) AS tags)"
    judged = f"exists(array({elements}), line -> exists(array({parts}), x -> {well_formed}))"
    emptied = f"concat(regexp_extract({v}, {sql_str(FIRST_TAG)}, 1), '/>')"
    clean = f"NOT {v} RLIKE {sql_str(ILLEGAL_CHAR)}"
    return f"CASE WHEN locate('<', {v}, locate('<', {v}) + 1) > 0 AND {clean} AND {judged} THEN {emptied} ELSE {v} END"


def has_element_shape_sql(v: str) -> str:
    """The line is one element with well-formed tags, quoting and characters."""
    no_cdata_end = f"(instr({v}, {sql_str(CDATA_END)}) = 0 OR {v} RLIKE {sql_str(SELF_CLOSED_END)})"
    return f"({v} RLIKE {sql_str(ELEMENT_LINE)} AND NOT {v} RLIKE {sql_str(ILLEGAL_CHAR)} AND {no_cdata_end})"


def attribute_names_sql(v: str) -> str:
    """Names of the attributes of a well-formed element line, in document order."""
    return f"regexp_extract_all({v}, {sql_str(ATTRIBUTE)}, 1)"


def attribute_values_sql(v: str) -> str:
    """Quoted raw values of the attributes, aligned with :func:`attribute_names_sql`."""
    return f"regexp_extract_all({v}, {sql_str(ATTRIBUTE)}, 2)"


def unique_names_sql(names: str) -> str:
    """No attribute name repeats."""
    return f"(size(array_distinct({names})) = size({names}))"


def is_element_line_sql(v: str) -> str:
    """True when the line is exactly one well-formed XML element (see module docstring)."""
    names = attribute_names_sql(v)
    return f"({has_element_shape_sql(v)} AND {references_ok_sql(v)} AND {unique_names_sql(names)})"


def quoted_attribute_sql(names: str, values: str, name: str) -> str:
    """Raw quoted value of attribute ``name``; null when the element lacks it."""
    pos = f"array_position({names}, {sql_str(name)})"
    return f"CASE WHEN {pos} > 0 THEN get({values}, CAST({pos} - 1 AS INT)) END"


def unquote_attribute_sql(q: str) -> str:
    """Strip the quotes of a raw value and normalise its white space."""
    return f"regexp_replace(substring({q}, 2, length({q}) - 2), {sql_str(ATTRIBUTE_BREAK)}, ' ')"


def _decode_char_refs_sql(t: str) -> str:
    """Replace every character reference; named entities are re-emitted for plain replacement."""
    ref_value = (
        "CASE WHEN startswith(r, '#x') THEN " + _hex_value_sql("substring(r, 3)")
        + " WHEN startswith(r, '#') THEN " + _decimal_value_sql("substring(r, 2)") + " END"
    )
    as_text = (
        "CASE WHEN cp IS NULL THEN concat('&', r, ';') "
        f"WHEN cp = 38 THEN {sql_str(AMP_HOLDER)} "
        "ELSE decode(unhex(lpad(hex(cp), 8, '0')), 'UTF-32') END"
    )
    refs = f"regexp_extract_all({t}, {sql_str(ENTITY_REF)}, 1)"
    decoded = f"zip_with({refs}, transform({refs}, r -> {ref_value}), (r, cp) -> {as_text})"
    pieces = f"split({t}, {sql_str(ENTITY_REF)}, -1)"
    return f"array_join(zip_with({pieces}, concat({decoded}, array('')), (p, d) -> concat(p, d)), '')"


def decode_entities_sql(text: str) -> list[str]:
    """Steps that replace entity and character references as one pass would.

    Returns expressions to apply in order, each reading the previous result as ``__t__``
    (the first reads ``text``). Plain replacements handle the named entities and line
    feeds; the general character-reference decoder runs only on values that still hold
    ``&#``. ``&amp;`` is decoded last so that its output never starts another reference.
    """
    first = text
    for ref, char in COMMON_CHAR_REFS:
        first = f"replace({first}, {sql_str(ref)}, {sql_str(char)})"
    second = f"CASE WHEN instr(__t__, '&#') > 0 THEN {_decode_char_refs_sql('__t__')} ELSE __t__ END"
    third = "__t__"
    for ref, char in NAMED_ENTITIES:
        third = f"replace({third}, {sql_str(ref)}, {sql_str(char)})"
    third = f"replace(replace({third}, '&amp;', '&'), {sql_str(AMP_HOLDER)}, '&')"
    return [first, second, third]


def decode_entities_chain_sql(text: str) -> str:
    """:func:`decode_entities_sql` nested into one expression, for light use."""
    expr = text
    for i, step in enumerate(decode_entities_sql(text)):
        expr = step if i == 0 else step.replace("__t__", f"({expr})")
    return expr


# Column wrappers for single-expression use ----------------------------------------------


def is_element_line(value: str) -> Column:
    """True when the line in column ``value`` is exactly one well-formed XML element."""
    return F.expr(is_element_line_sql(f"`{value}`"))


def attribute(value: str, name: str) -> Column:
    """Decoded value of attribute ``name`` of the element line in column ``value``."""
    v = f"`{value}`"
    raw = unquote_attribute_sql(quoted_attribute_sql(attribute_names_sql(v), attribute_values_sql(v), name))
    return F.expr(decode_entities_chain_sql(raw))
