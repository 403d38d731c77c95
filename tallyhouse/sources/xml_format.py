"""Strict XML parsing on top of Spark's built-in parser.

``from_xml`` is too lenient for warehouse ingestion: it matches names case-insensitively, ignores
content after the root element, and copies elements nested in a value into its text. It also does
not support internal entities. Handling these cases nearly doubles the cost, so a single scan first
identifies the simple documents that can safely take a fast path. External entities are never
resolved, and make a document unparseable.
"""

import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    concat,
    flatten,
    from_xml,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tallyhouse.functions.columns import evaluate_once, quoted
from tallyhouse.functions.text import empty_to_null, strip_whitespace

# The field that holds an element's own text when its attributes or children are also read.
VALUE_TAG = "#text"

_CORRUPT_RECORD_COLUMN = "#malformed"
_OPTIONS = {
    "attributePrefix": "@",
    "valueTag": VALUE_TAG,
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_CDATA = r"<!\[CDATA\[.*?\]\]>"
_COMMENT = r"<!--(?:(?!--).)*+-->"
_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_DOCTYPE = (
    rf"(?s)\A((?:\s++|{_COMMENT}|<\?.*?\?>)*+)<!DOCTYPE(?:{_QUOTED}|[^\[>])*+"
    rf"\[((?:{_COMMENT}|{_QUOTED}|[^\]])*+)\]\s*+>"
)
_ENTITY = rf"(?s){_COMMENT}|<!ENTITY\s++([^\s%]++)\s++({_QUOTED})\s*+>"
# Maximum nesting depth and growth factor, to guard against entity expansion attacks.
_ENTITY_DEPTH, _ENTITY_GROWTH = 8, 100
# Content allowed after the root element: whitespace, comments and processing instructions.
_EPILOGUE = r"(?s)(?<=>)(?:\s++|<!--(?:(?!--).)*+-->|<\?(?!xml\s)(?:(?!\?>).)*+\?>)++\z"


def parse(text: Column, schema: StructType) -> Column:
    """Parse the root element into a struct of ``schema``, or null if the XML is malformed."""
    fast_result = _parse_root(
        text, schema, lambda root: root.dropFields(quoted(_CORRUPT_RECORD_COLUMN))
    )
    strict_result = evaluate_once(
        _expand_entities(text), lambda expanded: _parse_strict(expanded, schema)
    )
    return when(text.rlike(_simple_document_pattern(schema)), fast_result).otherwise(
        strict_result
    )


def leaf_text(value: Column, path: str) -> Column:
    """Return a parsed leaf's text, or null if empty. Elements are trimmed; attributes are not."""
    return empty_to_null(value if _is_attribute(path) else strip_whitespace(value))


def _parse_root(
    text: Column, schema: StructType, transform: Callable[[Column], Column]
) -> Column:
    """Parse the root element and apply ``transform``, or return null if the root is malformed."""
    parser_schema = StructType(
        [*schema.fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    parsed = from_xml(text, parser_schema, _OPTIONS)
    return evaluate_once(
        parsed,
        lambda root: when(root[_CORRUPT_RECORD_COLUMN].isNull(), transform(root)),
    )


def _parse_strict(text: Column, schema: StructType) -> Column:
    # Spark drops whitespace-only text next to a comment, so strip such comments first.
    comment_pattern = (
        rf"(?s)({_CDATA}|<[^!?](?:{_QUOTED}|[^>])*+>)|{_COMMENT}(?!<\?xml\s)"
    )
    sanitized = _mask_case_mismatches(
        regexp_replace(text, comment_pattern, "$1"), schema
    )
    root = _parse_root(
        sanitized,
        _to_fragment_schema(schema),
        lambda root: _join_text_fragments(root, schema),
    )
    return when(~_has_trailing_content(text), root)


def _expand_entities(text: Column) -> Column:
    """Expand the entities declared in the DOCTYPE, or return null if the size limit is exceeded."""
    internal_subset = regexp_extract(text, _DOCTYPE, 2)
    names, values = (
        regexp_extract_all(internal_subset, lit(_ENTITY), group) for group in (1, 2)
    )
    entities = F.filter(
        zip_with(names, values, lambda n, v: array(n, v)), lambda e: e[0] != ""
    )

    def expand_entity(body: Column, entity: Column) -> Column:
        reference = concat(lit("&"), entity[0], lit(";"))
        value = substr(entity[1], lit(2), length(entity[1]) - 2)
        reference_count = (
            octet_length(body) - octet_length(replace(body, reference))
        ) / octet_length(reference)
        expanded_size = octet_length(body) + reference_count * octet_length(value)
        parts = F.transform(
            split(body, r"(?=<!\[CDATA\[)|(?<=\]\]>)"),
            lambda part: when(part.startswith("<![CDATA["), part).otherwise(
                replace(part, reference, value)
            ),
        )
        return when(
            expanded_size / _ENTITY_GROWTH <= octet_length(text), array_join(parts, "")
        )

    expansion_steps = flatten(array_repeat(entities, _ENTITY_DEPTH))
    return aggregate(
        expansion_steps, regexp_replace(text, _DOCTYPE, "$1"), expand_entity
    )


def _simple_document_pattern(schema: StructType) -> str:
    """Build a regex for documents that end at their root and use schema tags only as declared."""
    text_tags, container_tags = _element_name_patterns(schema)
    attributes = (
        rf'(?:\s++(?!{_miscased_attribute_pattern(schema)})[\w:]++="[^"]*+")*+\s*+'
    )
    tag_patterns = (
        r"/(?!\1[\s>])",
        rf"(?:{text_tags}){attributes}(?:>[^<]*+(?:{_CDATA}[^<]*+)*+(?=</)|/>)",
        rf"(?:{container_tags})[\s/>]",
        rf"(?!/|(?i:{text_tags}|{container_tags})[\s/>])",
    )
    root = rf"(?s)\A(?:<\?xml[^>]*+>)?(?:\s++|<!--.*?-->)*+<(\w++){attributes}>"
    return rf"{root}(?:[^<]*+<(?:{'|'.join(tag_patterns)}))*+[^<]*+</\1>[ \t\r\n]*+\z"


def _has_trailing_content(text: Column) -> Column:
    """Check for unexpected content after the root element, such as from concatenated files.

    If there is any, the root still parses after the last character is removed.
    """
    truncated = regexp_replace(regexp_replace(text, _EPILOGUE, ""), r"(?s).\z", "")
    return _parse_root(truncated, StructType(), lambda root: root).isNotNull()


def _mask_case_mismatches(text: Column, schema: StructType) -> Column:
    """Mask tags and attributes that differ from the schema only in case by doubling their names."""
    names = "|".join(_element_name_patterns(schema))
    miscased_tag = rf"</?+(?!(?:{names})[\s/>])((?i:{names}))(?=[\s/>])"
    rest_of_tag = rf"(?:\s*+[^\s=<>]*+\s*+=\s*+{_QUOTED})++\s*+/?>"
    miscased_attribute = rf"\s({_miscased_attribute_pattern(schema)})(?={rest_of_tag})"
    return regexp_replace(
        text, rf"(?s){_CDATA}|{miscased_tag}|{miscased_attribute}", "$0$1$2"
    )


def _miscased_attribute_pattern(schema: StructType) -> str:
    declared_attributes = set(re.findall(r'"name":"@([^"]+)"', schema.json()))
    names = "|".join(map(re.escape, sorted(declared_attributes)))
    return rf"(?!(?:{names})\s*+=)(?i:{names})(?=\s*+=)"


def _to_fragment_schema(data_type: DataType, name: str = "") -> DataType:
    """Convert a schema to read element text as an array of the fragments between child elements."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_fragment_schema(data_type.elementType))
    if isinstance(data_type, StructType):
        fields = [
            StructField(f.name, _to_fragment_schema(f.dataType, f.name))
            for f in data_type
        ]
        return StructType(fields)
    if _is_attribute(name):
        return data_type
    fragments_type = ArrayType(data_type)
    return (
        fragments_type
        if name == VALUE_TAG
        else StructType().add(VALUE_TAG, fragments_type)
    )


def _join_text_fragments(node: Column, data_type: DataType, name: str = "") -> Column:
    """Convert a value parsed with :func:`_to_fragment_schema` back to the original ``data_type``."""
    if isinstance(data_type, ArrayType):
        return F.transform(
            node, lambda element: _join_text_fragments(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _join_text_fragments(node[f.name], f.dataType, f.name).alias(f.name)
            for f in data_type
        ]
        return when(node.isNotNull(), struct(*fields))
    if _is_attribute(name):
        return node
    return array_join(node if name == VALUE_TAG else node[VALUE_TAG], "")


def _element_name_patterns(schema: StructType) -> tuple[str, str]:
    """Return regex alternations for the schema's text elements and its container elements."""
    elements = set(_iter_elements(schema))
    text_tags = {name for name, has_text in elements if has_text}
    container_tags = {name for name, _ in elements} - text_tags
    return tuple(
        "|".join(map(re.escape, sorted(names))) for names in (text_tags, container_tags)
    )


def _iter_elements(parent: StructType) -> Iterator[tuple[str, bool]]:
    for field in parent:
        data_type = getattr(field.dataType, "elementType", field.dataType)
        if isinstance(data_type, StructType):
            yield field.name, VALUE_TAG in data_type.names
            yield from _iter_elements(data_type)
        elif field.name != VALUE_TAG and not _is_attribute(field.name):
            yield field.name, True


def _is_attribute(path: str) -> bool:
    return "@" in path
